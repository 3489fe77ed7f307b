"""Whole jobs and reports checked against plain Python models on the real tables."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import pandas as pd
import pytest
import regex

from tarja.plans import audits, dictionary, export, texts
from tests.test_keywords import scan_model
from tests.test_models import PY_RULES, fold, java_to_python, model_mask_all, top_dictionary_model, transcripts

FOLDERS = ["sf0.01", "odd"]
EXPORT_COLUMNS = [
    "id_unico", "file", "prob_1", "time_speaker", "locutor", "text", "P_DATE", "time_speaker_hour",
    "interlocutor", "date_time", "message_order", "P_YEAR", "P_MONTH", "P_DAY",
]


def _read(base, name, columns=None):
    return pd.read_parquet(os.path.join(base, f"{name}.parquet"), columns=columns)


def _norm_ts(v):
    if isinstance(v, pd.Timestamp):
        v = v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
        return v.isoformat(sep=" ")
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _multiset(rows):
    return Counter(tuple(_norm_ts(v) for v in r) for r in rows)


def _client_dictionary(df, column="client_name"):
    return sorted({fold(n).lower().strip(" \t\n\x0b\f\r") for n in df[column].dropna()} - {""})


@pytest.mark.parametrize("folder", FOLDERS)
def test_export_job_matches_model(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    entries = top_dictionary_model(base)
    src = _read(base, "transcripts", EXPORT_COLUMNS)
    src = src.assign(text=[scan_model(fold(model_mask_all(t)), entries) for t in src.text])
    expected = _multiset(src.itertuples(index=False))
    got_df = export.anonymize_transcripts_export(spark, base)
    assert got_df.columns == [c.lower() for c in EXPORT_COLUMNS]
    got = _multiset(
        tuple(r[c] for c in got_df.columns) for r in got_df.toPandas().astype(object).where(lambda d: d.notna(), None).to_dict("records")
    )
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_export_with_client_names_matches_model(spark, data_root, folder):
    import hashlib

    base = f"{data_root}/{folder}"
    raw = _read(base, "transcripts")
    entries = sorted(set(top_dictionary_model(base)) | set(_client_dictionary(raw)))
    expected = Counter(
        (hashlib.sha256(u.encode()).hexdigest(), scan_model(fold(model_mask_all(t)), entries))
        for u, t in zip(raw.id_unico, raw.text)
    )
    got = Counter((r["id_unico"], r["text"]) for r in export.anonymize_transcripts_with_client_names(spark, base).collect())
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_client_names_only_matches_model(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    raw = _read(base, "transcripts", ["id_unico", "text", "client_name"])
    entries = _client_dictionary(raw)
    expected = Counter((u, scan_model(fold(t), entries)) for u, t in zip(raw.id_unico, raw.text))
    got = Counter((r["id_unico"], r["text"]) for r in dictionary.client_names_masked(spark, base).collect())
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_unmasked_client_names_match_model(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    raw = _read(base, "transcripts", ["id_unico", "text", "client_name"])
    entries = sorted(set(top_dictionary_model(base)) | set(_client_dictionary(raw)))
    expected = Counter()
    for u, t, c in zip(raw.id_unico, raw.text, raw.client_name):
        if c is None:
            continue
        masked = scan_model(fold(model_mask_all(t)), entries).lower()
        words = set(re.findall(r"[a-z0-9]{3,}", fold(c).lower()))
        leaks = tuple(sorted(words & set(re.findall(r"[a-z0-9_]+", masked))))
        if leaks:
            expected[(u, leaks)] += 1
    got = Counter((r["id_unico"], tuple(r["leaked_words"])) for r in dictionary.unmasked_client_names(spark, base).collect())
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_mask_counts_match_model(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    reps, changed = Counter(), Counter()
    for t in transcripts(base).text:
        if t is None:
            continue
        for name, rx in PY_RULES:
            new, n = rx.subn("_confidential_", t)
            reps[name] += n
            changed[name] += int(new != t)
            t = new
    got = {r["rule"]: (r["rule_order"], r["replacements"], r["rows_changed"]) for r in texts.mask_counts_per_rule(spark, base).collect()}
    assert got == {name: (i, reps[name], changed[name]) for i, (name, _) in enumerate(PY_RULES, start=1)}
    assert got["landline"][1] == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_speaker_and_queue_reports_match_model(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    raw = _read(base, "transcripts", ["locutor", "text", "file", "P_YEAR", "P_MONTH"])
    per_speaker = {}
    for loc, t in zip(raw.locutor, raw.text):
        before = (t or "").count("_confidential_")
        after = (model_mask_all(t) or "").count("_confidential_")
        rows, masked, ph = per_speaker.get(loc, (0, 0, 0))
        per_speaker[loc] = (rows + 1, masked + int(after > 0 and before == 0), ph + after - before)
    got = {r["locutor"]: (r["rows"], r["rows_masked"], r["placeholders"]) for r in texts.confidential_mentions_by_speaker(spark, base).collect()}
    assert got == per_speaker

    queue = dict(zip(*[_read(base, "recordings", ["file", "queue"])[c] for c in ("file", "queue")]))
    per_queue = {}
    for f, y, m, t in zip(raw.file, raw.P_YEAR, raw.P_MONTH, raw.text):
        if f not in queue:
            continue
        key = (queue[f], int(y), int(m))
        rows, masked = per_queue.get(key, (0, 0))
        per_queue[key] = (rows + 1, masked + int(t is not None and model_mask_all(t) != t))
    got = {(r["queue"], r["p_year"], r["p_month"]): (r["rows"], r["masked_rows"], r["share"]) for r in texts.pii_density_by_queue(spark, base).collect()}
    assert got == {k: (r, m, m / r) for k, (r, m) in per_queue.items()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_residue_report_matches_model(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    entries = top_dictionary_model(base)
    raw = _read(base, "transcripts", ["file", "text"])
    checks = [
        regex.compile(java_to_python(audits.EMAIL_PATTERN)),
        regex.compile(java_to_python(audits.IPV4_PATTERN)),
        regex.compile(r"[0-9]{8,}"),
        regex.compile(r"[^\P{Nd}0-9]"),
    ]
    expected = {}
    for f, t in zip(raw.file, raw.text):
        masked = scan_model(fold(model_mask_all(t)), entries)
        counts = expected.get(f, [0] * 5)
        counts[0] += 1
        for i, rx in enumerate(checks, start=1):
            counts[i] += int(rx.search(masked) is not None)
        expected[f] = counts
    got = {
        r["file"]: [r["rows"], r["with_email"], r["with_ipv4"], r["with_digit_run"], r["with_other_digits"]]
        for r in audits.pii_residue_report(spark, base).collect()
    }
    assert got == expected


def ascii_case_insensitive(pattern):
    """The pattern with each ASCII letter matching both cases, as Java's (?i) without Unicode case does."""
    out, i, in_class = [], 0, False
    while i < len(pattern):
        ch = pattern[i]
        if ch == "\\":
            out.append(pattern[i : i + 2])
            i += 2
            continue
        if ch == "[" and not in_class:
            in_class = True
        elif ch == "]" and in_class:
            in_class = False
        elif ch.isascii() and ch.isalpha():
            pair = ch + ch.swapcase()
            ch = pair if in_class else f"[{pair}]"
        out.append(ch)
        i += 1
    return "".join(out)


@pytest.mark.parametrize("folder", FOLDERS)
def test_noise_word_removal_matches_model(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    nw = _read(base, "noise_words")
    nw = nw[(nw.lang == "pt") & nw.word.notna() & (nw.word != "")]
    firsts = nw.groupby("word").added_at.min().reset_index().sort_values(["added_at", "word"], kind="mergesort")
    boundary = java_to_python(r"\b")
    # Each word is used unescaped, so an alternation inside it is anchored only at its outer ends.
    patterns = [regex.compile(boundary + ascii_case_insensitive(w) + boundary) for w in firsts.word]
    patterns += [regex.compile(java_to_python(p)) for p in ("confidential", r"cpf|cnpj", "telefone", r"(https|http|www)\w+", "endereco")]

    def clean(t):
        if t is None:
            return None
        for rx in patterns:
            t = rx.sub("", t)
        return t

    raw = transcripts(base)
    expected = Counter((u, clean(t)) for u, t in zip(raw.id_unico, raw.text))
    got = Counter((r["id_unico"], r["text"]) for r in texts.text_without_noise_words(spark, base).collect())
    assert got == expected
    expected_clean = Counter()
    for u, t in zip(raw.id_unico, raw.text):
        c = clean(fold(t))
        if c not in ("", " "):
            expected_clean[(u, c)] += 1
    got_clean = Counter((r["id_unico"], r["text"]) for r in texts.clean_transcript_text(spark, base).collect())
    assert got_clean == expected_clean


@pytest.mark.parametrize("folder", FOLDERS)
def test_variants_and_dictionary_match_model(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    freq = _read(base, "name_frequencies", ["first_name", "frequency_total"])
    merged = {}
    for name, total in zip(freq.first_name, freq.frequency_total):
        key = fold(name).upper().strip(" \t\n\x0b\f\r")
        n, s, spellings = merged.get(key, (0, None, set()))
        if not (isinstance(total, float) and math.isnan(total)) and total is not None:
            s = (s or 0) + int(total)
        merged[key] = (n + 1, s, spellings | {name})
    got = {r["name"]: (r["variants"], r["frequency_total"], tuple(r["spellings"])) for r in dictionary.merged_name_variants(spark, base).collect()}
    assert got == {k: (n, s, tuple(sorted(sp))) for k, (n, s, sp) in merged.items()}

    raw = _read(base, "transcripts", ["client_name"])
    extra = [fold(e).lower().strip() for e in ["Zé", "dona ANA", ""]]
    expected = set(top_dictionary_model(base)) | set(_client_dictionary(raw)) | ({e for e in extra if e})
    assert {r["name"] for r in dictionary.name_dictionary(spark, base).collect()} == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_estimates_within_bounds(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    raw = _read(base, "transcripts", ["P_YEAR", "P_MONTH", "text", "client_name"])
    groups = raw.groupby(["P_YEAR", "P_MONTH"])
    quant = {(r["p_year"], r["p_month"]): r for r in audits.text_length_quantiles(spark, base).collect()}
    distinct = {(r["p_year"], r["p_month"]): r["distinct_names"] for r in dictionary.client_names_per_month(spark, base).collect()}
    for (y, m), g in groups:
        lengths = sorted(len(t) for t in g.text.dropna())
        n = len(lengths)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            value = quant[(y, m)][col]
            if n == 0:
                assert value is None
                continue
            target = math.ceil(q * n)
            lo = sum(1 for x in lengths if x < value) + 1
            hi = sum(1 for x in lengths if x <= value)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (y, m, col)
        exact = len({c.lower() for c in g.client_name.dropna()})
        assert abs(distinct[(y, m)] - exact) <= 0.05 * exact


@pytest.mark.parametrize("folder", FOLDERS)
def test_review_sample_is_a_bounded_subset(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    sample = audits.privacy_review_sample(spark, base)
    again = audits.privacy_review_sample(spark, base)
    rows = sample.collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again.collect()))
    everything = Counter(tuple(r) for r in export.anonymized_rows(spark, base).collect())
    assert all(everything[tuple(r)] > 0 for r in rows)
    per_month = Counter((r["p_year"], r["p_month"]) for r in rows)
    sizes = _read(base, "transcripts", ["P_YEAR", "P_MONTH"]).value_counts().to_dict()
    for (y, m), n in sizes.items():
        assert abs(per_month.get((y, m), 0) - 0.001 * n) <= 4 * math.sqrt(0.001 * n) + 2


@pytest.mark.parametrize("folder", FOLDERS)
def test_upsert_matches_model(spark, data_root, folder):
    import datetime as dt

    from tarja.plans import incremental

    base = f"{data_root}/{folder}"
    entries = top_dictionary_model(base)
    src = _read(base, "transcripts", ["id_unico", "text", "P_DATE", "date_time", "message_order"])
    best = {}
    for u, t, d, ts, order in zip(src.id_unico, src.text, src.P_DATE, src.date_time, src.message_order):
        masked = scan_model(fold(model_mask_all(t)), entries)
        batch = 0 if pd.Timestamp(d).date() < dt.date(2025, 10, 1) else 1
        rank = (batch, pd.Timestamp(ts).value, int(order), masked)
        if u not in best or rank > best[u]:
            best[u] = rank
    expected = {u: (r[2], r[3]) for u, r in best.items()}
    got = {r["id_unico"]: (r["message_order"], r["text"]) for r in incremental.upsert_anonymized_transcripts(spark, base).collect()}
    assert got == expected


def test_export_variants_hold_the_export_rows(spark, data_root):
    from pyspark.sql import functions as F

    from tarja.plans import incremental
    from tarja.sources.tables import read_table
    from tarja.streaming import jobs as streaming

    base = f"{data_root}/sf0.01"
    rows = export.anonymized_rows(spark, base)

    def same(a, b):
        a = a.select(*rows.columns)
        return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0

    assert same(incremental.export_partitioned_parquet(spark, base), rows)
    assert same(streaming.stream_anonymize_transcripts(spark, base), rows)
    linked = rows.join(read_table(spark, base, "recordings").select("file"), "file", "left_semi").select(*rows.columns)
    assert same(incremental.incremental_anonymize_new_recordings(spark, base), linked)
    assert linked.count() < rows.count() and linked.where(F.col("file").isNull()).count() == 0
