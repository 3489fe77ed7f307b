"""Command line: run a recipe, check a recipe, or run one named job.

Examples::

    python -m tarja.cli validate --recipe recipe.json
    spark-submit tarja/cli.py run --recipe recipe.json --tables /data/lake --output /exports/run-01
    spark-submit tarja/cli.py job late_rows_report --tables /data/lake --output /reports/late_rows

``--tables`` is the folder holding ``<table>.parquet``. Job results are written
as Parquet to ``--output``, replacing earlier output.
"""

from __future__ import annotations

import argparse
import json
import os
import sys

if __package__ in (None, ""):
    # Run as a file (spark-submit tarja/cli.py): make the package importable from its parent folder.
    sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from tarja.plans import audits, callers, dialogues, dictionary, export, privacy, shared_tables, texts
from tarja.plans.recipe import recipe_errors


def _jobs() -> dict:
    return {
        "anonymize_table": export.anonymize_table,
        "anonymize_callers_registry": callers.anonymize_callers_registry,
        "anonymize_documents_text": shared_tables.anonymized_documents,
        "mask_counts_per_rule": texts.mask_counts_per_rule,
        "confidential_mentions_by_speaker": texts.confidential_mentions_by_speaker,
        "pii_density_by_queue": texts.pii_density_by_queue,
        "pii_residue_report": audits.pii_residue_report,
        "caller_identity_groups": callers.caller_identity_groups,
        "caller_reidentification_risk": privacy.caller_reidentification_risk,
        "link_callers_without_shared_ids": callers.callers_linked_by_details,
        "mask_misspelled_client_names": dictionary.misspelled_client_names_masked,
        "publish_k_anonymous_callers": privacy.publish_k_anonymous_callers,
        "publish_private_call_counts": privacy.publish_private_call_counts,
        "pseudonymize_caller_numbers": privacy.pseudonymize_caller_numbers,
        "build_conversation_documents": dialogues.build_conversation_documents,
        "word_cloud_terms": dialogues.word_cloud_terms,
        "clean_transcript_text": texts.clean_transcript_text,
        "rule_match_counts": texts.rule_match_counts,
        "name_hits_per_entry": dictionary.name_hits_per_entry,
        "unmasked_client_names": dictionary.unmasked_client_names,
        "late_rows_report": audits.late_rows_report,
        "message_order_gaps": audits.message_order_gaps,
        "orphan_transcripts": audits.orphan_transcripts,
        "quarantine_invalid_transcripts": audits.quarantine_invalid_transcripts,
        "text_quality_summary": audits.text_quality_summary,
        "text_length_quantiles": audits.text_length_quantiles,
        "sample_for_privacy_review": audits.privacy_review_sample,
        "detect_text_language": texts.detect_text_language,
        "tag_person_names": dictionary.tagged_person_names,
    }


def _read_recipe(path: str) -> str:
    with open(path, encoding="utf-8") as fh:
        return fh.read()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tarja", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)

    check = sub.add_parser("validate", help="check a recipe without reading data")
    check.add_argument("--recipe", required=True)

    run = sub.add_parser("run", help="run a recipe over the transcripts table and write the CSV export")
    run.add_argument("--recipe", required=True)
    run.add_argument("--tables", required=True)
    run.add_argument("--names", help="name-frequency list (Parquet, or CSV with a header)")
    run.add_argument("--output", help="export folder; defaults to the recipe's own path")

    job = sub.add_parser("job", help="run one named job and write its result as Parquet")
    job.add_argument("name", choices=sorted(_jobs()))
    job.add_argument("--tables", required=True)
    job.add_argument("--output", required=True)

    args = parser.parse_args(argv)
    if args.command == "validate":
        errors = recipe_errors(_read_recipe(args.recipe))
        print(json.dumps({"is_valid": not errors, "errors": errors}))
        return 0 if not errors else 1

    from pyspark.sql import SparkSession

    from tarja.sources.tables import read_name_frequencies, read_table, table_path

    spark = SparkSession.builder.appName(f"tarja-{args.command}").getOrCreate()
    if args.command == "run":
        body = _read_recipe(args.recipe)
        errors = recipe_errors(body)
        if errors:
            print(json.dumps({"is_valid": False, "errors": errors}))
            return 1
        names_path = args.names or table_path(args.tables, "name_frequencies")
        fmt = "csv" if names_path.endswith(".csv") else "parquet"
        result = export.run_recipe(
            read_table(spark, args.tables, "transcripts"),
            body,
            read_name_frequencies(spark, names_path, fmt),
            output_path=args.output,
        )
        print(json.dumps({"path": result.path, "rows_written": result.rows_written, "columns": result.column_count}))
        return 0
    _jobs()[args.name](spark, args.tables).write.mode("overwrite").parquet(args.output)
    print(json.dumps({"job": args.name, "output": args.output}))
    return 0


if __name__ == "__main__":
    sys.exit(main())
