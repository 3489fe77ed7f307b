"""tarja: anonymization and cleaning of free text in large tables, on Spark.

Layers:

* ``tarja.functions``: ``Column -> Column`` expressions (identifier masks,
  hashing, accent folding, word removal, dictionary replacement);
* ``tarja.operators``: ``DataFrame -> DataFrame`` operators built from them;
* ``tarja.sources``: declared table schemas, readers and sinks;
* ``tarja.plans``: recipes and whole jobs;
* ``tarja.streaming``: the same work on file streams.
"""

__version__ = "0.1.0"
