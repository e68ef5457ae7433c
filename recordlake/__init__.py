"""recordlake: curation and analysis of free-text complaint records on Spark.

Subpackages:

- ``functions``: Column → Column building blocks (pseudonyms, redaction,
  cleaning, date and flag parsing, vector math, column statistics).
- ``sources``: Parquet tables that tolerate a missing target, sinks, and a
  header-aware CSV reader for landing files whose headers disagree.
- ``operators``: DataFrame → DataFrame operators (newest per key, keyed
  difference, top-k, profiles, association, similarity, clustering, encoder).
- ``plans``: the complaint jobs and reports, each a function of
  ``(spark, lake_dir)``.
- ``streaming``: incremental curation of landing folders with Structured
  Streaming.
"""

__version__ = "0.1.0"
