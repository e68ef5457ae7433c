"""Small document tables that the tests build."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LONG = "the quick brown fox jumps over the lazy dog again and again " * 3000


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """(doc_id, text) pairs as documents, with columns that clash with names the operators use inside."""
    full = [(doc_id, text, None, "made up", None) for doc_id, text in rows]
    frame = spark.createDataFrame(full, SCHEMA)
    return frame.selectExpr("*", "1 as node", "'x' as bucket", "2 as length", "'y' as _doc", "3 as entry", "true as kept", "4 as line")


ODD = [(1, None), (2, ""), (3, "   \n\t "), (4, "one two"), (4, "one two"), (5, "One TWO"), (6, LONG), (7, LONG + "end"), (8, "\n\n"), (9, "é ß 中文 \U0001f600"), (10, "... 123 ???"), (11, None)]
