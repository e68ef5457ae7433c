"""Vector math on ``array<double>`` columns with higher-order functions.

These stay in the JVM (no Python UDF). Normalise once, before any join, so
a pairwise score is a single dot product.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from recordlake.functions.common import as_col


def dot(a: Column | str, b: Column | str) -> Column:
    """Dot product of two equally long arrays, in double."""
    return F.aggregate(
        F.zip_with(as_col(a), as_col(b), lambda x, y: x.cast("double") * y.cast("double")),
        F.lit(0.0),
        lambda acc, v: acc + v,
    )


def l2_norm(col: Column | str) -> Column:
    """Euclidean length."""
    return F.sqrt(F.aggregate(as_col(col), F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")))


def l2_normalize(col: Column | str) -> Column:
    """Unit-length copy in double; an all-zero vector stays all zero."""
    c = as_col(col)
    n = l2_norm(c)
    return F.when(n == F.lit(0.0), F.transform(c, lambda x: x.cast("double") * F.lit(0.0))).otherwise(
        F.transform(c, lambda x: x.cast("double") / n)
    )


def cosine(a: Column | str, b: Column | str) -> Column:
    """Cosine similarity; 0 when either vector is all zero (no division by zero)."""
    na, nb = l2_norm(a), l2_norm(b)
    return F.when((na == F.lit(0.0)) | (nb == F.lit(0.0)), F.lit(0.0)).otherwise(dot(a, b) / (na * nb))
