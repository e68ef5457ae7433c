"""Association between categorical columns: Pearson chi-square and Cramér's V.

For every pair of columns the contingency counts come from one aggregate over
an exploded (pair, value, value) projection, combined on the map side, so
the shuffle carries only distinct value pairs. Marginals and the statistic
are computed on that small table; the chi-square tail probability is a
vectorised pandas UDF over one row per pair.

chi2 = n (sum O^2 / (R C) - 1), Pearson without continuity correction, which
needs no zero cells; dof = (r - 1)(c - 1); V = sqrt(chi2 / (n (min(r, c) - 1)))
(Cramér, 1946). Rows with a NULL in either column of a pair are dropped for
that pair only.
"""

from __future__ import annotations

import math
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType


def _gamma_series(a: float, x: float) -> float:
    """Regularised lower incomplete gamma P(a, x) by its power series (x < a + 1)."""
    term = 1.0 / a
    total = term
    ap = a
    while term >= total * 1e-17:
        ap += 1.0
        term *= x / ap
        total += term
    return total * math.exp(-x + a * math.log(x) - math.lgamma(a))


def _gamma_continued_fraction(a: float, x: float) -> float:
    """Regularised upper incomplete gamma Q(a, x) by Lentz's continued fraction (x >= a + 1)."""
    tiny = 1e-300
    b = x + 1.0 - a
    c = 1.0 / tiny
    d = 1.0 / b
    h = d
    for i in count(1):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return math.exp(-x + a * math.log(x) - math.lgamma(a)) * h


def chi2_upper_tail(stat: float | None, dof: float | None) -> float | None:
    """P(X >= stat) for X chi-square with ``dof`` degrees of freedom; None when dof is 0."""
    if stat is None or dof is None or (isinstance(stat, float) and math.isnan(stat)) or dof <= 0:
        return None
    a, x = dof / 2.0, max(stat, 0.0) / 2.0
    if x == 0.0:
        return 1.0
    if x < a + 1.0:
        return max(0.0, 1.0 - _gamma_series(a, x))
    return _gamma_continued_fraction(a, x)


@F.pandas_udf(DoubleType())
def chi2_p_value(stat: pd.Series, dof: pd.Series) -> pd.Series:
    """Vectorised chi-square upper tail probability (NULL when dof is 0)."""
    out = [chi2_upper_tail(None if pd.isna(s) else float(s), None if pd.isna(d) else float(d)) for s, d in zip(stat, dof)]
    return pd.Series(np.array([np.nan if v is None else v for v in out], dtype="float64"))


def association_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row per ordered pair (a, b) of ``cols``, diagonal included.

    Columns: a, b, n, r, c, chi2, dof, cramers_v, p_value. Booleans and
    other types become text categories. Only the unordered pairs (with the
    diagonal) are counted; the mirror rows are derived, since the statistic
    is symmetric.
    """
    pairs = [(x, y) for i, x in enumerate(cols) for y in cols[i:]]
    text = {c: F.col(c).cast("string") for c in cols}
    cells = F.array(
        *[F.struct(F.lit(x).alias("a"), F.lit(y).alias("b"), text[x].alias("va"), text[y].alias("vb")) for x, y in pairs]
    )
    exploded = df.select(F.explode(cells).alias("cell")).select("cell.*")
    exploded = exploded.where(F.col("va").isNotNull() & F.col("vb").isNotNull())
    counts = exploded.groupBy("a", "b", "va", "vb").agg(F.count(F.lit(1)).alias("o"))
    # Marginals over the contingency counts (one row per value pair, a small
    # table), as windows rather than self-joins that would rescan the input.
    cells_t = counts.withColumn("rt", F.sum("o").over(Window.partitionBy("a", "b", "va"))).withColumn(
        "ct", F.sum("o").over(Window.partitionBy("a", "b", "vb"))
    )
    terms = cells_t.groupBy("a", "b").agg(
        F.sum(F.col("o").cast("double") * F.col("o").cast("double") / (F.col("rt").cast("double") * F.col("ct").cast("double"))).alias("s"),
        F.sum("o").cast("long").alias("n"),
        F.count_distinct("va").alias("r"),
        F.count_distinct("vb").alias("c"),
    )
    stats = terms.select(
        "a",
        "b",
        "n",
        "r",
        "c",
        (F.col("n").cast("double") * (F.col("s") - F.lit(1.0))).alias("chi2"),
        ((F.col("r") - F.lit(1)) * (F.col("c") - F.lit(1))).cast("long").alias("dof"),
    )
    stats = stats.withColumn(
        "cramers_v",
        F.when(
            F.least("r", "c") >= F.lit(2),
            F.sqrt(F.greatest(F.col("chi2"), F.lit(0.0)) / (F.col("n") * (F.least("r", "c") - F.lit(1)))),
        ),
    )
    stats = stats.withColumn("p_value", F.when(F.col("dof") > F.lit(0), chi2_p_value(F.col("chi2"), F.col("dof").cast("double"))))
    mirrored = stats.where(F.col("a") != F.col("b")).select(
        F.col("b").alias("a"), F.col("a").alias("b"), "n", F.col("c").alias("r"), F.col("r").alias("c"), "chi2", "dof", "cramers_v", "p_value"
    )
    pairs_df = stats.unionByName(mirrored)
    # Pairs whose columns never both hold a value have no cells; list them with n = 0.
    names = df.sparkSession.createDataFrame([(x, y) for x in cols for y in cols], "a string, b string")
    full = names.join(pairs_df, ["a", "b"], "left")
    return full.select(
        "a",
        "b",
        F.coalesce(F.col("n"), F.lit(0).cast("long")).alias("n"),
        F.coalesce(F.col("r"), F.lit(0).cast("long")).alias("r"),
        F.coalesce(F.col("c"), F.lit(0).cast("long")).alias("c"),
        "chi2",
        F.coalesce(F.col("dof"), F.lit(0).cast("long")).alias("dof"),
        "cramers_v",
        "p_value",
    )


def significant_pairs(assoc: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Pairs significant at ``alpha``, each unordered pair once, no column with itself."""
    return assoc.where((F.col("a") < F.col("b")) & (F.col("p_value") < F.lit(alpha)))
