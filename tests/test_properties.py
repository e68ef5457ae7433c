"""Property tests: results do not depend on partitioning, commits are idempotent, shares sum to one."""

from __future__ import annotations

import csv
import datetime as dt
import io

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from recordlake.functions import desc_time
from recordlake.operators.profile import count_by, row_shares
from recordlake.operators.records import keep_first, new_rows
from recordlake.sources.landing import parse_csv_content

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

keys = st.sampled_from(["a", "b", "c", None])
texts = st.one_of(st.none(), st.text(alphabet="xyzXÉ ,\"\n", max_size=6))
times = st.sampled_from([dt.datetime(2024, 1, d) for d in (1, 2, 3)] + [None])
rows = st.lists(st.tuples(keys, times, texts), min_size=1, max_size=25)


@SETTINGS
@given(data=rows, parts=st.integers(min_value=1, max_value=6))
def test_keep_first_ignores_partitioning(spark, data, parts):
    df = spark.createDataFrame(data, "k string, t timestamp, v string")
    base = sorted(map(tuple, keep_first(df, ["k"], desc_time("t"), ["v"]).collect()), key=str)
    shuffled = df.repartition(parts).orderBy(F.rand(parts))
    again = sorted(map(tuple, keep_first(shuffled, ["k"], desc_time("t"), ["v"]).collect()), key=str)
    assert base == again
    assert len(base) == len({r[0] for r in data})


@SETTINGS
@given(data=rows)
def test_new_rows_twice_adds_nothing(spark, data):
    staged = spark.createDataFrame(data, "k string, t timestamp, v string").where(F.col("k").isNotNull())
    staged = keep_first(staged, ["k"], desc_time("t"), ["v"])
    first = new_rows(staged, None, "k")
    committed = spark.createDataFrame(first.collect(), staged.schema)
    assert new_rows(staged, committed, "k").count() == 0


@SETTINGS
@given(data=rows)
def test_shares_sum_to_one(spark, data):
    df = spark.createDataFrame(data, "k string, t timestamp, v string")
    shares = row_shares(count_by(df, ["k", "v"]), "k").collect()
    totals = {}
    for r in shares:
        totals[r.k] = totals.get(r.k, 0.0) + r.share
    assert all(abs(v - 1.0) < 1e-9 for v in totals.values())


cells = st.one_of(st.none(), st.text(alphabet='ab ,"\r\nÉ', min_size=1, max_size=5))


@SETTINGS
@given(records=st.lists(st.tuples(cells, cells, cells), min_size=0, max_size=6), crlf=st.booleans(), final_newline=st.booleans())
def test_csv_round_trip(spark, records, crlf, final_newline):
    buf = io.StringIO(newline="")
    writer = csv.writer(buf, lineterminator="\r\n" if crlf else "\n", quoting=csv.QUOTE_MINIMAL)
    writer.writerow(["First Col", "second-col", "THIRD col"])
    for r in records:
        writer.writerow(["" if v is None else v for v in r])
    text = buf.getvalue()
    if not final_newline and text.endswith("\n"):
        text = text[:-2] if text.endswith("\r\n") else text[:-1]
    files = spark.createDataFrame([("f.csv", text)], "file_name string, content string")
    got = [(r.first_col, r.second_col, r.third_col) for r in parse_csv_content(files, ["first_col", "second_col", "third_col"]).collect()]
    # Every written record is a line of its own (three fields always leave two
    # commas), and empty fields read back as NULL.
    want = [tuple(None if v in (None, "") else v for v in r) for r in records]
    assert got == want
