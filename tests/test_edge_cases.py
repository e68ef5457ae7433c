"""Edge cases of the building blocks, on small rows built here.

Contacts, names and messages below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from recordlake.functions import clean_text, parse_date, pseudonymize, redact, yes_no
from recordlake.operators.association import association_matrix, chi2_upper_tail
from recordlake.operators.entities import collection_schema, extract_entities
from recordlake.operators.profile import histogram
from recordlake.operators.records import keep_first
from recordlake.plans.complaints import RAW_COLUMNS, commit, validate
from recordlake.sources.landing import parse_csv_content, union_conformed
from recordlake.sources.tables import read_table


def test_csv_quoted_newline_doubled_quotes_and_zip(spark):
    content = 'Complaint ID,ZIP code,Consumer Message\r\n7,02134,"line one\r\nsaid ""hi"", then left"\n8,,x\n'
    files = spark.createDataFrame([("a.csv", content)], "file_name string, content string")
    rows = parse_csv_content(files, ["complaint_id", "zip_code", "consumer_message", "state"], keep=["file_name"]).collect()
    assert [(r.complaint_id, r.zip_code, r.consumer_message, r.state) for r in rows] == [
        ("7", "02134", 'line one\r\nsaid "hi", then left', None),
        ("8", None, "x", None),
    ]


def test_csv_header_only_and_no_final_newline(spark):
    files = spark.createDataFrame([("h.csv", "a,b"), ("n.csv", "a,b\n1,2")], "file_name string, content string")
    rows = parse_csv_content(files, ["a", "b"], keep=["file_name"]).collect()
    assert [(r.file_name, r.a, r.b) for r in rows] == [("n.csv", "1", "2")]


def test_union_conformed_aligns_by_name(spark):
    a = spark.createDataFrame([("1", "x")], "`Complaint ID` string, `Sub-product` string")
    b = spark.createDataFrame([("y", "2", "c")], "sub_product string, complaint_id string, company string")
    rows = union_conformed([a, b]).orderBy("complaint_id").collect()
    assert [(r.complaint_id, r.sub_product, r.company) for r in rows] == [("1", "x", None), ("2", "y", "c")]


def test_union_conformed_rejects_collisions(spark):
    a = spark.createDataFrame([("1", "2")], "`Zip Code` string, zip_code string")
    with pytest.raises(ValueError):
        union_conformed([a])


def test_pseudonymize_null_and_text_of_numbers(spark):
    df = spark.createDataFrame([(None, 7, "7"), (" 7", 7, "7")], "a string, n int, s string")
    rows = df.select(pseudonymize("a", "k").alias("a"), pseudonymize("n", "k").alias("n"), pseudonymize("s", "k").alias("s")).collect()
    assert rows[0].a is None
    assert rows[0].n == rows[0].s and len(rows[0].n) == 12
    assert rows[1].a != rows[1].s


def test_redact_removes_whole_contacts(spark):
    df = spark.createDataFrame(
        [("write to u7@example.com now",), ("see https://example.com/a1 or www.example.org",), ("in TX on XX/XX/2020",), (None,), ("",)],
        "m string",
    )
    got = [r.m for r in df.select(redact("m").alias("m")).collect()]
    assert got[0] == "write to   now"
    assert "example" not in got[1] and "http" not in got[1]
    assert got[2] == "in T  on  / / "
    assert got[3] is None and got[4] == ""


def test_yes_no_words(spark):
    df = spark.createDataFrame([("YES",), ("No",), (" yes",), ("y",), (None,), ("N/A",)], "w string")
    assert [r.b for r in df.select(yes_no("w").alias("b")).collect()] == [True, False, None, None, None, None]


def test_parse_date_shapes(spark):
    df = spark.createDataFrame([("09/02/2020",), ("9/2/2020",), ("2/30/2020",), ("9/12/20",), ("",), ("2024-03-05",), (" 9/2/2020",), ("13/1/2024",)], "t string")
    got = [r.d for r in df.select(parse_date("t").alias("d")).collect()]
    assert got == [dt.date(2020, 9, 2), dt.date(2020, 9, 2), None, None, None, None, None, None]


def test_clean_text_lowers_each_character_alone(spark):
    df = spark.createDataFrame([("\u039f\u0394\u039f\u03a3",), ("\u0130stanbul",)], "t string").select(clean_text("t").alias("c"))
    assert [r.c for r in df.collect()] == ["\u03bf\u03b4\u03bf\u03c3", "istanbul"]
    assert df.select(clean_text("c")).collect() == df.collect()


def test_clean_text_keeps_accents(spark):
    df = spark.createDataFrame([("Été  Straße_x",), ("!!!",), (None,)], "t string")
    got = [r.c for r in df.select(clean_text("t").alias("c")).collect()]
    assert got == ["été straße x", "", None]
    again = spark.createDataFrame([(g,) for g in got], "t string").select(clean_text("t").alias("c")).collect()
    assert [r.c for r in again] == got


def _raw_row(**kw):
    base = {c: None for c in RAW_COLUMNS}
    base.update(kw)
    return tuple(base[c] for c in RAW_COLUMNS)


RAW_SCHEMA = ", ".join(
    f"{c} {'timestamp' if c in ('landed_at', 'ingested_at') else 'boolean' if c == 'tags_trusted_labels' else 'string'}" for c in RAW_COLUMNS
)


def test_validate_prefers_older_valid_row(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    rows = [
        _raw_row(drop_file="a.csv", complaint_id="c1", consumer_message="old text", ingested_at=t1),
        _raw_row(drop_file="b.csv", complaint_id="c1", consumer_message="", ingested_at=t2),
        _raw_row(drop_file="b.csv", complaint_id=None, consumer_message="no id", ingested_at=t2),
        _raw_row(drop_file="b.csv", complaint_id="c2", consumer_message="   ", ingested_at=t2),
    ]
    got = {r.complaint_id: r.consumer_message for r in validate(spark.createDataFrame(rows, RAW_SCHEMA)).collect()}
    assert got == {"c1": "old text", "c2": "   "}


def test_keep_first_is_independent_of_order_and_partitioning(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [(f"k{i % 3}", t, f"v{(i * 7) % 10}") for i in range(30)]
    df = spark.createDataFrame(rows, "k string, t timestamp, v string")
    from recordlake.functions import desc_time

    a = sorted(tuple(r) for r in keep_first(df, ["k"], desc_time("t"), ["v"]).collect())
    b = sorted(tuple(r) for r in keep_first(df.repartition(7).orderBy(F.rand(3)), ["k"], desc_time("t"), ["v"]).collect())
    assert a == b
    assert all(r[2] == "v0" for r in a)


def test_commit_missing_target_rerun_and_correction(spark, scratch):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    refined_schema = RAW_SCHEMA + ", text_cleaned string"
    first = spark.createDataFrame([_raw_row(drop_file="a.csv", landed_at=t1, complaint_id="c1", consumer_message="v1", ingested_at=t1) + ("v1",)], refined_schema)
    path = f"{scratch}/pool.parquet"
    assert read_table(spark, path) is None
    delta = commit(first, read_table(spark, path))
    delta.write.mode("append").parquet(path)
    assert spark.read.parquet(path).count() == 1
    again = commit(first, spark.read.parquet(path))
    assert again.count() == 0
    corrected = spark.createDataFrame([_raw_row(drop_file="b.csv", landed_at=t2, complaint_id="c1", consumer_message="v2", ingested_at=t2) + ("v2",)], refined_schema)
    assert commit(corrected, spark.read.parquet(path)).count() == 0
    assert spark.read.parquet(path).first().consumer_message == "v1"


def test_entity_recurs_across_batches(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    schema = "complaint_id string, via string, date_received date, ingested_at timestamp"
    b1 = spark.createDataFrame([("c1", "Web", None, t1)], schema)
    stored = extract_entities(b1, ["via"])
    existing = spark.createDataFrame(stored.collect(), collection_schema(["via"]))
    assert [(r.complaint_id, r.via) for r in stored.collect()] == [("c1", "Web")]
    # Same entity, new id: stored again (collections exclude ids, not entities).
    b2 = spark.createDataFrame([("c2", "Web", None, t2)], schema)
    assert [(r.complaint_id, r.via, r.month) for r in extract_entities(b2, ["via"], existing).collect()] == [("c2", "Web", 2)]
    # Same id as stored, even tied with another row: the newest (least id on ties) is c1, already stored.
    b3 = spark.createDataFrame([("c2", "Web", None, t2), ("c1", "Web", None, t2)], schema)
    assert extract_entities(b3, ["via"], existing).collect() == []


def test_association_hand_worked_tables(spark):
    perfect = [("x", "p")] * 10 + [("y", "q")] * 10
    flat = [("x", "p")] * 5 + [("x", "q")] * 5 + [("y", "p")] * 5 + [("y", "q")] * 5
    for rows, chi2, v in ((perfect, 20.0, 1.0), (flat, 0.0, 0.0)):
        df = spark.createDataFrame(rows, "a string, b string")
        r = [x for x in association_matrix(df, ["a", "b"]).collect() if (x.a, x.b) == ("a", "b")][0]
        assert math.isclose(r.chi2, chi2, abs_tol=1e-9) and math.isclose(r.cramers_v, v, abs_tol=1e-9)
        assert r.dof == 1 and r.n == 20


def test_chi2_tail_matches_known_values():
    # Upper tail of chi-square: P(X >= 3.841459) with 1 dof is 0.05; P(X >= 18.307038) with 10 dof is 0.05.
    assert math.isclose(chi2_upper_tail(3.841458820694124, 1), 0.05, abs_tol=1e-9)
    assert math.isclose(chi2_upper_tail(18.307038053275146, 10), 0.05, abs_tol=1e-9)
    assert math.isclose(chi2_upper_tail(2.0, 2), math.exp(-1.0), abs_tol=1e-12)
    assert chi2_upper_tail(1.0, 0) is None


def test_histogram_maximum_and_constant(spark):
    df = spark.createDataFrame([(float(v),) for v in [0, 1, 2, 10]], "x double")
    rows = histogram(df, "x", 20).collect()
    assert len(rows) == 20 and rows[-1].n == 1 and sum(r.n for r in rows) == 4
    const = histogram(spark.createDataFrame([(3.0,), (3.0,), (None,)], "x double"), "x", 20).collect()
    assert [(r.bin, r.lower, r.upper, r.n) for r in const] == [(1, 3.0, 3.0, 2)]
    empty = histogram(spark.createDataFrame([(None,)], "x double"), "x", 20).collect()
    assert empty == []


def test_keep_latest_stamp_distinct_keys_and_conform(spark):
    from recordlake.operators.records import distinct_keys, keep_latest, stamp
    from recordlake.sources.landing import conform_columns

    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    df = spark.createDataFrame([("k", t1, "old"), ("k", t2, "new"), ("k", None, "none"), (None, t1, "n")], "k string, t timestamp, v string")
    got = {r.k: r.v for r in keep_latest(df, "k", "t").collect()}
    assert got == {"k": "new", None: "n"}
    stamped = stamp(df, "at", dt.datetime(2024, 5, 1)).select("at").distinct().collect()
    assert [r.at for r in stamped] == [dt.datetime(2024, 5, 1)]
    assert stamp(df, "now").select("now").distinct().count() == 1
    assert distinct_keys(df, ["k"]).count() == 2
    assert conform_columns(spark.createDataFrame([(1,)], "`Timely response?` int")).columns == ["timely_response"]


def test_cluster_purity_brute_force(spark):
    from recordlake.operators.clustering import cluster_purity

    rows = [(0, "a", True), (0, "a", True), (0, "b", True), (0, "c", False), (1, "b", True), (1, "a", True), (2, None, True), (2, "z", None)]
    df = spark.createDataFrame(rows, "cluster int, label string, trusted boolean")
    got = [(r.cluster, r.n, r.top_label, r.top_n, round(r.purity, 6)) for r in cluster_purity(df, "label", "cluster", "trusted").collect()]
    # Cluster 1 ties a/b at one row each: the least label wins; cluster 2 has no trusted labelled row.
    assert got == [(0, 3, "a", 2, round(2 / 3, 6)), (1, 2, "a", 1, 0.5)]
