"""Raw CSV landing files whose headers disagree, parsed inside the JVM.

A CSV drop may put columns in any order, spell headers differently, lack some
columns or add others. Spark's CSV reader binds columns by position (one
header for the whole scan), so a multi-file read silently swaps reordered
columns. Here each file is parsed on its own with its own header:

1. the file text is split into records with a regular expression that treats
   quoted fields (commas, line breaks, doubled quotes) as atoms;
2. every record is split into fields the same way and unquoted;
3. header names become lower snake case and values are looked up by name.

Everything is built from ``regexp_extract_all``, ``transform`` and
``posexplode``, so it runs in the JVM with no Python worker. Possessive
quantifiers keep the regular expressions linear (no deep backtracking on long
narratives). A file is parsed by one task, as any multi-line CSV must be.
"""

from __future__ import annotations

import csv as csv_module
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordlake.functions.common import as_col

# Concurrent header-line reads when grouping files by header layout.
HEADER_READERS = 16

# One quoted field: quotes inside are doubled.
_QUOTED = r'"(?:[^"]++|"")*+"'
# One CSV record: fields separated by commas, ending at a line break outside quotes.
_RECORD = rf'(?:{_QUOTED}|[^,\r\n]*+)(?:,(?:{_QUOTED}|[^,\r\n]*+))*+'
# One field of a record, with the comma before it. Records get a leading
# comma, so every field match consumes at least that comma: a zero-length
# match would make the matcher step over the next separator.
_FIELD = rf',({_QUOTED}|[^,]*+)'


def conform_name(col: Column | str) -> Column:
    """Header text to lower snake case: runs of characters other than a-z, 0-9 become '_'."""
    low = F.regexp_replace(F.lower(as_col(col)), r"[^a-z0-9]+", "_")
    return F.regexp_replace(low, r"^_+|_+$", "")


def conform_name_text(name: str) -> str:
    """The same rule as ``conform_name``, for a Python string."""
    import re

    return re.sub(r"^_+|_+$", "", re.sub(r"[^a-z0-9]+", "_", name.lower()))


def csv_records(content: Column | str) -> Column:
    """Array of the non-blank records of a CSV text (header first)."""
    return F.filter(F.regexp_extract_all(as_col(content), F.lit(_RECORD), 0), lambda r: r != F.lit(""))


def _unquote(field: Column) -> Column:
    inner = F.regexp_replace(F.substring(field, F.lit(2), F.length(field) - F.lit(2)), '""', '"')
    value = F.when(field.startswith('"') & (F.length(field) >= F.lit(2)) & field.endswith('"'), inner).otherwise(field)
    return F.when(value == F.lit(""), F.lit(None).cast("string")).otherwise(value)


def csv_fields(record: Column | str) -> Column:
    """Array of the values of one record; quotes removed, empty fields NULL."""
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), as_col(record)), F.lit(_FIELD), 1), _unquote)


def parse_csv_content(files: DataFrame, columns: list[str], content: str = "content", keep: list[str] | None = None) -> DataFrame:
    """One row per CSV record of each file, with ``columns`` matched by header name.

    ``files`` has one row per file with its whole text in ``content``; the
    ``keep`` columns (file name, landing time) are copied onto every record.
    A column a file lacks is NULL; an empty field is NULL; other values are
    kept exactly, spaces included. Header-only files give no rows; two headers
    that conform to one name are an error. Values
    are never typed here: type after the union, with ``try_*`` functions.
    """
    keep = [c for c in (keep or []) if c != content]
    recs = csv_records(content)
    header = F.transform(csv_fields(F.try_element_at(recs, F.lit(1))), lambda h: conform_name(h))
    collide = F.raise_error(F.concat(F.lit("column names collide after conforming: "), F.array_join(header, ", "))).cast("array<string>")
    header = F.when(F.size(F.array_distinct(header)) < F.size(header), collide).otherwise(header)
    positions = [F.array_position(F.col("_header"), F.lit(name)).cast("int").alias(f"_pos_{i}") for i, name in enumerate(columns)]
    per_file = files.select(*keep, recs.alias("_recs"), header.alias("_header"))
    per_file = per_file.select(
        *keep,
        *positions,
        F.slice(F.col("_recs"), 2, F.greatest(F.size("_recs") - F.lit(1), F.lit(0))).alias("_data"),
    )
    rows = per_file.select(*keep, *[f"_pos_{i}" for i in range(len(columns))], F.posexplode("_data").alias("_line", "_record"))
    rows = rows.select(*keep, *[f"_pos_{i}" for i in range(len(columns))], "_line", csv_fields("_record").alias("_values"))
    values = [
        F.when(F.col(f"_pos_{i}") > F.lit(0), F.try_element_at(F.col("_values"), F.col(f"_pos_{i}"))).alias(name)
        for i, name in enumerate(columns)
    ]
    return rows.select(*keep, *values)


def scan_landing(spark: SparkSession, landing_dir: str, glob: str = "*.csv") -> DataFrame:
    """Files of a landing folder as ``(file_name, landed_at, content)`` rows.

    Only names matching ``glob`` are read (unfinished ``.part`` or ``.tmp``
    files and other formats are skipped); ``landed_at`` is the file's
    modification time. An empty folder gives no rows.
    """
    raw = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(landing_dir)
    )
    return raw.select(
        F.regexp_extract("path", r"([^/]+)$", 1).alias("file_name"),
        F.col("modificationTime").alias("landed_at"),
        F.col("content").cast("string").alias("content"),
    )


def read_csv(spark: SparkSession, landing_dir: str, columns: list[str], glob: str = "*.csv") -> DataFrame:
    """Read every matching CSV file of a folder by its own header, as text columns."""
    return parse_csv_content(scan_landing(spark, landing_dir, glob), columns, keep=["file_name", "landed_at"])


def list_files(spark: SparkSession, landing_dir: str, glob: str = "*.csv") -> list[str]:
    """Paths of the files under a folder whose names match ``glob`` (file metadata only)."""
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(landing_dir)
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(base):
        return []
    pattern = jvm.org.apache.hadoop.fs.GlobPattern.compile(glob)
    out, pending = [], [base]
    while pending:
        for status in fs.listStatus(pending.pop()):
            path = status.getPath()
            if status.isDirectory():
                pending.append(path)
            elif pattern.matcher(path.getName()).matches():
                out.append(path.toString())
    return out


def _header_line(spark: SparkSession, path: str) -> str | None:
    """The first line of one file, read through the Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    stream = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(hpath)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    try:
        first = reader.readLine()
    finally:
        reader.close()
    return None if first is None else first.lstrip("\ufeff")


def read_csv_files_by_layout(
    spark: SparkSession, paths: list[str], columns: list[str], landed_at: Callable[[Column, Column], Column] = lambda path, modified: modified
) -> DataFrame | None:
    """Read CSV files with Spark's CSV scan, one scan per header layout.

    Files are grouped by their header line (only that line of each file is
    read on the driver); each group is one ``spark.read.csv(multiLine=True)``
    scan with an all-text schema in that layout's column order, renamed to
    lower snake case, so columns are bound by name across groups. No file is
    ever held as a single row, so files of any size stream through. Output:
    ``file_name``, ``landed_at`` (made from the path and the modification time,
    by default the latter) and ``columns`` as text, NULL where a file lacks a
    column or a field is empty. None without files.
    """
    layouts: dict[tuple[str, ...], list[str]] = {}
    # Header lines are small reads; a thread pool overlaps their round trips.
    with ThreadPoolExecutor(max_workers=HEADER_READERS) as pool:
        headers = list(pool.map(lambda p: _header_line(spark, p), paths))
    for path, header in zip(paths, headers):
        if header is None:
            continue
        names = tuple(conform_name_text(h) for h in next(csv_module.reader([header])))
        layouts.setdefault(names, []).append(path)
    parts = []
    for names, group in layouts.items():
        if len(set(names)) != len(names):
            raise ValueError(f"column names collide after conforming: {names}")
        schema = ", ".join(f"`_c{i}` string" for i in range(len(names)))
        scan = (
            spark.read.schema(schema)
            .option("header", "true")
            .option("multiLine", "true")
            .option("escape", '"')
            .option("mode", "PERMISSIVE")
            .csv(group)
        )
        scan = scan.select(
            F.col("_metadata.file_name").alias("file_name"),
            landed_at(F.col("_metadata.file_path"), F.col("_metadata.file_modification_time")).alias("landed_at"),
            *[F.col(f"_c{i}").alias(n) for i, n in enumerate(names)],
        )
        parts.append(
            scan.select(
                "file_name",
                "landed_at",
                *[
                    (F.when(F.col(c) != F.lit(""), F.col(c)) if c in names else F.lit(None).cast("string")).alias(c)
                    for c in columns
                ],
            )
        )
    if not parts:
        return None
    return reduce(lambda a, b: a.unionByName(b), parts)


def read_csv_by_layout(spark: SparkSession, landing_dir: str, columns: list[str], glob: str = "*.csv") -> DataFrame | None:
    """``read_csv_files_by_layout`` over every matching file of a folder (recursively)."""
    return read_csv_files_by_layout(spark, list_files(spark, landing_dir, glob), columns)


def conform_columns(df: DataFrame) -> DataFrame:
    """Rename a table's columns to lower snake case; two names that conform alike are an error."""
    names = [conform_name_text(c) for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"column names collide after conforming: {df.columns}")
    return df.toDF(*names)


def union_conformed(dfs: list[DataFrame]) -> DataFrame:
    """Merge tables whose column names disagree in spelling, order or presence.

    Names are conformed to lower snake case; two names that conform to the
    same name in one table are an error; columns missing from a table are NULL.
    """
    renamed = [conform_columns(df) for df in dfs]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), renamed)
