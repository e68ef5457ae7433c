"""Files and folders of any Hadoop file system, handled from the driver: small texts, listings, and moves that overwrite nothing."""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark.sql import SparkSession

# Concurrent renames; each is one round trip to the store.
MOVERS = 16


def file_system(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """The Hadoop file system that holds ``path``, and the path for it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = file_system(spark, path)
    return fs.exists(hpath)


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in a folder, sorted; none if it is missing."""
    fs, hpath = file_system(spark, folder)
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath)) if fs.exists(hpath) else []


def move(spark: SparkSession, source: str, target: str) -> str | None:
    """Move a file or folder and return its new path; None if it isn't there (any more).

    Nothing is overwritten: where ``target`` is taken, a number is added.
    """
    fs, src = file_system(spark, source)
    if not fs.exists(src):
        return None
    free, n = target, 0
    while exists(spark, free):
        n += 1
        free = f"{target}.{n}"
    dst = file_system(spark, free)[1]
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst):
        raise OSError(f"could not move {source} to {free}")
    return free


def move_all(spark: SparkSession, moves: list[tuple[str, str]]) -> None:
    """Make many moves (source, target), several at a time. No two targets may be the same."""
    with ThreadPoolExecutor(max_workers=MOVERS) as pool:
        list(pool.map(lambda m: move(spark, *m), moves))


class Journal:
    """What jobs have finished, as one small file per entry, so that a restarted job knows where to go on.

    An entry is written under another name and renamed, so it is there whole or not at all.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def write(self, kind: str, name: str, entry: dict) -> None:
        path = f"{self.folder}/{kind}/{name}"
        fs, part = file_system(self.spark, f"{path}.part")
        out = fs.create(part, True)
        out.write(bytearray(json.dumps(entry).encode()))
        out.close()
        fs.rename(part, file_system(self.spark, path)[1])

    def read(self, kind: str, name: str) -> dict | None:
        fs, path = file_system(self.spark, f"{self.folder}/{kind}/{name}")
        if not fs.exists(path):
            return None
        stream = self.spark.sparkContext._jvm.java.io.InputStreamReader(fs.open(path), "UTF-8")
        reader = self.spark.sparkContext._jvm.java.io.BufferedReader(stream)
        try:
            return json.loads(reader.readLine())
        finally:
            reader.close()

    def names(self, kind: str) -> list[str]:
        return [n for n in names_in(self.spark, f"{self.folder}/{kind}") if not n.endswith(".part")]
