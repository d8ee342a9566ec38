"""File streams of the log tables."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightlog.schema import LINE_SCHEMA, LOG_TABLES, SOURCE_RANK
from nightlog.sources.tables import LINE_COLUMNS, table_path


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def line_stream(spark: SparkSession, path: str, source_rank: int, max_files: int | None = None) -> DataFrame:
    """A stream of one log table's rows in the canonical stacked layout.

    ``path`` is a folder that receives Parquet files, or a single file; a single
    file is read by streaming its folder with a file-name filter.
    """
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if _is_file(spark, path):
        folder, name = os.path.split(path.rstrip("/"))
        raw = reader.option("pathGlobFilter", name).parquet(folder)
    else:
        raw = reader.parquet(path)
    return raw.select(
        F.lit(source_rank).cast("int").alias("source_rank"),
        "line_id",
        F.col("logged_at").alias("ts"),
        *[c for c in LINE_COLUMNS if c not in ("source_rank", "line_id", "ts")],
    )


def table_sources(base: str) -> dict[int, str]:
    """source_rank -> path of the table in ``base``."""
    return {SOURCE_RANK[t]: table_path(base, t) for t in LOG_TABLES}


def all_line_streams(spark: SparkSession, sources: dict[int, str], max_files: int | None = None) -> DataFrame:
    """The three tables as one stream (union by name; repeats kept)."""
    streams = [line_stream(spark, p, rank, max_files) for rank, p in sorted(sources.items())]
    return reduce(lambda a, b: a.unionByName(b), streams)
