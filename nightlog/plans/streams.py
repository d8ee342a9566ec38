"""Streaming jobs over the tables in ``base``, run to the end of the available input.

Each job is started twice on the same checkpoint: the second start is a restart
that finds nothing new, which is how a stopped job resumes in production.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nightlog.operators.commands import load_rules
from nightlog.session import new_run_dir
from nightlog.sources.tables import read_all_lines, read_rules
from nightlog.streaming import jobs as sj
from nightlog.streaming.sources import table_sources


def _run_twice(start) -> None:
    for _ in range(2):
        q = start()
        q.awaitTermination()


def stream_ingest_restart(spark: SparkSession, base: str) -> DataFrame:
    run = new_run_dir(spark, "stream_ingest")
    src = table_sources(base)
    _run_twice(lambda: sj.run_ingest(spark, src, run + "/store", run + "/checkpoint"))
    like = read_all_lines(spark, base).select(*sj.INGEST_COLUMNS)
    return sj.read_ingested(spark, run + "/store", like)


def stream_dedup_lines(spark: SparkSession, base: str) -> DataFrame:
    run = new_run_dir(spark, "stream_dedup")
    src = table_sources(base)
    _run_twice(lambda: sj.run_dedup(spark, src, run + "/lines", run + "/checkpoint"))
    like = read_all_lines(spark, base).select(*sj.DEDUP_COLUMNS)
    return spark.read.schema(like.schema).parquet(run + "/lines").select(*sj.DEDUP_COLUMNS)


def stream_error_windows(spark: SparkSession, base: str) -> DataFrame:
    run = new_run_dir(spark, "stream_error_windows")
    src = table_sources(base)
    _run_twice(lambda: sj.run_error_windows(spark, src, run + "/windows", run + "/checkpoint"))
    return sj.read_error_windows(spark, run + "/windows")


def stream_trace_status(spark: SparkSession, base: str) -> DataFrame:
    run = new_run_dir(spark, "stream_trace_status")
    src = table_sources(base)
    _run_twice(lambda: sj.run_trace_status(spark, src, run + "/status", run + "/checkpoint"))
    return sj.read_trace_status(spark, run + "/status")


def stream_command_exchanges(spark: SparkSession, base: str) -> DataFrame:
    run = new_run_dir(spark, "stream_exchanges")
    src = table_sources(base)
    rules = load_rules(read_rules(spark, base))
    _run_twice(lambda: sj.run_command_exchanges(spark, src, rules, run + "/tables", run + "/checkpoint"))
    return sj.read_command_exchanges(spark, run + "/tables")
