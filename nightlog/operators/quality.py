"""Data-quality and operations reports over the log tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightlog.functions.time import epoch_seconds, seconds_between
from nightlog.operators.scans import Scan, find_hot, run_split
from nightlog.schema import DATASET, KEY, RECORD

# Chunks of a hot group: blocks of record numbers, or seconds of log time.
LINE_CHUNK = 1 << 16
KEYWORD_CHUNK_S = 60


def _count_if(cond):
    return F.count_if(F.coalesce(cond, F.lit(False)))


def duplicate_line_report(lines: DataFrame) -> DataFrame:
    """Records (source, line_id) that occur on more than one row."""
    return (
        lines.groupBy(*RECORD)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def distinct_records(lines: DataFrame) -> DataFrame:
    """One row per record; copies are identical, so any one stands for all."""
    return lines.dropDuplicates(RECORD)


def late_line_report(lines: DataFrame, threshold_s: float = 600.0, hot_rows: int | None = None) -> DataFrame:
    """Records logged more than ``threshold_s`` before some earlier-numbered record of the
    same table and trace, i.e. written to the file late."""
    raw = lines.select(*RECORD, *KEY, "ts")
    recs = distinct_records(raw)
    group = ["source_rank", *KEY]
    # Copies only make a group larger, so the groups that are hot before removing
    # copies include every group hot after it: counting them on the raw rows is a
    # partial aggregation and spares a second de-duplication shuffle.
    hot = find_hot(raw, group, hot_rows)

    def build(df: DataFrame, hot: bool) -> DataFrame:
        chunk = F.floor(F.col("line_id") / LINE_CHUNK) if hot else None
        scan = Scan(group, [F.col("line_id")], F.struct("line_id"), chunk)
        return scan.max_before(scan.with_chunk(df), "ts", "_prior_max")

    late = run_split(recs, group, build, hot_rows, hot)
    late = late.withColumn("lateness_s", seconds_between(F.col("ts"), F.col("_prior_max")))
    return late.where(F.col("ts").isNotNull() & (F.col("lateness_s") > threshold_s)).select(
        *RECORD, *KEY, "ts", "lateness_s"
    )


def log_quality_report(lines: DataFrame, threshold_s: float = 600.0) -> DataFrame:
    """Per source and dataset: rows, repeats, missing time or text, and late records."""
    base = lines.groupBy("source_rank", *DATASET).agg(
        F.count(F.lit(1)).alias("n_rows"),
        (F.count(F.lit(1)) - F.count_distinct("line_id")).alias("n_repeats"),
        _count_if(F.col("ts").isNull()).alias("n_null_ts"),
        _count_if(F.col("logtext").isNull()).alias("n_null_text"),
    )
    late = late_line_report(lines, threshold_s).groupBy("source_rank", *DATASET).agg(
        F.count(F.lit(1)).alias("n_late")
    )
    return base.join(late, ["source_rank", *DATASET], "left").withColumn(
        "n_late", F.coalesce("n_late", F.lit(0)).cast("bigint")
    )


def process_inventory(lines: DataFrame) -> DataFrame:
    """Processes that wrote lines, with line and trace counts and active time span."""
    return lines.groupBy("source_rank", "system", "hostname", "procname", "procid").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct(*KEY).alias("n_traces"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def system_error_rates(lines: DataFrame) -> DataFrame:
    """Lines, errors and warnings per system and calendar day of the stored time."""
    ok = lines.where(F.col("system").isNotNull() & F.col("ts").isNotNull())
    g = ok.groupBy("system", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        _count_if(F.col("logtype") == "ERR").alias("n_err"),
        _count_if(F.col("logtype") == "WARNING").alias("n_warn"),
    )
    return g.withColumn("err_rate", F.col("n_err") / F.col("n_lines"))


def first_error_line(lines: DataFrame) -> DataFrame:
    """Per trace with ERR lines: the first one in timeline order and its delay after the
    trace's first logged line. One aggregation: the minimum over error lines and the
    trace's earliest time are computed together with map-side partial aggregation."""
    is_err = F.col("logtype") == "ERR"
    order_key = F.struct(
        F.col("ts").isNull().alias("no_ts"), F.col("ts"), F.col("source_rank"), F.col("line_id")
    )
    row = F.struct("ts", "source_rank", "line_id", "system", "logtext")
    g = lines.groupBy(*KEY).agg(
        F.min("ts").alias("_start"),
        F.min_by(row, F.when(is_err, order_key)).alias("_first"),
    )
    g = g.where(F.col("_first").isNotNull())
    return g.select(
        *KEY,
        F.col("_first.ts").alias("ts"),
        F.col("_first.source_rank").alias("source_rank"),
        F.col("_first.line_id").alias("line_id"),
        F.col("_first.system").alias("system"),
        F.col("_first.logtext").alias("logtext"),
        seconds_between(F.col("_start"), F.col("_first.ts")).alias("secs_from_start"),
    )


def keyword_latest_values(lines: DataFrame, hot_rows: int | None = None) -> DataFrame:
    """Per trace and keyword: the last value and time, how often it was set and changed."""
    ev = lines.where(
        (F.col("logtype") == "FEVT")
        & F.col("keywname").isNotNull()
        & (F.col("keywname") != "")
        & F.col("ts").isNotNull()
    ).select(*RECORD, *KEY, "ts", "keywname", "keywvalue")
    group = [*KEY, "keywname"]
    hot = find_hot(ev, group, hot_rows)  # on the rows with copies: see late_line_report
    ev = distinct_records(ev)
    order = [F.col("ts"), F.col("source_rank"), F.col("line_id")]
    key = F.struct("ts", "source_rank", "line_id")

    def build(df: DataFrame, hot: bool) -> DataFrame:
        chunk = F.floor(epoch_seconds("ts") / KEYWORD_CHUNK_S) if hot else None
        scan = Scan(group, order, key, chunk)
        return scan.previous(scan.with_chunk(df), ["keywvalue", "line_id"])

    ev = run_split(ev, group, build, hot_rows, hot)
    changed = (
        F.when(F.col("_prev_line_id").isNull(), F.lit(0))
        .when(F.col("_prev_keywvalue").eqNullSafe(F.col("keywvalue")), 0)
        .otherwise(1)
    )
    ev = ev.withColumn("_changed", changed)
    return ev.groupBy(*group).agg(
        F.max_by("keywvalue", key).alias("last_value"),
        F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("n_updates"),
        F.sum("_changed").cast("bigint").alias("n_changes"),
    )


def quarantine_reason():
    """The first failing check of a line: no time, no system, or no text."""
    return (
        F.when(F.col("ts").isNull(), F.lit("null_ts"))
        .when(F.col("system").isNull(), F.lit("null_system"))
        .when(F.col("logtext").isNull(), F.lit("null_text"))
    )


def split_bad_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(passing rows unchanged, failing rows with the first failing reason)."""
    tagged = lines.withColumn("reason", quarantine_reason())
    good = tagged.where(F.col("reason").isNull()).drop("reason")
    bad = tagged.where(F.col("reason").isNotNull())
    return good, bad
