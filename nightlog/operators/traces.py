"""Trace-level summaries: message lists and counts, labels, outcomes and reconciliations.

Unless a function says otherwise, ``lines`` is a stacked log frame (see
``nightlog.sources.tables``) and ``obs`` the observation table with its original
column names. Filters on failed traces are applied before any aggregation, so only
their lines are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightlog.functions.text import mentions_timeout
from nightlog.functions.time import seconds_between
from nightlog.operators.ordering import dense_positions
from nightlog.schema import DATASET, KEY


def _count_if(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


# --- observations ---------------------------------------------------------------


def error_observations(obs: DataFrame) -> DataFrame:
    """Observations whose ERROR is true, with renamed columns."""
    return obs.where(F.col("ERROR")).select(
        *KEY,
        F.col("START").alias("start_ts"),
        F.col("END").alias("end_ts"),
        F.col("TIMEOUT").alias("is_timeout"),
        F.col("Aborted").alias("is_aborted"),
        F.col("TPL_ID").alias("tpl_id"),
        F.col("TEL").alias("tel"),
    )


def outcome_expr() -> Column:
    """'ERROR' if ERROR is true, else 'ABORT' if Aborted is true, else 'STOP'."""
    return (
        F.when(F.coalesce(F.col("ERROR"), F.lit(False)), F.lit("ERROR"))
        .when(F.coalesce(F.col("Aborted"), F.lit(False)), F.lit("ABORT"))
        .otherwise(F.lit("STOP"))
    )


def trace_outcome(obs: DataFrame) -> DataFrame:
    return obs.select(*KEY, outcome_expr().alias("outcome"))


def outcome_counts(obs: DataFrame) -> DataFrame:
    """Rows per non-null value of each outcome flag, per dataset."""
    long = obs.select(*DATASET, "ERROR", "Aborted", "TIMEOUT").unpivot(
        DATASET, ["ERROR", "Aborted", "TIMEOUT"], "flag", "value"
    )
    return long.where(F.col("value").isNotNull()).groupBy(*DATASET, "flag", "value").agg(
        F.count(F.lit(1)).alias("n")
    )


def error_count(obs: DataFrame) -> DataFrame:
    return obs.groupBy(*DATASET).agg(
        _count_if(F.col("ERROR")).alias("n_error"), F.count(F.lit(1)).alias("n_rows")
    )


def template_outcomes(obs: DataFrame) -> DataFrame:
    """Outcome counts, mean duration and error rate per instrument and template."""
    o = obs.select("instrument", F.col("TPL_ID").alias("tpl_id"), "SECONDS", outcome_expr().alias("o"))
    return o.groupBy("instrument", "tpl_id").agg(
        F.count(F.lit(1)).alias("n"),
        _count_if(F.col("o") == "ERROR").alias("n_error"),
        _count_if(F.col("o") == "ABORT").alias("n_abort"),
        _count_if(F.col("o") == "STOP").alias("n_stop"),
        F.avg("SECONDS").alias("mean_seconds"),
        (_count_if(F.col("o") == "ERROR") / F.count(F.lit(1))).alias("error_rate"),
    )


def failed_keys(obs: DataFrame) -> DataFrame:
    return obs.where(F.col("ERROR")).select(*KEY)


# --- message lists and counts -----------------------------------------------------


def _ordered_texts(order_col: str = "line_id") -> Column:
    """The texts of a group in ``order_col`` order; repeats and null texts kept."""
    pairs = F.array_sort(F.collect_list(F.struct(F.col(order_col).alias("o"), F.col("logtext").alias("t"))))
    return F.transform(pairs, lambda x: x["t"])


def trace_logs(inst: DataFrame) -> DataFrame:
    """Per trace, every instrument message in file (line_id) order."""
    return inst.groupBy(*KEY).agg(_ordered_texts().alias("trace_logs"))


def label_traces(inst: DataFrame, obs: DataFrame) -> DataFrame:
    """Message lists with the error flag of the observation with the same key."""
    labels = obs.select(*KEY, F.col("ERROR").alias("is_error"))
    return trace_logs(inst).join(labels, KEY, "left")


def error_traces(inst: DataFrame, obs: DataFrame) -> DataFrame:
    """Message lists of failed traces only (the semi-join runs before the aggregation)."""
    return trace_logs(inst.join(failed_keys(obs), KEY, "left_semi"))


def trace_sizes(inst: DataFrame) -> DataFrame:
    """All and distinct messages per trace; a null text counts as one distinct value."""
    return inst.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n_total"),
        (F.count_distinct("logtext") + F.max(F.when(F.col("logtext").isNull(), 1).otherwise(0))).alias(
            "n_distinct"
        ),
    )


def message_frequencies(lines: DataFrame) -> DataFrame:
    """How often each exact text occurs per trace; null text is a group of its own."""
    return lines.groupBy(*KEY, "logtext").agg(F.count(F.lit(1)).alias("n"))


def failed_trace_messages(inst: DataFrame, obs: DataFrame) -> DataFrame:
    """Message frequencies of the instrument lines of failed traces."""
    return message_frequencies(inst.join(failed_keys(obs), KEY, "left_semi"))


def message_bag_map(inst: DataFrame, obs: DataFrame) -> DataFrame:
    """Per failed trace, a map from each non-null text to its count, and the null count."""
    freq = failed_trace_messages(inst, obs)
    return freq.groupBy(*KEY).agg(
        F.map_from_entries(
            F.collect_list(F.when(F.col("logtext").isNotNull(), F.struct("logtext", "n")))
        ).alias("bag"),
        F.coalesce(F.sum(F.when(F.col("logtext").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("n_null"),
    )


def distinct_traces(inst: DataFrame) -> DataFrame:
    return inst.select(*KEY).distinct()


def trace_ordinal(inst: DataFrame) -> DataFrame:
    """0-based rank of each trace in its dataset by its smallest line_id."""
    first = inst.groupBy(*KEY).agg(F.min("line_id").alias("first_line"))
    ranked = dense_positions(first, DATASET, [F.col("first_line").asc()], name="trace_ordinal")
    return ranked.select(*KEY, "trace_ordinal")


def first_error_trace(inst: DataFrame, obs: DataFrame) -> DataFrame:
    """Per dataset, the failed trace that appears first in the file, with its size and texts.

    The winner is chosen on a per-trace minimum first; only its lines are gathered.
    """
    failed = inst.join(failed_keys(obs), KEY, "left_semi")
    first = failed.groupBy(*KEY).agg(F.min("line_id").alias("first_line"))
    winners = first.groupBy(*DATASET).agg(F.min_by("trace_id", "first_line").alias("trace_id"))
    chosen = failed.join(winners, KEY, "left_semi")
    sizes = chosen.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n_total"),
        (F.count_distinct("logtext") + F.max(F.when(F.col("logtext").isNull(), 1).otherwise(0))).alias(
            "n_distinct"
        ),
        _ordered_texts().alias("trace_logs"),
    )
    return sizes


def reconcile_errors(inst: DataFrame, obs: DataFrame) -> DataFrame:
    """Failed observations beside failed traces with lines, and unmatched records of each side."""
    o = obs.select(*KEY, F.col("ERROR").alias("err"), F.lit(True).alias("in_obs"))
    t = inst.select(*KEY).distinct().withColumn("in_lines", F.lit(True))
    both = o.join(t, KEY, "full")
    in_obs = F.coalesce(F.col("in_obs"), F.lit(False))
    in_lines = F.coalesce(F.col("in_lines"), F.lit(False))
    return both.groupBy(*DATASET).agg(
        _count_if(in_obs & F.col("err")).alias("n_failed_obs"),
        _count_if(in_obs & F.col("err") & in_lines).alias("n_failed_traces"),
        _count_if(in_obs & ~in_lines).alias("n_obs_without_lines"),
        _count_if(in_lines & ~in_obs).alias("n_traces_without_obs"),
    )


def dataset_summary(lines: DataFrame, obs: DataFrame) -> DataFrame:
    """Per dataset: observations by flag, log rows per source and traces with lines."""
    o = obs.groupBy(*DATASET).agg(
        F.count(F.lit(1)).alias("n_obs"),
        _count_if(F.col("ERROR")).alias("n_error"),
        _count_if(F.col("Aborted")).alias("n_aborted"),
        _count_if(F.col("TIMEOUT")).alias("n_timeout"),
    )
    src = F.col("source_rank")
    ln = lines.groupBy(*DATASET).agg(
        _count_if(src == 0).alias("n_inst_lines"),
        _count_if(src == 1).alias("n_subsys_lines"),
        _count_if(src == 2).alias("n_tel_lines"),
        F.count_distinct("trace_id").alias("n_traces_with_lines"),
    )
    counts = ["n_obs", "n_error", "n_aborted", "n_timeout", "n_inst_lines", "n_subsys_lines",
              "n_tel_lines", "n_traces_with_lines"]
    return o.join(ln, DATASET, "full").select(
        *DATASET, *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts]
    )


def timeout_crosscheck(lines: DataFrame, obs: DataFrame) -> DataFrame:
    """Observations' timeout flag against whether any of the trace's lines mentions a timeout."""
    flagged = lines.groupBy(*KEY).agg(F.bool_or(mentions_timeout("logtext")).alias("has_timeout_line"))
    o = obs.where(F.col("TIMEOUT").isNotNull()).select(*KEY, F.col("TIMEOUT").alias("is_timeout"))
    return (
        o.join(flagged, KEY, "left")
        .withColumn("has_timeout_line", F.coalesce("has_timeout_line", F.lit(False)))
        .groupBy(*DATASET, "is_timeout", "has_timeout_line")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def trace_time_bounds_check(lines: DataFrame, obs: DataFrame) -> DataFrame:
    """Recorded start and end of each observation against its first and last logged line."""
    bounds = (
        lines.where(F.col("ts").isNotNull())
        .groupBy(*KEY)
        .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    )
    o = obs.select(*KEY, "START", "END")
    return o.join(bounds, KEY, "inner").select(
        *KEY,
        "first_ts",
        "last_ts",
        seconds_between("START", "first_ts").alias("start_gap_s"),
        seconds_between("last_ts", "END").alias("end_gap_s"),
    )
