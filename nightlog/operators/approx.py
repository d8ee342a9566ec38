"""Cheap estimates with stated error bounds: distinct counts, heavy hitters, quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightlog.operators.text import event_text
from nightlog.schema import DATASET

# log2 of the HyperLogLog sketch's register count: 2^14 registers give a relative
# standard error of about 1.04 / 2^7 = 0.8 %, so a 5 % bound is six errors.
DISTINCT_LG_K = 14
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 1000
# Texts counted per dataset in each frequent-items summary. A count is off by at most
# 3.5 / TRACKED_ITEMS of the dataset's rows, which is 0.035 %.
TRACKED_ITEMS = 10_000


def approx_distinct_events(lines: DataFrame, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Estimated distinct event strings per dataset, before and after digit removal.

    Each task builds one HyperLogLog sketch per dataset and column (a compact binary
    value of a few kilobytes, exact while a dataset has few distinct values); the
    shuffle carries only sketches, which are merged per dataset. Unlike
    ``approx_count_distinct`` at the same error, whose buffer is thousands of fixed
    fields, the sketches keep the partial aggregation small and fast."""
    ev = event_text(lines)
    return ev.groupBy(*DATASET).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("event", lg_k)).cast("double").alias("n_events"),
        F.hll_sketch_estimate(F.hll_sketch_agg("tokenized", lg_k)).cast("double").alias("n_tokenized"),
    )


def approx_top_messages(lines: DataFrame, k: int = 20, tracked: int = TRACKED_ITEMS) -> DataFrame:
    """Estimated ``k`` most frequent texts per dataset.

    Each task keeps one summary of at most ``tracked`` texts per dataset, and the shuffle
    carries only summaries, which are merged per dataset whatever the data volume.
    """
    msgs = lines.where(F.col("logtext").isNotNull())
    top = F.expr(f"approx_top_k(logtext, {int(k)}, {int(tracked)})")
    return msgs.groupBy(*DATASET).agg(top.alias("top")).select(*DATASET, F.inline("top")).toDF(*DATASET, "logtext", "n")


def approx_reply_latency_quantiles(exchanges: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Estimated median, 90th and 99th percentile of reply latency per instrument and command."""
    d = exchanges.where(F.col("duration_s").isNotNull())
    q = F.percentile_approx("duration_s", [0.5, 0.9, 0.99], accuracy)
    g = d.groupBy("instrument", "command").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return g.select(
        "instrument", "command", "n",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
    )
