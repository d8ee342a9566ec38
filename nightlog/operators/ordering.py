"""Dense row numbers inside groups, computed without giving a whole group to one task.

``Window.partitionBy(group).orderBy(...)`` sorts each group inside a single task,
so one large dataset or one hot trace would become a straggler. Here the rows are
range-partitioned on ``(group, order)`` instead, so a large group spans many
partitions; each row's number is its offset inside its partition plus the number
of rows of its group in earlier partitions. The table of those counts has one row
per (group, partition) pair, and the per-group running sum over it is a window of
at most ``partitions`` rows. When that table is small, adaptive execution
broadcasts it to the final join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightlog.session import checkpoint_root

_LOW_BITS = (1 << 33) - 1


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    conf = df.sparkSession.conf
    return max(int(conf.get("spark.sql.shuffle.partitions", "200")), 1)


def dense_positions(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    name: str = "position",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: 0-based row number within each group of ``group_cols`` in ``order``.

    Rows that tie on every order column must be interchangeable (identical), because
    their relative numbers are not fixed.
    """
    n = _partitions(df, num_partitions)
    keys = [F.col(c).asc_nulls_last() for c in group_cols] + list(order)
    ordered = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_pid", F.shiftright("_mid", 33))
        .withColumn("_local", F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)))
    )
    # The range bounds are sampled from the input, whose row order after a shuffle is
    # not fixed; the numbered rows are therefore written once (to the shared
    # checkpoint folder) and both the span counts and the final numbers read them.
    checkpoint_root(df.sparkSession)
    ordered = ordered.checkpoint(eager=True)
    spans = ordered.groupBy(*group_cols, "_pid").agg(
        F.count(F.lit(1)).alias("_cnt"), F.min("_local").alias("_first")
    )
    earlier = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("_offset", F.coalesce(F.sum("_cnt").over(earlier), F.lit(0)))
    renamed = [f"_g{i}" for i in range(len(group_cols))]
    spans = spans.select(
        *[F.col(c).alias(r) for c, r in zip(group_cols, renamed)],
        F.col("_pid").alias("_span_pid"), "_first", "_offset",
    )
    cond = [F.col(c).eqNullSafe(F.col(r)) for c, r in zip(group_cols, renamed)] + [
        F.col("_pid") == F.col("_span_pid")
    ]
    joined = ordered.join(spans, cond, "inner")
    return joined.select(
        *df.columns,
        (F.col("_offset") + F.col("_local") - F.col("_first")).alias(name),
    )
