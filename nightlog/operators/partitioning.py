"""Partitioning helpers for row-local, CPU-heavy work."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def spread(df: DataFrame) -> DataFrame:
    """``df`` spread round-robin over every task slot when it arrives in fewer
    partitions than there are slots; otherwise ``df`` unchanged.

    Regular-expression tokenising runs in the tasks that read the lines. A file
    written as one Parquet row group is read by one task however large it is, so a
    few such files would leave most cores idle; one round-robin exchange of the
    needed columns fixes that. Large inputs come in many splits and pass through
    without a shuffle. The partition count is taken from the physical plan, which
    is built but not run, so ``df`` should be read straight from files (an exchange
    upstream would be run to count its partitions). A streaming frame is returned
    unchanged: its micro-batches are sized by the source's per-trigger limits.
    """
    if df.isStreaming:
        return df
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= slots:
        return df
    return df.repartition(slots)


def with_spread_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` spread as by :func:`spread`, plus ``columns`` evaluated after the spread.

    A filter on a plain computed column is pushed below the exchange into the scan
    tasks, where its expression would be evaluated a first time, before the rows are
    spread. Here the columns are produced by an outer generator over a one-element
    array: filters on a generator's output stay above it, and outer generators get no
    inferred ``size > 0`` filter, so each expression runs once, after the spread.
    """
    packed = F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))
    return spread(df).select("*", F.inline_outer(packed))


#: Rows that one task sorts or joins at a time, where the number of partitions follows the input.
ROWS_PER_TASK = 1 << 18


def partitions_for(df: DataFrame, rows: int) -> int:
    """How many partitions keep ``rows`` rows at about :data:`ROWS_PER_TASK` each; at least the
    session's number of shuffle partitions."""
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")), -(-rows // ROWS_PER_TASK))


def look_up(df: DataFrame, table: DataFrame, key: list[str], value: str, uses: str, own: list[str], parts: int,
            frequent: int = ROWS_PER_TASK // 16) -> DataFrame:
    """``df`` inner-joined with ``value`` of ``table``, which has each ``key`` once and in ``uses``
    the number of rows of ``df`` that have it.

    Keys of more than ``frequent`` rows, which are few, are broadcast; their rows are then dealt out by
    ``own``, so that no task gets all rows of a key. Both sides come in ``parts`` partitions.
    """
    often = F.broadcast(table.where(F.col(uses) > frequent).select(*key, F.struct(value).alias("_often")))
    # zero in all rows, but not a constant: by a constant, Spark would not see that both sides are dealt out alike
    none = (F.col(uses) > frequent).cast("bigint")
    seldom = table.where(F.col(uses) <= frequent).select(*key, none.alias("_deal"), F.struct(value).alias("_seldom"))
    rows = df.join(often, key, "left").withColumn("_deal", F.when(F.col("_often").isNull(), F.lit(0).cast("bigint")).otherwise(F.xxhash64(*own)))
    place = [*key, "_deal"]
    found = F.coalesce("_often", "_seldom")
    return rows.repartition(parts, *place).join(seldom.repartition(parts, *place), place, "left").where(found.isNotNull()).select(
        *df.columns, found[value].alias(value))
