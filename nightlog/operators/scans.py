"""Ordered scans inside groups that may be very large.

The operators that pair or chain log records need, in each group's order, the
previous row, a running sum, a running maximum or the last non-null value. A window
over ``partitionBy(group)`` sorts a whole group in one task, so a trace holding a
third of the data would be one straggling task.

Here a group above ``hot_rows`` rows is cut into chunks by a column that never
decreases along the group's order (a time bucket, or a block of record or exchange
numbers). Rows are windowed per (group, chunk), and each chunk takes a carry from
the chunks before it in its group: one summary row per (group, chunk), then a
window over those summaries. Groups below the threshold keep the ordinary window
plan. The keys of hot groups stay a table, which is joined to the rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightlog.session import checkpoint_root

HOT_ROWS_CONF = "spark.nightlog.hotGroupRows"
DEFAULT_HOT_ROWS = 1 << 22


def hot_rows_setting(df: DataFrame, hot_rows: int | None) -> int:
    if hot_rows is not None:
        return hot_rows
    return int(df.sparkSession.conf.get(HOT_ROWS_CONF, str(DEFAULT_HOT_ROWS)))


def find_hot(df: DataFrame, group_cols: list[str], hot_rows: int | None = None) -> DataFrame:
    """Keys of the groups with more than ``hot_rows`` rows, counted once and kept."""
    checkpoint_root(df.sparkSession)
    limit = hot_rows_setting(df, hot_rows)
    sizes = df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_n"))
    return sizes.where(F.col("_n") > limit).select(*group_cols, F.lit(True).alias("_hot")).checkpoint()


def split_hot(
    df: DataFrame, group_cols: list[str], hot_rows: int | None = None, hot: DataFrame | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """(rows of ordinary groups, rows of hot groups or None when no group is hot).

    ``hot`` may give the hot keys already found, for example on a larger frame with
    the same groups."""
    if hot is None:
        hot = find_hot(df, group_cols, hot_rows)
    if hot.isEmpty():
        return df, None
    # few groups can be hot; without the broadcast, one task would get all rows of such a group
    tagged = df.join(F.broadcast(hot), group_cols, "left")
    normal = tagged.where(F.col("_hot").isNull()).drop("_hot")
    big = tagged.where(F.col("_hot")).drop("_hot")
    return normal, big


@dataclass
class Scan:
    """How to walk the groups of a frame: group columns, order, a struct that sorts like
    the order (for picking a chunk's last row) and, for hot groups, the chunk column."""

    group_cols: list[str]
    order: list[Column]
    order_key: Column
    chunk: Column | None = None

    def window(self) -> Window:
        parts = [*self.group_cols] + (["_chunk"] if self.chunk is not None else [])
        return Window.partitionBy(*parts).orderBy(*self.order)

    def with_chunk(self, df: DataFrame) -> DataFrame:
        return df if self.chunk is None else df.withColumn("_chunk", self.chunk)

    def _carry(self, df: DataFrame, summary: dict[str, Column], fold) -> DataFrame:
        """Join, to every row, ``fold`` applied over the summaries of earlier chunks."""
        keys = [*self.group_cols, "_chunk"]
        s = df.groupBy(*keys).agg(*[v.alias(k) for k, v in summary.items()])
        earlier = Window.partitionBy(*self.group_cols).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
        s = s.select(*keys, *[fold(k, earlier).alias(f"_carry_{k}") for k in summary])
        return df.join(s, keys, "left")

    # -- the scans -----------------------------------------------------------------

    def previous(self, df: DataFrame, cols: list[str], prefix: str = "_prev_") -> DataFrame:
        """Add ``prefix + c``: the value of ``c`` on the previous row of the group."""
        w = self.window()
        out = df.select("*", *[F.lag(c).over(w).alias(prefix + c) for c in cols])
        if self.chunk is None:
            return out
        out = out.withColumn("_first", F.row_number().over(w) == 1)
        last = {"last": F.max_by(F.struct(*cols), self.order_key)}
        out = self._carry(out, last, lambda k, win: F.last(k, ignorenulls=True).over(win))
        return out.select(
            *[c for c in out.columns if not c.startswith("_carry_") and c != "_first" and not c.startswith(prefix)],
            *[F.when(F.col("_first"), F.col("_carry_last")[c]).otherwise(F.col(prefix + c)).alias(prefix + c) for c in cols],
        )

    def running_sum(self, df: DataFrame, col: str, out: str) -> DataFrame:
        """Add ``out``: the sum of ``col`` over the group's rows up to and including this one."""
        w = self.window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
        res = df.withColumn(out, F.sum(col).over(w))
        if self.chunk is None:
            return res
        res = self._carry(res, {"sum": F.sum(col)}, lambda k, win: F.sum(k).over(win))
        return res.withColumn(out, F.col(out) + F.coalesce("_carry_sum", F.lit(0))).drop("_carry_sum")

    def max_before(self, df: DataFrame, col: str, out: str) -> DataFrame:
        """Add ``out``: the largest non-null ``col`` over the group's earlier rows."""
        w = self.window().rowsBetween(Window.unboundedPreceding, -1)
        res = df.withColumn(out, F.max(col).over(w))
        if self.chunk is None:
            return res
        res = self._carry(res, {"max": F.max(col)}, lambda k, win: F.max(k).over(win))
        return res.withColumn(out, F.greatest(F.col(out), F.col("_carry_max"))).drop("_carry_max")

    def last_before(self, df: DataFrame, col: str, out: str) -> DataFrame:
        """Add ``out``: the latest non-null ``col`` over the group's earlier rows."""
        w = self.window().rowsBetween(Window.unboundedPreceding, -1)
        res = df.withColumn(out, F.last(col, ignorenulls=True).over(w))
        if self.chunk is None:
            return res
        last = {"lastnn": F.max_by(F.col(col), F.when(F.col(col).isNotNull(), self.order_key))}
        res = self._carry(res, last, lambda k, win: F.last(k, ignorenulls=True).over(win))
        return res.withColumn(out, F.coalesce(F.col(out), F.col("_carry_lastnn"))).drop("_carry_lastnn")


def run_split(df: DataFrame, group_cols: list[str], build, hot_rows: int | None = None,
              hot: DataFrame | None = None) -> DataFrame:
    """``build(frame, hot)`` on the ordinary groups (hot=False) and, if any, on the hot
    groups (hot=True), then stacked. ``build`` chooses a :class:`Scan` with or without
    a chunk column accordingly."""
    normal, big = split_hot(df, group_cols, hot_rows, hot)
    out = build(normal, False).drop("_chunk")
    if big is None:
        return out
    return out.unionByName(build(big, True).drop("_chunk"))
