"""Exact quartiles and mean of the time column, without sorting a dataset in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightlog.functions.time import from_micros, micros
from nightlog.schema import DATASET
from nightlog.session import checkpoint_root

#: Width of a time bucket in microseconds: 10 s.
BUCKET = 10_000_000
QUARTILES = {"q25_ts": 1, "median_ts": 2, "q75_ts": 3}


def time_profile(lines: DataFrame) -> DataFrame:
    """Per dataset: rows with a time, and the mean, minimum, quartiles and maximum of it.

    Quartiles are interpolated between neighbouring values; they and the mean are rounded
    down to whole microseconds. Rows are first counted per time bucket. The running totals
    tell which buckets hold the (at most six) values next to the quartiles, and only those
    buckets are sorted.
    """
    times = lines.select(*DATASET, micros("ts").alias("t"))
    times = times.withColumn("bucket", F.floor(F.col("t") / BUCKET))
    checkpoint_root(lines.sparkSession)
    buckets = times.groupBy(*DATASET, "bucket").agg(
        F.count("t").alias("rows"), F.sum(F.col("t").cast("decimal(20,0)")).alias("sum"),
        F.min("t").alias("low"), F.max("t").alias("high")).checkpoint()
    totals = buckets.groupBy(*DATASET).agg(
        F.sum("rows").alias("n"), F.min("low").alias("low"), F.max("high").alias("high"), F.sum("sum").alias("sum"))

    places = F.array_distinct(F.flatten(F.array(*[
        F.array(F.expr(f"{q} * (n - 1) div 4"), F.expr(f"({q} * (n - 1) + 3) div 4")) for q in QUARTILES.values()])))
    upto = Window.partitionBy(*DATASET).orderBy("bucket")
    wanted = buckets.where("rows > 0").withColumn("after", F.sum("rows").over(upto)).join(
        totals.select(*DATASET, places.alias("places")), DATASET)
    wanted = wanted.withColumn("before", F.col("after") - F.col("rows")).withColumn(
        "places", F.filter("places", lambda p: (p >= F.col("before")) & (p < F.col("after")))).where(F.size("places") > 0)

    values = times.join(wanted.select(*DATASET, "bucket", "before", "places"), [*DATASET, "bucket"])
    values = values.groupBy(*DATASET, "bucket", "t").agg(
        F.count(F.lit(1)).alias("rows"), F.first("before").alias("before"), F.first("places").alias("places"))
    inside = Window.partitionBy(*DATASET, "bucket").orderBy("t")
    values = values.withColumn("after", F.col("before") + F.sum("rows").over(inside))
    found = values.select(*DATASET, "t", F.explode(F.filter(
        "places", lambda p: (p >= F.col("after") - F.col("rows")) & (p < F.col("after")))).alias("place"))
    found = found.groupBy(*DATASET).agg(F.map_from_entries(F.collect_list(F.struct("place", "t"))).alias("at"))

    def quartile(q: int):
        low, high = f"at[{q} * (n - 1) div 4]", f"at[({q} * (n - 1) + 3) div 4]"
        return F.expr(f"{low} + ({high} - {low}) * ({q} * (n - 1) % 4) div 4")

    mean = F.expr("(sum - pmod(sum, n)) div n")
    return totals.join(found, DATASET, "left").select(
        *DATASET, "n", from_micros(F.when(F.col("n") > 0, mean)).alias("mean_ts"), from_micros("low").alias("min_ts"),
        *[from_micros(F.when(F.col("n") > 0, quartile(q))).alias(name) for name, q in QUARTILES.items()],
        from_micros("high").alias("max_ts"))
