"""Joins and sorts whose number of partitions follows the rows."""

from collections import Counter

from pyspark.sql import functions as F

from nightlog.operators.partitioning import ROWS_PER_TASK, look_up, partitions_for


def test_partitions_follow_the_rows(spark):
    assert partitions_for(spark.range(1), 10) == 8
    assert partitions_for(spark.range(1), 100 * ROWS_PER_TASK) == 100


def test_rows_of_a_frequent_key_are_dealt_out(spark):
    rows = spark.range(3000).select("id", F.when(F.col("id") < 2000, "often").otherwise(F.col("id").cast("string")).alias("k")).where("id != 2999")
    table = rows.where("id != 2500").groupBy("k").agg(F.count(F.lit(1)).alias("n")).withColumn("v", F.upper("k"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = look_up(rows, table, ["k"], "v", "n", ["id"], 13, frequent=100)
        plan = found._jdf.queryExecution().executedPlan().toString()
        got = found.withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert {(r.id, r.v) for r in got} == {(i, "OFTEN" if i < 2000 else str(i)) for i in range(2999) if i != 2500} and len(got) == 2998
    assert max(Counter(r.task for r in got).values()) < 600
    assert plan.count(", 13), REPARTITION_BY_NUM") == 2 and len({r.task for r in got}) == 13
