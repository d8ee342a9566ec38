"""Distributed dense numbering and the error bounds of the estimates."""

import os
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from nightlog.operators import approx, timeline
from nightlog.operators.ordering import dense_positions
from nightlog.plans import jobs
from tests.tables import line, write_lines
from nightlog.sources.tables import read_all_lines


def test_dense_positions_match_row_number_with_a_hot_group(spark):
    # one group holds most rows, so it spans many range partitions
    df = spark.range(0, 20000).select(
        F.when(F.col("id") % 10 < 8, F.lit("hot")).otherwise((F.col("id") % 7).cast("string")).alias("g"),
        (F.col("id") * 7919 % 10007).alias("k"), F.col("id").alias("uid"),
    )
    got = dense_positions(df, ["g"], [F.col("k"), F.col("uid")], num_partitions=16)
    w = Window.partitionBy("g").orderBy("k", "uid")
    want = df.withColumn("position", F.row_number().over(w) - 1)
    assert sorted(got.collect()) == sorted(want.collect())


def test_dense_positions_null_group_value(spark):
    df = spark.createDataFrame([(None, 1), (None, 2), ("a", 1)], "g string, k int")
    got = sorted((r["g"] or "", r["position"]) for r in dense_positions(df, ["g"], [F.col("k")]).collect())
    assert got == [("", 0), ("", 1), ("a", 0)]


def test_timeline_positions_are_dense(spark, small_dir):
    tl = jobs.build_timeline(spark, small_dir)
    per = tl.groupBy("instrument", "period").agg(F.count(F.lit(1)).alias("n"), F.min("position").alias("lo"),
                                                 F.max("position").alias("hi"), F.count_distinct("position").alias("d"))
    for r in per.collect():
        assert (r["lo"], r["hi"], r["d"]) == (0, r["n"] - 1, r["n"])
    assert tl.count() == read_all_lines(spark, small_dir).count()


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    lines = read_all_lines(spark, small_dir)
    from nightlog.operators import traces
    a = traces.message_frequencies(lines).collect()
    b = traces.message_frequencies(lines.repartition(13)).collect()
    assert Counter(map(tuple, a)) == Counter(map(tuple, b))


def test_approx_distinct_within_five_percent(spark, small_dir):
    lines = read_all_lines(spark, small_dir)
    est = {(r[0], r[1]): r for r in approx.approx_distinct_events(lines).collect()}
    from nightlog.operators import text
    exact = {(r[0], r[1]): r for r in text.vocabulary_reduction(lines).collect()}
    assert est.keys() == exact.keys()
    for k, r in exact.items():
        assert abs(est[k]["n_events"] - r["n_events"]) <= 0.05 * r["n_events"]
        assert abs(est[k]["n_tokenized"] - r["n_tokenized"]) <= 0.05 * r["n_tokenized"]


def test_frequent_items_bounds(spark, small_dir):
    lines = read_all_lines(spark, small_dir).repartition(5)
    k, tracked = 20, 200
    error = 3.5 / tracked
    got = approx.approx_top_messages(lines, k=k, tracked=tracked).collect()
    truth = {}
    for r in lines.where(F.col("logtext").isNotNull()).groupBy("instrument", "period", "logtext").count().collect():
        truth.setdefault((r[0], r[1]), {})[r[2]] = r[3]
    rows = {(r[0], r[1]): r for r in lines.groupBy("instrument", "period").count().collect()}
    by_ds = {}
    for r in got:
        by_ds.setdefault((r["instrument"], r["period"]), {})[r["logtext"]] = r["n"]
    for ds, counts in truth.items():
        R = rows[ds]["count"]
        rep = by_ds.get(ds, {})
        assert len(rep) <= k
        for msg, n in rep.items():
            assert abs(n - counts[msg]) <= error * R
        kth = sorted(counts.values(), reverse=True)[min(k, len(counts)) - 1]
        for msg, n in counts.items():
            if n > kth + 2 * error * R:
                assert msg in rep


def test_quantiles_within_rank_error(spark, small_dir):
    from nightlog.operators import commands
    from nightlog.sources.tables import read_rules
    ex = commands.command_exchanges(commands.command_messages(read_all_lines(spark, small_dir), read_rules(spark, small_dir)))
    got = approx.approx_reply_latency_quantiles(ex).collect()
    vals = {}
    for r in ex.where(F.col("duration_s").isNotNull()).select("instrument", "command", "duration_s").collect():
        vals.setdefault((r[0], r[1]), []).append(r[2])
    for r in got:
        v = sorted(vals[(r["instrument"], r["command"])])
        n = len(v)
        assert r["n"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            ranks = [i + 1 for i, x in enumerate(v) if x == r[name]]
            assert ranks and min(abs(rank - q * n) for rank in ranks) <= 0.01 * n + 1


def test_timeline_positions_with_ties_copies_and_missing_times(spark, tmp_path):
    rows = [line(3, 9.5, 1, "a"), line(2, 9.5, 1, "b"), line(2, 9.5, 1, "b"), line(9, 10, 2, "c"), line(1 << 21, None, 1, "e"),
            line(5, None, 2, "d"), line(1, 10, 1, "other", period="1w")]
    for table, some in (("inst_lines", rows), ("subsys_lines", [line(0, 9.5, 1, "s")]), ("tel_lines", [line(0, None, 1, "t")])):
        write_lines(str(tmp_path / f"{table}.parquet"), some)
    got = jobs.build_timeline(spark, str(tmp_path)).orderBy("period", "position").collect()
    assert [(r.position, r.logtext) for r in got] == list(enumerate(["b", "b", "a", "s", "c", "d", "e", "t"])) + [(0, "other")]
    seen = jobs.trace_viewer(spark, str(tmp_path), "MATISSE", "1d", 2).orderBy("position").collect()
    assert [(r.position, r.logtext) for r in seen] == [(4, "c"), (5, "d")]


def test_lines_of_no_dataset_have_no_position(spark, tmp_path):
    for table, some in (("inst_lines", [line(1, 5, 1, "a"), line(2, 6, 1, "lost", period=None), line(2, 6, 1, "lost", period=None)]),
                        ("subsys_lines", [line(1, 4, None, "b")]), ("tel_lines", [])):
        write_lines(str(tmp_path / f"{table}.parquet"), some)
    got = jobs.build_timeline(spark, str(tmp_path)).collect()
    assert Counter((r.position, r.logtext) for r in got) == {(0, "b"): 1, (1, "a"): 1, (None, "lost"): 2}


def test_timeline_lines_are_sorted_once(spark, small_dir):
    lines = timeline.build_timeline(read_all_lines(spark, small_dir).hint("merge"))
    plan = lines._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and plan.count("- Sort [") == 3  # lines, and the stretches twice
