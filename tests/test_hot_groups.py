"""Splitting hot groups into chunks gives exactly the rows of the plain window plan.

A tiny threshold makes the large traces of the test tables hot, so their groups
are cut into many chunks.
"""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from nightlog.operators import commands, quality
from nightlog.operators.scans import find_hot
from nightlog.sources.tables import read_all_lines, read_rules

SPLIT, PLAIN = 5, 10**12


def _row(r):
    return tuple(tuple(v) if isinstance(v, list) else v for v in r)


def same(a, b):
    return Counter(map(_row, a.collect())) == Counter(map(_row, b.collect()))


@pytest.fixture(scope="module")
def messages(spark, small_dir):
    msgs = commands.command_messages(read_all_lines(spark, small_dir), read_rules(spark, small_dir))
    return commands.distinct_command_messages(msgs).checkpoint(eager=True)


def test_threshold_makes_groups_hot(messages):
    assert find_hot(messages, commands.GROUP, SPLIT).count() > 3
    assert find_hot(messages, commands.GROUP, PLAIN).isEmpty()


def test_exchanges_fill_and_routes(messages):
    hot = find_hot(messages, commands.GROUP, SPLIT)
    ex_split = commands.exchanges_with_peer(messages, hot=hot, distinct=True)
    ex_plain = commands.exchanges_with_peer(messages, hot_rows=PLAIN, distinct=True)
    assert same(ex_split, ex_plain)
    fill_split = commands.fill_command_gaps(ex_plain, hot=hot)
    fill_plain = commands.fill_command_gaps(ex_plain, hot_rows=PLAIN)
    assert same(fill_split, fill_plain)
    assert same(commands.command_routes(fill_plain, hot=hot), commands.command_routes(fill_plain, hot_rows=PLAIN))


def test_exchange_chunks_cut_inside_groups(spark, messages):
    # a 1 s message chunk must still pair messages across chunk borders
    old = commands.MESSAGE_CHUNK_S
    commands.MESSAGE_CHUNK_S = 1
    try:
        hot = find_hot(messages, commands.GROUP, SPLIT)
        a = commands.exchanges_with_peer(messages, hot=hot, distinct=True)
        b = commands.exchanges_with_peer(messages, hot_rows=PLAIN, distinct=True)
        assert same(a, b)
    finally:
        commands.MESSAGE_CHUNK_S = old


def test_late_lines_and_keywords(spark, small_dir):
    lines = read_all_lines(spark, small_dir)
    old = quality.LINE_CHUNK
    quality.LINE_CHUNK = 16
    try:
        assert same(quality.late_line_report(lines, hot_rows=SPLIT), quality.late_line_report(lines, hot_rows=PLAIN))
    finally:
        quality.LINE_CHUNK = old
    assert same(quality.keyword_latest_values(lines, hot_rows=SPLIT), quality.keyword_latest_values(lines, hot_rows=PLAIN))
    assert quality.late_line_report(lines, hot_rows=SPLIT).count() > 0
    assert quality.keyword_latest_values(lines).where(F.col("n_changes") > 0).count() > 0


def test_exact_median_matches_definition(spark):
    from nightlog.operators.commands import exact_lower_median

    rows = [("a", float(v)) for v in [5, 1, 4, 2, 3, 3]] + [(None, 7.0), (None, 1.0)] + [("b", None)]
    rows += [("big", float((i * 7919) % 1013)) for i in range(5000)]
    df = spark.createDataFrame(rows, "g string, d double")
    got = {r["g"]: r["median"] for r in exact_lower_median(df, ["g"], "d", accuracy=100).collect()}
    expected = {}
    for g in {r[0] for r in rows}:
        v = sorted(x for k, x in rows if k == g and x is not None)
        if v:
            expected[g] = v[(len(v) + 1) // 2 - 1]
    assert got == expected


def test_exact_median_with_a_value_repeated_across_the_bracket(spark):
    from nightlog.operators.commands import exact_lower_median

    # Most of the group holds one value, so the bracket around the median is all ties.
    values = [1.0] * 10 + [2.0] * 3000 + [3.0] * 5 + [float(i) for i in range(4, 2000)]
    df = spark.createDataFrame([("t", x) for x in values], "g string, d double")
    (row,) = exact_lower_median(df, ["g"], "d", accuracy=100).collect()
    v = sorted(values)
    assert row["median"] == v[(len(v) + 1) // 2 - 1]
