"""Physical plans: filters reach the scan, text work stays in the JVM, and per-trace
limits are applied before the shuffle."""

from nightlog.operators import text, timeline
from nightlog.plans import jobs
from nightlog.sources.tables import read_all_lines


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_search_filter_reaches_scan(spark, small_dir):
    plan = _plan(timeline.search_logs(read_all_lines(spark, small_dir), "command").select("line_id"))
    assert "StringContains(logtext,command)" in plan
    assert "ReadSchema: struct<line_id:bigint,logtext:string>" in plan


def test_dataset_filter_is_pushed_for_the_viewer(spark, small_dir):
    lines = read_all_lines(spark, small_dir)
    plan = _plan(lines.where(lines.instrument == "MATISSE").select("line_id"))
    assert "EqualTo(instrument,MATISSE)" in plan


def test_tokens_have_no_python_evaluation(spark, small_dir):
    plan = _plan(text.trace_tokens(read_all_lines(spark, small_dir)))
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "HashAggregate" in plan


def test_head_rows_limits_before_shuffle(spark, small_dir):
    df = timeline.head_rows(read_all_lines(spark, small_dir), 5)
    df._jdf.queryExecution().executedPlan()
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in plan


def _filter_lines(plan: str) -> list[str]:
    return [ln for ln in plan.splitlines() if "Filter" in ln]


def test_tokenising_runs_once_after_the_spread(spark, small_dir):
    # The small tables are single row groups, so they arrive in fewer splits than slots.
    plan = _plan(text.trace_tokens(read_all_lines(spark, small_dir)))
    assert "RoundRobinPartitioning" in plan
    assert not [ln for ln in _filter_lines(plan) if "regexp_extract_all" in ln]


def test_command_rules_run_once_after_the_spread(spark, small_dir):
    from nightlog.operators import commands
    from nightlog.sources.tables import read_rules

    msgs = commands.command_messages(read_all_lines(spark, small_dir), read_rules(spark, small_dir))
    plan = _plan(msgs)
    assert "RoundRobinPartitioning" in plan
    assert not [ln for ln in _filter_lines(plan) if "RLIKE" in ln.upper()]


def test_spread_keeps_many_split_and_streaming_frames(spark):
    from nightlog.operators.partitioning import spread

    slots = spark.sparkContext.defaultParallelism
    many = spark.range(0, 1000, numPartitions=slots * 2)
    assert spread(many) is many
    few = spark.range(0, 1000, numPartitions=1)
    assert spread(few).rdd.getNumPartitions() == slots
    stream = spark.readStream.format("rate").load()
    assert spread(stream) is stream


def test_lines_of_examples_are_scored_without_joining_their_words(spark, small_dir):
    assert "_lid" not in _plan(jobs.score_examples(spark, small_dir))
