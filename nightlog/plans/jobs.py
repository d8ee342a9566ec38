"""Batch jobs over the raw tables in ``base``; one function per report or pipeline.

Each returns its result with the columns in the documented order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightlog.operators import (
    approx,
    calls,
    changes,
    commands,
    event_order,
    failures,
    message_types,
    missing,
    models,
    nights,
    observations,
    profile,
    quality,
    sequences,
    text,
    timeline,
    traces,
)
from nightlog.plans.io import write_table
from nightlog.schema import KEY, RECORD
from nightlog.session import checkpoint_root, new_run_dir
from nightlog.sources import store as stores
from nightlog.sources.tables import (
    read_all_lines,
    read_inst_lines,
    read_observations,
    read_rules,
    read_tone_words,
)

LINE_REF = ["source_rank", "line_id", "instrument", "period", "trace_id"]
DEFAULT_CHOICES = [("MATISSE", "1m", 0), ("GRAVITY", "6m", 1), ("PIONIER", "1d", 1)]


# --- sources, timeline, search -------------------------------------------------------


def build_timeline(spark: SparkSession, base: str) -> DataFrame:
    """Merged timeline of every dataset, written partitioned by instrument and period."""
    tl = timeline.build_timeline(read_all_lines(spark, base))
    return write_table(tl, new_run_dir(spark, "timeline") + "/timeline", ["instrument", "period"])


def trace_viewer(spark: SparkSession, base: str, instrument: str = "MATISSE", period: str = "1m",
                 trace_id: int = 0) -> DataFrame:
    return timeline.trace_viewer(read_all_lines(spark, base), instrument, period, trace_id)


def select_traces(spark: SparkSession, base: str, choices=None) -> DataFrame:
    sel = timeline.select_traces(read_all_lines(spark, base), choices or DEFAULT_CHOICES)
    return sel.select("title", "ts", "source_rank", "line_id", "system", "procid", "logtext")


def search_logs(spark: SparkSession, base: str, pattern: str = "command") -> DataFrame:
    hits = timeline.search_logs(read_all_lines(spark, base), pattern)
    return hits.select(*LINE_REF, "ts", "system", "logtext")


def flag_timeout(spark: SparkSession, base: str) -> DataFrame:
    return timeline.flag_timeout(read_all_lines(spark, base)).select(*LINE_REF, "has_timeout")


def head_rows(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    h = timeline.head_rows(read_all_lines(spark, base), n)
    return h.select(*KEY, F.col("rn").cast("int"), "ts", "source_rank", "line_id", "logtext")


def tail_rows(spark: SparkSession, base: str, n: int = 30) -> DataFrame:
    t = timeline.tail_rows(read_all_lines(spark, base), n)
    return t.select(*KEY, "rn", "ts", "source_rank", "line_id", "logtext")


def ingest_log_store(spark: SparkSession, base: str) -> DataFrame:
    """Load the raw log tables into a new log store; a second load writes nothing."""
    store = new_run_dir(spark, "log_store") + "/store"
    stores.ingest_log_store(spark, base, store)
    stores.ingest_log_store(spark, base, store)
    return stores.read_log_store(spark, store)


def ingest_observations(spark: SparkSession, base: str) -> DataFrame:
    """Load observations into a new keyed store (loaded twice: the second load is a no-op)."""
    run = new_run_dir(spark, "observation_store")
    stores.ingest_observations(spark, base, run + "/store", run + "/quarantine")
    stores.ingest_observations(spark, base, run + "/store", run + "/quarantine")
    return stores.read_observation_store(spark, run + "/store").select(*stores.OBS_STORE_COLUMNS)


def quarantine_bad_lines(spark: SparkSession, base: str) -> DataFrame:
    """Set aside lines without time, system or text; store the rest."""
    run = new_run_dir(spark, "quarantine")
    good, bad = quality.split_bad_lines(read_all_lines(spark, base))
    stores.write_lines_to_store(good, run + "/store")
    return write_table(bad.select(*LINE_REF, "reason"), run + "/quarantine")


# --- observations and trace summaries -------------------------------------------------


def error_observations(spark: SparkSession, base: str) -> DataFrame:
    return traces.error_observations(read_observations(spark, base))


def outcome_counts(spark: SparkSession, base: str) -> DataFrame:
    return traces.outcome_counts(read_observations(spark, base))


def error_count(spark: SparkSession, base: str) -> DataFrame:
    return traces.error_count(read_observations(spark, base))


def trace_outcome(spark: SparkSession, base: str) -> DataFrame:
    return traces.trace_outcome(read_observations(spark, base))


def template_outcomes(spark: SparkSession, base: str) -> DataFrame:
    return traces.template_outcomes(read_observations(spark, base))


def distinct_traces(spark: SparkSession, base: str) -> DataFrame:
    return traces.distinct_traces(read_inst_lines(spark, base))


def trace_logs(spark: SparkSession, base: str) -> DataFrame:
    return traces.trace_logs(read_inst_lines(spark, base))


def label_traces(spark: SparkSession, base: str) -> DataFrame:
    return traces.label_traces(read_inst_lines(spark, base), read_observations(spark, base))


def error_traces(spark: SparkSession, base: str) -> DataFrame:
    return traces.error_traces(read_inst_lines(spark, base), read_observations(spark, base))


def trace_sizes(spark: SparkSession, base: str) -> DataFrame:
    return traces.trace_sizes(read_inst_lines(spark, base))


def message_frequencies(spark: SparkSession, base: str) -> DataFrame:
    return traces.message_frequencies(read_all_lines(spark, base))


def failed_trace_messages(spark: SparkSession, base: str) -> DataFrame:
    """Which messages occur in failed observations, and how often (instrument lines)."""
    return traces.failed_trace_messages(read_inst_lines(spark, base), read_observations(spark, base))


def message_bag_map(spark: SparkSession, base: str) -> DataFrame:
    return traces.message_bag_map(read_inst_lines(spark, base), read_observations(spark, base))


def trace_ordinal(spark: SparkSession, base: str) -> DataFrame:
    return traces.trace_ordinal(read_inst_lines(spark, base))


def first_error_trace(spark: SparkSession, base: str) -> DataFrame:
    return traces.first_error_trace(read_inst_lines(spark, base), read_observations(spark, base))


def reconcile_errors(spark: SparkSession, base: str) -> DataFrame:
    return traces.reconcile_errors(read_inst_lines(spark, base), read_observations(spark, base))


def dataset_summary(spark: SparkSession, base: str) -> DataFrame:
    return traces.dataset_summary(read_all_lines(spark, base), read_observations(spark, base))


def timeout_crosscheck(spark: SparkSession, base: str) -> DataFrame:
    return traces.timeout_crosscheck(read_all_lines(spark, base), read_observations(spark, base))


def trace_time_bounds_check(spark: SparkSession, base: str) -> DataFrame:
    return traces.trace_time_bounds_check(read_all_lines(spark, base), read_observations(spark, base))


def night_report(spark: SparkSession, base: str) -> DataFrame:
    """Each night's observations and failures, time observed and lost, and the longest idle gap."""
    return nights.night_report(read_observations(spark, base))


def error_precursors(spark: SparkSession, base: str, seconds: int = 60) -> DataFrame:
    """How often each kind of event is followed by an error line, compared with the average."""
    return failures.error_precursors(read_all_lines(spark, base), seconds)


def similar_failures(spark: SparkSession, base: str) -> DataFrame:
    """For each failed observation the earlier failure with the most similar error messages."""
    return failures.similar_failures(read_all_lines(spark, base), read_observations(spark, base))


# --- text ------------------------------------------------------------------------------


def event_text(spark: SparkSession, base: str) -> DataFrame:
    return text.event_text(read_all_lines(spark, base)).select(*LINE_REF, "event", "tokenized")


def event_profile(spark: SparkSession, base: str) -> DataFrame:
    return text.event_profile(read_all_lines(spark, base))


def vocabulary_reduction(spark: SparkSession, base: str) -> DataFrame:
    return text.vocabulary_reduction(read_all_lines(spark, base))


def message_templates(spark: SparkSession, base: str) -> DataFrame:
    return text.message_templates(read_all_lines(spark, base))


def top_error_messages(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    t = text.top_error_messages(read_all_lines(spark, base), k)
    return t.select("instrument", F.col("rank").cast("int"), "template", "n")


def command_tokens(spark: SparkSession, base: str) -> DataFrame:
    return text.command_tokens(read_all_lines(spark, base))


def extract_command(spark: SparkSession, base: str) -> DataFrame:
    return text.extract_command(read_all_lines(spark, base))


def command_discovery(spark: SparkSession, base: str) -> DataFrame:
    return text.command_discovery(read_all_lines(spark, base))


def trace_tokens(spark: SparkSession, base: str, logtypes=None) -> DataFrame:
    return text.trace_tokens(read_all_lines(spark, base), logtypes)


# --- quality ---------------------------------------------------------------------------


def duplicate_line_report(spark: SparkSession, base: str) -> DataFrame:
    return quality.duplicate_line_report(read_all_lines(spark, base))


def late_line_report(spark: SparkSession, base: str, threshold_s: float = 600.0) -> DataFrame:
    return quality.late_line_report(read_all_lines(spark, base), threshold_s)


def log_quality_report(spark: SparkSession, base: str) -> DataFrame:
    return quality.log_quality_report(read_all_lines(spark, base))


def process_inventory(spark: SparkSession, base: str) -> DataFrame:
    return quality.process_inventory(read_all_lines(spark, base))


def system_error_rates(spark: SparkSession, base: str) -> DataFrame:
    return quality.system_error_rates(read_all_lines(spark, base))


def first_error_line(spark: SparkSession, base: str) -> DataFrame:
    return quality.first_error_line(read_all_lines(spark, base))


def keyword_latest_values(spark: SparkSession, base: str) -> DataFrame:
    return quality.keyword_latest_values(read_all_lines(spark, base))


def time_profile(spark: SparkSession, base: str) -> DataFrame:
    """Count, mean, minimum, quartiles and maximum of each dataset's line times."""
    return profile.time_profile(read_all_lines(spark, base))


# --- command flow ------------------------------------------------------------------------


def _messages(spark: SparkSession, base: str) -> DataFrame:
    return commands.command_messages(read_all_lines(spark, base), read_rules(spark, base))


def _flow(spark: SparkSession, base: str) -> commands.CommandFlow:
    return commands.CommandFlow(_messages(spark, base))


def command_messages(spark: SparkSession, base: str) -> DataFrame:
    return _messages(spark, base).select(*commands.MESSAGE_COLUMNS)


def command_exchanges(spark: SparkSession, base: str) -> DataFrame:
    return _flow(spark, base).exchanges()


def fill_command_gaps(spark: SparkSession, base: str) -> DataFrame:
    return _flow(spark, base).filled()


def command_routes(spark: SparkSession, base: str) -> DataFrame:
    return _flow(spark, base).routes()


def command_sequence(spark: SparkSession, base: str) -> DataFrame:
    return commands.command_sequence(_flow(spark, base).filled())


def command_route_closure(spark: SparkSession, base: str) -> DataFrame:
    filled = _flow(spark, base).filled()
    return commands.command_route_closure(filled, new_run_dir(spark, "route_closure"))


def command_latency_stats(spark: SparkSession, base: str) -> DataFrame:
    """Reply latency and failures per instrument, command and receiver. The exchanges are read
    by several aggregations, so what these need is written once."""
    needed = _flow(spark, base).filled().select("instrument", "command", "receiver", "status", "duration_s")
    return commands.command_latency_stats(write_table(needed, new_run_dir(spark, "latency") + "/exchanges"))


def command_assumption_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per dataset, filled exchanges by the rules that supplied their sender and receiver."""
    return commands.command_assumption_audit(_flow(spark, base).filled())


def trace_command_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per trace, command exchanges, failures, missing replies and the slowest reply."""
    return commands.trace_command_summary(_flow(spark, base).filled())


def command_graph_edges(spark: SparkSession, base: str) -> DataFrame:
    """Per dataset, traffic on each sender -> receiver edge of the command graph."""
    return commands.command_graph_edges(_flow(spark, base).filled())


def command_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Per instrument and command, how often the traces that used it ended in error."""
    return commands.command_outcomes(_flow(spark, base).filled(), read_observations(spark, base))


def command_call_tree(spark: SparkSession, base: str) -> DataFrame:
    """Which command was called inside which, and who started the chain."""
    return calls.call_tree(_messages(spark, base))


def missing_messages(spark: SparkSession, base: str) -> DataFrame:
    """Infer the command messages that the logs lack, and write how well that works.

    As a test, a fifth of the messages of every fifth trace is hidden from the job; the table
    ``recovered`` says how many of them it found, per phase.
    """
    run = new_run_dir(spark, "missing_messages")
    messages = commands.distinct_command_messages(_messages(spark, base)).where(F.col("ts").isNotNull() & F.col("system").isNotNull())
    messages = write_table(messages.withColumn("hidden", models.holdout() & (F.pmod("line_id", F.lit(5)) == 0)), run + "/messages")
    inferred = write_table(missing.infer_missing(messages.where("not hidden")), run + "/inferred")
    write_table(missing.recovered(messages.where("hidden"), inferred), run + "/recovered")
    return inferred


def command_sequence_diagram(spark: SparkSession, base: str) -> DataFrame:
    """End to end: messages, exchanges, filled gaps and arrows, each written as a table."""
    run = new_run_dir(spark, "sequence_diagram")
    msgs = write_table(_messages(spark, base).select(*commands.MESSAGE_COLUMNS), run + "/messages")
    filled = write_table(commands.CommandFlow(msgs).filled(), run + "/exchanges")
    arrows = commands.command_sequence(filled)
    return write_table(arrows, run + "/arrows", ["instrument", "period"])


def approx_reply_latency_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return approx.approx_reply_latency_quantiles(_flow(spark, base).exchanges())


def approx_distinct_events(spark: SparkSession, base: str) -> DataFrame:
    return approx.approx_distinct_events(read_all_lines(spark, base))


def approx_top_messages(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    return approx.approx_top_messages(read_all_lines(spark, base), k)


# --- error prediction --------------------------------------------------------------------


def _nb_inputs(spark: SparkSession, base: str, logtypes=None):
    """Token counts per trace, computed once per job (training and scoring both read
    them) and checkpointed to the shared folder, and the observations."""
    checkpoint_root(spark)
    tokens = text.trace_tokens(read_all_lines(spark, base), logtypes).checkpoint(eager=True)
    obs = read_observations(spark, base)
    return tokens, obs


def nb_train(spark: SparkSession, base: str, logtypes=None) -> DataFrame:
    """Fit on training traces and write the model table."""
    tokens, obs = _nb_inputs(spark, base, logtypes)
    model = models.nb_train(tokens, models.training_traces(obs))
    return write_table(model, new_run_dir(spark, "nb_model") + "/model")


def nb_top_tokens(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The tokens that push the model most toward error and toward a normal end."""
    return models.nb_top_tokens(nb_train(spark, base), k)


def nb_predict(spark: SparkSession, base: str) -> DataFrame:
    """Score every observation with a model fitted on the training traces."""
    return _nb_scores(*_nb_inputs(spark, base))


def _nb_scores(tokens: DataFrame, obs: DataFrame) -> DataFrame:
    spark = tokens.sparkSession
    model = write_table(models.nb_train(tokens, models.training_traces(obs)),
                        new_run_dir(spark, "nb_model") + "/model")
    all_obs = obs.select(*KEY, F.col("ERROR").alias("is_error"))
    return models.nb_predict(tokens, all_obs, model)


def _error_prediction(spark: SparkSession, base: str, logtypes, job: str) -> DataFrame:
    run = new_run_dir(spark, job)
    tokens, obs = _nb_inputs(spark, base, logtypes)
    model = write_table(models.nb_train(tokens, models.training_traces(obs)), run + "/model")
    scored = models.nb_predict(tokens, models.test_traces(obs), model)
    return write_table(scored, run + "/scored")


def error_prediction_nb(spark: SparkSession, base: str) -> DataFrame:
    """Train on trace_id mod 5 != 4, write the model, score and write the held-out traces."""
    return _error_prediction(spark, base, None, "error_prediction")


def error_prediction_err_only(spark: SparkSession, base: str) -> DataFrame:
    """The same with tokens of ERR lines only: the narrow baseline."""
    return _error_prediction(spark, base, ["ERR"], "error_prediction_err")


def error_early_warning(spark: SparkSession, base: str, minutes: tuple[int, ...] = (1, 5, 15, 60)) -> DataFrame:
    """Score held-out traces on their first minutes only, and write how good such warnings are."""
    run = new_run_dir(spark, "early_warning")
    lines, obs = read_all_lines(spark, base), read_observations(spark, base)
    tokens = text.trace_tokens(lines.where(~models.holdout()))
    model = write_table(models.nb_train(tokens, models.training_traces(obs)), run + "/model")
    warnings = write_table(models.early_warning(lines, models.test_traces(obs), model, minutes), run + "/warnings")
    write_table(models.warning_quality(warnings), run + "/quality")
    return warnings


def classification_metrics(spark: SparkSession, base: str) -> DataFrame:
    return models.classification_metrics(error_prediction_nb(spark, base))


def sentiment_labels(spark: SparkSession, base: str) -> DataFrame:
    return models.sentiment_labels(read_all_lines(spark, base), read_tone_words(spark, base))


def _both_models(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """Naive Bayes scores and sentiment labels of all traces, from one reading of the logs."""
    tokens, sentiment = models.tokens_and_sentiment(read_all_lines(spark, base), read_tone_words(spark, base))
    return _nb_scores(tokens, read_observations(spark, base)), sentiment


def nb_sa_correlation(spark: SparkSession, base: str) -> DataFrame:
    """How far Naive Bayes and each sentiment score agree."""
    return models.nb_sa_correlation(*_both_models(spark, base))


def score_examples(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """Traces on which Naive Bayes and each sentiment score agree or differ most clearly."""
    return models.score_examples(*_both_models(spark, base), read_all_lines(spark, base), read_tone_words(spark, base), k)


# --- failures and their history --------------------------------------------------------------


def time_to_failure(spark: SparkSession, base: str) -> DataFrame:
    """How the chance of running without failure falls with time, per template."""
    return observations.time_to_failure(read_observations(spark, base))


def telescope_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """When several observations are recorded on the same telescope, and which."""
    return observations.telescope_conflicts(read_observations(spark, base))


def error_rate_changes(spark: SparkSession, base: str) -> DataFrame:
    """When each system's error rate changed, and the rate before and after."""
    return changes.error_rate_changes(read_all_lines(spark, base))


def unusual_event_order(spark: SparkSession, base: str) -> DataFrame:
    """How unusual the order of events in each trace is, and its strangest step."""
    return event_order.unusual_event_order(read_all_lines(spark, base), read_observations(spark, base))


def new_in_failure(spark: SparkSession, base: str) -> DataFrame:
    """Messages of failed observations that no earlier successful run had logged."""
    return failures.new_in_failure(read_all_lines(spark, base), read_observations(spark, base))


def log_message_types(spark: SparkSession, base: str) -> DataFrame:
    """The kinds of message in the logs; writes the type of every distinct text."""
    run = new_run_dir(spark, "message_types")
    lines = read_all_lines(spark, base)
    texts = write_table(lines.where(F.col("logtext").isNotNull()).select("instrument", "logtext").distinct(), run + "/texts")
    types = write_table(message_types.text_types(texts), run + "/types")
    return message_types.message_types(message_types.traces_of_texts(lines, whole=False), types)


def failure_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Sequences of log events that are typical of failed observations."""
    return sequences.failure_sequences(read_all_lines(spark, base), read_observations(spark, base))
