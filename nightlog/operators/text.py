"""Event strings, digit-free templates, vocabulary profiles and command-name extraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightlog.functions.text import (
    command_tokens as command_tokens_col,
    event_text as event_text_col,
    extract_command as extract_command_col,
    strip_digits,
    word_pieces,
)
from nightlog.operators.partitioning import spread
from nightlog.schema import DATASET, KEY, RECORD

LINE_ID_COLUMNS = [*RECORD, *KEY]


def event_text(lines: DataFrame) -> DataFrame:
    """Add ``event`` (five space-prefixed fields) and ``tokenized`` (event without ASCII digits)."""
    return lines.withColumn("event", event_text_col()).withColumn("tokenized", strip_digits("event"))


def event_profile(lines: DataFrame) -> DataFrame:
    """Per dataset and column (event, tokenized): rows, distinct values, top value and its count.

    Lines are first counted per event, with map-side partial aggregation, and digits are
    deleted from the distinct events only; ties for the top value go to the smallest
    string in code-point order.
    """
    events = lines.groupBy(*DATASET, event_text_col().alias("event")).agg(F.count(F.lit(1)).alias("c"))
    long = events.withColumn("tokenized", strip_digits("event")).unpivot(
        [*DATASET, "c"], ["event", "tokenized"], "column", "value")
    counts = long.groupBy(*DATASET, "column", "value").agg(F.sum("c").alias("c"))
    return counts.groupBy(*DATASET, "column").agg(
        F.sum("c").cast("bigint").alias("n"),
        F.count(F.lit(1)).alias("n_unique"),
        F.min_by("value", F.struct((-F.col("c")).alias("neg"), F.col("value").alias("v"))).alias("top"),
        F.max("c").alias("freq"),
    )


def vocabulary_reduction(lines: DataFrame) -> DataFrame:
    """Distinct event strings per dataset before and after digit removal, which only the
    distinct events go through."""
    events = lines.select(*DATASET, event_text_col().alias("event")).distinct()
    return events.groupBy(*DATASET).agg(
        F.count(F.lit(1)).alias("n_events"), F.count_distinct(strip_digits("event")).alias("n_tokenized")
    )


def message_templates(lines: DataFrame) -> DataFrame:
    """Digit-free message texts per dataset, with row and trace counts."""
    t = lines.where(F.col("logtext").isNotNull()).withColumn("template", strip_digits("logtext"))
    return t.groupBy(*DATASET, "template").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("trace_id").alias("n_traces")
    )


def top_error_messages(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent ERR templates per instrument (ties by template)."""
    err = lines.where((F.col("logtype") == "ERR") & F.col("logtext").isNotNull())
    counts = err.groupBy("instrument", strip_digits("logtext").alias("template")).agg(
        F.count(F.lit(1)).alias("n")
    )
    w = Window.partitionBy("instrument").orderBy(F.col("n").desc(), F.col("template").asc())
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def command_tokens(lines: DataFrame) -> DataFrame:
    """Tokens of lines whose text contains 'command' (case-sensitive)."""
    return lines.where(F.col("logtext").contains("command")).select(
        *LINE_ID_COLUMNS, command_tokens_col("logtext").alias("tokens")
    )


def extract_command(lines: DataFrame) -> DataFrame:
    """Lines that name a command, with the name.

    A line can only name one if its text contains 'command', so that cheap filter
    (pushed to the Parquet scan) comes before tokenising.
    """
    tok = command_tokens(lines)
    return tok.select(*LINE_ID_COLUMNS, extract_command_col(F.col("tokens")).alias("command")).where(
        F.col("command").isNotNull()
    )


def command_discovery(lines: DataFrame) -> DataFrame:
    """Distinct command names per trace."""
    return extract_command(lines).select(*KEY, "command").distinct()


def line_tokens(lines: DataFrame, logtypes: list[str] | None = None, spread_lines: bool = True) -> DataFrame:
    """Add ``pieces``: the word tokens of each line's event string, not yet lower-cased
    (see :func:`nightlog.functions.text.word_pieces`).

    ``spread_lines`` spreads lines read straight from files over all cores first (see
    :func:`nightlog.operators.partitioning.spread`); pass False for a frame that is
    already the output of a join or a shuffle, or a small selection of lines."""
    if logtypes is not None:
        lines = lines.where(F.col("logtype").isin(*logtypes))
    if spread_lines:
        lines = spread(lines)
    return lines.withColumn("pieces", word_pieces(event_text_col()))


def trace_tokens(lines: DataFrame, logtypes: list[str] | None = None) -> DataFrame:
    """Token occurrences per trace. ``logtypes=['ERR']`` keeps only error lines."""
    tok = line_tokens(lines.select(*KEY, "logtype", "system", "keywname", "keywvalue", "logtext"), logtypes)
    # explode_outer plus a null filter, not explode: for explode the optimizer infers
    # ``size(pieces) > 0`` and pushes it to the scan, which would tokenise every line
    # twice, the first time before the lines are spread over the cores.
    return (
        tok.select(*KEY, F.explode_outer("pieces").alias("piece"))
        .where(F.col("piece").isNotNull())
        .groupBy(*KEY, F.lower("piece").alias("token"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
