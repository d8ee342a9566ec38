"""Finding the kinds of message in the logs: which words are fixed and which are variable."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightlog.functions.text import TOKEN_SEPARATORS
from nightlog.operators.partitioning import look_up, partitions_for, with_spread_columns
from nightlog.session import checkpoint_root

#: Stands for one or more variable words.
ANY = "<*>"
#: So many letters of text count as one row when partitions are counted.
LETTERS_PER_ROW = 256


def _merged(words: Column) -> Column:
    """``words`` with each run of ``ANY`` reduced to one."""
    return F.filter(words, lambda w, i: (w != ANY) | (i == 0) | (F.get(words, i - 1) != ANY))


def _hashes(column: str) -> list[Column]:
    """Two 64-bit hashes that stand for a long value in a join, so that it is not shuffled."""
    return [F.xxhash64(F.lit(k), column).alias(f"hash_{k}") for k in (1, 2)]


def text_types(texts: DataFrame, least: int = 5, frequent: int = 1 << 20) -> DataFrame:
    """``instrument``, ``logtext`` and ``message_type`` of distinct texts.

    Words that hold a digit are variable. So is a word for which at least ``least`` different
    ones stand between the same other words. The other words of a place are compared by two
    64-bit sums over all words, less its own; long messages therefore cost no more per word
    than short ones. Each text looks up its form's type. A form may have most of the
    texts: those with more than ``frequent`` letters in all are looked up without bringing their texts together.
    """
    checkpoint_root(texts.sparkSession)
    marked = F.transform(F.array_remove(F.split("logtext", TOKEN_SEPARATORS), ""), lambda w: F.when(w.rlike("[0-9]"), ANY).otherwise(w))
    forms_of = with_spread_columns(texts, marked=marked).withColumn("form", _merged(F.col("marked"))).drop("marked")
    hashes = lambda seed: F.transform("form", lambda w, i: F.xxhash64(F.lit(seed), i, w))
    both = lambda array: F.aggregate(array, F.lit(0).cast("bigint"), lambda a, b: a.bitwiseXOR(b))
    forms = forms_of.groupBy("instrument", "form").agg(F.sum(F.length("logtext")).alias("letters")).select(
        "instrument", "form", "letters", F.size("form").alias("size"), both(hashes(1)).alias("all_1"), both(hashes(2)).alias("all_2")).checkpoint()
    form = ["instrument", "size", "all_1", "all_2"]
    words = forms.select(*form, F.posexplode("form").alias("place", "word"))
    rest = [F.col(f"all_{k}").bitwiseXOR(F.xxhash64(F.lit(k), "place", "word")).alias(f"rest_{k}") for k in (1, 2)]
    words = words.select(*form, "place", *rest)
    # forms are distinct, so those that agree in all other places have different words here
    context = ["instrument", "size", "place", "rest_1", "rest_2"]
    varied = words.groupBy(*context).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)
    places = words.join(varied, context, "left_semi").groupBy(*form).agg(F.collect_list("place").alias("places"))
    free = F.transform("form", lambda w, i: F.when(F.array_contains("places", i), ANY).otherwise(w))
    named = forms.join(places, form, "left").withColumn("places", F.coalesce("places", F.array().cast("array<int>"))).withColumn(
        "free", free).select("instrument", "letters", *_hashes("form"), F.array_join(_merged(F.col("free")), " ").alias("message_type"))
    parts = partitions_for(texts, (forms.agg(F.sum("letters")).first()[0] or 0) // LETTERS_PER_ROW)
    return look_up(forms_of.select("instrument", "logtext", *_hashes("form")), named, ["instrument", "hash_1", "hash_2"], "message_type",
                   "letters", ["logtext"], parts, frequent).select("instrument", "logtext", "message_type")


def traces_of_texts(lines: DataFrame, whole: bool = True) -> DataFrame:
    """How often each trace logged each text; unless ``whole``, two hashes stand for the text."""
    text = ["logtext"] if whole else _hashes("logtext")
    return lines.where(F.col("logtext").isNotNull()).groupBy("instrument", "period", "trace_id", *text).agg(F.count(F.lit(1)).alias("n"))


def message_types(uses: DataFrame, types: DataFrame) -> DataFrame:
    """Lines, distinct texts and traces per instrument and message type, from
    :func:`traces_of_texts` and :func:`text_types`."""
    typed = types.select("instrument", *_hashes("logtext"), "message_type")
    text = _hashes("logtext") if "logtext" in uses.columns else ["hash_1", "hash_2"]
    per_trace = uses.select("instrument", "period", "trace_id", "n", *text).join(typed, ["instrument", "hash_1", "hash_2"]).groupBy("instrument", "message_type", "period", "trace_id").agg(F.sum("n").alias("n"))
    texts = types.groupBy("instrument", "message_type").agg(F.count(F.lit(1)).alias("n_texts"))
    return per_trace.groupBy("instrument", "message_type").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_traces")).join(
        texts, ["instrument", "message_type"]).select("instrument", "message_type", "n", "n_texts", "n_traces")
