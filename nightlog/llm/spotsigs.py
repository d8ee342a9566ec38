"""Document fingerprints from spot signatures.

A spot signature is a chain of content words that follows a very common word, its anchor.
Common words are spread over running prose and rare in headings, menus and tables, so the
set of signatures describes the prose of a page. A sentence start counts as an anchor too,
which gives texts in languages without listed anchors their signatures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Anchors: very common words of English, German, French and Spanish.
ANCHORS = (
    "a an and are as at be by for from has in is it of on or that the this to was were which with "
    "auf das dem den der des die ein eine für im ist mit nicht sich und von zu "
    "au aux dans de des du en est et il la le les par pas pour que qui sur un une "
    "al con del el es las lo los no para por se su una y"
).split()

CHAIN = 3


def _pattern(chain: int) -> str:
    common = "(?:" + "|".join(sorted(set(ANCHORS))) + r")(?!\p{L})"
    word = rf"(?!{common})\p{{L}}++"
    return rf"(?:^|[.!?\n]|(?<!\p{{L}}){common})\P{{L}}*+({word}(?:[^\p{{L}}.!?\n]++{word}){{0,{chain - 1}}})"


def signatures(text: Column, chain: int = CHAIN) -> Column:
    """Sorted distinct signature hashes of ``text``.

    A chain ends after ``chain`` content words, or before the next anchor. A text that is
    not empty but has no chain gets one signature of its whole text; an empty or missing
    text has none.
    """
    chains = F.regexp_extract_all(F.lower(text), F.lit(_pattern(chain)), F.lit(1))
    hashes = F.array_sort(F.array_distinct(F.transform(
        chains, lambda c: F.xxhash64(F.regexp_replace(c, r"\P{L}+", " ")))))
    return F.when(F.coalesce(text, F.lit("")) == "", F.array().cast("array<bigint>")).when(
        F.size(hashes) > 0, hashes).otherwise(F.array(F.xxhash64(text)))


def fingerprint(found: Column) -> Column:
    """Signature hashes as text: comma-joined hexadecimal numbers in ascending order."""
    return F.array_join(F.transform(found, F.hex), ",")


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two signature sets; 1 when both are empty."""
    common = F.size(F.array_intersect(a, b))
    together = F.size(a) + F.size(b) - common
    return F.when(together == 0, F.lit(1.0)).otherwise(common / together)


def near_duplicates(found: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Similar pairs among representatives, and who they represent.

    ``found`` has ``doc_id`` and ``signatures``. Result: ``doc_id``, ``class_id`` (the
    smallest ``doc_id`` with the same set) and ``similar``, the sorted other classes whose
    Jaccard similarity is at least ``threshold``. Documents without signatures are left out.

    Sets are dealt into partitions by their length, wide enough that similar sets lie in the
    same or neighbouring ones. Inside, only sets that share one of their first signatures
    meet: by the pigeonhole principle similar sets share one among the first
    ``n - ceil(threshold * n) + 1``, with rare signatures placed first.
    """
    sets = found.where("size(signatures) > 0 and doc_id is not null").groupBy("signatures").agg(
        F.min("doc_id").alias("class_id"))
    counts = sets.select(F.explode("signatures").alias("s")).groupBy("s").agg(F.count("*").alias("n"))
    shared = sets.select("class_id", F.size("signatures").alias("length"), F.explode("signatures").alias("s")).join(
        counts, "s").groupBy("class_id", "length").agg(F.array_sort(F.collect_list(F.struct("n", "s"))).alias("ranked"))
    shared = shared.withColumn("slot", F.floor(F.log("length") / F.log(F.lit(1 / threshold)) + 1e-9))
    first = shared.select("class_id", "length", "slot", F.explode(F.slice(
        "ranked", 1, F.col("length") - F.ceil(F.col("length") * threshold - 1e-9) + 1)).alias("spot")).where("spot.n > 1")
    left = first.select(F.col("class_id").alias("a"), F.col("length").alias("n_a"), F.col("spot.s").alias("s"),
                        F.explode(F.array("slot", F.col("slot") + 1)).alias("slot"))
    right = first.select(F.col("class_id").alias("b"), F.col("length").alias("n_b"), F.col("spot.s").alias("s"), "slot")
    pairs = left.join(right, ["s", "slot"]).where(
        "a <> b and n_a <= n_b and (n_a < n_b or a < b)").where(F.col("n_a") >= threshold * F.col("n_b") - 1e-9)
    pairs = pairs.select("a", "b").distinct()
    side = lambda name: sets.select(F.col("class_id").alias(name), F.col("signatures").alias(f"set_{name}"))
    pairs = pairs.join(side("a"), "a").join(side("b"), "b").where(
        likeness(F.col("set_a"), F.col("set_b")) >= threshold - 1e-12)
    similar = pairs.select(F.col("a").alias("class_id"), F.col("b").alias("other")).unionByName(
        pairs.select(F.col("b").alias("class_id"), F.col("a").alias("other"))).groupBy("class_id").agg(
        F.array_sort(F.collect_set("other")).alias("similar"))
    return found.select("doc_id", "signatures").join(sets, "signatures").join(similar, "class_id", "left").select(
        "doc_id", "class_id", F.coalesce("similar", F.array().cast("array<bigint>")).alias("similar"))
