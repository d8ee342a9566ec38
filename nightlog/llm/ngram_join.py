"""Similarity join of documents on their word shingles, by signature trees.

A document is its set of distinct word shingles; two documents link when the Jaccard
similarity of their sets reaches a threshold. The join runs in these steps:

1. Documents with equal sets form a class, and one of them stands for it.
2. Classes that may link are brought together: each gets ``BANDS`` keys, each made of
   ``ROWS`` minimum hashes. Two sets of similarity s share a key with probability
   ``1 - (1 - s**ROWS)**BANDS``: all but 2e-13 of the pairs at 0.85, and all but 4e-9 at
   0.8. Classes connected through shared keys form a neighbourhood.
3. A signature tree (:mod:`nightlog.llm.signature_tree`) finds the links of each
   neighbourhood exactly. A neighbourhood larger than ``BLOCK`` classes is cut into blocks,
   twice in different ways; classes that its largest component has not absorbed by then are
   compared with every block, so that no link between components is missed.
4. Links are merged into components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightlog.llm.bytes_of_text import mix, pieces, shingles, words
from nightlog.llm.components import components
from nightlog.llm.signature_tree import links
from nightlog.llm.tables import filter_of, may_hold, stored, texts
from nightlog.operators.partitioning import spread

BANDS, ROWS = 50, 5
BLOCK = 4096

_SEEDS = mix(np.arange(1, 2 * BANDS * ROWS + 1, dtype=np.uint64))
_FLIPS = (_SEEDS[: BANDS * ROWS] >> np.uint64(32)).astype(np.uint32)
_FACTORS = (_SEEDS[BANDS * ROWS:] >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_WEIGHTS = (_SEEDS[: BANDS * ROWS] | np.uint64(1)).reshape(BANDS, ROWS)


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    for _, offsets, data in pieces(column):
        found = words(offsets, data)
        for a, b in zip(found.rows[:-1].tolist(), found.rows[1:].tolist(), strict=True):
            yield np.unique(shingles(found.hashes[a:b], size))


def band_keys(elements: np.ndarray) -> np.ndarray:
    least = np.full(BANDS * ROWS, np.iinfo(np.uint32).max, np.uint32)
    high = (elements >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(high), 1024):
        np.minimum(least, ((high[at: at + 1024, None] ^ _FLIPS) * _FACTORS).min(axis=0), out=least)
    return mix((least.reshape(BANDS, ROWS).astype(np.uint64) * _WEIGHTS).sum(axis=1, dtype=np.uint64)
               + np.arange(BANDS, dtype=np.uint64))


def _describe(size: int):
    def run(batches):
        for whole in batches:
            for at in range(0, whole.num_rows, 2000):
                batch = whole.slice(at, 2000)
                sets = list(shingle_sets(batch.column(1), size))
                total = lambda odd: np.array([mix(s + np.uint64(odd)).sum(dtype=np.uint64) for s in sets], np.uint64)
                keys = [band_keys(s).view(np.int64) if len(s) else None for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array(total(1).view(np.int64)), pa.array(total(2).view(np.int64)),
                     pa.array(keys, pa.list_(pa.int64()))],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "keys"])

    return run


def _shared_keys(flags: np.ndarray):
    """Nodes and those of their keys that other nodes may have too."""
    def run(batches):
        for batch in batches:
            nodes = np.repeat(batch.column(0).to_numpy(), BANDS)
            keys = batch.column(1).flatten().to_numpy()
            kept = may_hold(flags, keys)
            yield pa.RecordBatch.from_arrays([pa.array(nodes[kept]), pa.array(keys[kept])], names=["node", "key"])

    return run


def _likely(flags: np.ndarray):
    """Documents that may be in a neighbourhood."""
    def run(batches):
        for batch in batches:
            known = batch.column(0).is_valid().to_numpy(zero_copy_only=False)
            yield batch.filter(pa.array(known & may_hold(flags, batch.column(0).fill_null(0).to_numpy())))

    return run


def _sets(size: int):
    def run(batches):
        for whole in batches:
            for at in range(0, whole.num_rows, 2000):
                batch = whole.slice(at, 2000)
                values = [s.tobytes() for s in shingle_sets(batch.column(1), size)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(2), pa.array(values, pa.binary())], names=["node", "near", "elements"])

    return run


def _block_links(percent: int):
    def run(table: pa.Table) -> pa.Table:
        nodes = table["node"].to_numpy()
        sets = [np.frombuffer(x, np.uint64) for x in table["elements"].to_pylist()]
        groups = table["component"].to_numpy() if "component" in table.column_names else None
        sides = table["side"].to_numpy() if "side" in table.column_names else None
        found = np.array(links(sets, percent, groups, sides), np.int64).reshape(-1, 2)
        return pa.table({"a": nodes[found[:, 0]], "b": nodes[found[:, 1]]},
                        schema=pa.schema([("a", pa.int64()), ("b", pa.int64())]))

    return run


def _in_blocks(sets: DataFrame, salt: int, percent: int) -> DataFrame:
    block = F.pmod(F.xxhash64("node", F.lit(salt)), F.col("blocks"))
    return sets.withColumn("block", block).groupBy("near", "block").applyInArrow(_block_links(percent), "a bigint, b bigint")


def _left_over(sets: DataFrame, found: DataFrame, percent: int, block: int) -> DataFrame:
    """Links between different components of the neighbourhoods that were cut into blocks."""
    placed = stored(sets.join(found.withColumnRenamed("component", "own"), "node", "left").withColumn(
        "component", F.coalesce("own", "node")).drop("own"), "blocks")
    counts = placed.groupBy("near", "component").agg(F.count("*").alias("n"))
    largest = counts.groupBy("near").agg(
        F.max_by("component", F.struct("n", "component")).alias("largest"),
        F.ceil((F.sum("n") - F.max("n")) / block).cast("long").alias("rounds")).where("rounds > 0")
    placed = placed.join(largest, "near").withColumn("home", F.pmod(F.xxhash64("node", F.lit(7)), "blocks"))
    probes = placed.where("component <> largest").withColumn("side", F.lit(1)).withColumn(
        "round", F.pmod(F.xxhash64("node", F.lit(8)), "rounds")).withColumn(
        "home", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    targets = placed.withColumn("side", F.lit(0)).withColumn(
        "round", F.explode(F.sequence(F.lit(0).cast("long"), F.col("rounds") - 1)))
    both = probes.unionByName(targets).select("near", "home", "round", "side", "component", "node", "elements")
    return both.groupBy("near", "home", "round").applyInArrow(_block_links(percent), "a bigint, b bigint")


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80, block: int = BLOCK) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` (the smallest ``doc_id`` reachable
    through links, the own one included) of every row of ``docs``.

    Words are what stands between ASCII white space, A-Z in lower case; a text of fewer
    than ``size`` words is one shingle. Documents without words link with nothing, and so
    do rows without a ``doc_id``, whose component is null. Rows that share a ``doc_id``
    are one node: they share their component.
    """
    source = spread(texts(docs))
    described = stored(source.mapInArrow(
        _describe(size), "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, keys array<bigint>"), "shingles")
    classes = stored(described.where("n_shingles > 0 and doc_id is not null").groupBy("set_a", "set_b").agg(
        F.min("doc_id").alias("node"), F.first("keys").alias("keys")), "classes")

    keys = classes.select("node", F.explode("keys").alias("key"))
    hubs = keys.groupBy("key").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub <> last")
    hubs = stored(hubs, "hubs")
    shared = classes.select("node", "keys").mapInArrow(_shared_keys(filter_of(hubs, F.col("key"))), "node bigint, key bigint")
    near = components(shared.join(hubs, "key").select(F.col("node").alias("a"), F.col("hub").alias("b")))
    near = near.withColumnRenamed("component", "near")

    members = near.join(classes.select("node"), "node", "left_semi")
    sizes = members.groupBy("near").agg(F.ceil(F.count("*") / block).cast("long").alias("blocks"))
    likely = source.mapInArrow(_likely(filter_of(members, F.col("node"))), "doc_id bigint, text string")
    wanted = likely.join(members, F.col("doc_id") == F.col("node")).select("doc_id", "text", "near")
    sets = stored(wanted.mapInArrow(_sets(size), "node bigint, near bigint, elements binary")
                  .where(F.length("elements") > 0).join(sizes, "near"), "sets")
    linked = stored(_in_blocks(sets, 0, percent), "links")
    large = sets.where("blocks > 1")
    if not large.isEmpty():
        linked = stored(linked.unionByName(_in_blocks(large, 1, percent)), "links")
        linked = linked.unionByName(stored(_left_over(large, components(linked), percent, block), "links"))
    same_id = classes.join(described.select("doc_id", "set_a", "set_b"), ["set_a", "set_b"]).where(
        "doc_id <> node").select(F.col("doc_id").alias("a"), F.col("node").alias("b"))
    repeated = described.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1 and doc_id is not null")
    linked = linked.unionByName(same_id.join(repeated.select(F.col("doc_id").alias("a")), "a", "left_semi"))

    labels = components(linked)
    named = classes.select("set_a", "set_b", "node").join(labels, "node", "left").select(
        "set_a", "set_b", F.coalesce("component", "node").alias("component"))
    return described.drop("keys").join(named, ["set_a", "set_b"], "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.when(F.col("doc_id").isNotNull(), F.col("component")))
        .otherwise(F.col("doc_id")).alias("component_id"))
