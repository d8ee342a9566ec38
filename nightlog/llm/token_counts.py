"""Token counts that follow edits without re-encoding whole documents.

A document is cut where white space follows a visible character: no token spans such a
place, so its pieces can be encoded on their own. Pieces of about ``PIECE`` characters are
the leaves of a segment tree that holds characters and tokens of every subtree. An edit
finds its leaves by descending the tree, re-encodes them with the piece before as context,
and updates the sums above.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightlog.llm.tokens import counted
from nightlog.operators.partitioning import spread

PIECE = 512
_CUT = re.compile(r"(?<=\S)[ \n]")


def cut(text: str) -> list[str]:
    """Pieces of ``text`` of at least ``PIECE`` characters, but for the last."""
    pieces, start = [], 0
    while match := _CUT.search(text, start + PIECE):
        pieces.append(text[start: match.start()])
        start = match.start()
    return [*pieces, text[start:]]


@dataclass
class Tree:
    """``sums[level][node]`` holds the characters and tokens below a node; level 0 are the
    leaves, and each node above has two children."""

    sums: list[np.ndarray]

    @classmethod
    def over(cls, leaves: np.ndarray) -> Tree:
        sums = [leaves]
        while len(sums[-1]) > 1:
            below = sums[-1]
            sums.append(np.add.reduceat(below, np.arange(0, len(below), 2)))
        return cls(sums)

    @property
    def tokens(self) -> int:
        return int(self.sums[-1][0, 1])

    def leaf_at(self, place: int) -> tuple[int, int]:
        """The leaf that holds character ``place``, and where it starts."""
        node, start = 0, 0
        for level in reversed(self.sums[:-1]):
            node *= 2
            if node + 1 < len(level) and place >= start + level[node, 0]:
                start += int(level[node, 0])
                node += 1
        return node, start

    def replaced(self, first: int, end: int, leaves: np.ndarray) -> Tree:
        """The tree with leaves ``first:end`` replaced. As long as their number stays the same,
        only the sums above them are computed anew."""
        if len(leaves) != end - first:
            return Tree.over(np.concatenate([self.sums[0][:first], leaves, self.sums[0][end:]]))
        sums = [level.copy() for level in self.sums]
        sums[0][first:end] = leaves
        for below, above in zip(sums[:-1], sums[1:], strict=True):
            first, end = first // 2, (end + 1) // 2
            for node in range(first, end):
                above[node] = below[2 * node: 2 * node + 2].sum(axis=0)
        return Tree(sums)


def _leaves(pieces: list[str], encode) -> np.ndarray:
    return np.array([(len(p), len(encode(p))) for p in pieces], np.int64)


def edited(tree: Tree, text: str, start: int, end: int, new: str, encode) -> tuple[Tree, str, int]:
    """The tree and text after ``text[start:end]`` became ``new``, and the characters that
    were encoded for it. The character before the edit belongs to what is re-encoded, and so
    does everything up to the next leaf behind the edit that still begins at a cut."""
    start = min(max(start, 0), len(text))
    end = min(max(end, start), len(text))
    first, begin = tree.leaf_at(max(start - 1, 0))
    last, at = tree.leaf_at(end)
    stop = at + int(tree.sums[0][last, 0])
    region = text[begin:start] + new + text[end:stop]
    if not region and len(tree.sums[0]) > last + 1 - first:
        leaves = np.zeros((0, 2), np.int64)
    else:
        leaves = _leaves(cut(region), encode)
    return tree.replaced(first, last + 1, leaves), text[:start] + new + text[end:], len(region)


_LEAVES = "array<struct<chars:int,tokens:int>>"
_ARROW_LEAVES = pa.list_(pa.struct([("chars", pa.int32()), ("tokens", pa.int32())]))


def _packed(trees: list[Tree]) -> pa.Array:
    return pa.array([[{"chars": c, "tokens": t} for c, t in tree.sums[0].tolist()] for tree in trees], _ARROW_LEAVES)


def with_token_trees(docs: DataFrame, tokenizer_folder: str) -> DataFrame:
    """``docs`` reduced to ``doc_id``, ``text`` and an optional array ``edits``, plus ``leaves``
    (the tree's leaves; the sums above follow from them) and ``tokens``.

    A missing text counts as empty and has one leaf without tokens.
    """

    def run(batches):
        encode = counted(tokenizer_folder)
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                trees = [Tree.over(_leaves(cut(t), encode)) for t in batch.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, _packed(trees), pa.array([t.tokens for t in trees], pa.int64())],
                    names=[*batch.schema.names, "leaves", "tokens"])

    kept = [F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")]
    if "edits" in docs.columns:
        kept.append(F.col("edits").cast("array<struct<start:int,end:int,new:string>>").alias("edits"))
    source = spread(docs.select(*kept))
    fields = ", ".join(f"{name} {kind}" for name, kind in source.dtypes)
    return source.mapInArrow(run, f"{fields}, leaves {_LEAVES}, tokens bigint")


def apply_edits(trees: DataFrame, tokenizer_folder: str) -> DataFrame:
    """Apply to each row of ``trees`` (see :func:`with_token_trees`) its ``edits`` in order.

    An edit replaces code points ``start`` to ``end`` of the text as the edits before left it;
    places outside the text move to its nearest end, and a missing ``new`` deletes. Result:
    ``doc_id``, the new ``text``, ``leaves`` and ``tokens``, ``tokens_before`` and ``encoded``,
    the number of characters that were encoded again. A row without edits stays as it is.
    """

    def run(batches):
        encode = counted(tokenizer_folder)
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                columns = {name: batch.column(name).to_pylist() for name in ("text", "edits", "leaves")}
                texts, trees, encoded = [], [], []
                for text, edits, leaves in zip(*columns.values(), strict=True):
                    tree = Tree.over(np.array([(x["chars"], x["tokens"]) for x in leaves], np.int64).reshape(-1, 2))
                    total = 0
                    for e in edits or ():
                        tree, text, n = edited(tree, text, e["start"] or 0, e["end"] or 0, e["new"] or "", encode)
                        total += n
                    texts.append(text)
                    trees.append(tree)
                    encoded.append(total)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(texts, pa.string()), _packed(trees),
                     pa.array([t.tokens for t in trees], pa.int64()), batch.column("tokens"), pa.array(encoded, pa.int64())],
                    names=["doc_id", "text", "leaves", "tokens", "tokens_before", "encoded"])

    return trees.mapInArrow(run, f"doc_id bigint, text string, leaves {_LEAVES}, tokens bigint, "
                                 "tokens_before bigint, encoded bigint")
