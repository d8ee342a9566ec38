"""Packing tokenised documents into fixed windows by non-negative least squares.

Documents are cut into full windows and a remainder. All combinations of up to three
remainder lengths that fill a window exactly are the columns of a least-squares problem
whose right-hand side is the corpus-wide histogram of remainders: its non-negative
solution says how often to repeat each combination. The repeats are rounded, leftover
lengths are combined greedily, and what still has no partner is laid end to end and cut
at window borders, so that only the very last window of the corpus holds padding.

Only the histogram and the plan, whose sizes depend on the window alone, pass through
the driver. A document finds its place from its rank among the remainders of its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightlog.llm.tables import stored, texts
from nightlog.llm.tokens import END_OF_TEXT, byte_bpe
from nightlog.operators.partitioning import spread

END_ID = 0


@dataclass
class Plan:
    """Where the remainders of each length go. The slots of length ``n`` are the entries
    ``first[n]:first[n + 1]``; ``upto`` counts the slots of that length up to and with the
    entry, whose copies fill sequences from ``sequence`` on, each at ``offset``."""

    window: int
    first: np.ndarray
    upto: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    planned: np.ndarray
    tail_start: np.ndarray
    tail_sequence: int


def combinations(window: int) -> np.ndarray:
    """All multisets of two or three lengths that sum to ``window``; 0 pads the pairs."""
    a = np.arange(0, window // 3 + 1)
    low, many = a, (window - a) // 2 - a + 1
    many[0] -= 1
    first = np.repeat(low, many)
    start = np.repeat(np.cumsum(many) - many, many)
    second = np.arange(len(first)) - start + np.maximum(first, 1)
    return np.stack([first, second, window - first - second], 1)


def repeat_counts(histogram: np.ndarray, columns: np.ndarray, steps: int = 400) -> np.ndarray:
    """Repeats x >= 0 that minimise ``|A x - histogram|``, where column s of A counts the
    lengths of combination s; by accelerated projected gradient steps."""
    scale = max(float(histogram.max()), 1.0)
    goal = histogram / scale
    goal[0] = 0
    size = len(goal)
    reach = np.bincount(columns[:, 1:].ravel(), minlength=size) + np.bincount(columns[:, 0], minlength=size)
    step = 1.0 / (3.0 * np.maximum(reach[columns].max(axis=1), 1))
    x = y = np.zeros(len(columns))
    t = 1.0
    for _ in range(steps):
        made = sum(np.bincount(columns[:, k], weights=y, minlength=size) for k in range(3))
        made[0] = 0
        miss = made - goal
        following = np.maximum(0.0, y - step * miss[columns].sum(axis=1))
        grown = (1 + np.sqrt(1 + 4 * t * t)) / 2
        y = following + (t - 1) / grown * (following - x)
        x, t = following, grown
    return x * scale


def make_plan(histogram: np.ndarray, full: int, window: int) -> Plan:
    """``histogram[n]``: documents with a remainder of ``n`` tokens; ``full``: full windows."""
    columns = combinations(window)
    wanted = np.rint(repeat_counts(histogram.astype(float), columns)).astype(np.int64)
    left = histogram.astype(np.int64).copy()
    left[0] = 0
    entries, sequence = [], full
    order = np.argsort(-wanted, kind="stable")
    rounds = (order[wanted[order] > 0], np.arange(len(columns)))
    for greedy, chosen in enumerate(rounds):
        for s in chosen.tolist():
            lengths = [int(n) for n in columns[s] if n]
            times = min(left[n] // lengths.count(n) for n in lengths)
            times = int(times if greedy else min(times, wanted[s]))
            if times <= 0:
                continue
            at = 0
            for n in lengths:
                entries.append((n, times, sequence, at))
                left[n] -= times
                at += n
            sequence += times
    table = np.array(entries, np.int64).reshape(-1, 4)
    table = table[np.argsort(table[:, 0], kind="stable")]
    first = np.searchsorted(table[:, 0], np.arange(window + 1))
    running = np.concatenate([[0], np.cumsum(table[:, 1])])
    upto = running[1:] - running[first[table[:, 0]]]
    sizes = np.arange(window) * left
    return Plan(window, first, upto, table[:, 2], table[:, 3], histogram - left,
                np.cumsum(sizes) - sizes, sequence)


def _binary(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Consecutive runs of ``data``, each ``lengths[i]`` values long, as binary values."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths * data.itemsize, out=offsets[1:])
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(data)]).cast(pa.binary())


def _ranks(values: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Rank of each value among the equal ones, going on from the counts in ``seen``."""
    order = np.argsort(values, kind="stable")
    ordered = values[order]
    ranks = np.empty(len(values), np.int64)
    ranks[order] = np.arange(len(values)) - np.searchsorted(ordered, ordered) + seen[ordered]
    seen += np.bincount(values, minlength=len(seen))
    return ranks


def _tokenise(window: int, folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_bpe(folder).encode
        part = TaskContext.get().partitionId()
        seen, full = np.zeros(window, np.int64), 0
        end = np.array([END_ID], np.uint16)
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                ids = [x for text in batch.column(1).to_pylist()
                       for x in (np.array(encode(text, allowed_special={END_OF_TEXT[0]}), np.uint16), end)]
                tokens = np.array([len(x) + 1 for x in ids[::2]], np.int64)
                rest, whole_windows = tokens % window, tokens // window
                before = full + np.cumsum(whole_windows) - whole_windows
                full += int(whole_windows.sum())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(np.full(len(tokens), part, np.int32)), pa.array(tokens),
                     pa.array(before), pa.array(rest.astype(np.int32)), pa.array(_ranks(rest, seen)),
                     _binary(np.concatenate(ids), tokens)],
                    names=["doc_id", "part", "doc_tokens", "full_rank", "rest", "rest_rank", "ids"])

    return run


def _place(plan: Plan):
    window = plan.window

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, full_rank, rest, rank = (
                batch.column(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in (1, 2, 3, 4))
            full = tokens // window
            # a remainder either fills one slot of the plan or lies in the tail, cut at most once
            sequence, offset = np.zeros(len(rest), np.int64), np.zeros(len(rest), np.int64)
            slotted = rank < plan.planned[rest]
            for n in np.unique(rest[slotted]):
                rows = np.flatnonzero(slotted & (rest == n))
                lo, hi = plan.first[n], plan.first[n + 1]
                k = lo + np.searchsorted(plan.upto[lo:hi], rank[rows], "right")
                before = np.where(k > lo, plan.upto[k - 1], 0)
                sequence[rows] = plan.sequence[k] + rank[rows] - before
                offset[rows] = plan.offset[k]
            tail = ~slotted & (rest > 0)
            at = plan.tail_start[rest] + (rank - plan.planned[rest]) * rest
            sequence[tail] = plan.tail_sequence + at[tail] // window
            offset[tail] = at[tail] % window
            head = np.minimum(rest, window - offset)
            parts = full + (rest > 0) + (head < rest)
            doc = np.repeat(np.arange(len(rest)), parts)
            k = np.arange(len(doc)) - np.repeat(np.cumsum(parts) - parts, parts)
            whole, second = k < full[doc], k == full[doc] + 1
            start = np.where(second, full[doc] * window + head[doc], k * window)
            length = np.where(whole, window, np.where(second, rest[doc] - head[doc], head[doc]))
            _, offsets, data = batch.column(5).cast(pa.large_binary()).buffers()
            bounds = np.frombuffer(offsets, np.int64)[batch.column(5).offset:][: len(rest) + 1]
            ids = np.frombuffer(data, np.uint8)[bounds[0]: bounds[-1]].view(np.uint16).astype("<u4")
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(doc)), pa.array(start), pa.array(length), pa.array(tokens[doc]),
                 pa.array(np.where(whole, full_rank[doc] + k, sequence[doc] + second)),
                 pa.array(np.where(whole | second, 0, offset[doc])), _binary(ids, length)],
                names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    return run


def pack(docs: DataFrame, tokenizer_folder: str, window: int = 1024) -> DataFrame:
    """Pieces of all documents, packed into sequences of ``window`` tokens.

    A document is the ids of its text followed by id 0. Result, per piece: ``doc_id``,
    ``start`` (ids of the document before it), ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` (its place in the sequence) and ``ids`` (little-endian
    unsigned 32-bit). A missing or empty text is the single id 0; a missing ``doc_id``
    stays null; repeated rows are packed once each; no documents give no pieces.
    """
    schema = ("doc_id bigint, part int, doc_tokens bigint, full_rank bigint, rest int, rest_rank bigint, ids binary")
    tokens = stored(spread(texts(docs)).mapInArrow(_tokenise(window, tokenizer_folder), schema), "tokens")
    counts = stored(tokens.groupBy("part", "rest").agg(
        F.count("*").alias("n"), F.sum(F.expr(f"doc_tokens div {window}")).alias("full")), "lengths")
    histogram = np.zeros(window, np.int64)
    full = 0
    for row in counts.groupBy("rest").agg(F.sum("n").alias("n"), F.sum("full").alias("full")).collect():
        histogram[row.rest] = row.n
        full += row.full
    plan = make_plan(histogram, full, window)
    parts = counts.groupBy("part").agg(F.sum("full").alias("full"))
    parts = parts.select("part", F.coalesce(
        F.sum("full").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("full_base"))
    bases = stored(counts.join(parts, "part").select(
        "part", "rest", "full_base",
        F.coalesce(F.sum("n").over(Window.partitionBy("rest").orderBy("part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("rest_base")), "bases")
    placed = tokens.join(bases, ["part", "rest"]).select(
        "doc_id", "doc_tokens", (F.col("full_rank") + F.col("full_base")).alias("full_rank"), "rest",
        (F.col("rest_rank") + F.col("rest_base")).alias("rest_rank"), "ids")
    return placed.mapInArrow(_place(plan), "doc_id bigint, start bigint, length bigint, doc_tokens bigint, "
                                           "sequence_id bigint, offset bigint, ids binary")
