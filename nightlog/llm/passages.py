"""Removing passages that repeat across documents.

Every text is cut into sentences, and every run of consecutive sentences that is long
enough to be no coincidence is hashed. Runs with equal hashes are joined over the whole
corpus: the document with the smallest id keeps the passage, and in all others, and in later
places of the same document, the sentences of the run are removed. Longer passages are
covered by their overlapping runs.

A passage may also begin and end in mid-sentence, or have no sentences. So the text is hashed
by stretches of words as well: of all stretches that begin within ``WINDOW`` words of each
other, the one with the smallest hash is taken. The choice depends on nothing but these words,
so two texts that share ``STRETCH + WINDOW - 1`` words in a row share a stretch that was taken,
and the stretches overlap or touch.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightlog.llm.bytes_of_text import buffers, pieces, range_hashes, words
from nightlog.llm.tables import filter_of, may_hold, stored, texts
from nightlog.operators.partitioning import spread

#: A run has at least so many sentences and words; longer sentences are cut.
SENTENCES, WORDS, LONGEST = 2, 12, 24

#: Words of a stretch, and how many starts in a row one is taken from: 50 equal words suffice.
STRETCH, WINDOW = 26, 25

_ENDS = np.zeros(256, bool)
_ENDS[[ord(c) for c in ".!?"]] = True


def _sentences(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """First words of the sentences of one text, and the number of words."""
    last = _ENDS[data[ends - 1]]
    lines = np.concatenate([[0], np.cumsum(data == 10)])
    last[:-1] |= lines[starts[1:]] > lines[ends[:-1]]
    bounds = np.concatenate([[0], np.flatnonzero(last[:-1]) + 1, [len(starts)]])
    extra = [np.arange(a + LONGEST, b, LONGEST) for a, b in zip(bounds[:-1], bounds[1:], strict=True) if b - a > LONGEST]
    return np.sort(np.concatenate([bounds, *extra])) if extra else bounds


def _runs(bounds: np.ndarray) -> np.ndarray:
    """``(first word, end)`` of the shortest long-enough run from and up to each sentence."""
    count = len(bounds) - 1
    first = np.arange(count)
    stop = np.maximum(np.searchsorted(bounds, bounds[:-1] + WORDS), first + SENTENCES)
    forward = np.stack([first, stop], 1)[stop <= count]
    start = np.minimum(np.searchsorted(bounds, bounds[1:] - WORDS, "right") - 1, first + 1 - SENTENCES)
    backward = np.stack([start, first + 1], 1)[start >= 0]
    return bounds[np.unique(np.concatenate([forward, backward]), axis=0)]


def _stretches(hashes: np.ndarray) -> np.ndarray:
    """``(first word, end)`` of the stretches taken from a text with these word hashes."""
    if len(hashes) < STRETCH + WINDOW - 1:
        return np.zeros((0, 2), np.int64)
    first = np.arange(len(hashes) - STRETCH + 1)
    windows = np.lib.stride_tricks.sliding_window_view(range_hashes(hashes, first, first + STRETCH), WINDOW)
    taken = np.unique(windows.argmin(axis=1) + first[: len(windows)])
    return np.stack([taken, taken + STRETCH], 1)


def _hash_runs(shared: np.ndarray):
    """Runs of every text. ``part`` tells the texts of one id apart: their digest if ``shared``
    holds the id, else 0."""
    def run(batches):
        for batch in batches:
            ids, digests = (batch.column(k).to_numpy() for k in (0, 2))
            yield from _runs_of(batch, np.where(may_hold(shared, ids), digests, 0))

    return run


def _runs_of(batch: pa.RecordBatch, part: np.ndarray):
    for row, offsets, data in pieces(batch.column(1)):
        found = words(offsets, data)
        docs, hashes, starts, ends, again = [], [], [], [], []
        for i, (a, b) in enumerate(zip(found.rows[:-1].tolist(), found.rows[1:].tolist(), strict=True)):
            if b - a < WORDS:
                continue
            lo, hi = int(offsets[i]), int(offsets[i + 1])
            runs = np.concatenate([_runs(_sentences(data[lo:hi], found.starts[a:b] - lo, found.ends[a:b] - lo)),
                                   _stretches(found.hashes[a:b])])
            runs = np.unique(runs, axis=0)
            if not len(runs):
                continue
            values = range_hashes(found.hashes[a:b], runs[:, 0], runs[:, 1])
            repeated = np.ones(len(values), bool)
            repeated[np.unique(values, return_index=True)[1]] = False
            docs.append(np.full(len(runs), row + i))
            hashes.append(values)
            starts.append(found.starts[a + runs[:, 0]] - lo)
            ends.append(found.ends[a + runs[:, 1] - 1] - lo)
            again.append(repeated)
        if docs:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(np.concatenate(docs))), pa.array(part[np.concatenate(docs)]),
                 pa.array(np.concatenate(hashes).view(np.int64)),
                 pa.array(np.concatenate(starts).astype(np.int32)), pa.array(np.concatenate(ends).astype(np.int32)),
                 pa.array(np.concatenate(again))], names=["doc_id", "part", "run", "start", "end", "again"])


_REMOVED = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def _cut(batches):
    """Texts without the byte ranges of column 2, and the ranges in code points."""
    for whole in batches:
        for at in range(0, whole.num_rows, 1000):
            batch = whole.slice(at, 1000)
            offsets, data = buffers(batch.column(1))
            out, removed = [], []
            for i, ranges in enumerate(batch.column(2).to_pylist()):
                text = data[offsets[i]: offsets[i + 1]]
                if not ranges:
                    out.append(text.tobytes())
                    removed.append([])
                    continue
                edge = np.zeros(len(text) + 1, np.int32)
                np.add.at(edge, [r["start"] for r in ranges], 1)
                np.add.at(edge, [r["end"] for r in ranges], -1)
                gone = np.cumsum(edge[:-1]) > 0
                change = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]])))
                points = np.concatenate([[0], np.cumsum((text & 0xC0) != 0x80)])[change]
                out.append(text[~gone].tobytes())
                removed.append([{"start": a, "end": b} for a, b in points.reshape(-1, 2).tolist()])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(out, pa.binary()).cast(pa.string()), pa.array(removed, _REMOVED)],
                names=["doc_id", "text", "removed"])


def remove_repeated(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` without repeated passages and ``removed``, the ``start`` and ``end``
    of what was cut from the original text in code points, for every row of ``docs``.

    A passage repeats if at least two sentences with at least twelve words together agree in
    all words, whatever the case of A-Z and the white space, or if any 50 words in a row do. Where
    a passage begins or ends in mid-sentence, fewer than ``WINDOW`` words of it may stay at that
    edge. A missing text comes back empty.
    Rows that share a ``doc_id`` count as one document, so nothing is removed from one text
    because another text of the same id has it; rows without an id are left whole.
    """
    source = spread(texts(docs))
    named = source.where("doc_id is not null").withColumn("digest", F.xxhash64("text"))
    shared = filter_of(named.groupBy("doc_id").agg(F.min("digest").alias("low"), F.max("digest").alias("high")).where("low <> high"), F.col("doc_id"))
    runs = stored(named.mapInArrow(_hash_runs(shared), "doc_id bigint, part bigint, run bigint, start int, end int, again boolean"), "runs")
    keepers = runs.groupBy("run").agg(F.min("doc_id").alias("keeper"), F.max("doc_id").alias("last")).where("keeper <> last").select("run", "keeper")
    # both ends of a run in one number, as most of the work is moving runs to their equals
    place = F.shiftleft(F.col("start").cast("bigint"), 32).bitwiseOR(F.col("end").cast("bigint")).alias("place")
    later = runs.where("not again").select("doc_id", "part", "run", place).join(keepers, "run").where("doc_id > keeper")
    repeated = later.select("doc_id", "part", "place").unionByName(runs.where("again").select("doc_id", "part", place))
    start, end = F.shiftright("place", 32).cast("int"), F.col("place").bitwiseAND((1 << 32) - 1).cast("int")
    ranges = repeated.groupBy(F.col("doc_id").alias("of"), "part").agg(
        F.collect_list(F.struct(start.alias("start"), end.alias("end"))).alias("ranges"))
    mine = (F.col("doc_id") == F.col("of")) & ((F.col("part") == 0) | (F.col("part") == F.xxhash64("text")))
    marked = source.join(ranges, mine, "left").select("doc_id", "text", "ranges")
    return marked.mapInArrow(_cut, "doc_id bigint, text string, removed array<struct<start:int,end:int>>")
