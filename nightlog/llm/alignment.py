"""Aligning the tokens of two tokenizers over a corpus.

A text is encoded by a byte-level tokenizer (A) and a piece tokenizer (B). Places where tokens
of both end cut it into groups, and link the two tokens that end there. How often each pair of
ids is linked in the whole corpus says which A id stands for a B id.

Most groups are one token on either side with the same bytes. An array from each A id to the B
id of equal bytes recognises them, and each task counts them in a vector as long as the
vocabulary; only the other pairs are shuffled as pairs. Of two linked tokens, one is the end of
the other. So there are at most as many pairs as the vocabularies have bytes (some hundred
thousand), whatever the size of the corpus, and every task can hold their counts.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightlog.llm.tables import stored, texts
from nightlog.llm.tokens import byte_bpe, byte_tokens, piece_bpe, piece_tokens
from nightlog.operators.partitioning import spread

#: Tokens of A that are handled at once, but for longer texts.
TOKENS = 1 << 18


@dataclass
class Vocabularies:
    """``sizes_a`` and ``sizes_b``: bytes of each id; ``same``: B id with the bytes of an A id, or -1."""

    sizes_a: np.ndarray
    sizes_b: np.ndarray
    same: np.ndarray


@functools.lru_cache(maxsize=2)
def vocabularies(folder: str) -> Vocabularies:
    a, b = byte_tokens(folder), piece_tokens(folder)
    # B also has a piece for each single byte; one that is written as text comes later and wins
    ids = {token: i for i, token in enumerate(b)}
    return Vocabularies(*(np.array([len(t) for t in tokens], np.int64) for tokens in (a, b)),
                        np.array([ids.get(t, -1) for t in a], np.int64))


def _lists(ids: list[list[int]]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.fromiter((i for x in ids for i in x), np.int32, offsets[-1])))


def _encode(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, pieces, spelt = byte_bpe(folder).encode_ordinary, piece_bpe(folder), piece_tokens(folder)
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                a, b = [], []
                for text in batch.column(1).to_pylist():
                    ids = pieces.encode(text)
                    whole_text = " " + text
                    fits = text and b"".join(map(spelt.__getitem__, ids)) == whole_text.encode()
                    a.append(encode(whole_text) if fits else [])
                    b.append(ids if fits else [])
                yield pa.RecordBatch.from_arrays([batch.column(0), _lists(a), _lists(b)], names=["doc_id", "a", "b"])

    return run


def encoded(docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id`` and the ids ``a`` and ``b`` of each text, written once. Both are empty for texts
    that are missing or empty, or that B does not give back (it writes some signs otherwise)."""
    return stored(spread(texts(docs)).mapInArrow(_encode(folder), "doc_id bigint, a array<int>, b array<int>"), "encoded")


@dataclass
class Links:
    """Ids of consecutive texts and their links: link k joins tokens ``at_a[k]`` and ``at_b[k]``.
    The tokens and links of text i are ``rows_a[i]:rows_a[i + 1]`` and so on."""

    a: np.ndarray
    b: np.ndarray
    at_a: np.ndarray
    at_b: np.ndarray
    rows_a: np.ndarray
    rows_b: np.ndarray
    rows: np.ndarray

    @classmethod
    def between(cls, a: pa.ListArray, b: pa.ListArray, words: Vocabularies) -> Links:
        """Both sides of a text have the same bytes, so all texts are aligned in one go."""
        sides = []
        for ids, sizes in ((a, words.sizes_a), (b, words.sizes_b)):
            offsets = ids.offsets.to_numpy().astype(np.int64)
            values = ids.values.to_numpy()[offsets[0]: offsets[-1]]
            sides.append((values, np.cumsum(sizes[values]), offsets - offsets[0]))
        (ids_a, ends_a, rows_a), (ids_b, ends_b, rows_b) = sides
        both = np.zeros(int(ends_a[-1]) + 1 if len(ends_a) else 1, np.uint8)
        both[ends_a] += 1
        both[ends_b] += 1
        at_a, at_b = np.flatnonzero(both[ends_a] == 2), np.flatnonzero(both[ends_b] == 2)
        return cls(ids_a, ids_b, at_a, at_b, rows_a, rows_b, np.searchsorted(at_a, rows_a))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of whole rows with about ``TOKENS`` ids of A each."""
    for batch in batches:
        ends = batch.column(1).offsets.to_numpy()
        row = 0
        while row < batch.num_rows:
            end = max(row + 1, int(np.searchsorted(ends, ends[row] + TOKENS, "right")) - 1)
            yield batch.slice(row, end - row)
            row = end


def _count(folder: str):
    def rows(a, b, n) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(a.astype(np.int32)), pa.array(b.astype(np.int32)), pa.array(n.astype(np.int64))], names=["a", "b", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabularies(folder)
        regular = np.zeros(len(words.sizes_a), np.int64)
        for batch in _slices(batches):
            links = Links.between(batch.column(1), batch.column(2), words)
            a, b = links.a[links.at_a], links.b[links.at_b]
            equal = words.same[a] == b
            regular += np.bincount(a[equal], minlength=len(regular))
            pairs, n = np.unique(a[~equal].astype(np.int64) << 32 | b[~equal], return_counts=True)
            yield rows(pairs >> 32, pairs & 0xFFFFFFFF, n)
        seen = np.flatnonzero(regular)
        yield rows(seen, words.same[seen], regular[seen])

    return run


def pair_counts(tokens: DataFrame, folder: str) -> DataFrame:
    """How often each pair of ids is linked in all texts of :func:`encoded`: ``a``, ``b``, ``n``,
    and ``best``, whether no other A id is linked with that B id more often."""
    counts = stored(tokens.select("doc_id", "a", "b").mapInArrow(_count(folder), "a int, b int, n bigint").groupBy("a", "b").agg(
        F.sum("n").alias("n")), "pairs")
    most = counts.groupBy("b").agg(F.max("n").alias("most"))
    return counts.join(most, "b").select("a", "b", "n", (F.col("n") == F.col("most")).alias("best"))


@functools.lru_cache(maxsize=1)
def _digits(ids: int) -> np.ndarray:
    """Decimal digits of each id in ASCII, aligned to the right after zero bytes."""
    width = len(str(ids - 1))
    return np.array([str(i).rjust(width, "\0") for i in range(ids)], f"S{width}").view(np.uint8).reshape(ids, width)


def _groups(links: Links) -> pa.Array:
    """The groups of each text as ``a1,a2|b1;a3|b2,b3``."""
    last_a, last_b = (np.zeros(len(x), bool) for x in (links.a, links.b))
    last_a[links.at_a], last_b[links.at_b] = True, True
    group_a, group_b = (np.cumsum(last) - last for last in (last_a, last_b))
    place_a = np.arange(len(last_a)) + np.concatenate([[0], links.at_b + 1])[group_a]
    place_b = np.arange(len(last_b)) + (links.at_a + 1)[group_b]
    digits = _digits(1 << max(int(links.a.max(initial=0)), int(links.b.max(initial=0)), 1 << 15).bit_length())
    signs = np.zeros((len(last_a) + len(last_b), digits.shape[1] + 1), np.uint8)
    signs[place_a, :-1], signs[place_b, :-1] = digits[links.a], digits[links.b]
    signs[place_a, -1], signs[place_b, -1] = np.where(last_a, ord("|"), ord(",")), np.where(last_b, ord(";"), ord(","))
    ends = (links.rows_a + links.rows_b)[1:]
    signs[ends[np.diff(links.rows_a) > 0] - 1, -1] = 0
    written = signs != 0
    offsets = np.concatenate([[0], np.cumsum(written.sum(axis=1))])[links.rows_a + links.rows_b]
    return pa.LargeStringArray.from_buffers(len(ends), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(signs[written])).cast(pa.string())


def _describe(folder: str, pairs: np.ndarray, n: np.ndarray, best: np.ndarray):
    """``pairs``: sorted, A id in the high half; ``n`` and ``best`` belong to them."""

    def sums(values: np.ndarray, rows: np.ndarray) -> pa.Array:
        return pa.array(np.diff(np.concatenate([[0], np.cumsum(values.astype(np.int64))])[rows]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabularies(folder)
        known = np.arange(len(words.same)) << 32 | np.maximum(words.same, 0)
        place_of = np.searchsorted(pairs, known)
        for batch in _slices(batches):
            links = Links.between(batch.column(1), batch.column(2), words)
            a, b = links.a[links.at_a], links.b[links.at_b]
            place = place_of[a]
            other = np.flatnonzero(words.same[a] != b)
            place[other] = np.searchsorted(pairs, a[other].astype(np.int64) << 32 | b[other])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(np.diff(rows)) for rows in (links.rows_a, links.rows_b, links.rows)),
                 sums(best[place], links.rows), sums(n[place], links.rows), _groups(links)],
                names=["doc_id", "n_a", "n_b", "n_links", "n_best", "count_sum", "groups"])

    return run


def align(docs: DataFrame, tokenizer_folder: str) -> DataFrame:
    """How the tokens of A and B correspond in each text.

    Result, one row per row of ``docs``: ``doc_id``; ``n_a`` and ``n_b``, its tokens;
    ``n_links``, the places where both end, which is also the number of groups; ``n_best``, the
    links to the A id that the corpus links most often with that B id, ties included;
    ``count_sum``, the corpus-wide counts of its links added up; ``groups``, the ids of A and B
    in each group, as ``a1,a2|b1;a3|b2,b3``. Missing and empty texts, and those that B does not
    give back, have no tokens: zeros and an empty string. Repeated rows count each time.
    """
    tokens = encoded(docs, tokenizer_folder)
    known = pair_counts(tokens, tokenizer_folder).select(
        F.expr("shiftleft(cast(a as bigint), 32) | b").alias("pair"), "n", "best").orderBy("pair").toPandas()
    return tokens.mapInArrow(
        _describe(tokenizer_folder, *(known[c].to_numpy() for c in ("pair", "n", "best"))),
        "doc_id bigint, n_a bigint, n_b bigint, n_links bigint, n_best bigint, count_sum bigint, groups string")
