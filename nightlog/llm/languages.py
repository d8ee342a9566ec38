"""Telling the language of texts, and of the parts of mixed ones.

A word is a run of letters of one script. Its script leaves only the languages that use it as
candidates; runs of up to four of its letters, counted per language over all labelled texts,
give it a score for each. The best sequence of languages over the words of a text, where a
change costs as much as several clear words bring, labels its spans (Viterbi's algorithm).
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightlog.llm.tables import texts
from nightlog.operators.partitioning import spread

#: First code points of blocks of scripts, in order; a block ends where the next one begins.
SCRIPTS = [
    (0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"),
    (0x0600, "Arabic"), (0x0780, "other"), (0x0900, "Devanagari"), (0x0980, "Bengali"), (0x0A00, "Gurmukhi"),
    (0x0A80, "Gujarati"), (0x0B00, "Oriya"), (0x0B80, "Tamil"), (0x0C00, "Telugu"), (0x0C80, "Kannada"),
    (0x0D00, "Malayalam"), (0x0D80, "Sinhala"), (0x0E00, "Thai"), (0x0E80, "Lao"), (0x0F00, "Tibetan"),
    (0x1000, "Myanmar"), (0x10A0, "Georgian"), (0x1100, "Hangul"), (0x1200, "Ethiopic"), (0x13A0, "other"),
    (0x1780, "Khmer"), (0x1800, "Mongolian"), (0x18B0, "other"), (0x1E00, "Latin"), (0x1F00, "Greek"),
    (0x2000, "other"), (0x3040, "Kana"), (0x3100, "other"), (0x3130, "Hangul"), (0x3190, "other"), (0x31F0, "Kana"),
    (0x3200, "other"), (0x3400, "Han"), (0xA000, "other"), (0xAC00, "Hangul"), (0xD7B0, "other"), (0xF900, "Han"),
    (0xFB00, "Latin"), (0xFB13, "Armenian"), (0xFB1D, "Hebrew"), (0xFB50, "Arabic"), (0xFE00, "other"),
    (0xFE70, "Arabic"), (0xFF00, "Latin"), (0xFF66, "Kana"), (0xFFA0, "Hangul"), (0xFFE0, "other"), (0x20000, "Han"),
]
NAMES = sorted({name for _, name in SCRIPTS})

#: Letter runs of these lengths are counted, in a table of so many places.
LONGEST, PLACES = 4, 1 << 18
#: A language uses a script that makes up this share of its letters.
USED = 0.01
#: Weight of the average language when a language has few letters counted.
PRIOR = 1000.0
#: What a change of language costs; a word that is typical of a language scores 2 to 5.
SWITCH = 15.0
#: Characters that are scored at once.
WINDOW = 1 << 19
UNDETERMINED = "und"

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


@functools.lru_cache(maxsize=1)
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """Script (a place in ``NAMES``, or -1 for what is no letter) and lower case of each code point."""
    starts = np.array([start for start, _ in SCRIPTS])
    kinds = np.array([NAMES.index(name) for _, name in SCRIPTS], np.int8)
    script, lower = np.full(0x110000, -1, np.int8), np.arange(0x110000, dtype=np.uint32)
    letters = np.array([i for i in range(0x110000) if chr(i).isalpha()])
    script[letters] = kinds[np.searchsorted(starts, letters, "right") - 1]
    for i in letters:
        small = chr(i).lower()
        if len(small) == 1:
            lower[i] = ord(small)
    return script, lower


def code_points(parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of ``parts`` with a line break after each, and where each part begins."""
    codes = np.frombuffer("".join(p + "\n" for p in parts).encode("utf-32-le"), np.uint32)
    return codes, np.cumsum([0, *(len(p) + 1 for p in parts)])


@dataclass
class Words:
    """Words in a row of code points: where they start and end, their script, and the table places
    of their letter runs, one row per letter or word end; ``first`` is the first row of each."""

    starts: np.ndarray
    ends: np.ndarray
    script: np.ndarray
    runs: np.ndarray
    first: np.ndarray


def words(codes: np.ndarray) -> Iterator[Words]:
    """The words of ``codes``, by windows that end between words."""
    script_of, lower = _letters()
    at = 0
    while at < len(codes):
        end = at + WINDOW
        while end < len(codes) and script_of[codes[end]] >= 0:
            end += 1
        window = codes[at:end]
        script = script_of[window]
        change = np.flatnonzero(np.diff(script, prepend=-1, append=-1))
        starts, ends = change[:-1], change[1:]
        inside = script[starts] >= 0
        starts, ends = starts[inside], ends[inside]
        if len(starts):
            # letters in lower case, with a 0 before and after each word
            sizes = ends - starts
            first = np.cumsum(sizes + 1) - sizes
            spaced = np.zeros(int(first[-1] + sizes[-1]) + 1, np.uint64)
            word = np.repeat(np.arange(len(sizes)), sizes)
            letters = np.arange(len(word)) + word + 1
            spaced[letters] = lower[window[script >= 0]]
            depth = np.arange(len(spaced)) - np.repeat(first - 1, np.append(sizes[:-1] + 1, sizes[-1] + 2))
            depth[first[1:] - 1] = sizes[:-1] + 1
            runs = np.full((len(spaced), LONGEST), PLACES, np.int32)
            mixed = spaced
            for k in range(LONGEST):
                if k:
                    mixed = np.concatenate([[np.uint64(0)], mixed[:-1]]) * _FACTOR + spaced
                place = ((mixed + np.uint64(k + 1)) * _FACTOR) >> np.uint64(46)
                runs[:, k] = np.where(depth >= k, place, PLACES)
            yield Words(starts + at, ends + at, script[starts], runs[1:], first - 1)
        at = end


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        by_language: dict[str, list[str]] = {}
        for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            by_language.setdefault(lang, []).append(text)
        for lang, parts in by_language.items():
            total = counts.setdefault(lang, np.zeros(PLACES + 1 + len(NAMES), np.int64))
            for found in words(code_points(parts)[0]):
                total[: PLACES + 1] += np.bincount(found.runs.ravel(), minlength=PLACES + 1)
                total[PLACES + 1:] += np.bincount(found.script, found.ends - found.starts, len(NAMES)).astype(np.int64)
    for lang, total in counts.items():
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(seen), pa.string()), pa.array(seen.astype(np.int32)), pa.array(total[seen])], names=["lang", "place", "n"])


@dataclass
class Languages:
    """``scores[place, k]``: how much a letter run speaks for language k; ``uses[script, k]``."""

    names: list[str]
    scores: np.ndarray
    uses: np.ndarray


def learn(labelled: DataFrame) -> Languages:
    """Count letter runs in all rows of ``labelled`` (``text``, ``lang``); rows without either are
    ignored. The counts have a fixed size per language, whatever the number of texts."""
    rows = labelled.select(F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang")).dropna()
    counts = spread(rows).mapInArrow(_count, "lang string, place int, n bigint").groupBy("lang", "place").agg(
        F.sum("n").alias("n")).toPandas()
    names = sorted(counts["lang"].unique())
    table = np.zeros((PLACES + 1 + len(NAMES), len(names)))
    table[counts["place"], np.searchsorted(names, counts["lang"])] = counts["n"]
    runs, letters = table[:PLACES], table[PLACES + 1:]
    totals = runs.sum(axis=0)
    average = (runs / np.maximum(totals, 1)).mean(axis=1, keepdims=True) if names else runs
    scores = np.zeros((PLACES + 1, len(names)), np.float32)
    seen = np.flatnonzero(runs.any(axis=1))
    scores[seen] = np.log((runs[seen] / average[seen] + PRIOR) / (totals + PRIOR)) / LONGEST
    return Languages(names, scores, letters >= USED * np.maximum(letters.sum(axis=0), 1))


def best_sequence(scores: np.ndarray, switch: float) -> np.ndarray:
    """The column for each row of ``scores`` that gives the highest sum, less ``switch`` per change."""
    reached, now = [], [0.0] * scores.shape[1]
    for row in scores.tolist():
        reached.append(now)
        least = max(now) - switch
        now = [s + (b if b >= least else least) for s, b in zip(row, now)]
    before = np.array(reached)
    top, changed = before.argmax(axis=1), before < before.max(axis=1, keepdims=True) - switch
    labels = np.empty(len(scores), np.int64)
    end, label = len(scores), int(np.argmax(now))
    while end:
        changes = np.flatnonzero(changed[:end, label])
        start = int(changes[-1]) if len(changes) else 0
        labels[start:end] = label
        end, label = start, int(top[start])
    return labels


def _label(known: Languages, switch: float):
    spans_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())]))
    # letters of a script that no known language uses leave all of them as candidates
    barred = np.where(known.uses | ~known.uses.any(axis=1, keepdims=True), 0, -1000).astype(np.float32)

    def describe(starts: np.ndarray, ends: np.ndarray, scores: np.ndarray):
        if not len(starts) or not known.names:
            return UNDETERMINED, 0.0, []
        labels = best_sequence(scores, switch)
        letters = np.bincount(labels, ends - starts, len(known.names))
        main = int(letters.argmax())
        total = scores[labels == main].sum(axis=0, dtype=float)
        certain = 1 / np.exp(np.minimum(total - total[main], 50)).sum()
        cuts = np.flatnonzero(np.diff(labels, prepend=-1))
        spans = [{"start": int(starts[i]), "end": int(ends[j - 1]), "lang": known.names[labels[i]]}
                 for i, j in zip(cuts, [*cuts[1:], len(labels)])]
        return known.names[main], float(certain * letters[main] / letters.sum()), spans

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                codes, begin = code_points(batch.column(1).to_pylist())
                starts, ends, scores = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros((0, len(known.names)), np.float32)]
                for found in words(codes):
                    per_letter = sum(known.scores[found.runs[:, k]] for k in range(LONGEST))
                    starts.append(found.starts)
                    ends.append(found.ends)
                    scores.append(np.add.reduceat(per_letter, found.first, axis=0) + barred[found.script])
                starts, ends, scores = np.concatenate(starts), np.concatenate(ends), np.concatenate(scores)
                rows = np.searchsorted(starts, begin)
                found = [describe(starts[i:j] - b, ends[i:j] - b, scores[i:j]) for i, j, b in zip(rows, rows[1:], begin)]
                langs, sure, spans = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(langs, pa.string()), pa.array(sure, pa.float64()), pa.array(spans, spans_type)],
                    names=["doc_id", "lang_pred", "score", "spans"])

    return run


def identify(docs: DataFrame, known: Languages, switch: float = SWITCH) -> DataFrame:
    """The language of each text, and of its parts.

    Result, one row per row of ``docs``: ``doc_id``; ``lang_pred``, the language of most letters;
    ``score``, its share of the letters times how sure its words are, from 0 to 1; ``spans``, the
    parts of one language each, as code points ``start`` to ``end`` from the first to the last
    word. Texts that are missing or hold no letter are ``und`` with score 0 and no spans, and so
    are all texts if no language was learned.
    """
    return spread(texts(docs)).mapInArrow(
        _label(known, switch), "doc_id bigint, lang_pred string, score double, spans array<struct<start:int,end:int,lang:string>>")
