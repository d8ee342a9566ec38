"""Toxicity scores from a string-kernel support vector machine trained on labelled sentences.

The kernel compares stretches of sentences by the character subsequences that their words
share: four letters in order within ``SPAN`` characters count, less for each character
skipped. An insult with inserted, dropped or replaced characters keeps many of its
subsequences. Word borders count as letters; punctuation and digits inside a word are passed
over, and letters written apart are read as one word.

A sentence is read through its runs of ``RUNS`` consecutive words, each scaled by the number
of its subsequences, and counts by its most toxic run: one insult stands out of a long
sentence, and so does a threat made of ordinary words. A document counts by its most toxic
sentence.

Labels belong to documents, so training finds out which sentence earns the label. It starts
from the words that toxic documents use more often than chance explains. Then it takes
turns: each document names its most toxic run, and the machine is fitted on the runs of all
documents. A Nyström approximation projects runs on landmark runs, a linear machine is
fitted there, and its decision function folds back into one weight per subsequence, a table
of fixed size. Scoring a corpus is then one pass without a shuffle.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightlog.llm.bytes_of_text import SPACE, pieces, range_hashes
from nightlog.llm.tables import batches_of_texts, stored, texts
from nightlog.operators.partitioning import spread

SPAN = 6
DECAY = 0.7
#: Letter classes, and entries of the table into which subsequences are hashed.
CLASSES, ENTRIES = 32, 1 << 15

#: Lengths in words of the runs that a sentence is read through. A longer word than
#: ``LONG_WORD`` letters counts as several.
RUNS = (1, 2, 4, 8)
LONG_WORD = 64

#: Fits in turn with the choice of each document's run, landmarks, and the cost of an error.
ROUNDS = 3
LANDMARKS = 500
COST = 5.0

#: Parts of the labelled texts; each is scored by a fit on the others to turn values into chances.
FOLDS = 3

#: Entries of the table of word counts with which training starts.
WORD_ENTRIES = 1 << 20

#: Letters that digits stand for in disguised words.
DISGUISES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s"}

_SKIP = 255
_CLASS = np.full(256, _SKIP, np.uint8)
_CLASS[SPACE] = 0
_CLASS[65:91] = _CLASS[97:123] = np.arange(1, 27)
_CLASS[0x80:0xC0] = 27 + np.arange(64) % 5
for _sign, _letter in DISGUISES.items():
    _CLASS[ord(_sign)] = ord(_letter) - 96
_GAPS = list(itertools.combinations(range(1, SPAN), 3))
_APART = re.compile(r"(?<![^\W_])([^\W\d_])[ .*_-](?=[^\W\d_](?![^\W_]))")


@dataclass
class Model:
    """``weights``: one for each entry of hashed subsequences; ``slope`` and ``level`` turn the
    decision value of a document into the log-odds of its being toxic."""

    weights: np.ndarray
    slope: float = 1.0
    level: float = 0.0


@dataclass
class Letters:
    """Letter classes of consecutive texts, with a border (0) before each word and at the end.

    ``words``: where each word begins (at its border); ``sentences``: the number of each
    word's sentence; ``rows``: the first word of each text."""

    letters: np.ndarray
    words: np.ndarray
    sentences: np.ndarray
    rows: np.ndarray


def joined_letters(text: str) -> str:
    """Single letters written apart become one word: ``b a d`` is read as ``bad``."""
    return _APART.sub(r"\1", text)


def read_letters(offsets: np.ndarray, data: np.ndarray) -> Letters:
    ends = SPACE[data] & (data == ord("\n"))
    ends[1:] |= SPACE[data[1:]] & np.isin(data[:-1], list(b".!?"))
    begins = np.zeros(len(data) + len(offsets) - 1, bool)
    begins[offsets[:-1] + np.arange(len(offsets) - 1)] = True
    classes, ends = np.insert(_CLASS[data], offsets[:-1], 0), np.insert(ends, offsets[:-1], True)
    kept = classes != _SKIP
    classes, ends, begins = classes[kept], ends[kept], begins[kept]
    single = (classes != 0) | begins
    single[1:] |= classes[:-1] != 0
    at = np.flatnonzero(single)
    classes, ends, begins = classes[at], np.logical_or.reduceat(ends, at), begins[at]
    place = np.arange(len(classes))
    inside = place - np.maximum.accumulate(np.where(classes == 0, place, 0))
    words = np.flatnonzero(inside % LONG_WORD == 0)
    return Letters(np.append(classes, np.uint8(0)), words, np.cumsum(ends)[words], np.searchsorted(words, np.flatnonzero(begins)))


def _subsequences(letters: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each way to skip: the entry of the subsequence that begins at every place, whether
    it lies inside one word, and its weight."""
    n = len(letters)
    wide = np.append(letters, np.zeros(SPAN, np.uint8)).astype(np.uint32)
    borders = np.cumsum(wide == 0, dtype=np.int32)
    for i, j, k in _GAPS:
        four = ((wide[:n] * CLASSES + wide[i: n + i]) * CLASSES + wide[j: n + j]) * CLASSES + wide[k: n + k]
        yield (four * np.uint32(0x9E3779B1)) >> np.uint32(17), borders[k - 1: n + k - 1] == borders[:n], DECAY ** (k - 3)


def kernel_sums(weights: np.ndarray) -> Callable[[Letters], tuple[np.ndarray, np.ndarray]]:
    """For each word, the sum of its subsequences' weights and their squared scale."""
    def sums(text: Letters) -> tuple[np.ndarray, np.ndarray]:
        total, scale = np.zeros(len(text.letters), np.float32), np.zeros(len(text.letters), np.float32)
        for entry, inside, decay in _subsequences(text.letters):
            total += np.where(inside, weights[entry] * np.float32(decay), np.float32(0))
            scale += inside * np.float32(decay * decay)
        return np.add.reduceat(total, text.words, dtype=float), np.add.reduceat(scale, text.words, dtype=float)

    return sums


def _word_entries(text: Letters) -> np.ndarray:
    ends = np.append(text.words[1:], len(text.letters) - 1)
    return (range_hashes(text.letters, text.words, ends) % np.uint64(WORD_ENTRIES)).astype(np.int64)


def word_sums(table: np.ndarray) -> Callable[[Letters], tuple[np.ndarray, np.ndarray]]:
    """The same from a table of word values; a word's scale is 1."""
    def sums(text: Letters) -> tuple[np.ndarray, np.ndarray]:
        filled = np.diff(np.append(text.words, len(text.letters) - 1)) > 1
        return table[_word_entries(text)] * filled, filled.astype(float)

    return sums


def best_runs(text: Letters, total: np.ndarray, scale: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each text, the value of its most toxic run, the run's first word and the word after it.
    A text without letters has the value 0, like one whose subsequences tell nothing."""
    count = len(total)
    total, scale = (np.concatenate([[0.0], np.cumsum(x)]) for x in (total, scale))
    best, length = np.full(count, -np.inf), np.ones(count, np.int64)
    for size in RUNS:
        if size > count:
            break
        found = scale[size:] - scale[:-size]
        value = np.where((text.sentences[size - 1:] == text.sentences[: count - size + 1]) & (found > 1e-3),
                         (total[size:] - total[:-size]) / np.sqrt(np.maximum(found, 1)), -np.inf)
        better = np.flatnonzero(value > best[: len(value)])
        best[better], length[better] = value[better], size
    top = np.maximum.reduceat(best, text.rows)
    row = np.repeat(np.arange(len(text.rows)), np.diff(np.append(text.rows, count)))
    hits = np.flatnonzero(best == top[row])
    first = hits[np.searchsorted(row[hits], np.arange(len(text.rows)))]
    return np.where(np.isfinite(top), top, 0.0), first, first + length[first]


def document_runs(column: pa.Array, sums: Callable, runs: bool = False) -> tuple[np.ndarray, list[bytes]]:
    """The value of each text and, with ``runs``, the letters of its most toxic run."""
    values, found = [], []
    for at in range(0, len(column), 1000):
        read = pa.array([joined_letters(t) for t in column.slice(at, 1000).to_pylist()], pa.string())
        for _, offsets, data in pieces(read):
            text = read_letters(offsets, data)
            value, first, last = best_runs(text, *sums(text))
            values.append(value)
            if runs:
                edges = np.append(text.words, len(text.letters))
                found += [text.letters[edges[a]: edges[b]].tobytes().strip(b"\0") for a, b in zip(first, last, strict=True)]
    return np.concatenate(values) if values else np.zeros(0), found


def _entries(runs: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run number, entry and scaled weight of every subsequence of ``runs``, sorted by run. Each
    run also has an entry of weight 0, so that none is missing."""
    letters = np.frombuffer(b"".join(b"\0" + run + b"\0" for run in runs), np.uint8)
    owner = np.repeat(np.arange(len(runs)), [len(run) + 2 for run in runs])
    parts = [(owner[inside], entry[inside], np.full(inside.sum(), decay)) for entry, inside, decay in _subsequences(letters)]
    parts.append((np.arange(len(runs)), np.zeros(len(runs), np.uint32), np.zeros(len(runs))))
    row, entry, weight = (np.concatenate(x) for x in zip(*parts, strict=True))
    weight = weight / np.sqrt(np.maximum(np.bincount(row, weight**2), 1))[row]
    order = np.argsort(row, kind="stable")
    return row[order], entry[order], weight[order].astype(np.float32)


def kernel_features(runs: list[bytes]) -> np.ndarray:
    """Kernel features of runs of letters, one row each: the kernel is their inner product."""
    row, entry, weight = _entries(runs)
    out = np.zeros((len(runs), ENTRIES), np.float32)
    np.add.at(out, (row, entry), weight)
    return out


def _projected(runs: list[bytes], project: np.ndarray) -> np.ndarray:
    """Features of ``runs`` on the landmarks, and a last column of ones."""
    out = np.ones((len(runs), project.shape[1] + 1), np.float32)
    for at in range(0, len(runs), 200):
        row, entry, weight = _entries(runs[at: at + 200])
        out[at: at + 200, :-1] = np.add.reduceat(project[entry] * weight[:, None], np.searchsorted(row, np.arange(row[-1] + 1)))
    return out


def _svm(x: np.ndarray, y: np.ndarray, cost: float, steps: int = 100) -> np.ndarray:
    """Weights of a linear support vector machine with squared hinge loss, by Newton steps. The
    last column of ``x`` is constant and hardly penalised."""
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        active = np.flatnonzero(1 - y * (x @ w.astype(np.float32)) > 0)
        square, side = np.diag(np.append(np.ones(len(w) - 1), 1e-3)), np.zeros(len(w))
        for at in range(0, len(active), 4096):
            part = x[active[at: at + 4096]].astype(float)
            square += cost * part.T @ part
            side += cost * part.T @ y[active[at: at + 4096]]
        better = np.linalg.solve(square, side)
        if np.allclose(better, w, atol=1e-5):
            break
        w = 0.5 * (w + better)
    return w


def fit_weights(toxic: list[bytes], clean: list[bytes]) -> np.ndarray:
    """Subsequence weights of the support vector machine for example runs. Landmarks are drawn
    evenly from both lists."""
    landmarks = [runs[int(i)] for runs in (toxic, clean)
                 for i in np.unique(np.linspace(0, len(runs) - 1, LANDMARKS // 2).astype(int))]
    features = kernel_features(landmarks)
    values, vectors = np.linalg.eigh((features @ features.T).astype(float))
    kept = values > 1e-5 * values.max()
    project = features.T @ (vectors[:, kept] / np.sqrt(values[kept])).astype(np.float32)
    del features
    x = _projected(toxic + clean, project)
    w = _svm(x, np.repeat([1.0, -1.0], [len(toxic), len(clean)]), COST).astype(np.float32)
    return project @ w[:-1]


class Examples:
    """Runs to fit on, with their document's fold: of every document the latest run, and of clean
    ones the earlier runs too."""

    def __init__(self):
        self.toxic: dict[bytes, int] = {}
        self.clean: dict[bytes, int] = {}

    def choose(self, runs: Iterable[tuple[int, int, bytes]]) -> None:
        """Take the next ``(toxic, fold, run)`` of all documents."""
        self.toxic = {}
        for toxic, fold, run in runs:
            if run:
                (self.toxic if toxic else self.clean)[run] = fold
        self.toxic = {run: fold for run, fold in self.toxic.items() if run not in self.clean}

    def fit(self, without: int | None = None) -> np.ndarray:
        """Weights from the runs of all folds, or of all but one."""
        toxic, clean = (sorted(run for run, fold in runs.items() if fold != without) for runs in (self.toxic, self.clean))
        if not toxic or not clean:
            return np.zeros(ENTRIES, np.float32)
        return fit_weights(toxic, clean)


def typical_words(documents: int, toxic: int, entries: np.ndarray, seen: np.ndarray, seen_toxic: np.ndarray) -> np.ndarray:
    """Table of word values: by how many deviations a word is in more toxic documents than
    chance explains."""
    share = toxic / documents
    table = np.zeros(WORD_ENTRIES, np.float32)
    table[entries] = (seen_toxic - seen * share) / np.sqrt(seen * share * (1 - share) + 0.5)
    return table


def word_counts(column: pa.Array, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word entries, and in how many texts and toxic texts each occurs."""
    found, row = [], 0
    for _, offsets, data in pieces(column):
        text = read_letters(offsets, data)
        rows = np.repeat(np.arange(len(text.rows)), np.diff(np.append(text.rows, len(text.words)))) + row
        found.append(np.unique(rows * WORD_ENTRIES + _word_entries(text)))
        row += len(text.rows)
    both = np.concatenate(found) if found else np.zeros(0, np.int64)
    entries, place = np.unique(both % WORD_ENTRIES, return_inverse=True)
    return entries, np.bincount(place, minlength=len(entries)), np.bincount(place, toxic[both // WORD_ENTRIES], len(entries)).astype(np.int64)


def _count_words(batches):
    for batch in batches:
        found = word_counts(batch.column(2), batch.column(0).to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in found], names=["entry", "seen", "toxic"])


def _choose_runs(sums: Callable):
    def run(batches):
        for batch in batches:
            _, runs = document_runs(batch.column(2), sums, runs=True)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(runs, pa.binary())], names=["toxic", "fold", "run"])

    return run


def _unseen_values(weights: list[np.ndarray]):
    """Values of labelled texts, each by the weights that were fitted without its fold."""
    def run(batches):
        for batch in batches:
            folds = batch.column(1).to_numpy()
            for fold, own in enumerate(weights):
                part = batch.filter(pa.array(folds == fold))
                values, _ = document_runs(part.column(2), kernel_sums(own))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(values)], names=["toxic", "value"])

    return run


def train(labelled: DataFrame) -> Model:
    """Fit a model on ``labelled(text, toxic)``; rows without a label are left out, and equal
    texts count once, as toxic if one of them is.

    Every sentence of the labelled rows is read in each round. The driver receives one run of
    words (some 500 letters at most) for each labelled text and a table of word counts of
    fixed size, so the caller bounds the number of labelled rows. Without both labels the
    model gives every text the share of toxic rows.
    """
    rows = labelled.where("toxic is not null").select(
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), F.col("toxic").cast("int").alias("toxic"))
    rows = rows.groupBy(F.sha2("text", 256).alias("digest")).agg(F.max("toxic").alias("toxic"), F.any_value("text").alias("text"))
    fold = (F.crc32(F.col("digest").cast("binary")) % FOLDS).cast("int").alias("fold")
    rows = stored(rows.select("toxic", fold, "text"), "labelled")
    toxic, n = rows.agg(F.sum("toxic"), F.count("*")).first()
    rate = toxic / n if n else 0.0
    if not 0 < rate < 1:
        return Model(np.zeros(ENTRIES, np.float32), 0.0, float(np.log((rate + 1e-3) / (1 - rate + 1e-3))))
    batches_of_texts(rows.sparkSession)
    rows = spread(rows)
    counts = rows.mapInArrow(_count_words, "entry bigint, seen bigint, toxic bigint").groupBy("entry").agg(
        F.sum("seen").alias("seen"), F.sum("toxic").alias("toxic")).where("toxic > 0").toArrow()
    sums = word_sums(typical_words(n, toxic, *(counts[name].to_numpy() for name in ("entry", "seen", "toxic"))))
    examples = Examples()
    for _ in range(ROUNDS):
        chosen = rows.mapInArrow(_choose_runs(sums), "toxic int, fold int, run binary").toArrow()
        examples.choose(zip(*(chosen[name].to_pylist() for name in ("toxic", "fold", "run")), strict=True))
        weights = examples.fit()
        sums = kernel_sums(weights)
    values = rows.mapInArrow(_unseen_values([examples.fit(without=fold) for fold in range(FOLDS)]), "toxic int, value double")
    histogram = values.groupBy("toxic", F.round("value", 2).alias("value")).count().collect()
    return Model(weights, *_logistic(*(np.array([float(r[k]) for r in histogram]) for k in (1, 0, 2))))


def _logistic(x: np.ndarray, y: np.ndarray, n: np.ndarray) -> tuple[float, float]:
    """Slope and level of a weighted logistic regression, by Newton steps with a small ridge."""
    x, w = np.stack([x, np.ones(len(x))], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + np.diag([0.05, 1e-3]), x.T @ (n * (y - p)) - [0.05 * w[0], 0])
    return float(max(w[0], 0)), float(w[1])


def _scored(docs: DataFrame, model: Model) -> DataFrame:
    sums = kernel_sums(model.weights)

    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(document_runs(batch.column(1), sums)[0])], names=["doc_id", "value"])

    return spread(texts(docs)).mapInArrow(run, "doc_id bigint, value double")


def probability(model: Model):
    value = F.greatest(F.least(F.col("value") * model.slope + model.level, F.lit(30.0)), F.lit(-30.0))
    return 1 / (1 + F.exp(-value))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score``, the probability of being toxic, of every row of ``docs``.

    Whole texts are read. An empty or missing text scores as a clean one; repeated rows are
    scored alike, and a missing ``doc_id`` stays null.
    """
    return _scored(docs, model).select("doc_id", probability(model).alias("score"))
