"""Mixing a corpus to target weights with soft domain membership.

A classifier learns the domains from a labelled table and gives every document a
probability of belonging to each. A domain's expected size is the sum of document sizes
weighted with these probabilities. Projected gradient descent then finds non-negative
document rates whose expected domain sizes match the targets in the least-squares sense.

A document's rate follows from its probabilities and the steps taken so far, each a short
vector over the domains. So no state per document is kept between steps: a step is one
aggregation over a narrow table, in which every task replays the earlier steps.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightlog.llm.bytes_of_text import LOWER, pieces, words
from nightlog.llm.tables import stored, texts
from nightlog.llm.tokens import counted
from nightlog.operators.partitioning import spread

FEATURES = 256
#: The mix is met if every domain's share is this close to its target. Where the documents cannot
#: meet it, the search ends once a step changes all shares by less than ``STILL``.
NEAR, STILL = 1e-3, 1e-5


def features(column: pa.Array) -> np.ndarray:
    """For each text the square roots of its shares of hashed letter pairs, the share of
    distinct words last."""
    rows = []
    for _, offsets, data in pieces(column, 1 << 18):
        count = len(offsets) - 1
        small = LOWER[data].astype(np.uint32)
        pair = ((small[:-1] * 256 + small[1:]) * np.uint32(0x9E3779B1) >> np.uint32(16)) % np.uint32(FEATURES - 1)
        row = np.repeat(np.arange(count), np.diff(offsets))[:-1]
        table = np.bincount(row * FEATURES + pair, minlength=count * FEATURES).reshape(count, FEATURES).astype(float)
        table = np.sqrt(table / np.maximum(table.sum(axis=1, keepdims=True), 1))
        found = words(offsets, data)
        table[:, -1] = [len(np.unique(found.hashes[a:b])) / max(b - a, 1)
                        for a, b in zip(found.rows[:-1].tolist(), found.rows[1:].tolist(), strict=True)]
        rows.append(table)
    return np.concatenate(rows) if rows else np.zeros((0, FEATURES))


@dataclass
class Domains:
    names: list[str]
    weights: np.ndarray
    levels: np.ndarray

    def posteriors(self, table: np.ndarray) -> np.ndarray:
        odds = table @ self.weights.T + self.levels
        odds = np.exp(odds - odds.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)


def learn_domains(labelled: DataFrame) -> Domains:
    """Softmax regression on all rows of ``labelled(text, domain)`` that name a domain.
    A single domain gets every document; without labelled rows this is an error."""
    rows = labelled.where("domain is not null").select(
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), F.col("domain").cast("string").alias("domain"))
    names = sorted(r.domain for r in rows.select("domain").distinct().collect())
    if not names:
        raise ValueError("no labelled rows name a domain")
    if len(names) == 1:
        return Domains(names, np.zeros((1, FEATURES)), np.zeros(1))

    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array(list(features(batch.column(0))), pa.list_(pa.float64()))], names=["label", "x"])

    label = F.array_position(F.lit(names), F.col("domain")) - 1
    table = stored(spread(rows).select("text", label.cast("double").alias("label")).mapInArrow(
        run, "label double, x array<double>"), "features").select("label", array_to_vector("x").alias("features"))
    model = LogisticRegression(family="multinomial", regParam=1e-4, maxIter=60).fit(table)
    return Domains(names, model.coefficientMatrix.toArray(), model.interceptVector.toArray())


def rates(posteriors: np.ndarray, steps: list[np.ndarray], most: float) -> np.ndarray:
    """Document rates after ``steps``, each a change per domain: from 1, never below 0 or
    above ``most``."""
    rate = np.ones(len(posteriors))
    for step in steps:
        rate = np.clip(rate - posteriors @ step, 0.0, most)
    return rate


def mix(docs: DataFrame, domains: Domains, targets: dict[str, float], tokenizer_folder: str,
        keep: float = 1.0, most: float = float("inf")) -> DataFrame:
    """``doc_id``, ``size`` (tokens), ``posteriors`` (in the order of ``domains.names``), ``rate``
    and ``copies`` of every row of ``docs``.

    ``targets`` are relative weights of the domains, 0 where missing; ``keep`` is the wanted
    total as a share of all tokens, or less where a domain has too little text for it at ``most``
    draws of each document; domains that no document belongs to do not lower it. Targets
    that no rates can meet are met as closely as possible. ``rate`` is how often a document should
    be drawn, at most ``most`` times; ``copies`` rounds it up or down by chance, the same way in every run. A
    missing or empty text has size 0 and does not count for the sums. Rows that share a
    ``doc_id`` are drawn alike.
    """
    def describe(batches):
        encode = counted(tokenizer_folder)
        for whole in batches:
            for at in range(0, whole.num_rows, 2000):
                batch = whole.slice(at, 2000)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array([len(encode(t.as_py())) for t in batch.column(1)], pa.int64()),
                     pa.array(list(domains.posteriors(features(batch.column(1)))), pa.list_(pa.float64()))], names=["doc_id", "size", "posteriors"])

    kind = "doc_id bigint, size bigint, posteriors array<double>"
    described = stored(spread(texts(docs)).mapInArrow(describe, kind), "posteriors")
    count = len(domains.names)
    wanted = np.array([max(float(targets.get(name, 0.0)), 0.0) for name in domains.names])
    wanted = wanted / max(wanted.sum(), 1e-12)

    def table_of(batch: pa.RecordBatch) -> np.ndarray:
        return batch.column(2).flatten().to_numpy().reshape(-1, count)

    def sums(steps: list[np.ndarray]) -> np.ndarray:
        def run(batches):
            total = np.zeros(count)
            for batch in batches:
                p = table_of(batch)
                total += (batch.column(1).to_numpy() * rates(p, steps, most)) @ p
            yield pa.RecordBatch.from_pydict({"domain": np.arange(count), "size": total})

        found = described.mapInArrow(run, "domain bigint, size double").groupBy("domain").agg(F.sum("size")).collect()
        out = np.zeros(count)
        for domain, size in found:
            out[domain] = size
        return out

    natural = sums([])
    total = max(natural.sum(), 1e-12)
    scale = np.maximum(natural / total, 1e-6)
    if most < float("inf"):
        likeliest = F.array_position("posteriors", F.array_max("posteriors")) - 1
        present = [r.k for r in described.where("size > 0").select(likeliest.alias("k")).distinct().collect() if wanted[r.k] > 0]
        keep = min([keep, *(most * natural[k] / total / wanted[k] for k in present)])
    wanted = keep * wanted
    steps: list[np.ndarray] = []
    miss, length = natural / total - wanted, 1.0
    while np.abs(miss).max() >= NEAR:
        steps.append(length * miss / scale)
        before, miss = miss, sums(steps) / total - wanted
        if np.abs(miss - before).max() < STILL:
            break
        # too long a step leads past the optimum
        length *= 1.0 if np.sum(miss**2 / scale) < np.sum(before**2 / scale) else 0.5

    def draw(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rates(table_of(batch), steps, most))],
                                             names=[*batch.schema.names, "rate"])

    chance = F.pmod(F.xxhash64(F.lit("copies"), "doc_id"), F.lit(1 << 40)) / float(1 << 40)
    return described.mapInArrow(draw, f"{kind}, rate double").withColumn(
        "copies", (F.floor("rate") + (chance < F.col("rate") - F.floor("rate")).cast("int")).cast("bigint"))
