"""Whitened embeddings against the same computation in numpy; the vectors are made up."""

import numpy as np
import pytest

from nightlog.llm.whitening import whiten

SCHEMA = "vec_id bigint, embedding array<float>, n int, at string"


def expected(vectors, grid=256):
    x = np.floor(np.array(vectors, np.float32).astype(float) * grid).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    variances, axes = np.linalg.eigh(np.cov(fit.T.astype(float), bias=True))
    order = np.argsort(-variances)
    return x, n, total, variances[order], axes[:, order]


def test_equals_numpy_on_odd_rows(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(60, 6)) * [5, 4, 3, 2, 1, 0.5]).tolist()
    vectors += [vectors[0]] * 40  # one vector holds a large part of all rows
    odd = [None, [], [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [float("inf")] + [0.0] * 5, [1.0, 2.0]]
    ids = [*range(98), 97, None]
    rows = [(i, v, 7, "extra") for i, v in zip(ids, vectors)] + [(900, v, 7, "extra") for v in odd]
    found = whiten(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    x, n, total, variances, axes = expected(vectors)
    assert len(found) == len(vectors) and {r.n for r in found} == {n}
    want = (x - total / n) @ axes[:, :4] / np.sqrt(variances[:4])
    first = {r.vec_id: np.array(r.whitened) for r in found}
    signs = np.sign(sum(first[i] * want[i] for i in range(60)))
    deviations = ((n * x - total) ** 2).sum(axis=1)
    key = lambda i, w, d: (-1 if i is None else i, np.round(w, 6).tolist(), int(d))
    assert sorted(key(r.vec_id, np.array(r.whitened) * signs + 0.0, r.deviation) for r in found) == sorted(
        key(i, w + 0.0, d) for i, w, d in zip(ids, want, deviations))
    assert np.allclose(found[0].explained, variances[:4] / variances.sum()) and found[0].identity_error < 1e-9


@pytest.mark.parametrize("vectors, components", [([], None), ([[1.0, 2.0]] * 3, 0), ([[0.0, 1.0], [1.0, 1.0], [3.0, 1.0]], 1)])
def test_few_directions(spark, vectors, components):
    found = whiten(spark.createDataFrame([(i, v, 0, "") for i, v in enumerate(vectors)], SCHEMA)).collect()
    assert [len(r.whitened) for r in found] == [components] * len(vectors)


def test_entries_beyond_the_exact_range(spark):
    found = whiten(spark.createDataFrame([(1, [1e30, 0.0], 0, ""), (2, [0.0, 1.0], 0, "")], SCHEMA)).collect()
    assert {r.deviation for r in found} == {None} and len(found[0].whitened) == 1
