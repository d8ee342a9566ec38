"""Language identification on made-up languages, and its best sequence against brute force."""

import itertools
import random

import numpy as np
import pytest

from nightlog.llm import languages

SYLLABLES = {"aa": ["ka", "lo", "mi", "ru", "tes"], "bb": ["schu", "ver", "ung", "ein", "lo"], "cc": ["ño", "que", "ar", "mi", "ción"],
             "ru": ["по", "ни", "ста", "во"]}


def prose(rng, lang, n):
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 4))) for _ in range(n)).capitalize() + "."


@pytest.fixture(scope="module")
def known(spark):
    rng = random.Random(4)
    rows = [(prose(rng, lang, 80), lang, "x") for lang in SYLLABLES for _ in range(25 if lang != "aa" else 200)]
    return languages.learn(spark.createDataFrame([*rows, (None, "aa", ""), ("text", None, "")], "text string, lang string, place string"))


def test_held_out_texts_and_mixed_ones(documents, known):
    rng = random.Random(5)
    rows = [(k, prose(rng, lang, 12), lang) for k, lang in enumerate([*SYLLABLES] * 40)]
    found = {r.doc_id: r for r in languages.identify(documents([r[:2] for r in rows]), known).collect()}
    assert sum(found[k].lang_pred == lang for k, _, lang in rows) >= 0.98 * len(rows)
    parts = [prose(rng, "bb", 30), prose(rng, "ru", 9), prose(rng, "cc", 12)]
    r = languages.identify(documents([(1, "1. " + "\n".join(parts))]), known).first()
    assert r.lang_pred == "bb" and [s.lang for s in r.spans] == ["bb", "ru", "cc"]
    text = "1. " + "\n".join(parts)
    assert [text[s.start: s.end] for s in r.spans] == [p[:-1] for p in parts]


def test_odd_texts(documents, odd, known, monkeypatch):
    rows = odd + [(20, "123 !?"), (21, "ελλάς"), (22, "ПОНИСТА")]
    found = languages.identify(documents(rows), known).collect()
    assert len(found) == len(rows)
    by_id = {r.doc_id: r for r in found}
    assert all(by_id[i].lang_pred == "und" and by_id[i].score == 0 for i in (1, 2, 3, 20))
    assert by_id[21].lang_pred in known.names and by_id[22].lang_pred == "ru"
    assert all(0 <= r.score <= 1 for r in found)
    monkeypatch.setattr(languages, "WINDOW", 40)  # windows change nothing
    key = lambda r: (str(r.doc_id), r.lang_pred, round(r.score, 6), r.spans)
    assert sorted(map(key, languages.identify(documents(rows), known).collect())) == sorted(map(key, found))


def test_without_labels_or_rows(spark, documents, known):
    nothing = languages.learn(spark.createDataFrame([], "text string, lang string"))
    assert languages.identify(documents([(1, "word")]), nothing).first().lang_pred == "und"
    assert languages.identify(documents([]), known).count() == 0


def test_best_sequence_equals_brute_force():
    rng = np.random.default_rng(6)
    for _ in range(200):
        scores = rng.normal(size=(rng.integers(1, 7), 3)) * 3
        value = lambda path: sum(scores[i, c] for i, c in enumerate(path)) - 2.0 * sum(a != b for a, b in zip(path, path[1:]))
        best = max(itertools.product(range(3), repeat=len(scores)), key=value)
        assert tuple(languages.best_sequence(scores, 2.0)) == best
