"""Each stage of the corpus pipeline on a small table made up for the test."""

import random
from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from nightlog.llm.tables import read_table

WORDS = {"en": "the water of this river runs through old towns and green fields before it meets sea".split(),
         "de": "das wasser dieses flusses fließt durch alte städte und grüne felder bevor es meer erreicht".split()}
INSULTS = ["moron", "idiot"]


def prose(rng, lang="en", n=40):
    return " ".join(rng.choice(WORDS[lang]) for _ in range(n)) + f" {rng.randrange(10**9)}."


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    """Clean texts in two languages; every fifth text holds insults. Most have labels."""
    rng, folder = random.Random(3), tmp_path_factory.mktemp("pipeline")
    rows, labels = [], []
    for i in range(400):
        toxic = i % 5 == 0
        text = prose(rng, "de" if i % 3 == 0 else "en")
        rows.append((i, " ".join([text, *INSULTS]) if toxic else text, "de" if i % 3 == 0 else "en", "web", len(text)))
        labels.append((i, 1, int(toxic)))
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    spark.createDataFrame(rows, schema).write.parquet(str(folder / "documents.parquet"))
    spark.createDataFrame(labels[:350], "doc_id bigint, quality int, toxic int").write.parquet(str(folder / "labels.parquet"))
    return str(folder)


def documents_of(spark, rows):
    return spark.createDataFrame([(i, t, "en", "web", 0) for i, t in rows],
                                 "doc_id bigint, text string, lang string, source string, n_chars bigint")


def kept(docs):
    return Counter(r.doc_id for r in docs.collect())


def test_toxic_documents_go(spark, base):
    docs = read_table(spark, base, "documents")
    odd = documents_of(spark, [(None, "no id"), (1000, None), (1001, "")])
    left = corpus_pipeline.drop_toxic(spark, docs.unionByName(odd), base)
    assert left.columns == docs.columns
    assert kept(left) == Counter([i for i in range(400) if i % 5] + [None, 1000, 1001])


def test_one_of_each_text_stays(spark, base):
    rows = [(5, "same  text"), (3, "same text"), (4, "other text"), (4, "other text"), (8, None), (9, ""), (None, "same text")]
    assert kept(corpus_pipeline.drop_copies(spark, documents_of(spark, rows), base)) == Counter([3, 4, 8, None])


def test_one_of_each_group_of_near_copies_stays(spark, base):
    rng = random.Random(4)
    text = prose(rng, n=200)
    rows = [(7, text), (2, text + " one more"), (9, text + " end"), (11, prose(rng, n=200)), (12, ""), (13, None)]
    assert kept(corpus_pipeline.drop_near_copies(spark, documents_of(spark, rows), base)) == Counter([2, 11, 12, 13])


def test_pieces_cover_what_the_stages_keep(spark, base):
    """The whole run: toxic texts are gone, and the pieces of the others leave no gap."""
    pieces = defaultdict(list)
    for r in corpus_pipeline.run(spark, base).select("doc_id", "start", "length", "doc_tokens").collect():
        pieces[r.doc_id].append((r.start, r.length, r.doc_tokens))
    assert pieces and all(i % 5 for i in pieces)
    for found in pieces.values():
        at = 0
        for start, length, _ in sorted(found):
            assert start == at
            at += length
        assert at == found[0][2]
