"""From raw documents to packed training windows.

``run`` sends the ``documents`` table through the stages in ``STAGES``. Each stage takes
``(spark, docs, base)`` and returns the documents that it keeps, with their columns; the last
one returns the packed pieces. A stage's result is written as Parquet and read again, so a
stage can be repeated alone. Rows without a ``doc_id`` pass the filtering stages, as no
decision can name them; a missing text counts as empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightlog.llm import mixing, toxicity
from nightlog.llm.digest_index import new_index
from nightlog.llm.ngram_join import similar_documents
from nightlog.llm.packing import pack
from nightlog.llm.queries import TARGETS, TOXIC, labelled_domains, labelled_for_training
from nightlog.llm.tables import read_table, stored
from nightlog.llm.tokens import default_folder


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``doc_id`` is in ``rejected``."""
    return docs.join(stored(rejected.select("doc_id").distinct(), "rejected"), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    model = toxicity.train(labelled_for_training(spark, base))
    return without(docs, toxicity.score(docs, model).where(F.col("score") >= TOXIC))


def drop_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each text; rows that repeat a document whole are merged."""
    marked = new_index(spark).add(docs)
    repeated = stored(marked.where("kept").groupBy("doc_id", "digest").count().where("count > 1").select("doc_id"), "repeated")
    once = without(docs, marked.where("not kept").select("doc_id").unionByName(repeated))
    return once.unionByName(docs.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id", "text"]))


def drop_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of similar ones."""
    return without(docs, similar_documents(docs).where("component_id <> doc_id"))


def mix_domains(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """As many documents as languages and qualities at their target weights allow, none twice."""
    domains = mixing.learn_domains(labelled_domains(spark, base))
    return without(docs, mixing.mix(docs, domains, TARGETS, default_folder(), most=1.0).where("copies = 0"))


def pack_windows(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Pieces of training windows with their token ids."""
    return pack(docs, default_folder())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("mixing sources to target weights", mix_domains),
    ("packing", pack_windows),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base), name.replace(" ", "_"))
    return docs
