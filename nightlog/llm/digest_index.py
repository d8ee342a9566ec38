"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest, with one row per text ever
seen. A batch of documents is reduced to digests, grouped, and anti-joined to the index;
what is new is appended. The index side of that merge join is not shuffled, so a batch
shuffles its own digests only, however large the index has grown. Each batch adds a file to
every bucket, and the join reads a bucket's files together and sorts them in its task.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightlog.llm.tables import stored, texts
from nightlog.session import new_run_dir


def normalised(text: Column) -> Column:
    """``text`` with every run of ASCII white space replaced by one space."""
    return F.regexp_replace(text, r"[\x20\x09-\x0D]+", " ")


class DigestIndex:
    """The index stored in ``folder``, which all executors must share.

    ``buckets`` is fixed when the folder is first used: name the same number whenever the
    index is opened again.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int = 64):
        self.spark = spark
        self.table = f"digest_index_{uuid.uuid4().hex}"
        spark.sql(f"CREATE TABLE {self.table} (digest BINARY, keep_id BIGINT) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {int(buckets)} BUCKETS "
                  f"LOCATION '{folder}'")

    def rows(self) -> DataFrame:
        """``digest`` and ``keep_id``, the document that stays, of all texts seen."""
        return self.spark.table(self.table)

    def add(self, docs: DataFrame) -> DataFrame:
        """Deduplicate a batch and append its new texts.

        Texts are equal when identical after white space is normalised; a missing text is
        empty. Result, one row per row of ``docs``: ``doc_id``, ``digest`` (SHA-256),
        ``keep_id``, ``group_size`` (rows of the batch with that text) and ``kept``. Of the
        equal texts of a batch the smallest ``doc_id`` stays, a missing one only when there
        is no other; a text already in the index keeps the document that the index names.
        Adding a batch again changes nothing and gives the same answer. Rows that repeat a
        ``doc_id`` with the same text are marked alike.
        """
        digests = stored(texts(docs).select(
            "doc_id", F.unhex(F.sha2(normalised(F.col("text")), 256)).alias("digest")), "digests")
        groups = stored(digests.groupBy("digest").agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("group_size")), "groups")
        known = self.rows()
        new = groups.join(known.hint("merge"), "digest", "left_anti").select("digest", F.col("first_id").alias("keep_id"))
        details = self.spark.sql(f"DESCRIBE FORMATTED {self.table}").where("col_name = 'Num Buckets'").first()
        buckets = int(details.data_type)
        (stored(new, "new").repartition(buckets, "digest").write.format("parquet").mode("append")
         .bucketBy(buckets, "digest").sortBy("digest").saveAsTable(self.table))
        self.spark.catalog.refreshTable(self.table)
        answers = stored(groups.join(self.rows().hint("merge"), "digest").select(
            "digest", "keep_id", "group_size"), "answers")
        return digests.join(answers, "digest").select(
            "doc_id", "digest", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"))


def new_index(spark: SparkSession, buckets: int = 64) -> DigestIndex:
    """An empty index in a new folder below the shared checkpoint folder."""
    return DigestIndex(spark, new_run_dir(spark, "llm/digest_index") + "/index", buckets)
