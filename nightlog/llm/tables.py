"""Reading the corpus tables and cutting lineage through the cluster's shared folder."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightlog.session import new_run_dir


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


#: Session option for the size of the batches that Python workers receive, and the size that
#: suits whole texts: a batch exists several times over, in the JVM and in Python.
BATCH_OPTION, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", 4 << 20


def batches_of_texts(spark: SparkSession) -> None:
    """From now on the session hands texts to Python in batches of ``BATCH_BYTES``, unless it
    has a setting of its own."""
    if spark.conf.get(BATCH_OPTION, None) is None:
        spark.conf.set(BATCH_OPTION, str(BATCH_BYTES))


def texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` (bigint) and ``text`` of ``docs``, a missing text counting as empty, to be
    read in :func:`batches_of_texts`.

    Only these two columns travel on, so further columns of ``docs`` cannot clash with
    the ones that an operator adds.
    """
    batches_of_texts(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in a new folder below the shared checkpoint
    folder and read back: later steps do not repeat its work, also when executors are lost."""
    spark = df.sparkSession
    path = new_run_dir(spark, f"llm/{name}") + "/rows"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def spans_text(spans: Column) -> Column:
    """Comma-joined ``kind:start:end`` of an array of spans, in the array's order."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


#: Flags in a filter: 2 MB, whatever the number of rows.
FILTER_BITS = 1 << 24


def filter_of(df: DataFrame, value: Column) -> np.ndarray:
    """A table of flags, set at the low bits of every ``value`` (bigint) of ``df``.

    Tasks test values with :func:`may_hold` before a join, so that rows without a partner are
    not shuffled. Wrong positives are possible, and frequent for very many values: the join
    still decides.
    """
    flags = np.zeros(FILTER_BITS // 8, np.uint8)
    bits = df.select(value.bitwiseAND(FILTER_BITS - 1).alias("bit"))
    for row in bits.groupBy(F.expr("bit div 32768").alias("bucket")).agg(
            F.expr("bitmap_construct_agg(bit % 32768)").alias("bits")).collect():
        flags[row.bucket * 4096: (row.bucket + 1) * 4096] = np.frombuffer(row.bits, np.uint8)
    return flags


def may_hold(flags: np.ndarray, values: np.ndarray) -> np.ndarray:
    bits = values.astype(np.int64) & (FILTER_BITS - 1)
    return (flags[bits >> 3] >> (bits & 7).astype(np.uint8)) & 1 == 1
