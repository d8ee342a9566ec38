"""Readers for the raw tables, with declared schemas checked at the boundary.

Every reader takes the folder that holds the tables (``<base>/<name>.parquet``).
Column selection and filters written after a reader reach the Parquet scan, so a
reader never forces a full read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nightlog.schema import (
    LINE_SCHEMA,
    LOG_TABLES,
    OBSERVATION_SCHEMA,
    RULE_SCHEMA,
    SOURCE_RANK,
    TONE_SCHEMA,
)

# Canonical column order of a stacked log frame.
LINE_COLUMNS = [
    "source_rank",
    "line_id",
    "ts",
    "instrument",
    "period",
    "trace_id",
    "system",
    "hostname",
    "logtype",
    "procname",
    "procid",
    "module",
    "keywname",
    "keywvalue",
    "logtext",
]


class SchemaMismatch(ValueError):
    """A table column is missing where it is required, or cannot hold the declared type."""


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


_NUMBERS = (T.LongType, T.IntegerType, T.ShortType, T.ByteType, T.DoubleType, T.FloatType)
_CASTABLE = {
    # pandas stores whole numbers and flags with missing values as floating point.
    T.LongType: _NUMBERS,
    T.IntegerType: (T.IntegerType, T.ShortType, T.ByteType),
    T.DoubleType: (*_NUMBERS, T.DecimalType),
    T.BooleanType: (T.BooleanType, *_NUMBERS),
    # An all-null column written by Arrow reads back as int; numbers and flags cast to text.
    T.StringType: (T.StringType, *_NUMBERS, T.BooleanType),
    T.TimestampNTZType: (T.TimestampNTZType, T.TimestampType, T.DateType),
}


def as_declared(name: str, have: T.DataType, want: T.DataType, source: str) -> Column:
    """Column ``name`` of type ``have`` as ``want``; raises :class:`SchemaMismatch` if that type
    cannot represent it. For whole numbers and flags, not-a-number counts as missing, and a
    fraction fails when its row is read."""
    c = F.col(f"`{name}`")
    if have == want:
        return c
    if not isinstance(have, (*_CASTABLE.get(type(want), (type(want),)), T.NullType)):
        raise SchemaMismatch(
            f"{source}: column {name!r} is {have.simpleString()}, which does not cast to {want.simpleString()}")
    if isinstance(have, (T.DoubleType, T.FloatType)) and isinstance(want, (T.LongType, T.BooleanType)):
        there = F.when(~F.isnan(c), c)
        fraction = F.raise_error(F.concat(F.lit(f"{source}: column {name!r} holds the fraction "), c.cast("string")))
        return F.when(there != F.rint(there), fraction.cast(want)).otherwise(there.cast(want))
    return c.cast(want)


def conform(df: DataFrame, schema: T.StructType, source: str, required=()) -> DataFrame:
    """Cast ``df`` to ``schema`` by column name.

    A missing optional column becomes null; a missing required column, or a column
    whose stored type cannot represent the declared one, raises :class:`SchemaMismatch`
    naming the table and the column. Columns outside the schema are dropped.
    """
    stored = {f.name: f.dataType for f in df.schema.fields}
    cols: list[Column] = []
    for field in schema.fields:
        if field.name not in stored:
            if field.name in required:
                raise SchemaMismatch(f"{source}: required column {field.name!r} is missing")
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        cols.append(as_declared(field.name, stored[field.name], field.dataType, source).alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, base: str, name: str, schema: T.StructType, required=()) -> DataFrame:
    return conform(spark.read.parquet(table_path(base, name)), schema, name, required)


def read_lines(spark: SparkSession, base: str, table: str) -> DataFrame:
    """One log table as read, plus ``source_rank`` and ``ts`` (the time it was logged)."""
    df = read_table(spark, base, table, LINE_SCHEMA, required=("line_id", "trace_id", "instrument", "period"))
    return as_line_frame(df, SOURCE_RANK[table])


def as_line_frame(df: DataFrame, source_rank: int) -> DataFrame:
    """Shape a frame with the raw log columns into the canonical stacked layout."""
    return df.select(
        F.lit(source_rank).cast("int").alias("source_rank"),
        "line_id",
        F.col("logged_at").alias("ts"),
        *[c for c in LINE_COLUMNS if c not in ("source_rank", "line_id", "ts")],
    )


def read_all_lines(spark: SparkSession, base: str, tables=LOG_TABLES) -> DataFrame:
    """The chosen log tables stacked by column name (UNION ALL: repeats are kept)."""
    frames = [read_lines(spark, base, t) for t in tables]
    return reduce(lambda a, b: a.unionByName(b), frames)


def read_inst_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_lines(spark, base, "inst_lines")


def read_observations(spark: SparkSession, base: str) -> DataFrame:
    """The observation table with its original column names, types declared."""
    return read_table(
        spark, base, "observations", OBSERVATION_SCHEMA, required=("trace_id", "instrument", "period")
    )


def read_rules(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "command_rules", RULE_SCHEMA, required=[f.name for f in RULE_SCHEMA.fields])


def read_tone_words(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "tone_words", TONE_SCHEMA, required=("token", "polarity"))
