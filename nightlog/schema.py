"""Column names, keys, orderings and declared schemas of the log tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A dataset is one instrument's export over one period window.
DATASET = ["instrument", "period"]
# A trace is one observation inside a dataset; trace ids restart per dataset.
KEY = ["instrument", "period", "trace_id"]
# A log record is identified by its source table and its record number.
RECORD = ["source_rank", "line_id"]

# The three log tables, in source_rank order.
LOG_TABLES = ("inst_lines", "subsys_lines", "tel_lines")
SOURCE_RANK = {name: rank for rank, name in enumerate(LOG_TABLES)}

LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("logged_at", T.TimestampNTZType()),
        T.StructField("system", T.StringType()),
        T.StructField("hostname", T.StringType()),
        T.StructField("logtype", T.StringType()),
        T.StructField("procname", T.StringType()),
        T.StructField("procid", T.LongType()),
        T.StructField("module", T.StringType()),
        T.StructField("keywname", T.StringType()),
        T.StructField("keywvalue", T.StringType()),
        T.StructField("logtext", T.StringType()),
        T.StructField("trace_id", T.LongType()),
        T.StructField("instrument", T.StringType()),
        T.StructField("period", T.StringType()),
    ]
)

OBSERVATION_SCHEMA = T.StructType(
    [
        T.StructField("trace_id", T.LongType()),
        T.StructField("instrument", T.StringType()),
        T.StructField("period", T.StringType()),
        T.StructField("START", T.TimestampNTZType()),
        T.StructField("END", T.TimestampNTZType()),
        T.StructField("TIMEOUT", T.BooleanType()),
        T.StructField("system", T.StringType()),
        T.StructField("procname", T.StringType()),
        T.StructField("TPL_ID", T.StringType()),
        T.StructField("ERROR", T.BooleanType()),
        T.StructField("Aborted", T.BooleanType()),
        T.StructField("SECONDS", T.DoubleType()),
        T.StructField("TEL", T.StringType()),
    ]
)

RULE_SCHEMA = T.StructType(
    [
        T.StructField("rule_id", T.LongType()),
        T.StructField("priority", T.IntegerType()),
        T.StructField("pattern", T.StringType()),
        T.StructField("phase", T.IntegerType()),
        T.StructField("failed", T.BooleanType()),
        T.StructField("command_group", T.IntegerType()),
        T.StructField("peer_group", T.IntegerType()),
        T.StructField("params_group", T.IntegerType()),
    ]
)

TONE_SCHEMA = T.StructType(
    [T.StructField("token", T.StringType()), T.StructField("polarity", T.DoubleType())]
)

# Renames applied when observations enter the observation store.
OBSERVATION_RENAMES = {
    "START": "start_ts",
    "END": "end_ts",
    "TIMEOUT": "is_timeout",
    "ERROR": "is_error",
    "Aborted": "is_aborted",
    "TPL_ID": "tpl_id",
    "SECONDS": "seconds",
    "TEL": "tel",
}


def timeline_order(ts: str = "ts") -> list[Column]:
    """The merged-timeline order: time ascending with nulls last, then source, then record."""
    return [F.col(ts).asc_nulls_last(), F.col("source_rank").asc(), F.col("line_id").asc()]


def timeline_order_desc(ts: str = "ts") -> list[Column]:
    """The exact reverse of :func:`timeline_order`."""
    return [F.col(ts).desc_nulls_first(), F.col("source_rank").desc(), F.col("line_id").desc()]
