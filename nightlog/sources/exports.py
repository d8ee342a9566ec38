"""Reading a folder of export files as they are published, one per dataset and kind.

``<instrument>-<period>-traces.parket`` holds the instrument's lines,
``...-traces-SUBSYSTEMS.parket`` and ``...-traces-TELESCOPES.parket`` those of subsystems and
telescopes, and ``...-meta.parket`` the observations. Instrument and period stand only in
the name, where characters that a file name cannot hold are percent-encoded. A file may also
be a folder of Parquet parts. Files of a kind whose columns have the same types are read in one
scan; types differ because pandas stores whole numbers as floating point once one is missing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nightlog.functions.time import from_micros
from nightlog.schema import KEY, LINE_SCHEMA, LOG_TABLES, OBSERVATION_SCHEMA, SOURCE_RANK
from nightlog.sources.tables import as_declared, as_line_frame

ENDINGS = {"inst_lines": "traces", "subsys_lines": "traces-SUBSYSTEMS", "tel_lines": "traces-TELESCOPES",
           "observations": "meta"}
FROM_NAME = ("instrument", "period")
#: Column in which pandas stores an unnamed row index.
INDEX = "__index_level_0__"
#: Times from here on are nanoseconds: as microseconds they would lie beyond the year 5000.
NANOSECONDS = 10**17


def _moment(name: str) -> Column:
    """A stored time, in microseconds or nanoseconds, as a timestamp."""
    stored = F.col(f"`{name}`")
    whole = F.expr(f"(`{name}` - pmod(`{name}`, 1000)) div 1000")
    return from_micros(F.when(F.abs(stored) >= NANOSECONDS, whole).otherwise(stored))


def _decoded(text: Column) -> Column:
    return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)


def _types(spark: SparkSession, files: str, wanted: T.StructType) -> dict[T.StructType, list[str]]:
    """The files that match ``files``, by the types of their ``wanted`` columns. Only footers are
    read, in a session of their own, where times in nanoseconds count as whole numbers."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(files)
    system = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.parquet.nanosAsLong", "true")
    out: dict[T.StructType, list[str]] = {}
    for status in system.globStatus(pattern) or []:
        path = status.getPath().toString()
        times = (T.TimestampType, T.TimestampNTZType)
        fields = [T.StructField(f.name, T.LongType() if isinstance(f.dataType, times) else f.dataType)
                  for f in session.read.parquet(path).schema if f.name in wanted.names]
        out.setdefault(T.StructType(sorted(fields, key=lambda f: f.name)), []).append(path)
    return out


def _read(spark: SparkSession, folder: str, table: str, schema: T.StructType) -> DataFrame:
    """All files of one kind with ``instrument``, ``period`` and ``_row``, the place in the file."""
    ending = ENDINGS[table]
    # this runs for each row: it looks only at the starts of path components, and first for the ending
    name = rf"^(?:.*/)?(?=[^/]*-{ending}\.parket(?:/|$))([^/]*)-([^/-]*)-{ending}\.parket(?:/[^/]*)?$"
    path = _decoded(F.col("_metadata.file_path"))
    dataset = [_decoded(F.regexp_extract(path, name, i + 1)).alias(c) for i, c in enumerate(FROM_NAME)]
    frames = []
    for types, files in _types(spark, f"{folder.rstrip('/')}/*-{ending}.parket", schema).items():
        have = {f.name: f.dataType for f in types}
        columns = [as_declared(f.name, have[f.name], f.dataType, table) if f.name in have else F.lit(None).cast(f.dataType)
                   for f in schema]
        frames.append(spark.read.schema(types).parquet(*files).select(
            *[c.alias(f.name) for c, f in zip(columns, schema, strict=True)], *dataset, F.col("_metadata.row_index").alias("_row")))
    if not frames:
        kinds = [*schema.fields, *[T.StructField(c, T.StringType()) for c in FROM_NAME], T.StructField("_row", T.LongType())]
        return spark.createDataFrame([], T.StructType(kinds))
    return reduce(DataFrame.unionByName, frames)


def _stored(schema: T.StructType, without: tuple[str, ...], extra: str) -> T.StructType:
    """``schema`` as the files hold it: times as plain numbers, since their unit varies."""
    fields = [T.StructField(f.name, T.LongType() if isinstance(f.dataType, T.TimestampNTZType) else f.dataType)
              for f in schema.fields if f.name not in (*FROM_NAME, *without)]
    return T.StructType([*fields, T.StructField(extra, T.LongType())])


def read_export_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The log lines of all files in ``folder``, shaped like
    :func:`nightlog.sources.tables.read_all_lines`. A dataset may lack any of its files."""
    out = None
    for table in LOG_TABLES:
        rows = _read(spark, folder, table, _stored(LINE_SCHEMA, ("logged_at",), "@timestamp"))
        rows = as_line_frame(rows.withColumn("logged_at", _moment("@timestamp")), SOURCE_RANK[table])
        out = rows if out is None else out.unionByName(rows)
    return out


def read_export_observations(spark: SparkSession, folder: str) -> DataFrame:
    """The observations of all meta files in ``folder``, shaped like
    :func:`nightlog.sources.tables.read_observations`.

    The trace id is the stored row index; a file without one must be a single file, whose
    rows are numbered from 0.
    """
    rows = _read(spark, folder, "observations", _stored(OBSERVATION_SCHEMA, (), INDEX))
    rows = rows.withColumn("trace_id", F.coalesce(INDEX, "trace_id", "_row"))
    return rows.select(*[(_moment(f.name) if isinstance(f.dataType, T.TimestampNTZType) else F.col(f.name)).alias(f.name)
                         for f in OBSERVATION_SCHEMA.fields])


def with_outcome(lines: DataFrame, obs: DataFrame) -> DataFrame:
    """``lines`` plus ``has_meta``, whether their observation is known, and its ``is_error``."""
    known = obs.select(*KEY, F.lit(True).alias("has_meta"), F.col("ERROR").alias("is_error")).dropDuplicates(KEY)
    return lines.join(known, KEY, "left").withColumn("has_meta", F.coalesce("has_meta", F.lit(False)))
