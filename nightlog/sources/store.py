"""Persistent stores: the partitioned log store and the keyed observation store.

The log store is Parquet partitioned by ``instrument, period, source_rank``; a slice
already present is never read from the raw tables or written again. The observation
store is a sequence of immutable versions (``version=N`` folders); a load merges new
rows by key into a new version only when something changed, so loading the same
table twice leaves the store as it was. A version counts once its write was finished; the
folder that an interrupted load leaves behind is ignored, and the next load goes on after it.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nightlog.schema import KEY, LINE_SCHEMA, LOG_TABLES, OBSERVATION_RENAMES, OBSERVATION_SCHEMA, SOURCE_RANK
from nightlog.sources.tables import conform, table_path

# Writes are not shuffled by these columns: each task writes the slices it holds, so a
# slice holding a third of the data is still written by many tasks.
STORE_PARTITIONS = ["instrument", "period", "source_rank"]
STORE_COLUMNS = [
    "ts", "line_id", "source_rank", "trace_id", "instrument", "period", "system", "hostname",
    "logtype", "procname", "procid", "module", "keywname", "keywvalue", "logtext",
]
STORE_SCHEMA = T.StructType(
    [T.StructField("ts", T.TimestampNTZType()), T.StructField("line_id", T.LongType()),
     T.StructField("source_rank", T.IntegerType())]
    + [f for f in LINE_SCHEMA.fields if f.name not in ("line_id", "logged_at")]
)
OBS_STORE_COLUMNS = [
    "instrument", "period", "trace_id", "start_ts", "end_ts", "is_timeout", "system", "procname",
    "tpl_id", "is_error", "is_aborted", "seconds", "tel",
]


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def _list_dirs(spark: SparkSession, path: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]


def read_raw_lines(spark: SparkSession, base: str, table: str) -> DataFrame:
    """One raw log table read with the declared schema, in the store's column layout."""
    raw = spark.read.parquet(table_path(base, table))
    df = conform(raw, LINE_SCHEMA, table, required=("line_id", "trace_id", "instrument", "period"))
    return df.select(
        F.col("logged_at").alias("ts"),
        "line_id",
        F.lit(SOURCE_RANK[table]).cast("int").alias("source_rank"),
        *[c for c in STORE_COLUMNS if c not in ("ts", "line_id", "source_rank")],
    )


def read_log_store(spark: SparkSession, store: str) -> DataFrame:
    """The store's rows; partition columns keep their declared types."""
    if not _exists(spark, store):
        return spark.createDataFrame([], STORE_SCHEMA).select(*STORE_COLUMNS)
    return spark.read.schema(STORE_SCHEMA).parquet(store).select(*STORE_COLUMNS)


def stored_slices(spark: SparkSession, store: str) -> DataFrame:
    """(instrument, period, source_rank) slices present in the store, from its folder names,
    in which Spark writes signs such as ``:`` as ``%3A``."""
    rows = []
    for inst in _list_dirs(spark, store):
        if not inst.startswith("instrument="):
            continue
        for per in _list_dirs(spark, f"{store}/{inst}"):
            for src in _list_dirs(spark, f"{store}/{inst}/{per}"):
                rows.append((unquote(inst.split("=", 1)[1]), unquote(per.split("=", 1)[1]), int(src.split("=", 1)[1])))
    return spark.createDataFrame(rows, "instrument string, period string, source_rank int")


# Up to this many missing datasets become one filter that reaches the scan; more are a
# semi-join.
FILTER_SLICES = 64


def ingest_log_store(spark: SparkSession, base: str, store: str, tables=LOG_TABLES) -> int:
    """Add to ``store`` every (dataset, source) slice of the raw tables that it lacks.

    Only the dataset columns of the raw tables are scanned to find the slices; a few
    missing ones become a scan filter, so stored slices are not read again. Returns the
    number of slices written; 0 means nothing was written.
    """
    have = stored_slices(spark, store)
    keys = ["instrument", "period"]
    todo = []
    n_written = 0
    for t in tables:
        slices = spark.read.parquet(table_path(base, t)).select(*keys).distinct()
        missing = slices.join(have.where(F.col("source_rank") == SOURCE_RANK[t]), keys, "left_anti")
        some = missing.limit(FILTER_SLICES + 1).collect()
        if not some:
            continue
        raw = read_raw_lines(spark, base, t)
        if len(some) <= FILTER_SLICES:
            n_written += len(some)
            cond = reduce(lambda a, b: a | b, [(F.col("instrument") == i) & (F.col("period") == p) for i, p in some])
            todo.append(raw.where(cond))
        else:
            n_written += missing.count()
            todo.append(raw.join(missing, keys, "left_semi"))
    if not todo:
        return 0
    rows = reduce(lambda a, b: a.unionByName(b), todo)
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*STORE_PARTITIONS)
        .parquet(store)
    )
    return n_written


def write_lines_to_store(lines: DataFrame, store: str) -> None:
    """Write stacked lines (canonical layout) into the log store, replacing their slices."""
    out = lines.select(*STORE_COLUMNS)
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*STORE_PARTITIONS)
        .parquet(store)
    )


# --- observation store --------------------------------------------------------------


def renamed_observations(obs: DataFrame) -> DataFrame:
    return obs.select(*[F.col(c).alias(OBSERVATION_RENAMES.get(c, c)) for c in obs.columns]).select(
        *OBS_STORE_COLUMNS
    )


def split_observations(obs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows with a complete, unique key; every copy of a row whose key has a null part or
    occurs more than once).

    Keys are counted with a grouped aggregation (map-side partial counts, so a key
    repeated in many rows is one row per task before the shuffle) and the counts are
    joined back null-safely. A heavily repeated key is then one skewed join
    partition, which adaptive execution splits across tasks, rather than one window
    group sorted and buffered by a single task."""
    counts = obs.groupBy(*KEY).agg(F.count(F.lit(1)).alias("_n"))
    counts = counts.select(*[F.col(c).alias(f"_k_{c}") for c in KEY], "_n")
    on = [obs[c].eqNullSafe(counts[f"_k_{c}"]) for c in KEY]
    counted = obs.join(counts, on, "inner").drop(*[f"_k_{c}" for c in KEY])
    bad_key = F.col("trace_id").isNull() | F.col("instrument").isNull() | F.col("period").isNull()
    bad = bad_key | (F.col("_n") > 1)
    good = counted.where(~bad).drop("_n")
    quarantined = counted.where(bad).withColumn(
        "reason", F.when(bad_key, F.lit("null_key")).otherwise(F.lit("repeated_key"))
    ).drop("_n")
    return good, quarantined


def _versions(spark: SparkSession, store: str) -> tuple[list[int], int]:
    """The finished versions of ``store``, and the number for the next one. Spark writes the
    ``_SUCCESS`` file last, so a version without it was cut off."""
    found = sorted(int(d.split("=", 1)[1]) for d in _list_dirs(spark, store) if d.startswith("version="))
    return [v for v in found if _exists(spark, f"{store}/version={v}/_SUCCESS")], max(found, default=0) + 1


def read_observation_store(spark: SparkSession, store: str) -> DataFrame | None:
    versions, _ = _versions(spark, store)
    return spark.read.parquet(f"{store}/version={versions[-1]}") if versions else None


def ingest_observations(spark: SparkSession, base: str, store: str, quarantine: str) -> int:
    """Merge the observation table into ``store`` by key; quarantine bad keys.

    Returns the version now current. A new version is written only when the load
    adds or changes a row, and the quarantine gets only rows that it lacks.
    """
    raw = spark.read.parquet(table_path(base, "observations"))
    obs = conform(raw, OBSERVATION_SCHEMA, "observations")
    good, bad = split_observations(obs)
    if _exists(spark, quarantine):
        bad = bad.exceptAll(spark.read.schema(bad.schema).parquet(quarantine))
    if not bad.isEmpty():
        bad.write.mode("append").parquet(quarantine)
    new = renamed_observations(good)
    versions, following = _versions(spark, store)
    current = read_observation_store(spark, store)
    if current is not None:
        changed = new.exceptAll(current.select(*OBS_STORE_COLUMNS))
        if changed.isEmpty():
            return versions[-1]
        merged = new.unionByName(current.join(new.select(*KEY), KEY, "left_anti").select(*OBS_STORE_COLUMNS))
    else:
        merged = new
    # some clusters leave the marker out unless told to write it
    marked = merged.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    marked.mode("errorifexists").parquet(f"{store}/version={following}")
    return following
