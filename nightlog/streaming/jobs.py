"""Streaming jobs. Each ``run_*`` function starts a query over ``sources`` (source_rank
-> path) and returns it; ``trigger_once=True`` processes what is available and stops,
so a later run with the same checkpoint continues where it stopped. The matching
``read_*`` function returns the current content of the job's output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from nightlog.functions.text import mentions_timeout
from nightlog.operators import commands
from nightlog.schema import DATASET, KEY, RECORD
from nightlog.sources.store import STORE_COLUMNS
from nightlog.streaming.sources import all_line_streams

INGEST_COLUMNS = [c for c in STORE_COLUMNS if c not in ("hostname", "module")]
DEDUP_COLUMNS = ["source_rank", "line_id", "ts", "instrument", "period", "trace_id", "system", "logtype", "logtext"]


def _start(writer, trigger_once: bool, path: str | None = None) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="10 seconds")
    return writer.start(path) if path else writer.start()


def _epoch_dir(table: str, epoch: int) -> str:
    return f"{table}/epoch={epoch:012d}"


def _write_epoch(df: DataFrame, table: str, epoch: int, partition_by=None) -> None:
    """Write one batch's rows under its batch id; a replayed batch overwrites them."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(_epoch_dir(table, epoch))


# Every this many batches, the sink of an updatable table also writes a snapshot of
# its current rows, so that a read covers one snapshot and the batches after it.
SNAPSHOT_EVERY = 100


def _snapshot_root(table: str) -> str:
    return f"{table}.snapshots"


def _latest_snapshot(spark: SparkSession, table: str, upto: int | None = None) -> int | None:
    """The batch id of the newest complete snapshot (one with a ``_SUCCESS`` marker)."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(_snapshot_root(table))
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    best = None
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if not (status.isDirectory() and name.startswith("upto=")):
            continue
        epoch = int(name.removeprefix("upto="))
        if upto is not None and epoch > upto:
            continue
        if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")) and (best is None or epoch > best):
            best = epoch
    return best


def _table_rows(spark: SparkSession, table: str, upto: int | None = None) -> DataFrame | None:
    """The rows an updatable table's current state is taken from, with their ``epoch``:
    the newest complete snapshot (at or before ``upto``) and the batches after it."""
    try:
        rows = spark.read.parquet(table)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            rows = None
        else:
            raise
    if rows is not None and upto is not None:
        rows = rows.where(F.col("epoch") <= upto)
    snap = _latest_snapshot(spark, table, upto)
    if snap is None:
        return rows
    base = spark.read.parquet(f"{_snapshot_root(table)}/upto={snap:012d}")
    if rows is None:
        return base
    later = rows.where(F.col("epoch") > snap)
    return base.unionByName(later.select(*[later[c].cast(base.schema[c].dataType) for c in base.columns]))


def _latest_per_key_rows(rows: DataFrame, key: list[str], columns: list[str]) -> DataFrame:
    """Each key's row from its latest batch, with that batch's ``epoch``."""
    rest = [c for c in columns if c not in key] + ["epoch"]
    latest = rows.groupBy(*key).agg(F.max_by(F.struct(*rest), "epoch").alias("r"))
    return latest.select(*key, "r.*")


def _latest_group_rows(rows: DataFrame, group: list[str]) -> DataFrame:
    """All rows of each group's latest batch (a group is rewritten whole by each batch)."""
    last = rows.groupBy(*group).agg(F.max("epoch").alias("_last"))
    return rows.join(last, group, "inner").where(F.col("epoch") == F.col("_last")).drop("_last")


def _maybe_snapshot(spark: SparkSession, table: str, epoch: int, current, every: int) -> None:
    """After batch ``epoch``, every ``every`` batches, write the table's current rows
    (``current(rows)``) as of that batch. A replayed batch rewrites the same snapshot;
    a snapshot without its ``_SUCCESS`` marker is never read."""
    if not every or (epoch + 1) % every:
        return
    rows = _table_rows(spark, table, upto=epoch)
    if rows is not None:
        current(rows).write.mode("overwrite").parquet(f"{_snapshot_root(table)}/upto={epoch:012d}")


def _latest_per_key(spark: SparkSession, table: str, key: list[str], columns: list[str]) -> DataFrame:
    """An updatable table kept as per-batch folders: each key's row from its latest batch."""
    rows = _table_rows(spark, table)
    if rows is None:
        return None
    return _latest_per_key_rows(rows, key, columns).select(*columns)


# --- ingest into the log store ----------------------------------------------------------


def run_ingest(spark: SparkSession, sources: dict[int, str], store: str, checkpoint: str,
               trigger_once: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Append every streamed row to the log store, partitioned by instrument and period.
    The file sink's commit log makes a restart neither lose nor repeat a batch."""
    lines = all_line_streams(spark, sources, max_files).select(*INGEST_COLUMNS)
    w = (lines.writeStream.format("parquet").option("checkpointLocation", checkpoint)
         .partitionBy("instrument", "period").outputMode("append"))
    return _start(w, trigger_once, store)


def read_ingested(spark: SparkSession, store: str, like: DataFrame) -> DataFrame:
    return spark.read.schema(like.schema).parquet(store).select(*INGEST_COLUMNS)


# --- de-duplicated records -------------------------------------------------------------


def run_dedup(spark: SparkSession, sources: dict[int, str], out: str, checkpoint: str,
              trigger_once: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Keep the first arrival of each record (source_rank, line_id).

    Copies may arrive arbitrarily far apart, so the state holds one key per record seen:
    use the RocksDB state store for large volumes.
    """
    unique = all_line_streams(spark, sources, max_files).select(*DEDUP_COLUMNS).dropDuplicates(RECORD)
    w = unique.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    return _start(w, trigger_once, out)


# --- windowed line and error counts ---------------------------------------------------------


ERROR_WINDOW_COLUMNS = ["instrument", "system", "window_start", "n_lines", "n_err"]
ERROR_WINDOW_KEY = ["instrument", "system", "window_start"]


def run_error_windows(spark: SparkSession, sources: dict[int, str], table: str, checkpoint: str,
                      trigger_once: bool = True, max_files: int | None = None,
                      snapshot_every: int = SNAPSHOT_EVERY) -> StreamingQuery:
    """Lines and ERR lines per instrument, system and 10-minute window, updated per batch.

    No row is late: each window's count stays open, and every batch writes the windows it
    changed (update mode) to the updatable table.
    """
    lines = all_line_streams(spark, sources, max_files)
    ok = lines.where(F.col("ts").isNotNull() & F.col("system").isNotNull())
    counts = ok.groupBy("instrument", "system", F.window("ts", "10 minutes").alias("w")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.coalesce(F.col("logtype") == "ERR", F.lit(False))).alias("n_err"),
    )
    counts = counts.select("instrument", "system", F.col("w.start").alias("window_start"), "n_lines", "n_err")

    def sink(batch: DataFrame, epoch: int) -> None:
        _write_epoch(batch, table, epoch)
        _maybe_snapshot(batch.sparkSession, table, epoch,
                        lambda r: _latest_per_key_rows(r, ERROR_WINDOW_KEY, ERROR_WINDOW_COLUMNS), snapshot_every)

    w = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(sink)
    return _start(w, trigger_once)


def read_error_windows(spark: SparkSession, table: str) -> DataFrame:
    return _latest_per_key(spark, table, ERROR_WINDOW_KEY, ERROR_WINDOW_COLUMNS)


# --- running trace status ---------------------------------------------------------------------


TRACE_STATUS_COLUMNS = [*KEY, "n_lines", "n_err", "has_timeout", "first_ts", "last_ts", "last_logtext"]


def run_trace_status(spark: SparkSession, sources: dict[int, str], table: str, checkpoint: str,
                     trigger_once: bool = True, max_files: int | None = None,
                     snapshot_every: int = SNAPSHOT_EVERY) -> StreamingQuery:
    """Per trace: distinct records, errors, timeout mentions, time span and last text."""
    lines = all_line_streams(spark, sources, max_files).dropDuplicates(RECORD)
    last_key = F.when(F.col("ts").isNotNull(), F.struct("ts", "source_rank", "line_id"))
    status = lines.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.coalesce(F.col("logtype") == "ERR", F.lit(False))).alias("n_err"),
        F.bool_or(mentions_timeout("logtext")).alias("has_timeout"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.max_by("logtext", last_key).alias("last_logtext"),
    )

    def sink(batch: DataFrame, epoch: int) -> None:
        _write_epoch(batch, table, epoch)
        _maybe_snapshot(batch.sparkSession, table, epoch,
                        lambda r: _latest_per_key_rows(r, KEY, TRACE_STATUS_COLUMNS), snapshot_every)

    w = status.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(sink)
    return _start(w, trigger_once)


def read_trace_status(spark: SparkSession, table: str) -> DataFrame:
    return _latest_per_key(spark, table, KEY, TRACE_STATUS_COLUMNS)


# --- command exchanges -------------------------------------------------------------------------


#: Traces with neighbouring ids whose messages are stored together.
TRACES_TOGETHER = 256


def _messages_of_touched_traces(batch: DataFrame, table: str) -> DataFrame:
    """All stored messages of the (trace, command) groups in ``batch``, itself stored before.

    Trace ids grow with time and lines come from running observations, so a batch touches few
    blocks of traces. Only folders from the lowest to the highest of them are read, for each
    dataset; what was stored for other traces costs nothing."""
    ranges = batch.groupBy(*DATASET).agg(F.min("traces").alias("low"), F.max("traces").alias("high")).collect()
    touched = F.lit(False)
    for r in ranges:
        touched = touched | ((F.col("instrument") == r.instrument) & (F.col("period") == r.period) & F.col("traces").between(r.low, r.high))
    stored = batch.sparkSession.read.schema(batch.schema).parquet(table).where(touched)
    return stored.join(batch.select(*commands.GROUP).distinct(), commands.GROUP, "left_semi").select(*commands.MESSAGE_COLUMNS)


def run_command_exchanges(spark: SparkSession, sources: dict[int, str], rules: list[dict], root: str,
                          checkpoint: str, trigger_once: bool = True, max_files: int | None = None,
                          snapshot_every: int = SNAPSHOT_EVERY) -> StreamingQuery:
    """Exchanges kept current as command messages arrive, late or repeated.

    Each batch's parsed messages are appended to a message table (keyed by batch
    id, dataset and block of traces). The (trace, command) groups the batch touched are then
    recomputed from all of their stored messages, and the group's exchanges are written under the
    batch id; the current table takes, per group, the rows of its latest batch.
    """
    lines = all_line_streams(spark, sources, max_files)
    msgs = commands.command_messages(lines, rules).where(F.col("command").isNotNull())
    msgs = msgs.select(*commands.MESSAGE_COLUMNS, F.floor(F.col("trace_id") / TRACES_TOGETHER).alias("traces"))
    msg_table, ex_table = f"{root}/messages", f"{root}/exchanges"

    def sink(batch: DataFrame, epoch: int) -> None:
        # a block's messages come from many tasks, which would each write a file for it
        _write_epoch(batch.hint("rebalance", *DATASET, "traces"), msg_table, epoch, [*DATASET, "traces"])
        s = batch.sparkSession
        mine = _messages_of_touched_traces(s.read.schema(batch.schema).parquet(_epoch_dir(msg_table, epoch)), msg_table)
        _write_epoch(commands.command_exchanges(mine), ex_table, epoch)
        _maybe_snapshot(s, ex_table, epoch, lambda r: _latest_group_rows(r, commands.GROUP), snapshot_every)

    w = msgs.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(sink)
    return _start(w, trigger_once)


def read_command_exchanges(spark: SparkSession, root: str) -> DataFrame:
    rows = _table_rows(spark, f"{root}/exchanges")
    if rows is None:
        return None
    return _latest_group_rows(rows, commands.GROUP).select(*commands.EXCHANGE_COLUMNS)
