"""Helpers that write small hand-made log tables in the raw layout."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq

LINE_FIELDS = [
    ("line_id", pa.int64()), ("logged_at", pa.timestamp("us")), ("system", pa.string()),
    ("hostname", pa.string()), ("logtype", pa.string()), ("procname", pa.string()), ("procid", pa.int64()),
    ("module", pa.string()), ("keywname", pa.string()), ("keywvalue", pa.string()), ("logtext", pa.string()),
    ("trace_id", pa.int64()), ("instrument", pa.string()), ("period", pa.string()),
]
OBS_FIELDS = [
    ("trace_id", pa.int64()), ("instrument", pa.string()), ("period", pa.string()), ("START", pa.timestamp("us")),
    ("END", pa.timestamp("us")), ("TIMEOUT", pa.bool_()), ("system", pa.string()), ("procname", pa.string()),
    ("TPL_ID", pa.string()), ("ERROR", pa.bool_()), ("Aborted", pa.bool_()), ("SECONDS", pa.float64()),
    ("TEL", pa.string()),
]
T0 = dt.datetime(2024, 1, 1)


def at(seconds) -> dt.datetime | None:
    return None if seconds is None else T0 + dt.timedelta(seconds=seconds)


def line(line_id, seconds, trace_id, logtext, system="MATISSE", logtype="LOG", instrument="MATISSE",
         period="1d", keywname="", keywvalue="", procid=1, procname="proc", hostname="host", module="mod"):
    return {
        "line_id": line_id, "logged_at": at(seconds), "system": system, "hostname": hostname,
        "logtype": logtype, "procname": procname, "procid": procid, "module": module, "keywname": keywname,
        "keywvalue": keywvalue, "logtext": logtext, "trace_id": trace_id, "instrument": instrument,
        "period": period,
    }


def write_lines(path: str, rows: list[dict]) -> None:
    schema = pa.schema(LINE_FIELDS)
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), path)


def write_obs(path: str, rows: list[dict]) -> None:
    schema = pa.schema(OBS_FIELDS)
    full = [{name: r.get(name) for name, _ in OBS_FIELDS} for r in rows]
    pq.write_table(pa.Table.from_pylist(full, schema=schema), path)


def write_rules(path: str, rows: list[tuple]) -> None:
    schema = pa.schema([
        ("rule_id", pa.int64()), ("priority", pa.int32()), ("pattern", pa.string()), ("phase", pa.int32()),
        ("failed", pa.bool_()), ("command_group", pa.int32()), ("peer_group", pa.int32()),
        ("params_group", pa.int32()),
    ])
    cols = list(zip(*rows))
    pq.write_table(pa.Table.from_arrays([pa.array(c, type=f.type) for c, f in zip(cols, schema)], schema=schema), path)
