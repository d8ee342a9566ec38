"""Reference SQL (DuckDB dialect) stating what each job returns.

The files in ``sql/`` are named after the job they describe and run over views
named like the raw tables (``inst_lines``, ``subsys_lines``, ``tel_lines``,
``observations``, ``command_rules``, ``tone_words``). They are used to test the
Spark jobs; estimate jobs (``approx_*``) have none, because they do not return
exact values.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
