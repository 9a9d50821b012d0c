"""Reference SQL statements of the jobs, for tests against an independent engine.

Each ``.sql`` file beside the operators states, in plain SQL over the stored
tables (registered as views under their own names), what one job returns.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "operators" / "sql"

# Jobs whose result is, by design, another job's table.
SAME_RESULT = {
    "incremental_variant_summary": "variant_summary",
    "stream_variant_summary": "variant_summary",
}


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text, for every job that has a reference statement."""
    sql = {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
    sql.update({job: sql[same] for job, same in SAME_RESULT.items() if same in sql})
    return sql
