"""Reference queries in DuckDB SQL for cross-checking the output of some jobs on small datasets.

Jobs that parse payloads have no reference query, because DuckDB handles invalid bytes, trailing
text, duplicate keys and lowercasing differently.
"""

from __future__ import annotations

from importlib.resources import files


def get_job_sql(job_name: str, package: str = "millrace.plans") -> str:
    """Return the reference SQL for ``job_name`` in ``package``. It queries views named after the tables."""
    return (files(package) / "sql" / f"{job_name}.sql").read_text(encoding="utf-8")
