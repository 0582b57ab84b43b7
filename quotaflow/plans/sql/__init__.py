"""Reference SQL (DuckDB dialect) stating what each job returns.

Each ``<job>.sql`` file computes the job's result directly from the export
tables registered as views under their own names.  The test suite runs both
and compares them row for row.  Money sums use decimals, and double literals
carry an exponent so that DuckDB computes in doubles as the jobs do.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Job name to reference SQL, for every job with a ``.sql`` file here."""
    out = {}
    for item in resources.files(__package__).iterdir():
        if item.name.endswith(".sql"):
            out[item.name[:-4]] = item.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
