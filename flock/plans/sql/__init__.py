"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each file is named after the job it describes and reads the input tables as
views of the same names.  They are independent statements of the results,
used to check the Spark plans.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def load(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()
