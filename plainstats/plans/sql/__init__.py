"""Reference SQL (DuckDB dialect) stating what several reports return.

Each ``.sql`` file is one query over the input tables registered as views under
their table names. A file may pull in another with ``{{name}}``. The tests run
these queries in DuckDB and compare them with the Spark results.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def load_sql(name: str) -> str:
    """Text of ``name.sql`` with its ``{{include}}`` references expanded."""
    text = (_HERE / f"{name}.sql").read_text()
    return _INCLUDE.sub(lambda m: "(" + load_sql(m.group(1)) + ")", text)


def available() -> list[str]:
    """Names of all reference queries."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
