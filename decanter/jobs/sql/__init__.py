"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``<job>.sql`` file is a plain statement over views named like the
tables.  ``{clean}`` expands to the cleaning steps shared by several jobs
(``clean_lines.sql``), ``{tokens}`` to the null-token list.  The test suite
runs these statements in DuckDB and compares them with the Spark jobs.
"""

from __future__ import annotations

import os

from decanter.schemas import NULL_TOKENS

HERE = os.path.dirname(__file__)


def _read(name: str) -> str:
    with open(os.path.join(HERE, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def available() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(HERE) if f.endswith(".sql") and not f.startswith("_"))


def load(name: str) -> str:
    """The statement of ``<name>.sql`` with its placeholders expanded."""
    return expand(_read(name))


def expand(text: str) -> str:
    """Expand ``{clean}`` (the shared cleaning steps) and ``{tokens}`` in a statement."""
    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)
    if "{clean}" in text:
        text = text.replace("{clean}", _read("_clean_lines"))
    return text.replace("{tokens}", tokens)
