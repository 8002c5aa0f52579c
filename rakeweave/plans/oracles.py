"""Expected-result SQL for queries whose result SQL can state, kept beside the query code.

Each ``<query>.sql`` file in this folder is a DuckDB query over the delivered tables, registered
as views under their table names. Tests compare every such query with the Spark job. A file whose
first line is ``-- after <file>`` continues the common table expressions of that file.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


_AFTER = "-- after "


def _whole(path: Path) -> str:
    text = path.read_text()
    first, _, rest = text.partition("\n")
    return (_HERE / first.removeprefix(_AFTER)).read_text() + rest if first.startswith(_AFTER) else text


def expected_sql() -> dict[str, str]:
    """Query name to SQL text, one entry per ``.sql`` file beside this module."""
    return {p.stem: _whole(p) for p in sorted(_HERE.glob("*.sql"))}
