"""What each query should return, stated a second time in plain SQL for DuckDB.

The statement for a query lies beside its module, in a file named after its function. It reads the
input tables under their own names. The tests compare the two; no job uses this module.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent

# `{operators/readings}` stands for the common table expressions in operators/readings.sql.
_INCLUDE_PATTERN = re.compile(r"\{(\w+(?:/\w+)+)\}")

# `trimmed(x)` and `folded(x)` on a column are short for these expressions. DuckDB has no NFKD,
# so this folding covers accents and unusual spaces, but not ligatures and the like.
_SQL_MACROS = {
    "folded": r"regexp_replace(strip_accents(lower(trimmed({0}))), '\p{{Zs}}', ' ', 'g')",
    "trimmed": r"regexp_replace({0}, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')",
}


def expected_sql(query: Callable) -> str | None:
    """The self-contained statement for a query; None if SQL cannot state its result."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    if not path.exists():
        return None
    statement = _expand_includes(path)
    for name, expression in _SQL_MACROS.items():
        call = re.compile(rf"\b{name}\(([\w.]+)\)")
        statement = call.sub(
            lambda found, text=expression: text.format(found[1]), statement
        )
    return statement


def _expand_includes(path: Path) -> str:
    text = path.read_text(encoding="utf-8").strip()
    return _INCLUDE_PATTERN.sub(
        lambda found: _expand_includes(_PACKAGE_DIR / f"{found[1]}.sql"), text
    )
