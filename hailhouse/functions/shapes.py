"""SQL expression helpers for unpivoting columns into rows and building literals."""

from collections.abc import Iterable, Sequence
from itertools import chain


def stack_rows(columns: Sequence[str], rows: Iterable[Sequence[str]]) -> str:
    """Build a generator that expands each input row into the given rows of expressions, which may be aggregates."""
    rows = list(rows)
    return f"stack({len(rows)}, {', '.join(chain.from_iterable(rows))}) AS ({', '.join(columns)})"


def pushdown_barrier(**columns: str) -> str:
    """Wrap expensive columns in a generator so that predicate pushdown can't inline them into a later filter."""
    return stack_rows(list(columns), [list(columns.values())])


def double_array(values: Iterable[float]) -> str:
    """Build an array literal from finite numbers, without loss of precision."""
    return f"array({', '.join(f'{float(value)!r}D' for value in values)})"


def quoted(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
