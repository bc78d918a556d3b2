"""Helpers for building Spark SQL expression strings."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expression strings to Columns for ``agg`` and ``orderBy``."""
    return [F.expr(expr) for expr in expressions]


def literal(value: str | int | bool | None) -> str:
    """Render a value as a SQL literal, escaping quotes and Spark's ${...} substitution."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        return f"'{escaped}'"
    return str(value)


def array_of(values: Iterable[str]) -> str:
    """Render strings as a SQL array literal."""
    return f"CAST(array({', '.join(map(literal, values))}) AS ARRAY<STRING>)"


def is_in(value: str, choices: Iterable[str]) -> str:
    """Check whether ``value`` is in ``choices``. Evaluates to null if ``value`` is null."""
    return f"({value} IN ({', '.join(map(literal, choices))}))"


def any_of(conditions: Iterable[str]) -> str:
    """Combine conditions with OR."""
    return f"({' OR '.join(f'({condition})' for condition in conditions)})"


def case_when(key_expr: str, cases: Mapping[str, str]) -> str:
    """Build a CASE expression that looks up ``key_expr`` in ``cases``, defaulting to null."""
    branches = " ".join(
        f"WHEN {literal(key)} THEN {value}" for key, value in cases.items()
    )
    return f"(CASE {key_expr} {branches} END)"


def matches(text: str, pattern: str) -> str:
    r"""Check for a full regex match. Uses ``\z`` because ``$`` would allow a trailing CR."""
    anchored = rf"^(?:{pattern})\z"
    return f"({text} RLIKE {literal(anchored)})"


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` within ``body``, evaluating ``value`` only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def eval_once(value: str) -> str:
    """Wrap an expensive select expression so that it is evaluated once per row.

    Catalyst inlines a column's expression into every filter that references the column,
    but never inlines the output of a generator.
    """
    return f"explode(array({value}))"
