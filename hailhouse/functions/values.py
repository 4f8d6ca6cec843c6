"""Predicates and cleaning expressions for scalar values.

Spark orders NaN above every number, so ``x >= 0`` alone does not filter it out. Trip files use NaN
for missing values, and these helpers treat it as missing.
"""

from collections.abc import Iterable

from hailhouse.domain import (
    AIRPORT_ZONES,
    MAX_VALUE,
    MISSING_VALUE_STRINGS,
    PROVIDER_NAMES,
    UNKNOWN,
)
from hailhouse.schemas import Schema


def all_of(conditions: Iterable[str]) -> str:
    return " AND ".join(f"({condition})" for condition in conditions)


def any_of(conditions: Iterable[str]) -> str:
    return " OR ".join(f"({condition})" for condition in conditions)


def not_null(*columns: str) -> str:
    return all_of(f"{column} IS NOT NULL" for column in columns)


def is_missing(column: str, dtype: str) -> str:
    """Check for null, and also for NaN in floating-point columns."""
    return (
        f"({column} IS NULL OR isnan({column}))"
        if dtype in ("double", "float")
        else f"({column} IS NULL)"
    )


def is_finite(value: str) -> str:
    return f"({value} > double('-inf') AND {value} < double('inf'))"


def is_positive(value: str, limit: float = MAX_VALUE) -> str:
    """Check that ``0 < value <= limit``, which also excludes NaN."""
    return f"({value} > 0 AND {value} <= {limit})"


def zero_if_missing(value: str) -> str:
    """Replace a null or NaN double with 0."""
    return f"coalesce(nanvl({value}, 0D), 0D)"


def nan_to_null(schema: Schema) -> list[str]:
    """Build a select list for the schema that replaces NaN with null in double columns."""
    return [
        f"nanvl({name}, NULL) AS {name}" if dtype == "double" else name
        for name, dtype in schema.items()
    ]


def fingerprint(columns: Iterable[str]) -> str:
    """Compute a 64-bit hash of the columns. Spark's hash skips nulls, so null flags preserve their positions."""
    return f"xxhash64({', '.join(f'{column}, {column} IS NULL' for column in columns)})"


def is_flag_set(flag: str) -> str:
    """Check that the flag is exactly 'Y'. Any other value, including null, gives false."""
    return f"({flag} <=> 'Y')"


def unknown_if_missing(text: str) -> str:
    missing_markers = ", ".join(f"'{marker}'" for marker in MISSING_VALUE_STRINGS)
    return (
        f"CASE WHEN {text} NOT IN ({missing_markers}) THEN {text} ELSE '{UNKNOWN}' END"
    )


def is_airport(location_id: str) -> str:
    return f"({location_id} IN ({', '.join(map(str, AIRPORT_ZONES))}))"


def provider_name(license_num: str) -> str:
    cases = " ".join(
        f"WHEN '{code}' THEN '{name}'" for code, name in PROVIDER_NAMES.items()
    )
    return f"CASE {license_num} {cases} ELSE '{UNKNOWN}' END"
