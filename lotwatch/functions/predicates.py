"""Null-safe predicates. They never return null, so negating them does not silently drop rows."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit


def null_as_false(condition: Column) -> Column:
    """Return ``condition``, treating null as false."""
    return coalesce(condition, lit(False))


def not_in(value: Column, excluded: Collection[object]) -> Column:
    """Check whether ``value`` is null or not in ``excluded``. Supports predicate pushdown."""
    return value.isNull() | ~value.isin(*excluded) if excluded else lit(True)


def starts_with(text: Column, prefix: str) -> Column:
    return text.isNotNull() & text.startswith(prefix)


def matches(text: Column, pattern: str | None) -> Column:
    """Check whether the regex matches anywhere in ``text``. False if no pattern is given."""
    return null_as_false(text.rlike(pattern)) if pattern else lit(False)
