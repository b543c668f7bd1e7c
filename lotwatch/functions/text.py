"""String cleaning and concatenation helpers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    length,
    lit,
    lpad,
    nullif,
    replace,
    upper,
    when,
)

# Unicode White_Space plus the separators U+001C to U+001F. Spark's trim only removes U+0020.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# Matches a run of letters or a single Chinese character, since Chinese is not space-delimited.
WORD = r"\p{IsHan}|[\p{L}&&[^\p{IsHan}]]+"

# Placeholders for a null family and a null vendor in audit list keys.
NO_FAMILY = "nan"
NO_VENDOR = "None"


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITESPACE))


def blank_to_null(text: Column) -> Column:
    return nullif(text, lit(""))


def fill_null(value: Column | str, fallback: object) -> Column:
    """Replace null with a constant or with another column."""
    return coalesce(value, lit(fallback))


def normalize_key(text: Column | str, null_as: str | None = None) -> Column:
    """Trim and uppercase a key, replacing nulls with ``null_as`` if given."""
    key = upper(strip(text))
    return key if null_as is None else fill_null(key, null_as)


def pad_item(item: Column, width: int = 5) -> Column:
    """Restore the leading zeros that spreadsheets strip from all-digit item numbers."""
    needs_padding = (length(item) < width) & item.rlike(r"\A\p{Nd}+\z")
    return when(needs_padding, lpad(item, width, "0")).otherwise(item)


def remove_literal(text: Column | str, literal: str) -> Column:
    """Remove every occurrence of ``literal``."""
    return replace(text, lit(literal), lit(""))


def concat_strict(*cols: Column | str, separator: str = "") -> Column:
    """Concatenate strings. Unlike ``concat_ws``, return null if any input is null."""
    exprs = [expr for col in cols for expr in (lit(separator), col)]
    return concat(*exprs[1:])


def vendor_key(item_or_family: Column | str, vendor: Column | str = "vendor") -> Column:
    """Build a non-null composite key from an item or family and its vendor, with no separator."""
    return concat(fill_null(item_or_family, NO_FAMILY), fill_null(vendor, NO_VENDOR))
