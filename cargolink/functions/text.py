"""Text expressions."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    concat,
    concat_ws,
    expr,
    length,
    lit,
    nullif,
    replace,
    sequence,
    sha2,
    substring,
    substring_index,
    transform,
    trim,
    unhex,
    upper,
    when,
)


def normalize_lookup_key(text: Column | str) -> Column:
    """Normalize free text for lookups by trimming spaces and converting to upper case.

    Only U+0020 counts as a space. Tabs, non-breaking spaces and accents produce a different key,
    which clerks resolve by adding a separate alias.
    """
    return upper(trim(text))


def composite_key(*parts: Column) -> Column:
    """Build a collision-free string key from the given parts, or null if any part is null.

    Each part is suffixed with its length, so the data can safely contain the separators.
    """
    string_parts = [part.cast("string") for part in parts]
    return concat(
        *(concat(text, lit("#"), length(text), lit(" ")) for text in string_parts)
    )


def fingerprint(*columns: str) -> Column:
    """Hash columns with SHA-256 truncated to 128 bits to compare wide rows; nulls compare equal."""
    hex_exprs = (f"coalesce(hex(string(`{name}`)), '-')" for name in columns)
    return unhex(
        substring(sha2(expr(f"concat_ws(',', {', '.join(hex_exprs)})"), 256), 1, 32)
    )


def pack_text_columns(columns: Sequence[str]) -> Column:
    """Pack text columns into one string, which shuffles far less data than many short strings.

    ``|`` is the delimiter. A lone ``~`` encodes null; otherwise ``~`` escapes these two characters.
    """
    escaped_exprs = (
        f"coalesce(replace(replace(`{name}`, '~', '~t'), '|', '~p'), '~')"
        for name in columns
    )
    return concat_ws("|", *map(expr, escaped_exprs))


def unpack_text_columns(packed: Column, columns: Sequence[str]) -> list[Column]:
    """Restore the columns packed by ``pack_text_columns``."""

    def decode_field(position: int) -> Column:
        field = substring_index(substring_index(packed, "|", position), "|", -1)
        pipes_unescaped = replace(nullif(field, lit("~")), lit("~p"), lit("|"))
        return replace(pipes_unescaped, lit("~t"), lit("~"))

    return [
        decode_field(position).alias(name) for position, name in enumerate(columns, 1)
    ]


def concat_flag_names(flags: dict[str, Column]) -> Column:
    """Return the comma-separated names of the flags that are true, in code point order."""
    return concat_ws(",", *(when(flags[name], name) for name in sorted(flags)))


def trigrams(text: Column) -> Column:
    """Return the distinct character trigrams of a string, or an empty array if it is too short."""
    starts = sequence(lit(1), length(text) - 2)
    distinct_trigrams = array_distinct(
        transform(starts, lambda start: substring(text, start, 3))
    )
    return when(length(text) >= 3, distinct_trigrams).otherwise(array())
