"""String helpers that use ASCII-only rules for whitespace, digits and case, as the file formats require."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, StringType

DECIMAL = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
INTEGER = r"[+-]?[0-9]+"


def matches(text: Column | str, pattern: str) -> Column:
    """Check whether ``text`` fully matches ``pattern`` in DOTALL mode."""
    return F.rlike(text, F.lit(rf"(?s)\A(?:{pattern})\z"))


def trim_space(text: Column | str) -> Column:
    return F.trim(text, F.lit(string.whitespace))


def rtrim_space(text: Column | str) -> Column:
    return F.rtrim(text, F.lit(string.whitespace))


def first_word(text: Column | str) -> Column:
    """Return ``text`` up to the first whitespace, or an empty string if it starts with whitespace."""
    return F.regexp_extract(text, r"\A\S*", 0)


def split_aligned_fields(line: Column | str, n_fields: int = -1) -> Column:
    """Split a line on runs of whitespace into at most ``n_fields`` fields. The last field holds the remainder."""
    return F.split(trim_space(line), r"\s+", n_fields)


def remove_suffix(text: Column | str, suffix: str) -> Column:
    """Remove one trailing ``suffix`` from ``text``, if present."""
    return F.left(
        text,
        F.length(text)
        - F.when(F.endswith(text, F.lit(suffix)), len(suffix)).otherwise(0),
    )


def ascii_upper(text: Column) -> Column:
    """Uppercase only a-z, so non-ASCII letters cannot change the string length or become valid bases."""
    uppercased = F.translate(text, string.ascii_lowercase, string.ascii_uppercase)
    return F.when(text.rlike("[a-z]"), uppercased).otherwise(text)


def ascii_only(text: Column) -> Column:
    """Replace each non-ASCII character with ``?`` so byte offsets equal character positions."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, text).otherwise(
        F.regexp_replace(text, r"[^\x00-\x7F]", "?")
    )


def chunks(text: Column | str, width: int) -> Column:
    """Split ``text`` into chunks of ``width`` characters in linear time. The last chunk may be shorter."""
    if width < 1:
        raise ValueError(f"The width must be at least 1, not {width}.")
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{width}}}"), 0)


def prevent_inlining(value: Column) -> Column:
    """Wrap ``value`` so downstream filters reuse it instead of recomputing it. Use for one column of a ``select``.

    Predicate pushdown inlines an expression into each filter, but Spark cannot push the filter past a generator.
    """
    return F.explode(F.array(value))


def flag_duplicates(values: Column) -> Column:
    """Flag each array element that duplicates an earlier one. Only arrays containing duplicates need sorting."""

    def flag_adjacent_duplicates(entries: Column) -> Column:
        def flag_entry(entry: Column, i: Column) -> Column:
            return F.struct(
                entry["place"],
                entry["value"].eqNullSafe(F.get(entries, i - 1)["value"]).alias("flag"),
            )

        return F.sort_array(F.transform(entries, flag_entry))["flag"]

    def flag_array(items: Column) -> Column:
        indexed = F.transform(
            items, lambda value, i: F.struct(value.alias("value"), i.alias("place"))
        )
        has_duplicates = F.size(F.array_distinct(items)) < F.size(items)
        flags = F.transform(F.array(F.sort_array(indexed)), flag_adjacent_duplicates)[0]
        return F.when(has_duplicates, flags).otherwise(
            F.array_repeat(F.lit(False), F.size(items))
        )

    # Bind the array to a lambda argument so it is evaluated once, no matter how often it is referenced.
    return F.transform(F.array(values), flag_array)[0]


def parse_field(text: Column, data_type: DataType) -> Column:
    """Parse a field as ``data_type``. Return null for empty fields and malformed or out-of-range numbers."""
    if isinstance(data_type, StringType):
        return F.nullif(text, F.lit(""))
    return F.when(
        matches(text, DECIMAL if isinstance(data_type, DoubleType) else INTEGER),
        text.try_cast(data_type),
    )
