"""Error-tolerant parsing of manually entered text, and name normalization."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, nullif, regexp_replace, rtrim, trim, when

# Suffix of deck text files, and the characters removed from their file names.
DECK_FILE_SUFFIX = "_deck.txt"
_INVALID_FILENAME_CHARS = r"[^\p{L}\p{N} _-]"

_INTEGER_PATTERN = r"\A\s*[+-]?[0-9]+\s*\z"


def is_non_empty(cell: Column) -> Column:
    """Return whether a cell is neither null nor empty. Whitespace and ``0`` count as non-empty."""
    return cell.isNotNull() & (cell != "")


def empty_to_null(cell: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(cell, lit(""))


def to_integer(text: Column, data_type: str = "int") -> Column:
    """Parse a signed integer as ``data_type``; null on overflow or input like ``4x`` or ``19.0``."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def to_boolean(text: Column) -> Column:
    """Parse ``true``/``1`` and ``false``/``0`` as booleans, ignoring case; otherwise null."""
    return when(text.rlike(r"(?i)\A(?:false|0)\z"), False).when(
        text.rlike(r"(?i)\A(?:true|1)\z"), True
    )


def sanitize_file_stem(name: Column) -> Column:
    """Keep only letters, numbers, spaces, ``_`` and ``-``, then trim trailing spaces."""
    return rtrim(regexp_replace(name, _INVALID_FILENAME_CHARS, ""))


def folded(name: Column) -> Column:
    """Trim and lowercase a name for case-insensitive comparison."""
    return lower(trim(name))
