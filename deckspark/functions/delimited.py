"""Column expressions for parsing and formatting delimited text.

Spark's CSV reader applies one header to a whole directory and does not preserve record order. Each
decklist file has its own header, and sheet rows are interpreted by position, so files are read as
text and parsed here.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_substr,
    replace,
    split,
    transform,
    when,
)

_QUOTED_FIELD = r'"(?:[^"]++|"")*+"'
_RECORD_FIELD = rf"(?:{_QUOTED_FIELD})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD = rf"(?!\A\x{{FEFF}}|\r?\n|\z){_RECORD_FIELD}(?:,{_RECORD_FIELD})*+"
_COMPLETE_LINES = rf'\A(?:(?:{_QUOTED_FIELD}|(?!"))[^,\n]*+[,\n])*+\z'
_FIELD_AND_COMMA = rf"((?:{_QUOTED_FIELD})?+[^,]*+),"


def split_csv_records(text: Column) -> Column:
    """Split CSV text into ordered records, skipping empty lines and a leading byte order mark.

    Records end in LF or CRLF; line breaks inside quoted fields are preserved.
    """
    return regexp_extract_all(text, lit(_RECORD), 0)


def first_csv_record(text: Column) -> Column:
    """Return the first CSV record without splitting the rest, or null if there is none."""
    return regexp_substr(text, lit(_RECORD))


def has_closed_quotes(lines: Column) -> Column:
    """Return whether every quoted field in the LF-terminated ``lines`` is closed."""
    return ~lines.contains('"') | lines.rlike(_COMPLETE_LINES)


def _unquote_field(field: Column) -> Column:
    content = field.substr(lit(2), length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"')
    return when(is_quoted, replace(content, lit('""'), lit('"'))).otherwise(field)


def csv_fields(record: Column) -> Column:
    """Split a CSV record into unquoted fields. Empty fields are returned as empty strings."""
    raw_fields = regexp_extract_all(concat(record, lit(",")), lit(_FIELD_AND_COMMA), 1)
    return when(record.contains('"'), transform(raw_fields, _unquote_field)).otherwise(
        split(record, ",")
    )


def quote_field(text: Column, separator: str) -> Column:
    """Quote and escape a field if it contains the separator, a quote or a line break."""
    needs_quotes = reduce(or_, map(text.contains, (separator, '"', "\n", "\r")))
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when(needs_quotes, quoted).otherwise(text)
