"""Split CSV records whose field count is not known in advance.

``from_csv`` needs one schema for all rows and can't distinguish too many fields from too few. A
quote is special only at the start of a field; inside a quoted field it is escaped by doubling.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    btrim,
    concat,
    left,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_TEXT = r'"[^"]*+(?:""[^"]*+)*+'
_FIELD_AFTER_COMMA = rf',((?:{_QUOTED_TEXT}")?+[^,]*+)'
_ENDS_INSIDE_QUOTES = rf'^(?:(?:{_QUOTED_TEXT}"|(?!"))[^,]*+,)*+{_QUOTED_TEXT}\z'
_FIELD_IN_FILE = rf'(?:{_QUOTED_TEXT}"?+)?+[^,\n]*+'
_RECORD = rf"({_FIELD_IN_FILE}(?:,{_FIELD_IN_FILE})*+)(?:\n|\z)"
# Matches any number of fields and records with no unclosed quotes. Same behavior in Java and Python.
CLOSED_FIELDS = rf'(?:(?:{_QUOTED_TEXT}"|(?!"))[^,\n]*+[,\n])*+'


def as_record(line: Column) -> Column:
    """Strip a line's trailing carriage return, or return null if the line is blank."""
    record = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
    return when(btrim(line, lit(" \r")) != "", record)


def split_records(content: Column) -> Column:
    """Split file content into non-blank records, preserving line breaks inside quoted fields."""
    quote_aware = regexp_extract_all(content, lit(_RECORD), 1)
    lines = when(content.contains('"'), quote_aware).otherwise(split(content, "\n"))
    return array_compact(transform(lines, as_record))


def split_fields(record: Column) -> Column:
    """Split a record into fields, preserving quotes and empty fields."""
    quote_aware = regexp_extract_all(
        concat(lit(","), record), lit(_FIELD_AFTER_COMMA), 1
    )
    return when(record.contains('"'), quote_aware).otherwise(split(record, ","))


def unquote(field: Column) -> Column:
    """Return a field's unquoted and unescaped text, or null if it is empty."""
    unescaped = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"') & field.endswith('"'), unescaped)
        .otherwise(field)
    )


def ends_inside_quotes(text: Column) -> Column:
    """Check whether the text ends in an unterminated quoted field."""
    return text.contains('"') & text.rlike(_ENDS_INSIDE_QUOTES)
