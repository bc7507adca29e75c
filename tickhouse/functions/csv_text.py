"""Split RFC 4180 CSV text into records and fields.

Spark's CSV reader maps columns by position and needs the schema up front. These expressions parse
files with differing headers so that columns can be mapped by name instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickhouse.functions.columns import ColumnOrName, as_column

# Possessive quantifiers keep matching linear and avoid stack overflows on long input.
_RECORD_PATTERN = r'(?:[^"\r\n]++|"[^"]*+"?|\r(?!\n))++'
_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|[^,]*+),'


def split_records(text: ColumnOrName) -> Column:
    """Split text on LF or CRLF into non-empty records, preserving quoted line breaks."""
    return F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 0)


def first_record(text: ColumnOrName) -> Column:
    """Return the first record as defined by :func:`split_records`, or null if there is none."""
    return F.regexp_substr(text, F.lit(_RECORD_PATTERN))


def split_fields(record: ColumnOrName, empty_value: str = "") -> Column:
    """Split a record into fields, unquoting them but leaving them otherwise unchanged.

    A quoted empty string becomes ``empty_value``, so it can be distinguished from a missing value.
    """

    def parse_field(field: Column) -> Column:
        return F.when(field == '""', empty_value).otherwise(_unquote(field))

    record = as_column(record)
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_FIELD_PATTERN), 1
    )
    return F.when(record.contains('"'), F.transform(raw_fields, parse_field)).otherwise(
        F.split(record, ",")
    )


def get_field_by_name(
    name: str, header: ColumnOrName = "header", fields: ColumnOrName = "fields"
) -> Column:
    """Return the field for the header column ``name``, or null if it is empty or missing."""
    index = (F.array_position(header, name) - 1).cast("int")
    return F.nullif(F.get(fields, index), F.lit(""))


def _unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
