"""Parse CSV text in a string column when the number of fields is not known in advance."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A quote is special only at the start of a cell. Possessive quantifiers keep matching linear.
_CELL = r'(?:"(?:[^"]++|"")*+"?+)?+[^,\n]*+'
_RECORD = rf"{_CELL}(?:,{_CELL})*+"
_QUOTED = r'\A"((?:[^"]++|"")*+)"?'


def split_records(text: Column) -> Column:
    """Split CSV text into non-empty records. A newline inside quotes does not end a record."""
    quote_aware_records = F.regexp_extract_all(text, F.lit(_RECORD), 0)
    records = F.when(text.contains('"'), quote_aware_records).otherwise(
        F.split(text, "\n")
    )
    return F.array_remove(F.array_remove(records, ""), "\r")


def cells(record: Column) -> Column:
    """Split a record into an array of unquoted cell values."""
    line = F.when(
        record.endswith("\r"), F.left(record, F.length(record) - 1)
    ).otherwise(record)
    raw_cells = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_CELL}),"), 1
    )
    return F.when(record.contains('"'), F.transform(raw_cells, _unquote)).otherwise(
        F.split(line, ",")
    )


def header(text: Column) -> Column:
    """Return the column names in the first non-empty record; none for a null or empty file."""
    first_record = F.regexp_extract(text, rf"\A(?:\r?\n)*+({_RECORD})", 1)
    return F.flatten(F.transform(F.array_compact(F.array(first_record)), cells))


def _unquote(cell: Column) -> Column:
    unquoted = F.replace(F.regexp_replace(cell, _QUOTED, "$1"), F.lit('""'), F.lit('"'))
    return F.when(cell.startswith('"'), unquoted).otherwise(cell)
