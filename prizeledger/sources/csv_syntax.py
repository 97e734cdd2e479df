"""Column expressions that parse the exports' CSV dialect, shared by files on disk and downloaded payloads.

A record ends at an unquoted LF or CRLF; a bare CR and a backslash are ordinary characters. A field may start with
a quoted section, in which a doubled quote is an escaped quote and line breaks are preserved. Any text after the
closing quote is appended to the field.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers prevent backtracking, so matching takes linear time and long fields cannot overflow the stack.
_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_CELL = rf'(?:"{_INSIDE_QUOTES}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"\G(?:\r?\n)*+(?!\z)({_CELL}(?:,{_CELL})*+)"
_QUOTED_CELL = rf'(?s)\A"({_INSIDE_QUOTES})"?+(.*)'
_CLOSED_CELL = rf'(?:"{_INSIDE_QUOTES}"|(?!"))[^,]*+'
_CLOSED_LINE = rf"\A{_CLOSED_CELL}(?:,{_CLOSED_CELL})*+\z"


def records(text: Column) -> Column:
    """Split a file's contents into an array of records without line endings, skipping empty lines."""
    return F.regexp_extract_all(text, F.lit(_RECORD))


def ends_inside_quotes(line: Column, begins_inside: bool) -> Column:
    """Return whether a quoted field is still open at the end of ``line``."""
    normalized_line = F.concat(F.lit('"'), line) if begins_inside else line
    return F.when(line.contains('"'), ~normalized_line.rlike(_CLOSED_LINE)).otherwise(
        begins_inside
    )


def cells(record: Column) -> Column:
    """Split a record into an array of unquoted field values."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_CELL})")
    )
    return F.when(record.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def truncate_record(record: Column, num_fields: Column) -> Column:
    """Truncate a record to its first ``num_fields`` fields, unless a quote makes the cut-off point ambiguous."""
    prefix = F.call_function("substring_index", record, F.lit(","), num_fields)
    return F.when(prefix.contains('"'), record).otherwise(prefix)


def header_positions(field_names: Column, headers: Sequence[str]) -> Column:
    """Return the 0-based index of each of ``headers`` in ``field_names``, or null if it is missing.

    Matching is case-sensitive, and duplicate names resolve to the last occurrence.
    """

    def last_index_of(header: Column) -> Column:
        position_from_end = F.array_position(F.reverse(field_names), header).cast("int")
        return F.when(
            position_from_end > 0, F.array_size(field_names) - position_from_end
        )

    return F.transform(F.lit(list(headers)), last_index_of)


def cells_to_columns(headers: Sequence[str]) -> list[Column]:
    """Build one column per header from ``cells`` and the indexes in ``places``.

    Column names are lowercased. Missing and empty fields are null.
    """
    return [
        F.expr(f"nullif(get(cells, places[{i}]), '')").alias(name.lower())
        for i, name in enumerate(headers)
    ]


def _unquote(cell: Column) -> Column:
    unescaped = F.replace(
        F.regexp_extract(cell, _QUOTED_CELL, 1), F.lit('""'), F.lit('"')
    )
    return F.when(
        cell.startswith('"'),
        F.concat(unescaped, F.regexp_extract(cell, _QUOTED_CELL, 2)),
    ).otherwise(cell)
