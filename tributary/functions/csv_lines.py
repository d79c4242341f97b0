"""Classify raw CSV lines against a declared schema, as native Spark expressions.

One regex pass splits a line into fields (double-quote quoting, a doubled quote
inside quotes standing for one quote); the split is accepted only when re-joining
the fields gives the line back, so stray quotes make a line bad instead of silently
shifting fields. Integer cells must be an optional minus sign and digits that fit in
64 bits. Every check is an expression, so a bad line never fails a task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructType

# Each field is matched together with the delimiter before it (the line gets a leading
# one), so every match consumes input and an empty first field is not skipped.
# Possessive repeats keep the matcher from recursing on long quoted cells.
FIELD_PATTERN = r'{0}("(?:[^"]++|"")*+"|[^{0}"]*)'
INTEGER_TEXT = r"\A-?[0-9]+\z"
NUMBER_TEXT = r"\A-?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?\z"


def strip_line_end(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def strip_bom(line: Column) -> Column:
    return F.regexp_replace(line, "^\ufeff", "")


def split_fields(line: Column, delimiter: str = ",") -> Column:
    """Raw field texts (quotes still on); null when the line does not split cleanly.

    The delimiter is one character other than the quote.
    """
    if len(delimiter) != 1 or delimiter in '"\r\n':
        raise ValueError(f"not a delimiter: {delimiter!r}")
    pattern = FIELD_PATTERN.format(f"\\x{{{ord(delimiter):x}}}")
    fields = F.regexp_extract_all(F.concat(F.lit(delimiter), line), F.lit(pattern), 1)
    return F.when(F.array_join(fields, delimiter) == line, fields)


def unquote(raw: Column) -> Column:
    """Field value: quoted text without its quotes (doubled quotes undone); empty unquoted is null."""
    quoted = raw.startswith('"')
    inner = F.substring(raw, F.lit(2), F.length(raw) - 2)
    return (
        F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"')))
        .when(raw == "", F.lit(None))
        .otherwise(raw)
    )


def classify_csv_line(line: Column, schema: StructType, header: str | None, delimiter: str = ",") -> tuple[Column, Column, Column]:
    """Returns ``(kind, record, error)`` for one physical line.

    ``kind`` is 'skip' (header or empty line), 'good' or 'bad'; ``record`` is the typed
    struct for good lines; ``error`` names the first problem of a bad line.
    """
    text = strip_bom(strip_line_end(line))
    raw = split_fields(text, delimiter)
    n = len(schema.fields)
    values = [unquote(F.get(raw, i)) for i in range(n)]
    typed, problems = [], []
    for i, f in enumerate(schema.fields):
        v = values[i]
        if isinstance(f.dataType, LongType):
            blank = v.isNull() | (v == "")
            parsed = F.when(v.rlike(INTEGER_TEXT), v.try_cast("bigint"))
            problems.append(
                F.when(~blank & parsed.isNull(), F.concat(F.lit(f"{f.name} is not a 64-bit integer: "), v))
            )
            typed.append(F.when(~blank, parsed).alias(f.name))
        elif isinstance(f.dataType, DoubleType):
            blank = v.isNull() | (v == "")
            parsed = F.when(v.rlike(NUMBER_TEXT), v.try_cast("double"))
            problems.append(F.when(~blank & parsed.isNull(), F.concat(F.lit(f"{f.name} is not a number: "), v)))
            typed.append(F.when(~blank, parsed).alias(f.name))
        elif isinstance(f.dataType, StringType):
            typed.append(v.alias(f.name))
        else:
            parsed = v.try_cast(f.dataType)
            problems.append(F.when(v.isNotNull() & parsed.isNull(), F.lit(f"{f.name} does not cast to {f.dataType.simpleString()}")))
            typed.append(parsed.alias(f.name))
    field_error = F.coalesce(*problems) if problems else F.lit(None).cast("string")
    error = (
        F.when(raw.isNull(), F.lit("line is not valid CSV (unbalanced or misplaced quotes)"))
        .when(F.size(raw) != n, F.concat(F.lit(f"expected {n} fields, found "), F.size(raw).cast("string")))
        .otherwise(field_error)
    )
    skip = (text == "") | (F.lit(header).isNotNull() & (text == F.lit(header)))
    kind = F.when(skip, F.lit("skip")).when(error.isNotNull(), F.lit("bad")).otherwise(F.lit("good"))
    return kind, F.struct(*typed), error
