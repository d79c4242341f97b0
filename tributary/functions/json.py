"""JSON text to typed records, with malformed input classified instead of failing.

Spark's ``try_parse_json`` reads the first JSON value and ignores what follows it,
so text is wrapped as ``[<text>,<sentinel>]``: the wrapper parses to a two-element
array ending in the sentinel only when the text is exactly one JSON value
(surrounding blanks allowed). Everything is a native expression over variants.

Parsing is the expensive step, so the frame-level helpers parse once per row in
their own projection and later expressions refer to the parsed column; Spark does
not merge a projection into the next when that would repeat an expensive expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

_SENTINEL = "\u0001end-of-value"

INVALID_JSON = "Invalid JSON"
SCHEMA_MISMATCH = "Schema mismatch"


def _wrapped(text: Column) -> Column:
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"\\u0001end-of-value"]')))


def _value_of_wrapped(w: Column) -> Column:
    ok = (F.try_variant_get(w, "$[1]", "string") == F.lit(_SENTINEL)) & (
        F.size(F.try_variant_get(w, "$", "array<variant>")) == 2
    )
    return F.when(ok, F.variant_get(w, "$[0]", "variant"))


def parse_json_value(text: Column) -> Column:
    """The single JSON value of ``text`` as a variant; SQL null when it is not one value.

    As a single expression the parse may run more than once per row; prefer
    ``with_json_value`` on a DataFrame.
    """
    return _value_of_wrapped(_wrapped(text))


def is_json_object(v: Column) -> Column:
    return F.schema_of_variant(v).startswith("OBJECT")


def parse_json_object(text: Column) -> Column:
    """The JSON object of ``text`` as a variant; null unless the text is exactly one object."""
    v = parse_json_value(text)
    return F.when(is_json_object(v), v)


def with_json_value(df: DataFrame, text: Column, name: str, objects_only: bool = False) -> DataFrame:
    """``df`` plus column ``name``: the text's single JSON value (or object) as a variant.

    The text is parsed once per row.
    """
    staged = df.withColumn("_json_wrapped", _wrapped(text))
    value = _value_of_wrapped(F.col("_json_wrapped"))
    staged = staged.withColumn(name, value).drop("_json_wrapped")
    if objects_only:
        staged = staged.withColumn(name, F.when(is_json_object(F.col(name)), F.col(name)))
    return staged


def _quote_path(name: str) -> str:
    if name.isidentifier():
        return name
    return "['" + name.replace("'", "\\'") + "']"


_INTEGRAL = r"^(TINYINT|SMALLINT|INT|BIGINT)$"
_NUMERIC = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))$"


def _fits(kind: Column, typed: Column, dtype: DataType) -> Column:
    """True when a field is absent, JSON null, or holds a value of the declared type."""
    absent = kind.isNull() | (kind == F.lit("VOID"))
    if isinstance(dtype, LongType):
        fits = kind.rlike(_INTEGRAL) & typed.isNotNull()
    elif isinstance(dtype, DoubleType):
        fits = kind.rlike(_NUMERIC)
    elif isinstance(dtype, StringType):
        fits = kind == F.lit("STRING")
    elif isinstance(dtype, TimestampType):
        fits = (kind == F.lit("STRING")) & typed.isNotNull()
    else:
        fits = typed.isNotNull()
    return absent | fits


def typed_fields(v: Column, schema: StructType) -> list[Column]:
    """The declared fields of a JSON object variant, cast to their types."""
    return [
        F.try_variant_get(v, "$." + _quote_path(f.name), f.dataType.simpleString()).alias(f.name)
        for f in schema.fields
    ]


def classify_json_records(df: DataFrame, text: Column, schema: StructType) -> DataFrame:
    """``df`` plus ``raw_text``, ``is_null_literal``, ``error`` and the declared fields.

    ``error`` is ``Invalid JSON`` for text that is not exactly one JSON value (or is
    absent), ``Schema mismatch`` for a non-object or a present field of the wrong
    type, else null; ``is_null_literal`` marks the JSON literal ``null``. Unknown keys
    are ignored; missing keys and JSON nulls give null fields.
    """
    parsed = with_json_value(df.withColumn("raw_text", text), F.col("raw_text"), "_jv")
    v = F.col("_jv")
    kinds = [F.schema_of_variant(F.variant_get(v, "$." + _quote_path(f.name), "variant")).alias(f"_kind_{i}")
             for i, f in enumerate(schema.fields)]
    staged = parsed.select("*", F.schema_of_variant(v).alias("_kind"), *kinds, *typed_fields(v, schema))
    fits = F.lit(True)
    for i, f in enumerate(schema.fields):
        fits = fits & _fits(F.col(f"_kind_{i}"), F.col(f.name), f.dataType)
    is_null = F.coalesce(F.col("_kind") == F.lit("VOID"), F.lit(False))
    error = (
        F.when(v.isNull(), F.lit(INVALID_JSON))
        .when(is_null, F.lit(None))
        .when(~F.col("_kind").startswith("OBJECT"), F.lit(SCHEMA_MISMATCH))
        .when(~fits, F.lit(SCHEMA_MISMATCH))
    ).cast("string")
    out = staged.withColumn("is_null_literal", is_null).withColumn("error", error)
    return out.drop("_jv", "_kind", *[f"_kind_{i}" for i in range(len(schema.fields))])
