"""Decoding of raw JSON message text into typed rows.

A message decodes when it is one JSON object in standard syntax. Each field is
parsed as a VARIANT, which keeps its JSON type, so the decoder can tell a
number from a quoted number and reject objects or arrays in scalar fields.
Everything runs as built-in expressions inside the JVM.

Decoding rules:

* text fields take a string, or a number or boolean as text; null or absent
  gives null;
* integer fields take a JSON integer within 32 bits; null or absent gives 0;
* timestamp fields take a string of the exact form ``yyyy-MM-dd HH:mm:ss``
  naming a valid local time; null or absent gives null;
* a repeated field keeps its last value;
* single quotes, comments, NaN, truncated text, text after the object,
  arrays, plain text, empty and blank values fail;
* strict decoding also fails on any field outside the schema (names are
  case-sensitive); lenient decoding ignores such fields.

A null value is a deletion record: it neither decodes nor fails.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VariantType,
)

from shopstream.schemas import ORDER, PROMOTION

_CORRUPT = "_corrupt_record"

_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    "allowSingleQuotes": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}

_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_OBJECT_START = r"^[ \t\n\r]*\{"
_NUMBER = r"-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
_TOKEN = r'"(?:[^"\\]|\\.)*"|[{}\[\]:,]|[^\s"{}\[\]:,]+'
_INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _variant_schema(schema: StructType) -> StructType:
    fields = [StructField(f.name, VariantType()) for f in schema.fields]
    return StructType(fields + [StructField(_CORRUPT, StringType())])


def _one_object(value: Column) -> Column:
    """True for a text of one JSON object and nothing after it.

    The parser stops after the first complete value, so the text is read as the only
    element of an array, and as a member that another one follows: text after the
    object breaks the one or the other.
    """
    element = F.json_array_length(F.concat(F.lit("["), value, F.lit("]"))) == 1
    member = F.get_json_object(F.concat(F.lit('{"a":'), value, F.lit(',"after":"end"}')), "$.after") == "end"
    return value.rlike(_OBJECT_START) & F.coalesce(element & member, F.lit(False))


def _source_number(value: Column, name: str) -> Column:
    """The number of a field of the object as it is written in the text; of a repeated field,
    the last. Fields of nested objects are passed over, however deep they lie."""
    tokens = F.regexp_extract_all(value, F.lit(_TOKEN), F.lit(0))
    start = F.struct(
        F.lit(0).alias("depth"), F.lit("").alias("before"), F.lit("").alias("field"), F.lit(None).cast("string").alias("found")
    )

    def step(state: Column, token: Column) -> Column:
        outer = state["depth"] == 1
        opened = F.when(token.isin("{", "["), 1).when(token.isin("}", "]"), -1).otherwise(0)
        here = outer & (state["before"] == ":") & (state["field"] == f'"{name}"')
        return F.struct(
            (state["depth"] + opened).alias("depth"),
            token.alias("before"),
            F.when(outer & (token == ":"), state["before"]).otherwise(state["field"]).alias("field"),
            F.when(here, token).otherwise(state["found"]).alias("found"),
        )

    found = F.aggregate(tokens, start, step, lambda state: state["found"])
    return F.when(found.rlike(f"^{_NUMBER}$"), found)


def _kind(v: Column) -> Column:
    """JSON kind of a parsed field: null when absent, 'VOID' for JSON null."""
    return F.schema_of_variant(v)


def _absent_or_null(v: Column) -> Column:
    return v.isNull() | (_kind(v) == F.lit("VOID"))


def _decode_field(v: Column, data_type) -> tuple[Column, Column]:
    """(value, ok) for one parsed field of the given Spark type."""
    kind = _kind(v)
    if isinstance(data_type, StringType):
        ok = v.isNull() | ~(kind.startswith("OBJECT") | kind.startswith("ARRAY"))
        return F.variant_get(v, "$", "string"), ok
    if isinstance(data_type, IntegerType):
        as_int = F.try_variant_get(v, "$", "int")
        ok = _absent_or_null(v) | (kind.isin(*_INTEGER_KINDS) & as_int.isNotNull())
        return F.coalesce(F.when(kind.isin(*_INTEGER_KINDS), as_int), F.lit(0)), ok
    if isinstance(data_type, TimestampNTZType):
        text = F.when(kind == F.lit("STRING"), F.variant_get(v, "$", "string"))
        parsed = _parse_local_time(F.when(text.rlike(_TIME_TEXT), text))
        ok = _absent_or_null(v) | parsed.isNotNull()
        return parsed, ok
    raise TypeError(f"no JSON decoding for {data_type}")


def _parse_local_time(text: Column) -> Column:
    """A validated ``yyyy-MM-dd HH:mm:ss`` text as TIMESTAMP_NTZ; null when the
    text names no valid time (such as 30 February or hour 24)."""
    return text.try_cast("timestamp_ntz")


def decode_json(
    df: DataFrame, schema: StructType, strict: bool, value_col: str = "value"
) -> DataFrame:
    """Add the decoded payload columns of ``schema`` and a boolean ``decoded``.

    ``decoded`` is null for null values (deletions), true when the value
    decodes and false when it fails. Payload columns are null unless decoded.
    """
    value = F.col(value_col)
    parsed = F.from_json(value, _variant_schema(schema), _JSON_OPTIONS)
    df = df.withColumn("_parsed", parsed)
    p = F.col("_parsed")
    ok = p.isNotNull() & p.getField(_CORRUPT).isNull() & _one_object(value)
    values = {}
    for field in schema.fields:
        v, field_ok = _decode_field(p.getField(field.name), field.dataType)
        if isinstance(field.dataType, StringType):
            number = _kind(p.getField(field.name)).rlike("INT|DECIMAL|DOUBLE|FLOAT")
            v = F.when(number, F.coalesce(_source_number(value, field.name), v)).otherwise(v)
        values[field.name] = v
        ok = ok & field_ok
    if strict:
        names = F.array(*[F.lit(f.name) for f in schema.fields])
        unknown = F.array_except(F.json_object_keys(value), names)
        ok = ok & (F.size(unknown) == F.lit(0))
    decoded = F.when(value.isNotNull(), F.coalesce(ok, F.lit(False)))
    df = df.withColumn("decoded", decoded)
    cols = [c for c in df.columns if c not in ("_parsed", "decoded")]
    out = [F.col(c) for c in cols]
    out += [F.when(F.col("decoded"), values[f.name]).alias(f.name) for f in schema.fields]
    return df.select(*out, "decoded")


def decode_orders(df: DataFrame, strict: bool = False) -> DataFrame:
    """Raw order messages with the typed order columns and ``decoded``."""
    return decode_json(df, ORDER, strict)


def decode_promotions(df: DataFrame, strict: bool = False) -> DataFrame:
    """Raw promotion messages with ``promotionCode`` and ``decoded``."""
    return decode_json(df, PROMOTION, strict)
