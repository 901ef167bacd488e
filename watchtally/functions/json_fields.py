"""Strict parsing and schema validation of JSON objects."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, VariantType

from watchtally.schemas import STRING, build_schema

# Spark's JSON parser accepts single quotes and NaN by default, but neither is valid JSON.
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_corrupt_record",
}

# Matches the text Spark returns when it coerces a non-string JSON value into a string field.
_JSON_VALUE_PATTERN = r"""\A(?:[\[{"]|(?:true|false|-?[0-9][0-9.eE+-]*+)\z)"""


def with_json_fields(
    df: DataFrame,
    json_col: str,
    schema: StructType,
    limits: Mapping[str, tuple[int, int]] | None = None,
) -> DataFrame:
    """Parse ``json_col`` and add a column for each string or integer field of ``schema``.

    Also adds ``is_object``, true only if the input is a single well-formed JSON object, and
    ``bad_field``, the first field that is present but has the wrong type or is outside its
    ``limits``. Missing, null and invalid fields become null; unknown fields are ignored.

    Typed parsing is fast, but cannot distinguish 5 from "5" or identify the invalid field. Only
    records that it cannot confirm as valid are parsed a second time, as variants.
    """
    limits = limits or {}
    typed = F.col("_typed")
    is_known_valid = _is_object(typed)
    for field in schema:
        value = typed[field.name]
        if field.dataType == STRING:
            is_known_valid &= value.isNull() | ~value.rlike(_JSON_VALUE_PATTERN)
        if field.name in limits:
            is_known_valid &= value.isNull() | value.between(*limits[field.name])

    fast_result = _build_parse_result(
        {name: typed[name] for name in schema.names}, F.lit(True), F.lit(None)
    )
    variants = _parse_json(
        json_col, build_schema(**dict.fromkeys(schema.names, VariantType()))
    )
    # The lambda lets all fields share a single parse, evaluated only in the fallback branch.
    fallback_result = F.transform(
        F.array(variants), lambda parsed: _validate_fields(parsed, schema, limits)
    )[0]
    return (
        df.withColumn("_typed", _parse_json(json_col, schema))
        .withColumn(
            "_reading", F.when(is_known_valid, fast_result).otherwise(fallback_result)
        )
        .select(*df.columns, "_reading.*")
    )


def get_json_types(json_col: str) -> Column:
    """Map each top-level key of a JSON object to the JSON type of its value.

    Returns null for any input that ``with_json_fields`` does not recognize as an object.
    """

    def infer_type(_: Column, raw_value: Column) -> Column:
        return (
            F.when(raw_value.isNull(), "null")
            .when(raw_value.startswith("s"), "string")
            .when(raw_value.startswith("{"), "object")
            .when(raw_value.startswith("["), "array")
            .when(raw_value.isin("true", "false"), "boolean")
            .when(raw_value.rlike(r"\A-?[0-9]+\z"), "integer")
            .otherwise("number")
        )

    # All values are parsed as text, so prefix JSON strings with "s" to distinguish "5" from 5.
    prefixed = F.regexp_replace(json_col, r'"((?:[^"\\]++|\\.)*+)"', '"s$1"')
    types = F.transform_values(
        F.from_json(prefixed, "map<string,string>", STRICT_JSON_OPTIONS), infer_type
    )
    # Keep the last value of a duplicate key, consistent with typed parsing.
    entries = F.reverse(F.map_entries(types))

    def build_type_map(entries: Column) -> Column:
        keys = entries["key"]
        deduplicated = F.filter(
            entries, lambda entry, i: F.array_position(keys, entry["key"]) == i + 1
        )
        unprefixed = F.transform(
            deduplicated, lambda e: F.struct(F.substr(e["key"], F.lit(2)), e["value"])
        )
        return F.map_from_entries(unprefixed)

    is_object = _is_object(_parse_json(json_col, build_schema(_unused=STRING)))
    return F.when(is_object, F.transform(F.array(entries), build_type_map)[0])


def prevent_filter_pushdown(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Prevent downstream filters from being pushed into the expressions that compute ``columns``.

    A pushed-down filter inlines each expression it references, so the JSON would be parsed
    again for every condition. A generator acts as a pushdown barrier.
    """
    other_columns = [name for name in df.columns if name not in columns]
    return df.select(*other_columns, F.inline(F.array(F.struct(*columns))))


def _parse_json(json_col: str, schema: StructType) -> Column:
    return F.from_json(
        json_col, build_schema(schema, _corrupt_record=STRING), STRICT_JSON_OPTIONS
    )


def _is_object(parsed: Column) -> Column:
    return parsed.isNotNull() & parsed["_corrupt_record"].isNull()


def _validate_fields(
    variants: Column, schema: StructType, limits: Mapping[str, tuple[int, int]]
) -> Column:
    values, bad_fields = {}, []
    for field in schema:
        raw = variants[field.name]
        value = raw.try_cast(field.dataType)
        json_type = F.schema_of_variant(raw)
        is_valid = json_type == ("STRING" if field.dataType == STRING else "BIGINT")
        if field.name in limits:
            is_valid &= value.between(*limits[field.name])
        values[field.name] = F.when(is_valid, value)
        bad_fields.append(
            F.when((json_type != "VOID") & values[field.name].isNull(), field.name)
        )
    is_object = _is_object(variants)
    return _build_parse_result(
        values, is_object, F.when(is_object, F.coalesce(*bad_fields))
    )


def _build_parse_result(
    values: Mapping[str, Column], is_object: Column, bad_field: Column
) -> Column:
    return F.struct(
        *[value.alias(name) for name, value in values.items()],
        is_object.alias("is_object"),
        bad_field.cast(STRING).alias("bad_field"),
    )
