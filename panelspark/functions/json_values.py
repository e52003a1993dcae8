"""Strict JSON parsing built on Spark's variant type."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from panelspark.functions import ColumnOrName, as_column

_UNLIMITED = str(2**31 - 1)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": _UNLIMITED,
    "maxNumLen": _UNLIMITED,
}

# Text shorter than this cannot hit any parser limit.
_SAFE_LENGTH = 1000
_VALUE_TOO_LARGE_ERROR = "JSON_VALUE_TOO_LARGE: valid JSON exceeds the limits of a variant, 128 MB or 1,000 levels: %s..."


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate keys in JSON objects, keeping the last value as browsers do.

    Spark otherwise treats such JSON as invalid, and this can only be configured at the session level.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _is_single_json_value(text: ColumnOrName) -> Column:
    """Check whether text is one valid JSON value. It is skipped, not materialized, so variant limits don't apply."""
    sentinel = F.xxhash64(text).cast("string")

    def parses_when_wrapped(prefix: str, suffix: str) -> Column:
        wrapped = F.concat(
            F.lit('{"skipped":' + prefix),
            text,
            F.lit(suffix + ',"seal":"'),
            sentinel,
            F.lit('"}'),
        )
        parsed = F.from_json(
            wrapped,
            "seal string",
            _STRICT_JSON_OPTIONS | {"maxNestingDepth": _UNLIMITED},
        )
        return parsed == F.struct(sentinel.alias("seal"))

    return parses_when_wrapped("", "") & parses_when_wrapped("[", "]")


def _parse_single_value(text: ColumnOrName, value_type: str, start: str = "") -> Column:
    """Parse text that must contain exactly one JSON value, whose beginning matches the ``start`` regex.

    Spark stops reading after the first value, so ``[1] and more`` would be accepted. To detect this, the text
    is wrapped in an array and followed by a sentinel, which is the second element only if the text was a single
    value. The sentinel is a hash of the text, so the input cannot spoof it.

    Valid JSON that exceeds Spark's size or depth limits raises an error, so it is never mistaken for malformed JSON.
    """
    text = as_column(text)
    sentinel = F.concat(F.lit("["), F.xxhash64(text).cast("string"), F.lit("]"))
    parsed = F.from_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]")),
        f"array<{value_type}>",
        _STRICT_JSON_OPTIONS,
    )
    is_long_valid_json = (
        (F.octet_length(text) > _SAFE_LENGTH)
        & text.rlike(start)
        & _is_single_json_value(text)
    )

    def extract_value(values: Column) -> Column:
        limit_error = F.raise_error(
            F.format_string(_VALUE_TOO_LARGE_ERROR, F.left(text, F.lit(80)))
        )
        return F.when(F.to_json(F.get(values, 1)) == sentinel, F.get(values, 0)).when(
            is_long_valid_json, limit_error
        )

    return F.transform(F.array(parsed), extract_value)[0]


def parse_json_value(text: ColumnOrName) -> Column:
    """Parse text as a variant; null unless it is exactly one valid JSON value."""
    return _parse_single_value(text, "variant")


def parse_json_array(text: ColumnOrName) -> Column:
    """Parse text as an array of variants; null unless it is exactly one complete JSON array.

    Elements are parsed individually, so the variant size limit applies per element, not to the whole array.
    """
    return _parse_single_value(text, "array<variant>", start=r"^\s*+\[")


def parse_json_map(object_text: ColumnOrName) -> Column:
    """Parse a JSON object as a map of field names to string values."""
    return F.from_json(object_text, "map<string,string>", _STRICT_JSON_OPTIONS)


def get_json_field(value: ColumnOrName, name: str) -> Column:
    """Return an object field as a variant, or null if it is missing or ``value`` is not an object."""
    return F.try_variant_get(value, f"$['{name}']", "variant")


def elements(value: ColumnOrName) -> Column:
    """Return a JSON array as an array of variants, or null for any other value."""
    return F.try_variant_get(value, "$", "array<variant>")


def is_object(value: ColumnOrName) -> Column:
    """Check whether a variant is a JSON object."""
    return F.try_variant_get(value, "$", "struct<any_member: variant>").isNotNull()


def as_text(value: ColumnOrName) -> Column:
    """Extract a JSON string. Unlike a cast, this returns null for a number or an object."""
    return F.when(
        F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string")
    )


def as_integer(value: ColumnOrName) -> Column:
    """Extract a JSON integer as a bigint. Unlike a cast, this returns null for ``"12"``, ``12.5`` and ``true``."""
    return F.when(
        F.schema_of_variant(value) == "BIGINT", F.try_variant_get(value, "$", "bigint")
    )
