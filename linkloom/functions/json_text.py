"""Strict JSON parsing.

By default, ``from_json`` ignores content after the first value and coerces numbers to strings.
These expressions validate the entire document and return null for fields of the wrong type.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    forall,
    from_json,
    get,
    is_variant_null,
    lit,
    md5,
    schema_of_variant,
    substring_index,
    transform,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, DataType, IntegralType, NumericType, StructType

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_OBJECT_START_PATTERN = r'\A\s*\{\s*"'


def parse_json_fields(text: Column, field_names: Sequence[str]) -> Column:
    """Parse fields into a struct of variants; null unless ``text`` is one non-empty JSON object.

    To detect trailing content, the text is wrapped in an array and followed by a sentinel that the
    input cannot forge. The sentinel is the second element only if nothing follows the object.
    """
    sentinel = md5(text)
    wrapped = concat(lit("["), text, lit(',{"_marker":"'), sentinel, lit('"}]'))
    fields_ddl = ", ".join(f"{name}: variant" for name in field_names)
    parsed = from_json(
        wrapped, f"array<struct<{fields_ddl}, _marker: string>>", _STRICT_JSON_OPTIONS
    )

    def unwrap_if_valid(elements: Column) -> Column:
        return when(get(elements, 1)["_marker"] == sentinel, get(elements, 0))

    return when(
        text.rlike(_OBJECT_START_PATTERN), transform(array(parsed), unwrap_if_valid)[0]
    )


def cast_variant(value: Column, data_type: DataType) -> Column:
    """Cast a variant to ``data_type``, returning null if its JSON type does not match."""
    return when(_matches_type(value, data_type), value.try_cast(data_type))


def _matches_type(value: Column, data_type: DataType) -> Column:
    variant_schema = schema_of_variant(value)
    if isinstance(data_type, ArrayType):
        elements = value.try_cast("array<variant>")
        is_match = variant_schema.startswith("ARRAY") & forall(
            elements, lambda element: _matches_type(element, data_type.elementType)
        )
    elif isinstance(data_type, StructType):
        field_checks = (
            _matches_type(
                try_variant_get(value, f"$.{field.name}", "variant"), field.dataType
            )
            for field in data_type
        )
        is_match = reduce(and_, field_checks, variant_schema.startswith("OBJECT"))
    elif isinstance(data_type, IntegralType):
        is_match = variant_schema == "BIGINT"
    elif isinstance(data_type, NumericType):
        is_match = substring_index(variant_schema, "(", 1).isin(
            "BIGINT", "DECIMAL", "DOUBLE"
        )
    else:
        is_match = variant_schema == data_type.simpleString().upper()
    return value.isNull() | is_variant_null(value) | is_match
