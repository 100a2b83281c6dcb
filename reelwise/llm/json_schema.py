"""JSON Schema validation, implemented as column expressions over Spark's VARIANT type."""

from __future__ import annotations

import json
import operator
from collections.abc import Iterator, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_size,
    flatten,
    left,
    length,
    lit,
    map_contains_key,
    map_filter,
    map_values,
    parse_json,
    to_json,
    transform,
    try_element_at,
    try_variant_get,
    when,
)

from reelwise.llm.columns import let

Schema = Mapping[str, Any]

# Maps each keyword to the JSON type it applies to and the comparison that detects a violation.
LIMITS = {
    "minimum": ("number", operator.lt),
    "maximum": ("number", operator.gt),
    "exclusiveMinimum": ("number", operator.le),
    "exclusiveMaximum": ("number", operator.ge),
    "minLength": ("string", operator.lt),
    "maxLength": ("string", operator.gt),
    "minItems": ("array", operator.lt),
    "maxItems": ("array", operator.gt),
}
OBJECT_KEYWORDS = {"properties", "required", "additionalProperties"}
ANNOTATIONS = {"$schema", "title", "description", "default", "examples", "format"}
KEYWORDS = {"type", "enum", "pattern", "items", *LIMITS, *OBJECT_KEYWORDS, *ANNOTATIONS}
# Possible first characters of each type's serialised JSON.
FIRST_CHARS_BY_TYPE = {
    "object": "{",
    "array": "[",
    "string": '"',
    "boolean": "tf",
    "null": "n",
    "number": "-0123456789",
}


def find_violations(value: Column, schema: Schema, path: str = "$") -> Column:
    """Return a VARIANT's schema violations as an array of entries like ``$.limit: maximum``.

    A missing (SQL null) value has no violations. A keyword outside ``KEYWORDS`` raises an error
    instead of silently accepting every value.
    """
    if unsupported := set(schema) - KEYWORDS:
        raise ValueError(
            f"Unsupported JSON Schema keywords at {path}: {sorted(unsupported)}"
        )
    return let(
        value, lambda bound: _concat_violations(_build_checks(bound, schema, path))
    )


def _concat_violations(violation_arrays: Iterator[Column]) -> Column:
    return flatten(
        array_compact(array(array().cast("array<string>"), *violation_arrays))
    )


def _violation_if(is_invalid: Column, path: str, keyword: str) -> Column:
    return when(is_invalid, array(lit(f"{path}: {keyword}")))


def _build_checks(value: Column, schema: Schema, path: str) -> Iterator[Column]:
    if "type" in schema:
        types = [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        matches_type = array_contains(
            array(*(_has_type(value, json_type) for json_type in types)), True
        )
        yield _violation_if(~matches_type, path, "type")
    if "enum" in schema:
        allowed = (
            to_json(parse_json(lit(json.dumps(option)))) for option in schema["enum"]
        )
        yield _violation_if(~to_json(value).isin(*allowed), path, "enum")
    if "pattern" in schema:
        matches_pattern = _cast_variant(value, "string").rlike(schema["pattern"])
        yield _violation_if(
            _has_type(value, "string") & ~matches_pattern, path, "pattern"
        )
    for keyword, (json_type, violates_limit) in LIMITS.items():
        if keyword in schema:
            is_out_of_range = violates_limit(
                _magnitude(value, json_type), schema[keyword]
            )
            yield _violation_if(
                _has_type(value, json_type) & is_out_of_range, path, keyword
            )
    if "items" in schema:
        items = _cast_variant(value, "array<variant>")
        violations = transform(
            items, lambda item: find_violations(item, schema["items"], f"{path}[]")
        )
        yield array_distinct(flatten(violations))
    if OBJECT_KEYWORDS & set(schema):
        members = _cast_variant(value, "map<string, variant>")
        yield let(
            members,
            lambda bound: _concat_violations(
                _build_property_checks(bound, schema, path)
            ),
        )


def _build_property_checks(
    members: Column, schema: Schema, path: str
) -> Iterator[Column]:
    properties = schema.get("properties", {})
    additional_schema = schema.get("additionalProperties", True)
    for name in schema.get("required", ()):
        yield _violation_if(
            ~map_contains_key(members, name), f"{path}.{name}", "required"
        )
    for name, subschema in properties.items():
        yield find_violations(
            try_element_at(members, lit(name)), subschema, f"{path}.{name}"
        )
    additional_values = map_values(
        map_filter(members, lambda name, _: ~name.isin(list(properties)))
    )
    if additional_schema is False:
        yield _violation_if(
            array_size(additional_values) > 0, path, "additionalProperties"
        )
    elif additional_schema is not True:
        violations = transform(
            additional_values,
            lambda member: find_violations(member, additional_schema, f"{path}.*"),
        )
        yield array_distinct(flatten(violations))


def _cast_variant(value: Column, sql_type: str) -> Column:
    return try_variant_get(value, "$", sql_type)


def _has_type(value: Column, json_type: str) -> Column:
    if json_type == "integer":
        return _has_type(value, "number") & (_cast_variant(value, "double") % 1 == 0)
    return left(to_json(value), lit(1)).isin(list(FIRST_CHARS_BY_TYPE[json_type]))


def _magnitude(value: Column, json_type: str) -> Column:
    if json_type == "number":
        return _cast_variant(value, "double")
    if json_type == "string":
        return length(_cast_variant(value, "string"))
    return array_size(_cast_variant(value, "array<variant>"))
