"""JSON Schema validation as Spark expressions over variant values, covering the keywords used in tool definitions."""

from __future__ import annotations

import json
import operator
from collections.abc import Callable, Mapping
from decimal import Decimal
from functools import reduce
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column
from pyspark.sql import functions as F

JsonSchema = Mapping[str, Any] | bool

# Keywords that describe a value and do not constrain it.
ANNOTATION_KEYWORDS = {
    *(
        "$schema",
        "$id",
        "$comment",
        "$defs",
        "definitions",
        "title",
        "description",
        "default",
        "examples",
    ),
    *("format", "deprecated", "readOnly", "writeOnly", "discriminator"),
}

# Keywords whose value is a single subschema, a list of subschemas, or a map of subschemas.
_SINGLE_SCHEMA_KEYWORDS = {
    "not",
    "if",
    "then",
    "else",
    "items",
    "contains",
    "additionalProperties",
    "propertyNames",
}
_SCHEMA_LIST_KEYWORDS = {"allOf", "anyOf", "oneOf", "prefixItems"}
_SCHEMA_MAP_KEYWORDS = {"properties", "patternProperties"}

# Possible first characters of a serialized JSON value, by type.
_FIRST_CHARS_BY_TYPE = {
    "object": "{",
    "array": "[",
    "string": '"',
    "boolean": "tf",
    "null": "n",
    "number": "-0123456789",
}


def conforms_to_schema(value: Column, schema: JsonSchema) -> Column:
    """Return a boolean column indicating whether a variant, including its nested values, conforms to the schema.

    Raises ``ValueError`` for an unsupported keyword, or for a ``$ref`` that is external, unresolvable or
    recursive. A recursive reference cannot be expanded into a finite expression.
    """
    return _matches_schema(value, _resolve_refs(schema, schema))


def _resolve_refs(
    schema: JsonSchema, root: JsonSchema, ref_stack: tuple[str, ...] = ()
) -> JsonSchema:
    """Return the schema with each ``$ref`` value replaced by the subschema of ``root`` that it points to."""
    if isinstance(schema, bool):
        return schema
    resolved = dict(schema)
    for keyword, value in schema.items():
        if keyword == "$ref":
            if value in ref_stack:
                raise ValueError(f"The $ref {value} is recursive")
            resolved[keyword] = _resolve_refs(
                _resolve_json_pointer(root, value), root, (*ref_stack, value)
            )
        elif keyword in _SINGLE_SCHEMA_KEYWORDS:
            resolved[keyword] = _resolve_refs(value, root, ref_stack)
        elif keyword in _SCHEMA_LIST_KEYWORDS:
            resolved[keyword] = [
                _resolve_refs(subschema, root, ref_stack) for subschema in value
            ]
        elif keyword in _SCHEMA_MAP_KEYWORDS:
            resolved[keyword] = {
                name: _resolve_refs(subschema, root, ref_stack)
                for name, subschema in value.items()
            }
    return resolved


def _resolve_json_pointer(root: JsonSchema, reference: str) -> JsonSchema:
    """Resolve a JSON Pointer (RFC 6901) given as a URI fragment."""
    prefix, *tokens = unquote(reference).split("/")
    if prefix != "#":
        raise ValueError(f"The $ref {reference} is no pointer into the same schema")
    node: Any = root
    try:
        for token in tokens:
            node = node[
                (
                    int(token)
                    if isinstance(node, list)
                    else token.replace("~1", "/").replace("~0", "~")
                )
            ]
    except (LookupError, TypeError, ValueError) as error:
        raise ValueError(f"The $ref {reference} leads nowhere") from error
    return node


def _matches_schema(value: Column, schema: JsonSchema) -> Column:
    if isinstance(schema, bool):
        return F.lit(schema)
    if unsupported := schema.keys() - ANNOTATION_KEYWORDS - _KEYWORD_CHECKS.keys():
        raise ValueError(
            f"Unsupported JSON Schema keywords: {', '.join(sorted(unsupported))}"
        )
    conditions = []
    for keyword in sorted(schema.keys() - ANNOTATION_KEYWORDS):
        json_type, check = _KEYWORD_CHECKS[keyword]
        is_valid = check(value, schema[keyword], schema)
        conditions.append(
            F.when(_has_type(value, json_type), is_valid).otherwise(True)
            if json_type
            else is_valid
        )
    return F.coalesce(_all(conditions), F.lit(False))


def _has_type(value: Column, json_type: str) -> Column:
    if json_type == "integer":
        return _has_type(value, "number") & (_as_number(value) % 1 == 0)
    return F.substring(F.to_json(value), 1, 1).isin(*_FIRST_CHARS_BY_TYPE[json_type])


def _as_number(value: Column) -> Column:
    return value.try_cast("double")


def _as_string(value: Column) -> Column:
    return value.try_cast("string")


def _as_array(value: Column) -> Column:
    return value.try_cast("array<variant>")


def _as_map(value: Column) -> Column:
    return value.try_cast("map<string, variant>")


def _all(conditions: list[Column]) -> Column:
    return reduce(operator.and_, conditions, F.lit(True))


def _any(conditions: list[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def _check_type(value: Column, names: str | list[str], _: JsonSchema) -> Column:
    return _any(
        [
            _has_type(value, name)
            for name in ([names] if isinstance(names, str) else names)
        ]
    )


def _check_enum(value: Column, choices: list, _: JsonSchema) -> Column:
    return _any(
        [
            F.to_json(value) == F.to_json(F.parse_json(F.lit(json.dumps(choice))))
            for choice in choices
        ]
    )


def _check_one_of(value: Column, schemas: list[JsonSchema], _: JsonSchema) -> Column:
    return (
        sum(
            (_matches_schema(value, schema).cast("int") for schema in schemas), F.lit(0)
        )
        == 1
    )


def _make_conditional_check(
    taken_if: bool,
) -> Callable[[Column, JsonSchema, Mapping[str, Any]], Column]:
    """Build the check for ``then`` or ``else``. Both are ignored without a sibling ``if``."""

    def check_branch(
        value: Column, branch: JsonSchema, schema: Mapping[str, Any]
    ) -> Column:
        return (
            _matches_schema(value, schema.get("if", not taken_if)) != taken_if
        ) | _matches_schema(value, branch)

    return check_branch


def _check_multiple_of(value: Column, step: float, _: JsonSchema) -> Column:
    """Check ``multipleOf`` using decimals when the value fits, as 0.3 is not a multiple of 0.1 in floating point."""
    decimal_value = value.try_cast("decimal(38, 18)")
    decimal_check = F.when(
        decimal_value.cast("double") == _as_number(value),
        decimal_value % F.lit(Decimal(str(step))) == 0,
    )
    return decimal_check.otherwise(_as_number(value) % step == 0)


def _check_prefix_items(
    value: Column, schemas: list[JsonSchema], _: JsonSchema
) -> Column:
    items = _as_array(value)
    return _all(
        [
            (F.size(items) <= i) | _matches_schema(F.get(items, i), schema)
            for i, schema in enumerate(schemas)
        ]
    )


def _check_items(
    value: Column, others: JsonSchema, schema: Mapping[str, Any]
) -> Column:
    items = _as_array(value)
    if n_prefix_items := len(schema.get("prefixItems", ())):
        items = F.slice(items, n_prefix_items + 1, F.size(items))
    return F.forall(items, lambda item: _matches_schema(item, others))


def _check_unique_items(value: Column, required: bool, _: JsonSchema) -> Column:
    distinct = F.array_distinct(
        F.transform(_as_array(value), lambda item: F.to_json(item))
    )
    return F.size(distinct) == F.size(_as_array(value)) if required else F.lit(True)


def _check_required(value: Column, names: list[str], _: JsonSchema) -> Column:
    return _all([F.map_contains_key(_as_map(value), name) for name in names])


def _check_dependent_required(
    value: Column, needs: Mapping[str, list[str]], schema: JsonSchema
) -> Column:
    return _all(
        [
            ~_check_required(value, [name], schema)
            | _check_required(value, dependencies, schema)
            for name, dependencies in needs.items()
        ]
    )


def _check_property_names(value: Column, names: JsonSchema, _: JsonSchema) -> Column:
    return F.forall(
        F.map_keys(_as_map(value)),
        lambda name: _matches_schema(name.cast("variant"), names),
    )


def _check_pattern_properties(
    value: Column, patterns: Mapping[str, JsonSchema], _: JsonSchema
) -> Column:
    def is_valid_entry(entry: Column) -> Column:
        name = entry["key"]
        property_value = entry["value"]
        return _all(
            [
                ~name.rlike(pattern) | _matches_schema(property_value, schema)
                for pattern, schema in patterns.items()
            ]
        )

    return F.forall(F.map_entries(_as_map(value)), is_valid_entry)


def _check_properties(
    value: Column, properties: Mapping[str, JsonSchema], _: JsonSchema
) -> Column:
    members = _as_map(value)
    return _all(
        [
            members[name].isNull() | _matches_schema(members[name], schema)
            for name, schema in properties.items()
        ]
    )


def _check_additional_properties(
    value: Column, others: JsonSchema, schema: Mapping[str, Any]
) -> Column:
    def is_valid_entry(entry: Column) -> Column:
        name_matches = [entry["key"] == name for name in schema.get("properties", ())]
        pattern_matches = [
            entry["key"].rlike(pattern)
            for pattern in schema.get("patternProperties", ())
        ]
        return _any(
            [*name_matches, *pattern_matches, _matches_schema(entry["value"], others)]
        )

    return F.forall(F.map_entries(_as_map(value)), is_valid_entry)


def _make_limit_check(
    measure: Callable[[Column], Column], compare: Callable
) -> Callable[[Column, float, JsonSchema], Column]:
    return lambda value, limit, _: compare(measure(value), limit)


# Maps each keyword to the JSON type it applies to (None for all types) and its check function.
_KEYWORD_CHECKS: dict[str, tuple[str | None, Callable[[Column, Any, Any], Column]]] = {
    "type": (None, _check_type),
    "enum": (None, _check_enum),
    "const": (
        None,
        lambda value, expected, schema: _check_enum(value, [expected], schema),
    ),
    "anyOf": (
        None,
        lambda value, schemas, _: _any(
            [_matches_schema(value, schema) for schema in schemas]
        ),
    ),
    "allOf": (
        None,
        lambda value, schemas, _: _all(
            [_matches_schema(value, schema) for schema in schemas]
        ),
    ),
    "oneOf": (None, _check_one_of),
    "not": (None, lambda value, schema, _: ~_matches_schema(value, schema)),
    "if": (None, lambda *_: F.lit(True)),
    "then": (None, _make_conditional_check(taken_if=True)),
    "else": (None, _make_conditional_check(taken_if=False)),
    "$ref": (None, lambda value, target, _: _matches_schema(value, target)),
    "properties": ("object", _check_properties),
    "patternProperties": ("object", _check_pattern_properties),
    "additionalProperties": ("object", _check_additional_properties),
    "propertyNames": ("object", _check_property_names),
    "required": ("object", _check_required),
    "dependentRequired": ("object", _check_dependent_required),
    "minProperties": (
        "object",
        _make_limit_check(lambda value: F.size(_as_map(value)), operator.ge),
    ),
    "maxProperties": (
        "object",
        _make_limit_check(lambda value: F.size(_as_map(value)), operator.le),
    ),
    "prefixItems": ("array", _check_prefix_items),
    "items": ("array", _check_items),
    "contains": (
        "array",
        lambda value, schema, _: F.exists(
            _as_array(value), lambda item: _matches_schema(item, schema)
        ),
    ),
    "uniqueItems": ("array", _check_unique_items),
    "minItems": (
        "array",
        _make_limit_check(lambda value: F.size(_as_array(value)), operator.ge),
    ),
    "maxItems": (
        "array",
        _make_limit_check(lambda value: F.size(_as_array(value)), operator.le),
    ),
    "pattern": ("string", lambda value, pattern, _: _as_string(value).rlike(pattern)),
    "minLength": (
        "string",
        _make_limit_check(lambda value: F.length(_as_string(value)), operator.ge),
    ),
    "maxLength": (
        "string",
        _make_limit_check(lambda value: F.length(_as_string(value)), operator.le),
    ),
    "multipleOf": ("number", _check_multiple_of),
    "minimum": ("number", _make_limit_check(_as_number, operator.ge)),
    "maximum": ("number", _make_limit_check(_as_number, operator.le)),
    "exclusiveMinimum": ("number", _make_limit_check(_as_number, operator.gt)),
    "exclusiveMaximum": ("number", _make_limit_check(_as_number, operator.lt)),
}
