"""Helpers for parsing schemaless JSON documents whose fields may be missing or of the wrong type."""

import operator
import re
from collections.abc import Callable, Iterator, Mapping
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    exists,
    get_json_object,
    is_variant_null,
    json_tuple,
    lit,
    map_from_arrays,
    parse_json,
    regexp_extract,
    regexp_replace,
    schema_of_variant,
    substring,
    to_json,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    variant_get,
    when,
)

_NUMBER_PATTERN = r"\A\s*(([+-]?\d+)(?:\.\d*)?)\s*\z"
_FLOAT_PATTERN = r"-?(?:0|[1-9]\d*)(?:\.\d+(?:[eE][+-]?\d+)?|[eE][+-]?\d+)"
_END_MARKER = "end of the document"


def extract_json_field(document: Column | str, name: str) -> Column:
    """Extract a top-level field as text: strings unquoted, numbers as written and other values as compact JSON.

    Returns null if the field is missing or JSON null, or if the document is not an object.
    """
    return get_json_object(_quote_floats(document, name), f"$['{name}']")


def extract_json_fields(document: Column | str, *names: str) -> Column:
    """Extract several fields in one parse, like :func:`extract_json_field`. Select the result for a column per name."""
    return json_tuple(_quote_floats(document, *names), *names).alias(*names)


def _quote_floats(document: Column | str, *names: str) -> Column:
    """Quote floats in the named fields to preserve them. Spark formats them as doubles, turning 0.0001 into 1.0E-4."""
    return regexp_replace(
        document,
        rf'("(?:{"|".join(map(re.escape, names))})"\s*:\s*)({_FLOAT_PATTERN})',
        '$1"$2"',
    )


def parse_int(text: Column | str) -> Column:
    """Parse a field's text as an int: 2.5 gives 2, "3" gives 3 and "many" gives null."""
    return regexp_extract(text, _NUMBER_PATTERN, 2).try_cast("int")


def parse_double(text: Column | str) -> Column:
    """Parse a field's text as a double: "1.50" gives 1.5 and "2 kg" gives null."""
    return regexp_extract(text, _NUMBER_PATTERN, 1).try_cast("double")


def parse_boolean(text: Column) -> Column:
    """Parse exactly ``true`` or ``false`` as a boolean. Return null for anything else."""
    return when(text == "true", True).when(text == "false", False)


def parse_document(document: Column | str) -> Column:
    """Parse JSON text as a variant. Return null for invalid JSON.

    The parser stops after the first value. To detect trailing content, the text is parsed as the first
    element of an array whose second element must be a sentinel.
    """
    wrapped = try_parse_json(concat(lit("["), document, lit(f',"{_END_MARKER}"]')))
    is_single_value = try_variant_get(wrapped, "$[1]", "string") == _END_MARKER
    return when(is_single_value, variant_get(wrapped, "$[0]", "variant"))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating an expensive ``value`` once. A filter would recompute it per reference."""
    return transform(array(value), func)[0]


def variant_to_map(value: Column) -> Column:
    """Convert a variant object to a map from field name to variant. Return null for any other value."""
    return try_variant_get(value, "$", "map<string, variant>")


def json_type(value: Column) -> Column:
    """Return a variant's JSON type name, or null for SQL null."""
    spark_to_json = {
        "STR": "string",
        "BOO": "boolean",
        "VOI": "null",
        "ARR": "array",
        "OBJ": "object",
    }
    type_map = map_from_arrays(
        lit(list(spark_to_json)), lit(list(spark_to_json.values()))
    )
    type_name = try_element_at(type_map, substring(schema_of_variant(value), 1, 3))
    return coalesce(type_name, when(value.isNotNull(), "number"))


def may_contain(document: Column, pattern: object) -> Column:
    """Prefilter raw JSON text for :func:`contains`, with no false negatives, so that most rows skip parsing.

    Unless the text has escape sequences, every key and string in the pattern must appear in it verbatim.
    """
    conditions = (document.contains(f'"{text}"') for text in _iter_strings(pattern))
    return reduce(operator.and_, conditions, document.isNotNull()) | document.contains(
        "\\"
    )


def _iter_strings(pattern: object) -> Iterator[str]:
    if isinstance(pattern, str):
        yield pattern
    elif isinstance(pattern, Mapping):
        yield from _iter_strings([*pattern.values(), *pattern])
    elif isinstance(pattern, list):
        for subpattern in pattern:
            yield from _iter_strings(subpattern)


def contains(value: Column, pattern: object) -> Column:
    """Check whether a variant contains a parsed JSON pattern, like PostgreSQL's ``@>`` operator.

    An object must match every field in the pattern, an array must contain a match for every element in
    the pattern, and a scalar must be equal and of the same JSON type. SQL null never matches.
    """
    if isinstance(pattern, Mapping):
        fields = variant_to_map(value)
        conditions = (
            contains(try_element_at(fields, lit(key)), subpattern)
            for key, subpattern in pattern.items()
        )
        return reduce(operator.and_, conditions, fields.isNotNull())
    if isinstance(pattern, list):
        elements = try_variant_get(value, "$", "array<variant>")
        conditions = (
            _any_element_contains(elements, subpattern) for subpattern in pattern
        )
        return reduce(operator.and_, conditions, elements.isNotNull())
    return _equals_scalar(value, pattern).eqNullSafe(True)


def _any_element_contains(elements: Column, pattern: object) -> Column:
    return exists(elements, lambda element: contains(element, pattern))


def _equals_scalar(value: Column, scalar: object) -> Column:
    if scalar is None:
        return is_variant_null(value)
    if isinstance(scalar, bool):
        return to_json(value) == str(scalar).lower()
    if isinstance(scalar, str):
        return (try_variant_get(value, "$", "string") == scalar) & (
            json_type(value) == "string"
        )
    # Numbers without an exponent are stored exactly and serialise without trailing zeros; the rest are doubles.
    number = Decimal(str(scalar))
    is_double = schema_of_variant(value) == "DOUBLE"
    matches_double = try_variant_get(value, "$", "double") == float(number)
    matches_decimal = to_json(value) == to_json(parse_json(lit(f"{number:f}")))
    return when(is_double, matches_double).otherwise(matches_decimal)
