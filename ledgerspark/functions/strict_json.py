"""Strict JSON validation on top of Spark's permissive parser.

``from_json`` stops after the first value and coerces types. Published files and model responses must contain
exactly one complete value with the correct types, so these expressions validate both.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerspark.functions.money import is_plain_decimal

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse(text: Column, schema: str) -> Column:
    """Call ``from_json`` with its non-standard JSON extensions disabled."""
    return F.from_json(text, schema, _STRICT_JSON_OPTIONS)


def array_elements(text: Column) -> Column:
    """Parse exactly one JSON array into its elements, with objects as compact JSON. Return null for any other text.

    A sentinel hashed from the text is appended before parsing. It is parsed as the second value only if the array is
    complete and has no trailing content.
    """
    sentinel = F.xxhash64(text).cast("string")
    pair = parse(
        F.concat(F.lit("["), text, F.lit(',["'), sentinel, F.lit('"]]')),
        "array<array<string>>",
    )

    def unwrap_if_complete(parsed: Column) -> Column:
        return F.when(
            F.slice(parsed, 2, 2) == F.array(F.array(sentinel)), F.get(parsed, 0)
        )

    return F.transform(F.array(pair), unwrap_if_complete)[0]


def parse_object_array(text: Column) -> Column:
    """Return ``array_elements`` if every element is an object, otherwise null.

    Objects are detected by their opening brace. The text is reparsed only if a string might also start with a brace.
    """
    no_strings = ~text.rlike(r'"(?:\{|\\u007[bB])') | F.forall(
        parse(text, "array<struct<month:string>>"), F.isnotnull
    )

    def keep_if_all_objects(elements: Column) -> Column:
        return F.when(
            F.forall(elements, lambda element: element.startswith("{")) & no_strings,
            elements,
        )

    return F.transform(F.array(array_elements(text)), keep_if_all_objects)[0]


def is_object(text: Column) -> Column:
    """Check whether the text is exactly one JSON object. The result is never null."""
    elements = array_elements(F.concat(F.lit("["), text, F.lit("]")))
    return F.coalesce(
        text.rlike(r"\A\s*+\{") & (F.array_size(elements) == 1), F.lit(False)
    )


def as_string(value: Column) -> Column:
    """Cast a variant to string if it is a JSON string, otherwise return null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def as_json_number(value: Column) -> Column:
    """Cast a variant to double if it is a JSON number, otherwise return null."""
    return F.when(
        ~F.schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast("double")
    )


def as_number(value: Column) -> Column:
    """Cast a variant to double if it is a JSON number or a quoted plain decimal, otherwise return null."""
    is_number = is_plain_decimal(value.try_cast("string")) | (
        F.schema_of_variant(value) == "DOUBLE"
    )
    return F.when(is_number, value.try_cast("double"))


def as_strings(value: Column) -> Column:
    """Return a variant's elements if it is a JSON array, otherwise null. Non-string elements become null."""
    return F.transform(value.try_cast("array<variant>"), as_string)
