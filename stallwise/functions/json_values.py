"""Parse and query schemaless JSON as Spark variants.

Unlike structs, variants preserve keys that differ only in case, the type of each value, and the
distinction between a missing key (SQL null) and an explicit JSON ``null``.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from stallwise.functions import ColumnOrName
from stallwise.functions.formatting import shortest_text
from stallwise.functions.numbers import strict_number
from stallwise.functions.text import empty_to_null

# Maps variant type name prefixes to JSON type names. All other types are numbers.
_JSON_TYPES = """map(
    'STRI', 'string', 'ARRA', 'array', 'OBJE', 'object', 'BOOL', 'boolean', 'VOID', 'null')"""

# Randomly generated so that it does not collide with document content.
END_SENTINEL = uuid.uuid4().hex

_ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"


def parse_json_strict(text: ColumnOrName, spark: SparkSession | None = None) -> Column:
    """Parse a string as a variant, returning null unless it is exactly one JSON value.

    Spark's parser stops after the first value. To detect trailing content, the text is wrapped in
    an array and accepted only if the sentinel is the second element. Also enables duplicate keys
    (the last value wins) on the given session, or on the active session by default.
    """
    (spark or SparkSession.active()).conf.set(_ALLOW_DUPLICATE_KEYS_CONF, "true")
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{END_SENTINEL}"]')))

    def unwrap_if_valid(elements: Column) -> Column:
        return F.when(
            F.get(elements, 1).try_cast("string") == END_SENTINEL, elements[0]
        )

    return F.transform(F.array(wrapped.try_cast("array<variant>")), unwrap_if_valid)[0]


def json_at(value: ColumnOrName, path: str = "", as_type: str = "variant") -> Column:
    """Extract the value at a dotted path; null if it is missing or not castable to ``as_type``."""
    return F.try_variant_get(value, f"$.{path}" if path else "$", as_type)


def json_list(value: ColumnOrName, path: str = "") -> Column:
    """Extract the array at ``path``; null if it is missing or not an array."""
    return json_at(value, path, "array<variant>")


def json_object(value: ColumnOrName, path: str = "") -> Column:
    """Extract the object at ``path`` as a map; null if it is missing or not an object."""
    return json_at(value, path, "map<string,variant>")


def json_text(value: ColumnOrName, *keys: str) -> Column:
    """Return the first string value among ``keys`` that is not missing, null or empty.

    The last key is the fallback, and its value is returned even if empty.
    """
    *preferred, fallback = [json_at(value, key, "string") for key in keys]
    return F.coalesce(*map(empty_to_null, preferred), fallback)


def json_numbers(value: ColumnOrName, keys: Iterable[str]) -> Column:
    """Return an array with the numeric value of each key, or null where it cannot be parsed.

    Accepts JSON numbers and strings that ``strict_number`` can parse. Using a single transform
    over all keys keeps the generated code small enough for the JVM to compile.
    """

    def parse_number(item: Column) -> Column:
        has_exponent = F.schema_of_variant(item) == "DOUBLE"
        parsed = strict_number(json_at(item, as_type="string"))
        return F.coalesce(parsed, F.when(has_exponent, json_at(item, as_type="double")))

    return F.transform(F.array(*[json_at(value, key) for key in keys]), parse_number)


def has_key(value: ColumnOrName, key: str) -> Column:
    """Check whether an object contains the key, even if its value is JSON ``null``."""
    return F.isnotnull(json_at(value, key))


def json_type(value: ColumnOrName) -> Column:
    """Return the JSON type: string, number, boolean, array, object or null; SQL null if missing."""
    type_name = F.try_element_at(
        F.expr(_JSON_TYPES), F.substring(F.schema_of_variant(value), 1, 4)
    )
    return F.when(F.isnotnull(value), F.coalesce(type_name, F.lit("number")))


def is_json(text: ColumnOrName) -> Column:
    """Check whether the entire string is a single JSON value.

    The parser stops after the first value, so ``7 days`` would parse on its own. Only a single
    value is valid both inside an array and inside an object.
    """
    in_array = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"value":'), text, F.lit("}")))
    return F.isnotnull(in_array) & F.isnotnull(in_object)


def quote_json_string(text: ColumnOrName) -> Column:
    """Encode text as a quoted JSON string, leaving non-ASCII characters unescaped."""
    quoted = F.regexp_extract(F.to_json(F.array(text)), r'(?s)^\[(".*")\]\z', 1)
    return empty_to_null(quoted)


def compact_json(value: Column) -> Column:
    """Serialize to JSON with sorted keys and plain decimal numbers; null if missing or ``null``."""

    def normalize_number(token: Column) -> Column:
        is_float = token.rlike(r"\A-?[0-9]+\.(?:0|[0-9]+E-?[0-9]+)\z")
        return F.when(is_float, shortest_text(token.cast("double"))).otherwise(token)

    text = F.nullif(F.to_json(value), F.lit("null"))
    tokens = F.regexp_extract_all(
        text, F.lit(rf'(?s)"(?:[^"\\]++|\\.)*+"|[-0-9.E]++|.'), 0
    )
    return F.array_join(F.transform(tokens, normalize_number), "")


def extract_rich_texts(value: Column) -> Column:
    """Extract all strings from a shared-sheet value, in order; an empty array if there are none.

    A scalar yields its string value. An array yields its scalars and the ``text`` of its segments.
    An object yields its ``text``, falling back to the strings in its ``value`` array and then to
    its name, title or label.
    """

    def extract_text(item: Column) -> Column:
        is_scalar = F.isnull(json_list(item)) & F.isnull(json_object(item))
        return F.when(is_scalar, json_at(item, as_type="string")).otherwise(
            json_text(item, "text")
        )

    def compact_or_null(texts: Column) -> Column:
        return F.nullif(
            F.array_compact(texts), F.expr("CAST(array() AS array<string>)")
        )

    segments = F.transform(
        F.coalesce(json_list(value), json_list(value, "value")), extract_text
    )
    caption = F.coalesce(*[json_text(value, key) for key in ("name", "title", "label")])
    return F.coalesce(
        compact_or_null(F.array(extract_text(value))),
        compact_or_null(segments),
        F.array_compact(F.array(caption)),
    )
