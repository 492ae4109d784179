"""Parsing and serialisation of page bodies, stored as one JSON array of records per file."""

from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}

# Randomly generated per process so that it cannot collide with page content.
_DECIMAL_SENTINEL = f"s{uuid4().hex}"

# Resumes at the end of the previous match and captures the text before the next number with a fraction or
# exponent (group 1) and the number itself (group 2).
_NEXT_DECIMAL = (
    r"""\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++|-?\d++(?![.eE]))*+)"""
    r"(-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?!\s*:)"
)


def parse_page_items(body: Column, fields: str | None = None) -> Column:
    """Parse a page into its elements, returning null unless the body is exactly one complete JSON array.

    Elements are structs if ``fields`` (a DDL field list) is given, and JSON strings otherwise.

    Spark's JSON functions stop at the first complete value and wrap a single object in an array, so
    they would accept an error object, or a short page written over a longer one. The body is
    therefore parsed inside an envelope whose trailing sentinel key is only reached if nothing follows the array.
    """
    element_type = "string" if fields is None else f"struct<{fields}>"
    envelope = F.from_json(
        F.concat(
            F.lit(f'{{"{_DECIMAL_SENTINEL}":{{"parts":['),
            body,
            F.lit(f'],"{_DECIMAL_SENTINEL}":null}}}}'),
        ),
        f"{_DECIMAL_SENTINEL} map<string, array<array<{element_type}>>>, unparsed string",
        _STRICT_JSON,
    )

    def extract_items_if_valid(parsed: Column) -> Column:
        is_complete = parsed["unparsed"].isNull() & (
            F.map_keys(parsed[_DECIMAL_SENTINEL]) == F.lit(["parts", _DECIMAL_SENTINEL])
        )
        parts = parsed[_DECIMAL_SENTINEL]["parts"]
        return F.when(is_complete & (F.size(parts) == 1), parts[0])

    # Bind the envelope to a lambda variable so it is parsed only once, however often it is referenced.
    return F.transform(F.array(envelope), extract_items_if_valid)[0]


def parse_page_items_lossless(body: Column) -> Column:
    """Return the JSON strings from :func:`parse_page_items`, preserving numeric literals exactly.

    Spark would round-trip decimals through a double, so they are parsed as sentinel-prefixed strings and restored.
    """
    items = parse_page_items(
        F.regexp_replace(body, _NEXT_DECIMAL, f'$1"{_DECIMAL_SENTINEL}$2"')
    )
    return F.transform(
        items,
        lambda item: F.regexp_replace(item, f'"{_DECIMAL_SENTINEL}([^"]*)"', "$1"),
    )


def item_count(body: Column) -> Column:
    """Count the elements in a page, returning null if it is malformed."""
    return F.array_size(parse_page_items(body)).cast("long")


def record_json(record: Column) -> Column:
    """Serialise a struct to a JSON object, including null fields."""
    return F.to_json(record, {"ignoreNullFields": "false"})


def page_body(records: Column) -> Column:
    """Format an array of JSON strings as a page body with one record per line."""
    json_array = F.concat(F.lit("[\n"), F.array_join(records, ",\n"), F.lit("\n]"))
    return F.when(F.array_size(records) > 0, json_array).otherwise("[]")
