"""Typed reads from transaction JSON, kept inside Spark's Variant functions.

Parsing follows the feed's rules: the text's first complete JSON value counts
and anything after it is ignored, the last of duplicate members wins (the
session option ``spark.sql.variant.allowDuplicateKeys``), member names compare
after unescaping, and single quotes or bare words do not parse.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field names the enrichment sets on the root object.
ENRICHED_FIELDS = ["tx_hash", "tx_time", "total_inputs", "total_outputs"]

# Variant type names of JSON numbers.
NUMBER_KIND = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"

# How a number beyond a double's range is written, in quotes.
NO_NUMBER = '^"(-?Infinity|NaN)"$'
# More digits than a Variant's decimal holds.
LONG_NUMBER = r"\d{39}"
LONG_LIMIT = 2.0 ** 63

# Java's Character.isWhitespace: Unicode white space except the no-break spaces.
BLANK_TEXT = r"^\p{javaWhitespace}*$"


def parse(value: Column | str) -> Column:
    """The parsed text, or NULL when it does not parse."""
    return F.try_parse_json(value)


def member(v: Column, path: str) -> Column:
    """The JSON value at ``path`` as a Variant; NULL when absent, VOID for JSON null."""
    return F.try_variant_get(v, path, "variant")


def kind(v: Column) -> Column:
    """The JSON type of a Variant as a type name (``STRING``, ``OBJECT<...>``, ``VOID``)."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    """True when the Variant is a JSON object, false otherwise (also for NULL)."""
    return F.coalesce(F.try_variant_get(v, "$", "struct<>").isNotNull(), F.lit(False))


def as_text(v: Column) -> Column:
    return F.try_variant_get(v, "$", "string")


def number_text(value: Column, names: list[str]) -> Column:
    """The JSON text of the number that nested members ``names`` lead to, with all its digits."""
    schema = "STRING"
    for name in reversed(names):
        schema = f"STRUCT<{name}: {schema}>"
    found = F.from_json(value, schema)
    for name in names:
        found = found[name]
    return F.regexp_replace(found, NO_NUMBER, "$1")


def lenient_text(v: Column, number: Column) -> Column:
    """A JSON value as key text: string content, a boolean's JSON text, ``number`` for
    a number, ``"null"`` for JSON null, and the empty string for objects and arrays."""
    k = kind(v)
    return (F.when(v.isNull(), F.lit(None).cast("string"))
            .when(k == "VOID", F.lit("null"))
            .when(k.startswith("OBJECT") | k.startswith("ARRAY"), F.lit(""))
            .when(k.rlike(NUMBER_KIND), F.coalesce(number, as_text(v)))
            .otherwise(as_text(v)))


def strict_string(v: Column) -> Column:
    """The value when it is a JSON string, else NULL."""
    return F.when(kind(v) == "STRING", as_text(v))


def whole_long(v: Column) -> Column:
    """A JSON number truncated toward zero when it fits a signed 64-bit long, else NULL."""
    double = F.try_variant_get(v, "$", "double")
    too_large = (kind(v) == "DOUBLE") & ((double >= LONG_LIMIT) | (double < -LONG_LIMIT))
    return F.when(kind(v).rlike(NUMBER_KIND) & ~too_large, F.try_variant_get(v, "$", "bigint"))


def array_length(v: Column) -> Column:
    """Length of a JSON array, 0 for anything else."""
    return F.coalesce(F.array_size(F.try_variant_get(v, "$", "array<variant>")), F.lit(0))


def is_blank(value: Column) -> Column:
    return value.isNull() | value.rlike(BLANK_TEXT)


def set_root_fields(v: Column, text: Column, fields: dict[str, Column]) -> Column:
    """JSON text of the root object with ``fields`` set: same-named members are
    replaced, all others kept, and NULL values written as JSON null.

    ``v`` is the parsed ``text``. A Variant would round very long numbers, so where the
    text has any, members that aren't strings are taken from it as they are written.
    """
    names = list(fields)
    root = F.try_variant_get(v, "$", "map<string,variant>")
    kept = F.map_filter(root, lambda k, _: ~k.isin(names))
    added = F.create_map(*[c for n in names for c in (F.lit(n), fields[n].cast("variant"))])
    written = F.from_json(text, "MAP<STRING, STRING>")
    members = F.transform(F.map_entries(kept), lambda e: F.concat(
        F.to_json(e["key"].cast("variant")), F.lit(":"),
        F.when(kind(e["value"]) == "STRING", F.to_json(e["value"])).otherwise(F.coalesce(F.element_at(written, e["key"]), F.lit("null")))))
    exact = F.concat(F.lit("{"), F.array_join(F.concat(members, F.array(F.substring(F.to_json(added), 2, 1 << 30))), ","))
    return F.when(text.rlike(LONG_NUMBER), exact).otherwise(F.to_json(F.map_concat(kept, added)))
