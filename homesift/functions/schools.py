"""The schools column: a JSON array of school objects held in a string."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# What is read of a school: JSON type and SQL type. Values of another JSON type read as NULL.
SCHOOL_FIELDS = {
    "name": ("STRING", "string"),
    "level": ("STRING", "string"),
    "rating": ("BIGINT", "int"),
    "distance": ("STRING", "string"),
}
_STRICT_QUOTES = {"allowSingleQuotes": "false"}
_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def _elements(text: Column) -> Column:
    """The elements of a JSON array; NULL unless the whole text is one.

    Readers stop after the first value. Nothing but white space can follow a value that is alone
    both in an array and in an object.
    """
    inside = F.try_parse_json(F.concat(F.lit('{"text":'), text, F.lit("}")))
    alone = (F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1) & (
        F.size(F.try_variant_get(inside, "$", "map<string, variant>")) == 1)
    return F.when(alone, F.try_variant_get(inside, "$.text", "array<variant>"))


def _loose_elements(text: Column) -> Column:
    """As ``_elements``, each as text, by a reader that lets keys repeat in an object."""
    inside = F.from_json(F.concat(F.lit('{"text":'), text, F.lit("}")), "map<string,string>", _STRICT_QUOTES)
    alone = (F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1) & (F.size(inside) == 1)
    return F.when(alone, F.from_json(text, "array<string>", _STRICT_QUOTES))


def _typed(value: Column, name: str) -> Column:
    json_type, sql_type = SCHOOL_FIELDS[name]
    return F.when(F.schema_of_variant(value) == json_type, F.try_variant_get(value, "$", sql_type)).alias(name)


def parse_schools(text: Column, *fields: str) -> Column:
    """Schools as ``array<struct>``; NULL unless the text is a readable JSON array.

    NULL text, cut-off or non-JSON text and a bare object all give NULL; '[]' gives an empty
    array. Every element counts, whatever it is: '[{}]', '[null]' and '[1]' give one whose
    fields are NULL. A rating that is not a JSON integer ('NR', 7.5, "7") or a distance that is
    not a JSON string reads as NULL without losing the element's other fields. Of a key that an
    object repeats, the last value counts.
    """
    names = fields or tuple(SCHOOL_FIELDS)
    strict = F.transform(_elements(text), lambda s: F.struct(*[_typed(F.try_variant_get(s, f"$.{f}", "variant"), f) for f in names]))
    schema = ", ".join(f"{f} variant" for f in names)

    def loose(school: Column) -> Column:
        own = F.from_json(school, schema, _STRICT_QUOTES)
        return F.struct(*[_typed(own[f], f) for f in names])

    return F.coalesce(strict, F.transform(_loose_elements(text), loose))


def has_elements(text: Column) -> Column:
    """True when the text is a JSON array with at least one element ('[{}]', '[null]' too)."""
    return F.coalesce(F.size(_elements(text)) > 0, F.size(_loose_elements(text)) > 0, F.lit(False))


def schools_status(text: Column, schools: Column) -> Column:
    """'schools' when there is at least one element, else 'no_schools' or 'bad_schools'."""
    return (
        F.when(text.isNull(), F.lit("no_schools"))
        .when(schools.isNull(), F.lit("bad_schools"))
        .when(F.size(schools) == 0, F.lit("no_schools"))
        .otherwise(F.lit("schools"))
    )


def distance_number(distance: Column) -> Column:
    """A distance string read as a decimal number; NULL when it is none ('NaN', '1.5d')."""
    return F.when(F.trim(distance).rlike(_DECIMAL), distance.try_cast("double"))


def max_rating(schools: Column) -> Column:
    return F.array_max(F.transform(schools, lambda s: s["rating"]))


def min_distance(schools: Column) -> Column:
    """Least distance compared as text, in code-point order ('10.1' < '2.5')."""
    return F.array_min(F.transform(schools, lambda s: s["distance"]))


def min_distance_num(schools: Column) -> Column:
    return F.array_min(F.transform(schools, lambda s: distance_number(s["distance"])))
