"""JSON expressions over text payloads, built on Spark's variant type.

A payload is parsed once with ``try_parse_json``; fields are then read from
the variant without re-parsing the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_OBJECT = r"(?s)^[ \t\r\n]*\{.*\}[ \t\r\n]*\z"
_WHOLE_PART = r"^\s*([+-]?\d+)(?:\.\d*)?\s*$"
# Outside strings, valid JSON has digits and minus signs only in numbers. The first group is all up to the next number.
_NUMBER = r'\G((?:[^"0-9-]|"(?:[^"\\]|\\.)*+")*+)(-?[0-9][0-9.eE+-]*)'
_PARSED_NUMBER = r"^-?[0-9]+(\.[0-9]+)?(E-?[0-9]+)?\z"
_DUPLICATES = "spark.sql.variant.allowDuplicateKeys"


def computed_once(df: DataFrame, expr: Column, name: str) -> DataFrame:
    """``df`` plus column ``name`` = ``expr``, evaluated once per row.

    The value comes out of a one-element generator. Catalyst pushes filters
    below projections by substituting the projected expression, so a filter
    on a parsed field would parse the text again; it cannot push a filter on
    a generator's output below the generator."""
    return df.select(*df.columns, F.explode(F.array(expr)).alias(name))


def _pair(text: Column) -> Column:
    """``text`` parsed as the first of an array's two elements, which leaves no room for anything behind it."""
    return F.when(text.rlike(_OBJECT), F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"end"]'))))


def _alone(pair: Column) -> Column:
    """The first element of a :func:`_pair`, if the second is what was put there."""
    alone = (F.try_variant_get(pair, "$[1]", "string") == "end") & F.try_variant_get(pair, "$[2]", "variant").isNull()
    return F.when(alone, F.try_variant_get(pair, "$[0]", "variant"))


def parse_object(text: Column) -> Column:
    """Variant of ``text`` when it is a well-formed JSON object without repeated fields, else null."""
    return _alone(_pair(text))


def with_object(df: DataFrame, text: str = "value", name: str = "obj") -> DataFrame:
    """``df`` plus ``name``: the text column parsed once as a JSON object (or null).

    Nothing may follow the object. Of a repeated field the last value counts."""
    conf = df.sparkSession.conf
    before = conf.get(_DUPLICATES)
    # The parser's settings are those of the moment in which the column is made.
    conf.set(_DUPLICATES, "true")
    try:
        parsed = computed_once(df, _pair(F.col(text)), "_pair")
    finally:
        conf.set(_DUPLICATES, before)
    return computed_once(parsed, _alone(F.col("_pair")), name).drop("_pair")


def _path(field: str) -> str:
    return "$['" + field.replace("'", "\\'") + "']"


def field_variant(obj: Column, field: str) -> Column:
    """The field as a variant: SQL null when missing, a variant null for JSON null."""
    return F.try_variant_get(obj, _path(field), "variant")


def field_present(obj: Column, field: str) -> Column:
    """True when the object has the field, even when its value is JSON null."""
    return field_variant(obj, field).isNotNull()


def field_text(obj: Column, field: str, text: Column | None = None) -> Column:
    """Field as text: a string as is, a number or boolean as its JSON text,
    an object or array as compact JSON; null when missing or JSON null.

    A parsed number may be written in another way than it came: ``3.90`` as ``3.9``, ``1e2`` as ``100.0``.
    With the object's own ``text`` it is taken from there as written."""
    value = F.try_variant_get(obj, _path(field), "string")
    if text is None:
        return value
    written = F.get_json_object(F.regexp_replace(text, F.lit(_NUMBER), F.lit('$1"$2"')), _path(field))
    same = written.try_cast("double") == value.try_cast("double")
    # Only fractions, exponents, minus zero and very long numbers can change.
    changed = value.rlike(_PARSED_NUMBER) & text.rlike("[0-9][.eE]|-0|[0-9]{18}")
    return F.when(changed, F.when(same, written).otherwise(value)).otherwise(value)


def field_int(obj: Column, field: str) -> Column:
    """Field read leniently as a 64-bit integer.

    An integer is itself; a fraction or a numeric string is truncated toward
    zero; true is 1 and false 0; JSON null, other strings, objects, arrays and
    a missing field are 0.
    """
    path = _path(field)
    return F.coalesce(
        F.try_variant_get(obj, path, "bigint"),
        F.regexp_extract(F.try_variant_get(obj, path, "string"), _WHOLE_PART, 1).try_cast("bigint"),
        F.try_variant_get(obj, path, "decimal(38,9)").try_cast("bigint"),
        F.lit(0).cast("bigint"),
    )


def to_json_text(struct: Column, keep_nulls: bool = True) -> Column:
    """Compact JSON object text of a struct, fields in struct order.

    Non-ASCII characters are written as they are; null fields are written as
    JSON null unless ``keep_nulls`` is false.
    """
    options = {"ignoreNullFields": "false"} if keep_nulls else {}
    return F.to_json(struct, options)
