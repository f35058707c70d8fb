"""Strict JSON object parsing with typed fields, kept inside the JVM.

Spark's JSON reader is lenient: it accepts text after the root value, reads a
quoted ``"NaN"`` as a number and renders any token as a string field.  The
readings API and the telemetry log need JSON types respected: a quoted number
is not a number and a number is not a string.  So payloads are parsed once
into ``variant`` fields and each field is typed from its JSON type.

The NaN and Infinity tokens are accepted as numbers, as senders emit them.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_OPTIONS = {"allowSingleQuotes": "false", "mode": "PERMISSIVE"}

# Variant type names that hold a JSON number.
_NUMBER_TYPES = ("BIGINT", "DOUBLE", "FLOAT")


def parse_array(text: Column, fields: Iterable[str]) -> Column:
    """``text`` wrapped in brackets and parsed as an array of variant-field structs.

    Wrapping makes any content after the root object a parse error, which
    Spark's reader would otherwise skip.  Use :func:`object_or_null` on the
    result.
    """
    schema = "array<struct<" + ", ".join(f"`{n}`: variant" for n in fields) + ">>"
    return F.from_json(F.concat(F.lit("["), text, F.lit("]")), schema, _OPTIONS)


def object_or_null(text: Column, parsed_array: Column) -> Column:
    """The parsed array when ``text`` was exactly one JSON object, else null."""
    ends_as_object = text.rlike(r"\}[ \t\r\n]*$")
    return F.when((F.size(parsed_array) == 1) & ends_as_object, parsed_array)


def parse_object(text: Column, fields: Iterable[str]) -> Column:
    """Parse ``text`` as one JSON object and return a struct of variant fields.

    The result is null unless the text is exactly one JSON object (surrounding
    white space allowed).  Absent keys give a null field; a JSON ``null``
    gives a variant null.  In a plan that reads several fields, prefer
    :func:`explode_object`, which parses each row once.
    """
    names = list(fields)
    return object_or_null(text, parse_array(text, names)).getItem(0)


def explode_object(df: DataFrame, text: str, fields: Iterable[str], flag: str | None = None) -> DataFrame:
    """Add one variant column per field of the JSON object in column ``text``.

    The parse runs once per row inside a generator, which also keeps the
    optimizer from copying the parse into every later filter.  Non-objects
    give null fields; ``flag`` names an optional boolean column telling
    whether the text was an object.
    """
    names = list(fields)
    arr = df.withColumn("_json_array", parse_array(F.col(text), names))
    obj = object_or_null(F.col(text), F.col("_json_array"))
    if flag:
        arr = arr.withColumn(flag, obj.isNotNull())
    elements = F.when(obj.isNotNull(), obj).otherwise(F.array(F.lit(None).cast(arr.schema["_json_array"].dataType.elementType)))
    out = arr.select("*", F.inline(elements)).drop("_json_array")
    return out


def _doubtful(field: Column, kind: str) -> Column:
    """Whether Spark's reader may have given ``field`` another value than its JSON type calls for."""
    if kind == "string":  # perhaps the text of a number, boolean, array or object
        return field.rlike(r'^(["{\[+\-0-9]|(true|false|NaN|Infinity|INF)$)')
    if kind == "double":  # perhaps a quoted "NaN", or a negative zero
        return ~(F.abs(field) < float("inf")) | ((field == 0) & (field.cast("string") == "-0.0"))
    return F.lit(False)


def explode_typed(df: DataFrame, text: str, schema: dict[str, str], flag: str | None = None) -> DataFrame:
    """Add one typed column per ``schema`` entry of the JSON object in column ``text``.

    The values are those of :func:`explode_object` and :func:`typed`, which are slow.  Spark's
    own reader gives the same ones unless it reports a bad record or a value is doubtful, so only
    such rows are parsed as variants.  The parse runs once per row; ``flag`` is as there.
    """
    sql = {"long": "bigint"}
    columns = ", ".join(f"`{n}`: {sql.get(kind, kind)}" for n, kind in schema.items())
    read = F.from_json(
        F.concat(F.lit('{"objects":['), F.col(text), F.lit("]}")),
        f"struct<objects: array<struct<{columns}>>, _bad: string>",
        _OPTIONS | {"columnNameOfCorruptRecord": "_bad"},
    )
    objects = F.col("_read.objects")
    # Without a bracket of its own, the text cannot end the array around it.
    sure = F.col("_read._bad").isNull() & ~F.contains(F.col(text), F.lit("]")) & object_or_null(F.col(text), objects).isNotNull()
    for name, kind in schema.items():
        sure = sure & ~F.coalesce(_doubtful(F.get(objects, 0)[name], kind), F.lit(False))
    nothing = F.array(F.lit(None).cast(f"struct<{columns}>"))

    def strict(parsed: Column) -> Column:
        fields = F.transform(parsed, lambda v: F.struct(*(typed(v[n], kind).alias(n) for n, kind in schema.items())))
        return F.coalesce(F.when(object_or_null(F.col(text), parsed).isNotNull(), fields), nothing)

    variants = F.flatten(F.transform(F.array(parse_array(F.col(text), schema)), strict))
    rows = df.withColumn("_read", read).withColumn("_objects", F.when(sure, objects).otherwise(variants))
    if flag:
        rows = rows.withColumn(flag, F.get("_objects", 0).isNotNull())
    # Of a bare column, the optimizer would filter on the size and so parse every row twice.
    return rows.select(*df.columns, *([flag] if flag else []), F.inline(F.coalesce("_objects", nothing)))


def is_object(parsed: Column) -> Column:
    """True when :func:`parse_object` found a JSON object."""
    return parsed.isNotNull()


def json_type(field: Column) -> Column:
    """The JSON type name of a variant field (``STRING``, ``BIGINT``, ``VOID`` ...)."""
    return F.schema_of_variant(field)


def string_field(field: Column) -> Column:
    """The field as a string if it is a JSON string, else null."""
    return F.when(json_type(field) == "STRING", F.variant_get(field, "$", "string"))


def double_field(field: Column) -> Column:
    """The field as a double if it is a JSON number (NaN and Infinity included)."""
    t = json_type(field)
    return F.when(t.isin(*_NUMBER_TYPES) | t.startswith("DECIMAL"), F.try_variant_get(field, "$", "double"))


def long_field(field: Column) -> Column:
    """The field as a long if it is a JSON integer that fits in 64 bits."""
    return F.when(json_type(field) == "BIGINT", F.variant_get(field, "$", "bigint"))


def int_field(field: Column) -> Column:
    """The field as an int if it is a JSON integer that fits in 32 bits."""
    return F.when(json_type(field) == "BIGINT", F.try_variant_get(field, "$", "int"))


def boolean_field(field: Column) -> Column:
    """The field as a boolean if it is ``true`` or ``false``."""
    return F.when(json_type(field) == "BOOLEAN", F.variant_get(field, "$", "boolean"))


def is_json_null(field: Column) -> Column:
    """True when the key is present with the JSON value ``null``."""
    return json_type(field) == "VOID"


def is_absent(field: Column) -> Column:
    """True when the key is absent from the object."""
    return field.isNull()


TYPED = {
    "string": string_field,
    "double": double_field,
    "long": long_field,
    "int": int_field,
    "boolean": boolean_field,
}


def typed(field: Column, kind: str) -> Column:
    """The variant ``field`` typed as ``kind`` (see :data:`TYPED`)."""
    return TYPED[kind](field)


def typed_fields(text: Column, schema: dict[str, str]) -> Column:
    """Parse ``text`` into a struct with one typed column per ``schema`` entry.

    ``schema`` maps field names to ``string``, ``double``, ``long``, ``int`` or
    ``boolean``.  Wrong JSON types and non-objects give nulls.
    """
    parsed = parse_object(text, schema)
    return F.struct(*[TYPED[kind](parsed.getField(name)).alias(name) for name, kind in schema.items()])


def variant_at(field: Column, path: str) -> Column:
    """The sub-value of a variant at a JSON path (``$.a.b``), still a variant."""
    return F.try_variant_get(field, path, "variant")


def typed_at(field: Column, path: str, kind: str) -> Column:
    """The sub-value at ``path`` typed strictly as ``kind`` (null on a wrong JSON type)."""
    return TYPED[kind](variant_at(field, path))
