"""Struct, array, map and JSON helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def flatten_one_level(df: DataFrame, struct_col: str, keep: list[str] | None = None) -> DataFrame:
    """Promote the fields of one struct column to top-level columns.

    Only one level is promoted: nested structs stay nested, because names
    such as ``accountId`` repeat at deeper levels.
    """
    keep = keep or []
    return df.select(*keep, f"{struct_col}.*")


def pack(name: str, *cols: str) -> Column:
    """Pack columns into one struct under their own names; never null itself."""
    return F.struct(*cols).alias(name)


def pack_row(df: DataFrame, name: str = "row") -> Column:
    """The whole row as one struct."""
    return F.struct(*[F.col(c) for c in df.columns]).alias(name)


def element(arr: Column, index: int) -> Column:
    """0-based array element; null when out of range (never raises)."""
    return F.get(arr, index)


def map_value(m: Column, key: str) -> Column:
    """Map lookup; null when the map or the key is missing (never raises)."""
    return F.try_element_at(m, F.lit(key))


def pluck(arr: Column, field_name: str) -> Column:
    """One field of each struct in an array, in order; null stays null."""
    return F.transform(arr, lambda x: x.getField(field_name))


def json_fields(text: Column, *names: str) -> Column:
    """Top-level JSON fields as text columns, parsing the document once.

    A number comes back as its literal, a nested value as JSON text; a
    missing key, a JSON null or malformed text gives null.
    """
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    return F.inline_outer(F.array(parse_json(text, schema))).alias(*names)


# Name of the field that marks the end of a text for the parser.
_END = "end of text"


def parse_json(text: Column, schema: T.StructType | str) -> Column:
    """Parse a JSON object with a declared schema; malformed text gives null.

    The parser stops at the end of a value and ignores what follows. So the
    text is parsed as the first element of an array whose second and last
    element holds the text's checksum: whatever else stands in the text makes
    the array end early, or gives it more elements. The text is parsed once,
    if the result is used once.
    """
    if isinstance(schema, str):
        schema = T._parse_datatype_string(schema)
    check = F.xxhash64(text).cast("string")
    closed = F.concat(F.lit("["), text, F.lit(f',{{"{_END}":"'), check, F.lit('"}]'))
    found = F.from_json(closed, T.ArrayType(T.StructType([*schema.fields, T.StructField(_END, T.StringType())])))

    def whole(parts: Column) -> Column:
        value = F.get(parts, 0)
        complete = (F.size(parts) == 2) & value.isNotNull() & (F.get(parts, 1)[_END] == check)
        return F.when(complete, F.struct(*[value[f.name].alias(f.name) for f in schema.fields]))

    return F.get(F.transform(F.array(found), whole), 0)


def to_json_text(c: Column) -> Column:
    """Serialize a complex value as compact JSON, omitting null fields."""
    return F.to_json(c)
