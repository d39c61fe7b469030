"""Which fields audit records really carry, against those the job reads.

The audit job parses records with a declared schema, and what that doesn't
name is dropped without a word. This report shows new fields before somebody
misses them, and declared ones that no longer come or have changed their kind.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeloader.functions.nested import parse_json
from lakeloader.operators.audit import RECORD_SCHEMA
from lakeloader.plans.audit import TABLE
from lakeloader.session import load_table

# What Spark calls the types of JSON values, and their JSON names. All others
# are numbers.
_JSON_NAMES = {"ARRAY": "array", "BOOLEAN": "boolean", "OBJECT": "object", "STRING": "string"}
_NULL = "VOID"
_OBJECT = "map<string,variant>"


def declared_fields(schema: T.StructType, prefix: str = "") -> list[str]:
    """Dotted paths of all fields of a schema, inside structs and arrays of
    structs too."""
    paths = []
    for field in schema.fields:
        inner = field.dataType.elementType if isinstance(field.dataType, T.ArrayType) else field.dataType
        paths.append(prefix + field.name)
        if isinstance(inner, T.StructType):
            paths += declared_fields(inner, f"{prefix}{field.name}.")
    return paths


def _held(record: Column, schema: T.StructType, prefix: str = "") -> list[Column]:
    """Arrays of (field, type) of a variant: its own fields, and those inside
    the structs that the schema declares."""
    def entries(value: Column) -> Column:
        pairs = F.transform(F.map_entries(F.try_variant_get(value, "$", _OBJECT)), lambda e: F.struct(
            F.concat(F.lit(prefix), e["key"]).alias("field"),
            F.coalesce(F.regexp_extract(F.schema_of_variant(e["value"]), "^[A-Z]+", 0), F.lit(_NULL)).alias("type")))
        return F.coalesce(pairs, F.array().cast("array<struct<field:string,type:string>>"))

    found = [entries(record)]
    for field in schema.fields:
        inside = F.try_variant_get(record, f"$.{field.name}", "variant")
        path = f"{prefix}{field.name}."
        if isinstance(field.dataType, T.StructType):
            found += _held(inside, field.dataType, path)
        elif isinstance(field.dataType, T.ArrayType) and isinstance(field.dataType.elementType, T.StructType):
            each = F.transform(F.try_variant_get(inside, "$", "array<variant>"),
                               lambda x: F.concat(*_held(x, field.dataType.elementType, path)))
            found.append(F.coalesce(F.flatten(each), F.array().cast("array<struct<field:string,type:string>>")))
    return found


def field_report(records: DataFrame, schema: T.StructType) -> DataFrame:
    """One row per field that the schema declares or a record has: (field,
    declared, n, json_types).

    ``records`` has one variant column, ``record``. ``n`` counts the records
    in which the field is not null, and ``json_types`` names the kinds of its
    values. What stands inside maps, text and undeclared fields is not looked
    at. Names are compared exactly.
    """
    held = records.select(F.array_sort(F.array_distinct(F.concat(*_held(F.col("record"), schema)))).alias("held"))
    # In order, the types of a field stand side by side, null last. The first
    # of them counts the record.
    before = F.concat(F.array(F.lit(None).cast("struct<field:string,type:string>")), F.col("held"))
    rows = held.select(F.explode_outer(F.arrays_zip(F.col("held").alias("own"), before.alias("before"))).alias("x")).where(
        "x.own is not null").select("x.own.field", "x.own.type", (~F.col("x.own.field").eqNullSafe(F.col("x.before.field"))).alias("first"))
    names = declared_fields(schema)
    expected = records.sparkSession.createDataFrame([(name, _NULL, False) for name in names], rows.schema)
    known = F.create_map(*[F.lit(x) for pair in _JSON_NAMES.items() for x in pair])
    has_value = F.col("type") != _NULL
    counts = rows.union(expected).groupBy("field").agg(
        F.count_if(F.col("first") & has_value).alias("n"), F.collect_set(F.when(has_value, F.col("type"))).alias("types"))
    kinds = F.transform("types", lambda t: F.coalesce(F.try_element_at(known, t), F.lit("number")))
    return counts.select("field", F.col("field").isin(names).alias("declared"), "n",
                         F.array_sort(F.array_distinct(kinds)).alias("json_types"))


def schema_check(spark: SparkSession, root: str) -> DataFrame:
    """Fields of all delivered audit records against the audit job's schema."""
    bodies = load_table(spark, root, TABLE).select(parse_json(F.col("body"), "Records array<variant>")["Records"].alias("records"))
    return field_report(bodies.select(F.explode_outer("records").alias("record")), RECORD_SCHEMA)
