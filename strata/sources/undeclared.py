"""What landed API records hold beyond their declared schemas.

Bronze tables take only the declared fields, so a change at the source would go unnoticed. Here every line is
read as a VARIANT value, whole and without a schema, and compared with the declared one.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DataType, NumericType, StructType

from strata.sources.schemas import BRONZE_TABLES, bronze_schema

FINDINGS = "array<struct<path: string, json_type: string>>"


def _json_type(value: Column) -> Column:
    """string, number, boolean, object, array or null."""
    kind = F.schema_of_variant(value)
    return (F.when(value.isNull() | (kind == "VOID"), "null").when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array")
            .when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean").otherwise("number"))


def _named(value: Column, then: Callable[[Column], Column]) -> Column:
    """`then` of a value that is computed once."""
    return F.transform(F.array(value), then)[0]


def _expected(declared: DataType) -> str:
    if isinstance(declared, StructType):
        return "object"
    if isinstance(declared, ArrayType):
        return "array"
    return "boolean" if isinstance(declared, BooleanType) else "number" if isinstance(declared, NumericType) else "string"


def _findings(value: Column, declared: DataType, path: str) -> Column:
    """Paths and types below `value` that the declared type doesn't provide for."""
    nothing = F.array().cast(FINDINGS)

    def inside(value: Column) -> Column:
        if isinstance(declared, ArrayType):
            elements = F.try_variant_get(value, "$", "array<variant>")
            return F.flatten(F.transform(elements, lambda e: _findings(e, declared.elementType, f"{path}[]")))
        if isinstance(declared, StructType):
            return _named(F.try_variant_get(value, "$", "map<string,variant>"), fields)
        return nothing

    def fields(members: Column) -> Column:
        prefix = f"{path}." if path else ""
        unknown = F.filter(F.map_entries(members), lambda m: ~m["key"].isin(declared.fieldNames()))
        found = F.transform(unknown, lambda m: F.struct(F.concat(F.lit(prefix), m["key"]).alias("path"), _json_type(m["value"]).alias("json_type")))
        return F.concat(found.cast(FINDINGS), *(_findings(members[f.name], f.dataType, prefix + f.name) for f in declared.fields))

    def check(kind: Column) -> Column:
        other = F.array(F.struct(F.lit(path).alias("path"), kind.alias("json_type"))).cast(FINDINGS)
        return F.when(kind == "null", nothing).when(kind == _expected(declared), inside(value)).otherwise(other)

    return _named(_json_type(value), check)


def _declared_shape(declared: DataType) -> str:
    """A pattern for what `schema_of_variant` says of values that hold nothing undeclared.

    It lists an object's fields by name, merges the elements of a list, and says VARIANT where their types differ.
    """
    if isinstance(declared, StructType):
        fields = (f"(?:{f.name}: {_declared_shape(f.dataType)}(?:, |(?=>)))?" for f in sorted(declared.fields, key=lambda f: f.name))
        shape = f"OBJECT<{''.join(fields)}>"
    elif isinstance(declared, ArrayType):
        shape = f"ARRAY<{_declared_shape(declared.elementType)}>"
    else:
        shape = {"string": "STRING", "boolean": "BOOLEAN", "number": r"BIGINT|DOUBLE|DECIMAL\(\d+,\d+\)"}[_expected(declared)]
    return f"(?:VOID|{shape})"


def undeclared_fields(lines: DataFrame, schema: StructType) -> DataFrame:
    """Undeclared fields in JSON lines (column `value`), and declared ones of another JSON type.

    Returns path, json_type and the number of lines that hold it. A path joins names by '.', and '[]' stands
    for the elements of a list. An undeclared object or list counts as a whole. Null fits every declared field.
    Lines that are no JSON object belong to the ingest's quarantine and are left out.
    """
    # Most lines are as declared, which their shape tells. Only the others are searched field by field.
    records = lines.select(F.try_parse_json("value").alias("record")).where(
        F.schema_of_variant("record").rlike(rf"^(?!{_declared_shape(schema)}\z)OBJECT<"))
    found = records.select(F.explode(F.array_distinct(_findings(F.col("record"), schema, ""))).alias("f"))
    return found.groupBy("f.path", "f.json_type").agg(F.count("*").alias("lines"))


def undeclared_json_fields(spark: SparkSession, landing_dir: str, tables: Sequence[str] = BRONZE_TABLES) -> DataFrame:
    """The undeclared fields of all sources, each a folder of JSON-lines files under `landing_dir`."""
    return reduce(DataFrame.unionAll, (
        undeclared_fields(spark.read.text(f"{landing_dir}/{table}"), bronze_schema(table)).select(F.lit(table).alias("table_name"), "*")
        for table in tables))
