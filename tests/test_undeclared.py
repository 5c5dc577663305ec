"""Fields beyond a declared schema, in JSON lines made up for the test."""

import re

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.sources.undeclared import _declared_shape, undeclared_fields

SCHEMA = ("id string, n bigint, price double, ok boolean, tags array<string>, who struct<id: string, name: string>, "
          "parts array<struct<id: string, sub: array<struct<v: double>>>>")


def _found(spark, *lines):
    df = spark.createDataFrame([(line,) for line in lines], "value string")
    return {(r.path, r.json_type): r.lines for r in undeclared_fields(df, StructType.fromDDL(SCHEMA)).collect()}


def test_declared_records(spark):
    assert _found(spark, '{"id": "a", "n": 1, "price": 2, "ok": true, "tags": ["x", null], "who": {"id": null}, "parts": [{"sub": [{"v": 1.5}]}]}',
                  '{"id": null, "n": null, "tags": null, "who": null, "parts": [null]}', "{}", '{"tags": [], "n": 12345678901234567890123, "price": 1e300}') == {}


def test_undeclared_fields_count_each_line_once(spark):
    assert _found(spark, '{"new": {"deep": 1}, "Id": "x", "parts": [{"w": 1}, {"w": 2}, {"w": "3"}]}', '{"new": {"other": []}, "gone": null}',
                  '{"who": {"mail": [1]}, "parts": [{"sub": [{"v": 1, "u": false}]}]}') == {
        ("new", "object"): 2, ("Id", "string"): 1, ("gone", "null"): 1, ("parts[].w", "number"): 1, ("parts[].w", "string"): 1,
        ("who.mail", "array"): 1, ("parts[].sub[].u", "boolean"): 1}


def test_other_types(spark):
    assert _found(spark, '{"id": 5, "n": "1", "price": false, "ok": 0, "tags": "x", "who": [], "parts": {"id": "a"}}', '{"tags": [1, "x", {"a": 1}]}') == {
        ("id", "number"): 1, ("n", "string"): 1, ("price", "boolean"): 1, ("ok", "number"): 1, ("tags", "string"): 1, ("who", "array"): 1,
        ("parts", "object"): 1, ("tags[]", "number"): 1, ("tags[]", "object"): 1}


def test_unreadable_lines_are_left_out(spark):
    assert _found(spark, '{"id": "a"', "", "5", "[1]", "null") == {}


def test_shape_tells_declared_lines(spark):
    declared = ['{"id": "a", "n": 1, "price": 2.5, "ok": true, "tags": ["x", null], "who": {"name": "b", "id": null}, "parts": [{"sub": [{"v": 1e300}, {}]}, null]}',
                "{}", '{"who": {}, "tags": [], "parts": [], "n": 12345678901234567890123}']
    others = ['{"n: BIGINT, ok": 1}', '{"tags": ["x", 1]}', '{"parts": [{"sub": [{"v": 1}, {"v": 2, "u": null}]}]}', '{"ID": "a"}', '{"zz": null}', '{"ok": "true"}']
    df = spark.createDataFrame([(line,) for line in declared + others], "value string")
    shapes = {r[0]: r[1] for r in df.select("value", F.schema_of_variant(F.parse_json("value"))).collect()}
    pattern = _declared_shape(StructType.fromDDL(SCHEMA))
    assert [line for line in declared + others if re.fullmatch(pattern, shapes[line])] == declared
    assert sum(_found(spark, *others).values()) == len(others)
