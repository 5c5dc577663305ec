"""Dimensions have one row per key, and every fact finds exactly one."""

import pytest
from pyspark.sql import functions as F

from strata.plans import star_schema
from strata.session import new_run_dir
from strata.sources.lake import Sources, layer_scan
from tests.helpers import assert_same, duck


def test_tables(spark, sf0001, odd):
    for folder in (sf0001, odd):
        assert_same(star_schema.gold_star_schema(spark, folder), duck(folder), star_schema.GOLD_STAR_SCHEMA_SQL)


def test_known_references_are_kept(spark, sf0001):
    root = new_run_dir(spark, "star-test")
    star_schema.star_schema_job(spark, sf0001, root)
    facts = star_schema.build_facts(Sources(spark, sf0001))
    for name, keys in star_schema.KEYS.items():
        ids = ["tipo", "id"] if name == "fact_bill" else ["id"]
        both = facts[name].select(*ids, *keys).join(layer_scan(spark, root, "star", name).select(*ids, *(F.col(k).alias(f"{k}_") for k in keys)), ids)
        assert both.count() == facts[name].count()
        for key, dimension in keys.items():
            known = {r.key for r in layer_scan(spark, root, "star", dimension).select("key").collect()}
            pairs = both.select(key, f"{key}_").distinct().collect()
            assert all(new == (old if old in known else star_schema.UNKNOWN) for old, new in pairs)
            assert any(old == new for old, new in pairs)


def test_unknown_keys(spark):
    fact = spark.createDataFrame([(1, "a"), (2, "x"), (3, None), (4, "a")], "id int, party_key string")
    parties = star_schema._with_unknown(spark.createDataFrame([("a",), ("b",)], "key string"))
    found = star_schema.with_known_keys(fact, {"party_key": parties})
    assert sorted(map(tuple, found.collect())) == [(1, "a"), (2, "unknown"), (3, "unknown"), (4, "a")]


@pytest.mark.parametrize("change", [lambda d: d.where("key != 'unknown'"), lambda d: d.unionAll(d)])
def test_broken_keys_are_found(spark, sf0001, change):
    root = new_run_dir(spark, "star-test")
    star_schema.star_schema_job(spark, sf0001, root)
    tables = {t: layer_scan(spark, root, "star", t) for t in [*star_schema.KEYS, "dim_user", "dim_space", "dim_party", "dim_category", "dim_account", "dim_date"]}
    assert star_schema.broken_keys(tables).isEmpty()
    assert not star_schema.broken_keys(tables | {"dim_party": change(tables["dim_party"])}).isEmpty()
