"""Erased persons leave no data behind, and nothing else changes."""

import pytest

from strata.plans import erasure
from strata.session import new_run_dir
from strata.sources.lake import Sources, layer_scan
from tests.helpers import normalise


def test_only_requested_rows_change(spark, odd):
    src, root = Sources(spark, odd), new_run_dir(spark, "erasure-test")
    requests = src.people.where("id is not null").select("id").distinct().orderBy("id").limit(20)
    asked = {r.id for r in requests.collect()}
    found = {r.table_name: r for r in erasure.erase_persons(spark, odd, requests, root).collect()}
    for table, (person, columns) in erasure.PERSONAL.items():
        old, new = src.table(table), layer_scan(spark, root, "bronze", table)
        assert [(f.name, f.dataType) for f in new.schema] == [(f.name, f.dataType) for f in old.schema]

        def expected(row):
            value, parent = row.asDict(), person.split(".")[0]
            key = value[parent] if parent == person else value[parent] and value[parent].id
            if key in asked:
                value |= {c: tuple(v if n == "id" else None for n, v in value[c].asDict().items()) if c == parent != person else None for c in columns}
            return tuple(value.values())

        assert normalise(new.collect()) == normalise(map(expected, old.collect()))
        assert found[table].row_count == old.count()
        assert found[table].erased_rows == sum(
            (r[0] in asked) for r in old.select(person).collect())
    again = erasure.erase_persons(spark, f"{root}/bronze", requests, new_run_dir(spark, "erasure-test"))
    assert sorted(again.collect()) == sorted(found.values())


def test_data_left_behind_is_an_error(spark, odd, monkeypatch):
    monkeypatch.setattr(erasure, "erased", lambda df, table, requests: df)
    with pytest.raises(ValueError, match="still hold"):
        erasure.erase_persons(spark, odd, Sources(spark, odd).people.select("id"), new_run_dir(spark, "erasure-test"))
