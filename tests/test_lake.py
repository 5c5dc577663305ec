import os
import tempfile

from strata.plans import sales, tracker
from strata.operators.relate import latest_by_key
from strata.sources.lake import UpsertedTable, VersionedTable, layer_scan, layer_sink, read_source
from strata.sources.publish import same_rows


def test_layer_round_trip_and_overwrite(spark, odd):
    root = tempfile.mkdtemp(prefix="lake-")
    people = read_source(spark, odd, "people")
    layer_sink(people, root, "bronze", "people")
    layer_sink(people, root, "bronze", "people")
    back = layer_scan(spark, root, "bronze", "people")
    assert back.count() == people.count()
    assert back.exceptAll(people).isEmpty() and people.exceptAll(back).isEmpty()


def test_sales_publish_writes_joined_and_reports_tables(spark, odd):
    root = tempfile.mkdtemp(prefix="lake-")
    paths = sales.publish_sales_with_customers(spark, odd, root)
    joined = spark.read.parquet(paths["sales_with_customers"])
    high = spark.read.parquet(paths["high_value_sales"])
    assert "reports" in paths["high_value_sales"]
    assert joined.count() == sales.sales_with_customers(spark, odd).count()
    assert high.exceptAll(joined.where("total > 1000")).isEmpty()
    assert joined.where("total > 1000").exceptAll(high).isEmpty()


def test_folder_within_a_layer(spark):
    root = tempfile.mkdtemp(prefix="lake-")
    path = layer_sink(spark.range(4), root, "gold", "numbers", folder="reports")
    assert path == f"{root}/gold/reports/numbers.parquet"
    assert layer_scan(spark, root, "gold", "numbers", folder="reports").count() == 4


def test_rejected_time_entries_are_written(spark, odd):
    rejected = tracker.time_entries_quarantine(spark, odd)
    assert rejected.count() > 0
    assert all("/quarantine/time_entries.parquet/" in path for path in rejected.inputFiles())


def test_versioned_table_follows_newest_commit(spark):
    root = tempfile.mkdtemp(prefix="vt-")
    table = VersionedTable(spark, root)
    assert table.current() is None and table.mark() is None
    table.commit(spark.range(3), mark="a")
    table.commit(spark.range(5), mark="b")
    assert table.current().count() == 5 and table.mark() == "b"
    # A stopped write leaves files in a folder no commit names; readers never see them.
    spark.range(100).write.parquet(os.path.join(root, "v=3"))
    assert table.current().count() == 5


def test_copies_are_compared_as_multisets(spark):
    def table(*rows):
        return spark.createDataFrame(rows, "a string, b string, c struct<d: int, e: int>")

    x, y, z = ("x", None, (1, None)), (None, "x", (1, None)), ("x", None, (None, 1))
    assert same_rows(table(x, y, y), table(y, x, y))
    assert same_rows(table(), table())
    for other in [table(x, x, y), table(x, y), table(x, y, z), table(y, y, y)]:
        assert not same_rows(table(x, y, y), other)


def test_upsert_writes_only_what_it_adds_or_replaces(spark, tmp_path):
    schema = "id bigint, version int"
    table = UpsertedTable(spark, str(tmp_path / "t"), "id")

    def newest(rows):
        return latest_by_key(rows, ["id"], ["version"])

    batches = [[(None, 1), (1, 1), (2, 5), *((i, 1) for i in range(10, 100))], [(None, 2), (2, 4), (3, 1)], [(2, 6), (3, 1)]]
    for batch in batches:
        table.upsert(spark.createDataFrame(batch, schema), newest)
    got = {r.id: r.version for r in UpsertedTable(spark, table.root, "id").current().where("id is null or id < 10").collect()}
    assert got == {None: 2, 1: 1, 2: 6, 3: 1}
    assert table.current().count() == 94
    written = {r.part: r["count"] for r in spark.read.parquet(f"{table.root}/rows").groupBy("part").count().collect()}
    assert written == {2: 93, 4: 3, 5: 2, 6: 2, 7: 2}
