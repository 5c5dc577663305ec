"""Proofs against a tree that is built level by level in plain Python."""

from hashlib import sha256

import numpy as np
import pytest

from pyspark.sql import functions as F

from strata.llm import merkle
from tests.llm.odd_rows import no_documents, odd_documents


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _tree(leaves: list[str]) -> tuple[str, list[str]]:
    """The root, and per leaf all siblings from the bottom up."""
    proofs, at, level = [""] * len(leaves), list(range(len(leaves))), leaves
    while len(level) > 1:
        for i, p in enumerate(at):
            run = p // 8 * 8
            proofs[i] += "".join(level[run:p] + level[p + 1:run + 8])
        level, at = [_hash("".join(level[i:i + 8])) for i in range(0, len(level), 8)], [p // 8 for p in at]
    return level[0], proofs


def _expected(rows: list[tuple]) -> dict:
    parts = {}
    for part, key, leaf in sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1] is not None, r[1] or 0, r[2])):
        parts.setdefault(part, []).append((key, leaf))
    trees = {part: _tree([leaf for _, leaf in rows]) for part, rows in parts.items()}
    root, above = _tree([subroot for subroot, _ in trees.values()])
    return {(part, *row): (trees[part][0], root, proof + above[i])
            for i, part in enumerate(parts) for row, proof in zip(parts[part], trees[part][1])}


@pytest.mark.parametrize("height", range(1, 6))
def test_addresses_fill_the_subtree(height):
    places = [merkle.address(depth, np.arange(8 ** depth), height) for depth in range(height)]
    assert sorted(np.concatenate(places)) == list(range(merkle.subtree_size(height)))


@pytest.mark.parametrize("sizes", [{"one": 1}, {None: 9, "b": 1, "é": 64, "z": 65}, {"big": 4097, "a": 8}])
def test_proofs(spark, sizes):
    rows = [(part, i, _hash(f"{part} {i}")) for part, n in sizes.items() for i in range(n)]
    df = spark.createDataFrame(rows, "part string, tree long, place string")
    found = merkle.prove(df, "part", "tree", "place").withColumn("folded", merkle.folded(F.col("row.place"), F.col("path")))
    expected = _expected(rows)
    got = found.collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.subroot, r.root, "".join(s.left + s.right for s in r.path)) == expected[tuple(r.row)]
        assert r.folded == r.root


def test_odd_rows(spark):
    rows = odd_documents(spark).withColumn("leaf", merkle.record_digest("doc_id", "lang", "text"))
    found = merkle.prove(rows, "lang", "doc_id", "leaf").collect()
    expected = _expected([(r.lang, r.doc_id, r.leaf) for r in rows.collect()])
    assert len(found) == rows.count()
    assert {r.root for r in found} == {root for _, root, _ in expected.values()}
    assert all(r.subroot == expected[r.row.lang, r.row.doc_id, r.row.leaf][0] for r in found)
    assert merkle.prove(no_documents(spark).withColumn("leaf", merkle.record_digest("text")), "lang", "doc_id", "leaf").count() == 0


def test_fields_are_told_apart(spark):
    row = spark.sql("select 'ab' a, 'c' b, 'a' c, 'bc' d, 'é' e, cast(null as string) n, '-' m")
    d = merkle.record_digest
    one, two, null, dash, accent = row.select(d("a", "b"), d("c", "d"), d("n"), d("m"), d("e")).first()
    assert one != two and null != dash and null == _hash("-") and accent == _hash("2:é")


def test_changed_documents_fail(spark, sf0001):
    found = merkle.document_proofs(spark, sf0001).toPandas()
    assert found["doc_id"].is_unique and found["root"].nunique() == 1
    assert 0.55 < found["verified"].mean() < 0.8
