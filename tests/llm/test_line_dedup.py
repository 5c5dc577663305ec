"""Line deduplication against a plain Python version."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from strata.llm import line_dedup
from tests.llm.odd_rows import no_documents, odd_documents

LOWER = str.maketrans(line_dedup.UPPER, line_dedup.LOWER)


def plain(docs: dict[int, str]) -> dict[int, list[str]]:
    holders = defaultdict(set)
    key = lambda line: line.strip(line_dedup.BLANKS).translate(LOWER)
    for i, text in docs.items():
        for line in text.split("\n"):
            holders[key(line)].add(i)
    return {i: [x for x in text.split("\n") if len(key(x)) < 40 or len(holders[key(x)]) < 5 or i == max(holders[key(x)])]
            for i, text in docs.items()}


@pytest.mark.parametrize("hot_share", [0.001, 0.2])
def test_equals_the_plain_version(spark, monkeypatch, hot_share):
    monkeypatch.setattr(line_dedup, "HOT_SHARE", hot_share)
    chance = random.Random(1)
    common = [f"{'É' * k}This line number {k} is repeated in many documents" for k in range(12)]
    docs = {}
    for i in range(120):
        lines = [chance.choice([common[0], common[chance.randrange(12)], "short", f"{i} a line of its own {'x' * 40}", ""])
                 for _ in range(chance.choice([1, 5, 150]))]
        docs[i] = "\n".join(x if chance.random() < 0.7 else f" \t{x.upper() if x.isascii() else x}\r" for x in lines)
    table = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    got = {r.doc_id: r.kept for r in line_dedup.deduplicated(table).select("row.doc_id", "kept").collect()}
    assert got == plain(docs)


def test_odd_rows_pass_unchanged(spark):
    docs = odd_documents(spark)
    kept = line_dedup.drop_repeated_lines(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(repr, kept.collect())) == sorted(map(repr, docs.collect()))
    assert line_dedup.drop_repeated_lines(spark, no_documents(spark), "").count() == 0


def test_repeats_of_one_id_count_as_one_document(spark):
    line = "the same long line in every one of these documents"
    docs = spark.createDataFrame([(1, line)] * 4 + [(2, line), (None, line)], "doc_id long, text string")
    got = line_dedup.deduplicated(docs).select(F.size("kept").alias("n"))
    assert [r.n for r in got.collect()] == [1] * 6
