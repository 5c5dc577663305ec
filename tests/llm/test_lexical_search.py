"""Ranked search against scores computed document by document."""

import math
import random
import re
from collections import Counter

import pytest

from strata.llm import lexical_search
from strata.llm.corpus import read_table
from tests.llm.odd_rows import no_documents, odd_documents

WORD = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})


def _expected(docs: list[tuple], items: list[tuple], top: int = 20) -> list[tuple]:
    counts = [(i, Counter(WORD.findall((t or "").translate(LOWER)))) for i, t in docs]
    counts = [(i, c, sum(c.values())) for i, c in counts if c]
    n, total, df = len(counts), sum(s for _, _, s in counts), Counter(t for _, c, _ in counts for t in c)
    out = []
    for item, text in set(items):
        query = Counter(t for t in WORD.findall((text or "").translate(LOWER)) if t in df)
        scores = []
        for i, c, size in counts:
            m = 75 + 25 * size * n // total
            score = sum(q * math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 12 * m))
                        for t, q in query.items() if c[t])
            if score > 0:
                scores.append((-score, i is None, i or 0, i))
        out += [(item, rank, i, -score) for rank, (score, _, _, i) in enumerate(sorted(scores)[:top], 1)]
    return out


def _key(row: tuple) -> tuple:
    return tuple((v is None, v or 0) for v in row)


@pytest.mark.parametrize("shard_docs", [60_000, 700])
def test_same_as_scoring_every_document(spark, monkeypatch, shard_docs):
    monkeypatch.setattr(lexical_search, "SHARD_DOCS", shard_docs)
    rng = random.Random(5)
    words = [f"w{int(rng.paretovariate(0.7))}" for _ in range(40_000)] + ["É", "x1", "The"]
    docs = [(i, " ".join(rng.choices(words, k=rng.choice([3, 30, 200])))) for i in range(2000)]
    docs += [(i + 5000, docs[7][1]) for i in range(50)] + [(9000, None), (9001, "... !"), (None, docs[8][1]), (9002, "x " * 70_000)]
    items = [(i, " ".join(rng.choices(words, k=rng.choice([1, 12, 40])))) for i in range(40)] + [(50, docs[7][1]), (51, None), (50, "É the x1"), (None, "w1")]
    found = lexical_search.search(lexical_search.build_index(spark.createDataFrame(docs, "doc_id long, text string")),
                                  spark.createDataFrame(items * 2, "item_id long, text string"))
    assert sorted(map(tuple, found.collect()), key=_key) == sorted(_expected(docs, items), key=_key)


def test_documents(spark, sf0001):
    docs, items = ([tuple(r) for r in read_table(spark, sf0001, t).select(c, "text").collect()]
                   for t, c in (("documents", "doc_id"), ("benchmark", "item_id")))
    found = lexical_search.benchmark_matches(spark, sf0001)
    assert sorted(map(tuple, found.collect()), key=_key) == sorted(_expected(docs, items), key=_key)


def test_odd_rows(spark):
    items = spark.createDataFrame([(1, "cat word without", "x"), (2, "", None)], "item_id long, text string, score string")
    docs = odd_documents(spark)
    found = lexical_search.search(lexical_search.build_index(docs), items)
    expected = _expected([(r.doc_id, r.text) for r in docs.collect()], [(1, "cat word without"), (2, "")])
    assert sorted(map(tuple, found.collect()), key=_key) == sorted(expected, key=_key)
    empty = lexical_search.build_index(no_documents(spark))
    assert lexical_search.search(empty, items).count() == 0
    assert lexical_search.search(lexical_search.build_index(docs), items.limit(0)).count() == 0
