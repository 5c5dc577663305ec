"""Near duplicates against a comparison of all fingerprints."""

import random
import re

import numpy as np
import pytest
import xxhash

from strata.llm import simhash
from tests.llm.odd_rows import no_documents, odd_documents


def plain_fingerprint(text: str) -> int:
    words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))


@pytest.mark.parametrize("text", ["", "One", "One two three\x0bFOUR ÉTÉ five", "a b c d " * 3000])
def test_fingerprint(text):
    assert simhash.fingerprint(text) % 2 ** 64 == plain_fingerprint(text)


def test_links_connect_exactly_the_near_fingerprints(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SHARD_SIZE", 200)
    monkeypatch.setattr(simhash, "LEAF_SIZE", 16)
    chance = random.Random(2)
    prints = {chance.getrandbits(64) for _ in range(600)}
    for start in list(prints)[:60]:  # chains of near ones, and one dense group
        for _ in range(chance.choice([1, 2, 12])):
            for bit in chance.sample(range(64), chance.randint(1, 6)):
                start ^= 1 << bit
            prints.add(start)
    centre = next(iter(prints))
    prints |= {centre ^ 1 << a ^ 1 << b for a in range(20) for b in range(20)}
    values = np.array(sorted(prints), np.uint64)
    table = spark.createDataFrame([(int(x),) for x in values.view(np.int64)], "fp long")
    parent = list(range(len(values)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(values)):
        for j in np.flatnonzero(np.bitwise_count(values ^ values[i]) <= 4):
            parent[max(root(i), root(j))] = min(root(i), root(j))
    want = {}
    for i, x in enumerate(values.view(np.int64)):
        want.setdefault(root(i), set()).add(int(x))
    from strata.operators.graph import linked_components
    got = {}
    for r in linked_components(simhash.near_links(table)).distinct().collect():
        got.setdefault(r.component, set()).add(r.node)
    assert sorted(map(sorted, got.values())) == sorted(sorted(g) for g in want.values() if len(g) > 1)


def test_odd_rows(spark):
    docs = odd_documents(spark)
    got = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {(1, 1), (5, 1), (2, 2), (3, 2), (4, 2), (None, None), (6, 6), (7, 7)}
    kept = simhash.keep_one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [1, 2, 6, 7, None]
    assert simhash.near_duplicates(no_documents(spark)).count() == 0


def test_one_row_of_each_group_stays(spark):
    # Made up: a text loaded many times under one id, one known only without ids, one with and without.
    texts = [" ".join(f"{word}{i}" for i in range(30)) for word in ("red", "green", "blue")]
    rows = [(1, texts[0])] * 50 + [(None, texts[1])] * 3 + [(None, texts[2]), (9, texts[2]), (8, texts[2])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    kept = simhash.keep_one_of_each(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, texts[0]), (None, texts[1]), (8, texts[2])], key=str)
