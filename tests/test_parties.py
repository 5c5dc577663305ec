"""Versions in force at a time, and payments that settle the oldest bills first."""

import random
from collections import defaultdict

import pytest

from strata.operators.as_of import as_of_join
from strata.plans import parties
from tests.helpers import assert_same, duck


def test_same_as_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_same(parties.bills_with_party_as_of(spark, folder), duck(folder), parties.BILLS_WITH_PARTY_AS_OF_SQL)


def test_version_in_force(spark):
    versions = spark.createDataFrame([("a", "2025-01-05", "one"), ("a", "2025-02-01T10:00:00", "two"), (None, "2025-01-01", "none")],
                                     "who string, since string, name string")
    rows = [(1, "a", "2024-01-01"), (2, "a", "2025-01-05"), (3, "a", "2025-02-01"), (4, "a", "2025-02-01T10:00:00"), (5, "a", None),
            (6, "b", "2025-01-01"), (7, None, "2025-01-01"), (8, "a", "2025-03-01"), (8, "a", "2025-03-01")]
    found = as_of_join(spark.createDataFrame(rows, "n int, who string, day string"), versions, "who", "day", "since")
    assert found.columns == ["n", "who", "day", "version"]
    names = [(r[0], r[3] and r[3].name) for r in found.collect()]
    assert sorted(names, key=str) == sorted([(1, "one"), (2, "one"), (3, "one"), (4, "two"), (5, None), (6, None), (7, None), (8, "two"), (8, "two")], key=str)


def _settled_one_by_one(bills, payments):
    """Cent by cent in plain Python."""
    out, open_ = [], defaultdict(list)
    for c, i, total, due in sorted((b for b in bills if b[0] and (b[2] or 0) > 0), key=lambda b: (b[3] is None, b[3] or "", b[1])):
        open_[c].append([i, round(total * 100)])
    for c, i, amount, _ in sorted((p for p in payments if p[0] and (p[2] or 0) > 0), key=lambda p: (p[3] is None, p[3] or "", p[1])):
        left = round(amount * 100)
        while left and open_[c]:
            bill = open_[c][0]
            used = min(left, bill[1])
            left, bill[1] = left - used, bill[1] - used
            out.append((c, i, bill[0], used / 100, bill[1] / 100))
            if not bill[1]:
                open_[c].pop(0)
    return sorted(out)


@pytest.mark.parametrize("block", [100_000_000, 500])
def test_settlements(spark, monkeypatch, block):
    monkeypatch.setattr(parties, "CENTS_A_BLOCK", block)
    rng = random.Random(3)

    def rows(prefix, n):
        return [(rng.choice(["x", "x", "y", None]), f"{prefix}{i:03}", rng.choice([0.0, None, 5.0, 10.1, round(rng.random() * 90, 2)]),
                 rng.choice([None, "2025-01-01", f"2025-0{rng.randint(1, 9)}-03"])) for i in range(n)]

    bills, payments = rows("b", 80), rows("p", 60)
    found = parties.build_settlements(spark.createDataFrame(bills, "cliente_id string, id string, total double, data_vencimento string"),
                                      spark.createDataFrame(payments, "cliente_id string, id string, amount double, paid_at string"))
    assert sorted(map(tuple, found.collect())) == _settled_one_by_one(bills, payments)
