"""Chains and hierarchies far longer than any table of the test data holds."""

import random

from strata.operators.graph import connected_components, descend_from_roots


def test_a_chain_of_300_persons_is_one_component(spark):
    order = list(range(300))
    random.Random(3).shuffle(order)
    rows = [(f"p{order[i]:03}", f"k{i}") for i in range(300)] + [(f"p{order[i + 1]:03}", f"k{i}") for i in range(299)]
    rows += [("solo", None), ("q1", "x"), ("q2", "x"), (None, "x")]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(rows, "node string, key string")).collect()}
    assert got == {f"p{i:03}": "p000" for i in range(300)} | {"solo": "solo", "q1": "q1", "q2": "q1"}


def test_hierarchies_of_any_depth_and_cycles(spark):
    deep = 1100
    rows = [(f"n{i}", f"n{i - 1}" if i else None) for i in range(deep)]
    rows += [("a", "b"), ("b", "c"), ("c", "a"), ("into", "a"), ("below", "into"), ("self", "self"), ("stray", "gone")]
    got = {r.id: r for r in descend_from_roots(spark.createDataFrame(rows, "id string, parent string")).collect()}
    last = got[f"n{deep - 1}"]
    assert (last.root_id, last.depth, last.path.count(" > "), last.cycle) == ("n0", deep - 1, deep - 1, False)
    assert {i for i, r in got.items() if r.cycle} == {"a", "b", "c", "into", "below", "self"}
    assert got["a"].root_id is None and got["a"].path is None
    assert (got["stray"].root_id, got["stray"].depth) == ("stray", 0)
