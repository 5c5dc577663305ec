"""Near-duplicate documents by SimHash, linked through vantage-point trees.

Fingerprints are compared by the number of differing bits, which is a metric: two that lie
within r of each other lie at distances from any third, the vantage point, that differ by r
at most. A tree of vantage points deals the distinct fingerprints out to shards, each is also
sent to the shards across a boundary that lies within reach, and tasks go on splitting
their shard in the same way until few enough are left to compare directly.

Distances over all 64 bits crowd around 32, where a boundary cuts off little. The bits are
therefore taken in parts with a tree each: two fingerprints within d bits are within
d // parts bits on one part at least, and every pair found is checked on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.corpus import read_table, written
from strata.operators.graph import linked_components

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
PARTS = 3
#: Fingerprints that a shard holds on average, and that a task compares without splitting.
SHARD_SIZE = 2 ** 15
LEAF_SIZE = 512
#: Fingerprints that the top of the trees is fitted on. It only balances the shards.
TREE_SAMPLE = 2 ** 14
SEED = 42


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles as a signed 64-bit number; 0 if it has no word."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles, count = [b" ".join(words)], 1
    else:
        count = len(words) - shingle_words + 1
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8", count)
    ones = np.zeros(64, np.int64)
    for i in range(0, count, 4096):
        bits = np.unpackbits(hashes[i:i + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Every row of `docs` with the fingerprint `fp` in place of its text."""

    @F.pandas_udf("long")
    def of_texts(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(text, shingle_words) for text in texts], dtype=np.int64)

    return docs.withColumn("fp", of_texts("text")).drop("text")


def _masks(parts: int) -> list[np.uint64]:
    edges = [64 * i // parts for i in range(parts + 1)]
    return [np.uint64((1 << b) - (1 << a)) for a, b in zip(edges, edges[1:])]


def _distance(prints: np.ndarray, vantage: np.uint64, mask: np.uint64) -> np.ndarray:
    return np.bitwise_count((prints ^ vantage) & mask)


def _plant(sample: np.ndarray, levels: int, mask: np.uint64) -> list[tuple[np.uint64, int]]:
    """The top of a tree as (vantage point, radius) per node; node i has children 2i+1 and 2i+2."""
    nodes, members = [], [sample]
    for i in range(2 ** levels - 1):
        own = members[i] if len(members[i]) else sample
        vantage = own[len(own) // 2]
        away = _distance(own, vantage, mask)
        radius = int(np.median(away))
        if (away <= radius).mean() > 0.75 and radius:
            radius -= 1
        nodes.append((vantage, radius))
        members += [own[away <= radius], own[away > radius]]
    return nodes


def _deal(prints: np.ndarray, nodes: list, mask: np.uint64, reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Leaves that each fingerprint reaches, and whether the leaf is its own."""
    row, at, own = np.arange(len(prints)), np.zeros(len(prints), np.int64), np.ones(len(prints), bool)
    first = 0
    while first < len(nodes):
        vantages = np.array([v for v, _ in nodes], np.uint64)[at]
        radii = np.array([r for _, r in nodes])[at]
        away = np.bitwise_count((prints[row] ^ vantages) & mask).astype(np.int64)
        inside, outside = away <= radii + reach, away > radii - reach
        row = np.concatenate([row[inside], row[outside]])
        own = np.concatenate([(own & (away <= radii))[inside], (own & (away > radii))[outside]])
        at = np.concatenate([2 * at[inside] + 1, 2 * at[outside] + 2])
        first = 2 * first + 1
    return row, at, own


def _forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As few links as connect the same fingerprints: one from each to the first of its group."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[:len(a)], ends[len(a):]
    label = np.arange(len(nodes))
    while True:
        x, y = label[a], label[b]
        if (x == y).all():
            break
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label != label[label]).any():
            label = label[label]
    moved = label != np.arange(len(nodes))
    return nodes[moved], nodes[label[moved]]


class _Links:
    """Links found so far. Whenever many have gathered, only a forest of them stays."""

    def __init__(self):
        self.a, self.b, self.fresh = [], [], 0

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        self.a.append(a)
        self.b.append(b)
        self.fresh += len(a)
        if self.fresh > 2_000_000:
            self.forest()

    def forest(self) -> tuple[np.ndarray, np.ndarray]:
        a, b = _forest(np.concatenate(self.a), np.concatenate(self.b)) if self.a else (np.zeros(0, np.uint64),) * 2
        self.a, self.b, self.fresh = [a], [b], 0
        return a, b


def _search(points: np.ndarray, queries: np.ndarray, mask: np.uint64, reach: int, distance: int, links: _Links) -> None:
    """Add every pair of a point and a query within `distance` bits."""
    if not len(points) or not len(queries):
        return
    if len(points) > LEAF_SIZE:
        vantage = points[len(points) // 2]
        away = _distance(points, vantage, mask)
        radius = int(np.median(away))
        if (away <= radius).mean() > 0.75 and radius:
            radius -= 1
        inside = away <= radius
        if not inside.all():
            across = _distance(queries, vantage, mask).astype(np.int64)
            _search(points[inside], queries[across <= radius + reach], mask, reach, distance, links)
            _search(points[~inside], queries[across > radius - reach], mask, reach, distance, links)
            return
    for i in range(0, len(points), LEAF_SIZE):
        some = points[i:i + LEAF_SIZE]
        for j in range(0, len(queries), LEAF_SIZE):
            near = np.flatnonzero(np.bitwise_count(queries[j:j + LEAF_SIZE, None] ^ some) <= distance)
            q, p = queries[j + near // len(some)], some[near % len(some)]
            links.add(q[q > p], p[q > p])


def near_links(prints: DataFrame, max_distance: int = MAX_DISTANCE, parts: int = PARTS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints `fp` within `max_distance` bits.

    Every such pair is found. A task returns a spanning forest of its pairs, never the pairs
    of a large group.
    """
    levels = max(0, int(np.ceil(np.log2(max(prints.count(), 1) / SHARD_SIZE))))
    sample = prints.orderBy(F.xxhash64("fp"), "fp").limit(TREE_SAMPLE).toPandas()["fp"].to_numpy(np.int64).view(np.uint64)
    reach, masks = max_distance // parts, _masks(parts)
    trees = [_plant(sample, levels, mask) if len(sample) else [] for mask in masks]

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own_prints = batch["fp"].to_numpy(np.int64).view(np.uint64)
            for part, (nodes, mask) in enumerate(zip(trees, masks)):
                row, leaf, own = _deal(own_prints, nodes, mask, reach)
                yield pd.DataFrame({"part": part, "leaf": leaf, "fp": own_prints[row].view(np.int64), "own": own})

    def search(shard: pd.DataFrame) -> pd.DataFrame:
        queries = shard["fp"].to_numpy(np.int64).view(np.uint64)
        links = _Links()
        _search(queries[shard["own"].to_numpy()], queries, masks[shard["part"].iloc[0]], reach, max_distance, links)
        a, b = links.forest()
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return (prints.select("fp").mapInPandas(deal, "part int, leaf long, fp long, own boolean")
            .groupBy("part", "leaf").applyInPandas(search, "a long, b long"))


def _components(prints: DataFrame, member: Column, max_distance: int) -> DataFrame:
    """(fp, component, first) for every distinct fingerprint; first is the smallest `member` among its rows."""
    distinct = written(prints.groupBy("fp").agg(F.min(member).alias("first")), "distinct-fingerprints")
    linked = linked_components(near_links(distinct, max_distance))
    return distinct.join(linked.withColumnRenamed("node", "fp"), "fp", "left").withColumn(
        "component", F.coalesce("component", "fp"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """(doc_id, fp, component_id) for every row of `docs` (doc_id, text).

    component_id is the smallest doc_id that can be reached over links between fingerprints
    that differ in `max_distance` bits or fewer. Texts without a word (null, empty or blank)
    share the fingerprint 0. Rows without a doc_id link others like any row; component_id is
    null if no row of the component has one. Repeated rows get equal results.
    """
    prints = written(fingerprints(docs.select("doc_id", "text"), shingle_words), "fingerprints")
    grouped = _components(prints, F.col("doc_id"), max_distance)
    smallest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    return prints.join(grouped.join(smallest, "component").select("fp", "component_id"), "fp").select(
        "doc_id", "fp", "component_id")


def document_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, source_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One row of each group of near duplicates: one with the smallest id, or any if none has an id."""
    # Ids can be missing or repeated, so rows are told apart by a key that is written with them.
    rows = written(docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("key")), "keyed-documents")
    prints = written(fingerprints(rows.select("row.doc_id", "row.text", "key")), "fingerprints")
    grouped = _components(prints, F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "key"), MAX_DISTANCE)
    kept = grouped.groupBy("component").agg(F.min("first").alias("first"))
    return rows.join(kept.select("first.key"), "key", "left_semi").select("row.*")
