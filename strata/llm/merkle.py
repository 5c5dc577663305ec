"""Merkle trees over a dataset: one root for all records, and a short proof for each of them.

Every record is a leaf. The leaves of a part of the dataset (for documents, a language) are joined
WIDTH at a time, in order, until one node remains: the part's root. The parts' roots are joined in
the same way to the root of the dataset. Whoever knows that root can check a single record with the
siblings on its way up, without the other records.

Trees are stored in blocks, each an aligned subtree of LEVELS levels in van Emde Boas order: its upper
half, then the subtrees below, each stored in the same way. A node's address follows from its level
and place by arithmetic, and a walk up meets few memory pages at any page size. The roots of the blocks
are the leaves of the next round of blocks, so no task ever holds more than one block.
"""

from __future__ import annotations

from hashlib import sha256
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.corpus import read_table, written
from strata.operators.relate import global_sequence, null_safe_join

#: Nodes joined to one, as a power of two, and the levels that a block climbs.
BITS, LEVELS = 3, 4
WIDTH, BLOCK = 1 << BITS, 1 << BITS * LEVELS
PATH = "array<struct<left: string, right: string>>"


# --- van Emde Boas order --------------------------------------------------------------------------

def subtree_size(height: int) -> int:
    """Nodes of a full subtree of `height` levels."""
    return ((1 << BITS * height) - 1) // (WIDTH - 1)


def address(depth: int, place: np.ndarray, height: int) -> np.ndarray:
    """Where the nodes `place` of level `depth` (0 is the root) lie in a subtree of `height` levels."""
    if height == 1:
        return place
    upper = height // 2
    if depth < upper:
        return address(depth, place, upper)
    lower, below = height - upper, BITS * (depth - upper)
    return (subtree_size(upper) + (place >> below) * subtree_size(lower)
            + address(depth - upper, place & ((1 << below) - 1), lower))


def _store(leaves: list[bytes], levels: int) -> bytes:
    """A block's digests, from its leaves up to its root, which lies first."""
    nodes = np.zeros((subtree_size(levels + 1), 32), np.uint8)
    for depth in range(levels, -1, -1):
        nodes[address(depth, np.arange(len(leaves)), levels + 1)] = np.frombuffer(b"".join(leaves), np.uint8).reshape(-1, 32)
        if depth:
            leaves = [sha256(b"".join(leaves[i:i + WIDTH]).hex().encode()).digest() for i in range(0, len(leaves), WIDTH)]
    return nodes.tobytes()


def _siblings(stored: bytes, leaves: int, levels: int) -> list[list[tuple[str, str]]]:
    """Per level from the leaves up, what stands left and right of each node in its run."""
    nodes = np.frombuffer(stored, np.uint8).reshape(-1, 32)
    found = []
    for depth in range(levels, 0, -1):
        text = nodes[address(depth, np.arange(leaves), levels + 1)].tobytes().hex()
        runs = [text[i:i + 64 * WIDTH] for i in range(0, len(text), 64 * WIDTH)]
        found.append([(runs[i >> BITS][:64 * (i % WIDTH)], runs[i >> BITS][64 * (i % WIDTH) + 64:]) for i in range(leaves)])
        leaves = -(-leaves // WIDTH)
    return found


# --- blocks on Spark --------------------------------------------------------------------------------

def _stored_block(nodes: pa.Table) -> pa.Table:
    nodes = nodes.sort_by("place")
    tree, block, size = (nodes[c][0].as_py() for c in ("tree", "block", "size"))
    levels = sum(size > 1 << BITS * i for i in range(LEVELS))
    return pa.table({"tree": [tree], "block": [block], "size": [size], "levels": pa.array([levels], pa.int32()),
                     "nodes": [_store(nodes["digest"].to_pylist(), levels)]})


def _build(nodes: DataFrame) -> list[DataFrame]:
    """The rounds of blocks over `nodes` (tree, place, size of the tree, digest)."""
    rounds = []
    while True:
        blocks = (nodes.select("tree", F.shiftright("place", BITS * LEVELS).alias("block"), "place", "size", "digest")
                  .groupBy("tree", "block").applyInArrow(_stored_block, "tree long, block long, size long, levels int, nodes binary"))
        rounds.append(written(blocks, "merkle-blocks"))
        nodes = rounds[-1].where(F.col("size") > BLOCK).select(
            "tree", F.col("block").alias("place"), F.ceil(F.col("size") / BLOCK).alias("size"), _root().alias("digest"))
        if nodes.isEmpty():
            return rounds


def _root() -> Column:
    return F.substring("nodes", 1, 32)


def _roots(rounds: list[DataFrame]) -> DataFrame:
    """The root of every tree: that of its only block in the last round that it takes part in."""
    tops = [r.where(F.col("size") <= BLOCK).select("tree", F.lower(F.hex(_root())).alias("root")) for r in rounds]
    found = tops[0]
    for top in tops[1:]:
        found = found.unionAll(top)
    return found


def _with_path(nodes: pa.Table, block: pa.Table) -> pa.Table:
    """The way from each node to the root: the siblings in its block, then those of the block."""
    number, size, levels = (block[c][0].as_py() for c in ("block", "size", "levels"))
    above = [(s["left"], s["right"]) for s in block["path"][0].as_py()]
    found = _siblings(block["nodes"][0].as_py(), min(size - number * BLOCK, BLOCK), levels)
    places = [p - number * BLOCK for p in nodes["place"].to_pylist()]
    steps = [s for p in places for s in [*(level[p >> BITS * i] for i, level in enumerate(found)), *above]]
    left, right = zip(*steps) if steps else ((), ())
    values = pa.StructArray.from_arrays([pa.array(left, pa.string()), pa.array(right, pa.string())], ["left", "right"])
    ends = np.arange(len(places) + 1, dtype=np.int32) * (levels + len(above))
    return nodes.drop_columns(["block"]).append_column("path", pa.ListArray.from_arrays(pa.array(ends), values))


def _climb(nodes: DataFrame, blocks: DataFrame) -> DataFrame:
    """`nodes` (tree, place, ...) with their path, from `blocks` that know their own."""
    placed = nodes.withColumn("block", F.shiftright("place", BITS * LEVELS))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema), f"path {PATH}"])
    return placed.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block")).applyInArrow(_with_path, schema)


def _paths(nodes: DataFrame, rounds: list[DataFrame], above: DataFrame) -> DataFrame:
    """`nodes` with their path to the root of the dataset, where `above` holds that of each tree's root."""
    known = None
    for blocks in reversed(rounds):
        paths = blocks.where(F.col("size") <= BLOCK).select("tree", "block").join(above, "tree")
        if known is not None:
            inner = blocks.where(F.col("size") > BLOCK).select("tree", F.col("block").alias("place"))
            paths = paths.unionByName(_climb(inner, known).withColumnRenamed("place", "block"))
        known = blocks.join(paths, ["tree", "block"])
    return _climb(nodes, known)


def prove(rows: DataFrame, part: str, order: str, leaf: str) -> DataFrame:
    """Each of `rows` with the roots above it and its proof.

    `part` and `order` name the columns that part and order the leaves (nulls first, text by bytes),
    `leaf` the record's digest as hexadecimal text. Rows equal in all three are alike, so any order of
    them gives the same roots. Returns the struct `row`, and `subroot`, `root` and `path`: per level the
    siblings to the left and right. No rows give no proofs.
    """
    flat = rows.select(F.struct("*").alias("row"), F.col(part).alias("part"), F.col(order).alias("key"), F.unhex(leaf).alias("digest"))
    numbered = global_sequence(flat, [F.col(c).asc_nulls_first() for c in ("part", "key")], "number")
    parts = numbered.groupBy("part").agg(F.min("number").alias("first"), F.count("*").alias("size"))
    parts = written(global_sequence(parts, [F.col("first").asc()], "tree"), "merkle-parts")
    leaves = null_safe_join(numbered, parts, ["part"]).select(
        "tree", (F.col("number") - F.col("first")).alias("place"), "size", "digest", "row")
    rounds = _build(leaves.drop("row"))
    subroots = _roots(rounds).withColumnRenamed("root", "subroot")
    tops = subroots.select(F.lit(0).cast("long").alias("tree"), (F.col("tree") - 1).alias("place"),
                           F.lit(parts.count()).cast("long").alias("size"), F.unhex("subroot").alias("digest"))
    upper = _build(tops)
    start = rows.sparkSession.range(1).select(F.col("id").alias("tree"), F.array().cast(PATH).alias("path"))
    above = _paths(tops.select("tree", "place"), upper, start).select((F.col("place") + 1).alias("tree"), "path")
    roots = subroots.crossJoin(F.broadcast(_roots(upper).select("root")))
    return _paths(leaves.select("tree", "place", "row"), rounds, above).join(roots, "tree").select("row", "subroot", "root", "path")


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to with its siblings; it is the dataset's own only if the leaf is."""
    return F.aggregate(path, leaf, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


# --- documents ----------------------------------------------------------------------------------------

def record_digest(*fields: str | Column) -> Column:
    """SHA-256 of the fields, each as its length in bytes and its value, so that no two records share a text."""
    values = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values)), 256)


def document_proofs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Proof of every document, checked against a copy of the table in which a third of the texts were changed."""
    lowered = F.translate("text", ascii_uppercase, ascii_lowercase)
    changed = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    rows = read_table(spark, source_dir, "documents").select(
        "doc_id", "lang", record_digest("doc_id", "source", "lang", "n_chars", "text").alias("leaf"),
        F.when(changed, record_digest("doc_id", "source", "lang", "n_chars", lowered)).alias("seen"))
    proof = F.array_join(F.transform("path", lambda s: F.concat(s["left"], s["right"])), "")
    return prove(rows, "lang", "doc_id", "leaf").select(
        "row.doc_id", "row.leaf", "subroot", "root", F.sha2(proof, 256).alias("proof_sha256"),
        folded(F.coalesce("row.seen", "row.leaf"), F.col("path")).alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
