"""Connected components and parent-pointer walks as iterated joins.

Both repeat a fixed set of DataFrame joins until nothing changes, and the number of repeats
grows with the logarithm of the longest chain. Each round is written to the session's
checkpoint folder: plans stay small, and a lost executor recomputes from the last round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import materialised


def _digest(df: DataFrame) -> tuple:
    """Row count and an order-independent hash of a table."""
    return tuple(df.agg(F.count("*"), F.bit_xor(F.xxhash64(*df.columns))).first())


def linked_components(links: DataFrame) -> DataFrame:
    """Smallest node of the component of every linked node, from links (a, b).

    Each round first points the larger neighbours of a node at its smallest neighbour, then
    does the same with its smaller ones, until every component is a star around its smallest
    node. Returns (node, component) for all nodes with a link to another node, the smallest
    one included.
    """
    stars = materialised(links.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct())
    before, now = None, _digest(stars)
    while now != before:
        both = stars.select(F.col("hi").alias("node"), F.col("lo").alias("other")).unionAll(
            stars.select(F.col("lo").alias("node"), F.col("hi").alias("other")))
        lowest = both.groupBy("node").agg(F.least("node", F.min("other")).alias("low"))
        large = (both.join(lowest, "node").where(F.col("other") > F.col("node"))
                 .select(F.col("other").alias("hi"), F.col("low").alias("lo")).distinct())
        lowest = large.groupBy("hi").agg(F.min("lo").alias("low"))
        small = large.join(lowest, "hi").select(
            F.when(F.col("lo") == F.col("low"), F.col("hi")).otherwise(F.col("lo")).alias("hi"), F.col("low").alias("lo"))
        stars = materialised(small.distinct())
        before, now = now, _digest(stars)
    return stars.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionAll(
        stars.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct())


def connected_components(members: DataFrame) -> DataFrame:
    """Components of the bipartite graph node - key given as rows (node, key).

    Two nodes are connected when they share a key, transitively. Returns (node, component)
    where component is the smallest node of its component. Each key first becomes a star
    around its smallest node (a grouped min, partially aggregated, so a key shared by a third
    of all nodes costs no more than any other).
    """
    members = members.where(F.col("node").isNotNull())
    keyed = members.where(F.col("key").isNotNull())
    centres = keyed.groupBy("key").agg(F.min("node").alias("b"))
    links = keyed.join(centres, "key").select(F.col("node").alias("a"), "b")
    return (members.select("node").distinct().join(linked_components(links), "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))


def descend_from_roots(nodes: DataFrame) -> DataFrame:
    """Root, depth and path of every node of a parent-pointer forest.

    `nodes` has (id, parent) with one row per id. A root is a node whose parent is NULL or
    not an id. Every node holds the stretch of ancestors walked so far. Each round puts the
    stretch of the next ancestor before it, so stretches double, and a hierarchy of d levels
    takes about log2(d) rounds. A stretch that holds an id twice lies on a cycle or leads
    into one: its node gets cycle true and NULL root, depth and path. Returns (id, root_id,
    depth, path, cycle); path runs from the root down, joined by ' > '.
    """
    known = nodes.select(F.col("id").alias("parent"), F.lit(True).alias("known"))
    walked = materialised(nodes.join(known, "parent", "left").select(
        "id", F.when(F.col("known"), F.col("parent")).alias("next"), F.array("id").alias("path"),
        F.lit(False).alias("cycle")))
    while not walked.where("next is not null").isEmpty():
        above = walked.select(F.col("id").alias("next"), F.col("next").alias("then"), F.col("path").alias("upper"),
                              F.col("cycle").alias("upper_cycle"))
        longer = F.when(F.col("upper").isNull(), F.col("path")).otherwise(F.concat("upper", "path"))
        walked = materialised(
            walked.join(above, "next", "left").withColumn("path", longer)
            .withColumn("cycle", F.col("cycle") | F.coalesce("upper_cycle", F.lit(False))
                        | (F.size(F.array_distinct("path")) < F.size("path")))
            .select("id", F.when(~F.col("cycle"), F.col("then")).alias("next"),
                    F.when(F.col("cycle"), F.array("id")).otherwise(F.col("path")).alias("path"), "cycle"))
    rooted = ~F.col("cycle")
    return walked.select(
        "id", F.when(rooted, F.col("path")[0]).alias("root_id"), F.when(rooted, F.size("path") - 1).alias("depth"),
        F.when(rooted, F.array_join("path", " > ")).alias("path"), "cycle")
