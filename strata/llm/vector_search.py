"""Nearest vectors by multi-index hashing.

A rotation learned from a sample turns each vector into 64 bits, one per direction, so that
vectors at a small angle differ in few bits. Codes are cut into substrings with an index each.
If two codes differ in r bits, one of their m substrings differs in r // m at most, so looking
up the buckets that near each substring retrieves every code within r bits. Those are ranked
by the cosine of the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.corpus import read_table

BITS = 64
PART_BITS = 8
NEIGHBOURS = 5
#: Vectors that the rotation and the radius are fitted on, and how many of them act as queries.
SAMPLE = 10_000
SAMPLE_QUERIES = 500
#: Share of the sample's true neighbours that lie within the radius.
COVERED = 0.98
ROTATION_STEPS = 30
#: Queries sent to every task at a time.
QUERIES_AT_ONCE = 20_000


@dataclass
class Codes:
    """How to code a vector, and the bits by which neighbours' codes differ at most."""

    planes: np.ndarray
    radius: int

    def of(self, vectors: np.ndarray) -> np.ndarray:
        return np.packbits(vectors @ self.planes > 0, axis=1, bitorder="little")


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def fit(sample: np.ndarray, k: int = NEIGHBOURS) -> Codes:
    """Rotate random directions until each bit splits the sample with as little rounding as can be."""
    random = np.random.default_rng(0)
    sample = _unit(sample)
    dims = sample.shape[1]
    blocks = []
    for _ in range(-(-BITS // dims)):
        turn = np.linalg.qr(random.standard_normal((dims, dims)))[0]
        for _ in range(ROTATION_STEPS):
            left, _, right = np.linalg.svd(sample.T @ np.sign(sample @ turn))
            turn = left @ right
        blocks.append(turn)
    codes = Codes(np.hstack(blocks)[:, :BITS], BITS)
    bits = codes.of(sample).view("<u8")[:, 0]
    queries = min(SAMPLE_QUERIES, len(sample))
    likeness = sample[:queries] @ sample.T
    np.fill_diagonal(likeness, -2)
    nearest = np.argsort(-likeness, axis=1)[:, :k]
    away = np.bitwise_count(bits[:queries, None] ^ bits[nearest])
    return Codes(codes.planes, int(np.quantile(away, COVERED, method="higher")))


class Index:
    """Vectors of one batch with a bucket list for each substring of their codes."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, codes: Codes):
        self.ids, self.vectors, self.norms = ids, vectors, np.linalg.norm(vectors, axis=1)
        parts = codes.of(vectors)
        self.codes = parts.view("<u8")[:, 0]
        self.order = np.argsort(parts, axis=0, kind="stable").T
        self.sizes = [np.bincount(part, minlength=2 ** PART_BITS) for part in parts.T]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Rows whose code differs in `radius` bits or fewer."""
        share, rest = divmod(radius, len(self.order))
        found = np.zeros(len(self.ids), bool)
        for part, (order, sizes) in enumerate(zip(self.order, self.sizes)):
            # Beyond the first rest + 1 substrings one bit less will do.
            near = np.bitwise_count(np.arange(2 ** PART_BITS, dtype=np.uint8) ^ code[part]) <= share - (part > rest)
            found[order[np.repeat(near, sizes)]] = True
        rows = np.flatnonzero(found)
        return rows[np.bitwise_count(self.codes[rows] ^ code.view("<u8")[0]) <= radius]

    def nearest(self, own_id: int, vector: np.ndarray, code: np.ndarray, radius: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and cosines of the k nearest found; the radius grows if it holds fewer."""
        while True:
            rows = self.within(code, radius)
            rows = rows[self.ids[rows] != own_id]
            if len(rows) >= k or radius >= BITS:
                break
            radius = min(BITS, radius + PART_BITS)
        # Row by row, so that copies of a vector get the same score to the last bit.
        score = (self.vectors[rows] * vector).sum(axis=1) / (self.norms[rows] * np.linalg.norm(vector))
        best = np.lexsort((self.ids[rows], -score))[:k]
        return self.ids[rows[best]], score[best]


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def _search(queries: Broadcast, codes: Codes, k: int):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        query_ids, vectors = queries.value
        query_codes = codes.of(vectors)
        best = pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        for batch in batches:
            if not len(batch):
                continue
            index = Index(batch["vec_id"].to_numpy(np.int64), _matrix(batch["embedding"]), codes)
            found = [best]
            for query_id, vector, code in zip(query_ids, vectors, query_codes):
                ids, scores = index.nearest(query_id, vector, code, codes.radius, k)
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids, "score": scores}))
            best = pd.concat(found[len(best) == 0:]).sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
            best = best.groupby("query_id").head(k)
        yield best.astype({"query_id": np.int64, "vec_id": np.int64})

    return search


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null or zero, and every component is a finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS) -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest found for each row where `is_query` holds.

    `vectors` has (vec_id, embedding). A row is never its own neighbour, ties go to the smaller
    vec_id. Vectors without a direction or an id take no part, nor do those whose length is not
    the commonest one. Rows that repeat a vec_id are one query but stand apart as neighbours. Queries pass over all rows in blocks; each task returns k rows a query.
    """
    spark = vectors.sparkSession
    good = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select("vec_id", "embedding")
    dims = good.groupBy(F.size("embedding").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    if dims is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    good = good.where(F.size("embedding") == dims["dims"])
    sample = good.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toPandas()
    codes = fit(_matrix(sample["embedding"]), k)
    queries = good.where(is_query).dropDuplicates(["vec_id"])
    blocks = -(-queries.count() // QUERIES_AT_ONCE)
    found = spark.createDataFrame([], "query_id long, vec_id long, score double")
    for block in range(blocks):
        own = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toPandas()
        if len(own):
            sent = spark.sparkContext.broadcast((own["vec_id"].to_numpy(), _matrix(own["embedding"])))
            found = found.unionAll(good.mapInPandas(_search(sent, codes, k), found.schema))
    by_likeness = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(by_likeness)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, among all others."""
    return nearest_vectors(read_table(spark, source_dir, "embeddings"), F.col("vec_id") % 50 == 0)
