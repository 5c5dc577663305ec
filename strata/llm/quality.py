"""Text quality by logistic regression on hashed words and word pairs.

The model is trained with follow-the-regularised-leader updates: each weight has its own
learning rate and stays zero until there is evidence against it. Shards of a bounded sample
train side by side and their weights are averaged. A text's score is the sparse dot product of
its hashed features with the weights.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.corpus import first_half, is_held_out, read_table

#: Labelled documents used for training, those with the smallest hash of their id.
SAMPLE = 20_000
SHARDS = 8
EPOCHS = 2
SLOTS = 2 ** 20
#: Step size, its smoothing, and the penalties on absolute and squared weights.
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.05, 0.1
#: Words and runs of marks are features alike.
TOKEN = re.compile(r"\w+|[^\w\s]+")
CACHED_WORDS = 400_000


class Features:
    """Slots of a text's tokens and neighbouring pairs of tokens."""

    def __init__(self):
        self.known: dict[str, int] = {}

    def slots(self, text: str | None) -> np.ndarray:
        tokens = TOKEN.findall(text.lower()) if text else []
        if len(self.known) > CACHED_WORDS:
            self.known = first_half(self.known)
        new = set(tokens).difference(self.known)
        self.known.update((t, zlib.crc32(t.encode("utf-8", "replace"))) for t in new)
        single = np.fromiter(map(self.known.__getitem__, tokens), np.uint64, len(tokens))
        pairs = single[:-1] * np.uint64(0x9E3779B97F4A7C15) + single[1:] * np.uint64(0xC2B2AE3D27D4EB4F)
        pairs[single[:-1] == single[1:]] = 0  # a word said twice is one feature, whichever word it is
        return np.concatenate([single % np.uint64(SLOTS), pairs >> np.uint64(44)]).astype(np.int64)


def _train(texts: list[str], labels: list[int]) -> np.ndarray:
    """Weights after EPOCHS passes; the last one is the intercept."""
    features = Features()
    rows = []
    for text in texts:
        slots, counts = np.unique(features.slots(text), return_counts=True)
        rows.append((np.append(slots, SLOTS), np.append(counts / np.sqrt(max(counts.sum(), 1)), 1.0)))
    z, n = np.zeros(SLOTS + 1), np.zeros(SLOTS + 1)

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) > L1, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(n)) / ALPHA + L2), 0.0)

    for _ in range(EPOCHS):
        for (slots, x), label in zip(rows, labels):
            w = weights(z[slots], n[slots])
            gradient = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - label) * x
            grown = n[slots] + gradient ** 2
            z[slots] += gradient - (np.sqrt(grown) - np.sqrt(n[slots])) / ALPHA * w
            n[slots] = grown
    return weights(z, n)


def fit(documents: DataFrame, labels: DataFrame) -> np.ndarray:
    """Weights from `documents` (doc_id, text) and `labels` (doc_id, quality 0 or 1).

    At most SAMPLE labels are used. Rows without an id or a label take no part.
    Without any label every text scores one half.
    """
    chosen = (labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", "quality").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(SAMPLE))
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def train(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values("order")
        return pd.DataFrame({"weights": [_train(list(shard["text"]), list(shard["quality"])).astype("<f4").tobytes()]})

    found = (sample.withColumn("order", F.xxhash64("doc_id", F.lit(7)))
             .groupBy(F.pmod("order", F.lit(SHARDS)).alias("shard")).applyInPandas(train, "weights binary").collect())
    if not found:
        return np.zeros(SLOTS + 1, "<f4")
    return np.mean([np.frombuffer(r.weights, "<f4") for r in found], axis=0)


def quality_score(weights: np.ndarray, spark: SparkSession):
    """A column function: text to the probability of label 1. A null text scores as an empty one."""
    shared = spark.sparkContext.broadcast(weights)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        features = Features()
        for texts in batches:
            sums = [shared.value[slots].sum(dtype=np.float64) / np.sqrt(max(len(slots), 1)) for slots in map(features.slots, texts)]
            yield pd.Series(1 / (1 + np.exp(-np.clip(np.array(sums, np.float64) + shared.value[SLOTS], -30, 30))))

    return score


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels of two thirds of them."""
    documents = read_table(spark, source_dir, "documents")
    learn = ~is_held_out(F.col("doc_id"))
    weights = fit(documents.where(learn), read_table(spark, source_dir, "labels").where(learn))
    scored = documents.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), quality_score(weights, spark)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
