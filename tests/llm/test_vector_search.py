"""Nearest vectors against brute force, with ties, copies and vectors without a direction."""

import numpy as np
from pyspark.sql import functions as F

from strata.llm.vector_search import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, score string"


def test_recall_and_ties(spark):
    chance = np.random.default_rng(3)
    vectors = chance.standard_normal((1500, 24)).astype(np.float32)
    vectors[700:760] = vectors[100]  # one group of copies
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    rows += [(9000, None, ""), (9050, [0.0] * 24, ""), (9100, [float("nan")] * 24, ""), (9150, [1.0, None] * 12, ""), (9200, [1.0], "")]
    got = nearest_vectors(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 50 == 0).toPandas()
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    hits = 0
    for query, own in got.groupby("query_id"):
        own = own.sort_values("rank")
        likeness = unit @ unit[query]
        likeness[query] = -2
        assert list(own["rank"]) == [1, 2, 3, 4, 5] and np.allclose(own["score"], likeness[own["vec_id"]], atol=1e-12)
        hits += len(set(own["vec_id"]) & set(np.argsort(-likeness, kind="stable")[:5]))
    assert got["query_id"].nunique() == 30 and hits >= 0.9 * 150
    assert list(got[got["query_id"] == 100].sort_values("rank")["vec_id"]) == [700, 701, 702, 703, 704]


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0], ""), (1, [0.0, 1.0], "")], SCHEMA)
    assert [(r.query_id, r.vec_id) for r in nearest_vectors(few, F.col("vec_id") == 0).collect()] == [(0, 1)]
    assert nearest_vectors(few.limit(0), F.lit(True)).count() == 0
