"""The quality classifier on held-out labels and odd rows."""

from strata.llm import quality
from strata.llm.corpus import read_table
from tests.llm.odd_rows import no_documents, odd_documents


def test_held_out_ranking(spark, sf001):
    found = quality.document_quality(spark, sf001).join(read_table(spark, sf001, "labels"), "doc_id").where("held_out").toPandas()
    good, bad = (found[found["quality"] == q]["score"].to_numpy() for q in (1, 0))
    assert len(good) > 50 and len(bad) > 5
    assert (good[:, None] > bad).mean() > 0.9


def test_odd_rows(spark):
    labels = spark.createDataFrame([(1, 1), (6, 0), (2, 1), (None, 1), (7, None)], "doc_id long, quality int")
    weights = quality.fit(odd_documents(spark), labels)
    scores = [r[0] for r in odd_documents(spark).select(quality.quality_score(weights, spark)("text")).collect()]
    assert len(scores) == 9 and all(0 <= s <= 1 for s in scores) and scores[0] > scores[7]
    unlearned = quality.fit(no_documents(spark), labels)
    assert {r[0] for r in odd_documents(spark).select(quality.quality_score(unlearned, spark)("text")).collect()} == {0.5}
    assert no_documents(spark).select(quality.quality_score(unlearned, spark)("text")).count() == 0
