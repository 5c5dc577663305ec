"""Restored words against the best of all readings, and held-out accuracy. Disguised words and labels are made up for the tests."""

from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from strata.llm import toxicity
from strata.llm.corpus import read_table
from tests.llm.odd_rows import no_documents, odd_documents

INSULTS = ["idiot", "loser", "moron", "stupid", "trash", "worthless", "pathetic"]


@pytest.fixture(scope="module")
def restorer(spark, sf001):
    return toxicity.Restorer(toxicity.count_characters(read_table(spark, sf001, "documents")))


def test_counts_equal_those_of_each_word():
    words = Counter({"aab": 2, "b.": 3, "...": 4})
    expected = Counter({"": 2 * 4 + 3 * 2 + 4 * 1, " ": 9})
    for word, n in [("aab", 2), ("b", 3), ("", 4)]:
        text = f" {word} "
        for end in range(2, len(text) + 1):
            expected.update({text[start:end]: n for start in range(max(0, end - toxicity.ORDER), end)})
    counts = toxicity._count(words)
    slots = Counter()
    for gram, n in expected.items():
        slots[toxicity._slot(gram) if gram else 0] += n
    assert {i: n for i, n in enumerate(counts) if n} == slots


@pytest.mark.parametrize("word", ["1d1ot", "l00ser", "tr@sh", "m.r", "11"])
def test_decoding_finds_the_best_reading(restorer, word):
    choices = []
    for before, c in zip(" " + word, word):
        drop = [("", toxicity.REPEATED)] if c == before else [] if c.isalnum() else [("", toxicity.PARTED)]
        choices.append([(c, 0.0), *((x, toxicity.SWAPPED) for x in toxicity.LOOKS.get(c, "")), *drop])

    def score(path) -> float:
        text = " " + "".join(c for c, _ in path) + " "
        return sum(cost for _, cost in path) + sum(
            restorer._chance(text[max(0, i - toxicity.ORDER + 1):i], text[i]) for i in range(1, len(text)))

    best = max(product(*choices), key=score)
    assert restorer.decode(word) == ("".join(c for c, _ in best),)


def test_disguises(restorer):
    for plain in ["idiot", "loser", "moron"]:
        leet = plain.translate(str.maketrans("oies", "013$"))
        for disguised in [leet, " ".join(plain), ".".join(plain), plain.replace("o", "oooo"), plain.upper().lower() + "!!"]:
            assert restorer.restore(disguised) == (plain,), disguised
    assert restorer.restore("2024-01-31") == ("2024-01-31",)
    assert restorer.restore("***") == ()


def test_held_out_documents(spark, sf001, restorer):
    found = toxicity.document_toxicity(spark, sf001)
    labelled = found.join(read_table(spark, sf001, "labels"), "doc_id").toPandas()
    held_out = labelled[labelled["held_out"]]
    assert (held_out["predicted"] == held_out["toxic"]).mean() > 0.95
    assert labelled[labelled["toxic"] == 0]["predicted"].mean() < 0.01
    assert found.count() == read_table(spark, sf001, "documents").count()


def test_disguised_documents_score_like_plain_ones(spark, sf001, restorer):
    docs, labels = read_table(spark, sf001, "documents"), read_table(spark, sf001, "labels")
    lexicon = toxicity.Lexicon(restorer, *toxicity.fit(docs, labels, restorer))
    text = "The report of the day was with a {} and a {} of the {}."
    clean = lexicon.score(text.format("hat", "man", "house"))
    assert clean < 0
    for a, b, c in zip(INSULTS, INSULTS[1:], INSULTS[2:]):
        plain = lexicon.score(text.format(a, b, c))
        assert plain > clean + 2
        assert lexicon.score(text.format(a.replace("o", "0").replace("t", "7"), " ".join(b), c.replace("a", "aaa").replace("i", "1"))) == pytest.approx(plain)


def test_odd_rows(spark):
    docs = odd_documents(spark)
    restorer = toxicity.Restorer(toxicity.count_characters(docs))
    labels = spark.createDataFrame([(1, 0), (5, 0), (7, 1), (2, 1), (None, 1), (3, None)], "doc_id long, toxic int")
    for some in (labels, labels.limit(0), labels.where("toxic = 1")):
        lexicon = toxicity.Lexicon(restorer, *toxicity.fit(docs, some, restorer))
        scores = [r[0] for r in docs.select(toxicity.toxicity(lexicon, spark)("text")).collect()]
        assert len(scores) == 9 and all(0 <= s <= 1 for s in scores) and scores[0] == scores[5] and scores[1] == scores[2]
    none = toxicity.Restorer(toxicity.count_characters(no_documents(spark)))
    assert none.restore("1d10t") and toxicity.fit(no_documents(spark), labels, none)[0] == {}
    assert no_documents(spark).select(toxicity.toxicity(lexicon, spark)(F.col("text"))).count() == 0
