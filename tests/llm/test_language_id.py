"""Language identification: accuracy on held-out documents, a proper distribution, odd rows."""

import numpy as np
import pandas as pd
import pytest

from strata.llm import language_id
from strata.llm.corpus import read_table
from tests.llm.odd_rows import no_documents, odd_documents


def test_held_out_accuracy(spark, sf001):
    found = language_id.document_languages(spark, sf001).join(read_table(spark, sf001, "documents"), "doc_id").toPandas()
    held_out = found[found["held_out"]]
    assert len(held_out) > 200
    assert (held_out["lang"] == held_out["lang_pred"]).mean() > 0.98
    assert found["rejected"].mean() < 0.01 and found["score"].between(0, 1).all()


def test_probabilities_of_the_next_letter_add_up():
    words = ["abba", "abab", "baba", "aab", "b"]
    model = language_id.KneserNey(words, np.array([3, 2, 1, 1, 4]))

    def likelihood(word):
        return float(np.exp(model.log_likelihood(language_id._ngrams([word]), 1)[0]))

    # Every word over the two known letters up to length 12; longer ones hold what is left.
    total, layer = 0.0, [""]
    for _ in range(12):
        layer = [w + c for w in layer for c in "ab"]
        total += sum(likelihood(w) for w in layer[:4096])
    assert 0.8 < total <= 1.0


def test_odd_rows(spark):
    docs = odd_documents(spark)
    model = language_id.fit(docs)
    got = docs.select("doc_id", language_id.identify(model, spark)("text").alias("p")).select("doc_id", "p.*").collect()
    assert {r.doc_id for r in got if r.language == "und"} == {2, 3, 4, 6}
    assert all(r.rejected and r.score == 0 for r in got if r.language == "und")
    kept = language_id.keep_identified(spark, docs, "")
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} >= {1, 5, 7}


def test_without_labelled_texts(spark):
    none = language_id.fit(no_documents(spark))
    got = odd_documents(spark).select("doc_id", language_id.identify(none, spark)("text").alias("p")).select("doc_id", "p.*").collect()
    assert {(r.language, r.score) for r in got} == {("und", 0.0)}
    assert {r.doc_id for r in got if r.rejected} == {2, 3, 4, 6}
    assert language_id.keep_identified(spark, no_documents(spark), "").count() == 0


@pytest.mark.parametrize("unseen", ["de", "es", "fr"])
@pytest.mark.parametrize("wrong_labels", [0, 3])
def test_texts_in_an_unseen_language_are_rejected(spark, sf001, unseen, wrong_labels):
    documents = read_table(spark, sf001, "documents").where("length(text) >= 200").toPandas().sort_values("doc_id")
    known, foreign = documents[documents["lang"] != unseen], documents[documents["lang"] == unseen]
    learned, held_out = known[::2], known[1::2]
    words = {lang: pd.Series(" ".join(texts).lower()).str.findall(language_id.WORD).explode().value_counts()
             for lang, texts in learned[::2]["text"].groupby(learned["lang"])}
    model = language_id.LanguageModel({lang: (list(n.index), n.to_numpy()) for lang, n in words.items()})
    # Some texts of the unseen language are labelled as English on purpose.
    calibration = pd.concat([learned[1::2], foreign[:wrong_labels].assign(lang="en")])
    model.calibrate(list(calibration["text"]), list(calibration["lang"]))
    assert model.predict(list(foreign["text"]))["rejected"].mean() > 0.95
    assert model.predict(list(held_out["text"]))["rejected"].mean() < 0.01


def test_few_labelled_texts_still_reject_other_scripts():
    words = "the cat sat on the mat and looked at the big dog that ran over a field".split()
    model = language_id.LanguageModel({"en": (words, np.ones(len(words)))})
    model.calibrate(["the dog sat on the mat"], ["en"])
    assert list(model.predict(["the big cat ran at the dog", "Быстрая лиса прыгает через ленивую собаку"])["rejected"]) == [False, True]
