"""Piece ids must be those of the SentencePiece library, and decoding must restore the text."""

import os
import random
import time
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from strata.llm import sentencepiece_codec as codec
from tests.llm.odd_rows import no_documents, odd_documents


@pytest.fixture(scope="module")
def model():
    return codec.PieceModel(os.path.join(os.environ["TOKENIZER_DIR"], codec.MODEL_FILE))


@pytest.mark.parametrize("common", [0, 40])
def test_equals_the_library_and_restores(spark, model, monkeypatch, common):
    monkeypatch.setattr(codec, "COMMON_UNITS", common)
    chance = random.Random(5)
    letters = "aaabcdeeeinorst  \n\t.,é漢字語ß\U0001f600日本0123"
    texts = ["", " ", "  two  spaces ", "a" * 200, "漢字" * 100, "x▁y", "tab\tand\r\nlines"]
    texts += ["".join(chance.choices(letters, k=chance.randint(1, 300))) for _ in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    rows = codec.encode(docs, model).select("row.text", "ids", codec.decode(F.col("ids"), model).alias("back")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r.ids == model.library.encode(r.text)
        assert r.back == r.text.replace("▁", " ")


def test_odd_rows(spark):
    docs = odd_documents(spark)
    got = codec.encode_documents(spark, docs, "")
    assert got.count() == docs.count() and got.where("not restored").count() == 0
    assert {r.doc_id for r in got.where("n_tokens = 0").collect()} == {2, 3}
    assert codec.encode_documents(spark, no_documents(spark), "").count() == 0


def test_texts_are_not_shuffled(spark, model, monkeypatch):
    """Rare units are encoded where their text is read, so the disk needed does not grow with the texts."""
    monkeypatch.setattr(codec, "COMMON_UNITS", 0)
    encoded = codec.encode(spark.createDataFrame([("a rare wordling",), (None,)], "text string").repartition(2), model)
    plan = encoded._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and "Aggregate" not in plan


def test_merging_symbols_equals_the_library(model):
    chance = random.Random(7)
    letters = "▁aaabcdeeeinorstßéя漢\U0001f600"
    units = ["".join(chance.choices(letters, k=chance.randint(1, codec.MAX_UNIT))) for _ in range(2000)]
    assert model.merged(units) == [model.by_library(u) for u in units]
    assert model.merged([]) == []


def test_units_end_with_their_text_and_where_no_piece_joins(model):
    texts = [None, "", "two  words", " ", "é漢\U0001f600x", "", "x"]
    units, ends = model.units(texts)
    cut = [units.to_pylist()[a:b] for a, b in zip([0, *ends], ends)]
    assert ["".join(u) for u in cut] == ["▁" + t.replace(" ", "▁") if t else "" for t in texts]
    for text in cut:
        assert all(len(u) == 1 or {u[i:i + 2] for i in range(len(u) - 1)} <= model.adjacent for u in text)
        assert not any(a[-1] + b[0] in model.adjacent for a, b in zip(text, text[1:]))
    assert model.units([])[0].to_pylist() == []


def test_counting_units_costs_little(model):
    """Units are cut and counted in whole arrays, in a fraction of the time that the library takes to encode the texts."""
    chance = random.Random(3)
    words = ["".join(chance.choices("aaabcdeeeinorst", k=chance.randint(1, 9))) for _ in range(5000)]
    texts = [", ".join(chance.choices(words, k=300)) for _ in range(500)]
    batch = pa.record_batch({"row": pa.StructArray.from_arrays([pa.array(texts)], ["text"])})
    count = codec._count_units(SimpleNamespace(value=model))

    def seconds(work) -> float:
        start = time.process_time()
        work()
        return time.process_time() - start

    ours = min(seconds(lambda: list(count([batch]))) for _ in range(5))
    assert ours < 0.3 * min(seconds(lambda: [model.library.encode(t) for t in texts]) for _ in range(3))
