"""Benchmark passages in made-up texts: exact, edited, and absent."""

import random

import numpy as np

from strata.llm import decontamination as dec
from tests.llm.odd_rows import no_documents, odd_documents


def plain_edits(passage: bytes, text: bytes) -> int:
    row = [0] * (len(text) + 1)
    for i, a in enumerate(passage, 1):
        above, row = row, [i]
        for j, b in enumerate(text, 1):
            row.append(min(above[j - 1] + (a != b), above[j] + 1, row[-1] + 1))
    return min(row)


def test_finds_what_a_full_alignment_finds():
    chance = random.Random(4)
    words = ["".join(chance.choices("abcdefgh", k=chance.randint(2, 8))) for _ in range(300)]
    text = lambda n: " ".join(chance.choices(words, k=n))
    passages = dec.Passages(list(range(20)), [text(25) for _ in range(20)])
    docs = []
    for n in range(60):
        copy = list(passages.texts[n % 20].decode())
        for _ in range(n % 15):
            at = chance.randrange(len(copy))
            copy[at:at + chance.randint(0, 1)] = chance.choice(["", "z", "q"])
        docs.append(dec.normalised(f"{text(30)} {''.join(copy)} {text(10)}"))
    got = {(t, i): e for t, i, e in passages.search(docs)}
    for t, doc in enumerate(docs):
        for i, passage in enumerate(passages.texts):
            edits = plain_edits(passage, doc) if i == t % 20 else 10 ** 6
            assert got.get((t, i)) == (edits if edits <= passages.budget[i] else None)


def test_odd_rows(spark, monkeypatch):
    passage = "looked at the big dog. word word but this passage goes on"
    rows = [(1, None), (2, ""), (3, "short"), (4, "The cat sat  on the mat and LOOKED at the big dog."), (5, passage), (6, "z" * 90)]
    benchmark = spark.createDataFrame(rows, "item_id long, text string")
    for size in (dec.BLOCK_BYTES, 60):
        monkeypatch.setattr(dec, "BLOCK_BYTES", size)
        got = [(r.doc_id, r.item_id, r.edits) for r in dec.contaminated(odd_documents(spark), benchmark).collect()]
        assert sorted(got) == [(1, 4, 0), (5, 4, 0), (5, 4, 0)]
    assert dec.contaminated(no_documents(spark), benchmark).count() == 0
    assert dec.contaminated(odd_documents(spark), benchmark.limit(0)).count() == 0


def test_each_row_is_dropped_for_its_own_text(spark, monkeypatch, tmp_path):
    # Texts and passages are made up.
    passages = ["which of these seven rivers is the longest one in the north", "name the metal that is liquid at the heat of a room"]
    spark.createDataFrame(list(enumerate(passages)), "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, f"Quiz: {passages[0]}"), (None, "clean"), (1, f"Quiz: {passages[1]}"), (1, "clean too"), (2, None), (3, "clean"), (3, "clean")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for size in (dec.BLOCK_BYTES, 60):
        monkeypatch.setattr(dec, "BLOCK_BYTES", size)
        kept = dec.drop_contaminated(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns
        assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[i] for i in (1, 3, 4, 5, 6)], key=str)


def test_filter_holds_every_gram():
    passages = dec.Passages([1], ["a passage that is long enough to be looked for in texts"])
    assert passages.filter[(np.unique(dec._grams(passages.texts[0])) * dec._C) >> passages.shift].all()


def test_short_and_repetitive_passages():
    # Passages are made up.
    texts = ["What is the capital city of Australia?", "z" * 90, "2 + 2", "über", "Paris", None, "", "Paris"]
    passages = dec.Passages(list(range(len(texts))), texts)
    docs = [dec.normalised(t) for t in ["Quiz: what is  the capital city of australia? Sydney", "z" * 90, "z" * 91, "so 2 + 2, or 12 + 2", "12 + 25",
                                        "über alles", "darüber", "(PARIS)", "comparison", "", "What is the capital city of Austria?"]]
    found = {(doc, i) for doc, item, edits in passages.search(docs) for i in passages.ids[item] if edits == 0}
    assert found == {(0, 0), (1, 1), (3, 2), (5, 3), (7, 4), (7, 7)}


def test_common_opening_costs_no_alignments(monkeypatch):
    chance = random.Random(6)
    words = ["".join(chance.choices("abcdefghijklmnop", k=chance.randint(3, 9))) for _ in range(3000)]
    opening = "answer the following question: "
    texts = [opening + " ".join(chance.choices(words, k=12)) for _ in range(2000)]
    aligned = []
    plain = dec._edits
    monkeypatch.setattr(dec, "_edits", lambda *a: aligned.append(1) or plain(*a))
    docs = [dec.normalised(opening + " ".join(chance.choices(words, k=60))) for _ in range(100)]
    edited = texts[5][:60] + "#" + texts[5][61:]
    found = dec.Passages(list(range(2000)), texts).search([*docs, dec.normalised(edited)])
    assert found == [(100, 5, 1)]
    assert len(aligned) < 20  # of 200,000 pairs that share the opening


def test_passages_with_much_in_common_allow_as_many_edits(monkeypatch):
    # Passages are made up: two thirds of each stand in all of them, and one has nothing of its own.
    chance = random.Random(8)
    common = "choose the one sentence below that is true of the city and its river: "
    texts = [common + "".join(chance.choices("abcdefghijklmnop ", k=30)).strip() + "." for _ in range(12)]
    texts += [common] + [common + c * 3 for c in "qrstuvwxy"]
    passages = dec.Passages(list(range(len(texts))), texts)
    docs = []
    for n in range(3 * len(texts)):
        copy = list(texts[n % len(texts)])
        for at in chance.sample(range(len(copy)), n % 7):
            copy[at] = "#"
        docs.append(dec.normalised(f"some words before {''.join(copy)} and after"))
    want = {}
    for t, doc in enumerate(docs):
        for i, passage in enumerate(passages.texts):
            edits = plain_edits(passage, doc)
            if edits <= len(passage) // dec.BYTES_PER_EDIT:
                want[t, i] = edits
    for most in (dec.MOST_SHARED, 100):
        monkeypatch.setattr(dec, "MOST_SHARED", most)
        assert {(t, i): e for t, i, e in passages.search(docs)} == want


def test_too_short_to_drop_a_document(spark, tmp_path):
    spark.createDataFrame([(1, "Paris"), (2, "Who wrote this old novel?")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(1, "She lives in Paris."), (2, "Who wrote this old novel? Nobody knows.")], "doc_id long, text string")
    assert [r.doc_id for r in dec.drop_contaminated(spark, docs, str(tmp_path)).collect()] == [1]
    assert dec.contaminated(docs, dec.read_table(spark, str(tmp_path), "benchmark")).count() == 2
