"""Packed token ids must come back as written."""

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from strata.llm import token_files as files
from tests.llm.odd_rows import no_documents, odd_documents


@pytest.mark.parametrize("size", [0, 1, 127, 128, 129, 5000])
@pytest.mark.parametrize("top", [1, 2, 50_000, 2 ** 32 - 1])
def test_round_trip(size, top):
    chance = np.random.default_rng(size)
    ids = (chance.integers(0, top, size) // chance.choice([1, 50, 1000], size)).astype(np.uint32)
    data = files.pack(ids)
    assert (files.unpack(data) == ids).all()
    for start, end in [(0, 1), (3, 300), (128, 256), (size // 2, size), (size, size + 9)]:
        assert (files.unpack(data, start, end) == ids[start:end]).all()


def test_most_blocks_take_fewer_bits_than_their_largest_id():
    ids = np.tile(np.r_[np.arange(100, 220), np.full(8, 49_000)], 100).astype(np.uint32)
    assert len(files.pack(ids)) < len(ids) * 2


def test_files_hold_the_ids_of_whole_texts_in_order(spark, tmp_path):
    import os
    with open(os.path.join(os.environ["TOKENIZER_DIR"], files.TOKENIZER_FILE), encoding="utf-8") as file:
        definition = file.read()
    tokenizer = Tokenizer.from_str(definition)
    extra = [(100 + i, t, None, None, None, None, None) for i, t in enumerate([
        "It's  5 o'clock\x1c<|endoftext|> é x", "ΑΣ ΣΑΣ.\r\n\t İ", " ́a", "don't,don't 漢字!!"])]
    docs = odd_documents(spark).unionAll(spark.createDataFrame(extra, odd_documents(spark).schema))
    files.write_ids(docs, f"{tmp_path}/ids", definition)
    got = sorted(files.read_ids(spark, f"{tmp_path}/ids").collect(), key=lambda r: r.start)
    rows = sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0))
    at = 0
    for r, doc in zip(got, rows, strict=True):
        ids = np.array([*tokenizer.encode(doc.text or "", add_special_tokens=False).ids, files.END], "<u4")
        assert (r.doc_id, r.start, r.n_tokens, r.ids_crc32) == (doc.doc_id, at, len(ids), zlib.crc32(ids))
        at += len(ids)
    files.write_ids(no_documents(spark), f"{tmp_path}/none", definition)
    assert files.read_ids(spark, f"{tmp_path}/none").count() == 0
