"""Token ids of documents in packed binary form.

Ids are cut into blocks of 128. A block stores its minimum, then each id's distance from it at
a width that fits most of them; the few that need more bits are kept in an exception list. An
index of block starts makes any stretch of ids readable without the rest. Packed documents
are the rows of a Parquet table, so writes are all or nothing and any store will do.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm.corpus import first_half, read_table, written
from strata.session import new_run_dir

TOKENIZER_FILE = "word_bpe_49k.json"
END = 1
BLOCK = 128
#: The width of a block fits this share of its ids.
FITTING = 0.9
CACHED_WORDS = 400_000
HEAD = np.dtype([("start", "<u4"), ("least", "<u4"), ("exceptions", "<u4"), ("width", "u1")])
EXCEPTION = np.dtype([("place", "u1"), ("value", "<u4")])


def pack(ids: np.ndarray) -> bytes:
    """The block index, packed blocks and exception lists of an array of ids."""
    count = len(ids)
    blocks = -(-count // BLOCK)
    padded = np.full(blocks * BLOCK, ids[-1] if count else 0, np.uint32)
    padded[:count] = ids
    padded = padded.reshape(blocks, BLOCK)
    head = np.zeros(blocks, HEAD)
    head["least"] = padded.min(axis=1, initial=2 ** 32 - 1)
    over = padded - head["least"][:, None]
    fits = np.sort(over, axis=1)[:, int(FITTING * (BLOCK - 1))] if blocks else np.zeros(0)
    head["width"] = np.ceil(np.log2(fits.astype(np.float64) + 1))
    sizes = head["width"].astype(np.int64) * (BLOCK // 8)
    starts = np.cumsum(sizes) - sizes
    head["start"] = starts
    body = np.zeros(int(sizes.sum()), np.uint8)
    for width in np.unique(head["width"]):
        rows = np.flatnonzero(head["width"] == width)
        bits = np.unpackbits(over[rows].astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, count=int(width), bitorder="little")
        body[starts[rows][:, None] + np.arange(sizes[rows[0]])] = np.packbits(bits.reshape(len(rows), -1), axis=1, bitorder="little")
    row, place = np.nonzero(over >> head["width"].astype(np.uint32)[:, None])
    head["exceptions"] = np.searchsorted(row, np.arange(blocks))
    exceptions = np.zeros(len(row), EXCEPTION)
    exceptions["place"], exceptions["value"] = place, padded[row, place]
    return np.array([count, len(body)], "<u8").tobytes() + head.tobytes() + body.tobytes() + exceptions.tobytes()


def unpack(data: bytes, start: int = 0, end: int | None = None) -> np.ndarray:
    """Ids from `start` to `end`; reads only the blocks that hold them."""
    count, size = (int(x) for x in np.frombuffer(data, "<u8", 2))
    end = count if end is None else min(end, count)
    if start >= end:
        return np.zeros(0, np.uint32)
    blocks = -(-count // BLOCK)
    first, last = start // BLOCK, -(-end // BLOCK)
    index = np.frombuffer(data, HEAD, blocks, 16)
    head = index[first:last]
    body = np.frombuffer(data, np.uint8, size, 16 + index.nbytes)
    ids = np.zeros((len(head), BLOCK), np.uint32)
    for width in np.unique(head["width"]):
        rows = np.flatnonzero(head["width"] == width)
        packed = body[head["start"][rows].astype(np.int64)[:, None] + np.arange(int(width) * BLOCK // 8)]
        bits = np.zeros((len(rows) * BLOCK, 32), np.uint8)
        bits[:, :width] = np.unpackbits(packed, axis=1, bitorder="little").reshape(-1, width) if width else 0
        ids[rows] = np.packbits(bits, axis=1, bitorder="little").view("<u4").reshape(len(rows), BLOCK)
    ids += head["least"][:, None]
    exceptions = np.frombuffer(data, EXCEPTION, -1, 16 + index.nbytes + size)
    stop = int(index["exceptions"][last]) if last < blocks else len(exceptions)
    own = exceptions[int(head["exceptions"][0]):stop]
    row = np.searchsorted(head["exceptions"], np.arange(stop - len(own), stop), "right") - 1
    ids[row, own["place"]] = own["value"]
    return ids.reshape(-1)[start - first * BLOCK:end - first * BLOCK]


#: Texts of these letters only can be lower-cased first, as the tokenizer does it letter by letter.
OTHER_LETTERS = re.compile(r"[^\x00-\u024f]")
LETTER = r"a-z\xdf-\xf6\xf8-\xff"
#: A full stop or comma between a letter and a blank is a word of its own to the tokenizer.
STOP = re.compile(rf"(?<=[{LETTER}])([.,])(?= )")
OTHER_STOP = re.compile(rf"[^{LETTER} ][.,] ")
PLAIN_WORD = re.compile(rf"[{LETTER}]+")
#: Characters of text whose new words are looked up together, and plain words given to the tokenizer as one text.
LOOKED_UP = 2 ** 20
JOINED_WORDS = 1000


class WordEncoder:
    """Ids of whole texts from a tokenizer that never joins two words.

    Each word is given to the tokenizer once and remembered.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks use the cores
        self.tokenizer = Tokenizer.from_str(definition)
        suffix = json.loads(definition)["model"].get("end_of_word_suffix")
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        self.known: dict[str, bytes] = {}

    def encode(self, texts: Sequence[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text, END last."""
        end = np.array([END], "<u4").tobytes()
        portion = np.cumsum([len(text or "") for text in texts]) // LOOKED_UP
        for _, some in groupby(zip(portion, texts), lambda x: x[0]):
            cut = [self._words(text or "") for _, text in some]
            self._learn(set().union(*cut).difference(self.known))
            for words in cut:
                yield np.frombuffer(b"".join(map(self.known.__getitem__, words)) + end, "<u4")
            if len(self.known) > CACHED_WORDS:
                self.known = first_half(self.known)

    def _words(self, text: str) -> list[str]:
        if not OTHER_LETTERS.search(text):
            text = text.lower()
        text = text.replace("\n", " ") + " "
        if OTHER_STOP.search(text):
            return STOP.sub(r" \1", text).split(" ")
        return text.replace(". ", " . ").replace(", ", " , ").split(" ")

    def _learn(self, new: set[str]) -> None:
        """Remember the ids of new words. Those of plain letters share a text, which their last tokens divide."""
        plain = list(filter(PLAIN_WORD.fullmatch, new))
        groups = [plain[i:i + JOINED_WORDS] for i in range(0, len(plain), JOINED_WORDS)]
        for words, found in zip(groups, self.tokenizer.encode_batch_fast([" ".join(g) for g in groups], add_special_tokens=False)):
            ids = np.array(found.ids, "<u4")
            ends = (4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist()
            if len(ends) == len(words):
                ids = ids.tobytes()
                self.known.update((w, ids[a:b]) for w, a, b in zip(words, [0, *ends], ends))
        others = list(new.difference(self.known))
        found = self.tokenizer.encode_batch_fast(others, add_special_tokens=False)
        self.known.update((w, np.array(e.ids, "<u4").tobytes()) for w, e in zip(others, found))


@lru_cache(maxsize=1)
def _encoder(definition: str) -> WordEncoder:
    """One encoder per worker process, so that tasks profit from the words of those before."""
    return WordEncoder(definition)


def write_ids(docs: DataFrame, path: str, definition: str) -> None:
    """Write the ids of `docs` (doc_id, text) in ascending order of doc_id, one document a row.

    `definition` is the tokenizer's JSON. A null text is empty and has the end id only. Rows
    without a doc_id come first; rows that repeat one are neighbours.
    """
    @F.pandas_udf("binary")
    def packed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = _encoder(definition)
        for texts in batches:
            yield pd.Series([pack(ids) for ids in encoder.encode(texts)], dtype=object)

    # `place` grows with the partition, then with the row, and so keeps the order of the whole.
    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .select(F.monotonically_increasing_id().alias("place"), "doc_id", packed("text").alias("ids")).write.parquet(path))


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of written documents.

    `start` counts the ids of all documents before. Each partition's total is added up first,
    so no task sees more than one partition's documents.
    """
    @F.pandas_udf("n_tokens long, ids_crc32 long")
    def measured(rows: pd.Series) -> pd.DataFrame:
        ids = [unpack(row) for row in rows]
        return pd.DataFrame({"n_tokens": [len(x) for x in ids], "ids_crc32": [zlib.crc32(x.astype("<u4")) for x in ids]})

    rows = spark.read.parquet(path)
    sizes = written(rows.select("place", "doc_id", F.shiftright("place", 33).alias("part"), measured("ids").alias("found"))
                    .select("place", "doc_id", "part", "found.*"), "id-counts")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per written partition
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("total")).select(
        "part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("offset"))
    earlier = Window.partitionBy("part").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    return (sizes.withColumn("within", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))
            .join(F.broadcast(parts), "part")
            .select("doc_id", (F.col("offset") + F.col("within")).alias("start"), "n_tokens", "ids_crc32"))


def document_token_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the ids of all documents, read them back and report each document's stretch."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        definition = file.read()
    path = new_run_dir(spark, "token-ids")
    write_ids(read_table(spark, source_dir, "documents"), path, definition)
    return read_ids(spark, path)
