"""Benchmark passages in documents, also when slightly edited.

An edit destroys at most q of a passage's q-grams. A copy with k edits therefore still shares
all but k q of them with the original, and they lie on diagonals (place in the text minus
place in the passage) at most k apart. Shared q-grams are counted in overlapping bands of
diagonals, and only bands that reach the bound are aligned. A passage is looked for by its rarest
q-grams, by as many as its edits can't all destroy. Short passages, and those that only repeat
themselves, are looked for word by word as they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property, reduce

import ahocorasick
import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.corpus import read_table, written

Q = 12
#: One edit per so many bytes of a passage is still a copy.
BYTES_PER_EDIT = 16
#: Shorter passages are found unedited only, between two words' ends.
MIN_BYTES = 40
#: Shorter ones turn up by accident. They are reported, but no document is dropped for them.
TELLING_BYTES = 24
#: A q-gram in more passages than this, such as a common opening, is used only for passages with too few others.
MOST_PASSAGES = 8
#: Benchmark text per pass over the documents; a larger benchmark takes more passes.
BLOCK_BYTES = 16_000_000
#: Text searched at a time.
TEXT_BYTES = 2_000_000
#: Shared q-grams counted at a time, unless one text has more.
MOST_SHARED = 4_000_000
#: Bits of a signature, and the bytes of the short grams that set them.
SIGNATURE_BITS, SHORT = 2048, 4

_A, _B, _C = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93))


def normalised(text: str | None) -> bytes:
    """UTF-8 with A-Z lower-cased and each run of blanks as one space."""
    return b" ".join((text or "").encode("utf-8", "replace").lower().split())


def _grams(text: bytes) -> np.ndarray:
    """A hash of each q-gram: its first and last eight bytes, read in place."""
    if len(text) < Q:
        return np.zeros(0, np.uint64)
    eight = np.ndarray((len(text) - 7,), "<u8", text, 0, (1,))
    return eight[:len(text) - Q + 1] * _A + eight[Q - 8:] * _B


def _signature(text: bytes) -> int:
    """A bit for each gram of SHORT bytes. An edit of a passage takes at most SHORT of its bits away."""
    bits = np.zeros(SIGNATURE_BITS, bool)
    if len(text) >= SHORT:
        four = np.ndarray((len(text) - SHORT + 1,), "<u4", text, 0, (1,))
        bits[(four * np.uint32(0x9E3779B1)) >> np.uint32(33 - SIGNATURE_BITS.bit_length())] = True
    return int.from_bytes(np.packbits(bits).tobytes())


def _edits(passage: bytes, text: np.ndarray) -> int:
    """Fewest edits that turn the passage into a stretch of `text` that starts on one of its diagonals."""
    width = len(text) - len(passage) + 1
    steps = np.arange(width)
    row = np.zeros(width, np.int64)
    for i, byte in enumerate(passage):
        below = np.append(row[1:] + 1, len(passage))
        row = np.minimum(row + (text[i:i + width] != byte), below)
        row = np.minimum.accumulate(row - steps) + steps
    return int(row.min())


def _in_word(text: bytes, at: int) -> bool:
    """Whether a byte belongs to a letter or digit."""
    return 0 <= at < len(text) and (text[at] > 127 or text[at:at + 1].isalnum())


class Passages:
    """Different benchmark passages, each with its ids, and the places of their q-grams, sorted by hash."""

    def __init__(self, ids: list, texts: list[str | None], least: int = 1):
        found: dict[bytes, list] = {}
        for i, text in zip(ids, map(normalised, texts)):
            if len(text) >= least:
                found.setdefault(text, []).append(i)
        self.texts, self.ids = list(found), list(found.values())
        grams, item, place, budget, bound = [], [], [], [], []
        once = [np.unique(_grams(text), return_index=True, return_counts=True) for text in self.texts]
        held, passages = np.unique(np.concatenate([g for g, _, _ in once] or [np.zeros(0, np.uint64)]), return_counts=True)
        for n, (text, (own, first, times)) in enumerate(zip(self.texts, once)):
            # A q-gram that the passage repeats tells no diagonal.
            telling = (times == 1) & (len(text) >= MIN_BYTES)
            own, first = own[telling], first[telling]
            budget.append(max(0, min(len(text) // BYTES_PER_EDIT, (len(own) - 1) // Q)))
            # The bound counts the rare ones, of which an edit destroys no more than q either. Where
            # all edits together could destroy these, the rarest of the common ones are added.
            spread = passages[np.searchsorted(held, own)]
            rarest = np.argsort(spread, kind="stable")[:max((spread <= MOST_PASSAGES).sum(), budget[-1] * Q + 1)]
            own, first = own[rarest], first[rarest]
            bound.append(max(1, len(own) - budget[-1] * Q))
            grams.append(own)
            place.append(first)
            item.append(np.full(len(own), n))
        joined = [np.concatenate(x) if x else np.zeros(0, np.int64) for x in (grams, item, place)]
        order = np.argsort(joined[0], kind="stable")
        self.item, self.place = joined[1][order], joined[2][order]
        self.grams, self.first, self.times = np.unique(joined[0][order].astype(np.uint64), return_index=True, return_counts=True)
        self.budget, self.bound = np.array(budget, np.int64), np.array(bound, np.int64)
        self.shift = np.uint64(64 - max(16, int(len(self.grams) * 64).bit_length()))
        self.filter = np.zeros(1 << (64 - int(self.shift)), bool)
        self.filter[(self.grams * _C) >> self.shift] = True

        self.signatures = [_signature(text) for text in self.texts]
        self.whole = sorted(set(range(len(self.texts))).difference(self.item.tolist()))

    @cached_property
    def _words(self) -> ahocorasick.Automaton:
        """Finds the passages without a q-gram of their own; a character stands for a byte."""
        words = ahocorasick.Automaton()
        for n in self.whole:
            words.add_word(self.texts[n].decode("latin-1"), n)
        words.make_automaton()
        return words

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "_words"}

    def search(self, texts: list[bytes]) -> list[tuple[int, int, int]]:
        """(number of the text, number of the passage, edits) for every passage found."""
        gap = b"\n" * Q  # no normalised text holds a line feed, so no shared q-gram spans two texts
        buffer = gap.join(texts)
        starts = np.cumsum([0, *(len(t) + Q for t in texts)])
        return self._unedited(buffer, starts) + self._edited(buffer, starts)

    def _unedited(self, buffer: bytes, starts: np.ndarray) -> list[tuple[int, int, int]]:
        if not self.whole:
            return []
        found = set()
        for last, item in self._words.iter(buffer.decode("latin-1")):
            begin = last + 1 - len(self.texts[item])
            # A passage that itself begins or ends with a sign has its end there.
            if not (_in_word(buffer, begin - 1) and _in_word(buffer, begin) or _in_word(buffer, last) and _in_word(buffer, last + 1)):
                found.add((int(np.searchsorted(starts, begin, "right")) - 1, item, 0))
        return sorted(found)

    def _edited(self, buffer: bytes, starts: np.ndarray) -> list[tuple[int, int, int]]:
        if not len(self.grams) or len(buffer) < Q:
            return []
        grams = _grams(buffer)
        at = np.flatnonzero(self.filter[(grams * _C) >> self.shift])
        entry = np.minimum(np.searchsorted(self.grams, grams[at]), len(self.grams) - 1)
        same = self.grams[entry] == grams[at]
        at, entry = at[same], entry[same]
        times = self.times[entry]
        if times.sum() > MOST_SHARED and len(starts) > 2:
            half = len(starts) // 2
            first, second = (self._edited(buffer[a:b], part - a) for a, b, part in (
                (0, starts[half] - Q, starts[:half + 1]), (starts[half], len(buffer), starts[half:])))
            return first + [(half + text, item, edits) for text, item, edits in second]
        within = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        entry = np.repeat(self.first[entry], times) + within
        at = np.repeat(at, times)
        if not len(at):
            return []
        hits = pd.DataFrame({"text": np.searchsorted(starts, at, "right") - 1, "item": self.item[entry],
                             "diagonal": at - self.place[entry]})
        width = self.budget[hits["item"]] + 1
        hits["band"] = hits["diagonal"] // width
        bands = hits.groupby(["text", "item", "band"])["diagonal"].agg(["size", "min", "max"]).reset_index()
        # Two neighbouring bands together hold every range of diagonals that a copy can span.
        after = bands.shift(-1)
        joins = (after["text"] == bands["text"]) & (after["item"] == bands["item"]) & (after["band"] == bands["band"] + 1)
        shared = bands["size"] + after["size"].where(joins, 0)
        last = after["max"].where(joins, bands["max"])
        enough = (shared >= self.bound[bands["item"]]).to_numpy()
        best: dict[tuple[int, int], int] = {}
        near: dict[tuple[int, int], int] = {}  # signatures of stretches, whose ends are rounded so that passages share them
        for text, item, low, high in zip(*(x[enough].astype(np.int64) for x in (bands["text"], bands["item"], bands["min"], last))):
            if best.get((text, item)) == 0:
                continue
            passage, budget = self.texts[item], int(self.budget[item])
            begin, end = low - budget, high + budget + len(passage)
            inside = max(begin, starts[text]), min(end, starts[text + 1] - Q)
            stretch = inside[0] // 32 * 32, -(-inside[1] // 32) * 32
            if stretch not in near:
                near[stretch] = _signature(buffer[slice(*stretch)])
            if (self.signatures[item] & ~near[stretch]).bit_count() > SHORT * budget:
                continue
            if buffer.find(passage, *inside) >= 0:
                edits = 0
            else:
                region = np.full(end - begin, ord("\n"), np.uint8)
                region[inside[0] - begin:inside[1] - begin] = np.frombuffer(buffer, np.uint8)[slice(*inside)]
                edits = _edits(passage, region)
            if edits <= budget:
                best[text, item] = min(edits, best.get((text, item), edits))
        return [(text, item, edits) for (text, item), edits in best.items()]


def _runs(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold about TEXT_BYTES together; a longer text stands alone."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > TEXT_BYTES:
            yield start, i
            start, size = i, 0
        size += len(text)
    if texts:
        yield start, len(texts)


def _leaks(passages: Broadcast, item_type: str):
    """A column function: text to array of struct(item_id, edits)."""

    @F.pandas_udf(f"array<struct<item_id: {item_type}, edits: int>>")
    def leaks(batch: pd.Series) -> pd.Series:
        texts, out = [normalised(t) for t in batch], [[] for _ in batch]
        for start, end in _runs(texts):
            for text, item, edits in passages.value.search(texts[start:end]):
                out[start + text] += [{"item_id": i, "edits": edits} for i in passages.value.ids[item]]
        return pd.Series(out, dtype=object)

    return leaks


def _searches(benchmark: DataFrame, least: int = 1) -> Iterator:
    """A column function per block of `benchmark`: text to the passages of the block that it holds.

    Passages of fewer than `least` bytes are left out.
    """
    spark = benchmark.sparkSession
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    item_type = dict(benchmark.dtypes)["item_id"]
    for block in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).select("item_id", "text").collect()
        yield _leaks(spark.sparkContext.broadcast(Passages([r[0] for r in rows], [r[1] for r in rows], least)), item_type)


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, edits) for every passage of `benchmark` that a document holds.

    `docs` has (doc_id, text), `benchmark` (item_id, text). Case of A-Z and the kind of blanks
    make no difference. Null and empty passages are in no text, and null or empty texts hold
    none. Repeated rows on either side give repeated results.
    """
    return reduce(DataFrame.unionAll, (docs.select("doc_id", F.inline(leaks("text"))) for leaks in _searches(benchmark)))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every benchmark passage found in a document."""
    return contaminated(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Rows whose own text holds no benchmark passage of TELLING_BYTES or more, whatever their ids."""
    clean = docs.select(F.struct("*").alias("row"))
    for block, leaks in enumerate(_searches(read_table(spark, source_dir, "benchmark"), TELLING_BYTES)):
        if block:  # each block is searched in tasks of its own, so a worker holds one at a time
            clean = written(clean, "clean-documents")
        clean = clean.where(F.size(leaks("row.text")) == 0)
    return clean.select("row.*")
