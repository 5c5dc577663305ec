"""Ranked lexical search: the documents that best match each text of a query set, by their words.

The index is cut by documents into shards of bounded size. A shard keeps, per term, its postings in
compressed blocks, and for each block the last document, the most occurrences and the shortest
document. A search in a shard is Block-Max MaxScore: the terms' bounds over the whole index say which
lists can still bring in a new document. Documents found in those are looked up in the other lists,
where the bounds of a block reject them before the block is decompressed. Each shard returns its best
documents per query, and the best of these are the result.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.corpus import read_table, written

#: Runs of ASCII letters and digits and all other characters beyond ASCII, as UTF-8.
TERM = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: A shard ends after this many terms or documents, a block after this many postings.
SHARD_TERMS, SHARD_DOCS, BLOCK = 2_000_000, 60_000, 128
#: About so many queries are searched at a time, so what a task gets of them is bounded.
QUERIES_AT_ONCE = 1000
TOP = 20
#: Per shard one row without a term, for its documents, and one row per term.
INDEX = ("shard long, term string, docs int, lasts array<int>, peaks array<int>, shortest array<int>, ends array<int>, "
         "postings binary, ids array<long>, lengths array<int>")
_ARROW = pa.schema([("shard", pa.int64()), ("term", pa.string()), ("docs", pa.int32())]
                   + [(c, pa.list_(pa.int32())) for c in ("lasts", "peaks", "shortest", "ends")]
                   + [("postings", pa.binary()), ("ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int32()))])


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order, with A-Z in lower case."""
    return TERM.findall(text.encode().lower()) if text else []


# --- postings ---------------------------------------------------------------------------------------

def _packed(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Seven bits a byte, the last byte of each value below 128; and where each value ends."""
    width = 1 + sum((values >= 1 << 7 * i).astype(np.int64) for i in range(1, 5))
    ends = np.cumsum(width)
    out = np.zeros(ends[-1], np.uint8)
    for i in range(width.max()):
        more = width > i
        out[(ends - width)[more] + i] = (values[more] >> 7 * i) & 127 | np.where(width[more] > i + 1, 128, 0)
    return out, ends


def _unpacked(data: bytes) -> np.ndarray:
    raw = np.frombuffer(data, np.uint8)
    starts = np.append(0, np.flatnonzero(raw < 128)[:-1] + 1)
    place = np.arange(len(raw)) - np.repeat(starts, np.diff(np.append(starts, len(raw))))
    return np.add.reduceat((raw & 127).astype(np.int64) << 7 * place, starts)


class _Shard:
    """Documents of a task, until they are enough for a shard."""

    def __init__(self):
        self.terms: dict[bytes, int] = {}
        self.found, self.ids, self.lengths, self.size = [], [], [], 0

    def add(self, doc_id: int | None, text: str | None) -> None:
        found = terms(text)
        if found:
            for t in set(found).difference(self.terms):
                self.terms[t] = len(self.terms)
            self.found.append(np.fromiter(map(self.terms.__getitem__, found), np.int64, len(found)))
            self.ids.append(doc_id)
            self.lengths.append(len(found))
            self.size += len(found)

    def rows(self, number: int) -> tuple[pa.RecordBatch, pa.RecordBatch]:
        n_docs, n_terms = len(self.ids), len(self.terms)
        lengths = np.array(self.lengths)
        pairs, tf = np.unique(np.concatenate(self.found) * n_docs + np.repeat(np.arange(n_docs), lengths), return_counts=True)
        term, doc = np.divmod(pairs, n_docs)
        counts = np.bincount(term, minlength=n_terms)
        starts = np.cumsum(counts) - counts
        blocks = -(-counts // BLOCK)
        first_block = np.cumsum(blocks) - blocks
        begin = np.repeat(starts, blocks) + BLOCK * (np.arange(blocks.sum()) - np.repeat(first_block, blocks))
        end = np.append(begin[1:], len(doc))
        gaps = np.diff(doc, prepend=0)
        gaps[starts] = doc[starts]
        data, ends = _packed(np.column_stack([gaps, tf]).ravel())
        byte = ends[2 * end - 1]  # where each block ends, over all terms
        of_term = np.append(0, byte[first_block + blocks - 1])

        def lists(values: np.ndarray, offsets: np.ndarray, kind: pa.DataType) -> pa.Array:
            return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, kind))

        offsets = np.append(first_block, blocks.sum())
        postings = pa.Array.from_buffers(pa.binary(), n_terms, [None, pa.py_buffer(of_term.astype(np.int32)), pa.py_buffer(data)])
        of_terms = pa.record_batch([
            pa.array(np.full(n_terms, number)), pa.array([t.decode() for t in self.terms], pa.string()), pa.array(counts, pa.int32()),
            lists(doc[end - 1], offsets, pa.int32()), lists(np.maximum.reduceat(tf, begin), offsets, pa.int32()),
            lists(np.minimum.reduceat(lengths[doc], begin), offsets, pa.int32()),
            lists(byte - np.repeat(of_term[:-1], blocks), offsets, pa.int32()),
            postings, pa.nulls(n_terms, pa.list_(pa.int64())), pa.nulls(n_terms, pa.list_(pa.int32()))], schema=_ARROW)
        of_docs = pa.RecordBatch.from_pylist([{"shard": number, "docs": n_docs, "ids": self.ids, "lengths": self.lengths}], _ARROW)
        return of_docs, of_terms


def build_index(documents: DataFrame) -> DataFrame:
    """The index of `documents` (doc_id, text), written once. Documents without a term are not in it."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, shard = TaskContext.get().partitionId() << 32, _Shard()
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                shard.add(doc_id.as_py(), text.as_py())
                if shard.size >= SHARD_TERMS or len(shard.ids) >= SHARD_DOCS:
                    yield from shard.rows(number)
                    number, shard = number + 1, _Shard()
        if shard.ids:
            yield from shard.rows(number)

    return written(documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(index, INDEX), "lexical-index")


# --- search -----------------------------------------------------------------------------------------

def _gain(tf: np.ndarray, m: np.ndarray) -> np.ndarray:
    """What a term of weight 1 adds: grows with its occurrences, falls with the document's length."""
    return 1_000_000_000 * tf // (1000 * tf + 12 * m)


class _Postings:
    """One term's list within a shard."""

    def __init__(self, row: dict):
        self.last, self.peak, self.short, self.end = (np.array(row[c], np.int64) for c in ("lasts", "peaks", "shortest", "ends"))
        self.data, self.docs = row["postings"], row["docs"]
        self._all = None

    def everything(self) -> tuple[np.ndarray, np.ndarray]:
        if self._all is None:
            self._all = self.read(np.arange(len(self.last)))
        return self._all

    def read(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents and occurrences in some blocks."""
        begin = np.append(0, self.end)[blocks]
        values = _unpacked(b"".join(self.data[a:b] for a, b in zip(begin, self.end[blocks])))
        gaps, tf = values[::2], values[1::2]
        sizes = np.where(blocks == len(self.last) - 1, (self.docs - 1) % BLOCK + 1, BLOCK)
        first = np.cumsum(sizes) - sizes
        total = np.cumsum(gaps)
        return total + np.repeat(np.append(0, self.last)[blocks] - total[first] + gaps[first], sizes), tf


def _best(values: np.ndarray, top: int) -> int:
    """The lowest of the `top` highest values; 1 if there are fewer, as a result has to score above 0."""
    return max(1, int(np.partition(values, -top)[-top])) if len(values) >= top else 1


def _search(query: list[tuple[int, int, _Postings]], m: np.ndarray, scale, top: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents that can be among the `top` best, and their scores.

    `query` holds the bound, the weight and the postings of each term, the highest bound first;
    `scale` turns a length into `m`.
    """
    rest = np.append(np.cumsum([bound for bound, _, _ in query][::-1])[::-1], 0)
    scores, least, i = np.zeros(len(m), np.int64), 1, 0
    while i < len(query) and rest[i] >= least:  # a document in none of the lists before can still be among the best
        _, weight, postings = query[i]
        docs, tf = postings.everything()
        scores[docs] += weight * _gain(tf, m[docs])
        least = max(least, _best(scores[docs], top))
        i += 1
    found = np.flatnonzero(scores)
    least = max(least, _best(scores[found], top))
    for i in range(i, len(query)):
        _, weight, postings = query[i]
        block = np.searchsorted(postings.last, found)
        inside = block < len(postings.last)
        most = np.zeros(len(found), np.int64)
        most[inside] = weight * _gain(postings.peak[block[inside]], scale(postings.short[block[inside]]))
        kept = scores[found] + most + rest[i + 1] >= least
        found, block = found[kept], block[kept]
        needed = np.unique(block[block < len(postings.last)])
        if len(needed):
            docs, tf = postings.read(needed)
            at = np.minimum(np.searchsorted(docs, found), len(docs) - 1)
            hit = docs[at] == found
            scores[found[hit]] += weight * _gain(tf[at[hit]], m[found[hit]])
        least = max(least, _best(scores[found], top))
    return found, scores[found]


def _search_block(index: DataFrame, queries: list[tuple[int, Counter]], n_docs: int, n_terms: int, top: int) -> DataFrame:
    """The best documents of each shard for each of a bounded number of queries."""
    spark = index.sparkSession

    def scale(lengths):
        return 75 + 25 * lengths * n_docs // n_terms

    wanted = spark.createDataFrame([(t.decode(),) for t in sorted(set().union(*(q for _, q in queries)))], "term string")
    of_terms = index.join(F.broadcast(wanted), "term")
    known = {}
    for r in of_terms.groupBy("term").agg(F.sum("docs").alias("docs"), F.max(F.array_max("peaks")).alias("peak"),
                                          F.min(F.array_min("shortest")).alias("shortest")).collect():
        weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * r.docs + 1)))
        known[r.term] = weight, weight * (1_000_000_000 * r.peak // (1000 * r.peak + 12 * scale(r.shortest)))
    plans = [(number, sorted(((known[t][1] * n, known[t][0] * n, t) for t, n in ((t.decode(), n) for t, n in query.items())
                              if known.get(t, (0,))[0]), reverse=True)) for number, query in queries]
    plans = spark.sparkContext.broadcast(plans)

    def search(shard: pa.Table) -> pa.Table:
        rows = shard.to_pylist()
        docs = next(r for r in rows if r["term"] is None)
        lists = {r["term"]: _Postings(r) for r in rows if r["term"] is not None}
        m = scale(np.array(docs["lengths"], np.int64))
        ids, unnamed = np.array([i or 0 for i in docs["ids"]], np.int64), np.array([i is None for i in docs["ids"]])
        numbers, best, scores = [], [], []
        for number, query in plans.value:
            found, score = _search([(bound, w, lists[t]) for bound, w, t in query if t in lists], m, scale, top)
            order = np.lexsort([ids[found], unnamed[found], -score])[:top]
            numbers.append(np.full(len(order), number))
            best.append(found[order])
            scores.append(score[order])
        best = np.concatenate(best)
        return pa.table({"query": np.concatenate(numbers).astype(np.int64), "doc_id": pa.array(ids[best], mask=unnamed[best]),
                         "score": np.concatenate(scores).astype(np.int64)})

    shards = index.where("term is null").unionByName(of_terms.select(index.columns))
    return shards.groupBy("shard").applyInArrow(search, "query long, doc_id long, score long")


def search(index: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """The `top` best documents of an index for each of `queries` (item_id, text).

    Queries equal in both columns are one; a query without a known term finds nothing. Equal scores
    rank by the smaller doc_id, documents without one last. Returns item_id, rank, doc_id and score.
    """
    spark = index.sparkSession
    size = index.where("term is null").agg(F.sum("docs"), F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n))).first()
    distinct = written(queries.select("item_id", "text").distinct().withColumn("query", F.monotonically_increasing_id()), "queries")
    parts = math.ceil(distinct.count() / QUERIES_AT_ONCE)
    found = spark.createDataFrame([], "query long, doc_id long, score long")
    for part in range(parts if size[0] else 0):
        some = distinct.where(F.pmod(F.xxhash64("query"), F.lit(parts)) == part).select("query", "text").collect()
        found = found.unionAll(_search_block(index, [(r.query, Counter(terms(r.text))) for r in some], *size, top))
    order = Window.partitionBy("query").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(distinct, "query").select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents nearest to each benchmark item, by the words they share."""
    return search(build_index(read_table(spark, source_dir, "documents")), read_table(spark, source_dir, "benchmark"))
