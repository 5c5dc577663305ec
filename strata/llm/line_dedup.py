"""Removal of lines that many documents repeat.

Each long line is known by a 128-bit hash of its normalised form. Hashes are range
partitioned and sorted by document and position, and one pass over each partition tells
which occurrence stays. What comes back per document is a compressed bitmap of the lines to
keep; texts are read again only to apply it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.corpus import read_table, written

MIN_CHARS = 40
MIN_DOCUMENTS = 5
#: A hash with more than this share of all occurrences is handled apart from the ranges.
HOT_SHARE = 0.001
BLANKS = "\t\n\x0b\x0c\r "
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
NO_ID = -(2 ** 63)


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _identity(docs: DataFrame) -> list[Column]:
    """What tells documents apart: the id (a missing one is the smallest) and, if it repeats, the text."""
    return [F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"), F.xxhash64("text").alias("version")]


def keep_bitmaps(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Bitmaps of the lines to keep, as (id, version, words array<struct<word, bits>>).

    `docs` has (doc_id, text). Bit b of word w stands for line 64 w + b. Words whose 64 lines
    all stay are left out, and so are documents that lose no line. A line is dropped if its
    key (blanks stripped, A-Z lower-cased, `min_chars` or more code points) occurs in
    `min_documents` or more documents and a larger id has it too.
    """
    found = (docs.select(*_identity(docs), F.posexplode(_lines(F.translate("text", UPPER, LOWER))).alias("line", "key"))
             .withColumn("key", F.btrim("key", F.lit(BLANKS)))
             .where(F.length("key") >= min_chars)
             .select(F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"), "id", "version", "line"))
    found = written(found, "line-hashes")
    # At most 1 / HOT_SHARE hashes can exceed the share, however large the corpus.
    hot = F.col("h1").isin(found.freqItems(["h1"], HOT_SHARE).first()[0] or [])

    # Occurrences of the other hashes: each range partition holds whole keys, sorted by document.
    by_document = Window.partitionBy("h1", "h2").orderBy(F.desc("id"))
    ranged = (found.where(~hot).repartitionByRange("h1")
              .withColumn("nth", F.dense_rank().over(by_document))
              .withColumn("documents", F.max("nth").over(Window.partitionBy("h1", "h2")))
              .where((F.col("nth") > 1) & (F.col("documents") >= min_documents)))
    # A hot key is counted before it is shuffled; its few totals go back to the occurrences.
    totals = (found.where(hot).groupBy("h1", "h2").agg(F.countDistinct("id").alias("documents"), F.max("id").alias("last"))
              .where(F.col("documents") >= min_documents))
    common = found.where(hot).join(F.broadcast(totals), ["h1", "h2"]).where(F.col("id") < F.col("last"))

    columns = ["id", "version", "line"]
    return (ranged.select(columns).unionByName(common.select(columns))
            .groupBy("id", "version", F.floor(F.col("line") / 64).cast("int").alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, line % 64)")).alias("dropped"))
            .groupBy("id", "version")
            .agg(F.collect_list(F.struct("word", F.bitwise_not("dropped").alias("bits"))).alias("words")))


def dropped_lines(words: Column) -> Column:
    """Numbers of the lines whose bit is not set."""
    each = F.transform(words, lambda w: F.transform(
        F.filter(F.sequence(F.lit(0), F.lit(63)), lambda b: F.getbit(w["bits"], b) == 0), lambda b: w["word"] * 64 + b))
    return F.flatten(each)


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Add to (row, id, version) of `docs` the lines of row.text before and after dropping."""
    lines = _lines(F.col("row.text"))
    places = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), dropped_lines(F.col("words")))
    return (docs.join(bitmaps, ["id", "version"], "left").withColumn("lines", lines)
            .withColumn("kept", F.when(F.col("words").isNull(), F.col("lines"))
                        .otherwise(F.transform(places, lambda i: F.col("lines")[i]))))


def deduplicated(docs: DataFrame) -> DataFrame:
    """Each row of `docs` as `row`, with its `lines` and the lines `kept`.

    A null text is one empty line. Rows that repeat an id count as one document. Rows without
    an id count together as the document with the smallest id.
    """
    whole = docs.select(F.struct("*").alias("row"), *_identity(docs))
    return apply_bitmaps(whole, keep_bitmaps(docs.select("doc_id", "text")))


def line_dedup_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines and dropped lines of every document, and the digest of what is left of its text."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return deduplicated(docs).select(
        "row.doc_id", F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped"),
        F.sha2(F.array_join("kept", "\n"), 256).alias("kept_sha256"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without the lines that others repeat; one that loses every line has an empty text."""
    left = deduplicated(docs)
    text = F.when(F.size("kept") == F.size("lines"), F.col("row.text")).otherwise(F.array_join("kept", "\n"))
    return left.select(F.col("row").withField("text", text).alias("row")).select("row.*")
