"""Toxicity of texts whose words may be disguised: 1d10t, i d i o t, idiiiot.

Disguised writing is taken as a noisy channel. Each character may stand for itself, for a letter
that it resembles, or for nothing, if it repeats its neighbour or only separates letters. These choices
form a lattice, and Viterbi decoding picks the path that a character language model, counted over all
documents, finds likeliest. The restored words are then scored by a lexicon: the words and word beginnings
to which a sparse logistic regression on labelled documents gives weight.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.corpus import first_half, read_table, written

#: Longest n-gram of the character model, and the bits of the table that counts all of them.
ORDER, BITS = 5, 20
#: Weight of the shorter context's estimate, in occurrences, and of a character never seen.
PRIOR, UNSEEN = 2.0, 1e-6
#: Letters that a character can stand for; an asterisk hides a vowel.
LOOKS = {"*": "aeiou", "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s",
         "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l", "¡": "i"}
#: Log-probabilities of writing another character, of repeating one, and of a mark between letters.
SWAPPED, REPEATED, PARTED = -1.5, -1.0, -0.5
#: Single characters set apart by blanks, and other words.
SPACED = re.compile(r"(?<!\S)\S(?:[^\S\n]{1,3}\S){2,}(?!\S)")
#: Marks around a word that stand for no letter.
AROUND = ".,;:!?\"'()[]{}<>*#%&-_~=/\\`^«»„“”‘’…¿"
#: A word with letters and with a digit, a mark or a character twice in a row.
ODD = re.compile(r"(?=.*[^\W\d_])[^\W\d_]*?(?:(\w)\1|[\d_]|\W)")
#: Beginnings of longer words are features of their own.
BEGINNING = 4
#: Labelled documents used for training, those with the smallest hash of their id, and the words and
#: beginnings that may enter the lexicon, those that differ most between toxic and other documents.
SAMPLE, FEATURES = 20_000, 2000
CACHED_WORDS = 400_000

_BASE, _MIX, _MASK = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, (1 << 64) - 1


# --- character model ----------------------------------------------------------------------------------

def _count(found: Counter) -> np.ndarray:
    """Occurrences of all n-grams within the words, each word between two blanks, by hash."""
    words = Counter()
    for word, n in found.items():
        words[word.strip(AROUND)] += n
    text = " " + " ".join(words) + " "
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
    length = np.fromiter(map(len, words), np.int64, len(words)) + 1
    weight = np.repeat(np.fromiter(words.values(), np.float64, len(words)), length)
    place = np.arange(1, len(codes)) - np.repeat(np.cumsum(length) - length, length)  # 1 for a word's first letter
    counts = np.zeros(1 << BITS)
    hashes = np.zeros(len(codes), np.uint64)
    counts[0] = weight.sum()
    # The blank before a word is a context, but never predicted.
    counts[_slot(" ")] += sum(words.values())
    for n in range(1, ORDER + 1):
        longer = codes.copy()
        longer[1:] += hashes[:-1] * np.uint64(_BASE)
        hashes = longer
        whole = place + 1 >= n
        slots = (hashes[1:][whole] * np.uint64(_MIX)) >> np.uint64(64 - BITS)
        counts += np.bincount(slots.astype(np.int64), weight[whole], 1 << BITS)
    return counts


def _slot(gram: str) -> int:
    found = 0
    for c in gram:
        found = found * _BASE + ord(c) + 1 & _MASK
    return (found * _MIX & _MASK) >> 64 - BITS


def count_characters(texts: DataFrame) -> np.ndarray:
    """The character model's counts over the column `text`; their number does not grow with the texts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, words = np.zeros(1 << BITS), Counter()
        for batch in batches:
            for text in batch["text"]:
                words.update(text.lower().split())
                if len(words) > CACHED_WORDS:
                    counts += _count(words)
                    words = Counter()
        if words:
            counts += _count(words)
        slots = np.flatnonzero(counts)
        yield pd.DataFrame({"slot": slots, "n": counts[slots]})

    sums = texts.select("text").where("text is not null").mapInPandas(count, "slot int, n double").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(1 << BITS)
    counts[sums["slot"].to_numpy(np.int64)] = sums["n"]
    return counts


# --- decoding -----------------------------------------------------------------------------------------

class Restorer:
    """Restores disguised words by a character model."""

    def __init__(self, counts: np.ndarray):
        self.counts = counts
        self._chances: dict[tuple[str, str], float] = {}

    def __getstate__(self) -> dict:
        return {"counts": self.counts, "_chances": {}}

    def _chance(self, context: str, char: str) -> float:
        """Log-probability of a character after up to ORDER - 1 others of its word."""
        found = self._chances.get((context, char))
        if found is None:
            p = UNSEEN
            for i in range(len(context), -1, -1):
                seen = self.counts[_slot(context[i:])] if i < len(context) else self.counts[0]
                p = (min(self.counts[_slot(context[i:] + char)], seen) + PRIOR * p) / (seen + PRIOR)
            if len(self._chances) > CACHED_WORDS:
                self._chances.clear()
            found = self._chances[context, char] = math.log(p)
        return found

    def decode(self, written_: str) -> tuple[str, ...]:
        """The likeliest words behind what is written; blanks in it separate single characters."""
        paths = {" ": (0.0, None)}  # the last characters decided on: score and all before them
        before = ""
        for c in written_:
            if c == " ":
                options = [("", 0.0), (" ", SWAPPED)]
            else:
                options = [(c, 0.0), *((x, SWAPPED) for x in LOOKS.get(c, ""))]
                if c == before:
                    options.append(("", REPEATED))
                elif not c.isalnum():
                    options.append(("", PARTED))
                before = c
            longer: dict[str, tuple] = {}
            for context, (score, path) in paths.items():
                for char, cost in options:
                    if char == " " and context == " ":
                        continue
                    if char:
                        new = score + cost + self._chance(context, char)
                        after = " " if char == " " else (context + char)[1 - ORDER:]
                        step = (path, char)
                    else:
                        new, after, step = score + cost, context, path
                    if after not in longer or longer[after][0] < new:
                        longer[after] = new, step
            paths = longer
        _, path = max(((score + (self._chance(context, " ") if context != " " else 0.0), path)
                       for context, (score, path) in paths.items()), key=lambda p: p[0])
        letters = []
        while path:
            path, char = path
            letters.append(char)
        return tuple("".join(reversed(letters)).split())

    def restore(self, unit: str) -> tuple[str, ...]:
        """The words behind a word, or behind single characters with blanks between them."""
        unit = unit.strip(AROUND)
        return self.decode(unit) if ODD.match(unit) else (unit,) if unit else ()


def units(text: str | None) -> set[str]:
    """What is to be restored in a text: its different words, and characters set apart by blanks."""
    text = text.lower() if text else ""
    found = set(text.split())
    if sum(len(w) == 1 for w in found) > 1:
        found.update(" ".join(s.split()) for s in SPACED.findall(text))
    return found


def features(word: str) -> tuple[str, ...]:
    """A restored word as the lexicon knows it: whole and, if it is long, by its beginning."""
    return (word, word[:BEGINNING] + "*") if len(word) > BEGINNING else (word,)


# --- lexicon ------------------------------------------------------------------------------------------

def fit(documents: DataFrame, labels: DataFrame, restorer: Restorer) -> tuple[dict[str, float], float]:
    """The weight of each telling word or beginning, and the intercept.

    `documents` holds doc_id and text, `labels` doc_id and toxic, 0 or 1. At most SAMPLE labels are used;
    rows without an id or a label take no part. Without any label no text is toxic.
    """
    shared = documents.sparkSession.sparkContext.broadcast(restorer)

    @F.pandas_udf("array<string>")
    def restored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[str, tuple[str, ...]] = {}
        for texts in batches:
            found = []
            for text in texts:
                words = units(text)
                known = first_half(known) if len(known) > CACHED_WORDS else known
                for unit in words.difference(known):
                    known[unit] = tuple(f for w in shared.value.restore(unit) for f in features(w))
                found.append(sorted({f for unit in words for f in known[unit]}))
            yield pd.Series(found)

    chosen = (labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("double").alias("label")).distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(SAMPLE))
    sample = written(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", restored("text").alias("words")), "toxicity-sample")
    total, toxic = sample.agg(F.count("*"), F.sum("label")).first()
    if not total:
        return {}, -math.inf
    texts, of_toxic = F.count("*"), F.sum("label")
    evidence = F.pow(of_toxic * total - texts * toxic, 2) / (texts * (total - texts + 1))  # chi-squared, but for a factor
    telling = (sample.select("label", F.explode("words").alias("word")).groupBy("word").agg(texts.alias("texts"), evidence.alias("evidence"))
               .where("texts > 1").orderBy(F.col("evidence").desc(), "word").limit(FEATURES))
    found = [r.word for r in telling.collect()]
    if not found:
        return {}, math.log((toxic + 0.5) / (total - toxic + 0.5))
    words = CountVectorizerModel.from_vocabulary(found, inputCol="words", outputCol="features")
    model = LogisticRegression(regParam=1e-4, elasticNetParam=1.0, standardization=False, maxIter=60).fit(words.transform(sample))
    weights = model.coefficients.toArray()
    return {words.vocabulary[i]: float(weights[i]) for i in np.flatnonzero(weights)}, float(model.intercept)


_MARKS = re.compile("[" + re.escape("".join(c for c in LOOKS if not c.isalnum())) + "]")
_ALIKE = str.maketrans({c: letters[0] for c, letters in LOOKS.items() if c.isalnum()} | {"l": "i"})


def _outline(word: str) -> str:
    """What no choice of the channel changes in a word without marks that can be letters."""
    return re.sub(r"(.)\1+", r"\1", re.sub(r"[\W_]", "", word).translate(_ALIKE))


class Lexicon:
    """Adds up the weights of a text's restored words."""

    def __init__(self, restorer: Restorer, weights: dict[str, float], intercept: float):
        self.restorer, self.weights, self.intercept = restorer, weights, intercept
        self.outlines = {_outline(f) for f in weights}
        self.known: dict[str, tuple[str, ...]] = {}

    def _telling(self, unit: str) -> tuple[str, ...]:
        word = unit.strip(AROUND)
        if ODD.match(word) and " " not in word and not _MARKS.search(word):
            # Only a word that has the outline of an entry, or begins with it, can be restored to one.
            outline = _outline(word)
            if not any(outline[:i] in self.outlines for i in range(1, len(outline) + 1)):
                return ()
        return tuple(f for w in self.restorer.restore(unit) for f in features(w) if f in self.weights)

    def score(self, text: str | None) -> float:
        """Log-odds of a text to be toxic."""
        found = units(text)
        if len(self.known) > CACHED_WORDS:
            self.known = first_half(self.known)
        for unit in found.difference(self.known):
            self.known[unit] = self._telling(unit)
        return self.intercept + sum(self.weights[f] for f in sorted({f for unit in found for f in self.known[unit]}))


def toxicity(lexicon: Lexicon, spark: SparkSession):
    """A column function: text to the probability of being toxic. A null text scores as an empty one."""
    shared = spark.sparkContext.broadcast(lexicon)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            odds = np.array([shared.value.score(text) for text in texts], np.float64)
            yield pd.Series(1 / (1 + np.exp(-np.clip(odds, -700, 700))))

    return score


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    documents = read_table(spark, source_dir, "documents")
    restorer = Restorer(count_characters(documents))
    lexicon = Lexicon(restorer, *fit(documents.where(~held_out), read_table(spark, source_dir, "labels").where(~held_out), restorer))
    scored = documents.select("doc_id", held_out.alias("held_out"), toxicity(lexicon, spark)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
