"""Language identification with Kneser-Ney character models.

One interpolated Kneser-Ney model per language predicts each letter of a word from the
letters before it. A text gets the language with the lowest cross-entropy per character.
Models are fitted on a bounded sample of labelled documents and hold sorted arrays of
n-gram hashes, so a lookup is a binary search and the whole set is small enough to send to
every executor.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.corpus import first_half, is_held_out, read_table

UNDETERMINED = "und"
ORDER = 5
#: Labelled documents taken per language: two thirds fit the model, the rest calibrate it.
SAMPLE_PER_LANGUAGE = 900
#: Probability of a letter that a language has never shown.
UNSEEN = 2.0 ** -16
#: Cross-entropies of longer texts do not get steadier than those of this many characters.
STEADY_CHARS = 200
#: A language with fewer calibration documents than this takes its limit from those of all languages.
LEAST_CALIBRATION = 30
#: This share of a language's calibration documents is taken as usual; the farthest ones may be
#: labelled wrongly. A text may lie FAR of the way from there to where a model guesses blindly.
#: Texts in two known languages lie about half way.
USUAL = 0.9
FAR = 2 / 3
WORD = re.compile(r"[^\W\d_]+")
#: Words whose scores a worker remembers between batches, and texts handled at a time.
CACHED_WORDS = 300_000
TEXTS_AT_ONCE = 500

_BASE = np.uint64(0x9E3779B97F4A7C15)


def _ngrams(words: list[str]) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Characters of the words set between single spaces, as hashes of the n-grams that end there.

    Returns the word's number and the place within the word for each predicted character
    (its letters and the space after it), and per order the n-gram hashes of all positions.
    """
    codes = np.frombuffer((" " + " ".join(words) + " ").encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = codes.astype(np.uint64) + np.uint64(1)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    word = np.repeat(np.arange(len(words)), lengths)
    place = np.arange(1, len(word) + 1) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    hashes = [np.zeros(len(codes), np.uint64)]
    for _ in range(ORDER):
        longer = codes.copy()
        longer[1:] += hashes[-1][:-1] * _BASE
        hashes.append(longer)
    return word, place, hashes


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


class KneserNey:
    """Log-probabilities of seen n-grams and log-weights of seen contexts, by sorted hash."""

    def __init__(self, words: list[str], counts: np.ndarray):
        word, place, hashes = _ngrams(words)
        weight = np.asarray(counts, np.float64)[word]
        at = np.arange(1, len(word) + 1)
        tables = []
        for n in range(1, ORDER + 1):
            i = at[place + 1 >= n]
            grams, first, inverse = np.unique(hashes[n][i], return_index=True, return_inverse=True)
            count = np.bincount(inverse, weight[i - 1])
            tables.append((grams, hashes[n - 1][i[first] - 1], hashes[n - 1][i[first]], count))
        for n in range(1, ORDER):
            # Below the top order an n-gram counts once for each letter seen before it. Those
            # that begin a word have none and keep their plain count.
            grams, context, shorter, count = tables[n - 1]
            extended, variety = np.unique(tables[n][2], return_counts=True)
            j, found = _find(extended, grams)
            tables[n - 1] = (grams, context, shorter, np.where(found, variety[j], count))
        self.grams, self.contexts, below = [], [], None
        for grams, context, shorter, count in tables:
            once, twice = (count == 1).sum(), (count == 2).sum()
            discount = once / (once + 2 * twice) if once and twice else 0.5
            contexts, inverse = np.unique(context, return_inverse=True)
            total = np.bincount(inverse, count)
            left = discount * np.bincount(inverse) / total
            lower = UNSEEN if below is None else below[np.searchsorted(self.grams[-1][0], shorter)]
            below = np.maximum(count - discount, 0) / total[inverse] + left[inverse] * lower
            self.grams.append((grams, np.log(below)))
            self.contexts.append((contexts, np.log(left)))

    def log_likelihood(self, ngrams: tuple[np.ndarray, np.ndarray, list[np.ndarray]], n_words: int) -> np.ndarray:
        """Sum over each word's characters."""
        word, place, hashes = ngrams
        score = np.zeros(len(word))
        open_ = np.arange(len(word))
        for n in range(ORDER, 0, -1):
            i = open_[place[open_] + 1 >= n]
            at, seen = _find(self.grams[n - 1][0], hashes[n][i + 1])
            score[i[seen]] += self.grams[n - 1][1][at[seen]]
            missed = i[~seen]
            at, known = _find(self.contexts[n - 1][0], hashes[n - 1][missed])
            score[missed[known]] += self.contexts[n - 1][1][at[known]]
            open_ = np.concatenate([open_[place[open_] + 1 < n], missed])
        score[open_] += np.log(UNSEEN)
        return np.bincount(word, score, n_words)


class LanguageModel:
    """The models of all languages and how far above its usual cross-entropy a text is in none of them."""

    def __init__(self, counts: dict[str, tuple[list[str], np.ndarray]]):
        self.languages = sorted(counts)
        self.models = [KneserNey(*counts[lang]) for lang in self.languages]
        self.expected = np.zeros(len(self.models))
        self.limits = self._blind()
        self._forget()

    def _blind(self) -> np.ndarray:
        """Where a model predicts a text no better than letters drawn evenly from its alphabet."""
        evenly = np.log([max(2, len(m.grams[0][0])) for m in self.models])
        return (evenly - self.expected) * np.sqrt(STEADY_CHARS)

    def _forget(self) -> None:
        self._rows: dict[str, int] = {}
        self._table = np.zeros((0, len(self.models) + 1))

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("_rows", "_table")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._forget()

    def totals(self, texts: list[str | None]) -> np.ndarray:
        """Per text the log-likelihood in each language and, last, the number of characters."""
        found = [WORD.findall(text.lower()) if text else [] for text in texts]
        new = list(set().union(*found).difference(self._rows))
        if new:
            kept = [w if any(map(str.isalpha, w)) else "" for w in new]
            ngrams = _ngrams(kept)
            length = np.array([len(w) + 1 if w else 0 for w in kept])
            scores = [m.log_likelihood(ngrams, len(kept)) * (length > 0) for m in self.models]
            self._rows.update(zip(new, range(len(self._table), len(self._table) + len(new))))
            self._table = np.concatenate([self._table, np.column_stack([*scores, length])])
        out = np.zeros((len(texts), len(self.models) + 1))
        for i, words in enumerate(found):
            if words:
                rows = np.fromiter(map(self._rows.__getitem__, words), np.int64, len(words))
                out[i] = self._table[rows].sum(axis=0)
        if len(self._rows) > CACHED_WORDS:
            self._rows = first_half(self._rows)
            self._table = self._table[:len(self._rows)].copy()
        return out

    def calibrate(self, texts: list[str], languages: list[str]) -> None:
        """Set each language's limit from labelled texts that the models have not seen.

        A few wrong labels do not move it. With too few texts, blind guessing is the limit.
        """
        totals = self.totals(texts)
        chars = totals[:, -1]
        spreads = []
        for k, lang in enumerate(self.languages):
            own = np.array([x == lang for x in languages], bool) & (chars > 0)
            entropy = -totals[own, k] / chars[own]
            if own.any():
                self.expected[k] = np.median(entropy)
            spreads.append((entropy - self.expected[k]) * np.sqrt(np.minimum(chars[own], STEADY_CHARS)))
        self.limits = self._blind()
        together = np.concatenate(spreads)
        for k, own in enumerate(spreads):
            usual = own if len(own) >= LEAST_CALIBRATION else together
            if len(usual) >= LEAST_CALIBRATION:
                edge = np.quantile(usual, USUAL)
                self.limits[k] = edge + FAR * (self.limits[k] - edge)

    def predict(self, texts: list[str | None]) -> pd.DataFrame:
        """Language, confidence from 0 to 1, and whether the text is in none of the languages.

        Without any known language every text is undetermined, and only one without a letter is rejected.
        """
        totals = self.totals(texts)
        chars = totals[:, -1]
        if not self.models:
            return pd.DataFrame({"language": UNDETERMINED, "score": 0.0, "rejected": chars == 0})
        n = np.maximum(chars, 1)
        entropy = -totals[:, :-1] / n[:, None]
        best = entropy.argmin(axis=1)
        lowest = entropy[np.arange(len(best)), best]
        share = np.exp((lowest[:, None] - entropy) * np.minimum(n, STEADY_CHARS)[:, None])
        excess = (lowest - self.expected[best]) * np.sqrt(np.minimum(n, STEADY_CHARS))
        none = chars == 0
        return pd.DataFrame({
            "language": np.where(none, UNDETERMINED, np.array(self.languages, object)[best]),
            "score": np.where(none, 0.0, 1 / share.sum(axis=1)),
            "rejected": none | (excess > self.limits[best]),
        })


def fit(documents: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit on `documents` (doc_id, text, lang), of which at most `per_language` per language are used.

    Rows without a language, a text or an id take no part. Without any labelled text the model knows no language. The sample is the documents with
    the smallest hash of their id, so it is the same on every run.
    """
    labelled = documents.where("lang is not null and text is not null and doc_id is not null")
    # Hashes are even, so a share of about four times the sample always holds it, and a language
    # with most of the documents sends no more rows to be ranked than any other.
    share = labelled.groupBy("lang").agg((4.0 * per_language / F.count("*")).alias("share"))
    hashed = labelled.select("doc_id", "lang", F.xxhash64("doc_id").alias("hash")).join(F.broadcast(share), "lang")
    by_hash = Window.partitionBy("lang").orderBy("hash", "doc_id")
    chosen = (hashed.where(F.col("hash") / 2.0 ** 64 + 0.5 <= F.col("share"))
              .select("doc_id", F.row_number().over(by_hash).alias("place")).where(F.col("place") <= per_language))
    # One id of eight bytes per sampled document: bounded by the number of languages.
    sample = labelled.select("doc_id", "text", "lang").join(F.broadcast(chosen), "doc_id").toPandas()
    sample = sample.sort_values(["lang", "place"], ignore_index=True)
    fits = sample["place"] % 3 != 0
    counts = {}
    for lang, texts in sample[fits]["text"].groupby(sample["lang"]):
        words = pd.Series([w for text in texts for w in WORD.findall(text.lower())], dtype=object).value_counts()
        if len(words):
            counts[lang] = (list(words.index), words.to_numpy())
    model = LanguageModel(counts)
    if counts:
        model.calibrate(list(sample[~fits]["text"]), list(sample[~fits]["lang"]))
    return model


def identify(model: LanguageModel, spark: SparkSession):
    """A column function: text to struct(language, score, rejected).

    A text that is null or has no letter is `und` with score 0, and rejected. Repeated rows
    get equal results; the whole text counts, however long.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("language string, score double, rejected boolean")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.concat([shared.value.predict(list(texts[i:i + TEXTS_AT_ONCE]))
                             for i in range(0, len(texts), TEXTS_AT_ONCE)] or [shared.value.predict([])],
                            ignore_index=True)

    return predicted.asNondeterministic()  # one call per row, also below a filter on the result


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document, from a model fitted on two thirds of them."""
    documents = read_table(spark, source_dir, "documents")
    model = fit(documents.where(~is_held_out(F.col("doc_id"))))
    return (documents.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"),
                             identify(model, spark)("text").alias("found"))
            .select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score",
                    "found.rejected"))


def keep_identified(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents written in one of the languages that the labelled ones are written in."""
    model = fit(docs.where(~is_held_out(F.col("doc_id"))))
    whole = docs.select(F.struct("*").alias("row"), identify(model, spark)("text").alias("found"))
    return whole.where(~F.col("found.rejected")).select("row.*")
