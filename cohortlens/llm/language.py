"""Language identification by a linear-chain conditional random field over the words of a text.

Every word is scored for every language from its letter trigrams (word ends included), its first and last
three letters and the word itself, all hashed into one weight table. Learned transition weights make
neighbouring words agree, so a text that switches language gets one stretch per language. The
forward-backward pass gives each word its language probabilities; a document's language is the one with
the largest share of them, and that share is its score.

The weights are learned on the driver from a bounded sample of labelled documents. Their lines are strung
together in random order, which shows the model where a language changes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from cohortlens.llm.batches import text_groups
from cohortlens.llm.chain import adam, marginals

UNDETERMINED = "und"
#: Expected number of labelled documents that the model is fitted on, for each language.
SAMPLE_PER_LANGUAGE = 60
_BITS = 18
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)
_LETTERS: list[np.ndarray] = []


def _is_letter(codes: np.ndarray) -> np.ndarray:
    if not _LETTERS:
        _LETTERS.append(np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000))
    return _LETTERS[0][codes]


def _bucket(values: np.ndarray) -> np.ndarray:
    return ((values ^ values >> np.uint64(29)) * _FACTORS[3] >> np.uint64(64 - _BITS)).astype(np.int64)


@dataclass
class Words:
    """Hashed features of the words of several texts, which lie end to end."""

    doc: np.ndarray  # of each word, the text that holds it
    grams: np.ndarray  # of each letter, the bucket of the trigram around it
    starts: np.ndarray  # of each word, its first letter
    sizes: np.ndarray
    extras: np.ndarray  # words x 3: buckets of first letters, last letters, whole word


def words_of(texts: list[str]) -> Words:
    codes = [np.frombuffer(("\n" + t.lower() + "\n").encode("utf-32-le", "surrogatepass"), np.uint32) for t in texts]
    ends = np.cumsum([len(c) for c in codes])
    code = np.concatenate([*codes, np.zeros(3, np.uint32)]).astype(np.uint64)
    letter = _is_letter(code.astype(np.int64))
    code[~letter] = 0
    at = np.flatnonzero(letter)
    first = np.flatnonzero(~letter[at - 1])
    sizes = np.diff(np.concatenate((first, [len(at)])))
    a, b, c, d = _FACTORS
    grams = _bucket(code[at - 1] * a + code[at] * b + code[at + 1] * c)
    if not len(first):
        return Words(np.empty(0, np.int64), grams, first, sizes, np.empty((0, 3), np.int64))
    head = at[first]
    tail = head + sizes - 1
    place = (np.arange(len(at)) - np.repeat(first, sizes)).astype(np.uint64)
    whole = np.add.reduceat(code[at] * (place * a + d | np.uint64(1)), first)
    second, third = code[head + 1], np.where(sizes > 2, code[np.minimum(head + 2, len(code) - 1)], 0)
    late = np.where(sizes > 2, code[np.maximum(tail - 2, 0)], 0)
    extras = np.stack([_bucket(code[head] * b + second * c + third * d + a),
                       _bucket(late * b + code[tail - 1] * c + code[tail] * d + b), _bucket(whole * c + c)], axis=1)
    return Words(np.searchsorted(ends, head, "right"), grams, first, sizes, extras)


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # buckets x languages
    moves: np.ndarray
    initial: np.ndarray

    def scores(self, words: Words) -> np.ndarray:
        if not len(words.starts):
            return np.empty((0, len(self.languages)))
        grams = np.add.reduceat(self.weights[words.grams], words.starts, axis=0) / words.sizes[:, None]
        return grams + self.weights[words.extras].sum(axis=1)

    def word_languages(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(text of each word, probability of every language for each word)."""
        words = words_of(texts)
        first = np.concatenate(([True], words.doc[1:] != words.doc[:-1]))[: len(words.doc)]
        return words.doc, marginals(self.scores(words), first, self.moves, self.initial)[0]

    def predict(self, texts: list[str]) -> list[tuple[str, float]]:
        """Language and score of each text; a text without a letter is undetermined with score 0."""
        doc, found = self.word_languages(texts)
        counts = np.bincount(doc, minlength=len(texts))
        sums = np.stack([np.bincount(doc, found[:, k], len(texts)) for k in range(len(self.languages))], axis=1)
        shares = sums / np.maximum(counts, 1)[:, None]
        best = shares.argmax(axis=1)
        return [(self.languages[b], float(min(1.0, s[b]))) if n else (UNDETERMINED, 0.0)
                for n, b, s in zip(counts, best, shares)]

    def sureness(self, texts: list[str]) -> np.ndarray:
        """Mean probability of each word's likeliest language, for each text; 0 for a text without a letter.

        A model that knows no language doubts no word.
        """
        doc, found = self.word_languages(texts) if self.languages else (words_of(texts).doc, np.empty((0, 0)))
        sure = np.bincount(doc, found.max(axis=1) if self.languages else None, len(texts))
        return sure / np.maximum(np.bincount(doc, minlength=len(texts)), 1)


def fit(rows: Iterable[tuple[str, str]], rounds: int = 25, seed: int = 7, penalty: float = 1e-6) -> LanguageModel:
    """Learn from (text, language) pairs; without any, every text will be undetermined."""
    rows = sorted((lang, line) for text, lang in rows for line in text.split("\n") if line)
    languages = sorted({lang for lang, _ in rows})
    states = len(languages)
    model = LanguageModel(languages, np.zeros((1 << _BITS, states), np.float32), np.zeros((states, states)), np.zeros(states))
    order = np.random.default_rng(seed).permutation(len(rows))
    words = words_of([rows[i][1] for i in order])
    if states < 2 or not len(words.doc):
        return model
    truth = np.array([languages.index(rows[i][0]) for i in order])[words.doc]
    first = np.zeros(len(truth), bool)
    first[0] = True
    seen = np.zeros((states, states))
    np.add.at(seen, (truth[:-1], truth[1:]), 1)
    letters = np.repeat(np.arange(len(truth)), words.sizes)

    def gradient() -> list[np.ndarray]:
        found, moved = marginals(model.scores(words), first, model.moves, model.initial, expected_moves=True)
        found[np.arange(len(truth)), truth] -= 1
        spread = (found / words.sizes[:, None])[letters]
        out = np.stack([np.bincount(words.grams, spread[:, k], 1 << _BITS)
                        + np.bincount(words.extras.ravel(), np.repeat(found[:, k], 3), 1 << _BITS)
                        for k in range(states)], axis=1)
        return [(out / len(truth) + penalty * model.weights).astype(np.float32), (moved - seen) / len(truth) + penalty * model.moves]

    adam([model.weights, model.moves], gradient, rounds, 0.15)
    return model


def labelled_sample(docs: DataFrame, per_language: int, text: Column, lang: Column, key: Column) -> list[tuple[str, str]]:
    """About ``per_language`` texts of each language, picked by a hash of ``key``, so reruns agree."""
    rows = docs.select(text.alias("text"), lang.alias("lang"), key.alias("key")).filter("text IS NOT NULL AND lang IS NOT NULL")
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not sizes:
        return []
    draw = F.pmod(F.xxhash64("key", F.lit("language sample")), F.lit(1 << 30)) / float(1 << 30)
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, per_language / n))])
    return [(r["text"], r["lang"]) for r in rows.filter(draw < share[F.col("lang")]).select("text", "lang").collect()]


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text", carried: list[str] | None = None) -> DataFrame:
    """Every row with ``lang_pred`` and ``score`` (0 to 1); null or letterless texts are ``und`` with 0.

    ``carried`` names the columns to return besides the two (all by default). They come first and as they
    are, so a column of ``docs`` that is itself called ``score`` stays and should be left out of ``carried``.
    """
    row = F.struct(*[f"`{c}`" for c in (docs.columns if carried is None else carried)]).alias("row")
    rows = docs.select(row, F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for _, texts in text_groups(batch["text"]):
                found += model.predict(texts) if model.languages else [(UNDETERMINED, 0.0)] * len(texts)
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array([x[0] for x in found], pa.string()),
                                              pa.array([x[1] for x in found], pa.float64())], ["row", "lang_pred", "score"])

    schema = StructType([rows.schema["row"], StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return rows.mapInArrow(run, schema).select("row.*", "lang_pred", "score")


def drop_unidentified(docs: DataFrame, model: LanguageModel, least_score: float = 0.5, text_col: str = "text") -> DataFrame:
    """``docs`` without the texts that have no letter or whose words are, on average, in no language with ``least_score``.

    Texts in several languages stay if each word's is clear. A model that knows no language drops only texts without a letter.
    """
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for _, texts in text_groups(batch.column(at)):
                sure = model.sureness(texts)
                kept += ((sure > 0) & (sure >= least_score)).tolist()
            yield batch.filter(pa.array(kept, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def learn(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE, id_col: str = "doc_id", text_col: str = "text",
          lang_col: str = "lang") -> LanguageModel:
    """A model fitted on a bounded sample of the rows whose language is given."""
    return fit(labelled_sample(docs, per_language, F.col(text_col), F.col(lang_col), F.col(id_col)))
