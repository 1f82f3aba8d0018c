"""Toxicity scores of texts whose insults may be disguised, as in ``1d10t``, ``i d i o t`` or ``iiidiot``.

A disguise is read as a noisy channel. Every character of a disguised stretch has several readings (a digit may
stand for a letter, a repeated letter for one, a space for nothing), which form a lattice. Viterbi decoding finds
its likeliest path under a character language model counted over all texts. Other words have one reading only and
are not decoded.

The restored text is scored with a list of word beginnings that toxic documents use more, learned from labelled ones.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.batches import text_groups
from cohortlens.llm.chain import adam

#: Expected number of labelled documents of each kind that the scores are learned from.
SAMPLE_PER_CLASS = 2000
#: How many times as frequent in toxic documents a word's beginning must be.
LEAST_RATIO = 8
#: Characters that stand for letters.
READINGS = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
            "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "*": "aeiou"}
#: Cost of a reading in natural logarithms: a sign for a letter, a repeated letter or separator left out, a sign that stays a sign.
AS_LETTER, LEFT_OUT, AS_SIGN = 1.0, 0.5, 3.0
_LETTER, _SIGN, _LAST = r"[^\W\d_]", r"[0-9@$!|+*]", r"[0-9@$]"
#: Disguised words within a token: signs between, before or behind its letters (1d10t), single characters with separators (i.d.i.o.t).
DISGUISED = re.compile(
    rf"(?<![\w@$!|+*])(?:{_SIGN}{{1,3}}+{_LETTER}++|{_LETTER}++(?:{_SIGN}{{1,4}}+{_LETTER}++|{_LAST}{{1,4}}+))(?:{_SIGN}{{1,4}}+{_LETTER}++)*+{_LAST}{{0,4}}+"
    rf"|(?<![\w@$])[^\W_](?:[._-](?:{_LETTER}|{_LAST})(?![\w@$])){{2,}}+")
#: Those that need the whole text: i d i o t, idiooot.
SPACED = re.compile(rf"(?<!\S)\S(?: (?:{_LETTER}|{_LAST})(?!\S)){{2,}}+")
REPEATED = re.compile(rf"(?<!\S)\S*?({_LETTER})\1\1\S*+")
WORD = re.compile(rf"{_LETTER}+")
_BREAK = re.compile(r"[\W\d_]+")

ORDER, _BITS = 4, 20
_FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)
_MASK = (1 << 64) - 1


def gram_counts(texts: list[str]) -> np.ndarray:
    """How often every run of 1 to ``ORDER`` characters occurs, by its bucket; anything but letters is one line break."""
    joined = "\n" * (ORDER - 1) + "\n".join(_BREAK.sub("\n", text.lower()) for text in texts)
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    total = np.full(len(codes) - ORDER + 1, ORDER, np.uint64)
    buckets = []
    for back in range(ORDER):
        total = total + (codes[ORDER - 1 - back: len(codes) - back] + np.uint64(1)) * np.uint64(_FACTORS[back])
        buckets.append(_bucket(total).astype(np.int64))
    return np.bincount(np.concatenate(buckets), minlength=1 << _BITS)


def _bucket(total):
    """The bucket of a sum of weighted characters, given as an array or as one number."""
    if isinstance(total, int):
        return ((total ^ total >> 29) * _FACTORS[3] & _MASK) >> 64 - _BITS
    return (total ^ total >> np.uint64(29)) * np.uint64(_FACTORS[3]) >> np.uint64(64 - _BITS)


@dataclass
class CharacterModel:
    """Chances of the next letter after up to three others, from hashed counts."""

    counts: np.ndarray
    known: dict = field(default_factory=dict)

    def __post_init__(self):
        self.total = int(self.counts.sum()) // ORDER
        self.word_of = lru_cache(1 << 16)(self._word_of)

    def __reduce__(self):
        return CharacterModel, (self.counts,)

    def count(self, gram: str) -> int:
        total = ORDER
        for back, c in enumerate(reversed(gram)):
            total += (ord(c) + 1) * _FACTORS[back]
        return int(self.counts[_bucket(total & _MASK)])

    def cost(self, before: str, letter: str) -> float:
        """Negative logarithm of the chance that ``letter`` follows ``before``; shorter contexts fill in for rare ones."""
        gram = before + letter
        if gram not in self.known:
            if len(self.known) > 1 << 18:
                self.known.clear()
            chance = 1e-4
            for start in range(len(before), -1, -1):
                n = self.count(gram[start:])
                chance = (n + 5 * chance) / (max(n, self.count(before[start:]) if start < len(before) else self.total) + 5)
            self.known[gram] = -math.log(chance)
        return self.known[gram]

    def words(self, text: str) -> list[str]:
        """The words of ``text`` in lower case, disguised ones restored; entries may hold several words or none."""
        text = text.lower()
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        same = codes[1:] == codes[:-1]
        if (same[1:] & same[:-1]).any():
            text = REPEATED.sub(self._decoded, text)
        return [t if t.isalpha() else self.word_of(t) for t in SPACED.sub(self._decoded, text).split()]

    def _decoded(self, found: re.Match) -> str:
        return self.decode(found[0]) if WORD.search(found[0]) else found[0]

    def _word_of(self, token: str) -> str:
        return "\n".join(WORD.findall(DISGUISED.sub(self._decoded, token)))

    def decode(self, stretch: str) -> str:
        """The likeliest path through the readings of every character (Viterbi), in words parted by line breaks."""
        paths: dict[str, tuple[float, int]] = {"\n": (0.0, -1)}  # by the last letters of the word: cost and last step
        steps: list[tuple[str, int]] = []  # letter of each step, and the step before it
        for options in readings(stretch):
            found: dict[str, tuple[float, str, int]] = {}
            for before, (cost, step) in paths.items():
                for letter, own in options:
                    after = letter if letter == "\n" else (before + letter)[1 - ORDER:]
                    option = (cost + own + (self.cost(before, letter) if letter else 0.0), letter, step)
                    if after not in found or option < found[after]:
                        found[after] = option
            paths = {}
            for after, (cost, letter, step) in found.items():
                if letter:
                    steps.append((letter, step))
                paths[after] = (cost, len(steps) - 1 if letter else step)
        _, step = min((cost + self.cost(before, "\n"), step) for before, (cost, step) in paths.items())
        letters = []
        while step >= 0:
            letter, step = steps[step]
            letters.append(letter)
        return "".join(reversed(letters))


def readings(stretch: str) -> Iterator[list[tuple[str, float]]]:
    """For every character what it may stand for, each with its cost: a letter, a break between words or nothing."""
    at = 0
    while at < len(stretch):
        c, run = stretch[at], 1
        if c.isalpha():
            while stretch.startswith(c, at + run):
                run += 1
            yield [(c, 0.0)]
            if run > 1:  # of three or more equal letters, one or two are meant
                yield [(c, 0.0)] if run == 2 else [(c, 0.0), ("", LEFT_OUT)]
        elif c in READINGS:
            yield [(letter, AS_LETTER) for letter in READINGS[c]] + [("\n", AS_SIGN)]
        else:
            yield [("\n", 0.0), ("", LEFT_OUT)]
        at += run


def learn_characters(docs: DataFrame, text_col: str = "text") -> CharacterModel:
    """A character model of every text; the driver gets one count for each of 2^20 buckets at most."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << _BITS, np.int64)
        for batch in batches:
            for _, texts in text_groups(batch["text"], 1 << 20):
                counts += gram_counts(texts)
        buckets = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(buckets, pa.int64()), pa.array(counts[buckets], pa.int64())], ["bucket", "n"])

    found = docs.select(F.col(text_col).alias("text")).mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    table, counts = found.toArrow(), np.zeros(1 << _BITS, np.int64)
    counts[table["bucket"].to_numpy()] = table["n"].to_numpy()
    return CharacterModel(counts)


def beginnings(word: str) -> list[str]:
    """The word's first 3 to 8 letters, and the whole word, marked by a line break."""
    return [word[:size] for size in range(3, min(len(word), 8) + 1)] + [word + "\n"]


def toxic_beginnings(texts: list[set[str]], toxic: list[int]) -> list[str]:
    """Word beginnings that are clearly more frequent in toxic documents, judged by how many hold them."""
    sizes, counts = Counter(toxic), (Counter(), Counter())
    for words, label in zip(texts, toxic):
        counts[label].update({b for word in words for b in beginnings(word)})
    out = []
    for b, n in counts[1].items():
        other = counts[0][b] + 0.5
        ratio = math.log(n / sizes[1] * (sizes[0] + 1) / other)
        if ratio > max(math.log(LEAST_RATIO), 3 * math.sqrt(1 / n + 1 / other)):
            out.append(b)
    return sorted(out)


@dataclass
class ToxicityModel:
    characters: CharacterModel
    beginnings: list[str]
    weights: np.ndarray  # of each beginning, of the text's length and of every text

    def __post_init__(self):
        self.finder = ahocorasick.Automaton()
        for at, beginning in enumerate(self.beginnings):
            self.finder.add_word("\n" + beginning, at)
        self.finder.make_automaton()

    def __reduce__(self):
        return ToxicityModel, (self.characters, self.beginnings, self.weights)

    def measures(self, text: str) -> tuple[list[int], list[float]]:
        """Places and sizes of a text's measures: how often it has each beginning, and its length, in logarithms."""
        words = "\n".join(["", *self.characters.words(text), ""])
        found = Counter(at for _, at in self.finder.iter(words)) if self.beginnings else {}
        last = len(self.beginnings)
        return [*found, last, last + 1], [*map(math.log1p, found.values()), math.log1p(words.count("\n")) / 10, 1.0]

    def score(self, text: str) -> float:
        at, sizes = self.measures(text)
        return 1 / (1 + math.exp(-float(np.clip(self.weights[at] @ sizes, -30, 30))))


def fit(rows: Iterable[tuple[str, int]], characters: CharacterModel, rounds: int = 200, penalty: float = 1e-3) -> ToxicityModel:
    """Learn from (text, 1 toxic or 0 clean) pairs by a penalised logistic fit; without both kinds every score is 0."""
    rows = sorted(set(rows))
    truth = np.array([label for _, label in rows])
    if len(set(truth.tolist())) < 2:
        return ToxicityModel(characters, [], np.array([0.0, -30.0]))
    texts = [set("\n".join(characters.words(text)).split("\n")) for text, _ in rows]
    chosen = toxic_beginnings(texts, truth.tolist())
    model = ToxicityModel(characters, chosen, np.zeros(len(chosen) + 2))
    measures = np.zeros((len(rows), len(chosen) + 2), np.float32)
    for row, (text, _) in zip(measures, rows):
        at, sizes = model.measures(text)
        row[at] = sizes
    share = np.where(truth == 1, 0.5 / truth.sum(), 0.5 / (len(truth) - truth.sum()))
    penalties = np.array([penalty] * len(chosen) + [0.0, 0.0])

    def gradient() -> list[np.ndarray]:
        found = 1 / (1 + np.exp(-np.clip(measures @ model.weights, -30, 30)))
        return [(share * (found - truth)).astype(np.float32) @ measures + penalties * model.weights]

    adam([model.weights], gradient, rounds, 0.1)
    return model


def learn(docs: DataFrame, labels: DataFrame, characters: CharacterModel, per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """A model fitted on a bounded sample of ``labels`` (doc_id, toxic 0 or 1), picked by a hash of the id."""
    known = labels.select("doc_id", F.col("toxic").alias("label")).filter("doc_id IS NOT NULL AND label IN (0, 1)").distinct()
    sizes = {r["label"]: r["n"] for r in known.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    draw = F.pmod(F.xxhash64("doc_id", F.lit("toxicity sample")), F.lit(1 << 30)) / float(1 << 30)
    share = F.when(F.col("label") == 1, min(1.0, per_class / sizes.get(1, 1))).otherwise(min(1.0, per_class / sizes.get(0, 1)))
    # The drawn labels are few whatever the size of the table: about per_class of each kind.
    drawn = F.broadcast(known.filter(draw < share))
    rows = docs.select("doc_id", "text").join(drawn, "doc_id").filter("text IS NOT NULL").select("text", "label").collect()
    return fit([(r["text"], r["label"]) for r in rows], characters)


def score_texts(docs: DataFrame, model: ToxicityModel, text_col: str = "text", carried: list[str] | None = None) -> DataFrame:
    """Every row with ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on). A null text scores like an empty one.

    ``carried`` names the columns to return besides the two (all by default); they come first and as they are.
    """
    rows = docs.select(F.struct(*[f"`{c}`" for c in (docs.columns if carried is None else carried)]).alias("row"),
                       F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(text) for _, texts in text_groups(batch["text"]) for text in texts]
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(scores, pa.float64())], ["row", "score"])

    schema = rows.select("row", F.lit(0.0).alias("score")).schema
    return rows.mapInArrow(run, schema).select("row.*", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
