"""Quality rules: counts over a text's words and lines, and a line labelling that tells content from boilerplate.

The lines of a text are a chain. A linear-chain conditional random field scores each line by simple
measures (symbols, capitals, repetition, length) and neighbouring lines by learned transitions; Viterbi
decoding labels them together. A document is kept if enough of its words stand in content lines.
The model is fitted on the driver on a bounded sample of documents that people judged good or bad.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.chain import adam, best_path, marginals

LEAST_WORDS = 50
MOST_REPEATED = 50  # percent of the words
LEAST_CONTENT = 0.5  # share of the words
#: Expected number of judged documents of each kind that the model is fitted on.
SAMPLE_PER_CLASS = 300
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
BOILERPLATE, CONTENT = 0, 1
_KINDS: list[np.ndarray] = []


def base_counts(text: str) -> tuple[int, int, int, int, int]:
    """(words, characters in words, symbols, repeated lines, words in repeated three-word windows) of a text."""
    words = text.encode("utf-8", "surrogatepass").split()
    chars = len(text) - sum(text.count(c) for c in SPACES)
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    repeated = 0
    if len(words) > 3:
        numbers: dict[bytes, int] = {}
        at = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.uint64)
        base = np.uint64(len(numbers))
        _, which, times = np.unique((at[:-2] * base + at[1:-1]) * base + at[2:], return_inverse=True, return_counts=True)
        twice = times[which] > 1
        covered = np.zeros(len(words), bool)
        for shift in range(3):
            covered[shift:len(words) - 2 + shift] |= twice
        repeated = int(covered.sum())
    return len(words), chars, sum(text.count(c) for c in SYMBOLS), len(lines) - len(set(lines)), repeated


def _kinds() -> np.ndarray:
    """0 to 4 for every code point: other, letter, capital, digit, punctuation or symbol."""
    if not _KINDS:
        _KINDS.append(np.fromiter((2 if c.isupper() else 1 if c.isalpha() else 3 if c.isdigit() else 0 if c.isspace() else 4
                                   for c in map(chr, range(0x110000))), np.uint8, 0x110000))
    return _KINDS[0]


def line_measures(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Measures of every line that has a word (lines x measures), and the words of each."""
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    if not lines:
        return np.empty((0, 8)), np.empty(0, np.int64)
    codes = np.frombuffer("".join(lines).encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = _kinds()[codes]
    sizes = np.array([len(line) for line in lines])
    starts = np.cumsum(sizes) - sizes
    letters, capitals, digits, marks = (np.add.reduceat((kinds == k).astype(np.int64), starts) for k in (1, 2, 3, 4))
    words = [line.split() or [line] for line in lines]
    counts = np.array([len(w) for w in words])
    distinct = np.array([len(set(w)) for w in words])
    seen: set[str] = set()
    again = np.array([line in seen or bool(seen.add(line)) for line in lines])
    measures = np.stack([np.ones(len(lines)), np.maximum(0, capitals - counts) / (letters + capitals + 1), digits / sizes,
                         np.minimum(1, marks / counts / 2), 1 - distinct / counts, np.where(counts < 4, 1, 0), again,
                         np.minimum(1, np.log1p(counts) / 6)], axis=1)
    return measures, counts


@dataclass
class LineModel:
    weights: np.ndarray  # measures x labels
    moves: np.ndarray
    initial: np.ndarray

    def content_share(self, text: str) -> float:
        """Share of the text's words that stand in content lines; 0 for a text without words."""
        measures, words = line_measures(text)
        if not len(words):
            return 0.0
        path = best_path(measures @ self.weights, self.moves, self.initial)
        return float(words[path == CONTENT].sum() / words.sum())


def fit(rows: Iterable[tuple[str, int]], rounds: int = 300, penalty: float = 1e-4) -> LineModel:
    """Learn from (text, 1 good or 0 bad) pairs, every line taking its text's judgement.

    Each text counts the same. Without judged texts of both kinds all lines are content.
    """
    parts = [(line_measures(text)[0], label) for text, label in sorted(rows)]
    parts = [(m, label) for m, label in parts if len(m)]
    model = LineModel(np.zeros((8, 2)), np.zeros((2, 2)), np.array([0.0, 0.0]))
    if len({label for _, label in parts}) < 2:
        model.weights[0, CONTENT] = 1.0
        return model
    measures = np.concatenate([m for m, _ in parts])
    truth = np.repeat([label for _, label in parts], [len(m) for m, _ in parts])
    first = np.concatenate([np.arange(len(m)) == 0 for m, _ in parts])
    share = np.concatenate([np.full(len(m), 1 / len(m)) for m, _ in parts]) / len(parts)
    inside = np.flatnonzero(~first)
    seen = np.zeros((2, 2))
    np.add.at(seen, (truth[inside - 1], truth[inside]), 1)

    def gradient() -> list[np.ndarray]:
        found, moved = marginals(measures @ model.weights, first, model.moves, model.initial, expected_moves=True)
        found[np.arange(len(truth)), truth] -= 1
        return [measures.T @ (found * share[:, None]) + penalty * model.weights, (moved - seen) / len(truth) + 0.01 * model.moves]

    adam([model.weights, model.moves], gradient, rounds, 0.1)
    return model


def learn(docs: DataFrame, judged: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> LineModel:
    """A model fitted on a bounded sample of ``judged`` (doc_id, quality 0 or 1), picked by a hash of the id."""
    labels = judged.select("doc_id", F.col("quality").alias("label")).filter("doc_id IS NOT NULL AND label IN (0, 1)")
    sizes = {r["label"]: r["n"] for r in labels.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    draw = F.pmod(F.xxhash64("doc_id", F.lit("quality sample")), F.lit(1 << 30)) / float(1 << 30)
    share = F.when(F.col("label") == 1, min(1.0, per_class / sizes.get(1, 1))).otherwise(min(1.0, per_class / sizes.get(0, 1)))
    # The drawn labels are few whatever the size of the table: about per_class of each kind.
    drawn = F.broadcast(labels.filter(draw < share))
    rows = docs.select("doc_id", "text").join(drawn, "doc_id").filter("text IS NOT NULL").select("text", "label").collect()
    return fit([(r["text"], r["label"]) for r in rows])


def judge(docs: DataFrame, model: LineModel, least_content: float = LEAST_CONTENT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, the base counts, ``base_failed``, ``content_share`` and ``kept``.

    A null text has no words and fails like an empty one.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                text = text.as_py() or ""
                rows.append((*base_counts(text), model.content_share(text)))
            columns = list(zip(*rows)) or [[]] * 6
            yield pa.RecordBatch.from_arrays(
                [batch["id"], *(pa.array(c, pa.int64()) for c in columns[:5]), pa.array(columns[5], pa.float64())], ["id", *names, "content_share"])

    schema = "id long, " + ", ".join(f"{n} long" for n in names) + ", content_share double"
    counted = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(run, schema)
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return counted.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("content_share") >= least_content)).withColumnRenamed("id", id_col)
