"""Finding benchmark passages in documents by q-gram filtering and banded alignment.

A passage of n characters that occurs in a text with at most k edits still shares n - q + 1 - k*q of its
character q-grams with it, all on diagonals (text position minus passage position) that lie within 2k of
each other. So shared q-grams are counted in bands of diagonals, each overlapping the next by half, and
only regions whose band reaches that count are aligned. The filter loses no occurrence within the budget.

Texts are compared by their letters and digits, lower-cased, with one space between words. The passages
are cut into blocks of bounded size, and every document is searched for each block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.batches import text_groups

GRAM_CHARS = 12
EDIT_SHARE = 0.05
#: Characters of benchmark passages that one search holds in memory.
BLOCK_CHARS = 8_000_000
_TABLE_BITS = 22
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_PLAIN: list[np.ndarray] = []


def plain_codes(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased letters and digits with one space after each word, and where each of them stood."""
    if not _PLAIN:
        kept = (chr(c) for c in range(0x110000))
        _PLAIN.append(np.fromiter((ord(x.lower()[0]) if x.isalnum() else 0 for x in kept), np.uint32, 0x110000))
    plain = _PLAIN[0][codes]
    kept = plain > 0
    kept[1:] |= kept[:-1] & (plain[1:] == 0)
    at = np.flatnonzero(kept)
    return np.where(plain[at] > 0, plain[at], 32), at


def codes_of(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def gram_hashes(codes: np.ndarray, size: int = GRAM_CHARS) -> np.ndarray:
    """A hash of the ``size`` codes from every position that has as many after it."""
    out, covered = np.zeros(max(0, len(codes) - size + 1), np.uint64), 0
    power, width = codes.astype(np.uint64) + np.uint64(1), 1
    with np.errstate(over="ignore"):
        while size:
            if size & width:
                out = out * _FACTOR ** np.uint64(width) + power[covered:covered + len(out)]
                covered += width
                size -= width
            power = power[:-width] * _FACTOR ** np.uint64(width) + power[width:] if size else power
            width *= 2
        return (out ^ out >> np.uint64(31)) * _FACTOR


def edits_within(passage: np.ndarray, region: np.ndarray, budget: int) -> tuple[int, int, int] | None:
    """(edits, start, end) of the best occurrence of the passage anywhere in the region, if within budget.

    Only the band of diagonals that an occurrence within budget can touch is filled in: entry d of a row stands for
    the place row + d - budget of the region.
    """
    width = len(region) - len(passage) + 2 * budget + 1
    if width < 1:
        return None
    far = len(passage) + len(region) + 1
    padded = np.concatenate((np.full(budget + 1, -1, np.int64), region, np.full(budget + 1, -1, np.int64)))
    band = np.arange(width)
    inside = (band >= budget) & (band - budget <= len(region))
    cost, start = np.where(inside, 0, far), band - budget
    for row, code in enumerate(passage, 1):
        change = cost + (padded[row:row + width] != code)
        drop = np.append(cost[1:], far) + 1
        below, origin = np.minimum(change, drop), np.where(change <= drop, start, np.append(start[1:], 0))
        below[: max(0, budget - row)] = far  # places before the region
        below[max(0, len(region) + budget - row + 1):] = far
        level = below - band
        lowest = np.minimum.accumulate(level)
        source = np.maximum.accumulate(np.where(level == lowest, band, 0))
        cost, start = lowest + band, origin[source]
        if cost.min() > budget:
            return None
    end = int(cost.argmin())
    return int(cost[end]), int(start[end]), end + len(passage) - budget


class PassageIndex:
    """The q-grams of a block of passages. Passages shorter than a q-gram cannot be searched for."""

    def __init__(self, items: list[tuple[int, str]], gram_chars: int = GRAM_CHARS, edit_share: float = EDIT_SHARE):
        plain = [(i, plain_codes(codes_of(t))[0]) for i, t in items if t]
        plain = [(i, c[:-1] if len(c) and c[-1] == 32 else c) for i, c in plain]
        self.items = [(i, c) for i, c in plain if len(c) >= gram_chars]
        sizes = np.array([len(c) for _, c in self.items], np.int64)
        self.budgets = np.minimum((sizes * edit_share).astype(np.int64), (sizes - gram_chars) // gram_chars)
        self.needed = sizes - gram_chars + 1 - self.budgets * gram_chars
        self.gram_chars = gram_chars
        hashes = [gram_hashes(c, gram_chars) for _, c in self.items]
        grams = np.concatenate(hashes or [np.empty(0, np.uint64)])
        order = np.argsort(grams, kind="stable")
        self.grams = grams[order]
        self.item = np.repeat(np.arange(len(sizes)), [len(h) for h in hashes])[order]
        self.place = np.concatenate([np.arange(len(h)) for h in hashes] or [np.empty(0, np.int64)])[order]
        # Passages that repeat few q-grams would meet repetitive texts in too many places, so those are counted without diagonals.
        own = [len(np.unique(h)) for h in hashes]
        self.repetitive = np.array([2 * n < len(h) for n, h in zip(own, hashes)], bool)
        keep = ~self.repetitive[self.item] if len(self.item) else np.empty(0, bool)
        self.repeated = [(k, np.unique(hashes[k])) for k in np.flatnonzero(self.repetitive)]
        self.grams, self.item, self.place = self.grams[keep], self.item[keep], self.place[keep]
        self.table = np.zeros(1 << _TABLE_BITS, bool)
        self.table[(self.grams >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)] = True

    def search(self, text: np.ndarray, bounds: np.ndarray) -> list[tuple[int, int, int, int]]:
        """(item, edits, start, end) of the best occurrence of every passage in each region of ``text``.

        ``text`` holds documents end to end, each followed by a separator; document k begins at ``bounds[k]``, and
        the last bound is the end of ``text``. An occurrence lies within one document.
        """
        if not self.items or len(text) < self.gram_chars:
            return []
        grams = gram_hashes(text, self.gram_chars)
        at = np.flatnonzero(self.table[(grams >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)])
        low = np.searchsorted(self.grams, grams[at], "left")
        times = np.searchsorted(self.grams, grams[at], "right") - low
        hit = np.repeat(low - np.concatenate(([0], np.cumsum(times)[:-1])), times) + np.arange(times.sum())
        item, diagonal = self.item[hit], np.repeat(at, times) - self.place[hit]
        band = diagonal // (2 * self.budgets[item] + 1)
        # Each band covers twice its step, so every hit counts for its own band and for the one before.
        keys = np.concatenate((item, item)) << 40 | np.concatenate((band, band - 1)) + (1 << 39)
        keys, counts = np.unique(keys, return_counts=True)
        found: dict[int, list[tuple[int, int, int, int]]] = {}
        for key in keys[counts >= self.needed[keys >> 40]].tolist():
            which, passage, budget = key >> 40, self.items[key >> 40][1], int(self.budgets[key >> 40])
            left = ((key & (1 << 40) - 1) - (1 << 39)) * (2 * budget + 1)
            start = max(0, left - budget)
            known = found.setdefault(which, [])
            if known and known[-1][2] >= start - 1 and known[-1][1] == 0 and known[-1][2] <= left + 4 * budget + 2:
                continue  # the band before has this occurrence, without an edit
            stop = left + 5 * budget + 2 + len(passage)
            for doc in range(int(np.searchsorted(bounds, start, "right")) - 1, int(np.searchsorted(bounds[:-1], stop))):
                low, high = max(start, int(bounds[doc])), min(stop, int(bounds[doc + 1]) - 1)
                if high - low < len(passage) - budget:
                    continue
                best = edits_within(passage, text[low:high], budget)
                if best and not any(a < low + best[2] and low + best[1] < b for _, _, a, b in known):
                    known.append((which, best[0], low + best[1], low + best[2]))
        return [x for rows in found.values() for x in rows] + self._search_repetitive(text, bounds, grams)

    def _search_repetitive(self, text: np.ndarray, bounds: np.ndarray, grams: np.ndarray) -> list[tuple[int, int, int, int]]:
        """The same for passages with few different q-grams: windows with enough of them are joined to regions.

        A region is the whole stretch over which occurrences overlap; its best one is returned, the first of equals.
        """
        found = []
        for which, own in self.repeated:
            passage, budget = self.items[which][1], int(self.budgets[which])
            hits = np.concatenate(([0], np.cumsum(np.isin(grams, own))))
            if hits[-1] < self.needed[which]:
                continue
            length = len(passage) + budget
            ends = np.minimum(np.arange(len(grams)) + length - self.gram_chars + 1, len(grams))
            starts = np.flatnonzero(hits[ends] - hits[:-1] >= self.needed[which])
            for run in np.split(starts, np.flatnonzero(np.diff(starts) > length) + 1):
                for doc in range(int(np.searchsorted(bounds, run[0], "right")) - 1, int(np.searchsorted(bounds[:-1], run[-1] + length))):
                    low, high = max(int(run[0]), int(bounds[doc])), min(int(run[-1]) + length, int(bounds[doc + 1]) - 1)
                    best = None
                    for piece in range(low, max(low + 1, high - length), 7 * length):  # pieces overlap by an occurrence
                        own_best = edits_within(passage, text[piece:min(high, piece + 8 * length)], budget)
                        if own_best and (best is None or own_best[0] < best[1]):
                            best = (which, own_best[0], piece + own_best[1], piece + own_best[2])
                        if best and not best[1]:
                            break
                    found += [best] if best else []
        return found


def matches_in(index: PassageIndex, column: pa.Array) -> Iterator[tuple[int, int, int, int, int]]:
    """(row, item id, start, end, edits) of every region of a text that holds a passage of the index."""
    for first, texts in text_groups(column):
        codes = [codes_of(t) for t in texts]
        plain, at = zip(*(plain_codes(c) for c in codes))
        # Between texts lies a code that no passage has, so they share no q-gram.
        joined = np.concatenate([np.concatenate((p, np.full(1, 0xFFFFFFF0, p.dtype))) for p in plain])
        bounds = np.cumsum([0, *(len(p) + 1 for p in plain)])
        for item, edits, start, end in index.search(joined, bounds):
            doc = int(np.searchsorted(bounds, start, "right")) - 1
            start, end = start - bounds[doc], end - bounds[doc]
            yield first + doc, index.items[item][0], int(at[doc][start]), int(at[doc][end - 1]) + 1, edits


def passage_blocks(benchmark: DataFrame, gram_chars: int, edit_share: float, block_chars: int) -> Iterator[PassageIndex]:
    """Indexes that hold all passages of ``benchmark`` together, each about ``block_chars`` characters."""
    passages = benchmark.select(F.col("item_id").cast("long"), F.col("text")).filter("text IS NOT NULL")
    blocks = max(1, math.ceil((passages.agg(F.sum(F.length("text"))).first()[0] or 0) / block_chars))
    for number in range(blocks):
        rows = passages.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number).collect()
        yield PassageIndex(sorted((r["item_id"] or 0, r["text"]) for r in rows), gram_chars, edit_share)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, gram_chars: int = GRAM_CHARS, edit_share: float = EDIT_SHARE,
                      block_chars: int = BLOCK_CHARS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every region of a document that holds a benchmark passage (``item_id``, ``text``) within the edit budget.

    Returns the document's id, ``item_id``, ``start_char`` and ``end_char`` in the text as stored, and ``edits``.
    The budget is ``edit_share`` of the passage's characters, less for passages so short that the q-gram count
    would prove nothing. Null, empty and very short passages match nothing; a passage listed twice is reported
    twice; null and empty texts hold no passage.
    """
    schema = pa.schema([(c, pa.int64()) for c in ("id", "item_id", "start_char", "end_char", "edits")])

    def search(index: PassageIndex):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = list(matches_in(index, batch["text"]))
                columns = [batch["id"].take(pa.array([r[0] for r in rows], pa.int64())),
                           *(pa.array([r[k] for r in rows], pa.int64()) for k in range(1, 5))]
                yield pa.RecordBatch.from_arrays(columns, schema=schema)
        return run

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    parts = [texts.mapInArrow(search(index), "id long, item_id long, start_char long, end_char long, edits long")
             for index in passage_blocks(benchmark, gram_chars, edit_share, block_chars)]
    return reduce(DataFrame.unionByName, parts).withColumnRenamed("id", id_col)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, gram_chars: int = GRAM_CHARS, edit_share: float = EDIT_SHARE,
                      block_chars: int = BLOCK_CHARS, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that ``benchmark_matches`` would report, all columns as they are."""
    at = docs.columns.index(text_col)

    def clean(index: PassageIndex):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                kept = np.ones(len(batch), bool)
                kept[[r[0] for r in matches_in(index, batch.column(at))]] = False
                yield batch.filter(pa.array(kept))
        return run

    for index in passage_blocks(benchmark, gram_chars, edit_share, block_chars):
        docs = docs.mapInArrow(clean(index), docs.schema)
    return docs
