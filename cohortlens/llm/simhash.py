"""Near-duplicate documents by SimHash fingerprints, with candidates found through the binary Golay code.

A fingerprint has 64 bits; two documents are linked when theirs differ in at most three bits. To find
such pairs without comparing all of them, each fingerprint is cut into two halves of 32 bits. Of at most
three differing bits, one half holds at most one. Within a half, 23 bits are read as a received word of
the perfect (23,12) Golay code and 9 bits are kept as they are:

* if the differing bit is among the 9, the 23 bits agree exactly and are a key;
* otherwise the 9 bits agree, and the two words share the codeword that one of them decodes to, if every
  word is filed under the codewords of all words within one bit of it (one or six of them).

Fingerprints filed under one key are compared exactly. Equal texts meet in one fingerprint before that,
and comparing a key's fingerprints yields links that connect them, not all their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.components import connected_components, store

SHINGLE_WORDS = 3
MAX_BITS = 3
#: Fingerprints of one key that one task compares; larger keys are compared block against block.
BLOCK_ROWS = 16_384
_SMALL_KEY = 64
_CHUNK = 1 << 15
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: bit b is set if more than half of the shingles' XXH64 values have it set.

    A-Z are lowered, words are runs without ASCII white space, repeated shingles count each time. A text
    with fewer words than a shingle is one shingle; a text without words (or null) has fingerprint 0.
    """
    words = text.encode("utf-8", "surrogatepass").translate(_LOWER).split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))
    span = min(shingle_words, len(words))
    starts, ends = starts[: len(words) - span + 1], ends[span - 1:] - 1
    counts, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for at in range(0, len(starts), _CHUNK):
        pairs = zip(starts[at:at + _CHUNK].tolist(), ends[at:at + _CHUNK].tolist())
        values = np.array([digest(joined[s:e], 42) for s, e in pairs], "<u8")
        bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(starts), bitorder="little").view("<u8")[0])


def _remainders(values: np.ndarray) -> np.ndarray:
    """Remainder of each polynomial of up to 23 bits by the Golay generator."""
    values = values.copy()
    for bit in range(22, 10, -1):
        values ^= np.where(values >> bit & 1, _GENERATOR << bit - 11, 0)
    return values


def _error_patterns() -> np.ndarray:
    """The one pattern of at most three flipped bits for each of the 2048 remainders."""
    single = 1 << np.arange(23)
    pair = (single[:, None] | single[None, :]).ravel()
    patterns = np.unique(np.concatenate(([0], (pair[:, None] | single[None, :]).ravel())))
    table = np.zeros(2048, np.int64)
    table[_remainders(patterns)] = patterns
    return table


_TABLES: dict[str, np.ndarray] = {}


def nearby_codewords(words: np.ndarray) -> np.ndarray:
    """For each 23-bit word, the sorted indices of the codewords that it and its one-bit neighbours decode to."""
    if not _TABLES:
        _TABLES["error"], _TABLES["remainder"] = _error_patterns(), _remainders(np.arange(1 << 12))
        _TABLES["high"] = _remainders(np.arange(1 << 11) << 12)
    flips = np.concatenate(([0], 1 << np.arange(23)))
    balls = words[:, None] ^ flips[None, :]
    syndromes = _TABLES["remainder"][balls & 0xFFF] ^ _TABLES["high"][balls >> 12]
    return np.sort((balls ^ _TABLES["error"][syndromes]) >> 11, axis=1)


def search_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(position in ``prints``, key) for every key under which a fingerprint is filed."""
    positions, keys = [], []
    everyone = np.arange(len(prints))
    for half in (0, 1):
        part = (prints >> np.uint64(32 * half) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        word, rest = part & 0x7FFFFF, part >> 23
        positions.append(everyone)
        keys.append(word | half << 40)
        near = nearby_codewords(word)
        first = np.concatenate((np.ones((len(near), 1), bool), near[:, 1:] != near[:, :-1]), axis=1)
        row, column = np.nonzero(first)
        positions.append(row)
        keys.append(near[row, column] | rest[row] << 12 | half << 40 | 1 << 41)
    return np.concatenate(positions), np.concatenate(keys)


def _close(a: np.ndarray, b: np.ndarray, max_bits: int) -> np.ndarray:
    return np.bitwise_count(a ^ b) <= max_bits


def local_roots(count: int, u: np.ndarray, v: np.ndarray) -> np.ndarray:
    """The smallest position reachable from each of ``count`` positions over the links (u, v)."""
    root = np.arange(count)
    while True:
        low = np.minimum(root[u], root[v])
        new = root.copy()
        for side in (u, v, root[u], root[v]):
            np.minimum.at(new, side, low)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def _tree(prints: np.ndarray, max_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what is connected among ``prints``, each position linked from one seed at most."""
    links, left = [], np.arange(len(prints))
    while len(left) > 1:
        frontier, left = [left[0]], left[1:]
        while frontier and len(left):
            seed = frontier.pop()
            near = _close(prints[left], prints[seed], max_bits)
            if near.any():
                found = left[near]
                links.append((prints[found], np.full(len(found), prints[seed])))
                frontier.extend(found.tolist())
                left = left[~near]
    return links


def _compare(max_bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows arrive sorted by key; a key that continues in the next batch is carried over."""
        carried = (np.empty(0, np.int64), np.empty(0, np.uint64))

        def links(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
            starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
            sizes = np.diff(np.concatenate((starts, [len(keys)])))
            found = []
            small = np.repeat(sizes <= _SMALL_KEY, sizes)
            some_keys, some = keys[small], prints[small]
            us, vs = [], []
            for shift in range(1, int(sizes[sizes <= _SMALL_KEY].max(initial=1))):
                at = np.flatnonzero(some_keys[shift:] == some_keys[:-shift])
                at = at[_close(some[at], some[at + shift], max_bits)]
                us.append(at)
                vs.append(at + shift)
            if us:
                root = local_roots(len(some), np.concatenate(us), np.concatenate(vs))
                moved = np.flatnonzero(root != np.arange(len(root)))
                found.append((some[moved], some[root[moved]]))
            for start, size in zip(starts[sizes > _SMALL_KEY], sizes[sizes > _SMALL_KEY]):
                found += _tree(prints[start:start + size], max_bits)
            u = np.concatenate([x[0] for x in found] or [prints[:0]])
            v = np.concatenate([x[1] for x in found] or [prints[:0]])
            return pa.RecordBatch.from_arrays([pa.array(u.view(np.int64)), pa.array(v.view(np.int64))], ["u", "v"])

        for batch in batches:
            keys = np.concatenate((carried[0], batch["place"].to_numpy()))
            prints = np.concatenate((carried[1], batch["print"].to_numpy().view(np.uint64)))
            if not len(keys):
                continue
            cut = int(np.searchsorted(keys, keys[-1]))
            carried = (keys[cut:], prints[cut:])
            if cut:
                yield links(keys[:cut], prints[:cut])
        if len(carried[0]):
            yield links(*carried)

    return run


def _file_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch["print"].to_numpy().view(np.uint64)
        for at in range(0, len(prints), _CHUNK):
            part = prints[at:at + _CHUNK]
            row, key = search_keys(part)
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(part[row].view(np.int64))], ["key", "print"])


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Distinct fingerprints (print: bigint) to links (u, v) that connect all within ``max_bits`` of each other.

    ``max_bits`` may be 0 to 3. A key with more than ``block_rows`` fingerprints is cut into blocks, and
    every two of its blocks are compared in a task of their own.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("the search keys are complete up to three differing bits")
    filed = prints.mapInArrow(_file_keys, "key long, print long")
    crowded = (filed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > block_rows)
               .select("key", F.ceil(F.col("n") / block_rows).cast("int").alias("blocks")))
    blocks = F.coalesce("blocks", F.lit(1))
    own = F.pmod(F.xxhash64("print"), blocks).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), blocks - 1), lambda other: F.xxhash64(
        "key", F.least(own, other), F.greatest(own, other)))
    placed = filed.join(crowded, "key", "left").select("print", F.explode(pairs).alias("place"))
    return (placed.repartition("place").sortWithinPartitions("place", "print")
            .mapInArrow(_compare(max_bits), "u long, v long"))


def _with_roots(prints: DataFrame, max_bits: int) -> DataFrame:
    """``prints`` with ``root``, the smallest fingerprint reachable from each ``print``."""
    roots = connected_components(fingerprint_links(prints.select("print"), max_bits))
    return prints.join(roots, F.col("print") == F.col("node"), "left").withColumn("root", F.coalesce("root", "print")).drop("node")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id reachable over links of at most ``max_bits`` differing bits. Texts
    without words have fingerprint zero and are linked like any other. A row whose id is null takes part,
    but never names a component unless all its members lack an id. An empty table gives an empty result.
    """
    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.fromiter((fingerprint(x.as_py(), shingle_words) for x in batch["text"]), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(values.view(np.int64))], ["id", "print"])

    marked = store(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
                   .mapInArrow(prints, "id long, print long"))
    first = store(marked.groupBy("print").agg(F.min("id").alias("first_id")))
    reached = _with_roots(first, max_bits)
    lowest = reached.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = reached.join(lowest, "root").select("print", "component_id")
    return marked.join(named, "print").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each near-duplicate group, all columns as they are.

    The row of the smallest id stays, and of several with that id the one of the smallest text hash. Rows are told
    apart by id and text together, so different texts that share an id, or have none, are judged by themselves.
    """
    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.fromiter((fingerprint(x.as_py(), shingle_words) for x in batch["text"]), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(values.view(np.int64))], ["row", "print"])

    # The text's length beside its hash keeps chance meetings of two texts of one id out of reach.
    row = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).cast("long").alias("id"),
                   F.xxhash64(F.coalesce(text_col, F.lit(""))).alias("hash"), F.coalesce(F.length(text_col), F.lit(0)).alias("size"))
    first = store(docs.select(row.alias("row"), F.col(text_col).alias("text")).mapInArrow(
        prints, "row struct<unnamed:boolean,id:long,hash:long,size:int>, print long").groupBy("print").agg(F.min("row").alias("row")))
    kept = _with_roots(first, max_bits).groupBy("root").agg(F.min("row").alias("row")).select("row")
    names = [F.col(f"`{c}`") for c in docs.columns]
    keyed = docs.select(F.struct(*names).alias("doc"), row.alias("row"))
    # The join and the removal of repeated rows share one key, so texts are shuffled once.
    return keyed.join(kept, "row", "left_semi").dropDuplicates(["row"]).select("doc.*")
