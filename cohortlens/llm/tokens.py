"""Token ids of documents in ORC files, in ascending order of the document id.

A row holds a document's id and its token ids; ORC packs the integers by run length. The files are sorted
by id and carry row indexes and a Bloom filter on it, so a reader that wants a few documents skips the
stripes without them, and stripes are read in parallel.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.llm.batches import text_groups
from cohortlens.llm.components import store

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0
ORC_OPTIONS = {"orc.bloom.filter.columns": "doc_id", "orc.bloom.filter.fpp": "0.01", "orc.create.index": "true",
               "orc.row.index.stride": "1000", "orc.stripe.size": str(32 << 20), "compression": "lz4"}
#: Pieces whose ids a worker remembers, and the longest piece among them.
_REMEMBERED, _SHORT = 800_000, 40
_UNUSUAL = [c for c in map(chr, range(0x10000)) if (c.isspace() or c in "᠎​⁠﻿") and c not in " \n"]
_AFTER_SIGN = re.compile(r"[,.](?<![^\W_].)")
_ENCODERS: dict[str, "Encoder"] = {}


class Encoder:
    """Encodes texts piece by piece and remembers the ids of short pieces.

    A byte-level BPE tokenizer cuts every text before it merges anything: at a single space or line break
    between two other characters, and where a comma or full stop follows a letter or digit. So the ids of a
    text are those of its pieces in a row. Texts with other white space around a space are encoded in one
    piece. Control tokens written out in a text are ordinary text.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[str, bytes] = {}
        tab = self.tokenizer.encode("\t", add_special_tokens=False).ids
        self.tab = tab[0] if len(tab) == 1 else None

    def pieces(self, text: str) -> list[str]:
        if "  " in text or " \n" in text or "\n " in text or text[:1] == " " or text[-1:] == " " or any(c in text for c in _UNUSUAL):
            return [text]
        if "\0" in text:
            return [text]
        text = text.replace(" ", "\0 ")
        if "\n\n" not in text and text[-1:] != "\n":
            text = text.replace("\n", "\0\n\0")
        if not _AFTER_SIGN.search(text):
            text = text.replace(",", "\0,").replace(".", "\0.")
        return text.split("\0")

    def encode_pieces(self, pieces: list[str]) -> dict[str, bytes]:
        """Ids of each piece. Most go through the tokenizer as one text, with tabs between them."""
        plain, ids = [p for p in pieces if "\t" not in p and p] if self.tab is not None else [], {"": b""}
        parts = [plain[at:at + 50] for at in range(0, len(plain), 50)]
        for part, encoding in zip(parts, self.tokenizer.encode_batch_fast(["\t".join(p) for p in parts], add_special_tokens=False)):
            found = np.array(encoding.ids, "<u4")
            bounds = [-1, *np.flatnonzero(found == self.tab).tolist(), len(found)]
            if len(bounds) == len(part) + 1:  # else this tokenizer joins a tab with what is beside it
                data = found.tobytes()
                ids.update((p, data[4 * a + 4:4 * b]) for p, a, b in zip(part, bounds, bounds[1:]))
        rest = [p for p in pieces if p not in ids]
        for piece, encoding in zip(rest, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)):
            ids[piece] = np.array(encoding.ids, "<u4").tobytes()
        return ids

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers.

        Each piece is looked up once. Only unknown pieces outlive their text, with their places in it.
        """
        out, gaps = [], []
        for text in texts:
            pieces = self.pieces(text) if text else []
            ids = list(map(self.known.get, pieces))
            missing = [(at, pieces[at]) for at, found in enumerate(ids) if found is None]
            out.append(ids if missing else b"".join(ids))
            gaps.append(missing)
        fresh = self.encode_pieces(list({piece for missing in gaps for _, piece in missing}))
        for n, missing in enumerate(gaps):
            if missing:
                for at, piece in missing:
                    out[n][at] = fresh[piece]
                out[n] = b"".join(out[n])
        if len(self.known) < _REMEMBERED:  # else it already has the frequent pieces
            self.known.update((piece, ids) for piece, ids in fresh.items() if len(piece) <= _SHORT)
        return out


def _encoder(path: str) -> Encoder:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on every core already
    if path not in _ENCODERS:
        _ENCODERS[path] = Encoder(path)
    return _ENCODERS[path]


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the token ids of every row of ``docs``, each with ``end_id`` after it, as ORC files under ``path``.

    ``tokenizer`` is the path of a byte-level BPE tokenizer on every machine. Null and empty texts have the
    end id alone. Rows of equal id are written next to each other.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end, encoder = np.array([end_id], "<u4").tobytes(), _encoder(tokenizer)
        for batch in batches:
            for first, texts in text_groups(batch["text"]):
                ids = [x + end for x in encoder.encode(texts)]
                offsets = np.concatenate(([0], np.cumsum([len(x) // 4 for x in ids]))).astype(np.int32)
                values = pa.array(np.frombuffer(b"".join(ids), np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, len(texts)), pa.ListArray.from_arrays(pa.array(offsets), values)], ["doc_id", "ids"])

    ordered = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).repartitionByRange(
        "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, "doc_id long, ids array<int>").write.options(**ORC_OPTIONS).orc(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, ids) as written; a filter on ``doc_id`` skips the stripes that cannot hold it."""
    return spark.read.schema("doc_id long, ids array<int>").orc(path)


def running_start(rows: DataFrame, order: str, size: str, name: str = "start") -> DataFrame:
    """``rows`` with the sum of ``size`` over all rows before each in the order of ``order``.

    The rows are dealt into ranges of the order; sums within a range and over the ranges before it are added.
    """
    ranged = store(rows.repartitionByRange(order).withColumn("_range", F.spark_partition_id()))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("_range").agg(F.sum(size).alias("_size")).select("_range", F.sum("_size").over(before).alias("_before"))
    within = Window.partitionBy("_range").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (ranged.withColumn("_within", F.sum(size).over(within)).join(starts, "_range")
            .withColumn(name, F.coalesce("_before", F.lit(0)) + F.coalesce("_within", F.lit(0)))
            .drop("_range", "_within", "_before"))


def token_digests(tokens: DataFrame) -> DataFrame:
    """For each written document its ``start`` among all ids, ``n_tokens`` and the CRC-32 of its ids (``ids_crc32``)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets = batch["ids"].offsets.to_numpy()
            values = batch["ids"].values.to_numpy(zero_copy_only=False).astype("<u4")
            sums = [zlib.crc32(values[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(np.diff(offsets).astype(np.int64)), pa.array(sums, pa.int64())],
                                             ["doc_id", "n_tokens", "ids_crc32"])

    sized = tokens.mapInArrow(run, "doc_id long, n_tokens long, ids_crc32 long")
    sized = store(sized)  # sorting by id reads its rows twice, and the files are longer to read
    return running_start(sized, "doc_id", "n_tokens").select("doc_id", "start", "n_tokens", "ids_crc32")
