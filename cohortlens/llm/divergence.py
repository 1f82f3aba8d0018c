"""How far the sources of a language differ in the words they use.

Every source of a language is a distribution over the language's terms, with one added to each count. Two
sources are compared by the sum of (p - q)^2 / q over all terms, in whole billionths, so results don't depend
on the order of the work. A probability depends only on the term's count (its level), so the number of terms for
each pair of levels is all that a comparison needs. Those numbers come from one-hot matrices: a block of terms
has an indicator column for every (source, level), and its transpose times itself is the table of all joint
counts of all pairs of sources at once, which is then priced.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.session import cut_lineage

UNIT = 1_000_000_000
LEAST_DOCUMENTS = 3
TOP_TERMS = 200
#: Letters, and every character beyond ASCII, in UTF-8.
TERM = re.compile(rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
#: Different terms that a task counts before it hands its counts on, and the most indicator columns and terms of a block.
MOST_COUNTED, MOST_COLUMNS, MOST_TERMS = 200_000, 2048, 8192


def term_counts(docs: DataFrame) -> DataFrame:
    """Per language, source and term: occurrences ``n`` and documents ``docs``, partly summed.

    ``docs`` has lang, source and text. Only A to Z are lower-cased.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple, tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

        def handed_on() -> Iterator[pa.RecordBatch]:
            for (lang, source), (found, held) in counts.items():
                size = len(found)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * size, pa.string()), pa.array([source] * size, pa.string()),
                     pa.array(list(found), pa.binary()).cast(pa.string()), pa.array(list(found.values()), pa.int64()),
                     pa.array([held[term] for term in found], pa.int64())], ["lang", "source", "term", "n", "docs"])
            counts.clear()

        for batch in batches:
            for at in range(batch.num_rows):
                terms = TERM.findall(batch["text"][at].as_py().lower())
                found, held = counts[batch["lang"][at].as_py(), batch["source"][at].as_py()]
                found.update(terms)
                held.update(set(terms))
                if at % 64 == 0 and sum(len(found) for found, _ in counts.values()) > MOST_COUNTED:
                    yield from handed_on()
        yield from handed_on()

    return docs.select("lang", "source", F.col("text").cast("binary").alias("text")).mapInArrow(
        run, "lang string, source string, term string, n long, docs long")


def kept_terms(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """Terms in at least ``least_documents`` documents of their language: lang, term, n and ``sources`` with their n."""
    # Both sums use the same partitions, so the counts are shuffled once.
    counts = term_counts(docs).repartition("lang", "term").groupBy("lang", "source", "term").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    return counts.groupBy("lang", "term").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("sources")).filter(
        F.col("docs") >= least_documents).drop("docs")


def joint_prices(levels: np.ndarray, totals: list[int]) -> np.ndarray:
    """The sum over terms of floor((p - q)^2 / q) for every pair of sources, p by the row's and q by the column's.

    ``levels`` (terms x sources) holds the counts and ``totals`` what each source's counts are divided by. The
    result holds Python integers, as sums may pass 64 bits.
    """
    terms, sources = levels.shape
    found = [np.unique(levels[:, s], return_inverse=True) for s in range(sources)]
    starts = np.cumsum([0, *(len(values) for values, _ in found)])
    if terms > 1 and (starts[-1] > MOST_COLUMNS or terms > MOST_TERMS):
        return joint_prices(levels[: terms // 2], totals) + joint_prices(levels[terms // 2:], totals)
    hot = np.zeros((terms, starts[-1]), np.float32)
    for start, (_, which) in zip(starts, found):
        hot[np.arange(terms), start + which] = 1
    joint = (hot.T @ hot).astype(np.int64)  # exact, as no entry exceeds MOST_TERMS
    p = np.array([1 + UNIT * (int(c) + 1) // total for (values, _), total in zip(found, totals) for c in values], np.int64)
    price = (p[:, None] - p) ** 2 // p
    high, low = (np.add.reduceat(np.add.reduceat(joint * part, starts[:-1], axis=0), starts[:-1], axis=1)
                 for part in (price >> 31, price & (1 << 31) - 1))
    return high.astype(object) * (1 << 31) + low


def _pair_sums(kept: DataFrame, groups: dict[str, dict[str, int]]) -> DataFrame:
    """lang, source, item (the other source) and value, partly summed. ``groups``: the divisor of each source by language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            place = 0
            for lang, same in groupby(batch["lang"].to_pylist()):
                size = sum(1 for _ in same)
                lists = batch["sources"].slice(place, size)
                place += size
                names, entries = pa.array(groups[lang], pa.string()), lists.flatten()
                levels = np.zeros((size, len(names)), np.int64)
                rows = np.repeat(np.arange(size), pc.list_value_length(lists).to_numpy())
                levels[rows, pc.index_in(entries.field("source"), names).to_numpy()] = entries.field("n").to_numpy()
                sums[lang] = sums.get(lang, 0) + joint_prices(levels, list(groups[lang].values()))
        rows = [(lang, a, b, int(total[i, j])) for lang, total in sums.items()
                for i, a in enumerate(groups[lang]) for j, b in enumerate(groups[lang]) if i != j]
        columns = list(zip(*rows)) or [[]] * 4
        yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.string()) for c in columns[:3]), pa.array(columns[3], pa.decimal128(38, 0))],
                                         ["lang", "source", "item", "value"])

    # Terms of like counts lie together, so that most blocks have few levels.
    return kept.sortWithinPartitions("lang", "n").select("lang", "sources").mapInArrow(
        run, "lang string, source string, item string, value decimal(38,0)")


def audit_sources(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """lang, source, part, item, value, rank: what sets each source apart from the others and from its language.

    Part ``pair`` has every other source of the language with the divergence from it, part ``term`` the
    ``top_terms`` terms that the source uses more than the language does. Higher values rank first, equal ones by
    item. Null text, lang or source counts as ''. A source without terms is compared too; in a language that keeps no
    term all values are 0. Other columns of ``docs`` are ignored. The sources are listed on the driver, where they
    are few beside the result, which has a row for each pair of them.
    """
    spark = docs.sparkSession
    docs = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    kept = cut_lineage(kept_terms(docs, least_documents), cache=False)
    by_source = kept.select("lang", F.explode("sources").alias("s"), "term", F.col("n").alias("lang_n")).select(
        "lang", "s.source", "term", "lang_n", F.col("s.n").alias("n"))
    terms = {r["lang"]: (r["v"], r["n"]) for r in kept.groupBy("lang").agg(F.count(F.lit(1)).alias("v"), F.sum("n").alias("n")).collect()}
    words = {(r["lang"], r["source"]): r["n"] for r in by_source.groupBy("lang", "source").agg(F.sum("n").alias("n")).collect()}
    found = sorted((r["lang"], r["source"]) for r in docs.select("lang", "source").distinct().collect())
    groups: dict[str, dict[str, int]] = {}
    for lang, source in found:
        groups.setdefault(lang, {})[source] = words.get((lang, source), 0) + terms.get(lang, (0, 0))[0]

    totals = spark.createDataFrame([(lang, source, groups[lang][source], sum(terms.get(lang, (0, 0)))) for lang, source in found],
                                   "lang string, source string, total long, lang_total long")
    others = totals.select("lang", F.col("source").alias("item"))
    sums = _pair_sums(kept, groups).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = totals.select("lang", "source").join(others, "lang").filter("source != item").join(
        sums, ["lang", "source", "item"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).cast("long").alias("value"))

    share = "1 + CAST({0} + 1 AS DECIMAL(20,0)) * {2} DIV CAST({1} AS DECIMAL(20,0))".format
    used = by_source.join(totals, ["lang", "source"]).select(
        "lang", "source", "term", F.expr(share("n", "total", UNIT)).alias("p"), F.expr(share("lang_n", "lang_total", UNIT)).alias("q"))
    marked = used.filter("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                         F.expr("(p - q) * (p - q) DIV q").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    top = marked.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top_terms)
    return pairs.withColumn("rank", F.row_number().over(order)).unionByName(top)
