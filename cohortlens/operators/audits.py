"""Audits of the onset labels: distinct-value keyword audits, label distributions, classifier
comparison and a reproducible review sample.

Text audits aggregate to distinct values first and match keywords afterwards, so keyword tests run
once per distinct text rather than once per record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens import presets as P
from cohortlens.functions.numeric import plain_number, safe_ratio
from cohortlens.functions.text import contains_any, contains_any_ci, strip_text

MISSING = "<MISSING>"


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def _with_total_share(counts: DataFrame, count_col: str, total: DataFrame, out: str = "share") -> DataFrame:
    return counts.crossJoin(F.broadcast(total)).withColumn(out, safe_ratio(F.col(count_col), F.col("_rows"))).drop("_rows")


def value_keyword_audit(df: DataFrame, text_col: str = "pgadm") -> DataFrame:
    """Per distinct stripped admission text (NULL and blank as ''): count, share, keyword hits, suggestion."""
    text = strip_text(F.coalesce(_c(text_col), F.lit("")))
    counts = df.groupBy(text.alias("pgadm")).agg(F.count(F.lit(1)).alias("count"))
    total = counts.agg(F.sum("count").alias("_rows"))
    t = F.col("pgadm")
    pain, rupture, show = t.contains("陣痛"), t.contains("破水"), t.contains("現血")
    other = contains_any(t, P.OTHER_POSSIBLE_LABOR_TERMS)
    induction = contains_any(t, P.INDUCTION_TERMS)
    symptom = pain | rupture | show | other
    suggestion = (F.when(symptom & ~induction, F.lit("spontaneous")).when(induction & ~symptom, F.lit("induction"))
                  .when(symptom & induction, F.lit("mixed")).otherwise(F.lit("unclear")))
    out = _with_total_share(counts, "count", total).select(
        "pgadm", F.col("count").cast("long"), "share", pain.alias("has_pain"), rupture.alias("has_rupture"),
        show.alias("has_show"), induction.alias("has_induction"), plain_number(t).isNotNull().alias("is_code"),
        suggestion.alias("suggestion"))
    return out.withColumn("needs_confirmation", F.col("suggestion").isin("mixed", "unclear")).orderBy(
        F.col("count").desc(), "pgadm")


def value_topic_audit(df: DataFrame, reason_col: str = "reason_of_induction") -> DataFrame:
    """Per distinct stripped reason (NULL rows left out, share of all rows): topic hits by word list."""
    total = df.agg(F.count(F.lit(1)).alias("_rows"))
    counts = (df.filter(_c(reason_col).isNotNull()).groupBy(strip_text(_c(reason_col)).alias("reason"))
              .agg(F.count(F.lit(1)).alias("count")))
    t = F.col("reason")
    return (_with_total_share(counts, "count", total)
            .select("reason", F.col("count").cast("long"), "share",
                    contains_any_ci(t, P.MEDICAL_INDICATION_TERMS).alias("medical"),
                    contains_any_ci(t, P.ELECTIVE_OR_SCHEDULING_TERMS).alias("elective"),
                    contains_any_ci(t, P.SCREENING_TERMS).alias("screening"),
                    F.lit(True).alias("needs_confirmation"))
            .orderBy(F.col("count").desc(), "reason"))


def label_distribution(df: DataFrame, text_col: str = "pgadm", label_col: str = "LABOR_ONSET_GROUP") -> DataFrame:
    """Counts of each label by raw text (NULL kept), share of all rows."""
    counts = df.groupBy(_c(text_col).alias("pgadm"), _c(label_col).alias("label")).agg(F.count(F.lit(1)).alias("count"))
    total = counts.agg(F.sum("count").alias("_rows"))
    return (_with_total_share(counts, "count", total)
            .select("pgadm", "label", F.col("count").cast("long"), "share")
            .orderBy("label", F.col("count").desc(), F.col("pgadm").asc_nulls_last()))


def label_counts(df: DataFrame, col: str) -> DataFrame:
    """Counts and shares of one label column."""
    counts = df.groupBy(_c(col).alias("value")).agg(F.count(F.lit(1)).alias("count"))
    total = counts.agg(F.sum("count").alias("_rows"))
    return _with_total_share(counts, "count", total).orderBy(F.col("count").desc())


def classifier_comparison(df: DataFrame, base_col: str = "LABOR_ONSET_GROUP",
                          final_col: str = "LABOR_ONSET_GROUP_FINAL") -> DataFrame:
    """Dense confusion matrix of observed base labels × observed final labels (NULL final as <MISSING>)."""
    counts = df.groupBy(_c(base_col).alias("base_label"), F.coalesce(_c(final_col), F.lit(MISSING)).alias("final_label")) \
        .agg(F.count(F.lit(1)).alias("n"))
    grid = counts.select("base_label").distinct().crossJoin(counts.select("final_label").distinct())
    obs = counts.select(F.col("base_label").alias("_b"), F.col("final_label").alias("_f"), F.col("n").alias("_n"))
    cond = F.col("base_label").eqNullSafe(F.col("_b")) & (F.col("final_label") == F.col("_f"))
    return (grid.join(obs, cond, "left")
            .select("base_label", "final_label", F.coalesce("_n", F.lit(0)).cast("long").alias("count"))
            .withColumn("agree", F.coalesce(F.col("base_label") == F.col("final_label"), F.lit(False)))
            .orderBy(F.col("base_label").asc_nulls_last(), "final_label"))


def disagreeing_rows(df: DataFrame, base_col: str = "LABOR_ONSET_GROUP", final_col: str = "LABOR_ONSET_GROUP_FINAL") -> DataFrame:
    return df.filter(~_c(base_col).eqNullSafe(_c(final_col)))


def _seeded_order(seed: int, row_id: str) -> Column:
    return F.md5(F.concat(F.lit(f"{seed}:"), _c(row_id).cast("string")))


def review_sample(df: DataFrame, label_col: str = "LABOR_ONSET_GROUP_SENSITIVITY", row_id: str = P.ROW_ID,
                  size: int = P.REVIEW_SAMPLE_SIZE, per_group: int = P.REVIEW_GROUP_SIZE,
                  groups: Sequence[str] = (P.SPONTANEOUS_STRICT, P.INDUCED_STRICT),
                  seed: int = P.REVIEW_SEED, group_seed: int = P.REVIEW_GROUP_SEED) -> DataFrame:
    """Seeded review sample: up to ``size`` uncertain records, else up to ``per_group`` of each main group.

    Members are ranked by an md5 of seed and row id, and taken as a distributed top-k.
    """
    cols = [_c(row_id).alias("row_id"), "stratum", _c("pgadm").alias("pgadm"),
            _c("reason_of_induction").alias("reason_of_induction")]
    uncertain = df.filter(_c(label_col) == P.UNCERTAIN)
    if uncertain.limit(1).count() > 0:
        return (uncertain.withColumn("stratum", F.lit(P.UNCERTAIN)).orderBy(_seeded_order(seed, row_id))
                .limit(size).select(*cols))
    out = None
    for g in groups:
        part = (df.filter(_c(label_col) == g).withColumn("stratum", F.lit(g))
                .orderBy(_seeded_order(group_seed, row_id)).limit(per_group).select(*cols))
        out = part if out is None else out.unionByName(part)
    return out


def review_sample_summary(sample: DataFrame) -> DataFrame:
    return sample.groupBy("stratum").agg(F.count(F.lit(1)).alias("sampled")).orderBy("stratum")
