"""The derivation stages, raw export → interim → candidate → v01 → v02 → v03, as one row-preserving plan.

Each builder only appends columns (v03 overwrites two, as specified) and never drops a row, so the
whole chain is a single logical plan whose only shuffle is the repeated-chart count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators import clean, labels, periods


def interim_stage(raw: DataFrame, with_duplicate_flag: bool = True, **skew) -> DataFrame:
    """Quality flags and cleaned columns beside every source column."""
    out = raw.withColumns({**{r.name: clean.flag(r.predicate()) for r in clean.QUALITY_RULES},
                           "GESTAT_WEEKS_DECIMAL": clean.decimal_weeks(),
                           "STAGE2_MINS_CLEAN": clean.stage2_interim()})
    if with_duplicate_flag:
        out = clean.duplicate_key_flag(out, **skew)
    return out


def candidate_stage(interim: DataFrame) -> DataFrame:
    """Exclusion flags; nothing dropped."""
    return clean.exclusion_flags(interim)


def v01_stage(candidate: DataFrame, calendar: DataFrame) -> DataFrame:
    """Base onset label, base mode group, event time and the linked period."""
    out = candidate.withColumns({
        "DELIVERY_DATE_FINAL": periods.event_time_base(),
        **labels.classify_base_columns(),
        "DELIVERY_MODE_GROUP": labels.base_mode_group(),
    })
    return periods.link_periods(out, calendar, "DELIVERY_DATE_FINAL", "COVID_POLICY_PERIOD")


def v02_stage(v01: DataFrame) -> DataFrame:
    """Sensitivity onset label and review flag."""
    return labels.classify_sensitivity(v01)


def v03_stage(v02: DataFrame, calendar: DataFrame) -> DataFrame:
    """Final labels, outcomes, cleaned stage 2 and period, each with a lineage column.

    All derived columns come from one projection; the outcome indicators reuse the final mode
    expression rather than a second pass over the new column.
    """
    mode = labels.recode_final_columns()
    out = v02.withColumns({
        "DELIVERY_DATE_FINAL": periods.event_time_final(),
        "DELIVERY_DATE_FINAL_LINEAGE": F.when(F.col("delivery_time").isNotNull(), F.lit("delivery_time"))
        .otherwise(F.lit("delivery_time_missing")),
        **labels.classify_final_columns(),
        **mode,
        **labels.binary_outcome_columns(mode["DELIVERY_MODE_GROUP_FINAL"], "a_s_5" if "a_s_5" in v02.columns else None),
        "STAGE2_MINS_CLEAN_FINAL": clean.stage2_final(),
        "STAGE2_MINS_CLEAN_FINAL_LINEAGE": F.when(F.col("stage2_mins").isNull(), F.lit("stage2_missing"))
        .when(F.col("stage2_mins") < 0, F.lit("negative_stage2_set_null")).otherwise(F.lit("stage2_kept")),
    })
    return periods.link_periods(out, calendar, "DELIVERY_DATE_FINAL", "COVID_POLICY_PERIOD_FINAL",
                                "COVID_POLICY_PERIOD_FINAL_LINEAGE")


def all_stages(raw: DataFrame, calendar: DataFrame, with_duplicate_flag: bool = True, **skew) -> DataFrame:
    """Raw records to the v03 stage in one plan."""
    interim = interim_stage(raw, with_duplicate_flag=with_duplicate_flag, **skew)
    return v03_stage(v02_stage(v01_stage(candidate_stage(interim), calendar)), calendar)


LINEAGE_SUFFIX = "_LINEAGE"


def lineage_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c.upper().endswith(LINEAGE_SUFFIX)]
