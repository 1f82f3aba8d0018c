"""Rule-based labels from free text and codes, each derived column with the rule that produced it.

All rules are ordered ``when`` chains over built-in string expressions, so they stay inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens import presets as P
from cohortlens.functions.numeric import flag, plain_number
from cohortlens.functions.text import contains_any, strip_text


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def _clean_text(name: str) -> Column:
    return strip_text(F.coalesce(_c(name), F.lit("")))


# --- onset labels -------------------------------------------------------------------------------

def keyword_candidates(df: DataFrame, text_col: str = "pgadm", reason_col: str = "reason_of_induction") -> DataFrame:
    """Three overlapping 0/1 candidate flags: spontaneous, induction and uncertain onset."""
    s = contains_any(_c(text_col), P.LABOR_SYMPTOM_TERMS)
    i = contains_any(_c(text_col), P.CANDIDATE_INDUCTION_TERMS)
    r = F.coalesce(_c(reason_col).isNotNull() & (_c(reason_col) != F.lit("")), F.lit(False))
    vague = contains_any(_c(reason_col), P.VAGUE_REASON_TERMS)
    return df.withColumns({
        "spontaneous_candidate": flag(s),
        "induction_candidate": flag(i | r),
        "uncertain_candidate": flag((s & i) | vague | ~(s | i | r)),
    })


def has_symptom(text_col: str = "pgadm") -> Column:
    return contains_any(_clean_text(text_col), P.LABOR_SYMPTOM_TERMS)


def has_reason(reason_col: str = "reason_of_induction", blanks=P.BASE_REASON_BLANKS) -> Column:
    return ~_clean_text(reason_col).isin(list(blanks))


BASE_RULE_SYMPTOM = "pgadm_labor_symptom"
BASE_RULE_REASON = "reason_of_induction_present"
BASE_RULE_NONE = "no_symptom_no_reason"


def classify_base_columns(text_col: str = "pgadm", reason_col: str = "reason_of_induction") -> dict[str, Column]:
    """Base onset label: symptom text → spontaneous; else a stated reason → induction; else uncertain."""
    s = has_symptom(text_col)
    r = has_reason(reason_col)
    label = F.when(s, F.lit(P.SPONTANEOUS)).when(r, F.lit(P.INDUCED)).otherwise(F.lit(P.UNCERTAIN))
    source = F.when(s, F.lit(BASE_RULE_SYMPTOM)).when(r, F.lit(BASE_RULE_REASON)).otherwise(F.lit(BASE_RULE_NONE))
    return {
        "LABOR_ONSET_GROUP": label,
        "LABOR_ONSET_RULE_SOURCE": source,
        "FLAG_LABOR_ONSET_UNCERTAIN": flag(~s & ~r),
    }


def classify_base(df: DataFrame, text_col: str = "pgadm", reason_col: str = "reason_of_induction") -> DataFrame:
    return df.withColumns(classify_base_columns(text_col, reason_col))


def classify_sensitivity(df: DataFrame, text_col: str = "pgadm", reason_col: str = "reason_of_induction",
                         base_col: str = "LABOR_ONSET_GROUP") -> DataFrame:
    """Strict relabelling; mixed symptom-and-induction text stays spontaneous but needs review."""
    base_missing = _c(base_col).isNull() if base_col in df.columns else F.lit(False)
    return df.withColumns(classify_sensitivity_columns(text_col, reason_col, base_missing))


def classify_sensitivity_columns(text_col: str = "pgadm", reason_col: str = "reason_of_induction",
                                 base_missing: Column | None = None) -> dict[str, Column]:
    """Column expressions of the strict relabelling (``base_missing`` marks a NULL base label)."""
    s = has_symptom(text_col)
    r = has_reason(reason_col, P.SENSITIVITY_REASON_BLANKS)
    mixed = s & contains_any(_clean_text(text_col), P.INDUCTION_TERMS)
    label = F.when(s, F.lit(P.SPONTANEOUS_STRICT)).when(r, F.lit(P.INDUCED_STRICT)).otherwise(F.lit(P.UNCERTAIN))
    note = (F.when(mixed, F.lit("mixed labour symptom and induction wording; kept spontaneous, review"))
            .when(s, F.lit("labour symptom wording"))
            .when(r, F.lit("induction reason recorded, no symptom wording"))
            .otherwise(F.lit("no symptom wording and no usable reason; review")))
    base_missing = F.lit(False) if base_missing is None else base_missing
    return {
        "LABOR_ONSET_GROUP_SENSITIVITY": label,
        "LABOR_ONSET_VALIDATION_NOTE": note,
        "FLAG_LABOR_ONSET_REQUIRES_REVIEW": flag((~s & ~r) | mixed | base_missing),
    }


FINAL_RULE_INDUCTION = "pgadm_code_0_or_induction_term"
FINAL_RULE_SIGN = "pgadm_code_1_or_labor_symptom"
FINAL_RULE_MIXED = "pgadm_mixed_induction_and_symptom_counted_as_induction"
FINAL_RULE_NONE = "pgadm_no_rule_matched"


def classify_final(df: DataFrame, text_col: str = "pgadm") -> DataFrame:
    return df.withColumns(classify_final_columns(text_col))


def classify_final_columns(text_col: str = "pgadm") -> dict[str, Column]:
    """Final onset label from the admission text alone: code 0 or induction word wins over symptoms."""
    t = _clean_text(text_col)
    num = plain_number(t)
    ind = F.coalesce(num == 0, F.lit(False)) | t.contains(P.FINAL_INDUCTION_TERM)
    sign = F.coalesce(num == 1, F.lit(False)) | contains_any(t, P.LABOR_SYMPTOM_TERMS)
    label = F.when(ind, F.lit(P.INDUCED)).when(sign, F.lit(P.SPONTANEOUS))
    lineage = (F.when(ind & sign, F.lit(FINAL_RULE_MIXED)).when(ind, F.lit(FINAL_RULE_INDUCTION))
               .when(sign, F.lit(FINAL_RULE_SIGN)).otherwise(F.lit(FINAL_RULE_NONE)))
    return {
        "LABOR_ONSET_GROUP_FINAL": label,
        "FLAG_LABOR_ONSET_REQUIRES_REVIEW": flag(ind & sign),
        "LABOR_ONSET_GROUP_FINAL_LINEAGE": lineage,
    }


# --- delivery mode --------------------------------------------------------------------------------

def base_mode_group(mode_col: str = "deliver_mode") -> Column:
    """Trimmed, case-sensitive label lookup; anything else is other_or_uncertain."""
    t = strip_text(_c(mode_col))
    return (F.when(t == "NSD", F.lit("NSD")).when(t == "VED", F.lit("VED"))
            .when(t.isin("C/S", "CS"), F.lit("CS")).otherwise(F.lit(P.MODE_OTHER)))


def recode_base(df: DataFrame, mode_col: str = "deliver_mode") -> DataFrame:
    return df.withColumn("DELIVERY_MODE_GROUP", base_mode_group(mode_col))


MODE_RULES = (
    # group, numeric code, labels
    ("CS", 0, ("C/S", "CS")),
    ("NSD", 1, ("NSD",)),
    ("VED", 2, ("VED",)),
    ("VBAC", 3, ("VBAC",)),
)


def recode_final(df: DataFrame, mode_col: str = "deliver_mode") -> DataFrame:
    return df.withColumns(recode_final_columns(mode_col))


def recode_final_columns(mode_col: str = "deliver_mode") -> dict[str, Column]:
    """Final mode by label or numeric code ("1.0" reads as 1), with the matched rule as lineage."""
    t = F.upper(strip_text(_c(mode_col)))
    num = plain_number(t)
    group = None
    lineage = None
    for name, code, labels in MODE_RULES:
        hit = F.coalesce(num == code, F.lit(False)) | t.isin(*labels)
        rule = F.lit(f"code_{code}_or_label_{'_'.join(labels)}")
        group = F.when(hit, F.lit(name)) if group is None else group.when(hit, F.lit(name))
        lineage = F.when(hit, rule) if lineage is None else lineage.when(hit, rule)
    return {
        "DELIVERY_MODE_GROUP_FINAL": group,
        "DELIVERY_MODE_GROUP_FINAL_LINEAGE": lineage.otherwise(F.lit("no_mode_rule_matched")),
    }


def binary_outcomes(df: DataFrame, group_col: str = "DELIVERY_MODE_GROUP_FINAL", apgar5_col: str = "a_s_5",
                    lineage: bool = True) -> DataFrame:
    """Cesarean, operative and vaginal indicators (NULL for an unknown mode) and low 5-minute Apgar."""
    apgar = apgar5_col if apgar5_col in df.columns else None
    return df.withColumns(binary_outcome_columns(_c(group_col), apgar, lineage))


def binary_outcome_columns(g: Column, apgar5_col: str | None = "a_s_5", lineage: bool = True) -> dict[str, Column]:
    """Outcome indicator expressions from a final mode group expression ``g``."""
    known = g.isin(*P.FINAL_MODE_LEVELS)
    cols = {
        "CS_BINARY_FINAL": F.when(known, (g == "CS").cast("long")),
        "OPERATIVE_DELIVERY_BINARY_FINAL": F.when(known, g.isin("CS", "VED").cast("long")),
        "VAGINAL_BIRTH_BINARY_FINAL": F.when(known, g.isin("NSD", "VED", "VBAC").cast("long")),
    }
    if apgar5_col is not None:
        cols["LOW_APGAR_5"] = F.when(_c(apgar5_col).isNotNull(), (_c(apgar5_col) < P.LOW_APGAR).cast("long"))
    if lineage:
        cols["CS_BINARY_FINAL_LINEAGE"] = F.when(known, F.concat(F.lit("cesarean_if_CS_from_mode_"), g)).otherwise(
            F.lit("null_mode_gives_null"))
        cols["OPERATIVE_DELIVERY_BINARY_FINAL_LINEAGE"] = F.when(known, F.concat(F.lit("operative_if_CS_or_VED_from_mode_"), g)).otherwise(
            F.lit("null_mode_gives_null"))
        cols["VAGINAL_BIRTH_BINARY_FINAL_LINEAGE"] = F.when(known, F.concat(F.lit("vaginal_if_NSD_VED_VBAC_from_mode_"), g)).otherwise(
            F.lit("null_mode_gives_null"))
    return cols
