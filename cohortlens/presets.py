"""Constants of the birth-register study: keywords, thresholds, levels and period cut-points.

Operators take these as parameters; this module is the one preset that reproduces the study.
"""

from __future__ import annotations

import datetime as _dt

# Text read as missing by the table scan (compared after stripping white space).
MISSING_TOKENS = ("NA", "N/A", "NULL", "nan", "NaN", "<NA>")

# Labour symptom words in the admission text: labour pain, ruptured membranes, bloody show.
LABOR_SYMPTOM_TERMS = ("陣痛", "破水", "現血")
# Further words that may describe labour, used only by the admission-text audit.
OTHER_POSSIBLE_LABOR_TERMS = ("見紅", "收縮", "產兆", "羊水", "腰痠", "下墜感", "肚子痛", "腹痛")
# Induction words in the admission text.
INDUCTION_TERMS = ("引產", "催生", "誘導")
# Induction words for the early keyword candidates, which also accept English.
CANDIDATE_INDUCTION_TERMS = ("引產", "催生", "誘導", "induction", "Induction")
# Vague induction reasons that make a keyword candidate uncertain.
VAGUE_REASON_TERMS = ("足月妊娠", "門診內診", "胎動減少", "過期妊娠", "胎兒", "體重", "不適")
# The one induction word of the final rule.
FINAL_INDUCTION_TERM = "引產"
# Reason text that does not count as a stated induction reason.
BASE_REASON_BLANKS = ("", "NA", "<MISSING>")
SENSITIVITY_REASON_BLANKS = ("", "NA", "<MISSING>", "nan")

# Topic word lists for the induction-reason audit (matched case-insensitively).
MEDICAL_INDICATION_TERMS = ("高血壓", "子癇", "蛋白尿", "糖尿", "羊水過少", "羊水過多", "生長遲滯", "巨嬰",
                            "胎動", "胎心", "逾期", "過期", "感染", "發燒", "preeclampsia", "IUGR", "GDM")
ELECTIVE_OR_SCHEDULING_TERMS = ("足月", "門診", "安排", "預約", "要求", "擇日", "elective", "scheduled")
SCREENING_TERMS = ("covid", "新冠", "篩檢", "快篩", "採檢", "PCR", "隔離", "陽性")

# Onset labels.
SPONTANEOUS = "spontaneous_labor"
INDUCED = "non_spontaneous_or_induction"
UNCERTAIN = "uncertain"
ONSET_LEVELS = (SPONTANEOUS, INDUCED)
SPONTANEOUS_STRICT = "spontaneous_labor_strict"
INDUCED_STRICT = "induction_or_non_spontaneous_strict"

# Delivery mode groups.
MODE_OTHER = "other_or_uncertain"
FINAL_MODE_LEVELS = ("CS", "NSD", "VED", "VBAC")
PROFILE_MODE_LEVELS = ("CS", "VED", "NSD")
CROSSTAB_MODE_LEVELS = ("CS", "VED", "NSD", "VBAC")

# Quality thresholds (minutes, weeks, grams, years).
STAGE1_EXTREME_MINUTES = 1440
STAGE2_EXTREME_MINUTES = 240
GESTATION_TOLERANCE_WEEKS = 0.01
PRETERM_WEEKS = 37
POSTTERM_WEEKS = 42
BIRTH_WEIGHT_LOW, BIRTH_WEIGHT_HIGH = 500, 5000
MATERNAL_AGE_LOW, MATERNAL_AGE_HIGH = 12, 60
LOW_APGAR = 7

# Plausible ranges checked by the audit: column -> (low, high), inclusive.
RANGE_RULES = {
    "age": (10, 60),
    "bmi": (10, 80),
    "stage1_mins": (0, 1440),
    "stage2_mins": (0, 240),
    "birth_weight": (300, 6000),
    "birth_length": (20, 70),
    "a_s_1": (0, 10),
    "a_s_5": (0, 10),
}

# Names under which exports keep the mother's age, and words that tell other columns with "age" in their name.
AGE_COLUMNS = ("age", "maternal_age", "mom_age")
NOT_AGE = ("gest", "stage")

# Identifier columns, the repeated-key column and the timestamp pair.
ID_COLUMNS = ("parto_no", "baby_no", "chart", "acc_no")
KEY_COLUMN = "chart"
ROW_ID = "row_id"

# Cohort defaults.
STUDY_PERIOD = "restricted_period"
COVARIATES = ("age", "bmi", "GESTAT_WEEKS_DECIMAL", "birth_weight", "gravida", "para")
EXPLORATORY_COVARIATES = COVARIATES + ("stage1_mins", "STAGE2_MINS_CLEAN")
CONTINUOUS_VARIABLES = ("age", "bmi", "GESTAT_WEEKS_DECIMAL", "birth_weight", "stage1_mins")
CATEGORICAL_VARIABLES = ("marriage", "education", "para", "DELIVERY_MODE_GROUP", "epa_timing")
TEST_CATEGORICAL_VARIABLES = ("marriage", "education", "para", "DELIVERY_MODE_GROUP")
INTEGRITY_CATEGORICALS = ("marriage", "education", "DELIVERY_MODE_GROUP_FINAL", "LABOR_ONSET_GROUP_FINAL")

# Fixed period cut-points: last day of the pre-policy period and of the strict period.
PRE_POLICY_LAST_DAY = _dt.date(2021, 5, 16)
STRICT_POLICY_LAST_DAY = _dt.date(2023, 3, 19)
CUTPOINT_LABELS = ("pre_policy_period", "strict_covid_policy_period", "policy_relaxation_period")
PERIOD_ALIAS = {"restricted_period": "strict_covid_policy_period"}

# Study window checked by the verification job.
WINDOW_START = _dt.datetime(2021, 1, 1, 0, 0, 0)
WINDOW_END = _dt.datetime(2022, 12, 31, 23, 59, 59)
COUNT_YEARS = (2021, 2022, 2023)

# Review sample: size, per-group size when nothing is uncertain, and seeds.
REVIEW_SAMPLE_SIZE = 100
REVIEW_GROUP_SIZE = 50
REVIEW_SEED = 20260526
REVIEW_GROUP_SEED = 20260527

# Model settings.
LOGIT_MAX_ITER = 200
MNLOGIT_MAX_ITER = 300
TABLE_MNLOGIT_MAX_ITER = 200
MNLOGIT_MIN_CLASS_ROWS = 20
Z_CRUDE = 1.96
Z_MODEL = 1.959964
