"""Label and recode rules on small invented admission texts and mode codes."""

from pyspark.sql import Row

from cohortlens.operators import labels


def _rows(spark, rows):
    schema = "row_id bigint, pgadm string, reason_of_induction string, deliver_mode string"
    return spark.createDataFrame(rows, schema)


def test_mixed_text_is_spontaneous_in_base_and_induced_in_final(spark):
    df = _rows(spark, [(1, "引產,陣痛", None, None)])
    out = labels.classify_final(labels.classify_sensitivity(labels.classify_base(df))).first()
    assert out["LABOR_ONSET_GROUP"] == "spontaneous_labor"
    assert out["LABOR_ONSET_GROUP_SENSITIVITY"] == "spontaneous_labor_strict"
    assert out["LABOR_ONSET_GROUP_FINAL"] == "non_spontaneous_or_induction"
    assert out["FLAG_LABOR_ONSET_REQUIRES_REVIEW"] == 1


def test_codes_and_unmatched_words(spark):
    df = _rows(spark, [(1, "1", None, None), (2, "催生", None, None), (3, " 0 ", None, None), (4, None, None, None),
                       (5, "1.0", None, None)])
    out = {r["row_id"]: r for r in labels.classify_final(labels.classify_base(df)).collect()}
    assert out[1]["LABOR_ONSET_GROUP"] == "uncertain" and out[1]["LABOR_ONSET_GROUP_FINAL"] == "spontaneous_labor"
    assert out[2]["LABOR_ONSET_GROUP"] == "uncertain" and out[2]["LABOR_ONSET_GROUP_FINAL"] is None
    assert out[3]["LABOR_ONSET_GROUP_FINAL"] == "non_spontaneous_or_induction"
    assert out[4]["LABOR_ONSET_GROUP_FINAL"] is None and out[4]["FLAG_LABOR_ONSET_UNCERTAIN"] == 1
    assert out[5]["LABOR_ONSET_GROUP_FINAL"] == "spontaneous_labor"
    lineages = {r["LABOR_ONSET_GROUP_FINAL_LINEAGE"] for r in out.values()}
    assert len(lineages) == 3


def test_ideographic_space_reason_counts_only_for_candidates(spark):
    df = _rows(spark, [(1, "腹痛", "　", None), (2, "腹痛", "NA", None), (3, "腹痛", "nan", None)])
    cand = {r["row_id"]: r for r in labels.keyword_candidates(df).collect()}
    assert cand[1]["induction_candidate"] == 1
    base = {r["row_id"]: r for r in labels.classify_sensitivity(labels.classify_base(df)).collect()}
    assert base[1]["LABOR_ONSET_GROUP"] == "uncertain"
    assert base[2]["LABOR_ONSET_GROUP"] == "uncertain"
    assert base[3]["LABOR_ONSET_GROUP"] == "non_spontaneous_or_induction"
    assert base[3]["LABOR_ONSET_GROUP_SENSITIVITY"] == "uncertain"


def test_keyword_candidates_overlap(spark):
    df = _rows(spark, [(1, "陣痛 引產", None, None), (2, None, None, None), (3, "x", "足月妊娠", None)])
    out = {r["row_id"]: r for r in labels.keyword_candidates(df).collect()}
    assert (out[1]["spontaneous_candidate"], out[1]["induction_candidate"], out[1]["uncertain_candidate"]) == (1, 1, 1)
    assert (out[2]["spontaneous_candidate"], out[2]["induction_candidate"], out[2]["uncertain_candidate"]) == (0, 0, 1)
    assert (out[3]["induction_candidate"], out[3]["uncertain_candidate"]) == (1, 1)


def test_mode_recodes(spark):
    df = _rows(spark, [(1, None, None, "nsd"), (2, None, None, "VBAC"), (3, None, None, "2.0"), (4, None, None, None),
                       (5, None, None, " C/S"), (6, None, None, "0"), (7, None, None, "forceps")])
    out = {r["row_id"]: r for r in labels.binary_outcomes(labels.recode_final(labels.recode_base(df))).collect()}
    assert [out[i]["DELIVERY_MODE_GROUP"] for i in range(1, 8)] == [
        "other_or_uncertain", "other_or_uncertain", "other_or_uncertain", "other_or_uncertain", "CS",
        "other_or_uncertain", "other_or_uncertain"]
    assert [out[i]["DELIVERY_MODE_GROUP_FINAL"] for i in range(1, 8)] == ["NSD", "VBAC", "VED", None, "CS", "CS", None]
    assert out[6]["CS_BINARY_FINAL"] == 1 and out[3]["OPERATIVE_DELIVERY_BINARY_FINAL"] == 1
    assert out[4]["CS_BINARY_FINAL"] is None and out[2]["VAGINAL_BIRTH_BINARY_FINAL"] == 1
