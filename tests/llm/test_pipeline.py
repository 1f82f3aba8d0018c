import os

import corpus_pipeline


def test_pipeline_keeps_columns_and_applies_every_stage(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    folder, columns, seen = sf001, docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        ids = {r.doc_id for r in docs.select("doc_id").collect()}
        assert ids and ids <= seen, name
        assert docs.columns[: len(columns)] == columns and (len(docs.columns) == len(columns)) == (name != "shards")
        seen = ids
    assert {r.doc_id for r in corpus_pipeline.run(spark, sf001).select("doc_id").collect()} == seen


def test_pipeline_on_odd_rows(spark):
    text = "the same made up text with enough words to be told apart from all the others around it "
    rows = [(1, text, "en", "a", 5), (1, text, "en", "a", 5), (None, text * 2, None, None, None), (2, None, "en", "a", 0), (3, "42", None, "b", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    items = spark.createDataFrame([(1, None), (2, "x")], "item_id long, text string")
    from cohortlens.llm import decontaminate, language, mixing, sharding, simhash
    model = language.fit([(text, "en"), ("der die das und ist nicht", "de")], rounds=5)
    kept = language.drop_unidentified(docs, model)
    assert kept.count() == 3
    kept = simhash.drop_near_duplicates(kept)
    assert [r.doc_id for r in kept.collect()] == [1]  # the text repeated is a near copy, whatever its id
    assert decontaminate.drop_contaminated(kept, items).count() == kept.count()
    for table in (docs, docs.limit(0)):
        mixed = mixing.take_mix(table)
        assert mixed.columns == docs.columns and sharding.assign_shards(mixed, 4).count() == mixed.count()
