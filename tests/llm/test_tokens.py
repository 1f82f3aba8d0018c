import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from cohortlens.llm import tokens

ODD = [None, "", " ", "a  b", "x \n y", " lead", "trail ", "a b", "it's  <|endoftext|> ok", "\n\n a", "é \x1c b", "a\0 b", "a.b,c ..d,.", ", x",
       "x\n\n", "1,000.5\tb, c", "don't stop 'til 123 4x!? ,a", "é_, x", "日本 語。", "w" * 5000, "one\ntwo\nthree, four."]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], tokens.TOKENIZER_FILE)


def expected(path, texts):
    whole = Tokenizer.from_file(path)
    whole.encode_special_tokens = True
    return [[*whole.encode(t or "", add_special_tokens=False).ids, 0] for t in texts]


def test_files_hold_the_ids_of_every_text(spark, path, sf001, tmp_path):
    texts = ODD + [r.text for r in spark.read.parquet(os.path.join(sf001, "documents.parquet")).collect()]
    ids = expected(path, texts)
    docs = spark.createDataFrame([(i * 7 % 1009, t) for i, t in enumerate(texts)], "doc_id long, text string").selectExpr("*", "1 AS ids")
    tokens.write_tokens(docs.repartition(4), str(tmp_path / "out"), path)
    read = tokens.read_tokens(spark, str(tmp_path / "out"))
    by_id = {i * 7 % 1009: x for i, x in enumerate(ids)}
    assert {r.doc_id: r.ids for r in read.collect()} == by_id
    assert read.filter("doc_id = 7").collect()[0].ids == ids[1]
    start = 0
    for row in sorted(tokens.token_digests(read).collect()):
        own = by_id[row.doc_id]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(own), zlib.crc32(np.array(own, "<u4").tobytes()))
        start += len(own)


def test_no_documents(spark, path, tmp_path):
    tokens.write_tokens(spark.createDataFrame([], "doc_id long, text string"), str(tmp_path / "out"), path)
    assert tokens.token_digests(tokens.read_tokens(spark, str(tmp_path / "out"))).count() == 0


def test_digests_read_the_files_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    written = spark.range(40).selectExpr("id AS doc_id", "array(CAST(id AS int), 0) AS ids").mapInArrow(counted, "doc_id long, ids array<int>")
    assert [r.start for r in tokens.token_digests(written).orderBy("doc_id").collect()] == list(range(0, 80, 2))
    assert seen.value == 40
