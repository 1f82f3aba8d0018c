import numpy as np

from cohortlens.llm.sharding import assign_shards, jump_shards


def plain_jump(key, shards):
    b, j = -1, 0
    while j < shards:
        b = j
        key = (key * 2862933555777941757 + 1) % (1 << 64)
        j = int((b + 1) * ((1 << 31) / ((key >> 33) + 1)))
    return b


def test_jump_matches_the_scalar_form():
    keys = np.random.default_rng(1).integers(0, 1 << 63, 2000).astype(np.uint64) * np.uint64(2)
    for shards in (1, 2, 8, 9, 1000):
        assert jump_shards(keys, shards).tolist() == [plain_jump(int(k), shards) for k in keys]


def test_slots_have_no_gaps_and_growth_moves_rows_only_into_the_new_shard(spark):
    docs = spark.range(5000).selectExpr("IF(id % 97 = 0, NULL, id DIV 2) AS doc_id", "'x' AS slot", "id AS _n")
    rows = assign_shards(docs, 8, rows_per_part=100).collect()
    assert len(rows) == 5000 and sorted(r._n for r in rows) == list(range(5000))
    for shard in range(8):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots))) and len(slots) > 400
    moved = [r for r in rows if r.shard != r.grown_shard]
    assert {r.grown_shard for r in moved} == {8} and 350 < len(moved) < 800
    assert assign_shards(docs.limit(0), 8).count() == 0
