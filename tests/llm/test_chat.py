import hashlib
from collections import defaultdict

from cohortlens.llm import chat


def test_best_branch_of_each_tree(spark):
    # Made-up chat turns: 1 has two replies, 2 and 3; 3 has a chain of replies; 9 answers a missing message.
    rows = [(1, 1, None, "user", "a", 1.0), (1, 2, 1, "assistant", "b", 5.0), (1, 3, 1, "assistant", "c", 1.0), (1, 4, 3, "user", "d", 1.0),
            (1, 5, 4, "assistant", "e", 1.0), (1, 9, 77, "user", "lost", None), (2, 1, None, None, None, None), (3, 1, 2, "user", "x", 0.0), (3, 2, 1, "user", "y", 0.0)]
    messages = spark.createDataFrame(rows, "conv_id long, message_id long, parent_id long, role string, text string, score double")
    paths = defaultdict(list)
    for r in sorted(chat.branches(messages).collect(), key=lambda r: -r.above):
        paths[r.conv_id, r.leaf].append(r.message_id)
    assert dict(paths) == {(1, 2): [1, 2], (1, 5): [1, 3, 4, 5], (1, 9): [9], (2, 1): [1]}
    out = chat.format_branches(messages, best=2).withColumn("turns", chat.read_turns("formatted")).withColumn(
        "loss", chat.read_loss_text("formatted", "loss_spans"))
    found = {(r.conv_id, r["rank"]): (r.leaf, r.score, [tuple(t) for t in r.turns], r.loss) for r in out.collect()}
    assert found == {(1, 1): (2, 6.0, [("user", "a"), ("assistant", "b")], "b"), (2, 1): (1, 0.0, [("", "")], ""),
                     (1, 2): (5, 4.0, [("user", "a"), ("assistant", "c"), ("user", "d"), ("assistant", "e")], "ce")}


def test_control_strings_survive(spark):
    # Made-up texts that contain the marks themselves.
    texts = ["</s>[INST] ok [/INST]", "<|end|>", "<\\|end|>x<|turn|>", "ends with <", "|text|>", "<\\\\|<|", "$1 \\ é😀", "", None, "<", "|end|><|text|>"]
    rows = [(c, t, ("user", "assistant", "<|text|>")[(c + t) % 3], texts[(c + t) % len(texts)]) for c in range(30) for t in range(c % 7 + 1)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 AS score", "'x' AS above")
    got = {r.conv_id: r for r in chat.conversation_digests(chat.format_branches(chat.thread_turns(turns))).collect()}
    assert len(got) == 30
    for conv in range(30):
        own = [(r[2], r[3] or "") for r in rows if r[0] == conv]
        loss = "".join(t for r, t in own if r == "assistant")
        r = got[conv]
        assert (r.n_turns, r.loss_chars) == (len(own), len(loss)) and r.formatted_chars > sum(len(t) for _, t in own)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()


def test_long_and_odd_conversations(spark):
    long = spark.range(300).selectExpr("5L AS conv_id", "299 - id AS turn", "'user' AS role", "string(299 - id) AS text")
    row = chat.format_branches(chat.thread_turns(long)).select(chat.read_turns("formatted").alias("turns")).first()
    assert [t.text for t in row.turns] == [str(i) for i in range(300)]
    odd = spark.createDataFrame([(1, None, None, None), (1, None, None, None), (None, 1, "user", "x"), (1, 0, "user", "y")],
                                "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r.n_turns for r in chat.conversation_digests(chat.format_branches(chat.thread_turns(odd))).collect()}
    assert got[1] == 3
    assert chat.format_branches(chat.thread_turns(odd.limit(0))).count() == 0
