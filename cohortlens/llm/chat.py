"""Reply trees to formatted conversations.

A message may have several replies, so a conversation is a tree. Every path from its first message to a
message without replies is a branch. Branches are ranked by the sum of their messages' scores, and the best
ones are written out as text with a mark before each turn, its role and its end.

Paths are found by self-joins that double their reach: after k joins every message knows the message
2^k replies above it, so a branch of n messages takes log2(n) joins, and only ids are joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.components import store

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"


def escape(text: Column) -> Column:
    """Text in which no mark can begin: every ``<``, backslashes, ``|`` gets one more backslash."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """What ``escape`` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def thread_turns(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Messages of conversations without branches: each turn replies to the one before it.

    Turns are ordered by number, null last; equal numbers by role and text. Rows repeated as a whole stay.
    """
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    rows = turns.select(F.col(conv_id).alias("conv_id"), F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text"))
    return rows.withColumn("message_id", F.row_number().over(order).cast("long")).select(
        "conv_id", "message_id", F.nullif(F.col("message_id") - 1, F.lit(0)).alias("parent_id"), "role", "text", F.lit(0.0).alias("score"))


def branches(messages: DataFrame) -> DataFrame:
    """(conv_id, leaf, message_id, above) for every message on every root-to-leaf path; the leaf is 0 ``above``.

    A message whose parent is missing starts a tree. Messages on a cycle of replies are on no branch.
    """
    nodes = messages.select("conv_id", "message_id", "parent_id").distinct()
    parents = nodes.select("conv_id", F.col("parent_id").alias("message_id")).distinct()
    keys = ["conv_id", "message_id"]
    paths = store(nodes.join(parents, keys, "left_anti").select(
        "conv_id", F.col("message_id").alias("leaf"), "message_id", F.lit(0).cast("long").alias("above")))
    known = nodes.select("conv_id", F.col("message_id").alias("parent_id"))
    jumps = store(nodes.join(known, ["conv_id", "parent_id"]).select("conv_id", "message_id", F.col("parent_id").alias("up")))
    reach = 1
    while True:
        higher = paths.join(jumps, keys).select("conv_id", "leaf", F.col("up").alias("message_id"), (F.col("above") + reach).alias("above"))
        longer = store(paths.unionByName(higher))
        if longer.count() == paths.count():
            return paths
        paths, reach = longer, reach * 2
        further = jumps.select("conv_id", F.col("message_id").alias("up"), F.col("up").alias("top"))
        jumps = store(jumps.join(further, ["conv_id", "up"]).select("conv_id", "message_id", F.col("top").alias("up")))


def format_branches(messages: DataFrame, best: int = 1, learned_role: str = "assistant") -> DataFrame:
    """The ``best`` branches of every conversation as text.

    ``messages`` has conv_id, message_id (not null, unique within the conversation), parent_id, role, text
    and score. Returns conv_id, ``rank``, ``leaf``, ``score``, ``formatted`` and ``loss_spans``: start (from 0)
    and length of every text of ``learned_role`` in ``formatted``, on which a model is to be trained. Null roles
    and texts are empty. Branches of equal score are ranked by their last message. Messages without a conv_id
    belong to no conversation and are left out.
    """
    turn = messages.select("conv_id", "message_id", F.coalesce("score", F.lit(0.0)).alias("score"), F.struct(
        escape(F.coalesce("role", F.lit(""))).alias("role"), escape(F.coalesce("text", F.lit(""))).alias("text"),
        F.coalesce(F.col("role") == learned_role, F.lit(False)).alias("learned")).alias("turn"))
    paths = branches(messages)
    scores = paths.join(turn.select("conv_id", "message_id", "score"), ["conv_id", "message_id"]).groupBy("conv_id", "leaf").agg(
        F.sum("score").alias("score"))
    ranked = scores.withColumn("rank", F.row_number().over(Window.partitionBy("conv_id").orderBy(F.desc("score"), "leaf")))
    chosen = paths.join(ranked.filter(F.col("rank") <= best), ["conv_id", "leaf"])
    whole = chosen.join(turn.drop("score"), ["conv_id", "message_id"]).groupBy("conv_id", "rank", "leaf", "score").agg(
        F.transform(F.sort_array(F.collect_list(F.struct((-F.col("above")).alias("at"), "turn"))), lambda x: x["turn"]).alias("turns"))
    written = F.transform("turns", lambda t: F.concat(F.lit(TURN), t["role"], F.lit(TEXT), t["text"], F.lit(END)))
    ends = F.aggregate("turns", F.array(F.lit(0)), lambda done, t: F.concat(done, F.array(
        F.element_at(done, -1) + F.length(t["role"]) + F.length(t["text"]) + len(TURN + TEXT + END))))
    spans = F.transform(F.arrays_zip("turns", F.slice("ends", 2, F.size("turns")).alias("stop")), lambda x: F.struct(
        (x["stop"] - len(END) - F.length(x["turns"]["text"])).alias("start"), F.length(x["turns"]["text"]).alias("length"),
        x["turns"]["learned"].alias("learned")))
    spans = F.transform(F.filter(spans, lambda s: s["learned"]), lambda s: F.struct(s["start"], s["length"]))
    return whole.withColumn("ends", ends).select("conv_id", "rank", "leaf", "score", F.array_join(written, "").alias("formatted"),
                                                 spans.alias("loss_spans"))


def read_turns(formatted: str) -> Column:
    """The turns (role, text) that a formatted conversation holds."""
    def turn(part: Column) -> Column:
        pair = F.split(F.substring_index(part, END, 1), r"<\|text\|>", 2)
        return F.struct(unescape(pair[0]).alias("role"), unescape(pair[1]).alias("text"))

    parts = F.split(F.col(formatted), r"<\|turn\|>")
    return F.transform(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))), turn)


def read_loss_text(formatted: str, loss_spans: str) -> Column:
    """All text under the loss mask, as it was before it was escaped."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(F.substring(F.col(formatted), s["start"] + 1, s["length"]))), "")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Counts and SHA-256 digests of each formatted conversation's turns and loss text, read back from it."""
    turns = formatted.select("conv_id", "formatted", read_turns("formatted").alias("turns"), read_loss_text("formatted", "loss_spans").alias("loss"))
    listed = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return turns.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(listed.cast("binary"), 256).alias("turns_sha256"),
                        F.length("loss").cast("long").alias("loss_chars"), F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
                        F.length("formatted").cast("long").alias("formatted_chars"))
