"""Chat formatting of reply trees, with DataFrame functions only.

Messages name the message they answer. Iterative self-joins follow the replies:
each round doubles the distance that a join covers, so a conversation of
hundreds of turns needs few rounds. Every root-to-leaf path becomes one
conversation, and the paths of a tree are ranked by their mean message score.

A turn is written as ``<|role|>``, line feed, text, ``<|end|>``, line feed.
Characters that could form a control string are escaped inside roles and texts,
and reading back restores them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.session import new_work_dir, shared_dir

END = "<|end|>\n"
#: Characters and what stands for them inside a turn; "&" first, because it begins the others.
ESCAPES = (("&", "&amp;"), ("<", "&lt;"), ("[", "&lsqb;"), ("|", "&vert;"))


def escape(text: Column) -> Column:
    """Text without any character that control strings start with."""
    for plain, written in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def unescape(text: Column) -> Column:
    """Inverse of ``escape``."""
    for plain, written in reversed(ESCAPES):
        text = F.replace(text, F.lit(written), F.lit(plain))
    return text


def replies_in_order(turns: DataFrame) -> DataFrame:
    """Turn plain conversations (conv_id, turn, role, text) into trees in which each row answers the one before.

    Rows with the same turn follow each other by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return turns.select("conv_id", F.row_number().over(order).cast("long").alias("message_id"), "role", "text").select(
        "*", F.when(F.col("message_id") > 1, F.col("message_id") - 1).alias("parent_id"), F.lit(0.0).alias("score"))


def root_to_leaf_paths(messages: DataFrame) -> DataFrame:
    """(conv_id, leaf_id, message_id, distance) for every message on every path, counted from the leaf."""
    shared_dir(messages.sparkSession)
    jumps = [messages.where("parent_id is not null").select(
        "conv_id", "message_id", F.col("parent_id").alias("above")).checkpoint()]
    while not jumps[-1].isEmpty():
        far = jumps[-1].select("conv_id", F.col("message_id").alias("above"), F.col("above").alias("further"))
        jumps.append(jumps[-1].join(far, ["conv_id", "above"]).select(
            "conv_id", "message_id", F.col("further").alias("above")).checkpoint())
    answered = jumps[0].select("conv_id", F.col("above").alias("message_id")).distinct()
    conversation = F.col("m.conv_id").eqNullSafe(F.col("a.conv_id"))
    leaves = messages.alias("m").join(answered.alias("a"), conversation & F.expr("m.message_id = a.message_id"), "left_anti").select(
        "conv_id", F.col("message_id").alias("leaf_id"), "message_id", F.lit(0).alias("distance"))
    # Every round writes what it adds: a growing union would double the plan each time.
    folders = [new_work_dir(messages.sparkSession, "reply-paths")]
    leaves.write.parquet(folders[0])
    for power in range(len(jumps) - 2, -1, -1):
        paths = messages.sparkSession.read.schema(leaves.schema).parquet(*folders)
        folders.append(new_work_dir(messages.sparkSession, "reply-paths"))
        paths.join(jumps[power], ["conv_id", "message_id"]).select(
            "conv_id", "leaf_id", F.col("above").alias("message_id"), (F.col("distance") + (1 << power)).alias("distance")
        ).write.parquet(folders[-1])
    return messages.sparkSession.read.schema(leaves.schema).parquet(*folders)


def format_reply_trees(messages: DataFrame, trained_role: str = "assistant", branches: int | None = None) -> DataFrame:
    """Format the root-to-leaf paths of reply trees as conversations.

    ``messages``: conv_id, message_id (unique in its conversation), parent_id
    (null at a root), role, text, score. Returns conv_id, leaf_id, branch (rank
    by mean score, ties to the smaller leaf), score, formatted and loss_spans:
    start (from 0) and length of each text of ``trained_role`` in code points.
    ``branches`` keeps the best so many paths of each tree; by default all stay.

    Null roles and texts count as empty, null scores as 0. An empty table gives no rows.
    """
    messages = messages.withColumn("conv_id", F.struct("conv_id"))  # a null id is a conversation too
    turn = F.struct((-F.col("distance")).alias("at"), F.coalesce("role", F.lit("")).alias("role"),
                    escape(F.coalesce("text", F.lit(""))).alias("text"))
    paths = root_to_leaf_paths(messages).join(messages, ["conv_id", "message_id"]).groupBy("conv_id", "leaf_id").agg(
        F.avg(F.coalesce("score", F.lit(0.0))).alias("score"), F.sort_array(F.collect_list(turn)).alias("turns"))
    best = Window.partitionBy("conv_id").orderBy(F.desc("score"), "leaf_id")
    ranked = paths.withColumn("branch", F.row_number().over(best))
    if branches is not None:
        ranked = ranked.where(F.col("branch") <= branches)
    written = F.transform("turns", lambda t: F.struct(
        F.concat(F.lit("<|"), escape(t.role), F.lit("|>\n")).alias("head"), t.text.alias("text"),
        (t.role == trained_role).alias("trained")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))
    spans = F.aggregate("written", start, lambda done, t: F.struct(
        (done.at + F.length(t["head"]) + F.length(t["text"]) + len(END)).alias("at"),
        F.when(t["trained"], F.array_append(done.spans, F.struct(
            (done.at + F.length(t["head"])).alias("start"), F.length(t["text"]).alias("length"))))
        .otherwise(done.spans).alias("spans")), lambda done: done.spans)
    return ranked.withColumn("written", written).select(
        "conv_id.conv_id", "leaf_id", "branch", "score",
        F.array_join(F.transform("written", lambda t: F.concat(t["head"], t["text"], F.lit(END))), "").alias("formatted"),
        spans.alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) in a formatted conversation, unescaped."""
    parts = F.filter(F.split(formatted, r"<\|end\|>\n"), lambda part: part != "")
    return F.transform(parts, lambda part: F.struct(
        unescape(F.regexp_extract(part, r"(?s)^<\|(.*?)\|>\n(.*)$", 1)).alias("role"),
        unescape(F.regexp_extract(part, r"(?s)^<\|(.*?)\|>\n(.*)$", 2)).alias("text")))


def read_trained_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, in order."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(
        F.substr(formatted, s.start + 1, s.length))), "")


def read_back(conversations: DataFrame) -> DataFrame:
    """Digests of formatted conversations, computed from the written text alone.

    conv_id, n_turns, turns_sha256 (role, line feed, text, line feed of each
    turn), loss_chars, loss_sha256 and formatted_chars.
    """
    read = conversations.select("conv_id", "branch", "formatted", read_turns(F.col("formatted")).alias("turns"),
                                read_trained_text(F.col("formatted"), F.col("loss_spans")).alias("trained"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                       F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"), "branch")
