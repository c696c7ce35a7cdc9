"""Reply trees formatted as training conversations.

A discussion is a tree: several answers may follow one message. Each
root-to-leaf path is one possible conversation. Self-joins that double their
reach every round find all ancestors in a number of rounds logarithmic in the
tree's depth. Leaves are ranked by the mean score of their path, and the best
paths are written out in a chat template with a loss mask.

Template: ``<|im_start|>role<|im_sep|>text<|im_end|>`` per turn. Strings that
any common template gives a meaning are escaped inside texts and roles with
one backslash after their first character, which ``unescape`` takes out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeward.session import read_table, shared_dir

START, SEP, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: First character and rest of the strings that chat templates use for control.
CONTROL = r"(\|im_start\|>|\|im_sep\|>|\|im_end\|>|\|endoftext\|>|/?s>|/?INST\]|<SYS>>|</SYS>>)"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """``text`` without any control string; undone by ``unescape``."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, "$1$2$3")


def from_turns(conversations: DataFrame) -> DataFrame:
    """Linear conversations as reply trees: every row answers the row before it.

    Rows are ordered by turn, null turns first, equal turns by role and text;
    repeated rows stay separate messages. All paths score zero.
    """
    w = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    m = conversations.select("conv_id", F.row_number().over(w).cast("long").alias("message_id"), "role", "text")
    parent = F.when(F.col("message_id") > 1, F.col("message_id") - 1)
    return m.withColumns({"parent_id": parent, "score": F.lit(0.0)})


def best_paths(messages: DataFrame, top: int = 1) -> DataFrame:
    """Messages on each tree's ``top`` best root-to-leaf paths: (conv_id, leaf_id, back, message_id).

    ``back`` counts steps from the leaf. (conv_id, message_id) must be unique.
    A message whose parent is null or missing is a root, so one conv_id may
    hold several trees. A null score counts as 0; equal means go to the longer
    path, then the smaller leaf id. Raises ValueError on a cycle of replies.
    """
    shared_dir(messages.sparkSession)
    m = messages.select("conv_id", "message_id", "parent_id", F.coalesce("score", F.lit(0.0)).alias("total"))
    known = m.select("conv_id", F.col("message_id").alias("parent_id"), F.col("message_id").alias("up"))
    # Row of level k: the message's 2^k-th ancestor, if there is one, and what lies before it.
    level = m.join(known, ["conv_id", "parent_id"], "left").select("conv_id", "message_id", "up", "total", F.lit(1).alias("n")).checkpoint()
    first, levels, size = level, [level], level.count()
    while open_rows := level.where(F.col("up").isNotNull()).count():
        if 2 ** (len(levels) - 1) > size:
            raise ValueError(f"replies form a cycle: {open_rows} messages never reach a root")
        # Messages that have reached their root wait; only the others are joined.
        above = level.select("conv_id", F.col("message_id").alias("up"), F.col("up").alias("up2"), F.col("total").alias("t2"), F.col("n").alias("n2"))
        moved = level.where(F.col("up").isNotNull()).join(above, ["conv_id", "up"]).select(
            "conv_id", "message_id", F.col("up2").alias("up"), (F.col("total") + F.col("t2")).alias("total"), (F.col("n") + F.col("n2")).alias("n")
        )
        level = level.where(F.col("up").isNull()).unionByName(moved).checkpoint()
        levels.append(level)
    answered = first.select("conv_id", F.col("up").alias("message_id")).where(F.col("message_id").isNotNull())
    leaves = level.join(answered, ["conv_id", "message_id"], "left_anti")
    best = Window.partitionBy("conv_id").orderBy(F.desc(F.col("total") / F.col("n")), F.desc("n"), "message_id")
    leaves = leaves.withColumn("_rank", F.row_number().over(best)).where(F.col("_rank") <= top)
    path = leaves.select("conv_id", F.col("message_id").alias("leaf_id"), F.lit(0).alias("back"), "message_id")
    # Every distance is one sum of powers of two, so each ancestor arrives once.
    for k in range(len(levels) - 1, -1, -1):
        jump = levels[k].where(F.col("up").isNotNull()).select("conv_id", "message_id", "up")
        path = path.unionByName(
            path.join(jump, ["conv_id", "message_id"]).select("conv_id", "leaf_id", (F.col("back") + 2**k).alias("back"), F.col("up").alias("message_id"))
        )
        path = path.checkpoint()
    return path


def format_conversations(messages: DataFrame, top: int = 1) -> DataFrame:
    """One formatted conversation per chosen path: (conv_id, leaf_id, formatted, loss_spans).

    ``loss_spans`` holds (start, length) in code points of ``formatted``, one
    span per assistant text, in order. Null texts and roles count as empty.
    """
    path = best_paths(messages, top)
    rows = path.join(messages.select("conv_id", "message_id", "role", "text"), ["conv_id", "message_id"])
    head = F.concat(F.lit(START), escape(F.coalesce("role", F.lit(""))), F.lit(SEP))
    rows = rows.select("conv_id", "leaf_id", "back", "role", head.alias("head"), escape(F.coalesce("text", F.lit(""))).alias("body"))
    before = Window.partitionBy("conv_id", "leaf_id").orderBy(F.desc("back")).rowsBetween(Window.unboundedPreceding, -1)
    length = F.length("head") + F.length("body") + len(END)
    start = F.coalesce(F.sum(length).over(before), F.lit(0)) + F.length("head")
    turn = F.struct(
        (-F.col("back")).alias("at"), F.concat("head", "body", F.lit(END)).alias("piece"), start.alias("start"),
        F.length("body").cast("long").alias("length"), (F.col("role") == TRAINED_ROLE).alias("trained"),
    )
    done = rows.select("conv_id", "leaf_id", turn.alias("turn")).groupBy("conv_id", "leaf_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    trained = F.filter("turns", lambda t: F.coalesce(t["trained"], F.lit(False)))
    return done.select(
        "conv_id", "leaf_id", F.array_join(F.transform("turns", lambda t: t["piece"]), "").alias("formatted"),
        F.transform(trained, lambda t: F.struct(t["start"].alias("start"), t["length"].alias("length"))).alias("loss_spans"),
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """What the formatted text says again: digests of its turns and of the text under the loss mask.

    Columns: conv_id, n_turns, turns_sha256 (role, line feed, text, line feed
    per turn), loss_chars, loss_sha256, formatted_chars.
    """
    pieces = F.array_remove(F.split("formatted", r"<\|im_end\|>"), "")
    turns = F.transform(pieces, lambda p: F.concat(
        unescape(F.substring_index(F.substring(p, len(START) + 1, 2**31 - 1), SEP, 1)), F.lit("\n"), unescape(F.substring_index(p, SEP, -1)), F.lit("\n")
    ))
    loss = F.array_join(F.transform("loss_spans", lambda s: unescape(F.substring("formatted", s["start"].cast("int") + 1, s["length"].cast("int")))), "")
    read = formatted.select("conv_id", F.inline(F.array(F.struct(turns.alias("turns"), loss.alias("loss"), F.length("formatted").alias("chars")))))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join("turns", "").cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"), F.col("chars").cast("long").alias("formatted_chars"),
    )


def formatted_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation of the table, formatted with its loss mask."""
    return format_conversations(from_turns(read_table(spark, tables_dir, "conversations")))
