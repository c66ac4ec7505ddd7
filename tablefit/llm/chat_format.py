"""Formatting conversations for chat training, from trees of replies.

A tree may branch where a message got several replies. Ancestors are found by
self-joins that double their reach each time, so a thread of n messages takes
about log2(n) joins. Branches are ranked by the scores of their messages, and
each chosen root-to-leaf path becomes one formatted conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablefit.llm.common import stored

TURN = "<|turn|>"
END = "<|end|>\n"
#: What follows the first character of the control strings of this template and of other common ones.
_CONTROL = r"(?=\|(?:turn|end|im_start|im_end|endoftext)\|>|/?s>|/?INST\]|</?SYS>>)"


def escape(text: Column) -> Column:
    """Put a backslash into every control string, and one more where some stand there already."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1$2\\")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"([<\[])(\\*)\\" + _CONTROL, "$1$2")


def reply_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The best root-to-leaf paths of each tree of ``messages`` (tree, node, parent, score).

    ``(tree, node)`` must be unique and not null. A message without a parent,
    or whose parent is missing, is a root. The ``branches`` paths of each tree
    with the largest sum of scores are chosen, ties by smaller leaf. Returns
    tree, leaf, node and depth (0 at the leaf). Messages in or below a circle
    of replies have no root and are left out.
    """
    known = messages.select("tree", F.col("node").alias("up"), F.lit(True).alias("exists"))
    linked = messages.select("tree", "node", F.col("parent").alias("up"), F.col("score").cast("double").alias("total"))
    reach = linked.join(known, ["tree", "up"], "left").select(
        "tree", "node", F.when(F.col("exists"), F.col("up")).alias("up"), "total"
    )
    # up is the ancestor 2^k messages above, total the sum of scores below it. Messages
    # whose root is found need no further joins; they only answer for those below them.
    reach = stored(reach, "reply-reach")
    rooted, climbing = reach.where(F.col("up").isNull()), reach.where(F.col("up").isNotNull())
    jumps, left, left_before = [], climbing.count(), None
    while left and left != left_before:
        jumps.append(climbing.select("tree", "node", "up"))
        above = rooted.unionByName(climbing).select(
            "tree", F.col("node").alias("up"), F.col("up").alias("next"), F.coalesce("total", F.lit(0.0)).alias("more")
        )
        reach = climbing.join(above, ["tree", "up"]).select(
            "tree", "node", F.col("next").alias("up"), (F.col("total") + F.col("more")).alias("total")
        )
        reach = stored(reach, "reply-reach")
        rooted, climbing = rooted.unionByName(reach.where(F.col("up").isNull())), reach.where(F.col("up").isNotNull())
        left_before, left = left, climbing.count()
    parents = messages.select("tree", F.col("parent").alias("node")).distinct()
    best = Window.partitionBy("tree").orderBy(F.col("total").desc(), "node")
    path = (
        rooted.join(parents, ["tree", "node"], "left_anti")
        .withColumn("place", F.row_number().over(best))
        .where(F.col("place") <= branches)
        .select("tree", F.col("node").alias("leaf"), "node", F.lit(0).cast("long").alias("depth"))
    )
    for k in reversed(range(len(jumps))):
        both = F.array(
            F.struct("node", "depth"),
            F.when(F.col("up").isNotNull(), F.struct(F.col("up").alias("node"), (F.col("depth") + 2**k).alias("depth"))),
        )
        path = (
            path.join(jumps[k], ["tree", "node"], "left")
            .select("tree", "leaf", F.explode(F.array_compact(both)).alias("step"))
            .select("tree", "leaf", "step.*")
        )
    return path


def format_chats(turns: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One formatted text for each (tree, leaf) of ``turns`` (tree, leaf, depth, role, text).

    Turns go from the largest depth to the smallest. Control strings in texts
    and roles are escaped, and line feeds in roles written as ``%0A``. Adds
    loss_spans: start (from 0) and length, in code points, of every text whose
    role is ``learn_from``.
    """
    role = F.replace(F.replace(F.coalesce("role", F.lit("")), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))
    before = Window.partitionBy("tree", "leaf").orderBy(F.col("depth").desc()).rowsBetween(Window.unboundedPreceding, -1)
    head, body = F.concat(F.lit(TURN), escape(role), F.lit("\n")), escape(F.coalesce("text", F.lit("")))
    pieces = turns.select("tree", "leaf", "depth", "role", head.alias("head"), body.alias("body")).withColumn(
        "start",
        F.coalesce(F.sum(F.char_length("head") + F.char_length("body") + len(END)).over(before), F.lit(0))
        + F.char_length("head"),
    )
    span = F.when(F.col("role") == learn_from, F.struct("start", F.char_length("body").alias("length")))
    turn = F.struct((-F.col("depth")).alias("order"), F.concat("head", "body", F.lit(END)).alias("piece"), span.alias("span"))
    return (
        pieces.groupBy("tree", "leaf")
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .select(
            "tree",
            "leaf",
            F.array_join("turns.piece", "").alias("formatted"),
            F.array_compact("turns.span").alias("loss_spans"),
        )
    )


def parse_chat(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation."""
    turns = F.filter(F.split(formatted, r"<\|end\|>\n", -1), lambda x: x != "")

    def turn(x: Column) -> Column:
        role = unescape(F.substring_index(F.substring(x, len(TURN) + 1, 2**31 - 1), "\n", 1))
        role = F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))
        text = F.regexp_replace(x, r"^[^\n]*\n", "")
        return F.struct(role.alias("role"), unescape(text).alias("text"))

    return F.transform(turns, turn)


def loss_text(formatted: Column, spans: Column) -> Column:
    """The text under the loss mask, with control strings as they were."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["length"]))), "")


def thread_messages(conversations: DataFrame) -> DataFrame:
    """Rows of ``conversations`` (conv_id, turn, role, text) as messages that each reply to the one before.

    Rows of a conversation follow each other by turn, role and text; repeated
    rows are turns of their own. Rows without a conv_id form one conversation,
    with the smallest long as its tree.
    """
    tree = F.coalesce("conv_id", F.lit(-(2**63)))
    order = Window.partitionBy("tree").orderBy("turn", "role", "text")
    numbered = conversations.withColumn("tree", tree).withColumn("node", F.row_number().over(order).cast("long"))
    parent = F.when(F.col("node") > 1, F.col("node") - 1)
    return numbered.withColumn("parent", parent).withColumn("score", F.lit(0.0))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format every conversation of ``conversations`` (conv_id, turn, role, text), and digest what can be read back."""
    messages = stored(thread_messages(conversations.select("conv_id", "turn", "role", "text")), "messages")
    turns = reply_paths(messages).join(messages.select("tree", "node", "role", "text"), ["tree", "node"])
    chats = format_chats(turns)
    read_back = chats.select(
        F.when(F.col("tree") != -(2**63), F.col("tree")).alias("conv_id"),
        parse_chat(F.col("formatted")).alias("turns"),
        loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
    each = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read_back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(each, ""), 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
