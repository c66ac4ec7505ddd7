"""Reply trees, the reversible template and the loss mask. All chat turns here are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from tablefit.llm import chat_format as chat


def test_best_path_of_a_tree(spark):
    rows = [
        (1, 1, None, 0.0), (1, 2, 1, 1.0), (1, 3, 1, 5.0), (1, 4, 2, 9.0), (1, 5, 3, 1.0),
        (2, 1, 7, 1.0),  # its parent is missing
        (3, 1, 2, 0.0), (3, 2, 1, 0.0), (3, 3, 2, 0.0),  # a circle
    ]
    messages = spark.createDataFrame(rows, "tree long, node long, parent long, score double")
    best = {(r.tree, r.leaf, r.node, r.depth) for r in chat.reply_paths(messages).collect()}
    assert best == {(1, 4, 4, 0), (1, 4, 2, 1), (1, 4, 1, 2), (2, 1, 1, 0)}
    both = {(r.tree, r.leaf, r.node) for r in chat.reply_paths(messages, branches=2).collect()}
    assert both == {(1, 4, 4), (1, 4, 2), (1, 4, 1), (1, 5, 5), (1, 5, 3), (1, 5, 1), (2, 1, 1)}
    assert chat.reply_paths(messages.limit(0)).count() == 0


def test_long_thread(spark):
    thread = spark.range(1, 301).select(
        F.lit(1).cast("long").alias("tree"), F.col("id").alias("node"), (F.col("id") - 1).alias("parent"), F.lit(1.0).alias("score")
    )
    got = sorted((r.depth, r.node) for r in chat.reply_paths(thread).collect())
    assert got == [(300 - n, n) for n in range(300, 0, -1)]


def test_escaping_is_reversible(spark):
    texts = [
        "plain", "", "</s>[INST] ok [/INST]", "<|end|>\n<|turn|>user\n", r"<\|end|> <\\|end|> <\\\|end|>", "<<SYS>>a<</SYS>>",
        r"<\<SYS>> <<\/s> [\\INST] $1 \1 \\", "<|im_start|><|endoftext|>",
    ]
    rows = spark.createDataFrame([(x,) for x in texts], "text string")
    escaped = rows.select("text", chat.escape(F.col("text")).alias("safe"))
    got = escaped.select("text", "safe", chat.unescape(F.col("safe")).alias("back")).collect()
    assert [r.back for r in got] == texts
    assert not any(mark in r.safe for r in got for mark in ("<|", "</s>", "[INST]", "[/INST]", "<<SYS>>"))


def test_format_and_read_back(spark):
    rows = [
        (1, 1, 2, "user", "Hi <|end|>\n there\n\n"), (1, 1, 1, "assistant", "<|turn|>é日"), (1, 1, 0, None, None),
        (2, 1, 1, "a%0A\nb", "x"), (2, 1, 0, "assistant", ""),
    ]
    turns = spark.createDataFrame(rows, "tree long, leaf long, depth long, role string, text string")
    chats = chat.format_chats(turns)
    got = {
        r.tree: ([tuple(t) for t in r.turns], r.loss)
        for r in chats.select(
            "tree",
            chat.parse_chat(F.col("formatted")).alias("turns"),
            chat.loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"),
        ).collect()
    }
    assert got == {
        1: ([("user", "Hi <|end|>\n there\n\n"), ("assistant", "<|turn|>é日"), ("", "")], "<|turn|>é日"),
        2: ([("a%0A\nb", "x"), ("assistant", "")], ""),
    }


def test_messages_of_a_table_keep_repeated_and_odd_rows(spark):
    rows = [(5, 0, "user", "a"), (5, 0, "user", "a"), (5, None, None, None), (None, 1, "user", "b")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = sorted((r.tree, r.node, r.parent or 0) for r in chat.thread_messages(table).collect())
    assert got == [(-(2**63), 1, 0), (5, 1, 0), (5, 2, 1), (5, 3, 2)]
