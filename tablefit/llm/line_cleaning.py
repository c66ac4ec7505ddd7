"""Cleaning documents line by line, and rejecting those that lose too much.

Lines that are mostly punctuation or shouting, rows of links, and legal or
site boilerplate are removed. A document is kept if it passes the whole-text
limits on length and repetition and most of its text is in good lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefit.llm.common import WORD, let, words
from tablefit.sources.tables import read_table

SYMBOLS = r"[#*$%&|<>]"
#: Phrases of site furniture, in lower case.
BOILERPLATE = (
    "all rights reserved",
    "click here",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "released under",
    "sign up for our newsletter",
    "terms of service",
    "terms of use",
    "use of cookies",
)
#: Longer lines are text, even if such a phrase is in them.
PHRASE_LINE = 200
#: Columns that ``clean_lines`` adds.
ADDED = ("clean_text", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "lost", "kept")
#: Words in the windows that are looked up for repetition.
WINDOW = 5


def repeated_words(tokens: Column) -> Column:
    """How many of ``tokens`` lie in a window of five that occurs at least twice.

    Windows are compared by 64-bit hashes. Sorting them brings equal ones
    together, so the work is n log n for texts of any length.
    """
    starts = F.size(tokens) - WINDOW
    hashed = F.transform(
        F.sequence(F.lit(0), F.greatest(starts, F.lit(0))),
        lambda i: F.xxhash64(*[F.get(tokens, i + k) for k in range(WINDOW)]),
    )

    def covered(hashes: Column) -> Column:
        ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = let(
            ordered,
            lambda s: F.filter(
                s, lambda x, k: (x["h"] == F.get(s, k + 1)["h"]) | ((k > 0) & (x["h"] == F.get(s, F.greatest(k - 1, F.lit(0)))["h"]))
            ),
        )
        begins = F.array_sort(F.transform(again, lambda x: x["i"]))
        # Each further window adds the words that the one before it does not reach.
        return F.aggregate(
            begins,
            F.struct(F.lit(0).cast("long").alias("n"), F.lit(-WINDOW).alias("last")),
            lambda s, i: F.struct((s["n"] + F.least(i - s["last"], F.lit(WINDOW))).alias("n"), i.alias("last")),
            lambda s: s["n"],
        )

    counted = let(hashed, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long")).otherwise(covered(h)))
    return F.when(starts < 1, F.lit(0).cast("long")).otherwise(counted)


def good_line(line: Column, phrase_line: int = PHRASE_LINE) -> Column:
    """False for lines of punctuation, navigation or boilerplate.

    Punctuation: symbols or doubled exclamation and question marks come with
    more than one word in five, or a line has no letter or digit. Navigation: as many
    separators between short labels. Boilerplate: a listed phrase in a line
    of at most ``phrase_line`` characters.
    """
    n_words = F.regexp_count(line, F.lit(WORD))
    marks = F.regexp_count(line, F.lit(r"[#*$%&<>]+|[!?]{2,}|[|»›•·]"))
    phrase = (F.char_length(line) <= phrase_line) & F.lower(line).rlike("|".join(BOILERPLATE))
    return ~((marks * 5 > n_words) | phrase | ~line.rlike(r"[\p{L}\p{N}]"))


def clean_lines(
    docs: DataFrame, max_lost: float = 0.5, max_repeated: float = 0.2, min_words: int = 10, phrase_line: int = PHRASE_LINE
) -> DataFrame:
    """Clean ``text`` of ``docs`` and say which documents to keep.

    Adds clean_text (good lines joined), n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, base_failed, lost (the share of the
    characters in lines that were removed) and kept. A null text counts as
    empty; it fails for its length. Columns of the added names are replaced,
    others stay as they are.
    """
    docs = docs.drop(*ADDED)
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(WORD))
    measured = let(
        words(text),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeated_words(w).alias("n_repeat_words"),
        ),
    )
    by_line = let(
        lines,
        lambda x: F.struct(
            (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            F.char_length(F.array_join(x, "")).alias("chars"),
            F.array_join(F.filter(x, lambda line: good_line(line, phrase_line)), "\n").alias("clean_text"),
        ),
    )
    left = F.char_length(F.replace("_lines.clean_text", F.lit("\n"), F.lit("")))
    lost = F.when(F.col("_lines.chars") > 0, 1 - left / F.col("_lines.chars")).otherwise(0.0)
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > F.col("n_words") * F.lit(max_repeated))
    return (
        docs.withColumn("_words", measured)
        .withColumn("_lines", by_line)
        .select(
            *docs.columns,
            "_words.*",
            F.coalesce(F.regexp_count(text, F.lit(SYMBOLS)), F.lit(0)).cast("long").alias("n_symbols"),
            "_lines.n_dup_lines",
            "_lines.clean_text",
            lost.alias("lost"),
        )
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("lost") <= max_lost))
    )


def cleaned_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Text measures of every document and whether it is kept."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return clean_lines(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
