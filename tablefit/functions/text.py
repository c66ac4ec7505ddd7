"""Text and label normalisation expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as Java's \s: space, tab, newline, vertical tab, form feed, carriage return.
WHITESPACE = r"\s"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lower_non_null(words: Column | str) -> Column:
    """Drop null elements of a string array and lower-case the rest, in order.

    Lower-casing follows Unicode full case mapping (final sigma, dotted I).
    A null array stays null; an empty array, or one of only nulls, becomes empty.
    """
    return F.transform(F.filter(_col(words), lambda w: w.isNotNull()), lambda w: F.lower(w))


def yes_no(value: Column | str) -> Column:
    """'Yes' or 'No' for a yes/no flag written in any case with surrounding spaces; else null."""
    norm = F.lower(F.trim(_col(value)))
    return F.when(norm == "yes", F.lit("Yes")).when(norm == "no", F.lit("No"))


def word_tokens(text: Column | str) -> Column:
    """Maximal runs of non-whitespace characters."""
    return F.filter(F.split(_col(text), WHITESPACE + "+"), lambda w: w != "")


def letter_share(text: Column | str) -> Column:
    """Share of characters that are Unicode letters; 0 for empty text."""
    t = _col(text)
    letters = F.length(F.regexp_replace(t, r"[^\p{L}]", ""))
    return F.when(F.length(t) == 0, F.lit(0.0)).otherwise(letters / F.length(t))


def text_stats(text: Column | str) -> dict[str, Column]:
    """Four simple statistics of a text: characters, words, distinct-word share, letter share."""
    t = _col(text)
    words = word_tokens(t)
    n_words = F.size(words)
    distinct = F.size(F.array_distinct(F.transform(words, lambda w: F.lower(w))))
    return {
        "chars": F.length(t).cast("double"),
        "words": n_words.cast("double"),
        "distinct_share": F.when(n_words == 0, F.lit(0.0)).otherwise(distinct / n_words),
        "letter_share": letter_share(t),
    }
