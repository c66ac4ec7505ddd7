"""Column expressions shared by the jobs, all built from Spark SQL functions,
and the train/holdout split built on them."""

from tablefit.functions.split import holdout_flag, split_bucket, split_part, split_rows
from tablefit.functions.text import (
    letter_share,
    lower_non_null,
    text_stats,
    word_tokens,
    yes_no,
)
from tablefit.functions.vectors import dense_from_pairs, format_number, libsvm_text

__all__ = [
    "dense_from_pairs",
    "format_number",
    "holdout_flag",
    "letter_share",
    "libsvm_text",
    "lower_non_null",
    "split_bucket",
    "split_part",
    "split_rows",
    "text_stats",
    "word_tokens",
    "yes_no",
]
