"""Feature preparation with stock Spark ML stages.

Pipelines hold only ``pyspark.ml`` stages, so a saved model loads anywhere
Spark runs, without this package.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import (
    PCA,
    IndexToString,
    OneHotEncoder,
    StringIndexer,
    StringIndexerModel,
    VectorAssembler,
    VectorIndexer,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def label_indexer(input_col: str, output_col: str = "label_index", handle_invalid: str = "error") -> StringIndexer:
    """Labels to 0..k-1 by falling frequency, ties in ascending text order.

    Numeric labels are indexed by their text, so 2.0 is ``'2.0'``.
    """
    return StringIndexer(
        inputCol=input_col,
        outputCol=output_col,
        stringOrderType="frequencyDesc",
        handleInvalid=handle_invalid,
    )


def fit_label_index(df: DataFrame, input_col: str, output_col: str = "label_index") -> StringIndexerModel:
    """Fit the label dictionary on the non-null labels of ``df``."""
    return label_indexer(input_col, output_col).fit(df.where(F.col(input_col).isNotNull()))


def label_index_table(df: DataFrame, label: str) -> DataFrame:
    """``label, rows, label_index`` for each distinct non-null label.

    Counting happens once, in a grouped aggregate; the per-label table (one
    row per class) is then ranked the way ``StringIndexer`` orders labels.
    """
    counts = (
        df.where(F.col(label).isNotNull())
        .groupBy(F.col(label).cast("string").alias("label"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    rank = Window.orderBy(F.col("rows").desc(), F.col("label").asc())
    return counts.select("label", "rows", (F.row_number().over(rank) - 1).cast("double").alias("label_index"))


def label_decoder(input_col: str, output_col: str, labels: Sequence[str]) -> IndexToString:
    """Index back to label text, using the dictionary ``labels``."""
    return IndexToString(inputCol=input_col, outputCol=output_col, labels=list(labels))


def one_hot(df: DataFrame, col: str, drop_last: bool = True) -> DataFrame:
    """Add ``category_index`` and ``indicators`` (k-1 numbers when dropping the last category)."""
    rows = df.where(F.col(col).isNotNull())
    indexer = label_indexer(col, "category_index").fit(rows)
    indexed = indexer.transform(rows)
    encoder = OneHotEncoder(inputCols=["category_index"], outputCols=["onehot"], dropLast=drop_last).fit(indexed)
    return encoder.transform(indexed).withColumn("indicators", vector_to_array("onehot")).drop("onehot")


def assembler(cols: Sequence[str], output_col: str = "raw_features", handle_invalid: str = "error") -> VectorAssembler:
    """Pack numeric columns into one vector, in the order given."""
    return VectorAssembler(inputCols=list(cols), outputCol=output_col, handleInvalid=handle_invalid)


def vector_indexer(
    input_col: str = "raw_features",
    output_col: str = "features",
    max_categories: int = 4,
    handle_invalid: str = "keep",
) -> VectorIndexer:
    """Mark slots with at most ``max_categories`` distinct values as categorical.

    Categorical values are recoded 0 for value 0, then ascending; other slots
    pass through. ``keep`` sends values unseen at fit time to an extra index
    instead of failing the job.
    """
    return VectorIndexer(
        inputCol=input_col, outputCol=output_col, maxCategories=max_categories, handleInvalid=handle_invalid
    )


def pca(input_col: str = "raw_features", output_col: str = "features", k: int = 3) -> PCA:
    """Projection onto the top ``k`` principal components, without centring.

    Fitting gathers the d x d covariance matrix; the width d must stay modest
    (Spark limits it to 65,535), while rows can grow without bound.
    """
    return PCA(inputCol=input_col, outputCol=output_col, k=k)


def to_array(df: DataFrame, col: str, out: str | None = None) -> DataFrame:
    """Replace (or add as ``out``) a vector column by an array of doubles."""
    return df.withColumn(out or col, vector_to_array(col))
