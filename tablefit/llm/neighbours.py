"""Nearest neighbours of a set of query vectors, by a join of blocks.

Queries and candidates are dealt into blocks, and each pair of blocks is one
small task. There, products of 8-bit vectors give every distance up to a known
error. Only pairs that could still be among the nearest are computed again
from the original vectors, and the best of all blocks are merged.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablefit.sources.tables import read_table

RESULT = "query_id long, vec_id long, score double"


def quantise(vectors: np.ndarray, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """Vectors as whole multiples of ``scale`` between -127 and 127, and the length of each one's rounding error."""
    small = np.clip(np.rint(vectors / scale), -127, 127).astype(np.int8)
    return small, np.sqrt(((vectors - small * scale) ** 2).sum(axis=1))


def distance_bounds(queries: np.ndarray, candidates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bounds of all distances, from products of 8-bit vectors.

    The products are summed as 32-bit floats, which is exact below 2**24, that
    is for up to 1,000 dimensions, and else within the relative slack.
    """
    scale = max(np.abs(queries).max(), np.abs(candidates).max()) / 127
    (q, q_error), (c, c_error) = quantise(queries, scale), quantise(candidates, scale)
    squares = lambda x: (x.astype(np.float64) ** 2).sum(axis=1)
    products = q.astype(np.float32) @ c.astype(np.float32).T
    near = np.sqrt(np.maximum(squares(q)[:, None] + squares(c)[None, :] - 2.0 * products, 0)) * scale
    slack = q_error[:, None] + c_error[None, :] + 1e-6 * (near + scale)
    return near - slack, near + slack


def nearest_in_block(queries: pd.DataFrame, candidates: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` nearest candidates of each query, without its own id; ties go to smaller ids."""
    queries = queries.drop_duplicates("vec_id")
    candidates = candidates.sort_values("vec_id").drop_duplicates("vec_id")
    found = []
    if len(queries) and len(candidates):
        ids = candidates["vec_id"].to_numpy()
        q, c = (np.stack(x["embedding"].to_numpy()).astype(np.float64) for x in (queries, candidates))
        low, high = distance_bounds(q, c)
        for i, query in enumerate(queries["vec_id"]):
            other = ids != query
            if not other.any():
                continue
            last = min(k, int(other.sum())) - 1
            limit = np.partition(high[i][other], last)[last]
            rest = np.flatnonzero(other & (low[i] <= limit))
            exact = np.sqrt(((c[rest] - q[i]) ** 2).sum(axis=1))
            best = heapq.nsmallest(k, zip(exact.tolist(), ids[rest].tolist(), strict=True))
            found += [(query, vec_id, score) for score, vec_id in best]
    return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding, without vectors that are null, zero, or hold null or non-finite components."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    good = F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0)
    return vectors.where(F.col("vec_id").isNotNull() & good).select("vec_id", "embedding")


def nearest(queries: DataFrame, candidates: DataFrame, k: int = 10, block_rows: int = 16_384) -> DataFrame:
    """The ``k`` nearest ``candidates`` (vec_id, embedding) of each of the ``queries`` by Euclidean distance.

    Exact, on the original vectors in double precision. Returns query_id, rank
    (from 1), vec_id and score. A query's own id is no candidate; of rows with
    one id, one counts. Vectors are compared with those of their length only.
    Blocks have about ``block_rows`` candidates and a quarter as many queries,
    so a task's memory does not grow with the tables.
    """
    queries, candidates = usable(queries), usable(candidates)
    n_queries, n_candidates = queries.count(), candidates.count()
    parallel = queries.sparkSession.sparkContext.defaultParallelism
    down = max(1, -(-n_queries * 4 // block_rows))
    across = max(-(-n_candidates // block_rows), min(parallel, -(-n_candidates // 1024)), 1)
    # Both sides number their blocks as ints: rows whose keys differ in type are dealt to different tasks and never meet.
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    all_of = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    width = F.size("embedding").alias("width")
    rows = queries.select("vec_id", "embedding", width, own(down).alias("row"), all_of(across).alias("column"))
    columns = candidates.select("vec_id", "embedding", width, own(across).alias("column"), all_of(down).alias("row"))
    block = ["width", "row", "column"]
    tiles = rows.groupBy(*block).cogroup(columns.groupBy(*block))
    best = tiles.applyInPandas(lambda q, c: nearest_in_block(q, c, k), RESULT)
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def every_hundredth(spark: SparkSession, tables: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, among all others."""
    vectors = read_table(spark, tables, "embeddings").select("vec_id", "embedding")
    return nearest(vectors.where(F.col("vec_id") % 100 == 0), vectors)
