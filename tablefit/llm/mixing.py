"""Mixing sources to target shares by repeating or leaving out whole documents.

Every document of a source should be taken ``target / source size`` times on
average. Its whole part is certain; the fractional rest is rounded by a
pivotal method: a document and the pool of smaller ones exchange expected
words until the document has a whole number of copies, which keeps the
source's expected total. Large documents settle first, so what they leave is
spread over many small ones. Groups of documents are rounded side by side, and
the one document that stays fractional in each goes on to the next level of a
reduction tree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablefit.llm.common import WORD, let, stored, unit_interval
from tablefit.sources.tables import read_table

#: Documents rounded together in one step of the reduction tree.
GROUP_ROWS = 128
#: Weights of the sources in code point order, repeating.
WEIGHTS = (5.0, 2.0, 1.0)


def source_targets(sizes: DataFrame, weights=WEIGHTS, total_share: float = 1.5, most: float = 2.0) -> DataFrame:
    """A target for each source of ``sizes`` (source, size).

    Sources share ``total_share`` of all words in proportion to their weights,
    given out by source name in code point order, the null source last. No
    target exceeds ``most`` times its source's size; what is cut off there goes
    to the others by weight. Returns source, n_docs, source_size and target.
    The windows run over one row per source.
    """
    per_source = sizes.groupBy("source").agg(F.count("*").alias("n_docs"), F.sum("size").alias("source_size"))
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    everything = Window.partitionBy()
    named = Window.orderBy(F.col("source").asc_nulls_last())
    weighted = (
        per_source.withColumn("place", F.row_number().over(named) - 1)
        .withColumn("weight", F.get(cycle, F.col("place") % len(weights)))
        .withColumn("cap", F.col("source_size") * F.lit(float(most)))
        .withColumn("total", F.sum("source_size").over(everything) * F.lit(float(total_share)))
    )
    # Sources fill up in the order of cap / weight. Whichever source comes next, giving the
    # rest out by weight reaches a level; it rises as long as sources are full and falls after.
    filling = Window.orderBy(F.col("cap") / F.col("weight"), "place")
    before, onwards = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    level = (F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(onwards)
    levels = weighted.withColumn("level", level)
    target = F.least("cap", F.col("weight") * F.max("level").over(everything))
    return levels.select("source", "n_docs", "source_size", target.alias("target"))


def _settle(state: Column, item: Column, seed: int) -> Column:
    """One pivotal step: ``item`` and the pool of those after it exchange expected words until it is whole.

    ``state`` holds the expected words of the item and the pool (``left``) and
    their weight. Where the pool cannot make up for one of the two outcomes,
    the item takes the other one.
    """
    lacks, exceeds = item["weight"] - state["left"], state["left"] - (state["weight"] - item["weight"])
    drawn = unit_interval(F.lit(seed), F.lit("settle"), item["doc_id"], item["size"]) * state["weight"] < state["left"]
    taken = F.when((lacks <= 0) & (exceeds <= 0), drawn).otherwise(lacks < exceeds).cast("double")

    def settled(p: Column) -> Column:
        return F.struct(
            F.concat(state["done"], F.array(item.withField("p", p))).alias("done"),
            (state["left"] - p * item["weight"]).alias("left"),
            (state["weight"] - item["weight"]).alias("weight"),
        )

    return let(taken, settled)


def _round_group(items: Column, is_last: Column, seed: int) -> Column:
    """``items``, from large to small, rounded but for one (``open``), which takes over what is left.

    In the last group of a source that is the smallest document, before that
    one of middling size, so that the next level has words to exchange.
    """
    place = F.when(is_last, F.size(items) - 1).otherwise(F.floor(F.size(items) / 2).cast("int"))
    total = lambda value: F.aggregate(items, F.lit(0.0), lambda n, x: n + value(x))
    start = F.struct(
        F.filter(items, lambda x: F.lit(False)).alias("done"),
        total(lambda x: x["p"] * x["weight"]).alias("left"),
        total(lambda x: x["weight"]).alias("weight"),
    )
    rounded = F.aggregate(F.filter(items, lambda x, i: i != place), start, lambda state, x: _settle(state, x, seed))
    last = F.get(items, place)
    return let(rounded, lambda r: F.struct(r["done"].alias("done"), last.withField("p", r["left"] / last["weight"]).alias("open")))


def copies(docs: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """How often to take each document of ``docs`` (doc_id, source, size).

    Returns the rows of ``docs`` with source_size, target and copies. The
    copies' words of a source come as near to its target as its smaller
    documents can make up for the larger ones. Results depend on the seed and the rows only, not on how they
    are partitioned. Equal rows are rounded as one and get equal copies; empty
    documents get copies like any others but do not take part in exchanges.
    """
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    units = (
        docs.groupBy("doc_id", "source", "size")
        .agg(F.count("*").alias("rows"))
        .join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("whole", F.floor(share))
        .withColumn("p", share - F.col("whole"))
        .withColumn("weight", (F.col("size") * F.col("rows")).cast("double"))
        .withColumn("n_groups", F.ceil(F.col("n_docs") / GROUP_ROWS).cast("long"))
        .withColumn("group", F.pmod(F.xxhash64(F.lit(seed), "doc_id", "size"), F.greatest("n_groups", F.lit(1))))
        .drop("_source", "n_docs")
    )
    fields = ["doc_id", "size", "rows", "whole", "p", "weight"]
    keys = ["source", "source_size", "target", "n_groups", "group"]
    fractional = (F.col("weight") > 0) & (F.col("p") > 0)
    units = stored(units.withColumn("fractional", fractional), "mix-units")
    finished = [
        units.where(~F.col("fractional")).withColumn(
            "p", (unit_interval(F.lit(seed), "doc_id", "size") < F.col("p")).cast("double")
        )
    ]
    still_open, groups = units.where("fractional"), units.agg(F.max("n_groups")).first()[0] or 0
    while groups:
        item = F.struct(*fields)
        order = F.struct((-F.col("weight")).alias("size"), F.xxhash64(F.lit(seed), "doc_id"), item.alias("item"))
        level = still_open.groupBy(*keys).agg(F.sort_array(F.collect_list(order))["item"].alias("items"))
        fold = _round_group(F.col("items"), F.col("n_groups") <= 1, seed)
        level = stored(level.select(*keys, fold.alias("fold")), "mix-level")
        finished.append(level.select(*keys, F.inline("fold.done")))
        still_open = level.select(*keys, "fold.open.*")
        if groups == 1:
            last = unit_interval(F.lit(seed), F.lit(1), "doc_id", "size") < F.col("p")
            finished.append(still_open.withColumn("p", last.cast("double")))
            break
        groups = -(-groups // GROUP_ROWS)
        still_open = still_open.withColumn("group", F.floor(F.col("group") / GROUP_ROWS)).withColumn(
            "n_groups", F.ceil(F.col("n_groups") / GROUP_ROWS)
        )
    columns = ["doc_id", "source", "size", "source_size", "target"]
    parts = [
        part.select(*columns, (F.col("whole") + F.col("p")).cast("long").alias("copies"), "rows") for part in finished
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result.select(*columns, "copies", F.explode(F.sequence(F.lit(1).cast("long"), "rows")).alias("_")).drop("_")


def word_size() -> Column:
    """Words in the column ``text``; a null text has none."""
    return F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")


def word_sizes(docs: DataFrame) -> DataFrame:
    """doc_id, source and size in words of each document."""
    return docs.select("doc_id", "source", word_size().alias("size"))


def weighted_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words the weighted mix takes from every document."""
    sizes = stored(word_sizes(read_table(spark, tables, "documents")), "mix-sizes")
    mixed = copies(sizes, source_targets(sizes))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
