"""Groups of documents that share most of their word shingles.

Documents are first put into groups by a rare meeting point: a hash of their
sample of smallest shingle hashes. Similar documents share many of the sample,
so they also share one of its rarest hashes, and those of a passage that many
documents quote bring nobody together. For each group, the union of its
members' shingles bounds how much a member can share with any other. Only
members above the bound are opened and compared, as products of
document-by-shingle matrices. That is done twice: on the samples, to bring
similar documents together, and then on all shingles of the documents in each
family.

Two documents with a similarity of 0.75 miss each other in the first step with
a probability below one in a million, as both would have to hold almost none
of their common shingles among their smallest; up to 66 shingles none do. No
group is cut short.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefit.llm.common import divide, stored
from tablefit.llm.components import components
from tablefit.sources.tables import read_table

#: Words in a shingle, and the percentage of all shingles of two documents that linked ones share.
WORDS, PERCENT = 5, 75
#: Smallest hashes kept of a document, and how many of them similar long documents have in common at least.
SAMPLE, COMMON = 32, 10
#: Documents compared at a time, shingles multiplied at a time, and rows of small groups handled in one call.
BLOCK, COLUMNS, CELL = 1024, 4096, 1000

_BYTES = np.arange(256, dtype=np.uint8)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES)
_VISIBLE = ~np.isin(_BYTES, [9, 10, 11, 12, 13, 32])
_ORDER = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xFF51AFD7ED558CCD)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=4)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    base = 0x9E3779B97F4A7C15
    powers = lambda x: np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n - 1, x, np.uint64)]))
    return powers(base), powers(pow(base, -1, 1 << 64))


def _word_hashes(data: bytes) -> np.ndarray:
    """A hash of each word, from differences of running sums over the bytes."""
    letters = _LOWER[np.frombuffer(data, np.uint8)]
    visible = np.concatenate([[False], _VISIBLE[letters], [False]])
    edges = np.flatnonzero(visible[1:] != visible[:-1])
    power, inverse = _powers(1 << max(16, len(data).bit_length()))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((letters.astype(np.uint64) + np.uint64(1)) * power[: len(data)])])
    return _mix((sums[edges[1::2]] - sums[edges[::2]]) * inverse[edges[::2]])


def shingles(text: str | None, block: int = 1 << 16) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all runs of five words, A-Z in lower case; of all words if there are fewer."""
    data, words, at = (text or "").encode("utf-8", "surrogatepass"), [], 0
    while at < len(data):
        cut = data.find(b" ", at + block)
        end = len(data) if cut < 0 else cut
        words.append(_word_hashes(data[at:end]))
        at = end
    words = np.concatenate(words) if words else np.zeros(0, np.uint64)
    if len(words) == 0:
        return np.zeros(0, np.int64)
    span = min(WORDS, len(words))
    runs = sum(words[k : len(words) - span + 1 + k] * _ORDER[k] for k in range(span))
    return np.unique(_mix(runs + np.uint64(span)).view(np.int64))


def summarise(texts: pd.Series) -> pd.DataFrame:
    """Number of shingles, two sums that tell sets apart, and the smallest hashes of each text."""
    rows = []
    for text in texts:
        s = shingles(text)
        rows.append((len(s), int(s.sum()), int(np.bitwise_xor.reduce(_mix(s.view(np.uint64)).view(np.int64))), s[:SAMPLE]))
    return pd.DataFrame(rows, columns=["n_shingles", "print1", "print2", "sample"])


def least_common(n: Column) -> Column:
    """How many hashes of its sample a document of ``n`` shingles has in common with the sample of any similar one.

    At most n * (100 - PERCENT) / PERCENT shingles of both are not common. Long
    documents could have all of those among their smallest; COMMON is what
    chance leaves them.
    """
    whole = F.ceil(n * PERCENT / 100)
    return F.least(whole, F.greatest(F.lit(COMMON), SAMPLE - F.floor(n * (100 - PERCENT) / PERCENT))).cast("long")


def share_samples(common: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether documents may be similar whose samples have ``common`` equal hashes and need ``a`` and ``b`` of them."""
    return common >= np.maximum(a, b)


def share_shingles(common: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether sets of ``a`` and ``b`` shingles with ``common`` equal ones are similar."""
    return 100 * common >= PERCENT * (a + b - common)


def needed_and_sample(content: np.ndarray) -> tuple[int, np.ndarray]:
    return content[0], content[1:]


def size_and_shingles(text: str) -> tuple[int, np.ndarray]:
    found = shingles(text)
    return len(found), found


def link(ids: np.ndarray, measured: list[tuple[int, np.ndarray]], similar: Callable) -> list[tuple[int, int]]:
    """Each document that is similar to another one, with the smallest id its links lead to within the group.

    ``measured`` holds a number for ``similar`` and a set of hashes for each document.
    """
    sizes, sets = np.array([m for m, _ in measured], np.float64), [s for _, s in measured]
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # A document shares at most what the rest of the group's union has of it.
    shared = holders[column] > 1
    bound = np.bincount(row[shared], minlength=len(sets))
    opened = similar(bound, sizes, np.maximum(bound, sizes.min()))
    if opened.sum() < 2:
        return []
    shared &= opened[row]
    row = (np.cumsum(opened) - 1)[row[shared]]
    _, column = np.unique(column[shared], return_inverse=True)
    ids, sizes = ids[opened], sizes[opened]
    common = np.zeros((len(ids), len(ids)), np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        here = slice(*np.searchsorted(column, [first, first + COLUMNS]))
        matrix = np.zeros((len(ids), min(COLUMNS, int(column[-1]) + 1 - first)), np.float32)
        matrix[row[here], column[here] - first] = 1
        common += matrix @ matrix.T
    linked = similar(common.astype(np.float64), sizes[:, None], sizes[None, :])
    found, left = [], np.ones(len(ids), bool)
    for i in range(len(ids)):
        if left[i]:
            reached, new = np.zeros(len(ids), bool), linked[i].copy()
            reached[i] = True
            while (new := new & ~reached).any():
                reached |= new
                new = linked[new].any(axis=0)
            left &= ~reached
            members = ids[reached]
            found += [(int(x), int(members.min())) for x in members if x != members.min()]
    return found


def compare(tiles: DataFrame, measure: Callable, similar: Callable) -> DataFrame:
    """Links (a, b) within the groups of ``tiles`` (cell, low, high, group, id, content); equal first three share a call."""

    def one_call(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        rows = rows.sort_values("group", kind="stable")
        groups, ids, sets = rows["group"].to_numpy(), rows["id"].to_numpy(), [measure(x) for x in rows["content"]]
        ends = np.flatnonzero(np.append(groups[1:] != groups[:-1], True)) + 1
        for begin, end in zip(np.append(0, ends[:-1]), ends, strict=True):
            if end - begin > 1:
                found += link(ids[begin:end], sets[begin:end], similar)
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return tiles.groupBy("cell", "low", "high").applyInPandas(one_call, "a long, b long")


def link_groups(members: DataFrame, measure: Callable, similar: Callable) -> DataFrame:
    """Links (a, b) within the groups of ``members`` (group, group_size, id, content) that connect all similar documents.

    Small groups share a call. A group of more than BLOCK documents is dealt
    into blocks twice, at random, and each block is a call of its own. That
    connects the members of a large family of copies. Groups deal a document
    alike, so a family that meets in many groups gets much the same links from
    all of them. Only documents outside
    the group's largest connected part then meet all others, block by block, so
    no task holds a large group, copies are not moved once for each block, and
    no pair that could connect two parts is left out.
    """
    blocks = lambda n: F.ceil(n / BLOCK).cast("int")
    dealt = lambda n, *salt: F.pmod(F.xxhash64("id", *salt), n).cast("int")
    n_cells, rows = max(1, members.count() // CELL), ("group", "id", "content")
    small = members.where(F.col("group_size") <= BLOCK)
    small = small.select(F.pmod(F.xxhash64("group"), F.lit(n_cells)).alias("cell"), F.lit(-1).alias("low"), F.lit(-1).alias("high"), *rows)
    large = members.where(F.col("group_size") > BLOCK)
    deals = large.withColumn("low", F.explode(F.array(F.lit(0), F.lit(1))))
    deals = deals.select(F.col("group").alias("cell"), "low", dealt(blocks(F.col("group_size")), "low").alias("high"), *rows)
    links = compare(small.unionByName(deals), measure, similar)
    if large.isEmpty():
        return links
    links = stored(links, "links-in-blocks")
    parts = components(links).withColumnRenamed("node", "id")
    placed = large.select("group", "group_size", "id").join(parts, "id", "left").withColumn("part", F.coalesce("component", "id"))
    placed = stored(placed.drop("component"), "parts-of-groups")
    sizes = placed.groupBy("group", "group_size", "part").agg(F.count("*").alias("n"))
    main = sizes.groupBy("group", "group_size").agg(F.max(F.struct("n", "part")).alias("main")).where("main.n < group_size")
    # Blocks of the other documents come first; those of the main part meet them, but not one another.
    others, mains = blocks(F.col("group_size") - F.col("main.n")), blocks(F.col("main.n"))
    is_main = F.col("part") == F.col("main.part")
    placed = placed.join(main.drop("group_size"), "group").select(
        "group",
        "id",
        F.when(is_main, others + dealt(mains)).otherwise(dealt(others)).alias("own"),
        F.explode(F.sequence(F.lit(0), F.when(is_main, others).otherwise(others + mains) - 1)).alias("other"),
    )
    tiles = placed.join(large.select(*rows), ["group", "id"]).select(
        F.col("group").alias("cell"), F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), *rows
    )
    # One link for each connected document says as much as all those found in blocks.
    return parts.select(F.col("id").alias("a"), F.col("component").alias("b")).unionByName(compare(tiles, measure, similar))


def meeting_points(classes: DataFrame) -> DataFrame:
    """Members (group, group_size, id, content) of groups in which all similar documents of ``classes`` meet.

    Of the sample's hashes that other documents have too, in order of rarity,
    all but the last few are meeting points: as many are left out as similar
    documents have in common, less one. ``content`` is that number of common
    hashes, and then the hashes.
    """
    hashes = classes.select("id", least_common(F.col("n_shingles")).alias("needed"), F.explode("sample").alias("hash"))
    held = hashes.groupBy("hash").agg(F.count("*").alias("holders")).where("holders > 1")
    shared = hashes.join(held, "hash").groupBy("id", "needed").agg(F.sort_array(F.collect_list(F.struct("holders", "hash"))).alias("shared"))
    shared = stored(shared.where(F.size("shared") >= F.col("needed")).select("id", "needed", "shared.hash"), "shared-hashes")
    rare = F.slice("hash", F.lit(1), (F.size("hash") - F.col("needed") + 1).cast("int"))
    points = shared.select("id", F.explode(rare).alias("group"))
    met = points.groupBy("group").agg(F.count("*").alias("group_size")).where("group_size > 1")
    content = shared.select("id", F.concat(F.array("needed"), "hash").alias("content"))
    return points.join(met, "group").join(content, "id").select("group", "group_size", "id", "content")


def similar_groups(docs: DataFrame) -> DataFrame:
    """n_shingles and component_id for every row of ``docs`` (doc_id, text).

    Documents are linked when they share at least PERCENT of 100 of all their
    distinct shingles; component_id is the smallest doc_id that links lead to.
    Texts without words are linked with nothing. Rows without a doc_id are not
    linked and have no component; rows with one doc_id are one document.
    """
    summary = F.pandas_udf(summarise, "n_shingles long, print1 long, print2 long, sample array<long>")
    found = docs.select("doc_id", summary("text").alias("s")).select("doc_id", "s.*")
    summaries = stored(found, "shingle-samples")
    same = ["n_shingles", "print1", "print2"]
    # Copies with equal sets are one from here on.
    classes = summaries.where("doc_id is not null and n_shingles > 0").groupBy(*same).agg(
        F.min("doc_id").alias("id"), F.first("sample").alias("sample")
    )
    classes = stored(classes, "shingle-classes")
    members = stored(meeting_points(classes), "meeting-points")
    families = components(link_groups(members, needed_and_sample, share_samples))
    families = families.union(families.select("component", "component").distinct())
    sizes = families.groupBy("component").agg(F.count("*").alias("group_size"))
    texts = docs.where("doc_id is not null").select(F.col("doc_id").alias("node"), F.col("text").alias("content"))
    # Most documents have no family, and their texts stay where they are.
    _, texts = divide(texts, "node", families.select("node"))
    # The ids grow with the table, so they are never broadcast.
    relatives = families.join(sizes, "component").hint("merge").join(texts, "node")
    relatives = relatives.select(F.col("component").alias("group"), "group_size", F.col("node").alias("id"), "content")
    linked = components(link_groups(stored(relatives, "families"), size_and_shingles, share_shingles))
    return (
        summaries.join(classes.select(*same, "id"), same, "left")
        .join(linked.withColumnRenamed("node", "id"), "id", "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "id", "doc_id")).alias("component_id"))
    )


def document_components(spark: SparkSession, tables: str) -> DataFrame:
    """Shingle count and group of similar documents of every document."""
    return similar_groups(read_table(spark, tables, "documents").select("doc_id", "text"))
