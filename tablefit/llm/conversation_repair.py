"""Repair of conversations whose turns are missing, repeated, empty, cut off or out of order.

A repaired conversation has an optional system turn and then pairs of a user
and an assistant turn. The cheapest edits are found by divide and conquer:
costs of the first half from the front meet costs of the second half from the
back at the state in which both halves are cheapest, and each half is solved
alone, so memory grows with the turns and not with turns times states. Long
conversations are split into blocks first, which meet in the same way.
"""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablefit.llm.common import stored

#: What edits cost; a turn that is cut off adds CUT_OFF unless it is deleted.
CHANGE_ROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
#: Turns in a block, as a power of two.
BLOCK_BITS = 13
#: States of a repaired conversation: nothing yet, after a system, a user or an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = STATES = range(4)
STATE_AFTER = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
#: Whose turn is next in each state.
NEXT = "uuau"
#: Inserted turns that complete a conversation that ends in each state.
CLOSING = ["", "IuIa", "Ia", ""]
NEVER = 1 << 40
ABSENT = -(2**63)


def _letters(edits: str) -> str:
    """``edits`` without the roles they name."""
    return edits.replace("u", "").replace("a", "")


def _edits_of(turn: str) -> list[dict[int, tuple[int, str, str]]]:
    """For each state before a turn, the states after it with the cheapest edits: cost, their letters, and with roles.

    ``turn`` is the first letter of its role (x: any other), a capital if it is
    cut off, or ``-`` if it must be deleted. Insertions come before the turn;
    one before a deletion may as well come later, where its letter sorts first.
    """
    found = []
    for start in STATES:
        best = {start: (DELETE, "D", "D")}
        state, cost, edits = start, 0, ""
        for _ in range(3 if turn != "-" else 0):
            more = cost + (CUT_OFF if turn.isupper() else 0)
            role, options = turn.lower(), [(STATE_AFTER[NEXT[state]], more + CHANGE_ROLE, f"{edits}R{NEXT[state]}")]
            if role == NEXT[state] or (role == "s" and state == NOTHING):
                options.append((STATE_AFTER[role], more, f"{edits}K"))
            for end, total, done in options:
                best[end] = min(best.get(end, (NEVER, "", "")), (total, _letters(done), done))
            cost, edits, state = cost + INSERT, f"{edits}I{NEXT[state]}", STATE_AFTER[NEXT[state]]
        found.append(best)
    return found


EDITS = {turn: _edits_of(turn) for turn in "suaxSUAX-"}


def from_front(turns: str, start: int) -> tuple[list[int], list[int]]:
    """Least cost of reaching each state from ``start``, and the order of the cheapest edits' letters among states.

    Letters of different states never begin with each other, as each ends
    with the same number of turns, so later edits don't change their order.
    """
    cost, place = [NEVER] * 4, [0] * 4
    cost[start] = 0
    for turn in turns:
        if turn == "-":
            cost = [x + DELETE for x in cost]
            continue
        best: dict[int, tuple[int, int, str]] = {}
        for state in STATES:
            if cost[state] < NEVER:
                for end, (more, letters, _) in EDITS[turn][state].items():
                    way = (cost[state] + more, place[state], letters)
                    if end not in best or way < best[end]:
                        best[end] = way
        cost, place = [NEVER] * 4, [0] * 4
        for i, end in enumerate(sorted(best, key=lambda end: best[end][1:])):
            cost[end], place[end] = best[end][0], i
    return cost, place


def from_back(turns: str, end: int) -> list[int]:
    """Least cost of reaching ``end`` from each state."""
    cost = [NEVER] * 4
    cost[end] = 0
    for turn in reversed(turns):
        cost = [min(more + cost[after] for after, (more, _, _) in EDITS[turn][state].items()) for state in STATES]
    return cost


def cheapest_edits(turns: str, start: int, end: int) -> list[str]:
    """For each turn the edits that lead from ``start`` to ``end`` at least cost; of equal costs, the least letters."""
    if len(turns) == 1:
        return [EDITS[turns][start][end][2]]
    middle = len(turns) // 2
    (cost, place), rest = from_front(turns[:middle], start), from_back(turns[middle:], end)
    crossing = min(STATES, key=lambda state: (cost[state] + rest[state], place[state]))
    return cheapest_edits(turns[:middle], start, crossing) + cheapest_edits(turns[middle:], crossing, end)


def meeting_states(blocks: Iterable[tuple[list[int], list[int]]]) -> tuple[list[int], int]:
    """States before, between and after blocks in the cheapest edits, and their cost.

    Each block comes with ``from_front`` of its turns from all four states,
    one after the other.
    """
    cost, place, back = [0, NEVER, NEVER, NEVER], [0] * 4, []
    for costs, places in blocks:
        ways = [
            min((cost[start] + costs[4 * start + end], place[start], places[4 * start + end], start) for start in STATES)
            for end in STATES
        ]
        back.append([way[3] for way in ways])
        order = sorted(STATES, key=lambda end: (ways[end][0] >= NEVER, ways[end][1:3]))
        cost, place = [min(way[0], NEVER) for way in ways], [order.index(end) for end in STATES]
    ends = [(cost[state] + INSERT * CLOSING[state].count("I"), place[state], state) for state in STATES]
    total, _, state = min(ends)
    states = [state]
    for before in reversed(back):
        states.append(before[states[-1]])
    return states[::-1], total


@F.pandas_udf(T.StructType().add("costs", T.ArrayType(T.LongType())).add("places", T.ArrayType(T.LongType())))
def _block_costs(turns: pd.Series) -> pd.DataFrame:
    ways = [[from_front(x, start) for start in STATES] for x in turns]
    return pd.DataFrame({
        "costs": [[x for cost, _ in way for x in cost] for way in ways],
        "places": [[x for _, place in way for x in place] for way in ways],
    })


@F.pandas_udf(T.StructType().add("states", T.ArrayType(T.IntegerType())).add("cost", T.LongType()))
def _meeting(costs: pd.Series, places: pd.Series) -> pd.DataFrame:
    found = [meeting_states(zip(*x, strict=True)) for x in zip(costs, places, strict=True)]
    return pd.DataFrame(found, columns=["states", "cost"])


@F.pandas_udf(T.ArrayType(T.StringType()))
def _block_edits(turns: pd.Series, start: pd.Series, end: pd.Series) -> pd.Series:
    return pd.Series([cheapest_edits(*x) for x in zip(turns, start, end, strict=True)])


def _keyed(rows: DataFrame) -> DataFrame:
    """``rows`` without nulls, and a digest that stands for each text."""
    text = F.coalesce("text", F.lit(""))
    return rows.select(
        F.coalesce(F.col("conv_id").cast("long"), F.lit(ABSENT)).alias("conv"),
        F.coalesce(F.col("turn").cast("long"), F.lit(ABSENT)).alias("place"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.md5(text).alias("text_key"),
        text.alias("text"),
    )


def _conv_id() -> Column:
    return F.when(F.col("conv") != ABSENT, F.col("conv")).alias("conv_id")


def plan_repair(rows: DataFrame) -> DataFrame:
    """The cheapest edits for the turns of ``rows`` (conv_id, turn, role, text), in blocks of neighbouring turns.

    Turns are taken by turn, nulls first; those of one turn by role, then by a
    digest of the text. A null role or text is empty, and turns without a
    conv_id form one conversation. Blank turns and those whose role and text
    came before must go; what else happens costs least. Copies of a row count
    as one item with their number, so they never meet in one task. Other
    columns are ignored. The result is the input of ``audits`` and
    ``repaired_turns``.
    """
    same = ["conv", "place", "role", "text_key"]
    blank = ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    cut_off = ~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")
    turns = _keyed(rows).select(*same, blank.alias("blank"), cut_off.alias("cut_off"))
    turns = turns.groupBy(*same, "blank", "cut_off").agg(F.count("*").alias("copies"))
    again = turns.groupBy("conv", "role", "text_key").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    turns = turns.join(again.where("n > 1").drop("n"), ["conv", "role", "text_key"], "left")
    fault = (
        F.when(F.col("blank"), "blank").when(F.col("place") > F.col("first"), "duplicate").when(F.col("cut_off"), "truncated")
    )
    initial = F.when(F.substring("role", 1, 1).isin("s", "u", "a"), F.substring("role", 1, 1)).otherwise("x")
    code = F.when(fault.isin("blank", "duplicate"), "-").when(fault == "truncated", F.upper(initial)).otherwise(initial)
    turns = turns.select(*same, "copies", fault.alias("fault"), initial.alias("initial"), code.alias("code"))
    # Positions in the whole order, in which even one very long conversation spans many tasks.
    ordered = turns.repartitionByRange(*same).sortWithinPartitions(*same).withColumn("at", F.monotonically_increasing_id())
    ordered = stored(ordered, "ordered-turns")
    block = F.shiftright("at", BLOCK_BITS).alias("block")
    columns = ["at", "place", "role", "text_key", "copies", "fault", "initial", "code"]
    blocks = ordered.groupBy("conv", block).agg(F.sort_array(F.collect_list(F.struct(*columns))).alias("turns"))
    blocks = stored(blocks.withColumn("codes", F.array_join("turns.code", "")), "turn-blocks")
    costs = blocks.select("conv", "block", _block_costs("codes").alias("way"))
    met = (
        costs.groupBy("conv")
        .agg(F.sort_array(F.collect_list(F.struct("block", "way.costs", "way.places"))).alias("b"))
        .select("conv", F.col("b.block").alias("blocks"), _meeting(F.col("b.costs"), F.col("b.places")).alias("met"))
    )
    ends = met.select("conv", F.posexplode("blocks").alias("i", "block"), "met", F.size("blocks").alias("n")).select(
        "conv",
        "block",
        F.get("met.states", F.col("i")).alias("start"),
        F.get("met.states", F.col("i") + 1).alias("end"),
        (F.col("i") == F.col("n") - 1).alias("last"),
        F.when(F.col("i") == 0, F.col("met.cost")).otherwise(0).alias("cost"),
    )
    closing = F.when(F.col("last"), F.get(F.array(*map(F.lit, CLOSING)), F.col("end"))).otherwise("")
    plan = blocks.join(ends, ["conv", "block"]).select(
        "conv", "block", "turns", _block_edits("codes", "start", "end").alias("edits"), closing.alias("closing"), "cost"
    )
    return stored(plan, "repair-plan")


def audits(plan: DataFrame) -> DataFrame:
    """What was wrong with each conversation of ``plan``, and what its repair does.

    gaps: turn numbers missing between the least and the largest. blank,
    duplicate, truncated: turns by their first fault. illegal: neighbours
    whose roles do not belong after each other. cost, and audit: the letters
    of the edits in order, Keep, Rerole, Delete and Insert.
    """
    extra = F.col("copies") - 1  # a copy of a turn that is not blank is a duplicate
    turn = F.when(F.col("place") != ABSENT, F.col("place"))
    counts = (
        plan.select("conv", F.inline("turns"))
        .groupBy("conv")
        .agg(
            F.coalesce(F.max(turn) - F.min(turn) + 1 - F.count_distinct(turn), F.lit(0)).alias("gaps"),
            F.sum(F.when(F.col("fault") == "blank", F.col("copies")).otherwise(0)).alias("blank"),
            F.sum(
                F.when(F.col("fault") == "duplicate", F.col("copies")).when(F.col("fault") == "blank", 0).otherwise(extra)
            ).alias("duplicate"),
            F.count_if(F.col("fault") == "truncated").alias("truncated"),
            F.sum(extra).alias("extra"),
        )
    )

    def breaks(before: Column, after: Column) -> Column:
        return F.size(F.filter(F.zip_with(before, after, lambda a, b: F.concat(a, b)), lambda pair: ~pair.isin("su", "ua", "au")))

    def but_first(items: Column) -> Column:
        return F.slice(items, 2, F.size(items))

    def but_last(items: Column) -> Column:
        return F.slice(items, 1, F.size(items) - 1)

    def letters(edits: Column) -> Column:
        return F.translate(edits, "ua", "")

    initials = F.col("turns.initial")
    each = F.zip_with("edits", "turns", lambda e, t: F.concat(letters(e), F.repeat(F.lit("D"), (t["copies"] - 1).cast("int"))))
    block = F.struct(
        "block",
        F.get(initials, F.lit(0)).alias("first"),
        F.element_at(initials, -1).alias("last"),
        F.concat(F.array_join(each, ""), letters(F.col("closing"))).alias("audit"),
    )
    inside = breaks(but_last(initials), but_first(initials))
    joined = plan.groupBy("conv").agg(
        F.sort_array(F.collect_list(block)).alias("b"), F.sum(inside).alias("inside"), F.sum("cost").alias("cost")
    )
    return counts.join(joined, "conv").select(
        _conv_id(),
        "gaps",
        "blank",
        "duplicate",
        "truncated",
        (F.col("inside") + F.col("extra") + breaks(but_last(F.col("b.last")), but_first(F.col("b.first")))).alias("illegal"),
        (F.col("cost") + DELETE * F.col("extra")).alias("cost"),
        F.array_join("b.audit", "").alias("audit"),
    )


def repaired_turns(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: conv_id, place and step (their order), role, text.

    ``plan`` is ``plan_repair`` of the same ``rows``. Inserted turns have empty texts.
    """
    same = ["conv", "turn", "role", "text_key"]
    last = F.size("turns") - 1
    edited = F.transform(
        "turns",
        lambda t, i: F.struct(
            t["at"].alias("at"), t["place"].alias("turn"), t["role"].alias("role"), t["text_key"].alias("text_key"),
            F.concat(F.get("edits", i), F.when(i == last, F.col("closing")).otherwise("")).alias("edits"),
        ),
    )
    steps = F.regexp_extract_all("edits", F.lit("(K|[RI][ua])"))
    steps = plan.select("conv", F.inline(edited)).select(
        *same, F.col("at").alias("place"), F.posexplode(steps).alias("step", "edit")
    )
    named = F.when(F.col("edit") == "K", F.col("role")).when(F.col("edit").endswith("u"), "user").otherwise("assistant")
    steps = steps.withColumn("new_role", named)
    inserted = steps.where(F.col("edit").startswith("I")).withColumn("text", F.lit(""))
    # The copies of a kept turn are met by their only text, and one is left of them.
    texts = _keyed(rows).withColumnRenamed("place", "turn")
    kept = steps.where(~F.col("edit").startswith("I")).join(texts, same).dropDuplicates(same)
    columns = [_conv_id(), "place", "step", F.col("new_role").alias("role"), "text"]
    return kept.select(*columns).unionByName(inserted.select(*columns))
