"""Repair of conversations with lost, repeated, cut or mislabelled turns.

A sound conversation has the roles ``(s?(ua)+)?``, by their initials: perhaps a system
turn, then user and assistant in turn.  The cheapest edits that lead there are found by
dynamic programming over the turns.  For every role that may come last, the edits so far
are a chain of linked nodes; chains share what they have in common.  Of equally cheap
edits the least in ASCII order win, for which two chains are followed back to where they
part.

Turns are put in order once and cut into segments of a fixed number of turns.  A segment
is solved for every role that may come before it, so that its edits are known once the
segments of a conversation are put together.  No task holds a whole long conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import cmp_to_key
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.llm.storage import stored

SPACE = " \t\n\x0b\f\r"
SOUND, TRUNCATED, BLANK, DUPLICATE = range(4)
#: What came last: nothing, or a turn of that role.
START, SYSTEM, USER, ASSISTANT = range(4)
STATES = 4
ROLES = {USER: "user", ASSISTANT: "assistant"}
KEEPS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
#: The role that an inserted or relabelled turn must have after each state.
NEXT = {START: USER, SYSTEM: USER, ASSISTANT: USER, USER: ASSISTANT}
#: Turns to insert at the end of a conversation so that it ends with an assistant.
CLOSING = {START: 0, ASSISTANT: 0, USER: 1, SYSTEM: 2}
DELETE, INSERT, RELABEL, CUT = 4, 3, 3, 3


class Edits:
    """Chains of edits, one node a turn: ``D``, ``K`` or ``R``, the last two perhaps after an ``I``.

    Each node links to its ancestors 1, 2, 4, ... turns before and has a rolling hash of all
    edits up to it.  Equal chains are one node, so different nodes with equal hashes are a
    collision, and such chains are compared edit by edit.
    """

    def __init__(self, modulus: int = 2**61 - 1) -> None:
        self.modulus = modulus
        self.edit, self.hash, self.up = [""], [0], [()]

    def add(self, node: int, edit: str) -> int:
        up = [node]
        while len(up) <= len(self.up[up[-1]]):
            up.append(self.up[up[-1]][len(up) - 1])
        self.up.append(tuple(up))
        self.edit.append(edit)
        self.hash.append((self.hash[node] * 1_000_003 + int.from_bytes(edit.encode())) % self.modulus)
        return len(self.edit) - 1

    def chain(self, node: int) -> list[str]:
        edits = []
        while node:
            edits.append(self.edit[node])
            node = self.up[node][0]
        return edits[::-1]

    def before(self, a: int, b: int) -> bool:
        """Whether the edits up to ``a`` are less than those up to ``b``, over equally many turns."""
        if a == b:
            return False
        for k in reversed(range(len(self.up[a]))):
            if k < len(self.up[a]) and self.hash[self.up[a][k]] != self.hash[self.up[b][k]]:
                a, b = self.up[a][k], self.up[b][k]
        if self.up[a][0] != self.up[b][0]:
            return self.chain(a) < self.chain(b)
        return self.edit[a] < self.edit[b]


def cheapest(turns: Iterable[tuple[str, int, int]], start: int, edits: Edits) -> tuple[dict, list[dict]]:
    """The best edits of ``turns`` after state ``start``, for each state that they may end in.

    A turn is its role initial, its fault and the number of equal turns it stands for.
    Gives state → (cost, node), and for each turn state → the state before it.
    """
    now, trail = {start: (0, 0)}, []
    for initial, fault, copies in turns:
        offers: dict[int, tuple[int, int, str, int]] = {}
        for state, (cost, node) in now.items():
            options = [(state, cost + DELETE * copies, "D")]
            if fault < BLANK:
                for at, spent, inserted in ((state, cost, ""), (NEXT[state], cost + INSERT, "I")):
                    spent += CUT * (fault == TRUNCATED)
                    options.append((NEXT[at], spent + RELABEL, inserted + "R"))
                    if (at, initial) in KEEPS:
                        options.append((KEEPS[at, initial], spent, inserted + "K"))
            for after, spent, edit in options:
                best = offers.get(after)
                if best is None or spent < best[0] or spent == best[0] and (
                    edit < best[2] if node == best[1] else edits.before(node, best[1])
                ):
                    offers[after] = spent, node, edit, state
        now = {state: (cost, edits.add(node, edit)) for state, (cost, node, edit, _) in offers.items()}
        trail.append({state: before for state, (_, _, _, before) in offers.items()})
    return now, trail


def _by_conversation(segment: pa.Table, *columns: str) -> Iterator[tuple[int, list[tuple]]]:
    rows = zip(*(segment.column(c).to_pylist() for c in ("conv_id", "place", *columns)))
    return groupby(sorted(rows, key=itemgetter(1)), key=itemgetter(0))


def summarise(segment: pa.Table) -> pa.Table:
    """Per conversation of a segment: costs and ranks of its best edits by states before and after."""
    found = []
    for at, (conv_id, rows) in enumerate(_by_conversation(segment, "initial", "fault", "copies")):
        turns = [row[2:] for row in rows]
        illegal = sum(n - 1 for _, _, n in turns) + sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        costs, ranks = [None] * STATES**2, [None] * STATES**2
        for start in range(STATES if at == 0 else 1):  # only the first may go on from another segment
            edits = Edits()
            ends, _ = cheapest(turns, start, edits)
            order = sorted(ends, key=cmp_to_key(lambda a, b: -1 if edits.before(ends[a][1], ends[b][1]) else 1))
            for rank, end in enumerate(order):
                costs[start * STATES + end], ranks[start * STATES + end] = ends[end][0], rank
        found.append((conv_id, segment.column("segment")[0].as_py(), turns[0][0], turns[-1][0], illegal, costs, ranks))
    names = ["conv_id", "segment", "first", "last", "illegal", "costs", "ranks"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())]
    return pa.table([pa.array(c, k) for c, k in zip(zip(*found), kinds)], names)


def _route(parts: list[dict]) -> Iterator[tuple]:
    """The states between the segments of one conversation, and what each segment costs."""
    now, trail = {START: (0, 0)}, []
    for part in parts:
        offers = {}
        for state, (cost, rank) in now.items():
            for end in range(STATES):
                more = part["costs"][state * STATES + end]
                if more is not None:
                    offer = cost + more, rank, part["ranks"][state * STATES + end], state
                    offers[end] = min(offers.get(end, offer), offer)
        order = sorted(offers, key=lambda end: offers[end][1:3])
        now = {end: (offers[end][0], order.index(end)) for end in offers}
        trail.append({end: offers[end][3] for end in offers})
    end = min(now, key=lambda end: (now[end][0] + INSERT * CLOSING[end], now[end][1]))
    closing = CLOSING[end]
    for i in reversed(range(len(parts))):
        part, start = parts[i], trail[i][end]
        seam = i > 0 and parts[i - 1]["last"] + part["first"] not in ("su", "ua", "au")
        cost = part["costs"][start * STATES + end] + INSERT * closing
        yield part["conv_id"], part["segment"], start, end, closing, cost, part["illegal"] + seam
        end, closing = start, 0


def _batched(rows: Iterable[tuple], schema: pa.Schema, size: int = 10_000) -> Iterator[pa.RecordBatch]:
    rows = iter(rows)
    while part := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)


def _routes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    names = ["conv_id", "segment", "start", "end", "closing", "cost", "illegal"]
    routes = (row for _, parts in groupby(rows, key=itemgetter("conv_id")) for row in _route(list(parts)))
    return _batched(routes, pa.schema([(name, pa.int64()) for name in names]))


def trace(segment: pa.Table) -> pa.Table:
    """The edits of a segment, one row each, now that the states around it are known."""
    found = []
    for _, rows in _by_conversation(segment, "initial", "fault", "copies", "start", "end", "closing"):
        rows = list(rows)
        conv_id, _, _, _, _, start, end, closing = rows[-1]
        edits = Edits()
        ends, trail = cheapest([row[2:5] for row in rows], start, edits)
        states = [end]
        for before in reversed(trail):
            states.append(before[states[-1]])
        for row, edit, before in zip(rows, edits.chain(ends[end][1]), reversed(states)):
            if edit[0] == "I":
                before = NEXT[before]
                found.append((conv_id, row[1], 0, "I", ROLES[before], 1))
            found.append((conv_id, row[1], 1, edit[-1], ROLES[NEXT[before]] if edit[-1] == "R" else None, row[4]))
        for step in range(closing):
            end = NEXT[end]
            found.append((conv_id, rows[-1][1], 2 + step, "I", ROLES[end], 1))
    names = ["conv_id", "place", "step", "edit", "new_role", "copies"]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
    return pa.table([pa.array(c, k) for c, k in zip(zip(*found), kinds)], names)


def _fault(text: Column) -> Column:
    said = F.rtrim(text, F.lit(SPACE))
    return F.when(said == "", BLANK).when(F.right(said, F.lit(1)).isin(".", "!", "?"), SOUND).otherwise(TRUNCATED)


def ordered_turns(turns: DataFrame) -> DataFrame:
    """Turns in the order of each conversation, with their faults; repeats of a turn stand in one row.

    The order is by ``turn`` (nulls first), then role and text.  ``place`` grows with it
    through the whole table.  A repeat has the role and text of an earlier turn.
    """
    said = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"),
    ).withColumns({
        "at": F.coalesce("turn", F.lit(-(2**63))), "head": F.left("text", F.lit(64)),
        "digest": F.sha2(F.concat("role", F.lit("\n"), "text").cast("binary"), 256), "fault": _fault(F.col("text")),
    })
    firsts = said.groupBy("conv_id", "role", "text", "head", "digest", "fault").agg(F.min("at").alias("at"))
    # Repeats need no text: all rows with the same words, less the first of them.
    key = ["conv_id", "at", "role", "head", "digest", "fault"]
    rows = said.select(*key, F.lit(1).alias("n")).unionByName(firsts.select(*key, F.lit(-1).alias("n")))
    repeats = rows.groupBy(*key).agg(F.sum("n").alias("copies")).filter("copies > 0")
    repeats = repeats.withColumn("fault", F.when(F.col("fault") == BLANK, BLANK).otherwise(DUPLICATE))
    every = firsts.select(*key, "text", F.lit(1).cast("long").alias("copies"), F.lit(0).alias("again")).unionByName(
        repeats.select(*key, F.lit(None).cast("string").alias("text"), "copies", F.lit(1).alias("again"))
    )
    order = every.orderBy("conv_id", "at", "role", "head", "digest", "again")
    return order.select(
        "conv_id", F.monotonically_increasing_id().alias("place"), F.when(F.col("at") > -(2**63), F.col("at")).alias("turn"),
        "role", "text", "fault", "copies",
    )


def repair(turns: DataFrame, segment: int = 8192) -> tuple[DataFrame, DataFrame]:
    """The cheapest repair of every conversation in ``turns`` (``conv_id, turn, role, text``).

    Gives two tables.  The first has the edits in order (``place``, ``step``): ``K`` keeps a
    turn, ``R`` gives it the other role, ``D`` deletes it and ``copies`` - 1 more like it, and
    ``I`` inserts a turn without text; ``role`` and ``text`` are those of the repaired turn.
    The second has a row for each conversation: missing turn numbers ``gaps``, turns by
    their first fault, ``illegal`` neighbours by role, and the ``cost`` of the edits.

    Deleting costs 4, other edits 3, keeping nothing, and a kept text without ``.``, ``!`` or ``?``
    at its end 3 more.  Blank turns and repeats of an earlier turn are always deleted.  A
    null role or text reads as one space, so it is deleted or relabelled; a null ``conv_id``
    is a conversation of its own; other columns are ignored.
    """
    ordered = stored(ordered_turns(turns), "turns")
    light = ordered.select(
        "conv_id", "place", F.expr(f"place div {segment}").alias("segment"), F.left("role", F.lit(1)).alias("initial"), "fault", "copies"
    )
    parts = light.groupBy("segment").applyInArrow(
        summarise, "conv_id long, segment long, first string, last string, illegal long, costs array<long>, ranks array<long>"
    )
    routes = stored(
        parts.repartition("conv_id").sortWithinPartitions("conv_id", "segment").mapInArrow(
            _routes, "conv_id long, segment long, start long, end long, closing long, cost long, illegal long"
        ),
        "routes",
    )
    same = light["conv_id"].eqNullSafe(routes["conv_id"]) & (light["segment"] == routes["segment"])
    known = light.join(routes, same).select(light["*"], "start", "end", "closing")
    traced = known.groupBy("segment").applyInArrow(
        trace, "conv_id long, place long, step long, edit string, new_role string, copies long"
    )
    words = ordered.select("place", "role", "text")
    kept = traced.join(words, "place").select(
        "conv_id", "place", "step", "edit",
        F.when(F.col("edit") == "K", F.col("role")).otherwise(F.col("new_role")).alias("role"),
        F.when(F.col("edit").isin("K", "R"), F.col("text")).when(F.col("edit") == "I", "").alias("text"), "copies",
    )
    faults = ordered.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *(F.sum(F.when(F.col("fault") == fault, F.col("copies")).otherwise(0)).alias(name)
          for name, fault in (("blank", BLANK), ("duplicate", DUPLICATE), ("truncated", TRUNCATED))),
    )
    totals = routes.groupBy(F.col("conv_id").alias("_id")).agg(F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"))
    return kept, faults.join(totals, F.col("conv_id").eqNullSafe(F.col("_id"))).drop("_id")


def _spelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def spell() -> Iterator[tuple[int, str, str]]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for conv_id, edits in groupby(rows, key=itemgetter(0)):
            audit, digest, glue = [], hashlib.sha256(), b""
            for _, edit, role, text, copies in edits:
                audit.append(edit * copies)
                if edit != "D":
                    digest.update(glue + f"{role}:{text}".encode())
                    glue = b"\n"
            yield conv_id, "".join(audit), digest.hexdigest()

    return _batched(spell(), pa.schema([("conv_id", pa.int64()), ("audit", pa.string()), ("repaired_sha256", pa.string())]))


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cost and edits of every conversation named in ``conversations`` (``conv_id``).

    ``audit`` spells the edits in order, and ``repaired_sha256`` is the digest of the
    repaired turns as ``role:text`` lines.  The digest of a conversation is taken by one
    task, which reads its turns in order without holding them.  A conversation without
    turns has no faults, no edits and the digest of an empty text.
    """
    edits, totals = repair(turns)
    spelled = edits.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step").select(
        "conv_id", "edit", "role", "text", "copies"
    ).mapInArrow(_spelled, "conv_id long, audit string, repaired_sha256 string")
    ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    report = totals.join(spelled.withColumnRenamed("conv_id", "_id"), F.col("conv_id").eqNullSafe(F.col("_id"))).drop("_id")
    return ids.join(report.withColumnRenamed("conv_id", "_id"), F.col("conv_id").eqNullSafe(F.col("_id")), "left").select(
        "conv_id", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"),
    )
