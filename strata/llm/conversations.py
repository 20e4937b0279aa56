"""Repair of conversation structure at least cost, by lookup tables over blocks of turns.

A well-formed conversation is empty, or a system turn that may be missing and then pairs of a user and
an assistant turn.  Turns may be kept, given the other role, deleted or inserted.  What the rest of a
conversation costs depends on the state it is entered in (nothing yet, after system, user or assistant), and
apart from a constant these four costs take only a few dozen values.  So a table holds, for every block of
four turns and every such vector behind it, the vector before it, and long stretches cost one lookup per block.

Turns are sorted into ranges, so that a conversation of any length is spread over tasks.  Each task sums up its
stretch of a conversation for every vector that may follow; joining the stretches then fixes what lies behind
and before each, and a last pass expands the blocks into edits.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from strata.llm.scratch import staged

SPACES = " \t\n\x0b\f\r"
RANGE_BITS = 33  # monotonically_increasing_id holds the partition above these bits

# States: nothing yet, after system, after user, after assistant.
ENTER = (2, 2, 3, 2)  # the state after an inserted turn or one with a new role
ROLE = {2: "user", 3: "assistant"}
KEPT = ({0: 2, 1: 2, 3: 2}, {2: 3}, {0: 1}, {})  # where a kept user, assistant, system or other turn leads
END = (0, 4, 2, 0)  # what is left to pay when no turn follows

# Symbols: a role in fives of two (sound or truncated); a turn that has to go; nothing, to fill up a block.
GONE, NOTHING, SYMBOLS = 8, 9, 10
BLOCK = 4


def options(symbol: int, state: int) -> Iterator[tuple[str, int, int]]:
    """Letter, cost and next state of every edit that uses up a turn, by letter."""
    yield "D", 3, state
    if symbol != GONE:
        role, truncated = divmod(symbol, 2)
        if state in KEPT[role]:
            yield "K", truncated, KEPT[role][state]
        yield "R", 2 + truncated, ENTER[state]


def step(symbol: int, after: tuple[int, ...]) -> tuple[list[int], list[tuple[str, int]]]:
    """Costs before a turn, and from each state the least letters among the cheapest edits with the state they reach."""
    if symbol == NOTHING:
        return list(after), [("", state) for state in range(4)]
    cost = [min(price + after[to] for _, price, to in options(symbol, state)) for state in range(4)]
    for _ in range(4):
        cost = [min(cost[state], 2 + cost[ENTER[state]]) for state in range(4)]
    edits = []
    for state in range(4):
        letters, found = "", None
        while found is None:
            best = [(letter, to) for letter, price, to in options(symbol, state) if price + after[to] == cost[state]]
            if cost[state] == 2 + cost[ENTER[state]]:
                best.append(("I", ENTER[state]))
            letter, state = min(best)
            letters += letter
            found = None if letter == "I" else state
        edits.append((letters, found))
    return cost, edits


class Tables:
    """Transitions of single turns and of blocks between normalised cost vectors."""

    def __init__(self) -> None:
        self.vectors, self.edits = [END], []
        before, paid = [], []
        for vector in self.vectors:
            steps = [step(symbol, vector) for symbol in range(SYMBOLS)]
            plain = [tuple(c - min(cost) for c in cost) for cost, _ in steps]
            self.vectors += [v for v in dict.fromkeys(plain) if v not in self.vectors]
            before.append([self.vectors.index(v) for v in plain])
            paid.append([min(cost) for cost, _ in steps])
            self.edits.append([edits for _, edits in steps])
        states = [[[to for _, to in edits] for edits in row] for row in self.edits]
        one = [np.array(x, dtype=np.int64).swapaxes(0, 1) for x in (before, paid, states)]
        self.single = one[0].astype(np.int8)
        for _ in range(BLOCK.bit_length() - 1):
            one = self.doubled(*one)
        self.before, self.paid, self.states = (x.astype(np.int8) for x in one)

    @staticmethod
    def doubled(before: np.ndarray, paid: np.ndarray, states: np.ndarray) -> list[np.ndarray]:
        """The tables of blocks twice as long; the first index is the block, the second the vector behind it."""
        count, vectors = before.shape
        both = before[:, before], paid[:, before] + paid, states[:, before]
        later = states[np.arange(count)[:, None, None], np.arange(vectors)[:, None], both[2]]
        return [x.reshape(count * count, vectors, *x.shape[3:]) for x in (both[0], both[1], later)]

    def blocks(self, symbols: np.ndarray) -> np.ndarray:
        """The block numbers of a stretch, whose first block is filled up with nothing."""
        filled = np.concatenate((np.full(-len(symbols) % BLOCK, NOTHING), symbols)).reshape(-1, BLOCK)
        return filled @ SYMBOLS ** np.arange(BLOCK - 1, -1, -1)

    def summary(self, symbols: np.ndarray) -> np.ndarray:
        """For every vector behind the stretch: the vector before it, the cost, and where each state leads."""
        count = len(self.vectors)
        at, paid, ends = np.arange(count), np.zeros(count, np.int64), np.tile(np.arange(4), (count, 1))
        for block in self.blocks(symbols)[::-1]:
            ends = np.take_along_axis(ends, self.states[block, at], 1)
            paid += self.paid[block, at]
            at = self.before[block, at]
        return np.column_stack((at, paid, ends))

    def trace(self, symbols: np.ndarray, state: int, behind: int) -> Iterator[tuple[str, int, str | None]]:
        """The edits of a stretch: letter, number of the turn (-1 if inserted) and the role it gets, if new."""
        blocks = self.blocks(symbols)
        behind_block = [behind]
        for block in blocks[:0:-1]:
            behind_block.append(self.before[block, behind_block[-1]])
        start = len(symbols) - BLOCK * len(blocks)
        for first, vector in zip(range(start, len(symbols), BLOCK), reversed(behind_block), strict=True):
            rows = range(max(first, 0), first + BLOCK)
            vectors = [vector]
            for row in rows[:0:-1]:
                vectors.append(self.single[symbols[row], vectors[-1]])
            for row, after in zip(rows, reversed(vectors), strict=True):
                letters, found = self.edits[after][symbols[row]][state]
                for letter in letters:
                    if letter in "IR":
                        state = ENTER[state]
                    yield letter, -1 if letter == "I" else row, ROLE[state] if letter in "IR" else None
                state = found

    def closing(self, state: int) -> Iterator[tuple[str, int, str]]:
        """The turns to insert at the end of a conversation."""
        while END[state]:
            state = ENTER[state]
            yield "I", -1, ROLE[state]


TABLES = Tables()
SOUND_PAIRS = {(2, 0), (0, 1), (1, 0)}
SUMMARY = "struct<moves: array<int>, first: int, last: int, illegal: long>"
JOINED = "struct<cost: long, illegal: long, ends: array<struct<part: long, state: int, behind: int, final: boolean>>>"
EDITS = "array<struct<edit: string, tag: long, role: string>>"


def marked(lines: DataFrame) -> DataFrame:
    """The first fault of every turn: ``blank``, ``duplicate``, ``truncated`` or null."""
    text = F.rtrim("text", F.lit(SPACES))
    small = lines.select("conv", "turn", "role", "tag", F.unhex(F.sha2("text", 256)).alias("digest"), (text == "").alias("blank"), text.rlike("[.!?]$").alias("closed"))
    same = ["conv", "role", "digest"]
    repeated = small.groupBy(*same).agg(F.count("*").alias("copies"), F.min(F.struct("turn", "tag")).alias("first")).where("copies > 1")
    found = small.join(staged(repeated.drop("copies")), same, "left")
    again = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.struct("turn", "tag"))
    return found.withColumn("fault", F.when(F.col("blank"), "blank").when(again, "duplicate").when(~F.col("closed"), "truncated"))


def role_number(role: Column) -> Column:
    initial = F.substring(role, 1, 1)
    return F.when(initial == "u", 0).when(initial == "a", 1).when(initial == "s", 2).otherwise(3)


def stretch_summary(stretches: pa.Array) -> pa.Array:
    out = []
    for turns in stretches:
        roles, symbols = (np.asarray(turns.values.field(name)) for name in ("role", "symbol"))
        wrong = sum(pair not in SOUND_PAIRS for pair in zip(roles[:-1].tolist(), roles[1:].tolist(), strict=True))
        out.append({"moves": TABLES.summary(symbols).ravel(), "first": roles[0], "last": roles[-1], "illegal": wrong})
    kind = pa.struct([("moves", pa.list_(pa.int32())), ("first", pa.int32()), ("last", pa.int32()), ("illegal", pa.int64())])
    return pa.array(out, kind)


def joined_stretches(conversations: pa.Array) -> pa.Array:
    """Runs over the stretches of a conversation, at most one for each sorted range of the whole table."""
    out = []
    for parts in conversations.to_pylist():
        moves = [np.array(p["sum"]["moves"]).reshape(-1, 6) for p in parts]
        behind, cost, state, ends = [0], 0, 0, []
        for table in reversed(moves):
            cost += int(table[behind[-1], 1])
            behind.append(int(table[behind[-1], 0]))
        cost += TABLES.vectors[behind.pop()][0] if moves else 0
        for part, table, vector in zip(parts, moves, reversed(behind), strict=True):
            ends.append({"part": part["part"], "state": state, "behind": vector, "final": part is parts[-1]})
            state = int(table[vector, 2 + state])
        between = zip(parts[:-1], parts[1:], strict=True)
        illegal = sum(p["sum"]["illegal"] for p in parts) + sum((a["sum"]["last"], b["sum"]["first"]) not in SOUND_PAIRS for a, b in between)
        out.append({"cost": cost, "illegal": illegal, "ends": ends})
    end = pa.struct([("part", pa.int64()), ("state", pa.int32()), ("behind", pa.int32()), ("final", pa.bool_())])
    return pa.array(out, pa.struct([("cost", pa.int64()), ("illegal", pa.int64()), ("ends", pa.list_(end))]))


def traced(stretches: pa.Array, states: pa.Array, behind: pa.Array, final: pa.Array) -> pa.Array:
    out = []
    for turns, state, vector, last in zip(stretches, states.to_pylist(), behind.to_pylist(), final.to_pylist(), strict=True):
        symbols, tags = (np.asarray(turns.values.field(name)) for name in ("symbol", "tag"))
        edits = list(TABLES.trace(symbols, state, vector))
        if last:
            edits += TABLES.closing(int(TABLES.summary(symbols)[vector, 2 + state]))
        out.append([{"edit": letter, "tag": None if row < 0 else int(tags[row]), "role": role} for letter, row, role in edits])
    return pa.array(out, pa.list_(pa.struct([("edit", pa.string()), ("tag", pa.int64()), ("role", pa.string())])))


def repair(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """A report on every conversation, and the repaired turns.

    The report has ``conversation`` and how many turn numbers are missing between the first and the last
    (``gaps``), how many turns are ``blank``, ``duplicate`` (role and text seen earlier) or else ``truncated`` (no
    ``.``, ``!`` or ``?`` at the end), the neighbours whose roles do not follow each other (``illegal``), the least
    ``cost`` of a repair and its edits as letters (``audit``): K keep, R new role, D delete, I insert.

    Deleting costs 3 and is forced for blank turns and duplicates; a new role or an inserted turn costs 2; a
    truncated turn that stays costs 1.  Of equally cheap repairs the one whose letters sort first is taken.

    The repaired turns have ``conversation``, ``place`` (sorts them), ``edit``, ``role`` and ``text``; inserted turns have
    an empty text.  Turns are taken by number, missing numbers first, and within one number by role and
    a hash of the text, so that the order of rows does not matter.  A missing role or text counts as one space, a
    missing conversation id as one conversation.  Other columns are ignored.
    """
    filled = [F.coalesce(F.col(column), F.lit(" ")).alias(name) for column, name in ((role, "role"), (text, "text"))]
    lines = staged(turns.select(F.struct(F.col(conversation).alias("id")).alias("conv"), F.col(turn).alias("turn"), *filled, F.monotonically_increasing_id().alias("tag")))
    order = ["conv", "turn", "role", "digest", "tag"]
    placed = marked(lines).repartitionByRange(*order).sortWithinPartitions(*order)
    placed = staged(placed.select("conv", "turn", "role", "fault", "tag", F.monotonically_increasing_id().alias("at")))

    number, gone = role_number(F.col("role")), F.col("fault").isin("blank", "duplicate")
    symbol = F.when(F.coalesce(gone, F.lit(False)), GONE).otherwise(number * 2 + F.col("fault").isNotNull().cast("int"))
    member = F.struct("at", symbol.alias("symbol"), number.alias("role"), "tag")
    stretches = placed.groupBy("conv", F.shiftright("at", RANGE_BITS).alias("part")).agg(F.array_sort(F.collect_list(member)).alias("turns"))
    stretches = staged(stretches)

    sums = stretches.select("conv", F.struct("part", arrow_udf(stretch_summary, SUMMARY)("turns").alias("sum")).alias("stretch"))
    whole = sums.groupBy("conv").agg(F.array_sort(F.collect_list("stretch")).alias("parts"))
    whole = whole.select("conv", arrow_udf(joined_stretches, JOINED)("parts").alias("found")).select("conv", "found.cost", "found.illegal", F.explode("found.ends").alias("end"))
    ends = staged(whole.select("conv", "cost", "illegal", "end.*"))
    edits = stretches.join(ends, ["conv", "part"]).select("conv", "part", "cost", "illegal", arrow_udf(traced, EDITS)("turns", "state", "behind", "final").alias("edits"))
    edits = staged(edits)

    letters = F.struct("part", F.array_join("edits.edit", "").alias("letters"))
    audits = edits.groupBy("conv").agg(F.first("cost").alias("cost"), F.first("illegal").alias("illegal"), F.array_sort(F.collect_list(letters)).alias("all"))
    counts = [F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")]
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps")
    report = placed.groupBy("conv").agg(gaps, *counts).join(audits, "conv")
    report = report.select(F.col("conv.id").alias("conversation"), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", F.array_join("all.letters", "").alias("audit"))

    every = edits.select("conv", "part", F.posexplode("edits").alias("step", "one")).where("one.edit != 'D'")
    every = every.select("conv", F.struct("part", "step").alias("place"), "one.*")
    stay = every.where("tag IS NOT NULL").withColumnRenamed("role", "new").drop("conv").join(lines, "tag")
    stay = stay.select("conv", "place", "edit", F.coalesce("new", "role").alias("role"), "text")
    new = every.where("tag IS NULL").select("conv", "place", "edit", "role", F.lit("").alias("text"))
    return report, stay.unionByName(new).select(F.col("conv.id").alias("conversation"), "place", "edit", "role", "text")


def transcript_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation written as ``role:text`` lines, as ``name`` (of the conversation) and ``sha256``.

    A digest needs its lines one after the other, so one task reads all lines of a conversation; it holds one
    batch of them at a time.
    """
    rows = repaired.select("conversation", "place", F.concat("role", F.lit(":"), "text").cast("binary").alias("line"))
    rows = rows.repartition("conversation").sortWithinPartitions("conversation", "place").drop("place")

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, current, kind = None, None, None
        for batch in batches:
            kind, names, done = batch.schema.field(0).type, batch.column(0).to_pylist(), []
            for name, line in zip(names, batch.column(1), strict=True):
                if state is not None and name == current:
                    state.update(b"\n")
                else:
                    if state is not None:
                        done.append((current, state.hexdigest()))
                    state, current = sha256(), name
                state.update(line.as_buffer())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], kind), pa.array([d[1] for d in done])], ["name", "sha256"])
        if state is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], kind), pa.array([state.hexdigest()])], ["name", "sha256"])

    return rows.mapInArrow(digests, f"name {rows.schema['conversation'].dataType.simpleString()}, sha256 string")
