"""Repair of conversations that lost, repeated or mislabelled turns.

A sound conversation is an optional system message and then pairs of a user's and an
assistant's message. The cheapest repair is a shortest path: after each row a conversation is in
one of four states, and every edit has a cost. The costs of the way on from a row depend only on
the rows after it, so they are found from the end backwards.

Conversations are cut into chunks that all tasks work on at once. A chunk does not know the costs
at its end yet and starts from a guess, as if the conversation ended there. After each pass,
chunks whose guess differs from what the next chunk found, by more than a constant, run again.
Few do: whatever lies behind, a handful of rows settles which edits are cheapest. At last one walk
along each conversation takes the cheapest edits, carrying only its state from chunk to chunk.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starling.llm.staging import stage

DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3
NEVER = 1 << 20

#: States: nothing kept yet, or the last kept role. Roles go by their first letter.
START, SYSTEM, USER, ASSISTANT = range(4)
#: State after a role that may follow.
FOLLOWS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
#: The role that a re-labelled or inserted message takes in each state.
NEXT_ROLE = {START: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}
SOUND_PAIRS = {"su", "ua", "au"}

#: Rows and bytes of text after which a chunk is closed.
CHUNK_ROWS = 4096
CHUNK_BYTES = 1 << 22

_VISIBLE = r"[^\x20\x09-\x0D]"
_CHUNKS = (
    "conv_id long, chunk long, symbols string, turns array<long>, copies array<long>, roles array<string>, texts array<string>"
)
_REPAIRED = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
    "audit string, repaired_sha256 string"
)

Costs = tuple[int, int, int, int]


def _with_inserts(costs: list[int]) -> Costs:
    """Costs when messages may be inserted first."""
    costs[USER] = min(costs[USER], INSERT + costs[ASSISTANT])
    costs[ASSISTANT] = min(costs[ASSISTANT], INSERT + costs[USER])
    for state in (START, SYSTEM):
        costs[state] = min(costs[state], INSERT + costs[USER])
    return tuple(costs)


#: Costs at the end of a conversation, which may stop while it is empty or after an assistant.
END: Costs = _with_inserts([0, NEVER, NEVER, 0])


@lru_cache(maxsize=None)
def _before(symbol: str, after: Costs) -> tuple[Costs, int]:
    """Costs before a row from those after it, less their minimum, and that minimum.

    A row's symbol is the first letter of its role, in upper case if its text is cut off, ``o``
    for other roles, and ``.`` if it must go. So few differences between costs are possible that
    all of them fit in this cache.
    """
    costs = [DELETE + c for c in after]
    if symbol != ".":
        extra = TRUNCATED * symbol.isupper()
        for state in range(4):
            renamed = REROLE + extra + after[FOLLOWS[state, NEXT_ROLE[state][0]]]
            kept = FOLLOWS.get((state, symbol.lower()))
            costs[state] = min(costs[state], renamed, NEVER if kept is None else extra + after[kept])
        costs = list(_with_inserts(costs))
    least = min(costs)
    return tuple(c - least for c in costs), least


def backward_costs(symbols: str, after: Costs) -> list[Costs]:
    """Costs before each row and after the last, each less its minimum."""
    found = [after]
    for symbol in reversed(symbols):
        found.append(_before(symbol, found[-1])[0])
    return found[::-1]


def _edit(state: int, symbol: str, before: Costs, after: Costs) -> str:
    """The first letter of the cheapest edit, the alphabet's first if several are."""
    least = _before(symbol, after)[1]
    goal = before[state] + least
    if symbol == "." or DELETE + after[state] == goal:
        return "D"
    if INSERT + before[FOLLOWS[state, NEXT_ROLE[state][0]]] == before[state]:
        return "I"
    kept = FOLLOWS.get((state, symbol.lower()))
    return "K" if kept is not None and TRUNCATED * symbol.isupper() + after[kept] == goal else "R"


def _marked(turns: DataFrame) -> DataFrame:
    """Distinct rows with their number of ``copies`` and whether an earlier turn has the same role and text."""
    rows = turns.select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        *[F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")],
    ).withColumn("digest", F.unhex(F.sha2("text", 256)))
    keys = ["conv_id", "turn", "role", "digest"]
    distinct = rows.groupBy(*keys).agg(F.count("*").alias("copies"), F.first("text").alias("text"))
    # A struct orders a missing turn first.
    first = rows.groupBy("conv_id", "role", "digest").agg(F.min(F.struct("turn")).alias("first"))
    same = F.lit(True)
    for c in ("conv_id", "role", "digest"):
        same = same & F.col(f"r.{c}").eqNullSafe(F.col(f"f.{c}"))
    seen = ~F.col("r.turn").eqNullSafe(F.col("f.first.turn"))
    joined = distinct.alias("r").join(first.alias("f"), same)
    return joined.select("r.conv_id", "r.turn", "r.role", "r.text", "copies", seen.alias("seen"))


def _symbol(role: Column, text: Column) -> Column:
    """The symbol of a row that is no duplicate."""
    letter = F.when(F.substring(role, 1, 1).isin("s", "u", "a"), F.substring(role, 1, 1)).otherwise("o")
    sound = text.rlike(r"[.!?][\x20\x09-\x0D]*\z")
    return F.when(~text.rlike(_VISIBLE), ".").when(sound, letter).otherwise(F.upper(letter))


def _chunks(marked: DataFrame, chunk_rows: int) -> DataFrame:
    """Rows of each conversation in order, gathered in chunks of bounded size.

    Tasks take ranges of turns, not whole conversations, so one of any length is shared out.
    """
    rows = marked.withColumn("symbol", _symbol(F.col("role"), F.col("text")))
    # A short beginning of the text tells enough rows of one turn apart to share them out.
    ranged = rows.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 40))
    ordered = ranged.sortWithinPartitions("conv_id", "turn", "role", "text")

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        key: int | None = None
        held: list[tuple] = []
        size = 0

        def chunk() -> pa.RecordBatch:
            symbols, *columns = zip(*held)
            values = [[key], [number], ["".join(symbols)], *[[list(c)] for c in columns]]
            text = pa.list_(pa.string())
            types = [pa.int64(), pa.int64(), pa.string(), pa.list_(pa.int64()), pa.list_(pa.int64()), text, text]
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, types)], names=names)

        for batch in batches:
            columns = [batch[c] for c in ("conv_id", "turn", "role", "text", "copies", "seen", "symbol")]
            for conv_id, turn, role, text, copies, seen, symbol in zip(*[c.to_pylist() for c in columns]):
                if held and (conv_id != key or len(held) >= chunk_rows or size >= CHUNK_BYTES):
                    yield chunk()
                    number += 1
                    held, size = [], 0
                key = conv_id
                if symbol == "." or seen:
                    held.append((".", turn, copies, role, "" if symbol == "." else None))
                    continue
                held.append((symbol, turn, 1, role, text))
                size += len(text)
                if copies > 1:
                    held.append((".", turn, copies - 1, role, None))
        if held:
            yield chunk()

    names = [c.split()[0] for c in _CHUNKS.split(", ")]
    return ordered.select("conv_id", "turn", "role", "text", "copies", "seen", "symbol").mapInArrow(gather, _CHUNKS)


def _run_backwards(chunks: DataFrame) -> DataFrame:
    """``before``, the costs before each chunk, from ``after``, those behind it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for symbols, after in zip(batch["symbols"].to_pylist(), batch["after"].to_pylist()):
                costs = tuple(after)
                for symbol in reversed(symbols):
                    costs = _before(symbol, costs)[0]
                found.append(costs)
            columns = [batch[c] for c in ("conv_id", "chunk", "symbols", "after")]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(found, pa.list_(pa.int64()))], names=["conv_id", "chunk", "symbols", "after", "before"]
            )

    fields = "conv_id long, chunk long, symbols string, after array<long>, before array<long>"
    return chunks.select("conv_id", "chunk", "symbols", "after").mapInArrow(run, fields)


def chunk_ends(chunks: DataFrame) -> DataFrame:
    """Chunks that have others of their conversation behind them, with the costs ``after`` each.

    Rows that must go change costs only by a constant, so a chunk of nothing else passes on what
    the next one found.
    """
    behind = Window.partitionBy("conv_id").orderBy(F.desc("chunk")).rowsBetween(Window.unboundedPreceding, -1)
    end = F.array(*[F.lit(c).cast("long") for c in END])
    size = F.count("*").over(Window.partitionBy("conv_id"))
    inner = chunks.select("conv_id", "chunk", "symbols", size.alias("n")).where("n > 1")
    known = stage(_run_backwards(inner.withColumn("after", end)), "chunk-costs")
    while True:
        found = F.when(F.col("symbols").rlike(r"[^.]"), F.col("before"))
        wanted = F.coalesce(F.last(found, ignorenulls=True).over(behind), end)
        checked = stage(known.withColumn("wanted", wanted), "checked-costs")
        stale = F.col("after") != F.col("wanted")
        if checked.where(stale).isEmpty():
            return known.select("conv_id", "chunk", "after")
        again = checked.where(stale).select("conv_id", "chunk", "symbols", F.col("wanted").alias("after"))
        known = stage(checked.where(~stale).drop("wanted").unionByName(_run_backwards(again)), "chunk-costs")


class _Repair:
    """The repair of one conversation, fed with its chunks in order."""

    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self.state, self.cost, self.audit = START, 0, []
        self.counts = {"blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0}
        self.first_turn = self.last_turn = None
        self.turns = 0
        self.last_letter: str | None = None
        self.digest, self.separator = hashlib.sha256(), b""

    def write(self, role: str, text: str) -> None:
        self.digest.update(self.separator + f"{role}:{text}".encode())
        self.separator = b"\n"
        self.state = FOLLOWS[self.state, role[:1]]

    def insert(self) -> None:
        self.audit.append("I")
        self.cost += INSERT
        self.write(NEXT_ROLE[self.state], "")

    def count(self, turn: int | None, copies: int, role: str) -> None:
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn = turn
            self.turns += 1
        letter = role[:1]
        if self.last_letter is not None:
            self.counts["illegal"] += self.last_letter + letter not in SOUND_PAIRS
        self.counts["illegal"] += copies - 1
        self.last_letter = letter

    def add(self, symbols: str, columns: Iterator[tuple], after: Costs) -> None:
        costs = backward_costs(symbols, after)
        for i, (symbol, (turn, copies, role, text)) in enumerate(zip(symbols, columns)):
            self.count(turn, copies, role)
            if symbol == ".":
                self.counts["duplicate" if text is None else "blank"] += copies
                self.audit.append("D" * copies)
                self.cost += DELETE * copies
                continue
            self.counts["truncated"] += symbol.isupper()
            while (edit := _edit(self.state, symbol, costs[i], costs[i + 1])) == "I":
                self.insert()
            self.audit.append(edit)
            if edit == "D":
                self.cost += DELETE
                continue
            self.cost += TRUNCATED * symbol.isupper() + REROLE * (edit == "R")
            self.write(role if edit == "K" else NEXT_ROLE[self.state], text)

    def row(self) -> tuple:
        while END[self.state]:
            self.insert()
        gaps = self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0
        return self.conv_id, gaps, *self.counts.values(), self.cost, "".join(self.audit), self.digest.hexdigest()


def repair_conversations(turns: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """The cheapest repair of every conversation, one row each.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Rows are taken by turn, missing
    ones first, then by role and text. A NULL role or text reads as one space, which makes a text
    blank and a role neither; rows without a ``conv_id`` are one conversation.

    Edits cost: keeping a row nothing, giving it the other role 3, deleting it 4, inserting an
    empty message 3; a text cut off before its last full stop, exclamation or question mark costs
    3 unless it is deleted. Blank rows and repeats of an earlier role and text are always deleted.
    Returned are missing turns (``gaps``), rows by their first fault (``blank``, ``duplicate``,
    ``truncated``), neighbours whose roles may not follow each other (``illegal``), the ``cost``,
    the edits' initials (``audit``; the alphabet decides between equal costs) and the digest of
    the repaired conversation, lines of ``role:text``.

    ``chunk_rows`` is the number of rows after which a chunk ends; it changes no result. The
    digest of a conversation can only be computed from its beginning to its end, so its last pass
    is one task, which holds one batch of chunks at a time.
    """
    chunks = stage(_chunks(_marked(turns), chunk_rows), "conversation-chunks")
    ends = chunk_ends(chunks)
    same = chunks["conv_id"].eqNullSafe(ends["conv_id"]) & (chunks["chunk"] == ends["chunk"])
    joined = chunks.join(ends, same, "left").select(chunks["*"], ends["after"])

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current: _Repair | None = None
        done: list[tuple] = []
        for batch in batches:
            for row in batch.to_pylist():
                if current is None or row["conv_id"] != current.conv_id:
                    if current:
                        done.append(current.row())
                    current = _Repair(row["conv_id"])
                columns = zip(row["turns"], row["copies"], row["roles"], row["texts"])
                current.add(row["symbols"], columns, tuple(row["after"] or END))
            if done:
                yield _table(done)
                done = []
        if current:
            yield _table([*done, current.row()])

    ordered = joined.repartition("conv_id").sortWithinPartitions("conv_id", "chunk")
    return ordered.mapInArrow(repair, _REPAIRED)


def _table(rows: list[tuple]) -> pa.RecordBatch:
    fields = [f.split() for f in _REPAIRED.split(", ")]
    types = [pa.int64() if kind == "long" else pa.string() for _, kind in fields]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=[n for n, _ in fields])
