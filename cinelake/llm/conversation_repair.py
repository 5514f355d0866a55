"""Repair of conversation structure with the fewest edits, by Four-Russians block tables.

A sound conversation is one system turn at most, then user and assistant turns
in alternation, the assistant last. Turns can be kept, given another role,
deleted, or inserted empty, each at a cost. What is left to pay from some turn
on depends only on whose turn it would be, so it is a vector of four costs. Up to
a common offset few such vectors exist. A table therefore holds, for each of
them and every possible block of turns, the vector before the block, and a
conversation is solved block by block, from its end, by lookups. The edits are
then read off from its start; only there are blocks opened up again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.llm.tables import checkpointed, rows_of

#: Whose turn it was last: nobody's, the system's, the user's or the assistant's. A conversation may end with the first or last.
START, SYSTEM, USER, ASSISTANT = range(4)
ENDS = (START, ASSISTANT)
#: Costs of edits; an unfinished turn costs more to keep in any role.
REROLE, DELETE, INSERT, UNFINISHED = 2, 3, 2, 1
ROLES = "sua"
#: A turn as a symbol: 0 if it has to be deleted, else its role (system, user, assistant, other), unfinished ones after the others.
SYMBOLS = 9
BLOCK_TURNS = 4

_SPACE = " \t\n\x0b\x0c\r"
_END_MARKS = (".", "!", "?")


def _kept(state: int, symbol: int) -> int | None:
    """Whose turn it is after a turn is kept, if it can be."""
    role = (symbol - 1) % 4
    if symbol == 0 or role == 3:
        return None
    allowed = {START: (0, 1), SYSTEM: (1,), USER: (2,), ASSISTANT: (1,)}[state]
    return role + 1 if role in allowed else None


def _next(state: int) -> int:
    """Who speaks next if it is not the system."""
    return ASSISTANT if state == USER else USER


def _with_inserts(costs: list[int]) -> tuple[int, ...]:
    """The costs once turns may also be inserted; two inserts in a row are the most that can help."""
    for _ in range(2):
        costs = [min(costs[s], INSERT + costs[_next(s)]) for s in range(4)]
    return tuple(costs)


#: What is left to pay after the last turn.
_AFTER_ALL = _with_inserts([0 if s in ENDS else 99 for s in range(4)])


def costs_before(symbol: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """What is left to pay before a turn, by whose turn it was last, from what is left after it."""
    extra = UNFINISHED if symbol > 4 else 0
    costs = []
    for state in range(4):
        ways = [DELETE + after[state]]
        if symbol:
            ways.append(REROLE + extra + after[_next(state)])
            kept = _kept(state, symbol)
            ways += [extra + after[kept]] if kept is not None else []
        costs.append(min(ways))
    return _with_inserts(costs)


class BlockTable:
    """For every cost vector (less its smallest cost) and every block of turns, the vector before the block."""

    def __init__(self, size: int = BLOCK_TURNS):
        self.size = size
        numbers = {self._scaled(_AFTER_ALL)[0]: 0}
        self.vectors = list(numbers)
        single = []
        for vector in self.vectors:  # grows while it is read, until no new vector turns up
            row = []
            for symbol in range(SYMBOLS):
                before, offset = self._scaled(costs_before(symbol, vector))
                if before not in numbers:
                    numbers[before] = len(numbers)
                    self.vectors.append(before)
                row.append((numbers[before], offset))
            single.append(row)
        one, one_offset = (np.array([[x[i] for x in row] for row in single]) for i in range(2))
        # A block's code has its first turn as the highest digit, so a longer block puts one turn before a shorter one.
        before, offset = one, one_offset
        for _ in range(size - 1):
            offset = np.concatenate([offset + one_offset[before, s] for s in range(SYMBOLS)], axis=1)
            before = np.concatenate([one[before, s] for s in range(SYMBOLS)], axis=1)
        self.before, self.offset = before.tolist(), offset.tolist()

    @staticmethod
    def _scaled(vector: tuple[int, ...]) -> tuple[tuple[int, ...], int]:
        least = min(vector)
        return tuple(x - least for x in vector), least

    def solve(self, symbols: bytes) -> tuple[int, str]:
        """The least cost of a conversation and its edits by initial, of equally cheap ones the first in ASCII order."""
        size = self.size
        whole = len(symbols) // size * size
        rest = symbols[whole:]
        # Turns after the last whole block are solved one by one.
        at_end, total = self._scaled(self._opened(rest, _AFTER_ALL)[0])
        at, ends = self.vectors.index(at_end), []
        for first in range(whole - size, -1, -size):
            code = 0
            for symbol in symbols[first : first + size]:
                code = code * SYMBOLS + symbol
            ends.append(at)
            total += self.offset[at][code]
            at = self.before[at][code]
        total += self.vectors[at][START]
        state, edits = START, []
        for first in range(0, whole, size):
            block = symbols[first : first + size]
            state = self._trace(block, self._opened(block, self.vectors[ends.pop()]), state, edits)
        state = self._trace(rest, self._opened(rest, _AFTER_ALL), state, edits)
        while state not in ENDS:
            state = _next(state)
            edits.append("I")
        return total, "".join(edits)

    @staticmethod
    def _opened(block: bytes, after: tuple[int, ...]) -> list[tuple[int, ...]]:
        """The costs before each turn of a block, and after its last."""
        costs = [after]
        for symbol in reversed(block):
            costs.append(costs_before(symbol, costs[-1]))
        return costs[::-1]

    @staticmethod
    def _trace(block: bytes, costs: list[tuple[int, ...]], state: int, edits: list[str]) -> int:
        """Adds the edits of a block's turns; D, I, K, R is the order in which equally cheap ones are taken."""
        for symbol, now, after in zip(block, costs, costs[1:]):
            extra = UNFINISHED if symbol > 4 else 0
            while True:
                if now[state] == DELETE + after[state]:
                    edits.append("D")
                    break
                if now[state] == INSERT + now[_next(state)]:
                    edits.append("I")
                    state = _next(state)
                    continue
                kept = _kept(state, symbol)
                if kept is not None and now[state] == extra + after[kept]:
                    edits.append("K")
                    state = kept
                else:
                    edits.append("R")
                    state = _next(state)
                break
        return state


@lru_cache(1)
def block_table() -> BlockTable:
    return BlockTable()


def symbol_of(role: str, last: str, repeated: bool) -> int:
    """A turn's symbol, from its last character that is no white space (if any), and whether it repeats another."""
    if not last or repeated:
        return 0
    found = ROLES.find(role[:1]) if role else -1
    return 1 + (found if found >= 0 else 3) + (0 if last in _END_MARKS else 4)


def _ordered(turns: DataFrame, *first: str) -> DataFrame:
    """Each conversation's turns together in one partition, in order."""
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", *first, "turn", "role", "text")


def _batches(rows: Iterable[tuple], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    """The rows as Arrow batches of at most ``size`` rows, or a few million characters of text."""
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += sum(len(x) for x in row if isinstance(x, str))
        if len(held) == size or chars > 1 << 22:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in held], schema)
            held, chars = [], 0
    if held:
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in held], schema)


AUDIT_COLUMNS = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
)


def _repairable(turns: DataFrame) -> DataFrame:
    filled = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    return turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), *filled)


def audit_conversations(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation, and the cheapest edits that make it sound.

    ``turns`` has ``(conv_id, turn, role, text)``. Turns are taken by number,
    null first; those of one number by role and text. Null roles and texts count
    as empty, and a null ``conv_id`` is a conversation of its own. Other columns
    are ignored. A turn counts once, as blank, as the duplicate of an earlier turn
    of the same role and text, or as truncated, when it ends without a full stop,
    exclamation or question mark. ``gaps`` counts missing turn numbers,
    ``illegal`` neighbours whose roles may not follow each other.

    The edits are K (keep), R (change the role), D (delete) and I (insert an empty
    turn). Texts are read as a stream, so a long conversation takes the memory of
    17 bytes a turn, not that of its texts.
    """
    # A hash stands for role and text, and of the text only its last visible character is sent to Python.
    visible = F.rtrim("text", F.lit(_SPACE))
    digest = F.unhex(F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")))
    known = _ordered(_repairable(turns)).select(
        "conv_id", "turn", "role", F.substring(visible, -1, 1).alias("last"), digest.alias("digest")
    )
    schema = pa.schema([(n, pa.string() if t == "string" else pa.int64()) for n, t in map(str.split, AUDIT_COLUMNS.split(","))])

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches((_audited(i, rows) for i, rows in groupby(rows_of(batches), itemgetter(0))), schema)

    return known.mapInArrow(audit, AUDIT_COLUMNS)


def _audited(conversation: int | None, rows: Iterable[tuple]) -> tuple:
    symbols, digests = bytearray(), bytearray()
    numbers, least, latest, illegal, blank, before = 0, None, None, 0, 0, None
    for _, turn, role, last, digest in rows:
        if turn is not None and turn != latest:
            least, latest, numbers = turn if least is None else least, turn, numbers + 1
        illegal += before is not None and before + role[:1] not in ("su", "ua", "au")
        before = role[:1]
        blank += not last
        symbols.append(symbol_of(role, last, False))
        digests += digest
    # All but the first of equal digests are duplicates.
    first = np.unique(np.frombuffer(bytes(digests), "V16"), return_index=True)[1]
    symbols = np.frombuffer(bytes(symbols), np.uint8).copy()
    again = symbols > 0
    again[first] = False
    symbols[again] = 0
    cost, audit = block_table().solve(symbols.tobytes())
    gaps = latest - least + 1 - numbers if numbers else 0
    return conversation, gaps, blank, int(again.sum()), int((symbols > 4).sum()), illegal, cost, audit


def repair_conversations(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The repaired turns, ``(conv_id, turn, role, text)``, numbered from 0, by the edits of ``audit_conversations``.

    Each conversation's turns are next to each other and in order.
    """
    given = _repairable(turns).withColumn("audit", F.lit(None).cast("string"))
    edits = audits.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.lit("").alias("text"), "audit")
    both = _ordered(given.union(edits).withColumn("follows", F.col("audit").isNull()), "follows").drop("follows")
    schema = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string())])

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def repaired() -> Iterator[tuple]:
            for conversation, rows in groupby(rows_of(batches), itemgetter(0)):
                audit = next(rows)[4]
                for number, (role, text) in enumerate(edited(audit, ((r[2], r[3]) for r in rows))):
                    yield conversation, number, role, text

        yield from _batches(repaired(), schema)

    return both.mapInArrow(repair, "conv_id long, turn long, role string, text string")


def edited(audit: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """The turns after the edits have been made; new roles follow from the turn before."""
    state = START
    for edit in audit:
        role, text = next(turns) if edit != "I" else ("", "")
        if edit == "D":
            continue
        if edit == "K":
            state = ROLES.index(role[0]) + 1
        else:
            state = _next(state)
            role = "assistant" if state == ASSISTANT else "user"
        yield role, text


def repaired_digests(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The audit of every conversation in ``conversations``, with a digest of its repaired turns.

    The digest is the SHA-256 of ``role:text`` lines. A conversation without
    turns has zeros, no edits and the digest of an empty text.
    """
    audits = checkpointed(audit_conversations(turns))
    schema = pa.schema([("id", pa.int64()), ("repaired_sha256", pa.string())])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def digests() -> Iterator[tuple]:
            for conversation, rows in groupby(rows_of(batches), itemgetter(0)):
                state = hashlib.sha256()
                for _, number, role, text in rows:
                    state.update(f"{chr(10) if number else ''}{role}:{text}".encode())
                yield conversation, state.hexdigest()

        yield from _batches(digests(), schema)

    repaired = repair_conversations(turns, audits).mapInArrow(digest, "id long, repaired_sha256 string")
    ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    found = audits.withColumnRenamed("conv_id", "audited_id")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return (
        ids.join(found, F.col("conv_id").eqNullSafe(F.col("audited_id")), "left")
        .join(repaired, F.col("conv_id").eqNullSafe(F.col("id")), "left")
        .select(
            "conv_id",
            *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in counts],
            F.coalesce("audit", F.lit("")).alias("audit"),
            F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
        )
    )
