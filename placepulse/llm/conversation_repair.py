"""Mend the turns of conversations at least cost, so that users and assistants alternate.

A sound conversation may open with a system turn, and then users and assistants take turns
until an assistant has the last word.  Turns can be kept, given to the other speaker, deleted,
or inserted without text; blank and repeated turns must go.  What a state costs from some turn
on depends on later turns only through the differences between the four states' costs.  There
are few such vectors of differences, so they and all choices under them are tabled.

The turns of many conversations are laid end to end and cut into chunks that run side by side.
Each chunk starts from a guessed vector.  It then runs again from the vector that its neighbour
really hands over, until it meets a vector that it had before: from there on costs differ by a
constant only.  Edits are traced through the stitched costs the same way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placepulse.session import stored

DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3
SPEAKERS = "sua"  # initials of the roles that a turn may keep
SPACE = " \t\n\v\f\r"
FAULTS = ("blank", "duplicate", "truncated")
# States: nothing yet, or after a system, user or assistant turn.  A new turn alternates.
START, SYSTEM, USER, ASSISTANT = range(4)
SPOKEN = (USER, USER, ASSISTANT, USER)
# What a turn can be: each initial (others last), the same truncated, one that must go, no turn but the end.
GONE, END = 8, 9


def _choices(kind: int, state: int, after: tuple[int, ...]) -> list[tuple[int, str, int]]:
    """Cost with all that follows, letters and next state of each edit of one turn."""
    if kind == END:
        return [(0, "", START)] if state in (START, ASSISTANT) else []
    found = [(DELETE + after[state], "D", state)]
    if kind < GONE:
        initial, truncated = kind % 4, TRUNCATED * (kind // 4)
        found.append((REROLE + truncated + after[SPOKEN[state]], "R", SPOKEN[state]))
        if initial == 0 and state == START or initial + 1 == SPOKEN[state]:
            found.append((truncated + after[initial + 1], "K", initial + 1))
    return found


@cache
def tables() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Vectors by number, as tables: the vector before a turn, next state, letters and own cost.

    The first is indexed by kind of turn and vector after it, the others also by state.
    """
    known, before, moves, letters, costs = {(0, 0, 0, 0): 0}, {}, {}, {}, {}
    waiting = list(known)
    while waiting:
        after = waiting.pop()
        for kind in range(END + 1):
            best = []
            for state in range(4):
                options, at = [], state
                for inserted in range(3):
                    options += [(c + INSERT * inserted, "I" * inserted + own, to) for c, own, to in _choices(kind, at, after)]
                    at = SPOKEN[at]
                best.append(min(options))
            least = min(b[0] for b in best)
            vector = tuple(b[0] - least for b in best)
            if vector not in known:
                known[vector] = len(known)
                waiting.append(vector)
            place = kind, known[after]
            before[place] = known[vector]
            moves[place] = [b[2] for b in best]
            letters[place] = [b[1] for b in best]
            costs[place] = [b[0] - (after[b[2]] if kind != END else 0) for b in best]
    shape = END + 1, len(known)
    return (np.array([[before[k, v] for v in range(shape[1])] for k in range(shape[0])]),
            *[np.array([[t[k, v] for v in range(shape[1])] for k in range(shape[0])]) for t in (moves, letters, costs)])


def relay(table: np.ndarray, symbols: np.ndarray, start: int, width: int = 64) -> np.ndarray:
    """The value before each symbol, where ``table[symbol, value]`` is the value after it.

    Chunks of ``width`` symbols run side by side, first from a guess, then again from what the
    chunk before hands over, for as long as that changes anything.
    """
    chunks = -(-len(symbols) // width)
    symbols = np.append(symbols, np.zeros(chunks * width - len(symbols), symbols.dtype)).reshape(chunks, width)
    values = np.full(symbols.shape, -1, np.int16)
    going, value = np.arange(chunks), np.full(chunks, start)
    while len(going):
        for k in range(width):
            changed = values[going, k] != value
            going, value = going[changed], value[changed]
            if not len(going):
                break
            values[going, k] = value
            value = table[symbols[going, k], value]
        inner = going + 1 < chunks
        going, value = going[inner] + 1, value[inner]
    return values.ravel()


def edits(kinds: np.ndarray, width: int = 64) -> tuple[np.ndarray, np.ndarray]:
    """Letters of the cheapest edits of each turn, and their costs; ties go to the least letters.

    ``kinds`` holds the turns of whole conversations, each with an END behind it.
    """
    before, moves, letters, costs = tables()
    n = len(kinds)
    after = relay(before, kinds[::-1], 0, width)[:n][::-1].astype(np.int64)
    both = kinds * before.shape[1] + after
    state = relay(moves.reshape(-1, 4), both, START, width)[:n]
    return letters.reshape(-1, 4)[both, state], costs.reshape(-1, 4)[both, state]


def _audit(turns: np.ndarray, known: np.ndarray, initials: np.ndarray, faults: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
    """Counts, cost and edits of whole conversations that begin at the rows ``first``."""
    def total(flags: np.ndarray) -> np.ndarray:
        return np.add.reduceat(flags.astype(np.int64), first)

    opens = np.zeros(len(turns), bool)
    opens[first] = True
    new = known.copy()
    new[1:] &= opens[1:] | ~known[:-1] | (turns[1:] != turns[:-1])
    span = np.maximum.reduceat(np.where(known, turns, np.iinfo(np.int64).min), first) - np.minimum.reduceat(
        np.where(known, turns, np.iinfo(np.int64).max), first) + 1
    pairs = np.zeros(len(turns), bool)
    pairs[1:] = ~opens[1:] & ~np.isin(initials[:-1] * 4 + initials[1:], [1, 6, 9])  # su, ua, au
    kinds = np.where((faults == 1) | (faults == 2), GONE, initials + 4 * (faults == 3))
    ends = np.append(first[1:], len(turns))
    letters, costs = edits(np.insert(kinds, ends, END))
    bounds = np.append(0, ends + np.arange(1, len(first) + 1))
    return {"gaps": np.where(total(known) > 0, span - total(new), 0),
            **{name: total(faults == k + 1) for k, name in enumerate(FAULTS)}, "illegal": total(pairs),
            "cost": np.add.reduceat(costs, bounds[:-1]),
            "audit": np.array(["".join(letters[a:b]) for a, b in zip(bounds, bounds[1:], strict=False)], object)}


COUNTS = ("gaps", *FAULTS, "illegal", "cost")


def _plain(turns: DataFrame, key: str, turn: str, role: str, text: str) -> DataFrame:
    speaker, words = F.coalesce(F.col(role), F.lit("")), F.coalesce(F.col(text), F.lit(""))
    return turns.select(F.col(key).alias("key"), F.col(turn).cast("long").alias("turn"), speaker.alias("role"),
                        words.alias("text"), F.unhex(F.sha2(words, 256)).alias("digest"))


def _audits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From turns in order, where ``opens`` marks the first of a conversation: one row for each."""
    held: list[pa.RecordBatch] = []

    def closed() -> pa.RecordBatch:
        rows = pa.Table.from_batches(held).combine_chunks()
        first = np.flatnonzero(rows["opens"].to_numpy())
        found = _audit(rows["turn"].fill_null(0).to_numpy(), rows["turn"].is_valid().to_numpy(),
                       rows["initial"].to_numpy(), rows["fault"].to_numpy(), first)
        held.clear()
        keys = rows["key"].take(pa.array(first)).combine_chunks()
        return pa.RecordBatch.from_arrays([keys, *[pa.array(found[n]) for n in (*COUNTS, "audit")]], ["key", *COUNTS, "audit"])

    for batch in batches:
        opens = np.flatnonzero(batch.column("opens").to_numpy(zero_copy_only=False))
        if len(opens):
            held.append(batch.slice(0, opens[-1]))
            if sum(map(len, held)):
                yield closed()
            held = [batch.slice(opens[-1])]
        else:
            held.append(batch)
    if sum(map(len, held)):
        yield closed()


def audit(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: its faults, and the ``cost`` and letters (``audit``) of the cheapest edits.

    Letters are K (keep), R (give to the other speaker), D (delete) and I (insert a turn without
    text).  ``gaps`` counts missing turn numbers, ``illegal`` neighbours that may not follow one
    another.  A turn counts as ``blank``, else ``duplicate`` (role and text were there before),
    else ``truncated`` (no final punctuation).  Turns are taken by number, null first, then by role.

    Null roles and texts count as empty; null ids are one conversation; an empty table gives an
    empty result.  Of a conversation, only a few bytes a turn are held at once, never its texts.
    """
    tail = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    own = F.when(tail == "", 1).when(~tail.isin(".", "!", "?"), 3).otherwise(0)
    slim = _plain(turns, key, turn, role, text).select("key", "turn", "role", "digest", own.alias("fault")).repartition("key")
    place = ["turn", "role", "digest", "again"]
    again = F.row_number().over(Window.partitionBy("key", "role", "digest").orderBy("turn"))
    opens = F.row_number().over(Window.partitionBy("key").orderBy(*place)) == 1
    initial = F.left("role", F.lit(1))
    ordered = slim.withColumn("again", again).withColumn("opens", opens).sortWithinPartitions("key", *place).select(
        "key", "turn", "opens", F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3).alias("initial"),
        F.when((F.col("fault") != 1) & (F.col("again") > 1), 2).otherwise(F.col("fault")).alias("fault"))
    kind = turns.schema[key].dataType.simpleString()
    return ordered.mapInArrow(_audits, f"key {kind}, {', '.join(f'{n} long' for n in COUNTS)}, audit string").withColumnRenamed("key", key)


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply edits to turns in order; the row before a conversation's turns holds its letters."""
    names = ("user", "assistant")
    key, letters, at, place, speaker, out = None, "", 0, 0, 0, []

    def add(role: str, text: str) -> None:
        nonlocal place, speaker
        out.append((key, place, role, text))
        place, speaker = place + 1, int(role[:1] == "u")

    def insert() -> None:
        nonlocal at
        while letters[at:at + 1] == "I":
            add(names[speaker], "")
            at += 1

    def batch_of(schema: pa.Schema) -> pa.RecordBatch:
        rows = list(zip(*out, strict=True)) or [()] * 4
        out.clear()
        return pa.RecordBatch.from_arrays(
            [pa.array(rows[0], schema.field("key").type), pa.array(rows[1], pa.int64()),
             *[pa.array(r, pa.string()) for r in rows[2:]]], ["key", "turn", "role", "text"])

    schema = None
    for batch in batches:
        schema = batch.schema
        columns = (batch.column(n).to_pylist() for n in ("key", "audit", "role", "text"))
        for own, audit_, role, text in zip(*columns, strict=True):
            if audit_ is not None:
                insert()
                key, letters, at, place, speaker = own, audit_, 0, 0, 0
                continue
            insert()
            if letters[at] == "K":
                add(role, text)
            elif letters[at] == "R":
                add(names[speaker], text)
            at += 1
        yield batch_of(schema)
    insert()
    if out:
        yield batch_of(schema)


def repair(turns: DataFrame, audits: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The turns of all conversations after the edits of ``audits``, numbered from 0.

    The turns of a conversation lie one after the other in one partition.  They pass through
    a task as a stream.  Conversations of which nothing is left have no rows.
    """
    rows = _plain(turns, key, turn, role, text).withColumn("audit", F.lit(None).cast("string"))
    heads = audits.select(F.col(key).alias("key"), "audit")
    ordered = heads.unionByName(rows, allowMissingColumns=True).repartition("key").sortWithinPartitions(
        "key", F.col("audit").isNull(), "turn", "role", "digest")
    kind = turns.schema[key].dataType.simpleString()
    return ordered.select("key", "audit", "role", "text").mapInArrow(_repaired, f"key {kind}, turn long, role string, text string").toDF(key, turn, role, text)


def digests(repaired: DataFrame, key: str = "conv_id", role: str = "role", text: str = "text") -> DataFrame:
    """SHA-256 of each conversation from ``repair``: lines of role, colon and text."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_, current, kind = None, None, None
        for batch in batches:
            keys, out = batch.column("key"), []
            kind = keys.type
            for own, first, line in zip(keys.to_pylist(), batch.column("first").to_pylist(), batch.column("line").to_pylist(), strict=True):
                if first:
                    if open_ is not None:
                        out.append((current, open_.hexdigest()))
                    open_, current = hashlib.sha256(line.encode()), own
                else:
                    open_.update(b"\n" + line.encode())
            yield rows(out, kind)
        if open_ is not None:
            yield rows([(current, open_.hexdigest())], kind)

    def rows(found: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], kind), pa.array([f[1] for f in found], pa.string())],
                                          ["key", "repaired_sha256"])

    lines = repaired.select(F.col(key).alias("key"), (F.col("turn") == 0).alias("first"), F.concat(role, F.lit(":"), text).alias("line"))
    return lines.mapInArrow(work, f"key {repaired.schema[key].dataType.simpleString()}, repaired_sha256 string").withColumnRenamed("key", key)


def report(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """``audit`` with the digest of each repaired conversation; one of which nothing is left has that of no text."""
    audits = stored(audit(turns, key, turn, role, text), "conversation-audits")
    found = digests(repair(turns, audits, key, turn, role, text), key, role, text).withColumnRenamed(key, "_key")
    return audits.join(found, F.col(key).eqNullSafe(F.col("_key")), "left").drop("_key").fillna(
        hashlib.sha256().hexdigest(), ["repaired_sha256"])
