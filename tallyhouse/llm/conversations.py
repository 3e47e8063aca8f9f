"""Repair the structure of conversations with as few edits as possible.

A sound conversation is empty, or may open with a system turn and then alternates between user
and assistant, ending with the assistant. Turns can be kept, given the role user or assistant,
deleted, or inserted without text. Blank turns and repeats must go; turns that stop mid-sentence
cost a little if they stay. Of all cheapest repairs, the one whose edits sort first is taken.

What a repair costs depends only on each turn's role and fault, so a conversation is reduced to
a signature of one letter a turn. What is left to pay from some turn on depends only on the
rest of the signature and on what the grammar expects next. Signatures are therefore sorted from
their ends over the cluster: those that end alike lie together and share the automaton's nodes,
and each node's cost and best edit are worked out once for each state of the grammar,
however many conversations pass through it.

Turns are ordered by number (missing ones first), then by role and text. A null role or text
counts as one space. The texts of one conversation are read in order, never held together;
its signature and edits are, at a byte a turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.llm.batches import BATCH_ROWS
from tallyhouse.llm.stored import stored

SPACE = " \t\n\v\f\r"
ENDINGS = (".", "!", "?")
ROLES = {"s": "system", "u": "user", "a": "assistant"}
FOLLOWS = {"su", "ua", "au"}
#: Signature letters: a role's initial (o for other roles), upper case if the turn is
#: truncated; x for turns that must be deleted.
MUST_DELETE, OTHER = "x", "o"

REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
#: States of the grammar: at the start, after a system turn, after a user turn, after an assistant
#: turn. Each has the turns it accepts and where they lead; a repair may end in the first and last.
ACCEPTS = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
#: The role that a given or inserted turn has in each state.
NEEDED = ("u", "u", "a", "u")
FINAL = (0, 3)
UNREACHED = (1 << 60, "", 0)
#: Characters of a signature's end that decide which task works on it.
RANGE_KEY = 200

SUMMARY = "gaps long, blank long, duplicate long, truncated long, illegal long"

#: What is left to pay from a turn on, the first edit and the state it leads to, for each state.
Node = list[tuple[int, str, int]]


def _stream(df: DataFrame, read: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str) -> DataFrame:
    """Run ``read`` over each partition's rows, in their order and without holding them."""
    target = to_arrow_schema(df.sparkSession.createDataFrame([], schema).schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = read(row for batch in batches for at in range(0, batch.num_rows, BATCH_ROWS)
                     for row in zip(*(c.to_pylist() for c in batch.slice(at, BATCH_ROWS).columns)))
        while rows := list(islice(found, BATCH_ROWS)):
            yield pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(zip(*rows), target)],
                                             schema=target)

    return df.mapInArrow(run, schema)


def _turns(turns: DataFrame, key: str, turn: str, role: str, text: str) -> DataFrame:
    """The rows as key, turn, role, text and a digest that tells texts apart."""
    rows = turns.select(F.col(key).alias("key"), F.col(turn).cast("long").alias("turn"),
                        F.coalesce(role, F.lit(" ")).alias("role"), F.coalesce(text, F.lit(" ")).alias("text"))
    return rows.withColumn("digest", F.sha2("text", 256))


def _in_order(*first: Column) -> list[Column]:
    return [F.col("key"), *first, F.col("turn").asc_nulls_first(), F.col("role"), F.col("digest")]


# ---- signatures -------------------------------------------------------------------------

def _sign(rows: Iterator[tuple]) -> Iterator[tuple]:
    """One row for each conversation: its signature, last turn first, and what is wrong with it."""
    for key, own in groupby(rows, key=itemgetter(0)):
        signature, before, first, last, distinct = bytearray(), "", None, None, 0
        blank = duplicate = truncated = illegal = 0
        for _, turn, role, is_blank, is_truncated, is_repeated in own:
            initial = role[:1]
            illegal += bool(signature) and before + initial not in FOLLOWS
            before = initial
            if turn is not None and turn != last:
                first, last, distinct = turn if first is None else first, turn, distinct + 1
            letter = initial if initial in ROLES else OTHER
            if is_blank or is_repeated:
                letter = MUST_DELETE
                blank, duplicate = blank + is_blank, duplicate + (not is_blank)
            elif is_truncated:
                letter, truncated = letter.upper(), truncated + 1
            signature += letter.encode()
        gaps = last - first + 1 - distinct if distinct else 0
        yield key, signature[::-1].decode(), gaps, blank, duplicate, truncated, illegal


def _signatures(turns: DataFrame, kind: str) -> DataFrame:
    core = F.rtrim("text", F.lit(SPACE))
    faults = turns.select("key", "turn", "role", "digest", (core == "").alias("blank"),
                          (~F.right(core, F.lit(1)).isin(*ENDINGS)).alias("truncated")).repartition("key")
    # The rows lie by conversation already, so the window only sorts them.
    place = Window.partitionBy("key", "role", "digest").orderBy(F.col("turn").asc_nulls_first())
    marked = faults.withColumn("repeated", F.row_number().over(place) > 1).sortWithinPartitions(*_in_order())
    return _stream(marked.select("key", "turn", "role", "blank", "truncated", "repeated"), _sign,
                   f"key {kind}, ending string, {SUMMARY}")


# ---- the automaton ----------------------------------------------------------------------

def _with_inserts(node: Node) -> Node:
    """Let a turn be inserted first wherever that is cheaper, or as cheap and sorts first."""
    changed = True
    while changed:
        changed = False
        for state, role in enumerate(NEEDED):
            then = ACCEPTS[state][role]
            better = (node[then][0] + INSERT, "I", then)
            if better < node[state]:
                node[state], changed = better, True
    return node


def _node(letter: str, after: Node) -> Node:
    """The node of a turn that comes before the one of ``after``."""
    role, late = letter.lower(), TRUNCATED * letter.isupper()
    node = []
    for state, accepts in enumerate(ACCEPTS):
        edits = [(after[state][0] + DELETE, "D", state)]
        if letter != MUST_DELETE:
            given = accepts[NEEDED[state]]
            edits.append((after[given][0] + REROLE + late, "R", given))
            if role in accepts:
                edits.append((after[accepts[role]][0] + late, "K", accepts[role]))
        node.append(min(edits))
    return _with_inserts(node)


def _solve(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Add each conversation's cost and edits. Rows are sorted by their signatures' ends."""
    end = _with_inserts([(0, "", state) if state in FINAL else UNREACHED for state in range(len(ACCEPTS))])
    path, known, edits = [end], "", ""
    for key, ending, *summary in rows:
        if ending != known or len(path) == 1:
            # Nodes of the turns at the end that this signature shares with the one before it.
            shared = next((n for n, (a, b) in enumerate(zip(ending, known)) if a != b), min(len(ending), len(known)))
            del path[shared + 1:]
            for letter in ending[shared:]:
                path.append(_node(letter, path[-1]))
            known, edits = ending, _edits(path)
        yield key, *summary, path[-1][0][0], edits


def _edits(path: list[Node]) -> str:
    """Initials of the cheapest edits, from the first turn on."""
    out, at, state = bytearray(), len(path) - 1, 0
    while (edit := path[at][state])[1]:
        out += edit[1].encode()
        state = edit[2]
        at -= edit[1] != "I"
    return out.decode()


def find_repairs(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text") -> DataFrame:
    """One row for each conversation: its faults, and the cost and initials of its cheapest repair.

    Columns: ``key``; ``gaps`` (missing turn numbers); ``blank``, ``duplicate``, ``truncated`` (turns, by
    their first fault); ``illegal`` (neighbours whose roles can't follow each other); ``cost``; ``audit``
    (an initial for each edit: Delete, Insert, Keep, Rerole).
    """
    kind = turns.schema[key].dataType.simpleString()
    signed = stored(_signatures(_turns(turns, key, turn, role, text), kind), "signatures")
    # Equal signatures may be many; the key lets them spread over several tasks.
    ranged = signed.repartitionByRange(F.substring("ending", 1, RANGE_KEY), "key").sortWithinPartitions("ending")
    return _stream(ranged, _solve, f"key {kind}, {SUMMARY}, cost long, audit string").withColumnRenamed("key", key)


# ---- repairs ----------------------------------------------------------------------------

def _apply(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Repaired turns. Each conversation's edits come before its turns."""
    for key, own in groupby(rows, key=itemgetter(0)):
        edits, state, position = iter(next(own)[2]), 0, 0
        for edit in edits:
            _, role, text = next(own) if edit != "I" else (key, "", "")
            if edit == "D":
                continue
            initial = role[:1] if edit == "K" else NEEDED[state]
            state = ACCEPTS[state][initial]
            yield key, position, role if edit == "K" else ROLES[initial], text, edit
            position += 1


def apply_repairs(turns: DataFrame, repairs: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role",
                  text: str = "text") -> DataFrame:
    """The turns after the edits that ``find_repairs`` found for the same rows.

    Columns: ``key``, ``position`` (from 0), ``role``, ``text``, ``edit``. The turns of a
    conversation lie together and in order.
    """
    kind = turns.schema[key].dataType.simpleString()
    edits = repairs.select(F.col(key).alias("key"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"),
                           F.col("audit").alias("text"), F.lit("").alias("digest"), F.lit(0).alias("kind"))
    rows = _turns(turns, key, turn, role, text).withColumn("kind", F.lit(1)).unionByName(edits)
    ordered = rows.repartition("key").sortWithinPartitions(*_in_order(F.col("kind"))).select("key", "role", "text")
    return _stream(ordered, _apply, f"key {kind}, position long, role string, text string, edit string"
                   ).withColumnRenamed("key", key)


def digest_conversations(repaired: DataFrame, key: str = "conv_id") -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, for turns that lie together and in order."""

    def digest(rows: Iterator[tuple]) -> Iterator[tuple]:
        for name, own in groupby(rows, key=itemgetter(0)):
            sha = hashlib.sha256()
            for n, (_, role, text) in enumerate(own):
                sha.update(f"{chr(10) * (n > 0)}{role}:{text}".encode())
            yield name, sha.hexdigest()

    kind = repaired.schema[key].dataType.simpleString()
    return _stream(repaired.select(key, "role", "text"), digest, f"key {kind}, repaired_sha256 string"
                   ).withColumnRenamed("key", key)
