"""Repair the structure of chat conversations with the fewest edits.

A sound conversation is empty, or an optional system turn followed by pairs of a
user and an assistant turn. Faulty turns are found first; then a dynamic program
over each conversation's turns picks the cheapest edits:

======= ==== ===============================================================
letter  cost edit
======= ==== ===============================================================
``K``   0    keep the turn
``R``   2    keep its text, but give it to the user or the assistant
``D``   3    delete it; blank and repeated turns must go
``I``   2    insert an empty user or assistant turn
======= ==== ===============================================================

A truncated turn that stays costs 1 more. The letters of all edits in order are
the conversation's audit. Partial audits share their beginnings in a tree, so the
program holds a few nodes for each turn, and of equally cheap audits the smallest wins.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcraft.llm.edit_paths import EditPaths

_SPACE = "\\u0020\\t\\n\\u000B\\f\\r"
_ORDER = ["conv_id", "turn", "role", "digest"]
_AUDIT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
#: Rows of one result batch.
_BATCH = 4096


def _prepared(turns: DataFrame) -> DataFrame:
    """The used columns, with what the audit needs to know of each text. Null roles and texts read as one space."""
    return (turns.select("conv_id", F.col("turn").cast("long"), F.coalesce("role", F.lit(" ")).alias("role"),
                         F.coalesce("text", F.lit(" ")).alias("text"))
            .withColumn("digest", F.unhex(F.md5(F.concat_ws(":", F.length("role"), "role", "text").cast("binary"))))
            .withColumn("last", F.expr(f"right(trim(TRAILING '{_SPACE}' FROM text), 1)")))


def _following(state: str) -> str:
    """The role that may come next; ``state`` is the initial of the last turn, or empty."""
    return "a" if state == "u" else "u"


def cheapest_edits(turns: Iterable[tuple[str, bool, bool]]) -> tuple[int, str]:
    """Cost and audit of one conversation, from each turn's role initial, whether it must go, and is truncated."""
    paths = EditPaths()
    states = {"": (0, 0)}

    def with_inserts() -> None:
        for role, before in (("u", ("", "s", "a")), ("a", ("u",))):
            offers = [(states[state][0] + 2, states[state][1], "I") for state in before if state in states]
            if offers:
                states[role] = paths.best([*offers, *((*states[state], "") for state in (role,) if state in states)])

    for initial, must_go, truncated in turns:
        with_inserts()
        offers = defaultdict(list)
        for state, (cost, node) in states.items():
            offers[state].append((cost + 3, node, "D"))
            if not must_go:
                role = _following(state)
                offers[role].append((cost + 2 + truncated, node, "R"))
                if initial == role or initial == "s" and not state:
                    offers[initial].append((cost + truncated, node, "K"))
        states = {state: paths.best(found) for state, found in offers.items()}
    with_inserts()
    cost, node = paths.best((*states[state], "") for state in ("", "a") if state in states)
    return cost, paths.text(node)


class _Audit:
    """Faults of one conversation, gathered turn by turn."""

    def __init__(self, conv_id: object) -> None:
        self.conv_id, self.turns, self.seen = conv_id, [], set()
        self.first = self.last = None
        self.distinct = self.blank = self.duplicate = self.truncated = self.illegal = 0

    def add(self, turn: int | None, role: str, digest: bytes, last: str) -> None:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.distinct = turn, self.distinct + 1
        blank = not last
        duplicate = not blank and digest in self.seen
        truncated = not blank and not duplicate and last not in ".!?"
        self.seen.add(digest)
        self.blank += blank
        self.duplicate += duplicate
        self.truncated += truncated
        initial = role[:1]
        self.illegal += bool(self.turns) and self.turns[-1][0] + initial not in ("su", "ua", "au")
        self.turns.append((initial, blank or duplicate, truncated))

    def row(self) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.distinct
        return (self.conv_id, gaps, self.blank, self.duplicate, self.truncated, self.illegal, *cheapest_edits(self.turns))


def _batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == _BATCH:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _arrow(frame: DataFrame, ddl: str) -> tuple[str, pa.Schema]:
    """A Spark schema text that begins with ``conv_id`` as in ``frame``, and its Arrow form."""
    kinds = {"long": pa.int64(), "string": pa.string(), "bigint": pa.int64(), "int": pa.int32()}
    ddl = f"conv_id {frame.schema['conv_id'].dataType.simpleString()}, {ddl}"
    return ddl, pa.schema([(name, kinds[kind]) for name, kind in (part.split() for part in ddl.split(", "))])


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def audit_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id``, the counts of each fault, and ``cost`` and ``audit`` of the cheapest repair.

    ``turns`` has ``conv_id, turn, role, text`` (other columns are ignored). A
    conversation's rows are taken by turn, rows without a turn first, rows of one
    turn by role and a digest of the text. A turn counts as the first of these that
    applies: ``blank``, ``duplicate`` (role and text came before), ``truncated``
    (does not end in ``.``, ``!`` or ``?``). ``gaps`` are missing turn numbers and
    ``illegal`` the neighbouring roles that do not follow each other. Null roles
    and texts read as one space, rows without ``conv_id`` form one conversation, and
    an empty table gives an empty result. Texts stay out of the shuffle, whatever their length.
    """
    ddl, schema = _arrow(turns, _AUDIT)

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[tuple]:
            held = None
            for conv_id, *turn in _rows(batches):
                if held is None or held.conv_id != conv_id:
                    if held:
                        yield held.row()
                    held = _Audit(conv_id)
                held.add(*turn)
            if held:
                yield held.row()

        return _batches(found(), schema)

    return (_prepared(turns).select(*_ORDER, "last").repartition("conv_id").sortWithinPartitions(*_ORDER)
            .mapInArrow(audit, ddl))


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """``conv_id, position, role, text`` after the edits of :func:`audit_conversations`, positions from 0.

    The rows of a conversation come together and in order, in one partition, so
    that what follows can stream over them; no task holds more than one audit and a batch of texts.
    """
    ddl, schema = _arrow(turns, "position long, role string, text string")

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[tuple]:
            audit, at, position, state = "", 0, 0, ""

            def inserted(conv_id: object) -> Iterator[tuple]:
                nonlocal at, position, state
                while audit[at:at + 1] == "I":
                    state = _following(state)
                    yield conv_id, position, _NAMES[state], ""
                    at, position = at + 1, position + 1

            for conv_id, given, role, text in _rows(batches):
                if given is not None:
                    audit, at, position, state = given, 0, 0, ""
                else:
                    edit, at = audit[at], at + 1
                    if edit != "D":
                        state = _following(state) if edit == "R" else role[:1]
                        yield conv_id, position, _NAMES[state] if edit == "R" else role, text
                        position += 1
                yield from inserted(conv_id)

        return _batches(found(), schema)

    nothing = F.lit(None)
    rows = (audits.select("conv_id", "audit", nothing.cast("string").alias("role"), nothing.cast("string").alias("text"),
                          nothing.cast("long").alias("turn"), nothing.cast("binary").alias("digest"))
            .unionByName(_prepared(turns).withColumn("audit", nothing.cast("string")).drop("last")))
    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *_ORDER[1:])
            .select("conv_id", "audit", "role", "text").mapInArrow(repair, ddl))


_NAMES = {"u": "user", "a": "assistant"}
