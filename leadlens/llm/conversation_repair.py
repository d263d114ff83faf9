"""Repairs the order of speakers in conversations at the lowest cost.

A sound conversation has an optional system turn and then pairs of a user's and
an assistant's turn.  It is the language of a grammar in Chomsky normal form:
a symbol ``<p q>`` stands for turns that lead from state ``p`` to state ``q``,
and it consists of ``<p r>`` and ``<r q>`` for any ``r``.  Turns may be kept,
given another role, deleted or inserted.  Each span of turns has a cell for each
symbol with the cheapest edits that make the span such a symbol; of equally
cheap ones, the cell holds the first in alphabetical order.  Insertions before,
between and after turns are closed over in the cells of single turns.  Cells of
neighbouring spans combine bottom-up, by doubling span length.  One division of
each span suffices, because a symbol can be divided at every turn.

A task reads conversations as a stream.  What all cheapest edits so far have in
common is settled and leaves memory, so a conversation may be of any length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import cache, lru_cache
from hashlib import sha256
from itertools import groupby
from operator import itemgetter
from os.path import commonprefix

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

KEEP, REROLE, DELETE, INSERT = "KRDI"
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
#: An unfinished text that stays costs this much more.
UNFINISHED = 3
#: State before a turn, the turn's initial, and the state after it.
MOVES = {("start", "s"): "system", ("start", "u"): "user", ("system", "u"): "user", ("user", "a"): "assistant",
         ("assistant", "u"): "user"}
ROLES = {"u": "user", "a": "assistant"}
_BLANK = " \t\n\v\f\r"

#: Cells of a span: for each pair of states, the cheapest edits between them.
Cells = dict[tuple[str, str], tuple[int, str]]

EDITS = ("conv_id long, edit string, cost int, fault string, turn long, old_role string, role string, text string")
REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired_sha256 string")


def _combine(left: Cells, right: Cells) -> Cells:
    found: Cells = {}
    for (p, r), (cost, edits) in left.items():
        for (s, q), (more, then) in right.items():
            if r == s and (p, q) not in found or r == s and (cost + more, edits + then) < found[p, q]:
                found[p, q] = cost + more, edits + then
    return found


@cache
def _insertions() -> Cells:
    """The cells of an empty span: any turns may be inserted."""
    closed: Cells = {(state, state): (0, "") for state in ("start", "system", "user", "assistant")}
    one = closed | {(p, q): (COST[INSERT], INSERT) for (p, initial), q in MOVES.items() if initial in ROLES}
    while (wider := _combine(closed, one)) != closed:
        closed = wider
    return closed


@cache
def _turn(kind: str) -> Cells:
    """The cells of one turn; ``kind`` is its role's initial, upper-case if unfinished, or ``-`` if it must go."""
    cells: Cells = {(state, state): (COST[DELETE], DELETE) for state, _ in _insertions()}
    more = UNFINISHED if kind.isupper() else 0
    for (p, initial), q in MOVES.items() if kind != "-" else ():
        options = [(COST[REROLE] + more, REROLE)] * (initial in ROLES) + [(more, KEEP)] * (initial == kind.lower())
        if options:
            cells[p, q] = min(options)
    return _combine(_combine(_insertions(), cells), _insertions())


@lru_cache(20_000)
def _short_span(kinds: str) -> Cells:
    return span_cells(kinds, 1)


def span_cells(kinds: str, width: int = 8) -> Cells:
    """The cells of a span of turns, from those of its parts of ``width`` turns up."""
    spans = [_turn(kind) for kind in kinds] if width == 1 else [
        _short_span(kinds[i:i + width]) for i in range(0, len(kinds), width)]
    while len(spans) > 1:
        spans = [_combine(*spans[i:i + 2]) if i + 1 < len(spans) else spans[i] for i in range(0, len(spans), 2)]
    return spans[0] if spans else _insertions()


class _Conversation:
    """One conversation as its turns come in; gives out each edit as soon as it is settled."""

    def __init__(self) -> None:
        self.seen: set[bytes] = set()
        self.waiting: list[tuple] = []
        self.state = "start"
        self.best: Cells = {("start", state): edits for (p, state), edits in _insertions().items() if p == "start"}

    def add(self, turns: list[tuple]) -> Iterator[tuple]:
        kinds = []
        for turn, role, text in turns:
            digest = xxhash.xxh3_128_digest(f"{role or ''}\0{text or ''}".encode("utf-8", "surrogatepass"))
            last = (text or "").rstrip(_BLANK)[-1:]
            fault = ("blank" if not last else "duplicate" if digest in self.seen else
                     "truncated" if last not in ".!?" else None)
            self.seen.add(digest)
            self.waiting.append((turn, role, text, fault))
            initial = role[:1] if role and role[0] in "sua" else "x"
            kinds.append("-" if fault in ("blank", "duplicate") else initial.upper() if fault else initial)
        self.best = _combine(self.best, span_cells("".join(kinds)))
        yield from self._settle(commonprefix([edits for _, edits in self.best.values()]))

    def close(self) -> Iterator[tuple]:
        ends = [edits for (_, state), edits in self.best.items() if state in ("start", "assistant")]
        yield from self._settle(min(ends)[1])

    def _settle(self, edits: str) -> Iterator[tuple]:
        self.best = {ends: (cost, rest[len(edits):]) for ends, (cost, rest) in self.best.items()}
        turns = iter(self.waiting)
        for edit in edits:
            turn, old_role, text, fault = (None, None, "", None) if edit == INSERT else next(turns)
            role = old_role
            if edit in (REROLE, INSERT):
                role = next(name for initial, name in ROLES.items() if (self.state, initial) in MOVES)
            if edit != DELETE:
                self.state = MOVES[self.state, role[0]]
            cost = COST[edit] + UNFINISHED * (fault == "truncated" and edit != DELETE)
            yield edit, cost, fault, turn, old_role, role, text
        self.waiting = list(turns)


def repair(turns: DataFrame) -> DataFrame:
    """The edits that repair each conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    One row for each turn and each insertion, in the order of the repaired
    conversation: ``edit`` (K keep, R other role, D delete, I insert), its
    ``cost``, the turn's first ``fault`` (blank, duplicate, truncated), ``turn``,
    ``old_role``, ``role`` and ``text``.  Rows without an edit D are the repaired
    conversation.  Blank turns and repeats of an earlier turn are always deleted.

    Turns are taken by ``turn``, those without a number first, then by role and
    text.  Rows without ``conv_id`` form one conversation.  A role that begins
    with no known initial, or none, must change.  Other columns are ignored.
    """
    ordered = turns.select("conv_id", "turn", "role", "text").repartition("conv_id").sortWithinPartitions(
        "conv_id", "turn", "role", "text")
    return ordered.mapInArrow(_edits, EDITS)


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    blocks = ((conv_id, [row[1:] for row in rows]) for batch in batches for conv_id, rows in groupby(
        zip(*(batch.column(name).to_pylist() for name in ("conv_id", "turn", "role", "text"))), key=itemgetter(0)))

    def edits() -> Iterator[tuple]:
        for conv_id, parts in groupby(blocks, key=itemgetter(0)):
            conversation = _Conversation()
            for _, rows in parts:
                yield from ((conv_id, *edit) for edit in conversation.add(rows))
            yield from ((conv_id, *edit) for edit in conversation.close())

    yield from _in_batches(edits(), EDITS)


def _in_batches(rows: Iterator[tuple], columns: str, size: int = 5000) -> Iterator[pa.RecordBatch]:
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (column.split() for column in columns.split(", "))])
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(*column) for column in zip(zip(*held), schema.types)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(*column) for column in zip(zip(*held), schema.types)], schema=schema)


def repair_report(edits: DataFrame) -> DataFrame:
    """One row for each conversation that ``repair`` returned, read from it as it comes, without another shuffle.

    ``gaps`` counts missing turn numbers, ``illegal`` the neighbouring turns whose roles cannot follow each other,
    ``blank``, ``duplicate`` and ``truncated`` the faults, all before the repair.  ``audit`` has the edits' initials and
    ``repaired_sha256`` the checksum of the repaired ``role:text`` lines.
    """
    return edits.mapInArrow(_reports, REPORT)


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    yield from _in_batches((_report(conv_id, own) for conv_id, own in groupby(rows, key=itemgetter(0))), REPORT)


def _report(conv_id: int | None, edits: Iterator[tuple]) -> tuple:
    faults: Counter = Counter()
    audit, digest, begun = [], sha256(), False
    total = illegal = numbers = 0
    first = last = before = None
    for _, edit, cost, fault, turn, old_role, role, text in edits:
        audit.append(edit)
        total += cost
        faults[fault] += 1
        if edit != INSERT:
            initial = (old_role or "")[:1]
            illegal += before is not None and before + initial not in ("su", "ua", "au")
            before = initial
            if turn is not None and turn != last:
                first, last, numbers = turn if first is None else first, turn, numbers + 1
        if edit != DELETE:
            digest.update(f"{chr(10) * begun}{role}:{text}".encode("utf-8", "surrogatepass"))
            begun = True
    gaps = last - first + 1 - numbers if numbers else 0
    return (conv_id, gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, total, "".join(audit),
            digest.hexdigest())
