"""Repairing the structure of conversations with as few edits as possible.

A sound conversation may begin with a system turn; then user and assistant alternate, and the assistant has
the last word. Each turn is kept, given another role or deleted, and empty turns may be inserted. The
cheapest edits are found by a Viterbi search that streams over the turns. Its survivors, one per role that
the repaired conversation may end in so far, are leaves of a tree of edits that counts what refers to each
edit. Edits that all survivors share are final and leave at once, so only the undecided ones are held.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
#: Added for a truncated turn that stays.
TRUNCATED_COST = 5
SPACE = " \t\n\v\f\r"

# What a repaired conversation ends in so far. After each state, only these roles may follow.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
_NEXT = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_NAMES = {USER: "user", ASSISTANT: "assistant"}
_INITIALS = {USER: "u", ASSISTANT: "a"}


class Edit:
    """An edit after ``parent``; ``holders`` counts the survivors and later edits that refer to it."""

    __slots__ = ("parent", "kind", "row", "role", "depth", "holders", "children")

    def __init__(self, parent: Edit | None, kind: str, row: tuple | None, role: str | None) -> None:
        self.parent, self.kind, self.row, self.role = parent, kind, row, role
        self.depth = parent.depth + 1 if parent else 0
        self.holders, self.children = 0, []
        if parent:
            parent.holders += 1
            parent.children.append(self)

    def release(self) -> None:
        """Give up a reference; an edit without any leaves the tree, and perhaps those before it."""
        edit = self
        edit.holders -= 1
        while edit.holders == 0 and edit.parent:
            parent = edit.parent
            parent.children.remove(edit)
            parent.holders -= 1
            edit = parent


def comes_first(one: Edit, other: Edit) -> bool:
    """Whether the initials of the edits up to ``one`` sort before those up to ``other``.

    Compares everything after the last edit that both have in common.
    """
    ends: tuple[list[str], list[str]] = ([], [])
    while one is not other:
        if one.depth >= other.depth:
            ends[0].append(one.kind)
            one = one.parent
        else:
            ends[1].append(other.kind)
            other = other.parent
    return ends[0][::-1] < ends[1][::-1]


class Repair:
    """The search over one conversation: turns go in one by one, and final edits come out."""

    def __init__(self) -> None:
        self.root = Edit(None, "", None, None)
        self.root.holders += 1
        self.survivors: dict[int, tuple[int, Edit]] = {NOTHING: (0, self.root)}
        self._insert()

    def _offer(self, into: dict[int, tuple[int, Edit]], state: int, cost: int, parent: Edit, kind: str, row: tuple | None, role: str | None) -> None:
        """Let an edit end in ``state`` if it is cheaper than the one there, or as cheap and sorts before it."""
        held = into.get(state)
        if held and held[0] < cost:
            return
        edit = Edit(parent, kind, row, role)
        edit.holders += 1
        if held:
            if held[0] == cost and not comes_first(edit, held[1]):
                edit.release()
                return
            held[1].release()
        into[state] = cost, edit

    def _insert(self) -> None:
        """Reach more states by inserting one turn, or two."""
        for _ in range(2):
            for state in list(self.survivors):
                (cost, edit), following = self.survivors[state], _NEXT[state]
                self._offer(self.survivors, following, cost + COSTS[INSERT], edit, INSERT, None, _NAMES[following])

    def add(self, row: tuple, role: str, *, delete: bool, truncated: bool) -> None:
        """Search on with the next turn. ``row`` comes back with its edit; ``delete`` forbids to keep it."""
        before, self.survivors = self.survivors, {}
        extra = TRUNCATED_COST * truncated
        for state, (cost, edit) in before.items():
            self._offer(self.survivors, state, cost + COSTS[DELETE], edit, DELETE, row, role)
            if delete:
                continue
            following = _NEXT[state]
            if role[:1] == _INITIALS[following]:
                self._offer(self.survivors, following, cost + extra, edit, KEEP, row, role)
            else:
                self._offer(self.survivors, following, cost + COSTS[REROLE] + extra, edit, REROLE, row, _NAMES[following])
                if state == NOTHING and role[:1] == "s":
                    self._offer(self.survivors, SYSTEM, cost + extra, edit, KEEP, row, role)
        for _, edit in before.values():
            edit.release()
        self._insert()
        # whatever follows an empty beginning can follow an assistant's turn, for 2 more if it is a system turn
        best = self.survivors[ASSISTANT][0]
        for state, lead in ((NOTHING, COSTS[DELETE]), (SYSTEM, 0)):
            if state in self.survivors and self.survivors[state][0] > best + lead:
                self.survivors.pop(state)[1].release()

    def final_edits(self) -> Iterator[Edit]:
        """The next edits that all survivors share; each comes once."""
        while self.root.holders == 1 and self.root.children:
            self.root = self.root.children[0]
            self.root.parent = None
            yield self.root

    def finish(self) -> Iterator[Edit]:
        """The remaining edits of the cheapest repair, those whose initials sort first among equals."""
        ends = [self.survivors.pop(state) for state in (NOTHING, ASSISTANT) if state in self.survivors]
        best = ends[0]
        for end in ends[1:]:
            if end[0] < best[0] or end[0] == best[0] and comes_first(end[1], best[1]):
                best = end
        path, edit = [], best[1]
        while edit is not self.root:
            path.append(edit)
            edit = edit.parent
        return reversed(path)


EDITS = "turn long, edit string, fault string, found_role string, role string, text string"


def repair_conversations(turns: DataFrame, *, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The edits that repair each conversation, in order: one row for each turn and each insertion.

    Columns: the conversation, ``turn``, ``edit`` (K keep, R another role, D delete, I insert), ``fault``,
    ``found_role`` (null for insertions), ``role`` after the edit and ``text``. The repaired conversation is
    what isn't deleted. Faults: 'blank' texts and 'duplicate' turns (role and text as in an earlier one)
    must go; 'truncated' ones don't end in a full stop, exclamation or question mark. A turn has the first
    of these faults that fits.

    Turns are taken in order of ``turn``, nulls first, then of role and text. Null roles and texts count as
    empty, a null conversation is one of its own, and other columns are ignored. The rows of a conversation
    stay together and in order. One task streams over them and holds only the undecided ones.
    """
    rows = turns.select(F.col(conversation).alias("conversation"), F.col(turn).cast("long").alias("turn"),
                        *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((role, "role"), (text, "text"))))
    copies = Window.partitionBy("conversation", "role", "text").orderBy(F.asc_nulls_first("turn"))
    marked = rows.repartition("conversation").withColumn("copy", F.row_number().over(copies))
    ordered = marked.sortWithinPartitions("conversation", F.asc_nulls_first("turn"), "role", "text", "copy")
    names = [conversation, *(column.split()[0] for column in EDITS.split(", "))]

    def repair(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search, current, ready = None, None, []

        def leave(edits: Iterable[Edit]) -> None:
            for edit in edits:
                number, fault, found, body = edit.row or (None, None, None, "")
                ready.append((current, number, edit.kind, fault, found, edit.role, body))

        def packed() -> pa.RecordBatch:
            columns = list(zip(*ready)) or [()] * len(names)
            ready.clear()
            return pa.RecordBatch.from_arrays([pa.array(values, field.type) for values, field in zip(columns, schema)], schema=schema)

        schema = None
        for batch in batches:
            schema = schema or pa.schema([(names[0], batch.schema.field(0).type), (names[1], pa.int64()), *((name, pa.string()) for name in names[2:])])
            for owner, number, found, body, copy in zip(*(column.to_pylist() for column in batch.columns)):
                if search is None or owner != current:
                    if search:
                        leave(search.finish())
                    search, current = Repair(), owner
                end = body.rstrip(SPACE)[-1:]
                fault = "blank" if not end else "duplicate" if copy > 1 else None if end in ".!?" else "truncated"
                search.add((number, fault, found, body), found, delete=fault in ("blank", "duplicate"), truncated=fault == "truncated")
                leave(search.final_edits())
                if len(ready) >= 5000:
                    yield packed()
        if search:
            leave(search.finish())
            yield packed()

    return ordered.mapInArrow(repair, f"`{conversation}` {rows.schema['conversation'].dataType.simpleString()}, {EDITS}")


REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def repair_report(turns: DataFrame, *, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: its faults and what ``repair_conversations`` does to it.

    ``gaps`` counts the numbers missing between the first turn and the last; ``blank``, ``duplicate`` and
    ``truncated`` the turns with each fault; ``illegal`` the neighbours whose roles may not follow each
    other, all before the repair. ``cost`` is that of the edits and ``audit`` their initials in order.
    ``repaired_sha256`` is the hash of the repaired turns, written as role:text on lines of their own.
    """
    edits = repair_conversations(turns, conversation=conversation, turn=turn, role=role, text=text)
    names = [conversation, *(column.split()[0] for column in REPORT.split(", "))]

    class Digest:
        def __init__(self, owner: object) -> None:
            self.owner, self.counts, self.cost, self.audit = owner, dict.fromkeys(names[2:6], 0), 0, []
            self.first = self.last = self.before = None
            self.numbers, self.sha, self.separator = 0, hashlib.sha256(), b""

        def add(self, number: int | None, edit: str, fault: str | None, found: str | None, new: str, body: str) -> None:
            self.audit.append(edit)
            self.cost += COSTS[edit] + TRUNCATED_COST * (fault == "truncated" and edit != DELETE)
            if edit != DELETE:
                self.sha.update(self.separator + f"{new}:{body}".encode())
                self.separator = b"\n"
            if edit == INSERT:
                return
            if fault:
                self.counts[fault] += 1
            if self.before is not None and self.before[:1] + found[:1] not in ("su", "ua", "au"):
                self.counts["illegal"] += 1
            self.before = found
            if number is not None and number != self.last:  # turns come in order
                self.first, self.last, self.numbers = number if self.first is None else self.first, number, self.numbers + 1

        def row(self) -> tuple:
            gaps = 0 if self.first is None else self.last - self.first + 1 - self.numbers
            return self.owner, gaps, *self.counts.values(), self.cost, "".join(self.audit), self.sha.hexdigest()

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in chain(batches, [None]):
            done = []
            for owner, *edit in zip(*(column.to_pylist() for column in batch.columns)) if batch else ():
                if current is None or owner != current.owner:
                    done += [current] if current else []
                    current = Digest(owner)
                current.add(*edit)
            if batch:
                key = batch.schema.field(0).type
            elif current:
                done = [current]
            if done:
                columns = zip(*(report.row() for report in done))
                kinds = [key, *[pa.int64()] * 6, pa.string(), pa.string()]
                yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(columns, kinds)], names)

    return edits.mapInArrow(digest, f"`{conversation}` {edits.schema[conversation].dataType.simpleString()}, {REPORT}")
