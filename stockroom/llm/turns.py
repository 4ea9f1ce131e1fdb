"""Conversation structure repair: the cheapest edits that give every conversation legal turns.

A conversation is legal if it is empty, or has pairs of a user's and an
assistant's turn, perhaps after one system turn. Turns can be kept, given
another role or deleted, and empty ones can be inserted, each at a price.

The rows are parsed from left to right with all stacks that the grammar allows
at once. Stacks with the same top have the same future, so of each top only the
cheapest stays, of equally cheap ones the one whose edits come first in the
alphabet. An edit is settled, and its turn passed on, as soon as all stacks
that are left share it.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterable, Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "KRDI"
#: Prices of edits; a turn that is kept or reroled although it breaks off costs more.
PRICES = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED = 1
#: At most an insertion and a deletion make up for standing at another top. A stack
#: that costs more than this above the cheapest can't win any more.
SLACK = PRICES[INSERT] + PRICES[DELETE]
#: The grammar as an automaton over initials of roles: from each stack top, what may follow.
#: A top is named for the last turn; a conversation may end at the start or after an assistant.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
ENDS = ("", "a")
ROLES = {"u": "user", "a": "assistant"}
_SPACES = " \t\n\v\f\r"


class RoleParser:
    """All cheapest stacks over the turns read so far."""

    def __init__(self) -> None:
        # top: (cost, edits, roles of the edits), without the settled ones
        self.tops: dict[str, tuple[int, str, str]] = {"": (0, "", "")}

    def _with_inserts(self) -> dict[str, tuple[int, str, str]]:
        tops = dict(self.tops)
        for _ in range(2):  # a third insert in a row could only follow a pair that nobody needs
            for top, (cost, edits, roles) in list(tops.items()):
                for role in NEXT[top]:
                    if role in ROLES:
                        _offer(tops, role, (cost + PRICES[INSERT], edits + INSERT, roles + role))
        return tops

    def read(self, role: str, unusable: bool, truncated: bool) -> None:
        """Take one more turn by its role's initial; an unusable one must be deleted."""
        tops: dict[str, tuple[int, str, str]] = {}
        extra = TRUNCATED * truncated
        for top, (cost, edits, roles) in self._with_inserts().items():
            _offer(tops, top, (cost + PRICES[DELETE], edits + DELETE, roles + "-"))
            if unusable:
                continue
            for new in NEXT[top]:
                if new == role:
                    _offer(tops, new, (cost + PRICES[KEEP] + extra, edits + KEEP, roles + new))
                elif new in ROLES:
                    _offer(tops, new, (cost + PRICES[REROLE] + extra, edits + REROLE, roles + new))
        least = min(tops.values())[0]
        self.tops = {top: stack for top, stack in tops.items() if stack[0] <= least + SLACK}

    def finish(self) -> None:
        """The conversation has ended: only the cheapest legal stack stays."""
        tops = self._with_inserts()
        self.tops = {"": min(tops[top] for top in ENDS if top in tops)}

    def settled(self) -> Iterator[tuple[str, str]]:
        """Edits, with the role each gives, that all stacks share and that were not returned before."""
        size = min(len(commonprefix([t[k] for t in self.tops.values()])) for k in (1, 2))
        if size:
            _, edits, roles = next(iter(self.tops.values()))
            self.tops = {top: (cost, e[size:], r[size:]) for top, (cost, e, r) in self.tops.items()}
            yield from zip(edits[:size], roles[:size])


def _offer(tops: dict[str, tuple[int, str, str]], top: str, stack: tuple[int, str, str]) -> None:
    if top not in tops or stack < tops[top]:
        tops[top] = stack


def _fault(role: str | None, text: str | None, seen: set[bytes]) -> str | None:
    """The first of a turn's faults. ``seen`` holds digests of the conversation's earlier turns."""
    said = (text or "").strip(_SPACES)
    digest = hashlib.blake2b(f"{len(role or '')} {role or ''}{text or ''}".encode("utf-8", "replace"), digest_size=16).digest()
    known = digest in seen
    seen.add(digest)
    return "blank" if not said else "duplicate" if known else "truncated" if said[-1] not in ".!?" else None


def _repaired(rows: Iterable[tuple]) -> Iterator[tuple]:
    """Output rows for ``(conv_id, turn, role, text)`` rows in order, conversation by conversation."""
    waiting: deque[tuple] = deque()
    parser, current, place = RoleParser(), None, 0

    def settle() -> Iterator[tuple]:
        nonlocal place
        for edit, to in parser.settled():
            conv = current[0]
            if edit == INSERT:
                row = (None, ROLES[to], "", None, False, False)
            else:
                row = waiting.popleft()
                if edit == REROLE:
                    row = (row[0], ROLES[to], *row[2:])
            cost = PRICES[edit] + TRUNCATED * (row[3] == "truncated" and edit != DELETE)
            yield (conv, place, edit, *row, cost)
            place += 1

    for conv, turn, role, text in rows:
        if current is None or conv != current[0]:
            if current is not None:
                parser.finish()
                yield from settle()
            parser, current, place = RoleParser(), (conv,), 0
            seen: set[bytes] = set()
            before, last_turn = None, None
        fault, initial = _fault(role, text, seen), (role or " ")[:1]
        illegal = before is not None and before + initial not in ("su", "ua", "au")
        waiting.append((turn, role, text, fault, turn is not None and turn != last_turn, illegal))
        before, last_turn = initial, turn
        parser.read(initial, fault in ("blank", "duplicate"), fault == "truncated")
        yield from settle()
    if current is not None:
        parser.finish()
        yield from settle()


def repair_turns(conversations: DataFrame) -> DataFrame:
    """Every row of ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``) with its edit.

    ``place`` numbers a conversation's rows, inserted ones included, from 0.
    ``edit`` is K (kept), R (given the role shown), D (deleted) or I (inserted,
    with an empty text). ``fault`` is blank, duplicate (role and text occur
    earlier in the conversation) or truncated (the text doesn't end in a full
    stop, exclamation or question mark); blank and duplicate turns are always
    deleted. ``new_turn`` marks the first row of each turn number, ``illegal``
    a role that can't follow the row before, and ``cost`` is the edit's price.
    Without the deleted rows, the result is legal.

    Rows are taken by turn, null first, then by role and text. A null text is
    blank, and a null or unknown role can't be kept. Rows without ``conv_id``
    form one conversation. Other columns are left out. An empty table gives an
    empty result. A conversation is read in order by one task, which holds 16
    bytes for each of its different turns and the few rows not yet settled.
    """
    columns = ["conv_id", "turn", "role", "text"]
    conv, turn = (conversations.schema[c].dataType.simpleString() for c in columns[:2])
    names = ["conv_id", "place", "edit", "turn", "role", "text", "fault", "new_turn", "illegal", "cost"]
    kinds = [conv, "long", "string", turn, "string", "string", "string", "boolean", "boolean", "int"]

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types: list[pa.DataType] = []

        def rows() -> Iterator[tuple]:
            for batch in batches:
                types[:] = batch.schema.types
                yield from zip(*(column.to_pylist() for column in batch.columns))

        def packed(part: list[tuple]) -> pa.RecordBatch:
            kind = [types[0], pa.int64(), pa.string(), types[1], *[pa.string()] * 3, pa.bool_(), pa.bool_(), pa.int32()]
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*part), kind)], names=names)

        part: list[tuple] = []
        for row in _repaired(rows()):
            part.append(row)
            if len(part) == 2000:
                yield packed(part)
                part = []
        if part:
            yield packed(part)

    return (conversations.select(columns).repartition("conv_id").sortWithinPartitions(columns)
            .mapInArrow(repair, ", ".join(f"{n} {k}" for n, k in zip(names, kinds))))


def repair_summary(repaired: DataFrame) -> DataFrame:
    """One row per conversation of :func:`repair_turns`: what was wrong, and the repair.

    ``gaps`` is the number of turn numbers missing between the first and the
    last; ``audit`` has the letter of each edit in order; ``repaired_sha256``
    is the digest of the repaired turns as ``role:text`` lines.
    """
    def number(condition: Column) -> Column:
        return F.count_if(condition).cast("long")

    turns = F.array_sort(F.collect_list(F.struct(
        "place", "edit", F.concat_ws(":", "role", "text").alias("line"))))
    return (repaired.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).cast("long").alias("gaps"),
        *(number(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")),
        number(F.col("illegal")).alias("illegal"), F.sum("cost").cast("long").alias("cost"), turns.alias("turns"))
        .select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost",
                F.array_join("turns.edit", "").alias("audit"),
                F.sha2(F.array_join(F.filter("turns", lambda t: t["edit"] != DELETE)["line"], "\n"), 256)
                .alias("repaired_sha256")))
