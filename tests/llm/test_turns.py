"""Conversation repair against a search through all edits, cheapest first."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from stockroom.llm.turns import RoleParser, repair_summary, repair_turns

SCHEMA = "conv_id long, turn int, role string, text string, edit int"


def cheapest(turns: list[tuple[str, bool, bool]]) -> tuple[int, str, str]:
    """(cost, edits, roles) for (role initial, must go, truncated); no stacks are merged."""
    heap = [(0, "", 0, "")]
    while True:
        cost, edits, at, roles = heapq.heappop(heap)
        if not re.fullmatch("s?(ua)*u?", roles):
            continue
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits, roles
        for role in "ua":
            heapq.heappush(heap, (cost + 2, edits + "I", at, roles + role))
        if at < len(turns):
            role, unusable, truncated = turns[at]
            heapq.heappush(heap, (cost + 3, edits + "D", at + 1, roles))
            if not unusable:
                heapq.heappush(heap, (cost + truncated, edits + "K", at + 1, roles + role))
                for new in "ua":
                    heapq.heappush(heap, (cost + 2 + truncated, edits + "R", at + 1, roles + new))


def test_parser_finds_the_first_of_the_cheapest_repairs():
    rng = random.Random(3)
    for _ in range(400):
        turns = [(rng.choice("suasuax"), rng.random() < .2, rng.random() < .3) for _ in range(rng.randrange(6))]
        parser, settled = RoleParser(), []
        for turn in turns:
            parser.read(*turn)
            settled += parser.settled()
        parser.finish()
        cost = min(parser.tops.values())[0]
        settled += parser.settled()
        assert (cost, "".join(e for e, _ in settled), "".join(r for _, r in settled if r != "-")) == cheapest(turns)


def test_long_conversations_settle_on_the_way():
    parser = RoleParser()
    for k in range(10_000):
        parser.read("uuaas"[k % 5], k % 7 == 0, k % 3 == 0)
        list(parser.settled())
        assert max(len(edits) for _, edits, _ in parser.tops.values()) < 100


def test_summary_of_odd_conversations(spark):
    # Made-up turns: faults of each kind, null and unknown roles, null turns and a null id.
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"), (1, 1, "assistant", "Hello!"), (1, 5, "user", "Well"),
            (2, None, None, "What?"), (2, None, "assistant", None), (2, 3, "tool", "x."),
            (None, 7, "system", "Be brief."), (3, 2, "user", " \t"), (4, 1, "user", "a."), (4, 2, "user", "b.")]
    frame = spark.createDataFrame([(*r, 1) for r in rows], SCHEMA)
    repaired = repair_turns(frame)
    found = {r["conv_id"]: tuple(r)[1:] for r in repair_summary(repaired).collect()}

    def digest(*lines: str) -> str:
        return hashlib.sha256("\n".join(lines).encode()).hexdigest()

    assert found == {
        1: (3, 0, 1, 1, 1, 6, "KKDD", digest("user:Hi.", "assistant:Hello!")),
        2: (0, 1, 0, 0, 2, 7, "RDR", digest("user:What?", "assistant:x.")),
        None: (0, 0, 0, 0, 0, 3, "D", digest()),
        3: (0, 1, 0, 0, 0, 3, "D", digest()),
        4: (0, 0, 0, 0, 1, 2, "KR", digest("user:a.", "assistant:b."))}
    assert repair_summary(repair_turns(frame.where("false"))).count() == 0


def test_every_conversation_becomes_legal(spark, odd):
    table = spark.read.parquet(f"{odd}/conversations.parquet")
    repaired = repair_turns(table).collect()
    assert len([r for r in repaired if r["edit"] != "I"]) == table.count()
    roles: dict = {}
    for r in sorted(repaired, key=lambda r: r["place"]):
        if r["edit"] != "D":
            roles[r["conv_id"]] = roles.get(r["conv_id"], "") + r["role"][0]
    assert roles and all(re.fullmatch("s?(ua)+", r) for r in roles.values())
