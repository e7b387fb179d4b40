"""The trie of conversation prefixes against a plain dictionary of prefixes; all turns are made up for the test."""

import hashlib
import random
import zlib

import pytest

from sentiloom.llm.prefix_trie import numbered_turns, prefix_trie, turns_of, with_shared_heads

SCHEMA = "conv_id long, turn int, role string, text string, depth string, size string"


def rebuilt(rows):
    turns = {}
    for conv, turn, role, text in rows:
        if conv is not None:
            turns.setdefault(conv, []).append(((turn is not None, turn or 0), role or "", text or ""))
    turns = {c: [t[1:] for t in sorted(ts)] for c, ts in turns.items()}
    heads = {c: zlib.crc32(str(c).encode()) % 6 for c in turns}
    return {c: turns.get(c - c % 100, [])[:heads[c]] + ts[heads[c]:] for c, ts in turns.items()}


def plain_trie(convs):
    members = {}
    for c, ts in convs.items():
        for d in range(len(ts) + 1):
            members.setdefault(tuple(ts[:d]), []).append(c)
    out = set()
    for path, ids in members.items():
        below = [p for p in members if p[:len(path)] == path]
        childless = [p for p in below if not any(q[:-1] == p for q in members if q)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p)
        ends = ",".join(map(str, sorted(c for c in ids if len(convs[c]) == len(path))))
        out.add((min(ids), len(path), min(members[path[:-1]]) if path else None, len(ids),
                 sum(1 for q in members if q and q[:-1] == path), len(childless), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


def conversations():
    pick, rows = random.Random(5), [(None, 1, "user", "of nobody"), (701, None, None, None), (9000, 3, "user", "alone")]
    for c in [*range(12), *range(200, 215), 305, 999_999]:
        for turn in range(pick.randint(0, 9)):
            rows.append((c, turn, pick.choice(["user", "assistant"]), pick.choice(["yes", "no", "", "é"]) if turn < 2 else f"{pick.randint(0, 2)}"))
    return [*rows, *rows[5:9], (3, None, "user", "first"), (3, 1, None, "tie"), *((204, n, "user", "on and on") for n in range(60))]


@pytest.mark.parametrize("block_turns, shard_turns", [(4096, 200_000), (4, 20)])
def test_trie_equals_plain_dictionary(spark, block_turns, shard_turns):
    rows = conversations()
    turns = turns_of(spark.createDataFrame([(*r, "d", "s") for r in rows], SCHEMA))
    nodes = prefix_trie(with_shared_heads(turns), turns.select("conv_id").distinct(), block_turns, shard_turns)
    assert sorted(map(tuple, nodes.collect()), key=str) == sorted(plain_trie(rebuilt(rows)), key=str)


def test_one_conversation_over_many_partitions(spark):
    rows = spark.range(3000).selectExpr("7L as conv_id", "id as turn", "hash(id) * 1L as t1", "hash(id, 1) * 1L as t2", "1L as size")
    found = {r.depth: r for r in numbered_turns(rows, ["conv_id", "turn"], ["conv_id", "turn"]).collect()}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spread = {r.depth: r for r in numbered_turns(rows, ["conv_id", "turn"], ["conv_id", "turn"]).collect()}
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert set(found) == set(range(1, 3001)) and found == spread
    assert all((found[d].p1, found[d].p2) == (found[d - 1].d1, found[d - 1].d2) for d in range(2, 3001))


def test_no_conversations(spark):
    turns = turns_of(spark.createDataFrame([], SCHEMA))
    assert prefix_trie(with_shared_heads(turns), turns.select("conv_id").distinct()).collect() == []
