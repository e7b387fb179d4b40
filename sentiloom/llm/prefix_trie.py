"""A trie of conversation prefixes with counts per node, built in shards of flat arrays.

Conversations that begin with the same turns share work when their prefixes are cached.  Each
distinct sequence of first turns is a node; the empty sequence is the root.

1. Turns are sorted by conversation across the cluster.  One pass numbers them and gives every
   prefix a running digest; what a conversation brings along from earlier partitions is one
   small row per partition.
2. Grouping by digest makes the table of nodes.  A node belongs to its smallest member.
3. For sums over subtrees, conversations are dealt into shards.  A shard numbers the distinct
   digests on its members' paths without gaps (their rank is a minimal perfect hash, and a second
   digest verifies each slot), scatters the values of the nodes that its members own into flat
   arrays, and adds them up through the parents' slots, deepest first.  Every node has one
   owner, so the sums of all shards add up to the whole, however many conversations share a prefix.

Paths are cut into blocks of ``BLOCK_TURNS`` turns, so not even a single endless conversation has to
fit into one shard: what lies below a block is added at its last turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentiloom.llm.common import stored

#: Turns of one path that a shard holds, and about how many turns a shard gets in all.
BLOCK_TURNS, SHARD_TURNS = 4096, 200_000
#: Conversation ids that are joined to one piece of text before hashing.
CHUNK_IDS = 4096
#: Odd factors of the two running digests.
FACTORS = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
NODE = ["depth", "d1", "d2"]


def _powers(factor: int, n: int) -> np.ndarray:
    out = np.full(n + 1, factor, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _running(turns: np.ndarray, begins: np.ndarray, rank: np.ndarray, factor: int) -> np.ndarray:
    """For each turn t[k] of a conversation, t[0] f^k + t[1] f^(k-1) + ... + t[k], modulo 2^64."""
    n = len(turns)
    up, down = _powers(factor, n), _powers(pow(factor, -1, 1 << 64), n)
    sums = np.append(np.uint64(0), np.cumsum(turns * down[rank], dtype=np.uint64))
    return up[rank] * (sums[1:] - sums[begins])


def numbered_turns(turns: DataFrame, order: list[Column], ranges: list[Column]) -> DataFrame:
    """Number the turns of each conversation from 1 (``depth``) and digest every prefix (``d1``, ``d2``).

    ``turns`` has conv_id, t1 and t2 (hashes of the turn) and size.  ``p1`` and ``p2`` are the digests of the prefix before.
    ``ranges`` deal the rows over the partitions and must not contradict ``order``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, last, seen, before = TaskContext.get().partitionId(), None, 0, [np.uint64(0)] * 2
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            conv = batch.column("conv_id").to_numpy()
            new = np.append(last is None or conv[0] != last, conv[1:] != conv[:-1])
            begins = np.maximum.accumulate(np.where(new, np.arange(n), 0))
            rank = np.arange(n) - begins
            carried = (np.cumsum(new) == 0)  # rows that go on with the conversation of the batch before
            columns = []
            for k, factor in enumerate(FACTORS):
                t = batch.column(f"t{k + 1}").to_numpy().view(np.uint64)
                powers = _powers(factor, n)
                d = _running(t, begins, rank, factor) + np.where(carried, before[k] * powers[np.minimum(rank + 1, n)], np.uint64(0))
                p = np.append(before[k], d[:-1])
                columns += [d, np.where(new, np.uint64(0), p)]
                before[k] = d[-1]
            depth = rank + 1 + np.where(carried, seen, 0)
            last, seen = conv[-1], int(depth[-1])
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array(np.full(n, part)), pa.array(depth), batch.column("size"), batch.column("t1"), batch.column("t2"),
                 *(pa.array(c.view(np.int64)) for c in columns)], names=["conv_id", "part", "depth", "size", "t1", "t2", "d1", "p1", "d2", "p2"])

    rows = stored(turns.repartitionByRange(*ranges).sortWithinPartitions(*order).mapInArrow(
        run, "conv_id long, part long, depth long, size long, t1 long, t2 long, d1 long, p1 long, d2 long, p2 long"), "turns")

    # A conversation that goes on in a later partition starts there with what the earlier ones held.
    edges = rows.groupBy("part").agg(F.min("conv_id").alias("first"), F.max_by(F.struct("conv_id", "depth", "d1", "d2"), F.struct("conv_id", "depth")).alias("last"))
    tails = [(r.part, r.first, *r.last) for r in edges.orderBy("part").collect()]  # one row per partition
    carries, open_tail = [], None
    for part, first, conv, depth, d1, d2 in tails:
        base = open_tail[1:] if open_tail and open_tail[0] == first else (0, 0, 0)
        if base[0]:
            carries.append((part, first, *base))
        d = (depth, d1, d2) if conv != first else (depth + base[0], *(
            _signed(x + b * pow(f, depth, 1 << 64)) for x, b, f in zip((d1, d2), base[1:], FACTORS)))
        open_tail = (conv, *d)
    return _with_carries(rows, carries)


def _signed(x: int) -> int:
    x &= (1 << 64) - 1
    return x - (1 << 64) if x >> 63 else x


def _with_carries(rows: DataFrame, carries: list[tuple]) -> DataFrame:
    plain = rows.drop("part")
    if not carries:
        return plain
    bases, names, schema = {(part, conv): base for part, conv, *base in carries}, plain.columns, plain.schema

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = {c: batch.column(c).to_numpy().copy() for c in batch.schema.names}
            for part in np.unique(table["part"]):
                for (_, conv), (seen, *digests) in ((k, b) for k, b in bases.items() if k[0] == part):
                    at = np.flatnonzero((table["part"] == part) & (table["conv_id"] == conv))
                    for k, (factor, base) in enumerate(zip(FACTORS, digests), 1):
                        # The prefix before is one turn shorter.
                        powers = np.array([pow(factor, int(e), 1 << 64) for e in table["depth"][at]], np.uint64)
                        inverse = np.uint64(pow(factor, -1, 1 << 64))
                        grown = np.uint64(base % (1 << 64)) * powers
                        table[f"d{k}"][at] = (table[f"d{k}"][at].view(np.uint64) + grown).view(np.int64)
                        table[f"p{k}"][at] = (table[f"p{k}"][at].view(np.uint64) + grown * inverse).view(np.int64)
                    table["depth"][at] += seen
            yield pa.RecordBatch.from_arrays([pa.array(table[c]) for c in names], names=names)

    return rows.mapInArrow(add, schema)


def subtree_sums(depth: np.ndarray, own: tuple[np.ndarray, np.ndarray], parent: tuple[np.ndarray, np.ndarray],
                 values: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray]]:
    """First row of each distinct node, and the nodes' values summed over all nodes below them."""
    salt = 0
    while True:  # a digest's rank among the distinct ones is its slot; the second digest must agree in every row
        mixed, above = (d[0] + np.uint64(salt) * d[1] for d in (own, parent))
        keys, first, slot = np.unique(mixed, return_index=True, return_inverse=True)
        if (own[1][first][slot] == own[1]).all() and (own[0][first][slot] == own[0]).all():
            break
        salt += 2 * salt + 1
    up = np.minimum(np.searchsorted(keys, above[first]), len(keys) - 1)
    level = depth[first]
    has = (keys[up] == above[first]) & (own[1][first][up] == parent[1][first]) & (level[up] == level - 1)
    sums = []
    for v in values:
        total = np.zeros(len(keys), np.int64)
        np.add.at(total, slot, v)
        sums.append(total)
    by_level = np.argsort(level, kind="stable")[::-1]
    for nodes in np.split(by_level, np.flatnonzero(np.diff(level[by_level])) + 1):
        nodes = nodes[has[nodes]]
        for total in sums:
            np.add.at(total, up[nodes], total[nodes])
    return first, sums


def prefix_trie(paths: DataFrame, conversations: DataFrame, block_turns: int = BLOCK_TURNS,
                shard_turns: int = SHARD_TURNS) -> DataFrame:
    """The nodes of the trie over ``paths``, as :func:`numbered_turns` returns them.

    ``conversations`` lists every conv_id, also those without turns, which end at the root.
    One row per node: conv_id (smallest member), depth, parent_conv_id, n_convs, n_children, n_leaves,
    saved_tokens and ends_sha256 (hash of the ids of the conversations that end there).
    """
    paths = paths.select("conv_id", "depth", "size", "d1", "d2", "p1", "p2").unionByName(
        conversations.select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("size"),
                             *(F.lit(0).cast("long").alias(c) for c in ("d1", "d2", "p1", "p2"))))
    nodes = stored(paths.groupBy(*NODE).agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("owner"), F.min("size").alias("size"),
                                            F.min("p1").alias("p1"), F.min("p2").alias("p2")), "nodes")
    above = [(F.col("depth") - 1).alias("depth"), F.col("p1").alias("d1"), F.col("p2").alias("d2")]
    children = nodes.where("depth > 0").groupBy(*above).agg(F.count("*").alias("n_children"))
    nodes = stored(nodes.join(children, NODE, "left").fillna(0, ["n_children"]), "nodes-with-children")

    # What each owner's nodes add, and at the last turn of each block what its later blocks hold.
    block = F.floor(F.col("depth") / block_turns)
    added = nodes.select(F.col("owner").alias("conv_id"), "depth", (F.col("n_children") == 0).cast("long").alias("leaves"),
                         ((F.col("n_convs") - 1) * F.col("size")).alias("saved"))
    blocks = added.groupBy("conv_id", block.alias("block")).agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    later = Window.partitionBy("conv_id").orderBy(F.desc("block"))
    carried = blocks.select("conv_id", (F.col("block") * block_turns - 1).alias("depth"),
                            F.sum("leaves").over(later).alias("leaves"), F.sum("saved").over(later).alias("saved")).where("depth >= 0")
    added = added.unionByName(carried).groupBy("conv_id", "depth").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))

    def accumulate(pdf: pd.DataFrame) -> pd.DataFrame:
        owners = pdf["conv_id"][pdf["leaves"].notna()].unique()
        pdf = pdf[pdf["conv_id"].isin(owners)]
        get = lambda c: pdf[c].to_numpy().view(np.uint64)
        if not len(pdf):
            return pd.DataFrame({c: np.zeros(0, np.int64) for c in (*NODE, "leaves", "saved")})
        first, (leaves, saved) = subtree_sums(pdf["depth"].to_numpy(), (get("d1"), get("d2")), (get("p1"), get("p2")),
                                              [pdf[c].fillna(0).to_numpy(np.int64) for c in ("leaves", "saved")])
        return pdf.iloc[first][NODE].assign(leaves=leaves, saved=saved)

    shards = max(1, paths.count() // shard_turns)
    dealt = (paths.join(added, ["conv_id", "depth"], "left").withColumn("block", block)
             .withColumn("shard", F.pmod(F.xxhash64("conv_id", "block"), F.lit(shards))))
    sums = (dealt.groupBy("block", "shard").applyInPandas(accumulate, "depth long, d1 long, d2 long, leaves long, saved long")
            .groupBy(*NODE).agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens")))

    parents = nodes.select(*(F.col(c).alias(f"of_{c}") for c in NODE), F.col("owner").alias("parent_conv_id"))
    found = nodes.join(sums, NODE).join(_end_hashes(paths), NODE, "left").join(
        parents, (F.col("depth") - 1 == F.col("of_depth")) & (F.col("p1") == F.col("of_d1")) & (F.col("p2") == F.col("of_d2")), "left")
    return found.select(F.col("owner").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


def _end_hashes(paths: DataFrame) -> DataFrame:
    """For each node where conversations end, the hash of their ids in ascending order, joined by commas.

    Ids are first joined in pieces of at most ``CHUNK_IDS``; a node's pieces then pass through
    one running hash, so a node where very many end never lies in memory as a whole.
    """
    ends = paths.groupBy("conv_id").agg(F.max(F.struct(*NODE)).alias("end")).select("conv_id", "end.*")
    pieces = (ends.groupBy(*NODE, F.floor(F.col("conv_id") / CHUNK_IDS).alias("piece"))
              .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, running = None, None

        def table(found: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{**dict(zip(NODE, n)), "ends_sha256": h} for n, h in found],
                                              pa.schema([*((c, pa.int64()) for c in NODE), ("ends_sha256", pa.string())]))

        for batch in batches:
            found = []
            for *this, ids in zip(*(batch.column(c).to_pylist() for c in (*NODE, "ids"))):
                if this == node:
                    running.update(b"," + ids.encode())
                    continue
                if node is not None:
                    found.append((node, running.hexdigest()))
                node, running = this, hashlib.sha256(ids.encode())
            yield table(found)
        if node is not None:
            yield table([(node, running.hexdigest())])

    return pieces.repartition(*NODE).sortWithinPartitions(*NODE, "piece").mapInArrow(run, "depth long, d1 long, d2 long, ends_sha256 string")


def turns_of(conversations: DataFrame) -> DataFrame:
    """Numbered turns in order of turn, role and text; rows without conv_id belong to no conversation."""
    text, role = (F.coalesce(conversations[c].cast("string"), F.lit("")) for c in ("text", "role"))
    rows = conversations.select(conversations["conv_id"].cast("long").alias("conv_id"), conversations["turn"].alias("turn"), role.alias("role"), text.alias("text"),
                                F.xxhash64(role, text).alias("t1"), F.xxhash64(F.lit(1), text, role).alias("t2"),
                                F.length(text).cast("long").alias("size")).where("conv_id is not null")
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role")]
    return numbered_turns(rows, [*order, F.col("text")], [*order, F.substring("text", 1, 32)])


def with_shared_heads(turns: DataFrame, family: int = 100, most: int = 5) -> DataFrame:
    """Rebuild conversations so that families of ``family`` ids begin alike.

    Conversation c takes its first h turns from the first id of its family, as many as there are, and goes on with its own
    turns after its first h.  h is the crc32 of the id modulo ``most`` + 1.
    """
    head = F.crc32(F.col("conv_id").cast("string").cast("binary")) % (most + 1)
    heads = (turns.where(F.col("depth") <= most).groupBy(F.col("conv_id").alias("first_id"))
             .agg(F.sort_array(F.collect_list(F.struct("depth", "t1", "t2", "size"))).alias("heads")))
    convs = turns.select("conv_id").distinct().withColumn("first_id", F.col("conv_id") - F.col("conv_id") % family)
    taken = (convs.join(heads, "first_id").select("conv_id", F.explode(F.slice("heads", F.lit(1), head.cast("int"))).alias("t"))
             .select("conv_id", "t.*"))
    rows = turns.where(F.col("depth") > head).select("conv_id", "depth", "t1", "t2", "size").unionByName(taken)
    order = [F.col("conv_id"), F.col("depth")]
    return numbered_turns(rows, order, order)


def run_prefix_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trie of all conversations, with common beginnings within each family of ids."""
    turns = turns_of(spark.read.parquet(f"{data_dir.rstrip('/')}/conversations.parquet"))
    return prefix_trie(with_shared_heads(turns), turns.select("conv_id").distinct())
