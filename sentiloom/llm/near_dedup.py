"""An exact similarity join of documents on word shingles, by pivots.

Two documents link when the Jaccard similarity of their shingle sets is at least
``THRESHOLD``.  Jaccard distance is a metric, so distances to a few pivot documents tell
which others can link at all.

1. Documents with equal sets become one.
2. Sets are cut into so many classes by hash that a linked pair must agree in at least one
   whole class.  Documents that agree in a class are candidates; those without a look-alike drop
   out here, before any distance is taken.
   Candidates compare how many shingles fall into each of 256 cells.  Two sets differ in at least as
   many shingles as these counts do, so pairs whose counts differ too much can't link.  The others
   are chained to regions, and no link leaves a region.
3. Within a region, pivots create Voronoi cells: a document belongs to the cell of its
   nearest pivot and is copied to every cell whose pivot is at most twice the linking
   distance further away.  By the triangle inequality every linked pair then meets in a
   cell.  Cells are split again until they are small or overlap too much; within a cell only
   sets that share one of their rarest shingles are compared.
4. Regions too large for one task are cut into slices; each pair of slices is a task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentiloom.llm.common import read_documents, sieved, stored, texts_of
from sentiloom.llm.graph import components

SHINGLE_WORDS = 3
THRESHOLD = 0.9
#: Documents of a region that one task compares; more are cut into slices.
SLICE_DOCS = 8_000
BAND = 1.5
#: Candidates that one task compares, and the most documents of a block that are compared before they form a region.
TASK_ROWS, BLOCK_DOCS = 20_000, 4_000
CELL_DOCS, PIVOTS = 64, 8


#: From rows of sketches, one more sketch, and the sizes of their sets, to which rows may link with it.
Near = Callable[[np.ndarray, np.ndarray, np.ndarray, int], np.ndarray]


def shingle_set(text: str, words: int) -> np.ndarray:
    """Sorted hashes of the text's distinct shingles; a shorter text is one shingle, an empty one none."""
    import xxhash

    found = text.encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return np.zeros(0, np.uint64)
    if len(found) < words:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(found), len(found))], np.uint64)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    total = np.zeros(len(h) - words + 1, np.uint64)
    for k in range(words):
        total = total * np.uint64(0x9E3779B97F4A7C15) + h[k:k + len(total)]
        total ^= total >> np.uint64(29)
    return np.unique(total * np.uint64(0xBF58476D1CE4E5B9))


def class_signatures(s: np.ndarray, threshold: float) -> np.ndarray:
    """Hashes of some of the set's classes, such that linked sets have one in common.

    Sets of sizes up to ``top`` are cut into the same classes, some more than the ``most`` elements in which linked
    ones differ.  A set and its partners differ in at most ``differ`` elements, and so in as many classes.  Of
    the classes that they have in common, the one with the most elements is thus among the ``differ + 1`` largest
    of each set, and the others aren't needed.  Spare classes let these have elements, mostly.
    """
    n, out = len(s), []
    apart = (1 - threshold) / (1 + threshold)
    band = int(np.floor(np.log(n) / np.log(BAND) + 1e-9))
    for b in count(band):
        if b > band and n / threshold < BAND ** b * (1 - 1e-9):
            break  # no partner can be in this band or a later one
        top = BAND ** (b + 1)
        most = int(2 * top * apart + 1e-9)
        differ = min(most, int((n + min(top, n / threshold)) * apart + 1e-6))
        m = most + (3 + most // 3 if most else 0) + 1
        edges = np.searchsorted(s, np.array([(k << 64) // m for k in range(1, m)], np.uint64))
        starts, ends = np.append(0, edges), np.append(edges, n)
        full = np.flatnonzero(ends > starts)
        mixed = (s ^ (s >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
        sums = np.zeros(m, np.uint64)
        sums[full] = np.add.reduceat(mixed ^ (mixed >> np.uint64(30)), starts[full])
        kept = np.argsort(starts - ends, kind="stable")[:differ + 1]
        keys = sums[kept] + np.uint64(b * 0xD6E8FEB86659FD93 % (1 << 64)) + kept.astype(np.uint64) * np.uint64(0xA0761D6478BD642F)
        out.append(keys ^ (keys >> np.uint64(32)))
    return np.concatenate(out).view(np.int64)


def linked_groups(sets: list[np.ndarray], threshold: float, known: np.ndarray | None = None) -> np.ndarray:
    """For each set, the first set of its connected group.  Sets with equal ``known`` values are connected already."""
    sizes = np.array([len(s) for s in sets])
    _, flat = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    mark = np.zeros(flat.max() + 1, np.int32)
    reach = 1 - threshold
    label = np.arange(len(sets))
    if known is not None:
        _, firsts, place = np.unique(known, return_index=True, return_inverse=True)
        label = firsts[place]

    # Linked sets share one of their rarest shingles, as many as may be missing from the other and one more.
    owner = np.repeat(np.arange(len(sets)), sizes)
    rare = np.lexsort((flat, np.bincount(flat)[flat], owner))
    needed = sizes - np.ceil(threshold * sizes - 1e-6).astype(int) + 1
    first = rare[np.arange(len(flat)) - starts[owner] < needed[owner]]
    rare_ends = np.cumsum(np.minimum(needed, sizes))
    rarest = flat[first]
    holders = owner[first][np.argsort(rarest, kind="stable")]
    held_until = np.cumsum(np.bincount(rarest, minlength=len(mark)))

    def sharing(pivot: int) -> np.ndarray:
        """Which sets have one of their rarest shingles in common with the pivot's."""
        found = np.zeros(len(sets), bool)
        for k in rarest[rare_ends[pivot] - min(needed[pivot], sizes[pivot]):rare_ends[pivot]]:
            found[holders[held_until[k - 1] if k else 0:held_until[k]]] = True
        return found

    def distances(pivot: int, members: np.ndarray) -> np.ndarray:
        own = flat[starts[pivot]:starts[pivot] + sizes[pivot]]
        mark[own] = 1
        n = sizes[members]
        firsts = np.cumsum(n) - n
        places = np.arange(n.sum()) + np.repeat(starts[members] - firsts, n)
        common = np.add.reduceat(mark[flat[places]], firsts)
        mark[own] = 0
        union = sizes[pivot] + n - common
        joined = members[common >= threshold * union - 1e-9 * union]
        if len(joined):
            old = np.unique(label[np.append(joined, pivot)])
            if len(old) > 1:
                label[np.isin(label, old)] = old[0]
        return 1 - common / union

    def join(members: np.ndarray) -> None:
        if len(members) > CELL_DOCS:
            pivots = members[np.linspace(0, len(members) - 1, PIVOTS).astype(int)]
            d = np.stack([distances(p, members) for p in pivots])
            near = d <= d.min(axis=0) + 2 * reach + 1e-9
            cells = [members[c] for c in near]
            if max(map(len, cells)) <= 0.8 * len(members) and sum(map(len, cells)) <= 1.25 * len(members):
                for cell in cells:
                    join(cell)
                return
            order = np.argsort(d[0], kind="stable")  # by distance to one pivot: links lie in a narrow window
            members, ring = members[order], d[0][order]
        else:
            ring = np.zeros(len(members))
        for i, pivot in enumerate(members[:-1]):
            window = members[i + 1:np.searchsorted(ring, ring[i] + reach + 1e-9, "right")]
            window = window[label[window] != label[pivot]]
            window = window[np.minimum(sizes[window], sizes[pivot]) >= threshold * np.maximum(sizes[window], sizes[pivot]) - 1e-6]
            if len(window) and len(window := window[sharing(pivot)[window]]):
                distances(pivot, window)

    join(np.arange(len(sets)))
    return label


def cell_counts(s: np.ndarray) -> np.ndarray:
    """How many shingle hashes fall into each of 256 cells, 255 at most."""
    return np.minimum(np.bincount((s >> np.uint64(56)).astype(np.int64), minlength=256), 255).astype(np.uint8)


def may_link(threshold: float) -> Near:
    """Whether sets with such cell counts can reach the threshold; never false for a linked pair."""

    def near(counts: np.ndarray, own: np.ndarray, sizes: np.ndarray, size: int) -> np.ndarray:
        differ = np.maximum(counts, own) - np.minimum(counts, own)
        return differ.sum(axis=1, dtype=np.int64) <= (1 - threshold) / (1 + threshold) * (sizes + size) + 1e-6

    return near


def chained(sketches: np.ndarray, sizes: np.ndarray, threshold: float, near: Near) -> np.ndarray:
    """For each document, the first of those that it may link with, directly or not."""
    label = np.arange(len(sketches))
    for i in range(len(sketches) - 1):
        others = i + 1 + np.flatnonzero(label[i + 1:] != label[i])
        others = others[np.minimum(sizes[others], sizes[i]) >= threshold * np.maximum(sizes[others], sizes[i]) - 1e-6]
        if len(others) and len(found := others[near(sketches[others], sketches[i], sizes[others], sizes[i])]):
            old = np.unique(label[np.append(found, i)])
            label[np.isin(label, old)] = old[0]
    return label


def likely_regions(blocks: DataFrame, sketches: DataFrame, threshold: float, near: Near, block_docs: int = BLOCK_DOCS) -> DataFrame:
    """Regions (node, root) of documents that may link, directly or not.

    ``blocks`` (key, block) says where documents meet, and ``sketches`` (key, n_shingles, sketch) what ``near`` compares.
    Blocks with the same documents count once.  A block of more than ``block_docs`` is chained as a whole.
    """

    def compare(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["block", "key"], ignore_index=True)
        keys, sizes = pdf["key"].to_numpy(), pdf["n_shingles"].to_numpy()
        found = np.frombuffer(b"".join(pdf["sketch"]), np.uint8).reshape(len(pdf), -1)
        label, at = np.arange(len(pdf)), 0
        for end in np.append(np.flatnonzero(np.diff(pdf["block"].to_numpy())) + 1, len(pdf)):
            label[at:end] = at + chained(found[at:end], sizes[at:end], threshold, near)
            at = end
        return pd.DataFrame({"a": keys, "b": keys[label]})[label != np.arange(len(label))]

    block = Window.partitionBy("block")
    met = blocks.select("key", "block", F.count("*").over(block).alias("n"), F.min("key").over(block).alias("low"),
                        F.sum(F.xxhash64("key").cast("decimal(38,0)")).over(block).alias("who")).where("n > 1")
    candidates = stored(met.groupBy("n", "low", "who", "key").agg(F.min("block").alias("block")), "candidates")
    small, large = F.col("n") <= block_docs, (F.col("n") > block_docs) & (F.col("key") != F.col("low"))
    tasks = max(1, candidates.where(small).count() // TASK_ROWS)
    likely = (candidates.where(small).join(sketches, "key").groupBy(F.pmod(F.xxhash64("block"), F.lit(tasks)).alias("task"))
              .applyInPandas(compare, "a long, b long"))
    return components(likely.unionByName(candidates.where(large).select(F.col("key").alias("a"), F.col("low").alias("b"))))


def similar_groups(docs: DataFrame, words: int = SHINGLE_WORDS, threshold: float = THRESHOLD,
                   slice_docs: int = SLICE_DOCS, with_keys: bool = False) -> DataFrame:
    """One row per input row: doc_id, n_shingles, and component_id, the smallest doc_id it links to directly or not.

    Texts without words (null and empty ones too) have no shingles and link with nothing.
    Repeated rows link with each other; null ids never name a group that has another id.
    ``with_keys`` adds each row's ``row_key`` and its ``group``, which differs between groups whose smallest ids are equal.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, signs, cells = [], [], [], []
            for text in batch.column("text"):
                s = shingle_set(text.as_py(), words)
                sizes.append(len(s))
                mixed = (s ^ (s >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
                digests.append(b"".join(x.sum(dtype=np.uint64).tobytes() for x in (s, mixed)) + len(s).to_bytes(4, "little")
                               if len(s) else None)
                signs.append(class_signatures(s, threshold) if len(s) else np.zeros(0, np.int64))
                cells.append(cell_counts(s).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("key"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, signs)]), pa.int32()), pa.array(np.concatenate(signs))), pa.array(cells, pa.binary())],
                names=["doc_id", "key", "n_shingles", "digest", "signatures", "sketch"])

    texts = texts_of(docs).withColumn("key", F.xxhash64("doc_id", "text"))
    measured = stored(texts.mapInArrow(measure, "doc_id long, key long, n_shingles long, digest binary, signatures array<long>, sketch binary"), "shingles")
    classes = stored(measured.where("n_shingles > 0").groupBy("digest").agg(F.min("key").alias("rep"), F.min("doc_id").alias("least_id")), "classes")
    ones = measured.join(classes.select(F.col("rep").alias("key")), "key").dropDuplicates(["key"])
    blocks = ones.select("key", F.explode("signatures").alias("block"))
    regions = likely_regions(blocks, ones.select("key", "n_shingles", "sketch"), threshold, may_link(threshold))
    groups = region_components(texts, regions, words, threshold, slice_docs)
    return with_components(measured, classes, groups, with_keys)


def region_components(texts: DataFrame, regions: DataFrame, words: int, threshold: float, slice_docs: int = SLICE_DOCS) -> DataFrame:
    """Components (node, root) of the links between ``texts`` (key, text), when no link leaves a region (node, root).

    A region of more than ``slice_docs`` documents is first joined slice by slice, and the first documents of what was found
    in all slices are joined with each other.  Mostly one large group is left then, whose members needn't be compared
    again: only the region's other documents meet them, and each other.
    """

    def compare(pdf: pd.DataFrame) -> pd.DataFrame:
        keys = pdf["key"].to_numpy()
        label = linked_groups([shingle_set(t, words) for t in pdf["text"]], threshold, pdf["group"].to_numpy())
        return pd.DataFrame({"a": keys, "b": keys[label]})

    def joined(placed: DataFrame) -> DataFrame:
        members = sieved(texts, "key", placed).join(placed, "key").dropDuplicates(["key", "root", "tile"])
        return members.groupBy("root", "tile").applyInPandas(compare, "a long, b long")

    def slice_of(slices: str) -> Column:
        return F.pmod(F.xxhash64("key", F.lit(1)), slices).cast("int")

    def sliced(rows: DataFrame) -> DataFrame:
        sizes = rows.groupBy("root").agg(F.ceil(F.count("*") / slice_docs).cast("int").alias("slices"))
        return rows.join(sizes, "root").withColumn("tile", slice_of("slices"))

    placed = stored(sliced(regions.select(F.col("node").alias("key"), "root", F.col("node").alias("group"))), "regions")
    links = stored(joined(placed), "links")
    split = placed.where("slices > 1").select("key", "root")
    if split.isEmpty():
        return components(links)

    firsts = links.select(F.col("b").alias("key")).distinct().join(split, "key").withColumn("group", F.col("key"))
    links = stored(links.unionByName(joined(sliced(firsts))), "links")
    group = components(links)
    split = split.join(group.withColumnRenamed("node", "key").withColumnRenamed("root", "group"), "key", "left").withColumn("group", F.coalesce("group", "key"))
    count = split.groupBy("root", "group").agg(F.count("*").alias("n"))
    bulk = count.groupBy("root").agg(F.max_by("group", F.struct("n", "group")).alias("bulk"), F.max("n").alias("n_bulk"), F.sum("n").alias("n_all")).select(
        "root", "bulk", *(F.ceil(n / slice_docs).cast("int").alias(c) for n, c in ((F.col("n_bulk"), "bulk_slices"), (F.col("n_all") - F.col("n_bulk"), "other_slices"))))
    split = split.join(bulk, "root").where("other_slices > 0").withColumn("in_bulk", F.col("group") == F.col("bulk"))
    own = F.when(F.col("in_bulk"), slice_of("bulk_slices")).otherwise(F.col("bulk_slices") + slice_of("other_slices"))
    partners = F.when(F.col("in_bulk"), F.sequence("bulk_slices", F.col("bulk_slices") + F.col("other_slices") - 1)).otherwise(
        F.sequence(F.lit(0), F.col("bulk_slices") + F.col("other_slices") - 1))
    tiles = split.withColumn("own", own).select("key", "root", "group", F.explode(F.transform(
        F.filter(partners, lambda other: other != F.col("own")), lambda other: F.struct(F.least("own", other).alias("one"), F.greatest("own", other).alias("two")))).alias("tile"))
    return components(links.unionByName(joined(tiles)))


def with_components(measured: DataFrame, classes: DataFrame, groups: DataFrame, with_keys: bool = False) -> DataFrame:
    """Name every measured row's component after the smallest doc_id in it."""
    found = classes.join(groups.withColumnRenamed("node", "rep"), "rep", "left").withColumn("root", F.coalesce("root", "rep"))
    names = found.groupBy("root").agg(F.min("least_id").alias("component_id"))
    named = found.join(names, "root").select("digest", "component_id", F.col("root").alias("group"))
    return measured.join(named, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        *([F.col("key").alias("row_key"), "group"] if with_keys else []))


def run_similar_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of nearly equal documents."""
    return similar_groups(read_documents(spark, data_dir))
