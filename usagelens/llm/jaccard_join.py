"""Documents linked by the Jaccard similarity of their word shingles.

Linked documents have similar numbers of shingles and share most of those with
the smallest hashes. So each document goes to tiles by size band and by each of
its smallest shingles, and only documents of one tile are compared: first by
bitmaps of their shingles, whose common bits bound the overlap from above, then
by intersecting the sorted arrays themselves.

Documents with equal sets are one node. Every tile is compared with two of its
members first, which joins large groups of near copies without looking at all
their pairs. Of tiles with equal members that still hold several groups one is
enough. It gets the bitmaps of its members first, and then the sets of those that
may have a link to another group. It links them where they are: only links that
join two groups leave the tile, fewer than it has members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.llm.components import connected_components
from usagelens.llm.stored import stored
from usagelens.llm.textbytes import mixed, split_words, text_bytes, text_chunks

SHINGLE = 5
#: Documents link when 100 * intersection >= PERCENT * union.
PERCENT = 80
#: Smallest shingles that a document is found by. Of the union of two linked
#: sets each of the smallest is shared with a chance of PERCENT / 100 at least,
#: so a pair without any in common has one under 0.2 ** KEYS, or 7e-12.
KEYS = 16
#: Shingles of one side of a tile; larger tiles are cut into pairs of such sides.
SIDE_SHINGLES = 1 << 20
#: What a tile knows of a member besides its shingles.
TILE_MEMBER = ["key", "tile", "side_a", "side_b", "side", "node", "band", "component"]


def shingle_sets(texts: list[bytes], size: int = SHINGLE) -> list[np.ndarray]:
    """The sorted, distinct hashes of each text's runs of ``size`` words; a shorter text is one run."""
    w = split_words(texts)
    runs = w.hash.copy()
    for k in range(1, size):
        runs[: len(runs) - k] = mixed(runs[: len(runs) - k] * np.uint64(0x9E3779B97F4A7C15) + w.hash[k:])
    found = []
    for a, b in zip(w.first[:-1], w.first[1:], strict=True):
        if 0 < b - a < size:
            found.append(np.bitwise_xor.reduce(mixed(w.hash[a:b] + np.arange(1, b - a + 1, dtype=np.uint64)), keepdims=True))
        else:
            s = np.sort(runs[a : max(a, b - size + 1)])
            found.append(s[np.diff(s, prepend=s[:1] - np.uint64(1)) != 0])
    return found


def bitmap(values: np.ndarray) -> np.ndarray:
    """One bit for each value, in twice as many bits or more; a power of two, so that bitmaps fold onto smaller ones."""
    bits = 64 << max(0, int(2 * len(values) - 1).bit_length() - 6)
    out = np.zeros(bits, bool)
    out[((values >> np.uint64(8)) & np.uint64(bits - 1)).astype(np.int64)] = True
    return np.packbits(out, bitorder="little").view(np.uint64)


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_chunks(batches):
        sets = shingle_sets(text_bytes(batch["text"]))
        node = [int(mixed(s * np.uint64(3)).sum(dtype=np.uint64).astype(np.int64)) if len(s) else None for s in sets]
        yield pa.RecordBatch.from_arrays(
            [
                batch["doc_id"],
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array(node, pa.int64()),
                pa.array([s[:KEYS].view(np.int64) for s in sets], pa.list_(pa.int64())),
                pa.array([bitmap(s).tobytes() if len(s) else None for s in sets], pa.binary()),
            ],
            ["doc_id", "n_shingles", "node", "keys", "bits"],
        )


def folded(bits: list[bytes]) -> np.ndarray:
    """Bitmaps as rows of the shortest one's width."""
    words = min(len(b) for b in bits) // 8
    return np.stack([np.bitwise_or.reduce(np.frombuffer(b, np.uint64).reshape(-1, words), 0) for b in bits])


def may_link(n: np.ndarray, bits: np.ndarray, one: int, others: np.ndarray) -> np.ndarray:
    """Which of ``others`` can be linked to ``one``, by the bits they have in common."""
    own = np.bitwise_count(bits[others]).sum(1, dtype=np.int64)
    mine = int(np.bitwise_count(bits[one]).sum(dtype=np.int64))
    common = np.bitwise_count(bits[others] & bits[one]).sum(1, dtype=np.int64)
    most = common + np.minimum(n[others] - own, n[one] - mine)
    return (100 + PERCENT) * np.minimum(most, np.minimum(n[others], n[one])) >= PERCENT * (n[others] + n[one])


def linked(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sorted sets share ``PERCENT`` of their union."""
    common = int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())
    return 100 * common >= PERCENT * (len(a) + len(b) - common)


def _tile_bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    """Bitmaps of one width, with at least eight bits for each value of the largest set."""
    words = 1 << max(0, (8 * max(map(len, sets)) - 1).bit_length() - 6)
    values = np.concatenate(sets) >> np.uint64(8)
    place = np.repeat(np.arange(len(sets)) * words, list(map(len, sets))) + ((values >> np.uint64(6)) & np.uint64(words - 1)).astype(np.int64)
    out = np.zeros(len(sets) * words, np.uint64)
    np.bitwise_or.at(out, place, np.uint64(1) << (values & np.uint64(63)))
    return out.reshape(len(sets), words)


def _later_open(i: int, group: np.ndarray, home: np.ndarray, side: np.ndarray, two_sides: bool) -> np.ndarray:
    """Which members after ``i`` this tile has to compare with it: of other groups, and of the other side if there are two."""
    open_ = (group[i + 1 :] != group[i]) & (home[i + 1 :] | home[i])
    return open_ & (side[i + 1 :] != side[i]) if two_sides else open_


def _likely_members(rows: pd.DataFrame) -> pd.DataFrame:
    """The members of each tile that can have a link to another group, by their bitmaps."""
    kept = [rows[:0]]
    for (_, tile, side_a, side_b), members in rows.groupby(["key", "tile", "side_a", "side_b"], sort=False):
        side, home = members["side"].to_numpy(), members["band"].to_numpy() == tile
        group = np.unique(members["component"], return_inverse=True)[1]
        if not group.any():
            continue
        n, bits, likely = members["n_shingles"].to_numpy(), folded(list(members["bits"])), np.zeros(len(members), bool)
        for i in range(len(members) - 1):
            open_ = _later_open(i, group, home, side, side_a != side_b)
            others = np.flatnonzero(open_ & ~likely[i + 1 :] if likely[i] else open_) + i + 1
            if len(others):
                others = others[may_link(n, bits, i, others)]
                likely[others] = True
                likely[i] |= len(others) > 0
        kept.append(members[likely])
    return pd.concat(kept)[TILE_MEMBER]


def _tile_links(rows: pd.DataFrame) -> pd.DataFrame:
    """Links between different groups of each tile, until no two groups have one."""
    found: list[tuple[int, int]] = []
    for (_, tile, side_a, side_b), members in rows.groupby(["key", "tile", "side_a", "side_b"], sort=False):
        node, side, home = members["node"].to_numpy(), members["side"].to_numpy(), members["band"].to_numpy() == tile
        group = np.unique(members["component"], return_inverse=True)[1]
        if not group.any():
            continue
        sets = [np.frombuffer(x, np.uint64) for x in members["set"]]
        n, bits = np.array(list(map(len, sets))), _tile_bitmaps(sets)
        for i in range(len(sets) - 1):
            others = np.flatnonzero(_later_open(i, group, home, side, side_a != side_b)) + i + 1
            for j in others[may_link(n, bits, i, others)] if len(others) else others:
                if group[j] != group[i] and linked(sets[i], sets[j]):
                    found.append((node[i], node[j]))
                    group[group == group[j]] = group[i]
    return pd.DataFrame(found, columns=["a", "b"], dtype=np.int64)


def _node_sets(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """``node`` and its ``set``, from one document (``doc_id``) of each of ``nodes``."""

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            sets = shingle_sets(text_bytes(batch["text"]))
            same = [int(mixed(s * np.uint64(3)).sum(dtype=np.uint64).astype(np.int64)) == node for s, node in zip(sets, batch["node"].to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch["node"], pa.array([s.tobytes() for s in sets], pa.binary())], ["node", "set"]).filter(pa.array(same))

    # Rows that repeat a doc_id with another text are told apart by their sets.
    sets = docs.select("doc_id", "text").join(nodes, "doc_id").select("node", "text").mapInArrow(sets_of, "node long, set binary")
    return stored(sets, "jaccard-sets").dropDuplicates(["node"])


def _verified(pairs: DataFrame, docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The ``pairs`` of nodes that are linked, by the exact sets of one document of each."""

    @F.pandas_udf("boolean")
    def linked_sets(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([linked(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)) for x, y in zip(a, b, strict=True)], dtype=bool)

    pairs = stored(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "jaccard-pairs")
    needed = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(nodes.select("node", "doc_id"), "node")
    sets = _node_sets(docs, needed)
    return (
        pairs.join(sets.select(F.col("node").alias("b"), F.col("set").alias("of_b")), "b")
        .join(sets.select(F.col("node").alias("a"), F.col("set").alias("of_a")), "a")
        .where(linked_sets("of_a", "of_b"))
        .select("a", "b")
    )


def link_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` (the smallest ``doc_id`` reachable by links).

    ``docs`` needs ``doc_id`` and ``text``. Documents without words, null texts
    included, have no shingles and stand alone. Repeated rows each get a
    result; an empty table gives an empty result.
    """
    fields = "doc_id long, n_shingles long, node long, keys array<long>, bits binary"
    sized = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_summaries, fields), "jaccard-sizes")
    nodes = stored(
        sized.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id"), *[F.first(c).alias(c) for c in ("n_shingles", "keys", "bits")]),
        "jaccard-nodes",
    )

    # A document is at home in its size band and visits the one below: linked sizes lie at most one band apart.
    band = F.floor(F.log("n_shingles") / np.log(100 / PERCENT) + 1e-9).cast("int")
    members = nodes.select("node", "n_shingles", band.alias("band"), F.explode("keys").alias("key")).withColumn("tile", F.explode(F.array(F.col("band"), F.col("band") - 1)))
    order = F.struct(F.xxhash64("node"), "node")
    tiles = stored(
        members.groupBy("key", "tile")
        .agg(F.count("*").alias("size"), F.min(order)["node"].alias("first"), F.max(order)["node"].alias("last"))
        .where("size > 1"),
        "jaccard-tiles",
    )
    members = stored(members.join(tiles, ["key", "tile"]), "jaccard-members")

    first = members.select(F.col("node").alias("a"), F.explode(F.array("first", "last")).alias("b")).where("a <> b").distinct()
    sizes = nodes.select("node", "n_shingles", "bits")
    first = (
        first.join(sizes.select(F.col("node").alias("a"), F.col("n_shingles").alias("n_a"), F.col("bits").alias("bits_a")), "a")
        .join(sizes.select(F.col("node").alias("b"), F.col("n_shingles").alias("n_b"), F.col("bits").alias("bits_b")), "b")
        .where(100 * F.least("n_a", "n_b") >= PERCENT * F.greatest("n_a", "n_b"))
    )

    @F.pandas_udf("boolean")
    def passes(n_a: pd.Series, n_b: pd.Series, bits_a: pd.Series, bits_b: pd.Series) -> pd.Series:
        one, rows = np.array([1]), zip(n_a, n_b, bits_a, bits_b, strict=True)
        return pd.Series([bool(may_link(np.array([n, m]), folded([x, y]), 0, one)[0]) for n, m, x, y in rows], dtype=bool)

    edges = stored(_verified(first.where(passes("n_a", "n_b", "bits_a", "bits_b")), docs, nodes), "jaccard-edges")
    groups = stored(connected_components(edges), "jaccard-groups")

    # Tiles that still hold several groups; of those with equal members one is enough.
    labelled = members.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed_tiles = (
        labelled.groupBy("key", "tile")
        .agg(
            F.min("component").alias("lo"), F.max("component").alias("hi"), F.count("*").alias("n"),
            F.sum("n_shingles").alias("shingles"), F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("members"),
        )
        .where("lo <> hi")
        .groupBy("tile", "n", "shingles", "members")
        .agg(F.min("key").alias("key"))
        .select("key", "tile", F.ceil(F.col("shingles") / SIDE_SHINGLES).cast("int").alias("sides"))
    )
    opened = (
        labelled.join(stored(mixed_tiles, "jaccard-mixed"), ["key", "tile"])
        .withColumn("side", F.pmod(F.xxhash64("node"), "sides").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("sides") - 1)))
        .select(
            "key", "tile", "node", "band", "component", "side", "n_shingles",
            F.least("side", "other").alias("side_a"), F.greatest("side", "other").alias("side_b"),
        )
    )
    opened = stored(opened, "jaccard-open")
    n_buckets = 8 + (opened.agg(F.sum("n_shingles")).first()[0] or 0) // (2 * SIDE_SHINGLES)
    bucket = F.pmod(F.xxhash64("key", "tile", "side_a", "side_b"), F.lit(n_buckets)).alias("bucket")
    # Bitmaps are a small part of the sets' size, and few members need more than them.
    likely = opened.join(nodes.select("node", "bits"), "node").groupBy(bucket).applyInPandas(_likely_members, opened.select(*TILE_MEMBER).schema)
    likely = stored(likely, "jaccard-likely")
    sets = _node_sets(docs, likely.select("node").distinct().join(nodes.select("node", "doc_id"), "node"))
    more = likely.join(sets, "node").groupBy(bucket).applyInPandas(_tile_links, "a long, b long")
    final = connected_components(edges.unionAll(more))

    named = nodes.select("node", "doc_id").join(final, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    of_node = stored(named.join(smallest, "component").select("node", "component_id"), "jaccard-components")
    return sized.join(of_node, "node", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
