"""Join documents whose sets of five-word runs have a Jaccard similarity of 0.8 or more.

Documents with equal sets are one text; only its smallest ``doc_id`` is compared,
and the others count through it.  Sets are split along chosen paths: a node of
the tree samples a few positions of the sets' min-hash signature, 1 / similarity
of them on average, and sends a set on along the tokens it holds there.  Similar
sets share tokens and so keep meeting; others part.  A node with few sets is
compared by brute force; one with many is split again.  The tree is run through
several times with other samples until a pair at the threshold is found with
near certainty.  Each split parts some similar pairs, so the texts of a node that
is split go through further runs, as many as its depth asks for.

Sets that stay together after the last split, as large groups of near copies do,
are compared in blocks, so no task holds more than two blocks.  Comparisons use
the whole sets and never list pairs: a pair counts in the first node the two
share, and each node returns one row per linked text.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtrail.llm.corpus import read_documents, sliced

SIMILARITY = 0.8
RUN_WORDS = 5
# The share of pairs at the threshold that each depth of the tree must keep together in some run.
RECALL = 0.998
POSITIONS = 64
# Levels of the tree between two looks at the sizes of its nodes.
LEVELS = 2
SPLITS = 3
# Nodes with more sets are split again, and after the last split compared in blocks of this size.
BLOCK = 1500

# A text with very many copies is looked up in this many parts.
LANES = 32

_WORD64 = (1 << 64) - 1
_COLUMNS = 4096


def shingles(text: str | None, words_each: int = RUN_WORDS) -> np.ndarray:
    """Sorted distinct 32-bit hashes of a text's runs of words, in lower case.

    A shorter text is one run; a text without words has none.
    """
    words = (text or "").lower().encode("utf-8", "replace").split()
    if not words:
        return np.empty(0, dtype=np.uint32)
    hashes = np.fromiter(map(zlib.crc32, words), dtype=np.uint64, count=len(words))
    width = min(words_each, len(words))
    runs = np.full(len(words) - width + 1, width, dtype=np.uint64)
    for at in range(width):
        runs = (runs ^ hashes[at : at + len(runs)]) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(29)
    return np.unique((runs >> np.uint64(32)).astype(np.uint32))


_RANDOM = np.random.default_rng(5)
_FACTORS = _RANDOM.integers(1, 1 << 32, POSITIONS, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _RANDOM.integers(0, 1 << 32, POSITIONS, dtype=np.uint32)


def signature(hashes: np.ndarray) -> np.ndarray:
    """Min-hash values of a set: equal at a position as often as the sets are similar."""
    lowest = np.full(POSITIONS, np.iinfo(np.uint32).max, dtype=np.uint32)
    for start in range(0, len(hashes), _COLUMNS):
        part = hashes[start : start + _COLUMNS, None] * _FACTORS + _SHIFTS
        part ^= part >> np.uint32(15)
        lowest = np.minimum(lowest, (part * np.uint32(0x85EBCA6B)).min(axis=0))
    return lowest


def _mixed(value: int) -> int:
    value = (value ^ (value >> 30)) * 0xBF58476D1CE4E5B9 & _WORD64
    value = (value ^ (value >> 27)) * 0x94D049BB133111EB & _WORD64
    return value ^ (value >> 31)


def next_nodes(node: int, tokens: list[int], similarity: float = SIMILARITY, levels: int = LEVELS) -> list[int]:
    """The nodes a set reaches ``levels`` below ``node``."""
    nodes = [node]
    for _ in range(levels):
        below = []
        for parent in nodes:
            drawn = _mixed(parent + 0x9E3779B97F4A7C15 & _WORD64)
            wanted = 1 / similarity
            samples = int(wanted) + ((drawn >> 11) / (1 << 53) < wanted % 1)
            for _ in range(samples):
                drawn = _mixed(drawn + 1)
                below.append(_mixed(drawn ^ tokens[drawn % POSITIONS]))
        nodes = below
    return nodes


@cache
def runs_needed(levels: int) -> int:
    """Runs after which a pair at the threshold still shares a node at this depth, with chance ``RECALL``."""
    equal = np.arange(POSITIONS + 1)
    ways = np.array([math.comb(POSITIONS, int(n)) for n in equal], dtype=float)
    chance = ways * SIMILARITY**equal * (1 - SIMILARITY) ** (POSITIONS - equal)
    samples, more = divmod(1 / SIMILARITY, 1)
    parted = np.zeros(POSITIONS + 1)
    for _ in range(levels):
        sample_parted = 1 - equal / POSITIONS * (1 - parted)
        parted = sample_parted**samples * (1 - more + more * sample_parted)
    runs = 1
    while chance @ parted**runs > 1 - RECALL:
        runs += 1
    return runs


def run_nodes(tokens: list[int], runs: Iterable[int], levels: int = LEVELS) -> list[int]:
    """The nodes a set reaches ``levels`` below the top in these runs."""
    return [_signed(n) for run in runs for n in next_nodes(_mixed(run + 1), tokens, levels=levels)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def sketched_sets(documents: DataFrame) -> DataFrame:
    """``doc_id``, a 128-bit key of its set, the signature, and its first nodes in every run."""
    runs = range(runs_needed(LEVELS))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            ids, keys, signatures, nodes = [], [], [], []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                found = shingles(text.as_py())
                if not len(found) or doc_id is None:
                    continue
                lowest = signature(found)
                tokens = lowest.tolist()
                ids.append(doc_id)
                keys.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
                signatures.append(lowest.tobytes())
                nodes.append(run_nodes(tokens, runs))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(keys, pa.binary()), pa.array(signatures, pa.binary()),
                 pa.array(nodes, pa.list_(pa.int64()))],
                ["doc_id", "set_key", "signature", "nodes"],
            )

    return documents.select("doc_id", "text").mapInArrow(
        sketch, "doc_id long, set_key binary, signature binary, nodes array<long>"
    )


def _split_again(members: DataFrame) -> DataFrame:
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, 4096):
            ids, nodes = [], []
            for doc_id, node, packed in zip(*(batch[c].to_pylist() for c in ("doc_id", "node", "signature"))):
                tokens = np.frombuffer(packed, dtype=np.uint32).tolist()
                below = [_signed(n) for n in next_nodes(node & _WORD64, tokens)]
                nodes += below
                ids += [doc_id] * len(below)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(nodes, pa.int64())], ["doc_id", "node"])

    return members.select("doc_id", "node", "signature").mapInArrow(split, "doc_id long, node long")


def _further_runs(texts: DataFrame, levels: int) -> DataFrame:
    """The nodes at depth ``levels`` in the runs that this depth needs and the one before did not."""
    runs = range(runs_needed(levels - LEVELS), runs_needed(levels))

    def reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            ids, nodes = [], []
            for doc_id, packed in zip(batch["doc_id"].to_pylist(), batch["signature"].to_pylist()):
                reached = run_nodes(np.frombuffer(packed, dtype=np.uint32).tolist(), runs, levels)
                nodes += reached
                ids += [doc_id] * len(reached)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(nodes, pa.int64())], ["doc_id", "node"])

    return texts.select("doc_id", "signature").mapInArrow(reach, "doc_id long, node long")


def shared_nodes(sets: DataFrame, block: int = BLOCK, splits: int = SPLITS) -> DataFrame:
    """``doc_id, node, members``: the nodes where each set meets others and how many meet there."""
    members = sets.select("doc_id", F.explode("nodes").alias("node"))
    settled = None
    for turn in range(splits + 1):
        members = members.distinct()
        sizes = members.groupBy("node").agg(F.count("*").alias("members")).where("members > 1")
        sized = members.join(sizes, "node").select("doc_id", "node", "members").checkpoint()
        done = sized if turn == splits else sized.where(F.col("members") <= block)
        settled = done if settled is None else settled.unionByName(done)
        crowded = sized.where(F.col("members") > block)
        if turn == splits or crowded.isEmpty():
            return settled
        signatures = sets.select("doc_id", "signature")
        again = signatures.join(crowded.select("doc_id").distinct(), "doc_id")
        members = _split_again(crowded.join(signatures, "doc_id")).unionByName(
            _further_runs(again, LEVELS * (turn + 2))
        )
    return settled


def common_runs(sets: list[np.ndarray]) -> np.ndarray:
    """Size of the intersection of every two sets."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times > 1
    number = np.cumsum(shared) - 1
    kept = shared[column]
    owner, column = owner[kept], number[column[kept]]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for start in range(0, int(shared.sum()), _COLUMNS):
        low, high = np.searchsorted(column, [start, start + _COLUMNS])
        held = np.zeros((len(sets), min(_COLUMNS, int(shared.sum()) - start)), dtype=np.float32)
        held[owner[low:high], column[low:high] - start] = 1
        common += held @ held.T
    return common


def _met_before(node: int, nodes: list[list[int]]) -> np.ndarray | None:
    """Which two sets share a node that comes before this one; None if no two do."""
    owner = np.repeat(np.arange(len(nodes)), [len(n) for n in nodes])
    flat = np.concatenate([np.asarray(n, dtype=np.int64) for n in nodes])
    before = flat < node
    if not before.any():
        return None
    _, column, times = np.unique(flat[before], return_inverse=True, return_counts=True)
    kept = times[column] > 1
    if not kept.any():
        return None
    number = np.cumsum(times > 1) - 1
    owner, column = owner[before][kept], number[column[kept]]
    met = np.zeros((len(nodes), len(nodes)), dtype=np.float32)
    for start in range(0, int(column.max()) + 1, _COLUMNS):
        here = (column >= start) & (column < start + _COLUMNS)
        held = np.zeros((len(nodes), _COLUMNS), dtype=np.float32)
        held[owner[here], column[here] - start] = 1
        met += held @ held.T
    return met > 0


def linked_members(
    node: int, across: bool, members: list[dict], similarity: float = SIMILARITY
) -> list[tuple[int, int, int]]:
    """``(doc_id, linked doc_id, links)`` of the members of one node that are similar to another.

    ``across`` compares members of two blocks with each other only.  The linked
    ids connect all members that links connect.  ``links`` counts documents, and
    only those not met in an earlier node.
    """
    members = list({m["doc_id"]: m for m in members}.values())
    sets = [np.frombuffer(m["shingles"], dtype=np.uint32) for m in members]
    size = np.array([len(s) for s in sets], dtype=np.float32)
    common = common_runs(sets)
    similar = common * (1 + similarity) >= similarity * (size[:, None] + size) - 1e-3
    np.fill_diagonal(similar, False)
    if across:
        half = np.array([m["part"] for m in members])
        similar &= half[:, None] != half
    rows = np.flatnonzero(similar.any(axis=1))
    if not len(rows):
        return []
    similar = similar[np.ix_(rows, rows)]
    members = [members[r] for r in rows]
    ids = np.array([m["doc_id"] for m in members], dtype=np.int64)
    label = ids.copy()
    while True:
        nearest = np.where(similar, label, np.iinfo(np.int64).max).min(axis=1)
        lower = np.minimum(label, nearest)
        if (lower == label).all():
            break
        label = lower
    met = _met_before(node, [m["nodes"] for m in members])
    fresh = similar if met is None else similar & ~met
    links = fresh @ np.array([m["copies"] for m in members], dtype=np.int64)
    return list(zip(ids.tolist(), label.tolist(), links.tolist()))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the members of each node; rows come sorted by node and blocks."""
    schema = ["doc_id", "linked", "links"]
    key, members, found = None, [], []

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [[], [], []]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], schema)

    for batch in sliced(batches):
        for row in batch.to_pylist():
            here = (row["node"], row["low"], row["high"])
            if here != key:
                if len(members) > 1:
                    found += linked_members(key[0], key[1] != key[2], members)
                key, members = here, []
                if len(found) > 10_000:
                    yield batch_of(found)
                    found = []
            members.append(row)
    if len(members) > 1:
        found += linked_members(key[0], key[1] != key[2], members)
    yield batch_of(found)


def similar_texts(documents: DataFrame, sets: DataFrame, block: int = BLOCK) -> DataFrame:
    """``doc_id, linked, links`` per node for every text of ``sets`` that has a similar one.

    ``sets`` has one row per distinct text, with the number of its ``copies``.
    """
    nodes = shared_nodes(sets, block).groupBy("doc_id").agg(F.collect_list(F.struct("node", "members")).alias("met"))
    meeting = nodes.join(sets.select("doc_id", "copies"), "doc_id").withColumnRenamed("doc_id", "_doc")
    texts = documents.select("doc_id", "text").join(meeting.hint("shuffle_hash"), F.col("doc_id") == F.col("_doc"))

    def pack(texts: pa.Array) -> pa.Array:
        return pa.array([shingles(t.as_py()).tobytes() for t in texts], type=pa.binary())

    whole = texts.select(
        "doc_id", "copies", F.arrow_udf(pack, "binary")("text").alias("shingles"),
        F.transform("met", lambda m: m["node"]).alias("nodes"), F.explode("met").alias("at"),
    )
    blocks = F.ceil(F.col("at.members") / block).cast("int")
    part = F.pmod(F.xxhash64("doc_id"), blocks).cast("int")
    placed = whole.select(
        "doc_id", "copies", "shingles", "nodes", F.col("at.node").alias("node"), part.alias("part"),
        F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"),
    )
    keyed = placed.select(
        "node", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
        "part", "doc_id", "copies", "shingles", "nodes",
    )
    key = ["node", "low", "high"]
    return keyed.repartition(*key).sortWithinPartitions(*key).mapInArrow(
        _compare, "doc_id long, linked long, links long"
    )


def connected(links: DataFrame) -> DataFrame:
    """``doc_id, class_id``: the smallest id that links (``doc_id``, ``linked``) lead to."""
    one_way = links.select("doc_id", "linked").where("doc_id <> linked").distinct()
    both = one_way.union(one_way.select("linked", "doc_id")).distinct().checkpoint()
    labels = both.groupBy("doc_id").agg(F.least("doc_id", F.min("linked")).alias("class_id")).checkpoint()
    while True:
        of_linked = labels.select(F.col("doc_id").alias("linked"), F.col("class_id").alias("reached"))
        lowest = both.join(of_linked, "linked").groupBy("doc_id").agg(F.min("reached").alias("reached"))
        nearer = labels.join(lowest, "doc_id").select(
            "doc_id", F.col("class_id").alias("before"), F.least("class_id", "reached").alias("class_id")
        )
        # A label's own label is at least as low, which halves the way left to go.
        beyond = nearer.select(F.col("doc_id").alias("class_id"), F.col("class_id").alias("beyond"))
        moved = nearer.join(beyond, "class_id", "left").select(
            "doc_id", "before", F.coalesce("beyond", "class_id").alias("class_id")
        ).checkpoint()
        labels = moved.select("doc_id", "class_id")
        if moved.where("before <> class_id").isEmpty():
            return labels


def near_duplicate_classes(documents: DataFrame) -> DataFrame:
    """``doc_id, class_id, n_links`` of every document; reads ``doc_id`` and ``text``.

    ``class_id`` is the smallest ``doc_id`` of the documents that chains of links
    connect; ``n_links`` is the number of other documents that are equal or
    similar enough.  Documents without words or without an id stand alone.  Rows
    that repeat a ``doc_id`` count as one document, whose texts must be equal.
    """
    lane = F.pmod(F.xxhash64("doc_id"), F.lit(LANES)).cast("int").alias("lane")
    sketched = sketched_sets(documents).dropDuplicates(["doc_id"]).select("*", lane).checkpoint()
    equal = sketched.groupBy("set_key").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    lanes = F.explode(F.sequence(F.lit(0), F.lit(LANES - 1))).alias("lane")
    copied = equal.where("copies > 1").select("*", lanes)
    known = sketched.join(copied, ["set_key", "lane"], "left").select(
        "doc_id", F.coalesce("first", "doc_id").alias("first"), F.coalesce("copies", F.lit(1)).alias("copies"),
        "signature", "nodes",
    )
    sets = known.where(F.col("doc_id") == F.col("first"))
    similar = similar_texts(documents, sets).checkpoint()
    counts = similar.groupBy(F.col("doc_id").alias("first")).agg(F.sum("links").alias("links"))
    classes = connected(similar).withColumnRenamed("doc_id", "first")
    linked = counts.join(classes, "first")
    placed = known.select("doc_id", "first", "copies").join(linked, "first", "left").select(
        F.col("doc_id").alias("_doc"), F.coalesce("class_id", "first").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    return documents.select("doc_id").join(placed, F.col("doc_id") == F.col("_doc"), "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document and its number of links."""
    return near_duplicate_classes(read_documents(spark, tables_dir).select("doc_id", "text"))
