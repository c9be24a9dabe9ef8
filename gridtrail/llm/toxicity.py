"""Score toxicity by the nearest labelled examples.

Examples and texts are compared by the cosine of their TF-IDF vectors over all
words, where a word weighs more the more surely it goes with the toxic label.
An inverted index holds each word's weight in every example.  For the common
words, whose lists are long, examples lie in blocks, and the index also keeps
each word's largest weight in every block: from these follows a bound on the
cosine that an example can reach, so examples that can't be nearer neighbours
are skipped and the neighbours found are exactly the nearest ones.

The neighbours vote with their cosines as weights, and the vote is drawn towards
the rate of toxic texts among the examples, the less the neighbours resemble the
text the more.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtrail.llm.corpus import held_out, read_documents, read_labels, sliced
from gridtrail.llm.jaccard_join import POSITIONS, shingles, signature

# Labelled documents that serve as examples, at most.
EXAMPLES = 16_000
NEIGHBOURS = 10
BLOCK = 64
# Directions by which examples are dealt to blocks.
DIRECTIONS = 8
# The most promising blocks of a text, which show how near its neighbours are at least.
FIRST_BLOCKS = 24
# Texts that are compared with a block at a time.
TEXTS = 128
# A word gets half the weight of a surely toxic one if chance would spread it so unevenly this often.
WORD_CHANCE = 1e-6
# The weight of a word that says nothing about the label, against 1 for a surely toxic one.
PLAIN_WEIGHT = 0.01
# Words in at least this share of the examples are common.
COMMON_SHARE = 1 / 16
# The weight of the background rate in a vote.
PRIOR_WEIGHT = 0.2
# Near copies agree in this share of their signatures; bands of positions find them.
COPY_SHARE = 0.8
BANDS = 8

_WORD = re.compile(r"[^\W\d_]+")
# For each Latin-1 character its lower-case letter, or a blank.
_LETTERS = "".join(c.lower() if _WORD.match(c) else " " for c in map(chr, range(256))).encode("latin-1")


def word_counts(text: str | None) -> Counter:
    if not text:
        return Counter()
    try:
        return Counter(text.encode("latin-1").translate(_LETTERS).decode("latin-1").split())
    except UnicodeEncodeError:
        return Counter(_WORD.findall(text.lower()))


# An example that holds a word, and the word's weight there.
ENTRY = np.dtype([("example", np.int32), ("weight", np.float32)])


@dataclass
class WordRows:
    """A matrix of words x examples that holds only the weights above 0."""

    starts: np.ndarray
    entries: np.ndarray
    width: int

    def __getitem__(self, rows: np.ndarray) -> np.ndarray:
        found = np.zeros((len(rows), self.width), dtype=np.float32)
        for at, row in enumerate(rows):
            held = self.entries[self.starts[row] : self.starts[row + 1]]
            found[at, held["example"]] = held["weight"]
        return found

    def products(self, rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """``weights @ self[rows]``, from the weights above 0 only."""
        if not len(rows):
            return np.zeros(self.width)
        low, high = self.starts[rows], self.starts[rows + 1]
        whole = self.entries.view(np.int64)  # numbers are copied faster than records
        held = np.concatenate([whole[a:b] for a, b in zip(low.tolist(), high.tolist())]).view(ENTRY)
        return np.bincount(held["example"], np.repeat(weights, high - low) * held["weight"], self.width)


def _reached(cosines: np.ndarray, best: np.ndarray, k: int) -> np.ndarray:
    """A cosine that at least ``k`` examples reach, per text: the ``k``-th best of the blocks' largest."""
    tops = best if best.shape[1] >= k else cosines.reshape(len(cosines), -1)
    k = min(k, tops.shape[1])
    return np.partition(tops, -k, axis=1)[:, -k]


@dataclass
class NeighbourIndex:
    """Examples by word, in blocks; vectors have unit length and common words come first."""

    words: dict[str, int]
    importance: np.ndarray
    toxic: np.ndarray
    doc_ids: np.ndarray
    weights: WordRows  # words x examples, padded to whole blocks
    alike: np.ndarray  # the examples in the order in which blocks hold them
    common: np.ndarray  # blocks x common words x examples of a block
    block_max: np.ndarray  # common words x blocks
    background: float

    def vector(self, counts: Counter) -> tuple[np.ndarray, np.ndarray] | None:
        """Word numbers and unit-length weights of a text; None without an indexed word."""
        rows = np.fromiter(map(self.words.get, counts, repeat(-1)), np.int64, len(counts))
        known = rows >= 0
        if not known.any():
            return None
        rows, times = rows[known], np.fromiter(counts.values(), np.float64, len(counts))[known]
        weights = (1 + np.log(times)) * self.importance[rows]
        return rows, weights / np.sqrt((weights**2).sum())

    def nearest(self, rows: np.ndarray, weights: np.ndarray, k: int) -> list[tuple[float, int]]:
        """The ``k`` examples of largest cosine above 0, ties to the smaller ``doc_id``."""
        return self.nearest_of([(rows, weights)], k)[0]

    def nearest_of(self, vectors: list[tuple[np.ndarray, np.ndarray]], k: int) -> list[list[tuple[float, int]]]:
        """``nearest`` for several texts at once."""
        shares = np.zeros((len(vectors), len(self.block_max)), dtype=np.float32)
        rare = np.empty((len(vectors), self.weights.width))
        common = []
        for share, sums, (rows, weights) in zip(shares, rare, vectors):
            often = rows < len(self.block_max)
            common.append((rows[often], weights[often]))
            share[rows[often]] = weights[often]
            sums[:] = self.weights.products(rows[~often], weights[~often])
        cosines = rare.astype(np.float32).take(self.alike, axis=1).reshape(len(vectors), -1, BLOCK)
        bounds = cosines.max(axis=2) + shares @ self.block_max
        first = min(FIRST_BLOCKS, bounds.shape[1])
        promising = bounds >= np.partition(bounds, -first, axis=1)[:, -first, None]
        self._add_common(cosines, shares, promising)
        reached = _reached(cosines, cosines.max(axis=2), k)[:, None] - 1e-5
        self._add_common(cosines, shares, ~promising & (bounds >= reached))
        least = np.maximum(_reached(cosines, cosines.max(axis=2), k), 1e-5) - 1e-5
        found = []
        for sums, row, bound, (rows, weights) in zip(rare, cosines.reshape(rare.shape), least, common):
            near = np.flatnonzero(row > bound)
            if len(near) > k:
                near = near[row[near] >= np.partition(row[near], -k)[-k] - 1e-5]
            held = self.common[near[:, None] // BLOCK, rows, near[:, None] % BLOCK]
            near = self.alike[near]
            exact = (sums[near] + held @ weights).round(9)
            order = np.lexsort((near, -exact))[:k]  # examples are in order of doc_id
            found.append([(c, i) for c, i in zip(exact[order].tolist(), near[order].tolist()) if c > 0])
        return found

    def _add_common(self, cosines: np.ndarray, shares: np.ndarray, wanted: np.ndarray) -> None:
        """Add what common words contribute to ``cosines``, for the ``wanted`` texts x blocks."""
        for block, texts in enumerate(wanted.T):
            texts = np.flatnonzero(texts)
            if len(texts):
                cosines[texts, block] += shares[texts] @ self.common[block]

    def scores(self, texts: list[str | None], k: int = NEIGHBOURS) -> list[tuple[float, list[int]]]:
        """Chance that each text is toxic, and the examples that speak for it."""
        vectors = [self.vector(word_counts(t)) for t in texts]
        compared = [v for v in vectors if v is not None]
        near = iter(self.nearest_of(compared, k) if compared else [])
        return [(self.background, []) if v is None else self._vote(next(near)) for v in vectors]

    def _vote(self, near: list[tuple[float, int]]) -> tuple[float, list[int]]:
        cosines, which = np.array([c for c, _ in near]), [i for _, i in near]
        votes = float(cosines @ self.toxic[which]) if near else 0.0
        score = (votes + PRIOR_WEIGHT * self.background) / (cosines.sum() + PRIOR_WEIGHT)
        return min(max(float(score), 0.0), 1.0), [int(self.doc_ids[i]) for i in which]


def _unevenness(toxic: np.ndarray, total: np.ndarray, rate: float) -> np.ndarray:
    """Minus the log of a bound on the chance of so many toxic examples among a word's ``total``."""
    share = toxic / total
    clean = np.where(share < 1, (1 - share) * np.log(np.maximum(1 - share, 1e-12) / max(1 - rate, 1e-12)), 0.0)
    found = total * (share * np.log(np.maximum(share, 1e-12) / max(rate, 1e-12)) + clean)
    return np.where(share > rate, found, 0.0)


def _by_likeness(common: np.ndarray) -> np.ndarray:
    """An order in which examples that use the same common words, such as those of one language, lie together.

    They are sorted by the sides on which they lie of the main directions in which examples differ.
    """
    _, axes = np.linalg.eigh(common @ common.T)
    sides = axes[:, ::-1][:, 1 : 1 + DIRECTIONS].T @ common > 0
    return np.lexsort(sides[::-1]) if len(sides) else np.arange(common.shape[1])


def build_index(
    examples: Iterable[tuple[int, int, dict[str, int]]], words: Iterable[str], background: float,
    word_chance: float = WORD_CHANCE,
) -> NeighbourIndex:
    """Index ``(doc_id, toxic, word counts)`` examples, in order of ``doc_id``, over ``words``."""
    numbers = {w: i for i, w in enumerate(sorted(words))}
    doc_ids, toxic, rows, times = [], [], [np.empty(0, np.int32)], [np.empty(0, np.float32)]
    for doc_id, is_toxic, counts in examples:
        doc_ids.append(doc_id)
        toxic.append(is_toxic)
        rows.append(np.fromiter(map(numbers.__getitem__, counts), np.int32, len(counts)))
        times.append(1 + np.log(np.fromiter(counts.values(), np.float32, len(counts))))
    padding = [0] * (max(1, math.ceil(len(doc_ids) / BLOCK)) * BLOCK - len(doc_ids))
    column = np.repeat(np.arange(len(doc_ids), dtype=np.int32), [len(r) for r in rows[1:]])
    row, weights = np.concatenate(rows), np.concatenate(times)
    toxic = np.array(toxic + padding)

    total = np.bincount(row, minlength=len(numbers))
    order = np.argsort(-total, kind="stable")
    place = np.empty(len(order), dtype=np.int32)
    place[order] = np.arange(len(order), dtype=np.int32)
    numbers = {w: i for w, i in zip(numbers, place.tolist())}
    row, total = place[row], total[order]

    uneven = _unevenness(np.bincount(row, toxic[column], len(total)), np.maximum(total, 1), toxic.sum() / max(1, len(doc_ids)))
    importance = PLAIN_WEIGHT + uneven / (uneven - math.log(word_chance))
    importance *= 1 + np.log((1 + len(doc_ids)) / (1 + total))
    weights = weights * importance[row]
    weights /= np.sqrt(np.bincount(column, weights**2, len(toxic)))[column]
    by_word = np.argsort(row, kind="stable")
    entries = np.empty(len(by_word), dtype=ENTRY)
    entries["example"], entries["weight"] = column[by_word], weights[by_word]
    held = WordRows(np.concatenate([[0], np.cumsum(total)]), entries, len(toxic))
    common = held[np.arange(int((total >= max(1, COMMON_SHARE * len(doc_ids))).sum()))]
    alike = _by_likeness(common)
    common = common[:, alike].reshape(len(common), len(toxic) // BLOCK, BLOCK)
    common = np.ascontiguousarray(common.swapaxes(0, 1))
    return NeighbourIndex(
        numbers, importance, toxic, np.array(doc_ids + padding), held, alike, common, common.max(axis=2).T, background
    )


def _example_words(examples: DataFrame) -> DataFrame:
    """``doc_id, toxic``, the signature of each example, its words and how often each occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            texts = batch["text"].to_pylist()
            counts = [word_counts(t) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["toxic"],
                 pa.array([signature(shingles(t)).tobytes() for t in texts], pa.binary()),
                 pa.array([" ".join(c) for c in counts], pa.string()),
                 pa.array([np.array([*c.values()], dtype=np.int32).tobytes() for c in counts], pa.binary())],
                ["doc_id", "toxic", "signature", "words", "times"],
            )

    return examples.select("doc_id", "toxic", "text").mapInArrow(
        count, "doc_id long, toxic int, signature binary, words string, times binary"
    )


def without_copies(signatures: np.ndarray, labels: np.ndarray) -> list[int]:
    """The rows left when of near copies with the same label only the first stays."""
    kept, known = [], defaultdict(list)
    for at, (lowest, label) in enumerate(zip(signatures, labels.tolist())):
        bands = [(label, i, band.tobytes()) for i, band in enumerate(lowest.reshape(BANDS, -1))]
        alike = list({other for band in bands for other in known.get(band, ())})
        if alike and ((signatures[alike] == lowest).mean(axis=1) >= COPY_SHARE).any():
            continue
        kept.append(at)
        for band in bands:
            known[band].append(at)
    return kept


def fit_toxicity_index(
    documents: DataFrame, labels: DataFrame, examples: int = EXAMPLES, word_chance: float = WORD_CHANCE
) -> NeighbourIndex:
    """Index every word of up to ``examples`` labelled documents.

    Of near copies with the same label one example stays, so that a text copied
    many times does not make all its words look toxic.  Without toxic examples
    every text scores 0.
    """
    labelled = labels.select("doc_id", F.col("toxic").cast("int")).where("toxic is not null and doc_id is not null")
    chosen = labelled.where(~held_out()).orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(examples)
    found = _example_words(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")).toArrow()
    doc_ids, toxic = found["doc_id"].to_numpy(), found["toxic"].to_numpy()
    order = np.lexsort((toxic, doc_ids))
    packed = b"".join(found["signature"].to_pylist())
    signatures = np.frombuffer(packed, dtype=np.uint32).reshape(-1, POSITIONS)
    distinct = order[without_copies(signatures[order], toxic[order])] if len(order) else order
    total, n_toxic = len(distinct), int(toxic[distinct].sum())
    if not 0 < n_toxic < total:
        return build_index([], [], float(n_toxic > 0))
    words, times = found["words"].to_pylist(), found["times"].to_pylist()
    counted = (
        (int(doc_ids[i]), int(toxic[i]), dict(zip(words[i].split(" "), np.frombuffer(times[i], np.int32).tolist())))
        for i in distinct if words[i]
    )
    known = set()
    for i in distinct:
        known.update(words[i].split())
    return build_index(counted, known, n_toxic / total, word_chance)


def toxicity_of(text: Column | str, index: NeighbourIndex) -> Column:
    """``struct<score, evidence>``: the chance that a text is toxic and its nearest examples.

    Null and empty texts, and texts that share no word with any example, get the background
    rate and no evidence.
    """

    def score(texts: pa.Array) -> pa.Array:
        found = []
        for start in range(0, len(texts), TEXTS):
            found += index.scores(texts[start : start + TEXTS].to_pylist())
        scores, evidence = zip(*found) if found else ((), ())
        return pa.StructArray.from_arrays(
            [pa.array(scores, pa.float64()), pa.array(evidence, pa.list_(pa.int64()))], ["score", "evidence"]
        )

    return F.arrow_udf(score, "struct<score:double,evidence:array<bigint>>")(text)


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, with the ids of the examples behind it."""
    documents = read_documents(spark, tables_dir).select("doc_id", "text")
    index = fit_toxicity_index(documents, read_labels(spark, tables_dir))
    scored = documents.select("doc_id", held_out().alias("held_out"), toxicity_of("text", index).alias("found"))
    return scored.select(
        "doc_id", "held_out", "found.score",
        (F.col("found.score") >= 0.5).cast("int").alias("predicted"), "found.evidence",
    )
