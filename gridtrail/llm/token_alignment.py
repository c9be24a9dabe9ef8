"""Align the tokens that two tokenizers make of the same texts.

Every text is tokenised whole by both.  Where tokens of both end at the same byte and a
space begins the next ones, the text is cut: such anchors lie at most words' ends, so the
windows between them hold few tokens and the same windows come again and again.  A window
is known by its token ids, and a chunk of documents works out each distinct one once.

Within a window, byte offsets where tokens of both sides end cut them into groups, and two
tokens are linked where their byte ranges overlap.  How often a pair of ids is linked in all
texts tells which token of one vocabulary stands for which of the other.

Documents are handled in chunks of bounded size.  A chunk keeps each distinct window once,
so what goes to the count of all links grows with the distinct windows, not with the words;
the totals come back to each chunk for the pairs that it holds.  No task or broadcast
holds the pairs of the whole corpus.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gridtrail.llm.byte_bpe import RANK_FILE, SPLIT_PATTERN, codec, read_ranks
from gridtrail.llm.corpus import read_documents, tokenizer_file
from gridtrail.sources.tables import storage_root

PIECE_FILE = "piece_bpe_32k.model"
WORD_MARK = "▁"

# Bytes of text in a chunk, but for its last text.
CHUNK_BYTES = 8_000_000
# Longer texts go to the encoder whose split pattern can take any run of spaces.
LONGEST_SPLIT = 100_000
# A pair of ids is one number: the left id times this plus the right one.
PAIR_BASE = 1 << 20

_NO_IDS = np.empty(0, dtype=np.int32)


class Vocabulary:
    """The bytes of every token: their number, and whether a space comes first."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.size = np.array([len(t) for t in tokens], dtype=np.int64)
        self.spaced = np.array([t.startswith(b" ") for t in tokens])
        self.numbers = np.array([str(i) for i in range(len(tokens))], dtype=object)


class TokenAligner:
    """Tokenises with both vocabularies and aligns the results.

    The left side is the byte-level vocabulary of a rank file, the right one that of a
    SentencePiece model.
    """

    def __init__(self, ranks_path: str, pieces_path: str):
        ranks = read_ranks(ranks_path)
        self.ranks_path = ranks_path
        self.bytes = tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=pieces_path)
        self.left = Vocabulary(sorted(ranks, key=ranks.get))
        self.right = Vocabulary([self._piece_bytes(i) for i in range(self.pieces.vocab_size())])

    def _piece_bytes(self, piece: int) -> bytes:
        name = self.pieces.id_to_piece(piece)
        if self.pieces.is_byte(piece):
            return bytes([int(name[1:-1], 16)])
        return name.replace(WORD_MARK, " ").encode()

    def _left_ids(self, text: str) -> np.ndarray:
        if len(text) > LONGEST_SPLIT:
            return np.frombuffer(codec(self.ranks_path).encode(text), dtype=np.int32)
        return np.array(self.bytes.encode_ordinary(text), dtype=np.int32)

    def tokenize(self, texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Both id sequences of each text; none where the bytes of the tokens are not the text's.

        The tokenizers see the text after a space, which the right one adds by itself.
        """
        tokenized = []
        for text in texts:
            right = self.pieces.encode(text) if text else []
            if not text or b"".join(map(self.right.tokens.__getitem__, right)) != f" {text}".encode("utf-8", "replace"):
                tokenized.append((_NO_IDS, _NO_IDS))
            else:
                tokenized.append((self._left_ids(f" {text}"), np.array(right, dtype=np.int32)))
        return tokenized

    def windows(self, left: list[np.ndarray], right: list[np.ndarray]) -> tuple[list[bytes], np.ndarray]:
        """All windows of some texts, none of them empty, and the number of windows in each text.

        A window holds its left ids and then the right ones, those as their bitwise complements.
        """
        lefts, rights = np.concatenate(left), np.concatenate(right)
        left_ends, right_ends = np.cumsum(self.left.size[lefts]), np.cumsum(self.right.size[rights])
        last = np.cumsum([len(ids) for ids in left]) - 1
        beside = np.searchsorted(right_ends, left_ends)
        anchored = right_ends[beside] == left_ends
        anchored[:-1] &= self.left.spaced[lefts[1:]]
        anchored[:-1] &= self.right.spaced[rights[np.minimum(beside[:-1] + 1, len(rights) - 1)]]
        anchored[last] = True
        stops = np.flatnonzero(anchored)
        left_stops, right_stops = stops + 1, beside[stops] + 1
        left_counts, right_counts = np.diff(left_stops, prepend=0), np.diff(right_stops, prepend=0)
        joined = np.empty(len(lefts) + len(rights), dtype=np.int32)
        joined[np.arange(len(lefts)) + np.repeat(right_stops - right_counts, left_counts)] = lefts
        joined[np.arange(len(rights)) + np.repeat(left_stops, right_counts)] = ~rights
        packed, cuts = joined.tobytes(), (4 * (left_stops + right_stops)).tolist()
        keys = [packed[a:b] for a, b in zip([0, *cuts], cuts)]
        return keys, np.diff(np.searchsorted(stops, last) + 1, prepend=0)

    def align(self, windows: list[bytes]) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Groups of each window as text, their number, the number of its links, and the linked pairs.

        The groups read ``a1,a2|b1;a3|b2,b3;``.  Both sides of a window span the same bytes, so
        the windows are laid end to end and aligned in one go.
        """
        ids = np.frombuffer(b"".join(windows), dtype=np.int32)
        window = np.repeat(np.arange(len(windows)), [len(w) // 4 for w in windows])
        is_left = ids >= 0
        lefts, rights, window = ids[is_left], ~ids[~is_left], window[is_left]
        left_ends, right_ends = np.cumsum(self.left.size[lefts]), np.cumsum(self.right.size[rights])

        # Between two neighbouring ends of either side lies the overlap of one pair of tokens.
        ends = np.union1d(left_ends, right_ends)
        first, second = np.searchsorted(left_ends, ends), np.searchsorted(right_ends, ends)
        pairs = lefts[first].astype(np.int64) * PAIR_BASE + rights[second]
        n_links = np.bincount(window[first], minlength=len(windows))

        left_closes, right_closes = np.isin(left_ends, right_ends), np.isin(right_ends, left_ends)
        n_groups = np.bincount(window[left_closes], minlength=len(windows))
        left_stops, right_stops = np.flatnonzero(left_closes) + 1, np.flatnonzero(right_closes) + 1
        left_counts, right_counts = np.diff(left_stops, prepend=0), np.diff(right_stops, prepend=0)
        signs = np.empty(len(ids), dtype=object)
        at_left = np.arange(len(lefts)) + np.repeat(right_stops - right_counts, left_counts)
        at_right = np.arange(len(rights)) + np.repeat(left_stops, right_counts)
        signs[at_left] = self.left.numbers[lefts] + np.where(left_closes, "|", ",").astype(object)
        signs[at_right] = self.right.numbers[rights] + np.where(right_closes, ";", ",").astype(object)
        signs, cuts = signs.tolist(), np.cumsum([len(w) // 4 for w in windows]).tolist()
        return ["".join(signs[a:b]) for a, b in zip([0, *cuts], cuts)], n_groups, n_links, pairs


@lru_cache(maxsize=1)
def token_aligner(ranks_path: str, pieces_path: str) -> TokenAligner:
    """One aligner in each worker process."""
    return TokenAligner(ranks_path, pieces_path)


# What a chunk leaves behind: a row for each document, and one with its distinct windows and pairs.
_CHUNK_SCHEMA = pa.schema([
    ("chunk", pa.int64()), ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()),
    ("n_groups", pa.int64()), ("n_links", pa.int64()), ("groups_sha256", pa.string()), ("windows", pa.binary()),
    ("pairs", pa.list_(pa.int64())), ("times", pa.list_(pa.int64())),
    ("window_pairs", pa.binary()), ("window_links", pa.binary()),
])
_RESULT = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
)


def _digest(groups: str) -> str:
    return hashlib.sha256(groups[:-1].encode()).hexdigest() if groups else ""


def align_texts(aligner: TokenAligner, doc_ids: list, texts: list[str | None]) -> tuple[dict, dict]:
    """The alignments of a chunk: columns of its documents, and its distinct windows and pairs.

    A document's ``windows`` are numbers of distinct windows.  These have their links one
    after the other in ``window_pairs``, as places in ``pairs``; ``window_links`` tells how many
    each has, and ``times`` how often the chunk links each pair.
    """
    tokenized = aligner.tokenize(texts)
    whole = [at for at, (left, _) in enumerate(tokenized) if len(left)]
    used = [_NO_IDS] * len(texts)
    groups, n_groups, n_links, uses, links = [], _NO_IDS, _NO_IDS, _NO_IDS, _NO_IDS
    if whole:
        windows, counts = aligner.windows([tokenized[at][0] for at in whole], [tokenized[at][1] for at in whole])
        known: dict[bytes, int] = {}
        sequence = np.array([known.setdefault(window, len(known)) for window in windows], dtype=np.int32)
        for at, part in zip(whole, np.split(sequence, np.cumsum(counts)[:-1])):
            used[at] = part
        uses = np.bincount(sequence)
        groups, n_groups, n_links, links = aligner.align(list(known))
    pairs, places = np.unique(links, return_inverse=True)
    times = np.bincount(places, np.repeat(uses, n_links), len(pairs))
    documents = {
        "doc_id": doc_ids,
        "n_a": [len(left) for left, _ in tokenized],
        "n_b": [len(right) for _, right in tokenized],
        "n_groups": [int(n_groups[part].sum()) for part in used],
        "n_links": [int(n_links[part].sum()) for part in used],
        "groups_sha256": [_digest("".join(map(groups.__getitem__, part.tolist()))) for part in used],
        "windows": [part.tobytes() for part in used],
    }
    return documents, {
        "pairs": [pairs.astype(np.int64)], "times": [times.astype(np.int64)],
        "window_pairs": [places.astype(np.int32).tobytes()], "window_links": [n_links.astype(np.int32).tobytes()],
    }


def _chunks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[list, list]]:
    """Ids and texts, as many at a time as hold ``size`` bytes."""
    doc_ids, texts, held = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            doc_ids.append(doc_id)
            texts.append(text.as_py())
            held += len(texts[-1] or "")
            if held >= size:
                yield doc_ids, texts
                doc_ids, texts, held = [], [], 0
    if texts:
        yield doc_ids, texts


def _with_totals(rows: pa.Table, totals: pa.Table) -> pa.Table:
    """The documents of a chunk, with what the whole corpus says about their links."""
    is_chunk = rows["window_pairs"].is_valid()
    documents, windows = rows.filter(pc.invert(is_chunk)), rows.filter(is_chunk)
    totals = totals.sort_by("place")
    places = np.frombuffer(windows["window_pairs"][0].as_py(), dtype=np.int32)
    n_links = np.frombuffer(windows["window_links"][0].as_py(), dtype=np.int32)
    sums = []
    for name in ("best", "total"):
        of_links = totals[name].to_numpy()[places].astype(np.int64) if len(places) else np.empty(0, np.int64)
        until = np.concatenate([[0], np.cumsum(of_links)])
        stops = np.cumsum(n_links)
        of_windows = until[stops] - until[stops - n_links]
        used = [np.frombuffer(part.as_py(), dtype=np.int32) for part in documents["windows"]]
        sums.append(pa.array([int(of_windows[part].sum()) for part in used], pa.int64()))
    kept = documents.select(["doc_id", "n_a", "n_b", "n_groups", "n_links"])
    kept = kept.append_column("n_best", sums[0]).append_column("count_sum", sums[1])
    return kept.append_column("groups_sha256", documents["groups_sha256"])


def align_documents(
    documents: DataFrame, tokenizer_dir: str | None = None, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """One row per document with its tokens, groups and links, and how common the links are.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored.  ``n_a`` and ``n_b``
    count the tokens of both sides.  ``count_sum`` adds up, over the document's links, how
    often the corpus links the same two ids; ``n_best`` counts links whose right id is
    linked with no other left id more often.  ``groups_sha256`` is the digest of all groups, written
    ``a1,a2|b1;a3|b2,b3``.  Null and empty texts have no tokens, nor have texts that one of
    the tokenizers changes; their numbers are 0 and their digest is empty.
    """
    spark = documents.sparkSession
    paths = tokenizer_file(RANK_FILE, tokenizer_dir), tokenizer_file(PIECE_FILE, tokenizer_dir)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for number, (doc_ids, texts) in enumerate(_chunks(batches, chunk_bytes)):
            for columns in align_texts(token_aligner(*paths), doc_ids, texts):
                size = len(next(iter(columns.values())))
                columns["chunk"] = [first + number] * size
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns.get(f.name, [None] * size), f.type) for f in _CHUNK_SCHEMA], schema=_CHUNK_SCHEMA
                )

    path = f"{storage_root(spark)}/token_alignment/{uuid.uuid4().hex}"
    schema = from_arrow_schema(_CHUNK_SCHEMA)
    documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, schema).write.parquet(path)

    def chunks() -> DataFrame:
        return spark.read.schema(schema).parquet(path)

    linked = chunks().where("pairs is not null").select(
        "chunk", F.posexplode(F.arrays_zip("pairs", "times")).alias("place", "link")
    )
    linked = linked.select("chunk", "place", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    totals = linked.groupBy("pair").agg(F.sum("times").alias("total"))
    right = F.col("pair").bitwiseAND(PAIR_BASE - 1).alias("right")
    # One row for each token of the right vocabulary at most.
    highest = F.broadcast(totals.groupBy(right).agg(F.max("total").alias("highest")))
    counted = (
        linked.drop("times").join(totals.select("*", right), "pair").join(highest, "right")
        .select("chunk", "place", "total", (F.col("total") == F.col("highest")).alias("best"))
    )
    return chunks().drop("pairs", "times").groupBy("chunk").cogroup(counted.groupBy("chunk")).applyInArrow(
        _with_totals, _RESULT
    )


def aligned_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Alignment of the byte-level and the piece tokens of every document."""
    return align_documents(read_documents(spark, tables_dir), tokenizer_dir)
