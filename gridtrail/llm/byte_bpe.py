"""Byte-level BPE encoding and decoding as Arrow column functions.

A rank file lists the vocabulary: each token's bytes and its rank, which is
both its id and its merge priority.  Texts are first cut by a split pattern;
each match is encoded on its own.

The encoder never replays merges.  Bytes are mapped to Latin-1 characters so
that an Aho-Corasick automaton over the vocabulary finds the longest token at
every position.  The encoder takes longest tokens from left to right and steps
back to shorter ones where two neighbours could not have come out of the merge
procedure side by side.  That test only depends on the two tokens, so it is
remembered.  Each position is given up at most once, which keeps the work
linear in the text, and the result equals that of the merges.

Null texts encode as empty ones; an empty text has no tokens.
"""

from __future__ import annotations

import base64
from array import array
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtrail.llm.corpus import Remembered, read_documents, tokenizer_file

# The split pattern that belongs to the rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
RANK_FILE = "byte_bpe_50k.tiktoken"

# Entries that a worker process remembers at most.
REMEMBERED_CHUNKS = 600_000
REMEMBERED_PIECES = 300_000
REMEMBERED_PAIRS = 400_000

_CLOSE_SPACES = regex.compile(r"\s \s|  ")
_WORD_GAP = regex.compile(r"(?<=\S) (?=\S)")


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, from a file with one base64 token and rank a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(t): int(r) for t, r in (line.split() for line in lines if line.strip())}


def merge_bytes(text: bytes, ranks: dict[bytes, int], down_to: int = 1) -> list[bytes]:
    """The defining procedure: join the lowest-ranked neighbours while any can be joined.

    Ends earlier when only ``down_to`` parts are left.
    """
    parts = [text[i : i + 1] for i in range(len(text))]
    while len(parts) > down_to:
        joined = [ranks.get(a + b) for a, b in zip(parts, parts[1:])]
        best = min((r for r in joined if r is not None), default=None)
        if best is None:
            break
        at = joined.index(best)
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return parts


class BytePairCodec:
    """Encodes and decodes with one vocabulary; holds the automaton and the caches."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.pattern = regex.compile(pattern)
        self.automaton = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.automaton.add_word(token.decode("latin-1"), (rank, len(token) - 1))
        self.automaton.make_automaton()
        self.size = {rank: len(token) for token, rank in ranks.items()}
        self.shorter = Remembered(self._shorter, len(ranks) + 1)
        self.edges = Remembered(self._edges, len(ranks) + 1)
        self.adjacent = Remembered(self._adjacent, REMEMBERED_PAIRS)
        self.pieces = Remembered(self._encode_piece, REMEMBERED_PIECES)
        self.spaced = Remembered(lambda chunk: self._encode_chunk(" " + chunk), REMEMBERED_CHUNKS)

    def _shorter(self, rank: int) -> int:
        """The longest token that is a proper prefix of this one, or -1."""
        token = self.tokens[rank]
        for end in range(len(token) - 1, 0, -1):
            if (found := self.ranks.get(token[:end])) is not None:
                return found
        return -1

    def _edges(self, rank: int) -> tuple[list[int], list[int]]:
        """The tokens that stood at the left and right end of this one while it was merged.

        Each list runs from a single byte to the token itself.  Both are empty
        for a token that merging can't produce.
        """
        token = self.tokens[rank]
        if len(token) == 1:
            return [rank], [rank]
        halves = merge_bytes(token, self.ranks, down_to=2)
        if len(halves) > 2:
            return [], []
        left, right = (self.edges[self.ranks[half]] for half in halves)
        return [*left[0], rank], [*right[1], rank]

    def _adjacent(self, pair: tuple[int, int]) -> bool:
        """Whether merging the bytes of both tokens ends in exactly these two tokens.

        It does unless, at some moment, the parts that meet at the border could
        be joined before either of them grows on its own side.  A rank is also
        the moment of its merge; of equal ranks the leftmost goes first.
        """
        left, right = pair
        ends = self.edges[left][1] if left >= 0 else None
        starts = self.edges[right][0]
        if ends is None or not starts:
            return bool(starts)
        tokens, ranks, never = self.tokens, self.ranks, len(self.ranks) + 1
        i = j = 0
        while True:
            left_grows = ends[i + 1] if i + 1 < len(ends) else never
            right_grows = starts[j + 1] if j + 1 < len(starts) else never
            joined = ranks.get(tokens[ends[i]] + tokens[starts[j]], never)
            if joined < left_grows and joined <= right_grows and joined < never:
                return False
            if left_grows == right_grows == never:
                return True
            if left_grows <= right_grows:
                i += 1
            else:
                j += 1

    def _encode_piece(self, piece: str) -> bytes:
        return self.encode_piece(piece.encode("utf-8", "replace")).tobytes()

    def encode_piece(self, piece: bytes) -> array:
        """Token ids of one match of the split pattern."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return array("i", (whole,))
        size, shorter, adjacent, end = self.size, self.shorter, self.adjacent, len(piece)
        longest = [-1] * (end + 1)
        for last_byte, (rank, back) in self.automaton.iter(piece.decode("latin-1")):
            longest[last_byte - back] = rank  # later ends are longer tokens
        given_up = bytearray(end + 1)
        chosen = []
        at, last, candidate = 0, -1, longest[0]
        while at < end:
            after = at + size[candidate]
            if not given_up[after] and adjacent[last, candidate]:
                chosen.append(candidate)
                at, last, candidate = after, candidate, longest[after]
                continue
            candidate = shorter[candidate]
            while candidate < 0:
                given_up[at] = 1
                dropped = chosen.pop()
                at -= size[dropped]
                last = chosen[-1] if chosen else -1
                candidate = shorter[dropped]
        return array("i", chosen)

    def _encode_chunk(self, chunk: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, self.pattern.findall(chunk)))

    def encode(self, text: str) -> bytes:
        """Token ids of a whole text as packed 32-bit integers.

        No match of the pattern spans the gap before a single space between
        words, so the text is looked up word by word.
        """
        if not text:
            return b""
        if _CLOSE_SPACES.search(text):
            chunks = _WORD_GAP.split(text)
        else:
            chunks = text.split(" ")
        head = self._encode_chunk(chunks[0])
        return head + b"".join(map(self.spaced.__getitem__, chunks[1:]))

    def decode(self, ids) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def codec(path: str, pattern: str = SPLIT_PATTERN) -> BytePairCodec:
    """The codec of a rank file, built once in each worker process."""
    return BytePairCodec(read_ranks(path), pattern)


def _id_lists(packed: list[bytes]) -> pa.Array:
    offsets = np.zeros(len(packed) + 1, dtype=np.int32)
    np.cumsum([len(p) // 4 for p in packed], out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(packed), dtype=np.int32)))


def encode_text(text: Column | str, ranks_path: str, pattern: str = SPLIT_PATTERN) -> Column:
    """Token ids of a text column as ``array<int>``; null and empty texts give an empty array."""

    def encode(texts: pa.Array) -> pa.Array:
        encoder = codec(ranks_path, pattern)
        return _id_lists([encoder.encode(t.as_py() or "") for t in texts])

    return F.arrow_udf(encode, "array<int>")(text)


def encode_and_decode(text: Column | str, ranks_path: str) -> Column:
    """``struct<ids, decoded>``: a text's token ids and the bytes they stand for, in one pass."""

    def both(texts: pa.Array) -> pa.Array:
        coder = codec(ranks_path)
        packed = [coder.encode(t.as_py() or "") for t in texts]
        decoded = pa.array((coder.decode(np.frombuffer(p, dtype=np.int32).tolist()) for p in packed), pa.binary())
        return pa.StructArray.from_arrays([_id_lists(packed), decoded], ["ids", "decoded"])

    # Not marked deterministic, so that a plan with several uses of the result still computes it once.
    return F.arrow_udf(both, "struct<ids:array<int>,decoded:binary>").asNondeterministic()(text)


def decode_ids(ids: Column | str, ranks_path: str) -> Column:
    """The bytes that token ids stand for, as ``binary``; null ids give empty bytes."""

    def decode(lists: pa.Array) -> pa.Array:
        decoder = codec(ranks_path)
        return pa.array([decoder.decode(i.as_py() or ()) for i in lists], type=pa.binary())

    return F.arrow_udf(decode, "binary")(ids)


def token_digests(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of every document's ids and of the text decoded from them.

    The digest of the ids is taken over their decimal forms joined by spaces.
    Two equal digests mean equal token sequences; ``round_trip`` tells whether
    decoding gave back the text.
    """
    ranks_path = tokenizer_file(RANK_FILE, tokenizer_dir)
    documents = read_documents(spark, tables_dir).select("doc_id", "text")
    encoded = documents.select(
        "doc_id",
        F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("text_sha256"),
        encode_and_decode("text", ranks_path).alias("coded"),
    )
    decoded = encoded.select("doc_id", "text_sha256", "coded.*")
    digests = decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "text_sha256",
    )
    return digests.select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256",
        (F.col("decoded_sha256") == F.col("text_sha256")).alias("round_trip"),
    )
