"""Pack tokenised documents into sequences of a fixed length.

Every document becomes its token ids plus an end id.  Documents longer than a
sequence are cut into pieces of full length and a last, shorter one; no other
document is cut.  Pieces are placed by bounded-space best-fit: a fixed number
of sequences is open at a time, each piece goes to the open sequence where it
leaves the least room, and when a new sequence is needed and all places are
taken, the fullest one closes first.

Tokenising runs where the documents are read.  Only one short row per piece is
shuffled, into partitions sized by adaptive execution, and each partition packs
its pieces as they stream by.  Memory does not grow with the partition, and a
lost partition is packed anew from its own input alone.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers import Tokenizer

from gridtrail.llm.corpus import Remembered, read_documents, sliced, tokenizer_file

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_ID = 1
OPEN_SEQUENCES = 1024
REMEMBERED_WORDS = 500_000
REMEMBERED_PARTS = 300_000

# How the tokenizer file cuts a lower-cased word into parts.
PART_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"""

# Room for this many sequences in each partition's range of sequence ids.
_IDS_PER_PARTITION = 1 << 40


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _byte_characters() -> dict[int, int]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from 256 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {byte: 256 + i for i, byte in enumerate(others)}


class WordEncoder:
    """Encodes text word by word with a tokenizer whose tokens never span white space.

    Words in Latin-1 need none of the tokenizer's normalising but lower case, so
    their parts go straight to its model; all others take its full path.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings are ordinary text here
        self.model = self.tokenizer.model
        self.pattern = regex.compile(PART_PATTERN)
        self.characters = _byte_characters()
        self.latin_words = Remembered(self._encode_latin_word, REMEMBERED_WORDS)
        self.parts = Remembered(self._encode_part, REMEMBERED_PARTS)

    def _encode_part(self, part: str) -> bytes:
        if not (part.isascii() and part.isprintable()):
            part = part.encode("utf-8").decode("latin-1").translate(self.characters)
        return _packed([t.id for t in self.model.tokenize(part)])

    def _encode_latin_word(self, word: str) -> bytes:
        return b"".join(map(self.parts.__getitem__, self.pattern.findall(word)))

    def _encode_words(self, text: str) -> bytes:
        return _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return b"".join(map(self._encode_words, text.split("\n")))
        words = text.lower().replace("\n", " ").split(" ")
        return b"".join(map(self.latin_words.__getitem__, words))


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizer file, built once in each worker process."""
    return WordEncoder(path)


class BestFit:
    """Open sequences by free room, with one bit for each size of room that occurs."""

    def __init__(self, capacity: int, open_limit: int, first_id: int):
        self.capacity, self.open_limit, self.next_id = capacity, open_limit, first_id
        self.rooms = 0  # bit r is set while a sequence with room r is open
        self.open: dict[int, list[int]] = {}
        self.count = 0

    def _take(self, room: int) -> int:
        held = self.open[room]
        sequence = held.pop()
        if not held:
            del self.open[room]
            self.rooms ^= 1 << room
        self.count -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """The sequence and offset for a piece of ``length`` tokens."""
        fitting = self.rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(room)
        else:
            if self.count >= self.open_limit:
                self._take((self.rooms & -self.rooms).bit_length() - 1)
            room, sequence = self.capacity, self.next_id
            self.next_id += 1
        left = room - length
        if left:
            self.open.setdefault(left, []).append(sequence)
            self.rooms |= 1 << left
            self.count += 1
        return sequence, self.capacity - room


def token_pieces(
    documents: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID
) -> DataFrame:
    """One row per piece of a document: its number, start, length and checksum of its ids.

    Reads ``doc_id`` and ``text``; other columns are ignored.  A null or empty
    text is a piece that holds the end id only.
    """
    end = _packed([end_id])

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_path)
        for batch in sliced(batches):
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                ids = encoder.encode(text or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = list(zip(*rows))
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return documents.select("doc_id", "text").mapInArrow(
        pieces, "doc_id long, piece int, start long, length long, ids_crc32 long"
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, open_sequences: int = OPEN_SEQUENCES
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length`` up to ``capacity``.

    Columns of these two names are replaced.  Sequences are filled without gaps.
    """
    pieces = pieces.drop("sequence_id", "offset")
    schema = StructType(
        [*pieces.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())]
    )

    names = schema.names

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = None
        for batch in batches:
            if not batch.num_rows:
                continue
            if bins is None:
                partition = batch.column(len(names) - 2)[0].as_py()
                bins = BestFit(capacity, open_sequences, partition * _IDS_PER_PARTITION)
            placed = [bins.place(length) for length in batch["length"].to_pylist()]
            sequences, offsets = zip(*placed)
            kept = batch.columns[: len(names) - 2]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(sequences, pa.int64()), pa.array(offsets, pa.int64())],
                names,
            )

    spread = pieces.hint("rebalance", *[F.col(c) for c in ("doc_id", "piece")])
    # In a fixed order, a partition that is computed again is packed as before.
    numbered = spread.sortWithinPartitions("doc_id", "piece").select("*", F.spark_partition_id())
    return numbered.mapInArrow(pack, schema)


def pack_documents(
    documents: DataFrame, tokenizer_dir: str | None = None, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenise documents and pack them into sequences of at most ``capacity`` tokens."""
    path = tokenizer_file(TOKENIZER_FILE, tokenizer_dir)
    return pack_pieces(token_pieces(documents, path, capacity), capacity)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed training sequences."""
    return pack_documents(read_documents(spark, tables_dir))
