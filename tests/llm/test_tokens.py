import hashlib
import struct
import zlib

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gridtrail.llm import byte_bpe, packing
from gridtrail.llm.corpus import read_documents, tokenizer_file

ODD_TEXTS = [None, "", " ", "a", "It's  two\n\n spaces \t", "日本語 Ünïcode ²½ \x00\x1c\x85", "ab" * 5000, "!" * 3000, "we'll WE'LL"]


@pytest.fixture(scope="module")
def ranks_path():
    return tokenizer_file(byte_bpe.RANK_FILE)


@pytest.fixture(scope="module")
def reference(ranks_path):
    ranks = byte_bpe.read_ranks(ranks_path)
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


pieces = st.sampled_from([" ", " ", "\n", "\t", "a", "the", "'s", "é", "日", "!!", "12", "\xa0", "😀", "ing", "\x00"])


@settings(max_examples=300, deadline=None)
@given(st.one_of(st.text(max_size=60), st.lists(pieces, max_size=30).map("".join)))
def test_ids_equal_those_of_the_merge_procedure(ranks_path, reference, text):
    codec = byte_bpe.codec(ranks_path)
    ids = list(struct.unpack(f"{len(codec.encode(text)) // 4}i", codec.encode(text)))
    assert ids == reference.encode_ordinary(text)
    assert codec.decode(ids) == text.encode()


def test_columns_hold_ids_and_the_text_again(documents, ranks_path, reference):
    ids = documents(*ODD_TEXTS).withColumn("ids", byte_bpe.encode_text("text", ranks_path))
    rows = ids.withColumn("back", byte_bpe.decode_ids("ids", ranks_path)).collect()
    assert len(rows) == len(ODD_TEXTS)
    for row in rows:
        assert row["ids"] == reference.encode_ordinary(row["text"] or "")
        assert bytes(row["back"]).decode() == (row["text"] or "")


def test_packing_places_every_token_once(documents):
    long_text = " ".join(f"word{i}" for i in range(9000))
    docs = documents(*ODD_TEXTS, long_text, "same", "same").withColumnRenamed("source", "offset")
    tokenizer = Tokenizer.from_file(tokenizer_file(packing.TOKENIZER_FILE))
    tokenizer.encode_special_tokens = True
    rows = packing.pack_documents(docs).collect()
    by_doc, by_sequence = {}, {}
    for row in rows:
        by_doc.setdefault(row["doc_id"], []).append(row)
        by_sequence.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for doc in docs.collect():
        ids = [*tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids, packing.END_ID]
        found = sorted(by_doc.pop(doc["doc_id"]), key=lambda r: r["piece"])
        assert [r["piece"] for r in found] == list(range(len(found)))
        for row in found:
            part = ids[row["start"] : row["start"] + row["length"]]
            assert row["ids_crc32"] == zlib.crc32(struct.pack(f"<{len(part)}I", *part))
        assert [r["length"] for r in found[:-1]] == [packing.SEQUENCE_TOKENS] * (len(found) - 1)
        assert sum(r["length"] for r in found) == len(ids)
    for places in by_sequence.values():
        filled = 0
        for offset, length in sorted(places):
            assert offset == filled
            filled += length
        assert filled <= packing.SEQUENCE_TOKENS


def test_packing_wastes_little_room():
    lengths = [(i * 7919) % 3000 + 1 for i in range(20_000)]
    bins = packing.BestFit(4096, 256, 0)
    for length in lengths:
        bins.place(length)
    assert bins.next_id <= 1.03 * sum(lengths) / 4096


def test_the_fullest_sequence_closes_first():
    bins = packing.BestFit(10, 2, 0)
    assert [bins.place(n) for n in (6, 7, 9)] == [(0, 0), (1, 0), (2, 0)]
    assert bins.place(3) == (0, 6)  # the one with 7 was closed for the one with 9


def test_empty_tables_give_empty_results(documents, ranks_path):
    assert packing.pack_documents(documents()).count() == 0
    assert documents().select(byte_bpe.encode_text("text", ranks_path)).count() == 0


def test_digests_are_those_of_the_ids_and_the_text(spark, odd_tables, reference):
    texts = {r["doc_id"]: r["text"] or "" for r in read_documents(spark, odd_tables).collect()}
    for row in byte_bpe.token_digests(spark, odd_tables).collect():
        ids = reference.encode_ordinary(texts[row["doc_id"]])
        assert row["n_tokens"] == len(ids) and row["round_trip"]
        assert row["ids_sha256"] == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()


def test_packing_keeps_columns_of_any_name(spark):
    pieces = spark.createDataFrame(
        [(i, 0, 5 + i % 7, f"p{i}") for i in range(50)], "doc_id long, piece int, length long, partition string"
    )
    rows = packing.pack_pieces(pieces, capacity=16).collect()
    assert sorted((r["doc_id"], r["partition"]) for r in rows) == [(i, f"p{i}") for i in range(50)]
    ends = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 16
