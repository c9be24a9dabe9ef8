import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from gridtrail.llm.token_alignment import align_documents, aligned_documents


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    left = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    left.encode_special_tokens = True
    return left, sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")


def byte_of_sign():
    """The signs that stand for bytes in byte-level vocabularies: printable ones for themselves, then from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def aligned_plainly(texts, tokenizers):
    """Every pair of tokens compared by byte ranges, from the tokenizers' own output."""
    left, right = tokenizers
    signs, found, counts = byte_of_sign(), {}, Counter()
    for doc_id, text in texts:
        found[doc_id] = None
        if not text:
            continue
        a = left.encode(" " + text, add_special_tokens=False).ids
        b = right.encode(text)
        a_bytes = [bytes(signs[c] for c in left.id_to_token(i)) for i in a]
        b_bytes = [
            bytes([int(right.id_to_piece(i)[1:-1], 16)]) if right.is_byte(i)
            else right.id_to_piece(i).replace("▁", " ").encode()
            for i in b
        ]
        if not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            continue
        spans = []
        for ids, tokens in ((a, a_bytes), (b, b_bytes)):
            ends = [sum(map(len, tokens[: i + 1])) for i in range(len(tokens))]
            spans.append([(end - len(t), end, i) for end, t, i in zip(ends, tokens, ids)])
        links = [(i, j) for s, e, i in spans[0] for t, f, j in spans[1] if s < f and t < e]
        cuts = sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]})
        groups = [
            "|".join(",".join(str(i) for s, e, i in side if low <= s and e <= high) for side in spans)
            for low, high in zip([0, *cuts], cuts)
        ]
        counts.update(links)
        found[doc_id] = len(a), len(b), len(cuts), links, hashlib.sha256(";".join(groups).encode()).hexdigest()
    highest = Counter()
    for (_, j), n in counts.items():
        highest[j] = max(highest[j], n)
    return {
        doc_id: (0, 0, 0, 0, 0, 0, "") if row is None else (
            *row[:3], len(row[3]), sum(counts[i, j] == highest[j] for i, j in row[3]),
            sum(counts[link] for link in row[3]), row[4],
        )
        for doc_id, row in found.items()
    }


# Texts made up for these tests.
TEXTS = [
    None, "", " ", "  two  spaces ", "The quick brown fox.", "The quick brown fox.", "<|endoftext|> <s> </s> <0x41>",
    "naïve café — 北京欢迎你 🙂🙃", "a▁b", "tab\tand\r\nlines\n\n\nend", "\x00\x01", "x" * 300, "don't stop, it's 1234567",
    " hard　space", "é é ﬁ ①",
]


def columns(r):
    return r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256


@pytest.mark.parametrize("chunk_bytes", [1, 60, 8_000_000])
def test_alignments_equal_a_comparison_of_all_token_pairs(documents, tokenizers, chunk_bytes):
    texts = list(enumerate(TEXTS))
    found = align_documents(documents(*texts).repartition(3), chunk_bytes=chunk_bytes).collect()
    assert {r.doc_id: columns(r) for r in found} == aligned_plainly(texts, tokenizers)


def test_pairs_of_large_ids_are_counted_apart(documents, tokenizers):
    # Made-up texts: the left ids of both words differ by a multiple of 4096, and both are linked to one right id.
    texts = [(1, "roaming"), (2, "rover"), (3, "rover")]
    found = align_documents(documents(*texts)).collect()
    assert {r.doc_id: columns(r) for r in found} == aligned_plainly(texts, tokenizers)


def test_job_aligns_every_document(spark, small_tables, tokenizers):
    texts = [tuple(r) for r in spark.read.parquet(f"{small_tables}/documents.parquet").select("doc_id", "text").collect()]
    found = {r.doc_id: columns(r) for r in aligned_documents(spark, small_tables).collect()}
    short = [(i, t) for i, t in texts if t and len(t) < 300]
    alone = aligned_plainly(short, tokenizers)
    assert len(found) == len(texts)
    assert {i: found[i][:4] + found[i][6:] for i, _ in short} == {i: r[:4] + r[6:] for i, r in alone.items()}


def test_empty_tables_and_repeated_rows(documents):
    assert align_documents(documents()).count() == 0
    once, twice = (align_documents(documents(*[(7, "same text")] * n)).collect() for n in (1, 2))
    assert [r.count_sum for r in twice] == [2 * once[0].count_sum] * 2
