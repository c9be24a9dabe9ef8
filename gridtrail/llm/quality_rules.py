"""Quality rules: counted basics, then likeness to trusted text.

Two multinomials over hashed byte trigrams describe the whole corpus and the
part of it that is trusted.  A text's score is the mean, over its trigrams, of
the logarithm of how much likelier the trusted one makes them.  Every text is
kept or not by fixed thresholds; nothing is drawn at random.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtrail.llm.corpus import read_documents, read_labels, sliced
from gridtrail.llm.ngrams import trigram_counts

FEATURE_BITS = 13
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Mean log-likelihood ratio a text must reach.
MIN_LIKENESS = -0.5

_SYMBOLS = "#*$%&|<>"
_WHITE_SPACE = " \t\n\x0b\f\r"
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word run found at least twice."""
    if len(words) < 4:
        return 0
    ids = np.fromiter(map(hash, words), dtype=np.int64, count=len(words)).view(np.uint64)
    runs = ids[:-2] * np.uint64(0x9E3779B97F4A7C15) ^ ids[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F)
    runs = runs * np.uint64(0x165667B19E3779F9) + ids[2:]
    ordered = np.sort(runs)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return 0
    found = np.isin(runs, again)
    covered = np.zeros(len(words), dtype=bool)
    for shift in range(3):
        covered[shift : shift + len(runs)] |= found
    return int(covered.sum())


def text_basics(text: str | None) -> tuple[int, int, int, int, int]:
    """The counts named in ``_COUNTS``; words are runs without ASCII white space."""
    if not text:
        return 0, 0, 0, 0, 0
    data = text.encode("utf-8", "replace")
    words = data.split()
    seen, repeated_lines = set(), 0
    for line in data.split(b"\n"):
        if line in seen:
            repeated_lines += 1
        elif line.strip():
            seen.add(line)
    return (
        len(words),
        len(text) - sum(map(text.count, _WHITE_SPACE)),
        sum(map(text.count, _SYMBOLS)),
        repeated_lines,
        repeated_words(words),
    )


def fit_likeness(documents: DataFrame, trusted: DataFrame, bits: int = FEATURE_BITS) -> np.ndarray:
    """Log ratio of trusted to overall trigram shares for each bucket.

    Counts cover every document; ``trusted`` holds ``doc_id`` of the trusted
    ones, of which there may be any number.
    """
    known = trusted.select("doc_id").distinct().withColumn("trusted", F.lit(True))
    marked = documents.select("doc_id", "text").join(known.hint("shuffle_hash"), "doc_id", "left")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, 1 << bits), dtype=np.int64)
        for batch in sliced(batches):
            for text, is_trusted in zip(batch["text"], batch["trusted"].to_pylist()):
                counts = trigram_counts(text.as_py(), bits)
                totals[0] += counts
                if is_trusted:
                    totals[1] += counts
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(1 << bits, dtype=np.int32)), pa.array(totals[0]), pa.array(totals[1])],
            ["bucket", "corpus", "trusted"],
        )

    parts = marked.select("text", "trusted").mapInArrow(count, "bucket int, corpus long, trusted long")
    totals = np.zeros((2, 1 << bits))
    for bucket, corpus, target in parts.groupBy("bucket").agg(F.sum("corpus"), F.sum("trusted")).collect():
        totals[:, bucket] = corpus, target
    if not totals[1].any():
        return np.zeros(1 << bits)
    shares = (totals + 1) / (totals + 1).sum(axis=1, keepdims=True)
    return np.log(shares[1] / shares[0])


def assess_text(text: Column | str, ratios: np.ndarray) -> Column:
    """``struct`` of the basic counts and ``likeness``; null and empty texts have zeros."""
    bits = len(ratios).bit_length() - 1

    def assess(texts: pa.Array) -> pa.Array:
        rows, likeness = [], []
        for scalar in texts:
            text = scalar.as_py()
            counts = trigram_counts(text, bits)
            rows.append(text_basics(text))
            likeness.append(float(counts @ ratios) / max(int(counts.sum()), 1))
        columns = [pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * 5)]
        return pa.StructArray.from_arrays([*columns, pa.array(likeness, pa.float64())], [*_COUNTS, "likeness"])

    fields = ",".join(f"{c}:bigint" for c in _COUNTS)
    return F.arrow_udf(assess, f"struct<{fields},likeness:double>")(text)


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The basic counts of every document, whether they fail it, and whether it is kept."""
    documents = read_documents(spark, tables_dir).select("doc_id", "text")
    trusted = read_labels(spark, tables_dir).where("quality = 1 and doc_id is not null")
    ratios = fit_likeness(documents, trusted)
    assessed = documents.select("doc_id", assess_text("text", ratios).alias("a")).select("doc_id", "a.*")
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    return assessed.select(
        "doc_id", *_COUNTS, failed.alias("base_failed"),
        (~failed & (F.col("likeness") >= MIN_LIKENESS)).alias("kept"), "likeness",
    )
