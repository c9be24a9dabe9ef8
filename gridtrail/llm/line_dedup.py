"""Drop lines that an earlier document already holds.

A line's key is the line without white space at its ends and with A-Z in lower
case.  Of every key that several documents share, only the document with the
smallest id keeps its lines; keys shorter than ``MIN_KEY_CHARS`` are left alone.

Lines travel as 128-bit hashes with their document and position, never as
text.  They are range-partitioned by hash and sorted within each partition by
document and position, so that the first document of every hash streams by
before the others.  A line that a third of all documents hold would still fill
one range; documents are therefore dealt into lanes that are part of the range
key.  Each lane finds its own first document, and a second pass over the lanes'
first documents, at most one per lane and hash, settles which of them is first
overall.

The outcome is a map per document from word number to a 64-bit word that has a
bit for each line to drop.  Words without such a line are left out, and so are
documents that keep every line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridtrail.llm.corpus import read_documents

MIN_KEY_CHARS = 10
LANES = 64
_WHITE_SPACE = " \t\n\x0b\f\r"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def line_keys(text: Column) -> Column:
    """The keys of a text's lines, in order; null and empty texts are one empty line.

    White space within the ends of a line survives folding, so folding the
    whole text first gives the same keys.
    """
    folded = F.translate(F.coalesce(text, F.lit("")), _UPPER, _UPPER.lower())
    return F.transform(F.split(folded, "\n"), lambda line: F.btrim(line, F.lit(_WHITE_SPACE)))


def hashed_lines(documents: DataFrame, min_chars: int = MIN_KEY_CHARS) -> DataFrame:
    """``doc_id``, ``position`` and the two hash halves of each line long enough to count."""
    known = documents.where(F.col("doc_id").isNotNull())
    lines = known.select("doc_id", F.posexplode(line_keys(F.col("text"))).alias("position", "key"))
    return lines.where(F.char_length("key") >= min_chars).select(
        "doc_id",
        "position",
        F.xxhash64("key").alias("hash"),
        F.xxhash64(F.lit(1), "key").alias("hash2"),
    )


def repeated_lines(documents: DataFrame, min_chars: int = MIN_KEY_CHARS, lanes: int = LANES) -> DataFrame:
    """``doc_id`` and ``position`` of every line whose key a smaller ``doc_id`` holds."""
    lines = hashed_lines(documents.select("doc_id", "text"), min_chars).withColumn(
        "lane", F.pmod(F.xxhash64("doc_id"), F.lit(lanes)).cast("int")
    )
    ranged = lines.repartitionByRange("hash", "hash2", "lane")
    in_lane = Window.partitionBy("hash", "hash2", "lane").orderBy("doc_id", "position")
    streamed = ranged.withColumn("later", F.col("doc_id") > F.first("doc_id").over(in_lane))
    # Later documents of a lane are settled and stay in it; its first one meets those of other lanes.
    met = streamed.withColumn("meeting", F.when(F.col("later"), F.col("lane")).otherwise(F.lit(-1)))
    across = Window.partitionBy("hash", "hash2", "meeting").orderBy("doc_id", "position")
    settled = met.withColumn("later", F.col("later") | (F.col("doc_id") > F.first("doc_id").over(across)))
    return settled.where("later").select("doc_id", "position")


def drop_bitmaps(repeated: DataFrame) -> DataFrame:
    """``doc_id`` and ``drops``: word number to the bits of the positions to drop."""
    bit = F.expr("shiftleft(1L, cast(position % 64 as int))")
    words = repeated.groupBy("doc_id", F.expr("cast(position div 64 as int)").alias("word")).agg(
        F.bit_or(bit).alias("bits")
    )
    entries = F.collect_list(F.struct("word", "bits"))
    return words.groupBy("doc_id").agg(F.map_from_entries(entries).alias("drops"))


def _kept_text(lines: Column, drops: Column) -> Column:
    def keep(line: Column, position: Column) -> Column:
        word = F.coalesce(drops[F.floor(position / 64).cast("int")], F.lit(0).cast("long"))
        return F.getbit(word, position % 64) == 0

    return F.array_join(F.filter(lines, keep), "\n")


def dedup_lines(documents: DataFrame, min_chars: int = MIN_KEY_CHARS) -> DataFrame:
    """The documents without repeated lines, with ``n_lines`` (before) and ``n_dropped``.

    Rows that repeat a ``doc_id`` must repeat its text as well; rows without one
    keep every line and make no other row lose any.  All columns stay, but for
    ``n_lines`` and ``n_dropped``, which are replaced.  ``text`` is null only where
    it was null.  A document that loses every line keeps an empty text.
    """
    drops = drop_bitmaps(repeated_lines(documents, min_chars))
    others = [c for c in documents.columns if c not in ("doc_id", "text", "n_lines", "n_dropped")]
    held = documents.select("doc_id", "text", F.struct("doc_id", *others).alias("others"))
    joined = held.join(drops.hint("shuffle_hash"), "doc_id", "left")
    lines = F.split("text", "\n")
    dropped = F.aggregate(
        F.map_values("drops"), F.lit(0).cast("long"), lambda total, bits: total + F.bit_count(bits)
    )
    kept = F.when(F.col("drops").isNull(), F.col("text")).otherwise(_kept_text(lines, F.col("drops")))
    columns = {"doc_id": F.col("doc_id"), "text": kept} | {c: F.col("others")[c] for c in others}
    return joined.select(
        *[columns[c].alias(c) for c in documents.columns if c in columns],
        F.coalesce(F.size(lines), F.lit(1)).cast("long").alias("n_lines"),
        F.coalesce(dropped, F.lit(0)).cast("long").alias("n_dropped"),
    )


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its lines, how many were dropped, and the digest of the text that is left."""
    kept = dedup_lines(read_documents(spark, tables_dir).select("doc_id", "text"))
    digest = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    return kept.select("doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))
