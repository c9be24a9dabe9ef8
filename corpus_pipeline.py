"""From raw documents to packed training sequences, in stages.

Each stage is a function of ``(spark, docs, tables_dir)``.  It works on the
documents that the stage before it kept, and reads tables from ``tables_dir``
only to learn from them.  All stages but the last return the columns they were
given.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtrail.llm import jaccard_join, language_id, line_dedup, packing, quality_grade
from gridtrail.llm.corpus import held_out, read_documents, read_labels
from gridtrail.sources.tables import storage_root

# A text stays when its language takes at least this share of the evidence.
LANGUAGE_SHARE = 0.5


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents whose language can be told."""
    learn_from = read_documents(spark, tables_dir).where(~held_out())
    found = language_id.identify_language("text", language_id.fit_language_model(learn_from))
    return docs.where((found["lang_pred"] != language_id.UNDETERMINED) & (found["score"] >= LANGUAGE_SHARE))


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that reach the wanted grade more likely than not."""
    model = quality_grade.fit_quality_model(read_documents(spark, tables_dir), read_labels(spark, tables_dir))
    return docs.where(quality_grade.is_selected(quality_grade.grade_text("text", model)))


def unrepeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop lines that an earlier document holds, and documents that have no text left.

    ``n_chars`` follows the text that is left.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    held = docs.select("doc_id", "text", F.struct("doc_id", *others).alias("others"))
    kept = line_dedup.dedup_lines(held).where(F.col("text").rlike(r"(?U)\S"))
    columns = {"doc_id": F.col("doc_id"), "text": F.col("text")} | {c: F.col("others")[c] for c in others}
    if "n_chars" in columns:
        columns["n_chars"] = F.char_length("text").cast("long")
    return kept.select(*[columns[c].alias(c) for c in docs.columns])


def one_of_each_class(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of near-duplicate documents, keep the one with the smallest id."""
    classes = jaccard_join.near_duplicate_classes(docs)
    copies = classes.where("doc_id <> class_id").select("doc_id")
    return docs.join(copies.hint("shuffle_hash"), "doc_id", "left_anti").select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place the tokens of every document in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("line dedup", unrepeated_lines),
    ("near duplicates", one_of_each_class),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages over ``documents``; each one's result is written before the next begins."""
    folder = f"{storage_root(spark)}/pipeline/{uuid.uuid4().hex}"
    docs = read_documents(spark, tables_dir)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
