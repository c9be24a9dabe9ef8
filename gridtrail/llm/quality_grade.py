"""Grade texts by ordinal regression on graded ratings.

The model scores a text with one set of weights over hashed trigrams and a few
features of its shape, and cuts the score at ordered thresholds: the chance of
at least grade k is the logistic function of score minus threshold k.  From
these chances follow the expected grade and, for selection, the chance that a
text reaches a wanted grade.

Ratings come from the ``labels`` table: 0 for low quality, 1 for good but toxic
texts, 2 for good ones.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtrail.llm.corpus import held_out, read_documents, read_labels
from gridtrail.llm.language_id import packed_trigrams
from gridtrail.llm.ngrams import trigram_matrix, unit_rows

FEATURE_BITS = 11
GRADES = 3
# Rated documents that the model learns from, at most.
RATED_TEXTS = 5000
# A text is kept when it reaches this grade more likely than not.
WANTED_GRADE = 1
WANTED_CHANCE = 0.5


def text_features(counts: np.ndarray) -> np.ndarray:
    """Scaled trigram counts, how much few trigrams dominate, and the length."""
    total = counts.sum(axis=1, keepdims=True)
    shares = counts / np.maximum(total, 1)
    dominance = 3 * np.sqrt((shares**2).sum(axis=1, keepdims=True))
    return np.hstack([unit_rows(counts), dominance, np.log1p(total) / 10]).astype(np.float32)


@dataclass(frozen=True)
class OrdinalModel:
    weights: np.ndarray
    thresholds: np.ndarray  # rising; one fewer than there are grades

    def chances(self, features: np.ndarray) -> np.ndarray:
        """Chance of reaching each grade from 1 up."""
        return 1 / (1 + np.exp(self.thresholds - (features @ self.weights)[:, None]))


def fit_ordinal(
    features: np.ndarray, grades: np.ndarray, levels: int = GRADES, steps: int = 500, rate: float = 2.0,
    shrink: float = 1e-5,
) -> OrdinalModel:
    """Maximise the likelihood of the grades; the thresholds stay in order.

    The likelihood of grade k is the chance of reaching k but not k + 1.
    Thresholds are a first one plus positive steps.
    """
    weights = np.zeros(features.shape[1], dtype=np.float32)
    cuts = np.zeros(levels - 1)  # the first threshold, then logarithms of the steps
    speeds = [np.zeros_like(weights), np.zeros_like(cuts)]
    rows = np.arange(len(grades))
    for _ in range(steps):
        gaps = np.exp(cuts[1:])
        thresholds = cuts[0] + np.concatenate([[0.0], np.cumsum(gaps)])
        reach = 1 / (1 + np.exp(thresholds - (features @ weights)[:, None]))
        edges = np.hstack([np.ones((len(rows), 1)), reach, np.zeros((len(rows), 1))])
        slopes = edges * (1 - edges)
        likely = np.maximum(edges[rows, grades] - edges[rows, grades + 1], 1e-9)
        lower, upper = slopes[rows, grades] / likely, slopes[rows, grades + 1] / likely
        by_threshold = np.zeros(levels + 1)
        np.add.at(by_threshold, grades, -lower / len(rows))
        np.add.at(by_threshold, grades + 1, upper / len(rows))
        inner = by_threshold[1:-1]
        later = np.cumsum(inner[::-1])[::-1]
        steps_up = np.concatenate([[later[0]], later[1:] * gaps])
        ascent = ((lower - upper) / len(rows)).astype(np.float32) @ features - shrink * weights
        for speed, gradient in zip(speeds, (ascent, 0.1 * steps_up)):
            speed *= 0.9
            speed += rate * np.clip(gradient, -1, 1)
        weights, cuts = weights + speeds[0], cuts + speeds[1]
    return OrdinalModel(weights.astype(np.float32), cuts[0] + np.concatenate([[0.0], np.cumsum(np.exp(cuts[1:]))]))


def rating() -> Column:
    """The grade that the columns ``quality`` and ``toxic`` stand for; null where unknown."""
    return F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(
        (F.col("quality") == 1) & (F.col("toxic") == 0), 2
    )


def fit_quality_model(
    documents: DataFrame, labels: DataFrame, rated_texts: int = RATED_TEXTS, bits: int = FEATURE_BITS
) -> OrdinalModel | None:
    """Learn from up to ``rated_texts`` rated documents, chosen by a hash of ``doc_id``.

    None when no document has a rating.
    """
    rated = labels.select("doc_id", rating().alias("grade")).where("grade is not null and doc_id is not null")
    chosen = rated.where(~held_out()).orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(rated_texts)
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = texts.select("grade", packed_trigrams("text", bits).alias("counts")).collect()
    if not rows:
        return None
    counts = np.stack([np.frombuffer(r["counts"], dtype=np.float32) for r in rows])
    return fit_ordinal(text_features(counts), np.array([r["grade"] for r in rows]))


def grade_text(text: Column | str, model: OrdinalModel | None) -> Column:
    """``struct<expected_grade, reaches>`` of a text column.

    ``reaches[k - 1]`` is the chance of at least grade k.  Null and empty texts
    get grade 0 for certain; without a model every value is null.
    """

    def grade(texts: pa.Array) -> pa.Array:
        chances = np.zeros((len(texts), GRADES - 1))
        for start in range(0, len(texts), 512):
            counts = trigram_matrix(texts[start : start + 512], FEATURE_BITS)
            some = counts.any(axis=1)
            chances[start : start + 512] = model.chances(text_features(counts)) * some[:, None]
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * (GRADES - 1)
        return pa.StructArray.from_arrays(
            [pa.array(chances.sum(axis=1)), pa.ListArray.from_arrays(pa.array(offsets), pa.array(chances.ravel()))],
            ["expected_grade", "reaches"],
        )

    kind = "struct<expected_grade:double,reaches:array<double>>"
    return F.arrow_udf(grade, kind)(text) if model else F.lit(None).cast(kind)


def is_selected(graded: Column, grade: int = WANTED_GRADE, chance: float = WANTED_CHANCE) -> Column:
    """Whether a graded text reaches ``grade`` with at least ``chance``; unknown grades are kept."""
    return F.coalesce(graded["reaches"][grade - 1] >= chance, F.lit(True))


def document_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected grade of every document, its chances of reaching each grade, and the selection."""
    documents = read_documents(spark, tables_dir).select("doc_id", "text")
    model = fit_quality_model(documents, read_labels(spark, tables_dir))
    graded = documents.select("doc_id", held_out().alias("held_out"), grade_text("text", model).alias("graded"))
    return graded.select(
        "doc_id",
        "held_out",
        "graded.expected_grade",
        F.col("graded.reaches")[0].alias("chance_good"),
        F.col("graded.reaches")[1].alias("chance_clean"),
        is_selected(F.col("graded")).alias("kept"),
    )
