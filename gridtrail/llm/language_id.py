"""Language identification by error-correcting output codes.

Every language gets a codeword of +1 and -1.  One binary classifier per
position of the code learns, from hashed byte trigrams, on which side the
languages of that position fall.  Decoding adds up the classifiers' losses
against each codeword and takes the nearest one.  Two codewords that are
almost equally near mark the text as ambiguous.

A null text, or one without a letter, is ``und``.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridtrail.llm.corpus import held_out, read_documents
from gridtrail.llm.ngrams import trigram_matrix, unit_rows

UNDETERMINED = "und"
FEATURE_BITS = 11
CODE_LENGTH = 15
# Labelled documents of each language that the classifiers learn from, at most.
TEXTS_PER_LANGUAGE = 500
# Two languages whose mean losses differ by less are hard to tell apart.
AMBIGUOUS_MARGIN = 0.05

_ASCII_LETTER = re.compile("[A-Za-z]")


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    codewords: np.ndarray  # languages x positions, +1 or -1
    weights: np.ndarray  # features x positions
    bias: np.ndarray

    def losses(self, counts: np.ndarray) -> np.ndarray:
        """Mean logistic loss of each text's classifier outputs against each codeword."""
        outputs = unit_rows(counts) @ self.weights + self.bias
        signed = outputs[:, None, :] * self.codewords[None, :, :]
        return np.logaddexp(0.0, -signed).mean(axis=2)


def make_codewords(languages: int, length: int = CODE_LENGTH, tries: int = 500) -> np.ndarray:
    """Codewords whose nearest pair is as far apart as the best of ``tries`` random draws."""
    random = np.random.default_rng(7)
    length = max(length, 2 * int(np.ceil(np.log2(max(languages, 2)))))
    best, best_score = None, (-1, -1)
    for _ in range(tries):
        code = random.choice([-1.0, 1.0], size=(languages, length))
        apart = (length - code @ code.T) / 2
        nearest = apart[~np.eye(languages, dtype=bool)].min(initial=length)
        useful = (np.abs(code.sum(axis=0)) < languages).sum()
        if (nearest, useful) > best_score:
            best, best_score = code, (nearest, useful)
    return best


def fit_binary_classifiers(
    features: np.ndarray, sides: np.ndarray, steps: int = 200, rate: float = 4.0, shrink: float = 1e-4
) -> tuple[np.ndarray, np.ndarray]:
    """Logistic regressions of every column of ``sides`` (+1 or -1) on the same features."""
    weights = np.zeros((features.shape[1], sides.shape[1]), dtype=np.float32)
    bias = np.zeros(sides.shape[1], dtype=np.float32)
    weight_speed, bias_speed = np.zeros_like(weights), np.zeros_like(bias)
    targets = ((sides + 1) / 2).astype(np.float32)
    for _ in range(steps):
        error = 1 / (1 + np.exp(-(features @ weights + bias))) - targets
        weight_speed = 0.9 * weight_speed - rate * (features.T @ error / len(features) + shrink * weights)
        bias_speed = 0.9 * bias_speed - rate * error.mean(axis=0)
        weights, bias = weights + weight_speed, bias + bias_speed
    return weights, bias


def packed_trigrams(text: Column | str, bits: int) -> Column:
    """A text's trigram counts as packed 32-bit floats, to gather a bounded sample for fitting."""

    def pack(texts: pa.Array) -> pa.Array:
        rows = (trigram_matrix(pa.array([t]), bits)[0] for t in texts)
        return pa.array([row.astype(np.float32).tobytes() for row in rows], type=pa.binary())

    return F.arrow_udf(pack, "binary")(text)


def fit_language_model(
    documents: DataFrame, per_language: int = TEXTS_PER_LANGUAGE, bits: int = FEATURE_BITS
) -> LanguageModel | None:
    """Learn from ``text`` and non-null ``lang`` of documents; None when there are none.

    At most ``per_language`` documents of each language take part, chosen by a
    hash of ``doc_id``.
    """
    labelled = documents.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = labelled.select("doc_id", "lang").withColumn("nth", F.row_number().over(by_hash))
    chosen = chosen.where(F.col("nth") <= per_language).select("doc_id").distinct()
    texts = labelled.join(F.broadcast(chosen), "doc_id", "left_semi")
    rows = texts.select("lang", packed_trigrams("text", bits).alias("counts")).collect()
    if not rows:
        return None
    counts = np.stack([np.frombuffer(r["counts"], dtype=np.float32) for r in rows])
    languages = sorted({r["lang"] for r in rows})
    codewords = make_codewords(len(languages))
    sides = codewords[[languages.index(r["lang"]) for r in rows]]
    weights, bias = fit_binary_classifiers(unit_rows(counts), sides)
    return LanguageModel(languages, codewords, weights, bias)


def has_letter(text: str | None) -> bool:
    return bool(text) and (bool(_ASCII_LETTER.search(text)) or any(map(str.isalpha, text)))


def identify_language(
    text: Column | str, model: LanguageModel | None, margin: float = AMBIGUOUS_MARGIN
) -> Column:
    """``struct<lang_pred, score, ambiguous>`` of a text column.

    ``score`` is the share of the predicted language among all, from 0 to 1; it
    is 0 for ``und``.  Without a model every text is ``und``.
    """

    def identify(texts: pa.Array) -> pa.Array:
        names = np.full(len(texts), UNDETERMINED, dtype=object)
        scores, ambiguous = np.zeros(len(texts)), np.ones(len(texts), dtype=bool)
        for start in range(0, len(texts) if model else 0, 512):
            part = texts[start : start + 512]
            known = np.array([has_letter(t.as_py()) for t in part])
            if not known.any():
                continue
            losses = model.losses(trigram_matrix(part.filter(pa.array(known)), len(model.weights).bit_length() - 1))
            nearest = losses.argmin(axis=1)
            ordered = np.sort(losses, axis=1)
            share = np.exp(-model.codewords.shape[1] * (losses - ordered[:, :1]))
            rows = start + np.flatnonzero(known)
            names[rows] = np.array(model.languages, dtype=object)[nearest]
            scores[rows] = 1 / share.sum(axis=1)
            ambiguous[rows] = (ordered[:, 1] - ordered[:, 0] < margin) if ordered.shape[1] > 1 else False
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(scores), pa.array(ambiguous)],
            ["lang_pred", "score", "ambiguous"],
        )

    return F.arrow_udf(identify, "lang_pred string, score double, ambiguous boolean")(text)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, from a model that never saw the held-out fold."""
    documents = read_documents(spark, tables_dir).select("doc_id", "text", "lang")
    model = fit_language_model(documents.where(~held_out()))
    found = documents.select("doc_id", held_out().alias("held_out"), identify_language("text", model).alias("found"))
    return found.select("doc_id", "held_out", "found.*")
