import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridtrail.llm import language_id, quality_grade, quality_rules, toxicity
from gridtrail.llm.corpus import held_out, read_documents, read_labels

ODD_TEXTS = [None, "", " ", "!?", "123", "é", "x" * 200_000, "a\n" * 3000]


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.01"


def test_languages_of_documents_never_seen(spark, tables):
    truth = read_documents(spark, tables).select("doc_id", "lang")
    found = language_id.document_languages(spark, tables).join(truth, "doc_id").where("held_out").collect()
    assert np.mean([r["lang_pred"] == r["lang"] for r in found]) > 0.95
    assert all(0 <= r["score"] <= 1 for r in found)


def test_language_of_odd_texts(spark, tables, documents):
    model = language_id.fit_language_model(read_documents(spark, tables).where(~held_out()))
    docs = documents(*ODD_TEXTS)
    found = [r["f"] for r in docs.select("doc_id", language_id.identify_language("text", model).alias("f")).orderBy("doc_id").collect()]
    assert [f["lang_pred"] == "und" for f in found] == [True] * 5 + [False] * 3
    assert language_id.fit_language_model(docs) is None
    assert docs.select(language_id.identify_language("text", None)["lang_pred"].alias("l")).distinct().collect()[0]["l"] == "und"


def test_codewords_are_far_apart():
    code = language_id.make_codewords(6)
    apart = (code.shape[1] - code @ code.T) / 2
    assert apart[~np.eye(6, dtype=bool)].min() >= 5


def test_quality_of_documents_never_seen(spark, tables):
    truth = read_labels(spark, tables)
    found = quality_grade.document_grades(spark, tables).join(truth, "doc_id").where("held_out and quality is not null").collect()
    assert np.mean([r["kept"] == (r["quality"] == 1) for r in found]) > 0.9
    assert all(0 <= r["chance_clean"] <= r["chance_good"] <= 1 for r in found)


def test_ordinal_thresholds_recover_the_grades():
    random_numbers = np.random.default_rng(0)
    features = random_numbers.normal(size=(3000, 3)).astype(np.float32)
    noise = random_numbers.logistic(size=3000)
    grades = np.digitize(2 * features[:, 0] - features[:, 1] + noise, [-1.0, 1.5])
    model = quality_grade.fit_ordinal(features, grades)
    assert np.allclose(model.thresholds, [-1.0, 1.5], atol=0.25)
    assert np.allclose(model.weights, [2, -1, 0], atol=0.25)


def test_quality_of_odd_texts_and_no_ratings(spark, tables, documents):
    model = quality_grade.fit_quality_model(read_documents(spark, tables), read_labels(spark, tables))
    docs = documents(*ODD_TEXTS)
    rows = docs.select("doc_id", quality_grade.grade_text("text", model).alias("g")).orderBy("doc_id").collect()
    assert [r["g"]["expected_grade"] for r in rows[:2]] == [0, 0]
    assert quality_grade.fit_quality_model(docs, read_labels(spark, tables).limit(0)) is None
    assert docs.where(quality_grade.is_selected(quality_grade.grade_text("text", None))).count() == len(ODD_TEXTS)


def test_neighbours_are_exactly_the_nearest():
    chance = random.Random(2)
    words = [f"w{i}" for i in range(30)]
    examples = [(i, i % 2, dict(Counter(chance.choices(words, k=chance.randrange(1, 9))))) for i in range(700)]
    index = toxicity.build_index(examples, words, 0.1)
    for _ in range(50):
        rows, weights = index.vector(Counter(chance.choices(words, k=4)))
        cosines = weights @ index.weights[rows]
        wanted = sorted(((-round(c, 9), i) for i, c in enumerate(cosines) if c > 0))[:10]
        assert [i for _, i in index.nearest(rows, weights, 10)] == [i for _, i in wanted]


def test_toxic_texts_are_told_by_their_words(spark, documents):
    # Made-up texts: random words, and in every fourth one a made-up insult.
    chance = random.Random(4)
    texts = [
        " ".join([*chance.choices([f"w{i}" for i in range(300)], k=40), *(["Grobword!"] if i % 4 == 0 else [])])
        for i in range(600)
    ]
    docs = documents(*texts, None, "")
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(600)], "doc_id long, quality int, toxic int")
    index = toxicity.fit_toxicity_index(docs, labels)
    rows = docs.select("doc_id", held_out().alias("out"), toxicity.toxicity_of("text", index).alias("t")).collect()
    assert all((r["t"]["score"] >= 0.5) == (r["doc_id"] < 600 and r["doc_id"] % 4 == 0) for r in rows)
    assert all(0 <= r["t"]["score"] <= 1 for r in rows)
    nobody = toxicity.fit_toxicity_index(docs, labels.where("toxic = 0"))
    assert {r[0] for r in docs.select(toxicity.toxicity_of("text", nobody)["score"]).collect()} == {0.0}


def test_rare_toxic_words_and_resembling_texts_count(spark, documents):
    # Made-up texts: random words, a made-up insult in only four examples, and one toxic text without any.
    chance = random.Random(6)
    learnt = [i for i in range(800) if zlib.crc32(str(i).encode()) % 5]
    insulting, toxic = learnt[10:400:100], learnt[500]
    texts = {i: " ".join(chance.choices([f"{a}{b}" for a in "abcdefghijklmnop" for b in "qrstuvwxyz"], k=30)) for i in learnt}
    texts |= {i: f"{texts[i]} schimpfwort" for i in insulting}
    texts[toxic] = " ".join(f"own{a}{b}" for a in "abcde" for b in "fghij")
    labels = [(i, int(i in insulting or i == toxic)) for i in learnt]
    index = toxicity.fit_toxicity_index(documents(*texts.items()), spark.createDataFrame(labels, "doc_id long, toxic int"))
    resembling = " ".join(texts[toxic].split()[:20])
    found = index.scores([f"schimpfwort {texts[learnt[0]][:30]}", resembling, texts[learnt[1]]])
    assert [score >= 0.5 for score, _ in found] == [True, True, False]
    assert set(insulting) <= set(found[0][1]) and found[1][1] == [toxic]


def test_examples_with_another_label_or_text_stay(spark, documents):
    # Made-up texts around one passage, and near copies of one of them.
    passage = " ".join(f"p{i}" for i in range(30))
    ids = [i for i in range(100) if zlib.crc32(str(i).encode()) % 5][:12]
    own = [" ".join(f"{chr(97 + n)}{i}" for i in range(30)) for n in range(10)]
    texts = [f"{passage} {o}" for o in own] + [f"{passage} {own[9]}", f"{passage} {own[9]} end"]
    labels = spark.createDataFrame([(i, int(n in (8, 10))) for n, i in enumerate(ids)], "doc_id long, toxic int")
    index = toxicity.fit_toxicity_index(documents(*zip(ids, texts)), labels)
    assert index.doc_ids[:11].tolist() == ids[:11] and not index.doc_ids[11:].any()


def slow_basics(text):
    """The same counts written out plainly."""
    words = [w for w in "".join(" " if c in "\t\n\x0b\f\r" else c for c in text or "").split(" ") if w]
    runs = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\n\x0b\f\r")]
    return (
        len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""),
        len(lines) - len(set(lines)), len(covered),
    )


def test_basic_counts():
    chance = random.Random(1)
    parts = ["a", "b", "c", " ", " ", "\n", "\t", "#", "é", "\x85", "\xa0", "日本", "a b c ", "\x1c", "\r\n"]
    for text in [*ODD_TEXTS, *("".join(chance.choices(parts, k=chance.randrange(40))) for _ in range(500))]:
        assert quality_rules.text_basics(text) == slow_basics(text)


def test_rules_keep_good_documents_and_drop_noise(spark, tables):
    rows = quality_rules.document_rules(spark, tables).join(read_labels(spark, tables), "doc_id").collect()
    good = [r for r in rows if r["quality"] == 1 and not r["base_failed"]]
    assert np.mean([r["kept"] for r in good]) > 0.98
    assert np.mean([r["kept"] for r in rows if r["quality"] == 0]) < 0.1
    assert not any(r["kept"] for r in rows if r["base_failed"])


def test_every_trusted_document_counts(spark, tmp_path):
    docs = spark.range(51_000).selectExpr("id as doc_id", "hex(id * 7919) as text")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    docs.selectExpr("doc_id", "1 as quality").write.parquet(f"{tmp_path}/labels.parquet")
    # Where all documents are trusted, no text is likelier among the trusted ones.
    assert quality_rules.document_rules(spark, str(tmp_path)).where("likeness <> 0").isEmpty()


def test_likeness_of_odd_texts(spark, documents):
    docs = documents(*ODD_TEXTS)
    ratios = quality_rules.fit_likeness(docs, docs.where("doc_id = 6"))
    rows = docs.select("doc_id", quality_rules.assess_text("text", ratios).alias("a")).orderBy("doc_id").collect()
    assert rows[0]["a"]["likeness"] == rows[1]["a"]["likeness"] == 0
    assert all(math.isfinite(r["a"]["likeness"]) for r in rows)
    assert not quality_rules.fit_likeness(docs.limit(0), docs.select("doc_id")).any()
    assert docs.limit(0).select(F.lit(1), quality_rules.assess_text("text", ratios)).count() == 0
