import random

import duckdb
import numpy as np
import pytest

from gridtrail.llm import jaccard_join, line_dedup
from gridtrail.llm.corpus import reference_sql


def test_lines_stay_in_the_first_document_only(documents):
    docs = documents(
        (5, "Shared line here\nown text\nshort"), (3, "  SHARED LINE HERE\t\nshort\nShared line here"),
        (9, "shared line here"), (1, None), (2, ""), (None, "shared line here"), (7, "\n\n"),
    ).withColumnRenamed("source", "drops").withColumnRenamed("lang", "position")
    rows = {r["doc_id"]: (r["text"], r["n_lines"], r["n_dropped"]) for r in line_dedup.dedup_lines(docs).collect()}
    assert rows == {
        5: ("own text\nshort", 3, 1), 3: ("  SHARED LINE HERE\t\nshort\nShared line here", 3, 0), 9: ("", 1, 1),
        1: (None, 1, 0), 2: ("", 1, 0), None: ("shared line here", 1, 0), 7: ("\n\n", 3, 0),
    }


def test_one_line_in_most_documents_and_long_documents(documents):
    docs = [(i, f"everybody has this\nline number {i} is own\n{'x' * 12}") for i in range(300)]
    docs.append((300, "\n".join(["everybody has this", "one more of its own"] * 200)))
    rows = {r["doc_id"]: r["n_dropped"] for r in line_dedup.dedup_lines(documents(*docs)).collect()}
    assert rows == {0: 0, 300: 200} | {i: 2 for i in range(1, 300)}


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
def test_line_digests_equal_the_reference_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    duck = duckdb.connect()
    duck.execute(f"CREATE VIEW documents AS SELECT * FROM '{folder}/documents.parquet'")
    wanted = sorted(duck.execute(reference_sql("line_dedup")).fetchall())
    assert sorted(map(tuple, line_dedup.deduplicated_lines(spark, folder).collect())) == wanted


def brute_force_classes(texts):
    """Compare every two texts: class and number of links of each document."""
    sets = {i: set(jaccard_join.shingles(t).tolist()) for i, t in texts.items()}
    label, links = {i: i for i in texts}, dict.fromkeys(texts, 0)
    pairs = [
        (a, b) for a in texts for b in texts
        if a < b and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])
    ]
    for a, b in pairs:
        links[a] += 1
        links[b] += 1
    for _ in texts:
        for a, b in pairs:
            label[a] = label[b] = min(label[a], label[b])
    return {i: (label[i], links[i]) for i in texts}


def made_up_copies():
    """Made-up texts: random words, groups of near copies of them, exact copies and odd ones."""
    chance = random.Random(3)
    texts = {}
    for base in range(12):
        words = [f"w{chance.randrange(5000)}" for _ in range(chance.choice([40, 200, 900]))]
        for _ in range(8):
            copy = list(words)
            for _ in range(chance.randrange(0, max(2, len(words) // 60))):
                copy[chance.randrange(len(copy))] = f"new{chance.randrange(10**6)}"
            texts[len(texts) * 3 + 7] = " ".join(copy)
    texts |= {1: None, 2: "", 3: "one two", 4: "One  TWO", 5: "  \n ", 6: "one"}
    return texts


def test_classes_and_links_equal_a_brute_force_join(documents):
    texts = made_up_copies()
    docs = documents(*texts.items()).withColumnRenamed("source", "copies").withColumnRenamed("lang", "nodes")
    rows = jaccard_join.near_duplicate_classes(docs).collect()
    assert {r["doc_id"]: (r["class_id"], r["n_links"]) for r in rows} == brute_force_classes(texts)


def test_crowded_nodes_are_split_and_compared_in_blocks(spark, documents, monkeypatch):
    texts = made_up_copies()
    docs = documents(*texts.items())
    sketched = jaccard_join.sketched_sets(docs).selectExpr("*", "1L as copies").dropDuplicates(["set_key"])
    whole, blocks = (
        {(r[0], r[1]) for r in jaccard_join.similar_texts(docs, sketched, block).groupBy("doc_id").sum("links").collect()}
        for block in (1500, 3)
    )
    found = {i: n for i, n in blocks if n}
    assert sum(found.values()) >= 0.9 * sum(n for _, n in whole)
    assert all(n <= dict(whole)[i] for i, n in found.items())


def test_pairs_at_the_threshold_stay_together_through_all_splits(spark):
    chance = np.random.default_rng(8)
    rows = []
    for pair in range(2000):
        one, other = chance.integers(0, 1 << 32, (2, jaccard_join.POSITIONS), dtype=np.uint32)
        other = np.where(chance.random(len(one)) < jaccard_join.SIMILARITY, one, other)
        for half, lowest in enumerate((one, other)):
            tokens = lowest.tolist()
            rows.append((2 * pair + half, lowest.tobytes(), jaccard_join.run_nodes(tokens, range(jaccard_join.runs_needed(2)))))
    sets = spark.createDataFrame(rows, "doc_id long, signature binary, nodes array<long>")
    # With room for one text only, every node that two share is split as often as can be.
    met = jaccard_join.shared_nodes(sets, block=1).selectExpr("doc_id div 2 as pair", "node").groupBy("pair", "node").count()
    assert met.where("count = 2").select("pair").distinct().count() >= 0.99 * 2000


def test_repeated_rows_are_one_document(documents):
    text = " ".join(map(str, range(50)))
    rows = jaccard_join.near_duplicate_classes(documents((1, text), (1, text), (2, text), (None, text))).collect()
    assert sorted((r["doc_id"] or 0, r["class_id"], r["n_links"]) for r in rows) == [(0, None, 0), (1, 1, 1), (1, 1, 1), (2, 1, 1)]


def test_empty_table_has_no_classes(documents):
    assert jaccard_join.near_duplicate_classes(documents()).count() == 0
    assert line_dedup.dedup_lines(documents()).count() == 0


def test_similar_sets_share_most_signature_positions():
    hashes = np.unique(np.random.default_rng(1).integers(0, 1 << 32, 4000, dtype=np.uint32))
    close = np.unique(np.concatenate([hashes[400:], hashes[:40] + np.uint32(1)]))
    same = (jaccard_join.signature(hashes) == jaccard_join.signature(close)).mean()
    assert 0.75 < same <= 1
