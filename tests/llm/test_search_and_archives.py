import hashlib

import duckdb
import numpy as np
import pytest
import zstandard

from pyspark.sql import functions as F

import corpus_pipeline
from gridtrail.llm import vector_search, warc_archive
from gridtrail.llm.corpus import read_documents, reference_sql

VECTORS = "vec_id long, embedding array<float>, rank string"


def nearest(found):
    lists = {}
    for r in sorted(found.collect(), key=lambda r: (r["query_id"], r["rank"])):
        lists.setdefault(r["query_id"], []).append(r["vec_id"])
    return lists


def test_search_finds_most_of_the_nearest(spark, data_root):
    folder = f"{data_root}/sf0.1"
    duck = duckdb.connect()
    duck.execute(f"CREATE VIEW embeddings AS SELECT * FROM '{folder}/embeddings.parquet'")
    wanted = {}
    for query, _, vector, _ in duck.execute(reference_sql("vector_search")).fetchall():
        wanted.setdefault(query, set()).add(vector)
    found = nearest(vector_search.embedding_neighbours(spark, folder))
    assert found.keys() == wanted.keys()
    assert np.mean([len(wanted[q] & set(found[q])) / len(wanted[q]) for q in wanted]) > 0.95


def test_exact_search_with_shards_ties_and_unusable_vectors(spark):
    random = np.random.default_rng(3)
    rows = [(i, [float(x) for x in random.integers(-2, 3, 4)], None) for i in range(400)]
    rows += [(i, [1.0, 1.0, 0.0, 0.0], None) for i in range(400, 700)]
    odd = [None, [], [0.0] * 4, [1.0, None, 0.0, 0.0], [float("nan")] * 4, [float("inf"), 0.0, 0.0, 0.0]]
    rows += [(700 + i, v, None) for i, v in enumerate(odd)] + [(None, [9.0] * 4, None)]
    table = spark.createDataFrame(rows, VECTORS)
    found = vector_search.nearest_vectors(
        table, table.where("vec_id % 20 = 0 or vec_id is null"), 5, relax=1.0, shard_vectors=150, query_block=20
    )
    usable = {i: np.array(v) for i, v, _ in rows[:700] if any(v)}
    wanted = {}
    for query in (i for i in usable if i % 20 == 0):
        others = sorted((-float(usable[query] @ v), i) for i, v in usable.items() if i != query)
        wanted[query] = [i for _, i in others[:5]]
    assert nearest(found) == wanted


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0], None), (1, [0.5, 0.5], None), (2, [1.0], None)], VECTORS)
    assert nearest(vector_search.nearest_vectors(table, table)) == {0: [1], 1: [0]}
    assert vector_search.nearest_vectors(table.limit(0), table).count() == 0


def test_archives_give_back_every_page(spark, tmp_path):
    long_page = "<p>" + "dup " * 400 + "</p>"
    pages = [(i, f"http://h/{i}", f"<html>page {i} é " + "text " * i) for i in range(150)]
    pages += [(200, None, long_page), (202, "http://x\r\nInjected: 1", long_page), (201, "", long_page)]
    pages += [(300, "u", None), (301, "u", ""), (302, "u", "short"), (303, "u", "short"), (None, "u", "no id"), (304, "u", "z" * 3_000_000)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    archives = warc_archive.write_archives(table, tmp_path.as_uri(), archive_bytes=50_000)
    found = {r["page_id"]: r for r in warc_archive.read_archives(archives).collect()}
    assert len(found) == len(pages) == sum(r["records"] for r in archives.collect())
    for page_id, _, html in pages:
        payload = (html or "").encode()
        row = found[page_id]
        assert (row["payload_bytes"], row["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert row["refers_to"] == (202 if page_id in (200, 201) else None)
        assert row["record_type"] == ("revisit" if page_id in (200, 201) else "response")


def test_each_record_can_be_read_alone(spark, tmp_path):
    chance = np.random.default_rng(1)
    rows = [(i, "u", " ".join(f"<b>{n}</b>" for n in chance.integers(0, 900, 300))) for i in range(200)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    uri = warc_archive.write_archives(pages.coalesce(1), tmp_path.as_uri()).first()["uri"]
    data = (tmp_path / uri.rpartition("/")[2]).read_bytes()
    size = int.from_bytes(data[4:8], "little")
    words = zstandard.ZstdCompressionDict(data[8 : 8 + size])
    first = zstandard.ZstdDecompressor(dict_data=words).decompress(data[8 + size :])
    assert first.startswith(b"WARC/1.1\r\n") and first.count(b"WARC/1.1") == 1


def test_no_pages_give_no_archives(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc_archive.read_archives(warc_archive.write_archives(pages, tmp_path.as_uri())).count() == 0


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
def test_pipeline_stages_keep_columns_and_pack_what_is_left(spark, request, tables):
    folder = request.getfixturevalue(tables)
    docs = read_documents(spark, folder).withColumnRenamed("source", "n_lines")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns, before = docs.columns, docs.count()
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == columns and 0 < docs.count() <= before, name
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_pipeline_keeps_one_of_each_copy_and_packs_no_emptied_document(spark, documents):
    # Made-up texts: two exact copies, a near copy with one changed line, and a text of its own.
    lines = [f"line {i} tells of river {i * i} and of hill {i * 7} at dawn" for i in range(40)]
    near = ["a first line that was written anew", *lines[1:]]
    own = [f"quite another story number {i * 13} for the evening" for i in range(20)]
    docs = documents((1, "\n".join(lines)), (2, "\n".join(lines)), (3, "\n".join(near)), (4, "\n".join(own)))
    docs = docs.withColumn("_", F.lit(77))
    stages = dict(corpus_pipeline.STAGES)
    for name in ("line dedup", "near duplicates"):
        docs = stages[name](spark, docs, "")
    assert sorted((r["doc_id"], r["_"]) for r in docs.collect()) == [(1, 77), (3, 77), (4, 77)]
    packed = stages["packing"](spark, docs, "").collect()
    assert min(r["length"] for r in packed) > 1
