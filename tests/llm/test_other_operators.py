"""Archives, page texts, vector search, sampling and sharding on small made-up rows."""

import hashlib
import os
from datetime import UTC, datetime

import numpy as np
from pyspark.sql import functions as F

from vitrine.llm.kmeans_tree import nearest_vectors
from vitrine.llm.lattice_sampling import decode_pieces, sample_segmentations
from vitrine.llm.shard_table import fill_table, place_rows
from vitrine.llm.warc_bundles import BundleReader, payload_digest, read_archive, store_address, write_archive

PAGES = "page_id long, url string, html string, host string"


def test_archive_round_trip(spark, scratch):
    rows = [(3, "u3", "<p>é</p>", ""), (1, "u1", "<p>é</p>", ""), (1, "u1", "<p>é</p>", ""), (5, None, None, ""), (4, "a\r\nb", "", ""), (None, "n", "x\r\n\r\ny" * 99999, "")]
    index = write_archive(spark.createDataFrame(rows, PAGES), f"file://{scratch}/archive")
    records = read_archive(index, f"file://{scratch}/archive").collect()
    assert len(records) == len(rows)
    payloads = {html.encode() if html else b"" for _, _, html, _ in rows}
    responses = {r.record_id: bytes(r.payload) for r in records if r.record_type == "response"}
    assert sorted(responses.values()) == sorted(payloads)
    for record in records:
        payload = responses[record.refers_to or record.record_id]
        assert (record.payload_digest, record.payload_bytes) == (payload_digest(payload), len(payload))
    assert {r.refers_to.split(":")[2] for r in records if r.refers_to} == {"1", "4"}
    one = index.where(index.record_id.startswith("urn:page:None"))
    assert read_archive(one, f"file://{scratch}/archive").first().payload_bytes == len(rows[-1][2])


def test_records_have_the_mandatory_headers(spark, scratch):
    pages = spark.createDataFrame([(1, "u1", "<p>a</p>", ""), (2, "u2", "<p>a</p>", "")], PAGES)
    index = write_archive(pages, f"file://{scratch}/archive", datetime(2024, 2, 3, 4, 5, 6, tzinfo=UTC)).collect()
    assert len(index) == 2
    for row in index:
        record = BundleReader(f"file://{scratch}/archive", row.bundle).frame(row.frame)[row.at : row.at + row.length]
        head = dict(line.split(": ", 1) for line in record.split(b"\r\n\r\n")[0].decode().split("\r\n")[1:])
        assert head["WARC-Date"] == "2024-02-03T04:05:06Z" and head["WARC-Record-ID"] == f"<{row.record_id}>"
        assert head["WARC-Type"] in ("response", "revisit") and int(head["Content-Length"]) > 0
    assert write_archive(pages.limit(0), f"file://{scratch}/empty").count() == 0


def test_addresses_of_stores():
    assert store_address("s3a://bucket/a") == "s3://bucket/a"
    assert store_address("wasbs://box@name.blob.core.windows.net/a") == "abfss://box@name.dfs.core.windows.net/a"
    assert store_address("file:///tmp/s3a://x") == "file:///tmp/s3a://x"


def test_nearest_vectors_reach_their_recall(spark):
    random = np.random.default_rng(0)
    data = random.normal(size=(3000, 16))
    data[10:40] = data[5]
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [None] * 16), (None, data[0].tolist())]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = {}
    for row in nearest_vectors(vectors, vectors.where("vec_id % 50 = 0 or vec_id = 5"), 20).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append(row.vec_id)
    hits = 0
    for query, near in found.items():
        scores = data @ data[query]
        scores[query] = -np.inf
        hits += len(set(np.argsort(-scores, kind="stable")[:20]) & set(near))
    assert len(found) == 61 and hits >= 0.9 * 20 * len(found)
    assert found[5] == list(range(10, 30))
    assert nearest_vectors(vectors.limit(0), vectors).count() == 0


def test_samples_differ_and_decode_to_the_text(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = {1: "Hello  world\n", 2: "", 3: None, 4: "日本語 ▁ naïve", 5: "a", 6: " " * 5 + "x" * 3000}
    docs = spark.createDataFrame([*texts.items(), (None, "some words"), (1, texts[1])], "doc_id long, text string")
    samples = sample_segmentations(docs, model, samples=4)
    rows = samples.collect()
    assert sorted(map(str, rows)) == sorted(map(str, samples.repartition(3).collect()))
    for i in (1, 4, 6):
        own = [tuple(r.ids) for r in rows if r.doc_id == i]
        assert len(set(own)) == 4 and all(0 <= r.inclusion <= 1 for r in rows)
    assert [(r.ids, r.inclusion) for r in rows if r.doc_id in (2, 3)] == [([], 1.0)] * 2
    for row in decode_pieces(samples, model).collect():
        assert row.text == (texts[row.doc_id] or "" if row.doc_id else "some words")


def test_first_samples_follow_the_model(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.range(4000).selectExpr("id as doc_id", "'hello' as text")
    first = sample_segmentations(docs, model, samples=2).where("sample = 1").groupBy("ids", "log_prob").count().collect()
    for row in first:
        expected = 4000 * np.exp(row["log_prob"])
        assert abs(row["count"] - expected) < 6 * np.sqrt(expected) + 3


def test_inclusion_weighs_samples_without_bias(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.range(20000).selectExpr("id as doc_id", "'the cat' as text")
    drawn = sample_segmentations(docs, model, samples=3).selectExpr("ids", "log_prob", "exp(log_prob) / inclusion as weight")
    sums = drawn.groupBy("ids", "log_prob").agg(F.count("*").alias("n"), F.sum("weight").alias("w"), F.sum(F.col("weight") ** 2).alias("w2"))
    found = sums.where("n >= 500").collect()
    assert len(found) >= 4
    for row in found:
        assert abs(row.w - 20000 * np.exp(row.log_prob)) < 5 * np.sqrt(row.w2)


def test_placement_is_even_and_stable(spark):
    names = [f"s{i}" for i in range(10)]
    before, after = fill_table(names, 1009), fill_table(names[:-1], 1009)
    assert {before.count(i) for i in range(10)} == {100, 101}
    moved = sum(a != b for a, b in zip(before, after, strict=True) if a != 9)
    assert moved < 0.15 * 1009
    rows = spark.range(2000).selectExpr("if(id < 1000, id, null) as doc_id", "id as other", "'x' as shard")
    placed = place_rows(rows.union(rows), "doc_id", names)
    assert placed.count() == 4000 and placed.groupBy("doc_id").agg({"shard": "count"}).count() == 1001
    assert placed.where("doc_id is null").select("shard").distinct().count() == 10
    assert placed.where("doc_id is not null").select("doc_id", "shard").distinct().count() == 1000
    assert hashlib.sha256(str(before).encode()).hexdigest() == hashlib.sha256(str(fill_table(names, 1009)).encode()).hexdigest()
