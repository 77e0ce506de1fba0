"""Sampled segmentations of whole tables decode to the documents they were drawn from."""

from pyspark.sql import functions as F

from vitrine.llm.jobs import piece_model, sampled_document_pieces
from vitrine.llm.lattice_sampling import DECODED_ROWS, decode_pieces, sample_segmentations


def test_samples_decode_to_their_documents(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    whole = {r.doc_id: r.digest for r in docs.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest")).collect()}
    rows = sampled_document_pieces(spark, odd).select("doc_id", "text_sha256").collect()
    assert {r.doc_id for r in rows} == set(whole)
    assert all(r.text_sha256 == whole[r.doc_id] for r in rows)


def test_batches_are_decoded_in_small_parts(spark):
    docs = spark.range(DECODED_ROWS + 10).selectExpr("id as doc_id", "concat('text ', id) as text").coalesce(1)
    decoded = decode_pieces(sample_segmentations(docs, piece_model()), piece_model())
    assert sorted(decoded.select("doc_id", "text").distinct().collect()) == sorted(docs.collect())
