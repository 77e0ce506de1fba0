"""The package's operators applied to the standing tables of a folder.

Each job takes a Spark session and the folder that holds the tables as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.collocations import mine_collocations
from vitrine.llm.decontamination import contaminated_spans
from vitrine.llm.kmeans_tree import nearest_vectors
from vitrine.llm.lattice_sampling import decode_pieces, sample_segmentations
from vitrine.llm.maxent_lm import score_texts
from vitrine.llm.passage_chains import repeated_passages
from vitrine.llm.shard_table import place_rows
from vitrine.llm.simhash_index import fingerprint_components
from vitrine.llm.site_style_tree import main_text
from vitrine.llm.token_group_join import near_duplicate_components
from vitrine.llm.toxicity import fit, score_toxicity
from vitrine.llm.warc_bundles import read_archive, write_archive
from vitrine.sources.storage import fresh_dir


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def piece_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def id_remainder(divisor: int) -> Column:
    """crc32 of doc_id as text, modulo divisor: splits documents into folds for good."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return near_duplicate_components(read_table(spark, tables, "documents"))


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """How much benchmark text each document holds, and a digest of the items it is from."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["last"] - s["first"])
    return contaminated_spans(docs, read_table(spark, tables, "benchmark")).select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort("items")), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, by a model that has not seen the held-out fifth's labels."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    learned = read_table(spark, tables, "labels").where(id_remainder(5) != 0)
    return score_toxicity(docs, fit(docs, learned)).select(
        "doc_id",
        F.coalesce(id_remainder(5) == 0, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Log-probability of every document under a model that has not seen the held-out seventh."""
    return score_texts(read_table(spark, tables, "documents"), id_remainder(7) == 2)


def repeated_document_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Passages of documents that repeat, exactly or nearly, those of other documents."""
    return repeated_passages(read_table(spark, tables, "documents"))


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 embeddings nearest to every twentieth one."""
    vectors = read_table(spark, tables, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), 20)


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """The training shard of every document, of 64."""
    docs = read_table(spark, tables, "documents").select("doc_id", "source", "lang", "n_chars")
    return place_rows(docs, "doc_id", [f"shard-{i:05d}" for i in range(64)]).select("doc_id", "slot", "shard")


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Every page as its record in a new WARC archive says, read back from the archive."""
    folder = fresh_dir(spark, "warc")
    records = read_archive(write_archive(read_table(spark, tables, "pages"), folder), folder)

    def page_of(record: str) -> Column:
        return F.split(record, ":")[2].try_cast("bigint")

    return records.select(
        page_of("record_id").alias("page_id"),
        F.coalesce(F.octet_length("payload"), "payload_bytes").cast("bigint").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        page_of("refers_to").alias("refers_to"),
    )


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The article text of every page."""
    return main_text(read_table(spark, tables, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))


def sampled_document_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Two sampled segmentations of every document, with a digest of the text that each decodes to."""
    samples = sample_segmentations(read_table(spark, tables, "documents"), piece_model())
    return decode_pieces(samples, piece_model()).withColumn("text_sha256", F.sha2("text", 256)).drop("text")


def fingerprint_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint of every document, and the group of documents with close ones."""
    return fingerprint_components(read_table(spark, tables, "documents"))


def telling_phrases(spark: SparkSession, tables: str) -> DataFrame:
    """The most telling phrases of each language in the documents."""
    return mine_collocations(read_table(spark, tables, "documents"))
