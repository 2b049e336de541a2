"""The corpus operators applied to the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unistats.llm import (
    archive,
    bpe,
    collocations,
    divergence,
    html_text,
    language_model,
    mixing,
    order_minhash,
    personal_data,
    simhash,
    token_files,
    top_k,
    toxicity,
)
from unistats.session import work_dir


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Archive all pages, read the archive back and describe each record's payload."""
    folder = work_dir(spark, "page_archive")
    archive.write_archive(spark.read.parquet(f"{tables}/pages.parquet"), folder)
    return archive.read_archive(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "verified"
    )


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Words that a mix of all documents to target weights takes from each of them."""
    return mixing.document_shares(spark.read.parquet(f"{tables}/documents.parquet"))


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(spark.read.parquet(f"{tables}/documents.parquet"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Encode all documents to word-piece ids, decode them, and give digests of both."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return bpe.encode_decode(docs, tokenizer_file("word_bpe_49k.json")).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )


def token_file_index(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents to compressed token files and list what the files hold of each."""
    folder = work_dir(spark, "token_files")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    token_files.write_token_files(docs, folder, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return token_files.read_token_files(spark, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def personal_data_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in every document: counts per basic kind and all spans."""
    found = personal_data.find_personal_data(spark.read.parquet(f"{tables}/documents.parquet"))
    kinds = F.col("spans.kind")
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
        for kind in personal_data.BASE_KINDS
    ]
    base = F.filter("spans", lambda s: s["kind"].isin(*personal_data.BASE_KINDS))
    return found.select(
        "doc_id", *counts,
        F.sha2(F.encode(personal_data.spans_text(base), "UTF-8"), 256).alias("base_sha256"),
        personal_data.spans_text(F.col("spans")).alias("spans"),
    )


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The ten highest inner products of every hundredth embedding with all others."""
    vectors = top_k.integer_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))
    return top_k.top_k_products(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of all documents, compared with those of an edited text and of the next document."""
    found = order_minhash.edited_fingerprints(spark.read.parquet(f"{tables}/documents.parquet"))
    return found.select(
        "doc_id", "n_chars", F.sha2(F.encode("edited", "UTF-8"), 256).alias("edited_sha256"),
        order_minhash.printed(F.col("fingerprint")).alias("fingerprint"),
        order_minhash.printed(F.col("edited_fingerprint")).alias("edited_fingerprint"), "near_edited", "near_next",
    )


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every page."""
    found = html_text.extract_pages(spark.read.parquet(f"{tables}/pages.parquet"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def toxicity_scorer(spark: SparkSession, tables: str) -> toxicity.Scorer:
    """A scorer learnt from all labelled documents that are not held out."""
    labels = spark.read.parquet(f"{tables}/labels.parquet").where(~toxicity.is_held_out(F.col("doc_id")))
    return toxicity.train(spark.read.parquet(f"{tables}/documents.parquet"), labels)


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document; a fifth of them is held out from learning."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    scored = docs.select(
        "doc_id", toxicity.is_held_out(F.col("doc_id")).alias("held_out"),
        toxicity.score_column(toxicity_scorer(spark, tables), F.col("text")).alias("score"),
    )
    return scored.withColumn("predicted", F.when(F.col("score") >= 0.5, 1).otherwise(0))


def source_divergence(spark: SparkSession, tables: str) -> DataFrame:
    """How far the sources of each language differ in their words, and which terms set each apart."""
    return divergence.source_divergence(spark.read.parquet(f"{tables}/documents.parquet"))


def phrase_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.collocations(spark.read.parquet(f"{tables}/documents.parquet"))


def text_likelihoods(spark: SparkSession, tables: str) -> DataFrame:
    """Log-probability of every document under a model learnt from four fifths of them."""
    return language_model.text_scores(spark.read.parquet(f"{tables}/documents.parquet"))
