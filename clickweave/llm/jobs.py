"""Corpus jobs over a folder of ``<table>.parquet`` files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.llm import ann, decontaminate, html_text, jaccard, packing, pii, quality, simhash, source_audit, spelling, warc
from clickweave.llm import secret_scan as secrets
from clickweave.session import scratch_path
from clickweave.sources.tables import read_table


def tokenizer_file() -> str:
    """The byte-level BPE tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens: one row per piece, with its ids' check sum."""
    pieces = packing.pack(read_table(spark, folder, "documents"), tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def secret_scan(spark: SparkSession, folder: str, ledger: str | None = None) -> DataFrame:
    """Per document, the credentials in its text: counts, positions and their check sum.

    With a lasting folder as ``ledger``, texts that an earlier run has seen aren't scanned again."""
    found = secrets.scan_history(read_table(spark, folder, "documents"), ledger or scratch_path(spark, "secret-ledger"),
                                 path="doc_id", content="text")
    counts = [secrets.count_of("spans", r.kind).alias(f"n_{r.kind}") for r in secrets.RULES]
    text = secrets.spans_text(F.col("spans"))
    return found.select("doc_id", *counts, F.sha2(text, 256).alias("base_sha256"), text.alias("spans"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its SimHash fingerprint and the group of near copies it belongs to."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", simhash.hex_digits(F.col("fingerprint")).alias("fingerprint"), "component_id")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, the item, and how much of it."""
    found = decontaminate.find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "item_id", "cover")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score per document, by rules learned from labels of three quarters of the ids."""
    documents = read_table(spark, folder, "documents")
    held_out = quality.is_held_out(F.col("doc_id"))
    model = quality.fit(documents, read_table(spark, folder, "labels").where(~held_out))
    return (model.score(documents)
            .select("doc_id", held_out.alias("held_out"), "score",
                    (F.col("score") >= quality.MIN_SCORE).cast("int").alias("predicted")))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return (read_table(spark, folder, "pages").select("page_id", "url", html_text.extracted(F.col("html")).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the personal data in its text: counts and check sum of what is written plainly, and all positions."""
    found = read_table(spark, folder, "documents").select("doc_id", pii.identifier_spans(F.col("text")).alias("all"))
    plain = found.withColumn("plain", F.filter("all", lambda s: ~s["disguised"]))
    counts = [secrets.count_of("plain", kind).alias(f"n_{kind}") for kind in pii.KINDS]
    return plain.select("doc_id", *counts, F.sha2(secrets.spans_text(F.col("plain")), 256).alias("base_sha256"),
                        secrets.spans_text(F.col("all")).alias("spans"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding, by inner product."""
    return ann.nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to a web archive, then read back through its index: one row per record."""
    pages = read_table(spark, folder, "pages")
    archive = warc.write_archive(pages, scratch_path(spark, "archive"), date="2026-01-01T00:00:00Z")
    return warc.read_captures(archive, pages).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language are apart in their words, and the words each overuses."""
    return (source_audit.divergence(read_table(spark, folder, "documents"))
            .select("lang", "source", "part", "item", "value", "rank"))


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """The long words of all documents, after a fixed sprinkling of typing faults, with their usual spellings."""
    return spelling.variants(read_table(spark, folder, "documents"), edit=spelling.one_typo())


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its number of distinct shingles and the group of similar documents it belongs to."""
    return jaccard.near_copies(read_table(spark, folder, "documents"))
