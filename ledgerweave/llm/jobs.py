"""One function of (spark, folder) per operator, over the whole tables in the folder.

``documents`` has doc_id, text and lang; ``labels`` doc_id and quality; ``pages`` page_id, url
and html; ``embeddings`` vec_id and embedding; ``benchmark`` item_id and text. Vocabulary files
are read from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerweave.llm import bpe, contamination, jaccard, language, neighbours, pages, quality, secrets, simhash, token_counts, warc
from ledgerweave.llm.frames import table

QUALITY_BAR = 0.3  # score from which a text counts as good


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(parts: int, id_col: str = "doc_id") -> Column:
    """A fixed share of the documents by the checksum of their id, to hold labels out."""
    return F.crc32(F.col(id_col).cast("string")) % parts


def unigram_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and unigram tokens of every document, to size a corpus."""
    return token_counts.count_tokens(table(spark, folder, "documents"), tokenizer("piece_bpe_32k.model"))


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return pages.extract_text(table(spark, folder, "pages"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every vector whose id is divisible by 20."""
    return neighbours.nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from three quarters of the labelled ones."""
    docs = table(spark, folder, "documents")
    found = language.identify(docs, language.learn(docs.filter(fold(4) != 2)))
    return found.select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes every page to web archives and reads the records back, each with its place in its URL's history."""
    runs = warc.write_archives(table(spark, folder, "pages"))
    return warc.read_records(warc.capture_history(runs)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured", "capture")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, and where."""
    return contamination.contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document, and digests of its token ids and of the decoded text."""
    found = bpe.encode_texts(table(spark, folder, "documents"), tokenizer("word_bpe_49k.json"))
    return found.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score of every document, learnt from four fifths of the labelled ones."""
    found = quality.score(table(spark, folder, "documents"), table(spark, folder, "labels").filter(fold(5) != 0))
    return found.select("doc_id", (fold(5) == 0).alias("held_out"), "score",
                        (F.col("score") >= QUALITY_BAR).cast("int").alias("predicted"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds credentials."""
    return secrets.secret_report(secrets.find_secrets(table(spark, folder, "documents")))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return jaccard.group_similar(table(spark, folder, "documents"))


def similar_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of every document, and the group that near fingerprints link it to."""
    found = simhash.group_by_fingerprint(table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
