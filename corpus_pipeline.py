"""Prepares a corpus for training: from raw documents to token ids, in five stages.

``run`` applies the stages to ``documents`` in a folder. Every stage gets what its predecessor
kept, as written to Parquet, and all but the last return the columns that they were given.
Null and empty texts go with the first stage, since they have no language.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerweave.llm import bpe, contamination, jaccard, language, secrets
from ledgerweave.llm.frames import lookup, settled, shared_folder, table
from ledgerweave.llm.jobs import tokenizer


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents without a language; fills in missing languages. If no document names its
    language, there is nothing to learn from: all texts with letters stay, as ``und``."""
    model = language.learn(docs)
    found = language.identify(docs, model, carry=True) \
        .filter(F.col("lang_pred") != "und" if model.languages else F.col("row.text").rlike(r"\p{L}"))
    return found.select(*(F.coalesce("row.lang", "lang_pred").alias("lang") if c == "lang" else F.col(f"row.{c}")
                          for c in docs.columns))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies. Of rows that repeat an
    id and its text one stays, and so do all documents without an id."""
    first = jaccard.group_similar(docs).filter("doc_id = component_id").select("doc_id").distinct()
    kept = docs.join(first, "doc_id", "left_semi").select(docs.columns)
    odd = settled(docs.groupBy("doc_id").count().filter("count > 1 or doc_id is null").select("doc_id"))
    if odd.isEmpty():
        return kept
    repeated = lookup(odd.filter("doc_id is not null"))
    return kept.join(repeated, "doc_id", "left_anti") \
        .unionByName(kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])) \
        .unionByName(docs.filter("doc_id is null")).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    leaks = contamination.contaminated(docs, table(spark, folder, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces credentials in the texts; every document stays."""
    found = secrets.find_secrets(docs, carry=True)
    new = {"text": F.when(F.col("row.text").isNotNull(), F.col("masked")),
           "n_chars": F.when(F.col("spans") == "", F.col("row.n_chars")).otherwise(F.char_length("masked").cast("bigint"))}
    return found.select(*(new[c].alias(c) if c in new else F.col(f"row.{c}") for c in docs.columns))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document."""
    found = bpe.encode_texts(docs, tokenizer("word_bpe_49k.json"))
    ids = F.when(F.col("n_tokens") > 0, F.split("ids", " ").cast("array<int>")).otherwise(F.array().cast("array<int>"))
    return found.select("doc_id", "n_tokens", ids.alias("ids"))


STAGES = [
    ("language identification", identify_language),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret masking", mask_secrets),
    ("token encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The token ids of the documents that all stages keep."""
    docs = table(spark, folder, "documents")
    out = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{place}")
        docs = spark.read.parquet(f"{out}/{place}")
    return docs
