"""The operators applied to the tables of a data folder, each over the whole table."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textframe.llm.decontamination import match_benchmark
from textframe.llm.embedding_join import near_vectors
from textframe.llm.filter_audit import audit_filters
from textframe.llm.language_model import score_texts
from textframe.llm.ngram_join import near_duplicates
from textframe.llm.packing import pack_sequences
from textframe.llm.quality import keep_fluent, perplexity, trusted_texts
from textframe.llm.secrets import RULES, scan_versions, span_list
from textframe.llm.sharding import shard_by_bytes
from textframe.llm.token_counts import count_tokens
from textframe.llm.token_files import read_token_ids, write_token_ids
from textframe.llm.toxicity import fit_toxicity, labelled_sample, score_toxicity
from textframe.session import materialize, work_path


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fold(n: int) -> Column:
    """Whether the document belongs to held-out fold ``n`` of 5; a document without an id doesn't."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == n, F.lit(False))


def new_ledger(spark: SparkSession) -> str:
    """A folder for a ledger that starts empty."""
    return work_path(spark, f"ledgers/{uuid.uuid4().hex}")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each document and whether they exceed a context of 2048."""
    return count_tokens(table(spark, data_dir, "documents"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of each document by kind, with their places and a digest of these."""
    scanned = scan_versions(table(spark, data_dir, "documents").select("doc_id", "text"), new_ledger(spark))
    kinds = F.transform("findings", lambda x: x["kind_no"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{rule[0]}") for k, rule in enumerate(RULES)]
    spans = scanned.select("doc_id", *counts, span_list(F.col("findings")).alias("spans"))
    return spans.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("spans", 256).alias("base_sha256"), "spans")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces with their places in training sequences of 4096 tokens."""
    return pack_sequences(table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near-duplicates."""
    return near_duplicates(table(spark, data_dir, "documents"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row for each benchmark item that a document quotes: only such documents are listed."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return match_benchmark(docs, table(spark, data_dir, "benchmark")).select("doc_id", F.inline("matches"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's toxicity score, by a model fitted on labelled documents outside the held-out fold."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, fit_toxicity(labelled_sample(docs, table(spark, data_dir, "labels"))))
    return scored.select("doc_id", fold(0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's place in 24 shards of near-equal bytes."""
    return shard_by_bytes(table(spark, data_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector's links and group at a cosine of 0.9 or more."""
    return near_vectors(table(spark, data_dir, "embeddings"))


def document_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's log10 probability, by a model of the documents outside the held-out fold."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_texts(docs, docs.where(~fold(1)))
    return scored.select("doc_id", fold(1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's perplexity under trusted text and whether its language's threshold keeps it."""
    docs = table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    scored = perplexity(docs, trusted_texts(docs, table(spark, data_dir, "labels")))
    return keep_fluent(materialize(scored.select("doc_id", "lang", "perplexity")))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove from each source in every order of applying them."""
    return audit_filters(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's place in compact files of token ids, and a checksum of its ids read back from them."""
    path = work_path(spark, f"token_ids/{uuid.uuid4().hex}")
    write_token_ids(table(spark, data_dir, "documents"), path)
    return read_token_ids(spark, path).select("doc_id", "start", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), F.crc32("token_ids").alias("ids_crc32"))
