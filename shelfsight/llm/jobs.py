"""The corpus operators with production settings, applied to whole tables of a folder.

Each job takes the session and the folder with the tables as Parquet. Tokenizer and vocabulary
files are read from the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_dir
from . import (curve_packing, decontamination, language_id, near_duplicates, permutation_index, personal_data,
               suffix_tree_lm, text_quality, token_alignment, token_counts, toxicity, web_archive)


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def _fold(folds: int, fold: int) -> Column:
    """Whether a document lies in the held-out fold, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def token_counts_per_document(spark: SparkSession, tables: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of 4096."""
    return token_counts.count_tokens(_table(spark, tables, "documents"), tokenizer_file("piece_bpe_32k.model"))


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share 80 % of their word pairs."""
    return near_duplicates.group_near_duplicates(_table(spark, tables, "documents"), width=2)


def archived_captures(spark: SparkSession, tables: str) -> DataFrame:
    """Archive all pages, read the archives back and list the captures in order of URL and time."""
    path = fresh_dir(spark, "archives")
    web_archive.write_archives(_table(spark, tables, "pages"), path)
    captures = web_archive.merge_runs(web_archive.index_archives(spark, path))
    first = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return captures.select(*first, *[c for c in captures.columns if c not in first])


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs, held_out = _table(spark, tables, "documents"), _fold(4, 2)
    model = language_id.train_language_model(docs, ~held_out, tokenizer_file("piece_bpe_32k.model"))
    return language_id.identify_language(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that contain a test item of the benchmark, with the item."""
    return decontamination.find_leaks(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens, related documents next to each other."""
    return curve_packing.pack_documents(_table(spark, tables, "documents"), tokenizer_file("byte_bpe_50k.json"))


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Log probability of every document under a model of six sevenths of them."""
    return suffix_tree_lm.score_texts(_table(spark, tables, "documents"), _fold(7, 2))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the confirmed examples."""
    docs, held_out = _table(spark, tables, "documents"), _fold(3, 1)
    model = toxicity.train_toxicity(docs, _table(spark, tables, "labels"), ~held_out)
    return toxicity.score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return permutation_index.search(_table(spark, tables, "embeddings"), F.col("vec_id") % 20 == 0)


def personal_data_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in every document, as counts and spans."""
    return personal_data.find_personal_data(_table(spark, tables, "documents"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and quality verdict of every document, learned from the labelled ones."""
    docs = _table(spark, tables, "documents")
    return text_quality.judge_quality(docs, text_quality.train_quality(docs, _table(spark, tables, "labels")))


def aligned_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """How the tokens of two vocabularies meet in every document; the groups themselves as a digest."""
    path = fresh_dir(spark, "aligned-tokens")
    aligned = token_alignment.align_tokens(_table(spark, tables, "documents"), tokenizer_file("byte_bpe_50k.json"),
                                           tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("n_groups") == 0, "").otherwise(F.sha2("groups", 256))
    (aligned.withColumn("groups_sha256", digest).drop("groups").withColumn("row", F.monotonically_increasing_id())
     .write.option("parquet.block.size", 16 << 20).parquet(path))  # the lists of pairs are buffered by block
    return token_alignment.rate_links(spark.read.parquet(path)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
