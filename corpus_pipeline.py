"""Turns a raw document table into packed training sequences, stage by stage.

Documents without a recognisable language go, one of each group of near duplicates stays,
documents that contain a benchmark item go, personal data is masked, and what remains is packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsight.llm.curve_packing import pack_documents
from shelfsight.llm.decontamination import drop_leaked
from shelfsight.llm.jobs import tokenizer_file
from shelfsight.llm.language_id import UNDETERMINED, identify_language, train_language_model
from shelfsight.llm.near_duplicates import drop_near_duplicates
from shelfsight.llm.personal_data import mask_personal_data
from shelfsight.llm.tables import without
from shelfsight.session import fresh_dir


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter and those whose words are likelier random than in any learned language.

    The model learns from the labelled documents. If it learned no language, only documents without
    a letter go.
    """
    model = train_language_model(docs, F.lit(True), tokenizer_file("piece_bpe_32k.model"))
    if not model.languages:
        return without(docs, docs.where(~F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))).select("doc_id"))
    return without(docs, identify_language(docs, model).where((F.col("lang_pred") == UNDETERMINED) | (F.col("evidence") < 0)))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def keep_unleaked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark table."""
    return drop_leaked(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mask_private(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind; ``n_chars`` follows the new text."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 1024 tokens."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("language", keep_languages),
    ("near_duplicates", keep_one_of_each),
    ("benchmark", keep_unleaked),
    ("personal_data", mask_private),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's result is stored for the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        path = fresh_dir(spark, f"stage-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, sf_dir)
