"""Prepares a corpus for training: each stage reads what the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comanda.llm.decontamination import drop_contaminated
from comanda.llm.packing import pack_documents
from comanda.llm.pii import mask_personal_data
from comanda.llm.quality import fit_quality, score_quality
from comanda.llm.queries import labelled_texts
from comanda.llm.rows import free_name
from comanda.llm.simhash import drop_near_duplicates
from comanda.llm.tokens import default_tokenizer
from comanda.session import stored

#: Documents that score less are dropped.
LEAST_QUALITY = 0.7


def quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents of low quality, as judged from the labelled ones."""
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    score = free_name(docs, "quality")
    scored = score_quality(docs, fit_quality(labelled_texts(docs, labels)), score_column=score)
    return scored.where(F.col(score) >= LEAST_QUALITY).drop(score)


def near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group whose SimHash fingerprints link up."""
    return drop_near_duplicates(docs, shingle=3, max_distance=2)


def decontamination(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark question, also one with other values."""
    return drop_contaminated(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Mask personal data in the texts and count their characters again."""
    cleaned = mask_personal_data(docs)
    if "n_chars" not in docs.columns:
        return cleaned
    kind = docs.schema["n_chars"].dataType
    return cleaned.withColumn("n_chars", F.when(F.col("text").isNull(), F.col("n_chars")).otherwise(F.length("text").cast(kind)))


def packing(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Place the documents' token ids into training sequences of 4096."""
    return pack_documents(docs, default_tokenizer(), capacity=4096, with_ids=True)


STAGES = [
    ("quality", quality),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("personal data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, source_dir), f"pipeline/{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, source_dir)
