"""From raw documents to packed training sequences.

``run(spark, data_dir)`` sends the table ``documents`` through the stages of ``STAGES``. Each stage is a function of
(spark, docs, data_dir); its result is written as Parquet and read again as the next one's input. All stages but
the last return whole documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelflow.llm.exact_dedup import drop_exact_duplicates
from fuelflow.llm.near_dedup import near_duplicates
from fuelflow.llm.packing import pack_documents
from fuelflow.llm.personal_data import mask_personal_data
from fuelflow.llm.quality import fit_classifier, keep_good
from fuelflow.llm.queries import END_ID, fit_for_training, tokenizer_path
from fuelflow.llm.storage import drop_rows, store
from fuelflow.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier, weighed with their site's record, accepts."""
    model = fit_classifier(docs, fit_for_training(read_table(spark, data_dir, "labels")))
    return keep_good(docs, model, F.col("source"), F.col("lang"))


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group with identical texts."""
    return drop_exact_duplicates(docs)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles overlap by 80 percent or more."""
    return drop_rows(docs, near_duplicates(docs, words=5, percent=80))


def masked_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    masked = mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents as pieces of full training sequences."""
    return pack_documents(docs, tokenizer_path(), END_ID).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality", good_documents),
    ("exact duplicates", distinct_documents),
    ("near duplicates", dissimilar_documents),
    ("personal data", masked_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, data_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
