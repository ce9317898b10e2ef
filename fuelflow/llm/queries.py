"""The package's operators applied to the tables of a data folder: ``query(spark, data_dir) -> DataFrame``.

``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic), ``embeddings`` (vec_id,
embedding), ``pages`` (page_id, url, html) and ``conversations`` (conv_id, turn, role, text) are read whole.
Tokenizer files are taken from the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelflow.llm.bin_completion import pack_whole_documents
from fuelflow.llm.chat import canonical_turns
from fuelflow.llm.encoding import encoding_digests
from fuelflow.llm.exact_dedup import exact_duplicates
from fuelflow.llm.filter_audit import audit_corpus
from fuelflow.llm.near_dedup import near_duplicates
from fuelflow.llm.packing import pack_documents
from fuelflow.llm.personal_data import personal_data
from fuelflow.llm.quality import document_quality, fit_classifier
from fuelflow.llm.url_trust import Rule, judge_urls
from fuelflow.llm.vector_join import similar_vectors
from fuelflow.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document, plain and disguised, as source spans."""
    return (personal_data(read_table(spark, data_dir, "documents"))
            .withColumnsRenamed({"id": "doc_id", "plain_sha256": "base_sha256"}))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose word-pair sets overlap by 80 percent or more."""
    return near_duplicates(read_table(spark, data_dir, "documents"), words=2).withColumnRenamed("id", "doc_id")


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with identical texts; the largest id of each stays."""
    return exact_duplicates(read_table(spark, data_dir, "documents"), keep="largest").withColumnRenamed("id", "doc_id")


def document_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and fingerprints of every document after encoding and after decoding again."""
    return encoding_digests(read_table(spark, data_dir, "documents"), tokenizer_path()).withColumnRenamed("id", "doc_id")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens, one row per piece."""
    return (pack_documents(read_table(spark, data_dir, "documents"), tokenizer_path(), END_ID)
            .withColumnRenamed("id", "doc_id"))


def whole_packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed uncut into as few sequences of 4096 tokens as possible, one row per piece."""
    return (pack_whole_documents(read_table(spark, data_dir, "documents"), tokenizer_path(), END_ID)
            .drop("ids").withColumnRenamed("id", "doc_id"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five document filters remove in every order, per language, and their fair shares."""
    return audit_corpus(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


URL_RULES = [Rule("allow", "com", "/"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"),
             Rule("block", "net", "/es/"), Rule("block", "net", "/fr/")]


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block for every page, by rule or by the trust of its host."""
    return judge_urls(read_table(spark, data_dir, "pages"), URL_RULES).withColumnRenamed("id", "page_id")


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine similarity of 0.9 or more."""
    return similar_vectors(read_table(spark, data_dir, "embeddings")).withColumnRenamed("id", "vec_id")


def fit_for_training(labels: DataFrame) -> DataFrame:
    """``good``: labelled as of high quality and not toxic."""
    return labels.select("doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, from its text and its site; the language is the section within the source."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_classifier(docs, fit_for_training(read_table(spark, data_dir, "labels")))
    return document_quality(docs, model, F.col("source"), F.col("lang")).withColumnRenamed("id", "doc_id")


def chat_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation turn with its recovered role and canonical form."""
    return canonical_turns(read_table(spark, data_dir, "conversations")).withColumnRenamed("conv", "conv_id")
