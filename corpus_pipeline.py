"""Corpus pipeline: quality filtering, language ID, deduplication, data mixing and tokenization.

Each stage takes the Spark session, the previous stage's output and the data directory. All
stages except the last return a subset of their input rows, unchanged.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, size

from trialmill.llm import language, mixing, piece_codec, quality, simhash
from trialmill.llm.corpus import read_table
from trialmill.llm.vocabulary import read_pieces
from trialmill.storage.scratch import materialize, release


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and outliers within their language and source."""
    return quality.filter_by_quality(docs)


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or a low-confidence language prediction.

    The model is trained on the labelled documents. If there are none, only the letter check applies.
    """
    model = language.train(docs, read_pieces())
    if not model.languages:
        return docs.filter(language.has_letter(docs["text"]))
    return language.filter_by_language_score(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates and duplicate rows, keeping the smallest id in each cluster."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to rebalance sources, languages and topics, dropping texts with no words."""
    return mixing.sample_documents(docs)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each text into ``ids`` (empty for null) and flag lossless round trips."""
    text = coalesce("text", lit(""))
    encoded = piece_codec.round_trip(text, read_pieces()).alias("coded")
    return docs.select("doc_id", "lang", "source", "text", encoded).select(
        "doc_id",
        "lang",
        "source",
        size("coded.ids").cast("long").alias("n_tokens"),
        "coded.ids",
        (col("coded.decoded") == text).alias("lossless"),
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("language_id", keep_identified_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output to shared storage."""
    docs = source_df = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_df = docs
        docs = materialize(stage(spark, docs, sf_dir))
        if previous_df is not source_df:
            release(previous_df)
    return docs
