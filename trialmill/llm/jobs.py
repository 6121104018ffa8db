"""Job entry points, each applying one operator to a full table in a data directory."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    length,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    struct,
)

from trialmill.llm import (
    chat,
    context_mixing,
    extraction,
    language,
    mixing,
    piece_codec,
    quality,
    simhash,
    top_k,
    unigrams,
    urls,
    vocabulary,
)
from trialmill.llm.corpus import is_in_fold, read_table
from trialmill.storage.scratch import materialize

URL_RULES = (
    urls.Rule(urls.ALLOW, "com", "/"),
    urls.Rule(urls.BLOCK, "example.com", "/en/"),
    urls.Rule(urls.ALLOW, "www.example.com", "/en/"),
    urls.Rule(urls.BLOCK, "net", "/es/"),
    urls.Rule(urls.BLOCK, "net", "/fr/"),
)

# The document fold excluded from training and reserved for model evaluation.
HELD_OUT_FOLD = 2


def source_mixture(
    spark: SparkSession,
    data_dir: str,
    token_share: float = mixing.MixtureConfig.token_share,
) -> DataFrame:
    """Assign each document a calibrated probability and sampling decision for a balanced mixture."""
    profiles = mixing.profile_documents(read_table(spark, data_dir, "documents"))
    return mixing.sample_profiles(
        profiles, mixing.MixtureConfig(token_share=token_share)
    )


def nearest_vectors(
    spark: SparkSession, data_dir: str, k: int = 5, every: int = 50
) -> DataFrame:
    """Run exact top-k inner product search for embeddings whose id is a multiple of ``every``."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = materialize(top_k.quantize(embeddings, "vec_id", "embedding"))
    return top_k.search(vectors.filter(col("vec_id") % every == 0), vectors, k)


def url_verdicts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to the words in its host and path."""
    pages = read_table(spark, data_dir, "pages")
    known_words = [*vocabulary.read_whole_words(tokenizer_dir), *urls.SEED_WORDS]
    lexicon = urls.build_lexicon(
        pages, regexp_replace("html", "<[^<>]*>", " "), known_words
    )
    return urls.classify_urls(pages, lexicon, URL_RULES).withColumn(
        "words", concat_ws(" ", "words")
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip each document through SentencePiece and hash the token ids and decoded text."""
    round_trip = piece_codec.round_trip(
        col("text"), vocabulary.read_pieces(tokenizer_dir)
    )
    return (
        read_table(spark, data_dir, "documents")
        .select("doc_id", round_trip.alias("coded"))
        .select(
            "doc_id",
            size("coded.ids").cast("long").alias("n_tokens"),
            sha2(concat_ws(",", col("coded.ids").cast("array<string>")), 256).alias(
                "ids_sha256"
            ),
            sha2("coded.decoded", 256).alias("decoded_sha256"),
        )
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    hex_fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", hex_fingerprint.alias("fingerprint"), "component_id")


def document_languages(
    spark: SparkSession, data_dir: str, folds: int = 4, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict each document's language using a model trained with one fold held out."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = is_in_fold(docs["doc_id"], HELD_OUT_FOLD, folds)
    model = language.train(
        docs.filter(~is_held_out), vocabulary.read_pieces(tokenizer_dir)
    )
    prediction = language.predict(docs["text"], model).alias("found")
    predictions = docs.select("doc_id", is_held_out.alias("held_out"), prediction)
    return predictions.select("doc_id", "held_out", "found.*")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using its host's consensus container paths."""
    articles = extraction.extract(read_table(spark, data_dir, "pages"))
    return articles.withColumn("n_chars", length("text").cast("long"))


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text with a loss mask and validate its turn order."""
    return chat.format_conversations(read_table(spark, data_dir, "conversations"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each document as kept or rejected using base rules and its distance from its group."""
    evaluated = quality.evaluate_quality(read_table(spark, data_dir, "documents"))
    return evaluated.select(
        "doc_id", *quality.COUNT_COLUMNS, "base_failed", "kept", "distance"
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, folds: int = 7
) -> DataFrame:
    """Score each document with context-mixing and unigram models trained with one fold held out."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = is_in_fold(docs["doc_id"], HELD_OUT_FOLD, folds)
    train_docs = docs.filter(~is_held_out)
    code_length = context_mixing.code_length(
        docs["text"], context_mixing.train(train_docs)
    )
    passthrough = struct(
        "doc_id", is_held_out.alias("held_out"), code_length.alias("coded")
    )
    bits = col("carried.coded.bits")
    return unigrams.score(docs, train_docs, passthrough).select(
        "carried.doc_id",
        "carried.held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        (-bits * math.log10(2)).alias("score"),
        (bits / col("carried.coded.n_bytes")).alias("bits_per_byte"),
    )
