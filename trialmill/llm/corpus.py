"""Corpus table access and document helpers shared by several operators."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import crc32, lit, xxhash64

from trialmill.llm import flat
from trialmill.operators.joins import broadcast_if_small


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``embeddings``, ``pages`` or ``conversations`` from a data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_in_fold(doc_id: Column, fold: int, folds: int) -> Column:
    """Check whether the id string's CRC-32 modulo ``folds`` is ``fold``. False for null ids."""
    return (crc32(doc_id.cast("string").cast("binary")) % folds).eqNullSafe(fold)


def content_hash(docs: DataFrame) -> Column:
    """Hash the content columns to distinguish documents that share a ``doc_id``."""
    content_cols = [name for name in ("text", "lang", "source") if name in docs.columns]
    return xxhash64(*(docs[name] for name in content_cols))


def filter_by_decisions(
    docs: DataFrame, decisions: DataFrame, how: str = "semi"
) -> DataFrame:
    """Return the documents that match ``decisions`` on ``doc_id`` and ``content_hash``, unchanged.

    With ``how="anti"``, return the unmatched documents. Operators compute decisions on narrow rows
    and apply them here, so the text column passes through at most one join.
    """
    keys = broadcast_if_small(decisions.select("doc_id", "content_hash").distinct())
    same_id = docs["doc_id"].eqNullSafe(keys["doc_id"])
    return docs.join(keys, same_id & (content_hash(docs) == keys["content_hash"]), how)


def word_counts(df: DataFrame, text: Column, group: Column | None = None) -> DataFrame:
    """Return the count ``n`` of each ``word`` (UTF-8, A-Z lowercased) per ``group``."""
    label = lit(None) if group is None else group
    texts = df.select(label.cast("string").alias("group"), text.alias("text"))
    partial_counts = texts.mapInArrow(
        lambda batches: flat.partial_sum_counts(_count_words(batches)),
        "group string, word binary, n long",
    )
    keys = ["word"] if group is None else ["group", "word"]
    return partial_counts.groupBy(*keys).agg(F.sum("n").alias("n"))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    for batch in batches:
        groups = batch["group"].dictionary_encode(null_encoding="encode")
        for code, group in enumerate(groups.dictionary):
            for texts in flat.iter_blocks(
                batch["text"].filter(groups.indices.to_numpy() == code)
            ):
                distinct, codes, _ = flat.words(texts)
                columns = [pa.repeat(group, len(distinct)), distinct.cast(pa.binary())]
                yield pa.table([*columns, np.bincount(codes)], ["group", "word", "n"])


def collect_at_most(df: DataFrame, limit: int, description: str) -> pa.Table:
    """Collect a table to the driver for model fitting, raising if it exceeds ``limit`` rows."""
    table = df.limit(limit + 1).toArrow()
    if len(table) > limit:
        raise ValueError(f"Found more than {limit} {description}")
    return table
