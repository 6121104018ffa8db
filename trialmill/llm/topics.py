"""Topic clustering for an unlabelled corpus, so that a data mixture can be balanced by topic.

Each text is reduced to a short sketch by signed feature hashing of its longer words. Topics are
spherical k-means clusters of all sketches. Each language's mean is subtracted first, so that the
clusters do not simply correspond to languages.
"""

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, pmod, xxhash64

from trialmill.llm import flat
from trialmill.llm.corpus import collect_at_most

DIMENSIONS = 128
MAX_LANGUAGES = 2048

# Shorter words are mostly stop words and carry little topic information.
_CONTENT_WORD_BYTES = 5


class Centroids(NamedTuple):
    """The mean sketch of each language, and each topic's direction relative to those means."""

    languages: pa.Array
    means: np.ndarray
    directions: np.ndarray

    def nearest(self, languages: pa.Array, sketches: np.ndarray) -> np.ndarray:
        lang_indices = pc.index_in(
            languages, self.languages, skip_nulls=False
        ).to_numpy()
        return (
            ((sketches - self.means[lang_indices]) @ self.directions.T)
            .round(6)
            .argmax(axis=1)
        )


def sketch_text(text: Column) -> Column:
    """Return a struct of the text's word count, ``n_tokens``, and its ``sketch``."""

    @arrow_udf("n_tokens long, sketch binary")
    def sketch_words(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_sketch_batch(block) for block in flat.iter_blocks(texts)]
        )

    return sketch_words(text)


def fit(sketch_df: DataFrame, n_topics: int, n_iterations: int) -> Centroids:
    """Fit centroids in ``n_iterations`` passes over materialized ``lang`` and ``sketch`` rows."""
    centroids = _update_centroids(sketch_df, n_topics, None)
    for _ in range(n_iterations - 1):
        centroids = _update_centroids(sketch_df, n_topics, centroids)
    return centroids


def predict_from_sketch(sketch: Column, lang: Column, centroids: Centroids) -> Column:
    """Predict the topic of a sketch. Its language must have been seen during fitting."""

    @arrow_udf("int")
    def nearest_topic(sketches: pa.Array, languages: pa.Array) -> pa.Array:
        return pa.array(
            centroids.nearest(languages, _sketches_to_matrix(sketches)), pa.int32()
        )

    return nearest_topic(sketch, lang.cast("string"))


def predict_from_text(text: Column, lang: Column, centroids: Centroids) -> Column:
    """Return a struct of ``topic`` and ``n_tokens``.

    Combines ``sketch_text`` and ``predict_from_sketch`` in a single UDF.
    """

    @arrow_udf("topic int, n_tokens long")
    def predict_topic(texts: pa.Array, languages: pa.Array) -> pa.Array:
        n_tokens, sketches = pa.concat_arrays(
            [*map(_sketch_batch, flat.iter_blocks(texts))]
        ).flatten()
        topic_ids = pa.array(
            centroids.nearest(languages, _sketches_to_matrix(sketches)), pa.int32()
        )
        return pa.StructArray.from_arrays([topic_ids, n_tokens], ["topic", "n_tokens"])

    return predict_topic(text, lang.cast("string"))


def _sketch_batch(texts: pa.Array) -> pa.Array:
    distinct_words, codes, offsets = flat.words(texts)
    hashes = np.fromiter(
        map(zlib.crc32, distinct_words.to_numpy(zero_copy_only=False)), np.int64
    )
    is_content = pc.binary_length(distinct_words).to_numpy() >= _CONTENT_WORD_BYTES
    signs = np.where(hashes >> 31, 1.0, -1.0) * is_content
    cell_indices = (
        flat.parent_indices(offsets) * DIMENSIONS + (hashes % DIMENSIONS)[codes]
    )
    vectors = np.bincount(cell_indices, signs[codes], len(texts) * DIMENSIONS).reshape(
        -1, DIMENSIONS
    )
    quantized = np.rint(127 * _normalize_vectors(vectors)).astype(np.int8).ravel()
    sketches = flat.pack(quantized, DIMENSIONS * np.arange(len(texts) + 1)).cast(
        pa.binary()
    )
    return pa.record_batch(
        {"n_tokens": np.diff(offsets), "sketch": sketches}
    ).to_struct_array()


def _update_centroids(
    sketch_df: DataFrame, n_topics: int, centroids: Centroids | None
) -> Centroids:
    """Run one k-means iteration. If ``centroids`` is None, assign rows to topics by hash."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sketches = _sketches_to_matrix(batch["sketch"])
            topic_ids = (
                centroids.nearest(batch["lang"], sketches)
                if centroids
                else batch["dealt"]
            )
            languages = batch["lang"].dictionary_encode(null_encoding="encode")
            sums = np.zeros(
                (len(languages.dictionary), n_topics, DIMENSIONS + 1), np.int64
            )
            sketches_with_count = np.column_stack(
                [sketches, np.ones(len(batch), np.int64)]
            )
            np.add.at(
                sums,
                (languages.indices.to_numpy(), np.asarray(topic_ids)),
                sketches_with_count,
            )
            lang_indices, cell_indices = np.nonzero(sums := sums.reshape(len(sums), -1))
            columns = [
                languages.dictionary.take(lang_indices),
                cell_indices,
                sums[lang_indices, cell_indices],
            ]
            yield pa.record_batch(columns, ["lang", "cell", "total"])

    initial_topic = pmod(xxhash64("sketch"), lit(n_topics)).alias("dealt")
    rows = sketch_df.select(col("lang").cast("string"), "sketch", initial_topic)
    partial_sums = rows.mapInArrow(
        compute_partial_sums, "lang string, cell long, total long"
    )
    n_cells = n_topics * (DIMENSIONS + 1)
    totals = partial_sums.groupBy("lang", "cell").agg(F.sum("total").alias("total"))
    totals = collect_at_most(
        totals, MAX_LANGUAGES * n_cells, "sums over languages and topics"
    )
    languages = (
        totals["lang"].combine_chunks().dictionary_encode(null_encoding="encode")
    )
    sums = np.zeros((len(languages.dictionary), n_cells))
    sums[languages.indices.to_numpy(), totals["cell"].to_numpy()] = totals[
        "total"
    ].to_numpy()
    sums, counts = np.split(
        sums.reshape(-1, n_topics, DIMENSIONS + 1), [DIMENSIONS], axis=2
    )
    means = sums.sum(axis=1) / counts.sum(axis=1)
    directions = _normalize_vectors((sums - counts * means[:, None]).sum(axis=0))
    return Centroids(languages.dictionary, means, directions)


def _sketches_to_matrix(sketches: pa.Array) -> np.ndarray:
    return flat.unpack(sketches)[0].view(np.int8).reshape(-1, DIMENSIONS)


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
