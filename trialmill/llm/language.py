"""Language identification with unigram models marginalised over segmentations.

Each language has its own probability distribution over a shared, fixed vocabulary of pieces. A
text's likelihood is the sum over all segmentations, computed per word with the forward algorithm.

Training scans the texts once to compute word counts. Expectation-maximisation (EM) then runs on
those counts as Spark jobs, collecting only one value per language and piece to the driver.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from trialmill.llm import flat
from trialmill.llm.corpus import collect_at_most, word_counts
from trialmill.llm.lattice import Lattice, PieceTrie
from trialmill.llm.vocabulary import Pieces
from trialmill.storage.scratch import materialize, release

UNDETERMINED_LANGUAGE = "und"

# Batch size for a single lattice, measured as word bytes times number of languages.
_LATTICE_CELLS = 1 << 20

_NON_LETTER_PATTERN = re.compile(rb"[^A-Za-z\x80-\xff]+")


class LanguageModel(NamedTuple):
    """Unigram model. ``probabilities`` has a row per ``trie`` piece and a column per language."""

    languages: list[str]
    trie: PieceTrie
    probabilities: np.ndarray


def train(
    docs: DataFrame,
    pieces: Pieces,
    passes: int = 3,
    smoothing: float = 0.01,
    max_languages: int = 512,
) -> LanguageModel:
    """Train on the full ``text`` of rows with a non-null ``lang``, using ``passes`` EM iterations.

    Rows are not deduplicated, and languages with no words are omitted. A ``smoothing`` fraction of
    each language's probability mass is spread uniformly over all pieces, so unseen pieces favour
    no language. To bound the model size, more than ``max_languages`` labels raise an error.
    """
    trie = PieceTrie(piece.encode() for piece in pieces.ids)
    labelled_df = docs.filter(docs["lang"].isNotNull())
    counts_df = materialize(word_counts(labelled_df, docs["text"], docs["lang"]))
    labels = collect_at_most(
        counts_df.select("group").distinct(), max_languages, "languages"
    )
    languages = sorted(labels["group"].to_pylist())
    uniform = np.full((len(trie.pieces), len(languages)), 1 / len(trie.pieces))
    model = LanguageModel(languages, trie, uniform)
    for _ in range(passes if languages else 0):
        frequencies = _piece_frequencies(_expected_counts(counts_df, model), trie)
        model = model._replace(
            probabilities=(1 - smoothing) * frequencies + smoothing * uniform
        )
    release(counts_df)
    return model


def predict(text: Column, model: LanguageModel) -> Column:
    """Return a struct of the predicted language (``lang_pred``) and its posterior (``score``).

    The prior is uniform, and ties go to the first label in code point order. Returns ``und`` and 0
    if the text is null or has no letters, or if the model has no languages.
    """

    @arrow_udf("lang_pred string, score double")
    def identify_language(texts: pa.Array, letter_mask: pa.Array) -> pa.Array:
        label_ids = np.full(len(texts), len(model.languages))
        scores = np.zeros(len(texts))
        is_valid = letter_mask.fill_null(False).to_numpy(zero_copy_only=False)
        if model.languages:
            logits = np.vstack(
                [log_likelihoods(block, model) for block in flat.iter_blocks(texts)]
            )
            logits = logits[is_valid]
            label_ids[is_valid] = logits.argmax(axis=1)
            scores[is_valid] = 1 / np.exp(
                logits - logits.max(axis=1, keepdims=True)
            ).sum(axis=1)
        labels = pa.array([*model.languages, UNDETERMINED_LANGUAGE]).take(label_ids)
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores)], ["lang_pred", "score"]
        )

    return identify_language(text, has_letter(text))


def has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.65
) -> DataFrame:
    """Keep rows whose ``text`` has an identified language with a score of at least ``min_score``."""
    pred = predict(docs["text"], model)
    return docs.filter(
        (pred["lang_pred"] != UNDETERMINED_LANGUAGE) & (pred["score"] >= min_score)
    )


def log_likelihoods(texts: pa.Array, model: LanguageModel) -> np.ndarray:
    """Return the log-likelihood of each text (rows) under each language (columns)."""
    unique_words, codes, offsets = flat.words(texts)
    words = flat.add_affixes(unique_words, before=b" ")
    log_probs = [
        Lattice(block, model.trie).log_likelihoods(model.probabilities)
        for block in flat.iter_blocks(words, _LATTICE_CELLS // len(model.languages))
    ]
    by_language = np.vstack(log_probs).T
    return np.column_stack(
        [flat.sums(scores.copy()[codes], offsets) for scores in by_language]
    )


def _piece_frequencies(counts: np.ndarray, trie: PieceTrie) -> np.ndarray:
    """Normalise piece counts per language (M-step), pooling digits and punctuation across languages.

    Without pooling, symbol-heavy text would be assigned the language with the noisiest training data.
    """
    is_shared = np.array(
        [[_NON_LETTER_PATTERN.fullmatch(piece) is not None] for piece in trie.pieces]
    )
    shared_freq = is_shared * counts.sum(axis=1, keepdims=True) / counts.sum()
    lang_counts = ~is_shared * counts
    return shared_freq + (1 - shared_freq.sum()) * lang_counts / np.maximum(
        lang_counts.sum(axis=0), 1
    )


def _expected_counts(counts_df: DataFrame, model: LanguageModel) -> np.ndarray:
    """Compute expected piece counts per language under the current model (E-step)."""

    def compute_partition_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        piece_counts = np.zeros(model.probabilities.shape)
        for batch in batches:
            labels = pc.index_in(batch["group"], pa.array(model.languages)).to_numpy()
            for label in np.unique(labels):
                group = batch.filter(labels == label)
                words = flat.add_affixes(group["word"], before=b" ")
                word_freqs = group["n"].to_numpy()
                for rows in flat.batch_slices(
                    pc.binary_length(words).to_numpy(), _LATTICE_CELLS
                ):
                    piece_counts[:, label] += Lattice(
                        words[rows], model.trie
                    ).expected_counts(
                        model.probabilities[:, label].copy(), word_freqs[rows]
                    )
        cells = np.flatnonzero(piece_counts)
        yield pa.record_batch([cells, piece_counts.flat[cells]], ["cell", "used"])

    partial_counts_df = counts_df.mapInArrow(
        compute_partition_counts, "cell long, used double"
    )
    totals = (
        partial_counts_df.groupBy("cell").agg(F.sum("used").alias("used")).toArrow()
    )
    piece_counts = np.zeros(model.probabilities.shape)
    # Cast to float32 to mask rounding differences from the order in which partial sums are merged.
    piece_counts.flat[totals["cell"].to_numpy()] = (
        totals["used"].to_numpy().astype(np.float32)
    )
    return piece_counts
