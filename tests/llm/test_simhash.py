"""Test SimHash fingerprints and their connected components against a brute-force reference."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.brute_force import components
from tests.comparison import assert_same_rows, collect_tuples
from tests.frames import create_df
from tests.llm.samples import documents, lower_words, edge_case_documents
from trialmill.llm.covering import covering_masks, find_near_duplicate_edges
from trialmill.llm.simhash import drop_near_duplicates, near_duplicate_groups


def to_signed_int64(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def fingerprint(text: str | None) -> int:
    words = lower_words(text)
    shingle_starts = range(max(len(words) - 3, 1)) if words else []
    hashes = [xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in shingle_starts]
    bit_counts = (sum(value >> bit & 1 for value in hashes) for bit in range(64))
    return to_signed_int64(
        sum(1 << bit for bit, n in enumerate(bit_counts) if 2 * n > len(hashes))
    )


def expected_components(fingerprints: set[int], radius: int) -> set[frozenset]:
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]
    return components(fingerprints, edges)


def test_masks_cover_every_four_bit_difference():
    differences = (1 << np.array(list(combinations(range(64), 4)))).sum(axis=1)
    masks = covering_masks(4)
    assert np.any([differences & mask == 0 for mask in masks], axis=0).all()
    assert len(masks) == 31 and min((mask % 2**64).bit_count() for mask in masks) >= 30


@pytest.mark.parametrize("radius", range(7))
def test_masks_refine_until_at_most_radius_bits_are_unset(radius):
    rng, mask = random.Random(radius), 0
    while len(unset_bits := [bit for bit in range(64) if not mask >> bit & 1]) > radius:
        refined_masks = covering_masks(radius, mask)
        assert all(refined & mask == mask != refined for refined in refined_masks)
        for _ in range(200):
            difference = sum(1 << bit for bit in rng.sample(unset_bits, radius))
            assert any(refined & difference == 0 for refined in refined_masks)
        mask = rng.choice(refined_masks)


@pytest.mark.parametrize("radius, bucket_size", [(4, 2048), (4, 64), (2, 16), (0, 1)])
def test_skewed_buckets_preserve_connected_components(
    spark, as_if_large, configure, radius, bucket_size
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 500)
    rng = random.Random(bucket_size)
    centre = rng.getrandbits(64)
    flippable_bits = [63, *rng.sample(range(63), 27)]
    bit_flips = (rng.sample(flippable_bits, rng.randint(0, 8)) for _ in range(500))
    fingerprints = {
        to_signed_int64(centre ^ sum(1 << bit for bit in bits)) for bits in bit_flips
    }
    fingerprints |= {to_signed_int64(rng.getrandbits(64)) for _ in range(50)} | {
        0,
        15,
        255,
        -1,
    }
    fingerprints_df = create_df(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = collect_tuples(
        find_near_duplicate_edges(fingerprints_df, radius, bucket_size).distinct()
    )
    assert components(fingerprints, edges) == expected_components(fingerprints, radius)


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    rows = documents(40, lengths=(300, 900))
    near_duplicates = [
        (100 + n, f"{text} and one more".upper(), *rest) for n, text, *rest in rows[:25]
    ]
    exact_duplicates = [(200 + n, *rows[3][1:]) for n in range(40)]
    return near_duplicates + exact_duplicates + rows + edge_case_documents(1000)


def test_near_duplicate_groups_match_brute_force(table, corpus):
    fingerprint_by_text = {
        text: fingerprint(text) for text in {row[1] for row in corpus}
    }
    doc_fingerprints = [
        (doc_id, fingerprint_by_text[text]) for doc_id, text, _, _ in corpus
    ]
    expected, component_ids = [], []
    for component in expected_components(set(fingerprint_by_text.values()), 4):
        members = [row for row in doc_fingerprints if row[1] in component]
        component_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        expected += [(*row, component_id) for row in members]
        component_ids.append(component_id)
    groups_df = near_duplicate_groups(table(corpus))
    assert_same_rows(
        groups_df.select("doc_id", "fingerprint", "component_id").collect(), expected
    )
    assert len({row[2] for row in expected}) < len(set(fingerprint_by_text.values()))

    deduplicated = drop_near_duplicates(table(corpus)).collect()
    assert Counter(row.doc_id for row in deduplicated) == Counter(component_ids)
    assert set(deduplicated) <= set(table(corpus).collect())


def test_dedup_keeps_unrelated_texts_with_null_or_duplicate_ids(table):
    rows = [([None, 7][n % 2], *rest) for n, *rest in documents(12)]
    whitespace_variants = [
        (doc_id, f" {text}", *rest) for doc_id, text, *rest in rows[:4]
    ]
    deduplicated = drop_near_duplicates(
        table(rows + rows[2:8] + whitespace_variants)
    ).collect()
    expected = [(doc_id, text.strip()) for doc_id, text, _, _ in rows]
    assert Counter((row.doc_id, row.text.strip()) for row in deduplicated) == Counter(
        expected
    )


def test_dedup_handles_empty_input(table):
    assert drop_near_duplicates(table([])).collect() == []
