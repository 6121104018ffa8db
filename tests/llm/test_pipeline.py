"""End-to-end tests for each corpus pipeline stage, from raw documents to token IDs."""

import pytest

import corpus_pipeline
from tests.llm.samples import EDGE_CASE_TEXTS, documents, edge_case_documents
from trialmill.storage.scratch import materialize


def test_each_stage_drops_expected_documents(spark, table, tokenizer_dir):
    clean = documents(300)
    edge_cases = edge_case_documents(1000)
    # Inject bad records: low-quality text, a digits-only text, and near-duplicates.
    low_quality = [
        (400 + n, text.replace(" ", "### "), *rest) for n, text, *rest in clean[:10]
    ]
    digits_only = [(500, " ".join(map(str, range(99))), "rare", "web")]
    duplicates = [(600 + n, f" {text}\n", *rest) for n, text, *rest in clean[:20]]
    docs_df = table(clean + edge_cases + low_quality + digits_only + duplicates)
    input_dtypes, dropped_ids = docs_df.dtypes, {}
    *filters, (_, encode) = corpus_pipeline.STAGES
    for name, stage in filters:
        input_rows, docs_df = set(docs_df.collect()), materialize(
            stage(spark, docs_df, "unused")
        )
        assert docs_df.dtypes == input_dtypes and set(docs_df.collect()) <= input_rows
        dropped_ids[name] = {row.doc_id for row in input_rows - set(docs_df.collect())}

    assert dropped_ids["quality_rules"] == {
        row[0] for row in low_quality + edge_cases[: len(EDGE_CASE_TEXTS)]
    }
    assert dropped_ids["language_id"] == {500}
    assert dropped_ids["simhash_near_dedup"] == {row[0] for row in duplicates}
    assert 0 < len(dropped_ids["source_mixing"]) < 200
    encoded = encode(spark, docs_df, "unused").collect()
    assert len(encoded) == len({tuple(row.ids) for row in encoded}) == docs_df.count()
    assert all(row.lossless and row.n_tokens == len(row.ids) > 0 for row in encoded)


@pytest.mark.parametrize("count", [0, 1])
def test_handles_empty_or_unlabelled_corpus(
    spark, table, tmp_path, tokenizer_dir, count
):
    rows = [(doc_id, text, None, None) for doc_id, text, _, _ in documents(20 * count)]
    table(rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty() == (count == 0)
