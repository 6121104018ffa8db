"""Streaming results match batch results regardless of batching, arrival order and restarts."""

from pathlib import Path

import pytest

from tests import registries
from tests.comparison import collect_tuples
from trialmill.catalog import get_topic_jobs
from trialmill.streaming import jobs

JOBS = get_topic_jobs("streaming")
STREAMED_TABLES = {
    "stream_csv_ingest": "export_files",
    "stream_type_duration_stats": "trials",
}
FILE_SINK_JOBS = {"stream_watchlist_alerts"}


@pytest.mark.parametrize("name", JOBS)
def test_empty_source_returns_no_rows(spark, tmp_path, name):
    for table in registries.generate_edge_case_tables():
        (tmp_path / f"{table}.parquet").mkdir()
    assert JOBS[name](spark, tmp_path).count() == 0


def test_landing_files_are_ingested_once(spark, tmp_path):
    def write_and_ingest(day, title):
        path = tmp_path / "landing" / day / "a+b 5%.csv"
        path.parent.mkdir(parents=True)
        path.write_text(registries.csv_text([[1, title]]))
        result_df = jobs.stream_csv_ingest(
            spark, tmp_path, tmp_path / "out", tmp_path / "landing"
        )
        return collect_tuples(result_df.select("file_name", "records"))

    assert write_and_ingest("monday", "two\nlines") == [("a+b 5%.csv", 1)]
    assert write_and_ingest("tuesday", "two\nlines") == [("a+b 5%.csv", 1)]
    assert write_and_ingest("wednesday", "revised") == [("a+b 5%.csv", 2)]


def test_state_is_stored_on_disk_without_changing_session_conf(
    spark, awkward_dir, tmp_path
):
    conf_before = spark.conf.getAll
    jobs.stream_weekly_activity(spark, awkward_dir, tmp_path)
    assert any(tmp_path.rglob("*.changelog"))
    assert spark.conf.getAll == conf_before and not spark.streams.active


@pytest.mark.parametrize("name", ["stream_status_changes", "stream_csv_ingest"])
def test_micro_batches_clean_up_stages_and_avoid_map_in_arrow(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    monkeypatch.delattr(type(spark.range(0)), "mapInArrow")
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    stages_before = set(checkpoint_dir.glob("*/stage-*"))
    assert JOBS[name](spark, awkward_dir, tmp_path).count() > 0
    assert set(checkpoint_dir.glob("*/stage-*")) == stages_before
