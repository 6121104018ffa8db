"""Stored results survive interruptions and reruns. All failures here are simulated."""

import random
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tests import registries
from tests.comparison import assert_same_rows, collect_tuples
from tests.frames import create_df
from trialmill.operators.changes import UpsertTable
from trialmill.plans.analysis.jobs import clean_trials
from trialmill.plans.ingest import publishing
from trialmill.plans.ingest.downloads import (
    read_accepted_records,
    read_quarantined_records,
)
from trialmill.plans.ingest.jobs import (
    publish_clean_trials,
    quarantine_malformed_records,
)
from trialmill.plans.updates.jobs import merge_trial_updates, refresh_condition_counts
from trialmill.storage.filesystem import SharedPath
from trialmill.storage.scratch import (
    materialize,
    release,
    get_checkpoint_dir,
    temporary_stages,
)
from trialmill.storage.versioned import Draft, VersionedFolder


def stop(*_):
    raise InterruptedError


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_only_released_and_temporary_stages_are_deleted(spark):
    def get_stage_dir(df) -> SharedPath:
        return SharedPath(spark, df.inputFiles()[0].rpartition("/")[0])

    retained_df = materialize(spark.range(3))
    released_df = materialize(spark.range(3))
    deleted_dirs = [get_stage_dir(released_df)]
    release(released_df)
    with temporary_stages():
        deleted_dirs.append(get_stage_dir(materialize(retained_df)))
    assert retained_df.count() == 3 and not any(
        folder.exists() for folder in deleted_dirs
    )
    with pytest.raises(KeyError):
        release(spark.read.parquet(str(get_stage_dir(retained_df))))


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_multi_table_commit_is_atomic(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    folder = VersionedFolder(spark, tmp_path)
    first_version_df = folder.publish("numbers", spark.range(2))
    with pytest.raises(InterruptedError), folder.next_version() as draft:
        draft.replace("numbers", spark.range(5))
        draft.replace("others", spark.range(5))
        stop()
    assert folder.read("numbers").count() == 2 and "others" not in folder.snapshot()

    assert folder.publish("numbers", spark.range(3)).count() == 3
    assert first_version_df.count() == 2 and (tmp_path / "notes.txt").exists()
    superseded = folder.snapshot(1).folders("numbers") + draft.folders("numbers")
    assert folder.unused_folders() == sorted(superseded)


def test_folders_referenced_by_copied_table_stay_in_use(spark, tmp_path):
    folder = VersionedFolder(spark, tmp_path)
    with folder.next_version() as draft:
        draft.replace("numbers", spark.range(2))
        draft.copy("numbers", "first_numbers")
    folder.publish("numbers", spark.range(5))
    assert folder.read("first_numbers").count() == 2 and folder.unused_folders() == []


def test_second_concurrent_commit_fails(spark, tmp_path):
    folder = VersionedFolder(spark, tmp_path)
    with pytest.raises(FileExistsError), folder.next_version() as draft:
        draft.replace("numbers", spark.range(5))
        folder.publish("numbers", spark.range(2))
    assert folder.read("numbers").count() == 2


def test_upsert_compaction_preserves_latest_rows(spark, tmp_path):
    folder = VersionedFolder(spark, tmp_path)
    table = UpsertTable("t", ("key",), ("at",), 1)
    latest = {}
    for batch in ([(1, 5), (1, 4)], [(1, 2), (2, 1)], [(2, 3)], [(1, 5), (3, 0)]):
        with folder.next_version() as draft:
            table.upsert(draft, spark.createDataFrame(batch, "key int, at int"))
        for key, ts in batch:
            latest[key] = max(ts, latest.get(key, ts))
        assert_same_rows(table.read(folder.snapshot()).collect(), latest.items())
        assert len(folder.snapshot().folders("t")) <= 2


def test_small_batch_avoids_full_table_rewrite_and_scan(spark, tmp_path, configure):
    folder = VersionedFolder(spark, tmp_path)
    table = UpsertTable("t", ("key",), ("at",), 2)
    base_df = spark.range(400_000).select(col("id").alias("key"), lit(0).alias("at"))
    batches = [
        create_df(spark, [(7, ts), (300_000, ts)], "key long, at int")
        for ts in (3, 1, 2)
    ]
    for df in (base_df, *batches):
        with folder.next_version() as draft:
            table.upsert(draft, df)
    assert draft.folders("t")[0] == folder.snapshot(1).folders("t")[0]
    assert len(draft.folders("t")) == 2
    assert tuple(table.read(draft).agg(count("*"), F.sum("at")).first()) == (400_000, 6)

    configure("spark.sql.adaptive.enabled", False)
    matched_df = table.read_matching(draft, batches[0])
    assert_same_rows(
        matched_df.collect(), [(key, ts) for key in (7, 300_000) for ts in (0, 3)]
    )
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 20_000


def test_publish_is_idempotent_and_partitions_by_year(spark, awkward_dir, tmp_path):
    expected = clean_trials(spark, awkward_dir).collect()
    for _ in range(2):
        publish_clean_trials(spark, awkward_dir, tmp_path)
        snapshot = VersionedFolder(spark, tmp_path).snapshot()
        published_df = snapshot.read(publishing.TABLE_NAME).drop("completion_year")
        assert_same_rows(published_df.collect(), expected)
    (location,) = snapshot.folders(publishing.TABLE_NAME)
    assert Path(location, "completion_year=2019").is_dir()


def test_row_count_mismatch_aborts_publish(spark, awkward_dir, tmp_path, monkeypatch):
    original_replace = Draft.replace

    def replace_with_subset(draft, name, rows, partition_by):
        original_replace(draft, name, rows.limit(3), partition_by)

    monkeypatch.setattr(Draft, "replace", replace_with_subset)
    with pytest.raises(publishing.RowCountMismatch):
        publish_clean_trials(spark, awkward_dir, tmp_path)
    assert VersionedFolder(spark, tmp_path).versions() == []


def test_malformed_records_are_quarantined_with_file_and_reason(spark, tmp_path):
    text = registries.csv_text(
        [[1, "a\nb", *"x" * 12], [2, "short, one"], [None, *"y" * 13]]
    )
    files = [{"file_id": 9, "file_name": "f.csv", "csv_text": text}]
    data_dir = registries.write(tmp_path / "data", export_files=files)
    quarantine_malformed_records(spark, data_dir, tmp_path / "out")
    folder = VersionedFolder(spark, tmp_path / "out")
    assert collect_tuples(
        read_accepted_records(folder).select("trial_id", "study_title")
    ) == [(1, "a\nb")]
    assert_same_rows(
        read_quarantined_records(folder).collect(),
        [
            (9, "f.csv", 2, "too_few", '2,"short, one"'),
            (9, "f.csv", 3, "bad_id", ",y" * 13),
        ],
    )
