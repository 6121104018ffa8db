import datetime

import pytest

from tests import registries
from trialmill.catalog import TOPICS, get_all_jobs, get_topic_jobs
from trialmill.cli import build_parser, main


def test_job_names_are_unique_and_listed_in_help():
    assert len(get_all_jobs()) == sum(len(get_topic_jobs(topic)) for topic in TOPICS)
    assert set(get_all_jobs()) <= set(build_parser().format_help().split())


def test_options_are_parsed_as_job_parameter_types():
    args = build_parser().parse_args(
        ["completion_survival_curve", "d", "--cutoff=2020-02-29"]
    )
    assert args.cutoff == datetime.date(2020, 2, 29)


def test_save_writes_result_and_refuses_to_overwrite(
    spark, awkward_dir, tmp_path, capsys
):
    command = [
        "top_conditions",
        awkward_dir,
        "--k",
        "3",
        "--save",
        str(tmp_path / "top"),
    ]
    main(command)
    assert spark.read.parquet(str(tmp_path / "top")).count() == 3
    with pytest.raises(SystemExit, match="1"):
        main(command)
    assert "already exists" in capsys.readouterr().err


def test_read_export_prints_rows(spark, tmp_path, capsys):
    (tmp_path / "export.csv").write_text(registries.csv_text([[7, "A made-up title"]]))
    main(["read_export", str(tmp_path / "export.csv")])
    assert "A made-up title" in capsys.readouterr().out


@pytest.mark.parametrize("job", ["top_conditions", "stream_type_duration_stats"])
def test_missing_table_exits_with_clear_error(spark, tmp_path, capsys, job):
    options = (
        ["--output-dir", str(tmp_path / "out")] if job.startswith("stream") else []
    )
    with pytest.raises(SystemExit, match="1"):
        main([job, str(tmp_path), *options])
    assert capsys.readouterr().err == f"No table trials.parquet in {tmp_path}\n"


def test_missing_export_exits_with_clear_error(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        main(["analyse_export", str(tmp_path / "absent")])
    assert (
        capsys.readouterr().err == f"No CSV file or folder at {tmp_path / 'absent'}\n"
    )


def test_job_that_writes_data_requires_output_dir(capsys):
    with pytest.raises(SystemExit, match="2"):
        main(["publish_clean_trials", "data"])
    assert "required: --output-dir" in capsys.readouterr().err
