"""Test the CSV readers on synthetic files, some of them deliberately malformed."""

import gzip
import random

import pytest
from pyspark.sql.functions import col

from tests import registries
from tests.comparison import assert_same_rows, collect_tuples
from trialmill.plans.analysis.report import analyse_export
from trialmill.plans.ingest.jobs import load_registry_csv
from trialmill.plans.steps.jobs import inferred_download_schema
from trialmill.sources.csv_files import (
    HeaderError,
    count_fields,
    parse_record,
    read_by_header,
    read_csv,
    split_records,
)
from trialmill.sources.exports import read_export
from trialmill.sources.tables import EXPORT_HEADER

SCHEMA = "a string, b string, c string"
FIELD_FRAGMENTS = [
    "a",
    "b",
    " ",
    "\t",
    ",",
    '"',
    "\n",
    "\r\n",
    "\r",
    "\\",
    "é",
    "😀",
    "#",
    "'",
    "null",
    "\0",
]


def generate_random_csv(
    rng: random.Random, num_records: int
) -> tuple[str, list[list[str]]]:
    """Return CSV text and its records, with mixed line endings, blank lines, stray quotes and ragged rows."""
    text, records = "a,b,c", []
    for _ in range(num_records):
        fields = [
            "".join(rng.choices(FIELD_FRAGMENTS, k=rng.choice([0, 1, 2, 5, 40])))
            for _ in range(rng.choice([1, 2, 3, 3, 4]))
        ]
        line = ",".join(
            (
                '"' + field.replace('"', '""') + '"'
                if set(field) & set(",\r\n")
                or field.startswith('"')
                or rng.random() < 0.3
                else field
            )
            for field in fields
        )
        text += rng.choice(["\n", "\r\n"]) + line
        if line:
            records.append(fields)
    return text + rng.choice(["", "\n", "\r\n"]), records


def to_expected_rows(records: list[list[str]]) -> list[list]:
    return [[field or None for field in (fields + ["", ""])[:3]] for fields in records]


@pytest.fixture(params=["whole", "in blocks"])
def either_way(request, configure):
    if request.param == "in blocks":
        configure("spark.sql.files.maxPartitionBytes", 150)


def test_random_files_round_trip(spark, tmp_path, either_way):
    rng, expected = random.Random(1), []
    for i, num_records in enumerate([0, 1, 5, 30, 90]):
        text, records = generate_random_csv(rng, num_records)
        (tmp_path / f"{i}.csv").write_bytes(text.encode())
        expected += to_expected_rows(records)
    assert_same_rows(read_csv(spark, tmp_path, SCHEMA).collect(), expected)


def test_block_with_many_lines_round_trips(spark, tmp_path, as_if_large):
    text, records = generate_random_csv(random.Random(3), 1500)
    (tmp_path / "large.csv").write_bytes(text.encode())
    assert_same_rows(
        read_csv(spark, tmp_path, SCHEMA).collect(), to_expected_rows(records)
    )


def test_field_can_span_multiple_blocks(spark, tmp_path, either_way):
    long_text = "line, of text\r\n" * 200
    (tmp_path / "long.csv").write_bytes(f'a,b,c\n1,"{long_text}",x\n2,,y'.encode())
    actual = read_csv(spark, tmp_path / "long.csv", SCHEMA).collect()
    assert_same_rows(actual, [("1", long_text, "x"), ("2", None, "y")])


def test_field_can_contain_many_escaped_quotes(spark, tmp_path):
    (tmp_path / "quotes.csv").write_text('a,b,c\n1,"' + 'x""' * 200_000 + '",y')
    assert collect_tuples(read_csv(spark, tmp_path, SCHEMA)) == [
        ("1", 'x"' * 200_000, "y")
    ]


def test_unclosed_quote_affects_only_rest_of_same_file(spark, tmp_path, either_way):
    (tmp_path / "torn.csv").write_text('a,b,c\n0,x,y\n1,"torn\n' + "2,x,y\n" * 500)
    (tmp_path / "sound.csv").write_text("a,b,c\n3,x,y\n")
    assert sorted(row.a for row in read_csv(spark, tmp_path, SCHEMA).collect()) == [
        "0",
        "1",
        "3",
    ]


@pytest.mark.parametrize("records", [0, 598])
def test_trailing_quote_in_unquoted_field_is_literal(
    spark, tmp_path, either_way, records
):
    stray_quote_line = '1,disk 5",x\n'
    (tmp_path / "disks.csv").write_text(
        "a,b,c\n" + stray_quote_line + '2,"p\nq",y\n' * records + stray_quote_line
    )
    expected = [("1", 'disk 5"', "x")] * 2 + [("2", "p\nq", "y")] * records
    assert_same_rows(read_csv(spark, tmp_path, SCHEMA).collect(), expected)


def test_large_csv_parses_identically_from_file_and_column(spark, tmp_path):
    text, records = generate_random_csv(random.Random(4), 120_000)
    (tmp_path / "large.csv").write_bytes(text.encode())
    records_df = split_records(spark.read.text(str(tmp_path), wholetext=True), "value")
    from_column_df = records_df.select(
        parse_record("record", SCHEMA).alias("fields")
    ).select("fields.*")
    for df in (read_csv(spark, tmp_path, SCHEMA), from_column_df):
        assert [
            list(row.values()) for row in df.toArrow().to_pylist()
        ] == to_expected_rows(records)


def test_each_file_is_read_by_its_own_header(spark, tmp_path, either_way, as_if_large):
    (tmp_path / "1.csv").write_bytes(
        '\ufeff"Trial Id", Dose mg. \r\n1,"2\r\n"\r\n'.encode()
    )
    (tmp_path / "2 +%.csv").write_text(
        "NOTE,,trial id\n" + '"a\nb",unnamed,2,surplus\n' * 20
    )
    (tmp_path / "3.csv").write_text("Only Named")
    (tmp_path / "4.csv").touch()
    result_df = read_by_header(spark, tmp_path)
    assert result_df.columns == ["trial_id", "dose_mg.", "note", "only_named"]
    expected = [("1", "2\r\n", None, None), *[("2", None, "a\nb", None)] * 20]
    assert_same_rows(result_df.collect(), expected)


def test_report_handles_reordered_and_extra_columns(spark, tmp_path):
    rows = [
        list(trial.values())
        for trial in registries.generate_edge_case_tables()["trials"][:60]
    ]
    (tmp_path / "usual.csv").write_bytes(registries.csv_text(rows).encode())
    header = ["Site `No.`", *reversed(EXPORT_HEADER)]
    reordered_csv = registries.csv_text(
        [[None, *reversed(row)] for row in rows], header=header
    )
    (tmp_path / "other.csv").write_bytes(reordered_csv.encode())
    baseline = collect_tuples(analyse_export(spark, tmp_path / "usual.csv"))
    actual = analyse_export(spark, tmp_path / "other.csv", view="other").collect()
    assert_same_rows(actual, [*baseline, ("nulls", "site_`no.`", 60)])
    leading_dtypes = spark.table("other").dtypes[:2]
    assert leading_dtypes == [("site_`no.`", "string"), ("completion_date", "date")]


@pytest.mark.parametrize(
    "header, fault",
    [
        (EXPORT_HEADER[:-1], "lacks completion_date"),
        ([*EXPORT_HEADER, "sponsor"], "repeats sponsor"),
    ],
)
def test_invalid_header_error_names_file_and_column(spark, tmp_path, header, fault):
    (tmp_path / "sound.csv").write_text(registries.csv_text([[1]]))
    (tmp_path / "faulty.csv").write_text(registries.csv_text([[2]], header=header))
    with pytest.raises(HeaderError, match=f"faulty.csv {fault}"):
        read_export(spark, tmp_path)


def test_supports_backslash_escape_option(spark, tmp_path):
    (tmp_path / "escaped.csv").write_text('a,b,c\n1,"say \\"x\\",\nthen",y')
    assert collect_tuples(read_csv(spark, tmp_path, escape="\\")) == [
        ("1", 'say "x",\nthen', "y")
    ]


def test_quote_inside_unquoted_field_is_literal(spark, tmp_path, either_way):
    (tmp_path / "disks.csv").write_bytes(
        '\ufeff"a",b,c\n1,5" disk,x\n2,"p\nq",y\n'.encode()
    )
    actual = read_csv(spark, tmp_path, SCHEMA).collect()
    assert_same_rows(actual, [("1", '5" disk', "x"), ("2", "p\nq", "y")])


def test_reads_compressed_files_in_subdirectories(spark, tmp_path, either_way):
    (tmp_path / "2025").mkdir()
    (tmp_path / "2025" / "part.csv.gz").write_bytes(
        gzip.compress(b'a,b,c\n1,"p\nq",\n')
    )
    assert collect_tuples(read_csv(spark, tmp_path, SCHEMA)) == [("1", "p\nq", None)]


def test_split_records_preserves_position_and_field_count(spark):
    text, records = generate_random_csv(random.Random(2), 300)
    records_df = split_records(spark.createDataFrame([(text,)], "csv_text string"))
    actual = collect_tuples(records_df.select("position", count_fields(col("record"))))
    assert actual == list(enumerate(map(len, records), 1))


def test_uses_header_names_and_optionally_infers_types(spark, tmp_path):
    (tmp_path / "t.csv").write_text(
        'Trial Id,Dose mg.,Day,Note\n1,2.5,2020-01-31,"a\nb"\n2,,,3\n'
    )
    assert read_csv(spark, tmp_path).dtypes[:2] == [
        ("Trial Id", "string"),
        ("Dose mg.", "string"),
    ]
    typed_df = read_csv(spark, tmp_path, infer_types=True)
    assert [dtype for _, dtype in typed_df.dtypes] == [
        "int",
        "double",
        "date",
        "string",
    ]
    assert [str(value) for value in typed_df.first()] == [
        "1",
        "2.5",
        "2020-01-31",
        "a\nb",
    ]


def test_column_with_one_non_numeric_value_is_inferred_as_string(spark, tmp_path):
    records = [
        [trial_id, *["x"] * 7, enrollment, *[None] * 5]
        for trial_id, enrollment in [(1, 20), (2, "n/a")]
    ]
    files = [{"file_id": 1, "csv_text": registries.csv_text(records)}]
    actual = collect_tuples(
        inferred_download_schema(spark, registries.write(tmp_path, export_files=files))
    )
    expected = {
        ("trial_id", "int", 0),
        ("enrollment", "string", 0),
        ("start_date", "string", 2),
    }
    assert expected < set(actual)


def test_truncated_download_does_not_affect_other_files(spark, tmp_path):
    valid_csv = registries.csv_text([[1, 'a "b"\nc']], quote_all=True)
    texts = [
        valid_csv,
        registries.csv_text([]) + '\n2,"torn',
        "\r\n\n" + valid_csv,
        "",
        valid_csv + "\n",
    ]
    files = [
        {"file_id": file_id, "csv_text": text} for file_id, text in enumerate(texts)
    ]
    loaded_df = load_registry_csv(spark, registries.write(tmp_path, export_files=files))
    assert (
        collect_tuples(loaded_df.filter("trial_id = 1").select("study_title"))
        == [('a "b"\nc',)] * 3
    )
    assert loaded_df.count() == 4


def test_missing_input_raises_but_empty_file_does_not(spark, tmp_path):
    for path in (tmp_path / "absent.csv", tmp_path / "*.csv", tmp_path):
        with pytest.raises(FileNotFoundError, match="No CSV file"):
            read_export(spark, path)
    (tmp_path / "empty.csv").touch()
    assert read_export(spark, tmp_path).count() == 0
