"""Build small registry datasets for tests. All studies, names and invalid values are synthetic."""

import datetime
import random
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from trialmill.sources.tables import (
    EXPORT_HEADER,
    SCHEMAS,
    TRIAL_COLUMNS,
    UPDATED_COLUMNS,
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}

_CODES = {
    "study_status": ["COMPLETED", "RECRUITING", "TERMINATED", "WITHDRAWN"],
    "study_type": ["INTERVENTIONAL", "OBSERVATIONAL", "EXPANDED_ACCESS"],
    "funder_type": ["INDUSTRY", "OTHER"],
}
_CONDITIONS = (
    "Pain;pain; Pain ;Cancer;Lung Cancer;Stage II Lung Cancer;Cancer, Lung;lung  cancer;Lung Cancr;"
    "Lung Cancar;Lung\u00a0Cancer;Type 2 Diabetes;Type 1 Diabetes;Typ 2 Diabetes;PREDIABETES;"
    "Diabètes;Diabetic Foot;糖尿病;50% loss (a+b);n.o.s.;--;; ;\tPain;null;Back Pain and Lung Cancer;"
    "Sore 😀 Throat;Sore \uffee Throat;Sore Throat;LC;two\nlines"
).split(";")
_INTERVENTIONS = (
    "DRUG: A;drug:a;DRUG: B: 5 mg;Placebo;: bare;DEVICE:;;Pain;OTHER: x\ny".split(";")
)
_DESIGNS = "Masking: NONE;Masking: DOUBLE;Masking: ; Masking :NONE;Phase: 1:2;plain;: x;".split(
    ";"
)
_ORGANISATIONS = (
    "North Lab; north lab;North  Lab;Hôpital Sud;A|B;; ;East;West;Far;Lone".split(";")
)
_EDGE_CASE_NUMBERS = (
    "; ;n/a;12.7;-12.7; 42\t;+7;1,200;1e3;.5;5.;0;2147483647;2147483648;٤٢".split(";")
)
_EDGE_CASE_DATES = (
    ";TBD;2021;2021-13;2021-3-5;2021-02-29;2020-02-29;2020-01-31; 2021-03-15;2021-03\n;"
    "0000-01;1900-01;2119-12-31;2025-01-16;2025-01-17;2021-03-15T00"
).split(";")


def write(data_dir: Path, **tables: list[dict]) -> str:
    """Write every table to the data directory as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        write_table(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def write_table(path: Path, name: str, rows: list[dict]) -> None:
    fields = (field.split(" ") for field in SCHEMAS[name].split(", "))
    schema = pa.schema(
        (column.strip("`"), _ARROW_TYPES[dtype]) for column, dtype in fields
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def csv_text(
    records: list[list],
    line_ending: str = "\n",
    quote_all: bool = False,
    header: Sequence[str] = EXPORT_HEADER,
) -> str:
    """Return the header and records as the text of a CSV export."""

    def format_field(value: object) -> str:
        text = "" if value is None else str(value)
        needs_quotes = quote_all or any(char in text for char in ',"\r\n')
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    return line_ending.join(
        ",".join(map(format_field, record)) for record in [header, *records]
    )


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate tables with nulls, invalid values, ties, cycles and hot keys holding a third of the rows."""
    rng = random.Random(seed)
    trials = [_generate_trial(rng, trial_id) for trial_id in range(1, 401)]
    return {
        "trials": rng.sample(
            rows := trials + [trials[3]] * 200 + trials[:20], len(rows)
        ),
        "export_files": _generate_export_files(rng, trials),
        "trial_updates": _generate_updates(rng),
        "condition_terms": _records(
            "term_id term synonyms",
            (1, "Cancer", None),
            (2, "Lung Cancer", ["LC", "Cancer, Lung", "LC", None]),
            (3, "Pain", []),
            (4, "Back Pain", ["LC", "--"]),
            (5, "Diabetes", ["糖尿病"]),
            (6, "Type 2 Diabetes", None),
            (7, "Type 3 Diabetes", None),
            (8, "Sore 😀 Throats", None),
            (9, "Unused", None),
        ),
        "term_links": _records(
            "term_id broader_id",
            *[
                (2, 1),
                (2, 1),
                (4, 3),
                (4, 1),
                (6, 5),
                (5, 7),
                (7, 6),
                (3, 3),
                (1, 99),
                (99, 9),
            ],
        ),
        "allowed_values": _records(
            "column_name allowed_value",
            *((name, code) for name, codes in _CODES.items() for code in codes * 2),
        ),
        "watch_keywords": _records(
            "keyword_id topic keyword",
            *[(1, "sugar", "diabetes"), (2, "sugar", "DIABÈTE"), (3, "sugar", "尿")],
            *[
                (4, "Sugar", "Diabetes"),
                (5, "signs", "%"),
                (6, "signs", "(a+b"),
                (7, "none", ""),
            ],
            *[
                (8, "none", "p_in"),
                (9, "none", "p.in"),
                (10, "edge", "pain "),
                (11, "edge", "r|p"),
            ],
        ),
    }


def _records(column_names: str, *rows: tuple) -> list[dict]:
    return [dict(zip(column_names.split(), row)) for row in rows]


def _generate_trial(rng: random.Random, trial_id: int) -> dict:
    def random_delimited_list(items: list[str], max_items: int) -> str:
        return "|".join(rng.choices(items, k=rng.randint(1, max_items)))

    def random_code(column: str) -> str:
        default = _CODES[column][0]
        return rng.choice(
            [default] * 8
            + _CODES[column] * 2
            + [default.title(), f"{default} ", "", "40"]
        )

    def random_date(min_year: int) -> str:
        day = rng.choice(["", "", "-01", "-15", "-30"])
        valid_date = f"{min_year + rng.randrange(4)}-{rng.choice([1, 6]):02}{day}"
        return rng.choice(_EDGE_CASE_DATES) if rng.random() < 0.2 else valid_date

    fields = [
        rng.choice(["A Study", " a  study", 'The "B", again', " "]),
        random_code("study_status"),
        rng.choice(["ends in \\", 'a \\"quote"\r\nand more', "one\n\ntwo", ""]),
        random_delimited_list(_CONDITIONS, rng.choice([1, 2, 4, 4, 18])),
        random_delimited_list(_INTERVENTIONS, 3),
        rng.choice(_ORGANISATIONS[:7] + [f"Sponsor {trial_id // 3}"] * 4),
        random_delimited_list(_ORGANISATIONS, 3) if rng.random() < 0.2 else None,
        (
            rng.choice(_EDGE_CASE_NUMBERS)
            if rng.random() < 0.3
            else str(rng.randrange(10**6) // 7**3)
        ),
        random_code("funder_type"),
        random_code("study_type"),
        random_delimited_list(_DESIGNS, 4),
        random_date(2016),
        random_date(2018),
    ]
    fields = [None if rng.random() < 0.05 else field for field in fields]
    if rng.random() < 0.1:
        shift = rng.choice([-3, -2, -1, 1, 2, 3])
        fields = (["junk"] * shift + fields[max(-shift, 0) :] + [None] * 3)[
            : len(fields)
        ]
    return dict(zip(TRIAL_COLUMNS, [trial_id, *fields]))


def _generate_updates(rng: random.Random) -> list[dict]:
    updates = []
    for update_id in range(450):
        trial_id = 4 if rng.random() < 1 / 3 else rng.randrange(350, 430)
        posted_at = datetime.datetime(2025, 1, 31) + datetime.timedelta(
            days=rng.choice([0, 1, 1, 30, 37, 120]), hours=rng.choice([0, 2, 23])
        )
        updated_trial = _generate_trial(rng, trial_id)
        updates.append(
            {
                "update_id": update_id,
                "trial_id": trial_id,
                "change_type": "DELETE" if rng.random() < 0.15 else "UPSERT",
                "posted_at": posted_at,
                "received_at": posted_at
                + datetime.timedelta(0, rng.choice([-5, 86400, 86401])),
                **{name: updated_trial[name] for name in UPDATED_COLUMNS},
            }
        )
    return rng.sample(rows := updates + updates[:30] + [updates[7]] * 200, len(rows))


def _generate_export_files(rng: random.Random, trials: list[dict]) -> list[dict]:
    def random_record() -> list:
        existing_trial = rng.choice(trials[:40])
        fields = list(
            rng.choice(
                [existing_trial, _generate_trial(rng, rng.randrange(380, 420))]
            ).values()
        )
        corruption_type = rng.randrange(12)
        if corruption_type == 0:
            fields[0] = rng.choice([None, "x7", " 7", "-7", "1" * 19, "007"])
        return {1: fields[:9], 2: fields + [None], 3: [], 4: fields[:13]}.get(
            corruption_type, fields
        )

    texts = ["", csv_text([]), csv_text([]) + "\r\n"]
    for size in (3, 8, 8, 20, 90):
        line_ending = rng.choice(["\n", "\r\n"])
        text = csv_text(
            [random_record() for _ in range(size)], line_ending, quote_all=size == 8
        )
        texts.append(text + rng.choice(["", line_ending]))
    files = [(f"studies {i % 6}.csv", text) for i, text in enumerate(texts)]
    files += [files[4]] * 4 + [("renamed.csv", texts[4])]
    return _records(
        "file_id file_name fetched_at csv_text",
        *(
            (file_id, name, datetime.datetime(2025, rng.randint(2, 4), 1), text)
            for file_id, (name, text) in enumerate(files)
        ),
    )
