"""Synthetic input tables for tests, including deliberately malformed text."""

import json
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from wellatlas.schemas import INPUT_TABLES, SURVEY
from wellatlas.vocabulary import INDICATOR_CODES, RATING_COLUMNS

INF, NAN = float("inf"), float("nan")
BASE_TIMESTAMP = datetime(2023, 1, 1, tzinfo=timezone.utc)

COUNTRIES = [
    {"alpha3": alpha3, "alpha2": alpha2, "country_name": alpha3.title()}
    for alpha3, alpha2 in {
        "AAA": "AA",
        "BBB": "BB",
        "CCC": "CC",
        "NAM": "NA",
        "LOS": "LO",
    }.items()
]
CONTINENTS = [
    {"alpha2": alpha2, "continent_code": name[:2].upper(), "continent_name": name}
    for alpha2, name in {
        "AA": "Europe",
        "BB": "Europe",
        "CC": "Asia",
        "NA": "Africa",
    }.items()
]
UNKNOWN_COUNTRIES = [
    None,
    "",
    "NA",
    "aaa",
    " BBB",
    "LOS",
    "WORLD",
    "AAA-000001",
    'A,"B\n',
]
EDGE_CASE_VALUES = [
    *(
        None,
        "",
        "No data",
        "NaN",
        "1d",
        "0x1p3",
        "12,5",
        "1 234.5",
        "<0.1",
        "１２.５",
        "[1-2]",
    ),
    *(".5", "15.", "-3", "+4.2", "1.2e1", " 7 ", "\t7.5\n", "\xa08.5", "900", "1.005"),
    *("17.2 [16.5-17.9]", "17 [16-18] ", 'say "no", \\ then\r\nstop', "Yes", "1"),
]
YES_NO_VALUES = [
    "Yes",
    "yES\n",
    "\xa0Yes",
    *["No", " NO ", "no\xa0"] * 4,
    "Y",
    "1",
    "0",
    None,
]
FREE_TEXT_VALUES = [
    *(
        None,
        None,
        "",
        "NA",
        " padded ",
        'a "quoted", word',
        "back\\slash\\",
        "two\nlines",
    ),
    *("cr\r\nlf", "#hash", "nul\0byte", "🙂" * 1000, "x" * 1001),
]


def write(data_dir: Path, tables: Mapping[str, Sequence[dict]]) -> str:
    """Write all input tables to ``data_dir``. Omitted tables are empty; omitted columns are null."""
    for name in INPUT_TABLES:
        write_table(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def write_table(path: Path, name: str, rows: Sequence[dict]) -> None:
    """Write rows to a single Parquet file using the schema of the input table ``name``."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_TABLES[name])), path
    )


def generate_edge_case_rows(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table.

    To simulate skew, a third of the survey responses, indicator rows and API responses
    are duplicates of a single row.
    """
    rng = Random(seed)

    def add_skew(rows: list[dict], **overrides: object) -> list[dict]:
        rows += [rows[0] | overrides] * (len(rows) // 2)
        rng.shuffle(rows)
        return rows

    hot_key_fields = {"codigo": "MH_6", "country": "AAA", "year": 2022, "value": "4.25"}
    infinity_rows = [
        {"codigo": code, "country": "NAM", "year": 2022, "sex": "F", "value": value}
        for code, value in [("MH_9", "inf"), ("MH_7", "Infinity"), ("MH_7", "-inf")]
    ]
    responses = add_skew([_random_api_response(rng) for _ in range(120)], status=200)
    return {
        "country_codes": COUNTRIES,
        "country_continents": CONTINENTS,
        "survey_responses": add_skew(
            [_random_submission(rng) for _ in range(500)], industry="IT"
        ),
        "survey_export": [
            {"record_no": 3 * i, "csv_text": _random_csv_record(rng)}
            for i in range(300)
        ],
        "indicator_rows": add_skew(
            [_random_indicator_row(rng) for _ in range(1200)] + infinity_rows,
            **hot_key_fields,
        ),
        "api_responses": [row | {"response_id": i} for i, row in enumerate(responses)],
    }


def _weighted_choice(
    rng: Random, typical_values: Sequence, edge_cases: Sequence
) -> object:
    return rng.choice(typical_values if rng.random() < 0.8 else edge_cases)


def _random_submission(rng: Random) -> dict:
    offset_seconds = rng.choice(
        [-400 * 24, -1, 0, 1, 23, 24, 25, 200]
    ) * 3600 - rng.choice([0, 1])
    submitted_at = BASE_TIMESTAMP + timedelta(seconds=offset_seconds)
    delay = timedelta(
        hours=rng.choice([0, 24, 900]), microseconds=rng.choice([0, 0, 1])
    )
    return {
        "respondent_id": rng.randrange(-5, 150),
        "submitted_at": _weighted_choice(
            rng, [submitted_at], [None, submitted_at.replace(year=1969)]
        ),
        "received_at": submitted_at + delay,
        "age": _weighted_choice(rng, range(18, 70), [None, -1, 0, 130]),
        "work_location": _weighted_choice(
            rng, ["Remote", "Hybrid", "Onsite"], [None, "", "remote"]
        ),
        "weekly_hours": _weighted_choice(
            rng, range(20, 60), [None, NAN, INF, -INF, -2.5, 0.0, -0.0]
        ),
        "completion_seconds": _weighted_choice(
            rng, [rng.uniform(1, 900)], [None, NAN, -1.0]
        ),
        "industry": _weighted_choice(
            rng, ["IT", "Law", "Retail"], [None, "", "null", "it", "～", "🙂"]
        ),
        "region": _weighted_choice(
            rng,
            ["Europe", "Asia", "Africa"],
            [None, "", "NA", " Asia", "Oceania", "Ásia"],
        ),
        "mental_health_condition": _weighted_choice(
            rng, ["None", "Anxiety", "Burnout"], [None, "", "none", "Nenhuma", "N/A"]
        ),
        "physical_activity": _weighted_choice(
            rng, ["None", "Daily"], [None, "", "None at all"]
        ),
        **{
            name: _weighted_choice(rng, range(1, 6), [None, 3, 3, 0, 9])
            for name in RATING_COLUMNS
        },
        "remarks": rng.choice(FREE_TEXT_VALUES),
    }


def _random_csv_record(rng: Random) -> str:
    edge_case_fields = [
        "4.0",
        " 3",
        "3.5",
        "three",
        "4e1",
        "inf",
        "NULL",
        "3e9",
        "a\uffffb",
    ]
    edge_case_fields += [
        "2023-02-30 08:00:00",
        "0216-05-17 08:00:00",
        "1582-10-10 12:00:00",
    ]
    fields = []
    for value in _random_submission(rng).values():
        text = (
            ""
            if value is None
            else str(value)[: 19 if isinstance(value, datetime) else None]
        )
        text = rng.choice(edge_case_fields) if rng.random() < 0.05 else text
        should_quote = any(char in text for char in ',"\r\n') or rng.random() < 0.1
        fields.append('"' + text.replace('"', '""') + '"' if should_quote else text)
    record = ",".join(fields)
    header = ",".join(SURVEY.names)
    invalid_records = [
        "",
        " ",
        header,
        '"respondent_id",x',
        f"{record},",
        '1,"cut off',
        '1,a"b',
        '"a"b,1',
    ]
    return _weighted_choice(rng, [record], [*invalid_records, ",".join(fields[:9])])


def _random_indicator_row(rng: Random) -> dict:
    code = _weighted_choice(
        rng, INDICATOR_CODES, ["MH_3", "WHOSIS_000015", "MH_40", "", "a/b=c"]
    )
    numeric_text = f"{rng.uniform(1, 30):.{rng.randrange(3)}f}"
    return {
        "codigo": code,
        "country": _weighted_choice(
            rng, ["AAA", "BBB", "CCC", "NAM"], UNKNOWN_COUNTRIES
        ),
        "year": _weighted_choice(
            rng, [2004, 2011, 2017, 2020, 2022, 2023], [None, 0, 9999, 2**31 - 1]
        ),
        "sex": _weighted_choice(rng, ["F", "M", None], ["f", "BOTH", ""]),
        "dim2": _weighted_choice(rng, [None], ["", "AREA_ALL"]),
        "dim3": _weighted_choice(rng, [None], ["SITE_1"]),
        "value_type": rng.choice([None, "REPORTED"]),
        "source": rng.choice([None, "", "SRC_A"]),
        "value": _weighted_choice(
            rng,
            YES_NO_VALUES if code in ("MH_1", "MH_3") else [numeric_text],
            EDGE_CASE_VALUES,
        ),
    }


def _random_api_record(rng: Random) -> object:
    indicator_row = _random_indicator_row(rng)
    record = {
        "Footnote": {"Value": "nested, and not the record's own"},
        "Value": _weighted_choice(
            rng, [indicator_row["value"]], [None, "7", 2.5, 21.0, 3]
        ),
        "FactValueNumeric": rng.choice([None, 1.5]),
        "SpatialDim": _weighted_choice(rng, ["AAA", "CCC"], [indicator_row["country"]]),
        "TimeDim": _weighted_choice(
            rng, [2022, "2022", 2023.0, "2023.0"], [None, 2016.5, "2016-2018"]
        ),
        "Dim1": indicator_row["sex"],
        "Dim2": indicator_row["dim2"],
        "DataSourceDim": indicator_row["source"],
    }
    sampled_fields = {
        key: value for key, value in record.items() if rng.random() < 0.95
    }
    return _weighted_choice(
        rng,
        [sampled_fields],
        [sampled_fields, sampled_fields, {}, None, 7, "text", [sampled_fields]],
    )


def _random_api_response(rng: Random) -> dict:
    records = [_random_api_record(rng) for _ in range(rng.randrange(12))]
    body = json.dumps(
        {"@context": "made up", "value": records}, indent=rng.choice([None, 1])
    )
    malformed_bodies = [
        None,
        "",
        "<html>",
        '{"error": {}}',
        '{"value": 1}',
        body[:-1],
        f"{body}}}",
    ]
    return {
        "page_id": rng.randrange(8),
        "codigo": _weighted_choice(rng, INDICATOR_CODES, ["MH_6", "MH_40"]),
        "fetched_at": BASE_TIMESTAMP + timedelta(seconds=rng.randrange(0, 200, 20)),
        "status": _weighted_choice(rng, [200], [None, 206, 500]),
        "body": _weighted_choice(rng, [body], [*malformed_bodies, f"[{body}]"]),
    }
