"""End-to-end ETL tests on a synthetic survey and mock API responses small enough to check by hand."""

import json
import shutil

import pytest

from tests.crashes import SimulatedCrash
from tests.support import assert_rows, read_csv_rows, collect_rows
from wellatlas.jobs.etl import LiveInputs, run_etl
from wellatlas.sinks.parquet_store import ParquetStore
from wellatlas.sources.countries import iso_country_regions
from wellatlas.sources.csv_files import read_csv_output

SURVEY_CSV = """\
Employee_ID,Years,Industry,Region,Mental_Health_Condition,Physical_Activity,\
Work_Life_Balance_Rating,Social_Isolation_Rating,Company_Support_for_Remote_Work
E1,3,IT,Europe,Anxiety,Daily,5,1,5
E2,1,IT,Europe,Anxiety,None,3,3,2
E3,8,IT,Europe,None,Weekly,4,2,3
E4,2,Finance,Asia,Burnout,None,1,5,1
E5,,Finance,Oceania,None,Daily,2,4,4
E6,5,Retail,,Burnout,Weekly,3,2,3
"""
INDICATOR_ROWS = {
    "MH_6": [("PRT", 2016, "10"), ("FRA", 2016, "20"), ("EUR", 2016, "99")],
    "MH_7": [("PRT", 2016, "30")],
    "MH_9": [("PRT", 2016, "4"), ("PRT", 2016, "6"), ("JPN", 2015, "No data")],
    "MH_3": [
        ("PRT", 2016, " Yes "),
        ("PRT", 2016, "No"),
        ("JPN", 2016, "NO"),
        ("FRA", 2016, "?"),
    ],
    "WHOSIS_000015": [
        ("PRT", 2019, "15.9 [15.3-16.8]", "M"),
        ("PRT", 2019, "20.5", "F"),
        ("GLOBAL", 2019, "21 [20-22]", "F"),
        ("JPN", None, "25.0", "F"),
        ("FRA", 2019, "-3", "F"),
    ],
}
EXPECTED_COUNTS = [
    ("clean_survey", 6, None, None),
    ("extract_indicators", 16, None, None),
    ("enriched_survey", 6, 0, 0),
    ("industry_segments", 3, 3, 0),
    ("regional_scorecard", 4, 4, 0),
    ("workforce_by_country_year", 4, 1, 0),
    ("legislation_by_country_year", 2, 2, 0),
    ("life_expectancy_at_60", 3, 2, 1),
]
UNAVAILABLE_INPUTS = LiveInputs("no such file", "no such service")


@pytest.fixture(scope="module")
def output(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("flow")
    (base_dir / "survey.csv").write_text(SURVEY_CSV)
    keys = ("SpatialDim", "TimeDim", "Value", "Dim1")
    bodies = {
        code: json.dumps({"value": [dict(zip(keys, row)) for row in rows]})
        for code, rows in INDICATOR_ROWS.items()
    }

    def fetch(url):
        code = url.rpartition("/")[2]
        return (200, bodies[code]) if code in bodies else (404, "")

    inputs = LiveInputs(
        str(base_dir / "survey.csv"), "https://indicators.example/api", fetch
    )
    assert_rows(
        run_etl(spark, inputs, str(base_dir / "out"), with_metrics=True),
        EXPECTED_COUNTS,
    )
    return base_dir / "out"


def test_loads_warehouse_tables(spark, output):
    store = ParquetStore(spark, str(output / "warehouse"))
    scorecard = [
        ("Europe", 0.8, 0.4, 0.67, 0.69, 5.0, 15.0, 30.0),
        ("Asia", 0.2, 1.0, 0.2, 0.13, None, None, None),
        ("Oceania", 0.4, 0.8, 0.8, 0.47, None, None, None),
        ("", 0.6, 0.4, 0.6, 0.6, None, None, None),
    ]
    segments = [
        ("IT", "Europe", "Anxiety", 3.5, 4.0, 2.0),
        ("Finance", "Asia", "Burnout", 1.0, 1.0, 5.0),
        ("Retail", "Desconhecida", "Burnout", 3.0, 3.0, 2.0),
    ]
    assert_rows(store.read("dados_unificados_por_regiao"), scorecard)
    assert_rows(store.read("profissionais_it_regionais"), segments)
    assert_rows(
        store.read("indicadores_api_por_pais_ano"), [("PRT", 2016, 10.0, 30.0, 5.0)]
    )
    assert_rows(
        store.read("legislacao_mh3_por_pais_ano"), [("PRT", 2016, 1), ("JPN", 2016, 0)]
    )
    life_expectancy = [("PRT", 2019, 15.9, "Europe"), ("PRT", 2019, 20.5, "Europe")]
    assert_rows(store.read("life_expectancy_at_60"), life_expectancy)


def test_writes_csv_outputs_and_reports(output):
    header, first_row, *_ = read_csv_rows(output / "enriched_survey")
    respondent = dict(zip(header, first_row))
    assert (respondent["Employee_ID"], respondent["Years"]) == ("E1", "3")
    assert float(respondent["mental_wellness_index"]) == 14 / 15
    assert (respondent["mh_3_avg"], respondent["life_expectancy_at_age_60_years"]) == (
        "",
        "8.75",
    )
    sampled_ids = [row[0] for row in read_csv_rows(output / "survey_sample")]
    assert sampled_ids == ["Employee_ID", "E1", "E2", "E3", "E4", "E5", "E6"]

    reports = {
        path.stem: json.loads(path.read_text())
        for path in output.glob("reports/*.json")
    }
    assert reports["unmapped_countries"] == {
        "unmapped_codes": 2,
        "examples": ["EUR", "GLOBAL"],
    }
    assert reports["life_expectancy_at_60"] == {"code": 5, "number": 4, "keys": 3}
    assert reports["enriched_survey"] == {"total_rows": 6, "total_columns": 21}
    assert reports["survey_profile"]["columns"][1]["null_count"] == 1


def test_writes_metrics(spark, output):
    metrics_df = spark.read.parquet(str(output / "etl_run_metrics"))
    assert_rows(
        metrics_df.filter("key_1 = '2016' AND key_2 = 'MH_6'").select("number_value"),
        [(43.0,)],
    )
    metrics = {
        path.name: sorted(read_csv_rows(path)[1:]) for path in output.glob("metrics/*")
    }
    assert len(metrics) == 11 and all(metrics.values())
    assert [row[2] for row in metrics["condition_prevalence"]] == ["33.3"] * 3
    by_sex = [
        (region, sex, mean)
        for region, sex, _, mean in metrics["indicators_by_region_sex"]
    ]
    assert by_sex == [
        ("Asia", "F", "25.0"),
        ("Europe", "F", "8.75"),
        ("Europe", "M", ""),
    ]
    assert ["2016", "MH_6", "43.0"] in metrics["indicator_yearly_trend"]


@pytest.mark.parametrize("stage", ["transform", "load"])
def test_resumes_from_previous_stage_output(spark, output, tmp_path, stage):
    original_store = ParquetStore(spark, str(output / "warehouse"))
    store = ParquetStore(spark, str(tmp_path))
    tables = [path.name for path in (output / "warehouse").glob("[a-z]*")]
    store.create_tables({name: original_store.read(name).schema for name in tables})
    counts = run_etl(
        spark,
        UNAVAILABLE_INPUTS,
        str(output),
        store,
        start_at=stage,
        required=["mh_6_avg"],
    )
    assert_rows(
        counts,
        [*EXPECTED_COUNTS[:2], ("enriched_survey", 6, 3, 0), *EXPECTED_COUNTS[3:]],
    )


def test_load_stage_parses_each_file_once(spark, output, tmp_path, monkeypatch):
    rows_parsed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_parsed.add(len(batch))
            yield batch

    def read_and_count(*args, **kwargs):
        df = read_csv_output(*args, **kwargs)
        return df.mapInArrow(count_rows, df.schema)

    monkeypatch.setattr("wellatlas.jobs.etl.read_csv_output", read_and_count)
    output_copy = shutil.copytree(output, tmp_path / "again")
    assert_rows(
        run_etl(spark, UNAVAILABLE_INPUTS, str(output_copy), start_at="load"),
        EXPECTED_COUNTS,
    )
    assert rows_parsed.value == sum(
        count for name, count, *_ in EXPECTED_COUNTS if name != "extract_indicators"
    )


def test_rejects_incomplete_stage_output(spark, output, tmp_path, monkeypatch):
    def crash(*args):
        raise SimulatedCrash

    output_copy = shutil.copytree(output, tmp_path / "stopped")
    monkeypatch.setattr("wellatlas.jobs.tables.save_sorted", crash)
    with pytest.raises(SimulatedCrash):
        run_etl(spark, UNAVAILABLE_INPUTS, str(output_copy), start_at="transform")
    with pytest.raises(ValueError, match="start at the transform stage"):
        run_etl(spark, UNAVAILABLE_INPUTS, str(output_copy), start_at="load")

    no_marker_dir = shutil.copytree(
        output, tmp_path / "cut", ignore=shutil.ignore_patterns("_SUCCESS")
    )
    with pytest.raises(ValueError, match="start at the extract stage"):
        run_etl(spark, UNAVAILABLE_INPUTS, str(no_marker_dir), start_at="transform")


def test_rejects_unknown_stage(spark):
    with pytest.raises(ValueError, match="start_at"):
        run_etl(spark, UNAVAILABLE_INPUTS, start_at="publish")


def test_maps_iso_countries_to_continents(spark):
    rows = collect_rows(iso_country_regions(spark))
    regions = {country: region for country, _, region in rows}
    assert len(regions) == len(rows) > 240 and None not in regions.values()
    assert ("NAM", "NA", "Africa") in rows
    expected = {"MEX": "North America", "CUB": "North America", "BRA": "South America"}
    expected |= {"NZL": "Oceania", "TUR": "Asia", "RUS": "Europe", "ATA": "Antarctica"}
    assert expected.items() <= regions.items()
