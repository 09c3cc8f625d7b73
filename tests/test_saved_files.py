"""Test job output files, reading them without Spark where possible."""

import json

import pytest

from tests.support import assert_rows, read_csv_rows, collect_rows
from wellatlas import schemas
from wellatlas.jobs import audits, downloads, intake, tables
from wellatlas.sinks.files import FILE_WRITERS_PER_TASK, write_parquet
from wellatlas.sources.tables import read_export_records, read_survey


@pytest.mark.parametrize("name", tables.SORT_KEYS)
def test_aggregated_table_is_saved_in_key_order(spark, odd_dir, tmp_path, name):
    result = getattr(tables, name)(spark, odd_dir, str(tmp_path))
    header, *rows = read_csv_rows(tmp_path / name)
    keys = sorted(collect_rows(result.select(*tables.SORT_KEYS[name])))
    assert header == result.columns
    assert [row[: len(keys[0])] for row in rows] == [
        list(map(str, key)) for key in keys
    ]


@pytest.mark.parametrize(
    "job", [intake.clean_survey, tables.enriched_survey, tables.life_expectancy_at_60]
)
def test_rerun_overwrites_output_even_when_empty(
    spark, odd_dir, empty_dir, tmp_path, job
):
    result = job(spark, odd_dir, str(tmp_path))
    assert len(read_csv_rows(tmp_path / job.__name__)) == result.count() + 1
    job(spark, empty_dir, str(tmp_path))
    assert read_csv_rows(tmp_path / job.__name__) == [result.columns]


def test_inspection_sample_preserves_file_order(spark, sample_dir, tmp_path):
    sample = intake.inspect_survey_export(spark, sample_dir, str(tmp_path))
    header, *rows = read_csv_rows(tmp_path / "survey_sample")
    expected = sorted(
        collect_rows(sample.selectExpr("record_no", "nvl(string(respondent_id), '')"))
    )
    assert header == schemas.SURVEY.names
    assert [row[0] for row in rows] == [respondent_id for _, respondent_id in expected]


def test_every_record_is_parsed_skipped_or_quarantined(spark, odd_dir, tmp_path):
    parsed_df = intake.read_survey_export(
        spark, odd_dir, str(tmp_path), missing_markers=["IT"]
    )
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine/survey_export")
    input_df = read_export_records(spark, odd_dir).filter(
        "csv_text NOT RLIKE '^$|respondent_id'"
    )
    output_df = parsed_df.select("record_no").union(quarantined_df.select("record_no"))
    assert_rows(output_df, collect_rows(input_df.select("record_no")))
    assert parsed_df.filter("industry = 'IT'").isEmpty()
    assert not parsed_df.filter("physical_activity = 'None'").isEmpty()


def test_column_pruning_does_not_change_parsed_export_values(spark, odd_dir):
    parsed_df = intake.read_survey_export(spark, odd_dir)
    full_table = parsed_df.toArrow()
    for name in ("respondent_id", "region", "remarks"):
        assert_rows(parsed_df.select(name), collect_rows(full_table.select([name])))


def test_validation_splits_survey_into_valid_and_quarantined_rows(
    spark, odd_dir, tmp_path
):
    intake.validate_survey(spark, odd_dir, str(tmp_path))
    valid_df = spark.read.parquet(f"{tmp_path}/valid_survey")
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine/survey_responses")
    survey = read_survey(spark, odd_dir)
    assert valid_df.count() + quarantined_df.count() == survey.count()
    assert survey.exceptAll(
        valid_df.unionByName(quarantined_df.drop("reasons"))
    ).isEmpty()


def test_typed_indicators_are_partitioned_by_code_without_stale_partitions(
    spark, odd_dir, sample_dir, tmp_path
):
    downloads.stage_typed_indicators(spark, odd_dir, str(tmp_path))
    staged_df = downloads.stage_typed_indicators(spark, sample_dir, str(tmp_path))
    partition_dirs = [
        (path.name,) for path in (tmp_path / "typed_indicators").glob("codigo=*")
    ]
    assert_rows(staged_df.selectExpr("'codigo=' || codigo").distinct(), partition_dirs)


def test_typed_indicators_are_written_without_sorting(spark, sample_dir, tmp_path):
    original_conf = spark.conf.getAll
    downloads.stage_typed_indicators(spark, sample_dir, str(tmp_path))
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    plan = executions.last().physicalPlanDescription()
    assert "WriteFiles" in plan and "Sort" not in plan
    assert spark.conf.getAll == original_conf


def test_no_rows_are_lost_when_partitions_exceed_file_writer_limit(spark, tmp_path):
    num_partitions = 2 * FILE_WRITERS_PER_TASK
    df = spark.range(0, 3 * num_partitions, 1, 1).selectExpr(
        "id", f"id % {num_partitions} AS folder"
    )
    written_df = write_parquet(df, str(tmp_path / "table"), partition_by=["folder"])
    assert_rows(
        written_df, [(i, i % num_partitions) for i in range(3 * num_partitions)]
    )


def test_unmapped_countries_are_reported(spark, larger_dir, tmp_path):
    resolved_df = audits.resolve_country_regions(spark, larger_dir, str(tmp_path))
    unmapped = sorted(
        row.country for row in resolved_df.filter("region IS NULL").collect()
    )
    report = json.loads((tmp_path / "reports" / "unmapped_countries.json").read_text())
    assert report == {"unmapped_codes": len(unmapped), "examples": unmapped[:20]}
