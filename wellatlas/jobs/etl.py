"""End-to-end ETL from raw survey CSV and indicator API responses to result files and tables.

The three stages exchange data only through files in the output folder, so a run can start at any
of them. A stage fails if the previous stage's output is incomplete.
"""

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wellatlas import schemas, storage
from wellatlas.frames import create_literal_df, materialize
from wellatlas.jobs import tables
from wellatlas.jobs.audits import report_unmapped
from wellatlas.jobs.downloads import save_extract
from wellatlas.jobs.intake import SAMPLE_ROWS, quarantine_records
from wellatlas.jobs.loads import Load
from wellatlas.operators.cleaning import markers_to_null, preview
from wellatlas.operators.joins import unmapped_keys
from wellatlas.operators.profiling import duplicate_count, profile_columns
from wellatlas.plans import (
    audits,
    downloads,
    indicators,
    metrics,
    regional,
    targets,
    wellbeing,
)
from wellatlas.plans.survey import (
    clean_survey,
    parse_export_verbatim,
    recoded_categories,
)
from wellatlas.session import run_concurrently
from wellatlas.sinks.files import write_csv, write_parquet, write_report
from wellatlas.sinks.loading import TableStore
from wellatlas.sources.countries import iso_country_regions
from wellatlas.sources.csv_files import (
    complete_schema,
    read_csv_fields,
    read_csv_output,
    read_optional_extract,
)
from wellatlas.sources.csv_records import malformed_records, cast_verbatim
from wellatlas.sources.envelopes import parse_responses
from wellatlas.sources.service import Fetch, read_indicator_api
from wellatlas.sources.tables import (
    read_country_regions,
    read_export_records,
    read_responses,
)
from wellatlas.vocabulary import INDICATOR_CODES, MISSING_MARKERS

STAGES = ("extract", "transform", "load")
RESULT_SCHEMAS_FILE = "result_schemas.json"
EXTRACT_ROW_COUNT_FILE = "extract_rows.txt"
METRICS_TABLE = "etl_run_metrics"


class Inputs(Protocol):
    """Raw data sources for an ETL run. Each is read only by the stages that need it."""

    def survey(self, spark: SparkSession) -> tuple[DataFrame, DataFrame]:
        """Return the typed survey (verbatim text, with ``record_no``) and its malformed records."""

    def responses(self, spark: SparkSession, folder: str) -> DataFrame:
        """Return the indicator API request log."""

    def lookup(self, spark: SparkSession) -> DataFrame:
        """Return the country-to-region lookup table."""


@dataclass(frozen=True)
class LandedInputs:
    """Raw data that has already landed as input tables in ``data_dir``."""

    data_dir: str

    def survey(self, spark: SparkSession) -> tuple[DataFrame, DataFrame]:
        records = read_export_records(spark, self.data_dir, spread=True)
        return parse_export_verbatim(records), malformed_records(
            records, schemas.SURVEY
        )

    def responses(self, spark: SparkSession, folder: str) -> DataFrame:
        return read_responses(spark, self.data_dir, spread=True)

    def lookup(self, spark: SparkSession) -> DataFrame:
        return read_country_regions(spark, self.data_dir)


@dataclass(frozen=True)
class LiveInputs:
    """Raw data from survey CSV files and the live indicator API, with ISO country codes.

    The files must have the three rating columns plus industry, region, condition and activity,
    matched case-insensitively. Other columns keep their original names and get inferred types.
    """

    survey_csv: str
    service_url: str
    fetch: Fetch | None = None
    multi_line: bool = True

    def survey(self, spark: SparkSession) -> tuple[DataFrame, DataFrame]:
        fields, rejects, _ = read_csv_fields(
            spark, self.survey_csv, self.multi_line, "record_no"
        )
        canonical_names = {name: name for name in schemas.SURVEY.names}
        fields = fields.toDF(
            *(canonical_names.get(name.lower(), name) for name in fields.columns)
        )
        schema = complete_schema(fields.drop("record_no"), schemas.SURVEY)
        return cast_verbatim(fields, schema), rejects

    def responses(self, spark: SparkSession, folder: str) -> DataFrame:
        landing_dir = f"{folder}/downloads/{uuid.uuid4().hex}"
        return read_indicator_api(
            spark, self.service_url, INDICATOR_CODES, landing_dir, self.fetch
        )

    def lookup(self, spark: SparkSession) -> DataFrame:
        return iso_country_regions(spark)


def full_etl_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    store: TableStore | None = None,
    load_id: str | None = None,
    start_at: str = "extract",
    required: Sequence[str] = targets.RESPONDENTS.required,
    with_metrics: bool = False,
) -> DataFrame:
    """Run the ETL on landed inputs and return row counts for every file and loaded table."""
    inputs = LandedInputs(data_dir)
    return run_etl(
        spark, inputs, output_dir, store, load_id, start_at, required, with_metrics
    )


def etl_run_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all run metrics for the raw inputs to one table, without running the load."""
    inputs = LandedInputs(data_dir)
    parsed = parse_responses(
        downloads.filter_tracked_indicators(
            read_responses(spark, data_dir, spread=True)
        )
    )
    raw_dfs = [
        inputs.survey(spark)[0].drop("record_no"),
        downloads.indicator_records(parsed),
    ]
    survey, indicator_df = run_concurrently(
        spark, (partial(materialize, df) for df in raw_dfs)
    )
    metrics_df = metrics.unpivot_reports(
        metrics.build_run_reports(survey, indicator_df, inputs.lookup(spark))
    )
    return write_parquet(
        metrics_df, f"{storage.output_folder(spark, output_dir)}/{METRICS_TABLE}"
    )


def run_etl(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    store: TableStore | None = None,
    load_id: str | None = None,
    start_at: str = "extract",
    required: Sequence[str] = targets.RESPONDENTS.required,
    with_metrics: bool = False,
) -> DataFrame:
    """Run the stages from ``start_at`` onward and return one row of counts per output.

    ``required`` lists the columns that must be populated for a respondent to be loaded.
    ``with_metrics`` also writes the descriptive reports from :func:`save_metrics`.
    """
    if start_at not in STAGES:
        raise ValueError(f"start_at must be one of {STAGES}, not {start_at!r}.")
    folder = storage.output_folder(spark, output_dir)
    if start_at == "extract":
        extract(spark, inputs, folder)
    if start_at != "load":
        transform(spark, inputs.lookup(spark), folder)
    if with_metrics:
        save_metrics(spark, inputs.lookup(spark), folder)
    return load(spark, folder, store, load_id, required)


def extract(spark: SparkSession, inputs: Inputs, folder: str) -> None:
    """Parse both raw inputs once and write the staged survey, its sample and the indicators."""

    def stage_survey() -> None:
        survey_df, malformed_df = inputs.survey(spark)
        staged = write_parquet(survey_df, f"{folder}/staged_survey")
        sample = preview(staged, SAMPLE_ROWS, ["record_no"]).drop("record_no")
        write_csv(markers_to_null(sample, MISSING_MARKERS), f"{folder}/survey_sample")
        quarantine_records(malformed_df, folder)

    def stage_indicators() -> None:
        save_extract(inputs.responses(spark, folder), folder)

    run_concurrently(spark, [stage_survey, stage_indicators])


def transform(spark: SparkSession, lookup: DataFrame, folder: str) -> None:
    """Profile the staged inputs and write the seven results as CSV, plus a schema manifest."""
    staged = _read_staged_survey(spark, folder)
    survey = staged.drop("record_no")
    indicator_df = materialize(
        _read_extract(spark, folder).select("codigo", "country", "year", "value")
    )
    # Keep the manifest empty until all results are rewritten, so a load cannot mix two runs.
    storage.write_text(spark, f"{folder}/{RESULT_SCHEMAS_FILE}", "{}")

    def save_clean_survey() -> DataFrame:
        clean_df = clean_survey(staged)
        write_csv(clean_df, f"{folder}/clean_survey")
        return clean_df

    def save_enriched_survey() -> DataFrame:
        return tables.save_enriched_survey(
            regional.enriched_survey(survey, indicator_df, lookup), folder
        )

    aggregates = {
        "industry_segments": wellbeing.industry_segments(survey),
        "regional_scorecard": regional.regional_scorecard(survey, indicator_df, lookup),
        "workforce_by_country_year": indicators.workforce_by_country_year(indicator_df),
        "legislation_by_country_year": indicators.legislation_by_country_year(
            indicator_df
        ),
    }
    save_tasks = {
        "clean_survey": save_clean_survey,
        "enriched_survey": save_enriched_survey,
        "life_expectancy_at_60": partial(
            tables.save_life_expectancy, indicator_df, lookup, folder
        ),
        **{
            name: partial(tables.save_sorted, df, folder, name)
            for name, df in aggregates.items()
        },
    }
    report_tasks = [
        partial(_write_profile_report, survey, folder),
        partial(report_unmapped, unmapped_keys(indicator_df, lookup), folder),
        lambda: storage.write_text(
            spark, f"{folder}/{EXTRACT_ROW_COUNT_FILE}", str(indicator_df.count())
        ),
    ]
    saved = run_concurrently(spark, [*save_tasks.values(), *report_tasks])
    result_schemas = {
        name: result.schema.jsonValue() for name, result in zip(save_tasks, saved)
    }
    storage.write_text(
        spark, f"{folder}/{RESULT_SCHEMAS_FILE}", json.dumps(result_schemas)
    )


def save_metrics(spark: SparkSession, lookup: DataFrame, folder: str) -> None:
    """Write descriptive reports on the staged inputs as one metrics table and individual CSVs."""
    survey = _read_staged_survey(spark, folder).drop("record_no")
    indicator_df = materialize(_read_extract(spark, folder))
    reports = metrics.build_run_reports(survey, indicator_df, lookup)
    report_dfs = {
        **{name: report.table for name, report in reports.items()},
        "recoded_categories": recoded_categories(survey),
        "mapping_coverage": audits.mapping_coverage(indicator_df, lookup),
    }

    def save(name: str) -> DataFrame:
        df = materialize(report_dfs[name])
        write_csv(df, f"{folder}/metrics/{name}")
        return df

    saved = dict(
        zip(
            report_dfs,
            run_concurrently(spark, (partial(save, name) for name in report_dfs)),
        )
    )
    reports = {
        name: report._replace(table=saved[name]) for name, report in reports.items()
    }
    write_parquet(metrics.unpivot_reports(reports), f"{folder}/{METRICS_TABLE}")


def load(
    spark: SparkSession,
    folder: str,
    store: TableStore | None = None,
    load_id: str | None = None,
    required: Sequence[str] = targets.RESPONDENTS.required,
) -> DataFrame:
    """Load the six reporting tables from CSV in one commit and return row counts per output."""
    result_schemas = json.loads(
        storage.read_text(spark, f"{folder}/{RESULT_SCHEMAS_FILE}")
    )
    if not result_schemas:
        raise ValueError(
            f"The results in {folder} are unfinished; start at the transform stage."
        )

    def read_result(name: str) -> DataFrame:
        schema = StructType.fromJson(result_schemas[name])
        return read_csv_output(spark, f"{folder}/{name}", schema, keep_empty_text=True)

    # Multi-line CSV can be neither split nor pruned, so materialize to parse each file only once.
    parse_tasks = (
        lambda name=name: materialize(read_result(name))
        for name in targets.TARGETS_BY_RESULT
    )
    survey_count, *parsed = run_concurrently(
        spark, [read_result("clean_survey").count, *parse_tasks]
    )
    result_dfs = dict(zip(targets.TARGETS_BY_RESULT, parsed))
    respondents_target = replace(targets.RESPONDENTS, required=tuple(required))
    if "remarks" not in result_dfs["enriched_survey"].columns:
        respondents_target = replace(respondents_target, rules=())
    load_targets = targets.TARGETS_BY_RESULT | {"enriched_survey": respondents_target}

    results = [(target, result_dfs[name]) for name, target in load_targets.items()]
    counts = Load(spark, results, folder, store, load_id).run()
    extract_count = int(storage.read_text(spark, f"{folder}/{EXTRACT_ROW_COUNT_FILE}"))
    summary = [
        ("clean_survey", survey_count, None, None),
        ("extract_indicators", extract_count, None, None),
        *(
            (n, c.input_rows, c.written_rows, c.rejected_rows)
            for n, c in zip(load_targets, counts)
        ),
    ]
    summary_schema = (
        "output_name string, file_rows bigint, loaded_rows bigint, rejected_rows bigint"
    )
    return create_literal_df(spark, summary, summary_schema)


def _require_complete(spark: SparkSession, path: str) -> None:
    if not storage.is_write_complete(spark, path):
        raise ValueError(
            f"{path} is missing or unfinished; start at the extract stage."
        )


def _read_staged_survey(spark: SparkSession, folder: str) -> DataFrame:
    path = f"{folder}/staged_survey"
    _require_complete(spark, path)
    return spark.read.parquet(path)


def _read_extract(spark: SparkSession, folder: str) -> DataFrame:
    path = f"{folder}/extract_indicators"
    if storage.exists(spark, path):
        _require_complete(spark, path)
    return read_optional_extract(spark, path, schemas.INDICATORS, keep_empty_text=True)


def _write_profile_report(survey: DataFrame, folder: str) -> None:
    spark = survey.sparkSession
    profiles, duplicate_stats = run_concurrently(
        spark, [profile_columns(survey).collect, duplicate_count(survey).first]
    )
    sorted_profiles = [
        row.asDict() for row in sorted(profiles, key=lambda row: row.column_no)
    ]
    write_report(
        spark,
        folder,
        "survey_profile",
        duplicate_stats.asDict() | {"columns": sorted_profiles},
    )
