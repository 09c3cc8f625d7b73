"""Survey ingestion jobs: read, clean, validate, merge and export submissions."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wellatlas import schemas
from wellatlas.frames import create_literal_df, materialize, stage
from wellatlas.operators.cleaning import markers_to_null, preview, union_all
from wellatlas.operators.profiling import infer_types
from wellatlas.plans import survey
from wellatlas.session import run_concurrently
from wellatlas.sinks.files import write_csv, write_parquet, write_report
from wellatlas.sinks.parquet_store import ParquetStore
from wellatlas.sources.csv_files import read_csv_output, read_csv_verbatim
from wellatlas.sources.csv_records import malformed_records, well_formed_records
from wellatlas.sources.tables import read_export_records, read_survey, table_path
from wellatlas.storage import output_folder
from wellatlas.vocabulary import MISSING_MARKERS

SAMPLE_ROWS = 20


def inspect_survey_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a raw export's first 20 rows as CSV and return them with its row and column counts."""
    records = well_formed_records(read_export_records(spark, data_dir), schemas.SURVEY)
    first_records, total_rows = run_concurrently(
        spark,
        [
            lambda: materialize(preview(records, SAMPLE_ROWS, ["record_no"])),
            records.count,
        ],
    )
    sample = survey.parse_export(first_records)
    write_csv(
        sample.drop("record_no"), f"{output_folder(spark, output_dir)}/survey_sample"
    )
    return sample.withColumns(
        {
            "total_rows": F.lit(total_rows).cast("long"),
            "total_columns": F.lit(len(schemas.SURVEY)),
        }
    )


def infer_export_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each export column's type from all its values and count the non-numeric ones."""
    fields = survey.parse_export_fields(
        read_export_records(spark, data_dir, spread=True)
    )
    return infer_types(markers_to_null(fields.drop("record_no"), MISSING_MARKERS))


def read_survey_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    missing_markers: Sequence[str] = MISSING_MARKERS,
) -> DataFrame:
    """Parse the raw export into typed columns, converting missing-value markers to null.

    Records with invalid quoting or too many fields are written to a quarantine table.
    """
    records = read_export_records(spark, data_dir, spread=True)
    quarantine_records(
        malformed_records(records, schemas.SURVEY), output_folder(spark, output_dir)
    )
    return survey.parse_export(records, missing_markers)


def clean_survey(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the export verbatim, recode the "None" answers, scale the ratings, and save as CSV.

    The export is read verbatim because "None" is a valid answer that CSV tools treat as null.
    """
    folder = output_folder(spark, output_dir)
    records = read_export_records(spark, data_dir, spread=True)
    clean_df = materialize(survey.clean_survey(survey.parse_export_verbatim(records)))
    run_concurrently(
        spark,
        [
            lambda: write_csv(clean_df, f"{folder}/clean_survey"),
            lambda: quarantine_records(
                malformed_records(records, schemas.SURVEY), folder
            ),
        ],
    )
    return clean_df


def ingest_csv_files(
    spark: SparkSession,
    path: str,
    output_dir: str | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Ingest raw survey CSV files. Every record is accepted, skipped or quarantined.

    Accepted rows are typed, with verbatim text, and written with the source column names. They are
    returned unioned with the rejects, which populate only ``reject_reason`` and ``raw_text``.
    """
    folder = output_folder(spark, output_dir)
    accepted, rejected, counts = read_csv_verbatim(
        spark, path, schemas.SURVEY, multi_line
    )
    accepted = (
        stage(accepted)
        if accepted.columns
        else create_literal_df(spark, [], schemas.SURVEY)
    )
    run_concurrently(
        spark,
        [
            lambda: write_csv(accepted, f"{folder}/ingested_survey"),
            lambda: write_parquet(rejected, f"{folder}/quarantine/survey_files"),
        ],
    )
    write_report(spark, folder, "ingested_survey", counts)
    return union_all(
        [accepted, rejected.selectExpr("reason AS reject_reason", "raw_text")]
    )


def quarantine_records(records: DataFrame, folder: str) -> None:
    """Write rejected export records and their reject reasons to the quarantine table."""
    write_parquet(records, f"{folder}/quarantine/survey_export")


def validate_survey(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the survey into valid and quarantine tables and return the validation failures."""
    folder = output_folder(spark, output_dir)
    accepted, rejected = survey.validate_survey(read_survey(spark, data_dir))
    _, quarantined = run_concurrently(
        spark,
        [
            lambda: write_parquet(accepted, f"{folder}/valid_survey"),
            lambda: write_parquet(rejected, f"{folder}/quarantine/survey_responses"),
        ],
    )
    return quarantined.select("respondent_id", "received_at", "reasons")


def export_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift between exported and stored answers to detect form changes before a merge."""
    export = survey.parse_export_verbatim(
        read_export_records(spark, data_dir, spread=True)
    )
    return survey.export_drift(read_survey(spark, data_dir), export)


def merge_survey_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert an export into the stored survey, keeping each respondent's latest submission.

    Malformed records and rows without a respondent ID are quarantined. The merge is idempotent.
    """
    folder = output_folder(spark, output_dir)
    table = "survey_responses"
    store = ParquetStore(spark, f"{folder}/merged_survey")
    schema = StructType(list(schemas.SURVEY)).add("origin", "string")
    store.adopt(table, schema, table_path(data_dir, table))

    records = read_export_records(spark, data_dir, spread=True)
    export = materialize(
        survey.parse_export(records.withColumn("raw_text", F.col("csv_text")))
    )
    missing_id_df = export.filter("respondent_id IS NULL").selectExpr(
        "record_no", "raw_text AS csv_text", "'no_respondent_id' AS reason"
    )
    rejected = union_all([malformed_records(records, schemas.SURVEY), missing_id_df])
    with store.transaction() as txn:
        merged = survey.merge_submissions(store.read(table), export.drop("raw_text"))
        run_concurrently(
            spark,
            [
                lambda: txn.replace(table, merged),
                lambda: quarantine_records(rejected, folder),
            ],
        )
    return store.read(table).select(*survey.ANSWER_COLUMNS, "origin")


def survey_csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the survey as CSV and read it back, preserving free text and numeric values."""
    path = f"{output_folder(spark, output_dir)}/survey_csv"
    write_csv(read_survey(spark, data_dir, spread=True), path)
    return read_csv_output(spark, path, schemas.SURVEY)


def release_survey_microdata(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_respondents: int = 5,
) -> DataFrame:
    """Write a k-anonymized copy of the survey answers for sharing.

    IDs and free text are dropped, and at least ``min_respondents`` share each combination of
    industry, age band, work location and region. The number of suppressed rows is reported.
    """
    folder = output_folder(spark, output_dir)
    df = survey.anonymized_microdata(read_survey(spark, data_dir), min_respondents)
    released = df.dropna(subset="hidden_traits")
    suppressed = df.filter(F.isnull("hidden_traits"))
    save_task = partial(write_csv, released, f"{folder}/survey_microdata")
    _, suppressed_count = run_concurrently(spark, [save_task, suppressed.count])
    write_report(spark, folder, "survey_microdata", {"withheld_rows": suppressed_count})
    return released
