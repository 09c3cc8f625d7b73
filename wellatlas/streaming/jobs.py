"""Streaming jobs that process all available input, stop, and return their output table.

Rerun a job with the same ``output_dir`` to resume from its checkpoint or ingest new files. Rows are
processed exactly once, and results do not depend on batch boundaries or arrival order.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from wellatlas.plans.survey import ANSWER_COLUMNS
from wellatlas.plans.wellbeing import CONDITION_COLUMN, SEGMENT_KEYS
from wellatlas.sinks.parquet_store import ParquetStore
from wellatlas.sources.tables import read_country_regions, read_indicators
from wellatlas.storage import output_folder
from wellatlas.streaming import plans
from wellatlas.streaming.running import run_available_now, stream_table
from wellatlas.streaming.sinks import RecordSink, UpsertSink
from wellatlas.vocabulary import RATING_COLUMNS


class LiveTable(NamedTuple):
    """A streaming aggregation of ``source``, upserted by ``key`` into a table named after ``plan``."""

    source: str
    columns: Sequence[str]
    plan: Callable[[DataFrame], DataFrame]
    key: Sequence[str]

    def refresh(
        self, spark: SparkSession, data_dir: str, output_dir: str | None
    ) -> DataFrame:
        """Process all new input and return the updated table."""
        table_name = self.plan.__name__
        stream_dir = f"{output_folder(spark, output_dir)}/streams/{table_name}"
        updates_df = self.plan(
            stream_table(spark, data_dir, self.source, self.columns, stream_dir)
        )
        sink = UpsertSink(
            ParquetStore(spark, stream_dir), table_name, updates_df.schema, self.key
        )
        run_available_now(
            spark,
            updates_df.writeStream.outputMode("update").foreachBatch(sink),
            stream_dir,
        )
        return sink.read()


def stream_extract_indicators(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten incoming API responses into indicator records, deduplicating by page content.

    A redelivered page adds no records unless its body has changed, in which case all its records
    are appended. Failed and unparseable responses are written to the ``unusable_responses`` table.
    """
    stream_dir = f"{output_folder(spark, output_dir)}/streams/indicator_records"
    responses_df = stream_table(spark, data_dir, "api_responses", ["*"], stream_dir)
    sink = RecordSink(ParquetStore(spark, stream_dir))
    run_available_now(spark, responses_df.writeStream.foreachBatch(sink), stream_dir)
    return sink.read()


def stream_enrich_survey(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean and score incoming submissions, and enrich them with regional staffing metrics."""
    stream_dir = f"{output_folder(spark, output_dir)}/streams/enriched_submissions"
    columns = [
        "respondent_id",
        "submitted_at",
        "region",
        CONDITION_COLUMN,
        *RATING_COLUMNS,
    ]
    enriched_df = plans.enrich_submissions(
        stream_table(spark, data_dir, "survey_responses", columns, stream_dir),
        read_indicators(spark, data_dir),
        read_country_regions(spark, data_dir),
    )
    path = f"{stream_dir}/table"
    run_available_now(
        spark,
        enriched_df.writeStream.format("parquet").option("path", path),
        stream_dir,
    )
    return spark.read.schema(enriched_df.schema).parquet(path)


def stream_industry_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the mean ratings per industry, region and condition."""
    columns = [*SEGMENT_KEYS, *RATING_COLUMNS]
    table = LiveTable(
        "survey_responses", columns, plans.industry_segments, key=SEGMENT_KEYS
    )
    return table.refresh(spark, data_dir, output_dir)


def stream_weekly_wellness(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate wellbeing per region and week, updating past weeks when late data arrives."""
    columns = ["region", "submitted_at", "received_at", *RATING_COLUMNS]
    key_columns = ["region", "week_start"]
    table = LiveTable("survey_responses", columns, plans.weekly_wellness, key_columns)
    return table.refresh(spark, data_dir, output_dir)


def stream_latest_answers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each respondent's latest answers; late-arriving older answers never overwrite them."""
    key_columns = ["respondent_id"]
    table = LiveTable(
        "survey_responses", ANSWER_COLUMNS, plans.latest_answers, key_columns
    )
    return table.refresh(spark, data_dir, output_dir)


def stream_legislation_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each country's current legislation status as reports for any year arrive."""
    columns = ["codigo", "country", "year", "value"]
    table = LiveTable(
        "indicator_rows", columns, plans.legislation_status, key=["country"]
    )
    return table.refresh(spark, data_dir, output_dir)
