"""Jobs that load results into the reporting tables.

Pass ``store`` to load into a database or an existing Parquet store; its tables must already exist.
Otherwise, tables are created in ``<output_dir>/warehouse`` on first use. Rejected rows are written
to ``<output_dir>/quarantine``.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import suppress
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wellatlas.frames import create_literal_df, materialize
from wellatlas.operators.cleaning import union_all
from wellatlas.plans import indicators, regional, targets, wellbeing
from wellatlas.plans.survey import clean_survey, parse_export_verbatim
from wellatlas.plans.totals import IndicatorTotals
from wellatlas.session import run_concurrently
from wellatlas.sinks.loading import (
    LoadCounts,
    TableStore,
    Target,
    publish,
    quarantine_path,
)
from wellatlas.sinks.parquet_store import ParquetStore
from wellatlas.sources.tables import (
    read_country_regions,
    read_export_records,
    read_indicators,
    read_survey,
    read_table,
)
from wellatlas.storage import output_folder
from wellatlas.vocabulary import RATING_COLUMNS

Results = Sequence[tuple[Target, DataFrame]]

COUNTS_SCHEMA = (
    "target_table string, input_rows bigint, filtered_rows bigint, rejected_rows bigint,"
    " written_rows bigint"
)


class Load:
    """A batch of results, their target store, and the load ID under which they are committed."""

    def __init__(
        self,
        spark: SparkSession,
        results: Results,
        output_dir: str | None = None,
        store: TableStore | None = None,
        load_id: str | None = None,
    ):
        folder = output_folder(spark, output_dir)
        if store is None:
            store = ParquetStore(spark, f"{folder}/warehouse")
            store.create_tables(
                {target.table: result.schema for target, result in results}
            )
        self.results = results
        self.store = store
        self.load_id = load_id or uuid.uuid4().hex
        self.quarantine_dir = f"{folder}/quarantine"

    def run(self) -> list[LoadCounts]:
        """Append all results in one commit."""
        return publish(self.results, self.store, self.load_id, self.quarantine_dir)

    def refused_rows(self, target: Target) -> DataFrame:
        """Return the rows rejected for ``target`` in this load."""
        path = quarantine_path(self.quarantine_dir, target.table, self.load_id)
        return self.store.spark.read.parquet(path)

    def visible_rows(self) -> dict[str, int]:
        """Return the row count currently visible to readers in each target table."""
        tables = [target.table for target, _ in self.results]
        count_tasks = (partial(self.store.count, table) for table in tables)
        return dict(zip(tables, run_concurrently(self.store.spark, count_tasks)))


def publish_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    store: TableStore | None = None,
    load_id: str | None = None,
) -> DataFrame:
    """Load all six reporting tables in one commit and return reconciliation counts per table."""
    survey = read_survey(spark, data_dir)
    indicator_df = read_indicators(spark, data_dir)
    lookup = read_country_regions(spark, data_dir)
    totals = IndicatorTotals(indicator_df, lookup)
    enriched, other_results = run_concurrently(
        spark,
        [
            lambda: regional.enrich_with_regional_means(
                survey, totals.regional_indicator_means()
            ),
            lambda: materialize_results(
                spark,
                (targets.SEGMENTS, wellbeing.industry_segments(survey)),
                (
                    targets.SCORECARD,
                    regional.scorecard_from_staffing(
                        survey, totals.workforce_by_region()
                    ),
                ),
                (targets.WORKFORCE, totals.workforce_by_country_year()),
                (targets.LEGISLATION, totals.legislation_by_country_year()),
                (
                    targets.LIFE_EXPECTANCY,
                    indicators.life_expectancy_at_60(indicator_df, lookup),
                ),
            ),
        ],
    )
    results = [(targets.RESPONDENTS, enriched), *other_results]
    counts = Load(spark, results, output_dir, store, load_id).run()
    return create_literal_df(spark, counts, COUNTS_SCHEMA)


def load_blockers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per region that each required column would exclude from a load.

    A single missing regional mean silently drops the whole region.
    """
    enriched = regional.enriched_survey(
        read_survey(spark, data_dir),
        read_indicators(spark, data_dir),
        read_country_regions(spark, data_dir),
    )
    return regional.load_blockers(enriched, targets.RESPONDENTS.required)


def load_enriched_survey(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    store: TableStore | None = None,
    load_id: str | None = None,
    required: Sequence[str] = targets.RESPONDENTS.required,
) -> DataFrame:
    """Load the respondents whose scores and regional means are all finite, and return the table.

    Policy and legislation are usually published as yes/no values, so they have no numeric mean.
    Omit ``mh_1_avg`` and ``mh_3_avg`` from ``required`` to load the affected regions anyway.
    """
    enriched = regional.enriched_survey(
        read_survey(spark, data_dir),
        read_indicators(spark, data_dir),
        read_country_regions(spark, data_dir),
    )
    target = replace(targets.RESPONDENTS, required=tuple(required))
    load = Load(spark, [(target, enriched)], output_dir, store, load_id)
    load.run()
    return load.store.read(target.table)


def load_workforce(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    store: TableStore | None = None,
    load_id: str | None = None,
) -> DataFrame:
    """Load the country-years that have all three staffing means, and return the table."""
    workforce = materialize(
        indicators.workforce_by_country_year(read_indicators(spark, data_dir))
    )
    load = Load(spark, [(targets.WORKFORCE, workforce)], output_dir, store, load_id)
    load.run()
    return load.store.read(targets.WORKFORCE.table)


def load_life_expectancy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    store: TableStore | None = None,
    load_id: str | None = None,
) -> DataFrame:
    """Load life expectancy and return the table unioned with rejected rows and their reasons."""
    life_expectancy = indicators.life_expectancy_at_60(
        read_indicators(spark, data_dir), read_country_regions(spark, data_dir)
    )
    target = targets.LIFE_EXPECTANCY
    load = Load(
        spark, [(target, materialize(life_expectancy))], output_dir, store, load_id
    )
    load.run()
    loaded = load.store.read(target.table).toDF(*life_expectancy.columns)
    return union_all([loaded, load.refused_rows(target).drop("target_table")])


def load_under_constraints(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    store: TableStore | None = None,
    load_id: str | None = None,
    target: Target | None = None,
) -> DataFrame:
    """Load the clean export with key, foreign key and check constraints; return each row's outcome.

    Rejected rows are quarantined, and all other rows are committed together.
    """
    clean_df = clean_survey(
        parse_export_verbatim(read_export_records(spark, data_dir, spread=True))
    )
    continents = read_table(spark, data_dir, "country_continents").select(
        "continent_name"
    )
    target = target or targets.validated_submissions_target(continents)
    load = Load(spark, [(target, materialize(clean_df))], output_dir, store, load_id)
    load.run()
    loaded = load.store.read(target.table).toDF(*clean_df.columns)
    return union_all([loaded, load.refused_rows(target)]).selectExpr(
        "record_no",
        "respondent_id",
        "region",
        *RATING_COLUMNS,
        "nvl(reject_reason, 'loaded') AS outcome",
    )


class LoadInterrupted(Exception):
    """Raised to simulate a mid-load failure when testing recovery."""


def reload_after_stop(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    store: TableStore | None = None,
) -> DataFrame:
    """Test recovery on a scratch store: interrupt a load between tables, retry, then run a new one.

    Returns the visible row counts after each run: zero, then each accepted row once, then twice.
    """
    indicator_df = read_indicators(spark, data_dir)
    lookup = read_country_regions(spark, data_dir)
    results = materialize_results(
        spark,
        (targets.LEGISLATION, indicators.legislation_by_country_year(indicator_df)),
        (
            targets.LIFE_EXPECTANCY,
            indicators.life_expectancy_at_60(indicator_df, lookup),
        ),
    )
    folder = output_folder(spark, output_dir)
    load = Load(spark, results, folder, store)

    def fail_after_first_table() -> Iterator[tuple[Target, DataFrame]]:
        yield results[0]
        raise LoadInterrupted

    def run_interrupted_load() -> None:
        with suppress(LoadInterrupted):
            publish(
                fail_after_first_table(), load.store, load.load_id, load.quarantine_dir
            )

    row_counts = []
    runs = (
        run_interrupted_load,
        load.run,
        Load(spark, results, folder, load.store).run,
    )
    for run_no, run in enumerate(runs, start=1):
        run()
        row_counts += [
            (run_no, table, count) for table, count in load.visible_rows().items()
        ]
    return create_literal_df(
        spark, row_counts, "run_no int, target_table string, visible_rows bigint"
    )


def materialize_results(
    spark: SparkSession, *results: tuple[Target, DataFrame]
) -> Results:
    """Materialize expensive results concurrently, since a load reads each up to three times."""
    dfs = run_concurrently(
        spark, (partial(materialize, result) for _, result in results)
    )
    return [(target, df) for (target, _), df in zip(results, dfs)]
