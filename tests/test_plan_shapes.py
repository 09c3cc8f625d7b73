"""Test the physical plan properties that determine whether jobs scale to large tables."""

import re
from types import SimpleNamespace

import pytest

from tests.support import assert_rows, get_physical_plan, collect_rows
from wellatlas import storage
from wellatlas.jobs import audits, downloads, indicators, intake, tables, wellbeing
from wellatlas.plans.downloads import indicator_records
from wellatlas.session import (
    BROADCAST_BYTES_KEY,
    shuffle_partitions,
    session_for_row_count,
    task_row_limit,
)
from wellatlas.sources.envelopes import parse_responses
from wellatlas.sources.tables import read_indicators, read_responses


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = get_physical_plan(
        indicators.workforce_by_region(spark, sample_dir), "formatted"
    )
    assert "In(codigo, [MH_6,MH_7,MH_9])" in plan
    assert "ReadSchema: struct<codigo:string,country:string,value:string>" in plan


def test_pivot_shuffles_once_and_parses_each_value_once(spark, sample_dir):
    plan = get_physical_plan(indicators.regional_indicator_means(spark, sample_dir))
    assert plan.count("Exchange hashpartitioning") == plan.count("RLIKE") == 1


@pytest.mark.parametrize(
    "job",
    [
        tables.enriched_survey,
        tables.life_expectancy_at_60,
        wellbeing.wellness_rank_in_industry,
        wellbeing.survey_staffing_as_of,
        audits.indicator_outliers,
    ],
)
def test_row_level_results_are_never_shuffled_by_key(spark, sample_dir, job):
    assert not re.search(
        "hashpartitioning|Window|Python", get_physical_plan(job(spark, sample_dir))
    )


@pytest.mark.usefixtures("tight_limits")
def test_country_lookup_above_threshold_is_not_broadcast(spark, sample_dir):
    assert "Broadcast" not in get_physical_plan(
        indicators.workforce_by_region(spark, sample_dir)
    )


@pytest.mark.usefixtures("tight_limits")
@pytest.mark.parametrize("job", [audits.indicator_conflicts, downloads.revision_impact])
def test_indicators_are_scanned_once_and_partially_aggregated_before_shuffle(
    spark, sample_dir, job
):
    # Only the two fixed-size country lookup tables fit under this broadcast threshold.
    spark.conf.set(BROADCAST_BYTES_KEY, "400000")
    plan = get_physical_plan(job(spark, sample_dir))
    assert len(re.findall(r"FileScan parquet \[codigo#\d+,country#", plan)) == 1
    shuffle_inputs = re.findall(r"Exchange hashpartitioning\((?!alpha2).*\n(.*)", plan)
    assert (
        shuffle_inputs
        and all("partial_" in node for node in shuffle_inputs)
        and "ExistingRDD" not in plan
    )


@pytest.mark.usefixtures("tight_limits")
def test_indicator_conflicts_scales_shuffle_partitions_with_row_count(
    spark, sample_dir, larger_dir
):
    for data_dir in (sample_dir, larger_dir):
        plan = get_physical_plan(audits.indicator_conflicts(spark, data_dir))
        num_partitions = min(
            map(int, re.findall(r"Exchange hashpartitioning\(.*, (\d+)\)", plan))
        )
        assert read_indicators(
            spark, data_dir
        ).count() / num_partitions <= task_row_limit(spark)


@pytest.mark.usefixtures("tight_limits")
def test_sized_session_increases_scan_partitions_and_preserves_caller_conf(
    spark, tmp_path
):
    path = str(tmp_path / "rows")
    original_conf = spark.conf.getAll
    spark.range(400, numPartitions=20).write.parquet(path)
    sized_session = session_for_row_count(spark, 400)
    assert spark.read.parquet(path).rdd.getNumPartitions() < 20
    assert (
        sized_session.read.parquet(path).rdd.getNumPartitions()
        == shuffle_partitions(sized_session)
        == 20
    )
    assert (
        task_row_limit(sized_session) == task_row_limit(spark)
        and spark.conf.getAll == original_conf
    )
    assert session_for_row_count(spark, 0) is session_for_row_count(spark, 80) is spark


def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir):
    plan = get_physical_plan(wellbeing.lowest_wellness_industries(spark, sample_dir))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_raw_text_is_parsed_once(spark, sample_dir):
    records = indicator_records(parse_responses(read_responses(spark, sample_dir)))
    assert get_physical_plan(records).count("from_json") == 1
    assert (
        get_physical_plan(downloads.extract_status_report(spark, sample_dir)).count(
            "from_json"
        )
        == 1
    )
    assert (
        get_physical_plan(intake.read_survey_export(spark, sample_dir)).count(
            "from_csv"
        )
        == 1
    )


def test_table_is_repartitioned_only_when_it_has_too_few_splits(
    spark, odd_dir, monkeypatch
):
    original_df = read_responses(spark, odd_dir)
    monkeypatch.setattr("wellatlas.sources.tables.MIN_TASK_BYTES", 1)
    repartitioned_df = read_responses(spark, odd_dir, spread=True)
    assert repartitioned_df.schema == original_df.schema
    assert repartitioned_df.selectExpr("spark_partition_id()").distinct().count() > 1
    assert_rows(repartitioned_df, collect_rows(original_df))
    monkeypatch.setattr("wellatlas.sources.tables.ROW_GROUP_BYTES", 1)
    assert "Exchange" not in get_physical_plan(
        read_responses(spark, odd_dir, spread=True)
    )


def test_default_output_dir_is_unique_and_under_checkpoint_dir(spark):
    first = storage.output_folder(spark)
    second = storage.output_folder(spark)
    assert first != second and first.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.shared_folder(SimpleNamespace(sparkContext=context, conf={}))
