"""Test that streaming output matches the reference SQL across restarts and new input files."""

import pytest
from pyspark.errors import StreamingQueryException

from tests import made_up_tables
from tests.crashes import crash_at_commit
from tests.support import assert_matches_sql, assert_rows, connect_duckdb
from wellatlas.plans.downloads import filter_tracked_indicators
from wellatlas.sinks.parquet_store import ParquetStore
from wellatlas.sources.envelopes import parse_responses
from wellatlas.sources.tables import read_responses
from wellatlas.sql_text import expand_subqueries, load_sql
from wellatlas.streaming import jobs
from wellatlas.streaming.sinks import UpsertSink

SOURCES = {
    "stream_extract_indicators": "api_responses",
    "stream_enrich_survey": "survey_responses",
    "stream_industry_segments": "survey_responses",
    "stream_weekly_wellness": "survey_responses",
    "stream_latest_answers": "survey_responses",
    "stream_legislation_status": "indicator_rows",
}


def read_stream_table(spark, output_dir, job_name):
    """Read a stream's output table as an external consumer would, using only its directory."""
    if job_name == "stream_enrich_survey":
        return spark.read.parquet(f"{output_dir}/streams/enriched_submissions/table")
    table_name = job_name.removeprefix("stream_").replace(
        "extract_indicators", "indicator_records"
    )
    return ParquetStore(spark, f"{output_dir}/streams/{table_name}").read(table_name)


@pytest.mark.parametrize(("name", "source"), SOURCES.items())
def test_incremental_run_ingests_only_new_files(spark, tmp_path, name, source):
    data_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    tables = made_up_tables.generate_edge_case_rows(seed=2)
    source_rows = tables.pop(source)
    for table_name, rows in tables.items():
        made_up_tables.write_table(data_dir / f"{table_name}.parquet", table_name, rows)
    for part in range(2):
        path = data_dir / f"{source}.parquet" / f"{part}.parquet"
        made_up_tables.write_table(path, source, source_rows[part::2])
        result = getattr(jobs, name)(spark, str(data_dir), output_dir)
        assert_matches_sql(result, load_sql(name), str(data_dir))
    assert_matches_sql(
        read_stream_table(spark, output_dir, name), load_sql(name), str(data_dir)
    )


@pytest.mark.parametrize("name", ["stream_extract_indicators", "stream_latest_answers"])
def test_output_is_exactly_once_with_crashes_before_and_after_commit(
    spark, odd_dir, tmp_path, name
):
    job = getattr(jobs, name)
    # The first run commits its tables and one batch. The second replays and commits the next batch.
    for crash in (crash_at_commit(3), crash_at_commit(1, after=True)):
        with crash, pytest.raises(StreamingQueryException):
            job(spark, odd_dir, str(tmp_path))
    assert_matches_sql(job(spark, odd_dir, str(tmp_path)), load_sql(name), odd_dir)
    assert_matches_sql(
        read_stream_table(spark, tmp_path, name), load_sql(name), odd_dir
    )


def test_unusable_responses_are_written_to_dead_letter_table(spark, odd_dir, tmp_path):
    original_conf = spark.conf.getAll
    jobs.stream_extract_indicators(spark, odd_dir, str(tmp_path))
    dead_letter_df = ParquetStore(spark, f"{tmp_path}/streams/indicator_records").read(
        "unusable_responses"
    )
    with connect_duckdb(odd_dir) as conn:
        unusable_sql = expand_subqueries(
            "SELECT response_id FROM {{response_outcomes}} WHERE records IS NULL"
        )
        assert_rows(
            dead_letter_df.select("response_id"), conn.sql(unusable_sql).fetchall()
        )
    assert spark.conf.getAll == original_conf


def test_batch_missing_from_commit_log_is_not_appended_twice(spark, odd_dir, tmp_path):
    name = "stream_enrich_survey"
    jobs.stream_enrich_survey(spark, odd_dir, str(tmp_path))
    commits_dir = (
        tmp_path / "streams" / "enriched_submissions" / "checkpoint" / "commits"
    )
    assert sorted(path.name for path in commits_dir.glob("[0-9]*")) == ["0", "1", "2"]
    # Simulate a crash by deleting the last entry in the checkpoint's commit log.
    for commit_file in commits_dir.glob("*2*"):
        commit_file.unlink()
    resumed_df = jobs.stream_enrich_survey(spark, odd_dir, str(tmp_path))
    assert (commits_dir / "2").exists()
    assert_matches_sql(resumed_df, load_sql(name), odd_dir)


def test_upsert_sink_exposes_latest_row_per_key_after_each_batch(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr("wellatlas.sinks.parquet_store.FOLDERS_PER_MERGE", 2)
    sink = UpsertSink(
        ParquetStore(spark, str(tmp_path)), "t", table("k int, v int").schema, ["k"]
    )
    batches = [
        [(1, 9), (2, 9)],
        [(1, None), (None, 4)],
        [(3, 1)],
        [(3, 0)],
        [(None, 2)],
    ]
    expected = {}
    for batch_id, changes in enumerate(batches):
        sink(table("k int, v int", *changes), batch_id)
        sink(table("k int, v int", (1, 5)), batch_id)
        expected |= dict(changes)
        reader = ParquetStore(spark, str(tmp_path))
        assert_rows(reader.read("t"), expected.items())
        assert reader.count("t") == len(expected)
        assert len(reader.live_folders("t")) == (batch_id + 1).bit_count()


def test_modified_single_file_source_is_rejected(spark, tmp_path):
    rows = made_up_tables.generate_edge_case_rows(seed=2)["indicator_rows"]
    data_dir = made_up_tables.write(tmp_path / "in", {"indicator_rows": rows[:2]})
    jobs.stream_legislation_status(spark, data_dir, str(tmp_path / "out"))
    made_up_tables.write(tmp_path / "in", {"indicator_rows": rows})
    with pytest.raises(ValueError, match="has changed"):
        jobs.stream_legislation_status(spark, data_dir, str(tmp_path / "out"))


def test_duplicate_bodies_are_parsed_once_and_output_is_compacted(
    spark, odd_dir, tmp_path, monkeypatch
):
    parsed_counts = []

    def counting_parser(responses):
        parsed_counts.append(responses.count())
        return parse_responses(responses)

    monkeypatch.setattr("wellatlas.streaming.plans.parse_responses", counting_parser)
    monkeypatch.setattr("wellatlas.sinks.parquet_store.FOLDERS_PER_MERGE", 3)
    records = jobs.stream_extract_indicators(spark, odd_dir, str(tmp_path))
    assert_matches_sql(records, load_sql("stream_extract_indicators"), odd_dir)
    successful_df = filter_tracked_indicators(read_responses(spark, odd_dir)).filter(
        "status = 200"
    )
    assert (
        sum(parsed_counts)
        == successful_df.select("page_id", "codigo", "body").distinct().count()
    )
    store = ParquetStore(spark, f"{tmp_path}/streams/indicator_records")
    assert len(parsed_counts) == 3 and len(store.live_folders("indicator_records")) == 1
