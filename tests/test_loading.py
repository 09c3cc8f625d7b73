"""Tests for loading into Parquet tables and a Derby database embedded in Spark's JVM."""

import json
import uuid

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.types import StructType

from tests import made_up_tables
from tests.crashes import SimulatedCrash
from tests.made_up_tables import INF, NAN
from tests.support import assert_rows, connect_duckdb, get_physical_plan
from wellatlas.frames import materialize
from wellatlas.jobs import loads
from wellatlas.jobs.refresh import REVISIONS_TABLE, refresh_published_tables
from wellatlas.operators.validation import Rule
from wellatlas.plans import targets
from wellatlas.sinks import jdbc_store
from wellatlas.sinks.jdbc_store import JdbcStore
from wellatlas.sinks.loading import Target, publish, quarantine_path
from wellatlas.sinks.parquet_store import ParquetStore
from wellatlas.sql_text import expand_subqueries

STAFF = Target(
    "staff", (Rule("too_long", "length(country) > 3"),), ("density",), decimals=1
)
LAWS = Target("laws")
EXPECTED_STAFF_ROWS = [("AAA", 1.2), ("AAA", 1.2), (None, 3.0)]


@pytest.fixture
def database(spark):
    return JdbcStore(spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")


@pytest.fixture(params=["parquet", "jdbc"])
def store(request, spark, tmp_path):
    is_parquet = request.param == "parquet"
    store = (
        ParquetStore(spark, f"{tmp_path}/w")
        if is_parquet
        else request.getfixturevalue("database")
    )
    schema = StructType.fromDDL("iso string, figure double")
    store.create_tables({"staff": schema, "laws": schema})
    return store


@pytest.fixture
def results(table):
    staff_rows = [
        ("AAA", 1.25),
        ("AAA", 1.25),
        ("WORLD", 2.0),
        ("BBB", None),
        (None, 3.0),
    ]
    return [
        (STAFF, table("country string, density double", *staff_rows)),
        (LAWS, table("country string, status double", ("AAA", NAN))),
    ]


def test_load_maps_columns_by_position_and_reconciles_row_counts(
    spark, store, results, tmp_path
):
    counts = publish(results, store, "first", str(tmp_path))
    assert counts == [("staff", 5, 1, 1, 3), ("laws", 1, 0, 0, 1)]
    assert store.read("staff").columns == ["iso", "figure"]
    assert_rows(store.read("staff"), EXPECTED_STAFF_ROWS)
    assert_rows(store.read("laws"), [("AAA", None)])
    rejected_df = spark.read.parquet(quarantine_path(str(tmp_path), "staff", "first"))
    assert_rows(rejected_df, [("WORLD", 2.0, "too_long", "staff")])


def test_load_is_idempotent_per_load_id(store, results, tmp_path):
    def crash_after_first_table():
        yield results[0]
        raise SimulatedCrash

    with pytest.raises(SimulatedCrash):
        publish(crash_after_first_table(), store, "first", str(tmp_path))
    assert (store.count("staff"), store.count("laws")) == (0, 0)
    counts = publish(results, store, "first", str(tmp_path))
    assert publish(results, store, "first", str(tmp_path)) == counts
    assert_rows(store.read("staff"), EXPECTED_STAFF_ROWS)
    with pytest.raises(ValueError, match="different run"):
        publish(results, store, "first", f"{tmp_path}/elsewhere")
    publish(results, store, "second", str(tmp_path))
    assert_rows(store.read("staff"), EXPECTED_STAFF_ROWS * 2)


def test_rejects_path_traversal_in_load_id(spark, results, tmp_path):
    with pytest.raises(ValueError, match="file name"):
        publish(results, ParquetStore(spark, str(tmp_path)), "x/../..", str(tmp_path))


def test_schema_mismatch_in_one_table_fails_entire_load(
    store, results, table, tmp_path
):
    with pytest.raises(ValueError, match="Cannot fill"):
        publish(
            [results[0], (LAWS, table("only int", (1,)))], store, "first", str(tmp_path)
        )
    assert store.count("staff") == 0


def test_concurrent_writer_cannot_overwrite_commit(spark, table, tmp_path):
    slow_writer = ParquetStore(spark, str(tmp_path))
    fast_writer = ParquetStore(spark, str(tmp_path))
    slow_writer.create_tables({"t": StructType.fromDDL("n int")})
    with pytest.raises(FileExistsError), slow_writer.transaction() as slow_txn:
        slow_txn.append("t", table("n int", (1,)))
        with fast_writer.transaction() as fast_txn:
            fast_txn.append("t", table("n int", (2,)))
    assert_rows(slow_writer.read("t"), [(2,)])
    assert len(slow_writer.live_folders("t")) == 1


def test_concurrent_runs_with_same_load_id_commit_once(store, table):
    df = table("iso string, figure double", ("AAA", 1.0))
    with pytest.raises((FileExistsError, Py4JJavaError)), store.transaction(
        "same"
    ) as slow_txn:
        slow_txn.append("laws", df)
        with store.transaction("same") as fast_txn:
            fast_txn.append("laws", df)
    assert store.count("laws") == 1


def test_quarantines_rows_violating_column_constraints(
    spark, database, table, tmp_path
):
    database.execute(
        "CREATE TABLE laws (iso VARCHAR(3) NOT NULL, note VARCHAR(9), figure DOUBLE)"
    )
    rows = [("AAA", None, 1.0), ("WORLD", "", 1.0), (None, "", 1.0), ("BBB", "", -INF)]
    publish(
        [(LAWS, table("c string, n string, x double", *rows))],
        database,
        "a",
        str(tmp_path),
    )
    assert_rows(database.read("laws"), rows[:1])
    rejected_df = spark.read.parquet(quarantine_path(str(tmp_path), "laws", "a"))
    reasons_df = rejected_df.select("reject_reason")
    assert_rows(reasons_df, [("c_too_long",), ("c_missing",), ("x_infinite",)])


def test_quarantines_duplicate_keys_and_out_of_range_numbers(
    spark, database, table, tmp_path
):
    database.execute("CREATE TABLE laws (n SMALLINT, iso VARCHAR(3) PRIMARY KEY)")
    database.execute("INSERT INTO laws VALUES (0, 'OLD')")
    df = table(
        "x int, c string",
        (1, "OLD"),
        (1, "NEW"),
        (2, "NEW"),
        (2, "NEW"),
        (10**6, "BIG"),
    )
    assert publish([(LAWS, df)], database, "a", str(tmp_path)) == [("laws", 5, 0, 4, 1)]
    assert_rows(database.read("laws"), [(0, "OLD"), (2, "NEW")])
    rejected_df = spark.read.parquet(quarantine_path(str(tmp_path), "laws", "a"))
    duplicates = [
        (*row, "duplicate_key") for row in [(1, "OLD"), (1, "NEW"), (2, "NEW")]
    ]
    assert_rows(
        rejected_df.drop("target_table"),
        [*duplicates, (10**6, "BIG", "x_out_of_range")],
    )


def test_constraint_violation_on_insert_quarantines_only_failing_rows(
    spark, database, table, tmp_path
):
    database.execute("CREATE TABLE countries (iso VARCHAR(3) PRIMARY KEY)")
    database.execute("INSERT INTO countries VALUES ('AAA')")
    database.execute(
        "CREATE TABLE laws (iso VARCHAR(3) REFERENCES countries, n INT CHECK (n >= 0))"
    )
    valid_rows = [("AAA", n) for n in range(40)]
    df = table(
        "c string, x int", *valid_rows[:9], ("AAA", -1), *valid_rows[9:], ("BBB", 1)
    )
    assert publish([(LAWS, df)], database, "a", str(tmp_path)) == [
        ("laws", 42, 0, 2, 40)
    ]
    assert_rows(database.read("laws"), valid_rows)
    rejected_df = spark.read.parquet(quarantine_path(str(tmp_path), "laws", "a"))
    assert_rows(
        rejected_df, [("AAA", -1, "check", "laws"), ("BBB", 1, "foreign_key", "laws")]
    )


def test_refresh_is_incremental_and_idempotent(spark, tmp_path):
    def run_refresh(updates):
        records = [
            {"SpatialDim": "AAA", "TimeDim": 2020, "Dim3": s, "Value": v}
            for s, v in updates
        ]
        response = {
            "codigo": "MH_3",
            "status": 200,
            "body": json.dumps({"value": records}),
        }
        tables = {"indicator_rows": existing_rows, "api_responses": [response]}
        data_dir = made_up_tables.write(tmp_path / uuid.uuid4().hex, tables)
        changes_df = refresh_published_tables(spark, data_dir, str(tmp_path / "out"))
        return changes_df.select(
            "year", "mh_3_legislation_status", "rows_before", "rows_after"
        )

    base_row = {"codigo": "MH_3", "country": "AAA", "value": "Yes"}
    existing_rows = [
        base_row | {"year": y, "dim3": site}
        for y, site in [(2019, "a"), (2020, "a"), (2020, "b")]
    ]
    assert run_refresh([("a", "No")]).isEmpty()
    assert_rows(run_refresh([("b", "No")]), [(2020, 1, 1, 0), (2020, 0, 0, 1)])
    assert run_refresh([("b", "No")]).isEmpty()
    published_store = ParquetStore(spark, f"{tmp_path}/out/published/warehouse")
    assert_rows(
        published_store.read(targets.LEGISLATION.table),
        [("AAA", 2019, 1), ("AAA", 2020, 0)],
    )


@pytest.mark.usefixtures("tight_limits")
def test_refresh_pushes_down_code_filter_and_prunes_columns(
    spark, sample_dir, monkeypatch
):
    plans = []

    def record_plan(df):
        plans.append(get_physical_plan(df, "formatted"))
        return materialize(df)

    monkeypatch.setattr("wellatlas.jobs.refresh.materialize", record_plan)
    refresh_published_tables(spark, sample_dir)
    plan_nodes = "\n\n".join(plans).split("\n\n")
    scans = [node for node in plan_nodes if "indicator_rows.parquet" in node]
    assert scans
    for scan in scans:
        assert "In(codigo, [MH_3,MH_6,MH_7,MH_9,WHOSIS_000015])" in scan
        assert "value_type#" not in scan and "source#" not in scan


@pytest.mark.usefixtures("either_path")
def test_refresh_handles_nulls_duplicates_and_unpublished_codes(spark, tmp_path):
    def build_response(code, *observations):
        records = [
            {
                "SpatialDim": country,
                "TimeDim": 2020,
                "Value": value,
                "FactValueNumeric": 1,
            }
            for country, value in observations
        ]
        return {"codigo": code, "status": 200, "body": json.dumps({"value": records})}

    # These countries and values are synthetic test data.
    life_expectancy_code = "WHOSIS_000015"
    country_values = [
        ("AAA", "15"),
        ("AAA", "15"),
        ("BBB", "16"),
        ("WORLD", "17"),
        (None, "18"),
        ("", ""),
    ]
    existing_rows = [
        {"codigo": life_expectancy_code, "country": c, "year": 2020, "value": v}
        for c, v in country_values
    ]
    responses = [
        build_response(
            life_expectancy_code, ("AAA", "20"), ("BBB", None), (None, "21")
        ),
        build_response("MH_16", ("WORLD", "3")),
    ]
    tables = {"indicator_rows": existing_rows, "api_responses": responses}
    data_dir = made_up_tables.write(tmp_path / "in", tables)
    changes_df = refresh_published_tables(spark, data_dir, str(tmp_path))
    assert_rows(
        changes_df.select(
            "country", "life_expectancy_at_60", "rows_before", "rows_after"
        ),
        [("AAA", 15.0, 2, 0), ("AAA", 20.0, 0, 1), ("BBB", 16.0, 1, 0)],
    )
    revisions_df = ParquetStore(spark, f"{tmp_path}/published/warehouse").read(
        REVISIONS_TABLE
    )
    assert_rows(
        revisions_df.groupBy("codigo").count(),
        [(life_expectancy_code, 3), ("MH_16", 1)],
    )
    rejected_df = spark.read.parquet(
        f"{tmp_path}/published/quarantine/{targets.LIFE_EXPECTANCY.table}"
    )
    assert_rows(
        rejected_df.select("country", "reject_reason"),
        [("WORLD", "country_too_long")] * 2,
    )


def test_failed_commit_rolls_back_and_drops_staging_tables(database, results, tmp_path):
    database.execute("ALTER TABLE wellatlas_loads ADD CHECK (load_id != 'first')")
    database.execute(
        "CREATE TABLE staff (iso VARCHAR(3), figure DOUBLE CHECK (figure < 2))"
    )
    database.execute("CREATE TABLE laws (iso VARCHAR(3), figure DOUBLE)")
    with pytest.raises(Py4JJavaError):
        publish(results, database, "first", str(tmp_path))
    assert (database.count("staff"), database.count("laws")) == (0, 0)
    assert not database.is_committed("first")
    table_names_df = database.read(
        "(SELECT tablename FROM sys.systables WHERE tabletype = 'T') listed"
    )
    assert_rows(table_names_df, [("STAFF",), ("LAWS",), ("WELLATLAS_LOADS",)])


def test_task_retry_does_not_duplicate_rows(database, results, tmp_path, monkeypatch):
    original_write = jdbc_store.write_jdbc
    retry_row_counts = [1]

    def write_with_one_retry(df, *args):
        original_write(df, *args)
        if retry_row_counts:
            original_write(df.limit(retry_row_counts.pop()), *args)

    monkeypatch.setattr(jdbc_store, "write_jdbc", write_with_one_retry)
    database.create_tables({"staff": results[0][1].schema})
    publish(results[:1], database, "first", str(tmp_path))
    assert_rows(database.read("staff"), EXPECTED_STAFF_ROWS)


def test_loads_all_six_tables_into_database(spark, database, sample_dir, tmp_path):
    parquet_counts = loads.publish_tables(spark, sample_dir, str(tmp_path)).collect()
    parquet_store = ParquetStore(spark, f"{tmp_path}/warehouse")
    database.create_tables(
        {name: parquet_store.read(name).schema for name, *_ in parquet_counts}
    )
    jdbc_counts = loads.publish_tables(spark, sample_dir, store=database).collect()
    for parquet_row, jdbc_row in zip(parquet_counts, jdbc_counts, strict=True):
        finite_rows = [
            r
            for r in parquet_store.read(jdbc_row.target_table).collect()
            if not {INF, -INF} & set(r)
        ]
        assert (
            database.count(jdbc_row.target_table)
            == jdbc_row.written_rows
            == len(finite_rows)
        )
        assert jdbc_row[:3] == parquet_row[:3]


@pytest.mark.parametrize(
    "job",
    [loads.load_enriched_survey, loads.load_workforce, loads.load_life_expectancy],
)
def test_job_rerun_with_same_load_id_appends_nothing(spark, sample_dir, tmp_path, job):
    first_count, second_count = (
        job(spark, sample_dir, str(tmp_path), load_id="a").count() for _ in range(2)
    )
    assert first_count == second_count > 0


def test_required_columns_are_configurable(spark, odd_dir):
    loaded_df = loads.load_enriched_survey(
        spark, odd_dir, required=["mental_wellness_index"]
    )
    valid_condition = (
        "mental_wellness_index IS NOT NULL AND coalesce(length(remarks), 0) <= 1000"
    )
    with connect_duckdb(odd_dir) as conn:
        submissions = conn.sql(expand_subqueries("FROM {{scored_submissions}}"))
        assert loaded_df.count() == len(submissions.filter(valid_condition))


@pytest.mark.parametrize("tables", ["odd_dir", "empty_dir"])
def test_reload_recovers_from_interrupted_load(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = []
    with connect_duckdb(data_dir) as conn:
        for name in ("legislation_by_country_year", "life_expectancy_at_60"):
            rows = conn.sql(expand_subqueries("FROM {{" + name + "}}"))
            valid_count = len(
                rows.filter("length(country) <= 3 AND year BETWEEN 1900 AND 2100")
            )
            expected += [
                (n + 1, targets.TARGETS_BY_RESULT[name].table, n * valid_count)
                for n in range(3)
            ]
    assert_rows(loads.reload_after_stop(spark, data_dir), expected)
