"""Tests for reading and writing CSV. Inputs are synthetic, and many are deliberately malformed."""

import csv
import io
from random import Random

import pytest
from pyspark.sql.types import StructType

from tests.support import assert_rows, read_csv_rows, parse_csv_reference, collect_rows
from wellatlas.cli import main
from wellatlas.sinks.files import write_csv, write_sorted_csv
from wellatlas.sources import csv_files, csv_records
from wellatlas.sources.csv_lines import read_records

SPECIAL_TOKENS = [*"a,\"\\\n\r \t#\0\x1a'é🙂\ufeff\uffff\u2028", "\r\n", "None", "NaN"]


def make_edge_case_rows(num_rows: int) -> list[tuple]:
    rng = Random(0)

    def random_field() -> str | None:
        return rng.choice(
            [None, *["".join(rng.choices(SPECIAL_TOKENS, k=rng.randrange(5)))] * 5]
        )

    return [(random_field(), random_field(), random_field()) for _ in range(num_rows)]


@pytest.fixture
def foreign_csv(tmp_path):
    path = tmp_path / "survey.csv"
    header = "id,answer,hours"
    lines = [header, "1,None,NA", '2,"x ""q"", y",4.5', header, "3", "4,a,1,b"]
    path.write_bytes("\r\n".join(lines).encode("utf-8-sig"))
    return str(path)


@pytest.mark.parametrize("multi_line", [True, False])
def test_read_csv_na_converts_null_markers_and_infers_types(
    spark, foreign_csv, multi_line
):
    df = csv_files.read_csv_na(spark, foreign_csv, multi_line=multi_line).rows
    assert df.dtypes == [("id", "bigint"), ("answer", "string"), ("hours", "double")]
    assert_rows(df, [(1, None, None), (2, 'x "q", y', 4.5), (3, None, None)])


def test_read_csv_na_accepts_custom_schema_and_null_markers(spark, foreign_csv):
    df, _, _ = csv_files.read_csv_na(
        spark, foreign_csv, StructType.fromDDL("HOURS int"), ["3"]
    )
    assert_rows(df, [(1, "None", None), (2, 'x "q", y', None), (None, None, None)])


def test_read_csv_verbatim_preserves_literal_none_and_empty_strings(spark, foreign_csv):
    df, rejected_df, counts = csv_files.read_csv_verbatim(spark, foreign_csv)
    assert_rows(df, [(1, "None", None), (2, 'x "q", y', 4.5), (3, "", None)])
    assert_rows(rejected_df.drop("file"), [("4,a,1,b", "too_many_fields")])
    assert counts == {"accepted": 3, "skipped": 1, "rejected": 1}


@pytest.mark.parametrize("multi_line", [True, False])
def test_every_record_is_counted_as_accepted_skipped_or_rejected(
    spark, tmp_path, caplog, multi_line
):
    lines = [
        "id,a,b",
        '1,"cut off',
        "2,x,y",
        "",
        '3,"whole",y',
        "4,a,1,,lost",
        "id,is,data",
        "ID,A,B",
    ]
    (tmp_path / "in.csv").write_text("\n".join(lines))
    accepted_df, rejected_df, counts = csv_files.read_csv_na(
        spark, str(tmp_path), multi_line=multi_line
    )
    assert_rows(
        accepted_df, [("2", "x", "y"), ("3", "whole", "y"), ("id", "is", "data")]
    )
    assert_rows(
        rejected_df.drop("file"),
        [(lines[1], "broken_quoting"), (lines[5], "too_many_fields")],
    )
    assert (
        counts == {"accepted": 3, "skipped": 2, "rejected": 2}
        and "2 records" in caplog.text
    )


def test_parsing_across_input_splits_matches_sequential_parser(spark, tmp_path):
    rng = Random(1)
    fragments = [
        "a",
        "b",
        ",",
        ",",
        '"',
        ',"',
        '",',
        '""',
        "\n",
        "\n",
        '"\n',
        "\r\n",
        "\r",
        "é",
    ]
    texts = ["".join(rng.choices(fragments, k=6000)) for _ in range(2)]
    texts.append('"' + "long field\n" * 500 + '",x\n"never closed\n' + "plain\n" * 500)
    for i, text in enumerate(texts):
        (tmp_path / f"{i}.csv").write_bytes(text.encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1500")
    try:
        records_df = read_records(spark, str(tmp_path)).orderBy("file", "place")
        actual = collect_rows(records_df.select("raw_text", "fields"))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert actual == [record for text in texts for record in parse_csv_reference(text)]


def test_ingest_resolves_columns_from_each_file_header(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text('AGE,Team.Name\n4.0,"two\nlines"\n1,2,3\n')
    (tmp_path / "in" / "b.csv").write_text("team.name,Region,age\nNone,Asia,x\n")
    main(["ingest", str(tmp_path / "in"), "--output-dir", str(tmp_path / "out")])
    header, *rows = read_csv_rows(tmp_path / "out" / "ingested_survey")
    assert header == ["AGE", "Team.Name", "Region"]
    assert sorted(rows) == [["", "None", "Asia"], ["4", "two\nlines", ""]]
    (rejected_row,) = spark.read.parquet(
        f"{tmp_path}/out/quarantine/survey_files"
    ).collect()
    assert rejected_row.file.endswith("a.csv") and rejected_row[1:] == (
        "1,2,3",
        "too_many_fields",
    )


@pytest.mark.parametrize("header", ['a,"b', "a,A"])
def test_invalid_header_raises(spark, tmp_path, header):
    (tmp_path / "in.csv").write_text(f"{header}\n1,2\n")
    with pytest.raises(ValueError, match="header of"):
        csv_files.read_csv_fields(spark, str(tmp_path), multi_line=False)


def test_round_trip_preserves_special_characters(spark, table, tmp_path):
    rows = make_edge_case_rows(3000)
    df = table("a string, b string, c string", *rows)
    write_csv(df.limit(5), str(tmp_path / "out"))
    write_csv(df, str(tmp_path / "out"))
    round_trip_df = csv_files.read_csv_output(
        spark, str(tmp_path / "out"), df.schema, keep_empty_text=True
    )
    assert_rows(round_trip_df, rows)
    stdlib_rows = read_csv_rows(tmp_path / "out")
    assert sorted(stdlib_rows[1:]) == sorted(
        [text or "" for text in row] for row in rows
    )


def test_split_fields_parses_stdlib_csv_writer_output(table):
    rows = [tuple(text or None for text in row) for row in make_edge_case_rows(3000)]
    records = []
    for record_no, row in enumerate(rows):
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=csv.QUOTE_ALL if record_no % 3 else csv.QUOTE_MINIMAL
        ).writerow(row)
        records.append((record_no, buffer.getvalue().removesuffix("\r\n")))
    schema = StructType.fromDDL("first string, second string, third string")
    export_df = table("record_no int, csv_text string", *records)
    well_formed_df = csv_records.well_formed_records(export_df, schema)
    assert_rows(
        csv_records.split_fields(well_formed_df, schema),
        [(n, *row) for n, row in enumerate(rows)],
    )


def test_records_are_parsed_skipped_or_rejected(table):
    large_record = '1,"' + 'word ""quoted"", ' * 100_000 + '"'
    texts = [
        "1,x",
        "1",
        large_record,
        "",
        "id,text",
        '"id"',
        "1,x,",
        '1,"cut',
        '1,a"b',
        '"a"b',
        large_record[:-1],
    ]
    records_df = table("record_no int, csv_text string", *enumerate(texts))
    schema = StructType.fromDDL("id int, text string")
    parsed_df = csv_records.split_fields(
        csv_records.well_formed_records(records_df, schema), schema
    )
    assert_rows(
        parsed_df.selectExpr("record_no", "length(text)"),
        [(0, 1), (1, None), (2, 1_500_000)],
    )
    assert_rows(
        csv_records.malformed_records(records_df, schema).select("record_no", "reason"),
        [
            (6, "too_many_fields"),
            *((record_no, "broken_quoting") for record_no in (7, 8, 9, 10)),
        ],
    )


def test_write_sorted_csv_orders_rows_across_part_files(spark, tmp_path):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_sorted_csv(spark.range(500).repartition(4), str(tmp_path / "out"), ["id"])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(list((tmp_path / "out").glob("*.csv"))) > 1
    assert read_csv_rows(tmp_path / "out") == [["id"], *([str(n)] for n in range(500))]


def test_write_csv_writes_header_for_empty_dataframe(table, tmp_path):
    write_csv(table("a int, b string"), str(tmp_path / "out"))
    assert read_csv_rows(tmp_path / "out") == [["a", "b"]]


def test_write_csv_does_not_overwrite_directory_with_unrelated_files(table, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        write_csv(table("a int", (1,)), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_union_extracts_tolerates_missing_files_and_columns(
    spark, table, tmp_path, caplog
):
    write_csv(table("a string, b int", (" x\n", 1), (" x\n", 1)), f"{tmp_path}/whole")
    write_csv(table("other string, b int", ("ignored", 2)), f"{tmp_path}/narrow")
    write_csv(table("a string, b int"), f"{tmp_path}/empty")
    paths = [f"{tmp_path}/{name}" for name in ("absent", "narrow", "whole", "empty")]
    combined_df = csv_files.union_extracts(
        spark, paths, StructType.fromDDL("a string, b int")
    )
    assert_rows(combined_df, [(" x\n", 1), (" x\n", 1), (None, 2)])
    assert paths[0] in caplog.text
