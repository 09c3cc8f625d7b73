"""Tests for column selection, filtering, unions and row validation."""

from tests.made_up_tables import INF, NAN
from tests.support import assert_rows, collect_rows
from wellatlas.operators import cleaning
from wellatlas.operators.validation import Rule, prepare_for_load, split_rejects


def test_column_selection_and_renaming(table):
    df = table("`a.b` int, text string, `per 100k` double", (1, "x", 2.0))
    assert cleaning.select_existing(df, ["text", "absent", "a.b"]).columns == [
        "text",
        "a.b",
    ]
    assert cleaning.select_numeric(df).columns == ["a.b", "per 100k"]
    renamed_df = cleaning.rename_columns(
        df, {"a.b": "text", "text": "a.b", "absent": "x"}
    )
    assert renamed_df.columns == ["text", "a.b", "per 100k"]


def test_drop_missing_drops_null_and_nan_but_keeps_empty_strings(table):
    df = table(
        "id int, a string, b double", (1, "", 1.0), (2, None, NAN), (3, "x", None)
    )
    assert_rows(cleaning.drop_missing(df, ["a", "b"]).select("id"), [(1,)])
    assert_rows(cleaning.drop_all_missing(df, ["a", "b"]).select("id"), [(1,), (3,)])
    assert cleaning.drop_missing(df, []).count() == 3


def test_codes_and_null_markers_require_exact_match(table):
    df = table("code string", ("NA",), ("na",), ("NA ",), (None,))
    assert_rows(cleaning.filter_codes(df, "code", ["NA"]), [("NA",)])
    assert_rows(
        cleaning.markers_to_null(df, ["NA"]), [(None,), ("na",), ("NA ",), (None,)]
    )
    assert_rows(cleaning.markers_to_null(df, []), collect_rows(df))


def test_union_all_resolves_columns_by_name_and_keeps_duplicates(table):
    wide_df = table("a int, b string", (1, "x"))
    narrow_df = table("b string", ("y",))
    assert_rows(
        cleaning.union_all([wide_df, narrow_df, wide_df]),
        [(1, "x"), (1, "x"), (None, "y")],
    )


def test_preview_and_sort_report_order_rows(table):
    df = table("n int", (2,), (3,), (1,)).repartition(3)
    assert collect_rows(cleaning.preview(df, 2, ["n"])) == [(1,), (2,)]
    assert collect_rows(cleaning.sort_report(df, ["n"], descending=True)) == [
        (3,),
        (2,),
        (1,),
    ]


def test_every_row_is_accepted_or_rejected_with_all_reasons(table):
    df = table("n int", (1,), (-2,), (-2,), (-3,), (None,))
    rules = [Rule("negative", "n < 0"), Rule("even", "n % 2 = 0")]
    accepted_df, rejected_df = split_rejects(df, rules)
    assert_rows(accepted_df, [(1,), (None,)])
    assert_rows(rejected_df, [(-2, ["negative", "even"])] * 2 + [(-3, ["negative"])])
    assert [split_df.count() for split_df in split_rejects(df, [])] == [5, 0]


def test_prepare_for_load_casts_rounds_and_drops_invalid_rows(table):
    df = table(
        "a string, b double", ("1.00005", INF), ("inf", NAN), ("Yes", 1.0), (None, 2.0)
    )
    assert_rows(prepare_for_load(df, ["a"]), [(1.00005, None)])
    prepared_df = prepare_for_load(df, ["a"], decimals=4, drop_infinite=False)
    assert_rows(prepared_df, [(1.0, INF), (INF, None)])
    assert prepare_for_load(df, []).count() == 4
