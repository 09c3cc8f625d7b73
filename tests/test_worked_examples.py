"""Test jobs on small synthetic inputs against hand-computed results for each rule's edge cases."""

import json
from datetime import timedelta
from math import sqrt

import pytest

from tests import made_up_tables
from tests.made_up_tables import BASE_TIMESTAMP
from tests.support import assert_rows
from wellatlas.catalog import all_jobs
from wellatlas.vocabulary import LIFE_EXPECTANCY, RATING_COLUMNS

# AAA and BBB map to Europe, CCC to Asia and NAM to Africa. LOS is listed, but has no continent.
LOOKUP_TABLES = {
    "country_codes": made_up_tables.COUNTRIES,
    "country_continents": made_up_tables.CONTINENTS,
}


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job by name on the given input tables."""
    return lambda job_name, **tables: all_jobs()[job_name](
        spark, made_up_tables.write(tmp_path, LOOKUP_TABLES | tables)
    )


def make_indicator_rows(code, country, year, *values, **fields):
    return [
        {"codigo": code, "country": country, "year": year, "value": v} | fields
        for v in values
    ]


def make_survey_rows(ratings, num_rows=1, **fields):
    return [dict(zip(RATING_COLUMNS, ratings)) | fields] * num_rows


def make_api_response(response_id, code, *records, status=200):
    body = json.dumps({"value": records})
    return {"response_id": response_id, "codigo": code, "status": status, "body": body}


def test_status_report_counts_outcomes_and_records(run):
    responses = [
        make_api_response(
            1, "MH_6", {"Value": ""}, {"FactValueNumeric": 1}, {"Value": None}, 7
        ),
        make_api_response(2, "MH_6"),
        make_api_response(3, "MH_6", {"Value": "1"}, status=206),
        make_api_response(4, "MH_6", status=None),
        make_api_response(5, "MH_6") | {"body": '{"value": ['},
        make_api_response(6, "mh_6", {"Value": "1"}),
    ]
    report_df = run("extract_status_report", api_responses=responses)
    assert_rows(report_df.filter("responses > 0"), [("MH_6", 5, 2, 2, 1, 3, 2)])
    assert_rows(report_df.filter("responses = 0").drop("codigo"), [(0,) * 6] * 7)


def test_revision_replaces_all_rows_with_matching_key(run):
    existing = make_indicator_rows(
        "MH_6", "AAA", 2020, "10", "10", "40"
    ) + make_indicator_rows("MH_6", "BBB", 2020, "20")
    existing += make_indicator_rows(
        "MH_3", "AAA", 2020, "1", "No"
    ) + make_indicator_rows("MH_6", "WORLD", 2020, "99")
    revisions = [
        ("AAA", 2020, "7"),
        ("AAA", 2020, "1"),
        ("AAA", 2021, "3"),
        ("CCC", 2020, "?"),
    ]
    records = [dict(zip(("SpatialDim", "TimeDim", "Value"), row)) for row in revisions]
    impact_df = run(
        "revision_impact",
        indicator_rows=existing,
        api_responses=[make_api_response(1, "MH_6", *records)],
    )
    expected = [("Europe", "MH_6", 1, 1, 20.0, 8.0), ("Europe", "MH_3", 0, 0, 0.5, 0.5)]
    assert_rows(impact_df, [*expected, ("Asia", "MH_6", 0, 1, None, None)])


def test_region_without_data_has_zero_coverage(run):
    rows = make_indicator_rows("MH_7", "AAA", 2020, "1", "2") + make_indicator_rows(
        "MH_7", "CCC", 2020, "No data"
    )
    rows += make_indicator_rows("MH_3", "NAM", 2021, "0") + make_indicator_rows(
        "MH_7", "WORLD", 1999, "1"
    )
    nurses = [("Europe", "MH_7", 2020, 1, 2, 0.5), ("Asia", "MH_7", 2020, 0, 1, 0.0)]
    legislation = [
        ("Europe", "MH_3", 2021, 0, 2, 0.0),
        ("Asia", "MH_3", 2021, 0, 1, 0.0),
    ]
    africa = [("Africa", "MH_7", 2020, 0, 1, 0.0), ("Africa", "MH_3", 2021, 1, 1, 1.0)]
    assert_rows(
        run("reporting_coverage", indicator_rows=rows), nurses + legislation + africa
    )


def test_south_america_has_zero_nurse_coverage_in_sample_data(spark, sample_dir):
    coverage_df = all_jobs()["reporting_coverage"](spark, sample_dir)
    nurses_df = coverage_df.filter("region = 'South America' AND codigo = 'MH_7'")
    assert_rows(nurses_df.select("coverage").distinct(), [(0.0,)])


def test_balanced_means_parse_binary_flags_and_intervals(run):
    rows = make_indicator_rows(
        "MH_1", "AAA", 2020, "Yes", "1", "0"
    ) + make_indicator_rows("MH_1", "BBB", 2020, " no", "?")
    rows += make_indicator_rows(LIFE_EXPECTANCY, "CCC", 2020, "17 [16-18]", "19")
    expected = [
        ("Europe", "MH_1", 2, 0.5, 1 / 3, 0.75),
        ("Asia", LIFE_EXPECTANCY, 1, 18.0, 18.0, 1.0),
    ]
    assert_rows(run("country_balanced_means", indicator_rows=rows), expected)


def test_suggests_repairs_for_unmapped_country_codes(run):
    codes = ["AAA", "aaa ", "aaa ", "CCC-000017", "WORLD", "LOS", None]
    rows = [
        row for code in codes for row in make_indicator_rows("MH_6", code, 2020, "1")
    ]
    expected = [
        ("aaa ", 2, "AAA", "Europe", "spelling"),
        ("CCC-000017", 1, "CCC", "Asia", "district"),
    ]
    expected += [(code, 1, None, None, None) for code in ("WORLD", "LOS")]
    assert_rows(run("country_code_repairs", indicator_rows=rows), expected)


def test_mapping_coverage_lists_ten_codes_in_code_point_order(run):
    codes = ["AAA", "CCC", None, "a", "a", *"JIHGFEDCBA"]
    rows = [
        row for code in codes for row in make_indicator_rows("MH_6", code, 2020, None)
    ]
    result_df = run(
        "mapping_coverage",
        indicator_rows=rows + make_indicator_rows("MH_7", "NAM", None, "1"),
    )
    unmapped = ("MH_6", 15, 13, 11, "A,B,C,D,E,F,G,H,I,J", "Asia,Europe")
    assert_rows(result_df, [unmapped, ("MH_7", 1, 0, 0, "", "Africa")])


def test_value_audit_assigns_first_matching_category(run):
    values = [None, ".5", " 2E-1\t", "-Infinity", "\xa0YES", "12,5", " 1 [0-2]", "1d"]
    rows = make_indicator_rows(
        "MH_6", None, None, *values, "NaN", "NaN", "<1", "<1", ""
    )
    result_df = run(
        "indicator_value_audit",
        indicator_rows=rows + make_indicator_rows("MH_7", None, None, "15."),
    )
    assert_rows(
        result_df,
        [("MH_6", 13, 1, 2, 1, 1, 3, 5, "<1"), ("MH_7", 1, 0, 1, 0, 0, 0, 0, None)],
    )


def test_conflicts_require_two_distinct_raw_values(run):
    rows = make_indicator_rows(
        "MH_6", None, None, "4", "4.0", "4", None
    ) + make_indicator_rows("MH_3", "A", 1, "yes", "Yes")
    rows += make_indicator_rows("MH_6", "A", 1, "4", "4", None) + make_indicator_rows(
        "MH_6", "A", 1, "5", sex="F"
    )
    result_df = run("indicator_conflicts", indicator_rows=rows).drop(
        "sex", "dim2", "dim3"
    )
    assert_rows(
        result_df,
        [("MH_6", None, None, 4, 2, "4", "4.0"), ("MH_3", "A", 1, 2, 2, "Yes", "yes")],
    )


@pytest.mark.usefixtures("tight_limits")
def test_conflicts_in_large_table_count_duplicates_nulls_and_empty_strings(run):
    rows = make_indicator_rows(
        "MH_6", None, None, *["4", "", None] * 40
    ) + make_indicator_rows("MH_6", "", None, "4", "4")
    rows += make_indicator_rows("MH_7", "A", 1, None, None)
    result_df = run("indicator_conflicts", indicator_rows=rows).drop(
        "sex", "dim2", "dim3"
    )
    assert_rows(result_df, [("MH_6", None, None, 120, 2, "", "4")])


def test_value_on_iqr_bound_is_not_an_outlier(run):
    inliers = ["10", "10", "10", "11", "12", "12", "12"]
    rows = make_indicator_rows("MH_6", "ON", 2020, "4", *inliers, "18.0000005")
    rows += make_indicator_rows(
        "MH_6", "OFF", 2020, "3.999998", *inliers, "18.000002", "inf"
    )
    rows += make_indicator_rows("MH_7", "OFF", None, "1", "2", "3", "4", "5", "100")
    outliers = [
        ("MH_6", "OFF", 2020, None, value, 10.0, 12.0)
        for value in (3.999998, 18.000002)
    ]
    interpolated = ("MH_7", "OFF", None, None, 100.0, 2.25, 4.75)
    assert_rows(
        run("indicator_outliers", indicator_rows=rows), [*outliers, interpolated]
    )


def test_panel_accepts_only_yes_and_no_for_legislation(run):
    rows = make_indicator_rows(
        "MH_6", "AAA", 2020, "1", "2", "inf"
    ) + make_indicator_rows("MH_3", "AAA", 2020, "No", "yes")
    rows += make_indicator_rows(
        LIFE_EXPECTANCY, "AAA", 2020, "20 [1-2]", "21"
    ) + make_indicator_rows("MH_3", "LOS", 2020, "1")
    rows += make_indicator_rows("MH_3", "CCC", 2020, "No", "1") + make_indicator_rows(
        "MH_16", "BBB", 2020, "1"
    )
    expected = [
        ("AAA", 2020, "Europe", 1.5, None, None, 1, 20.5),
        ("LOS", 2020, "Desconhecida", None, None, None, None, None),
        ("CCC", 2020, "Asia", None, None, None, 0, None),
    ]
    assert_rows(run("country_year_panel", indicator_rows=rows), expected)


def test_staffing_ranks_tie_after_rounding(run):
    rows = make_indicator_rows("MH_6", "AAA", 2020, "2.00005") + make_indicator_rows(
        "MH_6", "BBB", 2019, "1", "3"
    )
    rows += make_indicator_rows("MH_6", "BBB", 2021, "No data") + make_indicator_rows(
        "MH_6", "BBB", 2018, "9"
    )
    rows += make_indicator_rows("MH_7", "AAA", 2020, "1") + make_indicator_rows(
        "MH_7", "BBB", 2020, "5"
    )
    expected = [("MH_6", "AAA", 2020, 2.0, 1), ("MH_6", "BBB", 2019, 2.0, 1)]
    expected += [("MH_7", "AAA", 2020, 1.0, 2), ("MH_7", "BBB", 2020, 5.0, 1)]
    assert_rows(
        run("latest_staffing_ranks", indicator_rows=rows).drop("region"), expected
    )


def test_staffing_by_legislation_weights_country_years_equally(run):
    rows = make_indicator_rows("MH_3", "AAA", 2020, "No", "Yes") + make_indicator_rows(
        "MH_6", "AAA", 2020, "1", "1", "4"
    )
    rows += make_indicator_rows("MH_3", "BBB", 2020, "Yes") + make_indicator_rows(
        "MH_6", "BBB", 2020, "8"
    )
    rows += make_indicator_rows("MH_3", "BBB", 2019, "No") + make_indicator_rows(
        "MH_6", "BBB", 2019, "3"
    )
    rows += make_indicator_rows("MH_3", "BBB", 2021, "1") + make_indicator_rows(
        "MH_6", "BBB", 2021, "99"
    )
    expected = [("Europe", "MH_6", 1, 2, 5.0), ("Europe", "MH_6", 0, 1, 3.0)]
    assert_rows(run("staffing_by_legislation", indicator_rows=rows), expected)


def test_changes_skip_years_without_numeric_values(run):
    rows = make_indicator_rows("MH_16", "X", 2010, "1", "2") + make_indicator_rows(
        "MH_16", "X", 2012, "No data"
    )
    rows += make_indicator_rows("MH_16", "X", 2014, "3.50015")
    expected = [(2010, 1.5, None, None, None), (2014, 3.5002, 2010, 1.5, 0.50005)]
    assert_rows(
        run("indicator_changes", indicator_rows=rows).drop("codigo", "country"),
        expected,
    )


def test_interpolates_gaps_of_at_most_five_years(run):
    reported = {2000: 0.0, 2006: 12.0, 2013: 5.0, 2014: 6.0}
    rows = [
        row
        for year, x in reported.items()
        for row in make_indicator_rows("MH_9", "X", year, str(x))
    ]
    expected = [(year, x, False) for year, x in reported.items()]
    expected += [(2000 + offset, 2.0 * offset, True) for offset in range(1, 6)]
    assert_rows(
        run("fill_workforce_gaps", indicator_rows=rows).drop("codigo", "country"),
        expected,
    )


def test_missing_years_do_not_split_legislation_periods(run):
    values_by_year = {
        2000: ["No"],
        2001: ["1"],
        2005: ["no"],
        2006: ["No", "Yes"],
        2009: ["No", "No"],
    }
    rows = [
        row
        for year, values in values_by_year.items()
        for row in make_indicator_rows("MH_3", "X", year, *values)
    ]
    expected = [(1, 0, 2000, 2005, 2), (2, 1, 2006, 2006, 1), (3, 0, 2009, 2009, 1)]
    assert_rows(
        run("legislation_spells", indicator_rows=rows).drop("country"), expected
    )


def test_sex_gap_requires_exact_codes_for_both_sexes(run):
    observations = [
        (1, "F", "20 [1-2]"),
        (1, "F", "21.0001"),
        (1, "M", "18"),
        (2, "M", "17"),
        (2, "f", "19"),
    ]
    rows = [
        row
        for y, sex, v in observations
        for row in make_indicator_rows(LIFE_EXPECTANCY, "X", y, v, sex=sex)
    ]
    rows += make_indicator_rows(LIFE_EXPECTANCY, "X", 3, "-3", sex="F")
    expected = [("X", 1, 20.5, 18.0, 2.5), ("X", 2, None, 17.0, None)]
    assert_rows(run("life_expectancy_sex_gap", indicator_rows=rows), expected)


def test_forecast_requires_three_years_in_valid_range(run):
    observations = [
        (2098, "F", "9"),
        (2098, "F", "11"),
        (2099, "F", "10"),
        (2100, "F", "13"),
        (2101, "F", "0"),
    ]
    observations += [(1899, "M", "1"), (1900, "M", "1"), (1901, "M", "1")]
    rows = [
        row
        for y, sex, v in observations
        for row in make_indicator_rows(LIFE_EXPECTANCY, "X", y, v, sex=sex)
    ]
    assert_rows(
        run("life_expectancy_forecast", indicator_rows=rows),
        [("X", "F", 3, 2100, 12.5, 20.0)],
    )


def test_equal_wellness_scores_have_same_rank(run):
    ratings = [(1, 5, 1), (3, 3, 3), (5, 3, 1), (5, 1, 5), (5, None, 5)]
    rows = [
        make_survey_rows(r, respondent_id=i, industry="")[0]
        for i, r in enumerate(ratings)
    ]
    expected = [
        (0, 2 / 15, 4, 1, 0.25),
        (1, 8 / 15, 4, 2, 0.75),
        (2, 8 / 15, 4, 2, 0.75),
    ]
    ranks_df = run(
        "wellness_rank_in_industry", survey_responses=rows + make_survey_rows((1, 1, 1))
    )
    assert_rows(ranks_df.drop("industry"), [*expected, (3, 14 / 15, 4, 4, 1.0)])


def test_industry_ranking_requires_ten_rows_and_breaks_ties_by_size(run):
    groups = [
        ("tiny", 1, 9),
        ("low", 2, 10),
        ("b", 3, 10),
        ("Z", 3, 10),
        ("large", 3, 11),
    ]
    groups += [("fifth", 4, 10), ("sixth", 5, 10)]
    rows = [
        row
        for i, b, n in groups
        for row in make_survey_rows((b, 5, 1), n, industry=i, region="Asia")
    ]
    expected = [(1, "low", 10, 0.2), (2, "large", 11, 0.2667), (3, "Z", 10, 0.2667)]
    expected += [(4, "b", 10, 0.2667), (5, "fifth", 10, 0.3333)]
    assert_rows(
        run("lowest_wellness_industries", survey_responses=rows).drop("region"),
        expected,
    )


def test_cube_subtotals_are_weighted_by_row_not_group(run):
    def make_rows(ratings, num_rows, industry, condition):
        dimensions = {"region": "Asia", "industry": industry, "work_location": ""}
        return make_survey_rows(
            ratings, num_rows, **dimensions, mental_health_condition=condition
        )

    survey = make_rows((1, 4, 1), 2, "IT", "Anxiety") + make_rows(
        (5, 3, 5), 1, "Law", "None"
    )
    survey += make_rows((None, 1, 1), 1, "Law", "none") + make_rows(
        (1, 1, 1), 1, None, "None"
    )
    metrics = {"IT": (2, 0.2, 1.0), "Law": (2, 0.8, 0.0), None: (4, 0.4, 2 / 3)}
    expected = [
        (r, i, w, *metrics[i])
        for r in ("Asia", None)
        for i in metrics
        for w in ("", None)
    ]
    assert_rows(run("wellness_cube", survey_responses=survey), expected)


def test_staffing_correlation_is_computed_at_respondent_level(run):
    scores = [("Europe", 1), ("Europe", 3), ("Asia", 5), ("Oceania", 2)]
    survey = [
        row
        for region, b in scores
        for row in make_survey_rows((b, 5, 1), region=region)
    ]
    rows = (
        make_indicator_rows("MH_6", "AAA", 1, "0")
        + make_indicator_rows("MH_6", "BBB", 1, "2")
        + make_indicator_rows("MH_6", "CCC", 1, "4")
    )
    rows += make_indicator_rows("MH_7", "AAA", 1, "1")
    result_df = run(
        "wellness_staffing_correlation", survey_responses=survey, indicator_rows=rows
    )
    missing_indicators = [(code, 0, 0, None) for code in ("MH_9", "MH_16", "MH_19")]
    assert_rows(
        result_df,
        [("MH_6", 3, 2, sqrt(3) / 2), ("MH_7", 2, 1, None), *missing_indicators],
    )


def test_chi_square_includes_empty_cells(run):
    cells = [
        ("Asia", "None", 2),
        ("", "None", 1),
        ("", "Anxiety", 1),
        (None, "Anxiety", 5),
    ]
    survey = [
        row
        for r, c, n in cells
        for row in make_survey_rows(
            (), n, region=r, industry="IT", mental_health_condition=c
        )
    ]
    result_df = run("condition_associations", survey_responses=survey)
    assert result_df.count() == 7
    expected = [("region", 4, 1, 4 / 3, sqrt(1 / 3)), ("industry", 9, None, None, None)]
    assert_rows(result_df.filter("n > 0"), expected)


def test_spelling_variants_map_to_most_frequent_spelling(run):
    survey = [
        {"industry": name}
        for name in ["it", "it", "IT", " it\n", "Law", "law", "Arts", None]
    ]
    expected = [("IT", 1, "it"), (" it\n", 1, "it"), ("law", 1, "Law")]
    assert_rows(
        run("stray_spellings", survey_responses=survey).drop("column_name"), expected
    )


def test_drift_is_total_variation_distance(run):
    existing = [
        {"work_location": location} for location in ["Remote", "Remote", "Onsite", None]
    ]
    locations = ["Remote", "", "Moon", "Moon"]
    export = [
        {"record_no": n, "csv_text": f"1,,,,{location}"}
        for n, location in enumerate(locations)
    ]
    drift_df = run("export_drift", survey_responses=existing, survey_export=export)
    assert_rows(drift_df.filter("distance > 0"), [("work_location", 0.5, 1, 2)])


def test_null_or_infinite_mean_blocks_region_load(run):
    codes = ["MH_1", "MH_6", "MH_7", "MH_9", "MH_16", LIFE_EXPECTANCY]
    rows = [
        row for code in codes for row in make_indicator_rows(code, "AAA", 2020, "1")
    ]
    rows += make_indicator_rows("MH_3", "AAA", 2020, "Yes") + make_indicator_rows(
        "MH_19", "BBB", 2020, "1", "inf"
    )
    survey = make_survey_rows((3, 3, 3), 2, region="Europe") + make_survey_rows(
        (None, 3, 3), region="Europe"
    )
    blocked_counts = {
        "mh_3_avg": 3,
        "mh_19_avg": 3,
        "work_life_balance_norm": 1,
        "mental_wellness_index": 1,
    }
    result_df = run("load_blockers", survey_responses=survey, indicator_rows=rows)
    assert_rows(result_df, [("Europe", 3, *entry) for entry in blocked_counts.items()])


def test_reliability_with_two_correlated_items_and_one_constant_item(run):
    survey = (
        make_survey_rows((1, 4, 3), region="Asia")
        + make_survey_rows((3, 2, 3))
        + make_survey_rows((1, None, 1))
    )
    overall = [("balance", 0.0, 1.0), ("isolation", 0.0, 1.0), ("support", 1.0, None)]
    expected = [(None, item, 2, 0.75, *metrics) for item, *metrics in overall]
    expected += [("Asia", item, 1, None, None, None) for item, *_ in overall]
    assert_rows(run("wellness_index_reliability", survey_responses=survey), expected)


def test_transitions_deduplicate_by_respondent_and_timestamp(run):
    submissions = [
        (1, 0, 1, "None"),
        (1, 12, 4, "Burnout"),
        (1, 12, 4, "Anxiety"),
        (1, 12, 3, ""),
    ]
    submissions += [
        (1, 48, None, "None"),
        (1, 72, 1, "Anxiety"),
        (2, 0, 1, "None"),
        (2, 24, 1, "Nenhuma"),
    ]
    survey = [
        {
            "respondent_id": respondent_id,
            "submitted_at": BASE_TIMESTAMP + timedelta(hours=hours),
        }
        | make_survey_rows((balance, 1, 1), mental_health_condition=condition)[0]
        for respondent_id, hours, balance, condition in submissions
    ]
    expected = [
        ("Nenhuma", "Anxiety", 2, 1, 2 / 3, 0.75, 0.2),
        ("Nenhuma", "Nenhuma", 1, 1, 1 / 3, 1.0, 0.0),
    ]
    result_df = run("condition_transitions", survey_responses=survey * 2)
    assert_rows(result_df, [*expected, ("Anxiety", "Nenhuma", 1, 1, 1.0, 1.5, None)])


def test_microdata_release_requires_five_respondents_per_group(run):
    respondents = (
        [("IT", -1)] * 5 + [("Law", 30)] * 4 + [("Arts", 39)] + [("Arts", 40)] * 4
    )
    survey = [
        {"respondent_id": i, "industry": industry, "age": age}
        for i, (industry, age) in enumerate(respondents)
    ]
    released_df = run("release_survey_microdata", survey_responses=survey * 2)
    expected = [("IT", "-10", None, None, 0), ("*", "30", None, None, 1)] * 10
    assert_rows(released_df.select(released_df.columns[:5]), expected)
