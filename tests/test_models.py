"""Test models and estimates against brute-force reference implementations and holdout data."""

import json

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from tests.support import assert_rows, connect_duckdb, read_csv_rows, collect_rows
from wellatlas.jobs import indicators, models, profiles
from wellatlas.operators.clustering import k_means
from wellatlas.operators.effects import adjusted_period_means
from wellatlas.operators.sampling import stratified_sample
from wellatlas.operators.statistics import correlation_matrix, least_squares
from wellatlas.plans import models as plans
from wellatlas.sources.tables import read_survey
from wellatlas.sql_text import expand_subqueries
from wellatlas.vocabulary import (
    CAPACITY_CODES,
    RATING_COLUMNS,
    REGIONS,
    STAFFING_CODES,
    WORK_LOCATIONS,
)

KNOWN_CATEGORIES_FILTER = f"region IN {REGIONS} AND work_location IN {WORK_LOCATIONS}"


@pytest.fixture(params=["larger_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query(data_dir: str, sql: str) -> pd.DataFrame:
    with connect_duckdb(data_dir) as conn:
        return conn.sql(expand_subqueries(sql)).df()


def to_tuples(df: pd.DataFrame) -> list[tuple]:
    return list(df.reset_index().itertuples(index=False, name=None))


@pytest.mark.parametrize(
    "job",
    [
        models.wellness_regression,
        models.rake_survey_weights,
        models.weighted_wellness_by_industry,
        models.segment_wellness_intervals,
        models.cluster_respondents,
        models.predict_condition,
        indicators.coverage_adjusted_trend,
        indicators.approx_indicator_quartiles,
        profiles.stratified_survey_sample,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def test_correlation_uses_pairwise_complete_rows(table):
    rows = [(1, 1, 0.1), (2, 3, 0.1), (3, 2, 0.1), (9, None, 0.1), (None, 7, 0.1)]
    matrix = correlation_matrix(
        table("a int, b int, c double", *rows).repartition(3), "abc"
    )
    expected = {"aa": 1.0, "bb": 1.0, "ab": 0.5, "ba": 0.5}
    assert_rows(matrix, [(a, b, expected.get(a + b)) for a in "abc" for b in "abc"])


def test_regression_matches_numpy(spark, data_dir):
    rows = query(
        data_dir,
        "SELECT region, 1, work_location = 'Remote', work_location = 'Hybrid', weekly_hours, age,"
        " mental_wellness_index FROM {{scored_submissions}}"
        f" WHERE isfinite(weekly_hours) AND {KNOWN_CATEGORIES_FILTER}",
    ).dropna()
    expected = []
    for region, group in rows.groupby("region"):
        x = group.iloc[:, 1:6].to_numpy(float)
        y = group.iloc[:, 6].to_numpy(float)
        coefs, _, rank, _ = np.linalg.lstsq(x, y)
        fit_stats = (
            [*coefs, 1 - np.var(y - x @ coefs) / np.var(y)] if rank == 5 else [None] * 6
        )
        expected.append((region, len(y), *fit_stats))
    assert_rows(models.wellness_regression(spark, data_dir), expected)


def test_rank_deficient_fit_returns_nulls(table):
    rows = [("collinear", x, 0.1 * x + 3, float(x * x)) for x in range(9)]
    rows += [("constant x", x, 0.1, float(x)) for x in range(9)]
    rows += [("constant y", x, float(x * x), 0.7) for x in range(9)] + [
        ("single", 1, 2.0, 3.0)
    ]
    df = table("k string, a int, b double, y double", *rows).repartition(3)
    singular = [("collinear", 9), ("constant x", 9), ("single", 1)]
    expected = [(*group, *[None] * 4) for group in singular] + [
        ("constant y", 9, 0.7, 0, 0, None)
    ]
    assert_rows(least_squares(df, ["k"], "y", ["a", "b"]), expected)


def test_raking_matches_row_level_rescaling(spark, data_dir):
    rows = query(
        data_dir,
        "FROM {{scored_submissions}} WHERE industry IS NOT NULL AND "
        + KNOWN_CATEGORIES_FILTER,
    )
    weight = pd.Series(1.0, rows.index)
    for _ in range(50):
        prev_weight = weight
        for margin in (rows.region, rows.work_location):
            weight = (
                weight
                * len(rows)
                / margin.nunique()
                / weight.groupby(margin).transform("sum")
            )
        weight = weight / weight.groupby(rows.industry).transform("mean")
        if (weight / prev_weight - 1).abs().max() <= 1e-9:
            break
    cells = weight.groupby([rows.region, rows.work_location, rows.industry]).agg(
        ["size", "first"]
    )
    assert_rows(models.rake_survey_weights(spark, data_dir), to_tuples(cells))

    expected = []
    for industry, scores in rows.mental_wellness_index.dropna().groupby(rows.industry):
        w = weight[scores.index]
        weighted_mean = np.average(scores, weights=w)
        effective_n = w.sum() ** 2 / (w**2).sum()
        expected.append(
            (industry, len(scores), scores.mean(), weighted_mean, effective_n)
        )
    assert_rows(models.weighted_wellness_by_industry(spark, data_dir), expected)


def fit_alternating_means(cells: pd.DataFrame, iterations: int) -> list[tuple]:
    country_keys = [cells.codigo, cells.country]
    year_keys = [cells.codigo, cells.year]
    year_effect = 0
    for _ in range(iterations):
        country_effect = (
            (cells["mean"] - year_effect).groupby(country_keys).transform("mean")
        )
        year_effect = (
            (cells["mean"] - country_effect).groupby(year_keys).transform("mean")
        )
    baseline = country_effect.groupby(country_keys).first().groupby("codigo").mean()
    by_year = cells.assign(adjusted=year_effect + cells.codigo.map(baseline)).groupby(
        ["codigo", "year"]
    )
    return to_tuples(
        by_year.agg({"country": "size", "mean": "mean", "adjusted": "first"})
    )


def test_adjusted_trend_matches_alternating_means(spark, data_dir):
    cells = query(
        data_dir,
        "FROM {{yearly_capacity_means}} WHERE codigo IN " + str(STAFFING_CODES),
    )
    assert_rows(
        indicators.coverage_adjusted_trend(spark, data_dir),
        fit_alternating_means(cells, 20),
    )


@pytest.mark.parametrize(("countries", "sweeps"), [(6, 1), (6, 3), (150, 20)])
def test_adjusted_means_match_reference_before_convergence(table, countries, sweeps):
    cells = [
        (f"c{n}", n + step, float(n * n + step))
        for n in range(countries)
        for step in (0, 1)
    ]
    coded_cells = [(code, *cell) for code in "ab" for cell in cells]
    rows = [*coded_cells[:-3], ("b", "alone", 99, 5.0)]
    df = table("codigo string, country string, year int, mean double", *rows)
    trend = adjusted_period_means(df, *df.columns, sweeps=sweeps)
    assert_rows(
        trend, fit_alternating_means(pd.DataFrame(rows, columns=df.columns), sweeps)
    )


def test_bootstrap_intervals_are_close_to_normal_approximation(spark, data_dir):
    groups = query(
        data_dir,
        "SELECT industry, region, count(x) AS n, avg(x) AS mean, stddev_pop(x) / sqrt(n) AS e"
        " FROM (SELECT *, mental_wellness_index AS x FROM {{scored_submissions}})"
        " WHERE industry IS NOT NULL AND region IS NOT NULL GROUP BY 1, 2 HAVING n >= 10",
    ).set_index(["industry", "region"])
    intervals = models.segment_wellness_intervals(spark, data_dir).toArrow()
    assert_rows(
        intervals.drop_columns(["ci_low", "ci_high"]), to_tuples(groups[["n", "mean"]])
    )
    joined = intervals.to_pandas().join(groups.e, ["industry", "region"])
    half_widths = pd.concat(
        [joined.mean_index - joined.ci_low, joined.ci_high - joined.mean_index], axis=1
    )
    deviation = half_widths.sub(1.96 * joined.e, axis=0).abs().max(axis=1)
    assert (deviation > joined.e + 1e-6).mean() <= 0.05 and (
        joined.ci_low <= joined.ci_high
    ).all()

    shuffled = read_survey(spark, data_dir).repartition(5)
    seeded_runs = [
        sorted(collect_rows(plans.segment_wellness_intervals(shuffled, seed)))
        for seed in (0, 1)
    ]
    assert sorted(collect_rows(intervals)) == seeded_runs[0] != seeded_runs[1]


def squared_distances(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    centroids = [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def best_kmeans_cost(points: np.ndarray, k: int) -> float:
    rng, costs = np.random.default_rng(0), []
    for _ in range(10):
        initial_centroids = rng.choice(np.unique(points, axis=0), k, replace=False)
        labels = ((points[:, None] - initial_centroids) ** 2).sum(axis=2).argmin(axis=1)
        prev_labels = None
        while not np.array_equal(labels, prev_labels):
            labels, prev_labels = (
                squared_distances(points, labels).argmin(axis=1),
                labels,
            )
        costs.append(squared_distances(points, labels).min(axis=1).sum())
    return min(costs)


def test_clustering_converges_to_near_optimal_cost(spark, data_dir, tmp_path):
    features = list(plans.PROFILE_FEATURES)
    survey = query(data_dir, "FROM survey_responses WHERE isfinite(weekly_hours)")
    complete_rows = survey[features].dropna()
    rows = (
        models.cluster_respondents(spark, data_dir, str(tmp_path)).toArrow().to_pandas()
    )
    assert len(rows) == len(complete_rows) and set(rows.cluster_no) == set(range(5))
    assert rows.groupby(features).cluster_no.nunique().max() == 1

    points = (rows[features] / rows[features].std()).to_numpy()
    labels = rows.cluster_no.to_numpy()
    distances = squared_distances(points, labels)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert distances[np.arange(len(rows)), labels].sum() <= 1.1 * best_kmeans_cost(
        points, 5
    )

    clusters = rows.groupby("cluster_no")
    profile = pd.concat(
        [clusters.size(), clusters[features].mean()], axis=1
    ).reset_index()
    assert np.allclose(
        np.array(read_csv_rows(tmp_path / "respondent_clusters")[1:], float), profile
    )


@pytest.mark.parametrize(
    ("values", "clusters"),
    [([0.1], 1), ([0.1, 0.2, 0.3], 3), ([1.0, 1.001, 1.002, 1.003, 5000.0], 5)],
)
def test_k_means_uses_one_cluster_per_distinct_point_up_to_k(table, values, clusters):
    df = table("x double, constant double", *[(value, 0.1) for value in values] * 7)
    assignments, centroids = k_means(df, df.columns, 5, seed=0)
    assert_rows(
        assignments.groupBy("cluster_no").count(), [(n, 7) for n in range(clusters)]
    )
    assert_rows(centroids.select("x", "constant"), [(value, 0.1) for value in values])


def area_under_roc(score: pd.Series, label: pd.Series) -> float:
    positives = label.sum()
    rank_sum = score.rank()[label == 1].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (
        positives * (len(label) - positives)
    )


def test_model_beats_baseline_auc_on_holdout(spark, larger_dir, tmp_path):
    scores = models.predict_condition(spark, larger_dir, str(tmp_path))
    holdout = scores.toArrow().to_pandas().query("held_out").dropna(subset="label")
    complete_rows = holdout.dropna()
    balance, isolation, support = (complete_rows[name] for name in RATING_COLUMNS)
    baseline_auc = area_under_roc(isolation - balance - support, complete_rows.label)
    assert area_under_roc(complete_rows.probability, complete_rows.label) > baseline_auc

    report = json.loads((tmp_path / "reports" / "condition_model.json").read_text())
    holdout_auc = area_under_roc(holdout.probability, holdout.label)
    assert report["rows"] == len(holdout)
    assert report["area_under_roc"] == pytest.approx(holdout_auc, abs=1e-3)
    saved_model = PipelineModel.load(str(tmp_path / "condition_model"))
    assert_rows(
        plans.score_condition(read_survey(spark, larger_dir), saved_model),
        collect_rows(scores),
    )


def test_edge_cases_are_scored_and_holdout_labels_do_not_leak(spark, odd_dir):
    survey = read_survey(spark, odd_dir)
    masked_label = F.expr("if(respondent_id % 5 = 0, 'None', mental_health_condition)")
    masked_model = plans.train_condition_model(
        survey.withColumn("mental_health_condition", masked_label)
    )
    scores = plans.score_condition(survey, plans.train_condition_model(survey))
    assert scores.where("probability BETWEEN 0 AND 1").count() == survey.count()
    assert_rows(plans.score_condition(survey, masked_model), collect_rows(scores))


def test_training_uses_all_labelled_rows_outside_holdout(spark, odd_dir, monkeypatch):
    original_fit = LogisticRegression.fit
    row_counts = []

    def counting_fit(estimator, train_df):
        assert not estimator.isSet("weightCol")
        row_counts.append(train_df.count())
        return original_fit(estimator, train_df)

    monkeypatch.setattr(LogisticRegression, "fit", counting_fit)
    plans.train_condition_model(read_survey(spark, odd_dir))
    train_rows = query(odd_dir, "FROM survey_responses WHERE respondent_id % 5 != 0")
    assert row_counts == [
        train_rows.mental_health_condition.isin(["None", "Anxiety", "Burnout"]).sum()
    ]


def test_single_class_training_predicts_constant_probability(spark, odd_dir):
    survey = read_survey(spark, odd_dir).withColumn(
        "mental_health_condition", F.lit("None")
    )
    scores = plans.score_condition(survey, plans.train_condition_model(survey))
    train_count = survey.where("respondent_id % 5 != 0").count()
    assert_rows(scores.select("probability").distinct(), [(1 / (train_count + 2),)])


def test_duplicates_do_not_bias_model_when_deduplication_is_enabled(spark, sample_dir):
    survey = read_survey(spark, sample_dir)
    negatives_df = survey.where(
        "respondent_id % 5 != 0 AND mental_health_condition = 'None'"
    )
    duplicates_df = spark.createDataFrame(
        negatives_df.limit(1).toArrow().take([0] * 500)
    )
    baseline, with_duplicates = (
        plans.train_condition_model(df, drop_copies=True).transform(survey).toArrow()
        for df in (survey, survey.union(duplicates_df))
    )
    assert np.allclose(
        with_duplicates["probability"], baseline["probability"], atol=1e-6
    )


def test_approx_quartiles_are_within_rank_tolerance(spark, data_dir):
    grouped_values = query(
        data_dir,
        "FROM {{indicator_readings}} WHERE finite IS NOT NULL AND codigo IN "
        + str(CAPACITY_CODES),
    ).groupby(["region", "codigo"])["finite"]
    rows = indicators.approx_indicator_quartiles(spark, data_dir).collect()
    assert len(rows) == grouped_values.ngroups
    for row in rows:
        values = grouped_values.get_group((row.region, row.codigo))
        assert (row.n, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        for quantile, estimate in [(0.25, row.p25), (0.5, row.p50), (0.75, row.p75)]:
            assert (values == estimate).any()
            assert (values < estimate).mean() <= quantile + 0.01
            assert (values <= estimate).mean() >= quantile - 0.01


def test_approx_cardinalities_are_within_tolerance(spark, data_dir):
    survey = query(data_dir, "FROM survey_responses")
    rows = profiles.approx_survey_cardinality(spark, data_dir).collect()
    assert (
        len({row[:2] for row in rows})
        == len(rows)
        == 15 * (survey.region.nunique() + 1)
    )
    for region, name, value_count, estimate in rows:
        values = (survey if region is None else survey[survey.region == region])[name]
        assert value_count == values.count()
        assert estimate == pytest.approx(
            values.nunique(), rel=0.05, abs=2 if value_count else 0
        )


def test_cardinalities_of_an_empty_survey_are_zero(spark, empty_dir):
    expected = [(None, name, 0, 0) for name in read_survey(spark, empty_dir).columns]
    assert_rows(profiles.approx_survey_cardinality(spark, empty_dir), expected)


def test_stratified_sample_is_complete_and_deterministic(spark, odd_dir, tmp_path):
    survey = query(odd_dir, "FROM survey_responses")
    sample_arrow = profiles.stratified_survey_sample(
        spark, odd_dir, str(tmp_path)
    ).toArrow()
    sample = sample_arrow.to_pandas()
    for region, respondent_ids in (
        survey.groupby("region").respondent_id.unique().items()
    ):
        stratum = sample[sample.region == region]
        assert sorted(stratum.sample_no) == list(
            range(1, min(len(respondent_ids), 20) + 1)
        )
        assert (
            stratum.respondent_id.is_unique
            and stratum.respondent_id.isin(respondent_ids).all()
        )
        assert (
            set(stratum.stratum_size)
            == {len(respondent_ids)}
            == {round(stratum.weight.sum(), 6)}
        )
    csv_rows = read_csv_rows(tmp_path / "stratified_survey_sample")
    assert len(csv_rows) - 1 == len(
        survey.merge(sample, on=["region", "respondent_id"])
    )
    shuffled = read_survey(spark, odd_dir).repartition(3)
    assert_rows(
        stratified_sample(shuffled, "region", "respondent_id", 20, seed=0),
        collect_rows(sample_arrow),
    )


def test_members_with_many_rows_are_not_oversampled(spark):
    df = spark.range(60_000).selectExpr(
        "id DIV 30 AS stratum", "least(id % 30, 9) AS member"
    )
    sample = stratified_sample(df, "stratum", "member", 2, seed=3)
    member_counts = sample.groupBy("member").count().collect()
    assert len(member_counts) == 10 and all(
        330 < count < 470 for _, count in member_counts
    )
