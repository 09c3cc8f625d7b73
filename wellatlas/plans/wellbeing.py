"""Respondent wellbeing reports that use only survey data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellatlas.frames import create_literal_df, materialize
from wellatlas.functions.dates import SECONDS_PER_DAY
from wellatlas.functions.numeric import round_half_even
from wellatlas.functions.text import fill_missing
from wellatlas.operators.aggregates import (
    grouped_mean,
    latest_per_key,
    mean,
    top_per_group,
    value_shares,
)
from wellatlas.operators.cleaning import drop_missing, markers_to_null, union_all
from wellatlas.operators.history import pair_consecutive_rows
from wellatlas.operators.joins import lookup_join
from wellatlas.operators.profiling import describe_numeric
from wellatlas.operators.ranking import cumulative_distribution
from wellatlas.operators.statistics import correlation_matrix
from wellatlas.plans.survey import (
    ANSWER_COLUMNS,
    INDEX_COLUMN,
    NORMALIZED_RATINGS,
    recode_none_answer,
    scaled_ratings,
    score_complete_rows,
    wellness_index,
    with_wellness_index,
)
from wellatlas.vocabulary import (
    WORK_LIFE_BALANCE_COLUMN,
    MENTAL_HEALTH_CONDITIONS,
    SOCIAL_ISOLATION_COLUMN,
    MISSING_MARKERS,
    NONE_ANSWER,
    MAX_RATING,
    RATING_COLUMNS,
    COMPANY_SUPPORT_COLUMN,
    UNKNOWN_REGION,
)

CONDITION_COLUMN = "mental_health_condition"
SEGMENT_KEYS = ("industry", "region", CONDITION_COLUMN)
SEGMENT_MEANS = {
    "avg_company_support": COMPANY_SUPPORT_COLUMN,
    "avg_work_life_balance": WORK_LIFE_BALANCE_COLUMN,
    "avg_social_isolation": SOCIAL_ISOLATION_COLUMN,
}


def has_condition() -> Column:
    """Return 1 for a known condition, 0 for the answer "None", and null otherwise."""
    answer = F.col(CONDITION_COLUMN)
    return F.when(answer.isin(*MENTAL_HEALTH_CONDITIONS), 1).when(
        answer == NONE_ANSWER, 0
    )


def condition_prevalence(survey: DataFrame) -> DataFrame:
    """Return the count, percentage and rank of each condition among non-null answers."""
    return value_shares(
        survey.select(recode_none_answer(CONDITION_COLUMN).alias(CONDITION_COLUMN)),
        CONDITION_COLUMN,
    )


def support_by_region(survey: DataFrame) -> DataFrame:
    """Return the mean raw company support rating per region."""
    return grouped_mean(
        survey, ["region"], {"avg_company_support": COMPANY_SUPPORT_COLUMN}, decimals=2
    )


def wellness_by_region(survey: DataFrame) -> DataFrame:
    """Return the mean wellness index per region."""
    return grouped_mean(
        survey, ["region"], {INDEX_COLUMN: wellness_index()}, decimals=2
    )


def wellbeing_correlations(survey: DataFrame) -> DataFrame:
    """Return the correlation matrix of the three scaled ratings."""
    return correlation_matrix(
        survey.withColumns(scaled_ratings()).select(*NORMALIZED_RATINGS),
        list(NORMALIZED_RATINGS),
    )


def wellness_index_summary(survey: DataFrame) -> DataFrame:
    """Return one row with the index's count, mean, standard deviation, min, max and quartiles."""
    summary = describe_numeric(with_wellness_index(survey), [INDEX_COLUMN]).drop(
        "column_name"
    )
    rounded_stats = (
        round_half_even(F.col(name), 2).alias(name) for name in summary.columns[1:]
    )
    return summary.select("n", *rounded_stats)


def industry_segments(survey: DataFrame) -> DataFrame:
    """Return mean raw ratings per industry, region and condition.

    Missing-value markers, including "None", are treated as null, so the result covers only
    respondents with a condition. Pass a cleaned survey to include the others.
    """
    normalized = markers_to_null(survey, MISSING_MARKERS, SEGMENT_KEYS)
    with_region = normalized.withColumn(
        "region", fill_missing(F.col("region"), UNKNOWN_REGION)
    )
    return grouped_mean(with_region, SEGMENT_KEYS, SEGMENT_MEANS, decimals=2)


def lowest_wellness_industries(
    survey: DataFrame, n: int = 5, min_rows: int = 10
) -> DataFrame:
    """Return each region's bottom ``n`` industries by mean index, requiring ``min_rows`` rows each."""
    industry_stats = (
        score_complete_rows(survey, "region", "industry")
        .groupBy("region", "industry")
        .agg(F.count("*").alias("row_count"), mean(INDEX_COLUMN, 4).alias("mean_index"))
        .filter(F.col("row_count") >= min_rows)
    )
    lowest = top_per_group(
        industry_stats, ["region"], ["mean_index", F.desc("row_count"), "industry"], n
    )
    return lowest.select("region", "rank_no", "industry", "row_count", "mean_index")


def wellness_rank_in_industry(survey: DataFrame) -> DataFrame:
    """Return each scored row's rank and cumulative share within its industry.

    Ranks are computed from the counts per index value and joined back, which avoids sorting all
    of a large industry's rows in one partition.
    """
    scored = score_complete_rows(survey, "industry").select(
        "respondent_id", "industry", INDEX_COLUMN
    )
    ranks = cumulative_distribution(scored, ["industry"], INDEX_COLUMN).selectExpr(
        "industry",
        INDEX_COLUMN,
        "copies_total AS industry_rows",
        "copies_so_far - copies + 1 AS industry_rank",
        "copies_so_far / copies_total AS share_at_or_below",
    )
    return lookup_join(scored, ranks, ["industry", INDEX_COLUMN])


def wellness_cube(survey: DataFrame) -> DataFrame:
    """Return mean index and condition share over a cube of region, industry and work location.

    Rows are pre-aggregated so that the cube's eightfold expansion applies to groups, not raw rows.
    """
    dimensions = ["region", "industry", "work_location"]
    pre_aggregated = (
        with_wellness_index(drop_missing(survey, dimensions))
        .withColumn("affected", has_condition())
        .groupBy(*dimensions)
        .agg(
            F.count("*").alias("row_count"),
            F.sum(INDEX_COLUMN).alias("index_sum"),
            F.count(INDEX_COLUMN).alias("scored"),
            F.sum("affected").alias("affected"),
            F.count("affected").alias("answered"),
        )
    )
    return pre_aggregated.cube(*dimensions).agg(
        F.expr("sum(row_count) AS row_count"),
        F.expr("try_divide(sum(index_sum), sum(scored)) AS mean_index"),
        F.expr("try_divide(sum(affected), sum(answered)) AS condition_share"),
    )


def wellness_index_reliability(survey: DataFrame) -> DataFrame:
    """Return internal consistency metrics for each index item, per region and overall (null region).

    ``alpha`` is Cronbach's alpha of all three items, and ``alpha_without_item`` excludes the item.
    """
    items = {
        "balance": WORK_LIFE_BALANCE_COLUMN,
        "isolation": f"{MAX_RATING}D - {SOCIAL_ISOLATION_COLUMN}",
        "support": COMPANY_SUPPORT_COLUMN,
    }
    item_scores = drop_missing(survey, RATING_COLUMNS).selectExpr(
        "explode(array_distinct(array(region, NULL))) AS region",
        *(f"double({score_expr}) AS {item}" for item, score_expr in items.items()),
    )
    overall_placeholder = create_literal_df(
        survey.sparkSession, [(None,)], "region string"
    )
    total_score = F.expr(" + ".join(items))
    item_variances = (
        F.struct(
            F.lit(item).alias("item"),
            F.var_samp(item).alias("own"),
            F.var_samp(total_score - F.col(item)).alias("rest"),
            F.covar_samp(item, total_score - F.col(item)).alias("shared"),
        )
        for item in items
    )
    region_stats = (
        union_all([item_scores, overall_placeholder])
        .groupBy("region")
        .agg(
            F.count(total_score).alias("n"),
            F.var_samp(total_score).alias("of_sum"),
            sum(map(F.var_samp, items)).alias("summed"),
            F.array(*item_variances).alias("items"),
        )
    )
    metric_formulas = {
        "alpha": "1.5 * (1 - try_divide(summed, of_sum))",
        "alpha_without_item": "2 * (1 - try_divide(summed - own, rest))",
        "item_rest_corr": "try_divide(shared, sqrt(own * rest))",
    }
    metrics = (
        round_half_even(F.expr(formula), 4).alias(name)
        for name, formula in metric_formulas.items()
    )
    return region_stats.select("*", F.inline("items")).select(
        "region", "item", "n", *metrics
    )


def condition_transitions(survey: DataFrame) -> DataFrame:
    """Count transitions between conditions across each respondent's consecutive submissions.

    Rows with the same respondent and ``submitted_at`` are deduplicated, preferring the latest
    ``received_at``, then the highest ratings, then the first condition in sort order.
    """
    respondent_col, submitted_col, *tiebreakers = ANSWER_COLUMNS
    submissions = (
        drop_missing(survey, [submitted_col, CONDITION_COLUMN])
        .groupBy(*ANSWER_COLUMNS)
        .agg(F.min(recode_none_answer(CONDITION_COLUMN)).alias("condition"))
    )
    deduplicated = with_wellness_index(
        latest_per_key(submissions, [respondent_col, submitted_col], tiebreakers)
    ).drop(*tiebreakers)
    elapsed_micros = F.unix_micros(f"later.{submitted_col}") - F.unix_micros(
        f"earlier.{submitted_col}"
    )
    transitions = materialize(
        pair_consecutive_rows(deduplicated, respondent_col, submitted_col)
        .groupBy(
            F.expr("earlier.condition AS from_condition"),
            F.expr("later.condition AS to_condition"),
        )
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct(respondent_col).alias("respondents"),
            F.avg(elapsed_micros / (SECONDS_PER_DAY * 1e6)).alias("mean_days"),
            mean(F.expr(f"later.{INDEX_COLUMN} - earlier.{INDEX_COLUMN}"), 4).alias(
                "mean_index_change"
            ),
        )
    )
    outgoing_totals = transitions.groupBy("from_condition").agg(
        F.sum("transitions").alias("leaving")
    )
    return lookup_join(transitions, outgoing_totals, ["from_condition"]).selectExpr(
        *transitions.columns[:4],
        "transitions / leaving AS share",
        *transitions.columns[4:],
    )
