"""Data quality audits of the indicator table: unparseable, unmapped and suspect values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellatlas.frames import materialize
from wellatlas.functions.parsing import (
    coerce_number,
    finite_number,
    has_leading_number,
    yes_no_flag,
)
from wellatlas.functions.text import normalize_text
from wellatlas.operators.aggregates import top_per_group, value_counts
from wellatlas.operators.cleaning import drop_missing, filter_codes
from wellatlas.operators.joins import (
    attach_region,
    enrich_left,
    join_left_chain,
    lookup_join,
)
from wellatlas.operators.ranking import exact_quantiles
from wellatlas.plans.indicators import lenient_parsed_value
from wellatlas.vocabulary import CAPACITY_CODES, OBSERVATION_KEY_COLUMNS

# An outlier must exceed an IQR fence by more than this, so that floating-point error never flags
# a value that lies exactly on the fence.
FENCE_TOLERANCE = 1e-6


def resolve_country_regions(indicators: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return each country code in use, with its two-letter code and region where available."""
    counts_df = value_counts(drop_missing(indicators, ["country"]), ["country"])
    return counts_df.join(lookup, "country", "left").select(
        "country", "alpha2", "region", "row_count"
    )


def country_code_repairs(indicators: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return each country code without a region and its most likely match in the lookup, if any.

    ``repair`` is ``spelling`` if only case or surrounding whitespace differs, and ``district`` if
    the code is a country code with a hyphenated suffix.
    """
    unmapped_df = resolve_country_regions(indicators, lookup).filter("region IS NULL")
    join_key = normalize_text(F.substring_index("country", "-", 1)).alias("stem")
    candidates_df = (
        drop_missing(lookup, ["region"])
        .groupBy(normalize_text(F.col("country")).alias("stem"))
        .agg(
            F.min("country").alias("suggested_country"),
            F.min_by("region", "country").alias("suggested_region"),
        )
    )
    repair_type = "nvl2(suggested_country, if(contains(country, '-'), 'district', 'spelling'), NULL)"
    joined_df = enrich_left(
        unmapped_df.select("country", "row_count", join_key), candidates_df, ["stem"]
    )
    return joined_df.withColumn("repair", F.expr(repair_type)).drop("stem")


def reporting_coverage(indicators: DataFrame, lookup: DataFrame) -> DataFrame:
    """Compute the fraction of countries with a parseable value per region, indicator and year.

    Every indicator and year present for any mapped country is included for all regions, so a
    region that reported nothing has a coverage of 0.
    """
    keys = ["region", "codigo", "year"]
    reporting_df = (
        drop_missing(attach_region(indicators, lookup), keys)
        .groupBy(*keys)
        .agg(
            F.count_distinct(
                F.when(lenient_parsed_value().isNotNull(), F.col("country"))
            ).alias("seen")
        )
        .groupBy("codigo", "year")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("region", "seen"))).alias("seen")
        )
    )
    region_sizes_df = value_counts(drop_missing(lookup, ["region"]), ["region"])
    regions = region_sizes_df.agg(
        F.collect_list(F.struct("region", "row_count"))
    ).scalar()
    return (
        reporting_df.withColumn("regions", regions)
        .select("*", F.inline("regions"))
        .selectExpr(
            *keys,
            "nvl(seen[region], 0) AS reporting_countries",
            "row_count AS listed_countries",
            "reporting_countries / row_count AS coverage",
        )
    )


def mapping_coverage(
    indicators: DataFrame, lookup: DataFrame, max_examples: int = 10
) -> DataFrame:
    """Report unmapped row and code counts, example codes and regions covered per indicator."""
    country_counts_df = materialize(
        attach_region(value_counts(indicators, ["codigo", "country"]), lookup)
    )
    is_unmapped_code = "region IS NULL AND country IS NOT NULL"
    totals_df = country_counts_df.groupBy("codigo").agg(
        F.expr("sum(row_count) AS total_rows"),
        F.expr("sum(if(region IS NULL, row_count, 0)) AS unmapped_rows"),
        F.expr(f"count_if({is_unmapped_code}) AS unmapped_codes"),
        F.expr("array_join(sort_array(collect_set(region)), ',') AS regions"),
    )
    examples_df = (
        top_per_group(
            country_counts_df.filter(is_unmapped_code),
            ["codigo"],
            ["country"],
            max_examples,
        )
        .groupBy("codigo")
        .agg(F.expr("array_join(sort_array(collect_list(country)), ',') AS examples"))
    )
    return join_left_chain(totals_df, [examples_df], ["codigo"]).selectExpr(
        "codigo",
        "total_rows",
        "unmapped_rows",
        "unmapped_codes",
        "nvl(examples, '') AS unmapped_examples",
        "regions",
    )


def indicator_value_audit(indicators: DataFrame) -> DataFrame:
    """Count each indicator's values by category and report its most common unparseable string."""
    value, number = F.col("value"), F.col("number")
    category_conditions = {
        "null_values": value.isNull(),
        "finite_numbers": F.abs(number) < float("inf"),
        "infinite_numbers": number.isNotNull(),
        "yes_no_values": yes_no_flag(value).isNotNull(),
        "digit_led_texts": has_leading_number(value),
        "other_texts": F.lit(True),
    }
    first_match_index = F.coalesce(
        *(
            F.when(condition, i)
            for i, condition in enumerate(category_conditions.values())
        )
    )
    classified_df = (
        indicators.withColumn("number", coerce_number(value))
        .withColumn("kind", first_match_index)
        .withColumn(
            "other_text", F.when(F.col("kind") == len(category_conditions) - 1, value)
        )
    )
    most_common = (
        "min(struct(-row_count, other_text)) FILTER (WHERE other_text IS NOT NULL)"
    )
    return (
        value_counts(classified_df, ["codigo", "kind", "other_text"])
        .groupBy("codigo")
        .agg(
            F.expr("sum(row_count) AS row_count"),
            *(
                F.expr(f"sum(if(kind = {i}, row_count, 0)) AS {name}")
                for i, name in enumerate(category_conditions)
            ),
            F.expr(f"({most_common}).other_text AS top_other_text"),
        )
    )


def indicator_conflicts(indicators: DataFrame) -> DataFrame:
    """Return the observations that have at least two distinct raw values."""
    return (
        value_counts(indicators, [*OBSERVATION_KEY_COLUMNS, "value"])
        .groupBy(*OBSERVATION_KEY_COLUMNS)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.count("value").alias("distinct_values"),
            F.min("value").alias("min_text"),
            F.max("value").alias("max_text"),
        )
        .filter("distinct_values > 1")
    )


def indicator_outliers(indicators: DataFrame, iqr_multiplier: float = 3.0) -> DataFrame:
    """Return capacity rows more than ``iqr_multiplier`` IQRs outside their country's quartiles."""
    series_keys = ["codigo", "country"]
    values_df = drop_missing(
        filter_codes(indicators, "codigo", CAPACITY_CODES), series_keys
    ).select(
        *series_keys,
        "year",
        "dim3",
        finite_number(F.col("value")).alias("reported_number"),
    )
    quantiles = {"lowest": 0.0, "q1": 0.25, "q3": 0.75, "highest": 1.0}
    outlier_template = f"greatest(q1 - {{}}, {{}} - q3) - {iqr_multiplier}D * (q3 - q1) > {FENCE_TOLERANCE}"
    outlier_series_df = (
        exact_quantiles(values_df, series_keys, "reported_number", quantiles)
        .filter(outlier_template.format("lowest", "highest"))
        .select(*series_keys, "q1", "q3")
    )
    candidates_df = lookup_join(values_df, outlier_series_df, series_keys)
    return candidates_df.filter(
        outlier_template.format("reported_number", "reported_number")
    )
