"""Lookup tables mapping three-letter country codes to continents."""

from pyspark.sql import DataFrame, SparkSession

from wellatlas.frames import create_literal_df

# Continents by UN M49 area code. Area 003 includes Central America and the Caribbean.
M49_CONTINENTS = {
    "002": "Africa",
    "003": "North America",
    "005": "South America",
    "009": "Oceania",
    "142": "Asia",
    "150": "Europe",
}
ANTARCTICA = {"AQ": "Antarctica"}


def country_regions(codes_df: DataFrame, continents_df: DataFrame) -> DataFrame:
    """Return one row per ``country`` with its ``alpha2`` code and nullable ``region``."""
    joined_df = codes_df.join(continents_df, "alpha2", "left")
    return joined_df.selectExpr(
        "alpha3 AS country", "alpha2", "continent_name AS region"
    )


def iso_country_regions(spark: SparkSession) -> DataFrame:
    """Build the region lookup for all ISO 3166-1 countries, for users without reference tables.

    Uses locale data from the JVM and from the ICU library that ships with Spark.
    """
    locale_cls = getattr(spark._jvm, "java.util.Locale")
    region_cls = getattr(spark._jvm, "com.ibm.icu.util.Region")
    territory_type = getattr(spark._jvm, "com.ibm.icu.util.Region$RegionType").TERRITORY
    continent_by_alpha2 = {
        territory.toString(): continent
        for area_code, continent in M49_CONTINENTS.items()
        for territory in region_cls.getInstance(area_code).getContainedRegions(
            territory_type
        )
    } | ANTARCTICA
    rows = [
        (
            locale_cls("", alpha2).getISO3Country(),
            alpha2,
            continent_by_alpha2.get(alpha2),
        )
        for alpha2 in locale_cls.getISOCountries()
    ]
    return create_literal_df(
        spark, rows, "country string, alpha2 string, region string"
    )
