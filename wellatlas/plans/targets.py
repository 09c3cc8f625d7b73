"""Load targets for the six reporting tables: source results, row filters and validation rules."""

from pyspark.sql import DataFrame

from wellatlas.operators.validation import ForeignKey, Rule
from wellatlas.plans.indicators import REGIONAL_MEAN_COLUMNS, WORKFORCE_COLUMNS
from wellatlas.plans.survey import INDEX_COLUMN, NORMALIZED_RATINGS
from wellatlas.sinks.loading import Target
from wellatlas.vocabulary import (
    MIN_VALID_YEAR,
    MAX_VALID_YEAR,
    MISSING_MARKERS,
    MAX_RATING,
    RATING_COLUMNS,
)

COUNTRY_YEAR_RULES = (
    Rule("country_too_long", "length(country) > 3"),
    Rule(
        "year_out_of_range", f"year NOT BETWEEN {MIN_VALID_YEAR} AND {MAX_VALID_YEAR}"
    ),
)

RESPONDENTS = Target(
    "dados_transformados",
    rules=(Rule("remarks_too_long", "length(remarks) > 1000"),),
    required=(*NORMALIZED_RATINGS, INDEX_COLUMN, *REGIONAL_MEAN_COLUMNS.values()),
    drop_infinite=True,
    missing_markers=MISSING_MARKERS,
)
SEGMENTS = Target("profissionais_it_regionais")
SCORECARD = Target("dados_unificados_por_regiao")
WORKFORCE = Target(
    "indicadores_api_por_pais_ano",
    rules=COUNTRY_YEAR_RULES,
    required=tuple(WORKFORCE_COLUMNS.values()),
    decimals=4,
)
LEGISLATION = Target("legislacao_mh3_por_pais_ano", rules=COUNTRY_YEAR_RULES)
LIFE_EXPECTANCY = Target("life_expectancy_at_60", rules=COUNTRY_YEAR_RULES)

TARGETS_BY_RESULT = {
    "enriched_survey": RESPONDENTS,
    "industry_segments": SEGMENTS,
    "regional_scorecard": SCORECARD,
    "workforce_by_country_year": WORKFORCE,
    "legislation_by_country_year": LEGISLATION,
    "life_expectancy_at_60": LIFE_EXPECTANCY,
}


def validated_submissions_target(regions: DataFrame) -> Target:
    """Build the target for each respondent's first submission with valid ratings and region."""
    out_of_range = " OR ".join(
        f"{name} NOT BETWEEN 1 AND {MAX_RATING}" for name in RATING_COLUMNS
    )
    return Target(
        "checked_submissions",
        rules=(Rule("not_null", "respondent_id IS NULL"), Rule("check", out_of_range)),
        missing_markers=MISSING_MARKERS,
        foreign_keys=(ForeignKey(("region",), regions),),
        key=("respondent_id",),
        position="record_no",
    )
