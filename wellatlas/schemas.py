"""Input table schemas, declared explicitly so that jobs skip schema inference."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SURVEY = _schema(
    respondent_id=LongType(),
    submitted_at=TimestampType(),
    received_at=TimestampType(),
    age=IntegerType(),
    work_location=StringType(),
    weekly_hours=DoubleType(),
    completion_seconds=DoubleType(),
    industry=StringType(),
    region=StringType(),
    mental_health_condition=StringType(),
    physical_activity=StringType(),
    work_life_balance_rating=IntegerType(),
    social_isolation_rating=IntegerType(),
    company_support_for_remote_work=IntegerType(),
    remarks=StringType(),
)

SURVEY_EXPORT = _schema(record_no=LongType(), csv_text=StringType())

INDICATORS = _schema(
    codigo=StringType(),
    country=StringType(),
    year=IntegerType(),
    sex=StringType(),
    dim2=StringType(),
    dim3=StringType(),
    value_type=StringType(),
    source=StringType(),
    value=StringType(),
)

RESPONSES = _schema(
    response_id=LongType(),
    page_id=LongType(),
    codigo=StringType(),
    fetched_at=TimestampType(),
    status=IntegerType(),
    body=StringType(),
)

COUNTRY_CODES = _schema(
    alpha3=StringType(), alpha2=StringType(), country_name=StringType()
)

COUNTRY_CONTINENTS = _schema(
    alpha2=StringType(), continent_code=StringType(), continent_name=StringType()
)

INPUT_TABLES = {
    "survey_responses": SURVEY,
    "survey_export": SURVEY_EXPORT,
    "indicator_rows": INDICATORS,
    "api_responses": RESPONSES,
    "country_codes": COUNTRY_CODES,
    "country_continents": COUNTRY_CONTINENTS,
}
