"""Constants for the codes, labels and column names used by the survey and the indicator API."""

# Indicator codes as published by the API.
LIFE_EXPECTANCY = "WHOSIS_000015"
POLICY = "MH_1"
LEGISLATION = "MH_3"
PSYCHIATRISTS = "MH_6"
NURSES = "MH_7"
PSYCHOLOGISTS = "MH_9"
BEDS = "MH_16"
ADMISSIONS = "MH_19"

STAFFING_CODES = (PSYCHIATRISTS, NURSES, PSYCHOLOGISTS)
CAPACITY_CODES = (*STAFFING_CODES, BEDS, ADMISSIONS)
INDICATOR_CODES = (LIFE_EXPECTANCY, POLICY, LEGISLATION, *CAPACITY_CODES)

# Composite key of an indicator observation.
OBSERVATION_KEY_COLUMNS = ("codigo", "country", "year", "sex", "dim2", "dim3")

# Survey rating columns. Higher is worse for social isolation and better for the other two.
WORK_LIFE_BALANCE_COLUMN = "work_life_balance_rating"
SOCIAL_ISOLATION_COLUMN = "social_isolation_rating"
COMPANY_SUPPORT_COLUMN = "company_support_for_remote_work"
RATING_COLUMNS = (
    WORK_LIFE_BALANCE_COLUMN,
    SOCIAL_ISOLATION_COLUMN,
    COMPANY_SUPPORT_COLUMN,
)
MAX_RATING = 5

# Allowed values for the categorical survey questions.
REGIONS = ("Europe", "North America", "Asia", "Africa", "South America", "Oceania")
WORK_LOCATIONS = ("Remote", "Hybrid", "Onsite")
MENTAL_HEALTH_CONDITIONS = ("Anxiety", "Burnout", "Depression")
PHYSICAL_ACTIVITY_FREQUENCIES = ("Daily", "Weekly")
NONE_ANSWER = "None"

# Portuguese labels used in the reporting tables: "none", "does not exercise" and "unknown".
NONE_LABELS = {"mental_health_condition": "Nenhuma", "physical_activity": "Não faz"}
UNKNOWN_REGION = "Desconhecida"

# Years outside this range are treated as data entry errors.
MIN_VALID_YEAR = 1900
MAX_VALID_YEAR = 2100

# Strings that spreadsheets and pandas read or write as missing values.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)
