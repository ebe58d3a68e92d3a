"""Default settings for the rent study. Most jobs accept overrides as parameters."""

# Policy start year, treated province and primary control province.
POLICY_YEAR = 2018
TREATED_PROVINCE = "BC"
CONTROL_PROVINCE = "ON"

# Unit types in display order, and the unit type used for reports and trend charts.
UNIT_ORDER = ("Bachelor", "1-Bedroom", "2-Bedroom", "3-Bedroom")
FOCUS_UNIT = "2-Bedroom"

# Rent feed: the structure type under study and the number of periods retained per series.
STRUCTURE_CODE = 3
RETAINED_PERIODS = 20

# Rate feed: the series used as a control variable and the inclusive year range to load.
POLICY_RATE_SERIES = "POLICY"
RATE_YEARS = (2005, 2025)

# Inclusive year ranges that the annual extract and the monthly reports are expected to cover.
EXTRACT_YEARS = (2010, 2024)
MONTHLY_YEARS = (2015, 2024)
REPORT_YEAR = 2024

# A/B tests: significance level, power, minimum detectable effect on conversion rate, and
# the valid range of visit durations in seconds.
ALPHA = 0.05
POWER = 0.80
MINIMUM_GAIN = 0.05
VISIT_SECONDS = (5.0, 300.0)

# City names are not unique across provinces, so cities need a composite key.
CITY_KEY = ("city_name", "province_code")
