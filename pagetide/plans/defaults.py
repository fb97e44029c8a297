"""Default plan arguments. All times are UTC."""

AS_OF = "2024-01-31 00:00:00"

USER_IDS = (7, 0)
DOMAINS = ("www.factbase.example", "unknown.example")
PAGE_ID = 101
RANGE_START = "2024-01-26 00:00:00"
RANGE_END = "2024-01-28 00:00:00"

BUFFER_SAVED_AT = "2024-01-24 00:00:00"
BUFFER_RESTARTED_AT = "2024-01-24 03:00:00"

FIRST_SCORED_DAY = "2024-01-29 00:00:00"
FORECAST_DAY = "2024-01-30 00:00:00"
