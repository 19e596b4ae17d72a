"""Default job arguments. Jobs never read the system clock; the scheduler passes dates explicitly."""

from datetime import date

from tallyard.functions.time import WEEK, Period

AS_OF = date(2024, 3, 4)
LOAD_DATE = date(2024, 3, 1)
# Two daily runs, followed by a retry of the second.
REPORT_RUNS = (date(2024, 3, 2), date(2024, 3, 3), date(2024, 3, 3))
FIRST_FORECAST_COHORT = date(2024, 1, 23)
OUTAGE_DATE = date(2024, 2, 14)
REPORTING_PERIOD = Period(date(2024, 1, 1), AS_OF)
# The part of the reporting period that has a full week of history before it.
COMPARABLE_PERIOD = Period(date(2024, 1, 8), AS_OF)
WEEKLY_RUNS = tuple(COMPARABLE_PERIOD.first_day + week * WEEK for week in range(9))
# Sign-up cohorts whose first four weeks fall within the reporting period.
MATURE_SIGN_UP_PERIOD = Period(date(2024, 1, 1), date(2024, 2, 6))

ACTIVE_USER_WINDOW_DAYS = {"dau": 1, "wau": 7, "mau": 30}
ALPHA = 0.05
TEAM_CHAT = "product-team"
DASHBOARD_URL = "https://dashboards.example/"
