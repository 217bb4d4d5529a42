"""Demo shop settings, used as defaults by the built-in queries.

The loads themselves have no default salt or clock: a real shop has to supply both.
"""

from datetime import date, datetime

from orderlake.functions.times import DayRange

SALT = "demo-salt"
CATALOG = "demoCatalog"
CURRENCY = "BRL"
DEMO_NOW = datetime(2024, 7, 1, 18, 0, 0)
TRAINING_CUTOFF = date(2024, 6, 1)
DAYS_TO_DELETE = (
    DayRange.single(date(2024, 5, 15)),
    DayRange(date(2024, 6, 10), date(2024, 6, 12)),
)
DAYS_TO_RESTATE = DayRange(date(2024, 6, 3), date(2024, 6, 9))
