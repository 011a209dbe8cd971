"""Defaults for values omitted by a request, a row or a caller."""

from datetime import date

TICKER = "ZORVA"
START_DATE = date(2010, 1, 1)
SOURCE = "main"
EXCHANGE = "MAIN"
CURRENCY = "RUB"

# Rolling window sizes, in bars.
SHORT_WINDOW = 20
LONG_WINDOW = 50
SESSIONS_PER_YEAR = 252

# Absolute daily return thresholds. A move above the last one is treated as a bad price or a stock split.
NOTABLE_MOVE = 0.02
EXTREME_MOVE = 0.05
MAX_PLAUSIBLE_MOVE = 0.5
