"""Default dates and run ids for the predefined queries."""

from datetime import UTC, date, datetime

NOW = datetime(2023, 6, 1, tzinfo=UTC)
LAST_MONTH = datetime(2023, 5, 1, tzinfo=UTC)
FIRST_DAY = date(2023, 3, 1)
LAST_DAY = date(2023, 5, 31)

# Models are trained on data scraped before these cutoffs.
TRAINING_CUTOFF = datetime(2023, 5, 15, tzinfo=UTC)
DELISTING_CUTOFF = datetime(2023, 4, 20, tzinfo=UTC)

FINDER_RUN, SCRAPER_RUN = 1000, 1001
