"""Default campaign parameters for jobs and reports."""

from datetime import datetime

KEYWORD = "SLC"
DAYS = 7
SERVER_MIN = 0
SERVER_MAX = 12

# Raw operator input for the package reports, including wildcards and typos.
LISTED_KEYWORDS = (KEYWORD, "s_c%16g", "ÉDITION")
RAW_EXCLUDE_IDS = "3, 8,,x,8,9999"

# Snapshot time of the billing tables. Eligibility never depends on the system clock, so previews,
# runs and restarts give the same result. Pass ``as_of`` when using a different snapshot.
AS_OF = datetime(2026, 7, 1)

# End time of the change feed that follows the snapshot.
FEED_END = datetime(2026, 7, 15)
