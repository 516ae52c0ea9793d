"""Default evaluation instants.

The event history that ships with the project runs from 2024-03-04 to
2024-03-31; reports are evaluated in the early afternoon of its last day, the
alert run just after the like burst of 2024-03-27, and the outage check just
after the feed outage of 2024-03-20. Jobs in production pass ``as_of``
explicitly (the scheduler's logical time).
"""

import datetime as dt

REPORT_AS_OF = dt.datetime(2024, 3, 31, 14, 50)
ALERT_AS_OF = dt.datetime(2024, 3, 27, 19, 50)
OUTAGE_AS_OF = dt.datetime(2024, 3, 20, 5, 50)
# Morning time at which the daily reports run for the previous day.
REPORT_DELAY = dt.timedelta(days=1, hours=11)
BACKFILL_FIRST_DAY = dt.date(2024, 3, 5)
BACKFILL_LAST_DAY = dt.date(2024, 3, 31)
