"""Delivery dates of the warehouse files.

The first delivery is as of 2024-07-01 and is stamped at its midnight; the
customer and employee files are reloaded a day later.  Orders and events go on
arriving for a week, which is complete as of 2024-07-08.
"""

import datetime as dt

FIRST_AS_OF = dt.date(2024, 7, 1)
FIRST_NOW = dt.datetime(2024, 7, 1, 0, 0, 0)
RELOAD_AS_OF = dt.date(2024, 7, 2)
EARLIER_REFRESH = dt.date(2024, 6, 1)  # a refresh before the first delivery was complete
SECOND_AS_OF = dt.date(2024, 7, 8)
SECOND_NOW = dt.datetime(2024, 7, 8, 0, 0, 0)
