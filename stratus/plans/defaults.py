"""Parameters of the example scenario: observations from 2025-03-01 to 2025-05-31 (UTC)."""

REPORT_DAY = "2025-04-15"
SPAN_FIRST_DAY = "2025-03-01"
SPAN_LAST_DAY = "2025-05-31"
SPAN_FIRST_HOUR = "2025-03-01 00:00:00"
SPAN_HOURS = 2208
BACKLOG_FIRST = "2025-03-01 01:00:00"
BACKLOG_LAST = "2025-06-01 00:00:00"
COLLECTION_RUN = "2025-06-01 00:00:00"
EXPORT_RUN = "2025-06-01 00:15:00"
GAUGE_WINDOW_END = "2025-04-15 06:00:00"
GAUGE_INSTANT = "2025-06-01 00:00:00"
PUBLISH_INSTANT = "2025-05-15 12:00:00"
FORECAST_START = "2025-05-15"
FORECAST_END = "2025-05-31"
MERGE_DAY = "2025-04-15"
WAITING_STAGE = "staged"
WAITING_LIMIT = 100
EXPORT_BATCH = 100
