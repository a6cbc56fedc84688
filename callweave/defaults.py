"""Default dates and thresholds shared by the reports and the CLI."""

# Snapshot dates of the relation table.
GRAPH_SNAPSHOT = "20170606"
PREVIOUS_SNAPSHOT = "20170807"
LATEST_SNAPSHOT = "20171008"
NEXT_SNAPSHOT = "20171019"

# Call graph labels are derived from accounts and listings created before this date.
LABEL_DATE = "2017-06-07"

# A contact counts as registered in a review if its account was created before this date.
REGISTERED_BEFORE = "2017-08-01"

# Registration date range of a cohort: start inclusive, end exclusive.
COHORT_START = "2017-08-01"
COHORT_END = "2017-09-01"

# End of the observation window; the risk list is complete up to this time.
OBSERVED_UNTIL = "2017-10-19 13:58:45"

# Call duration, in seconds, that a pair of phones must exceed to form an edge of the call graph.
MIN_DURATION = 10

# A phone with more contacts than this is treated as a dialler or service number, not a personal contact.
MAX_PERSONAL_CONTACTS = 100

# Registrations per cohort in a review batch, and vertices shown in a graph summary.
REVIEW_BATCH_SIZE = 500
TOP_VERTICES = 10

# Maximum entries per row when a vertex's list is split into blocks.
BLOCK_SIZE = 1_000
