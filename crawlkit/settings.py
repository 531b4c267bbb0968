"""Operating constants of the crawler, used as keyword defaults throughout.

These values set the pacing and retry behaviour that the crawled API expects.
"""

import datetime as _dt

# Snapshot time of the stored tables: 2024-01-15 00:00:00 UTC.
AS_OF = _dt.datetime(2024, 1, 15, tzinfo=_dt.timezone.utc)

# Spacing between two calls of one token, in milliseconds (5,000 calls per hour).
SPACING_MS = 720
# Lead time before the first slot of a token with no queued rows, in milliseconds.
IDLE_LEAD_MS = 3000
# A token takes new work while it has at most this many queued rows.
QUEUE_THRESHOLD = 50
# Requests planned per token on each refill.
PER_TOKEN = 150
# Failures after which a request is given up.
MAX_RETRIES = 10
# Delay added to every queued row of a token per throttled answer, in seconds.
THROTTLE_SHIFT_SECS = 7
# Queue rows more overdue than this are dropped, in seconds.
EXPIRY_DEPTH_SECS = 120
# Half-width of the claim window around the dispatch time, in milliseconds.
CLAIM_WINDOW_MS = 100
# Items per page requested from the API.
PER_PAGE = 100
# Stored error texts are cut to this many characters.
ERROR_LIMIT = 4096
# Collection suffix of issue comments.
COMMENTS_SUFFIX = "/comments"
# Gap that separates two activity sessions of a token, in seconds.
SESSION_GAP_SECS = 300

# Status codes that mean the token is throttled.
THROTTLE_STATUSES = (403, 429)
# Author associations of maintainers.
MAINTAINER_ASSOCIATIONS = ("OWNER", "MEMBER", "COLLABORATOR")

# Queue states.
STATE_UNPROCESSED = "unprocessed"
STATE_TO_PROCESS = "to_process"
STATE_PROCESSED = "processed"
# Issue states.
ISSUE_TODO = "TO_DO"
ISSUE_DONE = "DONE"

# Largest table, in rows, that operators broadcast to every executor.
BROADCAST_MAX_ROWS = 2_000_000
# A top-k over at most this many rows looks for no cut-off first: one task may take them all.
TOP_K_FEW_ROWS = 1_000_000
# Largest planning budget, in rows, that is ranked in a single task.
LOCAL_RANK_MAX_ROWS = 500_000
