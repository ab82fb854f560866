"""Default values of the ``as_of`` argument.

Jobs never read the system clock, so reruns and replays are deterministic. The CLI reads it once
and passes the value to the job.
"""

from datetime import datetime

# Export time of the stored tables; the default ``as_of`` for reports and maintenance jobs.
SNAPSHOT_TIME = datetime(2025, 2, 28, 12)

# Cutoff time of the feeds; the default ``as_of`` for the jobs that apply them.
BACKLOG_TIME = datetime(2025, 3, 14, 12)
