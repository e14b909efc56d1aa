"""Default trigger intervals of the three jobs. Audits measure lateness and coverage against them."""

from datetime import timedelta

POLL_INTERVAL = timedelta(seconds=300)
COMMIT_INTERVAL = timedelta(seconds=5)
REFRESH_INTERVAL = timedelta(minutes=5)
