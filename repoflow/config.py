"""Defaults of the analytics job.  Every job takes these as parameters; these are the values
the dashboard was built around."""

from __future__ import annotations

# Length of one analytics batch and of the "recently pushed" window, in seconds.
BATCH_SECONDS = 60
RECENT_SECONDS = 60

# Number of words in a top-words list, points in the activity trend, and repositories in the
# "recently updated" list of one feed (the search page size).
TOP_WORDS = 10
TREND_POINTS = 5
RECENT_REPOS = 50

# Order in which the poller concatenates the per-language feeds of one poll.
FEED_ORDER = ("CSHARP", "JAVA", "PYTHON")

# Order of languages in the plain-text run report.
REPORT_ORDER = ("PYTHON", "JAVA", "CSHARP")

# Field separator of a wire line: a TAB followed by a colon.
WIRE_SEPARATOR = "\t:"

# Upper bound on the rows of the language configuration table that a job brings to the driver
# (it is a small dimension table; a larger one is rejected rather than broadcast).
MAX_CONFIGURED_LANGUAGES = 1000
