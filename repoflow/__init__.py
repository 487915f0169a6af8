"""repoflow: Spark jobs that analyse code-repository activity gathered from a search feed.

Observations of repositories (one row per repository per poll) are kept as one state row per
repository, then summarised per programming language: how many repositories were collected,
how many were pushed to recently, their mean star count and the most frequent description
words.  The same DataFrame operators run over stored tables and inside Structured Streaming.

Layout:

* ``sources``   - readers for the landed tables, search responses and wire lines.
* ``functions`` - column expressions: text cleaning, tokenising, time parsing, JSON payloads.
* ``operators`` - DataFrame -> DataFrame building blocks (state, metrics, words, activity, ...).
* ``plans``     - complete jobs ``(spark, folder) -> DataFrame`` over a folder of tables.
* ``sinks``     - table, text and versioned outputs.
* ``streaming`` - checkpointed streaming jobs built on the same operators.
"""

__version__ = "0.1.0"
