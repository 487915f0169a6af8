"""Checkpointed Structured Streaming jobs.

What a job must remember - repository state, totals, word counts, keys already seen - is in Spark's state store.
Spark's checkpoint ties it to the files read so far, so a job that was stopped or failed goes on where it was.
"""
