"""Incremental jobs on Structured Streaming: running station means and word counts.

Both keep their running totals in Spark's state store, record progress in a
checkpoint folder (so a stopped query resumes without losing or re-counting
files), and publish the whole current result after every micro-batch as a
new numbered version of an output table.
"""
