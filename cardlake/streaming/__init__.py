"""Structured Streaming jobs: the transaction feed into the transaction table and
into running aggregates, per-branch daily totals with a lateness bound, and
customer edits applied as they arrive.

Jobs that maintain tables use ``foreachBatch`` with the micro-batch id as the
version number of an idempotent, commit-marked write (see ``plans.loading``):
after a stop, Spark replays an unfinished batch with the same id and the write
simply happens again, so nothing is lost or doubled.
"""
