"""Structured Streaming jobs that update tables as lines, samples and reports arrive.

Each `start_*` function starts a query on any streaming DataFrame and returns the running query. The
corresponding job runs it on an input table, processes all available data and returns the stored result.
Rows may arrive out of order and arbitrarily late, so no watermarks are used and late data is never dropped.
"""
