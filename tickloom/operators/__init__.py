"""DataFrame-to-DataFrame transformations that perform no writes.

The operators handle two kinds of table, which scale differently.

A *series* has one row per ticker per day or week. Rows per ticker are bounded by the date range (a century of daily
bars is 36,525 rows), so there are no hot keys and a window partitioned by ticker is safe for any number of tickers.

A *log* (the quote feed, signals, predictions, runs) can have unbounded rows per key. To avoid skew, it is reduced to
a series before the shuffle, or its hot keys are split; see `ordering` and `joins` for the helpers.
"""
