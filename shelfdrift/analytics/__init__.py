"""DataFrame transformations for analyzing the listing history and the post ledger.

Rows are aggregated to one per date before any window function, so window partition size is bounded
by the number of dates rather than by the frequency of a shop, keyword or title.
"""
