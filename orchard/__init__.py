"""orchard: data-mining jobs on Spark DataFrames.

Frequent itemsets over viewer and movie baskets, item-based collaborative
filtering and ALS rating prediction with their evaluation, centroid-linkage
clustering of measured specimens, parsing of landed text files, and streaming
maintenance of the same tables.  Every operator is a function over DataFrames
so that Catalyst plans, prunes and distributes the work.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
