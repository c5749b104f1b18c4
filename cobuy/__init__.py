"""cobuy: market-basket analysis on Spark.

Raw till line items are cleaned, grouped into baskets and mined for frequent
itemsets and association rules (support, confidence, lift). The rules feed
cross-sell rankings, per-product recommendations, category roll-ups, an
association graph and quality summaries. Every stage takes and returns Spark
DataFrames, so no result has to fit on one machine.
"""

__version__ = "0.1.0"
