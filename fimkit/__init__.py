"""fimkit: frequent-itemset mining on Spark DataFrames.

Numeric tables are binned into decile items, rows become transactions
(``items array<string>``), and items and item pairs are counted in one
aggregation pass. Longer itemsets come from MLlib's FP-Growth or from a
level-wise (Apriori) miner built from joins. Every operator is a function
from DataFrame to DataFrame; nothing is collected to the driver except
values whose size is bounded by the schema (cutpoints, per-feature counts)
or a single scalar.

Packages:
    functions  column expressions (bins, item labels, item-set cleaning, thresholds)
    operators  DataFrame operators (discretise, count, mine, rank, sweep, rules, sketches)
    sources    declared schemas, readers and writers
    plans      ready-made jobs over the collisions, product, basket and sweep tables
    streaming  Structured Streaming ingest and running counts
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
