"""Analytics on the user-repository graph.

Iterative algorithms materialize intermediate results in the shared scratch folder. This truncates
the lineage and makes both sides of the next join plain shuffles, so adaptive query execution can
split the partitions skewed by hub nodes.
"""
