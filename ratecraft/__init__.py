"""ratecraft: analyse and predict user-item ratings with Spark.

Reads landed rating facts, catalogue lines and a feed of new rating lines;
cleans and joins them; answers exploratory questions; clusters popular
items; and fits, tunes and validates a regularised additive rating model
with a smooth weekly time effect. Everything runs as DataFrame and MLlib
jobs, so it scales with the cluster.
"""
