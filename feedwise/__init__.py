"""feedwise: a feed recommender's data work as Spark jobs.

The library turns an interaction log plus user and post tables into
profiles, repeatable samples, time splits, features, a like classifier,
evaluation metrics and per-user top-k recommendations. Every job is a
function from DataFrames (or a data folder) to a DataFrame, so Catalyst
plans the whole chain and nothing passes through the driver whole.
"""

__version__ = "0.1.0"
