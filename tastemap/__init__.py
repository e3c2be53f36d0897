"""tastemap: collaborative filtering and matrix factorisation on Spark DataFrames.

The library turns a log of user-item ratings into ranked recommendations. It
covers parsing raw rating and catalogue text, cleaning and profiling the
rating log, capping heavy users and items, cosine and Pearson similarity,
nearest neighbours, user-based and item-based neighbourhood scoring, and
explicit-rating matrix factorisation (Spark ML ALS) with a fixed hold-out
split, grid search and RMSE evaluation against a mean baseline. Streaming
jobs keep ingested ratings, current ratings, counts, similarities and
recommendations up to date as a rating feed lands.

Every function takes and returns DataFrames (or writes tables) so Catalyst
plans the work and nothing whole passes through the Spark driver.
"""

__version__ = "0.1.0"
