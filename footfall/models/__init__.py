"""Models trained on the library's tables with Spark ML or plain aggregations.

Each function trains only on the rows passed to it as training data; callers are responsible for
the train/test split.
"""

SEED = 17
