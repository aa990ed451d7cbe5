"""churnwise: subscriber retention analytics on Spark.

The library rebuilds subscription periods from billing event logs, selects and
labels the subscribers running on a cut-off day, turns their viewing and
community activity into per-user features over a long and a short look-back
window, and scores churn with a cross-validated logistic regression.  Every
step is a DataFrame -> DataFrame function, so the whole population is
processed on the cluster.
"""

from churnwise.config import RetentionConfig

__all__ = ["RetentionConfig"]
