"""Transaction-risk analytics on Spark: prepare data, train and gate fraud models, score, monitor and alert."""

__version__ = "0.1.0"
