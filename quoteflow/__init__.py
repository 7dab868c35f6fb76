"""quoteflow: limit order book analytics on Spark.

Raw depth and trade feeds become sequence-validated book rows, integrity
reports, microstructure features and forward labels, walk-forward validated
classifiers and after-fee signal evaluations. Every stage is a DataFrame
function, so the same code runs on a laptop and on a cluster.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
