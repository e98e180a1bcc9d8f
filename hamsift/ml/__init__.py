"""Feature transformers and metrics for ``pyspark.ml``, compatible with its built-in stages."""
