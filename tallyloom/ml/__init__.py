"""Feature encoding, validation and metrics built on ``pyspark.ml``."""
