"""Weather observations on Spark: fetch, clean, store, report and analyse."""

__version__ = "0.1.0"
