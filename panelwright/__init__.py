"""Build country-by-quarter policy panels and fit policy reaction models on Spark."""

__version__ = "0.1.0"
