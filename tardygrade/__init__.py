"""Payment-default scoring on Spark: from billing files to validated default probabilities."""

__version__ = "0.1.0"
