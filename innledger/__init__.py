"""A hotel booking warehouse on Spark: validated loads, a dimensional model and its reports."""

__version__ = "0.1.0"
