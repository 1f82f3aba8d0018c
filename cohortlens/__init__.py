"""cohortlens: Spark-native auditing, cleaning, labelling and analysis of cohort record exports.

Operators are plain functions from DataFrames to DataFrames. They take column names and rule
parameters; the birth-register study constants live in :mod:`cohortlens.presets`.
"""

__version__ = "0.1.0"
