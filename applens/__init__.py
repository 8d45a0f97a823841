"""applens: credit-applicant analytics on Spark.

Loads five applicant source tables, joins them on the taxpayer key, reads
measure text as numbers, validates rows with configurable rules and answers
portfolio, data-quality, history and model questions as lazy DataFrames.
"""

__version__ = "0.1.0"
