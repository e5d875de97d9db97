"""usagelens: Spark jobs for analysing how people use social platforms.

The package reads raw per-user export records (as a table or as CSV export
files), cleans them, summarises them per platform, stores the summary and
derives report tables from it: rankings, quadrants, correlations, k-means
segments and run-log comparisons.  Every transformation is a DataFrame plan
so Catalyst and AQE choose the physical strategy.
"""

__version__ = "0.1.0"
