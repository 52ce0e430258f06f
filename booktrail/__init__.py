"""Book-sales loading and reporting on Spark.

Staged catalogue and sales files are checked against ordered data-quality
rules, failures go to an error log, valid sales are typed and upserted into a
fact table, and the fact table is reported on, as XML and as aggregates.
"""

__version__ = "0.1.0"
