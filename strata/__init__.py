"""strata: a Spark-first bronze/silver/gold retail data pipeline.

The package turns landing files (YAML orders, JSON customers, delimited
product catalogues) and the already-parsed load history into bronze, silver
and gold tables, plus reporting extracts and metrics.  Every operator is a
plain function over Spark DataFrames or Columns, composed with
``DataFrame.transform``; nothing is collected to the driver.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
