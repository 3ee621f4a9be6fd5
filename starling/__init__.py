"""starling: a PySpark sales warehouse.

Turns delivered sales CSV extracts into a raw (bronze) table and a cleansed
star schema (silver) with Type 2 customer and product history, a date
dimension and a sales fact table, plus the quality and sales reports built on
them. Everything is a DataFrame transformation or a Spark job.
"""

__version__ = "0.1.0"
