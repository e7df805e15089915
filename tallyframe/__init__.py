"""tallyframe: Spark DataFrame reports for in-game purchases, an online school and
property listings, built from reusable, schema-independent operators.

Every report is a lazily built DataFrame made of built-in Spark expressions, so Catalyst
prunes columns, pushes filters into the Parquet scan and plans the joins; nothing is
collected to the driver except bounded samples and one-row summaries.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
