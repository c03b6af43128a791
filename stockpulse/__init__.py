"""stockpulse: stock and sales reporting on Spark.

Raw supplier, customer, product, purchase, receipt and sales extracts are
cleaned into a typed dimensional warehouse, a daily stock ledger is derived for
every product, and the ledger feeds on-hand, stockout, overstock and turnover
reports. Every step is a DataFrame function built on Spark's own operators.
"""

__all__ = ["schemas"]
