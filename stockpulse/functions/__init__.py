"""Column expressions shared by the jobs: cleaning, keys and exact ratios.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from stockpulse.functions.cleaning import day_first_date, iso_date, money
from stockpulse.functions.keys import trimmed

__all__ = ["day_first_date", "iso_date", "money", "trimmed"]
