"""Column expressions (text, dates, money, forms) built from Spark's built-in functions."""

from bosun.functions import dates, forms, money, text

__all__ = ["dates", "forms", "money", "text"]
