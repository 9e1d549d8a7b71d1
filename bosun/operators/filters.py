"""Row filters: time windows, calendar years, product names, blanks and name search."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bosun.functions import dates, forms, text


def filter_modified_window(orders: DataFrame, lo: str, hi: str, column: str = "modifiedOn") -> DataFrame:
    """Orders whose ISO `modifiedOn`, read as wall-clock time in its own offset, is in `[lo, hi)`."""
    return orders.where(dates.in_window(dates.iso_wall_clock(column), lo, hi))


def filter_modified_year(orders: DataFrame, year: int, column: str = "modifiedOn") -> DataFrame:
    """Orders modified (wall-clock) in the calendar year: the half-open full year."""
    lo, hi = dates.year_bounds(year)
    return filter_modified_window(orders, lo, hi, column)


def filter_calendar_year(rows: DataFrame, year: int, column: str = "created_on") -> DataFrame:
    """Rows whose `timestamp_ntz` column lies in the year, as a range the scan can push down."""
    return rows.where(dates.in_year(column, year))


def product_predicate(name: Column, mode: str, patterns: Iterable[str]) -> Column:
    """Product-name match in one of four modes: suffix, exact, like, ilike. Null never matches."""
    patterns = tuple(patterns)
    if mode == "suffix":
        return forms.ends_with_any(name, patterns)
    if mode == "exact":
        return forms.is_one_of(name, patterns)
    if mode in ("like", "ilike"):
        cond = None
        for p in patterns:
            c = name.like(p) if mode == "like" else name.ilike(p)
            cond = c if cond is None else (cond | c)
        return F.coalesce(cond, F.lit(False))
    raise ValueError(f"unknown product match mode: {mode!r}")


def filter_product_lines(lines: DataFrame, mode: str, patterns: Iterable[str], column: str = "product_name") -> DataFrame:
    """Stored lines whose product name matches (see `product_predicate`)."""
    return lines.where(product_predicate(F.col(column), mode, patterns))


def filter_orders_by_product(orders: DataFrame, suffixes: Iterable[str]) -> DataFrame:
    """Orders with any line whose product name ends with a listed name; each order once."""
    suffixes = tuple(suffixes)
    hit = F.exists("lineItems", lambda li: forms.ends_with_any(li.getField("productName"), suffixes))
    return orders.where(F.coalesce(hit, F.lit(False)))


def non_blank(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.isNotNull() & (col != F.lit(""))


def filter_non_blank(rows: DataFrame, column: str) -> DataFrame:
    """Drop rows whose value is null or ''; white-space-only values stay."""
    return rows.where(non_blank(column))


def search_names(rows: DataFrame, term: str | None, column: str = "member_name") -> DataFrame:
    """Case-insensitive substring search with a trimmed term; `%` and `_` stay wildcards.

    An empty or all-space term keeps every row with a name.
    """
    return rows.where(text.matches_term(column, term))
