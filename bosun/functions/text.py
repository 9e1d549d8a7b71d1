"""String column expressions used by the reports.

All of them are built-in Spark expressions, so they run inside the JVM and
whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bosun import config

# Leading or trailing Unicode white space (tabs, newlines, no-break spaces, ...).
_EDGE_SPACE = r"(?U)^\s+|\s+$"
# A run of characters that are not Unicode letters, digits or underscore, or one underscore.
_NON_WORD_RUN = r"[^\p{L}\p{N}_]+|_"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank(c: Column | str) -> Column:
    """Null as the empty string, the reports' spelling of a missing value."""
    return F.coalesce(_col(c), F.lit(""))


def full_name(first: Column | str, last: Column | str) -> Column:
    """First name, a space, last name; missing parts count as ''."""
    return F.concat(blank(first), F.lit(" "), blank(last))


def format_address(
    address1: Column | str,
    address2: Column | str,
    city: Column | str,
    state: Column | str,
    postal_code: Column | str,
) -> Column:
    """`a1 a2, city, state zip`.

    A null second line is skipped; an empty one still adds its space.
    """
    a2 = _col(address2)
    street = F.concat(blank(address1), F.when(a2.isNotNull(), F.concat(F.lit(" "), a2)).otherwise(F.lit("")))
    return F.concat(street, F.lit(", "), blank(city), F.lit(", "), blank(state), F.lit(" "), blank(postal_code))


def strip_space(c: Column | str) -> Column:
    """Remove surrounding Unicode white space, including tabs and newlines; keep inner spaces."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def class_name(c: Column | str) -> Column:
    """Roster name of a booking type: each non-word run and each underscore becomes one space."""
    return F.regexp_replace(_col(c), _NON_WORD_RUN, " ")


def email_from_description(c: Column | str, prefix: str = config.CHARGE_PREFIX) -> Column:
    """Buyer email from `Charge for <email>`; '' for other or missing descriptions."""
    d = _col(c)
    rest = F.substring(d, len(prefix) + 1, 1 << 30)
    return F.when(d.startswith(prefix), strip_space(rest)).otherwise(F.lit(""))


def double_text(c: Column | str) -> Column:
    """A decimal text printed as the shortest double form with at least one decimal digit.

    `50.00` gives `50.0`. Spark writes doubles of 10^7 and above in exponent
    form; those are rewritten in plain digits so large amounts read the same.
    Non-numeric text gives null.
    """
    d = _col(c).try_cast("double")
    short = d.cast("string")
    plain = F.regexp_replace(F.regexp_replace(short.try_cast("decimal(38,10)").cast("string"), "0+$", ""), r"\.$", ".0")
    return F.when(d.isNull(), F.lit(None)).when(F.abs(d) >= F.lit(1e7), plain).otherwise(short)


def dollar_text(c: Column | str) -> Column:
    """Ledger money text: `$` and the amount as a float (`50.00` gives `$50.0`)."""
    return F.concat(F.lit("$"), double_text(c))


def like_term(term: str | None) -> str:
    """LIKE pattern for a case-insensitive substring search of a trimmed term.

    `%` and `_` in the term stay wildcards; a backslash is taken literally.
    """
    t = (term or "").strip().lower().replace("\\", "\\\\")
    return f"%{t}%"


def matches_term(c: Column | str, term: str | None) -> Column:
    """Lower-cased value contains the trimmed, lower-cased term (LIKE wildcards kept)."""
    return F.lower(_col(c)).like(like_term(term))
