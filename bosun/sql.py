"""Reference SQL (DuckDB dialect) for the jobs, as an independent statement of their results.

Each `.sql` file lives beside the code of the query it checks and reads the
landed tables as views under their own names. The SQL is written the
other way round from the Spark jobs (explode and aggregate instead of
array functions, window ranking instead of as-of carry-forward), so the
two agreeing is evidence that both say what the report means. Parameters
are those of the jobs (`bosun.jobs.common`).
"""

from __future__ import annotations

from importlib import resources
from string import Template

from bosun import config
from bosun.jobs import common


def _read(package: str, name: str) -> str:
    return resources.files(package).joinpath(name).read_text(encoding="utf-8")


def _quote(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def _ends_with_any(column: str, suffixes) -> str:
    return "(" + " OR ".join(f"ends_with({column}, '{s}')" for s in suffixes) + ")"


def _wall(column: str) -> str:
    return f"CAST(regexp_extract({column}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9:.]+') AS TIMESTAMP)"


def _year_scope(column: str, year: int) -> str:
    w = _wall(column)
    return f"{w} >= TIMESTAMP '{year:04d}-01-01' AND {w} < TIMESTAMP '{year + 1:04d}-01-01'"


def _years_scope(column: str, years) -> str:
    return f"year({_wall(column)}) IN ({', '.join(str(y) for y in years)})"


def parsed_orders(scope: str, qualify_products, moorings: bool = True, exact: bool = False) -> str:
    """The wide parsed-orders CTEs for orders in `scope` with a line ending with (or, `exact`, equal to) a product."""
    membership = _ends_with_any("li.productName", config.MEMBERSHIP_SUFFIXES)
    mooring = f"li.productName IN ({_quote(config.MOORING_NAMES)})" if moorings else "FALSE"
    qualify = f"li.productName IN ({_quote(qualify_products)})" if exact else _ends_with_any("li.productName", qualify_products)
    return Template(_read("bosun.plans", "parsed_orders.sql")).safe_substitute(
        scope=scope,
        qualify=qualify,
        membership=membership,
        mooring=mooring,
    )


def _report(name: str, parsed: str, **params) -> str:
    return Template(_read("bosun.plans", f"{name}.sql")).safe_substitute(parsed_orders=parsed, **params)


def _plain(package: str, name: str, **params) -> str:
    return Template(_read(package, f"{name}.sql")).safe_substitute(**params)


def oracle_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL with the jobs' parameters filled in."""
    y = common.ORDER_YEAR
    ly = common.LINE_YEAR
    in_year = _year_scope("modifiedOn", y)
    out = {
        "orders_report": _report("orders_report", parsed_orders(in_year, config.ORDER_REPORT_PRODUCTS)),
        "memberships_report": _report("memberships_report", parsed_orders(in_year, config.MEMBERSHIP_SUFFIXES)),
        "moorings_report": _report("moorings_report", parsed_orders(in_year, config.MOORING_REPORT_PRODUCTS)),
        "backfill_services": _report("backfill_services", parsed_orders(in_year, config.MOORING_REPORT_PRODUCTS)),
        "parse_orders": _report("parse_orders", parsed_orders("TRUE", config.ORDER_REPORT_PRODUCTS)),
        "membership_history": _report(
            "membership_history",
            parsed_orders(_years_scope("modifiedOn", common.HISTORY_YEARS), config.MEMBERSHIP_SUFFIXES, moorings=False),
        ),
        "non_renewed_members": _report(
            "non_renewed_members",
            parsed_orders(_years_scope("modifiedOn", common.EARLIER_YEARS), config.MEMBERSHIP_SUFFIXES, moorings=False),
            year=f"{y:04d}",
            next_year=f"{y + 1:04d}",
        ),
        "unpivot_household": _report("unpivot_household", parsed_orders("TRUE", config.MEMBERSHIP_SUFFIXES)),
        "extract_membership_form": _report(
            "extract_membership_form", parsed_orders("TRUE", config.MEMBERSHIP_SUFFIXES, moorings=False)
        ),
        "extract_children": _report("extract_children", parsed_orders("TRUE", config.MEMBERSHIP_SUFFIXES, moorings=False)),
        "photo_consent": _report("photo_consent", parsed_orders("TRUE", config.MEMBERSHIP_SUFFIXES, moorings=False)),
        "extract_mooring_form": _report(
            "extract_mooring_form", parsed_orders("TRUE", config.MOORING_NAMES, exact=True)
        ),
    }
    latest = _read("bosun.sources", "latest_orders.sql")
    events = _read("bosun.plans", "booking_events.sql")
    params = {
        "line_year": f"{ly:04d}",
        "next_line_year": f"{ly + 1:04d}",
        "year": f"{y:04d}",
        "next_year": f"{y + 1:04d}",
        "prev_year": f"{y - 1:04d}",
        "earlier_years": ", ".join(str(e) for e in common.EARLIER_YEARS),
        "window_lo": common.WINDOW[0],
        "window_hi": common.WINDOW[1],
        "latest_orders": latest,
        "booking_events": events,
        "members_by_year": _read("bosun.plans", "members_by_year.sql"),
        "parsed_orders": parsed_orders("TRUE", config.MEMBERSHIP_SUFFIXES),
        "search_term": common.SEARCH_TERM.strip().lower(),
    }
    params["person_entries"] = _plain("bosun.operators", "person_entries", **params)
    by_package = {
        "bosun.plans": (
            "member_directory_search",
            "mooring_roster",
            "member_directory_nested",
            "commerce_transactions_report",
            "balance_transactions_report",
            "payment_reconciliation",
            "appointment_state",
            "route_schedule_events",
            "combined_ledger",
            "reservations_report",
            "cents_to_net",
            "email_from_description",
            "balance_dates",
            "sum_processing_fees",
            "normalize_balance_transactions",
            "project_appointments",
            "sanitize_class_names",
            "ledger_price_text",
            "verify_membership",
            "enrich_events",
            "locate_appointments",
            "delete_rows_by_key",
            "update_rows_by_key",
            "class_ledger",
            "ledger_stream",
            "append_report_rows",
            "member_booking_activity",
            "lesson_roster_answers",
            "renewal_summary",
            "normalize_commerce_transactions",
            "search_names",
            "distinct_directory_rows",
        ),
        "bosun.sources": (
            "scan_orders",
            "scan_commerce_transactions",
            "scan_balance_transactions",
            "scan_order_tables",
            "decode_schedule_webhooks",
            "decode_order_webhooks",
        ),
        "bosun.operators": (
            "filter_calendar_year",
            "filter_product_lines",
            "filter_non_blank",
            "flag_sibling_line",
            "lateral_attributes",
            "clean_phone_answers",
            "mooring_row",
            "unnest_form_entries",
            "lookup_next_entry",
            "lookup_primary_name",
            "last_value_by_label",
            "any_line_flag",
            "money_value",
            "project_order_header",
            "billing_display",
            "distinct_customers",
            "except_customers",
            "orders_for_customers",
            "union_years",
            "filter_modified_window",
            "filter_orders_by_product",
            "flatten_order_lines",
        ),
    }
    for package, names in by_package.items():
        for name in names:
            out[name] = _plain(package, name, **params)
    return out
