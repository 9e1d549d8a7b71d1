"""All-or-nothing insertion of order deliveries into the line table.

Deliveries are taken in `(received_at, event_id)` order. A delivery is
stored whole, or not at all, when:

1. none of its line ids is stored already, repeated within it, or held by
   an earlier stored delivery ('duplicate_id');
2. `orderNumber`, `createdOn`, `modifiedOn` and every line id are present
   ('missing_key');
3. every text value fits its declared column length ('too_long');
4. every amount fits `decimal(10,2)` ('overflow').

A rejected delivery reserves no ids, so whether a delivery is stored can
depend on a chain of earlier conflicts. `resolve_conflicts` settles this
without a sequential loop over rows: in each round, every undecided
delivery that is the earliest holder of all its ids is stored, and every
later delivery sharing an id with one of those is rejected. The earliest
undecided delivery is always stored, so the rounds end; deliveries of
distinct orders never conflict, so in practice one or two rounds suffice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bosun import config
from bosun.functions import money
from bosun.operators.joins import broadcast_if_small
from bosun.operators.orders import line_column_map, order_line_columns

OUTCOME_COLUMNS = ("event_id", "order_number", "status", "reason", "lines_stored")


def _order_key() -> Column:
    return F.struct(F.col("received_at"), F.col("event_id"))


def _too_long(line: Column) -> Column:
    checks = [F.coalesce(F.length(line.getField(c)) > limit, F.lit(False)) for c, limit in config.LINE_TEXT_LIMITS.items()]
    out = checks[0]
    for c in checks[1:]:
        out = out | c
    return out


def _overflow(order: Column) -> Column:
    """Some amount is a number that does not fit `decimal(10,2)`."""

    def over(m: Column) -> Column:
        v = m.getField("value")
        return F.coalesce(v.try_cast("double").isNotNull() & v.try_cast(money.STORED_MONEY_TYPE).isNull(), F.lit(False))

    totals = [over(order.getField(f)) for f in ("subtotal", "shippingTotal", "discountTotal", "taxTotal", "refundedTotal", "grandTotal")]
    any_total = totals[0]
    for t in totals[1:]:
        any_total = any_total | t
    lines = F.coalesce(F.exists(order.getField("lineItems"), lambda li: over(li.getField("unitPricePaid"))), F.lit(False))
    return any_total | lines


def deliveries(decoded: DataFrame) -> DataFrame:
    """Decoded deliveries with their line ids and their own (order-independent) check results.

    Columns: event_id, received_at, order_number, accepted, ids, self_dup,
    static_reason ('missing_key', 'too_long', 'overflow' or null).
    """
    o = F.col("order")
    items = o.getField("lineItems")
    def text_fields(li: Column) -> Column:
        cols = line_column_map(li)
        return F.struct(*[cols[name].alias(name) for name in config.LINE_TEXT_LIMITS])

    flat_lines = F.transform(items, text_fields)
    ids = F.transform(items, lambda li: li.getField("id"))
    # The line columns read order fields by name, so lift the order's fields to the top level first.
    lifted = decoded.select("event_id", "received_at", "accepted", "order_number", "order", "order.*")
    staged = lifted.select(
        "event_id",
        "received_at",
        "accepted",
        "order_number",
        "order",
        F.coalesce(ids, F.array().cast("array<string>")).alias("ids"),
        flat_lines.alias("_lines"),
    )
    non_null_ids = F.filter("ids", lambda x: x.isNotNull())
    missing = (
        o.getField("orderNumber").isNull()
        | o.getField("createdOn").isNull()
        | o.getField("modifiedOn").isNull()
        | F.coalesce(F.exists("ids", lambda x: x.isNull()), F.lit(False))
    )
    # Order fields repeat on every line, so checking each line's text columns covers them too.
    too_long = F.coalesce(F.exists("_lines", _too_long), F.lit(False))
    return staged.select(
        "event_id",
        "received_at",
        "accepted",
        "order_number",
        "order",
        "ids",
        (F.size(non_null_ids) != F.size(F.array_distinct(non_null_ids))).alias("self_dup"),
        F.when(~F.col("accepted"), F.lit(None))
        .when(missing, F.lit("missing_key"))
        .when(too_long, F.lit("too_long"))
        .when(_overflow(o), F.lit("overflow"))
        .alias("static_reason"),
    )


def stored_conflicts(candidates: DataFrame, stored_ids: DataFrame) -> DataFrame:
    """Event ids of deliveries with a line id that is already stored.

    The stored table is the large side: it is scanned for its `id` column
    only and joined against the batch's ids, which are broadcast when their
    counted size allows (a micro-batch's ids nearly always do), so the
    stored table is not shuffled.
    """
    batch_ids = candidates.select("event_id", F.explode("ids").alias("id")).where(F.col("id").isNotNull())
    return stored_ids.select("id").join(broadcast_if_small(batch_ids), "id", "inner").select("event_id").distinct()


def resolve_conflicts(
    candidates: DataFrame, cut_lineage: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Event ids of the candidates stored by sequential insertion in `(received_at, event_id)` order.

    `candidates` holds deliveries that pass every other check:
    (event_id, received_at, ids). `cut_lineage` (e.g. `DataFrame.checkpoint`)
    is applied to the undecided set between rounds.
    """
    cut = cut_lineage or (lambda df: df)
    undecided = candidates.select("event_id", "ids", _order_key().alias("ord"))
    stored: DataFrame | None = None
    while True:  # each round stores the earliest undecided delivery at least
        holders = undecided.select("event_id", "ord", F.explode("ids").alias("id"))
        first = holders.groupBy("id").agg(F.min("ord").alias("first_ord"))
        blocked = holders.join(first, "id").where(F.col("first_ord") < F.col("ord")).select("event_id").distinct()
        winners = undecided.join(blocked, "event_id", "left_anti")
        if stored is None and blocked.isEmpty():
            # No two undecided deliveries share an id: all of them are stored.
            return winners.select("event_id")
        winners = cut(winners)
        win_ids = winners.select(F.explode("ids").alias("id"), F.col("ord").alias("win_ord"))
        losers = holders.join(win_ids, "id").where(F.col("win_ord") < F.col("ord")).select("event_id").distinct()
        stored = winners.select("event_id") if stored is None else stored.unionByName(winners.select("event_id"))
        undecided = cut(undecided.join(winners.select("event_id"), "event_id", "left_anti").join(losers, "event_id", "left_anti"))
        if undecided.isEmpty():
            break
    return stored


def insert_deliveries(
    decoded: DataFrame,
    stored_ids: DataFrame,
    cut_lineage: Callable[[DataFrame], DataFrame] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Decide every delivery; return (outcomes, lines to append).

    `decoded` is `decode_order_webhooks` output for distinct deliveries;
    `stored_ids` the ids already in the line table. Outcomes have one row
    per delivery: status 200 (stored, with its line count), 400 (body is
    not a JSON object, reason 'bad_json') or 500 with the first failing
    reason. Lines are the 38 line-table columns of every stored delivery.
    """
    cut = cut_lineage or (lambda df: df)
    # Decoding and the per-delivery checks run once; every later step reads this result.
    d = cut(deliveries(decoded).drop("_lines"))
    accepted = d.where("accepted")
    in_store = stored_conflicts(accepted, stored_ids).select("event_id", F.lit(True).alias("in_store"))
    checked = accepted.join(in_store, "event_id", "left").select("*", F.coalesce("in_store", F.lit(False)).alias("_in_store"))
    candidates = checked.where(~F.col("_in_store") & ~F.col("self_dup") & F.col("static_reason").isNull())
    winners = resolve_conflicts(candidates.select("event_id", "received_at", "ids"), cut_lineage)
    winners = winners.select("event_id", F.lit(True).alias("_stored"))

    # A delivery failing its own checks is still a duplicate if an earlier stored delivery holds one of its ids.
    win_ids = (
        candidates.join(winners, "event_id")
        .select(F.explode("ids").alias("id"), _order_key().alias("win_ord"))
    )
    later_dups = (
        checked.select("event_id", _order_key().alias("ord"), F.explode("ids").alias("id"))
        .join(win_ids, "id")
        .where(F.col("win_ord") < F.col("ord"))
        .select("event_id", F.lit(True).alias("_dup_of_stored"))
        .distinct()
    )
    decided = checked.join(winners, "event_id", "left").join(later_dups, "event_id", "left")
    stored_flag = F.coalesce(F.col("_stored"), F.lit(False))
    dup = F.col("_in_store") | F.col("self_dup") | F.coalesce(F.col("_dup_of_stored"), F.lit(False))
    reason = F.when(stored_flag, F.lit(None)).when(dup, F.lit("duplicate_id")).otherwise(F.col("static_reason"))
    ok_rows = decided.select(
        "event_id",
        "order_number",
        F.when(stored_flag, F.lit(200)).otherwise(F.lit(500)).alias("status"),
        reason.alias("reason"),
        F.when(stored_flag, F.size("ids")).otherwise(F.lit(0)).alias("lines_stored"),
    )
    bad = d.where(~F.col("accepted")).select(
        "event_id",
        "order_number",
        F.lit(400).alias("status"),
        F.lit("bad_json").alias("reason"),
        F.lit(0).alias("lines_stored"),
    )
    outcomes = ok_rows.unionByName(bad)
    stored_orders = decided.where(stored_flag).select("event_id", "order.*")
    lines = stored_orders.select("*", F.explode("lineItems").alias("_line"))
    lines = lines.select(*order_line_columns(F.col("_line")), "event_id")
    return outcomes, lines
