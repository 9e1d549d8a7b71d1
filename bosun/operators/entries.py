"""Operators that turn form entries into rows.

`lateral_attributes` is the row-multiplying lookup of SQL `LEFT JOIN
LATERAL`; `unnest_form_entries` crosses order, line and entry with their
positions. Both are generators over one row's own arrays: no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bosun.functions import forms, text


def lateral_attributes(
    rows: DataFrame,
    array_column: str,
    attributes: Mapping[str, Iterable[str]],
    key: str = "label",
) -> DataFrame:
    """Attach one column per attribute from entries of `array_column` with its labels.

    A label with no entry gives one row with null; k entries give k rows,
    and rows multiply across attributes, as chained `LEFT JOIN LATERAL`
    subqueries do. A null array counts as empty (`explode_outer` gives
    one null row for both).
    """
    out = rows
    for name, labels in attributes.items():
        values = f"transform(filter(`{array_column}`, e -> {forms.sql_in('e.' + key, labels)}), e -> e.value)"
        out = out.select("*", F.explode_outer(F.expr(values)).alias(name))
    return out


def unnest_form_entries(orders: DataFrame, labels: Iterable[str], id_column: str = "id") -> DataFrame:
    """One row per form entry with a listed label, with 0-based line and entry positions.

    Carries the entry's own line form (`_form`) so that later lookups can
    read neighbouring entries of the same line without a join.
    """
    labels = tuple(labels)
    lines = orders.select("*", F.posexplode("lineItems").alias("line_pos", "_line"))
    entries = lines.select(
        "*",
        forms.form_or_empty(F.col("_line.customizations")).alias("_form"),
    ).select("*", F.posexplode("_form").alias("entry_pos", "_entry"))
    return entries.where(forms.label_in(F.col("_entry"), labels)).select(
        "*",
        F.col(id_column).alias("order_id"),
        F.col("_entry.label").alias("label"),
        F.col("_entry.value").alias("value"),
    )


def lookup_next_entry(entries: DataFrame, child_labels: Iterable[str]) -> Column:
    """Birth date of a child entry: the value at `entry_pos + 1` of the same form; else null."""
    child_labels = tuple(child_labels)
    return F.when(
        F.col("label").isin(*child_labels),
        F.get(F.col("_form"), F.col("entry_pos") + 1).getField("value"),
    )


def lookup_primary_name(primary_labels: Iterable[str]) -> Column:
    """Household's primary name for non-primary entries: first entry with a primary label."""
    primary_labels = tuple(primary_labels)
    return F.when(
        ~F.col("label").isin(*primary_labels),
        forms.first_value(F.col("_form"), primary_labels),
    )


def last_value_by_label(orders: DataFrame, id_column: str = "id") -> DataFrame:
    """Per order and label: the value of the last entry (by line, then entry), and how many there are.

    All entries of an order live in its own row, so the labels are found and
    resolved inside the row with array functions; no shuffle is needed.
    """
    entries = forms.flat_form(F.col("lineItems"))
    labels = F.array_distinct(F.transform(entries, lambda e: e.getField("label")))

    def resolve(label: Column) -> Column:
        same = F.filter(entries, lambda e: e.getField("label").eqNullSafe(label))
        return F.struct(
            label.alias("label"),
            F.try_element_at(same, F.lit(-1)).getField("value").alias("value"),
            F.size(same).alias("occurrences"),
        )

    return orders.select(F.col(id_column).alias("order_id"), F.inline(F.transform(labels, resolve)))


def clean_phone_answers(lines: DataFrame, labels: Iterable[str]) -> DataFrame:
    """Phone answers of the stored lines' JSON forms with surrounding white space removed."""
    labels = tuple(labels)
    entries = lines.select("id", F.posexplode(forms.form_from_json("customizations")).alias("entry_pos", "_entry"))
    return entries.where(forms.label_in(F.col("_entry"), labels)).select(
        "id",
        F.col("entry_pos").cast("int").alias("entry_pos"),
        F.col("_entry.label").alias("label"),
        text.strip_space(F.col("_entry.value")).alias("phone"),
    )
