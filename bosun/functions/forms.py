"""Expressions over order forms and line arrays.

A form (`customizations`) is an ordered list of `{label, value}` entries in
which labels may repeat and position matters, so it stays an array and is
read with higher-order functions (`filter`, `transform`, `exists`). These
run per row inside the JVM: reading a form never needs a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from bosun import schemas


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def empty_form() -> Column:
    return F.array().cast(schemas.FORM)


def form_or_empty(form: Column | str) -> Column:
    """A null form as an empty one, so one missing form cannot blank a whole order."""
    return F.coalesce(_col(form), empty_form())


def label_in(entry: Column, labels: Iterable[str], key: str = "label") -> Column:
    labels = tuple(labels)
    field = entry.getField(key)
    if len(labels) == 1:
        return field == F.lit(labels[0])
    return field.isin(*labels)


def entries_with(form: Column | str, labels: Iterable[str], key: str = "label") -> Column:
    labels = tuple(labels)
    return F.filter(_col(form), lambda e: label_in(e, labels, key))


def first_value(form: Column | str, labels: Iterable[str], key: str = "label") -> Column:
    """Value of the first entry with one of the labels; null when absent."""
    return F.get(entries_with(form, labels, key), F.lit(0)).getField("value")


def ends_with_any(name: Column, suffixes: Iterable[str]) -> Column:
    cond = None
    for s in suffixes:
        c = name.endswith(s)
        cond = c if cond is None else (cond | c)
    return F.coalesce(cond, F.lit(False)) if cond is not None else F.lit(False)


def is_one_of(name: Column, names: Iterable[str]) -> Column:
    return F.coalesce(name.isin(*tuple(names)), F.lit(False))


def flat_form(lines: Column, form_of=None) -> Column:
    """All form entries of the given lines, in (line, entry) order; null forms add nothing."""
    form_of = form_of or (lambda li: li.getField("customizations"))
    return F.flatten(F.transform(lines, lambda li: form_or_empty(form_of(li))))


def form_from_json(text: Column | str, schema=schemas.FORM) -> Column:
    """JSON text of an entry list as an array; JSON null, SQL null or bad text give []."""
    parsed = F.from_json(_col(text), schema)
    return F.coalesce(parsed, F.array().cast(schema))


def _json_string(c: Column) -> Column:
    """A string as a JSON literal (`"..."` with escapes), or `null`."""
    wrapped = F.to_json(F.struct(c.alias("v")), {"ignoreNullFields": "false"})
    # `{"v":` is five characters; drop it and the closing brace.
    return F.substring(wrapped, F.lit(6), F.length(wrapped) - F.lit(6))


def pairs_to_json(arr: Column | str, first_key: str, second_key: str) -> Column:
    """An array of two-field structs as JSON text in the stored table's layout.

    The stored line table holds `[{"label": "A", "value": "B"}, ...]` with a
    space after each separator and non-ASCII text unescaped; a null array
    gives null.
    """
    a = _col(arr)
    items = F.transform(
        a,
        lambda e: F.concat(
            F.lit('{"' + first_key + '": '),
            _json_string(e.getField(first_key)),
            F.lit(', "' + second_key + '": '),
            _json_string(e.getField(second_key)),
            F.lit("}"),
        ),
    )
    return F.when(a.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(F.lit("["), F.array_join(items, ", "), F.lit("]"))
    )


def form_to_json(form: Column | str) -> Column:
    """Form as JSON text; a null form is the text `null`."""
    return F.coalesce(pairs_to_json(form, "label", "value"), F.lit("null"))


def variants_to_json(variants: Column | str) -> Column:
    """Variant options as JSON text; absent options stay SQL null."""
    return pairs_to_json(variants, "optionName", "value")


# SQL-text builders of the same expressions. Plans that read many form
# fields build them as SQL text: the whole expression is parsed once on the
# JVM instead of being assembled call by call from Python, which keeps
# planning time flat however many fields a report reads.


def sql_literal(value: str) -> str:
    """A Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_in(field: str, values: Iterable[str]) -> str:
    values = tuple(values)
    if len(values) == 1:
        return f"{field} = {sql_literal(values[0])}"
    return f"{field} IN ({', '.join(sql_literal(v) for v in values)})"


def sql_ends_with_any(field: str, suffixes: Iterable[str]) -> str:
    """Null-safe: a null field never matches."""
    parts = " OR ".join(f"endswith({field}, {sql_literal(s)})" for s in suffixes)
    return f"coalesce({parts or 'false'}, false)"


def sql_one_of(field: str, names: Iterable[str]) -> str:
    return f"coalesce({sql_in(field, names)}, false)"


def sql_last_entry(array: str, labels: Iterable[str], key: str = "label") -> str:
    return f"try_element_at(filter({array}, e -> {sql_in('e.' + key, labels)}), -1)"


def sql_last_value(array: str, labels: Iterable[str], key: str = "label") -> str:
    return f"{sql_last_entry(array, labels, key)}.value"


def sql_has_label(array: str, labels: Iterable[str], key: str = "label") -> str:
    return f"coalesce(exists({array}, e -> {sql_in('e.' + key, labels)}), false)"


def sql_strip(expr: str) -> str:
    """Surrounding Unicode white space removed (same rule as `text.strip_space`)."""
    return "regexp_replace(" + expr + r", '(?U)^\\s+|\\s+$', '')"


def sql_blank(expr: str) -> str:
    return f"coalesce({expr}, '')"

