"""Decoders for raw webhook deliveries.

Both decoders keep every distinct delivery and mark the malformed ones
instead of failing the job; callers route those to a rejects table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bosun import schemas

_CORRUPT = "_corrupt_record"
_STRICT = {"allowSingleQuotes": "false"}


def decoded_body(body: Column | str = "body", flag: Column | str = "isBase64Encoded") -> Column:
    """Delivery body as text: base64-decoded when flagged; null when that decoding fails."""
    b = F.col(body) if isinstance(body, str) else body
    f = F.col(flag) if isinstance(flag, str) else flag
    decoded = F.try_to_binary(b, F.lit("base64")).cast("string")
    return F.when(f, decoded).otherwise(b)


def distinct_deliveries(raw: DataFrame) -> DataFrame:
    """One row per `event_id`.

    A delivery landed twice is an exact copy (same event_id, same row), so a
    plain `distinct` is the same as keeping one row per event_id, and it
    aggregates by hash instead of sorting.
    """
    return raw.distinct()


def unseen_deliveries(raw: DataFrame, seen_event_ids: DataFrame) -> DataFrame:
    """Distinct deliveries of a batch whose event id is not among `seen_event_ids`.

    The history of seen ids grows without bound, so it is only semi-joined
    against the batch's own ids (the small side); the history is scanned,
    never shuffled, and the final anti join involves batch-sized sides only.
    """
    batch = distinct_deliveries(raw)
    ids = batch.select("event_id").distinct()
    already = seen_event_ids.select("event_id").join(ids, "event_id", "left_semi").distinct()
    return batch.join(already, "event_id", "left_anti")


def is_json_object(text: Column) -> Column:
    """Whether the text is one JSON object and nothing else.

    A parser stops at the end of the first value, so the text is read inside a list, where more values show,
    and inside an object, where a bracket too many does.
    """
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", _STRICT)
    inside = F.from_json(F.concat(F.lit('{"body":'), text, F.lit("}")), f"body string, {_CORRUPT} string", _STRICT | {"columnNameOfCorruptRecord": _CORRUPT})
    whole = inside.getField("body").isNotNull() & inside.getField(_CORRUPT).isNull()
    return F.coalesce(text.rlike(r"^[ \t\r\n]*\{") & (F.size(listed) == 1) & whole, F.lit(False))


def parse_order_body(text: Column) -> Column:
    """JSON order document with the declared schema.

    `testmode` and `quantity` are read as text and cast, because shops also send them as `"false"`, `"2"` or `2.0`.
    """

    def loose(kind: T.DataType) -> T.DataType:
        if isinstance(kind, T.ArrayType):
            return T.ArrayType(loose(kind.elementType))
        if isinstance(kind, T.StructType):
            return T.StructType([T.StructField(f.name, loose(f.dataType)) for f in kind.fields])
        return T.StringType()

    def typed(value: Column, kind: T.DataType) -> Column:
        if isinstance(kind, T.ArrayType):
            return F.transform(value, lambda x: typed(x, kind.elementType))
        if isinstance(kind, T.StructType):
            return F.when(value.isNotNull(), F.struct(*[typed(value.getField(f.name), f.dataType).alias(f.name) for f in kind.fields]))
        if isinstance(kind, T.IntegerType | T.LongType):
            return value.try_cast("double").try_cast(kind.simpleString())
        return value if isinstance(kind, T.StringType) else value.try_cast(kind.simpleString())

    return typed(F.from_json(text, loose(schemas.ORDER_DOCUMENT), _STRICT), schemas.ORDER_DOCUMENT)


def decode_order_webhooks(raw: DataFrame) -> DataFrame:
    """Order deliveries parsed into order documents.

    One row per distinct `event_id` with `accepted` (the body is one JSON
    object), `order` (the typed document, null when not accepted), and the
    summary fields `order_number`, `customer_email`, `line_count` (null when
    `lineItems` is absent or null) and `has_modified_on`.
    """
    df = distinct_deliveries(raw).select("event_id", "received_at", decoded_body().alias("body_text"))
    df = df.withColumn("accepted", is_json_object(F.col("body_text")))
    df = df.withColumn("order", F.when(F.col("accepted"), parse_order_body(F.col("body_text"))))
    items = F.col("order.lineItems")
    return df.select(
        "event_id",
        "received_at",
        "accepted",
        F.col("order.orderNumber").alias("order_number"),
        F.col("order.customerEmail").alias("customer_email"),
        F.when(items.isNull(), F.lit(None)).otherwise(F.size(items)).cast("int").alias("line_count"),
        F.when(F.col("accepted"), F.col("order.modifiedOn").isNotNull()).alias("has_modified_on"),
        "order",
        "body_text",
    )


def _param_value(params: Column, name: str) -> Column:
    """Value of the last parameter called `name` (the text between its first and second '=')."""
    last = F.try_element_at(F.filter(params, lambda p: p.getField("name") == F.lit(name)), F.lit(-1))
    return last.getField("value")


def decode_schedule_webhooks(raw: DataFrame) -> DataFrame:
    """Distinct booking deliveries, decoded (see `decode_bookings`)."""
    return decode_bookings(distinct_deliveries(raw))


def decode_bookings(raw: DataFrame) -> DataFrame:
    """Booking deliveries decoded into `action` and `appointment_id`, row by row.

    The body (base64 text when flagged) is split on `&`, each parameter on
    `=`: the name is the text before the first `=`, the value the text up to
    the second one. A repeated name keeps its last value; nothing is
    percent-decoded. `valid` is false, with null action and id, when base64
    fails, a parameter lacks `=`, `action` or `id` is missing, or the id is
    not an integer.
    """
    text = decoded_body()
    pieces = F.split(text, "&", -1)
    params = F.transform(
        pieces,
        lambda p: F.struct(
            F.substring_index(p, "=", 1).alias("name"),
            F.get(F.split(p, "=", -1), F.lit(1)).alias("value"),
            (F.instr(p, "=") > 0).alias("has_eq"),
        ),
    )
    df = raw.select("event_id", "received_at", params.alias("_params"))
    action = _param_value(F.col("_params"), "action")
    raw_id = _param_value(F.col("_params"), "id")
    app_id = raw_id.try_cast("bigint")
    well_formed = F.col("_params").isNotNull() & F.forall("_params", lambda p: p.getField("has_eq"))
    valid = F.coalesce(well_formed & action.isNotNull() & app_id.isNotNull(), F.lit(False))
    return df.select(
        "event_id",
        "received_at",
        valid.alias("valid"),
        F.when(valid, action).alias("action"),
        F.when(valid, app_id).alias("appointment_id"),
    )
