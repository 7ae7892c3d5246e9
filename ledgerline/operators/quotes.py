"""Landed quote-feed payloads: price parsing, source preference, symbols and feed health.

All parsing is Spark's own JSON functions; a payload's price is usable when the
response is a 200, the body is a JSON object and its top-level ``price`` is a
number, or a string holding a decimal number, above zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.columns import time_order_key, utc_date

QUOTE_TICK_COLUMNS = ["payload_id", "poll_id", "commodity", "price", "timestamp", "source"]

# A JSON number, or a decimal number written as a string.
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

GOLD_AND_SILVER = ["gold", "silver"]
DEFAULT_BASE_PRICE = 100.0


def is_json_object(body: Column) -> Column:
    """True when the whole of ``body`` is one JSON object.

    The strict parser reads to the end only inside brackets, so the body is taken as the sole element of an array.
    A body that closes the array itself is found out as the value of an object, which it can't close the same way.
    """
    element = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    one = F.try_variant_get(element, "$[0]", "variant").isNotNull() & F.try_variant_get(element, "$[1]", "variant").isNull()
    one = one & F.try_parse_json(F.concat(F.lit('{"body":'), body, F.lit("}"))).isNotNull()
    return F.coalesce(one & F.schema_of_variant(element).startswith("ARRAY<OBJECT<"), F.lit(False))


def payload_price(body: str = "body", status: str = "http_status") -> Column:
    """The usable price of a payload as a double, or NULL."""
    text = F.get_json_object(F.col(body), "$.price")
    value = F.when(text.rlike(_NUMBER), text.try_cast("double"))
    ok = (F.col(status) == 200) & is_json_object(F.col(body)) & (value > 0)
    return F.when(ok, value)


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Distinct payloads with the parsed ``price`` column added (NULL when unusable)."""
    return payloads.distinct().withColumn("price", payload_price())


def quote_ticks(payloads: DataFrame) -> DataFrame:
    """Ticks from usable payloads: requested key upper-cased, fetch time, feed as source."""
    parsed = parse_payloads(payloads)
    return parsed.where(F.col("price").isNotNull()).select(
        "payload_id", "poll_id", F.upper("commodity").alias("commodity"), "price",
        F.col("fetched_at").alias("timestamp"), F.col("feed").alias("source"))


def best_source_quotes(payloads: DataFrame, instruments: DataFrame | None = None,
                       use_base: bool = False) -> DataFrame:
    """Per (poll, requested key): the primary feed's price, else the backup's for gold and
    silver, else (with ``use_base``) the instrument's base price or 100.

    One aggregation per request picks the latest usable payload of each feed;
    requests without any usable payload still get a row to fall back from.
    """
    parsed = parse_payloads(payloads)
    order = time_order_key("fetched_at", "payload_id")
    usable = F.col("price").isNotNull()
    pick = F.struct("price", "fetched_at")
    per_request = parsed.groupBy("poll_id", F.col("commodity").alias("request_key")).agg(
        F.max_by(pick, F.when(usable & (F.col("feed") == "primary"), order)).alias("_primary"),
        F.max_by(pick, F.when(usable & (F.col("feed") == "backup"), order)).alias("_backup"),
    )
    backup_ok = F.lower("request_key").isin(*GOLD_AND_SILVER) & F.col("_backup").isNotNull()
    chosen = (F.when(F.col("_primary").isNotNull(),
                     F.struct(F.col("_primary.price").alias("price"), F.lit("primary").alias("source"),
                              F.col("_primary.fetched_at").alias("fetched_at")))
              .when(backup_ok,
                    F.struct(F.col("_backup.price").alias("price"), F.lit("backup").alias("source"),
                             F.col("_backup.fetched_at").alias("fetched_at"))))
    out = per_request.withColumn("_c", chosen)
    if use_base:
        if instruments is None:
            raise ValueError("use_base needs the instruments table")
        base = F.broadcast(instruments.select(F.lower("commodity").alias("_key"),
                                              F.col("base_price").alias("_base")))
        out = out.join(base, F.lower(out.request_key) == base._key, "left")
        fallback = F.struct(F.coalesce("_base", F.lit(DEFAULT_BASE_PRICE)).alias("price"),
                            F.lit("base").alias("source"),
                            F.lit(None).cast("timestamp").alias("fetched_at"))
        out = out.withColumn("_c", F.coalesce("_c", fallback))
    return out.where(F.col("_c").isNotNull()).select(
        "poll_id", "request_key", F.upper("request_key").alias("commodity"),
        F.col("_c.price").alias("price"), F.col("_c.source").alias("source"),
        F.col("_c.fetched_at").alias("fetched_at"))


def resolve_symbols(payloads: DataFrame, instruments: DataFrame) -> DataFrame:
    """Each distinct requested key with the matching instrument's ticker (case-insensitive)."""
    keys = payloads.select(F.col("commodity").alias("request_key")).distinct()
    inst = F.broadcast(instruments.select(F.col("commodity").alias("_commodity"), "ticker"))
    joined = keys.join(inst, F.lower(keys.request_key) == F.lower(inst._commodity), "left")
    return joined.select("request_key", F.col("_commodity").alias("commodity"), "ticker",
                         F.col("ticker").isNotNull().alias("resolved"))


def feed_health(payloads: DataFrame) -> DataFrame:
    """Per feed and UTC day: payloads, 200s, usable prices, unparsable bodies, zero or missing prices."""
    parsed = parse_payloads(payloads)
    ok = F.col("http_status") == 200
    obj = is_json_object(F.col("body"))
    return parsed.groupBy("feed", utc_date("fetched_at").alias("date")).agg(
        F.count(F.lit(1)).alias("payloads"),
        F.count_if(ok).alias("ok"),
        F.count_if(F.col("price").isNotNull()).alias("usable"),
        F.count_if(ok & ~obj).alias("unparsable"),
        F.count_if(ok & obj & F.col("price").isNull()).alias("zero_or_missing"),
    )
