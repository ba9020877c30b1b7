"""Quote payloads: per-ticker provider responses to bars and quote headers.

A body is ``{"results": [{header fields..., "historicalDataPrice": [bar, ...]}]}``.
Only the first result is read. A bar is usable when it holds all seven keys
(values may be NULL) and a non-NULL date; a payload without a usable bar is
rejected and loses its header too. The parse is one narrow projection over
the payload table plus one ``posexplode`` of the bar array, so it scales
with the number of payloads and runs without a shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pregao.functions.expressions import from_epoch_seconds, ntz_literal
from pregao.schemas import BAR_VALUES, QUOTE_FIELDS
from pregao.sources.json import has_keys, json_array, json_object, number

# Keys of one bar in the provider's historicalDataPrice array, and the bar
# column each value lands in.
BAR_KEYS = ["date", "open", "high", "low", "close", "volume", "adjustedClose"]
BAR_VALUE_KEYS = {"open": "open", "high": "high", "low": "low", "close": "close",
                  "volume": "volume", "adjusted_close": "adjustedClose"}


def _result_schema() -> str:
    """One parse of a result: every header field as raw text, bars as raw JSON text."""
    fields = ", ".join(f"`{key}`: string" for key, _, _ in QUOTE_FIELDS)
    return f"struct<{fields}, historicalDataPrice: string>"


def _bar_maps(text: F.Column) -> F.Column:
    """The bar array as maps; an array holding a non-object element is parsed
    element by element so the other bars survive."""
    whole = F.from_json(text, "array<map<string,string>>")
    each = F.transform(json_array(text), lambda e: F.from_json(e, "map<string,string>"))
    return F.coalesce(whole, each)


def _usable_bar(bar: F.Column) -> F.Column:
    return (bar.isNotNull() & has_keys(bar, BAR_KEYS) & bar.getItem("date").isNotNull()
            & number(bar.getItem("date")).isNotNull())


def quote_elements(payloads: DataFrame) -> DataFrame:
    """Payloads with their first result and a usable-bar flag.

    Each level is parsed once, the first result alone, so later elements of
    any type do no harm; bars become maps, which tell a missing key from a
    NULL value. Adds ``_is_object``, ``_results``
    (result count), ``_first`` (header struct), ``_bars`` and ``has_bar``.
    """
    # Each parse runs inside a one-row generator: a later filter on its result
    # cannot be pushed below it and re-run the parse.
    doc = payloads.select("*", F.inline(F.array(F.struct(json_object("body").alias("_doc")))))
    elements = doc.select("*", F.inline(F.array(F.struct(
        json_array(F.col("_doc").getItem("results")).alias("_elements")))))
    text = F.get(F.col("_elements"), 0)
    result = F.when(text.rlike(r"^\s*\{"), F.from_json(text, _result_schema()))
    first = elements.select("*", F.inline(F.array(F.struct(result.alias("_first"))))).select(
        "*", F.col("_doc").isNotNull().alias("_is_object"),
        F.size("_elements").alias("_results")).drop("_doc", "_elements")
    bars = first.select("*", F.inline(F.array(F.struct(
        _bar_maps(F.col("_first.historicalDataPrice")).alias("_bars")))))
    return bars.withColumn("has_bar", F.coalesce(F.exists("_bars", _usable_bar), F.lit(False)))


def _parsed(payloads: DataFrame) -> DataFrame:
    """``quote_elements`` of raw payloads; payloads parsed before stay as they are."""
    return payloads if "_first" in payloads.columns else quote_elements(payloads)


def parse_quote_bars(payloads: DataFrame) -> DataFrame:
    """payload_id, position, run_id, fetched_at, ticker, ts and six values per usable bar.

    Payloads are raw, or the rows of ``quote_elements``, which a load parses once.

    Bars whose six values are all NULL are dropped; ticker is the requested one.
    """
    el = _parsed(payloads)
    exploded = el.select("payload_id", "run_id", "fetched_at", "ticker",
                         F.posexplode("_bars").alias("_pos", "_bar"))
    bars = exploded.filter(_usable_bar(F.col("_bar"))).select(
        "payload_id", (F.col("_pos") + 1).cast("long").alias("position"), "run_id",
        "fetched_at", "ticker",
        from_epoch_seconds(number(F.col("_bar").getItem("date"))).alias("ts"),
        *[number(F.col("_bar").getItem(key)).alias(name) for name, key in BAR_VALUE_KEYS.items()])
    any_value = F.lit(False)
    for c in BAR_VALUES:
        any_value = any_value | F.col(c).isNotNull()
    return bars.filter(any_value)


def parse_quote_headers(payloads: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """payload_id and the 27 header fields of each payload with a usable bar
    (plus the payload columns named in ``keep``)."""
    el = _parsed(payloads).filter(F.col("has_bar"))
    first = F.col("_first")
    cols = []
    for key, name, dtype in QUOTE_FIELDS:
        raw = first.getField(key)
        cols.append((number(raw) if dtype.simpleString() == "double" else raw).alias(name))
    return el.select("payload_id", *keep, *cols)


def quote_rejects(payloads: DataFrame) -> DataFrame:
    """payload_id, run_id, ticker, http_status, reason for payloads without a usable bar."""
    el = _parsed(payloads)
    reason = (F.when(~F.coalesce(F.col("_is_object"), F.lit(False)), F.lit("bad_body"))
              .when(F.coalesce(F.col("_results"), F.lit(0)) <= 0, F.lit("no_results"))
              .when(~F.col("has_bar"), F.lit("no_bars")))
    return (el.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("payload_id", "run_id", "ticker", "http_status", "reason"))


def fetched_on(payloads: DataFrame, day: dt.date) -> DataFrame:
    """Payloads fetched on ``day`` (a pushed-down range on fetched_at)."""
    return payloads.filter((F.col("fetched_at") >= ntz_literal(day))
                           & (F.col("fetched_at") < ntz_literal(day + dt.timedelta(days=1))))
