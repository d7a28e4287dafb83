"""Hard rules, soft flags, sentinels and in-batch dedup on hand-made rows."""

import datetime as dt
import json

from pyspark.sql import functions as F

from helpers import event


# Payloads made up for the test, some corrupted on purpose, under the reason each must be rejected for.
REJECTED = {
    "malformed_json": [
        json.dumps(event()) + " tail", json.dumps(event()) + " junk}", json.dumps(event()) + "] junk", json.dumps(event()) + ", {}",
        json.dumps(event()) * 2, "[" + json.dumps(event()) + "]", "1, " + json.dumps(event()), "{\"brand\": null}", "null", ""],
    "invalid_timestamp": [event(event_time="2026-02-30 00:00:00"), event(event_time="2026-03-10T10:00:00"), event(event_time=None)],
    "invalid_event_type": [event(event_type="refund"), event(event_type=" ")],
    "missing_product_id": [event(product_id="   ", user_id="")],
    "invalid_product_id": [event(product_id="12\n"), event(product_id="9223372036854775808")],
    "missing_user_id": [event(user_id=None)],
    "invalid_user_id": [event(user_id="4.0"), event(user_id="+4"), event(user_id="-5")],
    "invalid_category_id": [event(category_id="0x1f"), event(category_id="-1")],
    "invalid_price": [event(price="1,50"), event(price="1e999"), event(price="2.00\n")],
    "negative_price": [event(price="-0.01"), event(price="-1e3", event_type="purchase")],
    "missing_price_on_purchase": [event(price=None, event_type="Purchase")],
}


def test_money_is_rounded_once(spark):
    from shoplens.functions.columns import ratio_decimal

    # made-up sums just below and at half a cent per item
    rows = spark.createDataFrame([("1000499996.00", 100_000_000), ("0.05", 10), ("1.00", 0), ("2.00", 3)], "a string, b long")
    got = [r[0] for r in rows.select(ratio_decimal(F.col("a").cast("decimal(38,2)"), F.col("b"), 2).cast("string")).collect()]
    assert got == ["10.00", "0.01", None, "0.67"]
