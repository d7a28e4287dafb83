"""Build small envelope and CSV-row frames from Python rows."""

from __future__ import annotations

import datetime as dt
import json

from shoplens.schemas import CSV_ROW_SCHEMA, ENVELOPE_SCHEMA, RAW_FIELDS

T0 = dt.datetime(2026, 3, 10, 12, 0, 0)


def event(event_time="2026-03-10 10:00:00 UTC", event_type="view", product_id="100",
          category_id="7", category_code="electronics.audio", brand="acme", price="10.00",
          user_id="1", user_session="s1", **extra):
    """One raw event as a dict of the nine fields (made-up values for tests)."""
    row = dict(event_time=event_time, event_type=event_type, product_id=product_id,
               category_id=category_id, category_code=category_code, brand=brand, price=price,
               user_id=user_id, user_session=user_session)
    row.update(extra)
    return row


def envelopes(spark, payloads, partition=0, start_offset=0, arrival=T0):
    """Envelope rows: dicts become JSON objects, str/bytes/None are sent as they are."""
    rows = []
    for i, p in enumerate(payloads):
        if isinstance(p, dict):
            value = json.dumps({k: v for k, v in p.items() if k in RAW_FIELDS}).encode()
            key = p.get("user_session")
        elif isinstance(p, str):
            value, key = p.encode(), None
        else:
            value, key = p, None
        rows.append((partition, start_offset + i, arrival + dt.timedelta(seconds=i), key, value))
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def csv_rows(spark, file_name, events):
    """Rows of one dropped file; line 1 is the header, so rows start at line 2."""
    rows = [(file_name, i + 2, *[e.get(n) for n in RAW_FIELDS]) for i, e in enumerate(events)]
    return spark.createDataFrame(rows, CSV_ROW_SCHEMA)
