"""The named reports restated as DuckDB SQL, to cross-check the Spark jobs.

Each constant computes the same result as the function of the same name in
``shoplens.run`` (with its default parameters) over the input tables
registered as views ``event_log``, ``csv_rows``, ``stored_facts`` and
``check_history``. The SQL is deliberately naive (plain window functions,
self joins, exact distinct counts): it states what the answer is, not how
to compute it at scale. Timestamps are read in UTC.

Ratios ``r(a, b, n)`` are ``a / b`` rounded half up to ``n`` decimals in
integer arithmetic, NULL when ``b`` is 0.
"""

from __future__ import annotations


def _ratio(a: str, b: str, n: int) -> str:
    s = 10 ** n
    return (f"(CASE WHEN ({b}) = 0 THEN NULL ELSE "
            f"((2 * {s} * CAST({a} AS HUGEINT) + ({b})) // (2 * CAST({b} AS HUGEINT)))::DOUBLE "
            f"/ {s} END)")


def _money_ratio(a: str, b: str, n: int) -> str:
    """Half-up ratio of a money amount (2 decimals) to a count, to ``n`` decimals (n >= 2)."""
    return f"({_ratio(f'CAST(round(({a}) * 100) AS HUGEINT)', b, n - 2)} / 100)"


# Current facts: per event identity, the latest load, then latest position, then lowest price.
CURRENT_FACTS_CTE = """
cur AS (
  SELECT * FROM stored_facts
  QUALIFY row_number() OVER (
    PARTITION BY event_time, event_type, product_id, user_id, user_session
    ORDER BY ingested_at DESC, source_offset DESC, price ASC, source_partition ASC) = 1)
"""

_RAW = ["event_time", "event_type", "product_id", "category_id", "category_code", "brand",
        "price", "user_id", "user_session"]
_LOWER = {"event_type", "category_code", "brand"}
_NUMBER = r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
_TIME = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def _scored_from(fields_cte: str, position: str) -> str:
    """Normalise, type and classify rows with nine raw strings and ``malformed``."""
    clean = ",\n    ".join(
        (f"lower(nullif(trim({n}, ' '), '')) AS {n}_s" if n in _LOWER else
         f"nullif(trim({n}, ' '), '') AS {n}_s") for n in _RAW)
    return f"""
{fields_cte},
norm AS (
  SELECT {position}, malformed, raw_value,
    {clean}
  FROM fields),
typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(regexp_replace(event_time_s, ' UTC$', ''), '{_TIME}')
         THEN try_strptime(regexp_replace(event_time_s, ' UTC$', ''), '%Y-%m-%d %H:%M:%S')
    END AS event_time,
    event_type_s AS event_type,
    CASE WHEN regexp_full_match(product_id_s, '-?[0-9]+') THEN TRY_CAST(product_id_s AS BIGINT)
    END AS product_id,
    CASE WHEN regexp_full_match(category_id_s, '-?[0-9]+') THEN TRY_CAST(category_id_s AS BIGINT)
    END AS category_id,
    category_code_s AS category_code,
    brand_s AS brand,
    CASE WHEN regexp_full_match(price_s, '{_NUMBER}') OR regexp_full_match(price_s, '[+-]?(NaN|Infinity)')
         THEN TRY_CAST(price_s AS DOUBLE) END AS price,
    CASE WHEN regexp_full_match(user_id_s, '-?[0-9]+') THEN TRY_CAST(user_id_s AS BIGINT)
    END AS user_id,
    user_session_s AS user_session
  FROM norm),
scored AS (
  SELECT *,
    CASE
      WHEN malformed THEN 'malformed_json'
      WHEN event_time IS NULL THEN 'invalid_timestamp'
      WHEN event_type IS NULL OR event_type NOT IN ('view', 'cart', 'purchase')
        THEN 'invalid_event_type'
      WHEN product_id_s IS NULL THEN 'missing_product_id'
      WHEN product_id IS NULL OR product_id < 0 THEN 'invalid_product_id'
      WHEN user_id_s IS NULL THEN 'missing_user_id'
      WHEN user_id IS NULL OR user_id < 0 THEN 'invalid_user_id'
      WHEN category_id_s IS NOT NULL AND (category_id IS NULL OR category_id < 0) THEN 'invalid_category_id'
      WHEN price_s IS NOT NULL AND price IS NULL THEN 'invalid_price'
      WHEN isnan(price) OR isinf(price) OR price >= 1e8 THEN 'invalid_price'
      WHEN price < 0 THEN 'negative_price'
      WHEN event_type = 'purchase' AND price IS NULL THEN 'missing_price_on_purchase'
    END AS reject_reason,
    list_filter([
      CASE WHEN user_session IS NULL THEN 'missing_user_session' END,
      CASE WHEN brand IS NULL THEN 'missing_brand' END,
      CASE WHEN category_code IS NULL THEN 'missing_category_code' END,
      CASE WHEN price IS NULL THEN 'missing_price' END,
      CASE WHEN price = 0 THEN 'zero_price' END], lambda x: x IS NOT NULL) AS dq_flags,
    COALESCE(TRY_CAST(price_s AS DECIMAL(10,2)),
             CASE WHEN NOT isnan(price) AND NOT isinf(price) AND abs(price) < 1e8
                  THEN CAST(price AS DECIMAL(10,2)) END) AS price_decimal
  FROM typed)
"""


_LOG_FIELDS = "fields AS (\n  SELECT source_partition, source_offset, source_timestamp, raw_value,\n" \
    "    NOT ok OR (" + " AND ".join(f"{n} IS NULL" for n in _RAW) + ") AS malformed,\n    " + \
    ", ".join(_RAW) + "\n  FROM (\n    SELECT *, " + \
    ", ".join(f"json_extract_string(CASE WHEN ok THEN raw_value END, '$.{n}') AS {n}"
              for n in _RAW) + \
    "\n    FROM (SELECT source_partition, source_offset, source_timestamp,\n" \
    "                 decode(message_value) AS raw_value,\n" \
    "                 COALESCE(json_type(CASE WHEN json_valid(decode(message_value))\n" \
    "                                    THEN decode(message_value) END) = 'OBJECT', false) AS ok\n" \
    "          FROM event_log) e) x)"

# Every logged message scored: typed fields, reject reason, soft flags.
SCORED_LOG_CTE = _scored_from(_LOG_FIELDS, "source_partition, source_offset, source_timestamp")

_CSV_FIELDS = "fields AS (\n  SELECT file_name, line_number, false AS malformed, NULL AS raw_value, " + \
    ", ".join(_RAW) + "\n  FROM csv_rows WHERE NOT ends_with(file_name, '.tmp'))"

# Every row of a finished dropped file scored like a message.
SCORED_CSV_CTE = _scored_from(_CSV_FIELDS, "file_name, line_number")

_FEATURES = """
  CAST(event_time AS DATE) AS event_date,
  date_trunc('hour', event_time) AS event_hour,
  CAST(hour(event_time) AS INTEGER) AS hour_of_day,
  CAST(isodow(event_time) AS INTEGER) AS day_of_week,
  event_type, product_id,
  COALESCE(category_id, 0) AS category_id,
  COALESCE(category_code, '') AS category_code,
  COALESCE(string_split(category_code, '.')[1], 'unknown') AS primary_category,
  COALESCE(string_split(category_code, '.')[2], 'unknown') AS sub_category,
  CAST(CASE WHEN category_code IS NULL THEN 0 ELSE len(string_split(category_code, '.')) END
       AS INTEGER) AS category_depth,
  COALESCE(brand, 'unknown') AS brand,
  COALESCE(price_decimal, CAST(0 AS DECIMAL(10,2))) AS price,
  user_id, COALESCE(user_session, '') AS user_session, dq_flags"""

_IDENT = "event_time, event_type, product_id, user_id, user_session"

SCORE_EVENTS_SQL = "WITH " + SCORED_LOG_CTE + """
SELECT source_partition, source_offset, event_time, event_type, product_id, category_id,
       category_code, brand, price, user_id, user_session, reject_reason, dq_flags
FROM scored"""

QUARANTINE_ROWS_SQL = "WITH " + SCORED_LOG_CTE + """
SELECT source_partition, source_offset, source_timestamp, reject_reason, raw_value
FROM scored WHERE reject_reason IS NOT NULL"""

DEDUP_BATCH_SQL = "WITH " + SCORED_LOG_CTE + f""",
kept AS (
  SELECT * FROM scored WHERE reject_reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY {_IDENT} ORDER BY source_partition, source_offset) = 1)
SELECT event_time, event_type, product_id, user_id, user_session, price, source_partition,
       source_offset
FROM kept"""

INGESTED_FACTS_SQL = "WITH " + SCORED_LOG_CTE + f""",
kept AS (
  SELECT * FROM scored WHERE reject_reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY {_IDENT} ORDER BY source_partition, source_offset) = 1)
SELECT event_time, {_FEATURES}, source_partition, source_offset
FROM kept"""

_LOADED = INGESTED_FACTS_SQL.replace("SELECT event_time", ",\nfacts AS (SELECT event_time", 1) + ")"

# Daily funnel over the loaded facts, however many batches brought them.
MERGED_DAILY_FUNNEL_SQL = _LOADED + """
SELECT event_date, event_type, primary_category, count(*) AS events,
       CAST(COALESCE(sum(price) FILTER (WHERE event_type = 'purchase'), 0) AS DECIMAL(38,2)) AS revenue
FROM facts GROUP BY ALL"""

# Rows, counts and revenue per day of each of the seven rollups over the loaded facts.
ROLLUPS_BY_DAY_SQL = _LOADED + """,
measured AS (SELECT *, CASE WHEN event_type = 'purchase' THEN price ELSE 0 END AS revenue FROM facts),
sessions AS (SELECT user_session, CAST(min(event_time) AS DATE) AS event_date, count(*) AS events, sum(revenue) AS revenue
             FROM measured WHERE user_session <> '' GROUP BY user_session)
SELECT 'daily_funnel' AS rollup, event_date, count(DISTINCT (event_type, primary_category)) AS row_count,
       count(*)::BIGINT AS counted, sum(revenue)::DECIMAL(38,2) AS revenue FROM measured GROUP BY event_date
UNION ALL SELECT 'hourly_activity', event_date, count(DISTINCT (hour_of_day, event_type)), count(*), sum(revenue)
  FROM measured GROUP BY event_date
UNION ALL SELECT 'category_sales', event_date, count(DISTINCT (primary_category, sub_category)), count(*), sum(revenue)
  FROM measured WHERE event_type = 'purchase' GROUP BY event_date
UNION ALL SELECT 'brand_sales', event_date, count(DISTINCT brand), count(*), sum(revenue)
  FROM measured WHERE event_type = 'purchase' GROUP BY event_date
UNION ALL SELECT 'daily_uniques', event_date, 1, count(DISTINCT user_id), NULL FROM measured GROUP BY event_date
UNION ALL SELECT 'daily_buyers', event_date, 1, count(DISTINCT user_id), NULL
  FROM measured WHERE event_type = 'purchase' GROUP BY event_date
UNION ALL SELECT 'session_state', event_date, count(*), sum(events), sum(revenue) FROM sessions GROUP BY event_date"""

# The fact table after a load that was stopped and restarted: that of any other load.
RELOADED_FACTS_SQL = _LOADED + """
SELECT event_time, event_type, product_id, user_id, user_session, price, source_partition, source_offset FROM facts"""

LOADED_CSV_FACTS_SQL = "WITH " + SCORED_CSV_CTE + f""",
kept AS (
  SELECT * FROM scored WHERE reject_reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY {_IDENT} ORDER BY file_name, line_number) = 1),
facts AS (SELECT event_time, {_FEATURES}, file_name, line_number FROM kept)
SELECT event_time, event_date, event_type, product_id, category_id, category_code,
       primary_category, sub_category, category_depth, brand, price, user_id, user_session,
       dq_flags, file_name, line_number
FROM facts"""

DRY_RUN_COUNTS_SQL = "WITH " + SCORED_LOG_CTE + f""",
kept AS (
  SELECT * FROM scored WHERE reject_reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY {_IDENT} ORDER BY source_partition, source_offset) = 1)
SELECT (SELECT count(*) FROM scored) AS total, (SELECT count(*) FROM kept) AS valid,
       (SELECT count(*) FROM scored WHERE reject_reason IS NOT NULL) AS quarantined,
       (SELECT count(*) FROM scored WHERE reject_reason IS NULL) - (SELECT count(*) FROM kept)
         AS duplicates"""

BATCH_SUMMARY_SQL = "WITH " + SCORED_LOG_CTE + f""",
kept AS (
  SELECT * FROM scored WHERE reject_reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY {_IDENT} ORDER BY source_partition, source_offset) = 1),
t AS (SELECT count(*) AS total, count(*) FILTER (WHERE reject_reason IS NULL) AS valid,
             count(*) FILTER (WHERE reject_reason IS NOT NULL) AS quarantined FROM scored)
SELECT r.reject_reason, r.reason_count, t.total, t.valid, t.quarantined,
       t.valid - (SELECT count(*) FROM kept) AS duplicates,
       t.total = t.valid + t.quarantined AS balanced
FROM (SELECT reject_reason, count(*) AS reason_count FROM scored GROUP BY reject_reason) r,
     t"""

_BATCHED = """,
batched AS (SELECT *, CAST(source_timestamp AS DATE) AS batch_date FROM scored),
sig AS (
  SELECT batch_date, string_agg(printf('%d:%d-%d', source_partition, lo, hi), ';'
                                ORDER BY source_partition) AS signature
  FROM (SELECT batch_date, source_partition, min(source_offset) AS lo, max(source_offset) AS hi
        FROM batched GROUP BY ALL) GROUP BY batch_date),
kept AS (
  SELECT batch_date, count(*) AS valid_rows FROM (
    SELECT * FROM batched WHERE reject_reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY batch_date, event_time, event_type, product_id,
                               user_id, user_session ORDER BY source_partition, source_offset) = 1)
  GROUP BY batch_date),
ledger AS (
  SELECT s.batch_date, s.signature, b.total_rows, COALESCE(k.valid_rows, 0) AS valid_rows,
         b.quarantined_rows, b.valid_all - COALESCE(k.valid_rows, 0) AS duplicates_removed
  FROM sig s
  JOIN (SELECT batch_date, count(*) AS total_rows,
               count(*) FILTER (WHERE reject_reason IS NOT NULL) AS quarantined_rows,
               count(*) FILTER (WHERE reject_reason IS NULL) AS valid_all
        FROM batched GROUP BY batch_date) b USING (batch_date)
  LEFT JOIN kept k USING (batch_date))
"""

BATCH_SIGNATURE_SQL = "WITH " + SCORED_LOG_CTE + _BATCHED + "SELECT batch_date, signature FROM sig"

LEDGER_ENTRY_SQL = "WITH " + SCORED_LOG_CTE + _BATCHED + "SELECT * FROM ledger"

LEDGER_TOTALS_SQL = "WITH " + SCORED_LOG_CTE + _BATCHED + """
SELECT COALESCE(sum(total_rows), 0)::BIGINT AS total_rows,
       COALESCE(sum(valid_rows), 0)::BIGINT AS valid_rows,
       COALESCE(sum(quarantined_rows), 0)::BIGINT AS quarantined_rows,
       COALESCE(sum(duplicates_removed), 0)::BIGINT AS duplicates_removed
FROM ledger"""

SKIP_REPLAYED_SQL = "WITH " + SCORED_LOG_CTE + _BATCHED + """
SELECT s.batch_date, s.signature, l.total_rows AS messages
FROM sig s JOIN ledger l USING (batch_date)
WHERE s.signature NOT IN (SELECT signature FROM sig WHERE batch_date < DATE '2026-03-16')"""

SOURCE_LAG_SQL = """
WITH s AS (SELECT count(*) AS source_total FROM event_log),
l AS (SELECT count(*) AS ledger_total FROM event_log
      WHERE source_timestamp < TIMESTAMPTZ '2026-03-20 00:00:00+00')
SELECT source_total, ledger_total, source_total - ledger_total AS lag,
       CASE WHEN source_total - ledger_total > 0 THEN 'warn' ELSE 'ok' END AS status
FROM s, l"""

RECONCILE_CONSERVATION_SQL = "WITH " + SCORED_LOG_CTE + _BATCHED + f""",
facts AS (
  SELECT count(*) AS n FROM (
    SELECT * FROM scored WHERE reject_reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY {_IDENT} ORDER BY source_partition, source_offset) = 1)),
t AS (SELECT sum(total_rows) AS total_rows, sum(valid_rows) AS valid_rows,
             sum(quarantined_rows) AS quarantined_rows,
             sum(duplicates_removed) AS duplicates_removed FROM ledger),
src AS (SELECT count(*) AS n FROM event_log),
q AS (SELECT count(*) AS n FROM scored WHERE reject_reason IS NOT NULL)
SELECT * FROM (
  SELECT 'source_vs_ledger' AS check_name, src.n::DOUBLE AS observed,
         t.total_rows::DOUBLE AS expected,
         CASE WHEN src.n = t.total_rows THEN 'ok' ELSE 'fail' END AS status FROM src, t
  UNION ALL
  SELECT 'ledger_internal_balance',
         (t.valid_rows + t.quarantined_rows + t.duplicates_removed)::DOUBLE, t.total_rows::DOUBLE,
         CASE WHEN t.valid_rows + t.quarantined_rows + t.duplicates_removed = t.total_rows
              THEN 'ok' ELSE 'fail' END FROM t
  UNION ALL
  SELECT 'events_vs_ledger', facts.n::DOUBLE, t.valid_rows::DOUBLE,
         CASE WHEN facts.n - t.valid_rows > 1 THEN 'fail'
              WHEN facts.n - t.valid_rows < -1 THEN 'warn' ELSE 'ok' END FROM facts, t
  UNION ALL
  SELECT 'quarantine_vs_ledger', q.n::DOUBLE, t.quarantined_rows::DOUBLE,
         CASE WHEN q.n = t.quarantined_rows THEN 'ok' ELSE 'fail' END FROM q, t)"""

LATE_ARRIVALS_SQL = "WITH " + SCORED_LOG_CTE + """
SELECT CAST(event_time AS DATE) AS event_date, count(*) AS messages,
       count(*) FILTER (WHERE epoch_us(source_timestamp) - epoch_us(event_time) > 600000000) AS late,
       CAST(floor(max(epoch_us(source_timestamp) - epoch_us(event_time)) / 1000000) AS BIGINT)
         AS max_delay_seconds
FROM scored WHERE reject_reason IS NULL GROUP BY 1"""

REJECT_REASONS_BY_DAY_SQL = "WITH " + SCORED_LOG_CTE + """
SELECT day, kind, issue, count(*) AS n FROM (
  SELECT CAST(source_timestamp AS DATE) AS day, 'reject' AS kind, reject_reason AS issue
  FROM scored WHERE reject_reason IS NOT NULL
  UNION ALL
  SELECT CAST(source_timestamp AS DATE), 'flag', unnest(list_distinct(dq_flags))
  FROM scored WHERE reject_reason IS NULL)
GROUP BY ALL"""

QUARANTINE_SUMMARY_SQL = "WITH " + SCORED_LOG_CTE + """,
recent AS (
  SELECT reject_reason FROM scored
  WHERE reject_reason IS NOT NULL
    AND source_timestamp > TIMESTAMPTZ '2026-03-30 12:00:00+00'
    AND source_timestamp <= TIMESTAMPTZ '2026-03-31 12:00:00+00'),
per AS (SELECT reject_reason, count(*) AS n FROM recent GROUP BY 1)
SELECT * FROM per UNION ALL SELECT 'total', COALESCE(sum(n), 0)::BIGINT FROM per"""

CHECK_QUALITY_RULES_SQL = "WITH " + SCORED_LOG_CTE + """,
f AS (
  SELECT count(*) AS rows,
         count(*) FILTER (WHERE user_session = '') AS empty_sessions,
         count(*) FILTER (WHERE event_type NOT IN ('view', 'cart', 'purchase')) AS bad_types,
         count(*) FILTER (WHERE price < 0) AS negative,
         count(*) FILTER (WHERE event_date NOT BETWEEN DATE '2026-03-01' AND DATE '2026-03-31')
           AS outside,
         count(*) FILTER (WHERE user_id = 0 OR product_id = 0) AS zero_ids
  FROM stored_facts),
q AS (SELECT count(*) FILTER (WHERE reject_reason IS NOT NULL) AS quarantined,
             count(DISTINCT (event_time, event_type, product_id, user_id, user_session))
               FILTER (WHERE reject_reason IS NULL) AS loaded FROM scored),
v AS (SELECT *, CASE WHEN rows > 0 THEN empty_sessions / rows ELSE 0.0 END AS null_ratio,
             CASE WHEN loaded + quarantined > 0 THEN quarantined / (loaded + quarantined) ELSE 0.0 END
               AS q_ratio FROM f, q)
SELECT 'events_not_empty' AS check_name, rows::DOUBLE AS observed,
       CASE WHEN rows = 0 THEN 'fail' ELSE 'ok' END AS status FROM v
UNION ALL SELECT 'null_user_session_ratio', null_ratio,
       CASE WHEN null_ratio > 0.01 THEN 'warn' ELSE 'ok' END FROM v
UNION ALL SELECT 'invalid_event_type_in_clean_table', bad_types,
       CASE WHEN bad_types > 0 THEN 'fail' ELSE 'ok' END FROM v
UNION ALL SELECT 'negative_price_in_clean_table', negative,
       CASE WHEN negative > 0 THEN 'fail' ELSE 'ok' END FROM v
UNION ALL SELECT 'dates_outside_range', outside,
       CASE WHEN outside > 0 THEN 'fail' ELSE 'ok' END FROM v
UNION ALL SELECT 'missing_ids_in_clean_table', zero_ids,
       CASE WHEN zero_ids > 0 THEN 'fail' ELSE 'ok' END FROM v
UNION ALL SELECT 'quarantine_ratio', q_ratio,
       CASE WHEN q_ratio > 0.01 THEN 'warn' ELSE 'ok' END FROM v"""

CHECK_REVENUE_AND_DUPLICATES_SQL = "WITH " + CURRENT_FACTS_CTE + """,
r AS (SELECT 0.0 AS non_purchase),
s AS (SELECT count(*) AS stored_rows,
             count(*) FILTER (WHERE event_type = 'purchase' AND price = 0) AS zero_price
      FROM stored_facts),
c AS (SELECT count(*) AS current_rows FROM cur)
SELECT 'revenue_only_from_purchases' AS check_name, non_purchase AS observed,
       CASE WHEN non_purchase <> 0 THEN 'fail' ELSE 'ok' END AS status FROM r
UNION ALL SELECT 'zero_price_purchases', zero_price::DOUBLE,
       CASE WHEN zero_price > 0 THEN 'warn' ELSE 'ok' END FROM s
UNION ALL SELECT 'duplicate_rows_pending_merge', (stored_rows - current_rows)::DOUBLE,
       CASE WHEN stored_rows - current_rows > 0 THEN 'warn' ELSE 'ok' END FROM s, c"""


def _totals(src: str) -> str:
    return f"""(SELECT count(*)::DOUBLE AS events_total, count(*)::DOUBLE AS hourly_events_total,
        COALESCE(sum(price) FILTER (WHERE event_type = 'purchase'), 0)::DOUBLE AS revenue,
        count(DISTINCT user_id)::DOUBLE AS unique_users,
        count(DISTINCT user_session) FILTER (WHERE user_session <> '')::DOUBLE AS unique_sessions,
        count(DISTINCT user_id) FILTER (WHERE event_type = 'purchase')::DOUBLE AS buyers,
        count(*) FILTER (WHERE user_session <> '')::DOUBLE AS session_state_events
      FROM {src})"""


RECONCILE_ROLLUPS_SQL = "WITH " + CURRENT_FACTS_CTE + f""",
r AS {_totals("stored_facts")},
f AS {_totals("cur")},
m AS (
  SELECT 'events_total' AS m, r.events_total AS rv, f.events_total AS fv, 10 AS tol FROM r, f
  UNION ALL SELECT 'hourly_events_total', r.hourly_events_total, f.hourly_events_total, 10 FROM r, f
  UNION ALL SELECT 'revenue_daily_funnel', r.revenue, f.revenue, 100 FROM r, f
  UNION ALL SELECT 'revenue_by_category', r.revenue, f.revenue, 100 FROM r, f
  UNION ALL SELECT 'revenue_by_brand', r.revenue, f.revenue, 100 FROM r, f
  UNION ALL SELECT 'unique_users', r.unique_users, f.unique_users, 10 FROM r, f
  UNION ALL SELECT 'unique_sessions', r.unique_sessions, f.unique_sessions, 10 FROM r, f
  UNION ALL SELECT 'buyers', r.buyers, f.buyers, 10 FROM r, f
  UNION ALL SELECT 'session_state_events', r.session_state_events, f.session_state_events, 10
  FROM r, f)
SELECT 'agg_' || m AS check_name, rv AS rollup_value, fv AS fact_value,
       CASE WHEN abs(rv - fv) <= tol OR abs(rv - fv) / greatest(fv, 1) < 0.005 THEN 'ok'
            ELSE 'fail' END AS status
FROM m"""

# ---- rollups and KPIs over current facts --------------------------------------------------

_C = "WITH " + CURRENT_FACTS_CTE

DAILY_FUNNEL_SQL = _C + """
SELECT event_date, event_type, primary_category, count(*) AS events,
       CAST(COALESCE(sum(price) FILTER (WHERE event_type = 'purchase'), 0) AS DECIMAL(38,2))
         AS revenue
FROM cur GROUP BY ALL"""

HOURLY_ACTIVITY_SQL = _C + """
SELECT event_date, hour_of_day, day_of_week, event_type, count(*) AS events,
       CAST(COALESCE(sum(price) FILTER (WHERE event_type = 'purchase'), 0) AS DECIMAL(38,2))
         AS revenue
FROM cur GROUP BY ALL"""

CATEGORY_SALES_SQL = _C + """
SELECT event_date, primary_category, sub_category, count(*) AS purchases,
       CAST(sum(price) AS DECIMAL(38,2)) AS revenue
FROM cur WHERE event_type = 'purchase' GROUP BY ALL"""

BRAND_SALES_SQL = _C + """
SELECT event_date, brand, count(*) AS purchases, CAST(sum(price) AS DECIMAL(38,2)) AS revenue
FROM cur WHERE event_type = 'purchase' GROUP BY ALL"""

DAILY_UNIQUES_SQL = _C + """
SELECT event_date, count(DISTINCT user_id) AS users,
       count(DISTINCT user_session) FILTER (WHERE user_session <> '') AS sessions
FROM cur GROUP BY ALL"""

DAILY_BUYERS_SQL = _C + """
SELECT event_date, count(DISTINCT user_id) AS buyers FROM cur
WHERE event_type = 'purchase' GROUP BY ALL"""

SESSION_STATE_SQL = _C + """
SELECT user_session, max(user_id) AS user_id, min(event_time) AS first_event,
       max(event_time) AS last_event, count(*) AS events,
       count(*) FILTER (WHERE event_type = 'view') AS views,
       count(*) FILTER (WHERE event_type = 'cart') AS carts,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       CAST(COALESCE(sum(price) FILTER (WHERE event_type = 'purchase'), 0) AS DECIMAL(38,2))
         AS revenue
FROM cur WHERE user_session <> '' GROUP BY user_session"""

DAILY_UNIQUES_RANGE_SQL = _C + """
SELECT count(DISTINCT user_id) AS users,
       count(DISTINCT user_session) FILTER (WHERE user_session <> '') AS sessions
FROM cur"""

_SESS = "WITH " + CURRENT_FACTS_CTE + ", sess AS (" + SESSION_STATE_SQL[len(_C):] + ")"

FUNNEL_DAILY_SQL = _C + f""",
d AS (SELECT event_date, count(*) FILTER (WHERE event_type = 'view') AS views,
             count(*) FILTER (WHERE event_type = 'cart') AS carts,
             count(*) FILTER (WHERE event_type = 'purchase') AS purchases
      FROM cur GROUP BY 1)
SELECT event_date, views, carts, purchases, {_ratio('carts', 'views', 4)} AS view_to_cart,
       {_ratio('purchases', 'carts', 4)} AS cart_to_purchase,
       {_ratio('purchases', 'views', 4)} AS view_to_purchase
FROM d"""

REVENUE_DAILY_SQL = _C + f""",
d AS (SELECT event_date, count(*) AS purchases,
             CAST(sum(price) AS DECIMAL(38,2)) AS purchase_revenue
      FROM cur WHERE event_type = 'purchase' GROUP BY 1)
SELECT event_date, purchases, purchase_revenue,
       CAST({_money_ratio('purchase_revenue', 'purchases', 2)} AS DECIMAL(38,2))
         AS avg_purchase_value
FROM d ORDER BY event_date"""

HOURLY_PROFILE_SQL = _C + """
SELECT event_date, hour_of_day, day_of_week,
       count(*) FILTER (WHERE event_type = 'view') AS views,
       count(*) FILTER (WHERE event_type = 'cart') AS carts,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       count(*) AS total_events,
       CAST(COALESCE(sum(price) FILTER (WHERE event_type = 'purchase'), 0) AS DECIMAL(38,2))
         AS purchase_revenue
FROM cur GROUP BY ALL"""

CART_ABANDONMENT_DAILY_SQL = _SESS + f""",
d AS (SELECT CAST(first_event AS DATE) AS event_date,
             count(*) FILTER (WHERE carts > 0) AS cart_sessions,
             count(*) FILTER (WHERE carts > 0 AND purchases = 0) AS abandoned_sessions
      FROM sess GROUP BY 1)
SELECT event_date, cart_sessions, abandoned_sessions,
       {_ratio('abandoned_sessions', 'cart_sessions', 4)} AS abandonment_rate
FROM d"""

SESSION_FUNNEL_SQL = _SESS + f""",
d AS (SELECT count(*) AS sessions, count(*) FILTER (WHERE views > 0) AS view_sessions,
             count(*) FILTER (WHERE carts > 0) AS cart_sessions,
             count(*) FILTER (WHERE purchases > 0) AS purchase_sessions FROM sess)
SELECT sessions, view_sessions, cart_sessions, purchase_sessions,
       {_ratio('cart_sessions', 'view_sessions', 4)} AS view_to_cart_sessions,
       {_ratio('purchase_sessions', 'cart_sessions', 4)} AS cart_to_purchase_sessions
FROM d"""

_KPI = _SESS + f""",
v AS (SELECT count(*) AS total_events, count(*) FILTER (WHERE event_type = 'view') AS views,
             count(*) FILTER (WHERE event_type = 'cart') AS carts,
             count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
             CAST(COALESCE(sum(price) FILTER (WHERE event_type = 'purchase'), 0)
                  AS DECIMAL(38,2)) AS total_revenue,
             count(DISTINCT user_id) AS unique_users,
             count(DISTINCT user_id) FILTER (WHERE event_type = 'purchase') AS buyers,
             count(*) FILTER (WHERE user_session <> '') AS session_events
      FROM cur),
s AS (SELECT count(*) AS unique_sessions, count(*) FILTER (WHERE carts > 0) AS cart_sessions,
             count(*) FILTER (WHERE carts > 0 AND purchases = 0) AS abandoned_sessions
      FROM sess),
k AS (
  SELECT total_events, views, carts, purchases, total_revenue, unique_users, unique_sessions,
         buyers, {_ratio('carts', 'views', 4)} AS view_to_cart,
         {_ratio('purchases', 'carts', 4)} AS cart_to_purchase,
         {_ratio('purchases', 'views', 4)} AS view_to_purchase,
         {_ratio('session_events', 'unique_sessions', 2)} AS events_per_session,
         {_ratio('purchases', 'unique_users', 4)} AS purchases_per_user,
         {_ratio('purchases', 'buyers', 2)} AS purchases_per_buyer,
         cart_sessions, abandoned_sessions,
         {_ratio('abandoned_sessions', 'cart_sessions', 4)} AS cart_abandonment_rate
  FROM v, s)
"""

KPI_SUMMARY_SQL = _KPI + "SELECT * FROM k"

FUNNEL_OVERALL_SQL = _KPI + """
SELECT views, carts, purchases, view_to_cart, cart_to_purchase, view_to_purchase, total_revenue
FROM k"""

USER_ENGAGEMENT_SQL = _KPI + """
SELECT unique_users, unique_sessions, buyers, events_per_session, purchases_per_user,
       purchases_per_buyer FROM k"""

KPI_CARDS_SQL = _KPI + """
SELECT total_events, total_revenue, unique_users, unique_sessions, views, carts, purchases,
       view_to_cart, cart_to_purchase, view_to_purchase, cart_abandonment_rate FROM k"""

# Brute force: a session reaches level 3 if some view, cart, purchase are in time order
# within 24 hours of the view; level 2 if some view is followed by a cart within 24 hours.
ORDERED_FUNNEL_SQL = _C + """,
s AS (SELECT user_session, epoch(event_time) AS t, event_type FROM cur WHERE user_session <> ''),
v AS (SELECT * FROM s WHERE event_type = 'view'),
c AS (SELECT * FROM s WHERE event_type = 'cart'),
p AS (SELECT * FROM s WHERE event_type = 'purchase'),
l2 AS (SELECT DISTINCT v.user_session FROM v JOIN c ON v.user_session = c.user_session
       AND c.t >= v.t AND c.t <= v.t + 86400),
vc AS (SELECT v.user_session, v.t AS tv, min(c.t) AS tc FROM v JOIN c
       ON v.user_session = c.user_session AND c.t >= v.t AND c.t <= v.t + 86400 GROUP BY ALL),
l3 AS (SELECT DISTINCT vc.user_session FROM vc JOIN p ON vc.user_session = p.user_session
       AND p.t >= vc.tc AND p.t <= vc.tv + 86400)
SELECT (SELECT count(DISTINCT user_session) FROM v) AS reached_view,
       (SELECT count(*) FROM l2) AS then_cart, (SELECT count(*) FROM l3) AS then_purchase"""

REVENUE_BY_HOUR_SQL = _C + """
SELECT hour_of_day, count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       CAST(COALESCE(sum(price) FILTER (WHERE event_type = 'purchase'), 0) AS DECIMAL(38,2))
         AS hourly_revenue
FROM cur GROUP BY 1 ORDER BY 1"""

REVENUE_BY_WEEKDAY_SQL = _C + """
SELECT day_of_week, count(*) AS all_events,
       CAST(COALESCE(sum(price) FILTER (WHERE event_type = 'purchase'), 0) AS DECIMAL(38,2))
         AS weekday_revenue
FROM cur GROUP BY 1 ORDER BY 1"""

TOP_BRANDS_SQL = _C + """
SELECT CAST(row_number() OVER (ORDER BY brand_revenue DESC, brand) AS INTEGER) AS rank,
       brand, purchases, brand_revenue
FROM (SELECT brand, count(*) AS purchases, CAST(sum(price) AS DECIMAL(38,2)) AS brand_revenue
      FROM cur WHERE event_type = 'purchase' GROUP BY 1)
QUALIFY rank <= 10"""

CATEGORY_SHARE_SQL = _C + f""",
per AS (SELECT primary_category, CAST(sum(price) AS DECIMAL(38,2)) AS cat_revenue
        FROM cur WHERE event_type = 'purchase' GROUP BY 1),
tot AS (SELECT sum(cat_revenue) AS total FROM per)
SELECT primary_category, cat_revenue,
       {_ratio('CAST(round(cat_revenue * 100) AS HUGEINT) * 100', 'CAST(round(total * 100) AS HUGEINT)', 2)}
         AS share_pct
FROM per, tot"""

CATEGORY_CONVERSION_SQL = _C + f""",
per AS (SELECT primary_category, count(*) FILTER (WHERE event_type = 'view') AS views,
               count(*) FILTER (WHERE event_type = 'purchase') AS purchases
        FROM cur GROUP BY 1 HAVING count(*) FILTER (WHERE event_type = 'view') >= 100),
r AS (SELECT *, {_ratio('purchases', 'views', 4)} AS view_to_purchase FROM per)
SELECT CAST(row_number() OVER (ORDER BY view_to_purchase DESC, primary_category) AS INTEGER)
         AS rank, primary_category, views, purchases, view_to_purchase
FROM r QUALIFY rank <= 15"""

BRAND_CONVERSION_SQL = _C + f""",
per AS (SELECT brand, count(*) FILTER (WHERE event_type = 'view') AS views,
               count(*) FILTER (WHERE event_type = 'cart') AS carts,
               count(*) FILTER (WHERE event_type = 'purchase') AS purchases
        FROM cur GROUP BY 1 HAVING count(*) FILTER (WHERE event_type = 'view') >= 100),
r AS (SELECT *, {_ratio('purchases', 'views', 4)} AS view_to_purchase FROM per)
SELECT CAST(row_number() OVER (ORDER BY view_to_purchase DESC, brand) AS INTEGER) AS rank,
       brand, views, carts, purchases, view_to_purchase
FROM r QUALIFY rank <= 15"""

SESSION_DURATION_DAILY_SQL = _SESS + f""",
d AS (SELECT CAST(first_event AS DATE) AS event_date, count(*) AS sessions,
             sum(epoch(last_event) - epoch(first_event)) AS dur,
             max(epoch(last_event) - epoch(first_event)) AS mx, sum(events) AS ev
      FROM sess GROUP BY 1)
SELECT event_date, sessions, {_ratio('dur', 'sessions', 2)} AS avg_duration_seconds,
       CAST(mx AS BIGINT) AS max_duration_seconds, {_ratio('ev', 'sessions', 2)} AS avg_events
FROM d"""

SESSION_DURATION_QUANTILES_SQL = _SESS + """
SELECT CAST(first_event AS DATE) AS event_date, count(*) AS sessions,
       quantile_disc(date_diff('second', first_event, last_event), 0.5) AS median_seconds,
       quantile_disc(date_diff('second', first_event, last_event), 0.9) AS p90_seconds
FROM sess GROUP BY 1"""

CART_RECOVERY_SQL = _C + """,
items AS (SELECT user_id, user_session, product_id, min(event_time) AS carted, arg_min(price, event_time) AS price
          FROM cur WHERE event_type = 'cart' AND user_session <> '' GROUP BY ALL),
settled AS (
  SELECT i.*, COALESCE(bool_or(p.user_session = i.user_session), false) AS here, count(p.user_id) > 0 AS anywhere
  FROM items i LEFT JOIN (SELECT * FROM cur WHERE event_type = 'purchase') p
    ON p.user_id = i.user_id AND p.product_id = i.product_id AND p.event_time >= i.carted
  GROUP BY ALL)
SELECT CAST(carted AS DATE) AS event_date, count(*) AS items, count(*) FILTER (WHERE here) AS bought_in_session,
       count(*) FILTER (WHERE anywhere AND NOT here) AS bought_later, count(*) FILTER (WHERE NOT anywhere) AS abandoned,
       CAST(COALESCE(sum(price) FILTER (WHERE NOT anywhere), 0) AS DECIMAL(38,2)) AS lost_value
FROM settled GROUP BY 1"""

USER_RETENTION_SQL = _C + f""",
weeks AS (SELECT DISTINCT user_id, CAST(date_trunc('week', event_date) AS DATE) AS week FROM cur),
first AS (SELECT user_id, min(week) AS cohort_week FROM weeks GROUP BY 1),
size AS (SELECT cohort_week, count(*) AS cohort_users FROM first GROUP BY 1),
later AS (SELECT cohort_week, CAST(date_diff('day', cohort_week, week) // 7 AS INTEGER) AS weeks_later, count(*) AS active_users
          FROM weeks JOIN first USING (user_id) GROUP BY 1, 2)
SELECT cohort_week, weeks_later, cohort_users, active_users, {_ratio('active_users', 'cohort_users', 4)} AS retention
FROM later JOIN size USING (cohort_week)"""

REPEAT_BUYERS_SQL = _C + f""",
per AS (SELECT user_id, count(*) AS n FROM cur WHERE event_type = 'purchase' GROUP BY 1),
d AS (SELECT count(*) AS buyers, count(*) FILTER (WHERE n >= 2) AS repeat_buyers,
             COALESCE(sum(n), 0) AS total, COALESCE(max(n), 0) AS max_purchases FROM per)
SELECT buyers, repeat_buyers, {_ratio('repeat_buyers', 'buyers', 4)} AS repeat_rate,
       {_ratio('total', 'buyers', 2)} AS avg_purchases, max_purchases FROM d"""

TOP_CUSTOMERS_SQL = _C + """
SELECT CAST(row_number() OVER (ORDER BY spent DESC, user_id) AS INTEGER) AS rank, user_id,
       purchases, spent, first_purchase, last_purchase
FROM (SELECT user_id, count(*) AS purchases, CAST(sum(price) AS DECIMAL(38,2)) AS spent,
             min(event_time) AS first_purchase, max(event_time) AS last_purchase
      FROM cur WHERE event_type = 'purchase' GROUP BY 1)
QUALIFY rank <= 10"""

USER_CART_ABANDONMENT_SQL = _C + f""",
per AS (SELECT user_id, bool_or(event_type = 'cart') AS c, bool_or(event_type = 'purchase') AS p
        FROM cur GROUP BY 1),
d AS (SELECT count(*) FILTER (WHERE c) AS cart_users,
             count(*) FILTER (WHERE c AND NOT p) AS abandoned_users FROM per)
SELECT cart_users, abandoned_users, {_ratio('abandoned_users', 'cart_users', 4)}
         AS user_level_rate FROM d"""

BOUNCE_RATE_SQL = _SESS + f""",
d AS (SELECT count(*) AS sessions, count(*) FILTER (WHERE events = 1) AS single_event_sessions
      FROM sess)
SELECT sessions, single_event_sessions,
       {_ratio('single_event_sessions', 'sessions', 4)} AS bounce_rate FROM d"""

HOURLY_VELOCITY_SQL = _C + f""",
per AS (SELECT event_hour, count(*) AS n_events FROM cur GROUP BY 1),
w AS (SELECT *, sum(n_events) OVER (ORDER BY event_hour ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
                  AS s,
             count(*) OVER (ORDER BY event_hour ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS k
      FROM per)
SELECT event_hour, n_events, {_ratio('s', 'k', 1)} AS rolling_3h FROM w ORDER BY event_hour"""

COUNT_EVENTS_SQL = _C + """
SELECT count(*) AS events FROM cur
WHERE event_type = 'purchase' AND event_date = DATE '2026-03-15'"""

SEGMENT_USERS_SQL = _C + """,
pc AS (SELECT primary_category FROM cur GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
b AS (SELECT brand FROM cur GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
SELECT count(DISTINCT user_id) AS users FROM cur
WHERE primary_category = (SELECT * FROM pc) AND brand = (SELECT * FROM b)"""

DISTINCT_TOTALS_SQL = DAILY_UNIQUES_RANGE_SQL

USER_JOURNEY_SQL = _C + """,
u AS (SELECT user_id FROM cur GROUP BY 1 ORDER BY count(*) DESC, user_id LIMIT 1)
SELECT CAST(row_number() OVER (ORDER BY event_time, event_type, product_id, user_session)
            AS INTEGER) AS step, event_time, event_type, product_id, price
FROM cur WHERE user_id = (SELECT * FROM u)
QUALIFY step <= 100"""

CART_ABANDONMENT_TOTAL_SQL = _C + f""",
per AS (SELECT user_session, bool_or(event_type = 'cart') AS c,
               bool_or(event_type = 'purchase') AS p
        FROM cur WHERE user_session <> '' GROUP BY 1),
d AS (SELECT count(*) FILTER (WHERE c) AS cart_sessions,
             count(*) FILTER (WHERE c AND NOT p) AS abandoned_sessions FROM per)
SELECT cart_sessions, abandoned_sessions,
       {_ratio('abandoned_sessions', 'cart_sessions', 4)} AS cart_abandonment_rate FROM d"""

REVENUE_IN_RANGE_SQL = _C + """
SELECT event_date, CAST(sum(price) AS DECIMAL(38,2)) AS revenue FROM cur
WHERE event_type = 'purchase' AND event_date BETWEEN DATE '2026-03-08' AND DATE '2026-03-14'
GROUP BY 1 ORDER BY 1"""

EVENTS_OVER_TIME_SQL = _C + """
SELECT event_date, event_type, count(*) AS events FROM cur GROUP BY ALL"""

CONVERSION_STAGES_SQL = _C + """
SELECT s.stage, s.event_type, COALESCE(c.events, 0) AS events
FROM (VALUES (1, 'view'), (2, 'cart'), (3, 'purchase')) s(stage, event_type)
LEFT JOIN (SELECT event_type, count(*) AS events FROM cur GROUP BY 1) c USING (event_type)
ORDER BY s.stage"""

CATEGORY_TREE_SQL = _C + """
SELECT primary_category, sub_category, CAST(sum(price) AS DECIMAL(38,2)) AS revenue
FROM cur WHERE event_type = 'purchase'
GROUP BY ROLLUP (primary_category, sub_category)"""

ACTIVITY_BY_HOUR_SQL = _C + "SELECT hour_of_day, count(*) AS events FROM cur GROUP BY 1"

ACTIVITY_HEATMAP_SQL = _C + """
SELECT day_of_week, hour_of_day, count(*) / count(DISTINCT event_date) AS avg_events
FROM cur GROUP BY 1, 2"""

ACTIVITY_BY_WEEKDAY_SQL = _C + """
SELECT day_of_week, count(*) / count(DISTINCT event_date) AS avg_events FROM cur GROUP BY 1"""

EVENT_TYPE_MIX_SQL = _C + f""",
per AS (SELECT event_type, count(*) AS events FROM cur GROUP BY 1),
tot AS (SELECT sum(events) AS total FROM per)
SELECT event_type, events, {_ratio('events * 100', 'total', 2)} AS share_pct FROM per, tot"""

LATEST_EVENTS_SQL = _C + """
SELECT event_time, event_type, product_id, user_id, user_session, category_id, price,
       source_offset, ingested_at FROM cur"""

COMPACT_FACTS_SQL = _C + """
SELECT event_time, event_date, event_type, product_id, category_id, brand, price, user_id,
       user_session, source_partition, source_offset, ingested_at FROM cur"""

RELAYOUT_FACTS_SQL = """
SELECT event_time, event_date, event_type, category_id, product_id, user_id, user_session,
       price, ingested_at FROM stored_facts"""

BACKFILL_ROLLUP_SQL = HOURLY_ACTIVITY_SQL

# ---- check history -------------------------------------------------------------------------

LATEST_CHECKS_SQL = """
SELECT job, check_name, category, status AS latest_status, observed AS latest_observed,
       expected AS latest_expected, detail AS latest_detail, checked_at AS last_checked
FROM check_history
QUALIFY row_number() OVER (PARTITION BY job, check_name, category
                           ORDER BY checked_at DESC, run_id DESC, status DESC, observed DESC,
                                    expected DESC, detail DESC) = 1"""

GATE_CHECKS_SQL = "WITH l AS (" + LATEST_CHECKS_SQL + """)
SELECT job, check_name, category,
       CASE WHEN latest_status = 'fail' THEN 'fail' ELSE latest_status END AS gated_status
FROM l"""

RECORD_CHECKS_SQL = """
SELECT checked_at, job, run_id, check_name, category, status, observed, expected,
       substring(detail, 1, 500) AS detail
FROM check_history"""

EXPIRE_CHECK_HISTORY_SQL = """
SELECT * FROM check_history
WHERE checked_at > TIMESTAMPTZ '2026-04-01 00:00:00+00' - INTERVAL 180 DAY"""

# ---- raw-file profiles ---------------------------------------------------------------------

_W = "WITH r AS (SELECT file_name, line_number, " + ", ".join(
    f"COALESCE({n}, '') AS {n}" for n in _RAW) + " FROM csv_rows)"
_STRICT_TIME = (f"(regexp_full_match(regexp_replace(event_time, ' UTC$', ''), '{_TIME}') AND "
                "try_strptime(regexp_replace(event_time, ' UTC$', ''), '%Y-%m-%d %H:%M:%S') "
                "IS NOT NULL)")
_LENIENT = ("CASE WHEN regexp_full_match(regexp_replace(event_time, ' UTC$', ''), "
            "'[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}Z?') THEN "
            "try_strptime(replace(regexp_replace(regexp_replace(event_time, ' UTC$', ''), 'Z$', ''),"
            " 'T', ' '), '%Y-%m-%d %H:%M:%S') END")
_FINITE = f"CASE WHEN regexp_full_match(price, '{_NUMBER}') THEN TRY_CAST(price AS DOUBLE) END"

PROFILE_CARDINALITY_SQL = _W + """
SELECT count(*) AS rows, count(DISTINCT user_id) AS users, count(DISTINCT user_session) AS sessions,
       count(DISTINCT product_id) AS products FROM r"""

PROFILE_EVENT_TYPES_SQL = _W + f""",
per AS (SELECT event_type, count(*) AS n FROM r GROUP BY 1),
tot AS (SELECT sum(n) AS total FROM per)
SELECT event_type, n, {_ratio('n * 100', 'total', 2)} AS pct FROM per, tot"""

PROFILE_TIME_RANGE_SQL = _W + f"""
SELECT min(t) AS first_event, max(t) AS last_event, count(DISTINCT CAST(t AS DATE)) AS days
FROM (SELECT {_LENIENT} AS t FROM r)"""

PROFILE_QUALITY_SQL = _W + f""",
p AS (SELECT *, {_FINITE} AS pv FROM r)
SELECT count(*) FILTER (WHERE NOT {_STRICT_TIME}) AS bad_time,
       count(*) FILTER (WHERE event_type NOT IN ('view', 'cart', 'purchase')) AS bad_type,
       count(*) FILTER (WHERE product_id = '') AS empty_product,
       count(*) FILTER (WHERE category_code = '') AS empty_category_code,
       count(*) FILTER (WHERE brand = '') AS empty_brand,
       count(*) FILTER (WHERE price = '') AS empty_price,
       count(*) FILTER (WHERE user_id = '') AS empty_user,
       count(*) FILTER (WHERE user_session = '') AS empty_session,
       count(*) FILTER (WHERE price <> '' AND pv IS NULL) AS unparsable_price,
       count(*) FILTER (WHERE pv < 0) AS negative_price,
       count(*) FILTER (WHERE pv = 0) AS zero_price
FROM p"""

PROFILE_PRICES_SQL = _W + f""",
p AS (SELECT event_type, {_FINITE} AS pv FROM r)
SELECT event_type, min(pv) AS min_price, avg(pv) AS avg_price, median(pv) AS median_price,
       max(pv) AS max_price,
       COALESCE(sum(pv) FILTER (WHERE event_type = 'purchase'), 0.0) AS revenue
FROM p WHERE pv IS NOT NULL GROUP BY 1"""

PROFILE_CATEGORY_DEPTH_SQL = _W + """
SELECT CAST(CASE WHEN category_code = '' THEN 0 ELSE len(string_split(category_code, '.')) END
            AS INTEGER) AS depth, count(*) AS n
FROM r GROUP BY 1"""

PROFILE_DUPLICATES_SQL = _W + """,
d AS (SELECT count(*) AS k FROM (SELECT DISTINCT event_time, event_type, product_id, user_id,
                                        user_session FROM r))
SELECT (SELECT count(*) FROM r) AS rows, k AS distinct_identities,
       (SELECT count(*) FROM r) - k AS duplicates FROM d"""

PROFILE_RAW_FILE_SQL = _W + f"""
SELECT file_name, count(*) AS rows,
       count(DISTINCT (event_time, event_type, product_id, user_id, user_session))
         AS distinct_identities,
       count(*) FILTER (WHERE NOT {_STRICT_TIME}) AS bad_time,
       count(*) FILTER (WHERE event_type NOT IN ('view', 'cart', 'purchase')) AS bad_type,
       count(*) FILTER (WHERE user_session = '') AS empty_session,
       min({_LENIENT}) AS first_event, max({_LENIENT}) AS last_event
FROM r WHERE NOT ends_with(file_name, '.tmp') GROUP BY 1"""

SAMPLE_CHUNKS_SQL = """
WITH o AS (SELECT row_number() OVER (ORDER BY source_partition, source_offset) - 1 AS ordinal,
                  source_partition, source_offset, message_value FROM event_log),
n AS (SELECT count(*) AS rows FROM event_log),
s AS (SELECT CAST(floor(rows * 0.1 * i) AS BIGINT) AS lo,
             greatest(1, CAST(floor(rows * 0.02) AS BIGINT)) AS size
      FROM n, range(5) t(i))
SELECT DISTINCT o.* FROM o JOIN s ON o.ordinal >= s.lo AND o.ordinal < s.lo + s.size"""

# Every name with cross-check SQL, mapped to it.
# The session of the same user's nearest event, from all pairs of events at most half an hour apart.
RESTORE_SESSIONS_SQL = _C + """, near AS (
  SELECT b.event_time, b.event_type, b.product_id, b.user_id, c.user_session AS restored_session,
         abs(epoch_us(c.event_time) - epoch_us(b.event_time)) AS gap
  FROM cur b JOIN cur c ON b.user_id = c.user_id AND b.user_id <> 0 AND b.user_session = '' AND c.user_session <> ''
   AND abs(epoch_us(c.event_time) - epoch_us(b.event_time)) <= 1800000000
  QUALIFY row_number() OVER (PARTITION BY b.event_time, b.event_type, b.product_id, b.user_id
                             ORDER BY gap, c.event_time, c.user_session) = 1)
SELECT b.event_time, b.event_type, b.product_id, b.user_id, n.restored_session, n.gap // 1000000 AS gap_seconds,
       CASE WHEN n.restored_session IS NULL THEN 'unknown'
            WHEN EXISTS (SELECT 1 FROM cur c WHERE c.event_time = b.event_time AND c.event_type = b.event_type
                         AND c.product_id = b.product_id AND c.user_id = b.user_id AND c.user_session = n.restored_session)
            THEN 'duplicate' ELSE 'restored' END AS outcome
FROM cur b LEFT JOIN near n USING (event_time, event_type, product_id, user_id)
WHERE b.user_session = ''
"""

REPORT_SQL: dict[str, str] = {
    "restore_sessions": RESTORE_SESSIONS_SQL,
    "score_events": SCORE_EVENTS_SQL,
    "dedup_batch": DEDUP_BATCH_SQL,
    "session_duration_quantiles": SESSION_DURATION_QUANTILES_SQL,
    "cart_recovery": CART_RECOVERY_SQL,
    "user_retention": USER_RETENTION_SQL,
    "load_dropped_csv": LOADED_CSV_FACTS_SQL,
    "load_with_rollups": ROLLUPS_BY_DAY_SQL,
    "incremental_rollups": MERGED_DAILY_FUNNEL_SQL,
    "reload_after_crash": RELOADED_FACTS_SQL,
    "dry_run_ingest": DRY_RUN_COUNTS_SQL,
    "batch_summary_debug": BATCH_SUMMARY_SQL,
    "batch_signature": BATCH_SIGNATURE_SQL,
    "ledger_entry": LEDGER_ENTRY_SQL,
    "ledger_totals": LEDGER_TOTALS_SQL,
    "skip_replayed": SKIP_REPLAYED_SQL,
    "source_lag_check": SOURCE_LAG_SQL,
    "reconcile_conservation": RECONCILE_CONSERVATION_SQL,
    "late_arrivals": LATE_ARRIVALS_SQL,
    "reject_reasons_by_day": REJECT_REASONS_BY_DAY_SQL,
    "quarantine_summary": QUARANTINE_SUMMARY_SQL,
    "check_quality_rules": CHECK_QUALITY_RULES_SQL,
    "check_revenue_and_duplicates": CHECK_REVENUE_AND_DUPLICATES_SQL,
    "reconcile_rollups": RECONCILE_ROLLUPS_SQL,
    "daily_funnel": DAILY_FUNNEL_SQL,
    "hourly_activity": HOURLY_ACTIVITY_SQL,
    "category_sales": CATEGORY_SALES_SQL,
    "brand_sales": BRAND_SALES_SQL,
    "daily_uniques": DAILY_UNIQUES_SQL,
    "daily_buyers": DAILY_BUYERS_SQL,
    "session_state": SESSION_STATE_SQL,
    "merge_rollup_partials": SESSION_STATE_SQL,
    "daily_uniques_range": DAILY_UNIQUES_RANGE_SQL,
    "funnel_daily": FUNNEL_DAILY_SQL,
    "revenue_daily": REVENUE_DAILY_SQL,
    "hourly_profile": HOURLY_PROFILE_SQL,
    "cart_abandonment_daily": CART_ABANDONMENT_DAILY_SQL,
    "session_funnel": SESSION_FUNNEL_SQL,
    "kpi_summary": KPI_SUMMARY_SQL,
    "funnel_overall": FUNNEL_OVERALL_SQL,
    "user_engagement": USER_ENGAGEMENT_SQL,
    "kpi_cards": KPI_CARDS_SQL,
    "ordered_funnel": ORDERED_FUNNEL_SQL,
    "revenue_by_hour": REVENUE_BY_HOUR_SQL,
    "revenue_by_weekday": REVENUE_BY_WEEKDAY_SQL,
    "top_brands": TOP_BRANDS_SQL,
    "category_share": CATEGORY_SHARE_SQL,
    "category_conversion": CATEGORY_CONVERSION_SQL,
    "repeat_buyers": REPEAT_BUYERS_SQL,
    "brand_conversion": BRAND_CONVERSION_SQL,
    "session_duration_daily": SESSION_DURATION_DAILY_SQL,
    "top_customers": TOP_CUSTOMERS_SQL,
    "user_cart_abandonment": USER_CART_ABANDONMENT_SQL,
    "bounce_rate": BOUNCE_RATE_SQL,
    "hourly_velocity": HOURLY_VELOCITY_SQL,
    "count_events": COUNT_EVENTS_SQL,
    "segment_users": SEGMENT_USERS_SQL,
    "distinct_totals": DISTINCT_TOTALS_SQL,
    "user_journey": USER_JOURNEY_SQL,
    "cart_abandonment_total": CART_ABANDONMENT_TOTAL_SQL,
    "revenue_in_range": REVENUE_IN_RANGE_SQL,
    "events_over_time": EVENTS_OVER_TIME_SQL,
    "conversion_stages": CONVERSION_STAGES_SQL,
    "category_tree": CATEGORY_TREE_SQL,
    "activity_by_hour": ACTIVITY_BY_HOUR_SQL,
    "activity_heatmap": ACTIVITY_HEATMAP_SQL,
    "activity_by_weekday": ACTIVITY_BY_WEEKDAY_SQL,
    "event_type_mix": EVENT_TYPE_MIX_SQL,
    "latest_events": LATEST_EVENTS_SQL,
    "compact_facts": COMPACT_FACTS_SQL,
    "relayout_facts": RELAYOUT_FACTS_SQL,
    "backfill_rollup": BACKFILL_ROLLUP_SQL,
    "latest_checks": LATEST_CHECKS_SQL,
    "gate_checks": GATE_CHECKS_SQL,
    "record_checks": RECORD_CHECKS_SQL,
    "expire_check_history": EXPIRE_CHECK_HISTORY_SQL,
    "profile_cardinality": PROFILE_CARDINALITY_SQL,
    "profile_event_types": PROFILE_EVENT_TYPES_SQL,
    "profile_time_range": PROFILE_TIME_RANGE_SQL,
    "profile_quality": PROFILE_QUALITY_SQL,
    "profile_prices": PROFILE_PRICES_SQL,
    "profile_category_depth": PROFILE_CATEGORY_DEPTH_SQL,
    "profile_duplicates": PROFILE_DUPLICATES_SQL,
    "profile_raw_file": PROFILE_RAW_FILE_SQL,
    "sample_chunks": SAMPLE_CHUNKS_SQL,
}
