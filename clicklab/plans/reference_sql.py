"""Reference SQL (DuckDB dialect) stating what the jobs return.

Each constant is a standalone query over the raw tables registered as views under
their own names. The tests run these on DuckDB and compare with the Spark jobs; they
are written independently of the DataFrame code, as plain definitions.
"""

# Text helpers expressed as SQL fragments: {x} is the column.
_STRIP = "regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"
_DEC = "TRY_CAST(" + _STRIP + " AS DECIMAL(38,18))"
_ID = ("(CASE WHEN " + _DEC + " = floor(" + _DEC + ") THEN TRY_CAST(" + _DEC
       + " AS BIGINT) END)")
_TS = ("(CASE WHEN regexp_full_match({x}, '\\d{{4}}-\\d{{2}}-\\d{{2}}[ T]\\d{{2}}:\\d{{2}}:\\d{{2}}') "
       "THEN TRY_CAST(replace({x}, 'T', ' ') AS TIMESTAMP) END)")
_TS_OR_DATE = ("(CASE WHEN regexp_full_match({x}, '\\d{{4}}-\\d{{2}}-\\d{{2}}[ T]\\d{{2}}:\\d{{2}}:\\d{{2}}') "
               "THEN TRY_CAST(replace({x}, 'T', ' ') AS TIMESTAMP) "
               "WHEN regexp_full_match({x}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') "
               "THEN TRY_CAST({x} AS TIMESTAMP) END)")
_NUM = "(CASE WHEN isfinite(TRY_CAST({x} AS DOUBLE)) THEN TRY_CAST({x} AS DOUBLE) END)"


def _f(template: str, x: str) -> str:
    return template.replace("{x}", x).replace("{{", "{").replace("}}", "}")


def lenient_id(x: str) -> str:
    return _f(_ID, x)


def lenient_ts(x: str) -> str:
    return _f(_TS, x)


def lenient_number(x: str) -> str:
    return _f(_NUM, x)


_EVENT_NAME = (
    "coalesce(CASE replace(lower(" + _f(_STRIP, "event_type") + "), ' ', '_') "
    "WHEN 'checkout_start' THEN 'begin_checkout' "
    "WHEN 'checkout_begin' THEN 'begin_checkout' "
    "WHEN 'addtocart' THEN 'add_to_cart' "
    "WHEN 'pdp' THEN 'pdp_view' "
    "ELSE replace(lower(" + _f(_STRIP, "event_type") + "), ' ', '_') END, '')")

ASSIGNMENTS_CAST_CTE = f"""
assignments_cast AS (
  SELECT experiment_name,
         {lenient_id('user_id')} AS user_id,
         NULLIF({_f(_STRIP, 'variant')}, '') AS variant,
         {_f(_TS_OR_DATE, 'assignment_ts')} AS assignment_ts,
         'pdp_redesign_experiment' AS experiment_id
  FROM experiment_assignments
)"""

STAGED_ASSIGNMENTS_CTE = ASSIGNMENTS_CAST_CTE + """,
staged_assignments AS (
  SELECT experiment_name, user_id, variant, assignment_ts, experiment_id FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id
             ORDER BY assignment_ts ASC NULLS LAST, variant ASC NULLS LAST) AS rn
    FROM assignments_cast WHERE user_id IS NOT NULL) t
  WHERE rn = 1
)"""

STAGED_SESSIONS_CTE = """
staged_sessions AS (
  SELECT CAST(session_id AS BIGINT) AS session_id, CAST(user_id AS BIGINT) AS user_id,
         session_start_ts, session_end_ts, device_type,
         date_diff('microsecond', session_start_ts, session_end_ts) / 1e6
           AS session_duration_seconds
  FROM web_sessions WHERE session_id IS NOT NULL
)"""

TYPED_EVENTS_CTE = f"""
typed_events AS (
  SELECT event_id,
         {lenient_ts('event_ts')} AS event_ts,
         {lenient_id('user_id')} AS user_id,
         {lenient_id('session_id')} AS session_id,
         {lenient_id('product_id')} AS product_id,
         {_EVENT_NAME} AS event_name,
         {lenient_number('price_paid')} AS price_paid,
         TRY_CAST(trunc({lenient_number('quantity')}) AS INTEGER) AS quantity,
         {lenient_number('discount_amount')} AS discount_amount,
         properties, received_ts
  FROM event_log
)"""

CLEAN_EVENTS_CTE = STAGED_ASSIGNMENTS_CTE + "," + TYPED_EVENTS_CTE + """,
clean_events AS (
  SELECT e.event_id, e.event_ts, e.user_id, e.session_id, e.product_id, e.event_name,
         coalesce(e.price_paid, 0.0) AS price_paid, coalesce(e.quantity, 1) AS quantity,
         e.discount_amount, e.properties, e.received_ts, a.variant, a.experiment_id,
         CAST(e.event_ts AS DATE) AS dt,
         CASE WHEN e.event_name = 'purchase'
              THEN coalesce(e.price_paid, 0.0) * coalesce(e.quantity, 1) - e.discount_amount
              ELSE 0.0 END AS net_revenue
  FROM typed_events e LEFT JOIN staged_assignments a ON a.user_id = e.user_id
  WHERE e.event_ts IS NOT NULL AND e.user_id IS NOT NULL AND e.session_id IS NOT NULL
)"""

EXPOSURE_CTE = CLEAN_EVENTS_CTE + f""",
user_exposure AS (
  SELECT experiment_id, user_id, variant, exposure_ts, exposure_session_id FROM (
    SELECT experiment_id, user_id, variant, event_ts AS exposure_ts,
           session_id AS exposure_session_id,
           row_number() OVER (PARTITION BY user_id
             ORDER BY event_ts, {lenient_id('event_id')} NULLS LAST, session_id) AS rn
    FROM clean_events WHERE event_name = 'view_product') t
  WHERE rn = 1
)"""

OUTCOMES_CTE = EXPOSURE_CTE + "," + STAGED_SESSIONS_CTE + """,
event_outcomes AS (
  SELECT x.user_id,
    max(CASE WHEN e.event_ts >= x.exposure_ts AND e.event_ts < x.exposure_ts + INTERVAL 7 DAY
             AND e.event_name = 'add_to_cart' THEN 1 ELSE 0 END) AS add_to_cart,
    max(CASE WHEN e.event_ts >= x.exposure_ts AND e.event_ts < x.exposure_ts + INTERVAL 7 DAY
             AND e.event_name = 'begin_checkout' THEN 1 ELSE 0 END) AS begin_checkout,
    max(CASE WHEN e.event_ts >= x.exposure_ts AND e.event_ts < x.exposure_ts + INTERVAL 7 DAY
             AND e.event_name = 'purchase' THEN 1 ELSE 0 END) AS purchased,
    sum(CASE WHEN e.event_ts >= x.exposure_ts AND e.event_ts < x.exposure_ts + INTERVAL 7 DAY
             THEN e.net_revenue END) AS revenue,
    count(*) FILTER (WHERE e.event_ts >= x.exposure_ts
                       AND e.event_ts < x.exposure_ts + INTERVAL 7 DAY) AS events_in_window,
    count(*) FILTER (WHERE e.session_id = x.exposure_session_id) AS events_in_exposure_session,
    max(CASE WHEN e.event_ts >= x.exposure_ts + INTERVAL 7 DAY
             AND e.event_ts < x.exposure_ts + INTERVAL 8 DAY THEN 1 ELSE 0 END) AS retained_7d
  FROM user_exposure x JOIN clean_events e ON e.user_id = x.user_id
  GROUP BY x.user_id
),
session_outcomes AS (
  SELECT x.user_id, avg(s.session_duration_seconds) AS avg_session_duration_seconds
  FROM user_exposure x JOIN staged_sessions s ON s.user_id = x.user_id
  WHERE s.session_start_ts >= x.exposure_ts AND s.session_start_ts < x.exposure_ts + INTERVAL 7 DAY
  GROUP BY x.user_id
),
user_outcomes AS (
  SELECT x.experiment_id, x.user_id, x.variant, x.exposure_ts,
         CAST(coalesce(o.add_to_cart, 0) AS INTEGER) AS add_to_cart,
         CAST(coalesce(o.begin_checkout, 0) AS INTEGER) AS begin_checkout,
         CAST(coalesce(o.purchased, 0) AS INTEGER) AS purchased,
         CAST(coalesce(o.revenue, 0.0) AS DOUBLE) AS revenue,
         CAST(coalesce(o.events_in_window, 0) AS BIGINT) AS events_in_window,
         CAST(coalesce(o.events_in_exposure_session, 0) AS BIGINT) AS events_in_exposure_session,
         CAST(CASE WHEN coalesce(o.events_in_exposure_session, 0) <= 1 THEN 1 ELSE 0 END
              AS INTEGER) AS bounce,
         s.avg_session_duration_seconds,
         CAST(coalesce(o.retained_7d, 0) AS INTEGER) AS retained_7d
  FROM user_exposure x
  LEFT JOIN event_outcomes o ON o.user_id = x.user_id
  LEFT JOIN session_outcomes s ON s.user_id = x.user_id
)"""

CLEAN_EVENTS_SQL = "WITH " + CLEAN_EVENTS_CTE + "\nSELECT * FROM clean_events"
USER_EXPOSURE_SQL = "WITH " + EXPOSURE_CTE + "\nSELECT * FROM user_exposure"
USER_OUTCOMES_SQL = "WITH " + OUTCOMES_CTE + "\nSELECT * FROM user_outcomes"

CONVERSION_SUMMARY_SQL = "WITH " + OUTCOMES_CTE + """
SELECT variant, count(*) AS users, CAST(sum(purchased) AS BIGINT) AS conversions,
       sum(purchased) / count(*) AS conversion_rate, avg(revenue) AS revenue_per_user
FROM user_outcomes WHERE variant IS NOT NULL GROUP BY variant"""

# ---------------------------------------------------------------------------------
# Staging
# ---------------------------------------------------------------------------------

STAGE_USERS_SQL = """
SELECT CAST(user_id AS BIGINT) AS user_id, signup_ts, country, device_type, is_new_user
FROM shop_users WHERE user_id IS NOT NULL"""

STAGE_PRODUCTS_SQL = """
SELECT CAST(product_id AS BIGINT) AS product_id, category, CAST(base_price AS DOUBLE) AS base_price
FROM catalog_products WHERE product_id IS NOT NULL"""

STAGE_SESSIONS_SQL = "WITH " + STAGED_SESSIONS_CTE + "\nSELECT * FROM staged_sessions"

STAGE_ASSIGNMENTS_SQL = "WITH " + STAGED_ASSIGNMENTS_CTE + "\nSELECT * FROM staged_assignments"

VARIANT_SPLIT_SQL = "WITH " + STAGED_ASSIGNMENTS_CTE + """
SELECT variant, count(*) AS users FROM staged_assignments GROUP BY variant"""

RUN_ALL_STAGING_SQL = "WITH " + STAGED_ASSIGNMENTS_CTE + """
SELECT 'users' AS table_name, (SELECT count(*) FROM shop_users WHERE user_id IS NOT NULL) AS rows
UNION ALL SELECT 'products', (SELECT count(*) FROM catalog_products WHERE product_id IS NOT NULL)
UNION ALL SELECT 'experiment_assignments', (SELECT count(*) FROM staged_assignments)
UNION ALL SELECT 'sessions', (SELECT count(*) FROM web_sessions WHERE session_id IS NOT NULL)"""

FLAG_NEW_USERS_SQL = """
SELECT user_id, min(signup_ts) AS signup_ts,
       CASE WHEN min(signup_ts) IS NULL THEN NULL
            ELSE min(signup_ts) <= TIMESTAMP '2025-09-01 00:00:00' + INTERVAL 30 DAY END AS new_user
FROM shop_users WHERE user_id IS NOT NULL GROUP BY user_id"""

# ---------------------------------------------------------------------------------
# Cleaning
# ---------------------------------------------------------------------------------

QUARANTINE_SQL = f"""
SELECT event_id, event_ts, user_id, session_id,
       CASE WHEN {lenient_ts('event_ts')} IS NULL THEN 'missing_event_ts'
            WHEN {lenient_id('user_id')} IS NULL THEN 'missing_user_id'
            ELSE 'missing_session_id' END AS reason
FROM event_log
WHERE {lenient_ts('event_ts')} IS NULL OR {lenient_id('user_id')} IS NULL
   OR {lenient_id('session_id')} IS NULL"""

DEDUPLICATE_EVENT_LOG_SQL = """
SELECT event_id, event_ts, user_id, session_id, product_id, event_type, price_paid, quantity,
       discount_amount, properties, received_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_ts ASC NULLS LAST,
           event_ts ASC NULLS LAST, user_id ASC NULLS LAST, session_id ASC NULLS LAST,
           product_id ASC NULLS LAST, event_type ASC NULLS LAST, price_paid ASC NULLS LAST,
           quantity ASC NULLS LAST, discount_amount ASC NULLS LAST,
           properties ASC NULLS LAST) AS rn
  FROM event_log) t
WHERE rn = 1"""

INGEST_EVENT_LOG_SQL = "SELECT * FROM event_log"

# ---------------------------------------------------------------------------------
# Activity
# ---------------------------------------------------------------------------------

EVENT_NAME_MIX_SQL = "WITH " + CLEAN_EVENTS_CTE + """
SELECT event_name, count(*) AS events, count(DISTINCT user_id) AS users
FROM clean_events GROUP BY event_name"""

EVENT_NAME_NORMALIZATION_MAP_SQL = f"""
SELECT event_type, {_EVENT_NAME} AS event_name, count(*) AS rows
FROM event_log GROUP BY event_type"""

SEARCH_QUERY_LENGTHS_SQL = "WITH " + CLEAN_EVENTS_CTE + """
SELECT variant,
       CASE WHEN json_valid(properties)
             AND json_type(properties, '$.query_len') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract(properties, '$.query_len') AS INTEGER) END AS query_len,
       count(*) AS searches
FROM clean_events WHERE event_name = 'search' GROUP BY ALL"""

PRODUCT_EVENT_COUNTS_SQL = "WITH " + CLEAN_EVENTS_CTE + """
SELECT product_id,
       count(*) FILTER (WHERE event_name = 'view_product') AS views,
       count(*) FILTER (WHERE event_name = 'add_to_cart') AS add_to_carts,
       count(*) FILTER (WHERE event_name = 'begin_checkout') AS checkouts,
       count(*) FILTER (WHERE event_name = 'purchase') AS purchases,
       CAST(coalesce(sum(quantity) FILTER (WHERE event_name = 'purchase'), 0) AS BIGINT) AS units
FROM clean_events
WHERE product_id IS NOT NULL
  AND event_name IN ('view_product', 'add_to_cart', 'begin_checkout', 'purchase')
GROUP BY product_id"""

TOP_VIEWED_PRODUCTS_SQL = "WITH " + CLEAN_EVENTS_CTE + """,
views AS (SELECT product_id, count(*) AS views FROM clean_events
          WHERE event_name = 'view_product' AND product_id IS NOT NULL GROUP BY product_id)
SELECT CAST(row_number() OVER (ORDER BY views DESC, product_id) AS INTEGER) AS rank,
       product_id, views
FROM views ORDER BY views DESC, product_id LIMIT 20"""

TOP_ACTIVE_USERS_SQL = "WITH " + CLEAN_EVENTS_CTE + """,
per_user AS (SELECT user_id, count(*) AS events, count(DISTINCT session_id) AS sessions
             FROM clean_events GROUP BY user_id)
SELECT CAST(row_number() OVER (ORDER BY events DESC, user_id) AS INTEGER) AS rank,
       user_id, events, sessions
FROM per_user ORDER BY events DESC, user_id LIMIT 20"""

DAILY_ACTIVE_USERS_SQL = "WITH " + CLEAN_EVENTS_CTE + """
SELECT dt, count(DISTINCT user_id) AS active_users, count(*) AS events
FROM clean_events GROUP BY dt"""

LATE_ARRIVAL_BY_DAY_SQL = "WITH " + CLEAN_EVENTS_CTE + """
SELECT dt, count(*) AS events,
       count(*) FILTER (WHERE date_diff('microsecond', event_ts, received_ts) / 1e6 > 3600)
         AS late_events,
       max(date_diff('microsecond', event_ts, received_ts) / 1e6) AS max_delay_seconds
FROM clean_events GROUP BY dt"""

SESSIONIZE_EVENTS_SQL = "WITH " + CLEAN_EVENTS_CTE + """,
marked AS (
  SELECT user_id, session_id, event_ts,
         CASE WHEN lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts) IS NULL
                OR event_ts - lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts)
                   > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS is_start
  FROM clean_events),
numbered AS (
  SELECT *, CAST(sum(is_start) OVER (PARTITION BY user_id ORDER BY event_ts, is_start DESC
                                     ROWS UNBOUNDED PRECEDING) AS INTEGER) AS session_number
  FROM marked)
SELECT user_id, session_number, min(event_ts) AS session_start, max(event_ts) AS session_end,
       count(*) AS events, count(DISTINCT session_id) AS source_sessions
FROM numbered GROUP BY user_id, session_number"""

# ---------------------------------------------------------------------------------
# Marts and readouts
# ---------------------------------------------------------------------------------

CONFORM_USER_OUTCOMES_SQL = "WITH " + OUTCOMES_CTE + """
SELECT experiment_id, user_id, variant, exposure_ts, add_to_cart, begin_checkout, purchased,
       revenue, events_in_window, events_in_exposure_session, bounce,
       coalesce(avg_session_duration_seconds, 0.0) AS avg_session_duration_seconds, retained_7d
FROM user_outcomes WHERE user_id IS NOT NULL"""

PREVIEW_USER_OUTCOMES_SQL = "WITH " + OUTCOMES_CTE + """
SELECT * FROM user_outcomes ORDER BY exposure_ts, user_id LIMIT 5"""

PUBLISH_MARTS_SQL = "WITH " + OUTCOMES_CTE + """
SELECT 'user_exposure_rows' AS "check", NULL AS variant,
       (SELECT count(*) FROM user_exposure WHERE user_id IS NOT NULL) AS n
UNION ALL SELECT 'user_outcomes_rows', NULL, (SELECT count(*) FROM user_outcomes)
UNION ALL SELECT 'variant_split', variant, count(*) FROM user_outcomes GROUP BY variant"""

_Q975 = "1.959963984540054"

LIFT_CONFIDENCE_INTERVAL_SQL = "WITH " + OUTCOMES_CTE + f""",
arms AS (
  SELECT count(*) FILTER (WHERE variant = 'control') AS n_c,
         count(*) FILTER (WHERE variant = 'treatment') AS n_t,
         avg(purchased) FILTER (WHERE variant = 'control') AS p_c,
         avg(purchased) FILTER (WHERE variant = 'treatment') AS p_t,
         var_samp(purchased) FILTER (WHERE variant = 'control') AS v_c,
         var_samp(purchased) FILTER (WHERE variant = 'treatment') AS v_t
  FROM user_outcomes)
SELECT CAST(0.05 AS DOUBLE) AS alpha, p_t - p_c AS lift,
       CASE WHEN n_c >= 2 AND n_t >= 2 THEN p_t - p_c - {_Q975} * sqrt(v_t / n_t + v_c / n_c) END AS ci_low,
       CASE WHEN n_c >= 2 AND n_t >= 2 THEN p_t - p_c + {_Q975} * sqrt(v_t / n_t + v_c / n_c) END AS ci_high
FROM arms"""

METRIC_SCORECARD_SQL = "WITH " + OUTCOMES_CTE + """
SELECT variant, count(*) AS users, avg(purchased) AS purchase_conversion_rate,
       avg(add_to_cart) AS add_to_cart_rate, avg(revenue) AS revenue_per_user,
       avg(bounce) AS bounce_rate, avg(avg_session_duration_seconds) AS avg_session_duration,
       avg(retained_7d) AS d7_retention
FROM user_outcomes WHERE variant IS NOT NULL GROUP BY variant"""

FUNNEL_BY_VARIANT_SQL = "WITH " + OUTCOMES_CTE + """,
sums AS (SELECT variant, count(*) AS s1, sum(add_to_cart) AS s2, sum(begin_checkout) AS s3,
                sum(purchased) AS s4
         FROM user_outcomes WHERE variant IS NOT NULL GROUP BY variant),
steps AS (
  SELECT variant, 'view_product' AS step, 1 AS step_order, s1 AS users, NULL AS prev, s1 FROM sums
  UNION ALL SELECT variant, 'add_to_cart', 2, s2, s1, s1 FROM sums
  UNION ALL SELECT variant, 'begin_checkout', 3, s3, s2, s1 FROM sums
  UNION ALL SELECT variant, 'purchase', 4, s4, s3, s1 FROM sums)
SELECT variant, step, CAST(step_order AS INTEGER) AS step_order, CAST(users AS BIGINT) AS users,
       CASE WHEN prev > 0 THEN users / prev END AS rate_from_previous,
       CASE WHEN s1 > 0 THEN users / s1 END AS rate_from_view
FROM steps"""

DAILY_CONVERSION_BY_VARIANT_SQL = "WITH " + OUTCOMES_CTE + """
SELECT CAST(exposure_ts AS DATE) AS exposure_day, variant, count(*) AS users,
       CAST(sum(purchased) AS BIGINT) AS conversions, sum(purchased) / count(*) AS conversion_rate
FROM user_outcomes WHERE variant IS NOT NULL GROUP BY ALL"""

CONVERSION_BY_DEVICE_SQL = "WITH " + OUTCOMES_CTE + f""",
devices AS (SELECT session_id, min(lower({_f(_STRIP, 'device_type')})) AS device
            FROM web_sessions GROUP BY session_id)
SELECT o.variant, d.device, count(*) AS users, CAST(sum(o.purchased) AS BIGINT) AS conversions,
       sum(o.purchased) / count(*) AS conversion_rate
FROM user_outcomes o JOIN user_exposure x ON x.user_id = o.user_id
LEFT JOIN devices d ON d.session_id = x.exposure_session_id
WHERE o.variant IS NOT NULL GROUP BY ALL"""

CONVERSION_BY_COUNTRY_SQL = "WITH " + OUTCOMES_CTE + f""",
countries AS (SELECT user_id, CASE WHEN min(c) = max(c) THEN min(c) END AS country
              FROM (SELECT user_id, upper({_f(_STRIP, 'country')}) AS c FROM shop_users) t
              GROUP BY user_id)
SELECT o.variant, c.country, count(*) AS users, CAST(sum(o.purchased) AS BIGINT) AS conversions,
       sum(o.purchased) / count(*) AS conversion_rate
FROM user_outcomes o LEFT JOIN countries c ON c.user_id = o.user_id
WHERE o.variant IS NOT NULL GROUP BY ALL"""

CONVERSION_SUMMARY_DURING_RUN_SQL = "WITH " + OUTCOMES_CTE + """,
reg AS (SELECT start_ts, end_ts FROM experiment_registry WHERE experiment_name = 'pdp_layout_2025')
SELECT variant, count(*) AS users, CAST(sum(purchased) AS BIGINT) AS conversions,
       sum(purchased) / count(*) AS conversion_rate, avg(revenue) AS revenue_per_user
FROM user_outcomes, reg
WHERE variant IS NOT NULL AND exposure_ts >= reg.start_ts
  AND (reg.end_ts IS NULL OR exposure_ts < reg.end_ts)
GROUP BY variant"""

CONVERSION_BY_WINDOW_LENGTH_SQL = "WITH " + EXPOSURE_CTE + """,
first_buy AS (
  SELECT x.user_id, min(e.event_ts - x.exposure_ts) AS d
  FROM user_exposure x JOIN clean_events e ON e.user_id = x.user_id
  WHERE e.event_name = 'purchase' AND e.event_ts >= x.exposure_ts GROUP BY x.user_id),
days AS (SELECT CAST(range AS INTEGER) AS window_days FROM range(1, 15))
SELECT days.window_days, x.variant, count(*) AS users,
       count(*) FILTER (WHERE f.d < to_days(days.window_days)) AS conversions,
       count(*) FILTER (WHERE f.d < to_days(days.window_days)) / count(*) AS conversion_rate
FROM days, user_exposure x LEFT JOIN first_buy f ON f.user_id = x.user_id
WHERE x.variant IS NOT NULL GROUP BY ALL"""

RETENTION_CURVE_SQL = "WITH " + EXPOSURE_CTE + """,
days AS (SELECT CAST(range AS INTEGER) AS day FROM range(1, 15)),
exposed AS (SELECT * FROM user_exposure WHERE variant IS NOT NULL),
hits AS (
  SELECT DISTINCT x.user_id, d.day
  FROM exposed x JOIN clean_events e ON e.user_id = x.user_id, days d
  WHERE e.event_ts >= x.exposure_ts + to_days(d.day)
    AND e.event_ts < x.exposure_ts + to_days(d.day + 1))
SELECT x.variant, d.day, count(*) AS users, count(h.user_id) AS retained,
       count(h.user_id) / count(*) AS retention_rate
FROM exposed x CROSS JOIN days d LEFT JOIN hits h ON h.user_id = x.user_id AND h.day = d.day
GROUP BY ALL"""

CATEGORY_REVENUE_BY_VARIANT_SQL = "WITH " + EXPOSURE_CTE + """,
cats AS (SELECT product_id, min(category) AS category FROM catalog_products
         WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT x.variant, c.category, count(*) AS purchases,
       CAST(coalesce(sum(e.quantity), 0) AS BIGINT) AS units,
       coalesce(sum(e.net_revenue), 0.0) AS revenue
FROM user_exposure x JOIN clean_events e ON e.user_id = x.user_id
LEFT JOIN cats c ON c.product_id = e.product_id
WHERE x.variant IS NOT NULL AND e.event_name = 'purchase'
  AND e.event_ts >= x.exposure_ts AND e.event_ts < x.exposure_ts + INTERVAL 7 DAY
GROUP BY ALL"""

ASSIGN_VARIANTS_SQL = """
WITH reg AS (SELECT experiment_name, variants, traffic_split FROM experiment_registry
             WHERE experiment_name = 'pdp_layout_2025'),
arms AS (SELECT experiment_name, i, variants[i] AS variant,
                list_sum(traffic_split[1:i]) AS cum, len(variants) AS k
         FROM reg, range(1, len(variants) + 1) AS r(i)),
users AS (SELECT DISTINCT user_id FROM shop_users WHERE user_id IS NOT NULL),
buckets AS (SELECT u.user_id, reg.experiment_name,
                   CAST(('0x' || substr(md5(reg.experiment_name || ':' || CAST(u.user_id AS VARCHAR)), 1, 8))
                        AS BIGINT) / 4294967296.0 AS bucket
            FROM users u, reg)
SELECT b.experiment_name, b.user_id, b.bucket,
       coalesce(min_by(a.variant, a.i) FILTER (WHERE a.cum > b.bucket),
                max_by(a.variant, a.i)) AS variant
FROM buckets b JOIN arms a ON a.experiment_name = b.experiment_name
GROUP BY b.experiment_name, b.user_id, b.bucket"""

# ---------------------------------------------------------------------------------
# Quality
# ---------------------------------------------------------------------------------

ORPHAN_EVENT_USERS_SQL = f"""
SELECT event_id, user_id FROM event_log
WHERE {lenient_id('user_id')} IS NULL
   OR {lenient_id('user_id')} NOT IN (SELECT user_id FROM shop_users WHERE user_id IS NOT NULL)"""

ORPHAN_EVENT_SESSIONS_SQL = f"""
SELECT event_id, session_id FROM event_log
WHERE {lenient_id('session_id')} IS NULL
   OR {lenient_id('session_id')} NOT IN
      (SELECT session_id FROM web_sessions WHERE session_id IS NOT NULL)"""

ORPHAN_EVENT_PRODUCTS_SQL = f"""
SELECT event_id, product_id FROM event_log
WHERE product_id IS NOT NULL
  AND ({lenient_id('product_id')} IS NULL
       OR {lenient_id('product_id')} NOT IN
          (SELECT product_id FROM catalog_products WHERE product_id IS NOT NULL))"""

ORPHAN_SESSION_USERS_SQL = """
SELECT session_id, user_id FROM web_sessions
WHERE user_id IS NULL OR user_id NOT IN (SELECT user_id FROM shop_users WHERE user_id IS NOT NULL)"""

ORPHAN_ASSIGNMENT_USERS_SQL = f"""
SELECT experiment_name, user_id FROM experiment_assignments
WHERE {lenient_id('user_id')} IS NULL
   OR {lenient_id('user_id')} NOT IN (SELECT user_id FROM shop_users WHERE user_id IS NOT NULL)"""

EVENTS_OUTSIDE_SESSION_SQL = f"""
SELECT e.event_id, e.ts AS event_ts, e.sid AS session_id
FROM (SELECT event_id, {lenient_ts('event_ts')} AS ts, {lenient_id('session_id')} AS sid
      FROM event_log) e
WHERE EXISTS (SELECT 1 FROM web_sessions s WHERE s.session_id = e.sid
              AND (e.ts < s.session_start_ts OR e.ts > s.session_end_ts))"""

USERS_WITH_CONFLICTING_VARIANTS_SQL = "WITH " + ASSIGNMENTS_CAST_CTE + """
SELECT user_id, list_sort(list(DISTINCT variant) FILTER (WHERE variant IS NOT NULL)) AS variants,
       count(*) AS rows
FROM assignments_cast WHERE user_id IS NOT NULL GROUP BY user_id
HAVING count(DISTINCT variant) >= 2"""

PURCHASES_MISSING_FIELDS_SQL = f"""
SELECT event_id, price_paid, quantity, discount_amount FROM event_log
WHERE event_type = 'purchase'
  AND ({lenient_number('price_paid')} IS NULL OR {lenient_number('quantity')} IS NULL
       OR {lenient_number('discount_amount')} IS NULL)"""

NON_PURCHASES_WITH_FIELDS_SQL = f"""
SELECT event_id, event_type, price_paid, quantity, discount_amount FROM event_log
WHERE event_type IS DISTINCT FROM 'purchase'
  AND ({lenient_number('price_paid')} IS NOT NULL OR {lenient_number('quantity')} IS NOT NULL
       OR {lenient_number('discount_amount')} IS NOT NULL)"""

DUPLICATE_KEYS_SQL = "WITH " + ASSIGNMENTS_CAST_CTE + """
SELECT 'shop_users' AS table_name, CAST(user_id AS VARCHAR) AS key_value, count(*) AS n
FROM shop_users WHERE user_id IS NOT NULL GROUP BY 2 HAVING count(*) >= 2
UNION ALL
SELECT 'catalog_products', CAST(product_id AS VARCHAR), count(*) FROM catalog_products
WHERE product_id IS NOT NULL GROUP BY 2 HAVING count(*) >= 2
UNION ALL
SELECT 'web_sessions', CAST(session_id AS VARCHAR), count(*) FROM web_sessions
WHERE session_id IS NOT NULL GROUP BY 2 HAVING count(*) >= 2
UNION ALL
SELECT 'event_log', event_id, count(*) FROM event_log
WHERE event_id IS NOT NULL GROUP BY 2 HAVING count(*) >= 2
UNION ALL
SELECT 'experiment_assignments', experiment_name || '|' || CAST(user_id AS VARCHAR), count(*)
FROM assignments_cast WHERE experiment_name IS NOT NULL AND user_id IS NOT NULL
GROUP BY 2 HAVING count(*) >= 2"""

NULL_VIOLATIONS_SQL = f"""
SELECT 'shop_users' AS table_name, c AS column_name, n AS nulls FROM (
  SELECT count(*) FILTER (WHERE user_id IS NULL) AS user_id,
         count(*) FILTER (WHERE signup_ts IS NULL) AS signup_ts,
         count(*) FILTER (WHERE country IS NULL) AS country,
         count(*) FILTER (WHERE device_type IS NULL) AS device_type,
         count(*) FILTER (WHERE is_new_user IS NULL) AS is_new_user FROM shop_users)
  UNPIVOT (n FOR c IN (user_id, signup_ts, country, device_type, is_new_user))
UNION ALL
SELECT 'catalog_products', c, n FROM (
  SELECT count(*) FILTER (WHERE product_id IS NULL) AS product_id,
         count(*) FILTER (WHERE category IS NULL) AS category,
         count(*) FILTER (WHERE base_price IS NULL) AS base_price FROM catalog_products)
  UNPIVOT (n FOR c IN (product_id, category, base_price))
UNION ALL
SELECT 'web_sessions', c, n FROM (
  SELECT count(*) FILTER (WHERE session_id IS NULL) AS session_id,
         count(*) FILTER (WHERE user_id IS NULL) AS user_id,
         count(*) FILTER (WHERE session_start_ts IS NULL) AS session_start_ts,
         count(*) FILTER (WHERE session_end_ts IS NULL) AS session_end_ts,
         count(*) FILTER (WHERE device_type IS NULL) AS device_type FROM web_sessions)
  UNPIVOT (n FOR c IN (session_id, user_id, session_start_ts, session_end_ts, device_type))
UNION ALL
SELECT 'experiment_assignments', c, n FROM (
  SELECT count(*) FILTER (WHERE experiment_name IS NULL) AS experiment_name,
         count(*) FILTER (WHERE {lenient_id('user_id')} IS NULL) AS user_id,
         count(*) FILTER (WHERE NULLIF({_f(_STRIP, 'variant')}, '') IS NULL) AS variant,
         count(*) FILTER (WHERE {_f(_TS_OR_DATE, 'assignment_ts')} IS NULL) AS assignment_ts
  FROM experiment_assignments)
  UNPIVOT (n FOR c IN (experiment_name, user_id, variant, assignment_ts))
UNION ALL
SELECT 'event_log', c, n FROM (
  SELECT count(*) FILTER (WHERE event_id IS NULL) AS event_id,
         count(*) FILTER (WHERE {lenient_ts('event_ts')} IS NULL) AS event_ts,
         count(*) FILTER (WHERE {lenient_id('user_id')} IS NULL) AS user_id,
         count(*) FILTER (WHERE {lenient_id('session_id')} IS NULL) AS session_id,
         count(*) FILTER (WHERE event_type IS NULL) AS event_type FROM event_log)
  UNPIVOT (n FOR c IN (event_id, event_ts, user_id, session_id, event_type))"""

CHECK_VIOLATIONS_SQL = f"""
SELECT 'shop_users' AS table_name, 'device_type_enum' AS rule,
       count(*) FILTER (WHERE device_type NOT IN ('mobile', 'desktop')) AS n FROM shop_users
UNION ALL SELECT 'catalog_products', 'base_price_non_negative',
       count(*) FILTER (WHERE base_price < 0) FROM catalog_products
UNION ALL SELECT 'web_sessions', 'device_type_enum',
       count(*) FILTER (WHERE device_type NOT IN ('mobile', 'desktop')) FROM web_sessions
UNION ALL SELECT 'web_sessions', 'end_after_start',
       count(*) FILTER (WHERE session_end_ts < session_start_ts) FROM web_sessions
UNION ALL SELECT 'experiment_assignments', 'variant_enum',
       count(*) FILTER (WHERE variant NOT IN ('control', 'treatment')) FROM experiment_assignments
UNION ALL SELECT 'event_log', 'event_type_enum',
       count(*) FILTER (WHERE event_type NOT IN ('session_start', 'view_home', 'search',
         'view_product', 'add_to_cart', 'begin_checkout', 'purchase', 'logout')) FROM event_log
UNION ALL SELECT 'event_log', 'price_paid_non_negative',
       count(*) FILTER (WHERE {lenient_number('price_paid')} < 0) FROM event_log
UNION ALL SELECT 'event_log', 'quantity_positive',
       count(*) FILTER (WHERE {lenient_number('quantity')} <= 0) FROM event_log
UNION ALL SELECT 'event_log', 'discount_non_negative',
       count(*) FILTER (WHERE {lenient_number('discount_amount')} < 0) FROM event_log"""

RAW_ROW_COUNTS_SQL = """
SELECT 'shop_users' AS table_name, count(*) AS rows FROM shop_users
UNION ALL SELECT 'catalog_products', count(*) FROM catalog_products
UNION ALL SELECT 'web_sessions', count(*) FROM web_sessions
UNION ALL SELECT 'event_log', count(*) FROM event_log
UNION ALL SELECT 'experiment_assignments', count(*) FROM experiment_assignments
UNION ALL SELECT 'experiment_registry', count(*) FROM experiment_registry"""

VALIDATE_RAW_DATA_SQL = f"""
SELECT 'users_rows' AS "check", (SELECT count(*) FROM shop_users) AS n
UNION ALL SELECT 'products_rows', (SELECT count(*) FROM catalog_products)
UNION ALL SELECT 'sessions_rows', (SELECT count(*) FROM web_sessions)
UNION ALL SELECT 'events_rows', (SELECT count(*) FROM event_log)
UNION ALL SELECT 'orphan_users', (SELECT count(*) FROM ({ORPHAN_EVENT_USERS_SQL}) t)
UNION ALL SELECT 'orphan_sessions', (SELECT count(*) FROM ({ORPHAN_EVENT_SESSIONS_SQL}) t)
UNION ALL SELECT 'orphan_products', (SELECT count(*) FROM ({ORPHAN_EVENT_PRODUCTS_SQL}) t)
UNION ALL SELECT 'outside_session', (SELECT count(*) FROM ({EVENTS_OUTSIDE_SESSION_SQL}) t)
UNION ALL SELECT 'purchases_missing_fields', (SELECT count(*) FROM ({PURCHASES_MISSING_FIELDS_SQL}) t)
UNION ALL SELECT 'non_purchases_with_fields', (SELECT count(*) FROM ({NON_PURCHASES_WITH_FIELDS_SQL}) t)"""

EVENT_COUNTS_BY_DAY_SQL = "WITH " + CLEAN_EVENTS_CTE + """
SELECT dt, event_name, count(*) AS events FROM clean_events GROUP BY dt, event_name"""

# ---------------------------------------------------------------------------------
# Within a session
# ---------------------------------------------------------------------------------

SESSION_EVENT_FLOW_SQL = "WITH " + CLEAN_EVENTS_CTE + f""",
visits AS (
  SELECT variant, user_id, session_id, event_ts, event_name, min({lenient_id('event_id')}) AS id
  FROM clean_events GROUP BY ALL),
steps AS (
  SELECT variant, coalesce(lag(event_name) OVER visit, '(entry)') AS from_event, event_name AS to_event
  FROM visits WINDOW visit AS (PARTITION BY user_id, session_id ORDER BY event_ts, id NULLS LAST, event_name)
  UNION ALL
  SELECT variant, event_name, '(exit)' FROM visits
  QUALIFY row_number() OVER (PARTITION BY user_id, session_id
                             ORDER BY event_ts DESC, id DESC NULLS FIRST, event_name DESC) = 1)
SELECT variant, from_event, to_event, count(*) AS steps,
       count(*) / sum(count(*)) OVER (PARTITION BY variant, from_event) AS share
FROM steps GROUP BY variant, from_event, to_event"""

SEARCH_ATTRIBUTED_REVENUE_SQL = "WITH " + CLEAN_EVENTS_CTE + f""",
numbered AS (SELECT *, row_number() OVER () AS n FROM clean_events),
searches AS (
  SELECT user_id, session_id, event_ts,
         nullif(lower({_f(_STRIP, "CASE WHEN json_valid(properties) AND json_type(properties, '$.query') = 'VARCHAR' THEN properties ->> '$.query' END")}), '') AS query
  FROM clean_events WHERE event_name = 'search'),
credited AS (
  SELECT p.net_revenue, s.user_id IS NOT NULL AS searched, s.query
  FROM numbered p LEFT JOIN searches s
    ON s.user_id = p.user_id AND s.session_id = p.session_id AND s.event_ts <= p.event_ts
  WHERE p.event_name = 'purchase'
  QUALIFY row_number() OVER (PARTITION BY p.n ORDER BY s.event_ts DESC NULLS LAST, s.query NULLS LAST) = 1)
SELECT searched, query, CAST(sum(searches) AS BIGINT) AS searches, CAST(sum(purchases) AS BIGINT) AS purchases,
       coalesce(sum(revenue), 0.0) AS revenue
FROM (SELECT true AS searched, query, 1 AS searches, 0 AS purchases, NULL AS revenue FROM searches
      UNION ALL SELECT searched, query, 0, 1, net_revenue FROM credited) t
GROUP BY searched, query"""


LOAD_WAREHOUSE_TABLES_SQL = "WITH " + ASSIGNMENTS_CAST_CTE + f""",
users AS (SELECT user_id AS key, CASE
    WHEN user_id IS NULL OR signup_ts IS NULL OR country IS NULL OR device_type IS NULL OR is_new_user IS NULL THEN 'missing_value'
    WHEN device_type NOT IN ('mobile', 'desktop') THEN 'broken_rule' END AS outcome FROM shop_users),
products AS (SELECT product_id AS key, CASE
    WHEN product_id IS NULL OR category IS NULL OR base_price IS NULL THEN 'missing_value'
    WHEN base_price < 0 THEN 'broken_rule' END AS outcome FROM catalog_products),
sessions AS (SELECT session_id AS key, CASE
    WHEN session_id IS NULL OR user_id IS NULL OR session_start_ts IS NULL OR session_end_ts IS NULL OR device_type IS NULL THEN 'missing_value'
    WHEN device_type NOT IN ('mobile', 'desktop') OR session_end_ts < session_start_ts THEN 'broken_rule'
    WHEN NOT EXISTS (SELECT 1 FROM users u WHERE u.key = user_id AND u.outcome IS NULL) THEN 'unknown_parent' END AS outcome FROM web_sessions),
arms AS (SELECT experiment_name || '|' || uid AS key, CASE
    WHEN experiment_name IS NULL OR uid IS NULL OR label IS NULL OR ts IS NULL THEN 'missing_value'
    WHEN variant NOT IN ('control', 'treatment') THEN 'broken_rule'
    WHEN NOT EXISTS (SELECT 1 FROM users u WHERE u.key = uid AND u.outcome IS NULL) THEN 'unknown_parent' END AS outcome
  FROM (SELECT experiment_name, variant, {lenient_id('user_id')} AS uid, NULLIF({_f(_STRIP, 'variant')}, '') AS label,
               {_f(_TS_OR_DATE, 'assignment_ts')} AS ts FROM experiment_assignments)),
events AS (SELECT event_id AS key, CASE
    WHEN event_id IS NULL OR ts IS NULL OR uid IS NULL OR sid IS NULL OR event_type IS NULL THEN 'missing_value'
    WHEN event_type NOT IN ('session_start', 'view_home', 'search', 'view_product', 'add_to_cart', 'begin_checkout', 'purchase', 'logout')
      OR price < 0 OR units <= 0 OR discount < 0 THEN 'broken_rule'
    WHEN NOT EXISTS (SELECT 1 FROM users u WHERE u.key = uid AND u.outcome IS NULL)
      OR NOT EXISTS (SELECT 1 FROM sessions s WHERE s.key = sid AND s.outcome IS NULL)
      OR (product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.key = pid AND p.outcome IS NULL)) THEN 'unknown_parent'
    END AS outcome
  FROM (SELECT event_id, event_type, product_id, {lenient_ts('event_ts')} AS ts, {lenient_id('user_id')} AS uid,
               {lenient_id('session_id')} AS sid, {lenient_id('product_id')} AS pid, {lenient_number('price_paid')} AS price,
               {lenient_number('quantity')} AS units, {lenient_number('discount_amount')} AS discount FROM event_log)),
every_row AS (
  SELECT 'shop_users' AS table_name, CAST(key AS VARCHAR) AS key, outcome FROM users
  UNION ALL SELECT 'catalog_products', CAST(key AS VARCHAR), outcome FROM products
  UNION ALL SELECT 'web_sessions', CAST(key AS VARCHAR), outcome FROM sessions
  UNION ALL SELECT 'experiment_assignments', key, outcome FROM arms
  UNION ALL SELECT 'event_log', key, outcome FROM events),
tables AS (SELECT unnest(['shop_users', 'catalog_products', 'web_sessions', 'experiment_assignments', 'event_log']) AS table_name)
SELECT table_name, o.outcome, CASE o.outcome
    WHEN 'loaded' THEN count(DISTINCT key) FILTER (WHERE e.table_name IS NOT NULL AND e.outcome IS NULL)
    WHEN 'repeated_key' THEN count(key) FILTER (WHERE e.outcome IS NULL) - count(DISTINCT key) FILTER (WHERE e.outcome IS NULL)
    ELSE count(*) FILTER (WHERE e.outcome = o.outcome) END AS n
FROM tables CROSS JOIN (SELECT unnest(['missing_value', 'broken_rule', 'unknown_parent', 'repeated_key', 'loaded']) AS outcome) o
LEFT JOIN every_row e USING (table_name)
GROUP BY table_name, o.outcome"""

RELATED_PRODUCTS_SQL = "WITH " + CLEAN_EVENTS_CTE + """,
viewed AS (SELECT DISTINCT session_id, product_id FROM clean_events
           WHERE event_name = 'view_product' AND product_id IS NOT NULL),
pairs AS (SELECT a.product_id, b.product_id AS related_product_id, count(*) AS sessions
          FROM viewed a JOIN viewed b ON a.session_id = b.session_id AND a.product_id <> b.product_id GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY sessions DESC, related_product_id) AS rank FROM pairs),
totals AS (SELECT product_id, count(*) AS product_sessions FROM viewed GROUP BY 1)
SELECT product_id, rank, related_product_id, sessions, product_sessions, sessions / product_sessions AS share
FROM ranked JOIN totals USING (product_id) WHERE rank <= 10"""

# Users and purchasers only: DuckDB lacks the normal distribution that the tests need.
EXPERIMENT_COUNTS_SQL = "WITH " + CLEAN_EVENTS_CTE + """,
exposures AS (SELECT r.experiment_name, e.user_id, min(e.event_ts) AS exposure_ts
  FROM experiment_registry r JOIN clean_events e ON e.event_name = r.eligibility_event
   AND e.event_ts >= r.start_ts AND (r.end_ts IS NULL OR e.event_ts < r.end_ts) GROUP BY 1, 2),
logged AS (SELECT experiment_name, user_id, variant FROM assignments_cast WHERE user_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY experiment_name, user_id
                             ORDER BY assignment_ts NULLS LAST, variant NULLS LAST) = 1),
buckets AS (SELECT r.*, u.user_id, CAST(('0x' || substr(md5(r.experiment_name || ':' || CAST(u.user_id AS VARCHAR)), 1, 8)) AS BIGINT)
                   / 4294967296.0 AS bucket
  FROM experiment_registry r, (SELECT DISTINCT user_id FROM shop_users) u
  WHERE r.experiment_name NOT IN (SELECT experiment_name FROM experiment_assignments WHERE experiment_name IS NOT NULL)),
arms AS (SELECT * FROM logged UNION ALL
  SELECT experiment_name, user_id, coalesce(list_filter(list_transform(range(1, len(variants) + 1),
           lambda i: CASE WHEN list_sum(traffic_split[1:i]) > bucket THEN variants[i] END), lambda v: v IS NOT NULL)[1], variants[-1])
  FROM buckets),
exposed AS (SELECT x.*, a.variant, EXISTS (SELECT 1 FROM clean_events p WHERE p.user_id = x.user_id AND p.event_name = 'purchase'
              AND p.event_ts >= x.exposure_ts AND p.event_ts < x.exposure_ts + INTERVAL 168 HOUR) AS bought
  FROM exposures x JOIN arms a USING (experiment_name, user_id)),
listed AS (SELECT experiment_name, experiment_id, unnest(variants) AS variant FROM experiment_registry)
SELECT l.experiment_name, l.experiment_id, l.variant, count(x.user_id) AS users, count(x.user_id) FILTER (WHERE bought) AS conversions
FROM listed l LEFT JOIN exposed x ON x.experiment_name = l.experiment_name AND x.variant = l.variant GROUP BY 1, 2, 3"""


ORDERED_FUNNEL_SQL = "WITH " + EXPOSURE_CTE + """,
x AS (SELECT user_id, variant, exposure_ts AS t1 FROM user_exposure WHERE variant IS NOT NULL),
carts AS (SELECT x.*, (SELECT min(event_ts) FROM clean_events e WHERE e.user_id = x.user_id AND event_name = 'add_to_cart'
            AND event_ts >= t1 AND event_ts < t1 + INTERVAL 168 HOUR) AS t2 FROM x),
checkouts AS (SELECT c.*, (SELECT min(event_ts) FROM clean_events e WHERE e.user_id = c.user_id AND event_name = 'begin_checkout'
            AND event_ts >= t2 AND event_ts < t1 + INTERVAL 168 HOUR) AS t3 FROM carts c),
buys AS (SELECT c.*, (SELECT min(event_ts) FROM clean_events e WHERE e.user_id = c.user_id AND event_name = 'purchase'
            AND event_ts >= t3 AND event_ts < t1 + INTERVAL 168 HOUR) AS t4 FROM checkouts c),
per AS (SELECT variant, count(*) AS n1, count(t2) AS n2, count(t3) AS n3, count(t4) AS n4, median(epoch(t2) - epoch(t1)) AS s2,
          median(epoch(t3) - epoch(t2)) AS s3, median(epoch(t4) - epoch(t3)) AS s4 FROM buys GROUP BY 1)
SELECT variant, 'view_product' AS step, 1 AS step_order, n1 AS users, NULL AS rate_from_previous, NULL AS median_seconds FROM per
UNION ALL SELECT variant, 'add_to_cart', 2, n2, n2 / NULLIF(n1, 0), s2 FROM per
UNION ALL SELECT variant, 'begin_checkout', 3, n3, n3 / NULLIF(n2, 0), s3 FROM per
UNION ALL SELECT variant, 'purchase', 4, n4, n4 / NULLIF(n3, 0), s4 FROM per"""

ADJUSTED_CONVERSION_LIFT_SQL = "WITH " + OUTCOMES_CTE + """,
u AS (SELECT variant, CAST(purchased AS DOUBLE) AS y, (SELECT count(*) FROM clean_events e WHERE e.user_id = o.user_id
        AND e.event_ts >= o.exposure_ts - INTERVAL 672 HOUR AND e.event_ts < o.exposure_ts) AS x
      FROM user_outcomes o WHERE variant IN ('control', 'treatment')),
m AS (SELECT *, avg(x) OVER (PARTITION BY variant) AS mx, avg(y) OVER (PARTITION BY variant) AS my FROM u),
b AS (SELECT coalesce(sum((x - mx) * (y - my)) / nullif(sum((x - mx) ** 2), 0), 0) AS slope FROM m),
s AS (SELECT count(*) FILTER (WHERE variant = 'control') AS nc, count(*) FILTER (WHERE variant = 'treatment') AS nt, any_value(slope) AS slope,
        avg(y) FILTER (WHERE variant = 'treatment') - avg(y) FILTER (WHERE variant = 'control') AS lift,
        avg(y - slope * x) FILTER (WHERE variant = 'treatment') - avg(y - slope * x) FILTER (WHERE variant = 'control') AS adjusted,
        sqrt(var_samp(y) FILTER (WHERE variant = 'treatment') / nt + var_samp(y) FILTER (WHERE variant = 'control') / nc) AS plain_error,
        sqrt(var_samp(y - slope * x) FILTER (WHERE variant = 'treatment') / nt
             + var_samp(y - slope * x) FILTER (WHERE variant = 'control') / nc) AS error FROM u, b)
SELECT nc AS control_users, nt AS treatment_users, lift, CASE WHEN nc > 0 AND nt > 0 THEN slope END AS slope, adjusted AS adjusted_lift,
       plain_error AS unadjusted_std_error, error AS std_error, adjusted - 1.959964 * error AS ci_low, adjusted + 1.959964 * error AS ci_high
FROM s"""


MONITOR_LIFT_DAILY_SQL = "WITH " + OUTCOMES_CTE + """,
u AS (SELECT CAST(exposure_ts + INTERVAL 168 HOUR AS DATE) AS day, variant, purchased FROM user_outcomes WHERE variant IN ('control', 'treatment')),
d AS (SELECT days.day, count(*) FILTER (WHERE variant = 'control') AS nc, count(*) FILTER (WHERE variant = 'treatment') AS nt,
             avg(purchased) FILTER (WHERE variant = 'control') AS pc, avg(purchased) FILTER (WHERE variant = 'treatment') AS pt
      FROM (SELECT DISTINCT day FROM u) days JOIN u ON u.day <= days.day GROUP BY 1),
e AS (SELECT *, pt - pc AS lift, pc * (1 - pc) / nc + pt * (1 - pt) / nt AS v FROM d),
f AS (SELECT *, CASE WHEN lift IS NULL OR v = 0 THEN 1
                ELSE sqrt(v / (v + 0.0001)) * exp(0.0001 * lift * lift / (2 * v * (v + 0.0001))) END AS evidence FROM e)
SELECT day, nc AS control_users, nt AS treatment_users, pc AS control_rate, pt AS treatment_rate, lift,
       min(least(1, 1 / evidence)) OVER (ORDER BY day) AS p_value FROM f"""
