"""DuckDB SQL stating what each query returns, used as an independent check.

Every statement reads the raw tables as views named after them
(``contractors``, ``order_feed``, ``order_items``, ``job_log``,
``job_metrics``, ``churn_outcomes``). The statements are written directly
from the query definitions, as brute-force SQL (range joins, correlated
windows), not from the Spark plans, so agreement is evidence that both are
right. Money is rounded on whole cents in integer arithmetic, as the library
does.
"""

from __future__ import annotations

AS_OF = "DATE '2024-06-30'"
CHECK_TIME = "TIMESTAMPTZ '2024-07-01 00:00:00+00'"


def _trim(col: str) -> str:
    return f"trim({col}, ' ')"


def _money(col: str) -> str:
    t = _trim(col)
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST({t} AS DECIMAL(18,2)) END)"


def _int(col: str) -> str:
    t = _trim(col)
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS INTEGER) END)"


def _half_up(num: str, den: str, places: int) -> str:
    """num/den rounded half away from zero; num and den whole numbers, den > 0."""
    scale = 10**places
    n = f"CAST({num} AS HUGEINT)"
    d = f"CAST({den} AS HUGEINT)"
    return (
        f"(CASE WHEN {d} = 0 THEN NULL ELSE "
        f"CAST(sign({n}) * ((2 * abs({n}) * {scale} + {d}) // (2 * {d})) AS DOUBLE) / {scale} END)"
    )


def _cents(col: str) -> str:
    return f"CAST(({col}) * 100 AS HUGEINT)"


def _lenient_ts(col: str) -> str:
    t = _trim(col)
    pattern = "'([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]([0-9]{2}:[0-9]{2}:[0-9]{2}))?Z?'"
    clock = f"coalesce(nullif(regexp_extract({t}, {pattern}, 3), ''), '00:00:00')"
    return (
        f"(CASE WHEN regexp_full_match({t}, {pattern}) THEN "
        f"try_strptime(regexp_extract({t}, {pattern}, 1) || ' ' || {clock}, '%Y-%m-%d %H:%M:%S') END)"
    )


def _strict_ts(col: str) -> str:
    t = _trim(col)
    return (
        f"(CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"THEN try_strptime({t}, '%Y-%m-%d %H:%M:%S') END)"
    )


def _iso_date(col: str) -> str:
    t = _trim(col)
    return f"(CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) END)"


def _tier(col: str) -> str:
    return f"(CASE {col} WHEN 'starter' THEN 1 WHEN 'professional' THEN 2 WHEN 'enterprise' THEN 3 ELSE 0 END)"


# --------------------------------------------------------------- staging CTEs

STG_ORDERS = f"""
stg_orders AS (
  SELECT {_trim('order_id')} AS order_id, {_trim('contractor_id')} AS contractor_id,
         {_lenient_ts('created_at')} AS created_at,
         CAST({_lenient_ts('created_at')} AS DATE) AS created_date,
         CAST(date_trunc('month', {_lenient_ts('created_at')}) AS DATE) AS created_month,
         lower({_trim('status')}) AS status,
         {_money('total_amount')} AS total_amount,
         coalesce(lower({_trim('status')}) = 'completed', false) AS is_completed,
         coalesce(lower({_trim('status')}) = 'cancelled', false) AS is_cancelled,
         coalesce(lower({_trim('status')}) = 'pending', false) AS is_pending,
         source_file, _loaded_at
  FROM order_feed
  WHERE order_id IS NOT NULL AND contractor_id IS NOT NULL AND {_money('total_amount')} >= 0
)"""

STG_CONTRACTORS = f"""
stg_contractors AS (
  SELECT {_trim('contractor_id')} AS contractor_id, {_trim('name')} AS contractor_name,
         lower({_trim('region')}) AS region, lower({_trim('plan_type')}) AS plan_type,
         {_iso_date('created_at')} AS created_date,
         CAST({AS_OF} - {_iso_date('created_at')} AS INTEGER) AS days_on_platform,
         {_tier("lower(" + _trim('plan_type') + ")")} AS plan_tier,
         source_file, _loaded_at
  FROM contractors
  WHERE contractor_id IS NOT NULL AND name IS NOT NULL
)"""

STG_ORDER_ITEMS = f"""
stg_order_items AS (
  SELECT {_trim('item_id')} AS item_id, {_trim('order_id')} AS order_id, {_trim('product_id')} AS product_id,
         {_int('quantity')} AS quantity, {_money('unit_price')} AS unit_price,
         CAST({_int('quantity')} * {_money('unit_price')} AS DECIMAL(18,2)) AS line_amount,
         source_file, _loaded_at
  FROM order_items
  WHERE item_id IS NOT NULL AND order_id IS NOT NULL AND product_id IS NOT NULL
    AND {_int('quantity')} > 0 AND {_money('unit_price')} > 0
)"""

ORDER_ITEM_TOTALS = """
newest_items AS (
  SELECT * FROM stg_order_items
  QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY _loaded_at DESC, order_id DESC NULLS LAST,
                                   quantity DESC NULLS LAST, line_amount DESC NULLS LAST) = 1
),
order_item_totals AS (
  SELECT order_id, CAST(count(*) AS BIGINT) AS line_item_count, CAST(sum(quantity) AS BIGINT) AS total_units,
         CAST(sum(line_amount) AS DECIMAL(18,2)) AS calculated_total_amount
  FROM newest_items GROUP BY order_id
)"""

FCT_ORDERS = """
newest_orders AS (
  SELECT * FROM stg_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _loaded_at DESC, contractor_id DESC NULLS LAST,
      created_at DESC NULLS LAST, created_date DESC NULLS LAST, created_month DESC NULLS LAST, status DESC NULLS LAST,
      is_completed DESC NULLS LAST, is_cancelled DESC NULLS LAST, is_pending DESC NULLS LAST,
      total_amount DESC NULLS LAST) = 1
),
fct_orders AS (
  SELECT o.order_id, o.contractor_id, o.created_at, o.created_date, o.created_month, o.status,
         o.is_completed, o.is_cancelled, o.is_pending,
         CAST(o.total_amount AS DECIMAL(18,2)) AS order_total_amount,
         CAST(coalesce(t.calculated_total_amount, 0) AS DECIMAL(18,2)) AS calculated_total_amount,
         CAST(o.total_amount - coalesce(t.calculated_total_amount, 0) AS DECIMAL(18,2)) AS amount_variance,
         abs(o.total_amount - coalesce(t.calculated_total_amount, 0)) > 0.01 AS has_amount_discrepancy,
         CAST(coalesce(t.line_item_count, 0) AS BIGINT) AS line_item_count,
         CAST(coalesce(t.total_units, 0) AS BIGINT) AS total_units
  FROM newest_orders o LEFT JOIN order_item_totals t USING (order_id)
)"""

DIM_CONTRACTORS = f"""
newest_contractors AS (
  SELECT * FROM stg_contractors
  QUALIFY row_number() OVER (PARTITION BY contractor_id ORDER BY _loaded_at DESC, contractor_name DESC NULLS LAST,
      region DESC NULLS LAST, plan_type DESC NULLS LAST, plan_tier DESC NULLS LAST, created_date DESC NULLS LAST) = 1
),
completed_activity AS (
  SELECT contractor_id, min(created_date) AS first_order_date, max(created_date) AS last_order_date,
         CAST(count(*) AS BIGINT) AS lifetime_order_count, CAST(sum(order_total_amount) AS DECIMAL(18,2)) AS lifetime_spend
  FROM fct_orders WHERE is_completed AND created_date IS NOT NULL AND created_date <= {AS_OF}
  GROUP BY contractor_id
),
dim_contractors AS (
  SELECT c.contractor_id, c.contractor_name, c.region, c.plan_type, c.plan_tier,
         c.created_date AS contractor_created_date,
         CAST({AS_OF} - c.created_date AS INTEGER) AS days_on_platform,
         a.first_order_date, a.last_order_date, a.lifetime_order_count, a.lifetime_spend,
         CAST({AS_OF} - a.last_order_date AS INTEGER) AS days_since_last_order,
         CASE WHEN a.last_order_date IS NULL THEN true ELSE {AS_OF} - a.last_order_date > 60 END AS is_at_churn_risk,
         CASE WHEN a.last_order_date IS NULL THEN 'never_ordered'
              WHEN {AS_OF} - a.last_order_date <= 30 THEN 'active'
              WHEN {AS_OF} - a.last_order_date <= 90 THEN 'at_risk'
              ELSE 'churned' END AS activity_status
  FROM newest_contractors c LEFT JOIN completed_activity a USING (contractor_id)
)"""

ORDER_GAPS = f"""
completed_dated AS (
  SELECT * FROM fct_orders WHERE is_completed AND created_date IS NOT NULL AND created_date <= {AS_OF}
),
order_gaps AS (
  SELECT contractor_id,
         created_date - lag(created_date) OVER (PARTITION BY contractor_id ORDER BY created_date, order_id) AS gap
  FROM completed_dated
),
order_frequency AS (
  SELECT contractor_id, avg(gap) AS avg_days_between_orders, count(gap) AS gaps
  FROM order_gaps GROUP BY contractor_id HAVING count(gap) >= 1
)"""

MART = f"""
mart_orders AS (
  SELECT contractor_id,
         count(*) AS total_orders,
         count(*) FILTER (WHERE is_completed) AS completed_orders,
         count(*) FILTER (WHERE is_cancelled) AS cancelled_orders,
         sum(order_total_amount) FILTER (WHERE is_completed) AS total_spend,
         min(order_total_amount) FILTER (WHERE is_completed) AS min_order_amount,
         max(order_total_amount) FILTER (WHERE is_completed) AS max_order_amount,
         min(created_date) AS first_order_date, max(created_date) AS last_order_date
  FROM fct_orders WHERE created_date IS NOT NULL AND created_date <= {AS_OF}
  GROUP BY contractor_id
),
gap_sums AS (
  SELECT contractor_id, sum(gap) AS gap_sum, count(gap) AS gap_count FROM order_gaps GROUP BY contractor_id
),
mart_contractor_metrics AS (
  SELECT d.contractor_id, d.contractor_name, d.region, d.plan_type, d.plan_tier, d.contractor_created_date,
         d.days_on_platform, d.activity_status, d.is_at_churn_risk,
         CAST(coalesce(m.total_orders, 0) AS BIGINT) AS total_orders,
         CAST(coalesce(m.completed_orders, 0) AS BIGINT) AS completed_orders,
         CAST(coalesce(m.cancelled_orders, 0) AS BIGINT) AS cancelled_orders,
         CAST(coalesce(m.total_spend, 0) AS DECIMAL(18,2)) AS total_spend,
         CAST(m.min_order_amount AS DECIMAL(18,2)) AS min_order_amount,
         CAST(m.max_order_amount AS DECIMAL(18,2)) AS max_order_amount,
         CAST({_half_up(_cents('m.total_spend'), 'm.completed_orders * 100', 2)} AS DECIMAL(18,2)) AS avg_order_value,
         CASE WHEN g.gap_count >= 1 THEN {_half_up('g.gap_sum', 'g.gap_count', 1)} END AS avg_days_between_orders,
         {_half_up('100 * m.cancelled_orders', 'm.total_orders', 1)} AS cancellation_rate_pct,
         m.first_order_date, m.last_order_date, d.days_since_last_order
  FROM dim_contractors d LEFT JOIN mart_orders m USING (contractor_id) LEFT JOIN gap_sums g USING (contractor_id)
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


BASE = (STG_ORDERS, STG_CONTRACTORS, STG_ORDER_ITEMS, ORDER_ITEM_TOTALS, FCT_ORDERS)
WITH_DIM = BASE + (DIM_CONTRACTORS,)

# ----------------------------------------------------------------- reports

MRR_TREND = _with(*BASE) + f"""
, monthly AS (
  SELECT created_month, sum(order_total_amount) AS mrr, count(DISTINCT contractor_id) AS active_contractors,
         count(*) AS order_count
  FROM fct_orders
  WHERE is_completed AND created_date BETWEEN DATE '2024-01-01' AND {AS_OF}
  GROUP BY created_month
), with_prev AS (
  SELECT *, lag(mrr) OVER (ORDER BY created_month) AS prev FROM monthly
)
SELECT strftime(created_month, '%Y-%m') AS month, CAST(mrr AS DECIMAL(18,2)) AS mrr,
       {_half_up(_cents('mrr - prev') + ' * 100', _cents('prev'), 1)} AS mrr_growth_pct,
       CAST(active_contractors AS BIGINT) AS active_contractors, CAST(order_count AS BIGINT) AS order_count,
       CAST({_half_up(_cents('mrr'), 'order_count * 100', 2)} AS DECIMAL(18,2)) AS avg_order_value
FROM with_prev ORDER BY month
"""

REGIONAL_AOV = _with(*WITH_DIM) + f"""
SELECT d.region, CAST(count(DISTINCT f.contractor_id) AS BIGINT) AS contractor_count,
       CAST(count(*) AS BIGINT) AS total_orders, CAST(sum(f.order_total_amount) AS DECIMAL(18,2)) AS total_spend,
       CAST({_half_up(_cents('sum(f.order_total_amount)'), 'count(*) * 100', 2)} AS DECIMAL(18,2)) AS avg_order_value,
       CAST(min(f.order_total_amount) AS DECIMAL(18,2)) AS min_order_value,
       CAST(max(f.order_total_amount) AS DECIMAL(18,2)) AS max_order_value
FROM fct_orders f JOIN dim_contractors d USING (contractor_id)
WHERE f.is_completed
GROUP BY d.region ORDER BY avg_order_value DESC
"""

RETENTION_FLAGS_CTE = """
firsts AS (
  SELECT contractor_id, min(created_date) AS f FROM fct_orders
  WHERE is_completed AND created_date IS NOT NULL GROUP BY contractor_id
),
retention_flags AS (
  SELECT fi.contractor_id, CAST(date_trunc('month', fi.f) AS DATE) AS cohort_month, d.plan_type,
         CAST(max(CASE WHEN o.created_date BETWEEN fi.f + 1 AND fi.f + 30 THEN 1 ELSE 0 END) AS INTEGER) AS retained_30d,
         CAST(max(CASE WHEN o.created_date BETWEEN fi.f + 1 AND fi.f + 60 THEN 1 ELSE 0 END) AS INTEGER) AS retained_60d,
         CAST(max(CASE WHEN o.created_date BETWEEN fi.f + 1 AND fi.f + 90 THEN 1 ELSE 0 END) AS INTEGER) AS retained_90d
  FROM firsts fi JOIN dim_contractors d USING (contractor_id)
  JOIN fct_orders o ON o.contractor_id = fi.contractor_id AND o.is_completed AND o.created_date IS NOT NULL
  GROUP BY fi.contractor_id, fi.f, d.plan_type
)"""

RETENTION_FLAGS = _with(*WITH_DIM, RETENTION_FLAGS_CTE) + "SELECT * FROM retention_flags"


def _retention_rates(keys: str) -> str:
    rates = ", ".join(
        f"{_half_up(f'100 * sum(retained_{n}d)', 'count(*)', 1)} AS retention_{n}d_pct" for n in (30, 60, 90)
    )
    return (
        _with(*WITH_DIM, RETENTION_FLAGS_CTE)
        + f"SELECT {keys}, CAST(count(*) AS BIGINT) AS cohort_size, {rates} FROM retention_flags GROUP BY {keys} ORDER BY {keys}"
    )


RETENTION_BY_PLAN = _retention_rates("plan_type")
RETENTION_BY_COHORT_MONTH = _retention_rates("cohort_month, plan_type")

MONTHLY_ACTIVITY = _with(*BASE) + """
SELECT contractor_id, CAST(date_trunc('month', created_date) AS DATE) AS activity_month,
       CAST(count(*) AS BIGINT) AS orders_in_month
FROM fct_orders WHERE is_completed AND created_date IS NOT NULL GROUP BY 1, 2
"""

LAPSED_CONTRACTORS = _with(*WITH_DIM) + f"""
SELECT d.contractor_id, d.contractor_name, d.region, d.plan_type, d.last_order_date, d.days_since_last_order,
       d.activity_status, 'lapsed_last_30d' AS flag
FROM dim_contractors d
WHERE d.contractor_id IN (SELECT contractor_id FROM fct_orders WHERE is_completed
                          AND created_date BETWEEN DATE '2024-05-01' AND DATE '2024-05-31')
  AND d.contractor_id NOT IN (SELECT contractor_id FROM fct_orders WHERE is_completed
                              AND created_date > {AS_OF} - 30 AND created_date <= {AS_OF})
ORDER BY d.days_since_last_order DESC, d.contractor_id
"""

RECENT_ORDERS = """
SELECT * FROM order_feed
ORDER BY created_at DESC NULLS LAST, order_id ASC NULLS LAST, contractor_id ASC NULLS LAST, status ASC NULLS LAST,
         total_amount ASC NULLS LAST, po_number ASC NULLS LAST, source_file ASC NULLS LAST, _loaded_at ASC NULLS LAST
LIMIT 100
"""

CONTRACTOR_SPEND_SUMMARY = f"""
SELECT contractor_id, CAST(count(*) AS BIGINT) AS order_count,
       CAST(sum({_money('total_amount')}) AS DECIMAL(18,2)) AS total_spend
FROM order_feed WHERE status = 'completed'
GROUP BY contractor_id ORDER BY total_spend DESC NULLS LAST
"""

# ------------------------------------------------------------------ staging

STG_ORDERS_SQL = _with(STG_ORDERS) + "SELECT * FROM stg_orders"
STG_CONTRACTORS_SQL = _with(STG_CONTRACTORS) + "SELECT * FROM stg_contractors"
STG_ORDER_ITEMS_SQL = _with(STG_ORDER_ITEMS) + "SELECT * FROM stg_order_items"
ORDER_ITEM_TOTALS_SQL = _with(STG_ORDER_ITEMS, ORDER_ITEM_TOTALS) + "SELECT * FROM order_item_totals"
FCT_ORDERS_SQL = _with(*BASE) + "SELECT * FROM fct_orders"
DIM_CONTRACTORS_SQL = _with(*WITH_DIM) + "SELECT * FROM dim_contractors"
ORDER_FREQUENCY_SQL = (
    _with(*BASE, ORDER_GAPS) + "SELECT contractor_id, CAST(avg_days_between_orders AS DOUBLE) AS avg_days_between_orders FROM order_frequency"
)
MART_SQL = _with(*WITH_DIM, ORDER_GAPS, MART) + "SELECT * FROM mart_contractor_metrics"

READ_RAW_FEED = "SELECT * FROM order_feed"

INGEST_ORDERS = f"""
SELECT {_trim('order_id')} AS order_id, {_trim('contractor_id')} AS contractor_id,
       {_strict_ts('created_at')} AS created_at, lower({_trim('status')}) AS status,
       {_money('total_amount')} AS total_amount, po_number, source_file, _loaded_at,
       CAST({_strict_ts('created_at')} AS DATE) AS created_date,
       CAST(date_trunc('month', {_strict_ts('created_at')}) AS DATE) AS created_month,
       lower({_trim('status')}) = 'completed' AS is_completed,
       lower({_trim('status')}) = 'cancelled' AS is_cancelled,
       lower({_trim('status')}) = 'pending' AS is_pending,
       TIMESTAMPTZ '2024-07-01 06:30:00+00' AS _staged_at
FROM order_feed
WHERE order_id IS NOT NULL AND contractor_id IS NOT NULL AND {_money('total_amount')} >= 0
"""

STREAMED_ORDERS = "SELECT * EXCLUDE (_staged_at) FROM (" + INGEST_ORDERS + ")"

INGEST_CONTRACTORS = f"""
SELECT {_trim('contractor_id')} AS contractor_id, {_trim('name')} AS name, lower({_trim('region')}) AS region,
       lower({_trim('plan_type')}) AS plan_type, {_iso_date('created_at')} AS created_at, source_file, _loaded_at,
       {_tier("lower(" + _trim('plan_type') + ")")} AS plan_tier, TIMESTAMPTZ '2024-07-01 06:30:00+00' AS _staged_at
FROM contractors WHERE contractor_id IS NOT NULL AND name IS NOT NULL
"""

INGEST_ORDER_ITEMS = f"""
SELECT {_trim('item_id')} AS item_id, {_trim('order_id')} AS order_id, {_trim('product_id')} AS product_id,
       {_int('quantity')} AS quantity, {_money('unit_price')} AS unit_price,
       CAST({_int('quantity')} * {_money('unit_price')} AS DECIMAL(18,2)) AS line_amount,
       source_file, _loaded_at, TIMESTAMPTZ '2024-07-01 06:30:00+00' AS _staged_at
FROM order_items
WHERE item_id IS NOT NULL AND order_id IS NOT NULL AND {_int('quantity')} > 0 AND {_money('unit_price')} > 0
"""

INGEST_JOB_COUNTS = (
    "SELECT 'orders' AS feed, CAST((SELECT count(*) FROM order_feed) AS BIGINT) AS rows_read, "
    "CAST((SELECT count(*) FROM (" + INGEST_ORDERS + ")) AS BIGINT) AS rows_written "
    "UNION ALL SELECT 'contractors', (SELECT count(*) FROM contractors), (SELECT count(*) FROM (" + INGEST_CONTRACTORS + ")) "
    "UNION ALL SELECT 'order_items', (SELECT count(*) FROM order_items), (SELECT count(*) FROM (" + INGEST_ORDER_ITEMS + "))"
)

STAMP_LOAD_TIME = "SELECT *, TIMESTAMPTZ '2024-07-01 06:30:00+00' AS _staged_at FROM contractors"

STAGING_REJECTS = f"""
SELECT order_id, contractor_id, total_amount, source_file, _loaded_at,
       CASE WHEN order_id IS NULL THEN 'null_order_id'
            WHEN contractor_id IS NULL THEN 'null_contractor_id'
            WHEN {_money('total_amount')} IS NULL THEN 'bad_total'
            ELSE 'negative_total' END AS reason
FROM order_feed
WHERE order_id IS NULL OR contractor_id IS NULL OR {_money('total_amount')} IS NULL OR {_money('total_amount')} < 0
"""

CLEANING_PATH_DIVERGENCE = f"""
WITH kept AS (
  SELECT {_trim('order_id')} AS order_id, source_file,
         {_strict_ts('created_at')} AS created_at_ingest, {_lenient_ts('created_at')} AS created_at_staging,
         lower({_trim('status')}) AS status
  FROM order_feed
  WHERE order_id IS NOT NULL AND contractor_id IS NOT NULL AND {_money('total_amount')} >= 0
)
SELECT order_id, source_file, created_at_ingest, created_at_staging, status,
       CASE WHEN created_at_ingest IS DISTINCT FROM created_at_staging AND status IS NULL THEN 'both'
            WHEN created_at_ingest IS DISTINCT FROM created_at_staging THEN 'created_at'
            ELSE 'flags' END AS difference
FROM kept
WHERE created_at_ingest IS DISTINCT FROM created_at_staging OR status IS NULL
"""

# ------------------------------------------------------------------ checks

FACT_CHECK_BASE = _with(*BASE)
CHECK_UNIQUE = _with(STG_ORDERS) + """
SELECT CAST(order_id AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS row_count
FROM stg_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
"""
CHECK_NOT_NULL = _with(STG_ORDERS) + "SELECT * FROM stg_orders WHERE created_at IS NULL"
CHECK_ACCEPTED_VALUES = _with(STG_ORDERS) + (
    "SELECT * FROM stg_orders WHERE status IS NOT NULL AND status NOT IN ('completed', 'cancelled', 'pending')"
)
CHECK_RELATIONSHIP = _with(STG_ORDERS, STG_ORDER_ITEMS) + """
SELECT i.* FROM stg_order_items i
WHERE i.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_orders o WHERE o.order_id = i.order_id)
"""
CHECK_NEGATIVE_TOTAL = FACT_CHECK_BASE + "SELECT * FROM fct_orders WHERE order_total_amount < 0"
CHECK_COMPLETED_WITHOUT_ITEMS = FACT_CHECK_BASE + "SELECT * FROM fct_orders WHERE is_completed AND line_item_count = 0"
CHECK_FUTURE_DATED = FACT_CHECK_BASE + "SELECT * FROM fct_orders WHERE created_at > TIMESTAMP '2024-07-01 00:00:00'"
CHECK_NEGATIVE_COUNTS = FACT_CHECK_BASE + "SELECT * FROM fct_orders WHERE line_item_count < 0 OR total_units < 0"

# What each blocking test holds against a fact row; ``nth`` counts the rows of one order.
FACT_FAULTS = {
    "duplicate_order_id": "nth = 2",
    "null_order_id": "order_id IS NULL",
    "null_contractor_id": "contractor_id IS NULL",
    "missing_contractor_in_dim": "NOT coalesce(contractor_id IN (SELECT contractor_id FROM dim_contractors), false)",
    "null_created_at": "created_at IS NULL",
    "invalid_status": "NOT coalesce(list_contains(['completed', 'cancelled', 'pending'], status), true)",
    "negative_order_total": "order_total_amount < 0",
    "completed_order_no_line_items": "is_completed AND line_item_count = 0",
    "future_dated_order": "created_at > TIMESTAMP '2024-07-01 00:00:00'",
    "negative_counts": "least(line_item_count, total_units) < 0",
}
# One pass over the fact lists every row's faults.
FCT_ORDER_ERRORS_BODY = f"""
SELECT failing_key, test_name FROM (
  SELECT order_id AS failing_key,
         unnest([{", ".join(f"CASE WHEN {fault} THEN '{name}' END" for name, fault in FACT_FAULTS.items())}]) AS test_name
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id) AS nth FROM fct_orders)
) WHERE test_name IS NOT NULL
"""
FCT_ORDER_ERRORS = _with(*WITH_DIM) + FCT_ORDER_ERRORS_BODY

WARN_AMOUNT_DISCREPANCY = FACT_CHECK_BASE + """
SELECT order_id AS failing_key, 'amount_discrepancy' AS test_name, order_total_amount, calculated_total_amount,
       amount_variance
FROM fct_orders WHERE is_completed AND abs(amount_variance) > 0.01
"""

VOLUME_SPIKE_CTES = f"""
monthly AS (
  SELECT contractor_id, CAST(date_trunc('month', created_date) AS DATE) AS period, count(*) AS order_count
  FROM fct_orders WHERE NOT is_cancelled AND created_date IS NOT NULL AND created_date <= {AS_OF}
  GROUP BY 1, 2
), scored AS (
  SELECT *, avg(order_count) OVER (PARTITION BY contractor_id ORDER BY period ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS baseline,
         sum(order_count) OVER (PARTITION BY contractor_id ORDER BY period ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM monthly
),
volume_spike AS (
  SELECT contractor_id, period, CAST(order_count AS BIGINT) AS order_count, CAST(baseline AS DOUBLE) AS baseline,
         'volume_spike' AS test_name
  FROM scored WHERE prior >= 2 AND order_count > 3 * baseline AND period = DATE '2024-06-01'
)"""
WARN_VOLUME_SPIKE = _with(*BASE, VOLUME_SPIKE_CTES) + "SELECT * FROM volume_spike"

WARN_CALENDAR_SPIKE = _with(*BASE) + f"""
, weekly AS (
  SELECT contractor_id, CAST(date_trunc('week', created_date) AS DATE) AS period, count(*) AS order_count
  FROM fct_orders WHERE NOT is_cancelled AND created_date IS NOT NULL AND created_date <= {AS_OF}
  GROUP BY 1, 2
), scored AS (
  SELECT w.*, (SELECT coalesce(sum(p.order_count), 0) FROM weekly p
               WHERE p.contractor_id = w.contractor_id AND p.period >= w.period - 84 AND p.period < w.period) / 12.0 AS baseline
  FROM weekly w
)
SELECT contractor_id, period, CAST(order_count AS BIGINT) AS order_count, CAST(baseline AS DOUBLE) AS baseline,
       'volume_spike' AS test_name
FROM scored WHERE baseline >= 2 AND order_count > 3 * baseline AND period = DATE '2024-06-24'
"""

SOURCE_FRESHNESS = """
WITH loads AS (
  SELECT 'contractors' AS feed, max(_loaded_at) AS max_loaded_at FROM contractors
  UNION ALL SELECT 'order_feed', max(_loaded_at) FROM order_feed
  UNION ALL SELECT 'order_items', max(_loaded_at) FROM order_items
)
SELECT feed, max_loaded_at,
       CAST(epoch_us(TIMESTAMPTZ '2024-07-01 12:00:00+00') - epoch_us(max_loaded_at) AS DOUBLE) / 3600000000.0 AS age_hours,
       CASE WHEN max_loaded_at IS NULL THEN 'error'
            WHEN (epoch_us(TIMESTAMPTZ '2024-07-01 12:00:00+00') - epoch_us(max_loaded_at)) / 3600000000.0 > 48 THEN 'error'
            WHEN (epoch_us(TIMESTAMPTZ '2024-07-01 12:00:00+00') - epoch_us(max_loaded_at)) / 3600000000.0 > 24 THEN 'warn'
            ELSE 'pass' END AS status
FROM loads
"""

FAILURE_ALARM = """
SELECT to_timestamp(floor(epoch(ts) / 300) * 300) AS window_start,
       to_timestamp(floor(epoch(ts) / 300) * 300 + 300) AS window_end,
       CAST(count(*) AS BIGINT) AS failures, 'ALARM' AS state
FROM job_log WHERE contains(message, 'Job failed')
GROUP BY 1, 2
"""

DURATION_ALARM = """
SELECT job_name, to_timestamp(floor(epoch(ts) / 3600) * 3600) AS window_start,
       to_timestamp(floor(epoch(ts) / 3600) * 3600 + 3600) AS window_end,
       CAST(max(elapsed_ms) AS BIGINT) AS max_elapsed_ms,
       CASE WHEN max(elapsed_ms) > 3600000 THEN 'ALARM' ELSE 'OK' END AS state
FROM job_metrics WHERE elapsed_ms IS NOT NULL
GROUP BY 1, 2, 3
"""

# ----------------------------------------------------------------- features

def _spine(dates_sql: str) -> str:
    return f"""
snapshot_dates AS ({dates_sql}),
spine AS (SELECT d.contractor_id AS record_id, sd.s AS event_time FROM dim_contractors d, snapshot_dates sd)"""


# Month ends 2023-03-31 .. 2024-03-31, and every Friday 2023-01-06 .. 2024-06-28.
SNAPSHOT_DATES = _spine(
    "SELECT CAST(last_day(d) AS DATE) AS s FROM range(DATE '2023-03-01', DATE '2024-04-01', INTERVAL 1 MONTH) t(d)"
)
WEEKLY_DATES = _spine(
    "SELECT CAST(d AS DATE) AS s FROM range(DATE '2023-01-06', DATE '2024-06-29', INTERVAL 7 DAY) t(d)"
)

FEATURES = f"""
visible AS (
  SELECT sp.record_id, sp.event_time, f.created_date, f.is_completed, f.is_cancelled, f.order_total_amount
  FROM spine sp JOIN fct_orders f ON f.contractor_id = sp.record_id AND f.created_date IS NOT NULL
   AND f.created_date <= sp.event_time
),
rfm AS (
  SELECT record_id, event_time, max(created_date) AS last_any,
         count(*) FILTER (WHERE is_completed AND created_date >= event_time - 30) AS n30,
         count(*) FILTER (WHERE is_completed AND created_date >= event_time - 60) AS n60,
         count(*) FILTER (WHERE is_completed AND created_date >= event_time - 90) AS n90,
         count(*) FILTER (WHERE is_completed) AS nlife,
         sum(order_total_amount) FILTER (WHERE is_completed AND created_date >= event_time - 30) AS s30,
         sum(order_total_amount) FILTER (WHERE is_completed AND created_date >= event_time - 90) AS s90,
         sum(order_total_amount) FILTER (WHERE is_completed) AS slife,
         count(*) FILTER (WHERE is_cancelled) AS ncancel, count(*) AS nall,
         count(*) FILTER (WHERE is_completed AND created_date BETWEEN event_time - 60 AND event_time - 31) AS nprev,
         sum(order_total_amount) FILTER (WHERE is_completed AND created_date BETWEEN event_time - 60 AND event_time - 31) AS sprev
  FROM visible GROUP BY record_id, event_time
),
gaps AS (
  SELECT record_id, event_time,
         created_date - lag(created_date) OVER (PARTITION BY record_id, event_time ORDER BY created_date) AS gap
  FROM visible WHERE is_completed
),
regularity AS (
  SELECT record_id, event_time, avg(gap) AS avg_gap, stddev_samp(gap) AS sd_gap, count(gap) AS ngaps
  FROM gaps GROUP BY record_id, event_time
),
churn_features AS (
  SELECT sp.record_id, sp.event_time, d.plan_type, d.plan_tier, d.region,
         CAST(sp.event_time - d.contractor_created_date AS INTEGER) AS days_on_platform,
         CAST(floor((sp.event_time - d.contractor_created_date) / 30.0) AS INTEGER) AS months_on_platform,
         CAST(coalesce(sp.event_time - r.last_any, 999) AS INTEGER) AS days_since_last_order,
         CAST(coalesce(r.n30, 0) AS BIGINT) AS orders_l30d, CAST(coalesce(r.n60, 0) AS BIGINT) AS orders_l60d,
         CAST(coalesce(r.n90, 0) AS BIGINT) AS orders_l90d, CAST(coalesce(r.nlife, 0) AS BIGINT) AS orders_lifetime,
         CAST(coalesce(r.s30, 0) AS DECIMAL(18,2)) AS spend_l30d, CAST(coalesce(r.s90, 0) AS DECIMAL(18,2)) AS spend_l90d,
         CAST(coalesce(r.slife, 0) AS DECIMAL(18,2)) AS spend_lifetime,
         CASE WHEN r.nlife > 0 THEN CAST(r.slife AS DOUBLE) / r.nlife END AS avg_order_value_lifetime,
         CAST(coalesce(r.ncancel, 0) AS BIGINT) AS cancelled_orders_lifetime,
         coalesce({_half_up('100 * r.ncancel', 'r.nall', 2)}, 0.0) AS cancellation_rate_pct,
         CAST(coalesce(r.n30, 0) - coalesce(r.nprev, 0) AS BIGINT) AS order_count_mom_delta,
         CAST(coalesce(r.s30, 0) - coalesce(r.sprev, 0) AS DECIMAL(18,2)) AS spend_mom_delta,
         CASE WHEN g.ngaps >= 1 THEN CAST(g.avg_gap AS DOUBLE) END AS avg_days_between_orders,
         CASE WHEN g.ngaps >= 2 THEN CAST(g.sd_gap AS DOUBLE) END AS stddev_days_between_orders,
         {_half_up('r.n30', 'r.nlife', 4)} AS orders_l30d_share,
         {_half_up(_cents('coalesce(r.s90, 0)'), _cents('r.slife'), 4)} AS spend_l90d_share
  FROM spine sp JOIN dim_contractors d ON d.contractor_id = sp.record_id
  LEFT JOIN rfm r USING (record_id, event_time)
  LEFT JOIN regularity g USING (record_id, event_time)
)"""

FEATURE_BASE = WITH_DIM + (SNAPSHOT_DATES, FEATURES)
CHURN_FEATURE_BACKFILL = _with(*WITH_DIM, WEEKLY_DATES, FEATURES) + "SELECT * FROM churn_features"

SNAPSHOT_SPINE = _with(*WITH_DIM, SNAPSHOT_DATES) + "SELECT * FROM spine"
CHURN_FEATURES = _with(*FEATURE_BASE) + "SELECT * FROM churn_features"
RFM_FEATURES = _with(*FEATURE_BASE) + """
SELECT record_id, event_time, days_since_last_order, orders_l30d, orders_l60d, orders_l90d, orders_lifetime,
       spend_l30d, spend_l90d, spend_lifetime, avg_order_value_lifetime, cancelled_orders_lifetime, cancellation_rate_pct
FROM churn_features"""
TREND_FEATURES = _with(*FEATURE_BASE) + "SELECT record_id, event_time, order_count_mom_delta, spend_mom_delta FROM churn_features"
PROFILE_FEATURES = _with(*FEATURE_BASE) + """
SELECT record_id, event_time, plan_type, plan_tier, region, days_on_platform, months_on_platform FROM churn_features"""
REGULARITY_FEATURES = _with(*FEATURE_BASE) + """
SELECT record_id, event_time, avg_days_between_orders, stddev_days_between_orders FROM churn_features"""

CHURN_LABELS_CTE = """
churn_labels AS (
  SELECT sp.record_id, sp.event_time,
         CAST(CASE WHEN sp.event_time + 90 > DATE '2024-06-30' THEN NULL
              WHEN EXISTS (SELECT 1 FROM fct_orders f WHERE f.contractor_id = sp.record_id AND f.is_completed
                           AND f.created_date > sp.event_time AND f.created_date <= sp.event_time + 90) THEN 0
              ELSE 1 END AS INTEGER) AS churned
  FROM spine sp
)"""

CHURN_LABELS = _with(*WITH_DIM, SNAPSHOT_DATES, CHURN_LABELS_CTE) + "SELECT * FROM churn_labels"
CHURN_TRAINING_SET = _with(*FEATURE_BASE, CHURN_LABELS_CTE) + """
SELECT f.*, l.churned FROM churn_features f JOIN churn_labels l USING (record_id, event_time)
WHERE l.churned IS NOT NULL"""

POINT_IN_TIME_JOIN = _with(*FEATURE_BASE) + """
, matched AS (
  SELECT o.record_id, o.label_date, o.churned,
         (SELECT max(f.event_time) FROM churn_features f WHERE f.record_id = o.record_id AND f.event_time <= o.label_date) AS feature_time
  FROM churn_outcomes o
)
SELECT m.record_id, m.label_date, CAST(m.churned AS INTEGER) AS churned, m.feature_time,
       f.* EXCLUDE (record_id, event_time)
FROM matched m LEFT JOIN churn_features f ON f.record_id = m.record_id AND f.event_time = m.feature_time
"""

LATEST_FEATURES = _with(*FEATURE_BASE) + """
SELECT * FROM churn_features
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY event_time DESC) = 1"""

CONFORM_FEATURES = _with(*FEATURE_BASE) + """
SELECT record_id, strftime(event_time, '%Y-%m-%d') AS event_time, plan_type, CAST(plan_tier AS BIGINT) AS plan_tier, region,
       CAST(days_on_platform AS BIGINT) AS days_on_platform, CAST(months_on_platform AS BIGINT) AS months_on_platform,
       CAST(days_since_last_order AS BIGINT) AS days_since_last_order, orders_l30d, orders_l60d, orders_l90d,
       orders_lifetime, CAST(spend_l30d AS DOUBLE) AS spend_l30d, CAST(spend_l90d AS DOUBLE) AS spend_l90d,
       CAST(spend_lifetime AS DOUBLE) AS spend_lifetime, avg_order_value_lifetime, cancelled_orders_lifetime,
       cancellation_rate_pct, order_count_mom_delta, CAST(spend_mom_delta AS DOUBLE) AS spend_mom_delta,
       avg_days_between_orders, stddev_days_between_orders, orders_l30d_share, spend_l90d_share
FROM churn_features"""

SPEND_AGREEMENT_AUDIT = _with(*WITH_DIM, ORDER_GAPS, MART) + """
, report AS (
  SELECT d.region, sum(f.order_total_amount) AS spend
  FROM fct_orders f JOIN dim_contractors d USING (contractor_id) WHERE f.is_completed GROUP BY d.region
), stacked AS (
  SELECT region, coalesce(lifetime_spend, 0) AS spend, 'dim' AS src FROM dim_contractors
  UNION ALL SELECT region, coalesce(total_spend, 0), 'mart' FROM mart_contractor_metrics
  UNION ALL SELECT region, spend, 'report' FROM report
), sums AS (
  SELECT region,
         CAST(coalesce(sum(spend) FILTER (WHERE src = 'dim'), 0) AS DECIMAL(18,2)) AS dim_spend,
         CAST(coalesce(sum(spend) FILTER (WHERE src = 'mart'), 0) AS DECIMAL(18,2)) AS mart_spend,
         CAST(coalesce(sum(spend) FILTER (WHERE src = 'report'), 0) AS DECIMAL(18,2)) AS report_spend
  FROM stacked GROUP BY region
)
SELECT region, dim_spend, mart_spend, report_spend, dim_spend = mart_spend AND mart_spend = report_spend AS agree
FROM sums
"""


def _unique(model: str, col: str) -> str:
    return (
        f"SELECT '{model}', '{col}', 'unique', 'error', (SELECT count(*) FROM (SELECT {col} FROM {model} "
        f"WHERE {col} IS NOT NULL GROUP BY {col} HAVING count(*) > 1))"
    )


def _not_null(model: str, col: str) -> str:
    return f"SELECT '{model}', '{col}', 'not_null', 'error', (SELECT count(*) FROM {model} WHERE {col} IS NULL)"


def _accepted(model: str, col: str, values: str) -> str:
    return (
        f"SELECT '{model}', '{col}', 'accepted_values', 'error', "
        f"(SELECT count(DISTINCT {col}) FROM {model} WHERE {col} IS NOT NULL AND {col} NOT IN ({values}))"
    )


def _relationship(model: str, col: str, parent: str, field: str) -> str:
    return (
        f"SELECT '{model}', '{col}', 'relationships', 'error', (SELECT count(*) FROM {model} c "
        f"WHERE c.{col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{field} = c.{col}))"
    )


STATUSES = "'completed', 'cancelled', 'pending'"
REGIONS = "'northeast', 'southeast', 'midwest', 'west', 'southwest'"
PLANS = "'starter', 'professional', 'enterprise'"
ACTIVITY = "'never_ordered', 'active', 'at_risk', 'churned'"

QUALITY_TESTS = [
    _unique("stg_orders", "order_id"), _not_null("stg_orders", "order_id"),
    _unique("stg_contractors", "contractor_id"), _not_null("stg_contractors", "contractor_id"),
    _unique("stg_order_items", "item_id"), _not_null("stg_order_items", "item_id"),
    _unique("fct_orders", "order_id"), _not_null("fct_orders", "order_id"),
    _unique("dim_contractors", "contractor_id"), _not_null("dim_contractors", "contractor_id"),
    _unique("mart_contractor_metrics", "contractor_id"), _not_null("mart_contractor_metrics", "contractor_id"),
    _not_null("stg_orders", "contractor_id"), _not_null("stg_orders", "created_at"), _not_null("stg_orders", "total_amount"),
    _not_null("stg_contractors", "contractor_name"), _not_null("stg_contractors", "created_date"),
    _not_null("stg_order_items", "order_id"), _not_null("stg_order_items", "product_id"),
    _not_null("fct_orders", "contractor_id"), _not_null("fct_orders", "created_at"), _not_null("fct_orders", "status"),
    _not_null("fct_orders", "order_total_amount"),
    _accepted("stg_orders", "status", STATUSES), _accepted("fct_orders", "status", STATUSES),
    _accepted("stg_contractors", "region", REGIONS), _accepted("stg_contractors", "plan_type", PLANS),
    _accepted("dim_contractors", "region", REGIONS), _accepted("dim_contractors", "plan_type", PLANS),
    _accepted("dim_contractors", "activity_status", ACTIVITY),
    _relationship("stg_order_items", "order_id", "stg_orders", "order_id"),
    _relationship("fct_orders", "contractor_id", "dim_contractors", "contractor_id"),
    "SELECT 'fct_orders', '', 'fct_order_errors', 'error', (SELECT count(*) FROM order_errors)",
    "SELECT 'fct_orders', '', 'amount_discrepancy', 'warn', "
    "(SELECT count(*) FROM fct_orders WHERE is_completed AND abs(amount_variance) > 0.01)",
    "SELECT 'fct_orders', '', 'volume_spike', 'warn', (SELECT count(*) FROM volume_spike)",
]

QUALITY_REPORT = (
    _with(*WITH_DIM, ORDER_GAPS, MART, VOLUME_SPIKE_CTES, "order_errors AS (" + FCT_ORDER_ERRORS_BODY + ")")
    + ", tests(model, column_name, test_name, severity, failures) AS ("
    + "\nUNION ALL ".join(QUALITY_TESTS)
    + """)
SELECT model, column_name, test_name, severity, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' WHEN severity = 'error' THEN 'fail' ELSE 'warn' END AS status
FROM tests
"""
)


PRODUCT_SPEND_CONCENTRATION = _with(*BASE) + f"""
, product_lines AS (
  SELECT * FROM stg_order_items
  QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY _loaded_at DESC, order_id DESC NULLS LAST,
      quantity DESC NULLS LAST, line_amount DESC NULLS LAST, product_id DESC NULLS LAST) = 1
), by_product AS (
  SELECT f.created_month AS month, i.product_id, sum(i.line_amount) AS spend
  FROM product_lines i JOIN fct_orders f USING (order_id)
  WHERE f.is_completed AND f.created_date IS NOT NULL
  GROUP BY 1, 2
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY spend DESC, product_id ASC NULLS LAST) AS rk FROM by_product
), monthly AS (
  SELECT month, count(*) AS products, sum(spend) AS line_spend, sum(spend) FILTER (WHERE rk <= 10) AS top_spend,
         max(product_id) FILTER (WHERE rk = 1) AS top_product, max(spend) FILTER (WHERE rk = 1) AS top_product_spend
  FROM ranked GROUP BY month
)
SELECT month, CAST(products AS BIGINT) AS products, CAST(line_spend AS DECIMAL(18,2)) AS line_spend,
       CAST(top_spend AS DECIMAL(18,2)) AS top_spend,
       {_half_up(_cents('top_spend') + ' * 100', _cents('line_spend'), 1)} AS top_share_pct,
       top_product,
       {_half_up(_cents('top_product_spend') + ' * 100', _cents('line_spend'), 1)} AS top_product_share_pct
FROM monthly ORDER BY month
"""


def _crawl_part(feed: str, columns: list[str]) -> str:
    parts = []
    for c in columns:
        t = _trim(c)
        parts.append(
            f"SELECT '{feed}' AS feed, '{c}' AS column_name, source_file, {c} AS value, "
            f"regexp_full_match({t}, '[+-]?[0-9]+') AND TRY_CAST({t} AS INTEGER) IS NOT NULL AS is_int, "
            f"regexp_full_match({t}, '[+-]?[0-9]+') AND TRY_CAST({t} AS BIGINT) IS NOT NULL AS is_bigint, "
            f"regexp_full_match({t}, '[+-]?[0-9]+(\\.[0-9]+)?') AS is_decimal, "
            f"{_iso_date(c)} IS NOT NULL AS is_date, {_strict_ts(c)} IS NOT NULL AS is_timestamp FROM {feed}"
        )
    return " UNION ALL ".join(parts)


RAW_SCHEMA_CRAWL = (
    "WITH cells AS ("
    + " UNION ALL ".join(
        [
            _crawl_part("contractors", ["contractor_id", "name", "region", "plan_type", "created_at"]),
            _crawl_part("order_feed", ["order_id", "contractor_id", "created_at", "status", "total_amount", "po_number"]),
            _crawl_part("order_items", ["item_id", "order_id", "product_id", "quantity", "unit_price"]),
        ]
    )
    + """), stats AS (
  SELECT feed, column_name,
         count(DISTINCT source_file) FILTER (WHERE value IS NOT NULL) AS present_drops,
         min(CAST(regexp_extract(source_file, 'dt=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE)) FILTER (WHERE value IS NOT NULL) AS first_drop,
         max(CAST(regexp_extract(source_file, 'dt=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE)) FILTER (WHERE value IS NOT NULL) AS last_drop,
         coalesce(bool_and(coalesce(is_int, false)) FILTER (WHERE value IS NOT NULL), true) AS a_int,
         coalesce(bool_and(coalesce(is_bigint, false)) FILTER (WHERE value IS NOT NULL), true) AS a_bigint,
         coalesce(bool_and(coalesce(is_decimal, false)) FILTER (WHERE value IS NOT NULL), true) AS a_decimal,
         coalesce(bool_and(coalesce(is_date, false)) FILTER (WHERE value IS NOT NULL), true) AS a_date,
         coalesce(bool_and(coalesce(is_timestamp, false)) FILTER (WHERE value IS NOT NULL), true) AS a_timestamp
  FROM cells GROUP BY feed, column_name
)
SELECT feed, column_name,
       CASE WHEN a_int THEN 'int' WHEN a_bigint THEN 'bigint' WHEN a_decimal THEN 'decimal'
            WHEN a_date THEN 'date' WHEN a_timestamp THEN 'timestamp' ELSE 'string' END AS inferred_type,
       CAST(present_drops AS BIGINT) AS present_drops, first_drop, last_drop
FROM stats
"""
)


ORDER_STATUS_LATENCY = _with(*WITH_DIM) + f"""
, newest AS (
  SELECT order_id, contractor_id, created_month AS order_month FROM stg_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _loaded_at DESC, contractor_id DESC NULLS LAST,
      created_month DESC NULLS LAST, status DESC NULLS LAST) = 1
), pending AS (
  SELECT order_id, min(_loaded_at) AS pending_at FROM stg_orders WHERE status = 'pending' GROUP BY order_id
), settled AS (
  SELECT order_id, pending_at, min(_loaded_at) AS final_at,
         max({{'loaded': _loaded_at, 'status': status}}).status AS settled_status
  FROM stg_orders JOIN pending USING (order_id)
  WHERE status IN ('completed', 'cancelled') AND _loaded_at > pending_at GROUP BY order_id, pending_at
), per_order AS (
  SELECT n.contractor_id, n.order_month, s.settled_status AS final_status,
         CAST(timezone('UTC', final_at) AS DATE) - CAST(timezone('UTC', pending_at) AS DATE) AS latency
  FROM newest n JOIN settled s USING (order_id)
)
SELECT p.order_month, d.region, p.final_status, CAST(count(*) AS BIGINT) AS orders,
       {_half_up('sum(p.latency)', 'count(*)', 2)} AS avg_latency_days,
       CAST(max(p.latency) AS INTEGER) AS max_latency_days
FROM per_order p JOIN dim_contractors d USING (contractor_id)
GROUP BY 1, 2, 3
"""


PLAN_HISTORY = """
plan_versions AS (
  SELECT contractor_id, _loaded_at, plan_type FROM stg_contractors
  QUALIFY row_number() OVER (PARTITION BY contractor_id, _loaded_at ORDER BY contractor_name DESC NULLS LAST,
      region DESC NULLS LAST, plan_type DESC NULLS LAST) = 1
),
plan_starts AS (
  SELECT v.contractor_id, v.plan_type, v._loaded_at AS valid_from FROM plan_versions v
  WHERE NOT EXISTS (
    SELECT 1 FROM plan_versions p
    WHERE p.contractor_id = v.contractor_id AND p.plan_type IS NOT DISTINCT FROM v.plan_type
      AND p._loaded_at = (SELECT max(q._loaded_at) FROM plan_versions q
                          WHERE q.contractor_id = v.contractor_id AND q._loaded_at < v._loaded_at))
),
plan_history AS (
  SELECT s.contractor_id, s.plan_type, s.valid_from, min(n.valid_from) AS valid_to
  FROM plan_starts s LEFT JOIN plan_starts n ON n.contractor_id = s.contractor_id AND n.valid_from > s.valid_from
  GROUP BY ALL
)"""

CONTRACTOR_PLAN_HISTORY = _with(STG_CONTRACTORS, PLAN_HISTORY) + "SELECT *, valid_to IS NULL AS is_current FROM plan_history"

SPEND_BY_PLAN_WHEN_ORDERED = _with(*BASE, PLAN_HISTORY) + """
, placed AS (
  SELECT f.*, (
    SELECT h.plan_type FROM plan_history h
    WHERE h.contractor_id = f.contractor_id
    ORDER BY h.valid_from <= timezone('UTC', f.created_at) DESC,
             CASE WHEN h.valid_from <= timezone('UTC', f.created_at) THEN -epoch_us(h.valid_from) ELSE epoch_us(h.valid_from) END
    LIMIT 1) AS plan_type
  FROM fct_orders f WHERE f.is_completed AND f.created_at IS NOT NULL
)
SELECT created_month, plan_type, CAST(count(*) AS BIGINT) AS order_count,
       CAST(count(DISTINCT contractor_id) AS BIGINT) AS contractor_count,
       CAST(sum(order_total_amount) AS DECIMAL(18,2)) AS total_spend
FROM placed GROUP BY created_month, plan_type
"""

NEWEST_ORDER_FIRST = (
    "_loaded_at DESC, contractor_id DESC NULLS LAST, created_at DESC NULLS LAST, status DESC NULLS LAST, total_amount DESC"
)
CLOSED_MONTH_RESTATEMENT = _with(STG_ORDERS) + f"""
, months AS (
  SELECT DISTINCT created_month AS month, timezone('UTC', created_month + INTERVAL 1 MONTH + INTERVAL 1 DAY) AS closes
  FROM stg_orders WHERE created_month IS NOT NULL
), closed AS (
  SELECT m.month, o.* FROM months m JOIN stg_orders o ON o._loaded_at < m.closes
  QUALIFY row_number() OVER (PARTITION BY m.month, o.order_id ORDER BY {NEWEST_ORDER_FIRST}) = 1
), newest AS (
  SELECT * FROM stg_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY {NEWEST_ORDER_FIRST}) = 1
), both_states AS (
  SELECT created_month, order_id, c.total_amount AS closed, n.total_amount AS current
  FROM (SELECT * FROM closed WHERE is_completed AND created_month = month) c
  FULL JOIN (SELECT * FROM newest WHERE is_completed AND created_month IS NOT NULL) n USING (created_month, order_id)
)
SELECT created_month, CAST(coalesce(sum(closed), 0) AS DECIMAL(18,2)) AS closed_revenue,
       CAST(coalesce(sum(current), 0) AS DECIMAL(18,2)) AS current_revenue,
       CAST(coalesce(sum(current), 0) - coalesce(sum(closed), 0) AS DECIMAL(18,2)) AS restatement,
       count(*) FILTER (WHERE closed IS NULL) AS orders_added, count(*) FILTER (WHERE current IS NULL) AS orders_removed
FROM both_states GROUP BY created_month
"""

REVENUE_MOVEMENTS = _with(*BASE) + f"""
, monthly AS (
  SELECT contractor_id, created_month AS month, sum(order_total_amount) AS revenue FROM fct_orders
  WHERE is_completed AND created_date <= {AS_OF} GROUP BY ALL
), calendar AS (
  SELECT CAST(unnest(generate_series((SELECT min(month) FROM monthly), date_trunc('month', {AS_OF}), INTERVAL 1 MONTH)) AS DATE) AS month
), grid AS (
  SELECT c.month, k.contractor_id, coalesce(now.revenue, 0) AS now, coalesce(before.revenue, 0) AS before,
         EXISTS (SELECT 1 FROM monthly e WHERE e.contractor_id = k.contractor_id AND e.month < c.month AND e.revenue > 0) AS known
  FROM calendar c CROSS JOIN (SELECT DISTINCT contractor_id FROM monthly) k
  LEFT JOIN monthly now ON now.contractor_id = k.contractor_id AND now.month = c.month
  LEFT JOIN monthly before ON before.contractor_id = k.contractor_id AND before.month = c.month - INTERVAL 1 MONTH
)
SELECT month AS created_month, sum(before) AS opening_revenue,
       coalesce(sum(now) FILTER (WHERE NOT known), 0) AS new_revenue,
       coalesce(sum(now) FILTER (WHERE known AND before = 0), 0) AS returned_revenue,
       coalesce(sum(now - before) FILTER (WHERE before > 0 AND now > before), 0) AS expansion,
       coalesce(sum(before - now) FILTER (WHERE now > 0 AND now < before), 0) AS contraction,
       coalesce(sum(before) FILTER (WHERE now = 0), 0) AS lost_revenue,
       sum(now) AS closing_revenue
FROM grid GROUP BY month
"""

JOB_RELIABILITY = f"""
WITH runs AS (
  SELECT job_name, run_id, CAST(date_trunc('month', timezone('UTC', min(ts))) AS DATE) AS month,
         coalesce(bool_or(starts_with(message, 'Job failed: ')), false) AS failed,
         (SELECT max(elapsed_ms) FROM job_metrics m WHERE m.job_name = l.job_name AND m.run_id = l.run_id) AS run_ms
  FROM job_log l GROUP BY job_name, run_id
), causes AS (
  SELECT DISTINCT job_name, run_id, regexp_extract(message, '^Job failed: ([^\\r\\n]*)', 1) AS cause
  FROM job_log WHERE starts_with(message, 'Job failed: ')
), ranked AS (
  SELECT job_name, month, cause FROM causes JOIN runs USING (job_name, run_id) GROUP BY job_name, month, cause
  QUALIFY row_number() OVER (PARTITION BY job_name, month ORDER BY count(*) DESC, cause) = 1
)
SELECT job_name, month, CAST(count(*) AS BIGINT) AS runs, CAST(count(*) FILTER (WHERE failed) AS BIGINT) AS failed_runs,
       {_half_up('100 * count(*) FILTER (WHERE failed)', 'count(*)', 1)} AS failure_rate_pct,
       any_value(cause) AS top_cause, count(*) FILTER (WHERE run_ms > 3600000) AS runaway_runs,
       avg(run_ms) AS avg_run_ms, CAST(coalesce(sum(run_ms) FILTER (WHERE failed), 0) AS BIGINT) AS lost_ms
FROM runs LEFT JOIN ranked USING (job_name, month) GROUP BY job_name, month
"""


def _figures(report: str, item: str, sql: str, metrics: list[str]) -> str:
    """One row per row of a report and numeric column."""
    return " UNION ALL ".join(
        f"SELECT '{report}' AS report, {item} AS item, '{m}' AS metric, CAST({m} AS DECIMAL(18,2)) AS value FROM ({sql})"
        for m in metrics
    )


METRICS_REPORT = " UNION ALL ".join([
    _figures("mrr_trend", "month", MRR_TREND, ["mrr", "mrr_growth_pct", "active_contractors", "order_count", "avg_order_value"]),
    _figures("regional_aov", "region", REGIONAL_AOV, [
        "contractor_count", "total_orders", "total_spend", "avg_order_value", "min_order_value", "max_order_value",
    ]),
    _figures("retention_by_plan", "plan_type", RETENTION_BY_PLAN, [
        "cohort_size", "retention_30d_pct", "retention_60d_pct", "retention_90d_pct",
    ]),
    _figures("lapsed_contractors", "contractor_id", LAPSED_CONTRACTORS, ["days_since_last_order"]),
])


def oracle_queries() -> dict[str, str]:
    """Query name to DuckDB SQL, for every query whose result is fixed."""
    return {
        "stg_orders": STG_ORDERS_SQL,
        "stg_contractors": STG_CONTRACTORS_SQL,
        "stg_order_items": STG_ORDER_ITEMS_SQL,
        "order_item_totals": ORDER_ITEM_TOTALS_SQL,
        "fct_orders": FCT_ORDERS_SQL,
        "dim_contractors": DIM_CONTRACTORS_SQL,
        "order_frequency": ORDER_FREQUENCY_SQL,
        "mart_contractor_metrics": MART_SQL,
        "publish_table": DIM_CONTRACTORS_SQL,
        "upsert_fct_orders": FCT_ORDERS_SQL,
        "warehouse_model_build": MART_SQL,
        "fct_orders_drop_replay": FCT_ORDERS_SQL,
        "fct_orders_stream_upsert": FCT_ORDERS_SQL,
        "mrr_trend": MRR_TREND,
        "regional_aov": REGIONAL_AOV,
        "retention_flags": RETENTION_FLAGS,
        "retention_by_plan": RETENTION_BY_PLAN,
        "retention_by_cohort_month": RETENTION_BY_COHORT_MONTH,
        "monthly_activity": MONTHLY_ACTIVITY,
        "lapsed_contractors": LAPSED_CONTRACTORS,
        "recent_orders": RECENT_ORDERS,
        "contractor_spend_summary": CONTRACTOR_SPEND_SUMMARY,
        "read_raw_feed": READ_RAW_FEED,
        "ingest_orders": INGEST_ORDERS,
        "ingest_contractors": INGEST_CONTRACTORS,
        "ingest_order_items": INGEST_ORDER_ITEMS,
        "stamp_load_time": STAMP_LOAD_TIME,
        "write_staging": INGEST_ORDERS,
        "staging_rejects": STAGING_REJECTS,
        "cleaning_path_divergence": CLEANING_PATH_DIVERGENCE,
        "check_unique": CHECK_UNIQUE,
        "check_not_null": CHECK_NOT_NULL,
        "check_accepted_values": CHECK_ACCEPTED_VALUES,
        "check_relationship": CHECK_RELATIONSHIP,
        "check_negative_total": CHECK_NEGATIVE_TOTAL,
        "check_completed_without_items": CHECK_COMPLETED_WITHOUT_ITEMS,
        "check_future_dated": CHECK_FUTURE_DATED,
        "check_negative_counts": CHECK_NEGATIVE_COUNTS,
        "fct_order_errors": FCT_ORDER_ERRORS,
        "warn_amount_discrepancy": WARN_AMOUNT_DISCREPANCY,
        "warn_volume_spike": WARN_VOLUME_SPIKE,
        "warn_calendar_spike": WARN_CALENDAR_SPIKE,
        "source_freshness": SOURCE_FRESHNESS,
        "failure_alarm": FAILURE_ALARM,
        "duration_alarm": DURATION_ALARM,
        "snapshot_spine": SNAPSHOT_SPINE,
        "rfm_features": RFM_FEATURES,
        "trend_features": TREND_FEATURES,
        "profile_features": PROFILE_FEATURES,
        "regularity_features": REGULARITY_FEATURES,
        "churn_features": CHURN_FEATURES,
        "churn_labels": CHURN_LABELS,
        "churn_training_set": CHURN_TRAINING_SET,
        "point_in_time_join": POINT_IN_TIME_JOIN,
        "conform_features": CONFORM_FEATURES,
        "append_feature_snapshots": CHURN_FEATURES,
        "churn_feature_store_build": CONFORM_FEATURES,
        "spend_agreement_audit": SPEND_AGREEMENT_AUDIT,
        "quality_report": QUALITY_REPORT,
        "incremental_ingest_restart": STREAMED_ORDERS,
        "staging_ingest_job": INGEST_JOB_COUNTS,
        "latest_features_stream": LATEST_FEATURES,
        "product_spend_concentration": PRODUCT_SPEND_CONCENTRATION,
        "churn_feature_backfill": CHURN_FEATURE_BACKFILL,
        "raw_schema_crawl": RAW_SCHEMA_CRAWL,
        "order_status_latency": ORDER_STATUS_LATENCY,
        "contractor_plan_history": CONTRACTOR_PLAN_HISTORY,
        "spend_by_plan_when_ordered": SPEND_BY_PLAN_WHEN_ORDERED,
        "closed_month_restatement": CLOSED_MONTH_RESTATEMENT,
        "revenue_movements": REVENUE_MOVEMENTS,
        "job_reliability_report": JOB_RELIABILITY,
        "metrics_report_run": METRICS_REPORT,
    }
