"""DuckDB statements of what the jobs return, over views named after the landed tables (``shop_orders``,
``shop_customers``, ``shop_products``, ``product_aliases``).

They serve as a second implementation to test the jobs against. Shared steps
(the three cleaners, the fact, the dimensions) are common table expressions;
each constant below is one complete statement, named for what it computes.
"""

from __future__ import annotations

import datetime as dt

from shopstar import rules

_WS = rules.WHITESPACE_CLASS
_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in rules.MISSING_TOKENS)
_NUM = rules.NUMBER_PATTERN


def _tok(x: str) -> str:
    return f"(CASE WHEN {x} IN ({_TOKENS}) THEN NULL ELSE {x} END)"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^[{_WS}]+|[{_WS}]+$', '', 'g')"


def _text(x: str) -> str:
    """Missing tokens to null, then trimmed."""
    return _strip(_tok(x))


def _numtext(t: str) -> str:
    return f"(CASE WHEN regexp_full_match({t}, '{_NUM}') THEN {t} END)"


def _dec(t: str) -> str:
    return f"TRY_CAST({_numtext(t)} AS DECIMAL(38,10))"


def _long(t: str) -> str:
    return f"TRY_CAST(trunc({_dec(t)}) AS BIGINT)"


def _int(t: str) -> str:
    return f"TRY_CAST(trunc({_dec(t)}) AS INTEGER)"


def _dbl(t: str) -> str:
    return f"TRY_CAST({_numtext(t)} AS DOUBLE)"


def _title(v: str) -> str:
    return (
        f"array_to_string(list_transform(regexp_extract_all({v}, '\\p{{L}}+|\\P{{L}}+'), "
        f"lambda s: upper(s[1]) || lower(s[2:])), '')"
    )


def _clean_string(x: str) -> str:
    v = _title(f"replace(replace({_text(x)}, 'NULL', ''), 'None', '')")
    return f"(CASE WHEN {v} IN ('', 'Nan') THEN NULL ELSE {v} END)"


_NUM_MDY = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
_WORD_MDY = r"^\p{L}+ [0-9]{1,2}, [0-9]{4}$"
_WORD_DMY = r"^[0-9]{1,2} \p{L}+ [0-9]{4}$"
_DATE_RULES = [
    (_NUM_MDY, "{t}", "%m/%d/%Y"),
    (r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$", "{t}", "%Y-%m-%d"),
    (r"^\p{L}+, \p{L}+ [0-9]{1,2}, [0-9]{4}$", "regexp_replace({t}, '^\\p{{L}}+, ', '')", "%B %d, %Y"),
    (_NUM_MDY, "{t}", "%d/%m/%Y"),
    (r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$", "{t}", "%Y/%m/%d"),
    (r"^[0-9]{8}$", "{t}", "%Y%m%d"),
    (r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$", "{t}", "%m-%d-%Y"),
    (_WORD_MDY, "{t}", "%B %d, %Y"),
    (_WORD_MDY, "{t}", "%b %d, %Y"),
    (_WORD_DMY, "{t}", "%d %B %Y"),
    (_WORD_DMY, "{t}", "%d %b %Y"),
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$", "substr({t}, 1, 10)", "%Y-%m-%d"),
]


def _date(t: str) -> str:
    """Date from already trimmed, token-nulled text ``t``."""
    parts = [
        f"CASE WHEN regexp_full_match({t}, '{shape}') THEN CAST(try_strptime({value.format(t=t)}, '{fmt}') AS DATE) END"
        for shape, value, fmt in _DATE_RULES
    ]
    return "coalesce(" + ", ".join(parts) + ")"


def _round1_even(x: str) -> str:
    return f"(round_even(({x}) * 10, 0) / 10)"


def _round2_even(x: str) -> str:
    return f"(round_even(({x}) * 100, 0) / 100)"


def _dsum(x: str) -> str:
    """Exact sum of a money column."""
    return f"sum(CAST({x} AS DECIMAL(38,6)))"


def _round2_exact(total: str, n: str) -> str:
    """``total / n`` rounded to 2 places half away from zero, in integer
    arithmetic on the exact decimal total (DuckDB's decimal mean is a double)."""
    s6 = f"CAST(({total}) * 1000000 AS HUGEINT)"
    return (f"(CASE WHEN ({n}) = 0 THEN NULL ELSE CAST(sign({s6}) * ((2 * abs({s6}) + 10000 * ({n})) "
            f"// (20000 * ({n}))) AS DOUBLE) / 100 END)")


_WINDOW = rules.LoadWindow()
_CALENDAR_DAYS = (dt.date.fromisoformat(_WINDOW.calendar_end) - dt.date.fromisoformat(_WINDOW.calendar_start)).days + 1
_YEAR_START = f"DATE '{_WINDOW.year}-01-01'"
_YEAR_END = f"DATE '{_WINDOW.year}-12-31'"
_AS_OF = f"DATE '{_WINDOW.as_of}'"
_PERIOD_START = f"DATE '{_WINDOW.period_start}'"

_ORDER_TEXT = f"""
o_text AS (
  SELECT order_id AS raw_order_id, order_rating AS raw_rating, ingested_at, source_file,
         {_text('order_id')} AS oid_t, {_text('customer_id')} AS cid_t, {_text('product_id')} AS product_id,
         {_text('quantity')} AS qty_t, {_text('order_date')} AS od_t, {_text('order_rating')} AS r_t
  FROM shop_orders),
o_typed AS (
  SELECT raw_order_id, raw_rating, ingested_at, source_file, product_id,
         {_long('oid_t')} AS order_id, {_long('cid_t')} AS customer_id, {_int('qty_t')} AS quantity,
         {_date('od_t')} AS order_date, {_dbl('r_t')} AS r
  FROM o_text),
o_stats AS (
  SELECT count(*) FILTER (WHERE r IS NULL OR r < 1 OR r > 5) AS n_invalid,
         coalesce(median(r) FILTER (WHERE r BETWEEN 1 AND 5), 3.0) AS m,
         count(order_date) AS valid_dates, count(*) AS total_rows
  FROM o_typed),
o_rated AS (
  SELECT t.*,
    CASE WHEN s.n_invalid = 0 THEN t.r ELSE {_round1_even(
        "CASE WHEN t.r IS NULL OR t.r < 0 THEN s.m "
        "WHEN CAST(substr(CAST(CAST(floor(t.r) AS BIGINT) AS VARCHAR), 1, 1) AS INTEGER) BETWEEN 1 AND 5 "
        "THEN CAST(substr(CAST(CAST(floor(t.r) AS BIGINT) AS VARCHAR), 1, 1) AS DOUBLE) ELSE s.m END")} END AS repaired
  FROM o_typed t, o_stats s),
o_all AS (
  SELECT raw_order_id, raw_rating, order_id, customer_id, product_id, quantity, order_date,
         coalesce(repaired, 3.0) AS order_rating,
         year(order_date) AS order_year, month(order_date) AS order_month, quarter(order_date) AS order_quarter,
         dayname(order_date) AS order_day_of_week, ingested_at, source_file,
         (order_date IS NULL OR order_id IS NULL OR customer_id IS NULL OR quantity IS NULL) AS incomplete
  FROM o_rated),
clean_orders AS (
  SELECT order_id, customer_id, product_id, quantity, order_date, order_rating, order_year, order_month,
         order_quarter, order_day_of_week, ingested_at, source_file
  FROM o_all WHERE NOT incomplete)"""

_CUSTOMERS = f"""
c_text AS (
  SELECT customer_id AS raw_id, ingested_at, source_file, {_dec(_text('customer_id'))} AS idv,
         {_clean_string('city')} AS city_c, {_clean_string('customer_tier')} AS tier_c,
         {_clean_string('prefered_contact_method')} AS contact_c, {_text('signup_date')} AS sd_t
  FROM shop_customers),
clean_customers AS (
  SELECT TRY_CAST(trunc(idv) AS BIGINT) AS customer_id, coalesce(city_c, 'Unknown') AS city,
         {_date('sd_t')} AS signup_date, coalesce(tier_c, 'Bronze') AS customer_tier,
         coalesce(contact_c, 'Email') AS preferred_contact_method,
         year(signup_date) AS signup_year, month(signup_date) AS signup_month,
         quarter(signup_date) AS signup_quarter, ingested_at, source_file
  FROM c_text WHERE idv > 0)"""

_PRODUCTS = f"""
p_read AS (
  SELECT {_text('product_id')} AS product_id,
         coalesce(nullif({_text('product_name')}, ''), 'Unknown Product') AS product_name,
         coalesce({_clean_string('gluten_free')}, 'N') AS gluten_free,
         {_dbl(_text('quantity'))} AS q, {_dbl(_text('cost'))} AS c, {_dbl(_text('sales_price'))} AS p
  FROM shop_products),
p_med AS (SELECT median(q) AS mq, median(c) AS mc, median(p) AS mp FROM p_read),
p_filled AS (
  SELECT product_id, product_name, gluten_free, TRY_CAST(trunc(coalesce(q, mq)) AS INTEGER) AS quantity,
         coalesce(c, mc) AS cost, coalesce(p, mp) AS sales_price
  FROM p_read, p_med),
clean_products AS (
  SELECT product_id, product_name, gluten_free, quantity, cost, sales_price,
         {_round2_even('(sales_price - cost) / NULLIF(sales_price, 0) * 100')} AS profit_margin,
         {_round2_even('quantity * sales_price')} AS total_value,
         CASE WHEN gluten_free = 'Y' THEN 1 ELSE 0 END AS is_gluten_free
  FROM p_filled),
dim_product AS (
  SELECT p.product_id, coalesce(a.canonical_name, p.product_name) AS product_name, p.gluten_free, p.quantity,
         p.cost, p.sales_price, p.profit_margin, p.total_value, p.is_gluten_free
  FROM clean_products p LEFT JOIN product_aliases a ON p.product_name = a.alias)"""

_FACT = """
fact AS (
  SELECT o.order_id, o.customer_id, o.product_id, o.order_date, o.quantity, o.order_rating,
         o.quantity * p.sales_price AS total_amount, o.order_year, o.order_month, o.order_quarter,
         o.order_day_of_week
  FROM clean_orders o
  JOIN clean_customers c ON o.customer_id = c.customer_id
  JOIN clean_products p ON o.product_id = p.product_id
  WHERE o.order_date BETWEEN {start} AND least({end}, {as_of}))""".format(
    start=_YEAR_START, end=_YEAR_END, as_of=_AS_OF)

_ALL = "WITH " + ",".join([_ORDER_TEXT, _CUSTOMERS, _PRODUCTS, _FACT]) + "\n"
_ORDERS_ONLY = "WITH " + _ORDER_TEXT + "\n"
_CUSTOMERS_ONLY = "WITH " + _CUSTOMERS + "\n"
_PRODUCTS_ONLY = "WITH " + _PRODUCTS + "\n"
_SHORT = "order_id, customer_id, product_id, quantity, order_date"
_FACT_COLS = ("order_id, customer_id, product_id, order_date, quantity, order_rating, total_amount, "
              "order_year, order_month, order_quarter, order_day_of_week")

CLEAN_STRINGS_SQL = f"SELECT DISTINCT city AS raw_value, {_clean_string('city')} AS cleaned FROM shop_customers"
STANDARDIZE_DATES_SQL = (
    f"SELECT raw_value, {_date('t')} AS parsed FROM "
    f"(SELECT DISTINCT order_date AS raw_value, {_text('order_date')} AS t FROM shop_orders)"
)
IMPUTE_CONSTANTS_SQL = f"""
SELECT customer_id, coalesce({_tok('city')}, 'Unknown') AS city,
       coalesce({_tok('customer_tier')}, 'Bronze') AS customer_tier,
       coalesce({_tok('prefered_contact_method')}, 'Email') AS preferred_contact_method
FROM shop_customers"""
IMPUTE_MEDIAN_SQL = f"""
WITH r AS (SELECT product_id, {_dbl(_text('quantity'))} AS q, {_dbl(_text('cost'))} AS c,
                  {_dbl(_text('sales_price'))} AS p FROM shop_products),
m AS (SELECT median(q) AS mq, median(c) AS mc, median(p) AS mp FROM r)
SELECT product_id, coalesce(q, mq) AS quantity, coalesce(c, mc) AS cost, coalesce(p, mp) AS sales_price
FROM r, m"""
REPAIR_RATINGS_SQL = _ORDERS_ONLY + "SELECT raw_order_id AS order_id, raw_rating, repaired AS order_rating FROM o_rated"
CLEAN_PRODUCT_NAMES_SQL = (
    f"SELECT DISTINCT product_name AS raw_value, "
    f"coalesce(nullif({_text('product_name')}, ''), 'Unknown Product') AS product_name FROM shop_products"
)
CANONICALIZE_NAMES_SQL = _PRODUCTS_ONLY + """
SELECT n.product_name, coalesce(a.canonical_name, n.product_name) AS canonical_name
FROM (SELECT DISTINCT product_name FROM p_read) n LEFT JOIN product_aliases a ON n.product_name = a.alias"""
NORMALIZE_PRODUCT_KEY_SQL = f"SELECT DISTINCT product_id AS raw_value, {_text('product_id')} AS product_key FROM shop_orders"
CLEAN_CUSTOMERS_SQL = _CUSTOMERS_ONLY + "SELECT * FROM clean_customers"
CLEAN_ORDERS_SQL = _ORDERS_ONLY + "SELECT * FROM clean_orders"
CLEAN_PRODUCTS_SQL = _PRODUCTS_ONLY + "SELECT * FROM clean_products"
CAST_TYPES_SQL = (
    f"SELECT order_id AS raw_order_id, {_long(_text('order_id'))} AS order_id, "
    f"{_long(_text('customer_id'))} AS customer_id, {_int(_text('quantity'))} AS quantity FROM shop_orders"
)
SIGNUP_DATE_PARTS_SQL = f"""
SELECT raw_value, d AS signup_date, year(d) AS signup_year, month(d) AS signup_month, quarter(d) AS signup_quarter
FROM (SELECT raw_value, {_date('t')} AS d FROM
      (SELECT DISTINCT signup_date AS raw_value, {_text('signup_date')} AS t FROM shop_customers))"""
ORDER_DATE_PARTS_SQL = f"""
SELECT raw_value, d AS order_date, year(d) AS order_year, month(d) AS order_month, quarter(d) AS order_quarter,
       dayname(d) AS order_day_of_week
FROM (SELECT raw_value, {_date('t')} AS d FROM
      (SELECT DISTINCT order_date AS raw_value, {_text('order_date')} AS t FROM shop_orders))"""
PROFIT_MARGIN_SQL = _PRODUCTS_ONLY + "SELECT product_id, cost, sales_price, profit_margin FROM clean_products"
STOCK_VALUE_SQL = _PRODUCTS_ONLY + "SELECT product_id, quantity, sales_price, total_value FROM clean_products"
FLAG_ENCODE_SQL = f"""
SELECT raw_value, g AS gluten_free, CASE WHEN g = 'Y' THEN 1 ELSE 0 END AS is_gluten_free
FROM (SELECT DISTINCT gluten_free AS raw_value, coalesce({_clean_string('gluten_free')}, 'N') AS g FROM shop_products)"""
VALIDATE_IDS_SQL = f"""
SELECT raw_id, id_value FROM (SELECT customer_id AS raw_id, {_dec(_text('customer_id'))} AS id_value FROM shop_customers)
WHERE id_value > 0"""
REQUIRE_COLUMNS_SQL = "SELECT * FROM shop_orders"
INVALID_RATINGS_SQL = _ORDERS_ONLY + """
SELECT raw_order_id, raw_rating, r AS rating FROM o_typed WHERE r IS NULL OR r < 1 OR r > 5"""
DROP_INCOMPLETE_SQL = _ORDERS_ONLY + """
SELECT raw_order_id, ingested_at, order_date IS NULL AS missing_date, order_id IS NULL AS missing_order_id,
       customer_id IS NULL AS missing_customer_id, quantity IS NULL AS missing_quantity
FROM o_all WHERE incomplete"""
APPROX_MEDIAN_IMPUTE_SQL = None  # a value within a rank band has no single expected row set

BUILD_FACT_SQL = _ALL + f"SELECT {_FACT_COLS} FROM fact"
DIM_DATE_SQL = f"""
SELECT d AS date_id, year(d) AS year, quarter(d) AS quarter, month(d) AS month, monthname(d) AS month_name,
       day(d) AS day, dayname(d) AS day_name, isodow(d) AS day_of_week, isodow(d) >= 6 AS is_weekend
FROM (SELECT CAST(range AS DATE) AS d FROM range(DATE '{_WINDOW.calendar_start}',
      DATE '{_WINDOW.calendar_end}' + INTERVAL 1 DAY, INTERVAL 1 DAY))"""
FILTER_YEAR_SQL = _ORDERS_ONLY + f"SELECT {_SHORT} FROM clean_orders WHERE order_date BETWEEN {_YEAR_START} AND {_YEAR_END}"
FILTER_FUTURE_SQL = _ORDERS_ONLY + f"SELECT {_SHORT} FROM clean_orders WHERE order_date <= {_AS_OF}"
FILTER_PERIOD_SQL = _ORDERS_ONLY + f"SELECT {_SHORT} FROM clean_orders WHERE order_date BETWEEN {_PERIOD_START} AND {_AS_OF}"
JOIN_KNOWN_CUSTOMERS_SQL = _ALL + """
SELECT o.order_id, o.customer_id, o.product_id, o.quantity, o.order_date
FROM clean_orders o JOIN clean_customers c ON o.customer_id = c.customer_id"""
JOIN_PRODUCT_PRICE_SQL = _ALL + """
SELECT o.order_id, o.product_id, o.quantity, o.order_date, p.sales_price
FROM clean_orders o JOIN clean_products p ON o.product_id = p.product_id"""
ORDER_AMOUNT_SQL = _ALL + """
SELECT o.order_id, o.product_id, o.quantity, p.sales_price, o.quantity * p.sales_price AS total_amount
FROM clean_orders o JOIN clean_products p ON o.product_id = p.product_id"""
JOIN_FACT_PRODUCT_SQL = _ALL + """
SELECT f.order_id, f.product_id, f.order_date, f.total_amount, d.product_name
FROM fact f JOIN dim_product d ON f.product_id = d.product_id"""
JOIN_FACT_CUSTOMER_SQL = _ALL + """
SELECT f.order_id, f.customer_id, f.total_amount, c.customer_tier
FROM fact f JOIN clean_customers c ON f.customer_id = c.customer_id"""
BUILD_DIMENSIONS_SQL = _PRODUCTS_ONLY + "SELECT * FROM dim_product"
CUSTOMER_UPSERT_SQL = _CUSTOMERS_ONLY + """
SELECT customer_id, city, signup_date, customer_tier, preferred_contact_method, ingested_at FROM (
  SELECT DISTINCT customer_id, city, signup_date, customer_tier, preferred_contact_method, ingested_at,
    row_number() OVER (PARTITION BY customer_id ORDER BY ingested_at DESC, city DESC NULLS LAST,
      customer_tier DESC NULLS LAST, preferred_contact_method DESC NULLS LAST, signup_date DESC NULLS LAST) AS rn
  FROM (SELECT DISTINCT customer_id, city, signup_date, customer_tier, preferred_contact_method, ingested_at
        FROM clean_customers)) WHERE rn = 1"""
INCREMENTAL_FACT_MERGE_SQL = _ALL + f""",
latest AS (
  SELECT DISTINCT order_id, customer_id, product_id, quantity, order_date, order_rating, order_year, order_month,
         order_quarter, order_day_of_week, ingested_at, source_file
  FROM clean_orders
  QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY order_id))
SELECT l.order_id, l.customer_id, l.product_id, l.order_date, l.quantity, l.quantity * p.sales_price AS total_amount,
       l.ingested_at
FROM latest l
JOIN (SELECT DISTINCT customer_id FROM clean_customers) c ON l.customer_id = c.customer_id
JOIN clean_products p ON l.product_id = p.product_id
WHERE l.order_date BETWEEN {_YEAR_START} AND least({_YEAR_END}, {_AS_OF})"""

_PERIOD_FACT = f"(SELECT * FROM fact WHERE order_date BETWEEN {_PERIOD_START} AND {_AS_OF})"
KPI_SUMMARY_SQL = _ALL + f"""
SELECT count(DISTINCT customer_id) AS total_customers, count(DISTINCT order_id) AS total_orders,
       coalesce(sum(total_amount), 0) AS total_revenue, coalesce(avg(total_amount), 0) AS avg_order_value,
       coalesce(avg(order_rating), 0) AS avg_rating
FROM {_PERIOD_FACT}"""
MONTHLY_TREND_SQL = _ALL + f"""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, count(DISTINCT order_id) AS orders,
       sum(total_amount) AS revenue
FROM {_PERIOD_FACT} GROUP BY 1 ORDER BY 1"""
TOP_PRODUCTS_SQL = _ALL + f"""
SELECT d.product_name, sum(f.total_amount) AS revenue, sum(f.quantity) AS quantity
FROM {_PERIOD_FACT} f JOIN dim_product d ON f.product_id = d.product_id
GROUP BY 1 ORDER BY revenue DESC, product_name LIMIT 10"""
TIER_ANALYSIS_SQL = _ALL + f"""
SELECT c.customer_tier, count(DISTINCT f.customer_id) AS customers, sum(f.total_amount) AS revenue,
       avg(f.total_amount) AS avg_order
FROM {_PERIOD_FACT} f JOIN clean_customers c ON f.customer_id = c.customer_id GROUP BY 1"""
RECENT_MONTHS_SQL = _ALL + f"""
SELECT strftime(date_trunc('month', order_date), '%Y-%m') AS month, count(DISTINCT order_id) AS total_orders,
       CAST(round({_dsum('total_amount')}, 2) AS DOUBLE) AS total_revenue, sum(quantity) AS total_items_sold,
       {_round2_exact(_dsum('total_amount'), 'count(*)')} AS avg_order_value
FROM fact GROUP BY 1 ORDER BY 1 DESC LIMIT 6"""
TIER_REPORT_SQL = _ALL + f"""
SELECT c.customer_tier, count(DISTINCT f.customer_id) AS customer_count, count(DISTINCT f.order_id) AS total_orders,
       CAST(round({_dsum('f.total_amount')}, 2) AS DOUBLE) AS total_revenue,
       {_round2_exact(_dsum('f.total_amount'), 'count(*)')} AS avg_order_value,
       {_round2_exact(_dsum('f.total_amount'), 'count(DISTINCT f.customer_id)')} AS revenue_per_customer
FROM fact f JOIN clean_customers c ON f.customer_id = c.customer_id
GROUP BY 1 ORDER BY total_revenue DESC, customer_tier"""
REPORT_SUMMARY_SQL = _ALL + f"""
SELECT count(DISTINCT customer_id) AS total_customers, count(DISTINCT order_id) AS total_orders,
       CAST(round({_dsum('total_amount')}, 2) AS DOUBLE) AS total_revenue,
       {_round2_exact(_dsum('order_rating'), 'count(order_rating)')} AS avg_rating,
       count(DISTINCT product_id) AS unique_products
FROM fact"""
CATALOG_SUMMARY_SQL = _PRODUCTS_ONLY + f"""
SELECT product_name, count(*) AS product_count, sum(quantity) AS total_quantity,
       {_round2_exact(_dsum('sales_price'), 'count(sales_price)')} AS avg_price
FROM dim_product GROUP BY 1 ORDER BY 1"""
WEEKDAY_SALES_SQL = _ALL + f"""
SELECT isodow(order_date) AS day_of_week, dayname(order_date) AS day_name, isodow(order_date) >= 6 AS is_weekend,
       count(DISTINCT order_id) AS orders, sum(total_amount) AS revenue
FROM fact WHERE order_date BETWEEN DATE '{_WINDOW.calendar_start}' AND DATE '{_WINDOW.calendar_end}'
GROUP BY 1, 2, 3 ORDER BY 1"""
APPROX_KPI_SUMMARY_SQL = None  # approximate counts; checked against kpi_summary within a tolerance

_ORDER_COLUMNS = ["order_id", "customer_id", "product_id", "quantity", "order_date", "order_rating", "ingested_at",
                  "source_file"]
MISSING_PROFILE_SQL = f"""
WITH t AS (SELECT {", ".join(f"{_tok(c)} AS {c}" if c not in ("ingested_at",) else c for c in _ORDER_COLUMNS)}
           FROM shop_orders),
n AS (SELECT count(*) AS total, {", ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in _ORDER_COLUMNS)} FROM t),
u AS (UNPIVOT n ON {", ".join(_ORDER_COLUMNS)} INTO NAME column_name VALUE missing)
SELECT column_name, missing AS Missing_Count, missing / total * 100 AS Missing_Percentage
FROM u WHERE missing > 0 ORDER BY Missing_Percentage DESC, column_name"""
DATE_PARSE_COVERAGE_SQL = _ORDERS_ONLY + "SELECT valid_dates, total_rows FROM o_stats"
RATING_AUDIT_SQL = _ORDERS_ONLY + """
SELECT count(*) FILTER (WHERE r IS NULL OR r < 1 OR r > 5) AS invalid_count,
       count(*) FILTER (WHERE r IS NULL OR r < 1 OR r > 5)
         - count(*) FILTER (WHERE repaired IS NULL OR repaired < 1 OR repaired > 5) AS fixed_count,
       min(repaired) AS min_rating, max(repaired) AS max_rating
FROM o_rated"""
NAME_AUDIT_SQL = _PRODUCTS_ONLY + """,
cleaned AS (SELECT DISTINCT product_name FROM p_read),
canonical AS (SELECT DISTINCT coalesce(a.canonical_name, c.product_name) AS product_name
              FROM cleaned c LEFT JOIN product_aliases a ON c.product_name = a.alias)
SELECT 'cleaned' AS stage, product_name, (SELECT count(*) FROM cleaned) AS distinct_names FROM cleaned
UNION ALL
SELECT 'canonical', product_name, (SELECT count(*) FROM canonical) FROM canonical"""
ROW_FUNNEL_SQL = _ALL + f"""
SELECT 'raw_customers' AS stage, (SELECT count(*) FROM shop_customers) AS row_count
UNION ALL SELECT 'raw_orders', (SELECT count(*) FROM shop_orders)
UNION ALL SELECT 'raw_products', (SELECT count(*) FROM shop_products)
UNION ALL SELECT 'clean_customers', (SELECT count(*) FROM clean_customers)
UNION ALL SELECT 'clean_orders', (SELECT count(*) FROM clean_orders)
UNION ALL SELECT 'clean_products', (SELECT count(*) FROM clean_products)
UNION ALL SELECT 'orders_in_year', (SELECT count(*) FROM clean_orders WHERE order_date BETWEEN {_YEAR_START} AND {_YEAR_END})
UNION ALL SELECT 'orders_not_future', (SELECT count(*) FROM clean_orders
                                       WHERE order_date BETWEEN {_YEAR_START} AND {_YEAR_END} AND order_date <= {_AS_OF})
UNION ALL SELECT 'fact', (SELECT count(*) FROM fact)"""
FUTURE_DATE_AUDIT_SQL = _ORDERS_ONLY + f""",
fut AS (SELECT order_date FROM clean_orders WHERE order_date BETWEEN {_YEAR_START} AND {_YEAR_END} AND order_date > {_AS_OF})
SELECT order_date, (SELECT count(*) FROM fut) AS future_orders
FROM (SELECT DISTINCT order_date FROM fut ORDER BY order_date LIMIT 5)"""
LOAD_TOTALS_SQL = _ALL + "SELECT count(*) AS row_count, coalesce(sum(total_amount), 0) AS total_revenue FROM fact"
PRIMARY_KEY_CHECK_SQL = _ALL + f""",
keys AS (
  SELECT 'dim_customer' AS table_name, CAST(customer_id AS VARCHAR) AS key_value FROM clean_customers
  UNION ALL SELECT 'dim_product', product_id FROM dim_product
  UNION ALL SELECT 'fact_orders', CAST(order_id AS VARCHAR) FROM fact)
SELECT table_name, key_value, count(*) AS row_count FROM keys GROUP BY 1, 2
HAVING key_value IS NULL OR count(*) > 1"""
FOREIGN_KEY_CHECK_SQL = _ALL + f""",
dated AS (SELECT * FROM clean_orders WHERE order_date BETWEEN {_YEAR_START} AND least({_YEAR_END}, {_AS_OF}))
SELECT order_id, 'customer' AS missing_reference FROM dated d
WHERE NOT EXISTS (SELECT 1 FROM clean_customers c WHERE c.customer_id = d.customer_id)
UNION ALL
SELECT order_id, 'product' FROM dated d
WHERE NOT EXISTS (SELECT 1 FROM clean_products p WHERE p.product_id = d.product_id)"""
ORDER_QUARANTINE_SQL = _ALL + f"""
SELECT raw_order_id, ingested_at, source_file, reason FROM (
  SELECT raw_order_id, ingested_at, source_file,
    CASE WHEN incomplete THEN 'incomplete'
         WHEN order_date < {_YEAR_START} OR order_date > {_YEAR_END} THEN 'other_year'
         WHEN order_date > {_AS_OF} THEN 'future'
         WHEN NOT EXISTS (SELECT 1 FROM clean_customers c WHERE c.customer_id = o.customer_id) THEN 'unknown_customer'
         WHEN NOT EXISTS (SELECT 1 FROM clean_products p WHERE p.product_id = o.product_id) THEN 'unknown_product'
    END AS reason
  FROM o_all o) WHERE reason IS NOT NULL"""
CUSTOMER_QUARANTINE_SQL = f"""
SELECT raw_id, ingested_at, source_file, reason FROM (
  SELECT customer_id AS raw_id, ingested_at, source_file,
    CASE WHEN {_text('customer_id')} IS NULL OR {_text('customer_id')} = '' THEN 'missing'
         WHEN {_dec(_text('customer_id'))} IS NULL THEN 'not_numeric'
         WHEN {_dec(_text('customer_id'))} <= 0 THEN 'not_positive' END AS reason
  FROM shop_customers) WHERE reason IS NOT NULL"""
DUPLICATE_ORDER_AUDIT_SQL = _ORDERS_ONLY + """
SELECT order_id, count(*) AS row_count,
       count(DISTINCT (customer_id, product_id, quantity, order_date, order_rating)) AS versions,
       min(ingested_at) AS first_ingested, max(ingested_at) AS last_ingested
FROM clean_orders GROUP BY order_id HAVING count(*) > 1"""

TABLE_OVERWRITE_SQL = CLEAN_CUSTOMERS_SQL
CSV_SINK_SQL = CLEAN_PRODUCTS_SQL
FACT_LAYOUT_SQL = _ALL + """
SELECT order_year, order_month, count(*) AS row_count, sum(total_amount) AS amount_sum FROM fact GROUP BY 1, 2"""
EXTRACT_BUNDLE_SQL = """
SELECT 'customers' AS table_name, count(*) AS row_count, 7 AS column_count FROM shop_customers
UNION ALL SELECT 'orders', count(*), 8 FROM shop_orders
UNION ALL SELECT 'products', count(*), 6 FROM shop_products"""
CLEAN_ALL_SQL = _ALL + """
SELECT 'customers' AS table_name, (SELECT count(*) FROM clean_customers) AS row_count
UNION ALL SELECT 'products', (SELECT count(*) FROM clean_products)
UNION ALL SELECT 'orders', (SELECT count(*) FROM clean_orders)"""
_STAR_TOTALS = f"""
SELECT 'dim_date' AS table_name, {_CALENDAR_DAYS} AS row_count,
       CAST(NULL AS DOUBLE) AS amount_sum
UNION ALL SELECT 'dim_customer', (SELECT count(*) FROM clean_customers), NULL
UNION ALL SELECT 'dim_product', (SELECT count(*) FROM dim_product), NULL
UNION ALL SELECT 'fact_orders', (SELECT count(*) FROM fact), (SELECT sum(total_amount) FROM fact)"""
LOAD_STAR_SQL = _ALL + _STAR_TOTALS
PROCESSED_RELOAD_SQL = LOAD_STAR_SQL
STAR_RELEASE_SQL = _ALL + f""",
releases AS (SELECT unnest([DATE '2026-07-31', DATE '2026-08-31', {_AS_OF}]) AS release),
customers AS (SELECT r.release, c.customer_id FROM releases r JOIN clean_customers c
              ON CAST(timezone('UTC', c.ingested_at) AS DATE) <= r.release),
sold AS (SELECT r.release, o.quantity * p.sales_price AS amount
         FROM releases r JOIN clean_orders o ON CAST(timezone('UTC', o.ingested_at) AS DATE) <= r.release
         JOIN customers c ON c.release = r.release AND c.customer_id = o.customer_id
         JOIN clean_products p ON p.product_id = o.product_id
         WHERE o.order_date BETWEEN {_YEAR_START} AND r.release),
totals AS (
  SELECT release, 'dim_date' AS table_name, {_CALENDAR_DAYS} AS row_count, CAST(NULL AS DOUBLE) AS amount_sum FROM releases
  UNION ALL SELECT release, 'dim_customer', (SELECT count(*) FROM customers c WHERE c.release = r.release), NULL FROM releases r
  UNION ALL SELECT release, 'dim_product', (SELECT count(*) FROM dim_product), NULL FROM releases
  UNION ALL SELECT r.release, 'fact_orders', count(s.release), sum(s.amount) FROM releases r LEFT JOIN sold s USING (release) GROUP BY 1)
SELECT *, release = {_AS_OF} AS is_current FROM totals"""
FULL_ETL_RUN_SQL = _ALL + """
SELECT 'processed_customers' AS table_name, (SELECT count(*) FROM clean_customers) AS row_count,
       CAST(NULL AS DOUBLE) AS amount_sum
UNION ALL SELECT 'processed_orders', (SELECT count(*) FROM clean_orders), NULL
UNION ALL SELECT 'processed_products', (SELECT count(*) FROM clean_products), NULL
UNION ALL""" + _STAR_TOTALS
STREAM_CLEAN_ORDERS_SQL = CLEAN_ORDERS_SQL
STREAM_ORDER_LANDING_SQL = "SELECT * FROM shop_orders"
STREAM_MONTHLY_REVENUE_SQL = _ALL + f"""
SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS month, count(DISTINCT o.order_id) AS orders,
       sum(o.quantity * p.sales_price) AS revenue
FROM clean_orders o JOIN clean_customers c ON o.customer_id = c.customer_id
JOIN clean_products p ON o.product_id = p.product_id
WHERE o.order_date <= {_AS_OF} GROUP BY 1 ORDER BY 1"""

ORDER_LANDING_DELAY_SQL = _ORDERS_ONLY + """
SELECT CAST(date_trunc('month', landed) AS DATE) AS landing_month, count(*) AS rows,
       count(*) FILTER (WHERE delay > 7) AS late_rows, count(*) FILTER (WHERE delay < 0) AS preorder_rows,
       CAST(median(delay) AS DOUBLE) AS median_delay_days, max(delay) AS max_delay_days
FROM (SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS landed,
             datediff('day', order_date, CAST(timezone('UTC', ingested_at) AS DATE)) AS delay
      FROM clean_orders)
GROUP BY 1"""
PRODUCT_PRICE_CONFLICTS_SQL = _PRODUCTS_ONLY + """
SELECT product_id, sum(n) AS catalogue_rows, count(*) AS distinct_prices, min(sales_price) AS min_price,
       max(sales_price) AS max_price
FROM (SELECT product_id, sales_price, count(*) AS n FROM clean_products WHERE product_id IS NOT NULL GROUP BY 1, 2)
GROUP BY product_id HAVING count(*) > 1"""

# Sales of all years up to the as-of date: each order by its latest landing.
_SALES = _ALL + f""",
versions AS (SELECT DISTINCT * FROM clean_orders),
latest AS (SELECT * FROM versions QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY order_id)),
customers AS ({CUSTOMER_UPSERT_SQL.removeprefix(_CUSTOMERS_ONLY)}),
sales AS (SELECT l.*, l.quantity * p.sales_price AS total_amount, p.product_name
          FROM latest l JOIN customers c USING (customer_id) JOIN dim_product p ON l.product_id = p.product_id
          WHERE l.order_date <= {_AS_OF})"""
CUSTOMER_PROFILES_SQL = _SALES + """,
favourite AS (SELECT customer_id, product_name FROM sales GROUP BY customer_id, product_name
              QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY sum(quantity) DESC, product_name) = 1)
SELECT c.customer_id, c.city, c.customer_tier, min(s.order_date) AS first_order, max(s.order_date) AS last_order,
       count(DISTINCT s.order_id) AS orders, coalesce(sum(s.total_amount), 0) AS revenue,
       any_value(f.product_name) AS favourite_product
FROM customers c LEFT JOIN sales s USING (customer_id) LEFT JOIN favourite f USING (customer_id)
GROUP BY c.customer_id, c.city, c.customer_tier"""
CUSTOMER_RETENTION_SQL = _SALES + f""",
cohort AS (SELECT customer_id, date_trunc('month', min(order_date)) AS first_month FROM sales GROUP BY 1),
sizes AS (SELECT first_month, count(*) AS n FROM cohort GROUP BY 1),
grid AS (SELECT first_month, n, unnest(range(datediff('month', first_month, {_AS_OF}) + 1)) AS since FROM sizes)
SELECT CAST(g.first_month AS DATE) AS cohort_month, g.since AS months_since, g.n AS cohort_size,
       count(DISTINCT s.customer_id) AS active_customers, count(DISTINCT s.customer_id) / g.n AS retention
FROM grid g LEFT JOIN (SELECT customer_id, first_month, order_date FROM sales JOIN cohort USING (customer_id)) s
  ON s.first_month = g.first_month AND datediff('month', s.first_month, s.order_date) = g.since
GROUP BY g.first_month, g.since, g.n"""
PERIOD_SUMMARY_SQL = _SALES + """,
months AS (SELECT DISTINCT CAST(date_trunc('month', order_date) AS DATE) AS m FROM sales)
SELECT a.m AS first_month, b.m AS last_month, count(DISTINCT customer_id) AS total_customers, count(DISTINCT order_id) AS total_orders,
       sum(total_amount) AS total_revenue, avg(total_amount) AS avg_order_value, avg(order_rating) AS avg_rating
FROM months a JOIN months b ON a.m <= b.m JOIN sales s ON s.order_date >= a.m AND s.order_date < b.m + INTERVAL 1 MONTH
GROUP BY 1, 2"""
PRODUCT_PAIRS_SQL = _SALES + """,
bought AS (SELECT DISTINCT customer_id, product_name FROM sales),
buyers AS (SELECT product_name, count(*) AS n FROM bought GROUP BY 1)
SELECT a.product_name AS product_a, b.product_name AS product_b, any_value(x.n) AS buyers_a, any_value(y.n) AS buyers_b,
       count(*) AS buyers_both, count(*) * (SELECT count(DISTINCT customer_id) FROM sales) / (any_value(x.n) * any_value(y.n)) AS lift
FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_name < b.product_name
JOIN buyers x ON x.product_name = a.product_name JOIN buyers y ON y.product_name = b.product_name
GROUP BY 1, 2"""
REPORT_HISTORY_SQL = _ALL + f""",
days AS (SELECT CAST(unnest(generate_series({_YEAR_START}, {_AS_OF}, INTERVAL 1 DAY)) AS DATE) AS report_date),
landed AS (SELECT DISTINCT *, CAST(timezone('UTC', ingested_at) AS DATE) AS day FROM clean_orders),
known AS (SELECT customer_id, min(CAST(timezone('UTC', ingested_at) AS DATE)) AS day FROM clean_customers GROUP BY 1),
latest AS (SELECT d.report_date, l.* FROM days d JOIN landed l ON l.day <= d.report_date
           QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY d.report_date, order_id)),
sold AS (SELECT l.*, l.quantity * p.sales_price AS amount FROM latest l
         JOIN known k ON k.customer_id = l.customer_id AND k.day <= l.report_date JOIN clean_products p ON p.product_id = l.product_id
         WHERE l.order_date BETWEEN {_YEAR_START} AND l.report_date)
SELECT d.report_date, count(DISTINCT customer_id) AS total_customers, count(DISTINCT order_id) AS total_orders,
       sum(amount) AS total_revenue, avg(order_rating) AS avg_rating, count(DISTINCT product_id) AS unique_products
FROM days d LEFT JOIN sold s USING (report_date) GROUP BY 1"""
DASHBOARD_CUBE_SQL = _SALES + """
SELECT s.order_year, c.customer_tier, c.city, count(DISTINCT s.customer_id) AS total_customers,
       count(DISTINCT s.order_id) AS total_orders, sum(s.total_amount) AS total_revenue,
       avg(s.total_amount) AS avg_order_value, avg(s.order_rating) AS avg_rating
FROM sales s JOIN customers c USING (customer_id) GROUP BY CUBE (1, 2, 3) HAVING count(*) > 0"""
_TIER_HISTORY = """
steps AS (SELECT customer_id, ingested_at, customer_tier FROM clean_customers
          QUALIFY row_number() OVER (PARTITION BY customer_id, ingested_at ORDER BY city DESC NULLS LAST,
            customer_tier DESC NULLS LAST, preferred_contact_method DESC NULLS LAST, signup_date DESC NULLS LAST) = 1),
changes AS (SELECT * FROM steps
            QUALIFY customer_tier IS DISTINCT FROM lag(customer_tier) OVER (PARTITION BY customer_id ORDER BY ingested_at)),
history AS (SELECT customer_id, customer_tier, ingested_at AS valid_from,
                   lead(ingested_at) OVER (PARTITION BY customer_id ORDER BY ingested_at) AS valid_to FROM changes)"""
CUSTOMER_TIER_HISTORY_SQL = _CUSTOMERS_ONLY.rstrip() + "," + _TIER_HISTORY + "\nSELECT * FROM history"
SALES_BY_TIER_AT_ORDER_SQL = _SALES + "," + _TIER_HISTORY + """,
begun AS (SELECT customer_id, customer_tier, valid_from, CAST(timezone('UTC', valid_from) AS DATE) AS day FROM history),
tiered AS (
  SELECT s.*, coalesce(
    (SELECT max_by(b.customer_tier, b.valid_from) FROM begun b WHERE b.customer_id = s.customer_id AND b.day <= s.order_date),
    (SELECT min_by(b.customer_tier, b.valid_from) FROM begun b WHERE b.customer_id = s.customer_id)) AS tier
  FROM sales s)
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, tier AS customer_tier,
       count(DISTINCT customer_id) AS customers, count(DISTINCT order_id) AS orders, sum(total_amount) AS revenue
FROM tiered GROUP BY 1, 2"""
DEMAND_PLAN_SQL = _SALES + f""",
named AS (SELECT l.order_date, l.quantity, d.product_name
          FROM latest l JOIN (SELECT DISTINCT product_id, product_name FROM dim_product) d USING (product_id)
          WHERE l.order_date BETWEEN {_AS_OF} - 55 AND {_AS_OF}),
plan AS (SELECT {_AS_OF} + CAST(unnest(range(1, 8)) AS INTEGER) AS plan_date)
SELECT plan_date, product_name,
       coalesce(sum(quantity) FILTER (WHERE dayofweek(order_date) = dayofweek(plan_date)), 0) / 8 AS expected_units
FROM named, plan GROUP BY 1, 2"""
REVENUE_RESTATEMENT_SQL = _SALES + f""",
months AS (SELECT CAST(range AS DATE) AS month, CAST(range + INTERVAL 1 MONTH AS DATE) AS next
           FROM range({_YEAR_START}, {_AS_OF}, INTERVAL 1 MONTH) WHERE range + INTERVAL 1 MONTH <= {_AS_OF}),
landed AS (SELECT *, CAST(timezone('UTC', ingested_at) AS DATE) AS day FROM versions),
states AS (
  SELECT 'first' AS state, m.month, l.* FROM months m JOIN landed l ON l.day < m.next
  UNION ALL SELECT 'current', m.month, l.* FROM months m JOIN landed l ON l.day <= {_AS_OF}),
newest AS (SELECT * FROM states QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY state, month, order_id)),
sold AS (SELECT n.state, n.month, n.order_id, sum(n.quantity * p.sales_price) AS amount
         FROM newest n JOIN customers USING (customer_id) JOIN clean_products p ON n.product_id = p.product_id
         WHERE date_trunc('month', n.order_date) = n.month GROUP BY ALL),
pairs AS (SELECT coalesce(f.month, c.month) AS month, f.order_id AS f, c.order_id AS c, f.amount AS fa, c.amount AS ca
          FROM (FROM sold WHERE state = 'first') f FULL JOIN (FROM sold WHERE state = 'current') c
            ON f.month = c.month AND f.order_id = c.order_id)
SELECT month, count(f) AS first_orders, count(c) AS current_orders, count(*) FILTER (WHERE f IS NULL) AS added_orders,
       count(*) FILTER (WHERE c IS NULL) AS removed_orders, coalesce(sum(fa), 0) AS first_revenue,
       coalesce(sum(ca), 0) AS current_revenue
FROM pairs GROUP BY 1"""

DAILY_INCREMENT_SQL = _ALL + f""",
states AS (SELECT unnest([0, 1]) AS state, timezone('UTC', CAST({_AS_OF} + unnest([0, 1]) AS TIMESTAMP)) AS until),
records AS (SELECT DISTINCT s.state, c.* FROM states s JOIN clean_customers c ON c.ingested_at < s.until),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY state, customer_id, ingested_at ORDER BY city DESC NULLS LAST,
    customer_tier DESC NULLS LAST, preferred_contact_method DESC NULLS LAST, signup_date DESC NULLS LAST) AS place FROM records),
steps AS (SELECT * FROM ranked WHERE place = 1),
customers AS (SELECT * FROM steps QUALIFY row_number() OVER (PARTITION BY state, customer_id ORDER BY ingested_at DESC) = 1),
changes AS (SELECT * FROM steps QUALIFY customer_tier IS DISTINCT FROM
              lag(customer_tier) OVER (PARTITION BY state, customer_id ORDER BY ingested_at)),
history AS (SELECT *, lead(ingested_at) OVER (PARTITION BY state, customer_id ORDER BY ingested_at) AS valid_to FROM changes),
versions AS (SELECT DISTINCT s.state, o.* FROM states s JOIN clean_orders o ON o.ingested_at < s.until),
latest AS (SELECT * FROM versions QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY state, order_id)),
stored AS (
  SELECT 'customer_upsert' AS table_name, state,
         CAST((customer_id, city, signup_date, customer_tier, preferred_contact_method, ingested_at) AS VARCHAR) AS content FROM customers
  UNION ALL SELECT 'customer_tier_history', state, CAST((customer_id, customer_tier, ingested_at, valid_to) AS VARCHAR) FROM history
  UNION ALL SELECT 'incremental_fact_merge', l.state,
         CAST((l.order_id, l.customer_id, l.product_id, l.order_date, l.quantity, l.quantity * p.sales_price, l.ingested_at) AS VARCHAR)
  FROM latest l JOIN customers c ON l.customer_id = c.customer_id AND l.state = c.state
  JOIN clean_products p ON l.product_id = p.product_id
  WHERE l.order_date BETWEEN {_YEAR_START} AND least({_YEAR_END}, {_AS_OF})),
counted AS (SELECT table_name, content, count(*) FILTER (WHERE state = 0) AS b, count(*) FILTER (WHERE state = 1) AS a
            FROM stored GROUP BY 1, 2)
SELECT table_name, sum(b) AS rows_before, sum(greatest(a - b, 0)) AS rows_added, sum(greatest(b - a, 0)) AS rows_removed,
       sum(a) AS rows_after
FROM counted GROUP BY 1"""

MART_INCREMENT_SQL = DAILY_INCREMENT_SQL.split("stored AS (")[0] + f"""
sold AS (SELECT l.state, l.order_id, l.customer_id, l.quantity * p.sales_price AS amount,
                map {{'kpi_summary': 'all', 'monthly_trend': strftime(l.order_date, '%Y-%m'),
                      'tier_analysis': c.customer_tier, 'top_products': p.product_name}} AS items
         FROM latest l JOIN customers c ON l.customer_id = c.customer_id AND l.state = c.state
         JOIN dim_product p ON l.product_id = p.product_id
         WHERE l.order_date BETWEEN {_YEAR_START} AND least({_YEAR_END}, {_AS_OF})),
each AS (SELECT state, order_id, customer_id, amount, unnest(map_entries(items)) AS e FROM sold)
SELECT e.key AS mart_name, e.value AS item,
       count(DISTINCT customer_id) FILTER (WHERE state = 0) AS customers_before, count(DISTINCT customer_id) FILTER (WHERE state = 1) AS customers_after,
       count(DISTINCT order_id) FILTER (WHERE state = 0) AS orders_before, count(DISTINCT order_id) FILTER (WHERE state = 1) AS orders_after,
       coalesce(sum(amount) FILTER (WHERE state = 0), 0) AS revenue_before, coalesce(sum(amount) FILTER (WHERE state = 1), 0) AS revenue_after
FROM each GROUP BY 1, 2"""


def statements() -> dict[str, str]:
    """Job name -> DuckDB statement, for every job with a fixed expected result."""
    out = {}
    for name, value in globals().items():
        if name.endswith("_SQL") and isinstance(value, str):
            out[name[: -len("_SQL")].lower()] = value
    return out
