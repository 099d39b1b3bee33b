"""Reference SQL (DuckDB dialect) for the warehouse jobs, written independently of the Spark plans.

Each constant is a complete query over views named after the source
extracts (``product``, ``sales_order_header``, ...).  Tests run them in
DuckDB over the same Parquet files and compare the rows with the Spark jobs.
Money stays in exact decimals; ratios that need truncation or half-up
rounding are computed on scaled integers.  Parameters are the standard
load: calendar 2019-01-01 to 2024-12-31, load time 2025-01-01.
"""

_SOURCES = """
h AS (SELECT DISTINCT ON (sales_order_id) * FROM sales_order_header),
d AS (SELECT DISTINCT ON (sales_order_detail_id) * FROM sales_order_detail),
p AS (SELECT DISTINCT ON (product_id) * FROM product),
rv AS (SELECT DISTINCT ON (product_review_id) * FROM product_review),
sp AS (SELECT DISTINCT ON (business_entity_id) * FROM sales_person),
pe AS (SELECT DISTINCT ON (business_entity_id) * FROM person)"""

_RATING_FILES = """
csv_files AS (SELECT file_name, any_value(content) AS content FROM rating_csv_files GROUP BY file_name),
csv_split AS (
  SELECT file_name, string_split(CASE WHEN right(content, 1) = chr(10)
                                      THEN left(content, length(content) - 1) ELSE content END, chr(10)) AS l
  FROM csv_files),
csv_lines AS (
  SELECT file_name, UNNEST(range(1, len(l) + 1)) AS line_number, UNNEST(l) AS line FROM csv_split),
csv_data AS (
  SELECT file_name, CAST(line_number AS INTEGER) AS line_number, line,
         trim(string_split(line, ';')[1]) AS f1, trim(string_split(line, ';')[2]) AS f2,
         len(string_split(line, ';')) AS nf
  FROM csv_lines WHERE line_number >= 3),
csv_checked AS (
  SELECT *, coalesce(nf = 2
           AND regexp_full_match(f1, '[+-]?[0-9]+') AND try_cast(f1 AS BIGINT) IS NOT NULL
           AND regexp_full_match(f2, '[+-]?[0-9]+([.][0-9]+)?')
           AND abs(try_cast(f2 AS DECIMAL(38,18))) < 10
           AND try_cast(f2 AS DECIMAL(38,18)) * 10 = floor(try_cast(f2 AS DECIMAL(38,18)) * 10), false) AS ok
  FROM csv_data),
csv_verdict AS (
  SELECT f.file_name, coalesce(bool_and(c.ok), true) AS accepted, count(c.line_number) AS data_lines
  FROM csv_files f LEFT JOIN csv_checked c USING (file_name) GROUP BY f.file_name),
csv_ratings AS (
  SELECT c.file_name, c.line_number, CAST(c.f1 AS BIGINT) AS product_id, CAST(c.f2 AS DECIMAL(2,1)) AS rating
  FROM csv_checked c JOIN csv_verdict v USING (file_name) WHERE v.accepted),
json_files AS (SELECT file_name, any_value(content) AS content FROM rating_json_files GROUP BY file_name),
json_arrays AS (SELECT file_name, CAST(json_extract(content, '$[*]') AS JSON[]) AS a FROM json_files),
json_elems AS (
  SELECT file_name, CAST(UNNEST(range(1, len(a) + 1)) AS INTEGER) AS position, UNNEST(a) AS e FROM json_arrays),
json_leaves AS (
  SELECT file_name, position, trim(json_extract_string(e, '$.ProductID')) AS f1,
         trim(json_extract_string(e, '$.Evaluation.Score')) AS f2
  FROM json_elems),
json_checked AS (
  SELECT *, coalesce(regexp_full_match(f1, '[+-]?[0-9]+') AND try_cast(f1 AS BIGINT) IS NOT NULL
           AND regexp_full_match(f2, '[+-]?[0-9]+([.][0-9]+)?')
           AND abs(try_cast(f2 AS DECIMAL(38,18))) < 10
           AND try_cast(f2 AS DECIMAL(38,18)) * 10 = floor(try_cast(f2 AS DECIMAL(38,18)) * 10), false) AS ok
  FROM json_leaves),
json_verdict AS (
  SELECT f.file_name, coalesce(bool_and(c.ok), true) AS accepted, count(c.position) AS elements
  FROM json_files f LEFT JOIN json_checked c USING (file_name) GROUP BY f.file_name),
json_ratings AS (
  SELECT c.file_name, c.position, CAST(c.f1 AS BIGINT) AS product_id, CAST(c.f2 AS DECIMAL(2,1)) AS rating
  FROM json_checked c JOIN json_verdict v USING (file_name) WHERE v.accepted),
staged AS (
  SELECT product_id, rating, 'review' AS source FROM rv
  UNION ALL SELECT product_id, rating, 'csv' FROM csv_ratings
  UNION ALL SELECT product_id, rating, 'json' FROM json_ratings)"""

_DIM_DATE = """
dim_date AS (
  SELECT CAST(row_number() OVER (ORDER BY t.d) AS INTEGER) AS date_key, CAST(t.d AS TIMESTAMP) AS date,
         CAST(month(t.d) AS TINYINT) AS month, CAST(quarter(t.d) AS TINYINT) AS quarter,
         CAST(year(t.d) AS SMALLINT) AS year,
         CAST(CASE WHEN month(t.d) >= 6 THEN year(t.d) ELSE year(t.d) - 1 END AS SMALLINT) AS fiscal_year,
         CAST(CASE WHEN month(t.d) BETWEEN 6 AND 8 THEN 1 WHEN month(t.d) BETWEEN 9 AND 11 THEN 2
                   WHEN month(t.d) BETWEEN 3 AND 5 THEN 4 ELSE 3 END AS TINYINT) AS quarter_fiscal_year,
         CAST((year(t.d) - 2019) // 3 + 1 AS TINYINT) AS strategy_cycle
  FROM range(DATE '2019-01-01', DATE '2025-01-01', INTERVAL 1 DAY) AS t(d))"""

_DIM_PRODUCT = """
stats AS (SELECT product_id, sum(CAST(rating * 10 AS BIGINT)) AS s, count(*) AS c FROM staged GROUP BY product_id),
dp AS (
  SELECT p.name AS product_name, p.product_number,
         date_diff('day', CAST(p.sell_start_date AS DATE),
                   CAST(coalesce(p.sell_end_date, TIMESTAMP '2025-01-01 00:00:00') AS DATE)) AS days_on_the_market,
         CASE WHEN st.c IS NULL THEN NULL ELSE
           CAST(CAST(sign(st.s) * ((20 * abs(st.s) + st.c) // (2 * st.c)) AS DECIMAL(20,0)) / 100 AS DECIMAL(4,2))
         END AS average_rating,
         CAST(p.list_price - p.standard_cost AS DECIMAL(19,4)) AS profit_margin,
         CASE lower(rtrim(p.style)) WHEN 'w' THEN 'Women' WHEN 'm' THEN 'Men' WHEN 'u' THEN 'Universal'
              ELSE 'Unavailable' END AS product_style
  FROM p LEFT JOIN stats st USING (product_id)),
dim_product AS (
  SELECT CAST(row_number() OVER (ORDER BY product_number) AS INTEGER) AS product_key, product_name, product_number,
         CAST(days_on_the_market AS SMALLINT) AS days_on_the_market, average_rating, profit_margin, product_style,
         TIMESTAMP '2025-01-01 00:00:00' AS effective_date, TIMESTAMP '9999-12-31 00:00:00' AS expiration_date,
         'Current' AS current_status
  FROM dp)"""

_DIM_SALES_ASSOCIATE = """
named AS (
  SELECT h.sales_order_id, h.order_date, h.sub_total, pe.last_name, pe.first_name, sp.commission_pct,
         lower(rtrim(pe.last_name)) AS lk, lower(rtrim(pe.first_name)) AS fk
  FROM h JOIN sp ON h.sales_person_id = sp.business_entity_id JOIN pe ON pe.business_entity_id = sp.business_entity_id),
sa_years AS (
  SELECT lk, fk, commission_pct, year(order_date) AS sales_year, min(last_name) AS last_name,
         min(first_name) AS first_name, CAST(sum(sub_total) AS DECIMAL(19,4)) AS total_sales
  FROM named GROUP BY lk, fk, commission_pct, year(order_date)),
sa_lag AS (
  SELECT *, lag(total_sales) OVER (PARTITION BY lk, fk ORDER BY sales_year, commission_pct) AS prev FROM sa_years),
sa_cmp AS (
  SELECT *, total_sales - prev AS chg,
         CASE WHEN prev IS NULL OR prev = 0 THEN NULL ELSE
           sign(CAST((total_sales - prev) * 10000 AS HUGEINT)) * sign(CAST(prev * 10000 AS HUGEINT))
           * ((abs(CAST((total_sales - prev) * 10000 AS HUGEINT)) * 10000) // abs(CAST(prev * 10000 AS HUGEINT)))
         END AS q
  FROM sa_lag),
dim_sales_associate AS (
  SELECT CAST(row_number() OVER (ORDER BY lk, fk, sales_year, commission_pct) AS INTEGER) AS sales_associate_key,
         last_name, first_name, format('{:,.2f}%', CAST(commission_pct * 100 AS DOUBLE)) AS commission,
         CAST(sales_year AS SMALLINT) AS sales_year, total_sales,
         prev AS total_sales_previous_year, CAST(chg AS DECIMAL(19,4)) AS change_in_sales,
         CASE WHEN q IS NULL THEN NULL ELSE format('{:,.2f}%', CAST(q AS DOUBLE) / 100) END AS change_in_sales_percentage,
         CASE WHEN chg IS NULL THEN 'N/A' WHEN chg > 0 THEN '+' WHEN chg < 0 THEN '-' ELSE '=' END AS difference,
         TIMESTAMP '2025-01-01 00:00:00' AS effective_date, TIMESTAMP '9999-12-31 00:00:00' AS expiration_date,
         'Current' AS current_status, lk, fk, commission_pct
  FROM sa_cmp)"""

_LINES = """
line_keys AS (
  SELECT d.sales_order_detail_id, d.sales_order_id, d.order_qty, d.unit_price, d.unit_price_discount, d.line_total,
         p.standard_cost, dd.date_key, dp.product_key, a.sales_associate_key
  FROM d
  JOIN h ON h.sales_order_id = d.sales_order_id
  JOIN dim_date dd ON dd.date = h.order_date
  JOIN p ON p.product_id = d.product_id
  JOIN dim_product dp ON dp.product_number = p.product_number
  JOIN sp ON sp.business_entity_id = h.sales_person_id
  JOIN pe ON pe.business_entity_id = sp.business_entity_id
  JOIN (SELECT DISTINCT lk, fk, sales_year, sales_associate_key FROM dim_sales_associate) a
    ON a.lk = lower(rtrim(pe.last_name)) AND a.fk = lower(rtrim(pe.first_name)) AND a.sales_year = year(h.order_date)),
fact_sale AS (
  SELECT CAST(row_number() OVER (ORDER BY date_key, product_key, sales_associate_key) AS INTEGER) AS sale_id,
         CAST(sum(order_qty) AS SMALLINT) AS order_qty,
         CAST(sum(round(unit_price * unit_price_discount, 4) * order_qty) AS DECIMAL(19,4)) AS gross_discount,
         CAST(round(sum(line_total) - sum(order_qty * standard_cost), 4) AS DECIMAL(19,4)) AS profit_margin,
         date_key, product_key, sales_associate_key
  FROM line_keys GROUP BY date_key, product_key, sales_associate_key)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(p.strip("\n") for p in parts) + "\n"


_BASE = (_SOURCES, _RATING_FILES)
_DIMS = _BASE + (_DIM_DATE, _DIM_PRODUCT, _DIM_SALES_ASSOCIATE)
_STAR = _DIMS + (_LINES,)

STAGED_RATINGS_SQL = _with(*_BASE) + "SELECT product_id, rating FROM staged"
RATING_CSV_ROWS_SQL = _with(*_BASE) + "SELECT file_name, line_number, product_id, rating FROM csv_ratings"
RATING_JSON_ROWS_SQL = _with(*_BASE) + "SELECT file_name, position, product_id, rating FROM json_ratings"
RATING_CSV_REJECTS_SQL = _with(*_BASE) + "SELECT file_name, line_number, line FROM csv_checked WHERE NOT ok"
RATING_JSON_REJECTS_SQL = _with(*_BASE) + "SELECT file_name, position FROM json_checked WHERE NOT ok"
DIM_DATE_SQL = _with(_DIM_DATE) + "SELECT * FROM dim_date"
DIM_PRODUCT_SQL = _with(*_BASE, _DIM_PRODUCT) + "SELECT * FROM dim_product"
DIM_SALES_ASSOCIATE_SQL = _with(_SOURCES, _DIM_SALES_ASSOCIATE) + (
    "SELECT * EXCLUDE (lk, fk, commission_pct) FROM dim_sales_associate"
)
FACT_SALE_SQL = _with(*_STAR) + "SELECT * FROM fact_sale"

STAR_JOIN_SQL = _with(*_STAR) + """
SELECT f.sale_id, f.order_qty, f.gross_discount, f.profit_margin AS fact_profit_margin,
       dd.*, dp.product_key, dp.product_name, dp.product_number, dp.days_on_the_market, dp.average_rating,
       dp.product_style, dp.profit_margin AS product_profit_margin, dp.effective_date AS product_effective_date,
       dp.expiration_date AS product_expiration_date, dp.current_status AS product_current_status,
       a.sales_associate_key, a.last_name, a.first_name, a.commission, a.sales_year, a.total_sales,
       a.total_sales_previous_year, a.change_in_sales, a.change_in_sales_percentage, a.difference,
       a.effective_date AS associate_effective_date, a.expiration_date AS associate_expiration_date,
       a.current_status AS associate_current_status
FROM fact_sale f JOIN dim_date dd USING (date_key) JOIN dim_product dp USING (product_key)
JOIN dim_sales_associate a USING (sales_associate_key)"""

_FACT_SUMS = """CAST(sum(f.order_qty) AS BIGINT) AS order_qty, CAST(sum(f.gross_discount) AS DECIMAL(38,4)) AS gross_discount,
       CAST(sum(f.profit_margin) AS DECIMAL(38,4)) AS profit_margin"""

SALES_BY_FISCAL_QUARTER_AND_STYLE_SQL = _with(*_STAR) + f"""
SELECT dd.fiscal_year, dd.quarter_fiscal_year, dp.product_style, {_FACT_SUMS}
FROM fact_sale f JOIN dim_date dd USING (date_key) JOIN dim_product dp USING (product_key)
GROUP BY dd.fiscal_year, dd.quarter_fiscal_year, dp.product_style"""

SALES_BY_CALENDAR_MONTH_SQL = _with(*_STAR) + f"""
SELECT dd.year, dd.month, {_FACT_SUMS} FROM fact_sale f JOIN dim_date dd USING (date_key) GROUP BY dd.year, dd.month"""

SALES_BY_STRATEGY_CYCLE_SQL = _with(*_STAR) + f"""
SELECT dd.strategy_cycle, dp.product_style, {_FACT_SUMS}
FROM fact_sale f JOIN dim_date dd USING (date_key) JOIN dim_product dp USING (product_key)
GROUP BY dd.strategy_cycle, dp.product_style"""

DAILY_SALES_SQL = _with(*_STAR) + f"""
SELECT f.date_key, dd.date, {_FACT_SUMS} FROM fact_sale f JOIN dim_date dd USING (date_key) GROUP BY f.date_key, dd.date"""

MONTHLY_PRODUCT_SALES_SQL = _with(*_STAR) + f"""
SELECT f.product_key, dd.year, dd.month, {_FACT_SUMS}
FROM fact_sale f JOIN dim_date dd USING (date_key) GROUP BY f.product_key, dd.year, dd.month"""

SALES_BY_ASSOCIATE_FISCAL_YEAR_SQL = _with(*_STAR) + f"""
SELECT lower(rtrim(a.last_name)) AS last_name_key, lower(rtrim(a.first_name)) AS first_name_key, dd.fiscal_year,
       {_FACT_SUMS}
FROM fact_sale f JOIN dim_date dd USING (date_key) JOIN dim_sales_associate a USING (sales_associate_key)
GROUP BY 1, 2, 3"""

SALES_BY_ASSOCIATE_YEAR_SQL = _with(*_STAR) + f"""
SELECT a.sales_associate_key, a.last_name, a.first_name, a.sales_year, a.total_sales, {_FACT_SUMS}
FROM fact_sale f JOIN dim_sales_associate a USING (sales_associate_key)
GROUP BY a.sales_associate_key, a.last_name, a.first_name, a.sales_year, a.total_sales"""

PRODUCT_PROFITABILITY_SQL = _with(*_STAR) + """
SELECT dp.product_key, dp.product_number, dp.product_name, dp.product_style, dp.profit_margin AS unit_margin,
       dp.average_rating, CAST(sum(f.order_qty) AS BIGINT) AS order_qty,
       CAST(sum(f.gross_discount) AS DECIMAL(38,4)) AS gross_discount,
       CAST(sum(f.profit_margin) AS DECIMAL(38,4)) AS realised_profit
FROM fact_sale f JOIN dim_product dp USING (product_key)
GROUP BY dp.product_key, dp.product_number, dp.product_name, dp.product_style, dp.profit_margin, dp.average_rating"""

TOP_PRODUCTS_BY_PROFIT_SQL = _with(*_STAR) + """
, per AS (SELECT product_key, CAST(sum(profit_margin) AS DECIMAL(38,4)) AS realised_profit FROM fact_sale GROUP BY product_key),
ranked AS (SELECT per.*, (SELECT count(*) FROM per q WHERE q.realised_profit > per.realised_profit) + 1 AS rnk FROM per)
SELECT CAST(rnk AS INTEGER) AS rank, r.product_key, dp.product_number, dp.product_name, r.realised_profit
FROM ranked r JOIN dim_product dp USING (product_key) WHERE rnk <= 10""".lstrip("\n")

PRODUCTS_NEVER_SOLD_SQL = _with(*_STAR) + """
SELECT product_key, product_number, product_name, product_style, days_on_the_market FROM dim_product
WHERE product_key NOT IN (SELECT product_key FROM fact_sale)"""

FISCAL_YEAR_STYLE_GROWTH_SQL = _with(*_STAR) + """
, per AS (
  SELECT dp.product_style, dd.fiscal_year, CAST(sum(f.order_qty) AS BIGINT) AS order_qty,
         CAST(sum(f.profit_margin) AS DECIMAL(38,4)) AS profit_margin
  FROM fact_sale f JOIN dim_date dd USING (date_key) JOIN dim_product dp USING (product_key)
  GROUP BY 1, 2),
g AS (SELECT *, lag(profit_margin) OVER (PARTITION BY product_style ORDER BY fiscal_year) AS previous_profit FROM per)
SELECT product_style, fiscal_year, order_qty, profit_margin, previous_profit,
       CAST(profit_margin - previous_profit AS DECIMAL(38,4)) AS change,
       CASE WHEN previous_profit IS NULL THEN 'N/A' WHEN profit_margin > previous_profit THEN '+'
            WHEN profit_margin < previous_profit THEN '-' ELSE '=' END AS difference
FROM g""".lstrip("\n")

TOP_ASSOCIATES_PER_YEAR_SQL = _with(_SOURCES, _DIM_SALES_ASSOCIATE) + """
, ranked AS (SELECT a.*, (SELECT count(*) FROM dim_sales_associate b
                          WHERE b.sales_year = a.sales_year AND b.total_sales > a.total_sales) + 1 AS rnk
             FROM dim_sales_associate a)
SELECT sales_year, CAST(rnk AS INTEGER) AS rank, sales_associate_key, last_name, first_name, total_sales,
       change_in_sales_percentage, difference
FROM ranked WHERE rnk <= 3""".lstrip("\n")

ASSOCIATE_TREND_COUNTS_SQL = _with(_SOURCES, _DIM_SALES_ASSOCIATE) + """
SELECT sales_year, count(*) FILTER (WHERE difference = '+') AS up, count(*) FILTER (WHERE difference = '-') AS down,
       count(*) FILTER (WHERE difference = '=') AS same, count(*) FILTER (WHERE difference = 'N/A') AS first
FROM dim_sales_associate GROUP BY sales_year"""

ASSOCIATE_LOOKUP_CONFLICTS_SQL = _with(_SOURCES, _DIM_SALES_ASSOCIATE) + """
SELECT lk AS last_name_key, fk AS first_name_key, sales_year, count(*) AS associate_rows
FROM dim_sales_associate GROUP BY lk, fk, sales_year HAVING count(*) > 1"""

PRODUCTS_IN_MARGIN_RANGE_SQL = _with(*_BASE, _DIM_PRODUCT) + (
    "SELECT * FROM dim_product WHERE profit_margin BETWEEN 20 AND 30"
)

_REASONS = """
line_reason AS (
  SELECT d.sales_order_detail_id, d.sales_order_id, d.order_qty,
         CASE WHEN h.sales_order_id IS NULL THEN 'no_order'
              WHEN dd.date_key IS NULL THEN 'date_not_in_calendar'
              WHEN p.product_id IS NULL THEN 'unknown_product'
              WHEN h.sales_person_id IS NULL THEN 'no_sales_person'
              WHEN sp.business_entity_id IS NULL OR pe.business_entity_id IS NULL THEN 'unknown_sales_person'
              ELSE 'loaded' END AS reason
  FROM d LEFT JOIN h ON h.sales_order_id = d.sales_order_id
  LEFT JOIN dim_date dd ON dd.date = h.order_date
  LEFT JOIN p ON p.product_id = d.product_id
  LEFT JOIN sp ON sp.business_entity_id = h.sales_person_id
  LEFT JOIN pe ON pe.business_entity_id = sp.business_entity_id)"""

UNRESOLVED_ORDER_LINES_SQL = _with(_SOURCES, _DIM_DATE, _REASONS) + (
    "SELECT sales_order_detail_id, sales_order_id, reason FROM line_reason WHERE reason <> 'loaded'"
)
FACT_LOAD_REPORT_SQL = _with(_SOURCES, _DIM_DATE, _REASONS) + (
    "SELECT reason, count(*) AS lines, CAST(sum(order_qty) AS BIGINT) AS order_qty FROM line_reason GROUP BY reason"
)
RESOLVED_ORDER_LINES_SQL = _with(*_STAR) + """
SELECT sales_order_detail_id, sales_order_id, date_key, product_key, sales_associate_key, order_qty,
       CAST(round(unit_price * unit_price_discount, 4) * order_qty AS DECIMAL(38,4)) AS gross_discount,
       CAST(line_total - order_qty * standard_cost AS DECIMAL(38,6)) AS line_profit
FROM line_keys"""

ORPHAN_ORDER_LINES_SQL = _with(_SOURCES) + (
    "SELECT * FROM d WHERE sales_order_id NOT IN (SELECT sales_order_id FROM sales_order_header)"
)

HEADER_LINE_TOTAL_MISMATCH_SQL = _with(_SOURCES) + """
, lt AS (SELECT sales_order_id, CAST(sum(line_total) AS DECIMAL(38,6)) AS lines_total FROM d GROUP BY sales_order_id)
SELECT h.sales_order_id, h.sub_total, lt.lines_total, CAST(h.sub_total - lt.lines_total AS DECIMAL(38,6)) AS difference
FROM h JOIN lt USING (sales_order_id) WHERE h.sub_total <> round(lt.lines_total, 4)""".lstrip("\n")

ORDERS_WITHOUT_SALES_PERSON_SQL = _with(_SOURCES) + """
, o AS (SELECT h.*, (h.sales_person_id IS NULL) AS unassigned,
               (h.sales_person_id IS NOT NULL AND NOT EXISTS (
                  SELECT 1 FROM sp JOIN pe USING (business_entity_id)
                  WHERE sp.business_entity_id = h.sales_person_id)) AS unmatched
        FROM h)
SELECT year(order_date) AS year, count(*) AS orders, count(*) FILTER (WHERE unassigned) AS unassigned,
       count(*) FILTER (WHERE unmatched) AS unmatched,
       CAST(coalesce(sum(sub_total) FILTER (WHERE unassigned OR unmatched), 0) AS DECIMAL(38,4)) AS excluded_sub_total
FROM o GROUP BY 1""".lstrip("\n")

LATE_CHANGE_REPORT_SQL = _with(_SOURCES) + """
, hl AS (SELECT 'sales_order_header' AS table_name, order_date, modified_date FROM h),
dl AS (SELECT 'sales_order_detail' AS table_name, h.order_date, d.modified_date FROM d JOIN h USING (sales_order_id)),
u AS (SELECT * FROM hl UNION ALL SELECT * FROM dl)
SELECT table_name, year(order_date) AS year, count(*) AS rows,
       count(*) FILTER (WHERE modified_date > order_date + INTERVAL 30 DAY) AS late_rows,
       CAST(max(floor(epoch(modified_date) - epoch(order_date)) // 86400) AS INTEGER) AS max_delay_days
FROM u GROUP BY 1, 2""".lstrip("\n")

SOURCE_REPEATED_ROWS_SQL = """
SELECT 'product' AS table_name, count(*) AS rows, count(DISTINCT product_id) AS distinct_keys,
       count(*) - count(DISTINCT product_id) AS repeated_rows FROM product
UNION ALL SELECT 'product_snapshot', count(*), count(DISTINCT (product_id, snapshot_at)),
       count(*) - count(DISTINCT (product_id, snapshot_at)) FROM product_snapshot
UNION ALL SELECT 'person', count(*), count(DISTINCT business_entity_id), count(*) - count(DISTINCT business_entity_id) FROM person
UNION ALL SELECT 'sales_person', count(*), count(DISTINCT business_entity_id),
       count(*) - count(DISTINCT business_entity_id) FROM sales_person
UNION ALL SELECT 'sales_order_header', count(*), count(DISTINCT sales_order_id),
       count(*) - count(DISTINCT sales_order_id) FROM sales_order_header
UNION ALL SELECT 'sales_order_detail', count(*), count(DISTINCT sales_order_detail_id),
       count(*) - count(DISTINCT sales_order_detail_id) FROM sales_order_detail
UNION ALL SELECT 'product_review', count(*), count(DISTINCT product_review_id),
       count(*) - count(DISTINCT product_review_id) FROM product_review
UNION ALL SELECT 'rating_csv_files', count(*), count(DISTINCT file_name), count(*) - count(DISTINCT file_name) FROM rating_csv_files
UNION ALL SELECT 'rating_json_files', count(*), count(DISTINCT file_name), count(*) - count(DISTINCT file_name) FROM rating_json_files
""".strip()

UNKNOWN_PRODUCT_REFERENCES_SQL = _with(*_BASE) + """
, uses AS (SELECT 'order_lines' AS source, product_id FROM d UNION ALL SELECT 'reviews', product_id FROM rv
           UNION ALL SELECT 'csv_ratings', product_id FROM csv_ratings
           UNION ALL SELECT 'json_ratings', product_id FROM json_ratings)
SELECT source, product_id, count(*) AS "references" FROM uses
WHERE product_id NOT IN (SELECT product_id FROM product) GROUP BY 1, 2""".lstrip("\n")

MERGED_NAMESAKE_ASSOCIATES_SQL = _with(_SOURCES) + """
SELECT lower(rtrim(pe.last_name)) AS last_name_key, lower(rtrim(pe.first_name)) AS first_name_key,
       list_sort(list(sp.business_entity_id)) AS sales_person_ids,
       CAST(count(DISTINCT sp.commission_pct) AS INTEGER) AS distinct_commissions
FROM sp JOIN pe USING (business_entity_id) GROUP BY 1, 2 HAVING count(*) >= 2"""

RATINGS_FOR_PRODUCT_SQL = _with(*_BASE) + """
, best AS (SELECT product_id FROM d GROUP BY product_id ORDER BY count(*) DESC, product_id LIMIT 1)
SELECT product_id, rating FROM staged WHERE product_id = (SELECT product_id FROM best)""".lstrip("\n")

PRODUCT_RATING_SUMMARY_SQL = _with(*_BASE) + """
SELECT product_id, count(*) AS ratings, count(*) FILTER (WHERE source = 'review') AS review_ratings,
       count(*) FILTER (WHERE source = 'csv') AS csv_ratings, count(*) FILTER (WHERE source = 'json') AS json_ratings,
       min(rating) AS min_rating, max(rating) AS max_rating,
       CAST(CAST(sign(sum(CAST(rating * 10 AS BIGINT))) * ((20 * abs(sum(CAST(rating * 10 AS BIGINT))) + count(*))
            // (2 * count(*))) AS DECIMAL(20,0)) / 100 AS DECIMAL(4,2)) AS mean_rating,
       product_id IN (SELECT product_id FROM product) AS known_product
FROM staged GROUP BY product_id"""

RATING_BY_STYLE_SQL = _with(*_BASE) + """
, lab AS (SELECT product_id, CASE lower(rtrim(style)) WHEN 'w' THEN 'Women' WHEN 'm' THEN 'Men'
                              WHEN 'u' THEN 'Universal' ELSE 'Unavailable' END AS product_style FROM p),
r AS (SELECT lab.product_style, lab.product_id, s.rating FROM lab LEFT JOIN staged s USING (product_id))
SELECT product_style, count(DISTINCT product_id) AS products,
       count(DISTINCT product_id) FILTER (WHERE rating IS NOT NULL) AS rated_products,
       count(rating) AS ratings, avg(CAST(rating AS DOUBLE)) AS mean_rating
FROM r GROUP BY product_style""".lstrip("\n")

STYLE_CODE_MAPPING_SQL = _with(_SOURCES) + """
SELECT style, CASE lower(rtrim(style)) WHEN 'w' THEN 'Women' WHEN 'm' THEN 'Men' WHEN 'u' THEN 'Universal'
                   ELSE 'Unavailable' END AS product_style, count(*) AS products
FROM p GROUP BY style"""

RATING_FILE_REPORT_SQL = _with(*_BASE) + """
, f AS (
  SELECT file_name, 'csv' AS kind, count(*) AS deliveries, min(received_at) AS first_received FROM rating_csv_files GROUP BY 1
  UNION ALL
  SELECT file_name, 'json', count(*), min(received_at) FROM rating_json_files GROUP BY 1),
v AS (SELECT file_name, accepted, CASE WHEN accepted THEN data_lines ELSE 0 END AS ratings FROM csv_verdict
      UNION ALL SELECT file_name, accepted, CASE WHEN accepted THEN elements ELSE 0 END FROM json_verdict)
SELECT f.file_name, f.kind, f.deliveries, v.accepted, CAST(v.ratings AS BIGINT) AS ratings,
       CAST(strptime(regexp_extract(f.file_name, '[0-9]{4}/[0-9]{2}/[0-9]{2}'), '%Y/%m/%d') AS DATE) AS survey_date,
       CAST(date_diff('day', CAST(strptime(regexp_extract(f.file_name, '[0-9]{4}/[0-9]{2}/[0-9]{2}'), '%Y/%m/%d') AS DATE),
                      CAST(f.first_received AS DATE)) AS INTEGER) AS lag_days
FROM f JOIN v USING (file_name)""".lstrip("\n")

CHECK_PRIMARY_KEYS_SQL = _with(*_STAR) + """
SELECT 'dim_date' AS table_name, count(*) AS rows, count(*) - count(date_key) AS null_keys,
       count(date_key) - count(DISTINCT date_key) AS duplicate_keys FROM dim_date
UNION ALL SELECT 'dim_product', count(*), count(*) - count(product_key), count(product_key) - count(DISTINCT product_key)
FROM dim_product
UNION ALL SELECT 'dim_sales_associate', count(*), count(*) - count(sales_associate_key),
       count(sales_associate_key) - count(DISTINCT sales_associate_key) FROM dim_sales_associate
UNION ALL SELECT 'fact_sale', count(*), count(*) - count(sale_id), count(sale_id) - count(DISTINCT sale_id) FROM fact_sale"""

CHECK_FACT_FOREIGN_KEYS_SQL = _with(*_STAR) + """
SELECT 'date_key' AS key_column, count(date_key) AS checked_rows,
       count(*) FILTER (WHERE date_key IS NOT NULL AND date_key NOT IN (SELECT date_key FROM dim_date)) AS violations
FROM fact_sale
UNION ALL SELECT 'product_key', count(product_key),
       count(*) FILTER (WHERE product_key IS NOT NULL AND product_key NOT IN (SELECT product_key FROM dim_product))
FROM fact_sale
UNION ALL SELECT 'sales_associate_key', count(sales_associate_key),
       count(*) FILTER (WHERE sales_associate_key IS NOT NULL
                        AND sales_associate_key NOT IN (SELECT sales_associate_key FROM dim_sales_associate))
FROM fact_sale"""

WAREHOUSE_REFRESH_SQL = _with(*_STAR) + """
SELECT 'stg_product_rating' AS table_name, count(*) AS row_count FROM staged
UNION ALL SELECT 'dim_date', count(*) FROM dim_date
UNION ALL SELECT 'dim_product', count(*) FROM dim_product
UNION ALL SELECT 'dim_sales_associate', count(*) FROM dim_sales_associate
UNION ALL SELECT 'fact_sale', count(*) FROM fact_sale"""

# Query name -> reference SQL.
RESELLER_VS_ONLINE_SALES_SQL = _with(*_STAR) + """
SELECT CAST(year(h.order_date) AS INTEGER) AS year, h.online_order_flag,
       count(DISTINCT lk.sales_order_id) AS orders, count(*) AS order_lines,
       CAST(sum(lk.order_qty) AS BIGINT) AS order_qty,
       CAST(sum(round(lk.unit_price * lk.unit_price_discount, 4) * lk.order_qty) AS DECIMAL(38,4)) AS gross_discount,
       CAST(round(sum(lk.line_total - lk.order_qty * lk.standard_cost), 4) AS DECIMAL(38,4)) AS profit_margin
FROM (SELECT d.*, p.standard_cost FROM d JOIN p USING (product_id)) lk JOIN h USING (sales_order_id)
JOIN dim_date dd ON dd.date = h.order_date
GROUP BY 1, 2"""

PRODUCT_RATING_TREND_SQL = _with(*_BASE) + """
, csv_at AS (SELECT file_name, min(received_at) AS rated_at FROM rating_csv_files GROUP BY file_name),
json_at AS (SELECT file_name, min(received_at) AS rated_at FROM rating_json_files GROUP BY file_name),
dated AS (
  SELECT product_id, rating, review_date AS rated_at FROM rv
  UNION ALL SELECT c.product_id, c.rating, a.rated_at FROM csv_ratings c JOIN csv_at a USING (file_name)
  UNION ALL SELECT j.product_id, j.rating, a.rated_at FROM json_ratings j JOIN json_at a USING (file_name)),
per AS (
  SELECT product_id, CAST(year(rated_at) AS INTEGER) AS rating_year, count(*) AS ratings,
         CAST(CAST(sign(sum(CAST(rating * 10 AS BIGINT))) * ((20 * abs(sum(CAST(rating * 10 AS BIGINT))) + count(*))
              // (2 * count(*))) AS DECIMAL(20,0)) / 100 AS DECIMAL(4,2)) AS mean_rating
  FROM dated GROUP BY 1, 2),
lagged AS (
  SELECT *, lag(rating_year) OVER w AS previous_rating_year, lag(mean_rating) OVER w AS previous_mean_rating
  FROM per WINDOW w AS (PARTITION BY product_id ORDER BY rating_year))
SELECT product_id, rating_year, ratings, mean_rating, previous_rating_year, previous_mean_rating,
       CAST(mean_rating - previous_mean_rating AS DECIMAL(5,2)) AS change_in_rating,
       CASE WHEN previous_mean_rating IS NULL THEN 'N/A' WHEN mean_rating > previous_mean_rating THEN '+'
            WHEN mean_rating < previous_mean_rating THEN '-' ELSE '=' END AS trend
FROM lagged""".lstrip("\n")

ASSOCIATE_COMMISSION_BY_YEAR_SQL = _with(_SOURCES, _DIM_SALES_ASSOCIATE) + """
, bon AS (
  SELECT lower(rtrim(pe.last_name)) AS lk, lower(rtrim(pe.first_name)) AS fk, sp.commission_pct,
         sum(sp.bonus) AS bonus, count(*) AS sales_people
  FROM sp JOIN pe USING (business_entity_id) GROUP BY 1, 2, 3)
SELECT y.last_name, y.first_name, y.commission_pct, CAST(y.sales_year AS INTEGER) AS sales_year, y.total_sales,
       CAST(round(y.total_sales * y.commission_pct, 4) AS DECIMAL(19,4)) AS commission_owed,
       CAST(b.bonus AS DECIMAL(38,4)) AS bonus, b.sales_people
FROM sa_years y LEFT JOIN bon b USING (lk, fk, commission_pct)""".lstrip("\n")

SALES_BY_PRODUCT_VERSION_SQL = _with(_SOURCES) + """
, extracts AS (
  SELECT product_number, snapshot_at AS since, name, list_price - standard_cost AS unit_margin, style
  FROM (SELECT DISTINCT ON (product_id, snapshot_at) * FROM product_archive)
  UNION ALL SELECT product_number, TIMESTAMP '2025-01-01 00:00:00', name, list_price - standard_cost, style FROM p),
states AS (
  SELECT product_number, since, name, unit_margin, CASE lower(rtrim(style)) WHEN 'w' THEN 'Women' WHEN 'm' THEN 'Men'
         WHEN 'u' THEN 'Universal' ELSE 'Unavailable' END AS label FROM extracts),
opened AS (
  SELECT * FROM states WINDOW w AS (PARTITION BY product_number ORDER BY since)
  QUALIFY lag(since) OVER w IS NULL OR name IS DISTINCT FROM lag(name) OVER w
         OR unit_margin IS DISTINCT FROM lag(unit_margin) OVER w OR label <> lag(label) OVER w),
versions AS (
  SELECT *, coalesce(lead(since) OVER w, TIMESTAMP '9999-12-31 00:00:00') AS until, row_number() OVER w AS nth
  FROM opened WINDOW w AS (PARTITION BY product_number ORDER BY since))
SELECT v.product_number, v.since AS effective_date, v.until AS expiration_date, v.name AS product_name,
       CAST(v.unit_margin AS DECIMAL(19,4)) AS unit_margin, v.label AS product_style, CAST(sum(d.order_qty) AS BIGINT) AS order_qty,
       CAST(sum(round(d.unit_price * d.unit_price_discount, 4) * d.order_qty) AS DECIMAL(38,4)) AS gross_discount,
       CAST(round(sum(d.line_total) - sum(d.order_qty * p.standard_cost), 4) AS DECIMAL(38,4)) AS profit_margin
FROM d JOIN h USING (sales_order_id) JOIN p USING (product_id) JOIN versions v ON v.product_number = p.product_number
 AND h.order_date < v.until AND (h.order_date >= v.since OR v.nth = 1)
WHERE h.order_date = date_trunc('day', h.order_date) AND year(h.order_date) BETWEEN 2019 AND 2024
GROUP BY ALL""".lstrip("\n")

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH bought AS (SELECT DISTINCT sales_order_id, product_id FROM sales_order_detail WHERE product_id IN (SELECT product_id FROM product)),
held AS (SELECT product_id, count(*) AS n FROM bought GROUP BY product_id),
everything AS (SELECT count(DISTINCT sales_order_id) AS n FROM bought),
pairs AS (
  SELECT a.product_id AS product_id_a, b.product_id AS product_id_b, count(*) AS orders_together
  FROM bought a JOIN bought b ON a.sales_order_id = b.sales_order_id AND a.product_id < b.product_id GROUP BY 1, 2)
SELECT product_id_a, product_id_b, orders_together, a.n AS orders_a, b.n AS orders_b,
       orders_together::DOUBLE * e.n / (a.n::DOUBLE * b.n) AS lift
FROM pairs JOIN held a ON a.product_id = product_id_a JOIN held b ON b.product_id = product_id_b, everything e
WHERE orders_together >= 3 AND orders_together::HUGEINT * e.n > a.n::HUGEINT * b.n""".lstrip("\n")

WAREHOUSE_LOAD_AUDIT_SQL = _with(*_BASE) + """
, outcomes AS (
  SELECT 'product_review' AS table_name, 'loaded' AS outcome, count(*) AS n FROM rv GROUP BY ALL
  UNION ALL SELECT 'rating_csv_files', CASE WHEN accepted THEN 'loaded' ELSE 'malformed' END, count(*) FROM csv_verdict GROUP BY ALL
  UNION ALL SELECT 'rating_json_files', CASE WHEN accepted THEN 'loaded' ELSE 'malformed' END, count(*) FROM json_verdict GROUP BY ALL
  UNION ALL SELECT 'sales_order_header', CASE WHEN h.sales_person_id IS NULL THEN 'no_sales_person'
      WHEN sp.business_entity_id IS NULL OR pe.business_entity_id IS NULL THEN 'unknown_sales_person' ELSE 'loaded' END, count(*)
    FROM h LEFT JOIN sp ON sp.business_entity_id = h.sales_person_id LEFT JOIN pe ON pe.business_entity_id = h.sales_person_id GROUP BY ALL
  UNION ALL SELECT 'sales_order_detail', CASE WHEN h.sales_order_id IS NULL THEN 'no_order'
      WHEN h.order_date <> date_trunc('day', h.order_date) OR year(h.order_date) NOT BETWEEN 2019 AND 2024 THEN 'date_not_in_calendar'
      WHEN p.product_id IS NULL THEN 'unknown_product' WHEN h.sales_person_id IS NULL THEN 'no_sales_person'
      WHEN sp.business_entity_id IS NULL OR pe.business_entity_id IS NULL THEN 'unknown_sales_person' ELSE 'loaded' END, count(*)
    FROM d LEFT JOIN h USING (sales_order_id) LEFT JOIN p USING (product_id) LEFT JOIN sp ON sp.business_entity_id = h.sales_person_id
    LEFT JOIN pe ON pe.business_entity_id = h.sales_person_id GROUP BY ALL),
delivered AS (
  SELECT 'product_review' AS table_name, count(*) AS n FROM product_review UNION ALL SELECT 'rating_csv_files', count(*) FROM rating_csv_files
  UNION ALL SELECT 'rating_json_files', count(*) FROM rating_json_files UNION ALL SELECT 'sales_order_header', count(*) FROM sales_order_header
  UNION ALL SELECT 'sales_order_detail', count(*) FROM sales_order_detail)
SELECT table_name, outcome, CAST(n AS BIGINT) AS row_count FROM outcomes
UNION ALL SELECT table_name, 'repeated', CAST(x.n - sum(o.n) AS BIGINT) FROM delivered x JOIN outcomes o USING (table_name)
GROUP BY table_name, x.n HAVING x.n > sum(o.n)""".lstrip("\n")

SALES_BY_LEVEL_SQL = _with(*_STAR) + """
, every_line AS (
  SELECT d.*, p.standard_cost, p.product_number, dd.date_key, dd.fiscal_year, dd.quarter_fiscal_year, lk.sales_associate_key
  FROM d JOIN h USING (sales_order_id) JOIN p USING (product_id) JOIN dim_date dd ON dd.date = h.order_date
  LEFT JOIN line_keys lk ON lk.sales_order_detail_id = d.sales_order_detail_id),
fact AS (
  SELECT l.fiscal_year, l.quarter_fiscal_year, dp.product_style, dp.product_key, a.lk, a.fk, sum(l.order_qty) AS order_qty,
         sum(round(l.unit_price * l.unit_price_discount, 4) * l.order_qty) AS gross_discount,
         round(sum(l.line_total) - sum(l.order_qty * l.standard_cost), 4) AS profit_margin
  FROM every_line l JOIN dim_product dp USING (product_number) LEFT JOIN dim_sales_associate a USING (sales_associate_key)
  GROUP BY l.date_key, l.sales_associate_key, 1, 2, 3, 4, 5, 6)
SELECT CASE WHEN grouping(quarter_fiscal_year) = 0 THEN 'fiscal_quarter' WHEN grouping(fiscal_year) = 0 THEN 'fiscal_year' ELSE 'all' END AS date_level,
       CASE WHEN grouping(product_key) = 0 THEN 'product' WHEN grouping(product_style) = 0 THEN 'style' ELSE 'all' END AS product_level,
       CASE WHEN grouping(lk) = 0 THEN 'associate' ELSE 'all' END AS associate_level,
       fiscal_year, quarter_fiscal_year, product_style, product_key, lk AS last_name_key, fk AS first_name_key,
       CAST(sum(order_qty) AS BIGINT) AS order_qty, CAST(sum(gross_discount) AS DECIMAL(38,4)) AS gross_discount,
       CAST(sum(profit_margin) AS DECIMAL(38,4)) AS profit_margin
FROM fact GROUP BY ROLLUP (fiscal_year, quarter_fiscal_year), ROLLUP (product_style, product_key), GROUPING SETS ((), (lk, fk))""".lstrip("\n")

PRODUCT_HISTORY_SQL = _with(_SOURCES) + """
, extracts AS (
  SELECT product_number, snapshot_at AS since, name, list_price - standard_cost AS margin, style FROM product_archive
  UNION SELECT product_number, snapshot_at, name, list_price - standard_cost, style FROM product_snapshot
  UNION SELECT product_number, TIMESTAMP '2025-01-01 00:00:00', name, list_price - standard_cost, style FROM p),
states AS (
  SELECT DISTINCT product_number, since, name, margin, CASE lower(rtrim(style)) WHEN 'w' THEN 'Women' WHEN 'm' THEN 'Men'
         WHEN 'u' THEN 'Universal' ELSE 'Unavailable' END AS label FROM extracts),
opened AS (
  SELECT * FROM states WINDOW w AS (PARTITION BY product_number ORDER BY since)
  QUALIFY lag(since) OVER w IS NULL OR name <> lag(name) OVER w OR margin <> lag(margin) OVER w OR label <> lag(label) OVER w)
SELECT product_number, since AS effective_date, coalesce(lead(since) OVER w, TIMESTAMP '9999-12-31 00:00:00') AS expiration_date,
       name AS product_name, CAST(margin AS DECIMAL(19,4)) AS profit_margin, label AS product_style,
       CASE WHEN lead(since) OVER w IS NULL THEN 'Current' ELSE 'Expired' END AS current_status
FROM opened WINDOW w AS (PARTITION BY product_number ORDER BY since)""".lstrip("\n")

CUSTOMER_RETENTION_SQL = _with(_SOURCES) + """
, orders AS (SELECT customer_id, CAST(date_trunc('quarter', order_date) AS DATE) AS q, sub_total FROM h),
cohorts AS (SELECT customer_id, min(q) AS cohort FROM orders GROUP BY customer_id),
sizes AS (SELECT cohort, count(*) AS customers FROM cohorts GROUP BY cohort),
steps AS (
  SELECT cohort, customers, UNNEST(range(0, (SELECT date_diff('quarter', cohort, max(q)) FROM orders) + 1)) AS since FROM sizes),
active AS (
  SELECT cohort, date_diff('quarter', cohort, q) AS since, count(DISTINCT customer_id) AS n, sum(sub_total) AS sales
  FROM orders JOIN cohorts USING (customer_id) GROUP BY 1, 2)
SELECT cohort AS cohort_quarter, CAST(since AS INTEGER) AS quarters_since, customers, coalesce(n, 0) AS active_customers,
       CAST(coalesce(sales, 0) AS DECIMAL(38,4)) AS sales
FROM steps LEFT JOIN active USING (cohort, since)""".lstrip("\n")

SALES_BY_REGION_AND_SEGMENT_SQL = _with(_SOURCES) + """
SELECT CAST(CASE WHEN month(h.order_date) >= 6 THEN year(h.order_date) ELSE year(h.order_date) - 1 END AS SMALLINT) AS fiscal_year,
       t.territory_id, t.name AS region, t.country, lower(rtrim(c.segment)) AS segment, CAST(sum(d.order_qty) AS BIGINT) AS order_qty,
       CAST(sum(round(d.unit_price * d.unit_price_discount, 4) * d.order_qty) AS DECIMAL(38,4)) AS gross_discount,
       CAST(round(sum(d.line_total) - sum(d.order_qty * p.standard_cost), 4) AS DECIMAL(38,4)) AS profit_margin
FROM d JOIN h USING (sales_order_id) JOIN p USING (product_id) LEFT JOIN sales_customer c ON c.customer_id = h.customer_id
LEFT JOIN sales_territory t ON t.territory_id = c.territory_id
WHERE h.order_date = date_trunc('day', h.order_date) AND year(h.order_date) BETWEEN 2019 AND 2024
GROUP BY ALL"""

REVIEW_WORDS_BY_RATING_SQL = _with(_SOURCES) + """
, styled AS (
  SELECT rv.product_review_id, rv.comments, CAST(rv.rating * 10 AS HUGEINT) AS tenths,
         CASE lower(rtrim(p.style)) WHEN 'w' THEN 'Women' WHEN 'm' THEN 'Men' WHEN 'u' THEN 'Universal' ELSE 'Unavailable' END AS product_style
  FROM rv JOIN p USING (product_id) WHERE rv.comments IS NOT NULL),
styles AS (SELECT product_style, sum(tenths) AS all_tenths, CAST(count(*) AS HUGEINT) AS all_reviews FROM styled GROUP BY product_style),
held AS (SELECT DISTINCT product_style, product_review_id, tenths, lower(UNNEST(regexp_extract_all(comments, '\\p{L}+'))) AS word FROM styled),
words AS (SELECT product_style, word, sum(tenths) AS t, CAST(count(*) AS HUGEINT) AS n FROM held GROUP BY product_style, word),
compared AS (SELECT *, t * all_reviews - all_tenths * n AS above, n * all_reviews AS below FROM words JOIN styles USING (product_style))
SELECT product_style, word, CAST(n AS BIGINT) AS reviews, CAST(CAST((20 * t + n) // (2 * n) AS DECIMAL(20,0)) / 100 AS DECIMAL(4,2)) AS average_rating,
       CAST(sign(above) * CAST((20 * abs(above) + below) // (2 * below) AS DECIMAL(20,0)) / 100 AS DECIMAL(4,2)) AS rating_difference
FROM compared""".lstrip("\n")

_COMPARABLE_ROWS = """
SELECT 'dim_product' AS table_name, CAST(ROW(product_number) AS VARCHAR) AS k,
       CAST(ROW(product_name, days_on_the_market, average_rating, profit_margin, product_style) AS VARCHAR) AS v FROM dim_product
UNION ALL
SELECT 'dim_sales_associate', CAST(ROW(lk, fk, commission, sales_year) AS VARCHAR),
       CAST(ROW(total_sales, total_sales_previous_year, change_in_sales, change_in_sales_percentage, difference) AS VARCHAR) FROM dim_sales_associate
UNION ALL
SELECT 'fact_sale', CAST(ROW(date, product_number, lk, fk, sales_year) AS VARCHAR), CAST(ROW(order_qty, gross_discount, f.profit_margin) AS VARCHAR)
FROM fact_sale f JOIN dim_date USING (date_key) JOIN dim_product USING (product_key) JOIN dim_sales_associate USING (sales_associate_key)"""


def _delivered_before(sql: str, cutoff: str) -> str:
    """The same query over what was delivered before ``cutoff``."""
    for table, column in (("sales_order_header", "modified_date"), ("sales_order_detail", "modified_date"), ("product_review", "modified_date"),
                          ("rating_csv_files", "received_at"), ("rating_json_files", "received_at")):
        sql = sql.replace(f"FROM {table}", f"FROM {table} WHERE {column} < TIMESTAMP '{cutoff}'")
    return sql


RELEASE_CHANGES_SQL = f"""
WITH new_rows AS ({_with(*_STAR)}{_COMPARABLE_ROWS}),
old_rows AS ({_delivered_before(_with(*_STAR), "2024-07-01 00:00:00")}{_COMPARABLE_ROWS})
SELECT table_name, CASE WHEN o.v IS NULL THEN 'added' WHEN n.v IS NULL THEN 'removed' WHEN o.v <> n.v THEN 'changed' ELSE 'unchanged' END AS change,
       count(*) AS row_count
FROM old_rows o FULL JOIN new_rows n USING (table_name, k) GROUP BY 1, 2"""

BY_QUERY = {
    "compare_warehouse_releases": RELEASE_CHANGES_SQL,
    "review_words_by_rating": REVIEW_WORDS_BY_RATING_SQL,
    "sales_by_product_version": SALES_BY_PRODUCT_VERSION_SQL,
    "products_bought_together": PRODUCTS_BOUGHT_TOGETHER_SQL,
    "warehouse_load_audit": WAREHOUSE_LOAD_AUDIT_SQL,
    "sales_performance_by_level": SALES_BY_LEVEL_SQL,
    "product_history_late_extracts": PRODUCT_HISTORY_SQL,
    "customer_retention": CUSTOMER_RETENTION_SQL,
    "sales_by_region_and_segment": SALES_BY_REGION_AND_SEGMENT_SQL,
    "stage_product_ratings": STAGED_RATINGS_SQL,
    "ingest_rating_csv": RATING_CSV_ROWS_SQL,
    "ingest_rating_json": RATING_JSON_ROWS_SQL,
    "rating_csv_rejects": RATING_CSV_REJECTS_SQL,
    "rating_json_rejects": RATING_JSON_REJECTS_SQL,
    "load_dim_date": DIM_DATE_SQL,
    "load_dim_product": DIM_PRODUCT_SQL,
    "load_dim_sales_associate": DIM_SALES_ASSOCIATE_SQL,
    "load_fact_sale": FACT_SALE_SQL,
    "star_join": STAR_JOIN_SQL,
    "sales_by_fiscal_quarter_and_style": SALES_BY_FISCAL_QUARTER_AND_STYLE_SQL,
    "sales_by_calendar_month": SALES_BY_CALENDAR_MONTH_SQL,
    "sales_by_strategy_cycle": SALES_BY_STRATEGY_CYCLE_SQL,
    "daily_sales": DAILY_SALES_SQL,
    "monthly_product_sales": MONTHLY_PRODUCT_SALES_SQL,
    "sales_by_associate_fiscal_year": SALES_BY_ASSOCIATE_FISCAL_YEAR_SQL,
    "sales_by_associate_year": SALES_BY_ASSOCIATE_YEAR_SQL,
    "product_profitability": PRODUCT_PROFITABILITY_SQL,
    "top_products_by_profit": TOP_PRODUCTS_BY_PROFIT_SQL,
    "reseller_vs_online_sales": RESELLER_VS_ONLINE_SALES_SQL,
    "product_rating_trend": PRODUCT_RATING_TREND_SQL,
    "associate_commission_by_year": ASSOCIATE_COMMISSION_BY_YEAR_SQL,
    "products_never_sold": PRODUCTS_NEVER_SOLD_SQL,
    "fiscal_year_style_growth": FISCAL_YEAR_STYLE_GROWTH_SQL,
    "top_associates_per_year": TOP_ASSOCIATES_PER_YEAR_SQL,
    "associate_trend_counts": ASSOCIATE_TREND_COUNTS_SQL,
    "associate_lookup_conflicts": ASSOCIATE_LOOKUP_CONFLICTS_SQL,
    "products_in_margin_range": PRODUCTS_IN_MARGIN_RANGE_SQL,
    "unresolved_order_lines": UNRESOLVED_ORDER_LINES_SQL,
    "fact_load_report": FACT_LOAD_REPORT_SQL,
    "resolved_order_lines": RESOLVED_ORDER_LINES_SQL,
    "orphan_order_lines": ORPHAN_ORDER_LINES_SQL,
    "header_line_total_mismatch": HEADER_LINE_TOTAL_MISMATCH_SQL,
    "orders_without_sales_person": ORDERS_WITHOUT_SALES_PERSON_SQL,
    "late_change_report": LATE_CHANGE_REPORT_SQL,
    "source_repeated_rows": SOURCE_REPEATED_ROWS_SQL,
    "unknown_product_references": UNKNOWN_PRODUCT_REFERENCES_SQL,
    "merged_namesake_associates": MERGED_NAMESAKE_ASSOCIATES_SQL,
    "ratings_for_product": RATINGS_FOR_PRODUCT_SQL,
    "product_rating_summary": PRODUCT_RATING_SUMMARY_SQL,
    "rating_by_style": RATING_BY_STYLE_SQL,
    "style_code_mapping": STYLE_CODE_MAPPING_SQL,
    "rating_file_report": RATING_FILE_REPORT_SQL,
    "check_primary_keys": CHECK_PRIMARY_KEYS_SQL,
    "check_fact_foreign_keys": CHECK_FACT_FOREIGN_KEYS_SQL,
    "warehouse_refresh": WAREHOUSE_REFRESH_SQL,
}

ACCEPTED_FILE_RATINGS_SQL = _with(*_BASE) + """
SELECT 'csv' AS source, file_name, line_number AS item, product_id, rating FROM csv_ratings
UNION ALL SELECT 'json', file_name, position, product_id, rating FROM json_ratings"""

RATING_FOLDER_SQL = _with(*_BASE) + """
, found AS (
  SELECT file_name, line_number AS item, product_id, rating FROM csv_ratings
  UNION ALL SELECT file_name, position, product_id, rating FROM json_ratings)
SELECT file_name, item, CAST(try_strptime(regexp_extract(file_name, '[0-9]{4}/[0-9]{2}/[0-9]{2}'), '%Y/%m/%d') AS DATE) AS survey_date,
       product_id, rating FROM found""".lstrip("\n")
