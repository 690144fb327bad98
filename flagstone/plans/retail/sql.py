"""Reference SQL for the retail queries, in DuckDB's dialect, over the view ``invoice_lines``.

The rules are restated in plain SQL, independently of the DataFrame code;
the test suite checks that both give the same rows.
"""

from __future__ import annotations

_PRICE_TEXT = "replace(unit_price, ',', '.')"

LINES_WITH = rf"""
WITH lines AS (
  SELECT *,
    CASE WHEN regexp_matches({_PRICE_TEXT}, '^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*$')
         THEN TRY_CAST({_PRICE_TEXT} AS DECIMAL(18,3)) END AS price,
    CASE WHEN regexp_matches(quantity, '^\s*[+-]?\d+\s*$') THEN TRY_CAST(quantity AS INTEGER) END AS qty,
    CASE WHEN regexp_matches(invoice_date, '^\d{{1,2}}/\d{{1,2}}/\d{{4}} \d{{1,2}}:\d{{1,2}}$')
         THEN try_strptime(invoice_date, '%d/%m/%Y %H:%M') END AS ts
  FROM invoice_lines
), typed AS (
  SELECT *,
    CASE WHEN qty > 0 THEN qty ELSE 0 END AS qty_pos,
    CASE WHEN price > 0 THEN price ELSE 0 END AS price_pos
  FROM lines
), kept AS (
  SELECT * FROM typed WHERE stock_code IS NOT NULL AND NOT contains(stock_code, 'C')
)
"""

_REVENUE = "round(sum(price_pos * qty_pos), 2)::DECIMAL(38,2) AS revenue"
_QUANTITY = "sum(qty_pos)::BIGINT AS quantity"

GIFT_TOTAL = LINES_WITH + """
SELECT round(sum(price * qty), 2)::DECIMAL(38,2) AS total_gift FROM typed WHERE contains(stock_code, 'gift_0001')
"""
GIFT_BY_MONTH = LINES_WITH + """
SELECT month(ts)::INTEGER AS month, round(sum(price), 2)::DECIMAL(38,2) AS gift_price
FROM typed WHERE contains(stock_code, 'gift_0001') GROUP BY 1
"""
SAMPLE_TOTAL = LINES_WITH + """
SELECT round(sum(CASE WHEN starts_with(invoice_no, 'C') THEN 0 ELSE price END), 2)::DECIMAL(38,2) AS total_samples
FROM typed WHERE stock_code = 'S'
"""
TOP_PRODUCT = LINES_WITH + f"""
SELECT description, {_QUANTITY} FROM kept GROUP BY description
ORDER BY quantity DESC, description ASC NULLS LAST LIMIT 1
"""
TOP_PRODUCT_BY_MONTH = LINES_WITH + f"""
, g AS (SELECT month(ts)::INTEGER AS month, description, {_QUANTITY} FROM kept GROUP BY 1, 2)
SELECT month, description, quantity FROM (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY quantity DESC, description ASC NULLS LAST) AS rn FROM g
) WHERE rn = 1
"""
TOP_HOUR = LINES_WITH + f"""
SELECT hour(ts)::INTEGER AS hour, {_REVENUE} FROM kept GROUP BY 1 ORDER BY revenue DESC, hour ASC NULLS LAST LIMIT 1
"""
TOP_MONTH = LINES_WITH + f"""
SELECT month(ts)::INTEGER AS month, {_REVENUE} FROM kept GROUP BY 1 ORDER BY revenue DESC, month ASC NULLS LAST LIMIT 1
"""
TOP_PRODUCT_YEAR_BY_MONTH = LINES_WITH + f"""
, g AS (SELECT description, year(ts)::INTEGER AS year, month(ts)::INTEGER AS month, {_REVENUE} FROM kept GROUP BY 1, 2, 3)
SELECT month, description, year, revenue FROM (
  SELECT *, row_number() OVER (PARTITION BY month
    ORDER BY revenue DESC, description ASC NULLS LAST, year ASC NULLS LAST) AS rn FROM g
) WHERE rn = 1
"""
TOP_COUNTRY = LINES_WITH + f"""
SELECT country, {_REVENUE} FROM kept GROUP BY 1 ORDER BY revenue DESC, country ASC NULLS LAST LIMIT 1
"""
TOP_MANUAL_COUNTRY = LINES_WITH + f"""
SELECT country, {_REVENUE} FROM typed WHERE stock_code = 'M' GROUP BY 1
ORDER BY revenue DESC, country ASC NULLS LAST LIMIT 1
"""
TOP_INVOICE_VALUE = LINES_WITH + f"""
SELECT invoice_no, {_REVENUE} FROM kept GROUP BY 1 ORDER BY revenue DESC, invoice_no ASC NULLS LAST LIMIT 1
"""
TOP_INVOICE_ITEMS = LINES_WITH + f"""
SELECT invoice_no, {_QUANTITY} FROM kept GROUP BY 1 ORDER BY quantity DESC, invoice_no ASC NULLS LAST LIMIT 1
"""
TOP_CUSTOMER = """
SELECT customer_id, count(*) AS lines FROM invoice_lines WHERE customer_id IS NOT NULL GROUP BY 1
ORDER BY lines DESC, customer_id ASC NULLS LAST LIMIT 1
"""

RULE_CODES = r"""
WITH flagged AS (
  SELECT
    CASE WHEN starts_with(invoice_no, 'C') THEN 'C' WHEN regexp_matches(invoice_no, '^[0-9]*$') THEN 'OK' ELSE 'F' END
      AS qa_invoice_no,
    CASE WHEN NOT regexp_matches(stock_code, '[a-zA-Z0-9]{5}') THEN 'F' ELSE 'OK' END AS qa_stock_code,
    CASE WHEN description IS NULL OR description = '' THEN 'M' ELSE 'OK' END AS qa_description,
    CASE WHEN NOT regexp_matches(quantity, '[0-9]') THEN 'N' ELSE 'OK' END AS qa_quantity,
    CASE WHEN NOT regexp_matches(customer_id, '[a-zA-Z0-9]{5}') THEN 'F' ELSE 'OK' END AS qa_customer_id,
    CASE WHEN country IS NULL OR country = '' THEN 'M' ELSE 'OK' END AS qa_country
  FROM invoice_lines
)
SELECT flag, code, count(*) AS rows FROM (UNPIVOT flagged ON COLUMNS(*) INTO NAME flag VALUE code) GROUP BY flag, code
"""

NULL_PROFILE = r"""
SELECT name AS "column", count(*) FILTER (WHERE value IS NULL) AS nulls,
       count(*) FILTER (WHERE value IS NULL OR regexp_matches(value, '^[ \t]*$')) AS blanks
FROM invoice_lines UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
GROUP BY name
"""

CLEANSED_LINES = LINES_WITH + """
SELECT invoice_no, stock_code, description, coalesce(qty, 0)::INTEGER AS quantity, ts::TIMESTAMP AS invoice_date,
  price AS unit_price, customer_id, country, (price * coalesce(qty, 0))::DECIMAL(29,3) AS sale_value,
  greatest(coalesce(qty, 0), 0)::INTEGER AS quantity_pos, price_pos::DECIMAL(18,3) AS unit_price_pos
FROM typed
"""
