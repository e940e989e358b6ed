"""Reference SQL fragments (DuckDB dialect) shared by the queries' reference SQL.

Each query module keeps its own reference SQL as a constant beside its code;
tests run that SQL in DuckDB over the same Parquet tables and compare.
"""


def ts(col: str) -> str:
    """Zone-free timestamp from ``YYYY-MM-DD[ HH:MM[:SS]]`` text; '' and null give null."""
    return f"CAST(NULLIF({col}, '') AS TIMESTAMP)"


def title(col: str) -> str:
    """Title case: first letter of each run of letters upper, the rest lower."""
    return (
        rf"array_to_string(list_transform(regexp_extract_all({col}, '\p{{L}}+|\P{{L}}+'), "
        rf"lambda r: upper(r[1]) || lower(r[2:])), '')"
    )


def week(col: str) -> str:
    """Monday of the week of a timestamp, as a date."""
    return f"CAST(date_trunc('week', {col}) AS DATE)"


def month(col: str) -> str:
    """First day of the month of a timestamp, as a date."""
    return f"CAST(date_trunc('month', {col}) AS DATE)"


# Per-order roll-ups as the sales table uses them.
ORDER_ROLLUPS = f"""
pt AS (SELECT order_id, CAST(COALESCE(SUM(payment_value), 0) AS DOUBLE) AS total_payment
       FROM order_payments WHERE order_id IS NOT NULL GROUP BY order_id),
it AS (SELECT order_id, CAST(COALESCE(SUM(price), 0) AS DOUBLE) AS total_order_value,
              CAST(COALESCE(SUM(freight_value), 0) AS DOUBLE) AS total_freight_value,
              CAST(MAX(order_item_id) AS BIGINT) AS number_of_items_ordered
       FROM order_items WHERE order_id IS NOT NULL GROUP BY order_id),
rv AS (SELECT order_id, CAST(AVG(review_score) AS DOUBLE) AS review_score
       FROM order_reviews WHERE order_id IS NOT NULL GROUP BY order_id),
pr AS (SELECT p.product_id, p.product_category_name AS original_category_name,
              t.product_category_name_english AS english_category_name
       FROM products p LEFT JOIN category_translation t
         ON p.product_category_name = t.product_category_name)"""

# The order-line sales table.
SALES_TABLE = f"""
WITH {ORDER_ROLLUPS}
SELECT o.order_id, {ts('o.order_purchase_timestamp')} AS order_purchase_timestamp,
       {ts('o.order_approved_at')} AS order_approved_at,
       i.order_item_id, i.product_id, i.seller_id, i.price, i.freight_value, p.payment_value,
       pt.total_payment, it.total_order_value, it.total_freight_value, it.number_of_items_ordered,
       rv.review_score, s.seller_zip_code_prefix, {title('s.seller_city')} AS seller_city,
       s.seller_state, c.customer_zip_code_prefix, {title('c.customer_city')} AS customer_city,
       c.customer_state, pr.original_category_name, pr.english_category_name
FROM shop_orders o
JOIN order_items i ON i.order_id = o.order_id
JOIN order_payments p ON p.order_id = o.order_id
JOIN pt ON pt.order_id = o.order_id
JOIN it ON it.order_id = o.order_id
JOIN rv ON rv.order_id = o.order_id
JOIN pr ON pr.product_id = i.product_id
LEFT JOIN sellers s ON s.seller_id = i.seller_id
LEFT JOIN customers c ON c.customer_id = o.customer_id"""
