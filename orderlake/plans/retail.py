"""The marketplace preset: raw table schemas, the bronze and silver rules, and the
per-order roll-ups and joins that build the order-line sales table.

Everything here is data (rule mappings) plus lazy DataFrame plans; nothing
runs until a caller writes or collects.  Tables are passed as a catalog dict
keyed by the raw table names below.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from orderlake.operators.aggregate import aggregate
from orderlake.operators.columns import (
    apply_per_table,
    categorize,
    drop_columns,
    rename_columns,
    select_columns,
    title_case_columns,
    to_timestamps,
)
from orderlake.operators.joins import bounded_broadcast, chain_join, lookup_join

S, L, D = T.StringType(), T.LongType(), T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Declared schemas of the eight raw tables, as the export delivers them.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "shop_orders": _schema(
        ("order_id", S), ("customer_id", S), ("order_status", S),
        ("order_purchase_timestamp", S), ("order_approved_at", S),
        ("order_delivered_carrier_date", S), ("order_delivered_customer_date", S),
        ("order_estimated_delivery_date", S),
    ),
    "order_items": _schema(
        ("order_id", S), ("order_item_id", L), ("product_id", S), ("seller_id", S),
        ("shipping_limit_date", S), ("price", D), ("freight_value", D),
    ),
    "order_payments": _schema(
        ("order_id", S), ("payment_sequential", L), ("payment_type", S),
        ("payment_installments", L), ("payment_value", D),
    ),
    "order_reviews": _schema(
        ("review_id", S), ("order_id", S), ("review_score", L), ("review_comment_title", S),
        ("review_comment_message", S), ("review_creation_date", S), ("review_answer_timestamp", S),
    ),
    "customers": _schema(
        ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", S),
        ("customer_city", S), ("customer_state", S),
    ),
    "sellers": _schema(
        ("seller_id", S), ("seller_zip_code_prefix", S), ("seller_city", S), ("seller_state", S),
    ),
    "products": _schema(
        ("product_id", S), ("product_category_name", S), ("product_name_lenght", L),
        ("product_description_lenght", L), ("product_photos_qty", L), ("product_weight_g", L),
        ("product_length_cm", L), ("product_height_cm", L), ("product_width_cm", L),
    ),
    "category_translation": _schema(
        ("product_category_name", S), ("product_category_name_english", S),
    ),
}
RAW_TABLES = tuple(RAW_SCHEMAS)

# Bronze: text columns parsed to timestamps, per table.
TIMESTAMP_COLUMNS: dict[str, list[str]] = {
    "shop_orders": [
        "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
        "order_delivered_customer_date", "order_estimated_delivery_date",
    ],
    "order_items": ["shipping_limit_date"],
    "order_reviews": ["review_creation_date", "review_answer_timestamp"],
}
# Bronze: columns marked as categories, per table.
CATEGORY_COLUMNS: dict[str, list[str]] = {
    "products": ["product_category_name"],
    "category_translation": ["product_category_name", "product_category_name_english"],
}
# Silver: city names title-cased, per table.
CITY_COLUMNS: dict[str, list[str]] = {
    "customers": ["customer_city"],
    "sellers": ["seller_city"],
}
# Silver: the ten columns dropped because the sales table does not need them.
DROPPED_COLUMNS: dict[str, list[str]] = {
    "order_items": ["shipping_limit_date"],
    "order_payments": ["payment_type", "payment_sequential", "payment_installments"],
    "order_reviews": ["review_comment_title", "review_comment_message", "review_answer_timestamp"],
    "shop_orders": [
        "order_delivered_carrier_date", "order_delivered_customer_date",
        "order_estimated_delivery_date",
    ],
}
# Sales table: order-level columns that are dropped after the customer lookup.
GOLD_DROPPED = ["order_status", "customer_id", "customer_unique_id"]
# Sales table: the category columns given to each product.
CATEGORY_RENAMES = {
    "product_category_name": "original_category_name",
    "product_category_name_english": "english_category_name",
}
DEFAULT_PARTITION_COLUMNS = ["english_category_name"]
# Tables whose text fields may hold line breaks (free-text review comments).
MULTILINE_TABLES = ("order_reviews",)


# --- one table at a time -------------------------------------------------

def bronze_table(name: str, df: DataFrame) -> DataFrame:
    """Type one raw table: parse its timestamp text, mark its category columns."""
    if name in TIMESTAMP_COLUMNS:
        df = to_timestamps(df, TIMESTAMP_COLUMNS[name])
    if name in CATEGORY_COLUMNS:
        df = categorize(df, CATEGORY_COLUMNS[name])
    return df


def silver_table(name: str, df: DataFrame) -> DataFrame:
    """Clean one bronze table: title-case its city, drop the columns sales do not need."""
    if name in CITY_COLUMNS:
        df = title_case_columns(df, CITY_COLUMNS[name])
    if name in DROPPED_COLUMNS:
        df = drop_columns(df, DROPPED_COLUMNS[name])
    return df


# --- stages over a catalog --------------------------------------------------

def stage_bronze(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Parse the timestamp columns and mark the category columns of every table."""
    out = apply_per_table(tables, {k: v for k, v in TIMESTAMP_COLUMNS.items()}, to_timestamps)
    return apply_per_table(out, CATEGORY_COLUMNS, categorize)


def stage_silver(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Title-case the cities and drop the unneeded columns; no row is filtered."""
    out = apply_per_table(tables, CITY_COLUMNS, title_case_columns)
    return apply_per_table(out, DROPPED_COLUMNS, drop_columns)


def order_review_mean(reviews: DataFrame) -> DataFrame:
    """Mean non-null review score per order, keeping the name ``review_score``."""
    return aggregate(reviews, "order_id", {"review_score": ("review_score", "mean")})


def order_payment_total(payments: DataFrame) -> DataFrame:
    """``total_payment`` per order: the sum of its payments, 0 if all are null."""
    return aggregate(payments, "order_id", {"total_payment": ("payment_value", "sum")})


def order_item_totals(items: DataFrame) -> DataFrame:
    """Per order: sum of price, sum of freight and the highest line number.

    The item count is the greatest ``order_item_id``, not a row count: lines
    1 and 3 give 3 and a repeated line does not raise it.
    """
    return aggregate(
        items,
        "order_id",
        {
            "total_order_value": ("price", "sum"),
            "total_freight_value": ("freight_value", "sum"),
            "number_of_items_ordered": ("order_item_id", "max"),
        },
    )


def stage_aggregates(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Add the three per-order roll-ups to the catalog."""
    out = dict(tables)
    out["aggregated_reviews"] = order_review_mean(tables["order_reviews"])
    out["aggregated_order_payments"] = order_payment_total(tables["order_payments"])
    out["aggregated_order_items"] = order_item_totals(tables["order_items"])
    return out


# The category translation is a fixed list; this bound is checked before it is broadcast.
MAX_TRANSLATION_ROWS = 100_000


def translate_categories(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Every product with its original and English category; untranslated ones keep a null.

    The translation is broadcast once its size is checked: joining by shuffle
    would hash the products onto a few dozen category keys, one task each.
    """
    small = bounded_broadcast(translation, MAX_TRANSLATION_ROWS)
    joined = lookup_join(products, small, "product_category_name", "left")
    named = rename_columns(joined, CATEGORY_RENAMES)
    return select_columns(named, ["product_id", *CATEGORY_RENAMES.values()])


def attach_sellers(items: DataFrame, sellers: DataFrame) -> DataFrame:
    """Add the seller's columns to each order line; unknown sellers leave nulls."""
    return lookup_join(items, sellers, "seller_id", "left")


def attach_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the customer's columns to each order row; unknown customers leave nulls."""
    return lookup_join(orders, customers, "customer_id", "left")


def attach_products(items: DataFrame, products: DataFrame) -> DataFrame:
    """Add category columns to each order line, dropping lines of unknown products."""
    return lookup_join(items, products, "product_id", "inner")


def join_order_chain(
    orders: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    payment_totals: DataFrame,
    item_totals: DataFrame,
    review_means: DataFrame,
) -> DataFrame:
    """Inner-join orders, lines, payments and the three roll-ups on ``order_id``.

    An order with m lines and n payments gives m x n rows; an order without
    a line, a payment or a review leaves none.  The order-grain tables join
    first and the two fan-out tables last, and since every join shares the
    key each input is shuffled once.
    """
    chained = chain_join(
        [orders, payment_totals, item_totals, review_means, items, payments], "order_id"
    )
    return chained.select(
        *_ordered(orders, items, payments, payment_totals, item_totals, review_means)
    )


def _ordered(*frames: DataFrame, drop: tuple[str, ...] = ()) -> list[str]:
    """Column names of ``frames`` in order, each once, minus ``drop``, quoted for ``select``."""
    cols: list[str] = []
    for df in frames:
        for c in df.columns:
            if c not in cols and c not in drop:
                cols.append(c)
    return [f"`{c}`" for c in cols]


def stage_gold(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Build the order-line sales table from silver tables (roll-ups computed if absent).

    Rows: every order x line x payment of orders with a line, a payment and a
    review, whose product is known, with order totals, mean review, seller,
    customer and category columns (``translated_products``, if given, stands
    in for products and the translation).  Dimension lookups happen at their own
    grain before the fan-out: customers join order rows, products and sellers
    join lines.  Then one shuffle per input on ``order_id`` feeds a chain of
    merge joins that needs no further exchange.
    """
    if "aggregated_order_items" not in tables:
        tables = stage_aggregates(tables)
    if "translated_products" in tables:
        products = tables["translated_products"]
    else:
        products = translate_categories(tables["products"], tables["category_translation"])
    lines = attach_sellers(attach_products(tables["order_items"], products), tables["sellers"])
    orders = attach_customers(tables["shop_orders"], tables["customers"])
    payments = tables["order_payments"]
    agg_pay = tables["aggregated_order_payments"]
    agg_items = tables["aggregated_order_items"]
    agg_reviews = tables["aggregated_reviews"]
    chained = chain_join([orders, agg_pay, agg_items, agg_reviews, lines, payments], "order_id")
    cols = _ordered(
        tables["shop_orders"], tables["order_items"], payments, agg_pay, agg_items, agg_reviews,
        tables["sellers"], tables["customers"], products,
        drop=tuple(GOLD_DROPPED),
    )
    return chained.select(*cols)


GOLD_SCHEMA = _schema(
    ("order_id", S), ("order_purchase_timestamp", T.TimestampNTZType()),
    ("order_approved_at", T.TimestampNTZType()), ("order_item_id", L), ("product_id", S),
    ("seller_id", S), ("price", D), ("freight_value", D), ("payment_value", D),
    ("total_payment", D), ("total_order_value", D), ("total_freight_value", D),
    ("number_of_items_ordered", L), ("review_score", D), ("seller_zip_code_prefix", S),
    ("seller_city", S), ("seller_state", S), ("customer_zip_code_prefix", S),
    ("customer_city", S), ("customer_state", S), ("original_category_name", S),
    ("english_category_name", S),
)
GOLD_COLUMNS = [f.name for f in GOLD_SCHEMA.fields]
