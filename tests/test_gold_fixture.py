"""A hand-derived sales table over a small catalog that exercises every join and roll-up rule."""

from orderlake.plans import retail
from tests.oracle import assert_same_rows, rows_of_spark

ORDERS = [("o1", "c1", "delivered"), ("o2", "c2", "canceled"), ("o3", "c1", "delivered"),
          ("o4", "c9", "delivered"), ("o5", "c1", "delivered"), ("o6", "c1", "delivered")]
ITEMS = [("o1", 1, "p1", "s1", 10.0, 1.0), ("o1", 2, "p2", "s2", 20.0, 2.0), ("o2", 3, "p3", "s9", 5.0, None),
         ("o3", 1, "p1", "s1", 7.0, 1.0), ("o4", 1, "p1", "s1", 8.0, 1.0), ("o4", 2, "p9", "s1", 4.0, 1.0),
         ("o5", 1, "p1", "s1", 9.0, 1.0), (None, 1, "p1", "s1", 6.0, 1.0)]
PAYMENTS = [("o1", 30.0), ("o1", 3.0), ("o2", 5.0), ("o3", 8.0), ("o4", 14.0), ("o6", 1.0)]
REVIEWS = [("r1", "o1", 5), ("r2", "o1", 4), ("r3", "o2", None), ("r4", "o4", 3), ("r5", "o5", 2), ("r6", "o6", 1)]
CUSTOMERS = [("c1", "u1", "01000", "recife", "PE"), ("c2", "u2", "02000", "natal", "RN")]
SELLERS = [("s1", "11000", "santos", "SP"), ("s2", "12000", "bauru", "SP")]
PRODUCTS = [("p1", "livros"), ("p2", "jogos"), ("p3", None)]
TRANSLATION = [("livros", "books")]

T1, T2 = ("2021-01-01 00:00:00", None), ("2021-01-01 00:00:00", None)
EXPECTED = [
    ("o1", 1, "p1", "s1", 10.0, 1.0, 30.0, 33.0, 30.0, 3.0, 2, 4.5, "11000", "Santos", "SP", "01000", "Recife", "PE", "livros", "books"),
    ("o1", 1, "p1", "s1", 10.0, 1.0, 3.0, 33.0, 30.0, 3.0, 2, 4.5, "11000", "Santos", "SP", "01000", "Recife", "PE", "livros", "books"),
    ("o1", 2, "p2", "s2", 20.0, 2.0, 30.0, 33.0, 30.0, 3.0, 2, 4.5, "12000", "Bauru", "SP", "01000", "Recife", "PE", "jogos", None),
    ("o1", 2, "p2", "s2", 20.0, 2.0, 3.0, 33.0, 30.0, 3.0, 2, 4.5, "12000", "Bauru", "SP", "01000", "Recife", "PE", "jogos", None),
    ("o2", 3, "p3", "s9", 5.0, None, 5.0, 5.0, 5.0, 0.0, 3, None, None, None, None, "02000", "Natal", "RN", None, None),
    ("o4", 1, "p1", "s1", 8.0, 1.0, 14.0, 14.0, 12.0, 2.0, 2, 3.0, "11000", "Santos", "SP", None, None, None, "livros", "books"),
]


def _catalog(spark):
    s = retail.RAW_SCHEMAS
    orders = [(o, c, st, "2021-01-01 00:00:00", "", None, None, "2021-01-10") for o, c, st in ORDERS]
    items = [(o, n, p, sl, "2021-01-02 00:00:00", pr, fr) for o, n, p, sl, pr, fr in ITEMS]
    payments = [(o, i + 1, "credit_card", 1, v) for i, (o, v) in enumerate(PAYMENTS)]
    reviews = [(r, o, sc, None, None, "2021-01-11", "2021-01-12") for r, o, sc in REVIEWS]
    products = [(p, c, None, None, None, None, None, None, None) for p, c in PRODUCTS]
    raw = {
        "shop_orders": spark.createDataFrame(orders, s["shop_orders"]),
        "order_items": spark.createDataFrame(items, s["order_items"]),
        "order_payments": spark.createDataFrame(payments, s["order_payments"]),
        "order_reviews": spark.createDataFrame(reviews, s["order_reviews"]),
        "customers": spark.createDataFrame(CUSTOMERS, s["customers"]),
        "sellers": spark.createDataFrame(SELLERS, s["sellers"]),
        "products": spark.createDataFrame(products, s["products"]),
        "category_translation": spark.createDataFrame(TRANSLATION, s["category_translation"]),
    }
    return retail.stage_silver(retail.stage_bronze(raw))


def test_hand_derived_sales_table(spark):
    gold = retail.stage_gold(_catalog(spark))
    assert gold.columns == retail.GOLD_COLUMNS
    got = [r[:1] + r[3:] for r in rows_of_spark(gold)]
    assert_same_rows(got, EXPECTED)
    stamps = {(r.order_purchase_timestamp, r.order_approved_at) for r in gold.collect()}
    assert {(str(a), b) for a, b in stamps} == {("2021-01-01 00:00:00", None)}
