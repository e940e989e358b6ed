import random
from itertools import combinations

import numpy as np

from orderlake.plans import association, subtotals, warehouses
from tests.oracle import assert_same_rows, duck


def test_rules_match_counting_every_set(spark):
    rng = random.Random(9)
    kinds = ["a", "b", "c", "d", "e", "é"]
    baskets = [sorted({"a", *rng.choices(kinds, k=rng.randrange(1, 6))}) for _ in range(120)] + [["z"], kinds]
    held = {s: sum(set(s) <= set(b) for b in baskets) for n in range(1, 7) for s in combinations(sorted([*kinds, "z"]), n)}
    expected = []
    for items, buyers in held.items():
        if len(items) > 1 and buyers >= 5:
            for item in items:
                others = tuple(x for x in items if x != item)
                confidence = buyers / held[others]
                expected.append((" + ".join(others), item, buyers, confidence, confidence / (held[(item,)] / len(baskets))))
    assert max(len(row[0]) for row in expected) > 5
    found = association.association_rules(spark.createDataFrame([(b,) for b in baskets], "items array<string>"), min_baskets=5)
    assert_same_rows(map(tuple, found.collect()), expected)
    assert association.association_rules(spark.createDataFrame([], "items array<string>")).count() == 0


def test_baskets_hold_what_people_bought(spark, sf_small):
    expected = duck(sf_small).sql("""
        SELECT c.customer_unique_id, list_sort(list(DISTINCT t.product_category_name_english))
        FROM (SELECT order_id, min(customer_id) AS customer_id FROM shop_orders SEMI JOIN customers USING (customer_id) GROUP BY 1) o
        JOIN customers c USING (customer_id) JOIN order_items i USING (order_id) JOIN products p USING (product_id)
        JOIN category_translation t USING (product_category_name) GROUP BY 1""").fetchall()
    got = association.buyer_baskets(spark, sf_small).collect()
    assert {r.customer_unique_id: sorted(r["items"]) for r in got} == dict(expected)


def test_every_subtotal_with_buyers_within_five_percent(spark, sf_mid):
    exact = duck(sf_mid).sql(subtotals.SALES_WITH_SUBTOTALS_SQL).fetchall()
    got = subtotals.sales_with_subtotals(spark, sf_mid).collect()
    assert_same_rows([(*map(str, r[:6]), *r[6:8]) for r in got], [(*map(str, r[:6]), *r[6:8]) for r in exact])
    buyers = {tuple(map(str, r[:6])): r[8] for r in exact}
    assert all(abs(r.approx_buyers - buyers[tuple(map(str, r[:6]))]) <= 0.05 * buyers[tuple(map(str, r[:6]))] for r in got)


def test_warehouses_serve_at_the_lowest_cost(spark, sf_mid):
    routes = duck(sf_mid).sql("""
        SELECT s.seller_state, c.customer_state, i.freight_value
        FROM (SELECT DISTINCT * FROM order_items WHERE freight_value IS NOT NULL) i JOIN sellers s USING (seller_id)
        JOIN (SELECT order_id, min(customer_id) AS customer_id FROM shop_orders SEMI JOIN customers USING (customer_id) GROUP BY 1) o USING (order_id)
        JOIN customers c USING (customer_id)""").fetchall()
    freight = {}
    for seller, customer, value in routes:
        freight.setdefault((seller, customer), []).append(value)
    means = {route: float(np.mean(values)) for route, values in freight.items() if len(values) >= 10}
    dearest = max(means.values())
    demand = {c: sum(len(v) for (_, to), v in freight.items() if to == c) for c in {to for _, to in freight}}
    cost = lambda chosen, c: min(means.get((s, c), dearest) for s in chosen)
    lowest = min(sum(n * cost(chosen, c) for c, n in demand.items()) for chosen in combinations({s for s, _ in freight}, 3))

    got = warehouses.warehouse_states(spark, sf_mid).collect()
    chosen = {r.warehouse_state for r in got}
    assert {r.customer_state: r.lines for r in got} == demand and len(chosen) <= 3
    assert all(np.isclose(r.planned_freight, cost(chosen, r.customer_state)) for r in got)
    assert np.isclose(sum(r.lines * r.planned_freight for r in got), lowest)
    today = {r.customer_state: r.current_freight for r in got}
    assert all(np.isclose(today[c], np.mean([x for (_, to), v in freight.items() if to == c for x in v])) for c in demand)


def test_fewer_sites_than_asked_for():
    costs, demand = np.array([[1.0, 9.0], [9.0, 1.0]]), np.array([1.0, 1.0])
    assert warehouses.cheapest_sites(costs, demand, 5) == (0, 1)
    assert warehouses.cheapest_sites(costs, np.array([1.0, 3.0]), 1) == (1,)
