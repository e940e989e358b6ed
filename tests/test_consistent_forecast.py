from collections import defaultdict

import numpy as np

from orderlake.plans.consistent_forecast import consistent_sales_forecast, reconciled
from orderlake.plans.sales import CATEGORIES_CTE, ORDER_CUSTOMER_CTE, SALES_LINES_CTE
from orderlake.plans.sqltext import week
from orderlake.plans.stock_levels import stock_levels_by_state
from tests.oracle import duck

UNITS = f"WITH {SALES_LINES_CTE}, {CATEGORIES_CTE}, {ORDER_CUSTOMER_CTE}, l AS (SELECT *, {week('purchased_at')} AS w FROM sl LEFT JOIN pc USING (product_id) LEFT JOIN oc USING (order_id))"


def test_reconciling_is_weighted_least_squares(spark):
    own = {"a": {"p": 4.0, "q": 1.0, "r": 0.5}, "b": {"s": 3.0}, "c": {"t": 2.0, "u": 6.0}}
    categories, total = {"a": 9.0, "b": 2.0, "c": 7.0}, 30.0
    rows = [(c, p, 1, v) for c, products in own.items() for p, v in products.items()]
    found = reconciled(
        spark.createDataFrame(rows, "category string, product_id string, week_start int, forecast double"),
        spark.createDataFrame([(c, 1, v) for c, v in categories.items()], "category string, week_start int, forecast double"),
        spark.createDataFrame([(1, total)], "week_start int, forecast double"),
    )
    sums = np.vstack([np.eye(len(rows)), [[float(r[0] == c) for r in rows] for c in categories], np.ones(len(rows))])
    base = np.array([r[3] for r in rows] + [*categories.values(), total])
    solved = np.linalg.lstsq(sums / np.sqrt(base)[:, None], np.sqrt(base), rcond=None)[0]
    assert np.allclose([r.forecast_units for r in found[0].orderBy("product_id").collect()], solved)
    assert np.allclose(found[2].first().forecast_units, solved.sum())


def _by_four_weeks(con, columns, of):
    """``of`` the units in the four weeks before each test week, by its key and week."""
    return {tuple(r[:-1]): r[-1] for r in con.sql(f"""{UNITS}, t AS (SELECT DISTINCT w FROM l WHERE w IS NOT NULL ORDER BY w DESC LIMIT 4),
        u AS (SELECT {columns}, w, COUNT(*) AS n FROM l GROUP BY ALL)
        SELECT {columns}, t.w, {of} FROM t JOIN u ON u.w BETWEEN t.w - 28 AND t.w - 7 GROUP BY ALL""").fetchall()}


def test_levels_add_up_and_beat_the_four_week_mean(spark, sf_large):
    con = duck(sf_large)
    rows = consistent_sales_forecast(spark, sf_large).collect()
    sums = defaultdict(lambda: [0.0, 0.0, 0.0])
    for r in rows:
        assert r.forecast_units >= 0
        for key in {(r.english_category_name, r.week_start), ("all", r.week_start)} if r.level != "total" else {("all", r.week_start)}:
            sums[key][("product", "category", "total").index(r.level)] += r.forecast_units
    for (category, _), (products, categories, total) in sums.items():
        assert np.isclose(products, categories) and (category != "all" or np.isclose(products, total))

    past = [r for r in rows if r.actual_units is not None]
    assert len({r.week_start for r in rows}) == 5 and len({r.week_start for r in past}) == 4
    levels = {"product": ("product_id", lambda r: (r.product_id, r.week_start)), "category": ("english_category_name", lambda r: (r.english_category_name, r.week_start))}
    for level, (column, key) in levels.items():
        means = _by_four_weeks(con, column, "SUM(n) / 4")
        own = [r for r in past if r.level == level]
        error = np.mean([abs(r.forecast_units - r.actual_units) for r in own])
        assert error < np.mean([abs(means.get(key(r), 0) - r.actual_units) for r in own])
        assert sum(r.actual_units for r in own) == sum(r.actual_units for r in past if r.level == "total") > 1000
    total = [r for r in past if r.level == "total"]
    assert abs(sum(r.forecast_units for r in total) / sum(r.actual_units for r in total) - 1) < 0.25


def test_stock_costs_less_than_the_four_week_peak(spark, sf_large):
    peaks = _by_four_weeks(duck(sf_large), "customer_state, english_category_name", "MAX(n)")
    rows = stock_levels_by_state(spark, sf_large).collect()
    past = [r for r in rows if r.actual_units is not None]
    cost = lambda stock, units: 0.9 * max(0, units - stock) + 0.1 * max(0, stock - units)
    ours = sum(cost(r.stock_units, r.actual_units) for r in past)
    assert sum(r.actual_units for r in past) > 1000 and len({r.week_start for r in rows}) == 5
    assert ours < sum(cost(peaks.get((r.customer_state, r.english_category_name, r.week_start), 0), r.actual_units) for r in past)
