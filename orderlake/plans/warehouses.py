"""Choosing the states in which to keep stock, so that freight to customers is lowest."""

from __future__ import annotations

from itertools import combinations, islice

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.plans.sales import order_customer, table

#: A route needs this many lines for a mean of its own.
MIN_ROUTE_LINES = 10


def freight_routes(spark: SparkSession, folder: str) -> DataFrame:
    """``seller_state, customer_state, lines, freight``: lines sold and their summed freight; at most one row per two states."""
    items = table(spark, folder, "order_items").distinct().where("freight_value is not null")
    buyers = order_customer(table(spark, folder, "shop_orders"), table(spark, folder, "customers"), ["customer_state"])
    sellers = table(spark, folder, "sellers").select("seller_id", "seller_state")
    routed = items.join(buyers, "order_id").join(sellers, "seller_id")
    return routed.groupBy("seller_state", "customer_state").agg(F.count("*").alias("lines"), F.sum("freight_value").alias("freight"))


def cheapest_sites(costs: np.ndarray, demand: np.ndarray, k: int) -> tuple[int, ...]:
    """The ``k`` rows of ``costs`` (site by customer) that serve all ``demand`` at the lowest cost.

    Every choice is weighed, some thousand at a time.  That is exact, and quick for
    the few dozen states of a country.
    """
    best, chosen = np.inf, ()
    choices = combinations(range(len(costs)), min(k, len(costs)))
    while part := list(islice(choices, 5000)):
        totals = costs[np.array(part)].min(axis=1) @ demand
        if totals.min() < best:
            best, chosen = totals.min(), part[int(totals.argmin())]
    return chosen


def warehouse_states(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The warehouse state that would serve each customer state, with freight per line today and as planned.

    Lines are summed per route on Spark; only routes between states, some hundred
    rows whatever the sales, are weighed here.
    """
    routes = freight_routes(spark, folder).collect()
    schema = "customer_state string, lines long, current_freight double, warehouse_state string, planned_freight double"
    if not routes:
        return spark.createDataFrame([], schema)
    sites, customers = (sorted({r[column] for r in routes}) for column in ("seller_state", "customer_state"))
    lines, freight = np.zeros((2, len(sites), len(customers)))
    for r in routes:
        at = sites.index(r["seller_state"]), customers.index(r["customer_state"])
        lines[at], freight[at] = r["lines"], r["freight"]
    means = freight / np.maximum(lines, 1)
    known = lines >= MIN_ROUTE_LINES
    costs = np.where(known, means, means[known].max() if known.any() else means.max())
    demand = lines.sum(axis=0)
    chosen = np.array(cheapest_sites(costs, demand, k))
    server = chosen[costs[chosen].argmin(axis=0)]
    rows = [
        (state, int(demand[i]), float(freight[:, i].sum() / demand[i]), sites[server[i]], float(costs[server[i], i]))
        for i, state in enumerate(customers)
    ]
    return spark.createDataFrame(rows, schema)
