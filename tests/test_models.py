import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from orderlake.plans import forecast as fc
from orderlake.plans.demand import weekly_lines


def _auc(score, label) -> float:
    ranks = pd.Series(score).rank().values
    y = np.asarray(label, bool)
    n1, n0 = y.sum(), len(y) - y.sum()
    return (ranks[y].sum() - n1 * (n1 + 1) / 2) / (n1 * n0)


def test_forecast_rows_and_week(spark, sf_mid):
    out = fc.next_week_forecast(spark, sf_mid).toPandas()
    lines = weekly_lines(spark, sf_mid)
    last = lines.agg(F.max("week_start")).collect()[0][0]
    active = {r[0] for r in lines.where(F.col("week_start") > F.date_sub(F.lit(last), 7 * 13)).select("product_id").distinct().collect()}
    assert set(out.product_id) == active and len(out) == len(active)
    assert (out.week_start == last + pd.Timedelta(days=7)).all()
    assert (out.forecast_units >= 0).all()


def test_backtest_model_not_worse_than_baseline(spark, sf_mid):
    out = fc.forecast_backtest(spark, sf_mid).toPandas()
    assert len(out) == 4
    assert out.mae_model.mean() <= out.mae_baseline.mean()


def test_category_forecast_beats_the_recent_mean_and_adds_up(spark, sf_large):
    out = fc.weekly_category_forecast(spark, sf_large).toPandas()
    assert not out.duplicated(["english_category_name", "week_start"]).any()
    assert out.english_category_name.isna().any() and (out.forecast_units >= 0).all()
    past = out[out.actual_units.notna()]
    assert past.week_start.nunique() == 4 and out.week_start.nunique() == 5
    lines = weekly_lines(spark, sf_large).where(F.col("week_start").isin(past.week_start.unique().tolist())).count()
    assert past.actual_units.sum() <= lines <= past.actual_units.sum() * 1.05  # some weeks are a category's first
    error = lambda column: (past[column] - past.actual_units).abs().mean()
    assert error("forecast_units") <= error("baseline_units")
    assert abs(past.forecast_units.sum() / past.actual_units.sum() - 1) <= 0.25


def test_weekly_features_match_a_brute_force_series(spark, sf_small):
    feats = fc.weekly_product_features(spark, sf_small).toPandas()
    lines = weekly_lines(spark, sf_small).select("product_id", "week_start").toPandas()
    last = lines.week_start.max()
    for product in lines.product_id.value_counts().index[:5]:
        weeks = lines[lines.product_id == product].week_start
        grid = pd.date_range(weeks.min(), last + pd.Timedelta(days=7), freq="7D").date
        units = [int((weeks == w).sum()) for w in grid]
        got = feats[feats.product_id == product].sort_values("week_start")
        assert list(got.week_start) == list(grid)
        assert list(got.units.fillna(-1).astype(int))[:-1] == units[:-1] and pd.isna(got.units.iloc[-1])
        for i, row in enumerate(got.itertuples()):
            prev = units[max(0, i - 4):i]
            assert row.lag1 == (units[i - 1] if i >= 1 else 0)
            assert math.isclose(row.mean4, sum(prev) / 4)
            assert row.sold13 == sum(1 for u in units[max(0, i - 13):i] if u > 0)


def test_weekly_features_match_reference_sql(spark, sf_mid):
    from tests.oracle import assert_same

    assert_same(fc.weekly_product_features(spark, sf_mid), sf_mid, fc.WEEKLY_PRODUCT_FEATURES_SQL)
