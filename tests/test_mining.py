"""Basket mining, trend, forecast and segments against brute-force versions."""

import itertools
from collections import Counter

import pandas as pd
import pytest

from tests.helpers import assert_rows_equal, data_dir, duck, spark_rows
from tillcraft.operators import baskets as mb
from tillcraft.operators import forecasting as fc
from tillcraft.plans import mining
from tillcraft.plans.warehouse import warehouse


def brute_force_sets(basket_rows, min_support):
    by_order = {}
    for order_id, product_id in basket_rows:
        by_order.setdefault(order_id, set()).add(product_id)
    n = len(by_order)
    counts = Counter()
    for items in by_order.values():
        items = sorted(items)
        for k in range(1, len(items) + 1):
            for combo in itertools.combinations(items, k):
                counts[combo] += 1
    return {c: v for c, v in counts.items() if v >= min_support * n}, n


@pytest.mark.parametrize("folder,support", [("sf0.001", 0.01), ("odd", 0.005)])
def test_frequent_sets_and_rules_match_enumeration(spark, folder, support):
    lines = warehouse(spark, data_dir(folder)).sales_lines
    b = mb.baskets(lines)
    expected, n = brute_force_sets([tuple(r) for r in b.collect()], support)
    sets, n_spark = mb.frequent_itemsets(b, support)
    got = {tuple(r["items"]): r["orders"] for r in sets.collect()}
    assert n_spark == n and got == expected
    assert any(len(k) >= 2 for k in got)
    rules = {(tuple(r.antecedent), r.consequent): r for r in
             mb.association_rules(sets, n, 0.1).collect()}
    exp_rules = {}
    for items, both in expected.items():
        if len(items) < 2:
            continue
        for c in items:
            ante = tuple(i for i in items if i != c)
            conf = both / expected[ante]
            if conf >= 0.1:
                exp_rules[(ante, c)] = (both / n, conf, conf / (expected[(c,)] / n))
    assert set(rules) == set(exp_rules)
    for key, (s, c, lift) in exp_rules.items():
        r = rules[key]
        assert r.support == pytest.approx(s) and r.confidence == pytest.approx(c)
        assert r.lift == pytest.approx(lift)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_trend_matches_sql(spark, folder):
    path = data_dir(folder)
    actual = spark_rows(mining.product_revenue_trend(spark, path))
    expected = duck(path).execute(mining.PRODUCT_REVENUE_TREND_SQL).fetchall()
    assert_rows_equal(actual, expected, tol=1e-6)


def test_forecast_matches_pandas(spark):
    lines = warehouse(spark, data_dir("sf0.001")).sales_lines
    pdf = lines.select("product_id", "order_date", "sale").toPandas()
    pdf["d"] = pdf["order_date"].dt.normalize()
    pdf["sale"] = pdf["sale"].astype(float)
    daily = pdf.groupby(["product_id", "d"])["sale"].sum()
    last = daily.index.get_level_values("d").max()
    expected = {}
    for pid, series in daily.groupby(level=0):
        s = series.droplevel(0)
        days = pd.date_range(s.index.min(), last)
        full = s.reindex(days, fill_value=0.0)
        level = full[full.index > last - pd.Timedelta(days=28)].mean()
        mean = full.mean()
        wd_mean = full.groupby(full.index.weekday).mean()
        for h in range(1, 29):
            d = last + pd.Timedelta(days=h)
            idx = wd_mean.get(d.weekday(), 0.0) / mean if mean > 0 and d.weekday() in wd_mean \
                else 1.0
            expected[(pid, d.date())] = level * idx
    got = {(r.product_id, r.forecast_date): r.forecast_sales
           for r in fc.daily_forecast(lines).collect()}
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, rel=1e-9, abs=1e-9)


def test_segments_cover_every_buyer(spark):
    lines = warehouse(spark, data_dir("odd")).sales_lines
    seg = fc.rfm_segments(lines).toPandas()
    buyers = lines.select("customer_id").distinct().count()
    assert len(seg) == buyers == seg.customer_id.nunique()
    for col in ("r_score", "f_score", "m_score"):
        assert seg[col].between(1, 5).all()
    # More revenue never gives a lower monetary score.
    ordered = seg.sort_values("revenue")
    assert ordered["m_score"].is_monotonic_increasing
    ordered = seg.sort_values("recency_days")
    assert ordered["r_score"].is_monotonic_decreasing
    champions = seg[seg.segment == "Champions"]
    assert ((champions.r_score >= 4) & (champions.f_score >= 4) & (champions.m_score >= 4)).all()
    assert set(seg.segment) <= {"Champions", "Loyal", "Big spenders", "New", "At risk",
                                "Hibernating", "Needs attention"}


def _cut(values, q):
    """Smallest value with at least a q share of values at or below it."""
    s = sorted(values)
    for v in s:
        if sum(1 for x in s if x <= v) >= q * len(s):
            return v
    return s[-1]


def _score(v, cuts):
    return 1 + sum(1 for c in cuts if v > c)


def test_segments_match_exact_quintiles(spark):
    lines = warehouse(spark, data_dir("sf0.001")).sales_lines
    pdf = lines.select("customer_id", "order_id", "order_date", "sale").toPandas()
    pdf["day"] = pdf.order_date.dt.normalize()
    per = pdf.groupby("customer_id").agg(last=("day", "max"), orders=("order_id", "nunique"),
                                         revenue=("sale", "sum"))
    ref = per["last"].max() + pd.Timedelta(days=1)
    per["recency"] = (ref - per["last"]).dt.days
    per["revenue"] = per["revenue"].astype(float)
    qs = [0.2, 0.4, 0.6, 0.8]
    cuts = {c: [_cut(list(per[c]), q) for q in qs] for c in ("recency", "orders", "revenue")}
    got = {x.customer_id: x for x in fc.rfm_segments(lines).collect()}
    assert set(got) == set(per.index)
    for cid, row in per.iterrows():
        g = got[cid]
        assert g.recency_days == row.recency and g.orders == row.orders
        assert g.r_score == 6 - _score(row.recency, cuts["recency"])
        assert g.f_score == _score(row.orders, cuts["orders"])
        assert g.m_score == _score(row.revenue, cuts["revenue"])
