"""Predictions of who buys again: better than the last purchase alone, and blind to what they predict."""

import datetime as dt

import numpy as np

from tests.helpers import data_dir, spark_rows
from tillcraft.operators.retention import purchase_days, return_scores
from tillcraft.plans.mining import predict_customer_return
from tillcraft.plans.warehouse import warehouse


def share_in_order(buyers, others):
    """Share of pairs in which the buyer is ahead; ties count half."""
    buyers, others = np.array(buyers)[:, None], np.array(others)[None]
    return (buyers > others).mean() + (buyers == others).mean() / 2


def test_scores_beat_the_last_purchase(spark, tmp_path):
    path = data_dir("sf0.01")
    found = predict_customer_return(spark, path, target=str(tmp_path)).collect()
    days = purchase_days(warehouse(spark, path).sales_lines).toPandas()
    held_out = max(days.day) - dt.timedelta(days=89)
    last = days[days.day < held_out].groupby("customer_id").day.max()
    later = set(days[days.day >= held_out].customer_id)
    assert sorted(r.customer_id for r in found) == sorted(last.index)
    assert all(r.bought == (r.customer_id in later) and 0 <= r.score <= 1 for r in found)
    by_score = share_in_order([r.score for r in found if r.bought], [r.score for r in found if not r.bought])
    by_last = share_in_order([last[r.customer_id].toordinal() for r in found if r.bought],
                             [last[r.customer_id].toordinal() for r in found if not r.bought])
    assert by_score > by_last + 0.03
    assert spark.read.parquet(str(tmp_path / "scores")).count() == days.customer_id.nunique()


def test_later_purchases_do_not_change_a_score(spark):
    day = dt.date(2019, 1, 1)
    old = [(customer, day - dt.timedelta(days=customer * 7 + 40 * n), 1) for customer in range(1, 30) for n in range(1, 9)]
    later = [(customer, day + dt.timedelta(days=5), 3) for customer in (1, 2, 99)]
    layout = "customer_id long, day date, orders long"
    scores = {r.customer_id: r.score for r in return_scores(spark.createDataFrame(old, layout), day).collect()}
    again = {r.customer_id: (r.score, r.bought) for r in return_scores(spark.createDataFrame(old + later, layout), day).collect()}
    assert {c: s for c, (s, _) in again.items()} == scores and {c for c, (_, bought) in again.items() if bought} == {1, 2}


def test_new_shops_and_no_sales(spark):
    layout = "customer_id long, day date, orders long"
    new = spark.createDataFrame([(1, dt.date(2019, 1, 1), 1)], layout)
    assert spark_rows(return_scores(new, dt.date(2019, 1, 2))) == [(1, 0.5, False)]
    assert return_scores(new.limit(0), dt.date(2019, 1, 2)).isEmpty()
