"""Predictions of lost listeners against what they did next."""

from __future__ import annotations

import random

from tests.conftest import sf_dir
from tunestar.plans import churn
from tunestar.session import prepare

DAY = 86_400_000
DDL = "userId string, ts long, page string, level string, sessionId long, itemInSession int"


def test_predictions_order_listeners_by_what_they_did_next(spark):
    prepare(spark)
    # Made-up listeners: each plays on most days, on few of them in the ten days before leaving, and nothing after that.
    draw, rows, cut = random.Random(7), [], 70
    for user in range(400):
        leaves = draw.randrange(20, 160)
        for day in range(cut + churn.LOST_DAYS):
            if day < leaves and draw.random() < (0.7 if day < leaves - 10 else 0.25):
                rows += [(str(user), day * DAY + i, "NextSong", "free", user * 1000 + day, i) for i in range(draw.randrange(1, 4))]
    known = spark.createDataFrame([r for r in rows if r[1] < cut * DAY], DDL)
    got = {r.user_id: r.lost_probability for r in churn.listener_churn_prediction(known).collect()}
    stayed = {int(r[0]) for r in rows if r[1] >= cut * DAY}
    lost, kept = [p for u, p in got.items() if u not in stayed], [p for u, p in got.items() if u in stayed]
    ordered = sum((a > b) + (a == b) / 2 for a in lost for b in kept) / (len(lost) * len(kept))
    assert len(lost) > 20 and len(kept) > 100 and ordered > 0.8, (len(lost), len(kept), ordered)


def test_every_recently_active_listener_gets_a_probability(spark):
    got = churn.run_listener_churn_prediction(spark, sf_dir("sf0.01")).collect()
    assert len(got) > 50 and len({r.user_id for r in got}) == len(got)
    assert all(0 < r.lost_probability < 1 and 1 <= r.idle_days <= churn.ACTIVE_DAYS for r in got)


def test_snapshots_hold_what_was_known_then(spark):
    # Made-up log of 43 days: listener 1 plays on the first day, 2 also on the last, 3 only opens a page.
    rows = [("1", 0, "NextSong", "free", 1, 0), ("2", 0, "NextSong", "free", 2, 0), ("2", 5, "NextSong", "free", 2, 1),
            ("2", 42 * DAY, "NextSong", "paid", 3, 0), ("3", 1, "Home", "free", 4, 0), ("x", 1, "NextSong", "free", 5, 0)]
    got = {(r.user_id, r.weeks_ago): (r.plays, r.idle_days, r.paid, r.lost) for r in churn.listener_snapshots(spark.createDataFrame(rows * 2, DDL)).collect()}
    early = {(u, k): (n, 43 - 7 * k, 0, 1) for u, n in ((1, 1), (2, 2)) for k in (3, 4, 5, 6)}
    assert got == early | {(2, 0): (1, 1, 1, None)}


def test_without_outcomes_nothing_is_predicted(spark):
    prepare(spark)
    assert churn.listener_churn_prediction(spark.createDataFrame([], DDL)).collect() == []
    one = churn.listener_churn_prediction(spark.createDataFrame([("1", 0, "NextSong", "free", 1, 0)], DDL)).collect()
    assert [(r.user_id, r.lost_probability, r.idle_days) for r in one] == [(1, None, 1)]
