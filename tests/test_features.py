"""Feature groups against the same rules in ordinary loops, on made-up clean rows."""

import math
import random
from collections import Counter, defaultdict
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from statistics import mean, stdev

import pytest

from altcredit.operators import features

MONTHS = [(2025, m) for m in (7, 8, 9, 10, 12)] + [(2026, 1)]
PAYMENTS = """user_id string, amount double, merchant_name string, merchant_category string, txn_type string, txn_ts timestamp,
    txn_date date, month int, is_nighttime boolean, is_p2p boolean"""
BILLS = "user_id string, bill_type string, bill_amount double, is_on_time boolean, is_paid boolean, year int, month int"
LOGS = """user_id string, device_id string, device_change_flag boolean, location_lat double, location_lon double,
    session_duration_seconds int"""
PROFILES = "user_id string, bank_account_vintage_months int"


def rounded(x, digits):
    return float(Decimal(repr(x)).quantize(Decimal(1).scaleb(-digits), ROUND_HALF_UP))


def steady(values):
    if not values:
        return None
    return 1 - min(stdev(values) / max(mean(values), 1), 1) if len(values) > 1 else 0.0


@pytest.fixture(scope="module")
def payments(spark):
    draw, rows = random.Random(3), []
    for i in range(600):
        year, month = draw.choice(MONTHS)
        at = datetime(year, month, draw.randint(1, 28), draw.randint(0, 23)) if draw.random() < 0.95 else None
        rows.append((
            f"u{min(draw.randint(0, 12), 8)}", draw.randint(100, 90000) / 100, draw.choice(["p1", "p2", "p3", None]),
            draw.choice(["food", "fuel", "rent"]), draw.choice(["credit", "debit", "debit", "reversal", None]), at, at and at.date(),
            at and at.month, at and at.hour < 6, draw.choice([True, False, None])))
    rows.append(("one", 10.0, "p", "food", "debit", None, None, None, None, True))
    return rows, spark.createDataFrame(rows, PAYMENTS)


def by_user(rows):
    users = defaultdict(list)
    for r in rows:
        users[r[0]].append(r)
    return users


@pytest.mark.parametrize("summed", [False, True])
def test_stability_features(payments, summed):
    rows, table = payments
    measures = features.payment_measures(table)
    found = {r.user_id: r for r in features.stability_features(features.payment_activity(measures) if summed else measures).collect()}
    want = {}
    for user, own in by_user(rows).items():
        months = {}
        for _, amount, _, _, kind, at, *_ in own:
            if at:
                money = months.setdefault((at.year, at.month), [Decimal(0), Decimal(0)])
                if kind:
                    money[kind != "credit"] += Decimal(str(amount))
        if not months:
            continue
        ins, outs = ([float(months[m][i]) for m in sorted(months)] for i in (0, 1))
        net, quarters = [a - b for a, b in zip(ins, outs)], defaultdict(float)
        for (year, month), (money, _) in months.items():
            quarters[year, math.ceil(month / 3)] += float(money)
        ranks = range(1, len(net) + 1)
        spread = sum((r - mean(ranks)) ** 2 for r in ranks)
        slope = sum((r - mean(ranks)) * (n - mean(net)) for r, n in zip(ranks, net)) / spread if spread else 0
        want[user] = (
            steady(ins), (sum(ins) - sum(outs)) / max(sum(ins), 1), slope, mean(outs) / max(mean(ins), 1),
            len({r[2] for r in own if r[4] == "credit" and r[2]}), max(sum(net), 0) / max(mean(outs), 1), steady(list(quarters.values())))
    assert found.keys() == want.keys()
    for user, values in want.items():
        assert found[user][1:] == pytest.approx(values, abs=0.0051 if abs(values[2]) > 1 else 1e-4), user
        assert abs(found[user].income_stability_cv - values[0]) <= 0.000051


@pytest.mark.parametrize("summed", [False, True])
def test_debit_and_night_shares(spark, payments, summed):
    rows, table = payments
    measures = features.payment_measures(table)
    activity = features.payment_activity(measures) if summed else measures
    debits = {r.user_id: tuple(r)[1:] for r in features.debit_features(activity).collect()}
    nights = {r.user_id: r.nighttime_txn_ratio for r in features.night_ratio(activity).collect()}
    for user, own in by_user(rows).items():
        kinds = Counter(r[3] for r in own if r[4] == "debit")
        n = kinds.total()
        entropy = -sum(c / n * math.log(c / n) for c in kinds.values())
        p2p = sum(1 for r in own if r[4] == "debit" and r[9])
        assert debits[user] == pytest.approx((entropy, rounded(p2p / n, 4)), abs=0.000051)
        assert nights[user] == rounded(sum(1 for r in own if r[8]) / len(own), 4)


def test_bill_features(spark):
    draw = random.Random(4)
    kinds = ["electricity", "water", "gas", "rent", "broadband"]
    rows = [(f"u{draw.randint(0, 9)}", draw.choice(kinds), draw.randint(100, 90000) / 100, draw.choice([True, True, False, None]),
             draw.random() < 0.8, *draw.choice(MONTHS)) for _ in range(200)] + [("unpaid", "dth", 5.0, False, False, 2025, 7)]
    found = {r.user_id: r for r in features.bill_features(spark.createDataFrame(rows, BILLS)).collect()}
    for user, own in by_user(rows).items():
        paid, rent = defaultdict(float), [r for r in own if r[1] == "rent"]
        for r in own:
            if r[4]:
                paid[r[5:]] += r[2]
        assert found[user].bill_payment_timeliness_score == rounded(sum(1 for r in own if r[3]) / len(own), 4)
        regular = steady(list(paid.values()))
        assert found[user].upi_bill_regularity == (None if regular is None else pytest.approx(regular, abs=0.000051))
        share = sum(1 for r in rent if r[3]) / len(rent) * steady([r[2] for r in rent]) if rent else None
        assert found[user].rent_payment_consistency == (None if share is None else pytest.approx(share, abs=0.000051))
        on_time = [sum(1 for r in own if r[1] == k and r[3]) for k in kinds[:3] if any(r[1] == k for r in own)]
        assert found[user].utility_payment_streak == (max(on_time) if on_time else None)


def test_digital_features(spark, payments):
    rows = [("u1", "d1", False, 10.0, 20.0, 100), ("u1", "d2", True, 10.001, 20.002, 300), ("u1", "d1", False, None, 20.0, 200),
            ("u2", "d3", None, 0.0, 0.0, None), ("x", "d4", False, 10.0, 20.0, 60), ("x", "d4", False, 50.0, 20.0, 60)]
    profiles = spark.createDataFrame([("u1", 12), ("x", None)], PROFILES)
    found = {r.user_id: r for r in features.digital_features(
        spark.createDataFrame(rows, LOGS), features.payment_measures(payments[1]), profiles).collect()}
    assert found.keys() == {"u1", "u2", "x"}
    apart = 100 * math.hypot(stdev([10, 10.001]), stdev([20, 20.002]))
    assert found["u1"][1:5] == (rounded(2 / 3, 4), 2, pytest.approx(1 - apart, abs=0.000051), 0.5)
    assert (found["u2"].device_consistency_score, found["u2"].location_stability_score, found["u2"].app_engagement_regularity) == (0.0, 0.0, None)
    assert (found["x"].location_stability_score, found["x"].app_engagement_regularity, found["x"].nighttime_txn_ratio) == (0.0, 1.0, None)
    assert found["u1"].account_age_months == 12 and found["u2"].account_age_months is None
