"""The daily mart on hand-computed cases and against a row-by-row pairing."""

import collections
import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

from paymart.operators.metrics import global_metrics_for_days
from paymart.schemas import CURRENCIES_DDL, TRANSACTIONS_DDL

D1, D2 = dt.date(2022, 10, 1), dt.date(2022, 10, 2)


def ts(text):
    return dt.datetime.fromisoformat(text)


def tx_row(op, src, dst, cur, status, amount, when):
    t = ts(when)
    return (op, src, dst, cur, "c", status, "t", amount, t, t.date())


TX = [
    tx_row("a", 1, 2, 410, "done", 100, "2022-10-01 00:00:00"),
    tx_row("b", 1, 3, 410, "done", -30, "2022-10-01 12:00:00"),
    tx_row("c", 2, 3, 410, "done", 1, "2022-10-01 23:59:59"),
    tx_row("d", 0, 3, 410, "done", 999, "2022-10-01 01:00:00"),
    tx_row("e", 1, -1, 410, "done", 999, "2022-10-01 01:00:00"),
    tx_row("f", None, 3, 410, "done", 999, "2022-10-01 01:00:00"),
    tx_row("g", 1, 2, 410, "DONE", 999, "2022-10-01 01:00:00"),
    tx_row("a", 1, 2, 410, "queued", 100, "2022-10-01 00:00:00"),
    tx_row("h", 1, 2, 420, "done", 50, "2022-10-01 01:00:00"),
    tx_row(None, 2, 1, 420, "done", 5, "2022-10-01 01:00:00"),
    tx_row("i", 1, 2, 430, "done", 10, "2022-10-01 01:00:00"),
    tx_row("j", 1, 2, 440, "done", None, "2022-10-01 01:00:00"),
    tx_row("k", 1, 2, 450, "done", 8, "2022-10-01 01:00:00"),
    tx_row("l", 1, 2, None, "done", 7, "2022-10-01 01:00:00"),
    tx_row("m", 1, 2, 410, "done", 10, "2022-10-02 00:00:00"),
]
RATES = [
    (ts("2022-10-01 00:00:00"), 410, 420, Decimal("1.015")),
    (ts("2022-10-01 00:00:00"), 410, 430, Decimal("9")),
    (ts("2022-10-01 00:00:00"), 420, 410, Decimal("0.5")),
    (ts("2022-10-01 00:00:00"), 430, 420, Decimal("2")),
    (ts("2022-10-01 12:00:00"), 430, 420, Decimal("3")),
    (ts("2022-10-01 00:00:00"), 450, 420, None),
]
EXPECTED = {
    (D1, 410): (Decimal("72.07"), 3, Decimal("1.5000"), 2),
    (D1, 420): (Decimal("55.00"), 1, Decimal("0.5000"), 2),
    (D1, 430): (Decimal("50.00"), 2, Decimal("2.0000"), 1),
    (D1, 440): (None, 1, Decimal("1.0000"), 1),
    (D1, 450): (Decimal("8.00"), 1, Decimal("1.0000"), 1),
    (D1, None): (Decimal("7.00"), 1, Decimal("1.0000"), 1),
    (D2, 410): (Decimal("10.00"), 1, Decimal("1.0000"), 1),
}


def mart_of(spark, tx, rates, start, end, approx=False):
    txs = spark.createDataFrame(tx, TRANSACTIONS_DDL)
    rts = spark.createDataFrame(rates, CURRENCIES_DDL)
    rows = global_metrics_for_days(txs, rts, start, end, approx_senders=approx).collect()
    return {(r[0], r[1]): tuple(r[2:]) for r in rows}


def test_hand_computed_edge_cases(spark):
    assert mart_of(spark, TX, RATES, D1, D2) == EXPECTED


def test_one_day_equals_its_share_of_the_range(spark):
    day = mart_of(spark, TX, RATES, D2, D2)
    assert day == {k: v for k, v in EXPECTED.items() if k[0] == D2}


def pairing(tx, rates, days):
    """The mart by pairing every kept payment with every same-day target rate."""
    by_key = collections.defaultdict(list)
    for when, cur, with_, rate in rates:
        if with_ == 420 and when is not None:
            by_key[(cur, when.date())].append(rate)
    groups = {}
    for op, src, dst, cur, _, status, _, amount, _, day in tx:
        if day not in days or status != "done" or not (src and src > 0) or not (dst and dst > 0):
            continue
        g = groups.setdefault((day, cur), [None, 0, set()])
        matched = by_key.get((cur, day), []) if cur is not None else []
        for rate in matched or [None]:
            if amount is not None:
                g[0] = (g[0] or Decimal(0)) + amount * (rate if rate is not None else Decimal(1))
            g[1] += op is not None
        g[2].add(src)
    out = {}
    for key, (total, cnt, senders) in groups.items():
        amount_total = total.quantize(Decimal("0.01"), ROUND_HALF_UP) if total is not None else None
        avg = (Decimal(cnt) / len(senders)).quantize(Decimal("0.0001"), ROUND_HALF_UP)
        out[key] = (amount_total, cnt, avg, len(senders))
    return out


def random_case(seed):
    rnd = random.Random(seed)
    days = [D1 + dt.timedelta(days=i) for i in range(4)]
    codes = [410, 420, 430, None]
    tx = []
    for i in range(400):
        day = rnd.choice(days + [None])
        when = dt.datetime.combine(day, dt.time(rnd.randrange(24))) if day else None
        row = (
            rnd.choice([f"op{i}", f"op{i % 7}", None]),
            rnd.choice([9000001, 9000001, 5, 6, 0, -3, None]),
            rnd.choice([7, 8, 0, None]),
            rnd.choice(codes),
            "c",
            rnd.choice(["done", "done", "queued", "done "]),
            "t",
            rnd.choice([rnd.randrange(-5000, 5000), None, 3_000_000_000]),
            when,
            day,
        )
        tx.extend([row] * rnd.choice([1, 1, 2]))
    rates = []
    for day in days:
        for cur in (410, 430, None):
            for hour in rnd.choice([[], [0], [0, 12], [0, 0]]):
                rate = rnd.choice([Decimal(rnd.randrange(1, 10**7)) / 10**6, None])
                rates.append((dt.datetime.combine(day, dt.time(hour)), cur, rnd.choice([420, 420, 410]), rate))
    return tx, rates, days


def test_matches_row_by_row_pairing_on_random_data(spark):
    for seed in range(3):
        tx, rates, days = random_case(seed)
        assert mart_of(spark, tx, rates, days[0], days[-1]) == pairing(tx, rates, set(days))


def test_sketched_senders_stay_within_the_stated_error(spark):
    tx = []
    for i in range(30000):
        sender = 9000001 if i % 3 == 0 else 100 + i % 12000
        tx.append(tx_row(f"op{i}", sender, 2, 410 + 10 * (i % 3 == 1), "done", 10, "2022-10-01 10:00:00"))
    tx += [tx_row(f"s{i}", 50 + i, 2, 490, "done", 1, "2022-10-01 10:00:00") for i in range(15)]
    exact = mart_of(spark, tx, RATES, D1, D1)
    approx = mart_of(spark, tx, RATES, D1, D1, approx=True)
    assert exact.keys() == approx.keys()
    for key, (amount, cnt, _, senders) in exact.items():
        a_amount, a_cnt, _, a_senders = approx[key]
        assert (a_amount, a_cnt) == (amount, cnt)
        assert abs(a_senders - senders) <= (1 if senders < 20 else 0.05 * senders)
