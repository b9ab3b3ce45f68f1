"""Per-card history operators against a brute-force computation over small
rows built here: several cards, a null card, equal timestamps, null amounts
and rows on both sides of day boundaries."""

import datetime as dt
import math
import random

import pytest

from txnguard.operators.history import card_timeline, trailing_counts, velocity

SCHEMA = "record_index long, cc_num string, trans_date_trans_time timestamp, amt double"


def _rows(seed=7, n=300):
    rng = random.Random(seed)
    t0 = dt.datetime(2026, 3, 1, 22, 0, 0)
    rows = []
    for i in range(n):
        card = rng.choice(["A", "A", "A", "B", "C", None])
        t = t0 + dt.timedelta(seconds=rng.choice([0, 1, 59, 3599, 3600, 3601, 7200, 86399, 86400,
                                                  90000, 200000]) * rng.randint(0, 3))
        amt = None if rng.random() < 0.1 else round(rng.uniform(-5, 500), 2)
        rows.append((i, card, t, amt))
    return rows


@pytest.fixture(scope="module")
def rows():
    return _rows()


def _by_card(rows):
    cards = {}
    for r in rows:
        if r[1] is not None:
            cards.setdefault(r[1], []).append(r)
    for v in cards.values():
        v.sort(key=lambda r: (r[2], r[0]))
    return cards


def _std(xs):
    if len(xs) < 2:
        return None
    m = sum(xs) / len(xs)
    return math.sqrt(sum((x - m) ** 2 for x in xs) / (len(xs) - 1))


def _close(a, b):
    return (a is None and b is None) or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9,
                                                                                          abs_tol=1e-7))


def test_card_timeline_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r["record_index"]: r for r in card_timeline(df).collect()}
    cards = _by_card(rows)
    assert len(got) == sum(len(v) for v in cards.values())
    for seq in cards.values():
        whole = [r[3] for r in seq if r[3] is not None]
        for i, r in enumerate(seq):
            g = got[r[0]]
            assert g["prev_ts"] == (seq[i - 1][2] if i else None)
            upto = [x[3] for x in seq[: i + 1] if x[3] is not None]
            assert g["card_n"] == len(whole) and g["n_to_date"] == len(upto)
            assert _close(g["card_avg"], sum(whole) / len(whole) if whole else None)
            assert _close(g["card_std"], _std(whole))
            assert _close(g["avg_to_date"], sum(upto) / len(upto) if upto else None)
            assert _close(g["std_to_date"], _std(upto))


def test_velocity_defaults_first_row_to_a_day(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    out = velocity(df).collect()
    for r in out:
        if r["prev_ts"] is None:
            assert r["time_since_last_transaction"] == 24.0 and r["is_rapid_transaction"] == 0
        else:
            h = (r["trans_date_trans_time"] - r["prev_ts"]).total_seconds() / 3600
            assert _close(r["time_since_last_transaction"], h)
            assert r["is_rapid_transaction"] == int(h < 1) and r["is_very_rapid"] == int(h < 0.1)


def test_trailing_counts_match_brute_force(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r["record_index"]: r for r in trailing_counts(df).collect()}
    cards = _by_card(rows)
    for seq in cards.values():
        for r in seq:
            s = r[2].timestamp()
            hour = sum(1 for x in seq if s - 3600 <= x[2].timestamp() <= s - 1)
            day = sum(1 for x in seq if s - 86400 <= x[2].timestamp() <= s - 1)
            assert (got[r[0]]["transactions_last_hour"], got[r[0]]["transactions_last_day"]) == (hour, day)
    assert len(got) == sum(len(v) for v in cards.values())
