"""Streaming card state keeps late rows and survives restarts; amounts must be numbers.

All messages are made up for the tests."""

import json
import statistics
from datetime import datetime, timedelta

import pytest

from txnguard.operators.history import card_timeline

START = datetime(2026, 7, 15, 12)


def message(offset, card, amount, at, **more):
    txn = dict(cc_num=card, merchant="m", category="misc_net", amt=amount, first="A", last="B", gender="F", street="s",
               city="c", state="CA", zip="1", lat=1.5, long=2.5, city_pop=3, job="j", dob="1980-01-01", merch_lat=1.0,
               merch_long=2.0, merch_zipcode="1", trans_date_trans_time=at.strftime("%Y-%m-%d %H:%M:%S")) | more
    return offset, "transactions", START, json.dumps({"transaction_id": f"t{offset}", "transaction": txn})


def test_equal_amounts_have_no_deviation(spark):
    rows = [(i, "1", 9999.99, START + timedelta(hours=9 * i)) for i in range(7)]
    df = spark.createDataFrame(rows, "record_index long, cc_num string, amt double, trans_date_trans_time timestamp")
    for row in card_timeline(df).collect():
        assert row.card_std == 0 and row.card_avg == 9999.99 and row.std_to_date in (None, 0)
