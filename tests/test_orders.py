"""Orders: strict decoding, canonical encoding, routing, totals and windows."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from logflow.plans import orders, stores

from .logs import write_logs

GOLDEN_GENERAL = ('{"orderId":12345,"locationId":"store_1234","finalAmount":27.00,"orderType":"GENERAL",'
                  '"orderLineItems":[{"item":"Bananas","count":2,"amount":2.00},'
                  '{"item":"Iphone Charger","count":1,"amount":25.00}],"orderedDateTime":"2022-12-05T08:55:27"}')
GOLDEN_RESTAURANT = ('{"orderId":12345,"locationId":"store_1234","finalAmount":15.00,"orderType":"RESTAURANT",'
                     '"orderLineItems":[{"item":"Pizza","count":2,"amount":12.00},'
                     '{"item":"Coffee","count":1,"amount":3.00}],"orderedDateTime":"2022-12-05T08:55:27"}')

STORE_1234 = {"locationId": "store_1234", "address": {"addressLine1": "1234 Street 1 ", "addressLine2": "",
              "city": "City1", "state": "State1", "zip": "12345"}, "contactNum": "1234567890"}
STORE_4567 = {"locationId": "store_4567", "address": {"addressLine1": "1234 Street 2 ", "addressLine2": "",
              "city": "City2", "state": "State2", "zip": "541321"}, "contactNum": "0987654321"}


def order(oid, loc, amount, otype, when="2022-12-05T08:55:27", items=None):
    body = {"orderId": oid, "locationId": loc, "finalAmount": amount, "orderType": otype,
            "orderLineItems": items or [{"item": "Bananas", "count": 2, "amount": amount}],
            "orderedDateTime": when}
    return json.dumps(body)


def test_golden_encodings_round_trip(spark, tmp_path):
    d = write_logs(spark, tmp_path, {"order_log": [("12345", GOLDEN_GENERAL, 1), ("12345", GOLDEN_RESTAURANT, 2)]})
    got = sorted(r["value"] for r in orders.order_log_encode(spark, d).collect())
    assert got == sorted([GOLDEN_GENERAL, GOLDEN_RESTAURANT])


def test_decode_rules(spark, tmp_path):
    # Payloads made up for the test, most of them deliberately malformed.
    rows = [
        ("1", '{"orderId":"7","locationId":"s","finalAmount":"2.675","orderType":"GENERAL"}', 1),
        ("2", '{"orderId":8,"locationId":null,"finalAmount":1.005,"orderType":"RESTAURANT",'
              '"orderedDateTime":"2026-03-02T10:11:12.123456789","orderLineItems":null}', 2),
        ("3", '{"orderId":9,"locationId":"s","finalAmount":1,"orderType":"general"}', 3),
        ("4", '{"orderId":9,"locationId":"s","finalAmount":1,"orderType":"GENERAL","openedOn":1}', 4),
        ("5", '{"orderId":9,"locationId":"s","finalAmount":null,"orderType":"GENERAL"}', 5),
        ("6", '{"orderId":9,"locationId":"s","finalAmount":1,"orderType":"GENERAL","orderLineItems":[{"item":"x","count":"2"}]}', 6),
        ("7", '{"orderId":9,"locationId":"s","finalAmount":1,"orderType":"GENERAL","orderedDateTime":"2026-03-02 10:11"}', 7),
        ("8", "", 8),
        ("9", '{"orderId":9,', 9),
        ("10", None, 10),
        ("11", '{"orderId":9,"locationId":5,"finalAmount":1,"orderType":"GENERAL"}', 11),
        ("12", '{"orderId":1.5,"locationId":"s","finalAmount":1,"orderType":"GENERAL"}', 12),
        ("13", '{"orderId":9,"locationId":"s","finalAmount":1,"orderType":"GENERAL","orderLineItems":[null]}', 13),
        ("14", '{"orderId":9,"locationId":"s","finalAmount":1,"orderType":"GENERAL","orderedDateTime":"2026-03-02T10:11"}', 14),
    ]
    d = write_logs(spark, tmp_path, {"order_log": rows})
    valid = {r["key"]: r for r in orders.order_log_decode(spark, d).collect()}
    assert set(valid) == {"1", "2", "14"}
    assert valid["1"]["order_id"] == 7 and valid["1"]["final_amount"] == Decimal("2.68")
    assert valid["1"]["event_time"] == dt.datetime(1970, 1, 1)
    assert valid["2"]["final_amount"] == Decimal("1.01") and valid["2"]["location_id"] is None
    assert valid["2"]["ordered_date_time"] == dt.datetime(2026, 3, 2, 10, 11, 12, 123456)
    assert valid["2"]["event_time"] == dt.datetime(2026, 3, 2, 12, 11, 12, 123000)
    assert valid["14"]["ordered_date_time"] == dt.datetime(2026, 3, 2, 10, 11)
    rejects = {r["key"]: r["reason"] for r in orders.order_log_rejects(spark, d).collect()}
    assert rejects == {"3": "bad_order_type", "4": "unknown_field", "5": "bad_final_amount",
                       "6": "bad_line_items", "7": "bad_ordered_date_time", "8": "empty", "9": "not_json",
                       "11": "bad_location_id", "12": "bad_order_id", "13": "bad_line_items"}


def test_failfast_names_the_bad_record(spark, tmp_path):
    d = write_logs(spark, tmp_path, {"order_log": [("1", GOLDEN_GENERAL, 1), ("2", "{", 2, 3, 77)]})
    with pytest.raises((PySparkException, Py4JJavaError), match="partition 3 offset 77"):
        orders.order_decode_failfast(spark, d).collect()


def test_failfast_passes_clean_logs(spark, tmp_path):
    d = write_logs(spark, tmp_path, {"order_log": [("1", GOLDEN_GENERAL, 1)]})
    assert orders.order_decode_failfast(spark, d).count() == 1


STANDARD = [("12345", order(12345, "store_1234", 27.00, "GENERAL"), 1),
            ("54321", order(54321, "store_1234", 15.00, "RESTAURANT"), 2),
            ("12345", order(12345, "store_4567", 27.00, "GENERAL"), 3),
            ("12345", order(12345, "store_4567", 27.00, "RESTAURANT"), 4)]
STORES = [("store_1234", json.dumps(STORE_1234), 0), ("store_4567", json.dumps(STORE_4567), 0)]


def test_standard_batch_windows_with_stores(spark, tmp_path):
    d = write_logs(spark, tmp_path, {"order_log": STANDARD, "store_log": STORES})
    got = orders.store_windowed_revenue(spark, d).collect()
    assert len(got) == 4
    for r in got:
        assert r["window_start"] == dt.datetime(2022, 12, 5, 10, 55, 15)
        assert r["window_end"] == dt.datetime(2022, 12, 5, 10, 55, 30)
        assert r["order_count"] == 1
    by_store = {(r["order_type"], r["location_id"]): r for r in got}
    assert by_store[("GENERAL", "store_4567")]["zip"] == "541321"
    assert by_store[("GENERAL", "store_1234")]["address_line1"] == "1234 Street 1 "
    assert by_store[("RESTAURANT", "store_4567")]["contact_num"] == "0987654321"


def test_totals_after_repeats(spark, tmp_path):
    rows = [(k, v, 1 + i) for i in range(100) for k, v, _ in STANDARD]
    d = write_logs(spark, tmp_path, {"order_log": rows, "store_log": STORES})
    totals = {(r["order_type"], r["location_id"]): (r["order_count"], r["revenue"])
              for r in orders.store_revenue_total(spark, d).collect()}
    assert totals == {("GENERAL", "store_1234"): (100, Decimal("2700.00")),
                      ("RESTAURANT", "store_1234"): (100, Decimal("1500.00")),
                      ("GENERAL", "store_4567"): (100, Decimal("2700.00")),
                      ("RESTAURANT", "store_4567"): (100, Decimal("2700.00"))}
    assert orders.store_revenue_with_store(spark, d).count() == 4


def test_unknown_store_has_no_joined_row(spark, tmp_path):
    rows = [("1", order(1, "store_999", 27.00, "RESTAURANT", "2023-01-06T18:50:21"), 1),
            ("2", order(2, "store_999", 15.00, "RESTAURANT", "2023-01-06T18:50:21"), 2),
            ("3", order(3, "store_999", 15.00, "RESTAURANT", "2023-01-06T18:50:22"), 3)]
    d = write_logs(spark, tmp_path, {"order_log": rows, "store_log": STORES})
    windowed = orders.window_revenue(orders.orders_with_stream_time(
        spark.read.parquet(f"{d}/order_log.parquet"))).collect()
    assert [(r["order_count"], r["revenue"]) for r in windowed] == [(3, Decimal("57.00"))]
    assert orders.store_windowed_revenue(spark, d).count() == 0


def test_late_orders_per_partition_and_type(spark, tmp_path):
    # One store, 15 s windows, arriving at 16, 40, 17, 18, 31 and 50 s (UTC).
    def local(sec):
        return (dt.datetime(2026, 3, 2, 0, 0, sec) - dt.timedelta(hours=2)).isoformat()

    rows = [(str(i), order(i, "s", 1.0, "GENERAL", local(sec)), sec) for i, sec in enumerate([16, 40, 17, 18, 31, 50])]
    # A restaurant order far ahead in time must not close general windows.
    rows.append(("r", order(99, "s", 1.0, "RESTAURANT", local(59)), 59))
    d = write_logs(spark, tmp_path, {"order_log": rows})
    base = dt.datetime(2026, 3, 2)
    counts = {(r["order_type"], r["window_start"]): r["order_count"]
              for r in orders.store_windowed_order_count(spark, d, chunk_size=2).collect()}
    assert counts == {("GENERAL", base + dt.timedelta(seconds=15)): 1,
                      ("GENERAL", base + dt.timedelta(seconds=30)): 2}
    late = sorted(r["offset"] for r in orders.late_order_records(spark, d).collect())
    assert late == [2, 3]


def test_store_snapshot_and_history(spark, tmp_path):
    rows = [("store_1", json.dumps({**STORE_1234, "locationId": "store_1"}), 10),
            ("store_1", None, 20),
            ("store_2", json.dumps(STORE_4567), 15),
            ("store_2", "", 16),
            ("store_3", json.dumps({**STORE_1234, "openedOn": "x"}), 17),
            ("store_1", json.dumps({**STORE_1234, "locationId": "store_1", "contactNum": None}), 30)]
    d = write_logs(spark, tmp_path, {"store_log": rows})
    snap = {r["location_id"]: r for r in stores.store_snapshot(spark, d).collect()}
    assert set(snap) == {"store_1", "store_2"}
    assert snap["store_1"]["contact_num"] is None and snap["store_2"]["zip"] == "541321"
    rejects = {r["key"]: r["reason"] for r in stores.store_log_rejects(spark, d).collect()}
    assert rejects == {"store_2": "empty", "store_3": "unknown_field"}
    hist = {r["offset"]: (r["valid_from"], r["valid_to"]) for r in stores.store_version_history(spark, d).collect()}
    assert hist[0][1] is not None and hist[0][1] == dt.datetime(1970, 1, 1, 0, 0, 20)
    assert hist[5][1] is None


def test_order_asof_store_sees_the_store_of_its_time(spark, tmp_path):
    def local(sec):
        return (dt.datetime(1970, 1, 1, 0, 0, 0) + dt.timedelta(seconds=sec) - dt.timedelta(hours=2)).isoformat()

    store_rows = [("s", json.dumps({**STORE_1234, "contactNum": "v1"}), 100),
                  ("s", None, 200),
                  ("s", json.dumps({**STORE_1234, "contactNum": "v2"}), 300)]
    order_rows = [(str(i), order(i, "s", 1.0, "GENERAL", local(sec)), sec)
                  for i, sec in enumerate([50, 100, 150, 250, 300, 9000])]
    d = write_logs(spark, tmp_path, {"order_log": order_rows, "store_log": store_rows})
    got = {r["order_id"]: r["contact_num"] for r in orders.order_asof_store(spark, d, bucket_seconds=60).collect()}
    assert got == {1: "v1", 2: "v1", 4: "v2", 5: "v2"}


def test_json_is_exactly_one_value_in_any_time_zone(spark):
    from pyspark.sql import functions as F

    from logflow.functions import jsonstrict, timefmt

    texts = ['{"a":1}', '{"a":1} junk', '{"a":1} {"b":2}', '{"a":1},{"b":2}', '{"a":1}],[', "", ' {"a":1} ', None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    assert {r.i for r in df.where(jsonstrict.as_object(jsonstrict.parse(F.col("t"))).isNotNull()).collect()} == {0, 6}
    assert df.limit(1).select(F.lit("12\n").rlike(jsonstrict.DIGITS)).first()[0] is False

    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for other in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", other)
            local = timefmt.parse_local_datetime(F.lit("2026-03-08T02:30:00.5"))  # skipped by New York's clocks
            instant = timefmt.local_to_instant(local)
            got = df.limit(1).select(F.unix_micros(instant), timefmt.iso_local_text(local), timefmt.instant_to_local(instant, "-02:00").cast("string")).first()
            assert tuple(got) == (1_772_944_200_500_000, "2026-03-08T02:30:00.5", "2026-03-08 02:30:00.5")
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
