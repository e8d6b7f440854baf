"""Recovered and parked orders, the sales report, the changelog of a join and weekly words, against plain Python."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from logflow.plans import alphabet, forecast, orders, recovery, reports, stores, words
from logflow.plans.recovery import ORDER_BATCH_LOG
from logflow.sources.logs import read_log

from .logs import write_logs
from .test_orders import order


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def records(spark, folder, name) -> list:
    return sorted({(r.partition, r.offset): r for r in read_log(spark, folder, name).collect()}.values(), key=lambda r: (r.partition, r.offset))


def test_parked_orders(spark, folder):
    versions = defaultdict(list)
    for v in stores.store_log_decode(spark, folder).collect():
        versions[v.key].append(v)
    expected = set()
    for o in orders.valid_orders(read_log(spark, folder, ORDER_BATCH_LOG).distinct()).where("location_id is not null").collect():
        known = sorted(versions[o.location_id], key=lambda v: (v.timestamp, v.offset))
        before = [v for v in known if v.timestamp <= o.event_time]
        if not before or before[-1].is_delete:
            after = next((v for v in known if v.timestamp > o.event_time and not v.is_delete), None)
            expected.add((o.partition, o.offset, o.order_id, after and after.timestamp, after and after.city, after and after.contact_num))
    got = recovery.parked_orders(spark, folder).select("partition", "offset", "order_id", "matched_at", "city", "contact_num").collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)


def test_changelog_of_the_joined_table(spark, folder):
    changes = []
    for side, name in enumerate(("alphabet_log", "abbreviation_log")):
        latest: dict = {}
        for r in records(spark, folder, name):
            latest[r.partition] = max(latest.get(r.partition, r.timestamp), r.timestamp)
            if r.key is not None:
                changes.append((latest[r.partition], side, r.offset, r))
    now, expected = defaultdict(lambda: [None, None]), set()
    for _, side, _, r in sorted(changes, key=lambda c: c[:3]):
        before = None not in now[r.key]
        now[r.key][side] = r.value
        if before or None not in now[r.key]:
            description, abbreviation = now[r.key] if None not in now[r.key] else (None, None)
            expected.add((r.key, ("alphabet_log", "abbreviation_log")[side], r.partition, r.offset, r.timestamp, abbreviation, description))
    got = alphabet.alphabet_word_join_changelog(spark, folder, chunk_seconds=60).collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)


def test_sales_report(spark, folder):
    places = {(r.partition, r.offset): (r.state, r.city) for r in orders.order_asof_store(spark, folder).collect()}
    sums = defaultdict(lambda: [0, Decimal(0)])
    for o in reports.orders_deduplicated(spark, folder).collect():
        if o.location_id is not None and o.ordered_date_time is not None:
            state, city = places.get((o.partition, o.offset), (None, None))
            for group in (("company", None, None, None), ("state", state, None, None), ("city", state, city, None), ("store", state, city, o.location_id)):
                entry = sums[(o.ordered_date_time.date(), *group)]
                entry[0], entry[1] = entry[0] + 1, entry[1] + o.final_amount
    expected = {(*k, n, money, sums[(k[0] - dt.timedelta(7), *k[1:])][1] if (k[0] - dt.timedelta(7), *k[1:]) in sums else 0) for k, (n, money) in list(sums.items())}
    got = reports.store_sales_report(spark, folder).collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)


def test_words_of_the_trailing_week(spark, folder):
    seen = defaultdict(set)
    for r in records(spark, folder, "word_log"):
        if r.key is not None and r.value is not None:
            seen[r.timestamp.date(), r.key].add(r.value)
    last, exact = max(d for d, _ in seen), defaultdict(set)
    for (day, key), found in seen.items():
        for later in range(7):
            if day + dt.timedelta(later) <= last:
                exact[day + dt.timedelta(later), key] |= found
    got = {(r.day, r.key): r.distinct_words for r in words.word_distinct_trailing_week(spark, folder).collect()}
    assert got.keys() == exact.keys()
    errors = [abs(n - len(exact[k])) / len(exact[k]) for k, n in got.items()]
    assert max(errors) <= .15 and sum(e <= .05 for e in errors) >= .95 * len(errors)


def test_forecast_uses_known_orders_only(spark, folder):
    day = dt.date(2026, 3, 10)
    start, known, actual = dt.datetime(2026, 3, 10, 2), set(), Counter()
    for o in orders.order_log_decode(spark, folder).where("location_id is not null and ordered_date_time is not null").collect():
        if o.timestamp < start:
            known.add(o.location_id)
        if o.ordered_date_time.date() == day:
            actual[o.location_id, o.ordered_date_time.hour] += 1
    got = {(r.location_id, r.hour): r for r in forecast.store_demand_forecast(spark, folder, day).collect()}
    assert got.keys() == {(s, h) for s in known for h in range(24)}
    assert all(r.actual_orders == actual[k] and 0 <= r.expected_orders < 1e6 for k, r in got.items())


def test_recovered_orders(spark, tmp_path):
    good = order(1, "store_1", 5.0, "GENERAL")
    # Payloads with small faults, made up for the test.
    extra = good[:-1] + ', "till": 3}'
    usable = [extra, good.replace('"GENERAL"', '" general\\t"'), good.replace('"count"', '"note": "x", "count"'), good.replace('"GENERAL"', '"Restaurant"')]
    lost = [good.replace('"GENERAL"', '"DELIVERY"'), good.replace('"GENERAL"', "null"), good.replace("5.0", "null"), good[:-1], "", extra.replace('"count": 2', '"count": "2"')]
    logs = write_logs(spark, tmp_path, {"order_log": [(str(i), value, i) for i, value in enumerate([good, *usable, *lost, None])]})
    got = {r.offset: r.order_type for r in recovery.order_rejects_recovered(spark, logs).collect()}
    assert got == {1: "GENERAL", 2: "GENERAL", 3: "GENERAL", 4: "RESTAURANT"}
    table, rejects = str(tmp_path / "orders"), orders.order_log_rejects(spark, logs)
    orders.order_log_decode(spark, logs).write.parquet(table)
    for _ in range(2):
        recovery.recover_into(rejects, table)
    recovered = spark.read.parquet(table)
    assert sorted(r.offset for r in recovered.collect()) == [0, 1, 2, 3, 4]
    assert sorted(r.offset for r in recovery.quarantined(rejects, recovered).collect()) == [5, 6, 7, 8, 9, 10]
