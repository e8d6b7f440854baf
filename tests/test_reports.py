"""Reports compared with plain Python over the rows of the jobs they build on."""

from __future__ import annotations

import itertools
import os
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from logflow.plans import orders, reports
from logflow.sources.logs import read_log


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_outcomes_add_up_to_the_full_revenue(spark, folder):
    rows = {(r.order_type, r.location_id): r for r in reports.store_revenue_reconciliation(spark, folder).collect()}
    totals = {(r.order_type, r.location_id): (r.order_count, r.revenue) for r in orders.store_revenue_total(spark, folder).collect()}
    assert {k: (r.order_count, r.revenue) for k, r in rows.items()} == totals
    reported, late = defaultdict(lambda: (0, Decimal(0))), Counter()
    for r in orders.store_windowed_revenue(spark, folder).collect():
        n, money = reported[r.order_type, r.location_id]
        reported[r.order_type, r.location_id] = n + r.order_count, money + r.revenue
    for r in orders.late_order_records(spark, folder).collect():
        late[r.order_type, r.location_id] += 1
    for k, r in rows.items():
        assert (r.reported_count, r.reported_revenue) == reported[k] and r.late_count == late[k]
        assert r.order_count == r.reported_count + r.late_count + r.unmatched_count
        assert r.revenue == r.reported_revenue + r.late_revenue + r.unmatched_revenue


def test_lateness_by_grace(spark, folder):
    expected = Counter()
    amounts = defaultdict(Decimal)
    clock: dict = {}
    located = [r for r in orders.order_log_decode(spark, folder).collect() if r.location_id is not None]
    for r in sorted(located, key=lambda r: (r.partition, r.offset)):
        at = int(r.event_time.timestamp() * 1000 + .5)
        now = clock[r.partition, r.order_type] = max(at, clock.get((r.partition, r.order_type), at))
        for w, g in itertools.product(reports.WINDOW_SECONDS, reports.GRACE_SECONDS):
            late = now >= at - at % (w * 1000) + (w + g) * 1000
            expected[r.order_type, w, g] += late
            amounts[r.order_type, w, g] += r.final_amount * late
    rows = reports.order_lateness_by_grace(spark, folder).collect()
    assert {(r.order_type, r.window_seconds, r.grace_seconds): (r.late_count, r.late_revenue) for r in rows} == {k: (n, amounts[k]) for k, n in expected.items()}
    assert {r.order_type: r.order_count for r in rows} == Counter(r.order_type for r in located)


def test_orders_deduplicated(spark, folder):
    raw = {(r.partition, r.offset): r for r in read_log(spark, folder, "order_log").collect()}
    sends = defaultdict(list)
    for r in orders.order_log_decode(spark, folder).collect():
        sends[r.key, raw[r.partition, r.offset].value].append(r)
    expected = set()
    for group in sends.values():
        first = min(group, key=lambda r: (r.timestamp, r.partition, r.offset))
        expected.add((str(first), len(group), max(r.timestamp for r in group)))
    rows = reports.orders_deduplicated(spark, folder)
    decoded = rows.select(*orders.DECODED_COLUMNS).collect()
    assert {(str(d), r.send_count, r.last_sent_at) for d, r in zip(decoded, rows.collect(), strict=True)} == expected


def test_item_sales(spark, folder):
    lines = {(r.partition, r.offset): r for r in orders.order_log_decode(spark, folder).collect()}
    count, units, sales = Counter(), Counter(), defaultdict(Decimal)
    for r in orders.order_asof_store(spark, folder).collect():
        order = lines[r.partition, r.offset]
        if order.ordered_date_time is not None:
            named = [x for x in order.line_items or () if x["item"] is not None]
            keys = [(r.state, order.ordered_date_time.date(), x["item"]) for x in named]
            count.update(set(keys))
            for key, x in zip(keys, named, strict=True):
                units[key] += x["count"] or 0
                sales[key] += x["amount"] or 0
    rows = reports.item_sales_by_state_day(spark, folder).collect()
    assert {(r.state, r.order_date, r["item"]): (r.order_count, r.units, r.sales) for r in rows} == {k: (n, units[k], sales[k]) for k, n in count.items()}


def test_item_pairs(spark, folder):
    single, pairs, baskets = Counter(), Counter(), 0
    for r in orders.order_log_decode(spark, folder).select("line_items").collect():
        items = sorted({x["item"] for x in r.line_items or () if x["item"] is not None})
        single.update(items)
        pairs.update(itertools.combinations(items, 2))
        baskets += bool(items)
    rows = reports.item_pairs_bought_together(spark, folder).collect()
    assert {(r.item_a, r.item_b): (r.pair_orders, r.orders_a, r.orders_b) for r in rows} == {(a, b): (n, single[a], single[b]) for (a, b), n in pairs.items()}
    assert all(r.lift == pytest.approx(r.pair_orders * baskets / (r.orders_a * r.orders_b)) for r in rows)


def test_log_intake(spark, folder):
    got = {(r["log"], r.partition): r for r in reports.log_intake_audit(spark, folder, chunk_size=50).collect()}
    seen = 0
    for name in reports.LOGS:
        logs = defaultdict(list)
        for r in read_log(spark, folder, name).collect():
            logs[r.partition].append(r)
        for partition, rows in logs.items():
            seen += 1
            records = sorted({r.offset: r for r in rows}.values(), key=lambda r: r.offset)
            behind, latest = [0], records[0].timestamp
            for r in records:
                latest = max(latest, r.timestamp)
                behind.append((latest - r.timestamp).total_seconds())
            r = got[name, partition]
            assert (r.record_count, r.copy_count, r.first_offset, r.last_offset) == (len(records), len(rows) - len(records), records[0].offset, records[-1].offset)
            assert r.missing_offsets == records[-1].offset - records[0].offset + 1 - len(records)
            assert (r.null_keys, r.null_values) == (sum(x.key is None for x in records), sum(x.value is None for x in records))
            assert r.out_of_order == sum(x > 0 for x in behind) and r.max_delay_ms == int(max(behind) * 1000 + 1e-6)
    assert seen == len(got)
