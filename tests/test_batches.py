"""Jobs on an orders log that arrives in numbered batches, against plain Python over the same records."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from logflow.operators.folds import Fold
from logflow.plans import orders
from logflow.sources.logs import BATCHED_LOG_SCHEMA, LOG_SCHEMA, read_log_stream
from logflow.streaming import audit, merged, payouts, positions, revenue
from logflow.streaming.runner import run_until_done, start
from logflow.streaming.tables import persisted

from .frames import spark_rows
from .logs import at, log_rows, write_logs
from .test_orders import order

DAY, BASE = "2026-03-02T10:", 1_772_454_000
RISING = Fold((0, 0, Decimal(0)), lambda s, o: ((max(s[0], n := s[1] + 1 if o[0] > s[2] else 1), n, o[0]), None),
              "struct<longest: bigint, now: bigint, last: decimal(18,2)>", "struct<x: bigint>")


@pytest.fixture(scope="module")
def batches():
    """Made-up orders in three batches: late, re-sent, deleted and broken ones, and lower offsets after higher ones."""
    rng, out = random.Random(4), [[], [], []]
    for i in range(90):
        t = max(0, i + rng.choice([0, 0, 2, -20]))
        value = order(i, f"store_{i % 3}", rng.randrange(100, 6000) / 100, ["GENERAL", "RESTAURANT"][i % 2], f"{DAY}{t // 60:02d}:{t % 60:02d}")
        record = (None if i % 11 == 0 else str(i), None if i % 17 == 3 else "{" if i % 17 == 5 else value, at(BASE + t + rng.choice([0, 1])), i % 2, i)
        out[rng.choice([0, 0, 1, 1, 2]) if i < 60 else 2 if i % 3 else 0].append(record)
    sent = out[0][2]
    out[1].append((*sent[:2], at(BASE + 500), 0, 400))  # the same order, sent again
    out[2] += [out[2][0]] * 2  # copies
    return out


@pytest.fixture(scope="module")
def done(spark, batches, tmp_path_factory):
    """Every job after all batches, with a restart after each."""
    root = tmp_path_factory.mktemp("batches")
    stores = spark.createDataFrame(log_rows(STORES), LOG_SCHEMA)
    path = lambda name: str(root / name)
    for number, rows in enumerate(batches):
        frame = spark.createDataFrame([(*r, number) for r in rows], BATCHED_LOG_SCHEMA)
        frame.write.mode("append").parquet(path("source"))
        jobs = {"paid": lambda *a: payouts.start_store_fold(spark, *a, payouts.payouts(), buckets=1), "merged": lambda *a: merged.start_merged_log(spark, *a),
                "rising": lambda *a: payouts.start_store_fold(spark, *a, RISING, columns=("final_amount",), buckets=1),
                "audit": lambda *a: audit.start_order_audit(spark, *a, chunk_size=20, buckets=1),
                "rows": lambda source, *a: revenue.start_batch_revenue(spark, source, stores, *a, chunk_size=20)}
        for name, job in jobs.items():
            run_until_done(job(path("source"), path(name), path(f"{name}-checkpoint")))
        if number:
            for name, position in POSITIONS.items():
                run_until_done(positions.start_from_position(spark, path("source"), path(name), path(f"{name}-checkpoint"), position))
    return path


STORES = [(f"store_{i}", f'{{"locationId": "store_{i}", "address": null, "contactNum": "{i}"}}', 1e9, 0, i) for i in range(2)]
POSITIONS = {"earliest": positions.EARLIEST, "latest": positions.LATEST, "time": dt.datetime.fromtimestamp(BASE + 30, dt.timezone.utc), "given": {0: 40}}


def placed_orders(spark, rows) -> list:
    """Valid orders with their batch; rows are ``(key, value, time, partition, offset, batch)``."""
    frame = spark.createDataFrame(rows, BATCHED_LOG_SCHEMA).distinct()
    return orders.decode_orders(frame.where("value is not null")).where("reason is null").collect()


def numbered(batches, last: int = 9) -> list:
    return [(*r, n) for n, rows in enumerate(batches) for r in rows if n <= last]


def sent_once(spark, batches) -> dict:
    stores, seen = defaultdict(list), set()
    for o in sorted(placed_orders(spark, numbered(batches)), key=lambda o: (o.batch, o.timestamp, o.partition, o.offset)):
        if (o.key, o.value) not in seen:
            seen.add((o.key, o.value))
            stores[o.location_id].append(o)
    return stores


def test_payouts(spark, batches, done):
    expected = set()
    for store, sent in sent_once(spark, batches).items():
        number, count, balance = 1, 0, Decimal(0)
        for o in sent:
            count, balance = count + 1, balance + o.final_amount
            if balance >= 100:
                expected.add((store, number, o.batch, count, balance))
                number, count, balance = number + 1, 0, Decimal(0)
        if count:
            expected.add((store, number, None, count, balance))
    got = payouts.read_store_payouts(spark, done("paid"), buckets=1).select("location_id", "payout_no", "batch", "order_count", "amount").collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected) > 10


def test_any_other_fold(spark, batches, done):
    expected = {}
    for store, sent in sent_once(spark, batches).items():
        longest, now, last = 0, 0, Decimal(0)
        for o in sent:
            now, last = now + 1 if o.final_amount > last else 1, o.final_amount
            longest = max(longest, now)
        expected[store] = longest
    _, states = payouts.read_store_fold(spark, done("rising"), RISING, buckets=1)
    assert {r.location_id: r.state.longest for r in states.collect()} == expected


def test_merged_log(spark, batches, done):
    expected = []
    for n, rows in enumerate(batches):
        turns, latest = [], {}
        for r in sorted(set(rows), key=lambda r: (r[3], r[4])):
            latest[r[3]] = max(latest.get(r[3], r[2]), r[2])
            turns.append((latest[r[3]], r[3], r[4], r[0], r[1]))
        expected += [(0, len(expected) + i, key, value, n, p, o) for i, (_, p, o, key, value) in enumerate(sorted(turns, key=lambda t: t[:3]))]
    got = merged.read_merged_log(spark, done("merged")).drop("timestamp").orderBy("offset").collect()
    assert [tuple(r) for r in got] == expected


def test_start_positions(spark, batches, done):
    arrived, rows = {r[3:5]: r[2] for part in batches[:2] for r in part}, {r[3:5] for part in batches for r in part}
    ends = {p: max(o for q, o in arrived if q == p) + 1 for p in (0, 1)}
    since = {p: min((o for (q, o), t in arrived.items() if q == p and t >= at(BASE + 30)), default=ends[p]) for p in (0, 1)}
    for name, first in {"earliest": {}, "latest": ends, "time": since, "given": {0: 40}}.items():
        got = [(r.partition, r.offset) for r in positions.read_from_position(spark, done(name)).collect()]
        assert sorted(got) == sorted((p, o) for p, o in rows if o >= first.get(p, 0)), name


def test_audit(spark, batches, done, tmp_path):
    got = {r.batch: r for r in audit.read_order_audit(spark, done("audit")).collect()}
    assert sorted(got) == [0, 1, 2]
    for n, rows in enumerate(batches):
        so_far = placed_orders(spark, numbered(batches, n))
        mine = [o for o in so_far if o.batch == n]
        logs = write_logs(spark, tmp_path / str(n), {"order_log": [r[:5] for r in numbered(batches, n)]})
        late = {(r.partition, r.offset) for r in orders.late_order_records(spark, logs).collect()}
        r, deletes = got[n], sum(x[1] is None for x in set(rows))
        assert (r.record_count, r.copy_count, r.delete_count) == (len(set(rows)), len(rows) - len(set(rows)), deletes)
        assert (r.general_count, r.restaurant_count) == tuple(sum(o.order_type == t for o in mine) for t in orders.ORDER_TYPES)
        assert r.record_count == deletes + r.general_count + r.restaurant_count + r.reject_count
        assert r.late_count == len(late & {(o.partition, o.offset) for o in mine}) and r.revenue == sum(o.final_amount for o in mine)
        assert r.max_event_time == max(o.event_time for o in so_far)


def test_revenue_changes(spark, batches, done, tmp_path):
    """The rows of each batch turn the result before it into the result after it."""
    changes = revenue.read_revenue_changes(spark, done("rows"))
    columns = [c for c in changes.columns if c not in ("batch", "removed")]
    before: dict = {}
    for n in range(3):
        logs = write_logs(spark, tmp_path / str(n), {"order_log": [r[:5] for r in numbered(batches, n)], "store_log": STORES})
        after = {r[:3]: r for r in spark_rows(orders.store_windowed_revenue(spark, logs), columns)}
        removed = {r[:3] for r in spark_rows(changes.where(f"batch = {n} and removed"), columns)}
        assert removed == set(before) - set(after)
        assert {r[:3]: r for r in spark_rows(changes.where(f"batch = {n} and not removed"), columns)} == {k: r for k, r in after.items() if before.get(k) != r}
        before = after


def test_small_batches_run_few_tasks(spark, tmp_path):
    write_logs(spark, tmp_path, {"source": [("k", "v", 1)]})
    partitions = []
    on_batch = lambda batch, _: partitions.append(len(batch.groupBy("key").count().select(F.spark_partition_id()).rdd.glom().collect()))
    run_until_done(start(read_log_stream(spark, f"{tmp_path}/source.parquet").dropDuplicates(["partition", "offset"]), on_batch, f"{tmp_path}/checkpoint", "small"))
    assert spark.conf.get("spark.sql.shuffle.partitions") == "4" and partitions == [1]


def test_merged_log_takes_a_record_once_over_restarts(spark, tmp_path):
    path = lambda name: str(tmp_path / name)
    for number, offsets in enumerate([[5, 6, 6], [6, 1, 7], [5, 6, 7]]):  # made up: records that arrive again
        spark.createDataFrame([("k", "v", at(o), 0, o, number) for o in offsets], BATCHED_LOG_SCHEMA).write.mode("append").parquet(path("source"))
        run_until_done(merged.start_merged_log(spark, path("source"), path("log"), path("checkpoint")))
    rows = merged.read_merged_log(spark, path("log")).orderBy("offset").collect()
    assert [(r.offset, r.source_offset, r.batch) for r in rows] == [(0, 5, 0), (1, 6, 0), (2, 1, 1), (3, 7, 1)]


def test_kept_rows_have_partitions_by_size(spark):
    counts = persisted(spark.range(100).groupBy((F.col("id") * 3).alias("key")).count())
    try:
        assert counts.count() == 100 and len(counts.rdd.glom().collect()) == 1
    finally:
        counts.unpersist()
