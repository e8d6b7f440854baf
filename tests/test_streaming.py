"""Streaming jobs equal their batch jobs after a stop and a restart.

The log is written as several files, in offset order per partition; the job
processes the first files, stops, and resumes from its checkpoint after the
remaining files are added.
"""

from __future__ import annotations

import json
import os
import random

import pytest
from pyspark.sql import functions as F

from logflow.plans import alphabet, orders, words
from logflow.sources.logs import LOG_SCHEMA
from logflow.streaming import asof, jobs, revenue, windows
from logflow.streaming.runner import run_until_done

from .frames import spark_rows
from .logs import log_rows, write_logs
from .test_orders import order

WORDS = [("A", "Apple", 30), ("A", "Alligator", 31), ("B", "Bus", 31.5), ("A", "Ox", 33), ("B", "Bus", 34),
         ("A", "late", 20), ("B", None, 36), ("A", "Ambulance", 37), ("C", "Cat", 41), ("A", "Apple", 45),
         ("A", "Apple", 45, 0, 9)]


def feed(spark, rows, folder, start, stop, step=3):
    """Write rows[start:stop] as files of ``step`` rows into ``folder``."""
    data = log_rows(rows)
    for i in range(start, stop, step):
        part = data[i:min(i + step, stop)]
        spark.createDataFrame(part, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def two_runs(spark, tmp_path, rows, start_job, split):
    src, out, ckpt = (str(tmp_path / p) for p in ("src", "out", "ckpt"))
    for a, b in ((0, split), (split, len(rows))):
        feed(spark, rows, src, a, b)
        run_until_done(start_job(src, out, ckpt))
    return out


def test_words_table_and_sets_resume(spark, tmp_path):
    batch_dir = write_logs(spark, tmp_path / "batch", {"word_log": WORDS})
    out = two_runs(spark, tmp_path / "t", WORDS, lambda s, o, c: jobs.start_words_table(spark, s, o, c), 5)
    assert spark_rows(jobs.read_words_table(spark, out)) == spark_rows(words.words_table_snapshot(spark, batch_dir))
    out = two_runs(spark, tmp_path / "s", WORDS, lambda s, o, c: jobs.start_word_set_by_key(spark, s, o, c), 4)
    assert spark_rows(jobs.read_word_sets(spark, out)) == spark_rows(words.word_set_by_key(spark, batch_dir))


def test_window_counts_resume(spark, tmp_path):
    batch_dir = write_logs(spark, tmp_path / "batch", {"word_log": WORDS})
    out = two_runs(spark, tmp_path / "w", WORDS,
                   lambda s, o, c: windows.start_word_tumbling_counts(spark, s, o, c, max_files_per_trigger=1), 6)
    assert spark_rows(windows.read_window_counts(spark, out)) == spark_rows(words.word_tumbling_counts(spark, batch_dir))
    out = two_runs(spark, tmp_path / "sl", WORDS,
                   lambda s, o, c: windows.start_word_sliding_counts(spark, s, o, c, max_files_per_trigger=1), 6)
    assert spark_rows(windows.read_sliding_counts(spark, out)) == spark_rows(words.word_sliding_counts(spark, batch_dir))


def test_asof_stream_revises_for_late_versions(spark, tmp_path):
    desc = [("A", "first", 10), ("A", "second", 20), ("B", "b", 5), ("A", None, 30)]
    abbr = [("A", "x", 15), ("A", "y", 25), ("B", "z", 6), ("A", "w", 35), ("C", "c", 1)]
    batch_dir = write_logs(spark, tmp_path / "batch", {"alphabet_log": desc, "abbreviation_log": abbr})
    a_src, d_src = str(tmp_path / "a"), str(tmp_path / "d")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    # All abbreviations first, the descriptions afterwards: every match is revised.
    feed(spark, abbr, a_src, 0, len(abbr))
    feed(spark, desc, d_src, 0, 1)
    run_until_done(asof.start_abbreviation_asof_description(spark, a_src, d_src, out, ckpt, bucket_seconds=7))
    feed(spark, desc, d_src, 1, len(desc))
    run_until_done(asof.start_abbreviation_asof_description(spark, a_src, d_src, out, ckpt, bucket_seconds=7))
    got = spark_rows(asof.read_abbreviation_asof(spark, out))
    assert got == spark_rows(alphabet.abbreviation_asof_description(spark, batch_dir))
    assert len(got) == 3


def test_interval_join_stream_keeps_late_pairs(spark, tmp_path):
    """Descriptions that arrive days of event time later still find their abbreviations, once."""
    day = 86_400
    abbr = [("A", "x", 10), ("A", "y", day + 2), ("B", "z", 9 * day), ("A", "x", 10, 0, 0)]
    desc = [("B", "b", 9 * day + 5), ("A", "first", 14), ("A", "second", day - 3), ("A", "far", day + 8), ("A", "first", 14, 0, 1)]
    batch_dir = write_logs(spark, tmp_path / "batch", {"alphabet_log": desc, "abbreviation_log": abbr})
    a_src, d_src, out, ckpt = (str(tmp_path / p) for p in ("a", "d", "out", "ckpt"))
    feed(spark, abbr, a_src, 0, 3)
    feed(spark, desc, d_src, 0, 1)
    run_until_done(jobs.start_abbreviation_interval_join(spark, a_src, d_src, out, ckpt))
    feed(spark, abbr, a_src, 3, 4)
    feed(spark, desc, d_src, 1, 5, step=2)
    run_until_done(jobs.start_abbreviation_interval_join(spark, a_src, d_src, out, ckpt, max_files_per_trigger=1))
    got = spark_rows(jobs.read_interval_pairs(spark, out))
    assert got == spark_rows(alphabet.abbreviation_interval_join(spark, batch_dir)) and len(got) == 3


def test_greetings_stream_budget_survives_restart(spark, tmp_path):
    # Broken payloads, made up for the test.
    rows = [("k", '{"message":"hi"}', 1), ("k", "{", 2), ("k", '{"message":"ok"}', 3), ("k", "[", 4),
            ("k", '{"message":"x"}', 5), ("k", "nope", 6)]
    src, out, ckpt = (str(tmp_path / p) for p in ("src", "out", "ckpt"))
    feed(spark, rows, src, 0, 4, step=2)
    run_until_done(jobs.start_greetings_uppercase(spark, src, out, ckpt, max_files_per_trigger=1, error_budget=2))
    feed(spark, rows, src, 4, 6, step=2)
    failed = False
    try:
        run_until_done(jobs.start_greetings_uppercase(spark, src, out, ckpt, max_files_per_trigger=1,
                                                      error_budget=2))
    except Exception as e:
        failed = "budget" in str(e)
    assert failed
    assert sorted(r["message"] for r in jobs.read_greetings_output(spark, out).collect()) == ["HI", "OK"]
    assert os.path.isdir(os.path.join(out, "rejects"))


def test_order_feeds_stream_routes_once(spark, tmp_path):
    from .test_orders import STANDARD

    rows = STANDARD + [("bad", "{}", 9), STANDARD[0][:2] + (1, 0, 0)]
    batch_dir = write_logs(spark, tmp_path / "batch", {"order_log": rows})
    out = two_runs(spark, tmp_path / "f", rows, lambda s, o, c: jobs.start_order_revenue_feeds(spark, s, o, c), 3)
    assert spark_rows(jobs.read_revenue_feeds(spark, out)) == spark_rows(orders.order_revenue_feeds(spark, batch_dir))


def test_revenue_survives_a_lost_commit(spark, tmp_path, small_dir):
    """After a crash before the commit, the last batch runs again over its own output."""
    src = {name: str(tmp_path / name) for name in ("order_log", "store_log")}
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    expected = spark_rows(orders.store_windowed_revenue(spark, small_dir))
    log = {name: spark.read.parquet(f"{small_dir}/{name}.parquet") for name in src}
    middle = log["order_log"].approxQuantile("offset", [0.5], 0.0)[0]
    for part in (log["order_log"].where(F.col("offset") <= middle), log["order_log"].where(F.col("offset") > middle)):
        part.coalesce(1).write.mode("append").parquet(src["order_log"])
        if not os.path.exists(src["store_log"]):
            log["store_log"].coalesce(1).write.parquet(src["store_log"])
        run_until_done(revenue.start_store_windowed_revenue(spark, src["order_log"], src["store_log"], out, ckpt))
    before = spark_rows(revenue.read_store_windowed_revenue(spark, out))
    commits = sorted((f for f in os.listdir(f"{ckpt}/commits") if f.isdigit()), key=int)
    for name in (commits[-1], f".{commits[-1]}.crc"):  # the commit and its checksum
        os.rename(f"{ckpt}/commits/{name}", tmp_path / f"lost{name}")
    run_until_done(revenue.start_store_windowed_revenue(spark, src["order_log"], src["store_log"], out, ckpt))
    assert before == spark_rows(revenue.read_store_windowed_revenue(spark, out))
    assert len(before) == len(expected)


def test_closed_order_windows_go_on_counting(spark, tmp_path):
    """A partition that first appears after a window has closed still adds to it."""
    day = "2022-12-05T08:55:"
    rows = [("1", order(1, "store_1", 1.0, "GENERAL", day + "31"), 1, 0, 0), ("2", order(2, "store_1", 1.0, "GENERAL", day + "59"), 2, 0, 1)]
    rows += [(str(i), order(i, "store_1", 1.0, "GENERAL", day + "32"), i, 1, i) for i in (3, 4, 5)]
    rows += [("6", order(6, "store_1", 1.0, "GENERAL", day + "59"), 6, 1, 6)]
    batch_dir = write_logs(spark, tmp_path / "batch", {"order_log": rows})
    out = two_runs(spark, tmp_path / "t", rows, lambda s, o, c: windows.start_store_windowed_order_count(spark, s, o, c), 2)
    got = windows.read_store_window_counts(spark, out)
    assert [r.order_count for r in got.collect()] == [4]
    assert spark_rows(got, ["order_count"]) == spark_rows(orders.store_windowed_order_count(spark, batch_dir), ["order_count"])


def unordered_orders() -> list:
    """Made-up orders whose event times jump back and forth, in two partitions."""
    rng = random.Random(8)
    order = lambda i, t: json.dumps({"orderId": i, "locationId": f"store_{i % 3}", "finalAmount": i % 7 + 0.5, "orderType": ["GENERAL", "RESTAURANT"][i % 2],
                                     "orderLineItems": [], "orderedDateTime": f"2026-03-02T10:{t // 60:02d}:{t % 60:02d}"})
    return [(str(i), order(i, max(0, i + rng.choice([0, 0, 3, -4, -20, 30]))), 1e9 + i, i % 2, i) for i in range(240)]


@pytest.mark.parametrize("seed", [0, 1])
def test_order_windows_from_offsets_in_any_order(spark, tmp_path, seed):
    rows = unordered_orders()
    stores = [(f"store_{i}", json.dumps({"locationId": f"store_{i}", "address": None, "contactNum": str(i)}), 1e9, 0, i) for i in range(3)]
    batch_dir = write_logs(spark, tmp_path / "batch", {"order_log": rows, "store_log": stores})
    batches = [rows[160:], rows[:80], rows[80:160] + rows[:5]]
    if seed:
        random.Random(seed).shuffle(rows)
        batches = [rows[i::4] for i in range(4)]
    src, out, ckpt = (str(tmp_path / p) for p in ("source", "out", "ckpt"))
    log = lambda part: spark.createDataFrame(log_rows(part), LOG_SCHEMA).coalesce(1)
    log(stores).write.parquet(f"{src}/stores")
    for part in batches:
        log(part).write.mode("append").parquet(f"{src}/orders")
        run_until_done(windows.start_store_windowed_order_count(spark, f"{src}/orders", f"{out}/c", f"{ckpt}/c", chunk_size=50, buckets=2))
        run_until_done(revenue.start_store_windowed_revenue(spark, f"{src}/orders", f"{src}/stores", f"{out}/r", f"{ckpt}/r", chunk_size=50, buckets=2))
    got, expected = windows.read_store_window_counts(spark, f"{out}/c"), orders.store_windowed_order_count(spark, batch_dir)
    assert spark_rows(got, expected.columns) == spark_rows(expected) and expected.count() > 20
    got, expected = revenue.read_store_windowed_revenue(spark, f"{out}/r"), orders.store_windowed_revenue(spark, batch_dir)
    assert spark_rows(got, expected.columns) == spark_rows(expected)
