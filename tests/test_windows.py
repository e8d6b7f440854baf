"""Tumbling, hopping and sliding windows with stream time and no grace."""

from __future__ import annotations

from logflow.plans import words

from .logs import at, write_logs


def windows(df):
    return {(r["window_start"], r["window_end"]): r["count"] for r in df.collect()}


def test_tumbling_holds_back_the_open_window(spark, tmp_path):
    d = write_logs(spark, tmp_path, {"word_log": [("A", "Apple", 30 + i) for i in range(10)]})
    assert windows(words.word_tumbling_counts(spark, d)) == {(at(30), at(35)): 5}


def test_hopping_closed_windows(spark, tmp_path):
    d = write_logs(spark, tmp_path, {"word_log": [("A", "Apple", 30 + i) for i in range(10)]})
    got = words.word_hopping_counts(spark, d)
    assert windows(got) == {(at(27), at(32)): 2, (at(30), at(35)): 5, (at(33), at(38)): 5}
    local = {r["window_start"]: r["window_start_local"] for r in got.collect()}
    # 1970-01-01 was standard time in Chicago, six hours behind UTC.
    assert local[at(30)] == at(30 - 6 * 3600)


def test_sliding_windows_of_the_records(spark, tmp_path):
    d = write_logs(spark, tmp_path, {"word_log": [("A", "a", t) for t in (10, 12, 15, 21)]})
    assert windows(words.word_sliding_counts(spark, d)) == {
        (at(5), at(10)): 1, (at(7), at(12)): 2, (at(10), at(15)): 3,
        (at(10.001), at(15.001)): 2, (at(12.001), at(17.001)): 1, (at(16), at(21)): 1}


def test_sliding_windows_with_a_hot_key_split_in_chunks(spark, tmp_path):
    rows = [("A", "a", t) for t in (10, 12, 15, 21)]
    d = write_logs(spark, tmp_path, {"word_log": rows})
    plain = windows(words.word_sliding_counts(spark, d))
    chunked = windows(words.word_sliding_counts(spark, d, chunk_size=1, chunk_ms=3000))
    assert plain == chunked


def test_late_records_are_dropped_and_listed(spark, tmp_path):
    times = [16, 40, 17, 18, 31, 50]
    d = write_logs(spark, tmp_path, {"word_log": [("A", "a", t) for t in times]})
    late = {r["offset"]: (r["window_end"], r["stream_time"]) for r in words.late_word_records(spark, d).collect()}
    assert late == {2: (at(20), at(40)), 3: (at(20), at(40)), 4: (at(35), at(40))}
    counted = windows(words.word_tumbling_counts(spark, d, chunk_size=2))
    assert counted == {(at(15), at(20)): 1, (at(40), at(45)): 1}


def test_stream_time_is_per_partition(spark, tmp_path):
    # Partition 1 runs far ahead; it must not make partition 0's records late.
    rows = [("A", "a", 16, 0, 0), ("A", "a", 17, 0, 1), ("B", "b", 100, 1, 0), ("A", "a", 22, 0, 2)]
    d = write_logs(spark, tmp_path, {"word_log": rows})
    assert words.late_word_records(spark, d).count() == 0
