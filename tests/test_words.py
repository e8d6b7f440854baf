"""Words log read as a table and as a stream: latest values, folds and sets."""

from __future__ import annotations

from logflow.plans import words

from .logs import write_logs

BASE = [("A", "Apple", 1), ("A", "Alligator", 2), ("A", "Ambulance", 3), ("B", "Bus", 4), ("B", "Baby", 5)]


def table(df, *cols):
    return {r["key"]: tuple(r[c] for c in cols) if len(cols) > 1 else r[cols[0]] for r in df.collect()}


def run(spark, tmp_path, rows, job, **kw):
    d = write_logs(spark, tmp_path, {"word_log": rows})
    return job(spark, d, **kw)


def test_base_words(spark, tmp_path):
    d = write_logs(spark, tmp_path, {"word_log": BASE})
    assert table(words.word_table_latest(spark, d), "value") == {"A": "Ambulance", "B": "Baby"}
    assert table(words.words_table_snapshot(spark, d), "value") == {"A": "AMBULANCE", "B": "BABY"}
    assert table(words.word_count_by_key(spark, d), "count") == {"A": 3, "B": 2}
    assert table(words.word_concat_by_key(spark, d), "value") == {
        "A": "APPLE-ALLIGATOR-AMBULANCE", "B": "BUS-BABY"}
    sets = table(words.word_set_by_key(spark, d), "words", "running_count")
    assert sets == {"A": (["Alligator", "Ambulance", "Apple"], 3), "B": (["Baby", "Bus"], 2)}


def test_lone_value_keeps_case(spark, tmp_path):
    got = run(spark, tmp_path, BASE + [("C", "Cat", 6)], words.word_concat_by_key)
    assert table(got, "value")["C"] == "Cat"


def test_repeat_counts_again_but_set_keeps_one(spark, tmp_path):
    got = run(spark, tmp_path, BASE + [("A", "Apple", 6)], words.word_set_by_key)
    assert table(got, "words", "running_count")["A"] == (["Alligator", "Ambulance", "Apple"], 4)


def test_short_latest_value_deletes_key(spark, tmp_path):
    got = run(spark, tmp_path, BASE + [("A", "Ox", 6)], words.words_table_snapshot)
    assert table(got, "value") == {"B": "BABY"}


def test_tombstone_deletes_table_key_but_not_count(spark, tmp_path):
    d = write_logs(spark, tmp_path, {"word_log": BASE + [("B", None, 6)]})
    assert table(words.word_table_latest(spark, d), "value") == {"A": "Ambulance"}
    assert table(words.word_count_by_key(spark, d), "count") == {"A": 3, "B": 2}


def test_null_key_changes_nothing(spark, tmp_path):
    d = write_logs(spark, tmp_path, {"word_log": BASE + [(None, "Dog", 6)]})
    assert table(words.word_count_by_key(spark, d), "count") == {"A": 3, "B": 2}
    assert table(words.word_table_latest(spark, d), "value") == {"A": "Ambulance", "B": "Baby"}


def test_copies_count_once_and_fold_follows_offsets(spark, tmp_path):
    # Rows listed out of offset order, with one copy of (0, 1).
    rows = [("K", "c", 3, 0, 3), ("K", "a", 1, 0, 1), ("K", "b", 2, 0, 2), ("K", "a", 1, 0, 1)]
    d = write_logs(spark, tmp_path, {"word_log": rows})
    assert table(words.word_count_by_key(spark, d), "count") == {"K": 3}
    assert table(words.word_concat_by_key(spark, d, chunk_size=2), "value") == {"K": "A-B-C"}


def test_concat_uses_full_unicode_upper(spark, tmp_path):
    got = run(spark, tmp_path, [("S", "straße", 1), ("S", "ﬁx ", 2)], words.word_concat_by_key)
    assert table(got, "value") == {"S": "STRASSE-FIX "}


def test_changelog_emits_one_update_per_record(spark, tmp_path):
    rows = BASE + [("A", "Ox", 6), ("B", None, 7), ("C", "😀x", 8)]
    got = run(spark, tmp_path, rows, words.words_table_changelog)
    values = {r["offset"]: r["value"] for r in got.collect()}
    assert values[0] == "APPLE" and values[5] is None and values[6] is None
    # One character outside the BMP is two UTF-16 units: three units pass.
    assert values[7] == "😀X"


def test_distinct_estimate_is_close(spark, tmp_path):
    rows = [("K", f"w{i % 700}", i) for i in range(3000)] + [("L", "x", 1)]
    got = table(run(spark, tmp_path, rows, words.word_distinct_count_approx), "distinct_words")
    assert got["L"] == 1
    assert abs(got["K"] - 700) <= 0.05 * 700


def test_distinct_estimate_meets_its_error_bounds(spark, data_root):
    import os

    d = os.path.join(data_root, "sf0.01")
    exact = {r["key"]: len(r["words"]) for r in words.word_set_by_key(spark, d).collect()}
    approx = table(words.word_distinct_count_approx(spark, d), "distinct_words")
    assert set(approx) == set(exact)
    errors = [abs(approx[k] - n) / n for k, n in exact.items()]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
