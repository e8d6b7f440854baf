"""Table-table, as-of, global and interval joins of abbreviations and descriptions."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from logflow.operators.joins import asof_join
from logflow.plans import alphabet

from .logs import at, write_logs

DESCRIPTIONS = [("A", "A is the first letter in English Alphabets.", 1),
                ("B", "B is the second letter in English Alphabets.", 2)]
ABBREVIATIONS = [("A", "Apple", 10), ("B", "Bus", 11), ("C", "Cat", 12), ("A", "Airplane", 13), ("B", "Baby.", 14)]


def test_stream_table_and_table_table(spark, tmp_path):
    d = write_logs(spark, tmp_path, {"alphabet_log": DESCRIPTIONS, "abbreviation_log": ABBREVIATIONS})
    assert alphabet.abbreviation_asof_description(spark, d).count() == 4
    assert alphabet.abbreviation_global_lookup(spark, d).count() == 4
    table = {r["key"]: r["abbreviation"] for r in alphabet.alphabet_word_table_join(spark, d).collect()}
    assert table == {"A": "Airplane", "B": "Baby."}


def test_asof_ignores_later_changes_and_sees_deletes(spark, tmp_path):
    desc = DESCRIPTIONS + [("A", "A changed.", 11.5), ("B", None, 11.5)]
    d = write_logs(spark, tmp_path, {"alphabet_log": desc, "abbreviation_log": ABBREVIATIONS})
    got = {r["offset"]: r["description"] for r in alphabet.abbreviation_asof_description(spark, d).collect()}
    assert got == {0: DESCRIPTIONS[0][1], 1: DESCRIPTIONS[1][1], 3: "A changed."}
    table = {r["key"]: r["description"] for r in alphabet.alphabet_word_table_join(spark, d).collect()}
    assert table == {"A": "A changed."}


def test_interval_join_bounds_are_inclusive(spark, tmp_path):
    desc = [("A", f"d{t}", t) for t in (94, 95, 96, 104, 105, 106)]
    d = write_logs(spark, tmp_path, {"alphabet_log": desc, "abbreviation_log": [("A", "Apple", 100)]})
    got = sorted(r["description_ts"] for r in alphabet.abbreviation_interval_join(spark, d).collect())
    assert got == [at(95), at(96), at(104), at(105)]


def test_asof_join_matches_brute_force(spark):
    rng = random.Random(7)
    right = [(rng.choice("abc"), rng.randint(0, 500), i, rng.choice([None, f"v{i}"])) for i in range(60)]
    left = [(rng.choice("abcd" + "\0"), rng.randint(0, 600), i) for i in range(80)]
    left = [(None if k == "\0" else k, t, i) for k, t, i in left]
    # Ties on time are frequent so that the offset order decides.
    rdf = spark.createDataFrame([(k, at(t), o, v) for k, t, o, v in right], "key string, t timestamp, o long, v string")
    ldf = spark.createDataFrame([(k, at(t), i) for k, t, i in left], "k string, lt timestamp, id long")
    rdf = rdf.withColumn("p", F.struct(F.col("v")))
    for bucket in (7, 60, 10_000):
        got = {r["id"]: (r["p"]["v"] if r["p"] else "-")
               for r in asof_join(ldf, rdf, [("k", "key")], "lt", "t", "o", "p", bucket).collect()}
        want = {}
        for k, t, i in left:
            cands = [(rt, ro, v) for rk, rt, ro, v in right if rk == k and rt <= t]
            want[i] = max(cands)[2] if cands else "-"
            if cands and want[i] is None:
                want[i] = None
        assert got == want
