"""Merkle trees and proofs against trees built by recursion in Python."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from logflow.llm import merkle

SCHEMA = "doc_id long, lang string, text string, proof string, tree int"


def h(parts) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def plain(nodes: list[str]) -> tuple[str, list[str]]:
    """The root above ``nodes`` and the siblings of each, from the bottom up."""
    proofs, at, level = [""] * len(nodes), list(range(len(nodes))), nodes
    while len(level) > 1:
        for i, place in enumerate(at):
            start = place - place % 8
            proofs[i] += "".join(level[start:place] + level[place + 1:start + 8])
            at[i] = place // 8
        level = [h(level[i:i + 8]) for i in range(0, len(level), 8)]
    return level[0], proofs


def expected(rows: list[tuple]) -> list[tuple]:
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = {}
    for r in rows:
        groups.setdefault(r[1], []).append((r[0] is not None, r[0] or 0, h(map(field, r[:3]))))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [plain([leaf for *_, leaf in sorted(groups[g])]) for g in order]
    root, above = plain([t[0] for t in trees])
    return sorted((leaf, subroot, root, p + up) for g, (subroot, proofs), up in zip(order, trees, above, strict=True)
                  for (*_, leaf), p in zip(sorted(groups[g]), proofs, strict=True))


@pytest.mark.parametrize("levels", [1, 4])
def test_proofs_equal_plain_trees(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    rng = random.Random(levels)
    rows = [(i * 7 % 1009, rng.choice(["en"] * 8 + ["de", None, "", "ç", "z"]), rng.choice(["Text", "ö " * 50, "", None]), "x", 1) for i in range(700)]
    rows += [(-4, "only", "one row in its group", None, None), rows[0], rows[0], (None, "en", None, None, None)]
    rows += [(5000 + i, f"group{i}", "t", None, 2) for i in range(20)]
    leaves = spark.createDataFrame(rows, SCHEMA).withColumn("leaf", merkle.record_digest([F.col(c) for c in ("doc_id", "lang", "text")]))
    got = merkle.manifest(leaves, "leaf", group="lang", key="doc_id")
    got = got.withColumn("all", merkle.siblings(F.col("proof"))).withColumn("folded", merkle.folded(F.col("row.leaf"), F.col("proof"))).collect()
    assert sorted((r.row.leaf, r.subroot, r.root, r["all"]) for r in got) == expected(rows)
    assert all(r.folded == r.root for r in got)


def test_tables_of_no_and_one_row(spark):
    one = spark.createDataFrame([(1, None, "t", None, None)], SCHEMA).withColumn("leaf", F.sha2("text", 256))
    row = merkle.manifest(one, "leaf", "lang", "doc_id").first()
    assert row.root == row.subroot == row.row.leaf and row.proof == []
    assert merkle.manifest(one.where("1 = 0"), "leaf", "lang", "doc_id").count() == 0


def test_an_altered_row_leads_to_another_root(spark):
    rows = spark.range(30).selectExpr("id as doc_id", "'en' as lang", "sha2(string(id), 256) as leaf", "sha2(string(id + id % 2), 256) as received")
    got = merkle.manifest(rows, "leaf", "lang", "doc_id").select("row.doc_id", (merkle.folded(F.col("row.received"), F.col("proof")) == F.col("root")).alias("same"))
    assert all(r.same == (r.doc_id % 2 == 0) for r in got.collect())
