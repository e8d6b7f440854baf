"""Corpus operators on small tables that hold odd rows: null and empty texts, a null id,
repeated rows, one long text, and an extra column whose name an operator uses itself."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from logflow.llm import (decontamination, exact_dedup, language_model, licences, near_duplicates, packing, quality,
                         repeated_passages, sharding, toxicity)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string"
WORDS = ["sun", "Moon", "été", "river", "stone", "tree", "cloud", "bird", "road", "wind", "star", "lake", "hill", "rain", "sand", "fire"]


def sentence(seed: int, words: int = 30) -> str:
    chosen = random.Random(seed)
    return " ".join(chosen.choice(WORDS) + str(chosen.randrange(40)) for _ in range(words))


def table(spark, texts: dict):
    rows = [(i, t, "en", None if i == 3 else f"src{i % 3}", None, "extra") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts() -> dict:
    base = sentence(1, 60)
    return {1: base, 2: base.upper().replace("É", "é"), 3: base + " more", 4: None, 5: "", 6: sentence(2, 20_000), 7: "two words", 8: "Two words",
            9: sentence(3), 10: sentence(4) + " " + " ".join(sentence(5).split()[5:20]), 11: "\n \t"}


@pytest.fixture(scope="module")
def docs(spark, texts):
    frame = table(spark, texts)
    return frame.unionByName(frame.where("doc_id = 9")).unionByName(frame.where("doc_id = 7").withColumn("doc_id", F.lit(None).cast("long")))


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("1 = 0")


def lowered(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize("key_of", [F.xxhash64, lambda t: F.length(t).cast("long")])
def test_exact_duplicates(docs, nothing, texts, key_of):
    rows = exact_dedup.exact_duplicates(docs, capacity=1, key_of=key_of).collect()
    assert len(rows) == docs.count()
    all_texts = [*texts.items(), (9, texts[9]), (None, texts[7])]
    for r in rows:
        text = lowered(texts[r.doc_id] if r.doc_id else texts[7])
        group = [i for i, t in all_texts if lowered(t) == text]
        assert (r.keep_id, r.group_size) == (max(i or -1 for i in group), len(group))
        assert r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    kept = exact_dedup.without_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(lowered(r.text) for r in kept.collect()) == sorted({lowered(t) for t in texts.values()})
    assert exact_dedup.exact_duplicates(nothing).count() == 0


def test_directory_splits_and_doubles():
    directory = exact_dedup.build_directory({0: 5, 1: 5, 2: 1, 7: 9}, capacity=6, max_depth=3)
    assert directory == [0, 1, 2, 2, 4, 4, 6, 7]
    assert exact_dedup.build_directory({}, 6, 3) == [0]


def test_near_duplicates_equal_brute_force(spark):
    base = {i: sentence(i % 7, 60).split() for i in range(60)}
    for i, words in base.items():
        words[(i * 7) % 60] = f"changed{i // 14}"
    texts = {i: " ".join(w) for i, w in base.items()} | {100: None, 101: "", 102: "a b", 103: "A  b"}
    sets = {i: {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if (w := lowered(t).split()) else set() for i, t in texts.items()}
    name = {i: i for i in texts}
    for _ in texts:
        for a, b in itertools.combinations(texts, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                name[a] = name[b] = min(name[a], name[b])
    docs = table(spark, texts)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == {i: (len(sets[i]), name[i]) for i in texts}
    assert {r.doc_id for r in near_duplicates.one_of_each(docs).collect()} == set(name.values())


def test_near_duplicates_of_sets_of_all_sizes(spark):
    rng, texts = random.Random(3), {}
    for i in range(150):
        words = sentence(i % 12, rng.choice([6, 9, 14, 40, 80])).split()
        for _ in range(rng.randrange(3)):
            words.insert(rng.randrange(len(words)), rng.choice(WORDS))
        texts[i] = " ".join(words[rng.randrange(3):])
    sets = {i: {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} for i, t in texts.items() for w in [lowered(t).split()]}
    name = {i: i for i in texts}
    for _ in range(8):
        for a, b in itertools.combinations(texts, 2):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                name[a] = name[b] = min(name[a], name[b])
    for rounds in (0, 2):
        got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(table(spark, texts), leader_rounds=rounds).collect()}
        assert got == name


def test_common_passages_pair_no_documents(spark):
    passage = sentence(9, 90)
    entries = near_duplicates.first_columns(table(spark, {i: passage + " " + sentence(100 + i, 12) for i in range(60)}), 80)
    members = entries.withColumn("component", F.col("key"))
    others = members.selectExpr("gram", "key as other", "n as other_n", "place as other_place", "component as other_component")
    pairs = near_duplicates.still_possible(near_duplicates.shared_columns(members, others, 80, "key < other"), 80)
    assert pairs.count() < 60


def test_sets_that_share_a_passage_differ_in_parities(spark):
    """Texts that begin alike meet in a column, and their parity maps keep them apart there."""
    docs = table(spark, {i: sentence(9, 40) + " " + sentence(200 + i, 60) for i in range(40)})
    maps = {near_duplicates.set_key(s): near_duplicates.parities(s).tolist() for r in docs.collect() for s in near_duplicates.shingle_sets(pa.array([r.text]))}
    rows = [(1, key, 96, 1, key, parity) for key, parity in maps.items()]
    members = spark.createDataFrame(rows, "gram long, key long, n int, place int, component long, parity array<long>")
    others = members.selectExpr("gram", "key as other", "n as other_n", "place as other_place", "component as other_component", "parity as other_parity")
    assert near_duplicates.shared_columns(members, others, 80, "key < other").count() == 40 * 39 // 2
    assert near_duplicates.shared_columns(members, others, 80, f"key < other and {near_duplicates.alike(80)}").count() == 0


def test_parity_maps_of_different_sizes(spark):
    shingles = np.random.default_rng(5).integers(0, 1 << 63, 2100, dtype=np.uint64)
    small, large = (near_duplicates.parities(s).tolist() for s in (shingles[:2000], shingles))
    assert len(large) == 2 * len(small)
    pair = spark.createDataFrame([(small, large)], "a array<long>, b array<long>")
    differ = pair.selectExpr(near_duplicates.apart("a", "b"), near_duplicates.apart("b", "a"), near_duplicates.apart("b", "b")).first()
    assert 80 < differ[0] <= 100 and differ[1] == differ[0] and differ[2] == 0


def test_near_duplicates_of_odd_rows(docs, nothing):
    assert near_duplicates.near_duplicates(docs).count() == docs.count()
    assert near_duplicates.near_duplicates(nothing).count() == 0


def test_benchmark_passages(spark, docs, nothing, texts):
    items = {"b": " ".join(sentence(5).split()[3:18]), "a": "Two words!", "c": None, "d": "..."}
    benchmark = spark.createDataFrame(list(items.items()), "item_id string, text string")
    for block_bytes in (1 << 20, 80):
        found = {r.doc_id: r for r in decontamination.find_passages(docs, benchmark, block_bytes).collect()}
        assert found[10]["items"] == ["b"] and found[10].spans == [30, 43]
        assert found[7]["items"] == ["a"] and found[7].spans == [0, 2]
        assert not found[6].spans and not found[4].n_words
    clean = decontamination.without_passages(docs, benchmark)
    assert clean.columns == docs.columns and {r.doc_id for r in clean.collect()} == set(texts) - {7, 8, 10}
    assert decontamination.find_passages(nothing, benchmark).count() == 0
    assert decontamination.without_passages(docs, benchmark.where("1 = 0")).count() == docs.count()


def test_packing_round_trip(docs, nothing, texts):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    plain = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    ranks = os.path.join(folder, "byte_bpe_50k.tiktoken")
    rows = packing.pack(docs, ranks, 64).collect()
    held: dict = {}
    for r in rows:
        held.setdefault(r.sequence_id, []).append((r.offset, r.length))
        if r.doc_id not in (9, None):
            ids = [*plain.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 0]
            assert np.frombuffer(r.ids, "<u4").tolist() == ids[r.start:r.start + r.length] and r.doc_tokens == len(ids)
    for pieces in held.values():
        ends = [0, *itertools.accumulate(n for _, n in sorted(pieces))]
        assert [o for o, _ in sorted(pieces)] == ends[:-1] and ends[-1] & (ends[-1] - 1) == 0 and ends[-1] <= 64
    assert packing.pack(nothing, ranks).count() == 0


def test_token_ids_around_white_space():
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    plain = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as file:
        fast = packing.TokenIds(file.read())
    odd = ["a  b\n\n c", " lead", "trail  ", "  x   y", "été  déjà\u0085 z", "it's 12 34\t5", "", "日本 語 <|endoftext|> x", "　 q"]
    ids, bounds = fast.encode(pa.array(odd))
    assert [ids[a:b].tolist() for a, b in itertools.pairwise(bounds)] == [plain.encode(t, add_special_tokens=False).ids for t in odd]


def test_shards_are_even(docs, nothing, texts):
    rows = sharding.hilbert_shards(docs, 4).collect()
    counts = [sorted(r.slot for r in rows if r.shard == k) for k in range(4)]
    assert all(c == list(range(len(c))) for c in counts) and {len(c) for c in counts} <= {3, 4} and len(rows) == 13
    assert all(r.text_crc32 == zlib.crc32((texts[r.doc_id or 7] or "").encode()) for r in rows)
    assert sharding.hilbert_shards(nothing, 4).count() == 0


def test_sources_that_begin_alike_are_told_apart(spark):
    names = [f"https://example.org/{i}" for i in range(4)]
    steps = {r.source: r.cell for r in sharding.by_value(spark.createDataFrame([(n, n) for n in names * 5], "source string, cell string"), "cell", bits=3).collect()}
    assert steps == {n: 2 * i for i, n in enumerate(names)}


def test_curve_visits_neighbours():
    import pandas as pd

    points = np.array(list(itertools.product(range(4), repeat=3)))
    order = sharding.hilbert_index([pd.Series(points[:, k]) for k in range(3)], 2)
    assert sorted(order) == list(range(64))
    assert (np.abs(np.diff(points[np.argsort(order)], axis=0)).sum(1) == 1).all()


def test_toxic_sentences_are_found(spark, docs, nothing):
    texts = {i: f"{sentence(i)}. {'You awful fool' if i % 3 == 0 else sentence(i + 500, 3)}. {sentence(i + 1000)}." for i in range(150)}
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(0, 120)], "doc_id long, toxic int")
    model = toxicity.train(table(spark, texts), labels)
    rows = {r.doc_id: r for r in toxicity.score(table(spark, texts), model).collect()}
    for i in range(120, 150):
        assert (rows[i].score >= 0.7) == (i % 3 == 0)
    start, end = rows[120].sentences
    assert texts[120].encode()[start:end].decode().strip() == "You awful fool."
    assert toxicity.without_toxic(docs, model).count() == docs.count()
    assert toxicity.score(nothing, toxicity.train(nothing, labels)).count() == 0


def test_quality_of_held_out_rows(spark, docs, nothing):
    texts = {i: sentence(i, 40) if i % 2 else " ".join(w + "###" for w in sentence(i, 40).split()) for i in range(200)}
    labels = spark.createDataFrame([(i, i % 2) for i in range(150)], "doc_id long, quality int")
    model = quality.train(table(spark, texts), labels)
    scores = {r.doc_id: r.score for r in quality.score(table(spark, texts), model).collect()}
    assert all((scores[i] >= 0.5) == bool(i % 2) for i in range(150, 200))
    assert quality.score(docs, model).where("score between 0 and 1").count() == docs.count()
    assert quality.score(nothing, quality.train(nothing, labels)).count() == 0


def test_log_probabilities(docs, nothing):
    rows = {r.doc_id: r for r in language_model.score(docs, docs.where("doc_id <> 6")).collect()}
    tokens = [w for i in docs.where("doc_id <> 6").collect() for w in [*lowered(i.text).split(), None]]
    total, distinct = len(tokens), len(set(tokens))
    assert rows[1].train_tokens == total and rows[5].n_tokens == rows[4].n_known == 1
    expected = sum(np.log10((tokens.count(w) + 0.1) / (total + 0.1 * (distinct + 1))) for w in ["two", "words", None])
    assert rows[7].base_score == pytest.approx(expected)
    assert language_model.score(nothing, nothing).count() == 0


def test_network_probabilities_add_up():
    weights = language_model.initial(np.full(language_model.OUTCOMES, 1 / language_model.OUTCOMES))
    target = np.arange(language_model.OUTCOMES)
    context = np.stack([np.full(len(target), 3), np.full(len(target), language_model.OUTCOMES)])
    assert np.exp(language_model.log_probabilities(weights, target, context)).sum() == pytest.approx(1, abs=1e-4)


def test_rare_tokens_depend_on_what_stands_before_them(spark):
    # Made-up words of two languages, each far too rare to be among the tokens with a vector of their own.
    pick = random.Random(5)
    words = lambda kind, n: [f"{kind}{pick.randrange(4000)}" for _ in range(n)]
    training = table(spark, {i: " ".join(words(("sol", "mar")[i % 2], 40)) for i in range(3000)})
    one, other = words("sol", 40), words("mar", 40)
    mixed = [w for pair in zip(one, other, strict=True) for w in pair]
    rows = {r.doc_id: r for r in language_model.score(table(spark, {1: " ".join(one + other), 2: " ".join(mixed)}), training).collect()}
    assert rows[1].base_score == pytest.approx(rows[2].base_score) and rows[1].n_known == rows[2].n_known
    assert rows[1].score > rows[2].score + 5


def test_licence_notices(spark, docs, nothing):
    texts = {1: "intro\nLicensed under the Apache License, Version 2.0.", 2: "Released under the MIT license", 3: "All rights reserved.",
             4: "He was licensed to practise medicine.\n\nThis work is licensed under the GNU General Public License, version 3."}
    rows = licences.licence_notices(table(spark, texts)).collect()
    assert {(r.doc_id, r.paragraph, r.family) for r in rows} == {(1, 1, "Apache-2.0"), (2, 0, "MIT"), (4, 2, "GPL")}
    assert licences.licence_notices(docs).count() == licences.licence_notices(nothing).count() == 0


def test_wrapped_licence_notices_and_titles(spark):
    texts = {
        1: "# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that the following conditions are met:\n#\n# 1. ...",
        2: "The MIT License (MIT)\n\nPermission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the \"Software\"), to deal",
        3: " * This program is free software: you can redistribute it and/or modify\n * it under the terms of the GNU General Public License as published by\n"
           " * the Free Software Foundation, either version 3 of the License, or\n * (at your option) any later version.",
        4: "Released under the MIT License.\nLicensed under CC BY 4.0.\nReleased under the BSD License.",
        5: "This work is licensed under a Creative Commons\nAttribution-NonCommercial 4.0 International License",
        6: "\n".join("Permission is hereby granted, free of charge, to any person obtaining a copy of this software".split()) + "\nand associated documentation files",
        7: "BSD 3-Clause License", 8: "He asked whether the MIT license (MIT) was the right one for the truck."}
    rows = licences.licence_notices(table(spark, texts)).collect()
    assert sorted((r.doc_id, r.family) for r in rows) == [
        (1, "BSD"), (2, "MIT"), (2, "MIT"), (3, "GPL"), (4, "BSD"), (4, "CC-BY"), (4, "MIT"), (5, "CC-BY-NC"), (6, "MIT"), (7, "BSD")]
    assert {r.paragraph for r in rows if r.doc_id == 2} == {0, 2} and {r.paragraph for r in rows if r.doc_id == 4} == {0, 1, 2}


def bytes_left(texts: dict, length: int) -> dict:
    """What stays of each text, by a table of the first document of every string."""
    raw = {i: (t or "").encode() for i, t in texts.items()}
    first = {}
    for i in sorted(raw):
        for at in range(len(raw[i]) - length + 1):
            first.setdefault(raw[i][at:at + length], i)
    left = {}
    for i, data in raw.items():
        gone = {k for at in range(len(data) - length + 1) if first[data[at:at + length]] < i for k in range(at, at + length)}
        left[i] = bytes(b for k, b in enumerate(data) if k not in gone)
    return left


@pytest.mark.parametrize(("length", "anchor", "bucket_bytes"), [(50, 20, 32 << 20), (50, 20, 3_000), (12, 5, 1_000)])
def test_repeated_passages_equal_brute_force(spark, length, anchor, bucket_bytes):
    draw = random.Random(length)
    passages = [sentence(100 + i, 12) for i in range(6)]
    texts = {}
    for i in range(80):
        parts = [draw.choice(passages)[draw.randrange(30):] if draw.random() < .5 else sentence(1000 + i * 9 + k, draw.randrange(12)) for k in range(4)]
        texts[i] = draw.choice(["", " ", "é"]).join(parts)
    texts |= {80: texts[3], 81: "a" * 49, 82: "a" * 49, 83: "a" * 500, 84: "b" + "a" * 60 + "b", 85: None, 86: ""}
    rows = repeated_passages.without_repeats(table(spark, texts).repartition(3), length, anchor, bucket_bytes).collect()
    assert {r.doc_id: bytes(r.kept) for r in rows} == bytes_left(texts, length)
    for r in rows:
        data, spans = (texts[r.doc_id] or "").encode(), r.removed
        assert r.n_bytes == len(data) and spans == sorted(set(spans))
        assert b"".join(data[a:b] for a, b in zip([0, *spans[1::2]], [*spans[::2], len(data)], strict=True)) == bytes(r.kept)


def test_repeated_passages_of_odd_rows(docs, nothing, texts):
    rows = repeated_passages.without_repeats(docs).collect()
    left = bytes_left(texts, 50)
    assert len(rows) == docs.count()
    assert all(bytes(r.kept) == (left[r.doc_id] if r.doc_id else texts[7].encode()) for r in rows)
    assert repeated_passages.without_repeats(nothing).count() == 0
