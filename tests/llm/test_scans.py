"""Classifier, scans, scores and mixing on small made-up rows."""

from __future__ import annotations

import math
import random
import textwrap
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from strata.llm import licences
from strata.llm.class_model import class_scores
from strata.llm.decontamination import SeedIndex, benchmark_overlaps, without_benchmark
from strata.llm.licences import file_licences
from strata.llm.mixing import mix_sources, mixed_corpus
from strata.llm.quality import FEATURES, PASSAGE_BYTES, AttentionModel, held_out, keep_good, passages, score_quality, train_quality
from strata.llm.secrets import find_secrets, redact_secrets
from strata.llm.simhash import keep_representatives

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(count)]


@pytest.fixture(scope="module")
def docs(spark):
    """Prose and shouted junk in three sources, with a null text, an empty one and a null source."""
    rng = random.Random(1)
    rows = []
    for i in range(240):
        text = " ".join(words(rng, rng.randint(20, 300)))
        rows.append((i, text.upper().replace(" ", "!! ") if i % 4 == 0 else text, "en", f"s{i % 3}", len(text)))
    rows += [(240, None, None, None, None), (241, "", "en", None, 0), (None, "no id here", "en", "s1", 10)]
    return spark.createDataFrame(rows, DOCS).withColumn("quality", F.lit("extra"))


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(240)] + [(None, 1), (5, None)], "doc_id long, quality int")


def test_quality_is_learned_for_held_out_documents(docs, labels):
    model = train_quality(docs, labels)
    scores = score_quality(docs, model).withColumn("held", held_out("doc_id")).collect()
    assert len(scores) == docs.count() and all(0 <= r.score <= 1 for r in scores)
    unseen = [r for r in scores if r.held and r.doc_id < 240]
    assert sum((r.score >= 0.5) == (r.doc_id % 4 != 0) for r in unseen) >= 0.95 * len(unseen) > 0
    assert keep_good(docs, model).columns == docs.columns
    untaught = train_quality(docs, labels.limit(0))
    assert {r.score for r in score_quality(docs, untaught).collect()} == {0.5}


def test_quality_does_not_depend_on_length(docs, labels):
    model = train_quality(docs, labels)
    block = " ".join(words(random.Random(2), 2000)).encode()[: 4 * PASSAGE_BYTES]
    short, long, longest = model.predict([block, block * 200, block * 2000])
    assert math.isclose(short, long, rel_tol=1e-6) and math.isclose(short, longest, rel_tol=1e-6)
    # texts longer than a chunk are learned from as a whole, too
    rows = np.concatenate([passages(block * 2000), passages(block.upper())])
    taught = AttentionModel(FEATURES).fit(rows, np.array([0, 8000]), np.array([1.0, 0.0]), steps=40)
    assert taught.predict([block])[0] > 0.8 > 0.2 > taught.predict([block.upper()])[0]


def test_benchmark_passages_are_found_with_substitutions(spark):
    rng = random.Random(3)
    item = words(rng, 30)
    changed = [w if k % 9 else "other" for k, w in enumerate(item)]
    around = lambda inner: " ".join(words(rng, 40) + inner + words(rng, 40))
    rows = [(1, around(item)), (2, around(changed).upper()), (3, around(item[:10])), (4, around([])), (5, None), (6, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("item_id", F.lit("extra"))
    benchmark = spark.createDataFrame([(9, " ".join(item)), (10, "too short"), (11, None)], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in benchmark_overlaps(docs, benchmark).collect()) == [(1, 9), (2, 9)]
    assert sorted(r.doc_id for r in without_benchmark(docs, benchmark, block_bytes=1).collect()) == [3, 4, 5, 6]
    assert without_benchmark(docs, benchmark.limit(0)).count() == 6


@pytest.mark.parametrize("size", range(8, 17))
def test_every_accepted_substitution_is_found(size):
    item = [f"w{k}" for k in range(size)]
    index = SeedIndex([(1, " ".join(item))], stretch=16, agreeing=0.8)
    changes = size - math.ceil(0.8 * size)
    for places in combinations(range(size), changes):
        text = " ".join("other" if k in places else w for k, w in enumerate(item))
        assert index.overlaps(text) == [(1, 0, size, size - changes)], places


def test_short_items_and_text_without_spaces_are_found(spark):
    chinese = "今天我们讨论一个关于数据清洗的问题答案是四十二"  # made up for the test
    items = [(1, "who wrote this play"), (2, chinese), (3, "?!"), (4, "zebra"), (5, "one two three four five")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = [
        (1, "Q: Who wrote THIS play? A: nobody"), (2, "who wrote that play"), (3, f"前面的话{chinese}后面的话"),
        (4, f"前面{chinese[:12]}猫{chinese[13:]}后面"), (5, chinese[:9]), (6, "a zebra"), (7, "two three four five six"), (8, "play"),
    ]
    found = benchmark_overlaps(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 1), (3, 2), (4, 2), (6, 4)]


def test_near_copies_are_removed_row_by_row(spark):
    rng = random.Random(12)
    texts = [" ".join(words(rng, 80)) for _ in range(6)]
    rows = [
        (5, texts[0]), (3, texts[0]), (None, texts[0]), (None, texts[1]), (None, texts[2]), (None, texts[2]),
        (7, texts[3]), (7, texts[3]), (7, texts[4]), (8, None), (9, ""),
    ]
    kept = keep_representatives(spark.createDataFrame(rows, "doc_id long, text string").withColumn("fp", F.lit("extra")))
    assert kept.columns == ["doc_id", "text", "fp"]
    want = [(3, texts[0]), (None, texts[1]), (None, texts[2]), (7, texts[3]), (7, texts[4]), (8, None)]
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(want, key=str)


def test_secrets_are_found_and_redacted(spark):
    rng = random.Random(5)
    token = lambda: "".join(rng.choices("0123456789abcdef", k=40))
    tokens = [token() for _ in range(30)]  # made up for the test
    rows = [(i, f'the word antidisestablishmentarianism stands here token = "{t}" and again', None, "src", 9) for i, t in enumerate(tokens)]
    rows += [(100, f"see commit {token()} for the change", "en", None, 1), (101, None, None, None, None), (102, "", None, None, 0)]
    docs = spark.createDataFrame(rows, DOCS)
    found = find_secrets(docs).collect()
    assert sorted((r.doc_id, r.secret) for r in found) == list(enumerate(tokens))
    clean = {r.doc_id: r for r in redact_secrets(docs.withColumn("leaked", F.lit("extra"))).collect()}
    assert len(clean) == len(rows) and not any(t in clean[i].text for i, t in enumerate(tokens))
    assert clean[0].n_chars == len(clean[0].text) and clean[100].text == rows[30][1] and clean[101].text is None
    assert find_secrets(docs.limit(0)).count() == 0


def test_short_passwords_are_found_and_redacted(spark):
    rng = random.Random(6)
    # passwords made up for the test
    passwords = ["".join(rng.choices("abcdefgh", k=6)).title() + f"{rng.randint(10, 99)}{rng.choice('!$.?')}" for _ in range(30)] + ["Summer2024!", "a\\E(1"]
    rows = [(i, f'a summer text\nDB_PASSWORD = "{p}"\nx{p}x stays', "en", "src", 9) for i, p in enumerate(passwords)]
    rows += [(100 + i, f"he told the secret: {w} knew about it", "en", "src", 9) for i, w in enumerate(words(rng, 30))]
    docs = spark.createDataFrame(rows, DOCS)
    assert sorted((r.doc_id, r.secret) for r in find_secrets(docs).collect()) == list(enumerate(passwords))
    clean = {r.doc_id: r.text for r in redact_secrets(docs).collect()}
    for i, text, *_ in rows:
        assert clean[i] == (text.replace(f'"{passwords[i]}"', '"[secret]"') if i < 100 else text)


def test_licences_come_from_notices_or_the_nearest_directory(spark):
    rows = [
        ("a/LICENSE", "Released under the MIT License."), ("a/x.txt", "text"), ("a/b/y.txt", None),
        ("a/b/COPYING", "Licensed under the Apache License, Version 2.0."), ("a/b/c/z.txt", ""),
        ("a/b/own.txt", "hello\nThis work is licensed under the GNU General Public License, version 3."),
        ("top.txt", "text"), (None, "Released under the MIT License."), ("d/a.txt", "we licence dogs in this town"),
    ]
    found = {r.path: (r.licence, r.origin) for r in file_licences(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert found == {
        "a/LICENSE": ("MIT", "own"), "a/x.txt": ("MIT", "inherited"), "a/b/y.txt": ("Apache-2.0", "inherited"),
        "a/b/COPYING": ("Apache-2.0", "own"), "a/b/c/z.txt": ("Apache-2.0", "inherited"), "a/b/own.txt": ("GPL-3.0", "own"),
        "top.txt": (None, None), None: ("MIT", "own"), "d/a.txt": (None, None),
    }


GNU_HEADER = """/*
 * tool.c - a made-up program
 *
 * This program is free software; you can redistribute it and/or
 * modify it under the terms of the GNU {name}
 * as published by the Free Software Foundation; either version {version}
 * of the License, or (at your option) any later version.
 */
int main() {{ return 0; }}
"""


def test_whole_headers_and_licence_files_are_compared(spark):
    texts = dict(licences.TEMPLATES)  # the last template of each licence
    wrapped = lambda text: "Copyright (c) 2020, Someone\n\n" + textwrap.fill(text, 60)
    gnu = {key: GNU_HEADER.format(name=name, version=version) for key, name, version, _ in licences._GNU}
    apache = "# Copyright 2020 Someone\n#\n# Licensed under the Apache\n# License, Version 2.0 (the \"License\");\n# you may not use this file\n\nx = 1\n"
    rules = "\n\nThe licenses for most software are designed to take away your freedom to share and change it.\n" * 30
    rows = [(f"src/{key}.c", text, key) for key, text in gnu.items()] + [
        ("src/a.py", apache, "Apache-2.0"),
        ("one/LICENSE", wrapped(licences.TEMPLATES[2][1]), "BSD-2-Clause"),
        ("two/LICENSE", wrapped(texts["BSD-3-Clause"]), "BSD-3-Clause"),
        ("three/LICENSE", wrapped(texts["ISC"]), "ISC"),
        ("four/COPYING", "          GNU GENERAL PUBLIC LICENSE\n             Version 2, June 1991" + rules, "GPL-2.0"),
        ("five/COPYING", "          GNU GENERAL PUBLIC LICENSE\n            Version 3, 29 June 2007" + rules, "GPL-3.0"),
        ("src/b.py", "# counts things\nx = 1", None),
    ]
    found = {r.path: r.licence for r in file_licences(spark.createDataFrame(rows, "path string, text string, licence string")).collect()}
    assert found == {path: licence for path, _, licence in rows}


def test_class_model_scores_count_all_training_words(spark):
    rng = random.Random(8)
    kinds = [words(rng, 40), words(rng, 40)]
    rows = [(i, " ".join(rng.choices(kinds[i % 2], k=60)), i % 5 == 0) for i in range(100)] + [(100, None, True), (101, "Unseen", None)]
    found = class_scores(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean"), class_count=6, head_words=50).collect()
    tokens = {i: [*(t or "").lower().split(), ""] for i, t, _ in rows}
    counts = Counter(w for i, _, held in rows if not held for w in tokens[i])
    total = sum(counts.values())
    for r in found:
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in tokens[r.doc_id])
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.train_tokens == total
        assert (r.n_tokens, r.n_known) == (len(tokens[r.doc_id]), sum(counts[w] > 0 for w in tokens[r.doc_id]))
    unseen = [r for r in found if r.held_out and r.n_tokens > 1]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)


def test_rare_words_have_classes_of_their_own(spark):
    rng = random.Random(9)
    # texts of two topics, each with ten frequent words and many rare ones
    frequent, rare = ([[f"{topic}{kind}{i}" for i in range(n)] for topic in "xy"] for kind, n in (("f", 10), ("r", 150)))
    text = lambda k: " ".join(rng.choice(frequent[k] if rng.random() < 0.7 else rare[k]) for _ in range(60))
    rows = [(i, text(i % 2), False) for i in range(100)]
    rows += [(100, "xf1 xr1 xf2 xr2 yf1 yr1 yf2 yr2", True), (101, "xf1 yr1 xf2 yr2 yf1 xr1 yf2 xr2", True)]
    found = class_scores(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean"), class_count=8, head_words=20)
    scores = {r.doc_id: r for r in found.where("held_out").collect()}
    assert math.isclose(scores[100].base_score, scores[101].base_score) and scores[100].score > scores[101].score + 1


def test_mix_meets_the_targets(docs, labels):
    quality = labels.select("doc_id", (F.col("quality") + 1).alias("quality"))
    plan = mix_sources(docs, quality).collect()
    key = lambda r: (r.doc_id is None, r.doc_id)
    assert len(plan) == docs.count() and sorted(plan, key=key) == sorted(mix_sources(docs, quality).collect(), key=key)
    targets = {r.source: r.target for r in plan}
    sizes, taken = Counter(), Counter()
    for r in plan:
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.epochs
        assert 0 <= r.epochs <= 3 and r.source_size >= r.size
    assert math.isclose(sum(targets.values()), sum(sizes.values()))
    # sources s0, s1, s2 and null weigh 1, 2, 3 and 1; null has no words
    assert math.isclose(targets["s1"], 2 * targets["s0"]) and math.isclose(targets["s2"], 3 * targets["s0"]) and targets[None] == 0
    assert all(abs(taken[s] - targets[s]) <= 150 for s in sizes)
    assert mixed_corpus(docs, quality).columns == [*docs.columns, "epochs"]
    assert mixed_corpus(docs.withColumn("epochs", F.lit(0)), quality).where("epochs > 0").columns == [*docs.columns, "epochs"]
    assert mix_sources(docs.limit(0), quality).count() == 0


def test_pipeline_stages_keep_the_columns(spark, docs, labels, tmp_path):
    docs = docs.drop("quality")
    for name, rows in (("documents", docs), ("labels", labels)):
        rows.write.parquet(str(tmp_path / f"{name}.parquet"))
    spark.createDataFrame([(1, "no such passage is in any of these texts at all")], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    corpus = corpus_pipeline.run(spark, str(tmp_path))
    assert corpus.columns == [*docs.columns, "epochs"] and corpus.count() > 50
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), str(tmp_path)).columns == docs.columns, name


def test_class_model_scores_do_not_depend_on_blocks(spark):
    words = "a b c d e f g h i j".split()
    texts = [None, "", *(" ".join(words[(i * k) % 10] + str(k % i) for k in range(3 * i)) for i in range(1, 20))]
    docs = spark.createDataFrame([(i, t, i % 4 == 1) for i, t in enumerate(texts)], "doc_id long, text string, held_out boolean")
    one, many = (
        {r.doc_id: r for r in class_scores(docs.coalesce(1), class_count=6, head_words=5, block_bytes=size).collect()} for size in (1 << 20, 50)
    )
    assert one.keys() == many.keys() == set(range(len(texts)))
    for i, row in one.items():
        assert tuple(row)[:5] == tuple(many[i])[:5]
        assert abs(row.score - many[i].score) < 1e-9 and abs(row.base_score - many[i].base_score) < 1e-9
