"""Duplicate removal against brute force on small rows, with missing values, repeats and empty tables."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from strata.llm.components import components, local_roots
from strata.llm.embeddings import similar_vectors
from strata.llm.phrases import locate, without_repeated_passages, word_codes
from strata.llm.repeats import Scheme, gram_hashes, repeated_spans
from strata.llm.simhash import fingerprint, keep_representatives, near_duplicates
from strata.llm.substrings import byte_codes, repeated_intervals, without_repeated_strings


def prose(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    """Made-up texts that share passages, copies, near copies, runs of one character and odd rows."""
    rng = random.Random(4)
    shared = [prose(rng, n) for n in (49, 50, 51, 90, 200)]
    rows: list[tuple[int | None, str | None]] = [(i, f"{prose(rng, 30)} {shared[i % 5]} {prose(rng, i)}") for i in range(40)]
    rows += [(40 + i, rows[i][1]) for i in range(6)]
    rows += [(50 + i, rows[4][1].replace(" ", "\n", i).replace("a", "b", i)) for i in range(8)]
    rows += [(60, "x" * 900), (61, "x" * 450), (62, "é" * 300), (63, ""), (64, None), (65, " \t "), (66, "one"), (67, "y " * 120)]
    return rows


def table(spark, rows):
    # the extra column has a name that the operators use inside
    return spark.createDataFrame(rows, "doc_id long, text string").withColumn("row", F.lit("extra"))


def test_gram_hashes_tell_runs_apart():
    codes = np.array([1, 2, 3, 1, 2, 3, 1, 2, 4], np.uint64)
    for size in range(1, 7):
        runs = [tuple(codes[i : i + size]) for i in range(len(codes) - size + 1)]
        assert len(set(gram_hashes(codes, size).tolist())) == len(set(runs)) and len(gram_hashes(codes, size)) == len(runs)


def test_repeated_passages_match_brute_force(spark, texts):
    words = {i: (t or "").encode().split() for i, t in texts}
    first: dict[tuple, int] = {}
    for i in sorted(words):
        for k in range(len(words[i]) - 49):
            first.setdefault(tuple(words[i][k : k + 50]), i)
    for row in without_repeated_passages(table(spark, texts)).collect():
        own = words[row.doc_id]
        gone = {k + j for k in range(len(own) - 49) if first[tuple(own[k : k + 50])] < row.doc_id for j in range(50)}
        assert (row.n_words, row.n_removed) == (len(own), len(gone))
        assert bytes(row.kept) == b" ".join(w for k, w in enumerate(own) if k not in gone)


def test_repeated_strings_match_brute_force(spark, texts):
    data = {i: (t or "").encode() for i, t in texts}
    seen = Counter(b[k : k + 400] for b in data.values() for k in range(len(b) - 399))
    for row in without_repeated_strings(table(spark, texts)).collect():
        own = data[row.doc_id]
        gone = np.zeros(len(own) + 1, bool)
        for k in range(len(own) - 399):
            if seen[own[k : k + 400]] > 1:
                gone[k : k + 400] = True
        runs = int((gone[1:] & ~gone[:-1]).sum() + gone[0])
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(own), gone.sum(), runs)
        assert bytes(row.kept) == bytes(np.frombuffer(own, np.uint8)[~gone[:-1]])


@pytest.mark.parametrize(
    ("scheme", "solve", "earlier_only"),
    [
        (Scheme(word_codes, 50, 8), lambda parts, first, times: locate(parts, first, 50), True),
        (Scheme(byte_codes, 400, 32), lambda parts, first, times: repeated_intervals(parts, times, 400, 100), False),
    ],
)
def test_counting_windows_finds_what_comparing_segments_finds(spark, texts, scheme, solve, earlier_only):
    removed = []
    for crowd in (1, 1000):
        spans = repeated_spans(table(spark, texts), scheme, solve, earlier_only, crowd)
        removed.append({r.row: {k for s in r.spans for k in range(s.a, s.b)} for r in spans.collect()})
    assert removed[0] == removed[1] and len(removed[0]) > 20


def test_missing_ids_repeated_rows_and_empty_tables(spark):
    long = " ".join(map(str, range(200)))
    odd = table(spark, [(None, long), (7, long), (7, long)])
    assert sorted((r.doc_id or 0, r.n_removed) for r in without_repeated_passages(odd).collect()) == [(0, 200), (7, 0), (7, 0)]
    assert [r.n_removed for r in without_repeated_strings(odd).collect()] == [len(long)] * 3
    assert {r.component_id for r in near_duplicates(odd).collect()} == {7}
    none = table(spark, [])
    for operator in (without_repeated_passages, without_repeated_strings, near_duplicates, keep_representatives):
        assert operator(none).count() == 0


def test_fingerprint_is_the_majority_of_shingle_hashes():
    text = "A b\tc  d e A b c"
    words = text.encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), seed=42) for i in range(len(words) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint(text.encode()) % (1 << 64) == want
    assert fingerprint(b"One two") % (1 << 64) == xxhash.xxh64_intdigest(b"one two", seed=42)
    assert fingerprint(None) == fingerprint(b" \n") == 0


def test_near_duplicates_match_brute_force(spark, texts):
    ids = [i for i, _ in texts]
    prints = np.array([fingerprint((t or "").encode()) for _, t in texts], np.int64).view(np.uint64)
    a, b = np.nonzero(np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 3)
    want = {i: ids[r] for i, r in zip(ids, local_roots(len(ids), a, b))}
    found = near_duplicates(table(spark, texts), block_rows=8).collect()
    assert {r.doc_id: r.component_id for r in found} == want
    kept = keep_representatives(table(spark, texts))
    assert kept.columns == ["doc_id", "text", "row"]
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values()))


def test_components_follow_long_chains(spark):
    links = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    links = links.union(spark.range(1).select(F.lit(500), F.lit(499)))
    found = {r.node: r.root for r in components(links).collect()}
    assert found == {i: 0 for i in range(301)} | {499: 499, 500: 499}


def test_similar_vectors_match_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(30, 16))
    vectors = np.concatenate([centres + s * rng.normal(size=centres.shape) for s in (0, 0.05, 0.1, 0.15, 0.3)] + [centres[:5], 3 * centres[:5]])
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = units @ units.T >= 0.95
    np.fill_diagonal(linked, False)
    a, b = np.nonzero(linked)
    roots = local_roots(len(units), a, b)
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] + [1.0] * 15]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000 + i, v) for i, v in enumerate(odd)]
    found = similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), block_rows=16).collect()
    want = {i: (int(linked[i].sum()), int(roots[i])) for i in range(len(units))} | {1000 + i: (0, 1000 + i) for i in range(len(odd))}
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == want
    assert similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
