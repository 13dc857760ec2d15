"""Token counts, infilling and periodic runs against plain versions of the same rules, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from strata.llm.infilling import Infilling, OffsetSet, fill_in_middle, infilling_digests, restored
from strata.llm.periods import lyndon_array, run_digests, text_runs, without_repeated_periods
from strata.llm.tokens import count_tokens, document_tokens, frequent_pieces, most_counted

TEXTS = [
    None, "", " ", "one", "  two  spaces ", "a\nb\n\nc", "no end\nhere", "\n", "tab\tand\rreturn\x0b", "▁block ▁ signs▁",
    "<s> is plain </s> <unk>", "<P> is a marker", "é中文 naïve 😀 ｆｕｌｌ　width", "same row", "same row", "x " * 30, "ab c " * 9, "z" * 5000,
    "line of words\n" * 20_000, "12 345 6789\0end",
]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, two rows with one id, a row without id, and columns named as those the operators return."""
    rows = [*enumerate(TEXTS), (3, "another text with id 3"), (None, "no id\nat all")]
    return spark.createDataFrame(rows, "doc_id long, text string").withColumns({n: F.lit("extra") for n in ("n", "runs", "n_tokens", "row")})


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def by_text(docs, result, *columns):
    """Rows of a result that keeps the order of a local table, beside their documents."""
    return list(zip(((r.doc_id, r.text) for r in docs.collect()), result.select("doc_id", *columns).collect(), strict=True))


def test_token_counts_equal_the_library(docs, model_path):
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    for (doc_id, text), row in by_text(docs, count_tokens(docs, model_path), "n_bytes", "n_tokens"):
        assert tuple(row) == (doc_id, len((text or "").encode()), len(model.encode(text or ""))), text and text[:50]
    assert count_tokens(docs.limit(0), model_path).collect() == []


def test_token_counts_of_documents(spark, small_dir, model_path):
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    rows = document_tokens(spark, small_dir).collect()
    assert {r.doc_id: (r.n_tokens, r.over_limit) for r in rows} == {
        i: (n := len(model.encode(t)), n > 4096) for i, t in texts.items()
    }


def test_frequent_pieces_come_from_all_texts(spark):
    rng = random.Random(5)
    texts = [(" ".join(["often"] * 5 + [str(rng.random()) for _ in range(20)] + ["last"] * (i > 180)),) for i in range(200)]
    table = spark.createDataFrame(texts, "text string").repartition(4)
    assert frequent_pieces(table, size=1, size_per_task=50) == [" often"]
    assert " last" in frequent_pieces(table, size=20, size_per_task=50)
    assert most_counted(dict(a=5, b=3, c=1), 2) == dict(a=4, b=2)


def test_offsets_are_selected_from_every_kind_of_container():
    rng = random.Random(2)
    few = rng.sample(range(1 << 16), 40)
    many = rng.sample(range(1 << 16, 2 << 16), 30_000)
    runs = [*range(3 << 16, (3 << 16) + 40_000), *range((4 << 16) - 9, (4 << 16) + 5)]
    offsets = np.array(sorted(few + many + runs))
    found = OffsetSet(offsets)
    assert {type(c).__name__ for c in found.containers} == {"ArrayContainer", "BitmapContainer", "RunContainer"}
    for rank in [0, 39, 40, 41, 30_039, 30_040, len(offsets) - 1, *rng.sample(range(len(offsets)), 300)]:
        assert found.select(rank) == offsets[rank]


def plain_infilling(doc_id, text: str) -> tuple:
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    if not text or re.search("<[PSM]>", text):
        return len(lines), "plain", None, None, text
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if h[3] % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_middles_move_and_texts_can_be_restored(docs):
    moved = fill_in_middle(docs).withColumn("back", restored("output", "form"))
    for (doc_id, text), row in by_text(docs, moved, "n", "form", "prefix_chars", "middle_chars", "output", "back"):
        assert tuple(row) == (doc_id, *plain_infilling(doc_id, text or ""), text or "")
    assert {r.form for r in moved.collect()} == {"plain", "psm", "spm"}
    assert {r.form for r in fill_in_middle(docs, Infilling(rate=0)).collect()} == {"plain"}
    assert fill_in_middle(docs.limit(0)).collect() == []


def test_digests_of_infilled_documents(spark, small_dir):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    for row in infilling_digests(spark, small_dir).collect():
        *rest, output = plain_infilling(row.doc_id, texts[row.doc_id])
        assert tuple(row) == (row.doc_id, *rest, sha(output), sha(texts[row.doc_id]))


def plain_runs(words: list, periods: int = 4, shortest: int = 6) -> list[tuple[int, int, int]]:
    found = []
    for p in range(1, len(words) // periods + 1):
        i = 0
        while i + p < len(words):
            start = i
            while i + p < len(words) and words[i] == words[i + p]:
                i += 1
            run = words[start : i + p]
            smaller = any(run[q:] == run[:-q] for q in range(1, p))
            if i > start and len(run) >= max(shortest, periods * p) and not smaller:
                found.append((start, len(run), p))
            i += i == start
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_lyndon_arrays_and_runs_equal_brute_force():
    rng = random.Random(3)
    hits = 0
    for _ in range(1500):
        codes = [rng.randint(0, rng.choice([0, 1, 2, 5])) for _ in range(rng.randint(1, 30))]
        codes = codes[: rng.randint(1, 9)] + (codes[: rng.randint(1, 5)] * rng.randint(1, 7))[: -rng.randint(1, 2)] + codes
        longest = [next((j for j in range(i + 1, len(codes)) if codes[j:] < codes[i:]), len(codes)) - i for i in range(len(codes))]
        assert lyndon_array(np.unique(codes, return_inverse=True)[1]).tolist() == longest
        words = [b"w%d" % c for c in codes]
        assert text_runs(words) == plain_runs(words)
        assert text_runs(words, 3, 5) == plain_runs(words, 3, 5)
        hits += len(plain_runs(words))
    assert hits > 500


def test_only_the_first_period_stays(docs):
    for (doc_id, text), row in by_text(docs, without_repeated_periods(docs), "runs", "kept"):
        words = (text or "").encode().split()
        runs = plain_runs(words) if len(words) < 1000 else [(0, len(words), 3)]
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert (row.doc_id, [tuple(r) for r in row.runs]) == (doc_id, runs)
        assert row.kept == b" ".join(w for i, w in enumerate(words) if i not in gone)
    assert without_repeated_periods(docs.limit(0)).collect() == []


def test_the_run_with_most_periods_is_reported(spark):
    texts = [(1, "p q " * 4 + "- " + "r s " * 4 + "t " * 3), (2, "a b c"), (3, None), (4, "u " * 7 + "v w " * 6 + "v")]
    rows = {r.doc_id: tuple(r)[1:] for r in run_digests(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert rows[1] == (2, 0, 8, 2, 4000, sha("0,8,2\n9,8,2\n"), sha("p q - r s t t t"))
    assert rows[2] == (0, None, None, None, None, sha(""), sha("a b c"))
    assert rows[3] == (0, None, None, None, None, sha(""), sha(""))
    assert rows[4] == (2, 0, 7, 1, 7000, sha("0,7,1\n7,13,2\n"), sha("u v w"))
