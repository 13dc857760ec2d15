"""Near-duplicate detection by 64-bit similarity fingerprints and tables of distances to reference fingerprints.

Every text is reduced to a fingerprint; fingerprints that differ in few bits are linked. Distances from each distinct
fingerprint to a set of fixed reference fingerprints are computed once. By the triangle inequality two fingerprints
within d bits have reference distances that differ by at most d in every coordinate, so pairs with a larger coordinate
difference are discarded and only the survivors are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.components import components, local_roots
from strata.llm.staging import map_groups, paired_blocks, written

SEED = 42
_hash = partial(xxhash.xxh64_intdigest, seed=SEED)


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """The fingerprint of one UTF-8 text as a signed 64-bit integer; no words: 0."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    count = max(1, len(words) - shingle_words + 1)
    hashes = np.fromiter(map(_hash, shingles), np.uint64, count).astype(">u8").view(np.uint8).reshape(-1, 8)
    ones = np.zeros(64, np.int64)
    for start in range(0, count, 65_535):
        ones += np.unpackbits(hashes[start : start + 65_535], axis=1).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * ones > count).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """One row (doc_id, fp) per document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(text.as_py(), shingle_words) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.int64())], ["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).mapInArrow(
        run, "doc_id long, fp long"
    )


def _band_keys(max_bits: int) -> Column:
    """Keys of which two fingerprints within ``max_bits`` share at least one: two equal bands out of max_bits + 2."""
    bands = max_bits + 2
    edges = [64 * i // bands for i in range(bands + 1)]
    masks = [((1 << (b - a)) - 1) << a for a, b in zip(edges, edges[1:])]
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    chosen = [signed(masks[a] | masks[b]) for a, b in combinations(range(bands), 2)]
    return F.array(*[F.xxhash64(F.lit(i), F.col("fp").bitwiseAND(F.lit(m))) for i, m in enumerate(chosen)])


def linked_fingerprints(distinct: DataFrame, max_bits: int, references: int, block_rows: int) -> DataFrame:
    """Links (a, b) between ``node`` values of distinct fingerprints (node, fp) that connect all pairs within max_bits."""
    pivots = np.random.default_rng(SEED).integers(-(2**63), 2**63, references, np.int64)
    table = F.concat(*[F.char(F.bit_count(F.col("fp").bitwiseXOR(F.lit(int(p))))) for p in pivots])
    keyed = distinct.withColumn("distances", table.cast("binary")).withColumn("band", F.explode(_band_keys(max_bits)))

    def links(group: dict[str, np.ndarray]) -> dict[str, np.ndarray] | None:
        fp, node = group["fp"], group["node"]
        near = np.frombuffer(b"".join(group["distances"]), np.uint8).reshape(len(fp), -1).astype(np.int8)
        a, b = np.triu_indices(len(fp), 1)
        for k in range(near.shape[1]):
            close = np.abs(near[a, k] - near[b, k]) <= max_bits
            a, b = a[close], b[close]
        true = np.bitwise_count((fp[a] ^ fp[b]).view(np.uint64)) <= max_bits
        a, b = a[true], b[true]
        if not len(a):
            return None
        root = local_roots(len(fp), a, b)
        moved = np.flatnonzero(root != np.arange(len(fp)))
        return {"a": node[moved], "b": node[root[moved]]}

    blocks = paired_blocks(keyed, "band", "fp", block_rows).drop("own")
    return map_groups(blocks, ["band", "lo", "hi"], links, "a long, b long")


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, references: int = 16, block_rows: int = 1024
) -> DataFrame:
    """Fingerprint all documents and group those connected by links of at most ``max_bits`` differing bits.

    ``docs`` needs doc_id and text; other columns are ignored. Returns (doc_id, fp, component_id): component_id is the
    smallest doc_id reachable. Null and blank texts share fingerprint 0 and link like any other. Rows that repeat a
    doc_id are treated as one document. A row without doc_id takes the component of its group, or null when nothing in
    the group has an id. An empty table gives an empty result.

    Copies collapse to one fingerprint before any pair is formed, and a group of near copies yields one link for each
    fingerprint, not all its pairs.
    """
    each = written(fingerprints(docs, shingle_words), "fingerprints")
    distinct = written(each.groupBy("fp").agg(F.min("doc_id").alias("node")).where("node is not null"), "distinct")
    roots = components(linked_fingerprints(distinct, max_bits, references, block_rows))
    placed = distinct.join(roots, "node", "left").select("fp", F.coalesce("root", "node").alias("component_id"))
    return each.join(written(placed, "components"), "fp", "left").select("doc_id", "fp", "component_id")


def keep_representatives(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """One row of every group of near copies, with all columns of ``docs``: the one with the smallest doc_id.

    Rows are told apart even if their ids are missing or repeated: a row without doc_id stays if nothing is near it, or if
    no row near it has an id, and of repeated rows one stays. An empty table gives an empty one.
    """
    numbered = written(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    grouped = near_duplicates(numbered.select(F.col("_row").alias("doc_id"), "text"), shingle_words, max_bits)
    ids = numbered.select("_row", F.col("doc_id").isNull().alias("no_id"), "doc_id")
    members = written(grouped.select(F.col("doc_id").alias("_row"), "component_id").join(ids, "_row"), "members")
    first = members.groupBy("component_id").agg(F.min(F.struct("no_id", "doc_id", "_row")).alias("first"))
    gone = written(members.join(first.select(F.col("first._row")), "_row", "left_anti").select("_row"), "copies")
    return numbered.join(gone, "_row", "left_anti").select(*docs.columns)


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint (16 hex digits) and near-duplicate component of every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    digits = F.lower(F.lpad(F.hex("fp"), 16, "0"))
    return near_duplicates(docs).select("doc_id", digits.alias("fingerprint"), "component_id")
