"""Near-duplicate vectors by spherical-cap filters.

A filter is a direction; it holds the vectors whose projection on it exceeds a threshold, a cap of the sphere. Vectors at
a small angle fall into many common caps, others hardly into any. Directions are a random product code: the vector space
is cut into two blocks, each with its own random codewords, and every pair of codewords is a direction. The structure
lets a vector list all caps it lies in without testing each direction. The threshold is set for each vector so that it
lies in a fixed number of caps: with one threshold for all, vectors far from every direction would be in no cap and lose
their links. Vectors that share a cap are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.components import components, local_roots
from strata.llm.staging import map_groups, paired_blocks, written


def codewords(dimensions: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The codewords of both blocks, fixed for a dimension; projections of unit vectors have unit variance."""
    rng = np.random.default_rng(dimensions)
    half = dimensions // 2
    return rng.normal(size=(size, half)), rng.normal(size=(size, dimensions - half))


def caps(vectors: np.ndarray, size: int, count: int) -> np.ndarray:
    """The ``count`` caps of highest projection for each unit vector, in order of their numbers.

    A pair made of the i-th best codeword of one block and the j-th best of the other has at least i * j - 1 better
    pairs, so only pairs with i * j <= count are looked at.
    """
    first, second = codewords(vectors.shape[1], size)
    half = first.shape[1]
    one, two = vectors[:, :half] @ first.T, vectors[:, half:] @ second.T
    best_one, best_two = np.argsort(-one, axis=1)[:, :count], np.argsort(-two, axis=1)[:, :count]
    i, j = np.array([(i, j) for i in range(count) for j in range(count // (i + 1))]).T
    total = np.take_along_axis(one, best_one, 1)[:, i] + np.take_along_axis(two, best_two, 1)[:, j]
    chosen = np.argpartition(-total, count - 1, axis=1)[:, :count]
    return np.sort(np.take_along_axis(best_one[:, i] * size + best_two[:, j], chosen, 1), axis=1)


def _first_common(table: np.ndarray, a: np.ndarray, b: np.ndarray, here: np.ndarray) -> np.ndarray:
    """Which pairs (a, b) of rows of a table of sorted filters have ``here`` as the smallest filter they share."""
    first = np.ones(len(a), bool)
    open_pairs = np.arange(len(a))
    for k in range(table.shape[1]):
        value = table[a[open_pairs], k]
        below = value < here
        open_pairs, value = open_pairs[below], value[below]
        if not len(open_pairs):
            break
        shared = (table[b[open_pairs]] == value[:, None]).any(axis=1)
        first[open_pairs[shared]] = False
        open_pairs = open_pairs[~shared]
    return first


def similar_vectors(
    vectors: DataFrame, cosine: float = 0.95, code_size: int = 256, caps_each: int = 32, block_rows: int = 1024
) -> DataFrame:
    """Link vectors with a cosine of at least ``cosine`` and group those connected by links.

    ``vectors`` needs vec_id and embedding (an array of floats or doubles); other columns are ignored. Returns (vec_id,
    n_links, component_id): the number of other vectors linked directly, and the smallest vec_id reachable. Vectors
    that are null, empty, zero or hold null or non-finite components link with nothing, and vectors of different
    lengths never link. Rows that repeat a vector under another id link like any other; rows without vec_id have no
    links. An empty table gives an empty result.

    Equal vectors collapse to one with their number before they are compared. A pair found in several caps counts in
    the one with the smallest number, so links are counted without being listed.
    """
    # bit-exact double components serve as the vector's key; -0.0 and 0.0 are made one
    usable = (F.size("v") > 0) & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("v"))
    rows = rows.withColumn("usable", F.coalesce(usable & F.exists("v", lambda x: x != 0) & F.col("vec_id").isNotNull(), F.lit(False)))
    live = rows.where("usable").withColumn("v", F.transform("v", lambda x: x + F.lit(0.0)))
    distinct = written(live.groupBy("v").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "vectors")

    def filtered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, copies = batch.column("node").to_numpy(), batch.column("copies").to_numpy()
            by_length: dict[int, list[int]] = {}
            values = [np.asarray(v.values.to_numpy()) for v in batch.column("v")]
            for i, v in enumerate(values):
                by_length.setdefault(len(v), []).append(i)
            for length, members in by_length.items():
                for start in range(0, len(members), 256):
                    chosen = np.array(members[start : start + 256])
                    units = np.array([values[i] for i in chosen])
                    units /= np.abs(units).max(axis=1, keepdims=True)
                    units /= np.linalg.norm(units, axis=1, keepdims=True)
                    found = caps(units, code_size, caps_each)
                    row = np.repeat(np.arange(len(chosen)), caps_each)
                    packed, data = [f.astype(np.int32).tobytes() for f in found], [u.tobytes() for u in units]
                    yield pa.RecordBatch.from_pydict({
                        "node": nodes[chosen[row]],
                        "copies": copies[chosen[row]],
                        "cap": found.ravel() + (length << 32),
                        "unit": pa.array([data[r] for r in row], pa.binary()),
                        "caps": pa.array([packed[r] for r in row], pa.binary()),
                    })

    def compared(group: dict[str, np.ndarray]) -> dict[str, np.ndarray] | None:
        units = np.frombuffer(b"".join(group["unit"]), np.float64).reshape(len(group["node"]), -1)
        near = np.triu(units @ units.T >= cosine, 1)
        if (lo := group["lo"][0]) != (hi := group["hi"][0]):
            near &= group["own"][:, None] != group["own"][None, :]
        a, b = np.nonzero(near)
        if not len(a):
            return None
        filters = np.frombuffer(b"".join(group["caps"]), np.int32).reshape(len(units), -1)
        counted = _first_common(filters, a, b, int(group["cap"][0] & 0xFFFFFFFF))
        a, b = a[counted], b[counted]
        if not len(a):
            return None
        copies, count = group["copies"], len(units)
        links = np.bincount(a, copies[b], count) + np.bincount(b, copies[a], count)
        kept = np.flatnonzero(links)
        return {"node": group["node"][kept], "links": links[kept].astype(np.int64), "root": group["node"][local_roots(count, a, b)[kept]]}

    caps_of = distinct.mapInArrow(filtered, "node long, copies long, cap long, unit binary, caps binary")
    blocks = paired_blocks(written(caps_of, "caps"), "cap", "node", block_rows)
    found = written(map_groups(blocks, ["cap", "lo", "hi"], compared, "node long, links long, root long"), "similar")

    roots = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    placed = distinct.join(counts, "node", "left").join(roots, "node", "left")
    placed = placed.select("v", "copies", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("root", "node").alias("root"))
    linked = live.join(written(placed, "placed"), "v").select(
        "vec_id", (F.col("links") + F.col("copies") - 1).alias("n_links"), F.col("root").alias("component_id")
    )
    alone = rows.where("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone)


def embedding_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links, component and whether it is the one to keep, for every vector of the embeddings table."""
    found = similar_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
