"""Nearest neighbours by inner product, from randomly rotated one-bit codes.

After a random rotation, the signs of a vector's components keep enough of its direction to estimate
inner products: the estimate counts bits of the packed signs, needs a correction number for each
vector, and comes with an error bound. The vectors with the best estimates are compared exactly; of
the others only those whose upper bound reaches the k-th best exact product can be nearer.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Width of the error bound in standard deviations.
CONFIDENCE = 3.0
#: Rows of a block of queries and of a block of vectors; a task holds one of each.
QUERY_BLOCK, VECTOR_BLOCK = 2_048, 16_384
#: Queries estimated at once.
SLICE = 32
#: Vectors with the best estimates that are compared first, for each neighbour wanted.
PROBES = 8
#: Bits for each component of a rotated query.
LEVELS = 5


def rotation(dimensions: int, seed: int = 7) -> np.ndarray:
    """A random rotation, the same in every task."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((dimensions, dimensions)))
    return q * np.sign(np.diag(r))


def packed(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as rows of 64-bit words."""
    return np.packbits(np.pad(bits, ((0, 0), (0, -bits.shape[1] % 64))), axis=1).view(np.uint64)


def encode(vectors: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs, the correction for estimates, and the spread of their error, all for vectors of unit length."""
    turned = vectors @ turn
    agreement = np.abs(turned).sum(axis=1) / np.sqrt(vectors.shape[1])  # with the code's direction
    spread = np.sqrt(np.maximum(1 - agreement ** 2, 0) / max(1, vectors.shape[1] - 1)) / agreement
    return packed(turned > 0), 1 / agreement, spread


def estimate(queries: np.ndarray, codes: np.ndarray, correction: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated inner products of each query with each coded vector, and the spread that rounding adds for each query.

    A query's components are rounded to ``2 ** LEVELS`` steps. The bits of equal weight form a plane, so
    that the sum over a code's positive signs follows from the bits that the code shares with each plane.
    """
    turned = queries @ turn
    least = turned.min(axis=1, keepdims=True)
    step = np.maximum(np.ptp(turned, axis=1, keepdims=True), 1e-9) / (2 ** LEVELS - 1)
    steps = np.rint((turned - least) / step).astype(np.uint8)
    shared = np.zeros((len(queries), len(codes)), np.int32)
    for level in range(LEVELS):
        plane = packed(steps >> level & 1)
        for word in range(codes.shape[1]):
            shared += np.bitwise_count(plane[:, word, None] & codes[:, word]).astype(np.int32) << level
    positive = least * np.bitwise_count(codes).sum(axis=1) + step * shared
    total = least * queries.shape[1] + step * steps.sum(axis=1, keepdims=True)
    return (2 * positive - total) * (correction / np.sqrt(queries.shape[1])), step / np.sqrt(12)


def nearest_in_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                     k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query id, vector id and exact score of the ``k`` nearest vectors of the block for each query."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    turn = rotation(vectors.shape[1])
    # Codes are of unit vectors, so that neither very large nor very small ones leave the range of numbers.
    norms, lengths = np.linalg.norm(vectors, axis=1), np.linalg.norm(queries, axis=1)
    codes, correction, spread = encode(vectors / norms[:, None], turn)
    found = []
    for at in range(0, len(queries), SLICE):
        some = slice(at, at + SLICE)
        guess, rounding = estimate(queries[some] / lengths[some, None], codes, correction, turn)
        high = (guess + CONFIDENCE * np.hypot(spread, rounding * correction)) * norms
        guess *= norms
        own = query_ids[some, None] == ids
        guess[own] = -np.inf
        tried = min(PROBES * k, len(ids))
        first = np.argpartition(-guess, tried - 1, axis=1)[:, :tried]
        for query_id, query, length, reach, top, itself in zip(query_ids[some], queries[some], lengths[some], high, first, own):
            sure = np.sort(np.einsum("ij,j->i", vectors[top], query)[~itself[top]])
            near = reach >= (sure[-k] / length if k <= len(sure) else -np.inf)
            near[top] = True
            near = np.flatnonzero(near & ~itself)
            exact = np.einsum("ij,j->i", vectors[near], query)
            best = np.argsort(-exact, kind="stable")[:k]
            found.append((np.full(len(best), query_id), ids[near[best]], exact[best]))
    return tuple(np.concatenate(x) for x in zip(*found))


def usable(vectors: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """``(vec_id, vector)`` in double precision, without NULL, zero, empty or non-finite vectors."""
    held = F.col(vector).cast("array<double>")
    bad = F.exists(held, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (vectors.select(F.col(vec_id).alias("vec_id"), held.alias("vector"))
            .where(F.col("vec_id").isNotNull() & held.isNotNull() & ~bad & F.exists(held, lambda x: x != 0)))


def nearest_neighbours(queries: DataFrame, vectors: DataFrame, k: int = 20, vec_id: str = "vec_id",
                       vector: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` vectors with the largest inner product for each query.

    Both tables hold whole-number ids and vectors of one length. A query is not its own neighbour. Equal scores
    rank by id. Unusable vectors (see ``usable``) take no part on either side. Rows that repeat an id
    count once. Blocks of queries meet blocks of vectors in tasks of bounded size; each returns its
    ``k`` best, which are then merged.
    """
    queries, vectors = (usable(df, vec_id, vector).dropDuplicates(["vec_id"]) for df in (queries, vectors))
    query_blocks = queries.count() // QUERY_BLOCK + 1
    vector_blocks = vectors.count() // VECTOR_BLOCK + 1

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return df.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias(own),
                         F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))).alias(other))

    left = dealt(queries, "query_block", query_blocks, "vector_block", vector_blocks).groupBy("query_block", "vector_block")
    right = dealt(vectors, "vector_block", vector_blocks, "query_block", query_blocks).groupBy("query_block", "vector_block")

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or held.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        parts = nearest_in_block(asked["vec_id"].to_numpy(), np.stack(asked["vector"]), held["vec_id"].to_numpy(),
                                 np.stack(held["vector"]), k)
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), parts)))

    found = left.cogroup(right).applyInPandas(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
