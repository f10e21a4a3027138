"""Nearest neighbours by inner product: a block matrix join over int8 codes.

Queries and candidates are packed into blocks and every block of queries meets
every group of candidate blocks in one task. There a product of 8-bit codes
gives each inner product with a bound on its error. A candidate survives if its
upper bound reaches the k-th best lower bound of the query so far; survivors
are computed anew from the original vectors in double precision, a portion at a
time. Heaps merge the best of each task, so the result is exact.

Blocks are as large as a task's memory allows, since each candidate is copied
once per block of queries, and each query once per block of candidates.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.llm.tables import StageTables, read_table
from casebook.llm.vectors import matrix, usable

NEIGHBOURS = 20
QUERY_EVERY = 20
BLOCK_COMPONENTS = 8 << 20  # of the vectors on each side of a task, 64 MB in double precision
MAX_BLOCK = 1 << 16  # vectors on each side
_PAIRS_AT_ONCE = 1 << 21  # compared by codes
_COMPONENTS_AT_ONCE = 1 << 22  # of the surviving pairs


def _codes(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit codes, the size of a step, and the sum of the codes' sizes, of each vector.

    A component is off by half a step at most. The codes are kept as floats,
    in which products of so few bits are exact and fast.
    """
    step = np.abs(vectors).max(1) / 127
    codes = np.rint(vectors / step[:, None]).astype(np.float32)
    return codes, step, np.abs(codes).sum(1, dtype=np.float64)


def _without_spare_copies(ids: np.ndarray, vectors: np.ndarray, k: int) -> np.ndarray:
    """Rows that can be among the k nearest of any query.

    Equal vectors tie for every query and the smaller ids win, so of each
    different vector the first k + 1 are enough (one may be the query itself).
    """
    rows = np.ascontiguousarray(vectors + 0.0)  # -0.0 becomes 0.0
    _, same = np.unique(rows.view(np.dtype((np.void, rows.dtype.itemsize * rows.shape[1]))).ravel(), return_inverse=True)
    order = np.lexsort((ids, same))
    first = np.searchsorted(same[order], same[order])
    return np.sort(order[np.arange(len(order)) - first <= k])


def _best(k: int, q: np.ndarray, ids: np.ndarray, score: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best of each query, ordered by query, then score, then id."""
    order = np.lexsort((ids, -score, q))
    q, ids, score = q[order], ids[order], score[order]
    best = np.arange(len(q)) - np.searchsorted(q, q) < k
    return q[best], ids[best], score[best]


def _best_of_blocks(k: int):
    """The k nearest candidates of each query within one pair of blocks."""

    def of(key, table):
        is_query = np.asarray(table.column("is_query").to_numpy(), bool)
        ids, vectors = np.asarray(table.column("vec_id")), matrix(table.column("embedding"))
        # Copies of a row have one id and so meet in one block.
        query_ids, first = np.unique(ids[is_query], return_index=True)
        queries = vectors[is_query][first]
        ids, first = np.unique(ids[~is_query], return_index=True)
        vectors = vectors[~is_query][first]
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(ids) and len(query_ids):
            useful = _without_spare_copies(ids, vectors, k)
            ids, vectors = ids[useful], vectors[useful].astype(np.float64)
            codes, step, total = _codes(vectors)
            at_once, portion = max(1, _PAIRS_AT_ONCE // len(ids)), max(1, _COMPONENTS_AT_ONCE // vectors.shape[1])
            for at in range(0, len(query_ids), at_once):
                own_ids, own = query_ids[at: at + at_once], queries[at: at + at_once].astype(np.float64)
                own_codes, own_step, own_total = _codes(own)
                middle = (own_codes @ codes.T).astype(np.float64)
                error = 0.5 * (own_total[:, None] + total[None, :]) + 0.25 * vectors.shape[1]
                scale = own_step[:, None] * step[None, :] * (1 + 1e-9)
                low, high = (middle - error) * scale, (middle + error) * scale
                itself = own_ids[:, None] == ids[None, :]
                low[itself] = high[itself] = -np.inf
                enough = np.partition(low, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(own), -np.inf)
                q, c = np.nonzero((high >= enough[:, None]) & ~itself)
                best = found[0]
                for start in range(0, len(q), portion):
                    some_q, some_c = q[start: start + portion], c[start: start + portion]
                    score = np.einsum("ij,ij->i", own[some_q], vectors[some_c])
                    best = _best(k, *map(np.concatenate, zip(best, (some_q, ids[some_c], score))))
                    # Survivors come in the order of queries, so all but the last are done.
                    done = best[0] < some_q[-1]
                    found.append((own_ids[best[0][done]], best[1][done], best[2][done]))
                    best = tuple(x[~done] for x in best)
                found.append((own_ids[best[0]], best[1], best[2]))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))

    return of


def _merge(k: int):
    """The k best of all candidates of each query, which a task gets in any order."""

    def of(batches):
        heaps: dict[int, list[tuple[float, int]]] = {}
        for batch in batches:
            for query, vec, score in zip(*(c.to_pylist() for c in batch.columns)):
                heap = heaps.setdefault(query, [])
                if len(heap) < k:
                    heapq.heappush(heap, (score, -vec))
                elif (score, -vec) > heap[0]:
                    heapq.heapreplace(heap, (score, -vec))
        rows = [(query, rank, -vec, score) for query, heap in heaps.items()
                for rank, (score, vec) in enumerate(sorted(heap, reverse=True), 1)]
        for at in range(0, len(rows), 1 << 16):
            columns = zip(*rows[at: at + (1 << 16)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.float64()))],
                ["query_id", "rank", "vec_id", "score"])

    return of


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = NEIGHBOURS, query_block: int | None = None,
                       candidate_block: int | None = None) -> DataFrame:
    """The k other vectors with the largest inner product for each query vector.

    `queries` tells which rows are queries. The blocks' sizes, in vectors, follow
    from BLOCK_COMPONENTS unless they are given. Returns query_id, rank (from 1),
    vec_id and score; ties go to the smaller vec_id. Vectors that are null,
    empty, zero or have null or non-finite components take no part, and vectors
    of different lengths don't meet. A row that is there twice counts once. An empty table gives an empty result; other
    columns are ignored.
    """
    stages = StageTables(vectors.sparkSession, "nearest")
    taking_part = stages.keep(vectors.where(usable("embedding")).select(
        F.col("vec_id").cast("long"), "embedding", F.size("embedding").alias("size"), queries.alias("is_query")))
    n, n_queries, size = taking_part.agg(F.count("*"), F.count_if("is_query"), F.max("size")).first()
    block = max(1, min(MAX_BLOCK, BLOCK_COMPONENTS // (size or 1)))
    rows, columns = math.ceil(n_queries / (query_block or block)) or 1, math.ceil(n / (candidate_block or block)) or 1
    to = lambda blocks: F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    asked = taking_part.where("is_query").select(
        "size", to(rows).alias("row"), every(columns).alias("column"), "is_query", "vec_id", "embedding")
    candidates = taking_part.select(
        "size", every(rows).alias("row"), to(columns).alias("column"), F.lit(False).alias("is_query"), "vec_id", "embedding")
    best = asked.union(candidates).groupBy("size", "row", "column").applyInArrow(
        _best_of_blocks(k), "query_id long, vec_id long, score double")
    return best.repartition("query_id").mapInArrow(_merge(k), "query_id long, rank int, vec_id long, score double")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % QUERY_EVERY == 0)
