import math
import os
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from casebook.llm.nearest import _best_of_blocks, nearest_neighbours, nearest_vectors
from casebook.llm.vector_duplicates import near_duplicate_vectors, vector_groups

NAN, INF = float("nan"), float("inf")
SCHEMA = "vec_id long, embedding array<float>, label int, size string"


def made_up():
    rng = np.random.default_rng(4)
    rows, centre = [], None
    for i in range(700):
        if i % 7 == 0:
            centre = rng.standard_normal(16)
        v = centre + rng.standard_normal(16) * (0.12 if i % 7 < 4 else 1.5)
        rows.append((i * 31 % 1009, (v * rng.uniform(0.5, 2)).astype(np.float32).tolist(), 0, "s"))
    rows += [(2000 + i, rows[3][1], 1, None) for i in range(30)]  # copies
    odd = [None, [], [0.0] * 16, [NAN] + [1.0] * 15, [INF] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0]]
    return rows, [(3000 + 20 * i, v, 1, None) for i, v in enumerate(odd)]


def test_groups_match_all_pairs(spark):
    rows, odd = made_up()
    ids, v = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    v /= np.linalg.norm(v, axis=1)[:, None]
    linked = v @ v.T >= 0.95
    np.fill_diagonal(linked, False)
    component = ids.copy()
    while True:
        new = np.minimum(component, np.where(linked, component[None, :], 10**6).min(1))
        if (new == component).all():
            break
        component = new
    df = spark.createDataFrame(rows + odd, SCHEMA)
    for tile in (4096, 40):
        found = {r.vec_id: r for r in vector_groups(df, tile_vectors=tile).collect()}
        assert len(found) == len(rows) + len(odd)
        exact = sum(found[i].n_links == n for i, n in zip(ids.tolist(), linked.sum(1)))
        assert exact >= 0.99 * len(ids)
        assert all(found[i].n_links <= n for i, n in zip(ids.tolist(), linked.sum(1)))
        assert sum(found[i].component_id == c for i, c in zip(ids.tolist(), component)) >= 0.99 * len(ids)
        assert all((found[r[0]].n_links, found[r[0]].component_id) == (0, r[0]) for r in odd)
    assert vector_groups(df.limit(0)).count() == 0


@pytest.mark.parametrize("k, blocks", [(5, (1024, 8192)), (20, (10, 100)), (900, (30, 300))])
def test_neighbours_match_all_products(spark, k, blocks):
    rows, odd = made_up()
    expected = set()
    exact = {r[0]: np.array(r[1], np.float64) for r in rows}
    for q in exact:
        if q % 20 == 0:
            near = sorted((-float((exact[q] * v).sum()), i) for i, v in exact.items() if i != q)[:k]
            expected |= {(q, rank, i, round(-s, 9)) for rank, (s, i) in enumerate(near, 1)}
    df = spark.createDataFrame(rows + odd, SCHEMA)
    found = {(r.query_id, r.rank, r.vec_id, round(r.score, 9)) for r in nearest_neighbours(
        df, F.col("vec_id") % 20 == 0, k, *blocks).collect() if r.query_id < 3000}
    assert found == expected
    assert nearest_neighbours(df.limit(0), F.lit(True)).count() == 0


def test_repeated_rows_count_once(spark):
    df = spark.createDataFrame(made_up()[0][:60], SCHEMA)
    once, twice = (set(map(tuple, nearest_neighbours(x, F.lit(True), 5).collect())) for x in (df, df.union(df)))
    assert once == twice and len(once) == 300
    assert nearest_neighbours(df.union(df), F.lit(True), 5).count() == 300


@pytest.mark.parametrize("spread", [0, 1e-4])
def test_thousands_of_equal_or_nearly_equal_vectors(spread):
    """8,192 vectors of 768 components that the codes can't tell apart, in bounded memory."""
    rng = np.random.default_rng(1)
    v = (rng.standard_normal(768) + spread * rng.standard_normal((8192, 768))).astype(np.float32)
    ids, n = rng.permutation(8192), 64
    table = pa.table({"vec_id": np.concatenate([ids[:n], ids]), "is_query": np.arange(8192 + n) < n,
                      "embedding": pa.FixedSizeListArray.from_arrays(np.concatenate([v[:n], v]).ravel(), 768).cast(pa.list_(pa.float32()))})
    tracemalloc.start()
    found = _best_of_blocks(20)(None, table).to_pandas()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 1e9
    for q in range(0, n, 9):
        score = np.einsum("ij,ij->i", np.broadcast_to(v[q].astype(np.float64), v.shape), v.astype(np.float64))
        near = [i for i in np.lexsort((ids, -score)) if i != q][:20]
        own = found[found.query_id == ids[q]]
        assert own.vec_id.tolist() == ids[near].tolist()
        assert own.score.tolist() == score[near].tolist()


def test_queries_on_a_stored_table(spark, sf001):
    n = spark.read.parquet(os.path.join(sf001, "embeddings.parquet")).count()
    assert nearest_vectors(spark, sf001).count() == math.ceil(n / 20) * 20
    assert near_duplicate_vectors(spark, sf001).where("kept").count() <= n
