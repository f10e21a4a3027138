"""Near-duplicate vectors: random-hyperplane hashing with exact cosine checks.

Each table hashes a vector to the signs of its products with some random
hyperplanes; vectors that point alike share a bucket in at least one table with
high probability. The number of hyperplanes grows with the logarithm of the
number of vectors, so buckets keep their size, and the number of tables follows
from the share of links that may be missed.

Within a bucket all cosines are computed in blocks, and what leaves a task is
one row per linked vector: its number of links and one member of its group.
Large buckets are split into tiles of bounded size. A link that several tables
find counts in the first of them. Equal vectors are handled once, by weight.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from casebook.llm.links import spanning_links
from casebook.llm.tables import StageTables, read_table
from casebook.llm.vectors import matrix, usable
from casebook.operators.graph import connected_components

MIN_COSINE = 0.95
BUCKET_VECTORS = 256  # so many in a bucket if they were spread evenly
MISSED = 1e-3  # share of the links at MIN_COSINE that no table finds
TILE_VECTORS = 4096
_ROWS_AT_ONCE = 512


def hash_plan(n: int, min_cosine: float = MIN_COSINE) -> tuple[int, int]:
    """Tables, and hyperplanes of each, for n vectors."""
    planes = min(62, max(1, math.ceil(math.log2(max(n, 2) / BUCKET_VECTORS))))
    found = (1 - math.acos(min_cosine) / math.pi) ** planes
    return math.ceil(math.log(MISSED) / math.log(1 - found)), planes


def _hashes(tables: int, planes: int):
    """The bucket of each vector in every table."""

    def of(batches):
        normals = {}
        for batch in batches:
            sizes = np.diff(np.asarray(batch.column("embedding").offsets))
            for size in np.unique(sizes):  # vectors of another length never meet
                own = batch.filter(pa.array(sizes == size))
                if size not in normals:
                    normals[size] = np.random.default_rng(int(size)).standard_normal((size, tables * planes))
                signs = matrix(own.column("embedding")).astype(np.float64) @ normals[size] > 0
                hashes = signs.reshape(-1, tables, planes) @ (1 << np.arange(planes, dtype=np.int64))
                yield pa.RecordBatch.from_arrays([
                    own.column("vec_id"), own.column("copies"), own.column("embedding"),
                    pa.array(list(hashes), pa.list_(pa.int64()))], ["vec_id", "copies", "embedding", "hashes"])

    return of


def _tile_links(min_cosine: float):
    """Links within a tile that no earlier table has: per vector their number and its group's smallest member."""

    def of(key, table):
        number, _, _, left, right = (k.as_py() for k in key)
        vectors = matrix(table.column("embedding")).astype(np.float64)
        vectors /= np.sqrt((vectors * vectors).sum(1))[:, None]
        ids, copies, block = (np.asarray(table.column(c)) for c in ("vec_id", "copies", "block"))
        hashes = matrix(table.column("hashes"))
        rows, columns = np.flatnonzero(block == left), np.flatnonzero(block == right)
        links, a, b = np.zeros(len(ids), np.int64), [ids[:0]], [ids[:0]]
        for at in range(0, len(rows), _ROWS_AT_ONCE):
            own = rows[at: at + _ROWS_AT_ONCE]
            x, y = np.nonzero(vectors[own] @ vectors[columns].T >= min_cosine)
            x, y = own[x], columns[y]
            new = ids[x] < ids[y] if left == right else np.ones(len(x), bool)
            for earlier in range(number):
                new &= hashes[x, earlier] != hashes[y, earlier]
            x, y = x[new], y[new]
            np.add.at(links, x, copies[y])
            np.add.at(links, y, copies[x])
            node, root = spanning_links(ids[x], ids[y])
            a.append(node)
            b.append(root)
        node, root = spanning_links(np.concatenate(a), np.concatenate(b))
        order = np.argsort(ids)
        return pa.table({"vec_id": node, "root": root, "links": links[order][np.searchsorted(ids[order], node)]})

    return of


def vector_groups(vectors: DataFrame, min_cosine: float = MIN_COSINE, tile_vectors: int = TILE_VECTORS) -> DataFrame:
    """vec_id, n_links and component_id of each vector.

    n_links counts the other vectors with a cosine of at least min_cosine,
    component_id is the smallest vec_id that links reach. A vector that is null,
    empty, zero or has null or non-finite components has no links and is its own
    component; so have vectors of different lengths none with each other. An
    empty table gives an empty result; other columns are ignored.
    """
    stages = StageTables(vectors.sparkSession, "vector-groups")
    vectors = vectors.select(F.col("vec_id").cast("long"), "embedding")
    distinct = stages.keep(
        vectors.where(usable("embedding")).groupBy("embedding").agg(
            F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")))
    tables, planes = hash_plan(distinct.count(), min_cosine)
    hashed = stages.keep(distinct.select("vec_id", "copies", "embedding").mapInArrow(
        _hashes(tables, planes), distinct.select("vec_id", "copies", "embedding").schema.add("hashes", ArrayType(LongType()))))
    placed = hashed.select("*", F.posexplode("hashes").alias("table", "hash"), F.size("embedding").alias("size"))
    large = (
        hashed.select(F.posexplode("hashes").alias("table", "hash"), F.size("embedding").alias("size"))
        .groupBy("table", "hash", "size").count().where(F.col("count") > tile_vectors)
        .select("table", "hash", "size", F.ceil(F.col("count") * 2 / tile_vectors).alias("blocks"))
    )
    placed = placed.join(large, ["table", "hash", "size"], "left").withColumn(
        "block", F.pmod(F.xxhash64("vec_id"), F.coalesce("blocks", F.lit(1))).cast("int"))
    tiled = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)).cast("int") - 1)))
    found = stages.keep(
        tiled.select("table", "hash", "size", F.least("block", "other").alias("left"),
                     F.greatest("block", "other").alias("right"), "block", "vec_id", "copies", "embedding", "hashes")
        .groupBy("table", "hash", "size", "left", "right")
        .applyInArrow(_tile_links(min_cosine), "vec_id long, root long, links long"))
    nodes = found.select(F.col("vec_id").alias("node")).distinct()
    grouped = connected_components(nodes, found.where("vec_id != root").select(
        F.col("vec_id").alias("a"), F.col("root").alias("b")).distinct())
    linked = found.groupBy("vec_id").agg(F.sum("links").alias("links")).join(
        grouped.withColumnRenamed("node", "vec_id"), "vec_id")
    known = distinct.join(linked, "vec_id", "left").select(
        F.col("embedding").alias("same"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"))
    return vectors.join(known, F.when(usable("embedding"), F.col("embedding")) == F.col("same"), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and group of every vector; the first of each group is kept."""
    groups = vector_groups(read_table(spark, tables_dir, "embeddings"))
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))
