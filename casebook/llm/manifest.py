"""A manifest of a dataset by digests, with a proof for every document.

Each document is a leaf: the SHA-256 digest of its columns. The leaves of a
group (a language), in order of their ids, are hashed in pairs, the results in
pairs again, until one digest is left; the digests of the groups are hashed to
the root in the same way. Whoever has the root can check any document with the
few digests beside its way up, and no other document.

The trees are stored by content: a record leads from a digest to the nodes up
to eight levels below it. Proofs are read from the root down. At each record
the next digits of a leaf's rank choose a child, and the nodes not chosen are
the proof's part for these levels; parts join in reverse order, leaf first. A
record is read once for all leaves that pass through it.

All of it is DataFrame work. Ranks come from a range sort, so no group, however
large, is sorted or numbered by one task, and each round of records is 256
times smaller than the one before.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casebook.llm.tables import StageTables

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
LEVELS = 8  # of a tree in one stored record
WIDTH = 1 << LEVELS


def leaf_digest(*columns: Column) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and itself; `-` for null."""
    field = lambda c: F.coalesce(F.concat(F.octet_length(c.cast("string")).cast("string"), F.lit(":"), c.cast("string")), F.lit("-"))
    return F.sha2(F.concat(*map(field, columns)), 256)


def proof_digest(proof: Column) -> Column:
    """One digest of a whole proof."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to with its proof."""
    return F.aggregate(proof, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


@dataclass
class Manifest:
    """Leaves (tree, rank, leaf and the columns kept) and records of each round, lowest first.

    `tree_records` lead from the root to the groups' trees. `root` has one row,
    or none if there are no documents.
    """

    leaves: DataFrame
    records: list[DataFrame]
    tree_records: list[DataFrame]
    root: DataFrame
    stages: StageTables


def _ranked(stages: StageTables, rows: DataFrame, tree: str, *order: str) -> DataFrame:
    """Rows with rank (from 0) within their tree and n, the tree's number of rows."""
    spread = stages.keep(rows.withColumn("_row", F.monotonically_increasing_id()))  # equal rows may lie apart
    keys = [tree, *order, "_row"]
    placed = stages.keep(spread.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("_row").withColumn(
        "_at", F.monotonically_increasing_id()))
    part = F.shiftright("_at", 33)
    runs = placed.groupBy(F.col(tree).alias("_tree"), part.alias("_part")).agg(
        F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    whole = Window.partitionBy("_tree")
    runs = runs.select("_tree", "_part", F.sum("_rows").over(whole).alias("n"), (
        F.coalesce(F.sum("_rows").over(whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        - F.col("_first")).alias("_shift"))
    return placed.join(runs, F.col(tree).eqNullSafe(F.col("_tree")) & (part == F.col("_part"))).withColumn(
        "rank", F.col("_at") + F.col("_shift")).drop("_at", "_shift", "_tree", "_part")


def _height(nodes: Column) -> Column:
    """Levels above so many nodes, at most those of one record."""
    return F.least(F.lit(LEVELS), F.when(nodes > 1, F.length(F.bin(nodes - 1))).otherwise(0))


def _levels(nodes: Column, height: Column) -> Column:
    """The nodes and the levels above them, each hashed from pairs of the one below."""
    pairs = lambda level: F.transform(
        F.sequence(F.lit(0), F.shiftright(F.size(level) - 1, 1)),
        lambda i: F.sha2(F.array_join(F.slice(level, 2 * i + 1, 2), ""), 256))
    up = F.slice(F.array(*map(F.lit, range(LEVELS))), F.lit(1), height)
    return F.aggregate(up, F.array(nodes), lambda levels, _: F.concat(levels, F.array(pairs(F.element_at(levels, -1)))))


def _build(stages: StageTables, nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Records of each round, lowest first, and the top digest of each tree.

    `nodes` has tree, rank, n and digest.
    """
    records = []
    most = nodes.agg(F.max("n")).first()[0] or 0
    while True:
        blocks = nodes.groupBy("tree", F.shiftright("rank", LEVELS).alias("rank"), "n").agg(
            F.transform(F.array_sort(F.collect_list(F.struct("rank", "digest"))), lambda x: x["digest"]).alias("_nodes"))
        blocks = stages.keep(blocks.withColumn("levels", _levels(F.col("_nodes"), _height(F.col("n")))).select(
            "tree", "rank", F.shiftright(F.col("n") + (WIDTH - 1), LEVELS).alias("n"),
            F.element_at("levels", -1)[0].alias("digest"), "levels"))
        # Equal digests have equal nodes below them, so one record serves them all.
        records.append(blocks.select("digest", "levels").dropDuplicates(["digest"]))
        nodes, most = blocks.drop("levels"), most + WIDTH - 1 >> LEVELS
        if most <= 1:
            return records, nodes.select("tree", "digest")


def _chosen(levels: Column, digit: Column) -> Column:
    """What lies beside the way from a record's top down to one of its nodes, lowest first."""
    at = lambda level, i: F.coalesce(F.get(level, i), F.lit(""))

    def step(level, height):
        place = F.call_function("shiftright", digit, height)
        right = place % 2 == 1
        return F.struct(F.when(right, at(level, place - 1)).otherwise("").alias("before"),
                        F.when(right, F.lit("")).otherwise(at(level, place + 1)).alias("after"))

    return F.transform(F.slice(levels, F.lit(1), F.size(levels) - 1), step)


def _descend(stages: StageTables, records: list[DataFrame], tops: DataFrame, requests: DataFrame) -> DataFrame:
    """Requests (tree, rank and any columns) with digest, the node they lead to, and proof.

    `tops` has tree, digest, proof, and columns that are passed on to the requests.
    """
    passed = [c for c in tops.columns if c not in ("tree", "digest", "proof")]
    reached = tops.withColumn("rank", F.lit(0).cast("long"))
    for depth in reversed(range(len(records))):
        if depth:
            wanted = requests.select("tree", F.shiftright("rank", LEVELS * depth).alias("rank")).distinct()
        else:
            wanted = requests
        opened = reached.join(records[depth], "digest").select(
            F.col("tree").alias("_tree"), F.col("rank").alias("_block"), "levels", F.col("proof").alias("_above"), *passed)
        digit = (F.col("rank") % WIDTH).cast("int")
        reached = stages.keep(wanted.join(
            opened, (F.col("tree") == F.col("_tree")) & (F.shiftright("rank", LEVELS) == F.col("_block"))
        ).select(*wanted.columns, *passed, F.get(F.col("levels")[0], digit).alias("digest"),
                 F.concat(_chosen(F.col("levels"), digit), "_above").alias("proof")))
    return reached


def build_manifest(docs: DataFrame, columns: tuple[str, ...] = COLUMNS, group: str = "lang", order: str = "doc_id",
                   keep: dict[str, Column] | None = None) -> Manifest:
    """The trees over all rows of `docs`.

    Groups come in the order of their names' bytes, null first. `keep` names
    further values to store with each leaf. Equal rows are leaves each; rows that
    share an id but differ are in order of their digests. Other columns are ignored.
    """
    stages = StageTables(docs.sparkSession, "manifest")
    ranked = _ranked(stages, docs.select(
        F.col(group).cast("string").alias("_group"), F.col(order).alias("_order"), leaf_digest(*map(F.col, columns)).alias("leaf"),
        *(value.alias(name) for name, value in (keep or {}).items())), "_group", "_order", "leaf").drop("_order")
    groups = stages.keep(_ranked(stages, ranked.select("_group").distinct().withColumn("_all", F.lit(0)), "_all", "_group").select(
        F.col("_group").alias("_name"), F.col("rank").alias("tree"), F.col("n").alias("_trees")))
    leaves = stages.keep(ranked.join(groups, F.col("_group").eqNullSafe(F.col("_name"))).drop("_group", "_name", "_trees"))
    records, subroots = _build(stages, leaves.select("tree", "rank", "n", F.col("leaf").alias("digest")))
    tree_records, root = _build(stages, subroots.join(groups, "tree").select(
        F.lit(0).cast("long").alias("tree"), F.col("tree").alias("rank"), F.col("_trees").alias("n"), "digest"))
    return Manifest(leaves.drop("n"), records, tree_records, root, stages)


def prove(manifest: Manifest, requests: DataFrame) -> DataFrame:
    """The proof of each requested leaf.

    `requests` are rows of the manifest's leaves, all or some. Returns them with
    digest (what is stored at their place), subroot, root and proof: an array of
    what is put before and after the digest at each level, from the leaf to the root.
    """
    none = F.array().cast("array<struct<before:string,after:string>>")
    tops = manifest.root.select("tree", "digest", none.alias("proof"), F.col("digest").alias("root"))
    wanted = requests.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("rank")).distinct()
    subroots = _descend(manifest.stages, manifest.tree_records, tops, wanted).select(
        F.col("rank").alias("tree"), "digest", "proof", "root", F.col("digest").alias("subroot"))
    return _descend(manifest.stages, manifest.records, subroots, requests)


def verify_documents(docs: DataFrame, received: dict[str, Column] | None = None) -> DataFrame:
    """Whether each document, as it was received, still leads to the dataset's root.

    `received` gives, for columns that may have changed on the way, what has
    arrived. Returns doc_id, leaf, subroot, root, proof, folded_root and
    verified. An empty table gives an empty result; every one of several equal
    rows is verified; null values are part of a digest like any other.
    """
    arrived = leaf_digest(*((received or {}).get(c, F.col(c)) for c in COLUMNS))
    manifest = build_manifest(docs, keep={"doc_id": F.col("doc_id"), "arrived": arrived})
    proved = prove(manifest, manifest.leaves).withColumn("folded_root", fold(F.col("arrived"), F.col("proof")))
    return proved.select("doc_id", "leaf", "subroot", "root", "proof", "folded_root",
                         (F.col("folded_root") == F.col("root")).alias("verified"))
