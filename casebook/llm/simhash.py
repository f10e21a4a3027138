"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has 64 bits, each the majority vote of its word
shingles' hashes. Two fingerprints that differ in at most three bits are
linked, and documents connected by links form one group.

Links are found by hashing balls around the fingerprints that meet in the
middle: every distinct fingerprint emits all its variants within half the
radius, equal variants meet in one task, and each meeting is verified. Half of
three is one and a half: the whole bit is flipped, and the half is a third of
the fingerprint that is left out of the variant and compared in the task. That
takes 131 variants, where flipping two bits on one side would take 2,081.

Exact copies share a fingerprint and are handled once. Nothing lists the pairs
of a group: a meeting gives one link per member, and a task passes on one row
per fingerprint.
"""

from __future__ import annotations

import math
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.llm.links import spanning_links
from casebook.llm.tables import StageTables, read_table
from casebook.operators.graph import connected_components

MAX_DISTANCE = 3
SHINGLE_WORDS = 3
HASH_SEED = 42
# Thirds of a fingerprint: first bit and number of bits.
THIRDS = ((0, 22), (22, 21), (43, 21))
# Variants that meet in one task take about this much memory.
BUCKET_BYTES = 16 << 20
_HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of one text, 0 for a text without words.

    A-Z are lowered; words are runs of characters other than space and
    U+0009 to U+000D; a text of fewer words than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(words[i: i + n] for i in range(shingle_words)))) if len(words) >= shingle_words \
        else iter([b" ".join(words)])
    votes = np.zeros(64, np.int64)
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    for start in range(0, n, _HASHES_AT_ONCE):
        part = np.fromiter(hashes, np.uint64, min(_HASHES_AT_ONCE, n - start))
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fingerprint (as a signed long) of each document."""

    def of(batches):
        for batch in batches:
            found = np.array([fingerprint(t, shingle_words) for t in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        of, "doc_id long, fingerprint long")


def _bit(i: int) -> np.uint64:
    return np.uint64(1 << i)


def _flips(first: int, bits: int, count: int) -> np.ndarray:
    """Masks of every choice of `count` bits in a part of the fingerprint."""
    return np.array([sum(1 << i for i in c) for c in combinations(range(first, first + bits), count)], np.uint64)


def _third(k: int) -> np.uint64:
    first, bits = THIRDS[k]
    return np.uint64(((1 << bits) - 1) << first)


def _emit(buckets: int):
    """Variants of each fingerprint, packed by the bucket in which they meet."""

    def of(batches):
        outside = [np.concatenate([[np.uint64(0)], *(_flips(*t, 1) for j, t in enumerate(THIRDS) if j != k)])
                   for k in range(3)]
        for batch in batches:
            prints = np.asarray(batch.column(0)).view(np.uint64)
            for k in range(3):
                variants = ((prints & ~_third(k))[:, None] ^ outside[k][None, :]).ravel()
                owners = np.repeat(prints, len(outside[k]))
                mixed = variants * np.uint64(0x9E3779B97F4A7C15)
                mixed ^= mixed >> np.uint64(32)
                to = (mixed % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(to, kind="stable")
                ends = np.cumsum(np.bincount(to, minlength=buckets))
                both = np.stack([variants[order], owners[order]], axis=1)
                used = np.flatnonzero(np.diff(ends, prepend=0))
                yield pa.RecordBatch.from_arrays([
                    pa.array(used * 3 + k, pa.int64()),
                    pa.array([both[ends[i - 1] if i else 0: ends[i]].tobytes() for i in used.tolist()], pa.binary()),
                ], ["bucket", "variants"])

    return of


def _stars(centres: np.ndarray, centre_owner: np.ndarray, ring: np.ndarray, ring_owner: np.ndarray):
    """Links from each owner of a value to one fingerprint that has it as a centre."""
    value, owner = np.concatenate([centres, ring]), np.concatenate([centre_owner, ring_owner])
    outer = np.arange(len(value)) >= len(centres)
    order = np.lexsort((outer, value))
    value, owner, outer = value[order], owner[order], outer[order]
    new = np.append(True, value[1:] != value[:-1]) if len(value) else np.zeros(0, bool)
    first = np.flatnonzero(new)[np.cumsum(new) - 1]
    linked = ~outer[first] & (owner != owner[first])
    return owner[linked], owner[first][linked]


def _verified(k: int, variants: np.ndarray, owners: np.ndarray, at_once: int = 1 << 16):
    """Links among the fingerprints that meet in variants, which lack third k."""
    order = np.argsort(variants, kind="stable")
    variants, owners = variants[order], owners[order]
    same = variants[1:] == variants[:-1]
    met = np.append(same, False) | np.append(False, same)
    variants, owners = variants[met], owners[met]
    third, near, pairs = _third(k), _flips(*THIRDS[k], 1), _flips(*THIRDS[k], 2)
    starts = np.flatnonzero(np.append(True, variants[1:] != variants[:-1])) if len(variants) else np.zeros(0, int)
    a, b, at = [], [], 0
    while at < len(variants):  # whole meetings at a time
        after = np.searchsorted(starts, at + at_once)
        to = int(starts[after]) if after < len(starts) else len(variants)
        v, o = variants[at:to], owners[at:to]
        at = to
        # One bit flipped on each side, and at most one that differs in the third.
        full = v | (o & third)
        found = [_stars(full, o, (full[:, None] ^ near).ravel(), np.repeat(o, len(near)))]
        # All differing bits in the third: one flipped on one side and two on the other.
        own = v == (o & ~third)
        alike = own & (np.bincount(np.cumsum(np.append(False, v[1:] != v[:-1])), weights=own)[
            np.cumsum(np.append(False, v[1:] != v[:-1]))] > 1)
        if alike.any():
            o = o[alike]
            ones = np.append(np.uint64(0), near)
            found.append(_stars((o[:, None] ^ ones).ravel(), np.repeat(o, len(ones)),
                                (o[:, None] ^ pairs).ravel(), np.repeat(o, len(pairs))))
        x, y = spanning_links(np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found]))
        a.append(x[x != y])
        b.append(y[x != y])
    return spanning_links(np.concatenate(a), np.concatenate(b)) if a else (owners[:0], owners[:0])


def _meet(key, table):
    both = np.frombuffer(b"".join(table.column("variants").to_pylist()), np.uint64).reshape(-1, 2)
    a, b = _verified(key[0].as_py() % 3, both[:, 0], both[:, 1])
    apart = a != b
    return pa.table({"a": pa.array(a[apart].view(np.int64)), "b": pa.array(b[apart].view(np.int64))})


def fingerprint_links(distinct: DataFrame, n: int) -> DataFrame:
    """Links a, b that connect the fingerprints within three bits of each other.

    `distinct` has n different fingerprints in its column fingerprint.
    """
    buckets = math.ceil(n * 44 * 16 / BUCKET_BYTES) or 1
    return (
        distinct.select("fingerprint").mapInArrow(_emit(buckets), "bucket long, variants binary")
        .groupBy("bucket").applyInArrow(_meet, "a long, b long").distinct()
    )


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, fingerprint (long) and component_id of each document.

    component_id is the smallest doc_id that links reach, the document's own
    where there is none. Null and blank texts have fingerprint 0 and are
    linked like any other; other columns are ignored; an empty table gives an
    empty result.
    """
    stages = StageTables(docs.sparkSession, "simhash")
    marked = stages.keep(fingerprints(docs, shingle_words))
    distinct = stages.keep(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    links = stages.keep(fingerprint_links(distinct, distinct.count()))
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    grouped = connected_components(nodes, links).withColumnRenamed("node", "fingerprint")
    members = stages.keep(grouped.join(distinct, "fingerprint"))
    smallest = members.groupBy("component").agg(F.min("first_id").alias("smallest"))
    reached = members.join(smallest, "component").select("fingerprint", "smallest")
    named = distinct.join(reached, "fingerprint", "left").select(
        "fingerprint", F.coalesce("smallest", "first_id").alias("component_id"))
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def simhash_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint (16 hex digits) and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
