from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from casebook.llm.manifest import COLUMNS, build_manifest, prove, verify_documents

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, rank string, digest int"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def climb(nodes):
    """Top of a tree, and for each node what lies before and after it at each level."""
    places, beside = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for own, place in zip(beside, places):
            run = place // 2 * 2
            own.append(("".join(nodes[run:place]), "".join(nodes[place + 1: run + 2])))
        nodes, places = [digest(*nodes[i: i + 2]) for i in range(0, len(nodes), 2)], [p // 2 for p in places]
    return nodes[0], beside


def plain(rows):
    """doc_id, leaf, subroot, root and proof of every row, in memory."""
    order = lambda r: (r[2] is not None, (r[2] or "").encode())
    trees = []
    for _, own in groupby(sorted(rows, key=lambda r: (order(r), r[0], leaf_of(r))), order):
        own = list(own)
        trees.append((own, *climb([leaf_of(r) for r in own])))
    root, above = climb([t[1] for t in trees])
    return sorted((r[0], leaf_of(r), subroot, root, tuple(beside + above[k]))
                  for k, (own, subroot, besides) in enumerate(trees) for r, beside in zip(own, besides))


def found(df):
    return sorted((r.doc_id, r.leaf, r.subroot, r.root, tuple((s.before, s.after) for s in r.proof)) for r in df.collect())


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 2, None: 1}, {"en": 700, "fr": 257, "é": 3, None: 256, "": 5, "z": 1}])
def test_roots_and_proofs_equal_a_plain_tree(spark, sizes):
    rows, i = [], 0
    for lang, n in sizes.items():
        for _ in range(n):
            i += 1
            text = [None, "", "é" * i, "plain"][i % 4]
            rows.append((i * 7919 % 10007, "s" if i % 3 else None, lang, i if i % 5 else None, text, "x", 1))
    rows += [rows[0]] * 3  # repeated rows are leaves each
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    checked = verify_documents(df)
    assert found(checked) == plain(rows)
    assert all(r.verified and r.folded_root == r.root for r in checked.collect())


def test_many_groups(spark):
    rows = [(i, None, f"lang {i % 600}", i, "t", "x", 1) for i in range(1300)]
    assert found(verify_documents(spark.createDataFrame(rows, SCHEMA))) == plain(rows)


def test_changed_documents_and_single_requests(spark):
    rows = [(i, "s", "en" if i % 2 else "fr", i, "t" * i, "x", 1) for i in range(600)]
    df = spark.createDataFrame(rows, SCHEMA)
    received = F.when(F.col("doc_id") % 10 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    checked = verify_documents(df, {"n_chars": received}).collect()
    assert {r.doc_id for r in checked if not r.verified} == set(range(0, 600, 10))
    manifest = build_manifest(df, COLUMNS, keep={"doc_id": F.col("doc_id")})
    proved = prove(manifest, manifest.leaves.where("doc_id = 77"))
    assert found(proved) == [r for r in plain(rows) if r[0] == 77]


def test_no_documents(spark):
    assert verify_documents(spark.createDataFrame([], SCHEMA)).count() == 0
