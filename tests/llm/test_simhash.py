import random

import numpy as np
import xxhash

from casebook.llm.links import spanning_links
from casebook.llm.simhash import _verified, fingerprint, fingerprint_links, near_duplicate_groups
from casebook.operators.graph import connected_components


def plain_fingerprint(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\v\f\r":
        lowered = lowered.replace(c, " ")
    words = [w for w in lowered.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for i, a in enumerate(nodes):
        for b in nodes[:i]:
            if linked(a, b):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {n: find(n) for n in nodes}


def test_fingerprint_follows_the_definition():
    words = "The ÉTÉ a b cat\tsat ON\nthe mat x y".split(" ")
    for n in range(len(words) + 1):
        text = " ".join(words[:n])
        assert fingerprint(text) == plain_fingerprint(text)
    assert fingerprint(None) == fingerprint(" \n") == 0


def test_links_connect_exactly_what_three_bits_connect(spark):
    rng = random.Random(5)
    prints = set()
    for _ in range(40):
        p = rng.getrandbits(64)
        for _ in range(8):
            prints.add(p)
            bits = range(22) if rng.random() < 0.3 else range(64)  # some differ in one third only
            for b in rng.sample(bits, rng.choice([1, 2, 3, 3, 4])):
                p ^= 1 << b
    prints = sorted(int(np.uint64(p).view(np.int64)) for p in prints)
    expected = components(prints, lambda a, b: bin((a ^ b) & (2**64 - 1)).count("1") <= 3)
    df = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    found = connected_components(df.withColumnRenamed("fingerprint", "node"), fingerprint_links(df, len(prints)))
    assert {r.node: r.component for r in found.collect()} == expected


def test_a_dense_group_is_linked_in_small_portions():
    base = np.uint64(0)
    near = np.array([base, *(np.uint64(1 << i) for i in range(22))], np.uint64)
    whole = _verified(0, np.zeros(len(near), np.uint64), near)
    assert set(whole[1].tolist()) == {0} and len(whole[0]) == 23
    portions = _verified(0, np.repeat(np.array([0, 1 << 30], np.uint64), 23), np.concatenate([near, near | np.uint64(1 << 30)]), 1)
    assert len(portions[0]) == 46


def test_spanning_links_name_the_smallest_node():
    nodes, roots = spanning_links(np.array([5, 9, 7, 20]), np.array([7, 5, 2, 21]))
    assert dict(zip(nodes.tolist(), roots.tolist())) == {2: 2, 5: 2, 7: 2, 9: 2, 20: 20, 21: 20}


def test_groups_of_documents_with_odd_rows(spark):
    text = " ".join(f"word{i}" for i in range(400))
    rows = [(7, text, 1), (3, text + " end", 1), (9, None, 1), (4, "", 1), (5, "quite another text here", 1), (11, text, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int")
    expected = components(sorted(r[0] for r in rows), lambda a, b: bin(
        plain_fingerprint(dict((r[0], r[1]) for r in rows)[a]) ^ plain_fingerprint(dict((r[0], r[1]) for r in rows)[b])
    ).count("1") <= 3)
    found = near_duplicate_groups(docs).collect()
    assert {r.doc_id: r.component_id for r in found} == expected
    assert len(found) == 6 and expected[7] == expected[11] == 3 and expected[9] == 4
    assert near_duplicate_groups(docs.limit(0)).count() == 0
