import random

import pytest

from casebook.llm import repeats


def plain(rows):
    """Every document's removed places, by comparing all strings of 50 bytes."""
    first, out = {}, {}
    texts = {i: (t or "").encode() for i, t in rows}
    for i in sorted(texts):
        b = texts[i]
        for p in range(len(b) - 49):
            first.setdefault(b[p:p + 50], i)
    for i, b in texts.items():
        gone = set()
        for p in range(len(b) - 49):
            if first[b[p:p + 50]] < i:
                gone.update(range(p, p + 50))
        out[i] = (len(b), len(gone), bytes(c for p, c in enumerate(b) if p not in gone))
    return out


def made_up(seed):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 9)))
    passages = [" ".join(word() for _ in range(n)) for n in (9, 10, 12, 30, 80)]
    passages += ["a" * 49, "a" * 50, "a" * 130, "ab" * 60, "x y " * 40, "b" * 51]
    rows = [(100, None), (101, ""), (102, "short"), (103, passages[4]), (1, passages[4][:60])]
    for i in range(60):
        parts = [rng.choice(passages) if rng.random() < 0.4 else " ".join(word() for _ in range(rng.randint(1, 30)))
                 for _ in range(rng.randint(1, 8))]
        rows.append((i * 7 % 61 + 2, rng.choice(["", " "]).join(parts)))
    rows += [(200 + i, t) for i, t in enumerate(t for _, t in rows[5:25])] + [(-3, rows[9][1]), (300, "short")]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("block, seed", [(4 << 20, 1), (700, 2)])
def test_same_bytes_go_as_by_comparing_all_strings(spark, block, seed):
    rows = made_up(seed)
    df = spark.createDataFrame([(*r, 5) for r in rows], "doc_id long, text string, n_bytes int").repartition(3)
    found = {r.doc_id: r for r in repeats.remove_repeats(df, block).collect()}
    expected = plain(rows)
    assert {i: (r.n_bytes, r.n_removed, bytes(r.kept)) for i, r in found.items()} == expected
    assert all(sum(r.ends) - sum(r.starts) == r.n_removed for r in found.values())


def test_small_tables(spark):
    rows = [(1, "no repeats at all " + "q" * 60), (2, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert {(r.doc_id, r.n_removed) for r in repeats.remove_repeats(df).collect()} == {(1, 0), (2, 0)}
    assert repeats.remove_repeats(df.limit(0)).count() == 0


def test_parts_of_one_block_agree_with_the_whole(monkeypatch):
    import numpy as np

    rows = made_up(3)
    data = [(t or "").encode() for _, t in rows]
    lengths, text = np.array([len(d) for d in data]), np.frombuffer(b"".join(data), np.uint8)
    strings = lambda: {(int(s), int(a)) for v, a, f, l, d in repeats._portions(lengths, text)
                       for a, f, l in zip(a, f, l) for s in range(f, l + 1)}
    whole = strings()
    monkeypatch.setattr(repeats, "BLOCK_BYTES", 333)
    assert strings() == whole
    assert len(whole) == sum(max(0, n - 49) for n in lengths.tolist())
