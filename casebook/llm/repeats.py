"""Removal of passages that repeat across documents, exact to the byte.

A byte goes if a string of 50 bytes that covers it also starts in a document
with a smaller doc_id. Finding such strings is a suffix sort to a depth of 50,
done blockwise with a difference cover, so that no task holds more than one
block of text or one bucket of suffixes:

1. Texts are packed into blocks of a few MB, written once.
2. Every 50-byte string owns an anchor: the place inside it where a hash of 24
   bytes is smallest. Equal strings have their anchors at the same offset, so
   anchors cover all strings at about one place in thirteen. Blocks send the
   hashes of their anchors; only those that a second document has go on.
3. Around each shared anchor lies a snippet with all the strings that own it.
   Snippets with one anchor hash meet in a suffix bucket. Buckets are sorted
   one at a time: by the first and last 16 bytes of each string, and in between
   by the ranks of 30-byte strings at three cover columns, sorted beforehand.
   Each run of equal strings gets the smallest doc_id that has it.
4. Blocks get these back and cut their texts.

Whole copies are told by a digest of their text in step 2 and need no more than
that. A block sends each digest, anchor and snippet once, however many of its documents
share it, so a passage in a third of all documents costs one row per block.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.llm.tables import StageTables, read_table

LENGTH = 50
GRAM = 24
SPAN = LENGTH - GRAM + 1  # places in a string where its anchor can start
WIDTH = SPAN - 1 + LENGTH  # bytes around an anchor that its strings reach
COVER, COVER_LENGTH, ENDS = (13, 26, 39), 30, 16
BLOCK_BYTES = 4 << 20
BUCKET_BYTES = 4 << 20

_TEXT, _SHARED, _PLACES, _FIRSTS, _COPIES = range(5)
_BLOCK = "block_id long, kind int, bucket long, ids binary, data binary"


def _u64(x: int) -> np.uint64:
    return np.uint64(x & (2**64 - 1))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _u64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


_BYTES = _mixed((np.arange(256, dtype=np.uint64) + np.uint64(1)) * _u64(0x9E3779B97F4A7C15))
_BASE = 0x2545F4914F6CDD1D


def _gram_hashes(text: np.ndarray) -> np.ndarray:
    """A hash of the GRAM bytes that start at each place."""
    h, size, parts = _BYTES[text], 1, {}
    while size < 16:
        h = h[:-size] * _u64(pow(_BASE, size, 2**64)) + h[size:]
        size *= 2
        parts[size] = h
    return _mixed(parts[16][:-8] * _u64(pow(_BASE, 8, 2**64)) + parts[8][16:])


def _anchors(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and place of the anchor of the string that starts at each place."""
    value = _gram_hashes(text)
    place = np.arange(len(value), dtype=np.int32)
    size, want = 1, SPAN
    while size < want:
        step = min(size, want - size)
        left = value[:-step] <= value[step:]
        value, place = np.where(left, value[:-step], value[step:]), np.where(left, place[:-step], place[step:])
        size += step
    return value, place


def _portions(lengths: np.ndarray, text: np.ndarray):
    """Anchors of a block's strings, a few MB of text at a time.

    Yields, for each run of strings with one anchor: the hash, the anchor's
    place, the first and last string's start, and the document's index.
    """
    ends = np.cumsum(lengths)
    for at in range(0, max(len(text) - LENGTH + 1, 0), BLOCK_BYTES):
        value, place = _anchors(text[at: at + BLOCK_BYTES + LENGTH - 1])
        inside = np.zeros(len(value) + 1, np.int8)
        lo, hi = np.clip(ends - lengths - at, 0, len(value)), np.clip(ends - LENGTH + 1 - at, 0, len(value))
        some = hi > lo
        np.add.at(inside, lo[some], 1)
        np.add.at(inside, hi[some], -1)
        inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
        new = np.append(True, (place[1:] != place[:-1]) | ~inside[:-1]) & inside
        last = np.append(place[1:] != place[:-1], True) | ~np.append(inside[1:], False)
        first, last = np.flatnonzero(new), np.flatnonzero(last & inside)
        yield value[first], place[first].astype(np.int64) + at, first + at, last + at, np.searchsorted(
            ends, first + at, side="right")


def _pack(block_bytes: int):
    """Blocks of whole documents, in the order in which they are read."""

    def block(n, ids, texts, size):
        lengths = [len(t) for t in texts]
        return pa.RecordBatch.from_arrays([
            pa.array([(TaskContext.get().partitionId() << 32) + n], pa.int64()), pa.array([_TEXT], pa.int32()),
            pa.array([size], pa.int64()), pa.array([np.array([ids, lengths], np.int64).tobytes()], pa.binary()),
            pa.array([zstandard.compress(b"".join(texts), 3)], pa.binary()),
        ], ["block_id", "kind", "bucket", "ids", "data"])

    def of(batches):
        n, ids, texts, size = 0, [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                text = (text or "").encode("utf-8", "replace")
                if texts and size + len(text) > block_bytes:
                    yield block(n, ids, texts, size)
                    n, ids, texts, size = n + 1, [], [], 0
                ids.append(doc_id)
                texts.append(text)
                size += len(text)
        if texts:
            yield block(n, ids, texts, size)

    return of


def _unpack(ids: bytes, data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    doc_ids, lengths = np.frombuffer(ids, np.int64).reshape(2, -1)
    return doc_ids, lengths, np.frombuffer(zstandard.decompress(data), np.uint8)


def _rows(block_id, kind, bucket, ids, data):
    n = len(data)
    return pa.table({
        "block_id": pa.array(block_id, pa.int64()), "kind": pa.array([kind] * n, pa.int32()),
        "bucket": pa.array(bucket, pa.int64()), "ids": pa.array(ids, pa.binary()), "data": pa.array(data, pa.binary())})


def _by_bucket(to: np.ndarray):
    """The buckets in use, and for each the places of its entries."""
    order = np.argsort(to, kind="stable")
    cuts = np.flatnonzero(np.diff(to[order])) + 1
    return [(int(to[p[0]]), p) for p in np.split(order, cuts)] if len(to) else []


_DIGEST = np.dtype([("text", "V16"), ("first", np.int64)])


def _digests(doc_ids: np.ndarray, lengths: np.ndarray, text: np.ndarray) -> np.ndarray:
    """A digest of each text that is long enough to repeat another, and its doc_id."""
    out = np.zeros(len(doc_ids), _DIGEST)
    out["first"] = doc_ids
    for i, end in enumerate(np.cumsum(lengths).tolist()):
        if lengths[i] >= LENGTH:
            out["text"][i] = np.void(hashlib.blake2b(text[end - lengths[i]: end], digest_size=16).digest())
    return out


def _earliest(digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each digest once with its smallest doc_id; which of them each row has."""
    distinct, at, which = np.unique(digests["text"], return_index=True, return_inverse=True)
    out = digests[at].copy()
    np.minimum.at(out["first"], which, digests["first"])
    return out, which


def _send_anchors(buckets: int):
    """The different anchor hashes of each block; the lowest bit tells those of several documents."""

    def of(batches):
        for batch in batches:
            for block_id, ids, data in zip(*(batch.column(c).to_pylist() for c in ("block_id", "ids", "data"))):
                doc_ids, lengths, text = _unpack(ids, data)
                found = [(v, doc_ids[d]) for v, _, _, _, d in _portions(lengths, text)]
                if not sum(len(v) for v, _ in found):
                    continue
                digests, _ = _earliest(_digests(doc_ids, lengths, text)[lengths >= LENGTH])
                parts = _by_bucket((np.frombuffer(digests.tobytes(), np.uint64)[::3] % np.uint64(buckets)).astype(np.int64))
                yield from _rows([block_id] * len(parts), _COPIES, [b for b, _ in parts], [None] * len(parts),
                                 [digests[p].tobytes() for _, p in parts]).to_batches()
                value, doc = (np.concatenate(x) for x in zip(*found))
                order = np.argsort(value, kind="stable")
                value, doc = value[order] | np.uint64(1), doc[order]
                new = np.flatnonzero(np.append(True, value[1:] != value[:-1]))
                alone = np.minimum.reduceat(doc, new) == np.maximum.reduceat(doc, new)
                value = value[new] ^ alone.astype(np.uint64)
                parts = _by_bucket((_mixed(value >> np.uint64(1)) % np.uint64(buckets)).astype(np.int64))
                out = _rows([block_id] * len(parts), _SHARED, [b for b, _ in parts], [None] * len(parts),
                            [value[p].tobytes() for _, p in parts])
                yield from out.to_batches()

    return of


def _share_anchors(key, table):
    """To each block its anchor hashes that a second document has, and the first document with each of its texts."""
    copies = pc.equal(table.column("kind"), _COPIES)
    return pa.concat_tables([_share_digests(table.filter(copies)), _share_hashes(table.filter(pc.invert(copies)))])


def _share_digests(table):
    digests = [np.frombuffer(x, _DIGEST) for x in table.column("data").to_pylist()]
    if not digests:
        return _rows([], 0, [], [], [])
    first, which = _earliest(np.concatenate(digests))
    ends = np.cumsum([len(d) for d in digests]).tolist()
    return _rows(table.column("block_id").to_pylist(), _COPIES, [None] * len(ends), [None] * len(ends),
                 [first[which[end - len(d): end]].tobytes() for end, d in zip(ends, digests)])


def _share_hashes(table):
    value = [np.frombuffer(x, np.uint64) for x in table.column("data").to_pylist()]
    if not value:
        return _rows([], 0, [], [], [])
    block = np.repeat(np.arange(len(value)), [len(v) for v in value])
    value = np.concatenate(value)
    order = np.argsort(value >> np.uint64(1), kind="stable")
    value, block = value[order], block[order]
    new = np.append(True, value[1:] >> np.uint64(1) != value[:-1] >> np.uint64(1))
    run = np.cumsum(new) - 1
    shared = (np.bincount(run) > 1) | (np.bincount(run, weights=value & np.uint64(1)) > 0)
    value, block = value[shared[run]] | np.uint64(1), block[shared[run]]
    parts, blocks = _by_bucket(block), table.column("block_id").to_pylist()
    return _rows([blocks[b] for b, _ in parts], _SHARED, [None] * len(parts), [None] * len(parts),
                 [value[p].tobytes() for _, p in parts])


def _block(table):
    """The rows of one block by kind, as lists of (ids, data)."""
    out = {k: [] for k in range(5)}
    for kind, ids, data in zip(*(table.column(c).to_pylist() for c in ("kind", "ids", "data"))):
        out[kind].append((ids, data))
    return out


_PLACE = np.dtype([("anchor", np.int64), ("doc_id", np.int64), ("snippet", np.int32)])
_SNIPPET = np.dtype([("low", np.uint8), ("high", np.uint8), ("bytes", np.uint8, WIDTH)])
_OWNER = np.dtype([("snippet", np.int32), ("first", np.int64), ("last", np.int64)])


def _send_snippets(buckets: int):
    """The different snippets of a block, with the smallest and largest doc_id that has each, and their places."""

    def of(key, table):
        rows = _block(table)
        if not rows[_SHARED]:
            return _rows([], 0, [], [], [])
        doc_ids, lengths, text = _unpack(*rows[_TEXT][0])
        first = np.sort(np.concatenate([np.frombuffer(d, _DIGEST) for _, d in rows[_COPIES]]), order="text")
        own = _digests(doc_ids, lengths, text)
        copy = (lengths >= LENGTH) & (first["first"][np.minimum(np.searchsorted(first["text"], own["text"]), len(first) - 1)] < doc_ids)
        shared = np.sort(np.concatenate([np.frombuffer(d, np.uint64) for _, d in rows[_SHARED]]))
        found = []
        for value, anchor, first, last, doc in _portions(lengths, text):
            value = value | np.uint64(1)
            at = np.minimum(np.searchsorted(shared, value), len(shared) - 1)
            hit = (shared[at] == value) & ~copy[doc]
            found.append([x[hit] for x in (value, anchor, first, last, doc)])
        value, anchor, first, last, doc = (np.concatenate(x) for x in zip(*found))
        snippets = np.zeros(len(value), _SNIPPET)
        snippets["low"], snippets["high"] = anchor - last, anchor - first
        for column in range(WIDTH):  # bytes that none of the strings covers stay 0
            place = anchor + (column - SPAN + 1)
            covered = (place >= first) & (place < last + LENGTH)
            snippets["bytes"][covered, column] = text[place[covered]]
        distinct, at, which = np.unique(snippets.view(f"V{_SNIPPET.itemsize}"), return_index=True, return_inverse=True)
        owners = np.zeros(len(distinct), _OWNER)
        owners["snippet"], owners["first"], owners["last"] = np.arange(len(distinct)), doc_ids.max(), doc_ids.min()
        np.minimum.at(owners["first"], which, doc_ids[doc])
        np.maximum.at(owners["last"], which, doc_ids[doc])
        places = np.zeros(len(value), _PLACE)
        places["anchor"], places["doc_id"], places["snippet"] = anchor, doc_ids[doc], which
        parts = _by_bucket((_mixed(value[at] >> np.uint64(1)) % np.uint64(buckets)).astype(np.int64))
        block_id = key[0].as_py()
        return pa.concat_tables([
            _rows([block_id], _PLACES, [None], [copy.tobytes()], [zstandard.compress(places.tobytes())]),
            _rows([block_id] * len(parts), _FIRSTS, [b for b, _ in parts], [owners[p].tobytes() for _, p in parts],
                  [zstandard.compress(distinct[p].tobytes()) for _, p in parts])])

    return of


def _words(strings: np.ndarray, at: int) -> list[np.ndarray]:
    """The ENDS bytes from a column on, as numbers to sort by."""
    return [np.ascontiguousarray(strings[:, at + i: at + i + 8]).view(">u8").ravel().astype(np.uint64) for i in
            range(0, ENDS, 8)]


def _ranks(strings: np.ndarray) -> np.ndarray:
    return np.unique(np.ascontiguousarray(strings).view(f"V{strings.shape[1]}").ravel(), return_inverse=True)[1]


def _sort_bucket(key, table):
    """To each block the smallest doc_id of the strings in its snippets, where a later document has them too."""
    blocks = table.column("block_id").to_pylist()
    owners = [np.frombuffer(x, _OWNER) for x in table.column("ids").to_pylist()]
    block = np.repeat(np.arange(len(owners)), [len(o) for o in owners])
    owners = np.concatenate(owners)
    snippets = np.frombuffer(b"".join(zstandard.decompress(x) for x in table.column("data").to_pylist()), _SNIPPET)
    strings = snippets["bytes"]
    cover = {c: _ranks(strings[:, c: c + COVER_LENGTH]) for c in COVER}
    found = []
    for offset in range(SPAN):  # strings that start so many bytes before their anchor
        has = np.flatnonzero((snippets["low"] <= offset) & (snippets["high"] >= offset))
        if not len(has):
            continue
        start = SPAN - 1 - offset
        column = next(c for c in COVER if c + COVER_LENGTH >= start + LENGTH - ENDS)
        own = strings[has]
        by = [*_words(own, start), cover[column][has], *_words(own, start + LENGTH - ENDS)]
        order = np.lexsort(by)
        new = np.append(True, np.any([b[order][1:] != b[order][:-1] for b in by], axis=0))
        first = np.minimum.reduceat(owners["first"][has[order]], np.flatnonzero(new))[np.cumsum(new) - 1]
        later = first < owners["last"][has[order]]
        found.append((has[order][later], np.full(later.sum(), offset), first[later]))
    which, offset, first = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((offset, which))
    which, offset, first = which[order], offset[order], first[order]
    new = np.append(True, (which[1:] != which[:-1]) | (first[1:] != first[:-1]) | (offset[1:] != offset[:-1] + 1))
    begin = np.flatnonzero(new[: len(which)])
    last = np.append(begin[1:], len(which)) - 1
    runs = np.zeros(len(begin), _RUN)
    if len(begin):
        runs["snippet"], runs["first"] = owners["snippet"][which[begin]], first[begin]
        runs["low"], runs["high"] = offset[begin], offset[last]
    parts = _by_bucket(block[which[begin]])
    return _rows([blocks[b] for b, _ in parts], _FIRSTS, [None] * len(parts), [None] * len(parts),
                 [zstandard.compress(runs[p].tobytes()) for _, p in parts])


_RUN = np.dtype([("snippet", np.int32), ("low", np.uint8), ("high", np.uint8), ("first", np.int64)])
_RESULT = ("doc_id long, n_bytes long, n_removed long, starts array<long>, ends array<long>, kept binary, text string")


def _cut(key, table):
    """The documents of a block without the bytes that repeat earlier documents."""
    rows = _block(table)
    doc_ids, lengths, text = _unpack(*rows[_TEXT][0])
    change = np.zeros(len(text) + 1, np.int32)
    if rows[_FIRSTS]:
        places = np.frombuffer(b"".join(zstandard.decompress(d) for _, d in rows[_PLACES]), _PLACE)
        places = places[np.argsort(places["snippet"], kind="stable")]
        runs = np.concatenate([np.frombuffer(zstandard.decompress(d), _RUN) for _, d in rows[_FIRSTS]])
        lo, hi = (np.searchsorted(places["snippet"], runs["snippet"], side=s) for s in ("left", "right"))
        run = np.repeat(np.arange(len(runs)), hi - lo)
        place = places[np.arange(len(run)) - np.repeat(np.cumsum(hi - lo) - hi, hi - lo)]
        run = runs[run]
        gone = run["first"] < place["doc_id"]
        np.add.at(change, place["anchor"][gone] - run["high"][gone], 1)
        np.add.at(change, place["anchor"][gone] - run["low"][gone] + LENGTH, -1)
    for copies, _ in rows[_PLACES]:
        copy = np.frombuffer(copies, bool)
        np.add.at(change, (np.cumsum(lengths) - lengths)[copy], 1)
        np.add.at(change, np.cumsum(lengths)[copy], -1)
    removed = np.cumsum(change[:-1]) > 0
    out = {k: [] for k in ("n_removed", "starts", "ends", "kept")}
    for end, length in zip(np.cumsum(lengths).tolist(), lengths.tolist()):
        own = removed[end - length: end]
        edges = np.flatnonzero(np.diff(own.astype(np.int8), prepend=0, append=0))
        out["n_removed"].append(int((edges[1::2] - edges[::2]).sum()))
        out["starts"].append(edges[::2])
        out["ends"].append(edges[1::2])
        out["kept"].append((text[end - length: end][~own] if len(edges) else text[end - length: end]).tobytes())
    return pa.table({
        "doc_id": pa.array(doc_ids), "n_bytes": pa.array(lengths), "n_removed": pa.array(out["n_removed"], pa.int64()),
        "starts": pa.array(out["starts"], pa.list_(pa.int64())), "ends": pa.array(out["ends"], pa.list_(pa.int64())),
        "kept": pa.array(out["kept"], pa.binary()),
        "text": pa.array([k.decode("utf-8", "ignore") for k in out["kept"]], pa.string())})


def remove_repeats(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Each document's UTF-8 bytes without those that repeat an earlier document.

    Returns doc_id, n_bytes, n_removed, starts and ends (the removed runs),
    kept (the remaining bytes, where a cut may go through a character) and text
    (the same without broken characters).
    Null texts are empty; texts under 50 bytes stay whole; rows that share a
    doc_id count as one document; an empty table gives an empty result. Other
    columns are ignored.
    """
    stages = StageTables(docs.sparkSession, "repeats")
    blocks = stages.keep(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _pack(block_bytes), _BLOCK))
    size = blocks.agg(F.sum("bucket")).first()[0] or 0
    buckets = math.ceil(size * 2 / SPAN * 8 / BUCKET_BYTES) or 1
    shared = (
        blocks.mapInArrow(_send_anchors(buckets), _BLOCK).groupBy("bucket").applyInArrow(_share_anchors, _BLOCK)
    )
    snippets = stages.keep(blocks.union(shared).groupBy("block_id").applyInArrow(_send_snippets(buckets), _BLOCK))
    firsts = snippets.where("bucket IS NOT NULL").groupBy("bucket").applyInArrow(_sort_bucket, _BLOCK)
    places = snippets.where("bucket IS NULL")
    return blocks.union(places).union(firsts).groupBy("block_id").applyInArrow(_cut, _RESULT)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats earlier ones, with a digest of what remains."""
    cut = remove_repeats(read_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", F.size("starts").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))
