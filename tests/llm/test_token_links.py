import os
from collections import Counter, defaultdict
from hashlib import sha256

import sentencepiece
from tokenizers import Tokenizer

from casebook.llm.token_links import align_documents, count_links, rate_links

FOLDER = os.environ["TOKENIZER_DIR"]
A = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
A.encode_special_tokens = True
B = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))


def _letters():
    """The byte that each letter of the first vocabulary stands for."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    odd = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(odd)}


LETTERS = _letters()
TEXTS = ["Some plain words, then 12345 numbers.", "Some plain words again", None, "", " ", "  two  spaces \n\n\ttabs ", "é ß 漢字 🙂 naïve",
         "<|endoftext|> <s> </s> <unk>", "a▁b", "word " * 3000, "aaaaaaaaaaaaaaaaaaaaaa", "x\u0000y", "Some plain words again", "  wide", "ﬁ ① ٣"]


def plain(text):
    """Tokens of both sides as (id, bytes), or none."""
    if not text:
        return [], []
    a = [(i, bytes(LETTERS[c] for c in A.id_to_token(i))) for i in A.encode(" " + text, add_special_tokens=False).ids]
    b = [(i, bytes([int(B.id_to_piece(i)[3:5], 16)]) if B.is_byte(i) else B.id_to_piece(i).replace("▁", " ").encode())
         for i in B.encode(text)]
    raw = (" " + text).encode()
    return (a, b) if b"".join(t for _, t in a) == raw == b"".join(t for _, t in b) else ([], [])


def with_ends(tokens):
    at, out = 0, {}
    for i, raw in tokens:
        at += len(raw)
        out[at] = i
    return out


def test_links_and_groups_equal_a_plain_alignment(spark):
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_a int, pair string").repartition(3)
    aligned = align_documents(docs)
    counts = count_links(aligned)
    links, per_doc, groups = Counter(), {}, {}
    for i, text in enumerate(TEXTS):
        a, b = plain(text)
        ends_a, ends_b = with_ends(a), with_ends(b)
        common = sorted(ends_a.keys() & ends_b.keys())
        own = [(ends_a[e], ends_b[e]) for e in common]
        links.update(own)
        written, start = [], 0
        for end in common:
            inside = lambda ends: ",".join(str(t) for e, t in ends.items() if start < e <= end)
            written.append(f"{inside(ends_a)}|{inside(ends_b)}")
            start = end
        per_doc[i], groups[i] = (len(a), len(b), own), ";".join(written)
    assert {(r.pair >> 32, r.pair & 0xFFFFFFFF): r.links for r in counts.collect()} == dict(links)
    most = defaultdict(int)
    for (_, b), n in links.items():
        most[b] = max(most[b], n)
    found = {r.doc_id: r for r in rate_links(aligned, counts).collect()}
    assert len(found) == len(TEXTS)
    for i, (n_a, n_b, own) in per_doc.items():
        r = found[i]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups) == (n_a, n_b, len(own), len(own), groups[i]), TEXTS[i]
        assert r.n_best == sum(links[p] == most[p[1]] for p in own) and r.count_sum == sum(links[p] for p in own)
    assert sum(n_a > 0 for n_a, _, _ in per_doc.values()) >= 9
    digests = {r.doc_id: r.groups for r in align_documents(docs, digest=True).collect()}
    assert digests == {i: sha256(g.encode()).hexdigest() if g else "" for i, g in groups.items()}


def test_no_documents(spark):
    aligned = align_documents(spark.createDataFrame([], "doc_id long, text string"))
    assert rate_links(aligned, count_links(aligned)).count() == 0
