import random
import re
from collections import Counter

from casebook.llm.license_texts import LICENSE_TEXTS
from casebook.llm.licenses import find_licenses


def plain(text):
    """Every passage of a text compared with every notice."""
    pairs = lambda t: Counter(zip(w := re.findall(r"[^\W_]+", t.lower()), w[1:]))
    found = {}
    for passage in {*text.split("\n"), *re.split(r"\n\W*\n", text), *re.split(r"[.!?]+[\"')\]]*\s+", text)}:
        own = pairs(passage)
        for name, notice in LICENSE_TEXTS:
            other = pairs(notice)
            dice = 2 * (own & other).total() / max(own.total() + other.total(), 1)
            if dice >= 0.8:
                words = " ".join(re.findall(r"[^\W_]+", passage.lower()))
                found[words] = min(found.get(words, (0, "")), (-dice, name))
    return {(w, name, round(-dice, 9)) for w, (dice, name) in found.items()}


def test_same_notices_as_by_comparing_all(spark):
    mit = LICENSE_TEXTS[3][1]
    wrapped = re.sub(r"((?:\S+ ){9})", r"\1\n", mit)
    texts = [f"Some words.\n{LICENSE_TEXTS[0][1]}\nMore of them.", "\n\n".join(["A title", wrapped, "The end."]), mit.replace("free", "not free"),
             "Licensed under CC BY-NC 4.0.\nAll rights reserved\nall RIGHTS reserved!", "  ALL rights\treserved  ", "all rights reserved all rights reserved",
             "the software " * 40, "rights all reserved", "released under the license", None, "", "\n", "word " * 5000, *(t for _, t in LICENSE_TEXTS)]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, license string")
    found = {}
    for r in find_licenses(df).collect():
        found.setdefault(r.doc_id, set()).add((r.passage, r.license, round(r.similarity, 9)))
    twice = texts.index("all rights reserved all rights reserved")
    assert found.pop(twice) == {("all rights reserved", "all-rights-reserved", 1.0)}
    assert found == {i: e for i, t in enumerate(texts) if (e := plain(t or ""))}
    assert find_licenses(df.limit(0)).count() == 0


def test_notices_inside_longer_passages(spark):
    prose = "they walked along the old harbour and talked about the weather of the last days "
    texts = ["Copyright 2020 Acme. All rights reserved.", prose + "released under the MIT License " + prose, prose * 3 + LICENSE_TEXTS[3][1] + " " + prose * 3,
             prose + "all rights reserved " + prose + "licensed under CC BY 4.0 " + prose, prose * 20]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.doc_id, r.license, r.similarity) for r in find_licenses(df).collect()}
    assert found == {(0, "all-rights-reserved", 1), (1, "MIT", 1), (2, "MIT", 1), (3, "all-rights-reserved", 1), (3, "CC-BY-4.0", 1)}


def test_wordings_that_are_not_listed(spark):
    texts = {
        "This project is licensed under the MIT License.": "MIT", "# SPDX-License-Identifier: LGPL-2.1-or-later": "LGPL-2.1",
        "The code is distributed under the BSD 2-Clause License, the docs are not.": "BSD-2-Clause",
        "You may use it under the GNU Affero General Public License, version 3, or ask us.": "AGPL-3.0",
        "It is made available under the Eclipse Public License 2.0 by its authors.": "EPL-2.0",
        "Our data are published under the CC0 1.0 Universal dedication.": "CC0-1.0",
        "GNU LESSER GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\nCopyright (C) 2007": "LGPL-3.0",
        "// SPDX-License-Identifier: CC-BY-NC-SA-4.0": "CC-BY-NC-SA-4.0",
    }
    assert not set(texts) & {t for _, t in LICENSE_TEXTS}
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {}
    for r in find_licenses(df).collect():
        found.setdefault(r.doc_id, set()).add(r.license)
    assert found == {i: {license} for i, license in enumerate(texts.values())}


def test_no_python_runs_on_the_data(spark, sf001):
    df = find_licenses(spark.read.parquet(f"{sf001}/documents.parquet"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow", plan)


def test_runs_equal_the_likest_of_all_runs(spark):
    """Notices with single words changed, added or left out, amid prose without line breaks or sentences."""
    rng = random.Random(8)
    notices = [(name, re.findall(r"[^\W_]+", text.lower())) for name, text in LICENSE_TEXTS]
    prose = lambda: "they walked along the old harbour and talked about the weather of last week".split() * 4
    texts = []
    for k in range(60):
        words = list(rng.choice([n for _, n in notices if len(n) > 9]))
        for _ in range(k % 3):
            at = rng.randrange(1, len(words) - 1)
            words[at: at + rng.randint(0, 1)] = ["changed"] * rng.randint(0, 1)
        texts.append(prose() + words + prose())
    count = lambda words: Counter(zip(words, words[1:]))
    found = {}
    for r in find_licenses(spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")).collect():
        found[r.doc_id] = max(found.get(r.doc_id, 0), round(r.similarity, 9))
    best = {}
    for i, words in enumerate(texts):
        for _, notice in notices:
            own, n = count(notice), len(notice)
            if len(set(notice) & set(words)) < 0.6 * len(set(notice)):
                continue
            likest = max((own & count(words[at: at + n])).total() / (n - 1) for at in range(len(words) - n + 1))
            if likest >= 0.8:
                best[i] = max(best.get(i, 0), round(likest, 9))
    assert len(best) > 40 and found == best
