"""Repeated text, spelling variants and ranked search against brute-force versions.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import pytest

from arrivals_engine.llm import lexical_search, repeated_text, spelling_variants

DOCUMENTS = "doc_id long, text string, bag string, score long, number long, path string"


def documents(spark, texts, first_id=1):
    """Rows with extra columns whose names the operators use inside."""
    rows = [(first_id + i, t, "k", 1, 2, "p") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)


def letters(rnd: random.Random, size: int, alphabet: str = "abcdefgh é") -> str:
    return "".join(rnd.choices(alphabet, k=size))


def plain_repeats(texts):
    seen, found = set(), []
    for text in texts:
        data = (text or "").encode()
        windows = [data[k : k + 50] for k in range(len(data) - 49)]
        gone = bytearray(len(data))
        for k, window in enumerate(windows):
            if window in seen:
                gone[k : k + 50] = b"\1" * 50
        seen.update(windows)
        kept = bytes(c for c, g in zip(data, gone, strict=True) if not g)
        runs = len([r for r in bytes(gone).split(b"\0") if r])
        found.append((len(data), sum(gone), runs, kept))
    return found


@pytest.fixture
def small_files(monkeypatch):
    """Many files and ranges, so that passages meet across them."""
    monkeypatch.setattr(repeated_text, "FILE_BYTES", 2000)
    monkeypatch.setattr(repeated_text, "RANGE_BYTES", 3000)


def test_repeated_text_equals_brute_force(spark, small_files):
    rnd = random.Random(3)
    pool = [letters(rnd, n) for n in (49, 50, 51, 60, 71, 72, 90, 150, 400)]
    texts = [None, "", "short", "a" * 300, "a" * 120, letters(rnd, 5000)]
    for _ in range(60):
        parts = [rnd.choice(pool) if rnd.random() < 0.5 else letters(rnd, rnd.randint(0, 90)) for _ in range(6)]
        cut = rnd.choice(pool)[rnd.randint(0, 9) :]
        texts.append("".join([*parts, cut]))
    texts += [texts[10], texts[10], texts[5][100:400]]
    found = repeated_text.without_repeated_text(documents(spark, texts)).orderBy("doc_id").collect()
    assert [(r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found] == plain_repeats(texts)


def test_every_distance_has_a_pair_of_sampled_positions():
    distances = {(a - b) % repeated_text.PERIOD for a in repeated_text.COVER for b in repeated_text.COVER}
    assert distances == set(range(repeated_text.PERIOD))


def test_repeated_text_digest(spark, tmp_path):
    text = letters(random.Random(4), 80)
    documents(spark, [text, text + "end"]).write.parquet(f"{tmp_path}/documents.parquet")
    rows = repeated_text.document_repeated_text(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [r.kept_sha256 for r in rows] == [hashlib.sha256(t.encode()).hexdigest() for t in (text, "end")]


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def test_spelling_variants_equal_brute_force(spark):
    rnd = random.Random(5)
    words = {"".join(rnd.choices("abß", k=rnd.randint(1, 7))) for _ in range(400)}
    long = letters(rnd, 900, "xyz")
    words |= {"aaaaa", "aaaa", long, long[:450] + long[451:], long[:100] + "é" + long[101:], long + "x"}
    counts = {w: rnd.choice([1, 2, 3, 5, 5, 11, 40]) for w in words}
    rows = spelling_variants.spelling_variants(
        spark.createDataFrame(list(counts.items()), "word string, n long")
    ).collect()

    near = {w: [v for v in words if one_edit_apart(w, v)] for w in words}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= 2 * counts[word]:
            form[word] = best

    def root(word):
        return root(form[word]) if word in form else word

    wanted = {(w, form.get(w), root(w), counts[w], len(near[w]), counts.get(form.get(w))) for w in words}
    assert len(rows) == len(wanted)
    assert {tuple(r) for r in rows} == wanted


def test_words_of_documents(spark):
    frame = documents(spark, ["Straße É-x It's ABC_abc", None, "12 ×÷"])
    words = [tuple(r) for r in spelling_variants.document_words(frame).collect()]
    expected = ["straße", "É", "x", "it", "s", "abc", "abc"]
    assert sorted(words) == sorted([(1, w) for w in expected] + [(3, "×÷")])
    counted = spelling_variants.vocabulary(frame.selectExpr("'abcde' as word"))
    assert [tuple(r) for r in counted.collect()] == [("abcde", 3)]


def plain_ranks(texts, items, top):
    terms = [re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (t or "").replace("A", "a")) for t in texts]
    total, n = sum(map(len, terms)), sum(map(bool, terms))
    df = Counter(t for own in terms for t in set(own))
    found = []
    for item_id, text in items:
        ranked = []
        for doc_id, own in enumerate(terms, 1):
            m, tf, score = 25 + 75 * len(own) * n // total, Counter(own), 0
            for term in (text or "").split():
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * df[term] + 1)))
                score += weight * (1_000_000_000 * tf[term] // (1000 * tf[term] + 8 * m))
            if score:
                ranked.append((-score, doc_id))
        found += [(item_id, k, d, -s) for k, (s, d) in enumerate(sorted(ranked)[:top], 1)]
    return found


@pytest.mark.parametrize("cells", [1, 50, 1 << 22])
def test_ranked_search_equals_brute_force(spark, monkeypatch, cells):
    monkeypatch.setattr(lexical_search, "BLOCK_CELLS", cells)
    monkeypatch.setattr(lexical_search, "PART_CELLS", 40)
    rnd = random.Random(6)
    terms = ["a", "b2", "é", "dd", "e", "日本", "g", "h"]
    texts = [" ".join(rnd.choices(terms, k=rnd.randint(0, 5))) for _ in range(150)]
    texts += [None, "...", "A,a;a", "zz " * 5000, *["b2 dd"] * 60]
    items = [("i", "a dd dd"), ("i", "b2"), ("j", "é 日本 none"), (None, "h"), ("k", None), ("l", "none")]
    found = lexical_search.ranked_documents(
        documents(spark, texts), spark.createDataFrame(items, "item_id string, text string"), top=7
    )
    def key(row):
        return (row[0] or "", *row[1:])

    assert sorted(map(tuple, found.collect()), key=key) == sorted(plain_ranks(texts, items, 7), key=key)
