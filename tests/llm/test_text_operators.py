"""Text operators against brute-force versions, on small made-up texts with odd rows."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from arrivals_engine.llm import bpe_transducer, decontamination, fingerprints, language_id
from arrivals_engine.llm import mixing, personal_data, simhash_dedup
from arrivals_engine.llm import token_counts, token_files, toxicity

DOCUMENTS = "doc_id long, text string, lang string, source string, count long, key string"
ODD_TEXTS = [
    None,
    "",
    "   \n\t ",
    "a",
    "don't 's's ''s  's\n's they're we'll x'LL",
    "<|endoftext|>x <|endoftext|>",
    "日本語 ١٢٣ é́   x½²",
    "\0\0a\0",
    " " * 300 + "x",
    "word " * 20_000,
]


def documents(spark, texts, first_id=1):
    """Rows with extra columns whose names the operators use inside."""
    rows = [(first_id + i, t, "en", "s", 1, "k") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)


def invented(seed: int, words: int, syllables=("ba", "ko", "ri", "tes", "um", "lo")) -> str:
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choices(syllables, k=rnd.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(token_counts.tokenizer_path())


def test_token_counts_equal_the_tokenizer(tokenizer, small_dir, spark):
    rnd = random.Random(1)
    mixed = ["".join(rnd.choices("ab s't'rel1 2\n\t!.é日 ", k=60)) for _ in range(500)]
    real = [r[0] for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("text").collect()]
    texts = [*ODD_TEXTS, *mixed, *real]
    counts = bpe_transducer.BpeTransducer(token_counts.tokenizer_path()).count(texts)
    wanted = [len(tokenizer.encode(t or "", add_special_tokens=False).ids) for t in texts]
    assert counts.tolist() == wanted


def test_transducer_table_can_start_anew(monkeypatch, tokenizer):
    monkeypatch.setattr(bpe_transducer, "MAX_TRANSITIONS", 50)
    transducer = bpe_transducer.BpeTransducer(token_counts.tokenizer_path())
    for seed in range(5):
        text = invented(seed, 200)
        assert transducer.count([text]).tolist() == [len(tokenizer.encode(text).ids)]


def test_token_files_round_trip(spark, tokenizer, tmp_path):
    rows = documents(spark, [*ODD_TEXTS, "last"]).union(documents(spark, ["twice"], 3))
    files = token_files.write_token_files(
        rows, str(tmp_path / "tokens"), token_counts.tokenizer_path(), sequence_tokens=64
    )
    found = token_files.read_documents(spark, str(tmp_path / "tokens"), files).orderBy("start").collect()
    ordered = sorted(((r.doc_id, r.text) for r in rows.collect()), key=lambda r: r[0])
    assert [r.doc_id for r in found] == [i for i, _ in ordered]
    start = 0
    for row in found:
        assert row.start == start
        start += row.n_tokens
    ids = []
    for name, tokens in files:
        path = str(tmp_path / "tokens" / f"{name}.arrow")
        own = []
        for k in range(-(-tokens // 64)):
            sequence, mask = token_files.read_sequence(path, k)
            assert len(sequence) == len(mask) == 64
            own += sequence[mask].tolist()
        ids += own
    texts = {i: t for i, t in ordered if i != 3}
    assert len(ids) == start
    at = {r.doc_id: (r.start, r.n_tokens) for r in found}
    for doc_id, text in texts.items():
        begin, n = at[doc_id]
        wanted = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert ids[begin : begin + n] == [*wanted, 0]


def test_token_files_of_an_empty_table(spark):
    assert token_files.encode_documents(documents(spark, [])).count() == 0


def test_mix_meets_targets_and_reruns_agree(spark):
    rows = [(i, invented(i, 5 + i % 90), None, s, 1, "k") for i, s in enumerate(
        ["a"] * 3000 + ["b"] * 300 + [None] * 200 + ["c"] * 2)]
    docs = spark.createDataFrame([*rows, (9999, None, None, "d", 1, "k")], DOCUMENTS)
    sizes = mixing.document_sizes(docs)
    taken = mixing.copies_to_take(sizes, mixing.source_targets(sizes)).toPandas()
    again = mixing.copies_to_take(sizes.repartition(5), mixing.source_targets(sizes)).toPandas()
    assert taken.set_index("doc_id")["copies"].to_dict() == again.set_index("doc_id")["copies"].to_dict()
    taken["words"] = taken["size"] * taken["copies"]
    by_source = taken.groupby("source", dropna=False).agg(
        words=("words", "sum"), target=("target", "first"), size=("source_size", "first")
    )
    assert by_source["target"].sum() == pytest.approx(1.5 * taken["size"].sum())
    assert (by_source["target"] <= 2 * by_source["size"] + 1e-6).all()
    assert (abs(by_source["words"] - by_source["target"]) <= 200).all()
    assert taken["copies"].between(0, 2).all()
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == taken["copies"].sum()
    assert mixing.mix(documents(spark, [])).count() == 0


def test_decontamination_against_brute_force(spark):
    items = [(1, invented(1, 25)), (2, "Only, THREE words"), (3, None), (4, "..."), (2, "Only, THREE words")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    texts = [*ODD_TEXTS, "say only three-words now", invented(9, 30) + " " + items[0][1].upper() + ". end",
             " ".join(items[0][1].split()[:9]), " ".join(items[0][1].split()[3:14])]
    docs = documents(spark, texts)
    whole = decontamination.benchmark_hits(benchmark, docs["text"])
    sliced = decontamination.benchmark_hits(benchmark, docs["text"], slice_bytes=60)
    for column in (whole, sliced):
        found = {r.doc_id: r.f for r in docs.select("doc_id", column.alias("f")).collect()}
        for doc_id, text in enumerate(texts, 1):
            words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
            hits, seen = set(), set()
            for item, own in items:
                own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (own or "").lower())
                n = min(10, len(own))
                windows = {tuple(own[k : k + n]) for k in range(len(own) - n + 1)} if n else set()
                for k in range(len(words) - n + 1):
                    if tuple(words[k : k + n]) in windows:
                        hits |= set(range(k, k + n))
                        seen.add(str(item))
            row = found[doc_id]
            assert (row.n_words, row.hits, sorted(row["items"])) == (len(words), sorted(hits), sorted(seen))
    assert decontamination.decontaminate(docs, benchmark).count() == len(texts) - 3
    cut = decontamination.decontaminate(docs, benchmark, remove="spans").collect()
    assert len(cut) == len(texts)
    assert cut[len(ODD_TEXTS)].text == "say  now"
    assert decontamination.decontaminate(docs, benchmark.limit(0)).count() == len(texts)


def test_benchmark_rows_without_an_id_count_as_hit(spark):
    text = invented(1, 25)
    benchmark = spark.createDataFrame([(None, text), (1, invented(2, 25))], "item_id long, text string")
    docs = documents(spark, [text, invented(3, 25)])
    found = docs.select(decontamination.benchmark_hits(benchmark, docs["text"]).alias("f")).collect()
    assert [(len(r.f.hits), r.f["items"]) for r in found] == [(25, []), (0, [])]
    assert decontamination.decontaminate(docs, benchmark).count() == 1


@pytest.mark.parametrize("crowd", [simhash_dedup.CROWD, 5])
def test_near_duplicates_against_brute_force(spark, crowd):
    rnd = random.Random(3)
    prints = [0, 0, *(rnd.getrandbits(64) for _ in range(40))]
    for _ in range(300):  # chains and crowds of close fingerprints
        value = rnd.choice(prints)
        for _ in range(rnd.randint(0, 4)):
            value ^= 1 << rnd.randrange(64)
        prints.append(value)
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    rows = spark.createDataFrame([(i, f) for i, f in enumerate(signed)], "doc_id long, fingerprint long")
    found = {r.doc_id: r.component_id for r in simhash_dedup.near_duplicates(rows, crowd=crowd).collect()}
    parent = list(range(len(prints)))

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3:
                a, b = top(i), top(j)
                parent[max(a, b)] = min(a, b)
    assert found == {i: top(i) for i in range(len(prints))}


def test_one_document_of_each_group_stays(spark):
    text = invented(5, 300)
    docs = documents(spark, [text, text.upper(), text + " end", invented(6, 300), None, "", "a b"])
    repeated = docs.union(docs.where("doc_id = 4")).union(documents(spark, ["no id"]).selectExpr(
        "cast(null as long)", "text", "lang", "source", "count", "key"))
    kept = simhash_dedup.keep_one_of_each(repeated)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 4, 5, 7]
    assert simhash_dedup.keep_one_of_each(docs.limit(0)).count() == 0


def test_texts_that_share_an_id_stay_one_for_each_group(spark):
    first, second, third = invented(5, 300), invented(6, 300), invented(7, 300)
    docs = documents(spark, [first, second, third]).union(documents(spark, [first, second, third, third], 2))
    docs = docs.union(documents(spark, [invented(8, 300)], 2))
    kept = simhash_dedup.keep_one_of_each(docs).collect()
    assert sorted(r.text for r in kept) == sorted([first, second, third, invented(8, 300)])


@pytest.mark.parametrize("crowd", [fingerprints.CROWD, 1])
def test_close_fingerprints_against_brute_force(spark, crowd):
    rnd = random.Random(4)
    values = list({rnd.getrandbits(64) for _ in range(60)})
    values += [v ^ (1 << rnd.randrange(64)) ^ (1 << rnd.randrange(64)) for v in values]
    values = sorted(set(values))
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    a = spark.createDataFrame([(v,) for v in signed], "a long")
    found = {(r.query, r.fingerprint) for r in fingerprints.fingerprints_within(a, a, crowd=crowd).collect()}
    wanted = {(signed[i], signed[j]) for i, x in enumerate(values) for j, y in enumerate(values)
              if (x ^ y).bit_count() <= 3}
    assert found == wanted


def test_next_texts(spark):
    texts = [*ODD_TEXTS, *[invented(i, 5) for i in range(100)]]
    rows = fingerprints.with_next_text(documents(spark, texts).repartition(7)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r.next_text == (texts[r.doc_id % len(texts)] or "")
    assert fingerprints.with_next_text(documents(spark, [])).count() == 0


def test_fingerprints_follow_likeness(spark):
    text = invented(1, 400)
    rows = [(1, text, text), (2, text, text[:1500] + invented(2, 80)), (3, text, invented(3, 400)), (4, None, " ")]
    frame = spark.createDataFrame(rows, "id long, a string, b string")
    prints = fingerprints.add_fingerprints(frame, {"a": "x", "b": "y"})
    near = {r.id: r.n for r in prints.select("id", fingerprints.likeness(prints.x, prints.y).alias("n")).collect()}
    assert near[1] == 1.0 and near[2] > 0.5 > near[3]
    assert prints.where("id = 4").first()[1:] == (0, 0)


def test_personal_data_against_brute_force(spark):
    """The addresses and numbers are made up for this test."""
    texts = [*ODD_TEXTS, "a@b.c_d@e.f, x.y+z@host-1.example.com. @no a@b", "1.2.3.4.5.6.7.8 300.1.1.1 010.0.0.255",
             "card 4111 1111 1111 1111, 4111-1111-1111-1112; 4111111111111111", "+1 (555) 010-9999 +12 +1+1 (555) 010-9999",
             "é日 tel +49 30 1234567.", "a." * 50_000, "9" * 50_000, "x@y.z " * 2500,
             "IBAN GB82 WEST 1234 5698 7654 32 and GB82 WEST 1234 5698 7654 33"]
    kinds = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
             ("card", r"[0-9]([\x20-]?[0-9])+"), ("phone", r"\+[0-9][\x20().0-9-]+[0-9]")]

    def valid(kind, match):
        digits = [int(c) for c in re.sub(r"[^0-9]", "", match)]
        if kind == "ip":
            return all(int(p) <= 255 for p in match.split("."))
        if kind == "card":
            total = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits[::-1]))
            return 12 <= len(digits) <= 19 and total % 10 == 0
        return kind != "phone" or 9 <= len(digits) <= 15

    rows = {r.doc_id: r.spans for r in personal_data.find_personal_data(documents(spark, texts)).collect()}
    for doc_id, text in enumerate(texts, 1):
        wanted = []
        if text != "a." * 50_000:  # the plain pattern takes quadratic time here; there is no @
            wanted = sorted((m.start(), order, m.end(), kind) for order, (kind, p) in enumerate(kinds)
                            for m in re.finditer(p, text or "") if valid(kind, m[0]))
        base = [(s.start, s.order, s.end, s.kind) for s in rows[doc_id] if s.kind in personal_data.BASE_KINDS]
        assert base == wanted
    assert [(s.kind, s.start) for s in rows[len(texts)] if s.kind == "iban"] == [("iban", 5)]


def test_spans_that_start_together_are_sorted_by_kind(spark):
    """The addresses are made up for this test."""
    texts = ["+14155550100@example.com", "10.0.0.1@example.com", "4111111111111111@example.com"]
    found = personal_data.find_personal_data(documents(spark, texts)).orderBy("doc_id").collect()
    assert [[s.kind for s in r.spans] for r in found] == [["email", "phone"], ["email", "ip"], ["email", "card"]]


def test_languages_are_told_apart(spark):
    sounds = {"xx": ("ba", "ko", "ri"), "yy": ("sché", "ung", "lo"), "zz": ("да", "ка", "ми")}
    rows = [(i, invented(i, 30, s), lang) for k, (lang, s) in enumerate(sounds.items())
            for i in range(100 * k, 100 * k + 60)]
    labelled = spark.createDataFrame([*rows, (999, None, "xx"), (998, "x", None)], "doc_id long, text string, lang string")
    trees = language_id.learn_context_trees(labelled)
    assert trees.languages == sorted(sounds)
    probabilities = np.exp2(-trees.bits.reshape(-1, trees.symbols, 3))
    assert np.allclose(probabilities.sum(axis=1), 1, atol=1e-3)
    texts = [invented(5000 + i, 8, s) for s in sounds.values() for i in range(20)]
    docs = documents(spark, [*texts, None, "", "12 !?"])
    found = docs.select(language_id.language_of(trees, spark, docs["text"]).alias("f")).collect()
    assert [r.f.lang for r in found] == [lang for lang in sounds for _ in range(20)] + ["und"] * 3
    assert all(0 <= r.f.score <= 1 for r in found)
    assert language_id.learn_context_trees(labelled.limit(0)) is None


def test_toxicity_on_held_out_documents(spark):
    """The insult is an invented word."""
    rows = []
    for i in range(900):
        toxic = i % 5 == 0
        rows.append((i, invented(i, 60) + (" grumpfkopf" + "abc"[i % 3] if toxic else ""), int(i % 7 == 0), int(toxic)))
    frame = spark.createDataFrame([*rows, (9999, None, 0, None)], "doc_id long, text string, low_quality int, toxic int")
    chain = toxicity.learn_chain(frame.where("doc_id < 600 or doc_id = 9999"))
    found = [(chain.probabilities(text)[1] >= 0.5) == bool(toxic) for _, text, _, toxic in rows[600:]]
    assert np.mean(found) > 0.98
    labels = spark.createDataFrame([(r[0], 1 - r[2], r[3]) for r in rows], "doc_id long, quality int, toxic int")
    docs = documents(spark, [rows[0][1], rows[1][1], None, ""], 5000)
    nothing = toxicity.without_toxic(docs, labels)
    assert nothing.count() == 4 and nothing.columns == docs.columns


def test_fingerprint_ignores_case_and_white_space():
    text = "One two  three"
    assert simhash_dedup.fingerprint(text) == simhash_dedup.fingerprint("one\ttwo\nthree")
