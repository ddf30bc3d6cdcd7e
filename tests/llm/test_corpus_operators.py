"""The corpus operators against brute force on small texts made up for these tests."""

from __future__ import annotations

import os
import random
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from xsmom.llm import exact, language, licenses, mixing, packing, quality, substrings, suffixes

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Extra columns bear names that the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, label string, kept string, n long, digest string"


def _texts() -> list[str | None]:
    """Invented words: fresh texts, exact and near copies, shared passages, and odd cases."""
    rnd = random.Random(5)
    vocabulary = ["".join(rnd.choices("abcdeèß", k=rnd.randint(2, 7))) for _ in range(400)]
    fresh = lambda n: rnd.choices(vocabulary, k=n)
    passage = fresh(45)
    texts: list[str | None] = [None, "", " \n\t", "one", "one", "One two", "!!! ???", "a b c d e f g h " * 12, "x" * 700_000, "x" * 700_000 + " y"]
    for _ in range(25):
        base = fresh(rnd.randint(30, 160))
        texts.append(" ".join(base))
        for _ in range(rnd.randint(0, 4)):
            near = list(base)
            for _ in range(rnd.randint(0, 4)):
                near[rnd.randrange(len(near))] = rnd.choice(vocabulary)
            texts.append((" " if rnd.random() < 0.5 else "\n").join(near))
        texts.append(" ".join([*fresh(60), *passage, *fresh(60)]))
    return texts


TEXTS = _texts()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 3 else None, "s", "x", "y", 1, "z") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _rows(df) -> dict:
    return {r[0]: r for r in df.collect()}


@pytest.mark.parametrize("weak", [False, True])
def test_exact_copies(docs, weak):
    got = _rows(exact.exact_duplicates(docs, (lambda t: F.length(t).cast("string")) if weak else exact.sha256))
    groups = defaultdict(list)
    for i, t in enumerate(TEXTS):
        groups["".join(WORD.findall(t or ""))].append((-len(t or ""), i))
    assert len(got) == len(TEXTS)
    for bare, members in groups.items():
        keep = min(members)[1]
        for _, i in members:
            assert tuple(got[i]) == (i, keep, len(members), i == keep, sha256(bare.encode()).hexdigest())


def _components(threshold: int = 80) -> dict[int, tuple[int, int]]:
    sets = []
    for t in TEXTS:
        w = WORD.findall((t or "").lower())
        sets.append({tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set())
    label = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= threshold * len(sets[a] | sets[b]) and label[a] != label[b]:
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = [new if x == old else x for x in label]
    return {i: (len(s), label[i]) for i, s in enumerate(sets)}


def _repeated(units: list, size: int) -> dict[int, list[bool]]:
    seen, out = set(), {}
    for i, x in enumerate(units):
        gone = bytearray(len(x))
        for p in range(len(x) - size + 1):
            if x[p : p + size] in seen:
                gone[p : p + size] = b"\1" * size
            seen.add(x[p : p + size])
        out[i] = gone
    return out


def test_repeated_passages(docs):
    units = [tuple(WORD.findall(t or "")) for t in TEXTS]
    got, gone = _rows(substrings.drop_repeated_passages(docs)), _repeated(units, 20)
    for i, words in enumerate(units):
        assert tuple(got[i])[:3] == (i, len(words), sum(gone[i]))
        assert bytes(got[i].kept) == " ".join(w for w, g in zip(words, gone[i]) if not g).encode()


def test_repeated_strings(docs):
    short = docs.where("text is null or length(text) < 100000")
    units = [(t or "").encode() if len(t or "") < 100_000 else b"" for t in TEXTS]
    got, gone = _rows(suffixes.drop_repeated_strings(short)), _repeated(units, 100)
    for i, row in got.items():
        spans = len(re.findall(b"\1+", bytes(gone[i])))
        assert tuple(row)[:4] == (i, len(units[i]), sum(gone[i]), spans)
        assert bytes(row.kept) == bytes(b for b, g in zip(units[i], gone[i]) if not g)


def test_repeated_rows_keep_their_text(docs):
    own = docs.where("doc_id >= 10")
    for drop, columns in ((substrings.drop_repeated_passages, 3), (suffixes.drop_repeated_strings, 4)):
        once, twice = drop(own).collect(), drop(own.union(own)).collect()
        assert sorted(tuple(r) for r in twice) == sorted(tuple(r) for r in once * 2)


def test_strings_longer_than_a_chunk(docs):
    got = _rows(suffixes.drop_repeated_strings(docs.where("length(text) > 100000")))
    assert sorted((r.n_bytes, r.n_removed) for r in got.values()) == [(700_000, 699_999), (700_002, 700_000)]


def test_packing(docs):
    rows = packing.packed_documents(docs).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, t in enumerate(TEXTS):
        if len(t or "") > 100_000:
            continue
        ids = np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4")
        own = sorted(pieces[i], key=lambda r: r.start)
        assert [r.start for r in own] == list(np.cumsum([0, *(r.length for r in own[:-1])]))
        assert {r.doc_tokens for r in own} == {len(ids)} == {sum(r.length for r in own)}
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes()) for r in own)
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= packing.SEQUENCE


def test_quality_counts_and_guarantee(spark, docs):
    got = _rows(quality.measure(docs))
    for i, t in enumerate(TEXTS):
        w = WORD.findall(t or "")
        seen = Counter(tuple(w[k : k + 8]) for k in range(len(w) - 7))
        again = {k + d for k in range(len(w) - 7) if seen[tuple(w[k : k + 8])] > 1 for d in range(8)}
        assert (got[i].n_words, got[i].word_chars, got[i].n_repeat_words) == (len(w), sum(map(len, w)), len(again))
    # Made-up signals: bad documents hold a symbol in every word, good ones in none.
    many = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("en").alias("stratum"), F.lit(100).alias("n_words"), *[F.lit(0).alias(c) for c in ("n_marks", "n_repeat_words", "n_dup_lines")], F.when(F.col("id") % 10 == 0, 100).otherwise(0).alias("n_symbols"))
    labels = many.select("doc_id", F.when(F.col("doc_id") % 10 == 0, 0).otherwise(1).alias("quality"))
    assert [(r.signal, r.cutoff) for r in quality.choose_cutoffs(many, labels).collect()] == [("symbols", 0.7)]
    assert quality.choose_cutoffs(many.limit(100), labels).count() == 0  # too few labels to be sure


def test_quality_rules_of_small_languages(spark):
    # Made-up signals: bad documents hold a symbol in every word; good ones do so in "odd" only, one in five.
    sizes = {"en": 2000, "de": 150, "fr": 10, "odd": 200}
    rows = [(f"{s}{i}", s, 100, 100 if i % 10 == 0 or (s == "odd" and i % 5 == 1) else 0, 0, 0, 0, int(i % 10 != 0)) for s, n in sizes.items() for i in range(n)]
    many = spark.createDataFrame([*rows, ("new", "new", 100, 0, 0, 0, 0, None)], "doc_id string, stratum string, n_words long, n_symbols long, n_marks long, n_repeat_words long, n_dup_lines long, quality int")
    got = quality.choose_cutoffs(many.drop("quality"), many.select("doc_id", "quality")).collect()
    assert sorted((r.stratum, r.signal, r.cutoff) for r in got) == [(s, "symbols", 0.7) for s in ("de", "en", "fr", "new")]


def test_licenses(spark):
    rows = [(1, "Released under the MIT-License."), (2, None), (3, "GNU General Public License, and the Apache License"), (4, "mit and license"), (5, "Licensed under CC BY-NC 4.0.")]
    got = _rows(licenses.scan(spark.createDataFrame(rows, "doc_id long, text string")))
    assert tuple(got[1])[1:6] == (5, 1, 3, 3, "mit") and got[1].labels == "mit"
    assert tuple(got[2])[1:7] == (0, 0, None, None, "", "")
    assert tuple(got[3])[1:6] == (8, 2, 1, 6, "apache,gpl")
    assert got[4].labels == "" and got[5].labels == "cc-by-nc" and got[5].base_labels == ""


def test_a_mention_is_no_notice(spark):
    rows = [(1, "We compared the Mozilla Public License with other licences."), (2, "It ships in source and binary forms."), (3, "Some pictures are CC BY-NC, others are not.")]
    got = licenses.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.labels, r.base_labels) for r in got} == {("", "")}


@pytest.mark.parametrize("label", ["bsd", "cc-by-nc", "mpl"])
def test_notices_that_many_documents_carry(spark, label):
    notice = licenses.TEMPLATES[label][0]
    rows = [(i, f"made up text {i} {notice if i % 3 == 0 else ''}") for i in range(30)]
    got = _rows(licenses.scan(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [got[i].labels for i in range(30)] == ["" if i % 3 else label for i in range(30)]


def test_documents_with_several_notices(spark):
    sets = [c for n in range(2, len(licenses.TEMPLATES) + 1) for c in combinations(sorted(licenses.TEMPLATES), n)]
    rows = [(i, " made up ".join(licenses.TEMPLATES[label][0] for label in labels)) for i, labels in enumerate(sets)]
    got = _rows(licenses.scan(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [got[i].labels for i in range(len(sets))] == [",".join(labels) for labels in sets]


def test_languages_on_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    found = language.identify(docs).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    right, total = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert total > 200 and right > 0.97


def test_an_empty_language_is_one_like_any_other(spark):
    # Invented texts in three made-up languages, one of them with an empty name.
    words = {"en": "the and with there this", "de": "der und mit dort dieses", "": "oko upu ikki ollo ukku"}
    rnd = random.Random(3)
    rows = [(i, " ".join(rnd.choices(words[lang].split(), k=30)), lang) for i, lang in enumerate(["en", "de", ""] * 30)]
    got = _rows(language.identify(spark.createDataFrame(rows, "doc_id long, text string, lang string")))
    assert [got[i].lang_pred for i in range(90)] == [lang for _, _, lang in rows]


def test_texts_without_letters_have_no_language(docs):
    got = _rows(language.identify(docs))
    assert len(got) == len(TEXTS)
    assert {got[i].lang_pred for i in (0, 1, 2, 6)} == {"und"} and got[3].lang_pred == "en"


def test_mixing_meets_its_targets(spark):
    cells = spark.createDataFrame([(s, l, t, 10 + 7 * i) for i, (s, l, t) in enumerate((s, l, t) for s in "ab" for l in "xy" for t in "pq")], "source string, lang string, topic string, tokens long")
    fitted = mixing.rake(cells, {"source": {"a": 0.5, "b": 0.5}, "lang": {"x": 0.25, "y": 0.75}}).collect()
    for name, value, share in (("source", "a", 0.5), ("lang", "x", 0.25)):
        assert sum(r.weight for r in fitted if r[name] == value) == pytest.approx(share, abs=1e-3)
