"""Corpus operators against brute force over small rows made up for the tests."""

import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from sightline.llm import contamination, licenses, near_duplicates, packing, quality, substrings, token_files
from sightline.llm.cutting_stock import whole_patterns

WORD = re.compile("[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, _id string, row long, runs int"


def _words(rng, n):
    return " ".join(rng.choice(["the", "of"]) if rng.random() < 0.2 else f"w{rng.randrange(5000)}" for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, a passage that many share, repeated rows, nulls, and empty, odd and long texts."""
    rng = random.Random(7)
    texts = [_words(rng, rng.choice([3, 19, 20, 21, 60, 200])) for _ in range(40)]
    passage = _words(rng, 55)
    texts += [f"{_words(rng, 90)}\n{passage}\t {_words(rng, 90)}" for _ in range(12)]
    texts += [texts[5], texts[45], texts[45].replace("the", "thé", 1), None, "", " \n", "a", "a", "spam " * 700, "x\x0by\x85z É é"]
    texts += [_words(rng, 30_000), texts[50] + "\n" + texts[50]]
    out = [(i, t, "en", "s", "clash", 1, 2) for i, t in enumerate(texts)]
    return out + [out[50], (None, texts[46], None, None, None, None, None), (None, None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_passages(docs, rows):
    seen, want = {}, []
    for i, text in sorted({(r[0] if r[0] is not None else -1, r[1] or "") for r in rows}):
        words = WORD.findall(text)
        gone = set()
        for k in range(len(words) - 19):
            if seen.setdefault(tuple(words[k:k + 20]), (i, k)) != (i, k):
                gone |= set(range(k, k + 20))
        want.append((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    got = {(-1 if r.row.doc_id is None else r.row.doc_id, r.n_words, r.n_removed, r.text) for r in substrings.without_repeats(docs, keep_spacing=False).collect()}
    assert got == set(want)


def test_untouched_texts_keep_their_spacing(docs):
    for r in substrings.without_repeats(docs).collect():
        assert r.text is None or r.n_removed or "\x85" not in r.text or r.text == "x\x0by\x85z É é"
        assert len(WORD.findall(r.text or "")) == r.n_words - r.n_removed


def test_one_passage_in_two_partitions(spark):
    passage = " ".join(f"w{i}" for i in range(20))
    two = spark.createDataFrame([(1, passage), (2, passage + " end")], "doc_id long, text string").repartitionByRange(2, "doc_id")
    got = substrings.without_repeats(two).collect()
    assert {(r.row.doc_id, r.n_removed, r.text) for r in got} == {(1, 0, passage), (2, 20, "end")}


def _shingles(text):
    words = WORD.findall(text or "")
    found = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4)) if len(words) > 4 else Counter([tuple(words)] if words else [])
    return {(s, n) for s, times in found.items() for n in range(times)}


def test_near_duplicate_classes(docs, rows):
    sets = {r[0]: _shingles(r[1]) for r in rows if r[0] is not None}
    root = {i: i for i in sets}

    def top(i):
        return i if root[i] == i else top(root[i])

    for i in sets:
        for j in range(i):
            if sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                a, b = top(i), top(j)
                root[max(a, b)] = min(a, b)
    got = near_duplicates.near_duplicate_classes(docs).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: r.class_id for r in got} == {None: None} | {i: top(i) for i in sets}
    left = near_duplicates.one_per_class(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect() if r.doc_id is not None and r.doc_id != 50) == sorted(i for i in root if top(i) == i and i != 50)


@pytest.mark.parametrize("block", [1000, 150])
def test_near_duplicates_among_many_texts_below_the_threshold(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", block)
    rng = random.Random(11)
    template, texts, want = _words(rng, 800).split(), [], {}
    for i in range(1000):
        # Twelve words changed per text give a similarity of about 0.74; every 25th text has four of them from the text before it, which gives 0.82.
        changed = dict([*changed.items()][:4]) if i % 25 == 24 else {}
        free = [k for k in range(5, 795, 5) if k not in changed]
        changed |= {k: f"own{i}" for k in rng.sample(free, 12 - len(changed))}
        texts.append((i, " ".join(changed.get(k, w) for k, w in enumerate(template))))
        want[i] = i - (i % 25 == 24)
    got = near_duplicates.near_duplicate_classes(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in got} == want


def test_quality_statistics(docs, rows):
    want = set()
    for i, text, *_ in rows:
        text = text or ""
        words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        runs = Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
        again = {j for k in range(len(words) - 7) if runs[tuple(words[k:k + 8])] > 1 for j in range(k, k + 8)}
        want.add((i, len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(again),
                  len(words) < 20 or 100 * len(again) > 30 * len(words)))
    got = quality.judged(docs).collect()
    assert len(got) == len(rows) and {tuple(r)[:7] for r in got} == want
    assert not any(r.kept and r.base_failed for r in got)


def test_quality_rejects_outliers_only(spark):
    rng = random.Random(3)
    good = [(i, _words(rng, 150), "en", "s") for i in range(200)]
    junk = [(1000 + i, " ".join(w + "###" for w in _words(rng, 150).split()), "en", "s") for i in range(40)]
    kept = {r.doc_id for r in quality.of_good_quality(spark.createDataFrame(good + junk, "doc_id long, text string, lang string, source string")).collect()}
    assert kept == set(range(200))


def _least_determinant(x, rng):
    """Squared distances from the closest three quarters with the smallest determinant found from many random starts."""
    spread, best = np.diag([s[2] ** 2 for s in quality.STATISTICS]), (np.inf, None)
    for _ in range(60):
        near = rng.choice(len(x), 6, replace=False)
        for _ in range(30):
            mean, cov = x[near].mean(0), quality.CLOSE_FACTOR * np.cov(x[near].T, bias=True) + spread
            far = np.einsum("ij,jk,ik->i", x - mean, np.linalg.inv(cov), x - mean)
            near = np.argsort(far)[:int(np.ceil(quality.CLOSE_SHARE * len(x)))]
        best = min(best, (np.linalg.det(cov), far), key=lambda b: b[0])
    return best[1]


def test_quality_verdicts_equal_a_search_for_the_smallest_determinant(spark):
    rng = random.Random(5)
    texts = []
    for i in range(360):
        lang = "en" if i % 3 else "fr"
        marks = rng.randint(4, 8) * (1 if lang == "en" else 5) + (rng.choice([40, 900, 2000]) if i % 10 < 2 else 0)
        lines = [_words(rng, 12) for _ in range(12)]
        lines += rng.choices(lines, k=rng.choice([0, 0, 0, 1, 2]))
        texts.append((i, "\n".join(lines) + " " + "#" * marks, lang, "s"))
    got = quality.judged(spark.createDataFrame(texts, "doc_id long, text string, lang string, source string")).toPandas().set_index("doc_id")
    for lang in ("en", "fr"):
        own = got.loc[[i for i, _, lg, _ in texts if lg == lang]].query("not base_failed")
        part = lambda c: np.log1p(100 * own[c] / own.n_words)
        x = np.column_stack([np.log(own.word_chars / own.n_words), part("n_symbols"), part("n_dup_lines"), part("n_repeat_words")])
        want = _least_determinant(x, np.random.default_rng(1))
        clear = np.abs(want / quality.FARTHEST - 1) > 0.15
        assert clear.mean() > 0.9 and 0 < (want > quality.FARTHEST).sum() < len(want) / 4
        assert (own.kept[clear] == (want <= quality.FARTHEST)[clear]).all()


def test_benchmark_overlaps(spark):
    rng = random.Random(5)
    items = [(i, _words(rng, 30)) for i in range(20)] + [(90, None), (91, "not there"), (92, "")]
    changed = items[3][1].split()
    changed[4::7] = ["other"] * len(changed[4::7])
    texts = [(1, _words(rng, 50) + " " + items[2][1].upper() + " " + _words(rng, 50)), (2, _words(rng, 9) + "\n" + " ".join(changed)),
             (3, _words(rng, 400)), (4, None), (5, ""), (6, " ".join(items[4][1].split()[:15])), (7, " ".join(items[4][1].split()[:9]) + _words(rng, 60))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    for size in (4_000_000, 1000):
        got = contamination.benchmark_overlaps(docs, benchmark, block_chars=size).collect()
        assert {(r.doc_id, r.item_id) for r in got} == {(1, 2), (2, 3), (6, 4)}
    assert {(r.doc_id, r.start_word, r.span_words) for r in got if r.doc_id == 1} == {(1, 50, 30)}
    assert {r.doc_id for r in contamination.without_contaminated(docs, benchmark).collect()} == {3, 4, 5, 7}


def test_benchmark_overlaps_equal_a_plain_search(spark):
    """Items of every length, whole or with one word in eight replaced, at any place of a text."""
    rng = random.Random(11)
    items = [(i, _words(rng, 1 + i % 24)) for i in range(72)] + [(100, "the"), (101, "The"), (102, "of the")]
    texts = []
    for i, (_, item) in enumerate(items):
        own = item.split()
        if i % 2 and len(own) >= 12:
            own[7::8] = ["other"] * len(own[7::8])
        texts.append((i, " ".join([_words(rng, rng.randrange(1, 40)), *own, _words(rng, rng.randrange(1, 40))])))

    def held(text, item):
        text, item = text.lower().split(), item.lower().split()
        need = len(item) if len(item) < 6 else min(13, 0.8 * len(item))
        return any(sum(map(str.__eq__, text[s:], item)) >= need for s in range(len(text) - len(item) + 1))

    got = contamination.benchmark_overlaps(spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    got = {(r.doc_id, r.item_id): r for r in got.collect()}
    assert set(got) == {(d, i) for d, text in texts for i, item in items if held(text, item)}
    words = dict(texts)[0].split()
    assert (0, 100) not in got or got[0, 100].start_word == words.index("the")


def test_license_notices(spark):
    texts = [(1, "Some text.\nReleased under the MIT License."), (2, "Licensed under CC BY-NC 4.0."), (3, "He lost his driving license."), (4, None), (5, ""),
             (6, "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by\n"
                 "the Free Software Foundation, either version 3 of the License, or\n(at your option) any later version.")]
    got = licenses.find_licenses(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.start, r.license) for r in got} == {(1, 11, "MIT"), (2, 0, "CC-BY-NC-4.0"), (6, 0, "GPL-3.0-or-later")}


def test_all_notices_of_a_text_are_found(spark):
    mit, apache = "Released under the MIT License.", "Licensed under the Apache License, Version 2.0."
    texts = [(1, f"Some text.\n{mit}\nMore text.\n{apache}\n{mit}"), (2, f"{mit} {apache}")]
    got = licenses.find_licenses(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.start, r.license) for r in got) == [(1, 11, "MIT"), (1, 54, "Apache-2.0"), (1, 102, "MIT"), (2, 0, "MIT"), (2, 32, "Apache-2.0")]


def test_every_license_template_finds_itself(spark):
    every = [(name, text) for name, texts in licenses.TEMPLATES.items() for text in texts]
    texts = ["\n".join(text for _, text in every), *(text for _, text in every)]
    found = licenses.find_licenses(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()
    got = [sorted((r.start, r.license) for r in found if r.doc_id == i) for i in range(len(texts))]
    assert [name for _, name in got[0]] == [name for name, _ in every]
    assert got[1:] == [[(0, name)] for name, _ in every]


GNU = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License as "
       "published by the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
BSD = licenses.TEMPLATES["BSD-2-Clause"][1]


@pytest.mark.parametrize("text,license", [
    (GNU.format("General", "2"), "GPL-2.0-or-later"), (GNU.format("General", "3"), "GPL-3.0-or-later"),
    (GNU.format("Lesser General", "3"), "LGPL-3.0-or-later"), (GNU.format("Affero General", "3"), "AGPL-3.0-or-later"),
    ("It is licensed under the GNU Affero General Public License, version 3.", "AGPL-3.0-only"), (BSD, "BSD-2-Clause"),
    (licenses.TEMPLATES["BSD-3-Clause"][1].replace("holder", "owner"), "BSD-3-Clause"), (GNU.format("General", "4"), None)])
def test_related_licenses_are_told_apart(text, license):
    scanner = licenses.Scanner(licenses.TEMPLATES)
    assert [n.license for n in licenses.notices(scanner, f"Some words. {text} More words.")] == ([license] if license else [])


def test_many_notices_take_time_in_proportion():
    scanner, asked = licenses.Scanner(licenses.TEMPLATES), []
    best = scanner.best
    scanner.best = lambda words: asked.append(len(words)) or best(words)
    line, totals = "Released under the MIT License. Licensed under CC BY 4.0. ", []
    for n in (100, 400):
        asked.clear()
        assert [x.license for x in licenses.notices(scanner, line * n)] == ["MIT", "CC-BY-4.0"] * n
        totals.append(sum(asked))
    assert totals[1] < 5 * totals[0]


def test_notices_equal_a_plain_comparison_with_every_template():
    """Each line is a template with some words replaced, in made-up text; the plain search tries all templates on it."""
    rng, scanner = random.Random(9), licenses.Scanner(licenses.TEMPLATES)
    every = [(name, licenses.wording(text)) for name, texts in licenses.TEMPLATES.items() for text in texts]
    for _ in range(150):
        name, words = rng.choice(every)
        words = [w if rng.random() > 0.04 else f"other{rng.randrange(9)}" for w in words]
        fits = []
        for other, own in every:
            missing, added, *_ = licenses.differences(own, words)
            if len(missing) + len(added) <= 0.1 * len(own) and not any(w in scanner.distinctive or w[0].isdigit() for w in missing + added):
                fits.append((len(missing) + len(added) - len(own), other))
        text = " ".join(["before", *words, "after"])
        assert [n.license for n in licenses.notices(scanner, text)][:1] == [min(fits)[1]][:1] if fits else True


def _ids(text):
    from tokenizers import Tokenizer

    from sightline.llm.tokens import read_vocabulary

    _ids.coder = getattr(_ids, "coder", None) or Tokenizer.from_str(read_vocabulary())
    return [*_ids.coder.encode(text or "", add_special_tokens=False).ids, 1]


def _crc(ids):
    return crc32(np.array(ids, "<u4").tobytes())


def test_packing_places_every_id_once(docs, rows):
    pieces = packing.pack_documents(docs).collect()
    want, got, sequences = Counter(), Counter(), {}
    for r in rows:
        ids = _ids(r[1])
        want.update((r[0], s, _crc(ids[s:s + 2048]), len(ids)) for s in range(0, len(ids), 2048))
    for p in pieces:
        got[p.doc_id, p.start, p.ids_crc32, p.doc_tokens] += 1
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert got == want
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048


def test_patterns_hold_every_piece_with_little_waste():
    # Each size is as frequent as its complement, so full sequences alone are the optimum.
    half = np.random.default_rng(1).integers(1, 300, 31)
    demand = np.concatenate([half, [300], half[::-1], [20]])
    patterns, times = whole_patterns(demand, 64)
    sizes = np.arange(1, 65)
    assert (times @ patterns >= demand).all() and (patterns @ sizes <= 64).all()
    assert times.sum() <= 1.01 * demand @ sizes / 64


def test_token_files_round_trip(spark, docs, rows, tmp_path):
    got = token_files.read_token_files(token_files.write_token_files(docs, str(tmp_path / "files"))).collect()
    start, want = 0, []
    for r in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = _ids(r[1])
        want.append((r[0], start, len(ids), _crc(ids)))
        start += len(ids)
    assert sorted(map(tuple, got), key=lambda r: r[1]) == want
    assert [token_files.arrow_uri(f) for f in ("s3a://store/a", "file:///a", "/a")] == ["s3://store/a", "file:///a", "/a"]
    record = token_files.framed(b"abc")
    assert token_files.unframed(record) == b"abc"
    with pytest.raises(ValueError):
        token_files.unframed(record[:-5] + b"d" + record[-4:])


def test_empty_tables(spark, empty, tmp_path):
    assert substrings.without_repeats(empty).count() == 0
    assert near_duplicates.near_duplicate_classes(empty).count() == 0
    assert quality.judged(empty).count() == 0
    assert packing.pack_documents(empty).count() == 0
    assert licenses.find_licenses(empty).count() == 0
    assert contamination.benchmark_overlaps(empty, spark.createDataFrame([], "item_id long, text string")).count() == 0
    assert token_files.read_token_files(token_files.write_token_files(empty, str(tmp_path / "files"))).count() == 0
