import hashlib
import random

import pytest

from sightline.llm.periodic_runs import collapse_periodic_runs, periodic_run_digests


def plain_runs(words):
    """Every maximal run (start, length, smallest period), by trying all periods."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - at + period
            if length >= max(24, 3 * period):
                found.setdefault((at, length), period)
            at = max(end, at + 1)
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def plain_text(words, runs):
    return " ".join(w for i, w in enumerate(words) if not any(s + p <= i < s + n for s, n, p in runs))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: nulls, blanks, nested and touching runs, one long run, and words that hardly repeat."""
    draw = random.Random(5)
    out = [None, "", " \n\t ", "one", "a " * 24, "a " * 23, "a\tb\n" * 12 + "a", "x " + "k l m " * 8 + "k z", "ab c " * 5000]
    for letters in [1, 2, 3, 4, 40] * 12:
        words = []
        while len(words) < draw.choice([30, 90, 250]):
            words += [str(draw.randrange(letters)) for _ in range(draw.randint(1, 30))] * draw.choice([1, 2, 3, 5])
        out.append(" ".join(words[:len(words) - draw.randint(0, 4)]))
    return out


def test_runs_and_texts_equal_a_plain_search(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs string").repartition(3)
    got = {r.doc_id: r for r in collapse_periodic_runs(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = plain_runs(words) if len(words) < 1000 else [(0, len(words), 2)]
        assert got[i].n_words == len(words)
        assert [tuple(r) for r in got[i].runs] == runs
        assert got[i].text == plain_text(words, runs)


def test_digests_name_the_run_with_most_periods(spark):
    text = "a b " * 14 + "- " + "c d e f " * 14 + "- " + "g h " * 14
    row = periodic_run_digests(spark.createDataFrame([(7, text), (7, None)], "doc_id long, text string")).orderBy("n_words").collect()
    assert row[0][:6] == (7, 0, None, None, None, None) and row[0].runs_sha256 == hashlib.sha256(b"").hexdigest()
    assert (row[1].n_runs, row[1].start, row[1].length, row[1].period, row[1].exponent_milli) == (3, 0, 28, 2, 14000)
    assert row[1].runs_sha256 == hashlib.sha256(b"0,28,2\n29,56,4\n86,28,2\n").hexdigest()
    assert row[1].collapsed_sha256 == hashlib.sha256(b"a b - c d e f - g h").hexdigest()


def test_no_documents(spark):
    assert periodic_run_digests(spark.createDataFrame([], "doc_id long, text string")).count() == 0
