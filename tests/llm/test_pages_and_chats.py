"""Page archive, address verdicts and chat formatting over small rows made up for the tests."""

import hashlib
import random
import re

from sightline.llm import archive, chat, url_templates

PAGES = "page_id long, url string, html string, digest string, template string"


def test_archive_round_trip(spark, tmp_path):
    big, small = "é" * 80, "tiny"
    rows = [(5, "http://a/x", big, "d", "t"), (3, "http://a/y", big, None, None), (9, None, big, None, None), (4, "u\r\nWARC-Type: revisit", small, None, None),
            (6, "v", small, None, None), (7, "w", None, None, None), (8, "z", "", None, None), (3, "http://a/y", big, None, None)]
    archive.write_archive(spark.createDataFrame(rows, PAGES), str(tmp_path / "archive"))
    records = archive.read_archive(spark, str(tmp_path / "archive"))
    want = []
    for page, _, html, *_ in rows:
        data = (html or "").encode()
        other = 3 if len(data) >= 100 and page != 3 else None
        want.append((page, len(data), hashlib.sha256(data).hexdigest(), "revisit" if other else "response", other))
    assert sorted(map(str, map(tuple, archive.record_facts(records).collect()))) == sorted(map(str, want))
    assert spark.read.parquet(str(tmp_path / "archive" / "payloads")).count() == 3
    ids, referred = [], set()
    for r in records.collect():
        head, rest = bytes(r.record).split(b"\r\n\r\n", 1)
        version, *lines = head.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert version == "WARC/1.1" and fields["Content-Length"] == str(len(rest) - 4)
        assert fields["WARC-Type"] in ("response", "revisit") and re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", fields["WARC-Date"])
        ids.append(fields["WARC-Record-ID"])
        referred.add(fields.get("WARC-Refers-To", ids[-1]))
    assert len(set(ids)) == len(rows) and referred <= set(ids)


def test_empty_archive(spark, tmp_path):
    archive.write_archive(spark.createDataFrame([], PAGES), str(tmp_path / "archive"))
    assert archive.record_facts(archive.read_archive(spark, str(tmp_path / "archive"))).count() == 0


def test_url_rules(spark):
    urls = ["http://WWW.Example.com/en/1?x", "https://example.com/en/2", "http://a.example.com/en/", "http://a.com/fr/1#t", "http://b.net/es/1", "http://b.net", None,
            "no scheme/x", "http://notexample.com/en/1", "http://É.org/a//b"]
    got = {r.page_id: r for r in url_templates.judge_urls(spark.createDataFrame([(i, u, "", "", "") for i, u in enumerate(urls)], PAGES)).collect()}
    assert [got[i].rule for i in range(10)] == ["www.example.com/en/", "example.com/en/", "example.com/en/", "com/", "net/es/", None, None, None, "com/", None]
    assert [(got[i].host, got[i].path) for i in (0, 5, 6, 7, 9)] == [("www.example.com", "/en/1"), ("b.net", ""), ("", ""), ("", ""), ("É.org", "/a//b")]


def test_templates_learn_from_ruled_pages(spark):
    rule = (url_templates.Rule("block", "shop.org", "/ads/1"), url_templates.Rule("allow", "shop.org", "/news/1"))
    urls = [f"http://shop.org/{part}/{n}" for part in ("ads", "news") for n in range(100, 300)]
    got = url_templates.judge_urls(spark.createDataFrame([(i, u, "", "", "") for i, u in enumerate(urls)], PAGES), rule).collect()
    assert {(r.path.split("/")[1], r.verdict) for r in got} == {("ads", "block"), ("news", "allow")}
    assert {r.template for r in got} == {"/ads/*", "/news/*"}


def test_templates_learn_from_labelled_documents(spark, tmp_path):
    def line(i):
        return f"Line {i} says that one & one < {i}."

    docs = [(i, f"{line(i)}\nThis line stands in every document.") for i in range(120)]
    pages = [(i, f"http://{'bad' if i < 60 else 'good'}.org/en/{i}", f"<p><b>Line</b>{line(i)[4:].replace('&', '&amp;').replace('<', '&lt;')}</p><p>This line stands in every document.</p>", "", "")
             for i in range(120)]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(pages, PAGES).write.parquet(str(tmp_path / "pages.parquet"))
    spark.createDataFrame([(i, int(i >= 60), 0) for i in range(120)], "doc_id long, quality long, toxic long").write.parquet(str(tmp_path / "labels.parquet"))
    got = url_templates.page_url_verdicts_report(spark, str(tmp_path)).collect()
    assert len(got) == 120 and {(r.host, r.rule, r.verdict) for r in got} == {("bad.org", None, "block"), ("good.org", None, "allow")}


def test_templates_tell_deep_segments_apart(spark):
    rule = (url_templates.Rule("block", "shop.org", "/a/b/c/d/e/ads/1"), url_templates.Rule("allow", "shop.org", "/a/b/c/d/e/news/1"))
    urls = [f"http://shop.org/a/b/c/d/e/{part}/{n}/x" for part in ("ads", "news") for n in range(100, 300)] + ["http://one.org/" + "s/" * 300]
    got = url_templates.judge_urls(spark.createDataFrame([(i, u, "", "", "") for i, u in enumerate(urls)], PAGES), rule).collect()
    assert {(r.template, r.verdict) for r in got} == {("/a/b/c/d/e/ads/*/x", "block"), ("/a/b/c/d/e/news/*/x", "allow"), ("/s" * 300, "allow")}


def test_url_verdicts_ignore_other_columns(spark):
    pages = spark.createDataFrame([(1, "http://a.org/x/1", "<p>A line that is long enough to count.</p>", "y", "n", "m"), (2, None, None, None, None, None)],
                                  "page_id long, url string, html string, blocked string, content string, label string")
    docs = spark.createDataFrame([(1, "A line that is long enough to count.", 1, "z")], "doc_id long, text string, bad int, lines string")
    labels = spark.createDataFrame([(1, 0, 0, "b")], "doc_id long, quality int, toxic int, bad string")
    got = url_templates.judge_urls(pages, labelled=url_templates.content_labels(pages, docs, labels)).collect()
    assert {(r.page_id, r.template, r.blocked_share) for r in got} == {(1, "/x/*", 1.0), (2, "", 1.0)}


def test_chat_round_trip(spark):
    rows = [(1, 0, "system", "be <|end|> kind"), (1, 1, "user", "a <\\|turn|> <\\\\|says|> <||"), (1, 2, "assistant", "<|says|>\\<|"), (1, 3, "user", None),
            (2, 0, "user", "hi"), (2, 1, "user", "hi"), (2, 1, "user", "hi"), (3, None, None, None), (None, 0, "assistant", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.read_conversations(chat.format_conversations(turns)).collect()}
    assert [tuple(t) for t in got[1].turns] == [(r[2], r[3] or "") for r in rows[:4]]
    assert got[1].learnt == "<|says|>\\<|" and got[1].first_bad_turn is None
    assert got[2].first_bad_turn == 1 and got[3].first_bad_turn == 0 and got[None].first_bad_turn == 0
    assert len(got[2].turns) == 3 and tuple(got[3].turns[0]) == ("", "")
    assert chat.conversation_digests(turns.limit(0)).count() == 0


def test_chat_digests_equal_hashes_of_the_original_turns(spark):
    # Made-up turns: pieces of the template's own marks, escapes and odd characters in every order.
    rng = random.Random(2)
    pieces = ["<|turn|>", "<|says|>", "<|end|>", "<\\|", "<|", "|>", "\\", "<", "é", "\U0001f426", "\n", " ", "ok"]
    talks = {c: [(role, "".join(rng.choices(pieces, k=rng.randrange(12)))) for role in ["user", "assistant"] * rng.randint(1, 4)] for c in range(60)}
    turns = spark.createDataFrame([(c, t, *turn) for c, own in talks.items() for t, turn in enumerate(own)], "conv_id long, turn long, role string, text string")
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = set()
    for c, own in talks.items():
        learnt = "".join(text for role, text in own if role == "assistant")
        want.add((c, len(own), sha("".join(f"{role}\n{text}\n" for role, text in own)), len(learnt), sha(learnt)))
    got = chat.conversation_digests(turns.repartition(4)).select("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256").collect()
    assert len(got) == 60 and {tuple(r) for r in got} == want
