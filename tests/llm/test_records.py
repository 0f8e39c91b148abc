"""Web archives and preference formatting; pages and turns are made up for the test."""

from __future__ import annotations

import base64
import hashlib

from hearth.llm import preferences, warc


def test_archives_give_back_every_page(spark):
    pages = [(5, "http://a/ü", "same"), (2, None, "same"), (9, "http://b/\nx", None), (7, "http://c", ""), (1, "u", "é\r\n\r\n" * 50_000)]
    pages += [(100 + i, f"http://p/{i}", f"<p>page {i % 40}</p>") for i in range(90)]
    df = spark.createDataFrame(pages, "page_id bigint, url string, html string").repartition(4)
    archives = warc.write_archives(spark, df)
    got = {r.page_id: r for r in warc.read_archives(archives).collect()}
    first = {}
    for page_id, _, html in sorted(pages):
        data = (html or "").encode()
        stored = first.setdefault(data, page_id)
        r = got.pop(page_id)
        assert (r.payload_bytes, r.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if stored == page_id else ("revisit", stored))
        assert r.payload == (data if stored == page_id else None)
    assert not got
    assert warc.read_archives(warc.write_archives(spark, df.limit(0))).count() == 0


def test_full_archives_are_closed(spark, monkeypatch):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 70_000)
    pages = spark.range(300).selectExpr("id AS page_id", "'u' AS url", "repeat(sha2(string(id), 512), 40) AS html").coalesce(1)
    archives = warc.write_archives(spark, pages)
    assert archives.count() > 1 and archives.selectExpr("sum(records)").first()[0] == 300
    assert {r.page_id: r.payload.decode() for r in warc.read_archives(archives).collect()} == {r.page_id: r.html for r in pages.collect()}


def test_preferences(spark):
    s, u, a, b = ("system", "be kind"), ("user", "hi"), ("assistant", "hello"), ("assistant", "no")
    pairs = [(1, [s, u, a], [s, u, b]), (2, [u, a], [u, a]), (3, [u], [u, a, u]), (4, None, [u]), (5, [], []), (6, [a], [b, u])]
    kind = "array<struct<role:string,text:string>>"
    got = {r.conv_id: r for r in preferences.format_preferences(spark.createDataFrame(pairs, f"conv_id bigint, chosen {kind}, rejected {kind}")).collect()}
    render = lambda turns: "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)
    shared = {1: 2, 2: 2, 3: 1, 4: 0, 5: 0, 6: 0}
    for conv, chosen, rejected in pairs:
        row = got[conv]
        assert row.prompt_turns == shared[conv] and row.prompt == render((chosen or [])[: shared[conv]])
        for whole, pieces in ((chosen or [], row.chosen), (rejected, row.rejected)):
            assert row.prompt + "".join(p.text for p in pieces) == render(whole)
            said = [text + "<|im_end|>\n" for role, text in whole[shared[conv]:] if role == "assistant"]
            assert [p.text for p in pieces if p.trained] == said


def test_turns_are_put_in_order(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", "a"), (1, 0, "user", "a"), (2, 0, None, None)]
    got = preferences.collect_turns(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string"))
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in got.collect()} == {1: [("user", "a"), ("assistant", "b")], 2: [("", "")]}
