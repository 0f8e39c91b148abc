"""Quality rules, mixing, tokenization, licenses, fingerprints and language profiles on small made-up texts."""

from __future__ import annotations

import random
from collections import Counter

import pytest
import regex
import tiktoken
from pyspark.sql import functions as F

from hearth.llm import bpe, language, licenses, mixing, quality, spotsigs
from tests.llm.frames import SCHEMA, documents, split


def test_quality_counts(spark):
    docs = documents(spark)
    got = {r.doc_id: r for r in quality.judge(spark, docs).collect()}
    for row in docs.collect():
        words, found = split(row.text), got[row.doc_id]
        grams = Counter(zip(words, words[1:], words[2:]))
        again = {i + k for i, g in enumerate(zip(words, words[1:], words[2:])) if grams[g] > 1 for k in range(3)}
        lines = [line for line in (row.text or "").split("\n") if split(line)]
        assert (found.n_words, found.word_chars, found.n_repeat_words) == (len(words), sum(map(len, words)), len(again))
        assert found.n_dup_lines == len(lines) - len(set(lines))
        assert found.base_failed == (len(words) < 50 or 100 * len(again) > 50 * len(words))


def test_boilerplate_goes_and_copies_stay(spark):
    rnd = random.Random(2)
    text = lambda n: " ".join(f"x{rnd.randrange(10**6)}" for _ in range(n))
    menu, article = text(40), "\n".join(text(20) for _ in range(5))
    rows = [(i, f"{text(80)}\n{menu}\n{text(10)}") for i in range(30)]  # keep most of their text
    rows += [(100 + i, f"{text(15)}\n{menu}") for i in range(30)]  # little but the menu is left
    rows += [(200 + i, article) for i in range(60)]  # copies: no boilerplate
    docs = spark.createDataFrame([(i, t, "en", "host", 0) for i, t in rows], SCHEMA)
    kept = {r.doc_id: r.text for r in quality.apply_rules(spark, docs).collect()}
    assert sorted(kept) == [*range(30), *range(200, 260)]
    assert all(menu not in t for t in kept.values()) and kept[200] == article


@pytest.mark.parametrize("shared", [1, 5, 20, 40])
def test_menus_of_many_lines_are_boilerplate(spark, shared):
    """Pages made up for the test: a menu of some lines and one line of their own, and copies of the menu alone."""
    rnd = random.Random(shared)
    text = lambda n: " ".join(f"x{rnd.randrange(10**6)}" for _ in range(n))
    menu = [text(6 + 200 // shared) for _ in range(shared)]
    rows = [(i, "\n".join([*menu, text(10)])) for i in range(60)] + [(100 + i, "\n".join(menu)) for i in range(5)]
    rows += [(200 + i, text(60)) for i in range(10)]
    docs = spark.createDataFrame([(i, t, "en", "host", 0) for i, t in rows], SCHEMA)
    got = {r.doc_id: r for r in quality.judge(spark, docs).collect()}
    assert all(sorted(got[i].removed) == list(range(shared)) and not got[i].kept for i in [*range(60), *range(100, 105)])
    assert all(got[i].removed is None and got[i].kept for i in range(200, 210))


def test_copies_do_not_hide_a_menu(spark):
    """Sixty made-up pages that are little but a menu, on a host with thousands of copies of another page."""
    rnd = random.Random(5)
    text = lambda n: " ".join(f"x{rnd.randrange(10**6)}" for _ in range(n))
    menu, other = text(60), text(80)
    rows = [(i, f"{menu}\n{text(5)}") for i in range(60)] + [(100 + i, other) for i in range(2000)]
    docs = spark.createDataFrame([(i, t, "en", "host", 0) for i, t in rows], SCHEMA)
    assert sorted(r.doc_id for r in quality.judge(spark, docs).where("kept").collect()) == list(range(100, 2100))


def test_mix_meets_its_targets(spark):
    docs = documents(spark, 300).where("doc_id <> 19")  # without the one very long text, sources can be met closely
    mixed = mixing.mix(spark, docs).collect()
    assert sorted(mixed) == sorted(mixing.mix(spark, docs.repartition(3)).collect())
    sizes = {r.doc_id: len(split(r.text)) for r in docs.collect()}
    assert {r.doc_id: r["size"] for r in mixed} == sizes and all(r.taken in (0, r["size"], 2 * r["size"]) for r in mixed)
    by_target = Counter()
    for r in mixed:
        by_target[r.target, r.source_size] += r.taken
    assert sum(t for t, _ in by_target) == pytest.approx(1.5 * sum(sizes.values()))
    assert all(target <= 2 * size + 1e-6 and abs(taken - target) < 400 for (target, size), taken in by_target.items())
    assert mixing.mix(spark, spark.createDataFrame([], SCHEMA)).count() == 0


def test_tokens_equal_a_known_encoder_and_decode_again(spark):
    ranks = bpe.read_ranks(bpe._lines(None))
    known = tiktoken.Encoding("ranks", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    docs = documents(spark)
    extra = spark.createDataFrame([(i, t, None, None, 0) for i, t in enumerate(
        ["<|endoftext|> it's", "a" * 500, " " * 300 + "x", "中文 ünï \U0001f600‍", "ab\x1c\x85᠎c", "-=" * 99], 10_000)], SCHEMA)
    docs = docs.select(*extra.columns).union(extra)
    tokens = bpe.encode(docs)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    assert {r.doc_id: r.ids for r in tokens.collect()} == {i: known.encode_ordinary(t) for i, t in texts.items()}
    assert {r.doc_id: r.text for r in bpe.decode(tokens).collect()} == texts


def test_transducer_on_random_pieces():
    ranks = bpe.read_ranks(bpe._lines(None))
    known = tiktoken.Encoding("ranks", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    machine, rnd = bpe.Transducer(ranks), random.Random(1)
    for _ in range(3_000):
        text = "".join(rnd.choice(["a", "th", "e", "ing", " ", "\n", "é", "--", "0", "中", "'s", "zq"]) for _ in range(rnd.randint(1, 30)))
        ids = b"".join(machine.encode(piece.encode()) for piece in regex.findall(bpe.PATTERN, text))
        assert ids == b"".join(i.to_bytes(4, "little") for i in known.encode_ordinary(text))


def test_pieces_met_again_are_not_encoded_again(monkeypatch):
    monkeypatch.setattr(bpe, "MAX_PIECES", 3)
    machine, asked = bpe.Transducer(bpe.read_ranks(bpe._lines(None))), []
    monkeypatch.setattr(machine, "encode", lambda piece: asked.append(piece) or piece)
    pieces = bpe._Pieces(machine)
    assert [pieces[p] for p in "abcdaead"] == [p.encode() for p in "abcdaead"]
    assert asked == [b"a", b"b", b"c", b"d", b"e"]


def test_ascii_texts_are_split_alike():
    rnd, split = random.Random(2), bpe.splitter(bpe.PATTERN)
    for _ in range(3_000):
        text = "".join(rnd.choice([chr(rnd.randrange(128)), " ", "'s", "'ll", "ab", "12"]) for _ in range(rnd.randint(0, 30)))
        assert split(text) == regex.findall(bpe.PATTERN, text)


def test_licenses(spark):
    """The texts are made up for the test; the second notice has a word changed and one left out."""
    notice = dict(licenses.NOTICES[::-1])["bsd"]
    texts = {
        1: "Released under the MIT License, not the Apache license.", 2: None, 3: "", 4: "mit xlicense general public",
        5: "Before. " + notice.replace("source and", "source or").replace(" that", "") + " after", 6: notice[:60],
        7: "GNU General Public License general public license",
    }
    docs = spark.createDataFrame([(i, t, None, None, 0) for i, t in texts.items()], SCHEMA)
    got = {r.doc_id: r for r in licenses.scan(spark, docs).collect()}
    assert {i: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for i, r in got.items() if i not in (5, 6)} == {
        1: (9, 2, 3, 7, "apache,mit"), 2: (0, 0, None, None, ""), 3: (0, 0, None, None, ""), 4: (4, 0, None, None, ""), 7: (7, 2, 1, 4, "gpl")}
    assert got[5].labels == "bsd" and 0.85 < got[5].score < 1 and got[6].labels == ""


def test_changed_notices(spark):
    """Every notice, made-up words around it, with none to five of its words changed, left out or put in."""
    rnd = random.Random(9)
    rows = []
    for _, notice in licenses.NOTICES:
        for changes in range(6):
            words = notice.split()
            places = rnd.sample(range(1, len(words) - 1), min(changes, len(words) - 2))
            for at in sorted(places, reverse=True):
                words[at : at + 1] = rnd.choice([["other"], [], [words[at], "more"]])
            rows.append((len(rows), " ".join(["some", "text", *words, "and", "text"]), notice, changes))
    got = {r.doc_id: r for r in licenses.scan(spark, spark.createDataFrame(rows, "doc_id bigint, text string, notice string, changes int")).collect()}
    label = {n: name for name, n in licenses.NOTICES}
    for i, _, notice, changes in rows:
        found = label[notice] in got[i].labels.split(",")
        if changes <= 0.15 * len(notice.split()) - 1 or not changes:  # neighbouring changes may cost one word more
            assert found, (notice, changes)
        if changes > 0.3 * len(notice.split()) and not got[i].base_labels:  # a word put in may stand for one left out
            assert not found, (notice, changes)


def test_spot_signatures(spark):
    docs = documents(spark)
    rows = sorted(docs.collect(), key=lambda r: r.doc_id)
    got = {r.doc_id: r for r in spotsigs.fingerprint_edits(docs).collect()}
    import hashlib
    for row, after in zip(rows, rows[1:] + rows[:1]):
        text, n = row.text or "", len(row.text or "")
        edited = text[: n - n // 2] + (after.text or "")[: n // 2]
        found = got[row.doc_id]
        assert (found.n_chars, found.edited_sha256) == (n, hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= found.near_edited <= 1 and 0 <= found.near_next <= 1
    by_text = {}
    assert all(by_text.setdefault(r.text or "", got[r.doc_id].fingerprint) == got[r.doc_id].fingerprint for r in rows)


def expected_chains(text: str) -> set[tuple]:
    words = [w for w in regex.split(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower()) if w]
    content = [i for i, w in enumerate(words) if w not in spotsigs.ANCHORS]
    chains = set()
    for n, at in enumerate(content):
        if at == 0 or words[at - 1] in spotsigs.ANCHORS or not any(w in spotsigs.ANCHORS for w in words[max(0, at - spotsigs.STRETCH) : at]):
            chains.add(tuple(words[i] for i in content[n : n + spotsigs.CHAIN]))
    return chains or ({tuple(words)} if words else set())


def test_likeness_is_the_overlap_of_chains(spark):
    """Made-up prose with common words, lists without any, and texts of common words alone."""
    rnd = random.Random(12)
    pick = lambda n: " ".join(rnd.choice([rnd.choice(spotsigs.ANCHORS), *(f"w{rnd.randrange(40)}" for _ in range(rnd.choice([2, 9])))]) for _ in range(n))
    texts = [pick(rnd.randrange(90)) for _ in range(50)] + ["the of and", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    like = lambda a, b: len(a & b) / len(a | b) if a | b else 1.0
    for row in spotsigs.fingerprint_edits(docs).collect():
        text, after = texts[row.doc_id] or "", texts[(row.doc_id + 1) % len(texts)] or ""
        own, n = expected_chains(text), len(text)
        assert len(row.marks) == len(own)
        assert row.near_edited == pytest.approx(like(own, expected_chains(text[: n - n // 2] + after[: n // 2])))
        assert row.near_next == pytest.approx(like(own, expected_chains(after)))


def test_no_texts_to_fingerprint(spark):
    assert spotsigs.fingerprint_edits(spark.createDataFrame([], SCHEMA)).count() == 0


def test_texts_with_few_common_words_are_fingerprinted_throughout(spark):
    """Lists, and text in a script without spaces, all made up for the test."""
    items, others = ([f"{x}{'abcdefghij'[i // 10]}{'abcdefghij'[i % 10]}" for i in range(90)] for x in "xy")
    han = "".join(chr(0x4E00 + 7 * i) for i in range(90))
    texts = {
        "list": " | ".join(items), "same start": " | ".join(items[:2] + others), "edited": " | ".join(items[:60] + others[:30]),
        "start of prose": "the " + " | ".join(items[:10]), "more of it": "the " + " | ".join(items[:2] + others),
        "han": han, "han edited": han[:80] + han[:10],
    }
    docs = spark.createDataFrame(list(texts.items()), "name string, text string")
    sets = {r["name"]: set(r.marks) for r in docs.select("name", spotsigs.signatures(F.col("text")).alias("marks")).collect()}
    like = lambda a, b: len(sets[a] & sets[b]) / len(sets[a] | sets[b])
    assert len(sets["list"]) == 90 and like("list", "same start") < 0.05 and 0.4 < like("list", "edited") < 0.6
    assert like("start of prose", "more of it") < 0.1
    assert 0.8 < like("han", "han edited") < 1


def test_language_of_held_out_texts(spark):
    """Texts are made up from common words of two languages."""
    rnd = random.Random(4)
    words = {"en": "the of and that with which from have this their would".split(), "de": "der und nicht eine auch werden sich über nach durch".split()}
    rows = [(i, " ".join(rnd.choices(words[lang], k=30)), lang, None, 0) for i in range(200) for lang in [rnd.choice(["en", "de"])]]
    docs = spark.createDataFrame(rows + [(900, None, "en", None, 0), (901, "12 !?", "de", None, 0), (902, "und", None, None, 0)], SCHEMA)
    profiles = language.learn_profiles(docs.where(~language.held_out(F.col("doc_id"))))
    got = {r.doc_id: r for r in language.predict(docs, profiles).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang, _, _ in rows)
    assert got[900].lang_pred == got[901].lang_pred == "und" and got[902].lang_pred == "de"
    none = language.learn_profiles(spark.createDataFrame([], SCHEMA))
    assert {r.lang_pred for r in language.predict(docs, none).collect()} == {"und"}


@pytest.mark.parametrize("piece", [1, 3, 100, 10**6])
def test_letter_groups_do_not_depend_on_pieces(monkeypatch, piece):
    """Counts against a plain loop, over made-up text with accents, digits and runs of spaces."""
    monkeypatch.setattr(language, "PIECE", piece)
    text = "Grüße,  aus Köln 42x! " * 9 + "É"
    plain = "".join(c if c.isalpha() else " " for c in f" {text.lower()} ")
    expected = Counter(plain[i : i + n] for n in (1, 2, 3) for i in range(len(plain) - n + 1) if "  " not in plain[i : i + n] and plain[i : i + n] != " ")
    code = lambda group: sum(ord(c) << 21 * i for i, c in enumerate(reversed(group)))
    assert dict(zip(*map(list, language.letter_groups(text)))) == {code(g): n for g, n in expected.items()}
