"""Text operators against brute force, on small made-up documents with odd rows among them."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import defaultdict

import pytest

from hireflow.llm import ngram_jaccard
from hireflow.llm.balanced_shards import balanced_shards, propagate, wishes
from hireflow.llm.chat_format import Template, chat_digests, format_chats, read_turns
from hireflow.llm.components import components
from hireflow.llm.compression_toxicity import toxicity
from hireflow.llm.decontamination import contamination
from hireflow.llm.ngram_jaccard import similar_documents, without_near_copies
from hireflow.llm.ngram_quality import quality_rules
from hireflow.llm.paragraph_dedup import _paragraphs, repeated_paragraphs
from hireflow.llm.random_indexing import quality
from hireflow.llm.surrogates import with_surrogates
from hireflow.llm.unigram_codec import with_pieces, with_text

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, tokens string, score string, n string"


def words(rng, n):
    return [rng.choice("aeiou") + rng.choice("bcdfg") + str(rng.randrange(400)) for _ in range(n)]


def made_up_texts():
    """Copies, edited copies, short, empty, NULL and very long texts; all invented."""
    rng = random.Random(3)
    texts = [None, "", " \n\t ", "one two", "One  TWO", "x" * 300_000, "é ▁ 日本 \x00 end  ", "tie tie tie tie tie tie"]
    for _ in range(12):
        base = words(rng, rng.choice([5, 60, 200]))
        texts.append(" ".join(base))
        for _ in range(3):
            copy = list(base)
            for _ in range(rng.randrange(3)):
                copy[rng.randrange(len(copy))] = "edit" + str(rng.random())
            texts.append("\n".join(copy))
    texts.append(" ".join(words(rng, 30_000)))
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k if k % 9 else None, t, "other", None, "x") for k, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows + rows[:12], DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(1, 40)] + [(100, k) for k in range(101, 130)] + [(100, 101)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(1, 41), 1), **dict.fromkeys(range(100, 130), 100)}


def test_links_between_two_components_count_as_one(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(ngram_jaccard, "components", lambda links: seen.append(links.count()) or components(links))
    labels = spark.createDataFrame([(k, k // 10 * 10) for k in range(30)], "node long, component long")
    links = [(a, b) for a in range(10) for b in range(10, 20)] + [(20, 21), (40, 41)]
    found = ngram_jaccard.merged(labels, spark.createDataFrame(links, "a long, b long"))
    assert {r.node: r.component for r in found.collect()} == {**dict.fromkeys(range(20), 0), **dict.fromkeys(range(20, 30), 20), 40: 40, 41: 40}
    assert seen == [2]


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80)])
def test_similar_documents_equal_all_pairs(docs, size, percent):
    rows = [(r.doc_id, r.text or "") for r in docs.collect()]
    sets = []
    for _, text in rows:
        w = SPACED.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        sets.append({tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))} if w else set())
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    expect = []
    for k, (i, _) in enumerate(rows):
        ids = [rows[j][0] for j in range(len(rows)) if group[j] == group[k] and rows[j][0] is not None]
        expect.append((str(i), len(sets[k]), str(min(ids, default=None))))
    got = similar_documents(docs, size, percent).collect()
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in got) == sorted(expect)


@pytest.mark.parametrize("block", [1024, 7])
def test_every_link_is_counted(spark, monkeypatch, block):
    """Edited copies of one text: many are similar to each other, others only through a third one."""
    monkeypatch.setattr(ngram_jaccard, "BLOCK", block)
    rng = random.Random(5)
    base, texts = words(rng, 120), ["", None, "two words", "Two  words", "no other"]
    for k in range(45):
        copy = list(base)
        for _ in range(k % 4):
            copy[rng.randrange(len(copy))] = f"edit{k}"
        texts += [" ".join(copy)] * (1 + k % 2)
    sets = [{tuple(w[k : k + 4]) for k in range(max(1, len(w) - 3))} if w else set() for w in ((t or "").lower().split() for t in texts)]
    linked = lambda a, b: bool(a & b) and 100 * len(a & b) >= 85 * len(a | b)
    expect = {k: sum(linked(a, b) for b in sets) - bool(a) for k, a in enumerate(sets)}
    found = similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 4, 85)
    assert {r.doc_id: r.n_links for r in found.collect()} == expect
    assert len(set(expect.values())) > 5


def test_one_near_copy_stays(docs):
    kept = without_near_copies(docs)
    assert kept.columns == docs.columns
    found = similar_documents(docs)
    assert kept.filter("text rlike '[a-z0-9]'").count() == found.filter("n_shingles > 0").select("group").distinct().count()


def test_contamination_equals_search(spark, docs):
    texts = [r.text for r in docs.collect() if r.text]
    long = max((t for t in texts if len(t) < 5000), key=len).split()
    items = [(1, " ".join(long[3:40])), (20, "TWO"), (3, None), (3, ""), (None, " ".join(long[50:70])), (5, "tie tie")]
    items = spark.createDataFrame(items, "item_id long, text string")
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    cut = lambda t: pattern.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = defaultdict(set)
    for r in items.collect():
        w = cut(r.text)
        n = min(13, len(w))
        for k in range(len(w) - n + 1 if n else 0):
            windows[tuple(w[k : k + n])].add(r.item_id)
    expect = []
    for r in docs.collect():
        w, hit, ids = cut(r.text), set(), set()
        for n in {len(k) for k in windows}:
            for k in range(len(w) - n + 1):
                if tuple(w[k : k + n]) in windows:
                    hit |= set(range(k, k + n))
                    ids |= windows[tuple(w[k : k + n])] - {None}
        digest = hashlib.sha256(",".join(sorted(map(str, ids))).encode()).hexdigest()
        expect.append((str(r.doc_id), len(w), len(hit), len(ids), digest, bool(hit) and 20 * len(hit) >= len(w)))
    got = contamination(docs, items).drop("text_id").collect()
    assert sorted((str(r[0]), *r[1:]) for r in got) == sorted(expect)


def test_surrogates_are_consistent_and_distinct(spark):
    # Invented personal data.
    people = [f"mail u{k}@site{k % 7}.example.com or call +1 (2{k % 10}0) 555-{1000 + k}" for k in range(60)]
    texts = [*people, people[0].upper(), "Mr. John Smith met Frau Anna Weber", None, "", "plain text 1.5", "from 10.20.30.40, card 4111 1111 1111 1111"]
    docs = spark.createDataFrame([(k, t, k) for k, t in enumerate(texts)], "doc_id long, text string, n_entities int")
    new = {r.doc_id: r for r in with_surrogates(docs, "key").collect()}
    assert [new[k].text for k in (62, 63, 64)] == [None, "", "plain text 1.5"]
    mails = [new[k].text.split()[1] for k in range(60)]
    assert len(set(mails)) == 60 and not any(m in t for m in mails for t in people)
    assert new[60].text.split()[1] == mails[0].upper()
    assert re.fullmatch(r"Mr\. \w+ \w+ met Frau \w+ \w+", new[61].text) and "Smith" not in new[61].text
    assert re.fullmatch(r"from \d+\.\d+\.\d+\.\d+, card 4\d{3} \d{4} \d{4} \d{4}", new[65].text)
    assert all(new[k].n_entities == 2 for k in range(62 - 1))


def test_mentions_of_one_person_get_one_name(spark):
    # Invented people.
    texts = ["Mr. John Smith came. Mr. Smith's car, John Smith said, is Smith's. Smithson left.", "Smith and John Smith", "Mrs. Jane Smith and 'Mr. Smith'",
             "Mr. Smith came. John Smith said hello. The Smith house, and Peter Smith."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    new = {r.doc_id: r for r in with_surrogates(docs, "key").collect()}
    found = re.fullmatch(r"Mr\. (\w+) (\w+) came\. Mr\. \2's car, \1 \2 said, is \2's\. Smithson left\.", new[0].text)
    assert found and found[1] != "John" and found[2] != "Smith" and new[0].n_entities == 4
    assert new[1].text == texts[1]  # nothing says that these are people
    assert re.fullmatch(rf"Mrs\. \w+ {found[2]} and 'Mr\. {found[2]}'", new[2].text)
    # A given name is replaced even where the title stands before the surname only.
    assert re.fullmatch(rf"Mr\. {found[2]} came\. {found[1]} {found[2]} said hello\. The {found[2]} house, and (?!Peter)\w+ {found[2]}\.", new[3].text)


def test_national_phone_numbers_are_replaced(spark):
    # Invented phone numbers; the last rows hold numbers of other kinds.
    phones = ["(555) 123-4567", "555-123-4567", "555.123.4567", "555 123 4567", "1-555-123-4567", "(030) 123 4567", "030/1234567", "020 7946 0958", "01 23 45 67 89", "2 555-123-4567 555-123-9999"]
    others = ["on 2024-01-15 or 01.02.2024", "12 (2019) 345-350", "1.555.123", "rows 100 200 3000 40", "0123456"]
    docs = spark.createDataFrame([(k, f"call {x}, please") for k, x in enumerate(phones + others)], "doc_id long, text string")
    new = {r.doc_id: r for r in with_surrogates(docs, "key").collect()}
    for k, x in enumerate(phones):
        assert x[-8:] not in new[k].text and re.sub(r"\d", "0", new[k].text) == re.sub(r"\d", "0", f"call {x}, please")
    assert [new[k + len(phones)].text for k in range(len(others))] == [f"call {x}, please" for x in others]


def test_shards_are_even_and_keep_copies_together(spark):
    rows = [(k, f"text {k if k % 3 else k // 30}") for k in range(3000)] + [(None, None)] * 5
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = balanced_shards(docs, 16).collect()
    shards, homes = defaultdict(list), defaultdict(set)
    for r in got:
        shards[r.shard].append(r.slot)
        homes[r.text_crc32].add(r.shard)
    assert len(got) == len(rows) and {len(s) for s in shards.values()} <= {187, 188}
    assert all(sorted(s) == list(range(len(s))) for s in shards.values())
    assert sum(len(h) > 1 for h in homes.values()) <= 15


def test_shards_with_one_very_common_text(spark):
    rows = [(k, "common" if k % 3 == 0 else f"text {k // 12}") for k in range(24_000)]
    homes = defaultdict(set)
    for r in balanced_shards(spark.createDataFrame(rows, "doc_id long, text string"), 16).collect():
        homes[rows[r.doc_id][1]].add(r.shard)
    assert len(homes.pop("common")) <= 7
    assert sum(len(h) > 1 for h in homes.values()) <= 15


def test_documents_want_to_where_most_neighbours_are(spark):
    places = [(b"a", 0, 1, 5), (b"a", 0, 2, 3), (b"a", 0, 3, 1), (b"b", 0, 1, 4)]
    places = spark.createDataFrame(places, "group binary, part long, shard int, n long")
    found = {bytes(r["group"]): (r["n"], r["to"]) for r in wishes(places, [1, 2, 3], 0).collect()}
    assert found == {b"a": (9, 1), b"b": (4, 1)}
    assert {bytes(r["group"]): r["to"] for r in wishes(places, [2], 0).collect()} == {b"a": 2, b"b": 2}


def test_copies_meet_within_the_quotas(spark):
    members = spark.range(20_000).selectExpr("id AS node", "unhex(md5(string(id div 5))) AS group", "5L AS count")
    rows = propagate(members, 8, 2500).collect()
    homes, sizes = defaultdict(set), defaultdict(int)
    for r in rows:
        homes[r.node // 5].add(r.shard)
        sizes[r.shard] += 1
    assert len(rows) == 20_000 and all(len(h) == 1 for h in homes.values())
    assert max(sizes.values()) <= 1.1 * 2500


def test_chats_read_back(spark):
    # Invented turns, some of which imitate the template's marks.
    texts = ["\\### Assistant: </turn> ok", "\\b \\e</turn>\n### user: x", None, "", "#### </tu</turn>rn>", "\\"]
    rows = [(c, t, r, texts[(c + t) % 6]) for c in range(6) for t, r in enumerate(["system", "user", "assistant", "user", None, "a: b"])]
    rows += [(None, None, "user", "x"), (1, 2, "assistant", "again")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat_digests(turns).collect()}
    chats = defaultdict(list)
    for c, t, r, x in rows:
        chats[c].append((t is not None, t or 0, r or "", x or ""))
    digest = lambda x: hashlib.sha256(x.encode()).hexdigest()
    for c, own in chats.items():
        own.sort()
        learned = "".join(x for *_, r, x in own if r == "assistant")
        assert tuple(got[c])[1:5] == (len(own), digest("".join(f"{r}\n{x}\n" for *_, r, x in own)), len(learned), digest(learned))
    valid = spark.createDataFrame([(1, 0, "user", ""), (1, 1, "assistant", ""), (2, 0, "assistant", "")], turns.schema)
    assert {r.conv_id: r.valid_order for r in format_chats(valid).collect()} == {1: True, 2: False}


@pytest.mark.parametrize("marks", [("<|", "|>", "<end>"), ("", "\n", "\n\x1e\n"), ("[b] ", " = ", "%~"), ("ab", ">", "#c")])
def test_other_templates_read_back(spark, marks):
    # Invented turns that imitate the marks, whole and in part.
    template = Template(*marks)
    before, after, end = marks
    texts = [end, end + before + "user" + after, end[:-1], end[1:] + end[:1], after * 3, "\\" + end, "\\c\\d", "", before, "abcdefgh\\"]
    rows = [(c, t, texts[(c * 3 + t) % 10], texts[(c + t) % 10]) for c in range(10) for t in range(10)]
    chats = format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), template)
    for r in chats.select("conv_id", read_turns(chats["formatted"], template).alias("turns")).collect():
        assert [tuple(t) for t in r.turns] == [x[2:] for x in rows if x[0] == r.conv_id]


@pytest.mark.parametrize("marks", [("", "", "x"), ("a", ":", "\\"), ("a", ":", "xyx"), ("<e>", ":", "<e>")])
def test_templates_that_cannot_be_read_back(marks):
    with pytest.raises(ValueError):
        Template(*marks)


def test_pieces_decode_to_the_text(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = with_text(with_pieces(docs, path), path).collect()
    assert all(r.decoded == (r.text or "") and bool(r.tokens) == bool(r.text) for r in rows)


def test_shared_passage_is_found(spark):
    rng = random.Random(5)
    passage = " ".join(words(rng, 60))
    texts = [" ".join(words(rng, 80)) + f" {passage if k < 4 else ''} " + " ".join(words(rng, 50)) for k in range(12)]
    docs = spark.createDataFrame(list(enumerate([*texts, None, "", "short"])), "doc_id long, text string")
    found = repeated_paragraphs(docs).collect()
    assert {r.doc_id for r in found} == {0, 1, 2, 3} and {r.doc_id for r in found if not r.removed} == {0}
    assert all(" ".join(texts[r.doc_id][r.start : r.start + r.length].split()) in passage for r in found)


def test_short_shared_passages_are_found(spark):
    rng = random.Random(6)
    texts = []
    for _ in range(400):
        passage = " ".join(words(rng, 51))
        texts += [f"{' '.join(words(rng, 40))} {passage} {' '.join(words(rng, 40))}" for _ in range(2)]
    rows = [(k, t, "x") for k, t in enumerate(texts)]
    found = repeated_paragraphs(spark.createDataFrame(rows + rows[:3], "doc_id long, text string, id string")).collect()
    assert len({r.doc_id for r in found}) >= 0.95 * len(texts)
    assert all(r.first_doc_id in (r.doc_id, r.doc_id - 1) for r in found)


def test_edited_passages_around_a_common_phrase_are_found(spark):
    # Invented texts of one paragraph each: a phrase that all share, and words that one other text shares.
    rng = random.Random(11)
    phrase, texts = "all rights to this text remain with its many authors and those who translated it", []
    while len(texts) < 1200:
        own = f"{' '.join(words(rng, 7))} {phrase} {' '.join(words(rng, 8))}"
        pair = [f"{own} {end}" for end in words(rng, 2)]
        if len(_paragraphs([x.encode() for x in pair])[3]) == 2:
            texts += pair
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.first_doc_id for r in repeated_paragraphs(docs, least_words=10).collect()}
    together = sum(found.get(k) == found.get(k + 1) == k for k in range(0, len(texts), 2))
    assert together >= 0.98 * len(texts) / 2


def test_classifiers_on_held_out_rows(spark, docs, no_docs):
    rng = random.Random(9)
    texts, labels = [], []
    for k in range(900):
        bad, toxic = k % 4 == 0, k % 5 == 0
        w = [x.upper() + "!!" if bad else x for x in words(rng, 90)]
        if toxic:
            w[10:50:10] = ["grumblefoo", "snarkbaz", "grumblefoo", "snarkbaz"]  # invented insults
        texts.append((k, " ".join(w)))
        labels.append((k, int(not bad), int(toxic)))
    known = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    rows = spark.createDataFrame(texts, "doc_id long, text string")
    truth = {k: (q, t) for k, q, t in labels}
    for found, target in ((quality(rows, known), 0), (toxicity(rows, known), 1)):
        held = [r for r in found.collect() if r.held_out]
        assert len(held) > 100 and sum(r.predicted == truth[r.doc_id][target] for r in held) >= 0.95 * len(held)
    kept = {r.doc_id: r.kept for r in quality_rules(rows, known).collect()}
    assert sum(kept[k] == bool(q) for k, (q, _) in truth.items()) >= 0.95 * len(kept)
    for f in (quality, toxicity, quality_rules):
        assert f(docs, known).count() == docs.count() and f(no_docs, known).count() == 0
        assert f(docs, known.limit(0)).count() == docs.count()


def test_empty_tables(no_docs, spark):
    items = spark.createDataFrame([], "item_id long, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    for found in (similar_documents(no_docs), without_near_copies(no_docs), contamination(no_docs, items), repeated_paragraphs(no_docs),
                  with_surrogates(no_docs, "key"), balanced_shards(no_docs), with_pieces(no_docs, path)):
        assert found.count() == 0


def test_near_copies_keep_columns_of_any_name(spark):
    text = "one two three four five six seven eight"
    rows = [(1, text, "a", "b"), (1, text, "a", "b"), (2, text, "c", "d"), (3, None, "e", "f"), (None, "nine ten", "g", "h")]
    df = spark.createDataFrame(rows, "doc_id long, text string, kept_doc string, copies string")
    kept = without_near_copies(df)
    assert kept.columns == df.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[0], *rows[3:]], key=str)
