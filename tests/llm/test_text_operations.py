"""Text-corpus operations against brute force, exact round trips and held-out rows.

All texts, names, addresses and numbers are invented for these tests. Tests that need a
vocabulary file take its folder from TOKENIZER_DIR.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from matchday.llm import (bpe, decontamination, language_id, line_dedup, near_duplicates, passage_dedup, personal_data,
                          quality_rules, text_arrays, token_counts, url_filters)
from matchday.llm.components import merge_groups
from matchday.llm.run_index import sorted_endings
from matchday.llm.tables import prepare_session

ODD = [None, "", " \n\t ", "one", "two words", "É è 你好 😀 á", "a\x00b \x1c c", "x" * 3000, "na " * 400,
       "line\nline\nline\n\nend", "<|endoftext|> <s> ▁x▁y", "1 2 3 4 5 6 7 8 9 10 11 12 13"]


@pytest.fixture(scope="module", autouse=True)
def _library(spark):
    prepare_session(spark)


def prose(rng, n, vocabulary="abcdefghij"):
    return " ".join("".join(rng.choices(vocabulary, k=rng.randint(2, 7))) for _ in range(n))


def corpus(spark, texts, ids=None):
    """Documents with an extra column whose name clashes with the operations' own."""
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, "x") for i, t in zip(ids, texts)], "doc_id long, text string, kept string")


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def word_list(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_token_counts_equal_the_library(spark):
    import sentencepiece
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = [*ODD, prose(random.Random(1), 300)]
    for common in (5, 1000):          # most words joined, or most looked up
        got = by_id(token_counts.token_counts(corpus(spark, texts), path, common=common))
        assert [got[i].n_tokens for i in range(len(texts))] == [len(model.encode(t or "")) for t in texts]
    table = spark.createDataFrame([("a", 900), ("b", 40), ("c", 40), ("d", 1), ("e", 1)], "pretoken string, n long")
    for most, kept in ((0, ""), (1, "a"), (2, "a"), (3, "abc"), (9, "abcde")):
        assert "".join(sorted(r.pretoken for r in token_counts.commonest(table, most).collect())) == kept
    twice = token_counts.token_counts(corpus(spark, ["a b", "a b", "c"], [1, 1, None]), path).collect()
    assert sorted((r.doc_id or 0, r.n_tokens) for r in twice) == [(0, 1), (1, 2), (1, 2)]
    assert token_counts.token_counts(corpus(spark, []), path).count() == 0


def test_encoding_equals_the_library_and_decodes(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    texts = [*ODD, "It's WE'RE don't 12a ΑΣ", prose(random.Random(2), 300, "etaoinsh")]
    got = by_id(bpe.encode_documents(corpus(spark, texts), path))
    for i, t in enumerate(texts):
        ids = library.encode(t or "", add_special_tokens=False).ids
        assert got[i].ids == ids and got[i].decoded == library.decode(ids, skip_special_tokens=False)
    assert bpe.encode_documents(corpus(spark, []), path).count() == 0


def test_url_rules_take_the_longest_match_across_many_words_of_bits(spark):
    rules = [url_filters.prefix_rule("allow", "org", "/"), url_filters.prefix_rule("block", "shop.org", "/a/"),
             *(url_filters.prefix_rule("block", f"host{i}.example", "/long/path/") for i in range(20)),
             url_filters.Rule("*/login**", "block", "login")]
    urls = {"http://org/": ("org/", "allow"), "https://X.Shop.ORG/a/b?q=/": ("shop.org/a/", "block"),
            "https://myshop.org/a/b": ("org/", "allow"), "http://a.host19.example/long/path/x": ("host19.example/long/path/", "block"),
            "http://evil.com/.org/": (None, "allow"), "http://org?x=/": (None, "allow"), "no scheme": (None, "allow"),
            "": (None, "allow"), "http://a.com/login/é": ("login", "block"), "http://b.com/" + "y" * 5000: (None, "allow")}
    rows = [*enumerate(urls), (99, None)]
    got = {r.page_id: (r.rule, r.verdict) for r in url_filters.judge_urls(
        spark.createDataFrame(rows, "page_id long, url string"), rules).collect()}
    assert got == {**dict(enumerate(urls.values())), 99: (None, "allow")}


def shingles(text, n):
    w = word_list("".join(c.lower() if c.isascii() else c for c in text or ""))
    return {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if len(w) >= n else ({tuple(w)} if w else set())


def test_near_duplicate_groups_equal_all_pairs(spark):
    rng = random.Random(3)
    texts = [*ODD, *ODD]
    for _ in range(6):                 # families whose members drift apart, so links form chains
        words = prose(rng, 200).split()
        for _ in range(12):
            words[rng.randrange(200)] = "changed" + str(rng.random())
            texts.append(" ".join(words))
    sets = [shingles(t, 3) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    got = by_id(near_duplicates.near_duplicates(corpus(spark, texts), words=3, similarity=(85, 100)))
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert [got[i].component_id for i in range(len(texts))] == group
    assert near_duplicates.near_duplicates(corpus(spark, [])).count() == 0


def test_near_copies_among_texts_from_one_template_are_all_linked(spark):
    rng = random.Random(12)
    template = prose(rng, 400).split()

    def changed(words, n):
        out = list(words)
        for k in rng.sample(range(len(out)), n):
            out[k] = f"own{rng.random()}"
        return out
    texts = [changed(template, 8) for _ in range(400)]
    texts += [changed(t, 9) for t in texts[:30]]
    sets = [shingles(" ".join(t), 3) for t in texts]
    links = {(i, j) for i, a in enumerate(sets) for j in range(i) if 100 * len(a & sets[j]) >= 85 * len(a | sets[j])}
    assert links == {(400 + i, i) for i in range(30)}
    got = by_id(near_duplicates.near_duplicates(corpus(spark, [" ".join(t) for t in texts]), words=3, similarity=(85, 100)))
    assert [got[i].component_id for i in range(430)] == [*range(400), *range(30)]


def test_many_near_copies_without_their_original_are_one_group(spark):
    # Copies with other words changed are below the threshold; only neighbouring changes link them.
    text = prose(random.Random(12), 60).split()
    copies = [" ".join([*text[:i % 60], f"new{i}", *text[i % 60 + 1:]]) for i in range(1000)]
    got = near_duplicates.near_duplicates(corpus(spark, [*copies, *(prose(random.Random(100 + i), 60) for i in range(50))]), 3, (85, 100))
    assert [r.component_id for r in got.orderBy("doc_id").collect()] == [0] * 1000 + list(range(1000, 1050))


def test_links_in_long_chains_merge_into_one_group(spark):
    order = random.Random(4).sample(range(60), 60)
    groups = spark.createDataFrame([(i, i) for i in range(61)], "rep long, component long")
    links = spark.createDataFrame(list(zip(order, order[1:])), "a long, b long")
    got = {r.rep: r.component for r in merge_groups(groups, links).collect()}
    assert got == {**{i: 0 for i in range(60)}, 60: 60}


@pytest.mark.parametrize("letters", [1, 2, 4])
def test_sorted_endings_equal_a_plain_sort(letters):
    rows = np.random.default_rng(letters).integers(0, letters, (200, 12)).astype(np.uint8)
    for c, order, shared in sorted_endings(rows.T.copy()):
        ends = [bytes(r[c:]) for r in rows[order]]
        assert ends == sorted(ends)
        assert shared.tolist() == [0] + [len(os.path.commonprefix([a, b])) for a, b in zip(ends, ends[1:])]
    assert all(len(o) == 0 for _, o, _ in sorted_endings(np.zeros((3, 0), np.uint8)))


def test_repeated_passages_equal_a_search_of_every_window(spark):
    rng = random.Random(5)
    shared = [prose(rng, 30) for _ in range(4)]
    texts = [*ODD, *ODD, *(prose(rng, 8) + rng.choice(shared)[rng.randint(0, 60):] + "é" + prose(rng, 9) for _ in range(40)),
             "ab" * 200, "ab" * 150, "b" + "ab" * 30]
    seen, expected = {}, []
    for i, t in enumerate(texts):
        b = (t or "").encode()
        gone = set()
        for p in range(len(b) - 49):
            if seen.setdefault(b[p:p + 50], i) < i:
                gone.update(range(p, p + 50))
        rest = bytes(c for k, c in enumerate(b) if k not in gone)
        expected.append((len(b), len(gone), sum(k - 1 not in gone for k in gone), hashlib.sha256(rest).hexdigest()))
    # In one part, then in many with every shared passage counted as a crowd.
    for split in ({}, {"part_bytes": 1000, "crowded": 2}):
        got = by_id(passage_dedup.remove_repeated_passages(corpus(spark, texts), **split))
        assert [tuple(got[i])[1:] for i in range(len(texts))] == expected
    assert passage_dedup.remove_repeated_passages(corpus(spark, [])).count() == 0


def test_anchors_of_many_pieces_of_text_go_to_a_part_in_one_row():
    rng = np.random.default_rng(5)
    found = [tuple(rng.integers(0, 64, 100) for _ in range(8)) for _ in range(50)]
    rows = [r for batch in passage_dedup.dealt_out(iter(found), 64, most=2_450) for r in batch.to_pylist()]
    assert len(rows) == 2 * 64                 # not a row for each piece and part
    got = sorted((r["part"], i) for r in rows for i in passage_dedup.unpack(r["ids"], np.int64).tolist())
    assert got == sorted((p, i) for columns in found for p, i in zip(columns[0].tolist(), columns[2].tolist()))


def test_repeated_runs_of_lines_go_and_single_short_lines_stay(spark):
    rng = random.Random(6)
    run = "\n".join(prose(rng, n) for n in (9, 20, 3, 25))
    own = [prose(rng, 30) for _ in range(4)]
    texts = [own[0] + "\n" + run, own[1] + "\nshort line\n" + run + "\n" + own[2], "short line\n" + own[3], run, None, "", own[0] * 2]
    got = by_id(line_dedup.drop_repeated_lines(corpus(spark, texts)))
    assert [got[i].text for i in range(len(texts))] == [
        texts[0], own[1] + "\nshort line\n" + own[2], texts[2], "", None, "", texts[6]]
    assert got[1].n_removed == 4 and got[1].kept == "x"
    assert line_dedup.drop_repeated_lines(corpus(spark, [])).count() == 0


def test_a_common_line_from_elsewhere_does_not_save_the_rest_of_a_repeated_run(spark):
    rng = random.Random(14)
    common = prose(rng, 24)
    runs = [[common, prose(rng, 16), prose(rng, 14)] for _ in range(40)]
    runs = [[r[1], r[0], r[2]] if i % 2 else r for i, r in enumerate(runs)]
    texts = [common, *("\n".join([prose(rng, 30), *r, prose(rng, 30)]) for r in runs + runs)]
    got = by_id(line_dedup.drop_repeated_lines(corpus(spark, texts)))
    for i in range(41, 81):
        lines = texts[i].split("\n")
        assert got[i].text == lines[0] + "\n" + lines[-1]


PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text):
    out = []
    for order, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m.group())
            doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
            fine = {"email": True, "ip": all(int(x) < 256 for x in m.group().split(".")) if kind == "ip" else True,
                    "card": 12 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0,
                    "phone": 9 <= len(digits) <= 15}[kind]
            if fine:
                out.append((m.start(), order, f"{kind}:{m.start()}:{m.end()}"))
    return ",".join(s for _, _, s in sorted(out))


def test_personal_data_equals_plain_patterns(spark):
    texts = [*ODD, "1.2.3.4.5.6.7.8 256.1.1.1 001.2.3.004", "a@b.c_d@e.fr x@y a@b.com@c.de é😀 a@b.co", "+1 (234) 567-8901 +12",
             "4111 1111 1111 1111 4111-1111-1111-1112 12345678901234567890123", "x@" + ".a" * 9000 + " x@a" + ".a" * 9000,
             # Texts that look like holding something, but do not.
             "meet @ noon", "call +1.", "1.2.3. 4", "a@b", "999.1.1.1", "1" * 40]
    got = by_id(personal_data.span_summary(personal_data.all_spans(corpus(spark, texts))))
    assert [got[i].spans for i in range(len(texts))] == [plain_spans(t) for t in texts]


def test_terms_that_identify_a_protected_value_go_too(spark):
    rng = random.Random(7)
    texts = [f"Zorblax writes from zo@mail.example {prose(rng, 5)}" for _ in range(4)]
    texts += [prose(rng, 12) + " writes from home" for _ in range(60)]
    docs = corpus(spark, texts)
    spans = personal_data.all_spans(docs)
    got = by_id(personal_data.span_summary(spans))
    assert got[0].spans.startswith("term:0:7,") and "email:20:35" in got[0].spans and got[9].spans == ""
    clean = [r.text for r in personal_data.sanitise(docs, spans).orderBy("row").collect()]
    assert "zorblax" not in " ".join(clean).lower() and clean[0].startswith("[term] ") and clean[9] == texts[9]


def test_personal_data_report_names_terms_beside_valid_matches_only(spark, scratch):
    # Addresses, names and numbers are made up for the test.
    rng = random.Random(17)
    texts = [f"Bo writes from bo@mail.example {prose(rng, 5)}" for _ in range(4)]
    texts += [f"Quux room 123456789012 {prose(rng, 5)}" for _ in range(4)]        # no valid card number
    texts += [prose(rng, 12) + " writes from home in a room" for _ in range(60)] + [None, ""]
    corpus(spark, texts).write.parquet(f"{scratch}/docs")
    got = by_id(personal_data.personal_data(spark.read.parquet(f"{scratch}/docs")))
    assert len(got) == len(texts)
    for i, t in enumerate(texts):
        if i < 4:
            left = "[term] writes from [email]" + t[len("Bo writes from bo@mail.example"):]
            assert (got[i].n_term, got[i].n_spans) == (2, 3)          # the name also stands in the address
            assert got[i].sanitised_sha256 == hashlib.sha256(left.encode()).hexdigest()
        else:
            assert (got[i].n_spans, got[i].sanitised_sha256) == (0, None)


def test_secrets_and_the_terms_that_announce_them_go(spark, scratch):
    # Keys, names and numbers are made up for the test.
    rng = random.Random(23)
    keys = ["".join(rng.choices("0123456789abcdef", k=40)) for _ in range(5)]
    texts = [f'{prose(rng, 4)} passkey = "{k}" {prose(rng, 4)}' for k in keys]
    texts += [f"Ida rings {n} {prose(rng, 5)}" for n in ("+1 (234) 567-8901", "+12345678901", "+1-234-567-8901")]
    texts += [prose(rng, 12) + " rings" for _ in range(60)] + ["a passkey alone", "x" * 50, "7" * 50, "ab12" * 4]
    corpus(spark, texts).write.parquet(f"{scratch}/secrets")
    got = by_id(personal_data.personal_data(spark.read.parquet(f"{scratch}/secrets")))
    for i, k in enumerate(keys):
        name, at = texts[i].index("passkey"), texts[i].index(k)
        assert got[i].spans == f"term:{name}:{name + 7},secret:{at}:{at + 40}"
        assert (got[i].n_secret, got[i].n_term, got[i].base_sha256) == (1, 1, hashlib.sha256(b"").hexdigest())
    # One number in three spellings is one value, and the name beside it gives it away.
    assert all(got[i].spans.startswith("term:0:3,phone:10:") and got[i].n_spans == 2 for i in (5, 6, 7))
    assert all(got[i].n_spans == 0 for i in range(8, len(texts)))


def test_copies_of_a_text_do_not_hide_its_telling_terms(spark):
    rng = random.Random(13)
    text = "\n".join(f"Zorblax writes from zo@mail.example {prose(rng, 5)}" for _ in range(3))
    docs = corpus(spark, [text] * 40 + [prose(rng, 12) + " writes from home" for _ in range(60)])
    terms = {r.term: r.share for r in personal_data.disclosing_terms(docs).collect()}
    assert terms == {"zorblax": pytest.approx(1)}


def test_text_statistics_equal_a_plain_count_and_rules_are_learned(spark):
    rng = random.Random(8)
    good = [prose(rng, rng.randint(30, 80)) for _ in range(60)]
    bad = [" ".join(w + "###" for w in prose(rng, 40).split()) for _ in range(60)]
    texts = [*good, *bad, *ODD, "\n".join(["again and again and again and again and so on"] * 4 + [prose(rng, 40)])]
    docs = corpus(spark, texts)
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(0, 120, 2)] + [(1, None), (None, 0)],
                                   "doc_id long, quality int")
    got = by_id(quality_rules.judge_quality(docs, quality_rules.learn_rules(docs, labels)))
    for i, t in enumerate(texts):
        w = word_list(t)
        windows = [tuple(w[k:k + 8]) for k in range(len(w) - 7)]
        often = Counter(windows)
        inside = {k + j for k, x in enumerate(windows) if often[x] > 1 for j in range(8)}
        lines = [x for x in (t or "").split("\n") if word_list(x)]
        expected = (len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in t or ""), len(lines) - len(set(lines)), len(inside))
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (len(w) < 20 or 100 * len(inside) > 30 * len(w))
    assert all(got[i].kept for i in range(60)) and not any(got[i].kept for i in range(60, 120))
    assert quality_rules.learn_rules(docs, labels.limit(0)).rules == []


def test_languages_of_held_out_texts(spark):
    rng = random.Random(9)
    alphabets = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "äöüßefgh"}
    rows = [(i, prose(rng, 40, alphabets[name]), name) for i, name in enumerate(list(alphabets) * 40)]
    trees = language_id.learn(spark.createDataFrame(rows[:90] + [(900, None, "aa"), (901, "x", None)],
                                                    "doc_id long, text string, lang string"))
    test = spark.createDataFrame([(i, t) for i, t, _ in rows[90:]] + [(-1, None), (-2, "12 !"), (-3, "")],
                                 "doc_id long, text string")
    got = by_id(language_id.identify(test, trees))
    assert all(got[i].lang_pred == name for i, _, name in rows[90:])
    assert {got[i].lang_pred for i in (-1, -2, -3)} == {"und"}
    # The bytes behind any context cost as much as a whole code needs: probabilities sum to 1 at most.
    assert np.exp2(-trees.bits.astype(float)).sum(1).max() <= 1.001


def test_benchmark_items_are_found_whole_or_slightly_changed(spark):
    rng = random.Random(10)
    items = [prose(rng, n) for n in (14, 30, 60, 60)] + ["too short", None]
    changed = items[2].split()
    changed[0] = "other"
    texts = [*ODD, *(prose(rng, 50) + " " + i.upper() + "\n" + prose(rng, 50) for i in items[:4]),
             prose(rng, 9) + " " + " ".join(changed), items[0], prose(rng, 400)]
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = corpus(spark, texts)
    n = len(ODD)
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, table).collect()}
    assert found == {(n, 0), (n + 1, 1), (n + 2, 2), (n + 3, 3), (n + 4, 2), (n + 5, 0)}
    assert decontamination.drop_leaks(docs, table).count() == len(texts) - 6
    assert decontamination.find_leaks(docs, table.limit(0)).count() == 0


def test_leaks_equal_a_comparison_of_every_window_whatever_the_blocks(spark, monkeypatch):
    rng = random.Random(13)
    shared = prose(rng, 12)
    items = [f"{prose(rng, 20)} {shared} {prose(rng, 15)}" for _ in range(5)] + [prose(rng, 30)]

    def changed(text):
        words = text.split()
        for _ in range(rng.randint(0, 2)):
            words[rng.randrange(len(words))] = "other"
        return " ".join(words)

    texts = [f"{prose(rng, 30)} {changed(rng.choice(items))} {prose(rng, 5)}" for _ in range(30)]
    # Documents shorter than the item, and hits far apart in a long one.
    texts += [" ".join(t.split()[:-1]) for t in items] + [" ".join(t.split()[:-9]) for t in items]
    texts += [f"{items[5]} {prose(rng, 30_000)} {shared} {prose(rng, 30_000)} {items[0]}"]

    def grams(words):
        return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}

    sets = [grams(t.split()) for t in items]
    n = Counter(g for s in sets for g in s)

    def weight(some):
        return sum(np.log2(1 + len(items) / max(1, n[g])) for g in some)

    expected = set()
    for d, t in enumerate(texts[:-1]):
        words = t.split()
        for i, s in enumerate(sets):
            size = min(len(words), len(items[i].split()))
            windows = (grams(words[a:a + size]) for a in range(len(words) - size + 1))
            if max(weight(w & s) / weight(w | s) for w in windows) >= 0.8:
                expected.add((d, i))
    expected |= {(len(texts) - 1, 0), (len(texts) - 1, 5)}
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = [{(r.doc_id, r.item_id): round(r.similarity, 9) for r in decontamination.find_leaks(corpus(spark, texts), table).collect()}]
    monkeypatch.setattr(decontamination, "ITEMS_AT_ONCE", 2)
    found.append({(r.doc_id, r.item_id): round(r.similarity, 9) for r in decontamination.find_leaks(corpus(spark, texts), table).collect()})
    assert found[0] == found[1] and found[0].keys() == expected


def test_a_text_of_very_many_equal_lines_keeps_the_first_run(spark):
    line = prose(random.Random(14), 25)
    texts = ["\n".join([line] * 100_000), "a\n" * 100_000, f"start\n{line}\nend"]
    got = by_id(line_dedup.drop_repeated_lines(corpus(spark, texts)))
    assert got[0].text == line and got[2].text == "start\nend"
    assert got[1].text == "a\n"


def test_a_worker_may_start_with_an_empty_text(monkeypatch):
    monkeypatch.setattr(text_arrays, "_powers", {})
    assert len(text_arrays.Words(pa.array([""])).hash) == 0


@pytest.mark.parametrize("shared", [0, 1_000_000])
def test_lines_of_the_same_terms_count_one_by_one(spark, monkeypatch, shared):
    # Names and addresses are made up for the test.
    monkeypatch.setattr(personal_data, "MOST_SHARED", shared)
    texts = ["\n".join([f"Zorbla {i} zorbla ann@mail.example" for i in range(4)] + ["zorbla!", "zorbla?", "zorbla?", "12"]),
             "\n".join(f"plain words {i}" for i in range(58))]
    got = {(r.about, r.term): r.share for r in personal_data.disclosing_terms(corpus(spark, texts), disclosure=0, kind_disclosure=0).collect()}
    # 64 different lines with a word: 6 with the term, 4 of them with the address.
    assert got[("email:ann@mail.example", "zorbla")] == pytest.approx(math.log2(4 * 64 / (4 * 6)) / math.log2(64 / 4))
