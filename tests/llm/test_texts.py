"""Operators over texts against brute-force versions, on small rows made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from snaphist.llm import byte_bpe, decontamination, hidden_markov, jaccard_join, language_id, quality_ranking, repeated_passages, token_attribution, url_trust, weak_supervision

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " \n\t ", "one", "One two\x0bthree", "ä" * 300, "a b c d " * 400]


def invented_texts() -> list[str | None]:
    """Odd texts, exact copies, near copies and texts that share a long passage."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefgéß") for _ in range(rng.randint(2, 7)))
    base = [word() for _ in range(120)]
    out = [*ODD, *ODD]
    for k in range(60):
        own = list(base) if k < 40 else [word() for _ in range(rng.randint(5, 200))]
        for _ in range(k % 8 if k < 40 else 0):
            own[rng.randrange(len(own))] = word()
        if k >= 40 and k % 2:
            own[3:3] = base[20:70]
        out.append(" ".join(own))
    return out


@pytest.fixture(scope="module")
def texts():
    return invented_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    """With an extra column that has the name of an output."""
    return spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, score string").repartition(3).cache()


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def shingle_set(text, size):
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


@pytest.mark.parametrize(("size", "similar", "limit"), [(4, 85, jaccard_join.TILE), (5, 80, 900)])
def test_jaccard_join_finds_every_link(docs, texts, size, similar, limit):
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_join.join(docs, size, similar, limit).collect()}
    assert got == linked_sets(texts, size, similar)


def linked_sets(texts, size, similar):
    """Set size and smallest row number in reach, for each text, from all pairs."""
    sets = [shingle_set(t, size) for t in texts]
    root = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= similar * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    return {k: (len(s), root[k]) for k, s in enumerate(sets)}


@pytest.mark.parametrize(("own", "bare"), [(2, None), (12, None), (12, 0), (40, 7)])
def test_pages_of_one_template_meet_few_others(spark, own, bare):
    """Pages end in words of their own, but for a bare one; every fifth is a near copy of another."""
    rng = random.Random(own)
    word = lambda: f"w{rng.randrange(10**6)}"
    template, pages = [word() for _ in range(100)], []
    for k in range(200):
        page = [*pages[rng.randrange(k)].split(), word()] if k % 5 == 4 else template + [word() for _ in range(0 if k == bare else own)]
        pages.append(" ".join(page))
    docs = spark.createDataFrame(list(enumerate(pages)), "doc_id long, text string")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_join.join(docs, limit=3000).collect()}
    assert got == linked_sets(pages, 4, 85)

    members = docs.selectExpr("doc_id node", "doc_id", "0L region", f"{97 + own}L n")
    placed, _ = jaccard_join.divide(members, docs, 4, 85, 3000)
    assert jaccard_join.tiles(placed, 3000).count() <= 3 * len(pages)


def test_repeated_passages_equal_brute_force(docs, texts):
    seen, want = set(), {}
    for k, text in enumerate(texts):
        data = (text or "").encode()
        gone = set()
        for p in range(len(data) - 99):
            if data[p : p + 100] in seen:
                gone.update(range(p, p + 100))
            seen.add(data[p : p + 100])
        want[k] = bytes(c for p, c in enumerate(data) if p not in gone)
    got = {r["doc_id"]: bytes(r["kept"]) for r in repeated_passages.remove(docs).select("doc_id", "passages_cut.*").collect()}
    assert got == want


def test_repeated_rows_keep_what_a_single_one_would(spark, docs):
    kept = lambda rows: {(r["doc_id"], bytes(r["kept"])) for r in repeated_passages.remove(rows).select("doc_id", "passages_cut.*").collect()}
    twice = docs.union(docs)
    assert kept(twice) == kept(twice.coalesce(1)) == kept(docs)
    assert repeated_passages.remove(twice).count() == 2 * docs.count()


def test_corpus_keeps_one_of_repeated_rows(spark):
    text = " ".join(f"word{k}" for k in range(50))
    docs = spark.createDataFrame([(1, text, 400), (1, text, 400), (2, "another text", 12)], "doc_id long, text string, n_chars long")
    kept = corpus_pipeline.cut_repeats(spark, corpus_pipeline.keep_one_of_each(spark, docs, ""), "")
    assert sorted((r["doc_id"], r["text"]) for r in kept.collect()) == [(1, text), (2, "another text")]


def test_passages_are_cut_once_however_often_the_result_is_used(spark):
    docs = spark.createDataFrame([(k, f"text {k}", 6) for k in range(3)], "doc_id long, text string, n_chars int")
    plan = corpus_pipeline.cut_repeats(spark, docs, "")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_tokens_round_trip_and_match_another_encoder(docs, texts):
    ranks = byte_bpe.read_ranks()
    other = token_attribution.Encoder.of(ranks)
    rows = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r["doc_id"]] or ""
        assert bytes(r["decoded"]) == text.encode()
        assert bytes(r["token_ids"]) == b"".join(i.to_bytes(4, "little") for i in other.encode(text))
    spent = {r[0]: (r[1], r[2]) for r in token_attribution.count_tokens(docs, ranks).groupBy("doc_id").agg({"n_tokens": "sum", "n_bytes": "sum"}).select("doc_id", "sum(n_tokens)", "sum(n_bytes)").collect()}
    assert spent == {k: (len(other.encode(t or "")), len((t or "").encode())) for k, t in enumerate(texts)}


def test_letters_are_those_of_the_vocabulary_s_own_library():
    """Characters of recent Unicode versions among others, also beside apostrophes."""
    import tiktoken

    ranks = byte_bpe.read_ranks()
    codec = byte_bpe.Codec.of(ranks)
    other = tiktoken.Encoding("ranks", pat_str=byte_bpe.PATTERN, mergeable_ranks={x: k for k, x in enumerate(byte_bpe.vocabulary(ranks))}, special_tokens={})
    rng = random.Random(7)
    texts = [f"ab{chr(c)}'s {chr(c)}1" for c in range(1, 0x34000, 13) if not 0xD800 <= c < 0xE000] + ["ab\u0558's", "\u088f\u088f's 5\U00011de0"]
    texts += ["".join(rng.choice("a1 '\u0558\u088f\U00011de0é\n") for _ in range(30)) for _ in range(500)]
    for text in texts:
        assert codec.encode(text) == np.array(other.encode_ordinary(text), "<u4").tobytes(), ascii(text)


def test_edited_benchmark_items_are_found(spark, docs, texts):
    rng = random.Random(9)
    items = [" ".join(f"w{rng.randrange(10_000)}" for _ in range(40)) for _ in range(3)] + [None, "", "a b"]
    edited = items[1].split()
    edited[5::9] = ["changed"] * len(edited[5::9])
    leaks = spark.createDataFrame([(900, f"Before {items[0].upper()} after"), (901, "x " * 500 + " ".join(edited)), (902, " ".join(items[2].split()[:8]))], "doc_id long, text string")
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    for block in (5000, 2):
        found = decontamination.find(docs.select("doc_id", "text").union(leaks), bench, block=block)
        assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(900, 0), (901, 1)}


def test_every_good_alignment_is_found_among_common_words(spark):
    """Few different words, so that no part of an item is rare."""
    rng = random.Random(6)
    word = lambda: f"w{min(rng.randrange(40), rng.randrange(40))}"
    items = [[word() for _ in range(rng.randint(3, 40))] for _ in range(30)]
    texts = []
    for k in range(300):
        own = [w for w in items[k % 30] if rng.random() > 0.05]
        for _ in range(rng.randrange(len(own) // 3 + 1)):
            at = rng.randrange(len(own))
            own[at : at + rng.randrange(2)] = [word()]
        texts.append([word() for _ in range(rng.randrange(60))] + own + [word() for _ in range(rng.randrange(60))])
    table = lambda rows, key: spark.createDataFrame([(k, " ".join(x)) for k, x in enumerate(rows)], f"{key} long, text string")
    number = lambda words: np.array([int(w[1:]) for w in words])
    want = {}
    for d, text in enumerate(texts):
        for i, item in enumerate(items):
            score = decontamination.best_alignment(number(text), number(item))[0]
            if score >= max(3, len(item) / 2):
                want[d, i] = score / len(item)
    got = {(r["doc_id"], r["item_id"]): r["score"] for r in decontamination.find(table(texts, "doc_id"), table(items, "item_id")).collect()}
    assert got == want


def test_forward_recursion_sums_all_paths():
    import itertools

    model = hidden_markov.Model.first(np.array([0.2, 0.3, 0.5]), states=2)
    seen = np.array([0, 2, 1, 1, 2])
    total = sum(
        model.start[p[0]] * model.emit[seen[0], p[0]] * np.prod([model.move[p[t - 1], p[t]] * model.emit[seen[t], p[t]] for t in range(1, 5)])
        for p in itertools.product(range(2), repeat=5)
    )
    got = hidden_markov.log_probability(model, seen, np.array([0]), np.array([5]))
    assert got[0] == pytest.approx(np.log10(total))


@pytest.mark.parametrize("part", [1, 7, 256])
def test_counts_do_not_depend_on_how_long_texts_are_cut(part):
    rng = np.random.default_rng(3)
    model = hidden_markov.Model.first(np.array([0.2, 0.3, 0.5]), states=3)
    borders = np.cumsum([0, 1, 255, 256, 257, 2, 900])
    classes = rng.integers(0, 3, borders[-1])
    whole = hidden_markov.text_counts(model, classes, borders, part=10_000)
    assert whole[:3].sum() == pytest.approx(6) and whole[3:12].sum() == pytest.approx(borders[-1] - 6)
    assert hidden_markov.text_counts(model, classes, borders, part) == pytest.approx(whole)


def test_language_model_scores_repeated_rows_alike(spark):
    """Plain counts for the base, with words too rare to be known to every task."""
    rng = random.Random(1)
    texts = [" ".join(f"w{int(rng.paretovariate(0.3)) % 10**9}" for _ in range(rng.randrange(60))) for _ in range(3000)]
    rows = list(enumerate(texts)) + [(5, texts[5])] * 2
    learned = Counter(w for k, t in rows if k % 3 for w in [*t.split(), None])
    total = sum(learned.values())
    got = hidden_markov.score(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id % 3 > 0", states=2, rounds=1).collect()
    assert len(got) == len(rows) and len({tuple(r) for r in got}) == len(texts)
    for r in got:
        words = [*texts[r["doc_id"]].split(), None]
        assert (r["n_known"], r["train_tokens"]) == (sum(w in learned for w in words), total)
        assert r["base_score"] == pytest.approx(sum(math.log10((learned[w] + 1) / (total + len(learned) + 1)) for w in words))


def test_language_model_covers_every_row(docs, texts):
    rows = hidden_markov.score(docs, "doc_id % 3 > 0", states=2, rounds=2).collect()
    assert {r["doc_id"]: r["n_tokens"] for r in rows} == {k: len(WORD.findall(t or "")) + 1 for k, t in enumerate(texts)}
    assert all(r["score"] < 0 and r["base_score"] < 0 for r in rows)


def test_url_rules_and_links(spark):
    pages = spark.createDataFrame(
        [(1, "http://A.bad.org/x?y", None), (2, "http://a.bad.org/z", ""), (3, "http://friend.org/", '<a href="https://a.bad.org/">'), (4, "http://fine.org", "<p>"), (5, None, None), (6, "no host", None), (7, "http://bad.org/ok/1#a", "")],
        "page_id long, url string, html string",
    )
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_trust.judge(pages, {"bad.org/": "block", "bad.org/ok/": "allow"}).collect()}
    assert got[1] == ("a.bad.org", "/x", "bad.org/", "block")
    assert got[3] == ("friend.org", "/", None, "block")
    assert got[4] == ("fine.org", "", None, "allow")
    assert got[5] == got[6] == ("", "", None, "allow")
    assert got[7] == ("bad.org", "/ok/1", "bad.org/ok/", "allow")


def test_url_trust_reaches_hosts_many_links_away(spark):
    """Each host links to the next one, the last to a blocked one, partly without a scheme."""
    link = lambda k: f'<a href="{"http:" if k % 2 else ""}//h{k + 1}.org/">'
    pages = spark.createDataFrame([(k, f"http://h{k}.org/", link(k)) for k in range(12)] + [(12, "http://h12.org/", "")], "page_id long, url string, html string")
    got = url_trust.judge(pages, {"h12.org/": "block"}).collect()
    assert [r["verdict"] for r in got] == ["block"] * 13


def test_language_sample_holds_different_texts(spark):
    docs = spark.createDataFrame([(lang, f"text {k % 10}") for k in range(60) for lang in "ab"], "lang string, text string")
    for size, want in ((10, 10), (4, 4), (50, 10)):
        found = [tuple(r) for r in language_id.sample(docs, size).collect()]
        assert len(found) == len(set(found)) == 2 * want


def test_benchmark_items_without_spaces_are_found(spark):
    """The sentences are made up for the test."""
    items = ["春天的早晨小鸟在河边的树上唱歌", "แมวสีดำนอนอยู่บนหลังคาบ้าน"]
    texts = [f"前面的话{items[0].replace('小鸟', '老鸟')}后面的话", f"ก่อน{items[1]}หลัง", "河边没有人"]
    table = lambda rows, key: spark.createDataFrame(list(enumerate(rows)), f"{key} long, text string")
    found = decontamination.find(table(texts, "doc_id"), table(items, "item_id")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(0, 0), (1, 1)}


def test_empty_tables_give_empty_results(empty):
    ranks = byte_bpe.read_ranks()
    pages = empty.selectExpr("doc_id page_id", "text url", "text html")
    results = [
        jaccard_join.join(empty),
        repeated_passages.remove(empty),
        byte_bpe.encode(empty, ranks),
        token_attribution.count_tokens(empty, ranks),
        decontamination.find(empty, empty.selectExpr("doc_id item_id", "text")),
        hidden_markov.score(empty, "true", states=2, rounds=1),
        weak_supervision.judge(weak_supervision.with_signals(empty)),
        language_id.predict(empty, language_id.learn(empty.selectExpr("doc_id", "text", "score lang"))),
        empty.select(quality_ranking.scorer(quality_ranking.learn(empty, empty.selectExpr("doc_id", "1 quality")))("text")),
        url_trust.judge(pages, {"com/": "allow"}),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_cuts_keep_what_was_broken_before_and_whole_characters(spark):
    """The replacement character stood in the text before. The repeated passage goes on into the
    first byte of é, which è shares. Two columns have the names of the operator's own."""
    rng = random.Random(8)
    shared = "".join(rng.choice("àâçîôû") for _ in range(60))
    docs = [(1, f"xx {shared}è first", 70, 1, 1), (2, f"caf\ufffd au lait {shared}é end", 80, 1, 1)]
    table = spark.createDataFrame(docs, "doc_id long, text string, n_chars long, repeated_runs int, passages_cut int")
    kept = corpus_pipeline.cut_repeats(spark, table, "")
    assert kept.columns == table.columns
    assert {(r["doc_id"], r["text"], r["n_chars"]) for r in kept.collect()} == {docs[0][:3], (2, "caf\ufffd au lait end", 16)}


def test_variety_does_not_depend_on_length():
    import pyarrow as pa

    from snaphist.llm.signals import signals

    rng = random.Random(2)
    text = lambda n: " ".join(f"w{min(rng.randrange(3000), rng.randrange(3000))}" for _ in range(n))
    found = signals(pa.array([text(1000), text(2001), text(40_000), "same word " * 3000]))
    variety = found["n_distinct"] / found["n_words"]
    assert variety[:3].max() - variety[:3].min() < 0.03 and variety[3] < 0.02


def test_quality_features_tell_long_texts_apart():
    import pyarrow as pa

    x = quality_ranking.features(pa.array([" ".join(f"w{k % m}" for k in range(n)) for n, m in ((60, 60), (400, 60), (400, 190))]))
    assert x[0, 0] < x[1, 0] and x[1, -1] < x[2, -1]


def test_short_benchmark_items_count_as_whole_lines(spark):
    table = lambda rows, key: spark.createDataFrame(list(enumerate(rows)), f"{key} long, text string")
    docs = table(["Answer:\nForty-two!\nend of text", "forty two apples", "FORTY TWO", None, "", "Paris"], "doc_id")
    found = decontamination.find(docs, table(["Forty two", "paris?", None, "..."], "item_id"))
    assert {(r["doc_id"], r["item_id"], r["score"]) for r in found.collect()} == {(0, 0, 1.0), (2, 0, 1.0), (5, 1, 1.0)}


@pytest.mark.parametrize("trusted", [1, 40])
def test_verdict_does_not_depend_on_the_number_of_trusted_hosts(spark, trusted):
    """A neutral host with a link from a trusted host and two to a blocked one, among other trusted hosts."""
    pages = [(k, f"http://good{k}.com/", '<a href="//neutral.org/">' if k == 0 else "") for k in range(trusted)]
    pages += [(100, "http://neutral.org/", '<a href="//bad.net/">'), (101, "http://other.org/", '<a href="//bad.net/"><a href="//bad.net/x">'), (102, "http://bad.net/", "")]
    got = {r["host"]: (r["verdict"], r["distrust"]) for r in url_trust.judge(spark.createDataFrame(pages, "page_id long, url string, html string"), {"com/": "allow", "bad.net/": "block"}).collect()}
    assert got["neutral.org"][0] == "allow" and got["other.org"][0] == "block"
    assert got["neutral.org"][1] == pytest.approx((1 / 3) / (1 + 1 / 3), abs=0.01)


def test_scores_equal_plain_pagerank(spark):
    rng = random.Random(5)
    links = {(f"h{a}", f"h{b}"): rng.randint(1, 3) for a in range(12) for b in rng.sample(range(12), 3) if a != b}
    out = {h: sum(n for (a, _), n in links.items() if a == h) for h in {a for a, _ in links}}
    want = dict.fromkeys({h for pair in links for h in pair}, 0.0)
    for _ in range(300):
        want = {h: (0.15 if h in ("h0", "h5") else 0) + 0.85 * sum(want[a] * n / out[a] for (a, b), n in links.items() if b == h) for h in want}
    table = spark.createDataFrame([(a, b, n) for (a, b), n in links.items()], "source string, target string, n long")
    seeds = spark.createDataFrame([("h0",), ("h5",)], "host string")
    got = {r["host"]: r["score"] for r in url_trust.propagate(url_trust.shares(table, "source", "target"), seeds).collect()}
    assert got == {h: pytest.approx(s, rel=0.01) for h, s in want.items() if s}
