"""The trie of conversations, spelling variants and personal data against plain Python.

All chats, words and personal data here are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from snaphist.llm import conversation_trie, personal_data, spelling_variants

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def trie(chats: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for c, turns in chats.items():
        for k in range(len(turns) + 1):
            members.setdefault(tuple(turns[:k]), []).append(c)
    rows = set()
    for node, inside in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[: len(n)] == n and len(m) > len(n) for m in below)]
        saved = sum((len(members[n]) - 1) * len(WORD.findall(n[-1][1])) for n in below if n)
        ends = ",".join(map(str, sorted(c for c in inside if len(chats[c]) == len(node))))
        parent = min(members[node[:-1]]) if node else None
        rows.add((min(inside), len(node), parent, len(inside), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("parts", [1, 60])
def test_conversation_trie_equals_plain_python(spark, parts):
    """With 60 ranges the long chat is cut into many shards."""
    rng = random.Random(parts)
    chats = {c: [("user" if k % 2 else "system", rng.choice(["hi there", "go on", ""])) for k in range(rng.randrange(6))] for c in range(-5, 60)}
    chats[7] = chats[8] = [("user", f"turn {k}") for k in range(150)]
    chats[9] = chats[7][:90] + [("user", "other end")]
    rows = [(c, None if k == 0 else k, role or None, text or None, "x") for c, turns in chats.items() for k, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string")
    ids = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    try:
        got = [tuple(r) for r in conversation_trie.build(turns, ids).collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(got) == len(set(got))
    assert set(got) == trie(chats)


def test_repeated_turns_are_turns_of_their_own(spark):
    turns = spark.createDataFrame([(1, 0, "user", "a b"), (1, 0, "user", "a b"), (2, 0, "user", "a b")], "conv_id long, turn long, role string, text string")
    assert {tuple(r) for r in conversation_trie.build(turns).collect()} == trie({1: [("user", "a b")] * 2, 2: [("user", "a b")]})


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def test_spelling_variants_equal_plain_python(spark):
    rng = random.Random(3)
    counts = {"".join(rng.choice("aabé") for _ in range(rng.randint(3, 7))): rng.choice([1, 4, 5, 6, 30, 200]) for _ in range(400)}
    words = [(w, "x") for w, n in counts.items() for _ in range(n)] + [(None, "x"), ("", "x")] * 9
    got = {r["word"]: tuple(r)[1:] for r in spelling_variants.group(spark.createDataFrame(words, "word string, n string"), shortest=4).collect()}
    kept = {w: n for w, n in counts.items() if len(w) >= 4 and n >= 5}
    near = {w: [u for u in kept if one_edit(u, w)] for w in kept}
    best = {w: min(near[w], key=lambda u: (-kept[u], u), default=None) for w in kept}
    form = {w: u if u and kept[u] >= 5 * kept[w] else None for w, u in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    assert got == {w: (form[w], root(w), n, len(near[w]), kept.get(form[w])) for w, n in kept.items()}
    assert any(form.get(form[w]) for w in kept if form[w])


def test_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "Größe-ABC x2y ÀÉ÷"), (2, None), (3, "")], "doc_id long, text string")
    assert sorted(r["word"] for r in spelling_variants.runs(docs).collect()) == sorted(re.findall("[a-zÀ-ÿ]+", "größe-abc x2y ÀÉ÷"))


CARD = "4111 1111 1111 1111"
TEXTS = [
    "write to a.b@mail.example.com. or c@d.org_e@f.org", "server 10.0.0.1 and 1.2.3.256 and 001.2.3.4.5.6.7.8", f"card {CARD}, not 4111111111111112", "call +1 (017) 555-7713 now, not +1 2",
    "4111111111111111 5500005555555559", "😀 é x@y.zz", "@ + . 1", None, "", "a" * 50_000, "1 " * 30_000, "x@" * 20_000, "7.7.7.7 " * 3_000,
]


def passes(kind: str, span: str) -> bool:
    digits = [int(c) for c in span if c in "0123456789"]
    if kind == "card":
        doubled = [x if k % 2 == 0 else 2 * x - 9 * (x > 4) for k, x in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return {"email": True, "ip": all(int(x or 0) < 256 for x in span.split(".")) if kind == "ip" else True, "phone": 8 <= len(digits) <= 15}[kind]


def test_certain_personal_data_equals_plain_patterns(spark):
    patterns = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(TEXTS)] * 2, "doc_id long, text string, row string")
    rows = personal_data.find(docs).collect()
    assert len(rows) == 2 * len(TEXTS)
    for r in rows:
        text = TEXTS[r["doc_id"]] or ""
        slow = len(text) > 40_000 and "@" not in text  # the plain pattern takes quadratic time
        want = [(k, m.start(), m.end()) for k, p in enumerate(patterns) if not (slow and k == 0) for m in re.finditer(p, text) if passes(personal_data.KINDS[k], m.group())]
        assert [(s["kind"], s["start"], s["end"]) for s in r["found"] if s["certain"]] == want


def test_labelers_add_adjacent_cards_and_leave_plain_numbers(spark):
    docs = [(k, f"Some text with {k} words and a card 4111111111111111 in it") for k in range(50)] + [(100, "two 4111111111111111 5500005555555559 here"), (101, "version 2.0. of 2024, page 12 of 300")]
    found = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["found"]] for r in personal_data.find(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert found[100] == [(2, 4, 20), (2, 21, 37)]
    assert found[101] == []


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string, doc_id long")
    assert conversation_trie.build(empty).count() == 0
    assert personal_data.find(empty).count() == 0
    assert spelling_variants.group(spelling_variants.runs(empty)).count() == 0
