"""Benchmark passages and shared lines against plain Python, on small made-up rows."""

import random
import re

import pytest

from tiffin.llm.decontamination import build_index, contamination, drop_contaminated, near_passages, rarest_offsets
from tiffin.llm.line_dedup import drop_shared_lines

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
DOCS = "doc_id long, text string, item_id string, word string"
ITEMS = "item_id long, text string"


def ascii_lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def expected_contamination(docs, items):
    found = {}
    for doc_id, text in docs:
        words, hit, names = re.findall(WORD, ascii_lower(text)), set(), set()
        for item_id, passage in items:
            item = re.findall(WORD, ascii_lower(passage))
            size = min(13, len(item))
            windows = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if size else set()
            for i in range(len(words) - size + 1):
                if tuple(words[i:i + size]) in windows:
                    hit |= set(range(i, i + size))
                    names.add(str(item_id))
        found[doc_id] = (len(words), len(hit), sorted(names), bool(hit) and 20 * len(hit) >= len(words))
    return found


def test_contamination_equals_plain_search(spark):
    rng = random.Random(3)
    word = lambda: rng.choice(["the", "of", "Éa", "éa", "x1", "Tea", "tea", "rice", "naan", "dal"])
    items = [(i, " ".join(word() for _ in range(rng.choice([1, 4, 13, 14, 30])))) for i in range(12)]
    items += [(12, ""), (13, None), (3, items[3][1]), (14, "...")]
    docs = [(0, None), (1, ""), (2, "--"), (3, "the " * 60), (4, items[4][1].upper())]
    for i in range(5, 60):
        text = [word() for _ in range(rng.randint(1, 80))]
        if i % 2:
            text[len(text) // 2:] = rng.choice(items[:12])[1].split()
        docs.append((i, rng.choice([" ", ", ", "\n"]).join(text)))
    rows = contamination(spark.createDataFrame([(*d, "a", "b") for d in docs], DOCS),
                         spark.createDataFrame(items, ITEMS)).collect()
    assert {r.doc_id: tuple(r)[1:] for r in rows} == expected_contamination(docs, items)
    assert len(rows) == len(docs)


def test_contaminated_documents_go_and_others_stay(spark):
    passage = " ".join(f"w{i}" for i in range(20))
    docs = spark.createDataFrame([(1, passage, "a", "b"), (2, "clean text", "a", "b"), (None, None, None, None)], DOCS)
    kept = drop_contaminated(docs, spark.createDataFrame([(1, passage)], ITEMS))
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {2, None}
    assert drop_contaminated(docs, spark.createDataFrame([], ITEMS)).count() == 3
    assert contamination(docs.limit(0), spark.createDataFrame([(1, passage)], ITEMS)).count() == 0


def test_proximity_matches_survive_inserted_words(spark):
    words = [f"w{i}" for i in range(13)]
    docs = spark.createDataFrame([(1, " ".join([*words[:6], "new", "word", *words[6:]]), "", ""), (2, "w1 w2", "", "")], DOCS)
    index, phrases = build_index(docs, spark.createDataFrame([(1, " ".join(words))], ITEMS))
    lookups = rarest_offsets(phrases, index)
    assert {r.doc_id for r in near_passages(index, lookups).collect()} == {1}


def test_items_with_added_words_are_reported_but_dont_contaminate(spark):
    words = [f"w{i}" for i in range(14)]
    docs = spark.createDataFrame([(1, " ".join([*words[:6], "new", "word", *words[6:]]), "", ""), (2, "w1 w2", "", ""),
                                  (3, " ".join(words), "", ""), (4, None, "", "")], DOCS)
    items = spark.createDataFrame([(7, " ".join(words))], ITEMS)
    found = {r.doc_id: r for r in contamination(docs, items, proximity=True).collect()}
    assert {i: (r.near_item_ids, r.contaminated) for i, r in found.items()} == {
        1: (["7"], False), 2: ([], False), 3: (["7"], True), 4: ([], False)}
    plain = contamination(docs, items)
    assert {r.doc_id: tuple(r) for r in plain.collect()} == {i: tuple(r)[:-1] for i, r in found.items()}


@pytest.mark.parametrize("min_docs", [2, 3])
def test_shared_lines_equal_plain_count(spark, min_docs):
    rng = random.Random(min_docs)
    pool = ["Cookie notice here", " COOKIE notice here\t", "short", "", "Menu | Home | About us", "Éa line that is long", "éa line that is long"]
    docs = [(i, "\n".join(rng.choice(pool + [f"own line number {i}"]) for _ in range(rng.randint(1, 9)))) for i in range(30)]
    docs += [(30, None), (31, ""), (32, "\n\n"), (33, "x" * 200_000 + "\n" + pool[0])]
    key = lambda line: ascii_lower(line.strip(" \t\n\x0b\x0c\r"))
    holders = {}
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(doc_id)
    expected = {}
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or len(holders[key(x)]) < min_docs or min(holders[key(x)]) == doc_id]
        expected[doc_id] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    table = spark.createDataFrame([(*d, "a", "b") for d in docs], DOCS)
    got = drop_shared_lines(table, min_docs=min_docs)
    assert got.columns == [*table.columns, "n_lines", "n_dropped"]
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in got.collect()} == expected
    assert drop_shared_lines(table.limit(0)).count() == 0
