"""Near-copy groups and connected components against plain Python."""

import random
import re

from tiffin.llm.components import connected_components
from tiffin.llm.near_dedup import drop_near_duplicates, near_duplicates


def groups(nodes, links):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n
    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {n: root(n) for n in nodes}


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def test_components_of_chains_stars_and_cycles(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)] + [(200, 201), (201, 202), (202, 200), (9, 9)]
    rng = random.Random(1)
    links += [(rng.randint(300, 400), rng.randint(300, 400)) for _ in range(80)]
    expected = groups({n for pair in links for n in pair}, links)
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(found) == len({r.node for r in found})
    assert {n: c for n, c in expected.items() if n != c} == {r.node: r.component for r in found}


def test_groups_equal_all_pairs_comparison(spark):
    """A large family of edited copies, few of which are close to its first one, beside copies and odd rows."""
    rng = random.Random(5)
    base = [f"w{rng.randint(0, 999)}" for _ in range(120)]
    docs = []
    for i in range(150):
        text = list(base[:rng.randint(90, 120)])
        for _ in range(rng.randint(0, 6)):
            text[rng.randrange(len(text))] = f"edit{i}"
        docs.append((i, " ".join(text)))
    docs += [(200, None), (201, ""), (202, " \n"), (203, "one two"), (204, "One\ttwo"), (205, "one two three"),
             (206, docs[7][1]), (207, docs[7][1].upper()), (208, "a b c d e f g " * 30_000)]
    sets = {i: shingles(t) for i, t in docs}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    expected = {i: (len(sets[i]), c, c == i) for i, c in groups(sets, links).items()}
    table = spark.createDataFrame([(*d, "en") for d in docs], "doc_id long, text string, leader string")
    assert {r.doc_id: tuple(r)[1:] for r in near_duplicates(table).collect()} == expected
    kept = drop_near_duplicates(table)
    assert kept.columns == table.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, (_, _, own) in expected.items() if own}


def test_empty_table_and_missing_ids(spark):
    table = spark.createDataFrame([(None, "same words in both of these rows"), (None, "same words in both of these rows")],
                                  "doc_id long, text string")
    assert drop_near_duplicates(table).count() == 2
    assert near_duplicates(table.limit(0)).count() == 0
