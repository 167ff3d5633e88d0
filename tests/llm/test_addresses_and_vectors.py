"""Address rules against plain Python, and whitening against numpy's decomposition."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tiffin.llm import exact_spectrum
from tiffin.llm.url_filter import ALLOW, BLOCK, ListedRule, address_tokens, judge_addresses, mine_rules
from tiffin.llm.whitening import whiten

RULES = [ListedRule(ALLOW, "com"), ListedRule(BLOCK, "example.com", "/en/"), ListedRule(ALLOW, "www.example.com", "/en/"),
         ListedRule(BLOCK, "net", "/es/")]
# Addresses are made up for the test.
URLS = [None, "", "no address", "http://", "https://example.com", "HTTPS://WWW.Example.COM/en/a?x=/fr/", "http://example.com/en/b#c",
        "http://a.example.com/en/", "http://notexample.com/en/", "http://example.com/EN/", "http://x.net/es/1", "http://x.net/es",
        "http://net/es/", "http://x.org?u=http://a.com/", "http://x.org#/en/", "a\nb://y.com/z\nw?q", "http://É.com/", "x://y://z.com/",
        "http://" + "a." * 3000 + "com/" + "b/" * 3000]


def _plain(url):
    if url is None or "://" not in url:
        return "", "", None, None
    rest = url.split("://", 1)[1]
    end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host = "".join(c.lower() if c.isascii() else c for c in rest[:end])
    path = rest[end:].split("?")[0].split("#")[0]
    fitting = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fitting, key=lambda r: len(r.host + r.path), default=None)
    return host, path, best and best.host + best.path, best and best.verdict


def test_listed_rules_equal_plain_python(spark):
    pages = spark.createDataFrame([(i, u, "kept", "old") for i, u in enumerate(URLS * 2)],
                                  "page_id long, url string, title string, verdict string")
    got = judge_addresses(pages, RULES).collect()
    assert len(got) == 2 * len(URLS) and {r.title for r in got} == {"kept"}
    for r in got:
        host, path, rule, verdict = _plain(r.url)
        assert (r.host, r.path, r.rule) == (host, path, rule), r.url
        assert r.verdict == verdict or (verdict is None and r.verdict in (ALLOW, BLOCK))
    assert judge_addresses(pages.limit(0), RULES).isEmpty()


def test_mined_rules_have_their_confidence_and_decide(spark):
    pick = random.Random(3)
    rows = []
    for i in range(600):  # shops that sell pills are blocked, other shops and other pages about pills aren't
        shop, pills = pick.random() < 0.5, pick.random() < 0.5
        rows.append((f"http://{'shop' if shop else 'www'}.site{i}.org/{'pills' if pills else 'books'}/{i}",
                     BLOCK if shop and pills else ALLOW))
    labelled = spark.createDataFrame(rows, "url string, verdict string")
    sets = [(set(r.tokens), r.verdict) for r in labelled.select(address_tokens(F.col("url")).alias("tokens"), "verdict").collect()]
    rules = mine_rules(labelled, min_support=0.05).collect()
    assert any(r.verdict == BLOCK for r in rules)
    for r in rules:
        fitting = [v for tokens, v in sets if tokens >= set(r.tokens)]
        assert r.token in r.tokens and r.confidence >= 0.9
        assert r.confidence == pytest.approx(fitting.count(r.verdict) / len(fitting))
        assert r.support == pytest.approx(fitting.count(r.verdict) / len(sets))
    new = spark.createDataFrame([(1, "http://shop.new.org/pills/1"), (2, "http://www.new.org/pills/1"),
                                 (3, "http://shop.new.org/books/1"), (4, "http://other.info/")], "page_id long, url string")
    judged = {r.page_id: r.verdict for r in judge_addresses(new, [], labelled).collect()}
    assert judged == {1: BLOCK, 2: ALLOW, 3: ALLOW, 4: ALLOW}


def test_characteristic_polynomial_and_roots_are_exact():
    matrix = np.array([[2, 1, 0], [1, 2, 0], [0, 0, 3]], dtype=object)  # eigenvalues 3, 3 and 1
    primes = exact_spectrum.primes_for(exact_spectrum.coefficient_bits(matrix))
    found = exact_spectrum.combine({p: exact_spectrum.polynomial_modulo(matrix, p).tolist() for p in primes})
    assert found == [-9, 15, -7, 1]
    assert [float(r) for r in exact_spectrum.largest_roots(found, 8, 3)] == pytest.approx([3, 3, 1])


def _vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, component string")


def test_whitening_equals_a_plain_decomposition(spark):
    pick = np.random.default_rng(4)
    usable = (pick.normal(size=(300, 6)) * [5, 3, 2, 1, 0.5, 0]).astype(np.float32)
    usable[200:] = usable[0]  # a third of all rows are copies
    odd = [None, [float("nan")] * 6, [float("inf")] * 6, [None] + [1.0] * 5]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(usable)] + [(1000 + i, v, "x") for i, v in enumerate(odd)]
    got = whiten(_vectors(spark, rows)).collect()

    x = np.floor(usable.astype(np.float64) * 256).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    plain = (x - sums / n) @ axes[:, :4] / np.sqrt(values[:4])
    assert len(got) == 4 * len(usable)
    found = np.zeros_like(plain)
    for r in got:
        place = r.component - 1
        found[r.vec_id, place] = r.whitened
        assert r.n == n and r.identity_error < 1e-9
        assert r.deviation == sum((n * int(c) - int(s)) ** 2 for c, s in zip(x[r.vec_id], sums))
        assert r.explained == pytest.approx(values[place] / values.sum(), rel=1e-9)
    signs = np.sign((found * plain).sum(axis=0))
    np.testing.assert_allclose(found * signs, plain, atol=1e-8)


def test_whitening_without_differences_or_rows(spark):
    equal = _vectors(spark, [(1, [1.0, 2.0], None), (2, [1.0, 2.0], None)])
    assert whiten(equal).isEmpty()
    assert whiten(equal.limit(0)).isEmpty()
    line = whiten(_vectors(spark, [(1, [0.0, 0.0], None), (2, [1.0, 0.0], None), (2, [1.0], None)])).collect()
    assert {(r.vec_id, r.component, r.n) for r in line} == {(1, 1, 3), (2, 1, 3)}  # the short vector counts by itself
    assert sorted(abs(r.whitened) for r in line) == pytest.approx([0.5 ** 0.5, 0.5 ** 0.5, 2 ** 0.5])
