"""Find credentials in texts: by their usual forms, and by looking random.

Three fixed patterns find assignments such as ``password = ...``, cloud access keys and
long hexadecimal strings. Beyond these, every long run of letters and digits is tested for
randomness in the alphabet it seems to be written in: a chi-squared test of how evenly the
alphabet is used, a runs test, and a test of correlation between neighbours.

How far such tests can be trusted depends on the length, so the cut is set per alphabet and
length class. Decoys tell how often ordinary text passes: all ordinary text of the corpus,
brought to the same alphabet and cut to the same length. The cut is where at most a twentieth
of the runs that pass would be ordinary text, so a run needs no others like it to be found.
Common words in random order are decoys as well, so that a corpus with little text has enough.

Defined cases: a null or empty text has no spans. Positions count characters; ends are
exclusive. A random run that touches a span of a fixed pattern isn't reported again.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.llm.tables import stored

KINDS = ("assign", "access", "hex", "random")
FALSE_SHARE = 0.05
_ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_LONG_RUN = re.compile(r"[A-Za-z0-9+/_-]{20,}")
_ALPHABETS = {
    "hex": "0123456789abcdef",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
}
#: Fewer than one random run in ten thousand is this odd, so such runs aren't random, however odd ordinary text is.
_WORST = 16
_SHORTEST_RUN = 20
_LONGEST_CLASS = 8
#: Decoys tested at once, and texts from which they are drawn at once.
_DECOY_ROWS, _DECOY_TEXTS = 4096, 256
_COMMON_WORDS = """the of and to in is that it was for on are with as his they be at one have this from or had by hot but some
what there we can out other were all your when up use word how said an each she which do their time if will way about many
then them would write like so these her long make thing see him two has look more day could go come did my sound no most
number who over know water than call first people may down side been now find any new work part take get place made live
where after back little only round man year came show every good give our under""".split()

_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())]))
_TESTED = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("group", pa.string()),
                              ("oddness", pa.int32())]))
_SCHEMA = ("doc_id long, base array<struct<start: long, kind: int, end: long>>, "
           "tested array<struct<start: long, end: long, group: string, oddness: int>>")


def fixed_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the fixed patterns' matches, in order; kind indexes ``KINDS``."""
    spans = []
    lower = text.lower()
    if any(word in lower for word in _ASSIGN_WORDS):
        spans += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(spans)


def alphabet_of(run: str) -> str | None:
    """The smallest alphabet a run fits; None for plain words, which are no encoded bytes.

    Hexadecimal and base32 may be written in either case. Base32 keeps to one case, as short base64 runs in
    both cases often happen to use no other characters.
    """
    letters = run.replace("_", "").replace("-", "").replace("+", "").replace("/", "")
    if letters[1:].islower() and letters.isalpha():
        return None
    if set(run.lower()) <= set(_ALPHABETS["hex"]):
        return "hex"
    if run in (run.upper(), run.lower()) and set(run.upper()) <= set(_ALPHABETS["base32"]):
        return "base32"
    return "base64"


def _symbol_table(letters: str) -> np.ndarray:
    """The symbol number of every byte, -1 for those outside the alphabet; case counts only if the alphabet has both."""
    table = np.full(256, -1, dtype=np.int8)
    for i, c in enumerate(letters):
        table[ord(c)] = i
        if c.swapcase() not in letters:
            table[ord(c.swapcase())] = i
    return table


_SYMBOLS = {name: _symbol_table(letters) for name, letters in _ALPHABETS.items()}
_SYMBOLS["base64"][[ord("-"), ord("_")]] = _SYMBOLS["base64"][[ord("+"), ord("/")]]


def _symbols(text: str, alphabet: str) -> np.ndarray:
    """The text's characters as symbol numbers, without those outside the alphabet."""
    values = _SYMBOLS[alphabet][np.frombuffer(text.encode("ascii", "replace"), dtype=np.uint8)]
    return values[values >= 0]


_erfc = np.vectorize(math.erfc, otypes=[float])


def _two_sided(z: np.ndarray) -> np.ndarray:
    return _erfc(np.abs(z) / math.sqrt(2))


def randomness(values: np.ndarray, size: int) -> np.ndarray:
    """Per row, the chance that random symbols 0..size-1 look at least as odd as these in any of three tests."""
    rows, n = values.shape
    values = values.astype(np.int64)
    cells = int(min(16, max(2, n // 5)))
    counts = np.bincount((values * cells // size + cells * np.arange(rows)[:, None]).ravel(), minlength=rows * cells)
    expected = np.bincount(np.arange(size) * cells // size, minlength=cells) * (n / size)
    free = cells - 1
    spread = ((counts.reshape(rows, cells) - expected) ** 2 / expected).sum(axis=1)
    cube = ((spread / free) ** (1 / 3) - (1 - 2 / (9 * free))) / math.sqrt(2 / (9 * free))
    uniform = 0.5 * _erfc(cube / math.sqrt(2))
    high = values >= size // 2
    above = high.sum(axis=1)
    mean = 2 * above * (n - above) / n + 1
    variance = (mean - 1) * (mean - 2) / (n - 1)
    changes = (high[:, 1:] != high[:, :-1]).sum(axis=1)
    runs = np.where((above > 0) & (above < n), _two_sided((1 + changes - mean) / np.sqrt(np.maximum(variance, 1e-9))), 0)
    centred = values - values.mean(axis=1, keepdims=True)
    power = (centred ** 2).sum(axis=1)
    neighbours = (centred[:, 1:] * centred[:, :-1]).sum(axis=1)
    serial = np.where(power > 0, _two_sided(neighbours / np.where(power > 0, power, 1) * math.sqrt(n)), 0)
    return np.minimum(1, 3 * np.minimum(uniform, np.minimum(runs, serial)))


def _oddness(values: np.ndarray, alphabet: str) -> np.ndarray:
    """Per row, quarter powers of ten by which it is less likely than random ones; 0 looks random."""
    p = randomness(values, len(_ALPHABETS[alphabet]))
    return np.minimum(_WORST, -4 * np.log10(np.maximum(p, 1e-99))).astype(int)


def tested_runs(text: str, known: list[tuple[int, int, int]]) -> list[dict]:
    """Long runs outside the ``known`` spans, with their oddness."""
    found = []
    for m in _LONG_RUN.finditer(text):
        run = m[0]
        alphabet = alphabet_of(run)
        if alphabet is None or any(a < m.end() and m.start() < b for a, _, b in known):
            continue
        length_class = min(_LONGEST_CLASS, int(math.log2(len(run) / _SHORTEST_RUN) * 2))
        found.append({"start": m.start(), "end": m.end(), "group": f"{alphabet}:{length_class}",
                      "oddness": int(_oddness(_symbols(run, alphabet)[None, :], alphabet)[0])})
    return found


def decoy_levels(texts: Iterable[str | None], groups: Iterable[str]) -> Counter:
    """How many stretches of ordinary text have which oddness, by (group, oddness).

    Stretches are as long as the shortest runs of their group, which ordinary text resembles most easily.
    """
    plain = [_LONG_RUN.sub(lambda m: m[0] if alphabet_of(m[0]) is None else " ", text) for text in texts if text]
    counts: Counter = Counter()
    for alphabet in _ALPHABETS:
        lengths = {g: math.ceil(_SHORTEST_RUN * 2 ** (int(g.split(":")[1]) / 2)) for g in groups if g.startswith(alphabet + ":")}
        symbols = [_symbols(text, alphabet) for text in plain] if lengths else []
        for group, n in lengths.items():
            rows = np.concatenate([np.empty((0, n), np.int8), *(s[:len(s) // n * n].reshape(-1, n) for s in symbols)])
            for i in range(0, len(rows), _DECOY_ROWS):
                counts.update((group, level) for level in _oddness(rows[i:i + _DECOY_ROWS], alphabet).tolist())
    return counts


@cache
def _common_text() -> str:
    return " ".join(random.Random(9).choices(_COMMON_WORDS, k=30_000))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        base, tested = [], []
        for text in batch.column("text").to_pylist():
            spans = fixed_spans(text or "")
            base.append([{"start": a, "kind": k, "end": b} for a, k, b in spans])
            tested.append(tested_runs(text or "", spans))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(base, _SPANS), pa.array(tested, _TESTED)],
                                         names=["doc_id", "base", "tested"])


def _draw(groups: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter = Counter()
            for i in range(0, batch.num_rows, _DECOY_TEXTS):
                counts.update(decoy_levels(batch.column("text").slice(i, _DECOY_TEXTS).to_pylist(), groups))
            yield pa.RecordBatch.from_arrays(
                [pa.array([g for g, _ in counts], pa.string()), pa.array([level for _, level in counts], pa.int32()),
                 pa.array(list(counts.values()), pa.int64())], names=["group", "oddness", "n"])
    return run


def cuts(runs: Counter, decoys: Counter, false_share: float = FALSE_SHARE) -> dict[str, int]:
    """Per group, the largest oddness at which ordinary text is expected to make up ``false_share`` of passing runs at most.

    Both inputs count by (group, oddness). One passing decoy more than found is counted, so that few decoys can't pass by luck.
    """
    found = {}
    for group in {g for g, _ in runs}:
        tested = sum(n for (g, _), n in runs.items() if g == group)
        drawn = sum(n for (g, _), n in decoys.items() if g == group)
        passing = odd = 0
        for level in range(_WORST):
            passing += runs[group, level]
            odd += decoys[group, level]
            if passing and tested * (odd + 1) / (drawn + 1) <= false_share * passing:
                found[group] = level
    return found


def find_secrets(docs: DataFrame, false_share: float = FALSE_SHARE) -> DataFrame:
    """(doc_id, base, spans) per row: spans of the fixed patterns, and these with the random-looking runs.

    Spans are structs (start, kind, end) in order; ``kind`` indexes ``KINDS``. Texts are read a second time, for
    decoys, when there are runs to test.
    """
    scanned = stored(docs.selectExpr("CAST(doc_id AS long) AS doc_id", "text").mapInArrow(_scan, _SCHEMA), "scanned")
    tested = scanned.select(F.explode("tested").alias("run")).groupBy("run.group", "run.oddness").agg(F.count("*").alias("n"))
    runs = Counter({(r["group"], r["oddness"]): r["n"] for r in tested.collect()})
    limits = {}
    if runs:
        groups = sorted({g for g, _ in runs})
        drawn = (docs.select("text").mapInArrow(_draw(groups), "group string, oddness int, n long")
                 .groupBy("group", "oddness").agg(F.sum("n").alias("n")))
        decoys = decoy_levels([_common_text()], groups) + Counter({(r["group"], r["oddness"]): r["n"] for r in drawn.collect()})
        limits = cuts(runs, decoys, false_share)
    if not limits:
        return scanned.select("doc_id", "base", F.col("base").alias("spans"))
    limit = F.create_map(*[F.lit(x) for pair in limits.items() for x in pair])
    passed = F.transform(
        F.filter("tested", lambda r: r["oddness"] <= F.coalesce(F.element_at(limit, r["group"]), F.lit(-1))),
        lambda r: F.struct(r["start"].alias("start"), F.lit(3).alias("kind"), r["end"].alias("end")))
    return scanned.select("doc_id", "base", F.sort_array(F.concat("base", passed)).alias("spans"))


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
