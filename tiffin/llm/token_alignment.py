"""Align the tokens of two tokenizers over a corpus, and count which tokens of one go with which of the other.

The first is a byte-level BPE tokenizer (A), the second a BPE tokenizer of pieces with byte fallback (B).
Both encode the text with a blank in front. Where a token of A and one of B end at the same byte,
the two are linked and a group of tokens ends. All links of the corpus are counted by pair of ids.

The first pass aligns the documents and keeps each task's distinct pairs. A minimal perfect hash
numbers them all, each task's counts become a dense vector in that order, and the vectors are
summed as a tree. Of two linked tokens, one's bytes end with the other's. So two vocabularies have
at most as many pairs as bytes, well under a million, and the vectors can be sent to every
task whatever the size of the corpus. The second pass aligns the documents again and looks the counts up.

No token of either tokenizer reaches from a visible character over a blank or line break behind it, so texts
are cut there and each distinct fragment is encoded once. Workers keep known fragments up to a number of characters.

Defined cases: a null or empty text, or one that either tokenizer doesn't give back
byte for byte (it holds U+2581, say), has no tokens. Rows with equal or null ids each have their own result.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tiffin.llm.bpe import TOKENIZER_FILE, byte_of_letter, read_tokenizer
from tiffin.llm.perfect_hash import PerfectHash
from tiffin.llm.tables import stored

PIECE_FILE = "piece_bpe_32k.model"
#: Characters of known fragments in each worker process; with their tokens they take some 30 bytes each.
_KEPT_CHARACTERS = 4_000_000
_CHARACTERS_AT_ONCE = 1_000_000
#: Fragments that are joined to one text for the tokenizers.
_JOINED = 100
_TREE_WIDTH = 16
_CUT = re.compile(r"(?<=\S)(?=[ \n])")
#: Texts with these are cut by the pattern above; in all others, every blank and line break begins a fragment.
_NEEDS_PATTERN = re.compile(r"\s[ \n]|\0")

Tokenizers = tuple[str, bytes]


def read_tokenizers(folder: str | None = None) -> Tokenizers:
    """The files of A and B; the folder is that in TOKENIZER_DIR by default."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECE_FILE), "rb") as file:
        return read_tokenizer(folder, TOKENIZER_FILE), file.read()


@dataclass(frozen=True)
class LinkCounts:
    """How often each pair of ids is linked in the corpus, and whether that is the most for its id of B."""

    pairs: PerfectHash
    counts: np.ndarray
    best: np.ndarray

    @classmethod
    def of(cls, pairs: PerfectHash, counts: np.ndarray) -> LinkCounts:
        piece = pairs.keys & 0xFFFFFFFF
        most = np.zeros(int(piece.max(initial=0)) + 1, dtype=np.int64)
        np.maximum.at(most, piece, counts)
        return cls(pairs, counts, counts == most[piece])


class FragmentTable:
    """What is known of each fragment met so far, as columns with one entry per fragment."""

    def __init__(self, tokenizers: Tokenizers, with_texts: bool) -> None:
        self._with_texts = with_texts
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._a = Tokenizer.from_str(tokenizers[0])
        self._a.no_truncation()
        self._a.no_padding()
        self._a.encode_special_tokens = True
        letters, names = byte_of_letter(), self._a.get_vocab(True)
        self._a_bytes = [b""] * (max(names.values()) + 1)
        for token, i in names.items():
            self._a_bytes[i] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
        self._b = SentencePieceProcessor(model_proto=tokenizers[1])
        pieces = [self._b.id_to_piece(i) for i in range(self._b.get_piece_size())]
        self._b_bytes = [bytes([int(p[3:5], 16)]) if self._b.is_byte(i) else p.replace("▁", " ").encode()
                         for i, p in enumerate(pieces)]
        self._lengths = tuple(np.array([len(t) for t in of_all]) for of_all in (self._a_bytes, self._b_bytes))
        #: Every id with the sign that follows it in a list of groups: within a group, or at the end of its side.
        self._within, self._last = ([np.array([f"{i}{sign}" for i in range(len(of_all))], dtype=object)
                                     for of_all, sign in zip((self._a_bytes, self._b_bytes), signs)] for signs in (",,", "|;"))
        self._before = len(self._b.encode("x"))
        self.forget()

    def forget(self) -> None:
        """Start anew with no fragments."""
        self.numbers: dict[str, int] = {}
        self.characters = 0
        #: Links of all fragments, one after the other, as the id of A times 2**32 plus the id of B.
        self.pairs = np.zeros(0, dtype=np.int64)
        self.texts: list[str] = []
        #: Per fragment: 1 if it isn't given back byte for byte, then tokens of A, of B, and links.
        self.sizes = np.zeros((0, 4), dtype=np.int64)

    def learn(self, fragments: set[str]) -> None:
        """Encode and align the fragments that aren't known yet, nearly all in one go."""
        new = fragments.difference(self.numbers)
        at_ends = [f for f in new if f[-1].isspace()]  # in front of another fragment, its last blanks could change
        for together in (list(new.difference(at_ends)), *([f] for f in at_ends)):
            if together:
                self._learn_joined(together)

    def _learn_joined(self, new: list[str]) -> None:
        texts = ["".join(new[i:i + _JOINED]) for i in range(0, len(new), _JOINED)]
        a = [t for found in self._a.encode_batch_fast(texts, add_special_tokens=False) for t in found.ids]
        b = [t for ids in self._b.encode(["x" + text for text in texts], num_threads=1) for t in ids[self._before:]]
        raw = "".join(new).encode()
        whole = b"".join([self._a_bytes[t] for t in a]) == raw and b"".join([self._b_bytes[t] for t in b]) == raw
        if not whole and len(new) > 1:
            self._learn_joined(new[:len(new) // 2])
            self._learn_joined(new[len(new) // 2:])
            return
        a, b = np.array(a if whole else [], dtype=np.int64), np.array(b if whole else [], dtype=np.int64)
        ends = np.cumsum([len(f.encode()) for f in new])
        a_ends, b_ends = np.cumsum(self._lengths[0][a]), np.cumsum(self._lengths[1][b])
        places, a_last, b_last = np.intersect1d(a_ends, b_ends, assume_unique=True, return_indices=True)
        sizes = np.column_stack((np.full(len(new), not whole), *(
            np.diff(np.searchsorted(of_tokens, ends, side="right"), prepend=0) for of_tokens in (a_ends, b_ends, places))))
        self.texts += self._groups(a, b, a_last, b_last, sizes) if self._with_texts else [""] * len(new)
        self.pairs = np.concatenate((self.pairs, a[a_last] << 32 | b[b_last]))
        self.sizes = np.concatenate((self.sizes, sizes))
        self.numbers.update(zip(new, range(len(self.numbers), len(self.numbers) + len(new))))
        self.characters += sum(map(len, texts))

    def _groups(self, a: np.ndarray, b: np.ndarray, a_last: np.ndarray, b_last: np.ndarray, sizes: np.ndarray) -> list[str]:
        """Each fragment's groups as text: ids of A, a bar, ids of B and a semicolon, group by group."""
        signed, group = [], []
        for side, (ids, last) in enumerate(((a, a_last), (b, b_last))):
            words = self._within[side][ids]
            words[last] = self._last[side][ids[last]]
            signed.append(words)
            group.append(2 * np.searchsorted(last, np.arange(len(ids))) + side)
        words = np.concatenate(signed)[np.argsort(np.concatenate(group), kind="stable")].tolist()
        ends = np.cumsum(sizes[:, 1] + sizes[:, 2]).tolist()
        return ["".join(words[start:end]) for start, end in zip([0, *ends], ends)]


@lru_cache(maxsize=1)
def fragment_table(tokenizers: Tokenizers, with_texts: bool) -> FragmentTable:
    """One table per worker process; ``with_texts`` says whether it lists the groups of fragments."""
    return FragmentTable(tokenizers, with_texts)


def fragments(text: str | None) -> list[str]:
    """The text with a blank in front, cut where a blank or line break follows a visible character; none for an empty text."""
    if not text:
        return []
    text = " " + text
    if _NEEDS_PATTERN.search(text):
        return _CUT.split(text)
    return text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")[1:]


def _slices(batch: pa.RecordBatch, table: FragmentTable) -> Iterator[tuple[int, list[np.ndarray]]]:
    """(first row, fragment numbers of each text) for runs of texts of limited length; all their fragments are learned."""
    texts, start = batch.column("text").to_pylist(), 0
    while start < len(texts):
        end, size = start, 0
        while end < len(texts) and (end == start or size + len(texts[end] or "") <= _CHARACTERS_AT_ONCE):
            size += len(texts[end] or "")
            end += 1
        cut = [fragments(t) for t in texts[start:end]]
        table.learn(set().union(*cut))
        yield start, [np.fromiter(map(table.numbers.__getitem__, f), dtype=np.int64, count=len(f)) for f in cut]
        start = end


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distinct, place = np.unique(keys, return_inverse=True)
    sums = np.zeros(len(distinct), dtype=np.int64)
    np.add.at(sums, place, counts)
    return distinct, sums


def _count_pairs(tokenizers: Tokenizers):
    """This task's distinct pairs with their counts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, seen = fragment_table(tokenizers, False), (np.zeros(0, np.int64), np.zeros(0, np.int64))
        for batch in batches:
            for _, documents in _slices(batch, table):
                whole = [d for d in documents if not table.sizes[d, 0].any()]
                if whole:
                    times = np.bincount(np.concatenate(whole), minlength=len(table.sizes))
                    linked = np.repeat(times, table.sizes[:, 3])
                    new = _summed(table.pairs[linked > 0], linked[linked > 0])
                    seen = _summed(*map(np.concatenate, zip(seen, new)))
                if table.characters > _KEPT_CHARACTERS:
                    table.forget()
        yield pa.RecordBatch.from_arrays([pa.array(seen[0]), pa.array(seen[1])], names=["pair", "links"])
    return run


def _dense(pairs: PerfectHash):
    """This task's counts as one vector, in the order of the perfect hash."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(pairs.keys), dtype=np.int64)
        for batch in batches:
            np.add.at(total, pairs.numbers(batch.column("pair").to_numpy()), batch.column("links").to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()], pa.int64()),
                                          pa.array([total.tobytes()], pa.binary())], names=["part", "counts"])
    return run


def _add_vectors(table: pa.Table) -> pa.Table:
    total = np.sum([np.frombuffer(v.as_py(), dtype=np.int64) for v in table["counts"]], axis=0)
    return pa.table({"part": table["part"][:1], "counts": pa.array([total.tobytes()], pa.binary())})


def count_links(docs: DataFrame, tokenizers: Tokenizers) -> LinkCounts:
    """Align all documents and count every pair of linked ids."""
    partial = stored(docs.select("text").mapInArrow(_count_pairs(tokenizers), "pair long, links long"), "pair-counts")
    distinct = partial.select("pair").distinct().toPandas()["pair"].to_numpy(dtype=np.int64)  # bounded by the vocabularies
    pairs = PerfectHash(distinct)
    vectors = stored(partial.mapInArrow(_dense(pairs), "part long, counts binary"), "count-vectors")
    parts = (vectors.agg(F.max("part")).first()[0] or 0) + 1
    while parts > 1:
        vectors = (vectors.withColumn("part", F.floor(F.col("part") / _TREE_WIDTH)).groupBy("part")
                   .applyInArrow(_add_vectors, "part long, counts binary"))
        parts = -(-parts // _TREE_WIDTH)
    total = vectors.first()
    return LinkCounts.of(pairs, np.frombuffer(total.counts, dtype=np.int64) if total else np.zeros(0, np.int64))


def _align(tokenizers: Tokenizers, shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, counted, known = fragment_table(tokenizers, True), shared.value, np.zeros((0, 6), dtype=np.int64)
        for batch in batches:
            for start, documents in _slices(batch, table):
                known = np.concatenate((known, _measures(table, counted, len(known))))
                rows = np.zeros((len(documents), 6), dtype=np.int64)
                groups = [""] * len(documents)
                for i, d in enumerate(documents):
                    if len(d) and not table.sizes[d, 0].any():
                        rows[i] = known[d].sum(axis=0)
                        groups[i] = "".join([table.texts[n] for n in d.tolist()])[:-1]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(start, len(documents)), *map(pa.array, np.ascontiguousarray(rows.T)),
                     pa.array(groups, pa.string())], names=["doc_id", *MEASURES, "groups"])
                if table.characters > _KEPT_CHARACTERS:
                    table.forget()
                    known = known[:0]
    return run


MEASURES = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


def _measures(table: FragmentTable, counted: LinkCounts, first: int) -> np.ndarray:
    """The measures of all fragments from number ``first`` on."""
    sizes, ends = table.sizes, np.cumsum(table.sizes[first:, 3])
    numbers = counted.pairs.numbers(table.pairs[int(sizes[:first, 3].sum()):])
    if (numbers < 0).any():
        raise ValueError("the documents hold pairs that were not counted")
    found = []
    for values in (counted.best, counted.counts):
        sums = np.concatenate(([0], np.cumsum(values[numbers], dtype=np.int64)))
        found.append(sums[ends] - sums[ends - sizes[first:, 3]])
    return np.column_stack((sizes[first:, 1], sizes[first:, 2], sizes[first:, 3], sizes[first:, 3], *found))


def align_documents(docs: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups) for every row of ``docs``.

    ``groups`` lists the ids of A and B group by group, as in ``a1,a2|b1;a3|b2,b3``. ``n_best`` counts the links
    whose pair is the most frequent one of its id of B; ``count_sum`` adds up the frequencies of all links.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    shared = docs.sparkSession.sparkContext.broadcast(count_links(docs, tokenizers))
    columns = ", ".join(f"{m} long" for m in MEASURES)
    return docs.mapInArrow(_align(tokenizers, shared), f"doc_id long, {columns}, groups string")
