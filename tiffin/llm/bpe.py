"""Byte-pair encoding and decoding of whole texts, split first where no token can reach across.

A pair of neighbouring bytes that occurs inside no vocabulary token can never be merged,
so the text can be cut there. Cuts are used only where the tokenizer's own splitting into
words gives the same pieces with and without the cut: in front of white space, and between
two visible ASCII characters unless the second is an apostrophe that could begin a word
ending such as 's. So the fragments' ids, joined, are exactly those of the whole text.
Fragments repeat a lot; each worker keeps those it has met, up to a fixed size in bytes.

Defined cases: a null text is encoded as the empty text, which has no ids. Strings of
special tokens in a text get the special token's id, as in the tokenizer itself.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Collection, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import CharDelimiterSplit

TOKENIZER_FILE = "byte_bpe_50k.json"
#: Memory for known fragments in each worker process, which keeps them for later tasks, and what each takes beyond its bytes.
KEPT_BYTES = 64_000_000
_ENTRY_BYTES = 200
#: Bytes of text that are encoded at once; a longer text is encoded alone.
_BYTES_AT_ONCE = 1_000_000
#: Stands between texts and between fragments; neither byte occurs in UTF-8. No id is as large as the mark behind each text.
_TEXT_END, _CUT, _END_MARK = 254, 255, 0xFFFFFFFF
#: Fragments that are one word to the tokenizer: Latin letters, with or without a blank before them.
_ONE_WORD = re.compile("[ ]?[A-Za-zÀ-ÖØ-öø-ɏ]+")
#: Words that are encoded at once, and the byte between them, which no word holds.
_JOINED, _WORD_END = 1000, b"\0"


def read_tokenizer(folder: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """The JSON text of a tokenizer file; the folder is that in TOKENIZER_DIR by default."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def byte_of_letter() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others, in order, from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}


class BoundaryEncoder:
    """Encodes and decodes with a byte-level BPE tokenizer given as JSON text.

    The tokenizer has no normalizer, splits texts into runs of letters, digits, other
    characters and white space, and adds no blank in front of a text.
    """

    def __init__(self, tokenizer_json: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        letters = byte_of_letter()
        self._letters = {b: c for c, b in letters.items()} | {_WORD_END[0]: " "}
        self._word_tokenizer = Tokenizer.from_str(tokenizer_json)
        self._word_tokenizer.pre_tokenizer = CharDelimiterSplit(" ")
        special = {t["id"]: t["content"].encode() for t in json.loads(tokenizer_json).get("added_tokens", [])}
        self.token_bytes = [b""] * (max(self._tokenizer.get_vocab(True).values()) + 1)
        for token, i in self._tokenizer.get_vocab(True).items():
            self.token_bytes[i] = special[i] if i in special else bytes(letters[c] for c in token)
        self._lengths = np.array([len(t) for t in self.token_bytes])
        self._cut = self._certain_cuts().ravel()
        self.known: dict[bytes, bytes] = {}
        self.earlier: dict[bytes, bytes] = {}
        self._start_afresh()

    def _start_afresh(self) -> None:
        """Forget the fragments that weren't met since the last call, and mark the others as not yet met again."""
        self.earlier, self.known = self.known, {bytes([_TEXT_END]): _END_MARK.to_bytes(4, "little")}
        self.kept_bytes = 0

    def _certain_cuts(self) -> np.ndarray:
        """cut[a, b]: a, b never stand together inside a token, and words are split alike with a cut between them."""
        cut = np.zeros((256, 256), dtype=bool)
        cut[:, [9, 10, 11, 12, 13, 32]] = True
        cut[33:127, 33:127] = True
        cut[[b for b in range(128) if not chr(b).isalnum()], ord("'")] = False
        for token in self.token_bytes:
            cut[list(token[:-1]), list(token[1:])] = False
        cut[_TEXT_END] = cut[:, _TEXT_END] = True
        return cut

    def fragments(self, text: bytes) -> list[bytes]:
        """The text in pieces, cut wherever that is certain to change no id."""
        data = np.frombuffer(text, dtype=np.uint8)
        pairs = data[:-1].astype(np.uint16) * 256 + data[1:]
        cuts = np.flatnonzero(self._cut[pairs]) + 1
        return np.insert(data, cuts, _CUT).tobytes().split(bytes([_CUT])) if text else []

    def encode_all(self, texts: list[str | None]) -> Iterator[bytes]:
        """The token ids of each text as little-endian unsigned 32-bit integers."""
        start, size, raw = 0, 0, [(t or "").encode() for t in texts]
        for end, text in enumerate(raw + [b""]):
            if end == len(raw) or (size and size + len(text) > _BYTES_AT_ONCE):
                yield from self._encode_together(raw[start:end])
                start, size = end, 0
            size += len(text)

    def encode(self, text: str | None) -> bytes:
        """The token ids of one text."""
        return next(self.encode_all([text]))

    def _encode_together(self, texts: list[bytes]) -> Iterator[bytes]:
        if self.kept_bytes > KEPT_BYTES // 2:
            self._start_afresh()
        pieces = self.fragments(b"".join([text + bytes([_TEXT_END]) for text in texts]))
        new = set(pieces).difference(self.known)
        again = new.intersection(self.earlier)
        self._keep(again, [self.earlier[p] for p in again])
        self._learn(new.difference(again))
        ids = b"".join(map(self.known.__getitem__, pieces))
        start = 0
        for end in (4 * np.flatnonzero(np.frombuffer(ids, dtype="<u4") == _END_MARK)).tolist():
            yield ids[start:end]
            start = end + 4

    def _learn(self, pieces: set[bytes]) -> None:
        """Encode fragments that aren't known yet. Single words skip the tokenizer's splitting and are encoded together."""
        words = [p for p in pieces if _ONE_WORD.fullmatch(p.decode())]
        for start in range(0, len(words), _JOINED):
            some = words[start:start + _JOINED]
            letters = _WORD_END.join(some).decode("latin-1").translate(self._letters)
            ids = np.array(self._word_tokenizer.encode_batch_fast([letters], add_special_tokens=False)[0].ids, dtype="<u4")
            ends = np.searchsorted(np.cumsum(self._lengths[ids]), np.cumsum([len(p) for p in some])) + 1
            raw, ends = ids.tobytes(), (4 * ends).tolist()
            self._keep(some, [raw[a:b] for a, b in zip([0, *ends], ends)])
        others = list(pieces.difference(words))
        found = self._tokenizer.encode_batch_fast([p.decode() for p in others], add_special_tokens=False)
        self._keep(others, [np.array(f.ids, dtype="<u4").tobytes() for f in found])

    def _keep(self, pieces: Collection[bytes], ids: list[bytes]) -> None:
        self.known.update(zip(pieces, ids))
        self.kept_bytes += sum(map(len, pieces)) + sum(map(len, ids)) + _ENTRY_BYTES * len(ids)

    def decode(self, ids: bytes) -> str:
        """The text of token ids; bytes that are no valid UTF-8 become replacement characters."""
        return b"".join(map(self.token_bytes.__getitem__, np.frombuffer(ids, dtype="<u4").tolist())).decode(
            "utf-8", "replace")


@lru_cache(maxsize=2)
def encoder(tokenizer_json: str) -> BoundaryEncoder:
    """One encoder per worker process and tokenizer."""
    return BoundaryEncoder(tokenizer_json)


def _coded(tokenizer_json: str, with_text: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(tokenizer_json)
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                ids = list(coder.encode_all(part.column("text").to_pylist()))
                columns = {"doc_id": part.column("doc_id"), "n_tokens": pa.array([len(i) // 4 for i in ids], pa.int64()),
                           "ids": pa.array(ids, pa.binary())}
                if with_text:
                    columns["decoded"] = pa.array([coder.decode(i) for i in ids], pa.string())
                yield pa.RecordBatch.from_pydict(columns)
    return run


def encode_documents(docs: DataFrame, tokenizer_json: str, with_text: bool = False) -> DataFrame:
    """(doc_id, n_tokens, ids) per row, the ids as little-endian unsigned 32-bit integers; ``with_text`` adds the text ``decoded`` from them."""
    schema = "doc_id long, n_tokens long, ids binary" + (", decoded string" if with_text else "")
    return (docs.selectExpr("CAST(doc_id AS long) AS doc_id", "text")
            .mapInArrow(_coded(tokenizer_json, with_text), schema))
