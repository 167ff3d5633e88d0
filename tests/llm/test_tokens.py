"""Encoding by fragments, token files and their codes against the tokenizer itself."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tiffin.llm import bpe
from tiffin.llm.bpe import BoundaryEncoder, encode_documents, read_tokenizer
from tiffin.llm.token_store import pack, read_token_files, token_at, unpack, write_token_files

TEXTS = [None, "", " ", "  \n\n x", "it's  a  test　 \n", "I'M ?'s <|endoftext|> \t end", "日本語 テキスト 🙂 é", "a" * 5000,
         "word " * 20_000, "\r\n\r\n", "x\x1c y\x85 z"]


@pytest.fixture(scope="module")
def tokenizer():
    return read_tokenizer()


@pytest.fixture(scope="module")
def library(tokenizer):
    return Tokenizer.from_str(tokenizer)


def test_fragments_give_the_ids_of_the_whole_text(tokenizer, library):
    coder = BoundaryEncoder(tokenizer)

    @settings(max_examples=400, deadline=None)
    @given(st.text(alphabet=st.one_of(st.sampled_from(" \n\t'.sS?1a  　"), st.characters(codec="utf-8"))))
    def check(text):
        ids = library.encode(text, add_special_tokens=False).ids
        coded = coder.encode(text)
        assert np.frombuffer(coded, "<u4").tolist() == ids
        assert coder.decode(coded) == library.decode(ids, skip_special_tokens=False)
    check()


def test_cuts_between_visible_characters_change_no_id(tokenizer, library):
    coder = BoundaryEncoder(tokenizer)
    parts = st.sampled_from(["'", "'s", "'ll", "'re", '"', ".", ",", "(", "|", "qx", "word", " word", "T", "9", "é", "ªº×",
                             "ʰ", "\u00a0", " ", "\n", "<|endoftext|>"])

    @settings(max_examples=1000, deadline=None)
    @given(st.lists(parts, max_size=14).map("".join))
    def check(text):
        assert np.frombuffer(coder.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    check()


def test_known_fragments_keep_to_their_bound(tokenizer, library, monkeypatch):
    monkeypatch.setattr(bpe, "KEPT_BYTES", 100_000)
    coder = BoundaryEncoder(tokenizer)
    texts = [chr(0x4E00 + i) * 3000 + f" w{i}" for i in range(60)]  # long texts without any place to cut
    for text in texts:
        assert np.frombuffer(coder.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
        kept = [*coder.known.items(), *coder.earlier.items()]
        assert sum(len(k) + len(v) for k, v in kept) <= 100_000 + 2 * 25_000  # at most one text beyond each half


def test_documents_round_trip(spark, tokenizer, library):
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")
    for row in encode_documents(table, tokenizer, with_text=True).collect():
        ids = library.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        assert (row.n_tokens, np.frombuffer(row.ids, "<u4").tolist(), row.decoded) == (len(ids), ids, TEXTS[row.doc_id] or "")


def test_token_files_give_back_every_document(spark, tokenizer, library, scratch_dir):
    rows = [(9 * i % 11, t) for i, t in enumerate(TEXTS)]
    write_token_files(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), scratch_dir + "/ids", tokenizer)
    found, start = {r.doc_id: r for r in read_token_files(spark, scratch_dir + "/ids").collect()}, 0
    for doc_id, text in sorted(rows):
        ids = library.encode(text or "", add_special_tokens=False).ids + [0]
        row = found[doc_id]
        assert (row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)


def test_any_token_is_read_without_the_others():
    ids = np.random.default_rng(2).choice([0, 5, 255, 256, 50_256, 70_000, 2**31], 3000).astype("<u4")
    levels = pack(ids)
    assert (unpack(levels) == ids).all()
    assert [token_at(levels, i) for i in range(len(ids))] == ids.tolist()
    assert pack(ids[:0]) == [] and len(unpack([])) == 0
