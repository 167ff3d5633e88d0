"""Aligned tokens of two tokenizers against a plain alignment of whole texts."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tiffin.llm import jobs
from tiffin.llm.bpe import byte_of_letter
from tiffin.llm.token_alignment import align_documents, read_tokenizers

TEXTS = [None, "", " ", "Hello, world!  Two  blanks \n and\n\nlines\t.", "日本語 テキスト 🙂 naïve é", "under▁score", "a\0b", "\x1c\u3000x \u00a0y",
         "<|endoftext|> and <s> are plain </s> text", "internationalisation " * 2000, "x" * 3000, "Hello, world!", "Hello, world!"]


def _plain(texts):
    """Per text: (tokens of A, tokens of B, groups) with the counts taken over all texts."""
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    a.no_truncation()
    b = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    letters = byte_of_letter()
    results, links = [], Counter()
    for text in texts:
        whole, groups = (" " + (text or "")).encode(), []
        ids_a = a.encode(" " + text, add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        bytes_a = [bytes(letters[c] for c in a.id_to_token(i)) for i in ids_a]
        bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
                   for i in ids_b]
        if b"".join(bytes_a) != whole or b"".join(bytes_b) != whole:
            results.append(([], [], []))
            continue
        ends = [[sum(map(len, parts[:i + 1])) for i in range(len(parts))] if len(parts) < 500 else _ends(parts)
                for parts in (bytes_a, bytes_b)]
        shared = sorted(set(ends[0]) & set(ends[1]))
        place = [0, 0]
        for end in shared:
            group = []
            for side, ids in enumerate((ids_a, ids_b)):
                until = ends[side].index(end, place[side]) + 1
                group.append(ids[place[side]:until])
                place[side] = until
            groups.append(group)
            links[group[0][-1], group[1][-1]] += 1
        results.append((ids_a, ids_b, groups))
    return results, links


def _ends(parts):
    total, ends = 0, []
    for part in parts:
        total += len(part)
        ends.append(total)
    return ends


def _expected(texts):
    results, links = _plain(texts)
    most = Counter()
    for (_, b), count in links.items():
        most[b] = max(most[b], count)
    for ids_a, ids_b, groups in results:
        counts = [(links[g[0][-1], g[1][-1]], most[g[1][-1]]) for g in groups]
        yield (len(ids_a), len(ids_b), len(groups), len(groups), sum(c == m for c, m in counts), sum(c for c, _ in counts),
               ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups))


def test_alignment_equals_whole_texts(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(5)
    got = {r.doc_id: tuple(r)[1:] for r in align_documents(docs, read_tokenizers()).collect()}
    for i, expected in enumerate(_expected(TEXTS)):
        assert got[i] == expected, repr(TEXTS[i])[:80]


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert align_documents(docs, read_tokenizers()).isEmpty()


def test_digests_of_groups(spark, sf0001):
    texts = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").orderBy("doc_id").collect()
    got = {r.doc_id: r for r in jobs.aligned_tokens(spark, sf0001).collect()}
    for doc, (*figures, groups) in zip(texts, _expected([d.text for d in texts])):
        found = got[doc.doc_id]
        assert [found.n_a, found.n_b, found.n_groups, found.n_links, found.n_best, found.count_sum] == figures
        assert found.groups_sha256 == (hashlib.sha256(groups.encode()).hexdigest() if groups else "")
