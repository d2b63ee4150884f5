"""Edit-aware counts and packed ids against the tokenizers library itself."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from starload.llm import edited_counts, id_matrices, online_packing
from starload.llm.token_ids import encoder

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = ["", None, "one", "  two  words ", "naïve café 你好世界 " * 30, "a\n\n b\t c 'll don't 123 45!! " * 20, "word " * 3000]


@pytest.fixture(scope="module")
def plain():
    tokenizer = Tokenizer.from_file(TOKENIZER)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_random_edits(plain, monkeypatch):
    monkeypatch.setattr(edited_counts, "MOST_PIECES", 20)
    rng, bpe = random.Random(4), encoder(TOKENIZER)
    for text in (t or "" for t in TEXTS):
        (chars, tokens), = bpe.pieces([text], edited_counts._CUT)
        tree = edited_counts.TokenTree(text, chars, tokens)
        for _ in range(60):
            start, length = rng.randint(0, len(text) + 3), rng.choice([0, 0, 1, 2, 9, 60])
            new = rng.choice(["", " ", "x", " new", "  ", "\n", " many new words here", "'s", "é"])
            tree, _ = edited_counts.edit(tree, start, length, new, bpe)
            start = min(start, len(text))
            text = text[:start] + new + text[start + length :]
            assert tree.rebuilt().text == text and tree.chars[1] == len(text)
        assert tree.tokens[1] == len(plain(text))


def test_many_edits_at_one_place_stay_small():
    bpe, text = encoder(TOKENIZER), "some words before and some words after " * 50
    (chars, tokens), = bpe.pieces([text], edited_counts._CUT)
    tree = edited_counts.TokenTree(text, chars, tokens)
    encoded = []
    for _ in range(3000):
        tree, n = edited_counts.edit(tree, 500, 0, " x", bpe)
        encoded.append(n)
    assert max(encoded) < 60


def test_packed_ids_are_the_tokenizers(spark, plain):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    want = {k: [*plain(t), 1] for k, t in enumerate(TEXTS)}
    packed, rows = {}, {}
    for r in online_packing.pack(docs, TOKENIZER).collect():
        packed.setdefault(r.doc_id, {})[r.start] = np.frombuffer(r.ids, "<u4").tolist()
    for r in id_matrices.id_matrices(docs, TOKENIZER).collect():
        ids = np.frombuffer(r.ids, "<u4").tolist()
        for a, b, doc, start in zip(r.cu_seqlens, r.cu_seqlens[1:], r.doc_ids, r.doc_starts):
            if start is not None:
                rows.setdefault(doc, {})[start] = ids[a:b]
    for found in (packed, rows):
        assert {k: [i for s in sorted(v) for i in v[s]] for k, v in found.items()} == want
