from __future__ import annotations

import hashlib
import os
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from nogood.llm import bpe
from sample import documents, rows

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
LIBRARY = Tokenizer.from_file(MODEL)


def ids_of(text):
    return LIBRARY.encode(text, add_special_tokens=False).ids


def test_ids_equal_the_library_on_mixed_characters():
    rnd, encoder = random.Random(2), bpe.load_encoder(MODEL)
    for _ in range(1500):
        text = "".join(rnd.choice("aábc'sStTΣς <|>\n\t0123́ \x1c!?.#nrelvdméİ한") for _ in range(30))
        assert encoder.encode(text) == ids_of(text), text
    for text in ("it's we'll 'd'd", "<|endoftext|>x<|startoftext|>", "a" * 3000, "</w> th</w>", ""):
        assert encoder.encode(text) == ids_of(text), text


@settings(max_examples=300, deadline=None)
@given(st.text(max_size=40))
def test_ids_equal_the_library_on_any_text(text):
    assert bpe.load_encoder(MODEL).encode(text) == ids_of(text)


def test_every_document_round_trips(spark):
    texts = {r[0]: r[1] or "" for r in rows()}
    whole = {(r.doc_id, r.n_tokens): r for r in bpe.encode_texts(documents(spark), MODEL).collect()}
    digests = bpe.encode_digests(documents(spark), MODEL).collect()
    assert len(digests) == len(rows())
    for r in digests:
        ids = ids_of(texts[r.doc_id])
        decoded = LIBRARY.decode(ids, skip_special_tokens=False)
        full = whole[r.doc_id, len(ids)]
        assert full.ids == " ".join(map(str, ids)) and full.decoded == decoded
        assert r.ids_sha256 == hashlib.sha256(full.ids.encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()
    assert bpe.encode_texts(documents(spark).where("doc_id < 0"), MODEL).count() == 0
