"""Token ids of single words against the tokenizer itself."""

from __future__ import annotations

import sys
import unicodedata

import pyarrow as pa

from relata.llm.tokens import shared_encoder, vocabulary_path


def test_every_letter_beside_punctuation():
    letters = [c for c in map(chr, range(sys.maxunicode + 1)) if unicodedata.category(c)[0] in "LM"]
    words = [form.format(c) for c in letters for form in ("{}.", "a{}.", "{},", "b{}c")]
    encoder = shared_encoder(vocabulary_path())
    ids, starts = encoder.encode(pa.array(words))
    wrong = [w for w, a, b, e in zip(words, starts[:-1].tolist(), starts[1:].tolist(), encoder._tokenizer.encode_batch_fast(
        words, add_special_tokens=False), strict=True) if ids[a:b].tolist() != e.ids]
    assert not wrong
