"""Token ids of whole texts, computed one distinct word at a time.

White space always ends a token of the vocabulary used here, so the ids of a text are the
ids of its words in a row. Each distinct word of a batch is encoded once and its ids are
copied to every place where it stands, which is several times faster than encoding the
running text and gives the same ids.
"""

from __future__ import annotations

import functools
import os
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

VOCABULARY_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
_KEPT_WORDS = 250_000


def vocabulary_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, by default in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


class Encoder:
    """Encodes batches of texts with one tokenizer file and remembers the ids of recent words."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer, pre_tokenizers

        self._tokenizer = Tokenizer.from_file(path)
        # How the vocabulary spells lower-case letters beyond ASCII.
        spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self._letters = {ord(c): spell(c)[0][0] for c in map(chr, range(0xDF, 0x100)) if c.isalpha()}
        self._known: dict[str, bytes] = {"": b""}

    def _ids_of(self, words: pa.Array) -> list[bytes]:
        """The ids of each word, as the bytes of 32-bit integers."""
        known = self._known
        if len(known) > _KEPT_WORDS:
            known.clear()
        # A word of plain lower-case letters needs no normalising or splitting.
        # Values come out of Arrow by way of numpy, several times faster than one by one.
        plain = pc.match_substring_regex(words, "^[a-z\u00df-\u00f6\u00f8-\u00ff]+$").to_numpy(zero_copy_only=False).tolist()
        words = words.to_numpy(zero_copy_only=False).tolist()
        merge, letters = self._tokenizer.model.tokenize, self._letters
        other = []
        for w, simple in zip(words, plain, strict=True):
            if w not in known:
                if simple:
                    known[w] = array("I", [t.id for t in merge(w if w.isascii() else w.translate(letters))]).tobytes()
                else:
                    other.append(w)
        for w, e in zip(other, self._tokenizer.encode_batch_fast(other, add_special_tokens=False), strict=True):
            known[w] = array("I", e.ids).tobytes()
        return [known[w] for w in words]

    def encode(self, texts: pa.Array, end: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in a row, and where each text's ids start (one more entry than texts).

        A null text has no ids. With ``end``, every text, null ones too, is closed by that id.
        """
        split = pc.ascii_split_whitespace(pc.fill_null(texts, "").cast(pa.large_string()))
        starts = split.offsets.to_numpy().astype(np.int64)
        coded = split.values.slice(starts[0], starts[-1] - starts[0]).dictionary_encode()
        # The vocabulary ignores case, and a full stop or comma behind a lower-case letter is a token of
        # its own: encode "Word," as "word" and ",". Some other letters become a letter and a mark, which
        # may join what follows, so their words stay whole. Only the names of special tokens keep their case.
        words = coded.dictionary
        words = pc.if_else(pc.match_substring(words, "<|"), words, pc.ascii_lower(words))
        stem = pc.replace_substring_regex(words, r"(\p{Ll})[.,]$", r"\1")
        mark = pc.binary_length(words).to_numpy() - pc.binary_length(stem).to_numpy()
        mark *= np.where(pc.ends_with(words, ".").to_numpy(zero_copy_only=False), 1, 2)
        stem = stem.dictionary_encode()
        marks = [b"", *self._ids_of(pa.array([".", ","]))]
        of_stem = self._ids_of(stem.dictionary)
        ids = [of_stem[i] + marks[j] for i, j in zip(stem.indices.to_numpy().tolist(), mark.tolist(), strict=True)]
        ids.append(b"" if end is None else array("I", [end]).tobytes())

        pool = np.frombuffer(b"".join(ids), dtype=np.uint32)
        sizes = np.array([*map(len, ids)], dtype=np.int64) // 4
        first = np.cumsum(sizes) - sizes
        starts -= starts[0]
        word = coded.indices.to_numpy()
        if end is not None:
            word = np.insert(word, starts[1:], len(ids) - 1)
            starts += np.arange(len(starts))
        size = sizes[word]
        ends = np.concatenate(([0], np.cumsum(size)))
        place = np.arange(ends[-1]) + np.repeat(first[word] - ends[:-1], size)
        return pool[place], ends[starts]


@functools.lru_cache(maxsize=1)
def shared_encoder(path: str) -> Encoder:
    """One encoder per worker process, so that the words of earlier tasks stay known."""
    return Encoder(path)
