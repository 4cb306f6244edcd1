"""Find passwords, keys and tokens in texts.

One keyword automaton runs over every text; only where it stops are regular expressions tried,
anchored at that place. Tokens that carry a checksum are then reported if it is right.
"""

from __future__ import annotations

import functools
import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.session import ship_package
from relata.sources.tables import read_table

_DIGITS = b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def _checksum_holds(token: bytes) -> bool:
    """Whether the last six letters are the CRC-32, in base 62, of the random part between prefix and them."""
    value = 0
    for letter in token[-6:]:
        value = value * 62 + _DIGITS.index(letter)
    return value == zlib.crc32(token[token.index(b"_") + 1:-6])


class Kind:
    """A kind of secret: ``pattern`` is tried where a keyword starts, ``valid`` judges the match."""

    def __init__(self, name: str, keywords: list[str], pattern: bytes, valid: Callable[[re.Match], bool]):
        self.name, self.keywords, self.pattern, self.valid = name, keywords, re.compile(pattern), valid


#: In the order in which findings at one place are listed. A match that isn't valid still takes up its text.
KINDS = [
    Kind("assign", ["password", "passwd", "secret", "token", "api_key", "apikey"],
         rb"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         lambda m: len(m[2]) >= 6),
    Kind("access", ["AKIA"], rb"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    Kind("hex", ["0" * 24], rb"[0-9a-f]+", lambda m: len(m[0]) >= 24),
    Kind("github", ["ghp_", "gho_", "ghu_", "ghs_", "ghr_"], rb"gh[pousr]_[A-Za-z0-9]{36}(?![A-Za-z0-9])",
         lambda m: _checksum_holds(m[0])),
    Kind("npm", ["npm_"], rb"npm_[A-Za-z0-9]{36}(?![A-Za-z0-9])", lambda m: _checksum_holds(m[0])),
]

#: The automaton reads a simplified text: no case, and 0 for every letter that a hexadecimal number can hold.
_SIMPLE = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_SIMPLE = _SIMPLE.translate(bytes.maketrans(b"123456789abcdef", b"0" * 15))


@functools.cache
def _automaton():
    import ahocorasick

    found: dict[str, list[int]] = {}
    for number, kind in enumerate(KINDS):
        for keyword in kind.keywords:
            found.setdefault(keyword.encode().translate(_SIMPLE).decode(), []).append(number)
    automaton = ahocorasick.Automaton()
    for keyword, kinds in found.items():
        automaton.add_word(keyword, (len(keyword), kinds))
    automaton.make_automaton()
    return automaton


def find_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind (its place in KINDS) and end of every secret, in order; ends are exclusive."""
    raw = text.encode()
    spans, free = [], [0] * len(KINDS)
    for last, (length, kinds) in _automaton().iter(raw.translate(_SIMPLE).decode("latin-1")):
        start = last - length + 1
        for k in kinds:
            # Matches of one kind don't overlap, so the next one starts behind the last.
            if start >= free[k] and (match := KINDS[k].pattern.match(raw, start)):
                free[k] = match.end()
                if KINDS[k].valid(match):
                    spans.append((match.start(), k, match.end()))
    spans.sort()
    if spans and len(raw) > len(text):
        # Every byte but those that continue a character begins one.
        before = np.concatenate(([0], np.cumsum(np.frombuffer(raw, np.int8) >= -64)))
        spans = [(int(before[a]), k, int(before[b])) for a, k, b in spans]
    return spans


_BASE = range(3)
_SCHEMA = "doc_id long, n_assign long, n_access long, n_hex long, base_spans string, spans string"


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    listed = lambda spans: ",".join(f"{KINDS[k].name}:{a}:{b}" for a, k, b in spans)
    for batch in batches:
        found = [find_spans(t) for t in pc.fill_null(batch["text"], "").to_pylist()]
        base = [[s for s in spans if s[1] in _BASE] for spans in found]
        counts = {f"n_{KINDS[k].name}": pa.array([sum(s[1] == k for s in spans) for spans in base], pa.int64()) for k in _BASE}
        yield pa.RecordBatch.from_pydict(
            {"doc_id": batch["doc_id"], **counts, "base_spans": pa.array(map(listed, base), pa.string()),
             "spans": pa.array(map(listed, found), pa.string())})


def find_secrets(docs: DataFrame) -> DataFrame:
    """Per document: how many secrets of each basic kind it holds, and where all secrets are.

    ``spans`` lists kind:start:end in code points; ``base_sha256`` covers the basic kinds. Null and
    empty texts hold none. Repeated rows are each returned.
    """
    ship_package(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(_find, _SCHEMA).select(
        "doc_id", "n_assign", "n_access", "n_hex", F.sha2("base_spans", 256).alias("base_sha256"), "spans")


def redact_text(text: str | None) -> str | None:
    """``text`` with each secret replaced by its kind in brackets; overlapping ones by the kind of the first."""
    if not text:
        return text
    pieces, done = [], 0
    for start, kind, end in find_spans(text):
        if start >= done:
            pieces += text[done:start], f"[{KINDS[kind].name}]"
        done = max(done, end)
    return "".join(pieces) + text[done:]


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs``, all columns, with the secrets in the texts redacted as ``redact_text`` does."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("string")
    def redact(texts):
        return texts.map(redact_text)

    return docs.withColumn("text", redact("text"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in all documents."""
    return find_secrets(read_table(spark, data_dir, "documents"))
