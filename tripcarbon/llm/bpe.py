"""Byte-level byte-pair encoding by dynamic programming over prefixes.

Byte-pair encoding merges the pair of the lowest rank again and again. Its
result can be found from left to right instead: every prefix of a piece has
exactly one token that its encoding may end with, and that token is found by
asking which candidate fits the last token of the shorter prefix before it.
Storing one token per prefix makes appending exact, since earlier prefixes
never change, and after an edit only the prefixes behind it are redone.
"""

from __future__ import annotations

import base64
import functools
import struct

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcarbon.llm.scratch import few_rows_at_once

# The split pattern that the vocabulary was made with; \s is spelled out as Unicode white space.
PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
NEVER = 1 << 40


class BytePairs:
    """A vocabulary of byte strings with ranks, read for prefix encoding."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.token_bytes = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self._halves = {rank: self._last_merge(token, rank) for token, rank in ranks.items() if len(token) > 1}
        self._right = {rank: self._edge(rank, 1) for rank in self.token_bytes}
        self._left = {rank: self._edge(rank, 0) for rank in self.token_bytes}
        # Tokens that merging their own bytes arrives at; others are used only for a whole piece.
        self.mergeable = {t: r for t, r in ranks.items() if self._halves.get(r, True) is not None}
        self.known_fits: dict[int, bool] = {}

    @classmethod
    def parse(cls, lines: bytes) -> BytePairs:
        """Read lines of a base64 token and its rank."""
        return cls({base64.b64decode(token): int(rank) for token, rank in (x.split() for x in lines.splitlines() if x)})

    def _last_merge(self, token: bytes, below: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes this one, or None if merging never gets there."""
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            rank, at = min((self.ranks.get(parts[i] + parts[i + 1], NEVER), i) for i in range(len(parts) - 1))
            if rank >= below:
                return None
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return self.ranks[parts[0]], self.ranks[parts[1]]

    def _edge(self, token: int, side: int) -> list[tuple[bytes, int, int]]:
        """The parts that stood at this side of a token while it was merged: bytes, from when, until when."""
        edge, until = [], NEVER
        while True:
            text = self.token_bytes[token]
            edge.append((text, token if len(text) > 1 else -1, until))
            if not (halves := self._halves.get(token)):
                return edge
            until, token = token, halves[side]

    def fits(self, before: int, token: int) -> bool:
        """Whether two neighbours stay apart: no merge across their border comes before those inside them."""
        answer = not any(self._merges(a, b) for a in self._right[before] for b in self._left[token])
        if len(self.known_fits) > 300_000:
            self.known_fits.clear()
        self.known_fits[before << 32 | token] = answer
        return answer

    def _merges(self, a: tuple[bytes, int, int], b: tuple[bytes, int, int]) -> bool:
        """Whether two parts at a border are merged with each other before other merges take them."""
        rank = self.ranks.get(a[0] + b[0])
        if rank is None:
            return False
        at = max(rank, a[1], b[1])
        # Of equal ranks the left pair is merged first: that inside the left token, but that across the border
        # before the one inside the right token.
        return at < a[2] and at <= b[2]


class Prefixes:
    """The encoding of a growing byte string: each prefix's last token."""

    def __init__(self, pairs: BytePairs, data: bytes = b""):
        self.pairs, self.data, self._last = pairs, b"", [-1]
        self.append(data)

    def append(self, more: bytes) -> None:
        pairs, start = self.pairs, len(self.data)
        self.data = data = self.data + more
        last, token_of, known, longest = self._last, pairs.mergeable.get, pairs.known_fits.get, pairs.longest
        for end in range(start + 1, len(data) + 1):
            for begin in range(max(0, end - longest), end):
                token = token_of(data[begin:end])
                if token is not None:
                    if begin == 0:
                        break
                    before = last[begin]
                    fits = known(before << 32 | token)
                    if fits or (fits is None and pairs.fits(before, token)):
                        break
            else:
                raise ValueError(f"byte {data[end - 1]} has no token")
            last.append(token)

    def edit(self, start: int, end: int, new: bytes) -> None:
        """Replace data[start:end]; prefixes up to ``start`` stay as they are."""
        rest = self.data[end:]
        self.data = self.data[:start]
        del self._last[start + 1 :]
        self.append(new + rest)

    def tokens(self) -> list[int]:
        out, end = [], len(self.data)
        while end:
            out.append(self._last[end])
            end -= len(self.pairs.token_bytes[out[-1]])
        return out[::-1]


class Encoder(dict):
    """Packed token ids (little-endian, 32 bits) by piece of text, worked out when first met."""

    def __init__(self, pairs: BytePairs, pattern: str = PATTERN, remember: int = 300_000):
        super().__init__()
        self.pairs, self.remember = pairs, remember
        self._split = regex.compile(pattern).findall

    def __missing__(self, piece: str) -> bytes:
        data = piece.encode()
        known = self.pairs.ranks.get(data)
        tokens = [known] if known is not None else Prefixes(self.pairs, data).tokens()
        packed = struct.pack(f"<{len(tokens)}I", *tokens)
        if len(piece) <= 64:
            if len(self) >= self.remember:
                self.clear()
            self[piece] = packed
        return packed

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, self._split(text)))

    def decode(self, packed: bytes) -> bytes:
        return b"".join(map(self.pairs.token_bytes.__getitem__, memoryview(packed).cast("I")))


@functools.lru_cache(maxsize=2)
def _encoder(vocabulary: bytes, pattern: str) -> Encoder:
    return Encoder(BytePairs.parse(vocabulary), pattern)


def encode_texts(docs: DataFrame, vocabulary: bytes, text_col: str = "text", pattern: str = PATTERN) -> DataFrame:
    """Add ``token_ids`` (packed little-endian, 32 bits each), ``n_tokens`` and ``decoded`` (their bytes) to ``docs``.

    ``vocabulary`` is the content of a file of base64 tokens and ranks. A null
    text counts as empty. Columns of ``docs`` with these names are replaced.
    """

    def both(texts: pa.Array) -> pa.Array:
        encoder = _encoder(vocabulary, pattern)
        ids = [encoder.encode(t or "") for t in texts.to_pylist()]
        counts = pa.array([len(i) // 4 for i in ids], pa.int64())
        columns = [pa.array(ids, pa.binary()), counts, pa.array(map(encoder.decode, ids), pa.binary())]
        return pa.StructArray.from_arrays(columns, ["token_ids", "n_tokens", "decoded"])

    few_rows_at_once(docs.sparkSession)
    code = F.arrow_udf(both, "struct<token_ids binary, n_tokens long, decoded binary>")
    added = ("token_ids", "n_tokens", "decoded")
    old = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c.lower() not in added], F.lit(0).alias("_"))
    coded = docs.select(old.alias("kept"), code(text_col).alias("code"))
    return coded.select("kept.*", "code.*").drop("_")
