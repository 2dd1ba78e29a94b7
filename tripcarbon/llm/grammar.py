"""Token files compressed by grammars of frequent pairs (Re-Pair).

Documents are tokenised, ordered by id and packed into blocks. In each block,
frequent pairs of neighbouring ids are replaced by new symbols, again and
again, so that a frequent phrase ends up as one symbol. A block is one row of
a Parquet table, the token file:

``part``, ``block``      its place: blocks in this order hold the documents in order of their ids
``n_tokens``             ids in the block
``doc_ids``              the documents' ids (64 bits each)
``doc_symbols``          the end of each document, in symbols (32 bits each)
``first_rule``           symbols from here on are rules, those below are ids
``rules``                each rule's two symbols, which may be earlier rules (32 bits each)
``rule_lengths``         how many ids each rule expands to (32 bits each)
``symbols``              the documents' symbols (32 bits each)

All numbers are little-endian. No pair crosses the end of a document, and the
lengths tell where a position lies, so any document or range of ids is decoded
without expanding what comes before it.
"""

from __future__ import annotations

import functools
import json
import os
import zlib
from collections.abc import Iterator
from itertools import islice
from operator import attrgetter
from struct import pack
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

END_ID = 2
BLOCK_TOKENS = 1 << 20
LEAST_PAIRS = 24
RULES_A_PASS = 2048

FILE_SCHEMA = (
    "part long, block long, n_tokens long, doc_ids binary, doc_symbols binary, first_rule long,"
    " rules binary, rule_lengths binary, symbols binary"
)


# Words that Unicode versions agree on: printable ASCII and Latin letters.
LATIN = regex.compile(r"[\x21-\x7e\u00c0-\u024f]+")
# Byte-level vocabularies write bytes as letters: printable ones as in Latin-1, the others from U+0100 on.
BYTE_LETTERS = {byte: 256 + n for n, byte in enumerate([*range(33), *range(127, 161), 173])}
# A common pattern of pieces: with it, letters alone are one piece, and marks after the last letter are another.
LETTERS_OR_MARKS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
MARKS = bytes(byte for byte in range(33, 127) if not chr(byte).isalnum())


class WordTokens(dict):
    """Packed ids by word, tokenised when first met.

    For tokenizers that never join text across white space: the ids of a text
    are then those of its words, one after the other. If the tokenizer's file
    names one pattern that cuts words into pieces, Latin words that no
    normaliser changes are put together from the ids of these, which are far
    fewer than the words.

    At most ``remember`` words are kept. When they are reached, the half that
    was met first stays, as frequent words are met early.
    """

    def __init__(self, tokenizer: str, remember: int = 400_000):
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._whole, self._remember = Tokenizer.from_str(tokenizer), remember
        self._whole.encode_special_tokens = True
        self._model, self._cut, self._letters_apart = self._whole.model, None, False
        match json.loads(tokenizer).get("pre_tokenizer"):
            case {
                "pretokenizers": [
                    {"type": "Split", "pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True},
                    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
                ]
            }:
                self._cut, self._letters_apart = regex.compile(pattern).findall, pattern == LETTERS_OR_MARKS

    def _piece(self, letters: str) -> bytes:
        ids = [*map(attrgetter("id"), self._model.tokenize(letters))]
        return pack(f"<{len(ids)}I", *ids)

    def _tokenise(self, word: bytes) -> bytes:
        if self._letters_apart:
            if word.isalpha():
                return self._piece(word.decode())
            if (core := word.rstrip(MARKS)) != word and core[-1:].isalpha():
                return self[core] + self[word[len(core) :]]
        text = word.decode()
        if self._cut and LATIN.fullmatch(text) and text == text.lower() and is_normalized("NFC", text):
            pieces = [text] if self._letters_apart and text.isalpha() else self._cut(text)
            if len(pieces) > 1:
                return b"".join([self[piece.encode()] for piece in pieces])
            return self._piece(word.decode("latin-1").translate(BYTE_LETTERS))
        ids = self._whole.encode(text, add_special_tokens=False).ids
        return pack(f"<{len(ids)}I", *ids)

    def __missing__(self, word: bytes) -> bytes:
        packed = self._tokenise(word)
        if len(self) >= self._remember:
            first = dict(islice(self.items(), self._remember // 2))
            self.clear()
            self.update(first)
        if len(word) <= 64:
            self[word] = packed
        return packed

    def encode(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.lower().split()))


@functools.lru_cache(maxsize=2)
def _word_tokens(tokenizer: str) -> WordTokens:
    return WordTokens(tokenizer)


def compress(ids: np.ndarray, ends: np.ndarray) -> dict[str, np.ndarray | int]:
    """Replace frequent pairs until a pass replaces less than 0.5 % of the symbols; ``ends`` are the documents' ends."""
    first = int(ids.max(initial=0)) + 1
    symbols, ends, rules = ids.astype(np.int64), ends.astype(np.int64), np.zeros((0, 2), np.int64)
    while len(symbols) > 1:
        pairs = symbols[:-1] << 32
        pairs |= symbols[1:]
        # Rough counts by hash first, so that only pairs that may be frequent are sorted.
        slot = pairs * 0x2545F4914F6CDD1D
        slot >>= 45
        slot &= 0x7FFFF
        # Pairs across the end of a document share a slot of their own, which counts as empty.
        slot[ends[(ends > 0) & (ends < len(symbols))] - 1] = 1 << 19
        rough = np.bincount(slot, minlength=(1 << 19) + 1)
        rough[-1] = 0
        # Rough counts are never too low: if enough pairs reach ``least``, no pair below it is among the most frequent.
        likely = int(np.sort(rough[rough >= LEAST_PAIRS])[-RULES_A_PASS:].min(initial=len(pairs)) * 0.9)
        for least in (max(LEAST_PAIRS, likely), LEAST_PAIRS):
            maybe = np.flatnonzero((rough >= least)[slot])
            found, which, counts = np.unique(pairs[maybe], return_inverse=True, return_counts=True)
            if least == LEAST_PAIRS or np.count_nonzero(counts >= least) >= RULES_A_PASS:
                break
        taken = np.sort(np.argsort(-counts, kind="stable")[:RULES_A_PASS])
        taken = taken[counts[taken] >= LEAST_PAIRS]
        if not len(taken):
            break
        number = np.full(len(found), -1)
        number[taken] = np.arange(len(taken))
        use = number[which] >= 0
        at, rule, count = maybe[use], number[which][use], counts[which][use]
        # Of overlapping pairs the more frequent is replaced, of equally frequent ones the first.
        beats_next = np.append((np.diff(at) > 1) | (count[:-1] >= count[1:]), True)
        beats_last = np.insert((np.diff(at) > 1) | (count[1:] > count[:-1]), 0, True)
        at, rule = at[beats_next & beats_last], rule[beats_next & beats_last]
        if len(at) * 200 < len(symbols):
            break
        symbols[at] = first + len(rules) + rule
        rules = np.concatenate([rules, np.stack([found[taken] >> 32, found[taken] & 0xFFFFFFFF], axis=1)])
        ends -= np.searchsorted(at, ends)
        stays = np.ones(len(symbols), bool)
        stays[at + 1] = False
        symbols = symbols[stays]
    return {"first_rule": first, "rules": rules, "symbols": symbols, "doc_symbols": ends}


def expand(first_rule: int, rules: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """The ids behind symbols."""
    while len(at := np.flatnonzero(symbols >= first_rule)):
        times = np.ones(len(symbols), np.int64)
        times[at] = 2
        pair = rules[symbols[at] - first_rule]
        where = np.cumsum(times) - times
        symbols = np.repeat(symbols, times)
        symbols[where[at]], symbols[where[at] + 1] = pair[:, 0], pair[:, 1]
    return symbols


def rule_lengths(first_rule: int, rules: np.ndarray) -> np.ndarray:
    """How many ids each rule expands to."""
    lengths = []
    for a, b in rules.tolist():
        lengths.append((lengths[a - first_rule] if a >= first_rule else 1) + (lengths[b - first_rule] if b >= first_rule else 1))
    return np.array(lengths, np.int64)


def write_token_file(
    docs: DataFrame, path: str, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = END_ID
) -> None:
    """Tokenise whole texts, end each with ``end_id``, and write them to ``path`` in order of their ids.

    ``tokenizer`` is the JSON text of a tokenizers file that lower-cases and
    never joins text across white space. A null text is empty. Rows without id
    come first, with the smallest 64-bit number as id; rows that share an id
    stand next to each other.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, block = _word_tokens(tokenizer).encode, 0
        end, ids, texts, held = np.array([end_id], "<u4").tobytes(), [], [], 0

        def row() -> pa.RecordBatch:
            ends = np.cumsum([len(t) // 4 for t in texts])
            made = compress(np.frombuffer(b"".join(texts), "<u4"), ends)
            packed = {k: v.astype("<u4").tobytes() for k, v in made.items() if k != "first_rule"}
            packed["rule_lengths"] = rule_lengths(made["first_rule"], made["rules"]).astype("<u4").tobytes()
            packed |= {"block": block, "n_tokens": int(ends[-1]), "first_rule": made["first_rule"]}
            packed["doc_ids"] = np.array(ids, "<i8").tobytes()
            return pa.RecordBatch.from_pylist([{c: packed[c] for c in columns}])

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ids.append(doc)
                texts.append(encode(text) + end)
                held += len(texts[-1]) // 4
                if held >= BLOCK_TOKENS:
                    yield row()
                    block, ids, texts, held = block + 1, [], [], 0
        if texts:
            yield row()

    schema = FILE_SCHEMA.removeprefix("part long, ")
    columns = [c.split()[0] for c in schema.split(",")]
    doc = F.coalesce(F.col(id_col).cast("long"), F.lit(-(2**63)))
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    ordered = docs.select(doc.alias("doc"), text.alias("text")).repartitionByRange("doc").sortWithinPartitions("doc", "text")
    made = ordered.mapInArrow(blocks, schema).withColumn("part", F.spark_partition_id().cast("long"))
    made.select("part", *columns).write.parquet(path)


def decode_documents(row: dict) -> Iterator[tuple[int, np.ndarray]]:
    """The documents of one block: id and token ids."""
    read = lambda name: np.frombuffer(row[name], "<u4").astype(np.int64)
    first, rules, symbols = row["first_rule"], read("rules"), read("symbols")
    lengths = np.concatenate([np.ones(first, np.int64), read("rule_lengths")])
    at = np.concatenate([[0], np.cumsum(lengths[symbols])])
    # Each rule is expanded once; its ids are then copied to wherever it stands.
    known = np.concatenate([np.arange(first), expand(first, rules.reshape(-1, 2), rules)]).astype("<u4")
    known_at = np.cumsum(lengths) - lengths
    ids = known[np.repeat(known_at[symbols] - at[:-1], lengths[symbols]) + np.arange(at[-1])]
    ends = at[read("doc_symbols")]
    start = 0
    for doc, end in zip(np.frombuffer(row["doc_ids"], "<i8").tolist(), ends.tolist(), strict=True):
        yield doc, ids[start:end]
        start = end


def decode_document(row: dict, place: int) -> np.ndarray:
    """The token ids of one document of a block, expanding its own symbols only."""
    ends = np.frombuffer(row["doc_symbols"], "<u4")
    symbols = np.frombuffer(row["symbols"], "<u4")[ends[place - 1] if place else 0 : ends[place]]
    rules = np.frombuffer(row["rules"], "<u4").astype(np.int64).reshape(-1, 2)
    return expand(row["first_rule"], rules, symbols.astype(np.int64)).astype("<u4")


def read_token_file(token_file: DataFrame) -> DataFrame:
    """Each document of a token file: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``start`` is the number of ids of all documents before it, ``ids_crc32``
    the unsigned checksum of its ids as little-endian 32-bit numbers.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                start, out = row["start"], []
                for doc, ids in decode_documents(row):
                    out.append((doc, start, len(ids), zlib.crc32(ids.tobytes())))
                    start += len(ids)
                names = ("doc_id", "start", "n_tokens", "ids_crc32")
                yield pa.RecordBatch.from_pydict({n: pa.array(v, pa.int64()) for n, v in zip(names, zip(*out, strict=True), strict=True)})

    # Blocks before a block: those of earlier parts, and earlier ones of its own part.
    places = token_file.select("part", "block", "n_tokens")
    parts = places.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before_part = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("part", before_part.alias("before"))
    in_part = Window.partitionBy("part").orderBy("block")
    places = places.withColumn("upto", F.sum("n_tokens").over(in_part)).join(parts, "part")
    places = places.select("part", "block", (F.col("before") + F.col("upto") - F.col("n_tokens")).alias("start"))
    # Blocks are large and their places small: only these travel.
    return token_file.join(F.broadcast(places), ["part", "block"]).mapInArrow(
        documents, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )
