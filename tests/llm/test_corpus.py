"""Corpus operators against brute force and round trips, on small made-up tables with odd rows."""

from __future__ import annotations

import math
import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tripcarbon.llm.bpe import PATTERN, BytePairs, Encoder, Prefixes, encode_texts
from tripcarbon.llm.debruijn import drop_repeated_passages
from tripcarbon.llm.grammar import WordTokens, compress, decode_document, expand, read_token_file, write_token_file
from tripcarbon.llm.licences import recognise_licences
from tripcarbon.llm.mixing import mix_sources, repeat_documents
from tripcarbon.llm.ring import shard_rows
from tripcarbon.llm.rules import judge_quality, rejects_too_many, text_counts
from tripcarbon.llm.scratch import Scratch
from tripcarbon.llm.setjoin import near_copy_groups
from tripcarbon.llm.suffixes import drop_repeated_bytes
from tripcarbon.llm.topk import top_matches


def vocabulary(name: str) -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


def same(a, b):
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)


def test_shards_are_even_and_slots_gapless(documents, odd_rows):
    placed = shard_rows(documents(odd_rows).drop("shard"), "doc_id", 4).collect()
    slots = defaultdict(list)
    for r in placed:
        slots[r.shard].append(r.slot)
    assert sorted(map(len, slots.values())) == [3, 4, 4, 4]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert shard_rows(documents([]), "doc_id", 4).count() == 0


def test_few_rows_move_when_a_shard_is_added(spark):
    ids = spark.range(4000).withColumnRenamed("id", "doc_id")
    before = {r.doc_id: r.shard for r in shard_rows(ids, "doc_id", 8).collect()}
    after = {r.doc_id: r.shard for r in shard_rows(ids, "doc_id", 9).collect()}
    assert sum(before[i] != after[i] for i in before) < 4000 * 0.3


def test_token_file_round_trip(spark, documents, odd_rows):
    from tokenizers import Tokenizer

    text = vocabulary("word_bpe_49k.json").decode()
    tokenizer = Tokenizer.from_str(text)
    rows = [r for r in odd_rows if r[0] is not None]
    path = Scratch(spark, "test").path("tokens")
    write_token_file(documents(rows), path, text)
    expected, start = [], 0
    for doc, content, _ in sorted(rows, key=lambda r: r[0]):
        ids = np.array([*tokenizer.encode(content or "", add_special_tokens=False).ids, 2], "<u4")
        expected.append((doc, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    stored = spark.read.parquet(path)
    same(read_token_file(stored).collect(), expected)
    block = max(stored.collect(), key=lambda r: len(r.doc_ids)).asDict()
    first = int(np.frombuffer(block["doc_ids"], "<i8")[1])
    crc = zlib.crc32(decode_document(block, 1).tobytes())
    assert crc in {e[3] for e in expected if e[0] == first}


def test_every_letter_before_a_mark_gives_the_tokenizers_ids():
    from tokenizers import Tokenizer

    text = vocabulary("word_bpe_49k.json").decode()
    tokenizer, words = Tokenizer.from_str(text), WordTokens(text)
    letters = [chr(c) for c in range(0x30000) if chr(c).isalpha()]
    for at in range(0, len(letters), 5000):
        line = " ".join(f"a{c}{mark}" for c in letters[at : at + 5000] for mark in ".,")
        assert np.frombuffer(words.encode(line.encode()), "<u4").tolist() == tokenizer.encode(line, add_special_tokens=False).ids


def test_words_met_first_stay_remembered_and_all_give_the_tokenizers_ids():
    from tokenizers import Tokenizer

    text = vocabulary("word_bpe_49k.json").decode()
    tokenizer, words = Tokenizer.from_str(text), WordTokens(text, remember=40)
    # Made-up words with marks and letters in all places.
    parts = ["tree", "don't", "x's", "été", "équeê", "straße", "İz", "7b", "ﬁn", "Σας"]
    line = " ".join(f"{before}{part}{after}" for part in parts for before in ("", "(", "'") for after in ("", ".", "'", "'s.", "$$$", "é!", "…,"))
    assert np.frombuffer(words.encode(line.encode()), "<u4").tolist() == tokenizer.encode(line, add_special_tokens=False).ids
    assert b"tree" in words
    assert len(words) <= 40


def test_frequent_pairs_become_rules_and_expand_back():
    ids = np.array([5, 6, 7, 5, 6, 7, 5, 6, 8] * 200 + [3] * 501, np.int64)
    made = compress(ids, np.array([900, len(ids)]))
    assert len(made["symbols"]) < len(ids) / 3
    assert (expand(made["first_rule"], made["rules"], made["symbols"]) == ids).all()
    assert (expand(made["first_rule"], made["rules"], made["symbols"][: made["doc_symbols"][0]]) == ids[:900]).all()


def shingle_set(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_copies_match_all_pairs(documents, odd_rows):
    words = [f"v{i}" for i in range(400)]
    # Made up: many copies of one text, each with a few words of its own, around the threshold, and small sets.
    edits = [(100 + k, " ".join(f"e{k}_{i}" if i % (23 + k) == k else w for i, w in enumerate(words)), "a") for k in range(40)]
    small = [(200 + k, " ".join(words[: 5 + k]), "a") for k in range(40)]
    rows = [r for r in odd_rows if r[0] is not None] + edits + small
    sets = [shingle_set(r[1]) for r in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 75 * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min(r[0] for r, h in zip(rows, group, strict=True) if h == g) for g in set(group)}
    found = near_copy_groups(documents(rows)).select("doc_id", "n_shingles", "component_id").collect()
    same(found, [(r[0], len(s), least[g]) for r, s, g in zip(rows, sets, group, strict=True)])
    assert near_copy_groups(documents([])).count() == 0


def test_one_row_stays_of_each_group_of_near_copies(spark, documents):
    # Made up: repeated rows, repeated ids, copies without id, and texts without words.
    texts = {c: " ".join(f"{c}{i}" for i in range(60)) for c in "abcde"}
    rows = [(1, texts["a"], "a"), (1, texts["a"], "a"), (2, texts["a"], "b"), (None, texts["a"], "a")]
    rows += [(None, texts["b"], "a"), (None, texts["b"], "a"), (None, texts["b"] + " more", "a"), (None, texts["c"], "a")]
    rows += [(3, texts["d"], "a"), (3, texts["d"] + " more", "a"), (3, texts["e"], "a"), (4, "", "a"), (4, "", "a"), (None, None, "a")]
    docs = documents(rows)
    left = corpus_pipeline.keep_one_of_near_copies(spark, docs, "")
    assert left.columns == docs.columns
    found = [(r.doc_id, (r.text or "")[:1]) for r in left.collect()]
    same(found, [(1, "a"), (None, "b"), (None, "c"), (3, "d"), (3, "e"), (4, ""), (4, ""), (None, "")])


def test_mix_meets_its_targets(documents, odd_rows):
    rows = [(i, "word " * (1 + i % 7), "abcd"[min(3, i % 9)]) for i in range(2000)] + odd_rows
    mixed = mix_sources(documents(rows)).collect()
    by_target = Counter()
    for r in mixed:
        assert r.repeats <= 3
        by_target[r.target, r.source_size] += r.size * r.repeats
    total = sum(r.size for r in mixed)
    assert sum({k: k[0] for k in by_target}.values()) == pytest.approx(total)
    assert all(target <= 3 * size + 1e-6 for target, size in by_target)
    assert all(abs(taken - target) <= 3000 for (target, _), taken in by_target.items())
    docs = documents(rows)
    assert repeat_documents(docs, mix_sources(docs)).columns == docs.columns
    assert mix_sources(documents([])).count() == 0


def test_empty_texts_are_repeated_no_more_than_others(documents):
    rows = [(i, "" if i % 2 else "word", "a") for i in range(60)] + [(100 + i, "word " * 50, "b") for i in range(100)]
    repeats = {r.repeats for r in mix_sources(documents(rows)).where("doc_id < 60").collect()}
    assert repeats == {3}


def test_top_matches_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = [(i, [float(x) for x in rng.integers(-2, 3, 6) / 2]) for i in range(300)]
    odd = [(300, None), (301, [1.0, None, 0.0]), (302, [float("nan")] * 6), (303, [float("inf")] * 6), (None, [1.0] * 6)]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>").repartition(4)
    whole = [(i, np.floor(np.array(v) * 64)) for i, v in vectors]
    expected = []
    for i, v in whole[::20]:
        best = sorted((-int(v @ w), j) for j, w in whole if j != i)[:20]
        expected += [(i, rank + 1, j, -score) for rank, (score, j) in enumerate(best)]
    same(top_matches(table, F.col("vec_id") % 20 == 0).collect(), expected)
    assert top_matches(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_passages_are_cut_from_later_documents(documents, odd_rows):
    # Made up: passages, then documents with and without id that have them twice, in a block of their own.
    passages = [" ".join(f"p{k}_{i}" for i in range(60)) for k in range(8)]
    blocks = [" ".join([f"a{k} b{k} c{k}", p, f"d{k} e{k}"]) for k, p in enumerate(passages)]
    rows = odd_rows + [(20 + k, p, "a") for k, p in enumerate(passages)]
    rows += [(40 + k if k % 2 else None, f"{b} {b}", "a") for k, b in enumerate(blocks)]
    first = {}
    order = lambda i: 2**63 if i is None else i
    for i, text, _ in rows:
        words = (text or "").split()
        for at in range(len(words) - 49):
            key = tuple(words[at : at + 50])
            first[key] = min(first.get(key, 2**63), order(i))
    expected = []
    for i, text, _ in rows:
        words = (text or "").split()
        gone = {at + k for at in range(len(words) - 49) if first[tuple(words[at : at + 50])] < order(i) for k in range(50)}
        expected.append((i, len(words), len(gone), " ".join(w for at, w in enumerate(words) if at not in gone)))
    left = drop_repeated_passages(documents(rows))
    same(left.select("doc_id", "n_words", "n_removed", "text").collect(), expected)


def test_byte_strings_are_cut_everywhere(documents, odd_rows):
    texts = [(i, (t or "").encode()) for i, t, _ in odd_rows]
    times = Counter(t[at : at + 200] for _, t in texts for at in range(len(t) - 199))
    expected = []
    for i, t in texts:
        gone = np.zeros(len(t) + 1, bool)
        for at in range(len(t) - 199):
            if times[t[at : at + 200]] > 1:
                gone[at : at + 200] = True
        runs = int((gone[:-1] & ~np.insert(gone[:-2], 0, False)).sum()) if t else 0
        expected.append((i, len(t), int(gone.sum()), runs, bytearray(c for c, g in zip(t, gone, strict=False) if not g)))
    left = drop_repeated_bytes(documents(odd_rows))
    same(left.select("doc_id", "n_bytes", "n_removed", "n_spans", "text").collect(), expected)


def test_licences_follow_their_rules(documents):
    rows = [
        (1, "Some text.\nLicensed under the Apache License, Version 2.0.\nMore text", "a"),
        (2, "This program is free software; either version 2 of the License, or (at your option) any later version.", "a"),
        (3, "You may not use this file except in compliance with the License.", "a"),
        (4, "Released under the MIT License. All rights reserved.", "a"),
        (5, "The licence of the poet", "a"),
        (6, None, "a"),
    ]
    found = {r.doc_id: r.licences for r in recognise_licences(documents(rows)).collect()}
    assert found == {1: ["Apache-2.0"], 2: ["GPL-2.0-or-later"], 3: ["unknown"], 4: ["MIT", "proprietary"], 5: [], 6: []}


MIT = """Copyright (c) 2020 A. Holder. All rights reserved.

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE.
"""
BSD_2 = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
BSD_ENDORSE = """
3. Neither the name of Holder Inc. nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE
FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY,
OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
APACHE = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and
limitations under the License.
"""
GPL_3 = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details.

You should have received a copy of the GNU General Public License
along with this program.  If not, see <https://www.gnu.org/licenses/>.
"""


def test_standard_notices_are_recognised_wrapped_quoted_and_unwrapped(documents):
    notices = {
        "MIT": MIT,
        "BSD-2-Clause": BSD_2 + BSD_DISCLAIMER,
        "BSD-3-Clause": BSD_2 + BSD_ENDORSE + BSD_DISCLAIMER,
        "Apache-2.0": APACHE,
        "GPL-3.0-or-later": GPL_3,
        "GPL-2.0-or-later": GPL_3.replace("software: you", "software; you").replace("Foundation, either version 3", "Foundation; either version 2"),
    }
    shapes = [
        lambda t: t,
        lambda t: "".join(f" * {line}\r\n" for line in t.splitlines()),
        lambda t: " ".join(t.split()),
    ]
    cases = [(licence, shape(text)) for licence, text in notices.items() for shape in shapes]
    found = recognise_licences(documents([(i, t, "a") for i, (_, t) in enumerate(cases)])).collect()
    assert {r.doc_id: r.licences for r in found} == {i: [licence] for i, (licence, _) in enumerate(cases)}


def test_quality_cutoffs_spare_good_documents(spark, documents, odd_rows):
    plain = " ".join(f"word{i}" for i in range(80))
    rows = [(1000 + i, plain if i % 4 else plain.replace("word", "#$%"), "a") for i in range(8000)]
    labels = spark.createDataFrame([(i, int("#" not in t)) for i, t, _ in rows] + [(5, None)], "doc_id long, quality int")
    judged = judge_quality(documents(rows + odd_rows), labels).collect()
    assert len(judged) == len(rows) + len(odd_rows)
    assert all(r.kept == ("#" not in r.text) for r in judged if r.doc_id and r.doc_id >= 1000)
    few = judge_quality(documents(rows), labels.limit(20))
    assert few.where("not kept").count() == 0
    assert text_counts("a b c\na b c\n# é".encode()) == (8, 8, 1, 1, 6)


def test_few_labels_in_several_languages_are_enough_to_reject_junk(spark, documents):
    # Made up: good prose with some repeated words in it, and junk with a tenth of symbols.
    plain = " ".join(f"word{i}" for i in range(80))
    texts = [plain + " word1 word2 word3" * (i % 9 == 0) if i % 12 else plain.replace("word1", "w#$%&|1") for i in range(400)]
    docs = documents([(i, t, "a") for i, t in enumerate(texts)])
    docs = docs.withColumn("lang", F.when(F.col("doc_id") % 5 > 0, "en").when(F.col("doc_id") % 10 > 0, "fr"))
    labels = docs.select("doc_id", (~F.col("text").contains("#")).cast("int").alias("quality"))
    judged = judge_quality(docs, labels).collect()
    assert [r.doc_id for r in judged if r.kept == ("#" in r.text)] == []


def test_binomial_bound_is_exact():
    expected = sum(math.comb(50, k) * 0.1**k * 0.9 ** (50 - k) for k in range(3))
    assert rejects_too_many(2, 50, 0.1) == pytest.approx(expected)
    assert rejects_too_many(0, 0, 0.1) == 1.0


@pytest.fixture(scope="module")
def pairs():
    return BytePairs.parse(vocabulary("byte_bpe_multi_50k.tiktoken"))


def test_prefix_encoding_equals_merging(pairs, documents, odd_rows):
    import tiktoken

    reference = tiktoken.Encoding("own", pat_str=PATTERN.replace(r"\P{White_Space}", r"\S").replace(r"[^\p{White_Space}", r"[^\s").replace(r"\p{White_Space}", r"\s"), mergeable_ranks=pairs.ranks, special_tokens={})
    rng = np.random.default_rng(3)
    marks = [*"aabe tthn's  \n\t\x1c\x85 éß你123.!", "the", "ing", "aaaa", "<|endoftext|>", "\U0001f600"]
    encoder = Encoder(pairs)
    for _ in range(2000):
        text = "".join(rng.choice(marks, rng.integers(0, 40)))
        assert list(memoryview(encoder.encode(text)).cast("I")) == reference.encode_ordinary(text)
    coded = encode_texts(documents(odd_rows), vocabulary("byte_bpe_multi_50k.tiktoken"))
    for r in coded.collect():
        assert bytes(r.decoded).decode() == (r.text or "")
        assert r.n_tokens == len(reference.encode_ordinary(r.text or ""))


def test_appends_and_edits_equal_encoding_anew(pairs):
    text = b"internationalisation"
    grown = Prefixes(pairs)
    for at in range(len(text)):
        grown.append(text[at : at + 1])
    assert grown.tokens() == Prefixes(pairs, text).tokens()
    grown.edit(5, 8, b"XY")
    assert grown.tokens() == Prefixes(pairs, text[:5] + b"XY" + text[8:]).tokens()


def test_remembered_words_take_bounded_memory():
    words = WordTokens(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text())
    # Made-up words, all different.
    for start in range(0, 500_000, 50_000):
        words.encode(" ".join(map(str, range(start, start + 50_000))).encode())
        assert len(words) <= 400_000
