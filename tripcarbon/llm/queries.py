"""The operators over whole tables of a folder, each returning a digest of its result."""

from __future__ import annotations

import hashlib
import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcarbon.llm.bpe import encode_texts
from tripcarbon.llm.covertree import compress_vectors
from tripcarbon.llm.debruijn import drop_repeated_passages
from tripcarbon.llm.grammar import read_token_file, write_token_file
from tripcarbon.llm.licences import recognise_licences
from tripcarbon.llm.mixing import mix_sources
from tripcarbon.llm.ring import shard_rows
from tripcarbon.llm.rules import COUNTS, judge_quality
from tripcarbon.llm.scratch import Scratch
from tripcarbon.llm.secrets import ACCESS_KEY, ASSIGNED, HEX, scan_versions
from tripcarbon.llm.setjoin import near_copy_groups
from tripcarbon.llm.suffixes import drop_repeated_bytes
from tripcarbon.llm.topk import top_matches

SHARDS = 16


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file of ``folder``, by default the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's shard and its slot there; 16 shards differ by one document at most."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
    )
    placed = shard_rows(docs, "doc_id", SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def write_documents_as_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place and checksum in a compressed token file, read back from it."""
    path = Scratch(spark, "tokens").path("file")
    write_token_file(read_table(spark, folder, "documents"), path, tokenizer_file("word_bpe_49k.json").decode())
    return read_token_file(spark.read.parquet(path))


def group_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's number of 5-word shingles and its group of near copies, named by the smallest id."""
    return near_copy_groups(read_table(spark, folder, "documents")).select("doc_id", "n_shingles", "component_id")


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    mixed = mix_sources(read_table(spark, folder, "documents"))
    taken = (F.col("size") * F.col("repeats")).cast("long").alias("taken")
    return mixed.select("doc_id", "size", "source_size", "target", taken)


def match_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every 20th vector among all others."""
    return top_matches(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def cut_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, those that earlier documents' passages of 50 words repeat, and what is left."""
    left = drop_repeated_passages(read_table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def cut_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its bytes, those in 200-byte strings that occur elsewhere too, and what is left."""
    left = drop_repeated_bytes(read_table(spark, folder, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("text", 256).alias("kept_sha256"))


def scan_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licence sentences and licences found in each document."""
    return recognise_licences(read_table(spark, folder, "documents"))


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality counts and whether the rules keep it."""
    judged = judge_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return judged.select("doc_id", *COUNTS, "base_failed", "kept")


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's number of tokens, and checksums of its ids and of what they decode to."""
    coded = encode_texts(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return coded.select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def find_leaked_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's secrets as kind:start:end, with counts and a checksum of the three basic kinds."""
    found = scan_versions(read_table(spark, folder, "documents"), Scratch(spark, "secrets").path("ledger"))
    basic = [ASSIGNED, ACCESS_KEY, HEX]
    of = lambda kinds: F.filter("secrets", lambda s: s.kind.isin(kinds))
    counts = [F.size(of([kind])).cast("long").alias(f"n_{kind}") for kind in basic]
    joined = lambda secrets: F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    base = joined(of(basic))
    return found.select("doc_id", *counts, F.sha2(base, 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))


def compress_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector's code of four bytes, what it loses, and what all vectors with its label lose together."""
    coded, codebooks = compress_vectors(read_table(spark, folder, "embeddings"))
    numbers = ",".join(str(n) for entries in codebooks for n in entries.ravel().tolist())
    totals = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256"),
    )
