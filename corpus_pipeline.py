"""From raw documents to encoded training text, in five stages.

Each stage takes (spark, docs, folder) and returns a table that is written
before the next one reads it. All stages but the last return documents with
the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcarbon.llm.bpe import encode_texts
from tripcarbon.llm.debruijn import drop_repeated_passages
from tripcarbon.llm.mixing import mix_sources, repeat_documents
from tripcarbon.llm.queries import read_table, tokenizer_file
from tripcarbon.llm.rules import judge_quality
from tripcarbon.llm.scratch import Scratch
from tripcarbon.llm.setjoin import one_of_near_copies


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return judge_quality(docs, read_table(spark, folder, "labels")).where("kept").select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each group of near copies, once."""
    return one_of_near_copies(docs)


def cut_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the long passages that earlier ones have; those with nothing left go."""
    cut = drop_repeated_passages(docs, keep_layout=True).where("n_words > n_removed")
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return repeat_documents(docs, mix_sources(docs))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's token ids, for training."""
    coded = encode_texts(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return coded.select("doc_id", "source", "n_tokens", "token_ids")


STAGES = [
    ("quality rules", keep_good),
    ("n-gram jaccard join", keep_one_of_near_copies),
    ("substring dedup", cut_passages),
    ("mixing sources to target weights", mix),
    ("byte-level bpe encoding and decoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``, each written under the shared folder."""
    docs, scratch = read_table(spark, folder, "documents"), Scratch(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        docs = scratch.keep(stage(spark, docs, folder), f"stage{number}")
    return docs
