"""Scanning texts for secrets, each version once, by a ledger of what was scanned.

A version of a text is known by the SHA-256 of its bytes. The ledger is a
folder with one table for each version of the rules; a row says that a text
was scanned by these rules and what was found. A run scans only texts that the
ledger doesn't have yet, once each, however many paths and versions hold them,
and then joins what the ledger knows to every row. Changed rules start a new
table, so all texts are scanned by them once.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcarbon.llm.scratch import Scratch

# Kind, pattern, and the least length of what the group (0: the whole match) must hold.
ASSIGNED, ACCESS_KEY, HEX = "assign", "access", "hex"
RULES = [
    (ASSIGNED, r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 2, 6),
    (ACCESS_KEY, r"AKIA[A-Z0-9]+", 0, 20),
    (HEX, r"[0-9a-f]+", 0, 24),
    ("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----", 0, 0),
    ("code_host", r"\bgh[oprsu]_[A-Za-z0-9]+", 0, 40),
    ("chat", r"\bxox[abprs]-[A-Za-z0-9-]+", 0, 15),
    ("web_token", r"(?<![\w-])eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+", 0, 30),
    ("url_password", r"://[^/\s:@]{1,200}:[^/\s:@]{1,200}@", 0, 0),
]
FOUND = "array<struct<kind: string, start: int, end: int>>"
# New texts up to this number are picked out by a broadcast of their digests, about 10 MB.
BROADCAST_DIGESTS = 100_000

# A run of 24 or more is found at once; all others would only be dropped one by one.
_FASTER = {HEX: r"[0-9a-f]{24,}"}
_COMPILED = [(kind, re.compile(_FASTER.get(kind, rule), re.ASCII), group, least) for kind, rule, group, least in RULES]


def rules_version() -> str:
    """A name that changes with the rules."""
    return hashlib.sha256(repr(RULES).encode()).hexdigest()[:16]


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of each secret in ``text``, in code points, by start and then in the order of the rules."""
    found = []
    for order, (kind, rule, group, least) in enumerate(_COMPILED):
        for match in rule.finditer(text):
            if match.end(group) - match.start(group) >= least:
                found.append((match.start(), order, kind, match.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ("kind", "start", "end")
    for batch in batches:
        found = [[dict(zip(names, f, strict=True)) for f in find_secrets(t.as_py())] for t in batch.column(1)]
        kinds = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kinds)], ["digest", "secrets"])


def scan_versions(versions: DataFrame, ledger: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each row of ``versions``: its id, its text's ``digest`` and the ``secrets`` in it.

    ``ledger`` is a folder that later runs read and add to; it may not exist
    yet. A null text counts as empty and has no secrets. Ids may be null or
    repeated; repeated rows stay repeated. A run that stops half-way leaves
    its texts to the next one; texts that two runs scan at once are read as one.
    """
    spark = versions.sparkSession
    scratch = Scratch(spark, "secrets")
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    rows = versions.select(F.col(f"`{id_col}`"), F.sha2(text, 256).alias("digest"), text.alias("text"))

    path, schema = f"{ledger}/rules={rules_version()}", f"digest string, secrets {FOUND}"
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
    known = spark.read.schema(schema).parquet(path).select("digest")
    new = scratch.keep(rows.select("digest").distinct().join(known, "digest", "left_anti"), "new")
    texts = rows.select("digest", "text")
    # Copies are dropped before the shuffle, so a text that a third of all rows hold is sent once from each task.
    if new.count() <= BROADCAST_DIGESTS:
        texts = texts.join(F.broadcast(new), "digest", "left_semi").dropDuplicates(["digest"])
    else:
        texts = texts.dropDuplicates(["digest"]).join(new, "digest", "left_semi")
    texts.mapInArrow(_scan, schema).write.mode("append").parquet(path)

    found = spark.read.schema(schema).parquet(path).where(F.size("secrets") > 0).dropDuplicates(["digest"])
    nothing = F.array().cast(FOUND)
    return rows.drop("text").join(found, "digest", "left").select(
        F.col(f"`{id_col}`"), "digest", F.coalesce("secrets", nothing).alias("secrets")
    )
