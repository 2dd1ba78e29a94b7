"""The secret scan against plain patterns, and its ledger over several runs. All credentials are made up."""

from __future__ import annotations

from tripcarbon.llm import secrets
from tripcarbon.llm.scratch import Scratch

# Made-up credentials, right and almost right ones.
HEX_KEY = "0123456789abcdef" * 2
ROWS = [
    (1, "password = hunter2hunter2 and more", "a"),
    (2, 'API_KEY:"AbC/+=.-_123" token=short secret: token = abcdefgh', "a"),
    (3, f"key AKIA{'B' * 16} and AKIA{'B' * 15}, {HEX_KEY} {HEX_KEY[:23]}", "b"),
    (4, f"PASSWORD={HEX_KEY}", "b"),
    (5, "-----BEGIN RSA PRIVATE KEY-----\n\U0001f600 https://me:pass@host/", "b"),
    (6, "noſecret: abcdefgh, but \U0001f600 secret: abcdefgh", "b"),
    (7, "", "b"),
    (8, None, None),
    (None, "password = hunter2hunter2 and more", "a"),
    (1, "password = hunter2hunter2 and more", "a"),
    (9, "word " * 50_000 + "passwd:abcdef", "c"),
]
FOUND = {
    1: ["assign:0:25"],
    2: ["assign:0:21"],
    3: ["access:4:24", f"hex:{4 + 20 + 5 + 19 + 2}:{4 + 20 + 5 + 19 + 2 + 32}"],
    4: ["assign:0:41", "hex:9:41"],
    5: ["private_key:0:31", "url_password:39:50"],
    6: ["assign:26:42"],
    9: ["assign:250000:250013"],
}


def spans(row):
    return [f"{s.kind}:{s.start}:{s.end}" for s in row.secrets]


def test_each_row_gets_the_secrets_of_its_text(spark, documents):
    found = secrets.scan_versions(documents(ROWS), Scratch(spark, "test").path("ledger")).collect()
    assert len(found) == len(ROWS)
    by_id = {r.doc_id: spans(r) for r in found}
    assert by_id[None] == FOUND[1]
    for doc, expected in FOUND.items():
        assert by_id[doc] == expected, doc
    assert by_id[7] == by_id[8] == []


def test_a_dropped_short_value_uses_up_its_text():
    text = "secret: token = abcdefgh"
    assert secrets.find_secrets(text) == []
    assert secrets.find_secrets("secret: tokens = abcdefgh") == [("assign", 0, 14)]


def test_only_new_texts_and_new_rules_are_scanned(spark, documents, monkeypatch):
    ledger = Scratch(spark, "test").path("ledger")
    stored = lambda: spark.read.parquet(f"{ledger}/rules={secrets.rules_version()}").count()
    texts = len({text or "" for _, text, _ in ROWS})
    secrets.scan_versions(documents(ROWS), ledger)
    assert stored() == texts
    again = secrets.scan_versions(documents([*ROWS, (10, "token: newly0added", "a")]), ledger)
    assert stored() == texts + 1
    assert {r.doc_id: spans(r) for r in again.collect()}[10] == ["assign:0:18"]
    # Many new texts take the other way.
    monkeypatch.setattr(secrets, "BROADCAST_DIGESTS", 0)
    more = secrets.scan_versions(documents([(1, "hi", "a"), (2, "hi", "a"), *ROWS[:2]]), ledger)
    assert stored() == texts + 2
    assert len(more.collect()) == 4
    monkeypatch.setattr(secrets, "RULES", secrets.RULES[:1])
    secrets.scan_versions(documents(ROWS), ledger)
    assert stored() == texts


def test_no_versions(spark, documents):
    assert secrets.scan_versions(documents([]), Scratch(spark, "test").path("ledger")).count() == 0
