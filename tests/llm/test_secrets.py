"""Secret scans: exact spans, and a ledger that scans each content once. All credentials are made up."""

from __future__ import annotations

import dataclasses

from leadlens.llm.secrets import RULES, scan_versions

KEY = "AKIA" + "Q" * 16


def _found(rows):
    return {(row.path, row.blob.hex()[:6]): [(RULES[s["rule"]].kind, s["start"], s["end"]) for s in row.spans] for row in rows}


def test_spans_and_ledger(spark, tmp_path):
    ledger = str(tmp_path / "ledger")
    text = f"é {KEY}, token=secret:abcdefghijklmno PASSWORD = 'hunter2hunter2' 0123456789abcdef0"
    versions = spark.createDataFrame([(1, text, 0), (1, None, 0), (2, text, 0), (2, text, 0), (3, "", 0), (None, text, 0)],
                                     "path long, content string, blob int")
    rows = scan_versions(versions, ledger).collect()
    assert len(rows) == 6
    start = text.index("PASSWORD")
    expected = [("access", 2, 22), ("assign", start, start + 26), ("hex", text.index("0123"), len(text))]
    assert all(spans in ([], expected) for spans in _found(rows).values())
    assert sum(bool(row.spans) for row in rows) == 4
    scanned = spark.read.parquet(ledger).count()
    assert scanned == 2 * len(RULES)
    scan_versions(versions, ledger)
    assert spark.read.parquet(ledger).count() == scanned
    newer = (dataclasses.replace(RULES[0], version=2), *RULES[1:])
    assert _found(scan_versions(versions, ledger, newer).collect()) == _found(rows)
    assert spark.read.parquet(ledger).count() == scanned + 2
    assert scan_versions(versions.limit(0), str(tmp_path / "other")).collect() == []


def test_ledger_knows_rules_by_kind(spark, tmp_path):
    ledger = str(tmp_path / "ledger")
    versions = spark.createDataFrame([(1, f"{KEY} 0123456789abcdef0")], "path long, content string")
    access, hexadecimal = RULES[1], RULES[2]
    scan_versions(versions, ledger, (access,))
    spans = scan_versions(versions, ledger, (hexadecimal, access)).first().spans
    assert [(span["rule"], span["start"]) for span in spans] == [(1, 0), (0, 21)]
