import pytest
from pyspark.sql import functions as F

from reshapekit.llm.secret_scan import BASE_RULES, Rule, ScanLedger
from reshapekit.sources.small_tables import create_inline_table
from tests.helpers import assert_rows_equal
from tests.llm.corpora import documents, make_edge_case_rows

# All credentials in this module are fake test values.
HEX = "0123456789abcdef" * 2
SECRET_CASES = {
    'é𝔷 PassWord\' :  "hunter2"': [("assign", 3, 24)],
    f"token={HEX}": [("assign", 0, 38), ("hex", 6, 38)],
    "token=token: abcdefg": [],
    "ſecret=abcdefg toKen=abcdefg secret\t=abcdefg": [],
    f"AKIA{'A' * 15} AKIA{'7' * 16}": [("access", 20, 40)],
    f"{HEX[:23]} {HEX.upper()} z{HEX[:24]}": [("hex", 58, 82)],
    "see ftp://ada:swordfish@example.org": [("url_password", 14, 23)],
    f"ghp_{'x' * 36} xoxb-{'y' * 10}": [
        ("github_token", 0, 40),
        ("slack_token", 41, 56),
    ],
    "-----BEGIN RSA PRIVATE KEY-----\nbm90IGEga2V5\n-": [("private_key", 0, 45)],
    f"Bearer eyJ{'x' * 8}.eyJ{'x' * 8}.{'x' * 8}": [
        ("web_token", 7, 39),
        ("bearer", 7, 39),
    ],
    " " * 300_000 + "apikey:123456": [("assign", 300_000, 300_013)],
}
FILE_VERSION_SCHEMA = "file string, commit int, text string"


def test_scan_returns_code_point_spans_for_every_row(spark, tmp_path):
    rows = [
        *enumerate(SECRET_CASES),
        (0, "clean"),
        (None, f"token={HEX}"),
        *make_edge_case_rows(),
    ]
    ledger = ScanLedger(spark, str(tmp_path))
    assert ledger.scan(documents(spark, [])).count() == 0
    findings = ledger.scan(documents(spark, rows)).drop("blob")
    assert_rows_equal(
        findings, [(doc_id, SECRET_CASES.get(text, [])) for doc_id, text in rows]
    )


def test_incremental_scan_processes_only_new_blob_rule_pairs(spark, tmp_path):
    def scan(rows, rules):
        ledger = ScanLedger(spark, str(tmp_path))
        findings = ledger.scan(
            create_inline_table(spark, rows, FILE_VERSION_SCHEMA),
            ["file", "commit"],
            rules,
        )
        pairs = ledger.read().select("blob", F.explode("rules"))
        return findings.select("file", "commit", "findings.kind"), pairs.count()

    history = [
        ("a", 1, f"{HEX} pin 1234"),
        ("a", 2, "removed"),
        ("b", 2, f"{HEX} pin 1234"),
    ]
    findings, pair_count = scan(history, BASE_RULES)
    assert_rows_equal(findings, [("a", 1, ["hex"]), ("a", 2, []), ("b", 2, ["hex"])])
    assert pair_count == 2 * 3

    findings, pair_count = scan([("c", 3, history[0][2])], BASE_RULES)
    assert_rows_equal(findings, [("c", 3, ["hex"])])
    assert pair_count == 2 * 3

    findings, pair_count = scan(
        [history[0], ("a", 4, "pin 99")], [*BASE_RULES, Rule("pin", r"pin \d+")]
    )
    assert_rows_equal(findings, [("a", 1, ["hex", "pin"]), ("a", 4, ["pin"])])
    assert pair_count == 2 * 3 + 1 + 4

    findings, pair_count = scan(
        [history[0], ("a", 4, "pin 99")], [Rule("pin", r"pin \d{4}")]
    )
    assert_rows_equal(findings, [("a", 1, ["pin"]), ("a", 4, [])])
    assert pair_count == 2 * 3 + 1 + 4 + 2


def test_failed_scan_writes_no_ledger_entry(spark, tmp_path):
    ledger = ScanLedger(spark, str(tmp_path))
    docs = documents(spark, [(1, HEX)])
    with pytest.raises(Exception, match="no such group"):
        ledger.scan(docs, rules=[Rule("broken", "a", group=1)])
    assert ledger.read().count() == 0
    assert_rows_equal(ledger.scan(docs).drop("blob"), [(1, [("hex", 0, 32)])])
