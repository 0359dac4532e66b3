"""All credentials in this module are fake test data and grant no access."""

import hashlib
import random
import re
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lotgauge.llm.queries import document_secrets
from lotgauge.llm.secret_ledger import BlobLedger, find_exposed_paths
from lotgauge.llm.secret_redaction import redact_secrets
from lotgauge.llm.secret_rules import BASE_RULES
from lotgauge.operators.reshape import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    write_data_dir,
    documents,
    generate_text,
)

ASSIGN, ACCESS, HEX = BASE_RULES
HEX_DIGITS = "0123456789abcdef" * 2


@pytest.fixture
def ledger(spark, tmp_path):
    return BlobLedger(spark, f"{tmp_path}/ledger")


def make_history_df(spark, rows):
    return create_local_df(spark, rows, "path string, commit int, text string")


def expected_base_spans(text, group=2):
    assign_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans_by_kind = {
        "assign": [
            match.span(group)
            for match in re.finditer(assign_pattern, text, re.I | re.A)
            if len(match[2]) >= 6
        ],
        "access": [
            match.span()
            for match in re.finditer("AKIA[A-Z0-9]+", text)
            if len(match[0]) >= 20
        ],
        "hex": [
            match.span()
            for match in re.finditer("[0-9a-f]+", text)
            if len(match[0]) >= 24
        ],
    }
    return sorted(
        ((kind, *span) for kind, spans in spans_by_kind.items() for span in spans),
        key=lambda span: span[1],
    )


def assert_base_columns(row, text):
    spans = expected_base_spans(text or "", group=0)
    formatted_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
    counts = [
        sum(kind == rule_kind for kind, *_ in spans)
        for rule_kind in ("assign", "access", "hex")
    ]
    assert [row.n_assign, row.n_access, row.n_hex] == counts, text
    assert (
        row.base_sha256
        == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
    )
    assert row.spans == ",".join(formatted_spans)


def test_spans_match_brute_force_on_edge_case_texts(spark, tmp_path):
    fragments = [
        "Token",
        "API_KEY",
        "apikey",
        "passwd",
        "ſecret",
        "to\N{KELVIN SIGN}en",
        "=",
        " = ",
        ": ",
        '"',
        "'",
        "\t",
    ]
    fragments += [
        "abcde",
        "token",
        "AKIA",
        "MADEUP00",
        "0123456789ab",
        "😀",
        "é",
        " ",
        "\n",
    ]
    rng = random.Random(8)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=60)) for _ in range(600)),
    ]
    texts += [
        f"😀 secret={HEX_DIGITS}",
        "token=token: abcdefgh",
        "api_key:AKIA" + "X" * 16,
        "AKIA" + "X" * 15,
        HEX_DIGITS[:23],
    ]
    texts += [f"{generate_text(1, 200_000, 'zu')} {HEX_DIGITS}"] * 2
    actual = collect_by_doc_id(
        document_secrets(
            spark,
            write_data_dir(tmp_path, documents=documents(spark, enumerate(texts))),
        )
    )
    for doc_id, text in enumerate(texts):
        assert_base_columns(actual[doc_id], text)
    assert actual[len(texts) - 7].spans == "assign:2:41,hex:9:41"


def test_assignment_span_starts_at_key_and_min_length_applies_only_to_value(
    spark, tmp_path
):
    texts = [
        "é Password = 'madeup1'",
        "password = short",
        f"{HEX_DIGITS}apikey:AKIA{'X' * 16}",
    ]
    actual = collect_by_doc_id(
        document_secrets(
            spark,
            write_data_dir(tmp_path, documents=documents(spark, enumerate(texts))),
        )
    )
    for doc_id, spans in enumerate(
        ["assign:2:21", "", "hex:0:33,assign:32:59,access:39:59"]
    ):
        assert (actual[doc_id].spans, actual[doc_id].base_sha256) == (
            spans,
            hashlib.sha256(spans.encode()).hexdigest(),
        )


def test_spans_match_brute_force_on_sample_documents(spark, sample_dir):
    actual = collect_by_doc_id(document_secrets(spark, sample_dir))
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    assert (
        len(actual) == len(docs)
        and 0 < sum(bool(row.spans) for row in actual.values()) < len(docs) / 10
    )
    for doc in docs:
        assert_base_columns(actual[doc["doc_id"]], doc["text"])


def test_detects_standard_credential_formats(spark, ledger):
    key = "-----BEGIN RSA PRIVATE KEY-----\nProc-Type: made up\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----"
    web_token = ".".join(["eyJ" + "madeup" * 2] * 2 + ["madeup" * 3])
    secrets = {
        "private_key": key,
        "web_token": web_token,
        "url_password": "madeup",
        "authorization": "madeup" * 3,
    }
    text = "{} é {} db://app:{}@db.example\nAuthorization: Bearer {} http://a.example:80/a@b".format(
        *secrets.values()
    )
    (row,) = ledger.scan(make_history_df(spark, [("a", 1, text)])).versions.collect()
    assert [(kind, text[start:end]) for kind, start, end in row.findings] == list(
        secrets.items()
    )


def test_scans_only_new_blob_rule_pairs_and_reports_findings_for_all_paths(
    spark, ledger
):
    def scan(rows, rules):
        result = ledger.scan(make_history_df(spark, rows), rules)
        flagged = sorted(
            (row.path, row.commit, finding.kind)
            for row in result.versions.collect()
            for finding in row.findings
        )
        return result.scanned_blobs, result.scanned_pairs, flagged

    leaked_text = "password = madeup1"
    fixed_text = "password = $ENV"
    rows = [
        ("app.ini", 1, leaked_text),
        ("app.ini", 2, fixed_text),
        ("copy.ini", 2, leaked_text),
    ]
    flagged = [("app.ini", 1, "assign"), ("copy.ini", 2, "assign")]
    assert scan(rows, [ASSIGN, HEX]) == (2, 4, flagged)
    assert scan(rows, [ASSIGN, HEX]) == (0, 0, flagged)

    rows += [("moved.ini", 3, leaked_text), ("new.txt", 3, HEX_DIGITS)]
    assert scan(rows, [ASSIGN, HEX]) == (
        1,
        2,
        [*flagged, ("moved.ini", 3, "assign"), ("new.txt", 3, "hex")],
    )
    assert scan(rows, [replace(ASSIGN, min_length=8), HEX]) == (
        3,
        3,
        [("new.txt", 3, "hex")],
    )
    assert scan(rows[:1], [ASSIGN]) == (0, 0, flagged[:1])
    pairs = ledger.entries().select("blob", F.explode("rules"))
    assert pairs.count() == pairs.distinct().count() == 9


def test_path_is_still_reported_after_secret_is_deleted(spark, ledger):
    leaked_text = "password = madeup1"
    rows = [
        ("mended", 1, "empty"),
        ("mended", 2, leaked_text),
        ("mended", 3, f"{leaked_text} {HEX_DIGITS}"),
        ("mended", 4, None),
    ]
    rows += [
        ("open", None, "empty"),
        ("open", 5, HEX_DIGITS),
        ("open", 5, HEX_DIGITS),
        ("open", 5, "tied"),
        ("clean", 1, ""),
    ]
    versions = ledger.scan(
        make_history_df(spark, [*rows, (None, None, leaked_text)]).withColumn(
            "kinds", F.lit("clash")
        )
    ).versions
    assert find_exposed_paths(versions).orderBy("path").collect() == [
        (None, 1, 1, None, None, ["assign"], True),
        ("mended", 4, 2, 2, 3, ["assign", "hex"], False),
        ("open", 4, 2, 5, 5, ["hex"], True),
    ]
    assert find_exposed_paths(versions.limit(0)).collect() == []


def test_duplicate_ledger_entries_do_not_duplicate_findings(spark, ledger, tmp_path):
    versions = make_history_df(spark, [("a", 1, HEX_DIGITS)])
    ledger.scan(versions)
    ledger.entries().write.parquet(f"{tmp_path}/ledger", "append")
    assert [row.findings for row in ledger.scan(versions).versions.collect()] == [
        [("hex", 0, 32)]
    ]


def test_scan_handles_duplicate_rows_nulls_and_column_name_collisions(spark, ledger):
    versions = make_history_df(
        spark, [(None, None, HEX_DIGITS)] * 3 + [("b", 1, None), ("c", 1, "")]
    )
    result = ledger.scan(
        versions.withColumns(
            dict.fromkeys(["blob", "findings", "rules", "key"], F.lit("clash"))
        )
    )
    assert result.scanned_blobs == 2
    actual = (
        result.versions.orderBy("path")
        .select("path", "rules", "blob", F.size("findings"))
        .collect()
    )
    leaked_hash, empty_hash = (
        hashlib.sha256(text.encode()).hexdigest() for text in (HEX_DIGITS, "")
    )
    assert actual == [(None, "clash", leaked_hash, 1)] * 3 + [
        ("b", "clash", empty_hash, 0),
        ("c", "clash", empty_hash, 0),
    ]


def test_empty_input_scans_no_blobs(spark, ledger):
    result = ledger.scan(make_history_df(spark, []))
    assert (
        result.versions.collect(),
        result.scanned_blobs,
        ledger.entries().count(),
    ) == ([], 0, 0)


def test_incremental_scans_with_changing_rules_process_each_pair_once(spark, ledger):
    rng, rows, seen_pairs = random.Random(5), [], set()
    templates = [
        "password = madeup{}",
        "AKIA" + "X" * 16 + "{}",
        HEX_DIGITS + " {}",
        "nothing in {}",
    ]
    for commit, (n_files, rules) in enumerate(
        [(120, [ASSIGN]), (15, [ASSIGN]), (15, BASE_RULES), (15, [HEX, ASSIGN])]
    ):
        rows += [
            (f"file{i}", commit, rng.choice(templates).format(rng.randrange(60)))
            for i in range(n_files)
        ]
        new_pairs = {(text, rule) for *_, text in rows for rule in rules} - seen_pairs
        seen_pairs |= new_pairs
        result = ledger.scan(make_history_df(spark, rows).repartition(3), rules)
        assert (result.scanned_blobs, result.scanned_pairs) == (
            len({text for text, _ in new_pairs}),
            len(new_pairs),
        )
        kinds = {rule.kind for rule in rules}
        expected = {
            (path, row_commit): [
                span for span in expected_base_spans(text) if span[0] in kinds
            ]
            for path, row_commit, text in rows
        }
        assert {
            (row.path, row.commit): row.findings for row in result.versions.collect()
        } == expected
    assert ledger.entries().select(F.explode("rules")).count() == len(seen_pairs)


def test_redaction_masks_findings_and_preserves_other_data(spark, ledger):
    long_prefix = "word " * 200_000
    cases = [
        (None, None),
        ("", ""),
        ("token: short", "token: short"),
        (
            f"😀 é secret='{HEX_DIGITS}-x' and {HEX_DIGITS}",
            "😀 é secret='<assign>' and <hex>",
        ),
        (f"AKIA{'Z' * 16}{'7' * 24}abc.", "<access>."),
        (f"{HEX_DIGITS}AKIA{'Z' * 16}", "<hex><access>"),
        (f"{long_prefix}password=madeup1", f"{long_prefix}password=<assign>"),
    ]
    schema = (
        "doc_id long, row string, text string, blob string, key int, findings string"
    )

    def make_rows(text_index):
        return [
            (doc_id, "a", case[text_index], None, 7, "b")
            for doc_id, case in enumerate(cases)
            for _ in range(2)
        ]

    docs = create_local_df(spark, make_rows(0), schema)
    redacted_df = redact_secrets(docs, ledger)
    assert redacted_df.dtypes == docs.dtypes and redacted_df.orderBy(
        "doc_id"
    ).collect() == make_rows(1)
    assert ledger.scan(docs).scanned_pairs == 0
    assert ledger.scan(redacted_df).versions.filter("size(findings) > 0").count() == 0
    assert redact_secrets(docs.limit(0), ledger).collect() == []


def test_redaction_matches_brute_force(spark, ledger):
    rng = random.Random(5)
    fragments = [
        "token=",
        "API_KEY: '",
        "AKIA",
        "Z" * 9,
        "1" * 13,
        "abcdef",
        " ",
        "é",
        "😀",
        "\n",
    ]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(300)]

    def strip_secrets(text):
        secret_positions = {
            position
            for _, start, end in expected_base_spans(text)
            for position in range(start, end)
        }
        return "".join(
            character
            for position, character in enumerate(text)
            if position not in secret_positions
        )

    versions = make_history_df(
        spark, [("file", commit, text) for commit, text in enumerate(texts)]
    )
    redacted_df = redact_secrets(versions, ledger, BASE_RULES, mask="").orderBy(
        "commit"
    )
    assert (
        [row.text for row in redacted_df.collect()]
        == list(map(strip_secrets, texts))
        != texts
    )


def test_compaction_keeps_one_entry_per_blob_and_drops_only_retired_rules(
    spark, ledger, tmp_path
):
    versions = make_history_df(
        spark,
        [("a", 1, f"token={HEX_DIGITS}"), ("a", 2, "clean"), ("b", 3, HEX_DIGITS)],
    )
    retired_rule = replace(HEX, min_length=30)
    ledger.scan(versions, [ASSIGN, retired_rule])
    ledger.scan(versions.filter("commit < 3"), [ASSIGN, HEX])
    compacted = ledger.compacted(f"{tmp_path}/compact", [ASSIGN, HEX])
    assert (
        ledger.entries().count(),
        compacted.entries().count(),
        compacted.findings([retired_rule]).count(),
    ) == (5, 3, 0)

    original_scan, compacted_scan = (
        blob_ledger.scan(versions, [ASSIGN, HEX]) for blob_ledger in (ledger, compacted)
    )
    assert original_scan.scanned_pairs == compacted_scan.scanned_pairs == 1
    assert sorted(compacted_scan.versions.collect()) == sorted(
        original_scan.versions.collect()
    )
