"""Tests for the VARIANT answer store and the error report by damaged panel. Malformed answers are synthetic."""

import json
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lotgauge.functions.answers import AMOUNT_FIELDS
from lotgauge.functions.periods import DEFAULT_RUN_DATE
from lotgauge.plans.reports import sql
from lotgauge.plans.reports.summary import summary_of
from lotgauge.plans.warehouse.answers import (
    PayloadStore,
    answer_refresh_job,
    answer_store_job,
    member,
)
from lotgauge.sources.tables import read_facts
from tests.support import (
    Stopped,
    answer,
    assert_matches_sql,
    get_executed_nodes,
    lot,
    make_scoring,
    stop_at_commit,
    values,
)
from tests.test_answers import (
    TYPICAL_ANSWER,
    make_corrupted_answers,
    expected_amount,
    make_edge_case_answers,
    score_table,
    parse_strict_json,
)


@pytest.fixture
def store(spark, output_dir):
    return PayloadStore(spark, output_dir)


def make_damage_scoring(
    lot_nbr, damage_json, estimate=1000, at="2026-06-01", **amounts
):
    text = f'{{"damage": {damage_json}, {answer(estimate, **amounts)[1:]}'
    return make_scoring(lot_nbr, None, at, output_details_json=text)


def test_amounts_and_unparsed_flag_match_strict_parser(spark, tables, store):
    texts = make_edge_case_answers() + make_corrupted_answers()
    store.load(score_table(spark, tables, texts))
    rows = values(store.read(), "lot", "unparsed", "raw_answer", *AMOUNT_FIELDS)
    for text, (_, unparsed, raw, *amounts) in zip(texts, rows, strict=True):
        assert amounts == [
            expected_amount(text, name) for name in AMOUNT_FIELDS.values()
        ], text
        assert unparsed == (parse_strict_json(text) is None and text != "null"), text
        assert raw == (text if unparsed else None)
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"


def test_all_json_fields_are_preserved_and_queryable(spark, tables, store):
    unexpected_fields = {
        "images": "many",
        "Images": 2,
        "": {},
        "a.b": [None, [1.5, {"é": True}]],
        "damage": {"panel": 1},
    }
    answers = [json.loads(TYPICAL_ANSWER), unexpected_fields, [1, "x"], "text", None]
    store.load(score_table(spark, tables, map(json.dumps, answers)))
    stored_df = store.read().select("lot", F.to_json("answer").alias("json"))
    assert [json.loads(text) for _, text in values(stored_df, "lot", "json")] == answers
    images_df = store.read().withColumns(
        {"lower": member("$.images", "int"), "upper": member("$.Images", "int")}
    )
    assert values(images_df, "lot", "lower", "upper")[:3] == [
        (0, 10, None),
        (1, None, 2),
        (2, None, None),
    ]


def test_common_fields_are_shredded_and_read_without_parsing(
    spark, tables, store, output_dir
):
    store.load(score_table(spark, tables, [TYPICAL_ANSWER] * 20))
    columns = {
        column.path
        for path in Path(output_dir).rglob("*.parquet")
        for column in pq.read_metadata(path).schema
    }
    assert (
        "answer.typed_value.damage.typed_value.list.element.typed_value.panel.typed_value"
        in columns
    )
    panels_df = store.read().select(
        "estimate", member("$.damage[0].panel", "string").alias("panel")
    )
    assert values(panels_df, "panel") == ["hood"] * 20
    root, *_, scan = get_executed_nodes(panels_df)
    assert not re.search("json|regexp|variant_get", root.toString())
    assert (
        scan.requiredSchema().simpleString()
        == "struct<estimate:decimal(38,9),answer:struct<0:string>>"
    )


def test_batch_load_is_idempotent_and_store_can_replace_score_fact(
    spark, awkward_dir, store
):
    lot_fact, score_fact = read_facts(spark, awkward_dir)
    for batch in ("dated", "undated", "undated"):
        store.load(
            score_fact.filter(F.isnull("load_ts") == (batch == "undated")), batch
        )
    assert store.read().count() == score_fact.count()
    assert_matches_sql(
        summary_of(lot_fact, store.read(), DEFAULT_RUN_DATE),
        awkward_dir,
        sql.SUMMARY_REPORT,
    )


def test_refresh_parses_only_changed_batches(spark, tables, store, output_dir):
    def refresh(scorings):
        return store.refresh(read_facts(spark, tables(score_fact=scorings))[1])

    may = make_scoring(1, 100, "2026-05-01")
    june = make_scoring(2, 200, "2026-06-01")
    undated = make_scoring(3, 300, load_ts=None)
    assert refresh([]) == [] and store.read().count() == 0
    assert refresh([may, june, undated]) == ["2026-06-01", "earliest", "undated"]
    files = set(Path(output_dir).rglob("*"))
    assert (
        refresh([undated, june, may]) == []
        and set(Path(output_dir).rglob("*")) == files
    )

    july = make_scoring(4, 400, "2026-07-01")
    assert refresh([may, june, june, undated, july]) == ["2026-06-01", "2026-07-01"]
    # The earliest batch has the same row count, but one scoring was deleted and another arrived late.
    assert refresh([make_scoring(5, 500, "2025-01-01"), june, june, july]) == [
        "earliest",
        "undated",
    ]
    assert values(store.read(), "lot", "estimate") == [
        (2, 200),
        (2, 200),
        (4, 400),
        (5, 500),
    ]


def test_refresh_is_atomic_and_mixing_with_load_creates_no_duplicates(
    spark, tables, store, output_dir
):
    initial_scorings = [make_scoring(1, 100, "2026-05-01")]
    updated_dir = tables(
        score_fact=[
            *initial_scorings,
            make_scoring(2, None, output_details_json="{"),
            make_scoring(3, None, lids_version=None),
        ]
    )
    store.load(read_facts(spark, tables(score_fact=initial_scorings))[1])
    with stop_at_commit(0), pytest.raises(Stopped):
        answer_refresh_job(spark, updated_dir, output_dir)
    assert values(store.read(), "lot") == [1]

    summary_df = answer_refresh_job(spark, updated_dir, output_dir)
    assert values(summary_df, *summary_df.columns) == [
        ("2026-06-01", None, 1, 0, 0, True),
        ("2026-06-01", "v1", 1, 1, 0, True),
        ("earliest", "v1", 1, 0, 1, True),
    ]
    store.load(read_facts(spark, updated_dir)[1])
    assert values(store.read(), "lot") == [1, 2, 3]


def test_report_uses_string_panels_from_all_scorings_tied_for_latest(spark, tables):
    invalid_entries = '[{"panel": 7}, {"Panel": "door"}, "door", [{"panel": "door"}], {"panel": null}, {"panel": ["door"]}]'
    scorings = [
        make_damage_scoring(
            1,
            '[{"panel": "hood"}, {"panel": "h\\u006fod"}, null]',
            1200,
            low=1000,
            high=1500,
        ),
        make_damage_scoring(
            1, '[{"panel": "Hood", "panel": "Hood"}, 5]', 1200, low=1000, high=1500
        ),
        make_damage_scoring(1, '[{"panel": "smaller"}]', 1100),
        make_damage_scoring(1, '[{"panel": "earlier"}]', 1200, "2026-05-01"),
        make_damage_scoring(1, '[{"panel": "no estimate"}]', None, "2026-06-02"),
        make_damage_scoring(2, '[{"panel": "hood"}]', 600, high=1000),
        make_damage_scoring(3, invalid_entries, 900),
        make_damage_scoring(4, '{"panel": "door"}', 1300),
        make_damage_scoring(5, '[{"panel": "door"}]', None),
    ]
    sales = [
        lot(1),
        lot(1),
        lot(1, high_bid_amt=0),
        lot(2, high_bid_amt=500),
        lot(3),
        lot(4),
        lot(5),
        lot(6),
    ]
    report_df = answer_store_job(spark, tables(lot_fact=sales, score_fact=scorings))
    assert values(report_df, *report_df.columns[1:]) == [
        (None, 2, 2, 1100, pytest.approx(0.1), 200, 0),
        ("Hood", 1, 2, 1200, pytest.approx(0.2), 200, 2),
        ("hood", 2, 3, 1000, pytest.approx(0.2), pytest.approx(500 / 3), 2),
    ]
