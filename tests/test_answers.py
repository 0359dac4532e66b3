"""Test amount extraction from model answers against Python's JSON parser. Malformed answers are synthetic."""

import json
import random
import re
from decimal import ROUND_HALF_UP, Context, Decimal

from lotgauge.functions import answers
from lotgauge.operators.scores import parse_scorings
from lotgauge.plans.audits.answer_schema import profile_json_paths
from lotgauge.sources.tables import read_table
from tests.support import make_scoring, values

TYPICAL_ANSWER = (
    '{"status":"ok","images":10,"damage":[{"panel":"hood","severity":0.48}],"previous":{"quote_amount":7},'
    '"quote_results":{"result":{"quote_amount":1971.64,"quote_amount_low":"1650","quote_amount_high":null}},'
    '"note":"r\\u00e9vis\\u00e9 {rear} \\"dent\\""}'
)
MEMBER_VALUES = [
    *"0 -0 12 -12.5 266900e-2 1E+2 5e-10 1e28 1e29 1e400 1e99999999 1e-99999999".split(),
    *"1.23456789123456789e8 -4.99999999999999999999E-10 0e999999999".split(),
    "123456789.1234567894999999999999999999999999999",
    *"0.0000000005 -0.0000000005 0.00000000049999999999999999 12345678901234567890.1234567895".split(),
    *"99999999999999999999999999999.999999999 99999999999999999999999999999.9999999995".split(),
    *'"12.5" "-7" "007" "1e3" "1.0E7" "+1" ".5" "5." "1,204" "N/A" "" "12\\n" "\\u0031" "１"'.split(),
    *'null true false [1] {"a":1} 01 1. .5 +1 NaN Infinity 0x10'.split(),
    '" 12"',
]


def with_estimate(value):
    return (
        '{"quote_results":{"result":{"quote_amount":%s,"quote_amount_low":1}}}' % value
    )


def make_edge_case_answers():
    valid_json = with_estimate(5)
    return [
        *map(with_estimate, MEMBER_VALUES),
        *(
            valid_json + suffix
            for suffix in (
                " \n",
                " x",
                "}",
                "]",
                "]}",
                ",",
                valid_json,
                "," + valid_json,
                ',"x":1',
            )
        ),
        *(
            valid_json + suffix
            for suffix in (
                '],"x":[1',
                '],"closed":true}',
                ',"x":1}',
                '],"closed":true,"x":[1',
            )
        ),
        *(
            None,
            "",
            " ",
            "null",
            "5",
            '"text"',
            "{}",
            f"[{valid_json}]",
            f"\t{valid_json}",
            valid_json.replace('"', "'"),
        ),
        *(
            valid_json.replace("quote_amount", name)
            for name in ("Quote_Amount", "quote\\u005famount", "old_quote_amount")
        ),
        valid_json.replace("quote_results", "quote\\u005fresults"),
        '{"quote_results":[{"result":{"quote_amount":1}}]}',
        '{"quote_results":{"result":7}}',
        '{"quote_results":{"quote_amount":1,"result":{"deeper":{"quote_amount":2},"quote_amount_high":3}}}',
        '{"wrapped":%s}' % valid_json,
        '{"a":1,"a":[[2]],' + valid_json[1:],
        '{"a":"raw\ttab",' + valid_json[1:],
        json.dumps(json.loads(TYPICAL_ANSWER), indent="\t"),
        '{"trace":[%s],' % ",".join(['{"tile":1,"panel":"a b"}'] * 20_000)
        + valid_json[1:],
        '{"blob":"%s",' % ("ab \\n" * 50_000) + valid_json[1:],
        '{"blob":"%s' % ("a" * 200_000),
    ]


def make_corrupted_answers():
    """Generate all truncations and single-character deletions of a typical answer, plus random single-character edits."""
    rng = random.Random(3)
    texts = [TYPICAL_ANSWER[:end] for end in range(len(TYPICAL_ANSWER) + 1)]
    texts += [
        TYPICAL_ANSWER[:pos] + TYPICAL_ANSWER[pos + 1 :]
        for pos in range(len(TYPICAL_ANSWER))
    ]
    for _ in range(4000):
        pos = rng.randrange(len(TYPICAL_ANSWER))
        texts.append(
            TYPICAL_ANSWER[:pos]
            + rng.choice("{}[]\",:\\ \n\t-.0e1'")
            + TYPICAL_ANSWER[pos + rng.randrange(2) :]
        )
    return texts


def parse_strict_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(
            text, parse_float=Decimal, parse_int=Decimal, parse_constant=reject_constant
        )
    except (TypeError, ValueError):
        return None


def expected_amount(text, field):
    value = parse_strict_json(text)
    for name in ("quote_results", "result", field):
        value = value.get(name) if isinstance(value, dict) else None
    if isinstance(value, str) and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", value):
        value = Decimal(value)
    if not isinstance(value, Decimal) or value.copy_abs() >= 10**29:
        return None
    value = value.quantize(Decimal("1e-9"), ROUND_HALF_UP, Context(prec=60))
    return value if value.copy_abs() < 10**29 else None


def score_table(spark, tables, texts):
    rows = [
        make_scoring(nbr, None, output_details_json=text)
        for nbr, text in enumerate(texts)
    ]
    return read_table(spark, tables(score_fact=rows), "score_fact")


def test_amounts_and_validity_match_strict_parser(spark, tables):
    texts = make_edge_case_answers() + make_corrupted_answers()
    scorings_df = parse_scorings(score_table(spark, tables, texts))
    scorings_df = scorings_df.withColumn(
        "is_object", answers.is_json_object("output_details_json")
    )
    rows = values(scorings_df, "lot_nbr", "is_object", *answers.AMOUNT_FIELDS)
    for text, (_, is_object, *amounts) in zip(texts, rows, strict=True):
        assert amounts == [
            expected_amount(text, field) for field in answers.AMOUNT_FIELDS.values()
        ], text
        assert is_object == isinstance(parse_strict_json(text), dict), text


def test_typical_answers_do_not_require_full_parse(spark, tables):
    texts = [TYPICAL_ANSWER, json.dumps(json.loads(TYPICAL_ANSWER)), with_estimate(5)]
    extracted_df = score_table(spark, tables, texts).select(
        answers.extract_result_json("output_details_json")
    )
    assert all(
        result.startswith('{"quote_amount"') for (result,) in extracted_df.collect()
    )


def test_profile_json_paths_handles_deep_nesting(spark, tables):
    depth = 11_000

    def nest_json(value):
        return '{"a":%s%s%s}' % ("[" * depth, value, "]" * depth)

    texts = [
        nest_json('{"b\\"]": "NaN"}, 1'),
        '{"a":[]}',
        nest_json("NaN"),
        nest_json("1 []"),
        nest_json(1)[:-1],
        nest_json(1) + "]",
    ]
    profile_df = profile_json_paths(score_table(spark, tables, texts))
    summary_df = profile_df.selectExpr(
        "length(path) AS size", "right(path, 4) AS ending", "json_type", "share"
    )
    assert values(summary_df, "size", "ending", "json_type", "share") == [
        (3, "$.a", "array", 1),
        (5, ".a[]", "array", 0.5),
        *((3 + 2 * level, "[][]", "array", 0.5) for level in range(2, depth)),
        (3 + 2 * depth, "[][]", "number", 0.5),
        (3 + 2 * depth, "[][]", "object", 0.5),
        (7 + 2 * depth, '.b"]', "string", 0.5),
    ]
