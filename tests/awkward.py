"""Synthetic tables dense in edge cases: nulls, ties, boundary values, duplicates and one hot key each.

Values are sampled from short lists so that ties and exact boundaries occur often. All names, amounts and malformed
responses are synthetic.
"""

import random
from datetime import date, datetime, timedelta

from lotgauge.functions.labels import METRIC_LABELS
from tests.support import answer, make_report_file, lot, make_sheet_rows

HOT_LOT = 1

_EDGE_CASE_LOT_VALUES = {
    "seller_parent_company": ["ZQFS", "zqfs", "Seller B", "a=b", "", None],
    "lot_type_cd": ["M", "v", "V ", None],
    "loss_type_cd": ["T", "F", "c", "", None],
    "loss_type_desc": [
        "Grêle",
        "Grêle",
        "COLLISION",
        "Collision ",
        "\U0001f697",
        "Ａ",
        "",
        None,
    ],
    "cat_id": [7, None],
    "acv": [
        -1,
        0,
        1000,
        "1000.01",
        2000,
        "4999.99",
        5000,
        50000,
        "99999.99",
        100000,
        None,
    ],
    "repair_cost": [0, 1000, "1000.01", 3000, 6000, "5999.99", None],
    "high_bid_amt": [-250, 0, "499.99", 500, "500.01", "1000.01", 2000, 20000, None],
    "quote_amt_new": [-1, 0, "1246.90", 1030, 500, None],
    "quote_amt": [-1, 0, 2000, None],
    "lot_make_cd": ["PrerunM", "PRERUNM", " ford ", "01BMW", "BMW", "KIA", "", None],
    "auto_grade_orig": [-1, 0, "0.9", 1, 4, 5, "9.9", None],
    "sales_title_grp_long_desc": [
        "Salvage title",
        "salvage title",
        'Pending, "lien" open',
        "",
        None,
    ],
}
_SALE_DAYS = """2024-12-31 2025-01-01 2025-05-31 2025-06-01 2025-06-19 2025-06-20 2025-11-23 2026-02-01 2026-02-22
    2026-03-01 2026-04-19 2026-04-20 2026-05-04 2026-05-31 2026-06-01 2026-06-10 2026-06-28 2026-06-29 2026-06-30
    2026-07-01 2026-07-12 2026-07-13 2026-07-19 2026-07-20 2026-07-21""".split()
_AMOUNTS = [
    1000,
    1000,
    970,
    1030,
    1250,
    750,
    1999.99,
    100.005,
    1000.000000001,
    250000,
    0,
    -40,
    "1100.5",
    "N/A",
    None,
]
_MALFORMED_ANSWERS = [
    None,
    "",
    " ",
    "null",
    "[1]",
    '{"status": "error", "previous": {"quote_amount": 5}}',
    '{"quote_results": 5}',
    '{"quote_results": {"result": {"quote_amount": 125e1, "quote_amount_low": [1], "quote_amount_high": true}}}',
    answer(1000)[:-1],
    answer(1000) + "}",
]
_CELL_VALUES = "0.03 -0.03 0.0301 -0.0445 0.0455 -0.0004 1.5 1.51 2.25 1234.5 1235.5 -5.2 7 n/a 3.1% 1,204 1e3 .5".split()


def generate_edge_case_tables(seed):
    rng = random.Random(seed)
    files = [_random_file(rng, file_id) for file_id in range(120)]
    run_dates = [
        "2026-07-20",
        "2026-07-20",
        "2026-07-01",
        "2026-05-31",
        "2026-03-01",
        "2024-02-29",
        "2031-01-01",
        None,
    ]
    return {
        "lot_fact": _with_duplicates(
            rng, [_random_lot(rng, _random_lot_nbr(rng, 0.04)) for _ in range(700)]
        ),
        "score_fact": _with_duplicates(
            rng, [_random_scoring(rng) for _ in range(1500)]
        ),
        "lot_updates": _with_duplicates(
            rng, [_random_update(rng, update_id) for update_id in range(200)]
        ),
        "run_requests": [
            {"request_id": i, "run_date": day, "requested_at": "2026-07-21"}
            for i, day in enumerate(run_dates)
        ],
        "report_files": files,
        "sheet_rows": [
            row for file_id in range(10, 125) for row in _random_workbook(rng, file_id)
        ],
    }


def _with_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 10)
    rng.shuffle(rows)
    return rows


def _random_lot_nbr(rng, hot_key_fraction):
    return HOT_LOT if rng.random() < hot_key_fraction else rng.randrange(-5, 500)


def _random_timestamp(rng):
    minutes = rng.choice([0, 0, 29, 30, 60, 61, 90, 121, 1439])
    day = date.fromisoformat(rng.choice(_SALE_DAYS)) - timedelta(
        rng.choice([0, 0, 1, 30, 31])
    )
    return datetime.combine(day, datetime.min.time()) + timedelta(
        minutes=minutes, microseconds=rng.choice([0, 0, 1])
    )


def _random_lot(rng, lot_nbr):
    overrides = {
        name: rng.choice(choices)
        for name, choices in _EDGE_CASE_LOT_VALUES.items()
        if rng.random() < len(choices) / 22
    }
    business_unit = rng.choice(
        ["Fleet"] * 4 + ["Insurance"] * 4 + ["Dealer", "Fleet ", None]
    )
    return lot(
        lot_nbr,
        inv_dt=rng.choice(_SALE_DAYS),
        bu_hrchy_levl2=business_unit,
        **overrides,
    )


def _random_scoring(rng):
    ts = _random_timestamp(rng)
    response = (
        rng.choice(_MALFORMED_ANSWERS)
        if rng.random() < 0.2
        else answer(*rng.choices(_AMOUNTS, k=3))
    )
    return {
        "lot": _random_lot_nbr(rng, 1 / 3),
        "crt_dt": ts,
        "output_details_json": response,
        "lids_version": rng.choice(["v1", "v1", "v2", "v10", "V1", "", None]),
        "load_ts": rng.choice(
            [ts, ts, ts + timedelta(1), ts + timedelta(1, 1), ts + timedelta(40), None]
        ),
    }


def _random_update(rng, update_id):
    row = _random_lot(rng, _random_lot_nbr(rng, 1 / 3))
    row["inv_dt"] = rng.choice(["2026-06-10"] * 5 + ["2026-07-14", "2023-01-01", None])
    op = rng.choice(["upsert"] * 6 + ["delete", "delete", "UPSERT", None])
    return {
        "update_id": update_id,
        "changed_at": _random_timestamp(rng),
        "op": op,
        **row,
    }


def _random_file(rng, file_id):
    name_template = rng.choice(
        ["{}.xlsx"] * 6 + ["{}.XLSX", "{}_xlsx", "{}.csv", "~${}.xlsx", "old/{}.xlsx"]
    )
    updated_at = datetime(
        2026, 7, rng.randint(1, 4), rng.choice([6, 7]), rng.choice([0, 30])
    )
    job_name = rng.choice(["busy"] * 20 + [f"job_{nbr}" for nbr in range(25)])
    return make_report_file(
        file_id, name_template.format(rng.randrange(40)), updated_at, job_name
    )


def _random_cells(rng):
    return rng.choices([*_CELL_VALUES, "", None], k=rng.choice([0, 5, 21, 21, 23]))


def _random_workbook(rng, file_id):
    key_columns = rng.choice(
        [["breakout", "period"]] * 5
        + [["Segment", " PERIOD"], ["breakout", "note"], ["x", "y"]]
    )
    header = [*key_columns, *METRIC_LABELS.values()][: rng.choice([0, 9, 23, 23, 23])]
    if rng.random() < 0.3:
        header.insert(
            rng.randrange(14),
            rng.choice([None, "", "ai mae (old)", "AI Mean Error Pct - Cleansed"]),
        )
    segments = ["Fleet", "Fleet", "Insurance", "Insurance", " fleet ", "", None]
    periods = ["Past Month"] * 3 + [
        "Past Week",
        "Trailing 3 Months",
        "past month ",
        " ",
        None,
    ]
    summary_rows = [
        [rng.choice(segments), rng.choice(periods), *_random_cells(rng)]
        for _ in range(rng.randrange(9))
    ]
    rows = make_sheet_rows(
        file_id,
        rng.choice(["Summary"] * 9 + ["summary"]),
        [header, *summary_rows, None, []],
    )
    dimensions = [
        "ACV_Bucket",
        " ACV_Bucket ",
        "Make_Bucket",
        "Loss_Type_Bucket",
        "Colour_Bucket",
        "acv_bucket",
    ]
    for sheet_name in ("Fleet Detail", "Insurance Detail", "Scratch"):
        detail_rows = [
            rng.choice(
                [
                    [None, rng.choice(dimensions), "Units Sold"],
                    None,
                    ["note", "ACV_Bucket", "3"],
                ]
                + [[rng.choice(periods)]] * 2
                + [[None, rng.choice(["a", "b", "", None]), *_random_cells(rng)]] * 6
            )
            for _ in range(rng.choice([0, 4, 40]))
        ]
        # Offset some sheets so that their tables cross the boundary at row 4096.
        rows += make_sheet_rows(
            file_id, sheet_name, detail_rows, first_row=rng.choice([1, 1, 4080])
        )
    return [row for row in rows if rng.random() < 0.97]
