"""Dimensions that the detail reports group sales by. The expressions reference ``lot_fact`` columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotgauge.functions.gates import FLEET, INSURANCE
from lotgauge.functions.text import normalize_text

# Band labels and their exclusive upper bounds. The last band is unbounded and also includes nulls.
ACV_BANDS = {
    "a. Less than 5k": 5_000,
    "b. 5-10k": 10_000,
    "c. 10-15k": 15_000,
    "d. 15-20k": 20_000,
    "e. 20-30k": 30_000,
    "f. 30-40k": 40_000,
    "g. 40-50k": 50_000,
    "h. 50k+": None,
}
PRICE_BANDS = {
    "a. 0-500": 500,
    "b. 500-1000": 1_000,
    "c. 1000-2500": 2_500,
    "d. 2500-5000": 5_000,
    "e. 5000-10000": 10_000,
    "f. 10000-20000": 20_000,
    "g. 20000+": None,
}
GRADE_BANDS = {"0 - 0.9": 1, "1 - 1.9": 2, "2 - 2.9": 3, "3 - 3.9": 4, "4 - 5": None}

# Make codes for each make group, exactly as they appear in the lot table.
MAKE_GROUPS = {
    "European Standard": "FIAT MIN MNNI SAA SMRT VOLK",
    "Asian Standard": "HOND HYUN KIA MAZD MITS NISS OUTB SUBA SUZI TOYT 01BMW 11BMW DAEW HONDA ISU ISUZ KAWA YAMA",
    "Domestic Standard": "BUIC CHEV CHRY DODG FORD GMC HUMM JEEP JEP MERC OLDS PrerunM PONT SATU STRN RAM HARL",
    "European Luxury": (
        "ALFA AUDI BENT BMW FERR JAGU LAMO LAND LNDR MERZ PORS VOLV MASE BENS BENZ PLSR POLE ASTO MCLA LOTU"
    ),
    "Asian Luxury": "ACUR INFI LEXS GENS",
    "Domestic Luxury": "CADI LINC TESL RIVA LUCI",
}
OTHER_MAKES = "Other"


def _band_sql(column: str, bands: Mapping[str, int | None]) -> str:
    branches = [
        (
            f"ELSE '{label}'"
            if upper_bound is None
            else f"WHEN {column} < {upper_bound} THEN '{label}'"
        )
        for label, upper_bound in bands.items()
    ]
    return f"CASE {' '.join(branches)} END"


def _make_group_sql() -> str:
    branches = [
        f"WHEN lot_make_cd IN {tuple(codes.split())} THEN '{group}'"
        for group, codes in MAKE_GROUPS.items()
    ]
    return f"CASE {' '.join(branches)} ELSE '{OTHER_MAKES}' END"


class Dimension(NamedTuple):
    """A report dimension.

    ``key`` is the report name suffix, ``name`` is its table header on a sheet, and ``sql`` computes a sale's bucket.
    """

    key: str
    name: str
    sql: str

    def bucket(self) -> Column:
        return F.expr(self.sql)


ACV = Dimension("acv", "ACV_Bucket", _band_sql("acv", ACV_BANDS))
PRICE = Dimension("price", "Sale_Price_Bucket", _band_sql("high_bid_amt", PRICE_BANDS))
TITLE = Dimension("title", "Title_Type_Bucket", "sales_title_grp_long_desc")
GRADE = Dimension(
    "grade",
    "AutoGrade_Bucket",
    f"if(auto_grade_orig IS NULL, 'Blank', {_band_sql('auto_grade_orig', GRADE_BANDS)})",
)
MAKE = Dimension("make", "Make_Bucket", _make_group_sql())
LOSS = Dimension("loss", "Loss_Type_Bucket", "loss_type_desc")
LOT_TYPE = Dimension("lot_type", "Lot_Type_Bucket", "lot_type_cd")
DIMENSIONS = (ACV, PRICE, TITLE, GRADE, MAKE, LOSS, LOT_TYPE)

# Each segment's six report dimensions, in sheet order.
SEGMENT_DIMENSIONS = {
    FLEET: (ACV, PRICE, TITLE, GRADE, LOSS, LOT_TYPE),
    INSURANCE: (ACV, PRICE, TITLE, MAKE, LOSS, LOT_TYPE),
}


class Breakdown(NamedTuple):
    """SQL for the three steps that explode a sale into one row per dimension of its ``segment``.

    ``buckets`` holds the columns to add first, ``tables`` generates one row per ``dimension``, and ``bucket`` selects
    the matching bucket column for each row. Each bucket is thus computed once per sale, by code shared between both
    segments, and the generator only expands constants.
    """

    buckets: dict[str, str]
    tables: str
    bucket: str

    @classmethod
    def of(cls, dimensions_by_segment: Mapping[str, Sequence[Dimension]]) -> Breakdown:
        unique_dims = list(
            dict.fromkeys(
                dim
                for dimensions in dimensions_by_segment.values()
                for dim in dimensions
            )
        )
        buckets = {f"bucket_by_{dim.key}": dim.sql for dim in unique_dims}
        structs = {
            dim: f"struct('{dim.name}' AS dimension, {i} AS bucket_nbr)"
            for i, dim in enumerate(unique_dims, 1)
        }
        branches = (
            f"WHEN '{segment}' THEN array({', '.join(structs[dim] for dim in dimensions)})"
            for segment, dimensions in dimensions_by_segment.items()
        )
        return cls(
            buckets,
            f"inline(CASE segment {' '.join(branches)} END)",
            f"elt(bucket_nbr, {', '.join(buckets)})",
        )


def acv_bucket() -> Column:
    return ACV.bucket()


def price_bucket() -> Column:
    return PRICE.bucket()


def grade_bucket() -> Column:
    return GRADE.bucket()


def make_bucket(loose: bool = False) -> Column:
    """Map the sale's make code to its make group, by exact match or, if ``loose``, ignoring padding and ASCII case."""
    if not loose:
        return MAKE.bucket()
    make_code = normalize_text(F.col("lot_make_cd"))
    matches = [
        F.when(make_code.isin(codes.lower().split()), group)
        for group, codes in MAKE_GROUPS.items()
    ]
    return F.coalesce(*matches, F.lit(OTHER_MAKES))
