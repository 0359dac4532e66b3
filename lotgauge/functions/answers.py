"""Extract amounts from the image model's JSON responses.

A response holds its point, low and high estimates in ``$.quote_results.result``. An amount is valid if the whole
response is valid JSON and the field is a number, or a plain decimal string, that fits ``decimal(38,9)``.

Parsing is the most expensive step of nearly every query, so there are two code paths. Spark's JSON parser handles any
input. ``extract_result_json`` is a regex fast path that handles only the model's standard shallow layout, in about
half the time. Where both return a result, the amounts are identical.

Input columns are passed by name.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotgauge.functions.numbers import AMOUNT_TYPE, PLAIN_DECIMAL

# Maps each output column to its source JSON field.
AMOUNT_FIELDS = {
    "estimate": "quote_amount",
    "low": "quote_amount_low",
    "high": "quote_amount_high",
}


def _standard_response_pattern() -> str:
    """Build a regex that matches only valid JSON and captures the result object.

    Possessive quantifiers keep it to linear time and constant stack space on responses of any length. Alternations
    list the common cases first.
    """
    whitespace = r"[ \n]*"
    key = r'"\w*": *'
    number = r"[1-9]\d*(?:\.\d+)?+|0\.\d+|0"
    json_string = r'"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
    scalar = rf'"\w*"|{number}|{json_string}|true|false|null'

    def comma_separated(item: str) -> str:
        return f"{item}(?:,{whitespace}{item})*+"

    flat_object = rf"\{{{comma_separated(f'{key}(?>{scalar})')}\}}"
    other_field = rf'(?!"quote_results"){key}(?>{scalar}|\[{comma_separated(flat_object)}\]|\[\]|{flat_object})'
    amounts = comma_separated(f'{key}(?>{number}|null|"(?>{number})")')
    results_field = (
        rf'"quote_results": *\{{"result": *(\{{{whitespace}(?:{amounts})?+\}})\}}'
    )
    return rf"\A\{{(?:{other_field},{whitespace})*+{results_field}(?:,{whitespace}{other_field})*+\}}\z"


def extract_result_json(json_col: str) -> Column:
    """Extract the result object's JSON from a standard response; return an empty string for any other response."""
    return F.expr(_extract_result_sql(json_col))


def response_parsing_steps(json_col: str) -> list[dict[str, str]]:
    """Return the ordered steps that parse a response into its three amounts. Each maps new column names to SQL."""
    return [
        {"matched": _extract_result_sql(json_col)},
        {
            "envelope": f"CASE WHEN matched = '' THEN {_parse_response_sql(json_col)} END"
        },
        {"parsed": _parsed_result_sql("envelope")},
        {
            name: _amount_sql(field, json_col, "matched", "parsed")
            for name, field in AMOUNT_FIELDS.items()
        },
    ]


def variant_amount_sql(variant: str, field: str, json_col: str) -> str:
    """Return SQL for the decimal amount in ``variant``, which was parsed from ``field`` of ``json_col``."""
    return f"try_cast({_variant_digits_sql(variant, field, json_col)} AS {AMOUNT_TYPE})"


def is_json_object(json_col: str) -> Column:
    """Return whether the column holds a single valid JSON object, regardless of its contents."""
    return F.expr(
        f"exists(array({_parse_in_envelope_sql(json_col, 'string')}), parsed -> {_is_valid_envelope_sql('parsed')})"
    )


def _extract_result_sql(json_col: str) -> str:
    return f"regexp_extract({json_col}, r'{_standard_response_pattern()}', 1)"


def _parse_response_sql(json_col: str) -> str:
    """Return SQL that parses a response for ``_parsed_result_sql``.

    Parsing is skipped unless the response contains ``quote_results`` or a Unicode escape, which could encode that key.
    """
    fields = ", ".join(f"{field}: variant" for field in AMOUNT_FIELDS.values())
    envelope = _parse_in_envelope_sql(json_col, f"struct<result: struct<{fields}>>")
    return rf"CASE WHEN contains({json_col}, 'quote_results') OR contains({json_col}, r'\u') THEN {envelope} END"


def _parsed_result_sql(envelope: str) -> str:
    """Return SQL for the three amount fields as variants; null if the response is invalid."""
    return f"CASE WHEN {_is_valid_envelope_sql(envelope)} THEN get({envelope}.answers, 0).quote_results.result END"


def _amount_sql(field: str, json_col: str, matched_col: str, parsed_col: str) -> str:
    """Return SQL for a field's amount from the regex match, falling back to the parsed result if there is no match."""
    fast_path = (
        rf"""get(regexp_extract_all({matched_col}, r'"{field}": *"?([.\d]+)'), 0)"""
    )
    digits = f"if({matched_col} <> '', {fast_path}, {_variant_digits_sql(f'{parsed_col}.{field}', field, json_col)})"
    return f"try_cast({digits} AS {AMOUNT_TYPE})"


def _variant_digits_sql(variant: str, field: str, json_col: str) -> str:
    # A variant stores a number with an exponent or over 38 digits as a double, losing precision. The double still
    # identifies which of the raw JSON's numeric literals with this key belongs to the field.
    literals = (
        rf"""regexp_extract_all({json_col}, r'"{field}"\s*:\s*(-?\d[-+.\deE]*)')"""
    )
    pos = f"array_position(try_cast({literals} AS array<double>), nullif(double({variant}), 0D))"
    return f"""CASE
        WHEN {variant} IS NULL THEN NULL
        WHEN schema_of_variant({variant}) = 'DOUBLE' THEN coalesce(get({literals}, int({pos}) - 1), string({variant}))
        WHEN string({variant}) RLIKE r'{PLAIN_DECIMAL}' THEN string({variant})
    END"""


def _parse_in_envelope_sql(json_col: str, results_type: str) -> str:
    """Return SQL that parses the JSON inside an envelope, since Spark's parser ignores anything after the first value.

    Malformed input could close the envelope's array itself, so it must also parse inside an object wrapper, where an
    unmatched square bracket is invalid.
    """
    return f"""CASE WHEN json_object_keys(concat('{{"answer":', {json_col}, '}}')) IS NOT NULL THEN from_json(
        concat('{{"answers":[', {json_col}, '],"closed":true}}'),
        'answers array<struct<quote_results: {results_type}>>, closed boolean, fault string',
        map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'fault')
    ) END"""


def _is_valid_envelope_sql(envelope: str) -> str:
    """Return SQL checking that the envelope holds exactly one object and parsed fully without error; never null."""
    has_single_object = (
        f"array_size({envelope}.answers) = 1 AND get({envelope}.answers, 0) IS NOT NULL"
    )
    return f"coalesce({envelope}.closed AND {envelope}.fault IS NULL AND {has_single_object}, false)"
