"""Test validation of individual registry feed lines."""

from __future__ import annotations

from firmweave.operators.feed import validate_lines
from firmweave.schemas import REGISTRY_FEED
from tests.support import make_df, to_sorted_tuples, utc

SAMPLE_TIMESTAMP = "2024-03-10 02:30:00"

# Synthetic lines, most of them intentionally malformed.
EXPECTED_REJECT_REASONS = {
    f"1,a,b,c,d,e,{SAMPLE_TIMESTAMP}": None,
    f'"1","a,""b""\\",,"", d ,null,"{SAMPLE_TIMESTAMP}"': None,
    f'1,"{"x," * 50_000}\n",,,,,{SAMPLE_TIMESTAMP}': None,
    f"{'9' * 18},,,,,,2024-02-29 23:59:59": None,
    "": "shape",
    f"1;a;b;c;d;e;{SAMPLE_TIMESTAMP}": "shape",
    f"1,a,b,c,d,{SAMPLE_TIMESTAMP}": "shape",
    f"1,a,b,c,d,e,{SAMPLE_TIMESTAMP},": "shape",
    f'1,"a,b,c,d,e,{SAMPLE_TIMESTAMP}': "shape",
    f'1,a"b,b,c,d,e,{SAMPLE_TIMESTAMP}': "shape",
    f'1,"a"b,b,c,d,e,{SAMPLE_TIMESTAMP}': "shape",
    f'x, "a",b,c,d,e,{SAMPLE_TIMESTAMP}': "shape",
    "bilid,denomination,sigle,rc,tribunal,ice,date_technique": "id",
    f",a,b,c,d,e,{SAMPLE_TIMESTAMP}": "id",
    f"-1,a,b,c,d,e,{SAMPLE_TIMESTAMP}": "id",
    f"1\n,a,b,c,d,e,{SAMPLE_TIMESTAMP}": "id",
    f"١,a,b,c,d,e,{SAMPLE_TIMESTAMP}": "id",
    f"{'1' * 19},a,b,c,d,e,{SAMPLE_TIMESTAMP}": "id",
    "1,a,b,c,d,e,": "date",
    "1,a,b,c,d,e,2023-02-29 00:00:00": "date",
    "1,a,b,c,d,e,2024-01-01 24:00:00": "date",
    "1,a,b,c,d,e,2024-01-01 23:59:60": "date",
    "1,a,b,c,d,e,2024-1-1 00:00:00": "date",
    "1,a,b,c,d,e,2024-01-01T00:00:00": "date",
    f"1,a,b,c,d,e,{SAMPLE_TIMESTAMP} ": "date",
}


def validate_feed_lines(spark, lines):
    rows = [
        ("f.csv", n, utc(2024, 12, 21), line)
        for n, line in enumerate(["head", *lines], 1)
    ]
    return validate_lines(make_df(spark, REGISTRY_FEED, rows * 2))


def test_assigns_first_applicable_reject_reason(spark):
    assert to_sorted_tuples(
        validate_feed_lines(spark, EXPECTED_REJECT_REASONS).select(
            "line_text", "reason"
        )
    ) == to_sorted_tuples(EXPECTED_REJECT_REASONS.items())


def test_fields_are_unquoted_but_not_trimmed(spark):
    records_df = validate_feed_lines(
        spark, [f'007,"a,""b""\\",,"", d ,null,"{SAMPLE_TIMESTAMP}"']
    ).select("record.*")
    assert to_sorted_tuples(records_df) == [
        (7, 'a,"b"\\', None, None, " d ", "null", utc(2024, 3, 10, 2, 30))
    ]
