from __future__ import annotations

import random
from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.brute_force import parse_line
from tests.support import make_line
from warchest.datasets import DATASETS, Dataset, parse_layout, select_datasets
from warchest.operators.records import parse_valid_records, parse_records

CONTRIBUTIONS = "individual_contributions"

# Synthetic malformed and edge-case field values.
EDGE_CASE_TEXTS = [
    *(
        b"",
        b" ",
        b"A\xffB",
        b"\xe2\x80",
        b"\xed\xa0\x80",
        b"\xf0\x9f\x98",
        b"\xc0\x80",
        b"x\xef\xbf\xbd",
        b"\x00",
    ),
    *(
        b'O\'B, "J",',
        b'q,"',
        b",,",
        b",\xff",
        b"a\\",
        b"\r",
        b"1\r",
        b"1\r\r",
        b"1\r\xff",
        b"1\r'",
        b"\t",
    ),
    *("É".encode(), "😀😀".encode(), "٢٥".encode(), b"CAL", b"NA", b"NULL", b"x" * 500),
    *(
        b"+40",
        b" 7 ",
        b"\t7",
        b".5",
        b"5.",
        b".",
        b"-",
        b"2.5E2",
        b"-0.005",
        b"0.004",
        b"$50",
        b"NaN",
        b"1e",
        b"1d",
    ),
    *(
        b"1e13",
        b"999999999999.994",
        b"999999999999.995",
        b"9999.5",
        b"0e99",
        b"1e-99999999",
        b"1e99999999",
        b"9" * 60,
    ),
    *(
        b"0" * 60 + b"1",
        b"0." + b"0" * 60 + b"1",
        b"4123020241234567891",
        b"9999999999999999999",
        b"1" + b"0" * 19,
    ),
    *(
        b"01312024",
        b"02292023",
        b"02292024",
        b"01/31/2024",
        b"1312024",
        b"01010000",
        b"10101582",
        b"0101-024",
    ),
]


def parse(spark, raw_lines, dataset, *extra_date_formats):
    lines_df = spark.createDataFrame(
        list(enumerate(raw_lines)), "line_id BIGINT, raw_line BINARY"
    )
    return {
        row.line_id: row
        for row in parse_records(lines_df, dataset, extra_date_formats).collect()
    }


@pytest.mark.parametrize(
    "name",
    [CONTRIBUTIONS, "operating_expenditures", "cand_comm_linkage", "candidate_summary"],
)
def test_parsing_edge_cases_matches_brute_force(spark, name):
    dataset, rng = DATASETS[name], random.Random(name)
    num_fields = len(dataset.fields)
    raw_lines = [
        b"|" * position + text
        for position in range(num_fields + 1)
        for text in EDGE_CASE_TEXTS
    ]
    raw_lines += [
        b"|".join(rng.choices(EDGE_CASE_TEXTS, k=rng.randint(1, num_fields + 3)))
        for _ in range(500)
    ]
    records = parse(spark, raw_lines, dataset)
    for line_id, raw in enumerate(raw_lines):
        expected, record = parse_line(raw, dataset), records.get(line_id)
        if expected is None:
            assert record is None, raw
            continue
        values, invalid_fields = expected
        assert {column: record[column] for column in values} == values, raw
        rejection = record.rejection
        actual = rejection and (
            rejection.field_name,
            rejection.bad_fields,
            rejection.raw_line,
        )
        assert actual == (
            (invalid_fields[0], len(invalid_fields), raw) if invalid_fields else None
        ), raw


def test_cleaning_runs_each_step_once_and_in_order(spark):
    # Synthetic malformed lines.
    records = parse(
        spark,
        [b"A\xffB|", b'O\'B, "J",|', b'q,"|', b"q,,|", b"q\r\r"],
        DATASETS[CONTRIBUTIONS],
    )
    assert [record.cmte_id for record in records.values()] == [
        "AB",
        "OB, J",
        "q,",
        "q,",
        "q\r",
    ]


def test_large_ids_are_parsed_without_precision_loss(spark):
    ids = [4123020241234567891, 4123020241234567892, 9999999999999999999]
    records = parse(
        spark,
        [make_line(CONTRIBUTIONS, sub_id=sub_id) for sub_id in ids],
        DATASETS[CONTRIBUTIONS],
    )
    assert [record.sub_id for record in records.values()] == ids


def test_date_parsing_falls_back_to_extra_format(spark):
    raw_lines = [
        make_line(CONTRIBUTIONS, transaction_dt=text)
        for text in ("01312024", "01/30/2024", "1/30/2024", "02/30/2024")
    ]
    dates = [
        record.transaction_dt
        for record in parse(
            spark, raw_lines, DATASETS[CONTRIBUTIONS], "MM/dd/yyyy"
        ).values()
    ]
    assert dates == [date(2024, 1, 31), date(2024, 1, 30), None, None]


def test_every_dictionary_type_is_parsed_leniently(spark):
    fields = parse_layout(
        "a INTEGER, b FLOAT, c Decimal(5,1), d BOOLEAN, e TIMESTAMP, f TIME, g CLOB, h VARCHAR2(2)"
    )
    valid_line = b"7|1.5|2.25|true|2024-01-31 10:00:00|10:00|text|ab"
    records = parse(
        spark,
        [valid_line, b"x|x|x|x|x|x|x|xyz"],
        Dataset("custom", "custom", "a", fields),
    )
    assert records[0][1:] == (
        7,
        1.5,
        Decimal("2.3"),
        True,
        datetime(2024, 1, 31, 10),
        "10:00",
        "text",
        "ab",
        None,
    )
    assert records[1][1:-1] == (None, None, None, None, None, "x", "x", "xyz")
    assert records[1].rejection[:4] == ("h", "xyz", "width", 1)


def test_filtering_records_does_not_repeat_line_splitting(spark):
    lines_df = spark.range(1).selectExpr("CAST(string(id) AS BINARY) AS raw_line")
    plan = (
        parse_valid_records(lines_df, DATASETS[CONTRIBUTIONS])
        .filter("sub_id > 0")
        ._jdf.queryExecution()
        .optimizedPlan()
    )
    assert plan.toJSON().count("ArrayTransform") == 1


def test_unknown_dataset_raises_value_error():
    with pytest.raises(ValueError, match="Unknown datasets"):
        select_datasets(["notes"])
