from __future__ import annotations

from collections import defaultdict
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest

from tests.brute_force import (
    parse_csv_records,
    documents,
    parse_html_rows,
    parse_line,
    table_rows,
)
from tests.support import to_multiset, collect_multiset, write_tables
from warchest import cli
from warchest.datasets import DATASETS, Field
from warchest.ingest import dictionaries, documentation
from warchest.sources.warehouse import Warehouse

# Synthetic HTML and CSV inputs covering parser edge cases.
EDGE_CASE_PAGE = """<!-- <tr><td>hidden</td></tr> --><table><TR><th>Code</th></TR><track>
<tr><th>x</th><td title="a > b"> A&nbsp;&nbsp;<b>1</b>
</td><TD>&lt;b&gt; &amp;lt; &eacute;&#x1F600;&#146; 1 < 2</TD></tr>
<tr><td>alone</td></tr></table><table><tr ><td></td><td>"q" | r<!-- note --></td></tr></table>"""
EDGE_CASE_CSV = '\r\n\n"co\nde"|text\r\nNA|NULL\n"a|b"|"say ""hi""\r\nagain"|extra\n\n""\n b"c |"d"e\nalone\n|\nNA|last'


@pytest.fixture(scope="module")
def files(sample_tables, tmp_path_factory):
    edge_cases = [
        {"kind": "codebook_page", "body": EDGE_CASE_PAGE},
        {
            "kind": "codebook_page",
            "body": "<tr></tr>" + f"<tr><td>1</td><td>{'long ' * 20_000}</td></tr>" * 2,
        },
        {"kind": "codebook_csv", "body": EDGE_CASE_CSV},
        {
            "kind": "codebook_csv",
            "body": 'code\nlong|"' + 'x""' * 30_000 + '"' + "|" * 30_000,
        },
        {"kind": "dictionary_csv", "body": EDGE_CASE_CSV.replace("|", ",")},
    ]
    rows = table_rows(sample_tables, "metadata_files")
    rows += [
        row | {"file_id": -index, "subject": "odd"}
        for index, row in enumerate(edge_cases, 1)
    ]
    return write_tables(tmp_path_factory.mktemp("documentation"), metadata_files=rows)


def test_codebook_page_extract_matches_html_parser_and_round_trips_to_csv(
    spark, files, output
):
    pages = {
        (page["file_id"], page["subject"]): parse_html_rows(page["body"])
        for page in documents(files, "codebook_page")
    }
    entries = {
        page: [row[:2] for row in rows if len(row) >= 2] for page, rows in pages.items()
    }
    expected = [
        (*page, pos, *row)
        for page, rows in entries.items()
        for pos, row in enumerate(rows, 1)
    ]
    assert collect_multiset(
        documentation.codebook_page_extract(spark, files, output=output)
    ) == to_multiset(*expected)

    (current_csv,) = Path(output).glob(
        "documentation/codebooks/current/subject=odd/*.csv"
    )
    assert current_csv.read_text().startswith("code|description\n")
    assert parse_csv_records(current_csv.read_text(), "|") == entries[-1, "odd"]
    short_rows = [
        (*page, n, len(row))
        for page, rows in pages.items()
        for n, row in enumerate(rows, 2)
        if len(row) < 2
    ]
    assert collect_multiset(
        Warehouse(spark, output).read("documentation/codebooks/skipped_rows")
    ) == to_multiset(*short_rows)


def test_dictionary_page_extract_matches_html_parser(spark, files):
    parsed_rows = [
        (page["file_id"], page["subject"], pos, row[0], row[4])
        for page in documents(files, "dictionary_page")
        for pos, row in enumerate(
            (row for row in parse_html_rows(page["body"]) if len(row) >= 5), 1
        )
    ]
    actual_df = documentation.dictionary_page_extract(spark, files)
    assert collect_multiset(actual_df) == collect_multiset(
        documentation.repair_type_names(
            spark.createDataFrame(parsed_rows, actual_df.schema)
        )
    )


def test_type_name_repairs_are_applied_in_order(spark):
    expected = {
        "DATE (MMDDYYYY": "DATE",
        "Date": "Date",
        "NUMBER (14,2": "NUMBER(14,2)",
        "VARCHAR2(9) or VARCHAR2(18)": "VARCHAR2(9)",
        "VARCHAR2(11) or VARCHAR2(18": "VARCHAR2(18",
        "or": "VARCHAR(420)",
        " ": "VARCHAR(420)",
    }
    raw_df = spark.createDataFrame(
        [(name, name) for name in expected], "printed STRING, data_type STRING"
    )
    assert dict(documentation.repair_type_names(raw_df).collect()) == expected


def test_codebook_load_matches_csv_parser(spark, files):
    versions = sorted(
        documents(files, "codebook_csv"),
        key=lambda file: (file["fetched_at"], file["file_id"]),
    )
    current_ids = {
        file["subject"]: file["file_id"]
        for file in versions
        if parse_csv_records(file["body"], "|")
    }
    expected = [
        (
            file["file_id"],
            file["subject"],
            code or None,
            text or None,
            file["file_id"] == current_ids[file["subject"]],
        )
        for file in versions
        for code, text in parse_csv_records(file["body"], "|")
    ]
    assert collect_multiset(documentation.codebook_load(spark, files)) == to_multiset(
        *expected
    )


def test_dictionary_load_matches_csv_parser(spark, files):
    expected = [
        (file["file_id"], file["subject"], pos)
        + tuple(None if text in ("", "NULL", "null") else text for text in record)
        + (Field.declared(*record).parse_as,)
        for file in documents(files, "dictionary_csv")
        for pos, record in enumerate(parse_csv_records(file["body"], ","), 1)
    ]
    assert collect_multiset(documentation.dictionary_load(spark, files)) == to_multiset(
        *expected
    )


def test_first_matching_keyword_determines_parse_type():
    expected = {
        "datetime": "date",
        "POINT": "integer",
        "Timestamp": "timestamp",
        "TIME": "time",
    }
    expected |= {"CLOB": "text", None: "text"}
    assert {
        name: Field.declared("field", name).parse_as for name in expected
    } == expected


def test_failed_fetch_does_not_overwrite_lookup(spark, tmp_path, output):
    bodies = [
        "code|description\nOLD|Old",
        "code|description\nNA|First\nNA|Second\n|Blank",
        "<html>Busy</html>",
        None,
    ]
    versions = [
        {
            "kind": "codebook_csv",
            "subject": "parties",
            "body": body,
            "fetched_at": datetime(2024, month, 1),
        }
        for month, body in enumerate(bodies, 1)
    ]
    documentation.codebook_load(
        spark, write_tables(tmp_path / "a", metadata_files=versions), output=output
    )
    documentation.codebook_load(
        spark, write_tables(tmp_path / "b", metadata_files=versions[2:]), output=output
    )
    lookup_df = Warehouse(spark, output).read("lookups/parties")
    assert [row.asDict() for row in lookup_df.collect()] == [
        {"party_code": "NA", "party": "First"}
    ]


def test_dictionary_driven_load_matches_line_parser(spark, sample_tables):
    schemas = {}
    lines = defaultdict(list)
    expected = []
    versions = documents(sample_tables, "dictionary_csv")
    for file in sorted(
        versions, key=lambda file: (file["fetched_at"], file["file_id"])
    ):
        if records := parse_csv_records(file["body"], ","):
            fields_by_name = {}
            for field in (
                Field.declared(*record)
                for record in records
                if record[0] not in ("", "NULL", "null")
            ):
                fields_by_name.setdefault(field.name, field)
            schemas[file["subject"]] = list(fields_by_name.values())
    for row in table_rows(sample_tables, "bulk_lines"):
        lines[row["dataset"], row["cycle_year"]].append(row)
    for (name, cycle), rows in lines.items():
        if name in schemas:
            dataset = replace(
                DATASETS[name],
                fields=[f for f in schemas[name] if f.name in DATASETS[name].columns],
            )
            latest_run_date = max(row["run_date"] for row in rows)
            parsed = (
                parse_line(row["raw_line"], dataset)
                for row in rows
                if row["run_date"] == latest_run_date
            )
            records = list(filter(None, parsed))
            loaded = [values for values, errors in records if not errors]
            for field in schemas[name]:
                non_null_values = [
                    values[field.name]
                    for values in loaded
                    if values.get(field.name) is not None
                ]
                total = (
                    sum(non_null_values)
                    if non_null_values and field.parse_as == "number"
                    else None
                )
                rejected_count = sum(field.name in errors for _, errors in records)
                expected.append(
                    (
                        name,
                        cycle,
                        field.name,
                        len(loaded),
                        len(non_null_values),
                        total,
                        rejected_count,
                    )
                )
    assert collect_multiset(
        dictionaries.dictionary_driven_load(spark, sample_tables)
    ) == to_multiset(*expected)


def test_cli_loads_with_revised_schema(spark, tmp_path, output):
    (tmp_path / "layouts").mkdir()
    dictionary = 'attribute,data_type\nCAND_ID,VARCHAR2(2)\nNOTE,DATE\nVote Share,"NUMBER(3,1)"\ncand_id,DATE\n,DATE\n'
    (tmp_path / "layouts/candidate_master.csv").write_text(dictionary)
    lines = [
        {"dataset": "candidate_master", "raw_line": raw}
        for raw in (b"H1|2.45", b"H22|1", b"H33|100")
    ]
    lines += [
        {"dataset": "candidate_master", "cycle_year": cycle, "raw_line": b""}
        for cycle in (2020, 2022)
    ]
    tables = write_tables(tmp_path / "in", bulk_lines=lines)
    options = f"--dictionaries {tmp_path}/layouts --absent NOTE --cycles 2022 2024 --save {tmp_path}/totals".split()
    cli.main(["dictionary_driven_load", tables, "--output", output, *options])
    assert collect_multiset(
        spark.read.parquet(f"{tmp_path}/totals").drop("dataset")
    ) == to_multiset(
        *(
            [2022, attribute, 0, 0, None, 0]
            for attribute in ("cand_id", "note", "vote share")
        ),
        [2024, "cand_id", 1, 1, None, 2],
        [2024, "note", 1, 0, None, 0],
        [2024, "vote share", 1, 1, 2.5, 1],
    )
    assert Warehouse(spark, output).read("documentation/undocumented").count() == 9
