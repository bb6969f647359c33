"""Naive single-process reference implementations for logic that has no SQL equivalent."""

from __future__ import annotations

import csv
import io
import re
import zipfile
import zlib
from collections.abc import Collection, Iterable, Iterator
from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal
from html.parser import HTMLParser

import numpy as np
import pyarrow.parquet as pq

from warchest.datasets import DATASETS, Dataset


def table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def repaired(raw: bytes) -> str:
    return (
        raw.decode(errors="ignore")
        .replace("\N{REPLACEMENT CHARACTER}", "")
        .removesuffix("\r")
    )


def parse_line(raw: bytes, dataset: Dataset) -> tuple[dict, list[str]] | None:
    """Return a line's typed values and the names of fields that exceed their size, or None if it is blank."""
    cleaned = re.sub(r"""["']|,(?=\|)""", "", repaired(raw))
    if not cleaned.strip(" "):
        return None
    values = dict.fromkeys(dataset.columns)
    oversized_fields = []
    for field, text in zip(dataset.fields, cleaned.split("|")):
        if field.parse_as == "text":
            values[field.name] = text or None
            if field.size is not None and len(text) > field.size:
                oversized_fields.append(field.name)
        elif field.parse_as == "date":
            values[field.name] = _parse_date(text)
        elif re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text, re.ASCII):
            step = Decimal(1).scaleb(-field.scale)
            number = Decimal(text).quantize(
                step, ROUND_HALF_UP, Context(prec=field.size, traps=[])
            )
            if number.is_nan():
                oversized_fields.append(field.name)
            else:
                values[field.name] = number
    return values, oversized_fields


def _parse_date(text: str) -> date | None:
    try:
        return (
            date(int(text[4:]), int(text[:2]), int(text[2:4]))
            if re.fullmatch("[0-9]{8}", text)
            else None
        )
    except ValueError:
        return None


def read_archive_lines(content: bytes) -> list[tuple[str, int, bytes]] | None:
    """Return (filename, line number, bytes) for each line of the top-level files, or None if the ZIP is unreadable."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            return [
                (member.filename, line_number, raw.removesuffix(b"\n"))
                for member in archive.infolist()
                if "/" not in member.filename
                for line_number, raw in enumerate(io.BytesIO(archive.read(member)), 1)
            ]
    except (zipfile.BadZipFile, zlib.error):
        return None


def parse_archive_path(path: str) -> tuple[Dataset, int] | None:
    parts = path.split("/")
    for dataset in DATASETS.values():
        if (
            len(parts) == 3
            and parts[1].isdigit()
            and parts[2] == f"{dataset.file_code}{parts[1][2:]}.zip"
        ):
            return dataset, int(parts[1])
    return None


def documents(data_dir: str, kind: str) -> Iterator[dict]:
    files = table_rows(data_dir, "metadata_files")
    return (
        file | {"body": file["body"] or ""} for file in files if file["kind"] == kind
    )


def parse_csv_records(body: str, delimiter: str) -> list[list[str]]:
    """Return the first two fields of each record, skipping the header."""
    records = [
        record
        for record in csv.reader(io.StringIO(body, newline=""), delimiter=delimiter)
        if record
    ]
    return [[*record, ""][:2] for record in records[1:]]


class _TableParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.rows: list[list[str]] = []
        self.in_cell = False

    def handle_starttag(self, tag, attrs):
        if tag == "tr":
            self.rows.append([])
        elif tag == "td":
            self.rows[-1].append("")
            self.in_cell = True

    def handle_endtag(self, tag):
        self.in_cell &= tag != "td"

    def handle_data(self, data):
        if self.in_cell:
            self.rows[-1][-1] += data


def parse_html_rows(body: str) -> list[list[str]]:
    """Return the cell text of each table row, skipping the first row."""
    parser = _TableParser()
    parser.feed(body)
    return [[" ".join(text.split()) for text in row] for row in parser.rows[1:]]


def find_connected_components(edges: Iterable[tuple]) -> set[frozenset]:
    """Return the connected components of the graph defined by ``edges``."""
    components: dict = {}
    for a, b in edges:
        smaller, larger = sorted(
            (components.setdefault(a, {a}), components.setdefault(b, {b})), key=len
        )
        larger |= smaller
        components.update(dict.fromkeys(smaller, larger))
    return set(map(frozenset, components.values()))


def exact_page_rank(edges: list[tuple]) -> dict:
    """Compute PageRank over (source, target, weight) edges by solving the linear system directly."""
    index = {
        node: i for i, node in enumerate({node for edge in edges for node in edge[:2]})
    }
    n = len(index)
    weights = np.zeros((n, n))
    for source, target, weight in edges:
        weights[index[target], index[source]] += weight
    weights[:, weights.sum(axis=0) == 0] = 1
    return dict(
        zip(
            index,
            np.linalg.solve(
                np.eye(n) - 0.85 * weights / weights.sum(axis=0), np.full(n, 0.15 / n)
            ),
        )
    )


def exact_harmonic_values(edges: Collection[tuple], anchors: dict) -> dict:
    """Solve the linear system in which ``anchors`` are fixed and every other node is the mean of its neighbours."""
    reachable = [
        node
        for nodes in find_connected_components(edges)
        if nodes & anchors.keys()
        for node in nodes
    ]
    index = {node: i for i, node in enumerate(reachable)}
    system = np.diag([float(node in anchors) for node in reachable])
    for node, neighbour in [*edges, *map(reversed, edges)]:
        if node in index and node not in anchors:
            system[index[node], [index[node], index[neighbour]]] += [1, -1]
    return dict(
        zip(
            reachable,
            np.linalg.solve(system, [anchors.get(node, 0) for node in reachable]),
        )
    )
