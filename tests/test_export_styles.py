"""Tests for quoted line breaks and empty columns in sensor exports, using synthetic files."""

import csv
import io
from random import Random

import pytest

from sunsieve.operators.csv_scan import CsvScan
from sunsieve.sources.landing import ExportStyle, LandingFolders, LandingTable
from tests.small_plant import write_files
from tests.support import collect_sorted_rows, table

FIELDS = [
    "",
    "7",
    '5" ñ',
    '""',
    '"a\nb"',
    '"\r\n\n"',
    '"x""\n""y"',
    '";\n,"',
    '"1\n2\n3\n4\n5\n6"',
]


def make_multiline_export(rng, separator):
    lines = [separator.join(rng.choices(FIELDS, k=3)) for _ in range(30)]
    header = separator.join(['"Fecha\ny hora"', '"Temp.\n[°C]"', "x", "y"])
    return rng.choice(["\n", "\r\n"]).join(["", header, *lines]) + rng.choice(
        ["", "\n"]
    )


def parse_with_csv_reader(text, separator):
    reader = csv.reader(io.StringIO(text, newline=""), delimiter=separator)
    line_no = 1
    for cells in reader:
        if cells:
            yield line_no, cells
        line_no = reader.line_num + 1


@pytest.mark.parametrize("kind, block_bytes", [("folders", 3), ("table", 40)])
def test_records_match_csv_reader_regardless_of_block_boundaries(
    spark, tmp_path, kind, block_bytes
):
    rng = Random(block_bytes)
    style = ExportStyle(multiline=True)
    csv_texts = {
        f"{file_id}{sep}.csv": make_multiline_export(rng, sep)
        for file_id, sep in enumerate(",;,;")
    }
    files = [
        {"file_id": file_id, "file_path": name, "file_bytes": text.encode(encoding)}
        for file_id, (name, text) in enumerate(csv_texts.items())
        for encoding in ["utf-8-sig" if file_id < 2 else "latin-1"]
    ]
    landing = LandingTable(table(spark, "landing_files", *files), block_bytes, style)
    if kind == "folders":
        root = write_files(
            tmp_path, {f"1/{file['file_path']}": file["file_bytes"] for file in files}
        )
        landing = LandingFolders(spark, root, block_bytes, style=style)
    scan = CsvScan(landing, landing.files())
    expected_records = {
        name: list(parse_with_csv_reader(text, name[1]))
        for name, text in csv_texts.items()
    }
    assert collect_sorted_rows(scan.files(), "file_path", "header") == [
        (name, header) for name, ((_, header), *_) in expected_records.items()
    ]
    assert collect_sorted_rows(scan.rows(), "file_path", "line_no", "cells") == [
        (name, *record)
        for name, (_, *data_records) in expected_records.items()
        for record in data_records
    ]
