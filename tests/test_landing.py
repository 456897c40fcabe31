"""Tests for reading landing folders: block reads, CSV dialects and per-file validation status."""

import pytest

from sunsieve.operators.catalog import infer_catalogs, get_plant_folders
from sunsieve.operators.csv_scan import CsvScan
from sunsieve.plans.discovery import find_unloaded_files
from sunsieve.plans.loading import open_exports
from sunsieve.sources.landing import LandingFolders, _chunk_into_arrays
from tests.small_plant import write_files
from tests.support import collect_sorted_rows, table


def test_trailing_non_utf8_byte_determines_encoding_of_whole_file(spark, tmp_path):
    files = {
        "1/a.csv": "\n\ufeffx",
        "1/b.csv": "\ufeffñ,a;b,c\n".encode() + b"1\n" * 50 + b"\xf1",
    }
    landing = LandingFolders(spark, write_files(tmp_path, files), block_bytes=16)
    scanned_df = CsvScan(landing, landing.files()).files()
    assert collect_sorted_rows(
        scanned_df, "file_path", "encoding", "has_bom", "separator", "header"
    ) == [
        ("a.csv", "UTF-8", False, ";", ["\ufeffx"]),
        ("b.csv", "ISO-8859-1", True, ",", ["Ã±", "a;b", "c"]),
    ]


def test_folder_maps_to_plant_by_exact_unique_code(spark, tmp_path):
    plant_rows = [
        {"plant_name": "Huerta"},
        {"plant_code": "1"},
        *[{"plant_code": "twins"}] * 2,
    ]
    plants_df = table(
        spark, "plants", *(row | {"plant_id": i} for i, row in enumerate(plant_rows, 1))
    )
    root = write_files(
        tmp_path, {f"{name}/a.csv": "" for name in "huerta HUERTA 1 7 twins".split()}
    )
    listing_df = LandingFolders(spark, root, codes=get_plant_folders(plants_df)).files()
    assert collect_sorted_rows(listing_df, "folder", "plant_id", "folder_verdict") == [
        ("1", 2, None),
        ("7", 7, None),
        ("HUERTA", None, "UNKNOWN_FOLDER"),
        ("huerta", 1, None),
        ("twins", None, "SHARED_FOLDER"),
    ]


def test_catalog_is_inferred_from_first_file_with_header(spark, tmp_path):
    files = {
        "1/0/a.csv": "t;x",
        "1/a.csv": "\n",
        "1/b.CSV": 't;" Temp [°C]";TEMP;',
        "1/c.csv": "t;y",
    }
    landing = LandingFolders(spark, write_files(tmp_path, files))
    catalog_df = infer_catalogs(landing, table(spark, "plants", {}))
    assert collect_sorted_rows(catalog_df, "sensor_pos", "label", "column_name") == [
        (1, "Temp [°C]", "temp"),
        (2, "TEMP", "temp_2"),
        (3, "", "col_raw_"),
    ]


def test_blocks_are_chunked_lazily():
    block = bytes(1 << 20)
    block_iter = iter([block, None, block, block, block, b""])
    arrays = _chunk_into_arrays(block_iter)
    assert next(arrays).to_pylist() == [block, None, block]
    assert next(block_iter) == block
    assert [array.to_pylist() for array in arrays] == [[block, b""]]
