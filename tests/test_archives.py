"""Test archive naming, download, ingestion and validation. The corrupt files are synthetic."""

import gzip
import io
import urllib.error
import urllib.request

import pytest

from hourmill import Warehouse
from hourmill.operators.hours import hours_between, build_manifest
from hourmill.quality.raw_layer import find_corrupt_hours, hours_to_refetch
from tests.support import at, lines, collect_rows, collect_values

VALID_GZIP = gzip.compress(b"first\n\nlast without a line feed")


def hours(spark, first, last):
    return hours_between(
        spark, at(f"2024-03-01T{first:02}"), at(f"2024-03-01T{last:02}")
    )


def write_file(path, content):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)


def test_manifest_zero_pads_hours_in_storage_paths_but_not_source_urls(spark):
    manifest_df = build_manifest(
        hours(spark, 5, 5), "http://host/", "raw-bucket", "x/raw", "x/clean"
    )
    assert collect_rows(manifest_df.drop("archive_hour")) == [
        (
            "http://host/2024-03-01-5.json.gz",
            "x/raw/2024-03-01/05/events.json.gz",
            "s3://raw-bucket/x/raw/2024-03-01/05/events.json.gz",
            "s3://raw-bucket/x/clean/2024-03-01/05/events.parquet",
            "/x/clean/2024-03-01/05/events.parquet",
        )
    ]
    with pytest.raises(ValueError, match="suffix"):
        build_manifest(
            hours(spark, 5, 5),
            "http://host",
            "b",
            "raw",
            "clean",
            file_name="events.csv",
        )


def make_http_error(code):
    return urllib.error.HTTPError("http://host/a", code, "refused", None, None)


def test_corrupt_files_are_listed_for_refetch(spark, tmp_path):
    wrong_checksum = VALID_GZIP[:-8] + bytes(4) + VALID_GZIP[-4:]
    for hour, content in enumerate(
        [VALID_GZIP, VALID_GZIP[: len(VALID_GZIP) // 2], b"", wrong_checksum]
    ):
        write_file(tmp_path / f"2024-03-01/{hour:02}/events.json.gz", content)
    warehouse = Warehouse.temporary(spark, raw_root=str(tmp_path))

    check_results = [row[1:] for row in collect_rows(find_corrupt_hours(warehouse))]

    assert check_results == [("sound", 3)] + [("damaged", None)] * 3
    refetch_hours = collect_values(hours_to_refetch(warehouse).read(), "archive_hour")
    assert [hour.hour for hour in refetch_hours] == [1, 2, 3]
