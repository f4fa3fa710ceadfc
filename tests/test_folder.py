"""Tests for listing and decoding files in the source folder. Corrupt files are synthetic."""

import bz2
import codecs
import gzip
import io
import json
import os
from datetime import datetime

import pyarrow as pa
import pytest

from chartline.sources import folder
from chartline.sources.documents import parse_files
from chartline.sources.file_access import decode, open_filesystem
from chartline.sources.folder import read_folder, read_new_files
from tests.support.builders import document, read_rows, write_folder
from tests.support.compare import assert_same_rows, values_of

TEXT = (
    json.dumps(document("é \N{FACE WITH THERMOMETER}"), ensure_ascii=False, indent=1)
    + "\r\n"
)
ENCODED_FILES = {
    "plain.gz": TEXT.encode(),
    "marked": codecs.BOM_UTF8 + TEXT.encode(),
    "little": codecs.BOM_UTF16_LE + TEXT.encode("utf-16-le"),
    "big": codecs.BOM_UTF16_BE + TEXT.encode("utf-16-be"),
    "unmarked": TEXT.encode("utf-16-be"),
    "wide": TEXT.encode("utf-32"),
    "a.json.gz": gzip.compress(TEXT.encode()),
    "both.json": gzip.compress(TEXT.encode("utf-16")),
    "a.json.bz2": bz2.compress(TEXT.encode()),
    "a.json.zst": pa.compress(TEXT.encode(), "zstd", asbytes=True),
}


@pytest.mark.parametrize(
    "seconds", [folder.WALK_SECONDS, 0], ids=["one task", "level by level"]
)
def test_read_folder_matches_archived_files(
    spark, awkward_lake, tmp_path, monkeypatch, seconds
):
    monkeypatch.setattr(folder, "WALK_SECONDS", seconds)
    files = read_rows(awkward_lake, "timeline_files")
    root = tmp_path / "odd [root] {a,b} 100%"
    for file in files:
        write_folder(root, {file["path"]: file["content"]}, file["modified_at"])
    assert_same_rows(read_folder(spark, f"{root}/"), files)


def test_read_folder_skips_only_marker_files(spark, tmp_path):
    names = [
        "_u.json",
        ".d.json",
        "_dir/x.json",
        "2024-03-01T10:30:00.json",
        "a:b/c",
        "x.crc",
    ]
    markers = ["_SUCCESS", "deep/_SUCCESS", ".part-0.json.crc", "deep_$folder$"]
    root = write_folder(tmp_path, {**dict.fromkeys(names + markers, "{}"), "empty": ""})
    assert values_of(read_folder(spark, root), "path") == sorted([*names, "empty"])


def test_read_folder_raises_on_missing_root(spark, tmp_path):
    with pytest.raises(Exception, match="nowhere"):
        read_folder(spark, f"{tmp_path}/nowhere")


def test_compression_and_encoding_are_detected_from_content(spark, tmp_path):
    corrupt_files = {
        "cut.gz": ENCODED_FILES["a.json.gz"][:-9],
        "latin": '{"eventId": "é"}'.encode("latin-1"),
    }
    parsed_df = parse_files(
        read_folder(spark, write_folder(tmp_path, ENCODED_FILES | corrupt_files))
    )
    assert values_of(parsed_df, "path", "status", "content") == sorted(
        [(name, "ok", TEXT) for name in ENCODED_FILES]
        + [(name, "unreadable", None) for name in corrupt_files]
    )


def test_decode_splits_only_on_line_feeds_and_yields_at_least_one_row():
    lines = ['{"a": "\N{LINE SEPARATOR}"}\r\n', "{bad\n", "[]"]
    compressed = gzip.compress("\n \n".join(lines).encode("utf-16"))
    assert list(decode(io.BytesIO(compressed), line_delimited=True)) == lines
    assert list(decode(io.BytesIO(compressed[:-4]), line_delimited=True))[-1] is None
    assert list(decode(io.BytesIO(b"\n"), line_delimited=True)) == [""]


def test_storage_error_is_not_treated_as_corrupt_file():
    class FailingStream(io.BytesIO):
        def read(self, size=None):
            raise ConnectionResetError

    with pytest.raises(RuntimeError, match="the store failed"):
        list(decode(FailingStream()))


def test_reads_many_backdated_files_without_opening_known_files(spark, tmp_path):
    new_paths = [f"by hand/{index % 7}/50%+[x] {index}" for index in range(10_050)]
    write_folder(tmp_path, dict.fromkeys(new_paths, "{}"), datetime(2020, 1, 1))
    write_folder(
        tmp_path, {"known": "{}", "as old as the known": "{}"}, datetime(2024, 1, 1)
    )
    known_paths_df = spark.createDataFrame([("known",), ("gone",)], "path string")
    files_df = read_new_files(spark, str(tmp_path), known_paths_df)
    # Move the known file after it has been listed, so any attempt to open it fails.
    os.rename(tmp_path / "known", tmp_path / "moved")
    assert values_of(files_df, "path") == sorted([*new_paths, "as old as the known"])


def test_local_path_preserves_special_characters():
    assert open_filesystem("file:/lake/100% a#b?c")[1] == "/lake/100% a#b?c"
