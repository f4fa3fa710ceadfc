"""Tests for reading, classifying and repacking source files. Corrupt files are synthetic."""

import json
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from pathlib import Path

from pyspark.sql.types import ArrayType, StructType

from chartline.functions import json_scan
from chartline.plans.files import health, repack, structure
from chartline.plans.ingest.raw import run_ingest
from chartline.schemas import DOCUMENT, HEADER, SOURCE_FILE
from chartline.sources import lake
from chartline.sources.documents import explode_documents, parse_files
from chartline.sources.folder import read_folder, read_inferred
from tests.support import by_hand
from tests.support.builders import (
    document,
    create_df,
    read_rows,
    source_file,
    write_folder,
)
from tests.support.compare import assert_same_rows, values_of

CONTENTS_BY_STATUS = {
    "ok": [
        "{}",
        "[]",
        ' \n[{"tenantId": 1}, {"other": [1]}]\r\n',
        '{"eventId": {"a": 1}}',
    ],
    "blank": ["", " \t\r\n"],
    "malformed": [
        "{bad",
        '[{"eventId": "a"}, {',
        "{'a': 1}",
        '{"a": NaN}',
        "[{},]",
        '"cut',
        "\f",
    ],
    "not_documents": [
        "null",
        "0",
        '"text"',
        "[{}, null]",
        '[{}, "end"]',
        "[[{}]]",
        "[1] {}",
    ],
    "misfit": [
        '{"tenantId": "33"}',
        '[{}, {"event": {"diagnosis": {}}}] x',
        '{"tenantId": 1.0}',
    ],
    "trailing": [
        "{} {}",
        "{},{}",
        "[{}]\n-- done --",
        "[{}]}",
        "[{}],[{}]",
        '[{}], "a": 1',
        "{}]",
    ],
}
CONTENTS_BY_STATUS["trailing"] += ["{}],[]]}", '[{}],[]],"more":[1']


def create_files_df(spark, contents):
    return create_df(spark, [source_file(text, text) for text in contents], SOURCE_FILE)


def test_parse_files_assigns_expected_status(spark):
    expected = {
        text: status for status, texts in CONTENTS_BY_STATUS.items() for text in texts
    }
    parsed_df = parse_files(create_files_df(spark, expected))
    assert dict(parsed_df.select("content", "status").collect()) == expected


def test_number_in_string_field_preserves_source_text(spark):
    numbers = [
        "10",
        "10.0",
        "10.50",
        "1e1",
        "-0",
        "123456789012345678901234567890",
        "0.0001",
    ]
    expected = {
        f'{{"eventId": {number}, "tenantId": -0}}': number for number in numbers
    }
    docs_df = explode_documents(
        parse_files(create_files_df(spark, expected)), "content"
    )
    assert dict(docs_df.select("content", "eventId").collect()) == expected


def test_object_in_string_field_is_unaffected_by_sibling_documents(spark):
    doc_json = (
        '{"eventId": "a", "eventTypeName": {"code": 5, "title": [{"name": 1.25}, "}"]}}'
    )
    texts = [
        doc_json,
        f'[{doc_json}, {{"eventId": 1.25}}]',
        f'[{{"other": 1e3}}, {doc_json}]',
    ]
    docs_df = explode_documents(parse_files(create_files_df(spark, texts))).filter(
        "eventId = 'a'"
    )
    assert (
        values_of(docs_df, "eventTypeName")
        == ['{"code":5,"title":[{"name":1.25},"}"]}'] * 3
    )


def test_parsing_matches_reference_implementation(spark, any_lake):
    expected = [
        {"path": file["path"], **doc}
        for file in read_rows(any_lake, "timeline_files")
        for doc in by_hand.documents(file["content"])
    ]
    parsed_df = parse_files(lake.read_archived_files(spark, any_lake))
    assert_same_rows(explode_documents(parsed_df, "path"), expected)


def test_resent_files_are_grouped_by_content(spark, any_lake):
    arrivals = defaultdict(list)
    for file in read_rows(any_lake, "timeline_files"):
        arrivals[file["content"]].append((file["modified_at"], file["path"]))
    expected = [
        (
            min(copies)[1],
            max(copies)[1],
            len(copies),
            (len(copies) - 1) * len(by_hand.documents(content)),
        )
        for content, copies in arrivals.items()
        if len(copies) > 1
    ]
    resent_df = health.resent_source_files(spark, any_lake).drop("digest")
    assert expected
    assert values_of(resent_df, *resent_df.columns) == sorted(expected)


def test_schema_inference_exposes_undeclared_fields_and_corrupt_files(spark, tmp_path):
    files = {
        "dt=1/a.json": [document("a") | {"channel": "web"}, document("b")],
        "b": "{bad",
    }
    inferred_df = read_inferred(spark, write_folder(tmp_path, files))
    assert "dt" not in inferred_df.columns
    assert values_of(inferred_df, "eventId", "channel", "_corrupt_record") == [
        (None, None, "{bad"),
        ("a", "web", None),
        ("b", None, None),
    ]


def test_classify_files_quarantines_invalid_files(spark, any_lake, tmp_path):
    files = read_rows(any_lake, "timeline_files")
    statuses = [by_hand.classify_content(file["content"])[0] for file in files]
    status_df = health.classify_files(
        lake.read_archived_files(spark, any_lake), f"{tmp_path}/files"
    )
    assert_same_rows(
        status_df,
        [
            {
                "path": file["path"],
                "status": status,
                "documents": len(by_hand.documents(file["content"])),
                "size_bytes": len(file["content"].encode()),
            }
            for file, status in zip(files, statuses)
        ],
    )
    quarantined_df = spark.read.parquet(f"{tmp_path}/files/verdict=quarantined")
    assert values_of(quarantined_df, "path", "status", "content") == sorted(
        (file["path"], status, file["content"])
        for file, status in zip(files, statuses)
        if status != "ok"
    )


def test_run_ledger_follows_weekday_schedule(spark, any_lake):
    pending_files = read_rows(any_lake, "timeline_files")
    run_at, total_docs, expected = datetime(2022, 12, 1, 1, 25), 0, []
    while pending_files:
        run_at += timedelta(days=3 if run_at.weekday() == 4 else 1)
        batch = [
            file["content"] for file in pending_files if file["modified_at"] < run_at
        ]
        pending_files = [
            file for file in pending_files if file["modified_at"] >= run_at
        ]
        counts = [len(by_hand.documents(content)) for content in batch]
        total_docs += sum(counts)
        if batch or expected:
            size = sum(len(content.encode()) for content in batch)
            expected.append(
                (run_at, len(batch), size, counts.count(0), sum(counts), total_docs)
            )
    ledger_df = health.ingest_run_ledger(spark, any_lake)
    assert values_of(ledger_df, *ledger_df.columns) == expected


def walk_json_values(value, path=None):
    if path is not None:
        yield path, value
    if isinstance(value, dict):
        for name, child in value.items():
            yield from walk_json_values(
                child, name if path is None else f"{path}.{name}"
            )
    elif isinstance(value, list):
        for child in value:
            yield from walk_json_values(child, f"{path}[]")


def test_inferred_schema_lists_every_field_path(spark, any_lake):
    types_by_path = defaultdict(set)
    non_null_counts = Counter()
    for file in read_rows(any_lake, "timeline_files"):
        for obj in by_hand.classify_content(file["content"])[1]:
            values = list(walk_json_values(obj))
            non_null_counts.update(
                {path for path, value in values if value is not None}
            )
            for path, value in values:
                types_by_path[path] |= (
                    set() if value is None else {by_hand.infer_json_type(value)}
                )

    def merge_types(types: set) -> str:
        return (
            min(types) if len(types) == 1 or types == {"double", "long"} else "string"
        )

    fields_df = structure.infer_document_schema(spark, any_lake)
    assert values_of(fields_df, *fields_df.columns) == sorted(
        (path, ",".join(sorted(types)), merge_types(types), non_null_counts[path])
        for path, types in types_by_path.items()
    )


def departures(value, data_type, path=""):
    if isinstance(data_type, StructType) and isinstance(value, dict):
        for name, child in value.items():
            if name in data_type.names:
                yield from departures(child, data_type[name].dataType, f"{path}.{name}")
            else:
                yield f"{path}.{name}"[1:], "undeclared"
    elif isinstance(data_type, ArrayType) and isinstance(value, list):
        for child in value:
            yield from departures(child, data_type.elementType, f"{path}[]")
    elif not by_hand.fits(value, data_type):
        yield path[1:], "wrong_kind"


def test_schema_drift_is_counted_by_month(spark, any_lake):
    paths_by_drift = defaultdict(list)
    for file in read_rows(any_lake, "timeline_files"):
        month = file["modified_at"].date().replace(day=1)
        for obj in by_hand.classify_content(file["content"])[1]:
            for violation in set(departures(obj, DOCUMENT)):
                paths_by_drift[(month, *violation)].append(file["path"])
    drift_df = structure.schema_drift(spark, any_lake)
    assert values_of(drift_df, *drift_df.columns) == sorted(
        (*key, len(paths), len(set(paths)), min(paths))
        for key, paths in paths_by_drift.items()
    )


def test_recovery_returns_complete_valid_objects_before_corruption(spark):
    a = '{"eventId": "a"}'
    b = '{"eventId": "b"}'
    invalid_doc = '{"tenantId": "x"}'
    expected = {
        f"[{a}, {b}]": [],
        f"{a}\n-- done --": [],
        f"{a}{b}": [(1, "b")],
        f"[{a}] [{invalid_doc}, {b}] junk {a}": [(2, "b")],
        f'[{a}, {b}, {{"eventId": "c': [(0, "a"), (1, "b")],
        f"[{a} {b}]": [(0, "a")],
        f"[{a},] {b}": [(0, "a")],
        f"[{invalid_doc}, {a}]": [(1, "a")],
        f'[{a}, "stray", [{a}], {b}]': [(0, "a"), (1, "b")],
        f"7 [ ] null {b}": [(0, "b")],
        f"{a}, {b}": [],
        "[": [],
    }
    lost_docs_df = repack.find_lost_documents(create_files_df(spark, expected))
    assert values_of(lost_docs_df, "path", "doc_number", "eventId") == sorted(
        (text, *entry) for text, recovered in expected.items() for entry in recovered
    )


def recover_complete_objects(content: str) -> list[dict]:
    """Recover objects by closing each malformed array at the last offset that yields valid JSON."""
    objects, rest = [], content
    while rest := rest.lstrip(by_hand.JSON_WHITESPACE):
        repairs = (
            rest[:end] + "]" for end in range(len(rest), 0, -1) if rest[end - 1] == "}"
        )
        for candidate in (rest, *repairs):
            try:
                value, end = by_hand.decode(candidate)
                break
            except ValueError:
                continue
        else:
            break
        objects += value if isinstance(value, list) else [value]
        rest = candidate[end:]
    return [obj for obj in objects if isinstance(obj, dict)]


def test_recovered_documents_load_without_loss(spark, any_lake, tmp_path):
    expected = [
        (file["path"], doc_number, by_hand.typed(obj))
        for file in read_rows(any_lake, "timeline_files")
        if by_hand.classify_content(file["content"])[0] != "ok"
        for doc_number, obj in enumerate(recover_complete_objects(file["content"]))
        if doc_number >= len(by_hand.documents(file["content"])) and by_hand.fits(obj)
    ]
    output_dir = f"{tmp_path}/recovered"
    recovered_df = repack.recover_documents(
        lake.read_archived_files(spark, any_lake), output_dir
    )
    assert expected
    assert_same_rows(
        recovered_df,
        [
            {
                "path": path,
                "doc_number": doc_number,
                **{name: doc[name] for name in HEADER},
            }
            for path, doc_number, doc in expected
        ],
    )
    reloaded_df = parse_files(read_folder(spark, output_dir))
    assert set(values_of(reloaded_df, "status")) == {"ok"}
    assert_same_rows(explode_documents(reloaded_df), [doc for _, _, doc in expected])


def test_repacking_preserves_all_fields_and_values(spark, any_lake, tmp_path):
    files_by_month = defaultdict(list)
    for file in read_rows(any_lake, "timeline_files"):
        month = file["modified_at"].date().replace(day=1)
        files_by_month[month].append(by_hand.loaded_objects(file["content"]))
    summary_df = repack.pack_by_month(
        lake.read_archived_files(spark, any_lake), f"{tmp_path}/lines"
    )

    expected = []
    for month, files in files_by_month.items():
        objects = [obj for file in files for obj in file]
        output_files = list(
            Path(f"{tmp_path}/lines/month_start={month}").glob("part-*")
        )
        lines = [
            line.decode()
            for file in output_files
            for line in file.read_bytes().splitlines()
        ]
        reloaded = [by_hand.decode(line)[0] for line in lines]
        assert sorted(map(json.dumps, reloaded)) == sorted(map(json.dumps, objects))
        assert len(output_files) <= len(files)
        expected.append(
            {
                "month_start": month,
                "source_files": len(files),
                "empty_files": files.count([]),
                "documents": len(objects),
                "events": len(
                    {by_hand.typed(obj)["eventId"] for obj in objects} - {None}
                ),
                "output_files": len(output_files),
            }
        )
    assert_same_rows(summary_df, expected)


def test_repacked_files_are_ingested_without_loss(spark, any_lake, workspace, tmp_path):
    repack.pack_by_month(lake.read_archived_files(spark, any_lake), f"{tmp_path}/lines")
    locations = f"{tmp_path}/lines", workspace.folder("t")
    table = run_ingest(spark, workspace.database, "t", *locations, line_delimited=True)
    files = read_rows(any_lake, "timeline_files")
    documents = [doc for file in files for doc in by_hand.documents(file["content"])]
    assert_same_rows(table.read(), [by_hand.flat_record(doc) for doc in documents])


def test_valid_files_skip_python_fallback(spark, tmp_path, monkeypatch):
    def fail_if_called(text):
        raise ValueError(f"{text} reached Python")

    original = json_scan._per_text
    monkeypatch.setattr(
        json_scan, "_per_text", lambda _, *args: original(fail_if_called, *args)
    )
    valid_contents = [
        [document(f"e{n}", n) | {"new": [n, n / 7 + 0.1]}] * 2 for n in range(50)
    ]
    files_df = create_files_df(spark, map(json.dumps, valid_contents))
    new_field_df = structure.infer_fields(files_df).filter("field_path = 'new[]'")
    assert values_of(new_field_df, "kinds", "documents") == [("double,long", 100)]
    assert values_of(
        structure.detect_schema_drift(files_df), "field_path", "files"
    ) == [("new", 50)]
    assert values_of(
        repack.pack_by_month(files_df, f"{tmp_path}/lines"), "documents"
    ) == [100]


def test_files_unparseable_in_jvm_are_still_processed(spark, tmp_path):
    nested_json = '{"deep": ' + "[" * 100 + "1.0" + "]" * 100 + "}"
    files_df = create_files_df(
        spark, [f"[{{}}, {nested_json}]", '{"a:1.5,b": 1, "a:1.5,b": "twice"}']
    )
    fields_df = structure.infer_fields(files_df).filter("kinds <> 'array'")
    assert values_of(fields_df, "field_path", "kinds") == [
        ("a:1.5,b", "string"),
        ("deep" + "[]" * 100, "double"),
    ]
    assert values_of(structure.detect_schema_drift(files_df), "field_path") == [
        "a:1.5,b",
        "deep",
    ]
    repack.pack_by_month(files_df, f"{tmp_path}/lines")
    assert nested_json in values_of(spark.read.text(f"{tmp_path}/lines"), "value")
