"""The ingest that infers the types of undeclared fields."""

import json
from collections import defaultdict

from chartline.operators.flatten import RECORD_COLUMNS
from chartline.plans.ingest import typed
from chartline.schemas import DOCUMENT
from tests.support import by_hand
from tests.support.builders import read_rows, source_file, write_folder, write_lake
from tests.support.compare import collect_rows, values_of

FILES = {
    "a": '{"n": -0, "x": 1, "mix": 1.50, "flag": true, "day": "2024-01-01", "none": null, "e": {}}',
    "b": '[{"x": 1e1, "mix": {"k": [10.0, -0, "é"], "a": 1}},'
    '{"o": {"Id": 1, "id": [[2], []], "a b": {}}}]',
    "c": '{"mix": "1.50", "big": 9223372036854775808, "path": "mine",'
    '"l": [{"v": 1}, null, {"v": "x"}]}',
    "d": '{"n": "lost", "n": 2, "event": {"inner": 1}} trailing',
    "misfit": '{"tenantId": "33", "n": "would make it text"}',
}


def as_json(value) -> str:
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(f"{as_json(key)}:{as_json(value[key])}" for key in value)
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(as_json, value)) + "]"
    if isinstance(value, by_hand.RawNumber):
        return str(value)
    return json.dumps(value, ensure_ascii=False)


def extract_scalars(value, schema_path, field_path):
    if isinstance(value, dict):
        return [
            (child, (*schema_path, key), f"{field_path}.{key}")
            for key, child in value.items()
        ]
    if isinstance(value, list):
        return [
            (child, (*schema_path, None), f"{field_path}[{i}]")
            for i, child in enumerate(value)
        ]
    return []


def reference_scalars(data_dir) -> list[tuple]:
    documents = {
        (file["path"], doc_index): {
            key: doc[key] for key in doc if key not in DOCUMENT.names
        }
        for file in read_rows(data_dir, "timeline_files")
        for doc_index, doc in enumerate(by_hand.loaded_objects(file["content"]))
    }
    types_by_path = defaultdict(set)
    queue = [(doc, (), "") for doc in documents.values()]
    for value, schema_path, field_path in queue:
        types_by_path[schema_path] |= (
            set() if value is None else {by_hand.infer_json_type(value)}
        )
        queue += extract_scalars(value, schema_path, field_path)

    def iter_scalars(value, schema_path, field_path):
        if value is None:
            return
        if types_by_path[schema_path] in ({"struct"}, {"array"}):
            for child in extract_scalars(value, schema_path, field_path):
                yield from iter_scalars(*child)
        elif types_by_path[schema_path] == {"boolean"}:
            yield field_path[1:], value, None, None, None
        elif types_by_path[schema_path] == {"long"}:
            yield field_path[1:], None, None, int(value), None
        elif types_by_path[schema_path] <= {"long", "double"}:
            yield field_path[1:], None, None, None, float(value)
        else:
            yield field_path[1:], None, (
                value if type(value) is str else as_json(value)
            ), None, None

    rows = [
        (*key, *scalar)
        for key in documents
        for scalar in iter_scalars(documents[key], (), "")
    ]
    return sorted(rows, key=lambda row: row[:3])


def test_scalars_match_reference_implementation(spark, any_lake):
    result_df = typed.ingest_typed_columns(spark, any_lake)
    assert values_of(result_df, *result_df.columns) == reference_scalars(any_lake)


def test_mixed_type_fields_preserve_original_literals(spark, tmp_path):
    data_dir = write_lake(
        tmp_path, timeline_files=[source_file(*file) for file in FILES.items()]
    )
    result_df = typed.ingest_typed_columns(spark, data_dir)
    assert values_of(result_df, *result_df.columns) == reference_scalars(data_dir)
    mixed_values = values_of(result_df.filter("field_path = 'mix'"), "string_value")
    assert mixed_values == ["1.50", "1.50", '{"k":[10.0,-0,"é"],"a":1}']


def test_inferred_schema_merges_types_across_documents(spark, workspace, tmp_path):
    ingest_args = (
        workspace.database,
        "t",
        write_folder(tmp_path / "in", FILES),
        workspace.folder("t"),
    )
    inferred_df = (
        typed.run_typed_ingest(spark, *ingest_args).read().drop(*RECORD_COLUMNS)
    )
    assert dict(inferred_df.drop(*typed.LINEAGE_COLUMNS).dtypes) == {
        "big": "double",
        "day": "string",
        "e": "string",
        "flag": "boolean",
        "l": "array<struct<v:string>>",
        "mix": "string",
        "n": "bigint",
        "none": "string",
        "o": "struct<Id:bigint,a_b:string,id_:array<array<bigint>>>",
        "path_": "string",
        "x": "double",
    }
    assert collect_rows(inferred_df.filter("path = 'c'").select("l")) == [
        {"l": [{"v": "1"}, None, {"v": "x"}]}
    ]
