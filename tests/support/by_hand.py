"""Plain-Python reference implementation of the file and document processing rules."""

import json
import re
from datetime import date

from pyspark.sql.types import ArrayType, DataType, LongType, StringType

from chartline.schemas import DOCUMENT, HEADER, LEVELS, LOOKUPS, SIDES

JSON_WHITESPACE = " \t\r\n"


class RawNumber(str):
    """A JSON number that preserves its source text."""

    def is_long(self) -> bool:
        return bool(re.fullmatch(r"-?\d+", self)) and -(2**63) <= int(self) < 2**63


def _reject_json_constant(word):
    raise ValueError(word)


decode = json.JSONDecoder(
    parse_int=RawNumber, parse_float=RawNumber, parse_constant=_reject_json_constant
).raw_decode


def infer_json_type(value) -> str:
    if isinstance(value, RawNumber):
        return "long" if value.is_long() else "double"
    return {dict: "struct", list: "array", str: "string", bool: "boolean"}[type(value)]


def fits(value, kind: DataType = DOCUMENT) -> bool:
    if value is None or isinstance(kind, StringType):
        return True
    if isinstance(kind, LongType):
        return isinstance(value, RawNumber) and value.is_long()
    if isinstance(kind, ArrayType):
        return isinstance(value, list) and all(
            fits(item, kind.elementType) for item in value
        )
    return isinstance(value, dict) and all(
        fits(value.get(f.name), f.dataType) for f in kind
    )


def typed(value, kind: DataType = DOCUMENT):
    """Cast a schema-conforming value to the given data type."""
    if value is None:
        return None
    if isinstance(kind, StringType):
        return (
            str(value)
            if isinstance(value, str)
            else json.dumps(value, separators=(",", ":"))
        )
    if isinstance(kind, LongType):
        return int(value)
    if isinstance(kind, ArrayType):
        return [typed(item, kind.elementType) for item in value]
    return {field.name: typed(value.get(field.name), field.dataType) for field in kind}


def classify_content(content: str) -> tuple[str, list[dict]]:
    """Return a file's status and the raw objects in its first JSON value, schema-valid or not."""
    text = content.strip(JSON_WHITESPACE)
    if not text:
        return "blank", []
    try:
        value, end = decode(text)
    except ValueError:
        return "malformed", []
    objects = value if isinstance(value, list) else [value]
    if not all(isinstance(obj, dict) for obj in objects):
        return "not_documents", []
    if not all(map(fits, objects)):
        return "misfit", objects
    return ("trailing" if text[end:] else "ok"), objects


def loaded_objects(content: str) -> list[dict]:
    status, objects = classify_content(content)
    return objects if status in ("ok", "trailing") else []


def documents(content: str) -> list[dict]:
    return [typed(obj) for obj in loaded_objects(content)]


def at(value, path: str):
    for name in path.split("."):
        value = None if value is None else value.get(name)
    return value


def parse_date_prefix(text: str | None) -> date | None:
    match = re.match(r"([0-9]{4})-([0-9]{1,2})-([0-9]+)", text or "")
    try:
        return date(*map(int, match.groups())) if match and len(match[3]) <= 2 else None
    except ValueError:
        return None


def flat_record(doc: dict) -> dict:
    def join_field_values(name: str, path: str) -> str | None:
        elements = at(doc, f"event.{name}")
        values = [at(element, path) for element in elements or ()]
        text = ", ".join(str(value) for value in values if value is not None)
        return None if elements is None and name != "complaints" else text

    record = {name: doc[name] for name in HEADER}
    for field in ("id", "name"):
        record |= {
            f"{name}_{field}": at(doc, f"event.{name}.{field}") for name in LOOKUPS
        }
        record[f"complaints_{field}"] = join_field_values("complaints", field)
    for side, separator in zip(SIDES, (", ", ",")):
        books = join_field_values(side, "book")
        record[f"{side}_book"] = books and books.split(separator)[0]
        first_version = (
            (join_field_values(side, "version") or "").split(",")[0].strip(" ")
        )
        match = re.fullmatch(r"([+-]?[0-9]+)(\.[0-9]*)?", first_version)
        in_range = match and -(2**31) <= int(match[1]) < 2**31
        record[f"{side}_version"] = int(match[1]) if in_range else None
        for level in LEVELS:
            for field in ("code", "title"):
                record[f"{side}_{level}_{field}"] = join_field_values(
                    side, f"{level}.{field}"
                )
    return record


def report_row(doc: dict) -> dict:
    updated_date = parse_date_prefix(doc["updatedAt"])
    row = {
        "eventId": doc["eventId"],
        "tenantId": doc["tenantId"],
        "ano": updated_date and updated_date.year,
        "mes": updated_date and updated_date.month,
        "eventTypeName": doc["eventTypeName"],
        "resolution_name": at(doc, "event.resolution.name"),
        "severity_name": at(doc, "event.severity.name"),
    }
    for side in SIDES:
        first_condition = (at(doc, f"event.{side}") or [None])[0]
        for level in LEVELS:
            for field in ("code", "title"):
                row[f"{side}_{level}_{field}"] = at(first_condition, f"{level}.{field}")
    return row


def monthly_report(docs: list[dict], tenant: int, month: int) -> list[dict]:
    def recency_key(doc: dict) -> list:
        values = (
            parse_date_prefix(doc["updatedAt"]),
            doc["updatedAt"],
            *report_row(doc).values(),
        )
        return [(value is not None, value) for value in values]

    month_docs = sorted(
        (doc for doc in docs if report_row(doc)["mes"] == month), key=recency_key
    )
    latest_by_event = {doc["eventId"]: doc for doc in month_docs}
    return [
        report_row(doc) for doc in latest_by_event.values() if doc["tenantId"] == tenant
    ]
