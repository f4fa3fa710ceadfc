"""Schemas for event documents and related tables."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The two condition arrays in a document: diagnosed and suspected.
SIDES = ("diagnosis", "diagnosticHypothesis")
# Levels of the classification hierarchy, coarsest to finest.
LEVELS = ("chapter", "block", "leaf")
# Event fields that hold a single (id, name) pair.
LOOKUPS = ("recordAppointmentType", "resolution", "severity")
# Columns for a document's reporting year and month.
MONTH = ("ano", "mes")

_STRING = StringType()
_LONG = LongType()
_INT = IntegerType()
_TIMESTAMP = TimestampNTZType()


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


NAMED_ID = _struct(id=_LONG, name=_STRING)
TITLED_CODE = _struct(code=_STRING, title=_STRING)
CONDITION = _struct(book=_STRING, version=_STRING, **dict.fromkeys(LEVELS, TITLED_CODE))

EVENT = _struct(
    **dict.fromkeys(LOOKUPS, NAMED_ID),
    complaints=ArrayType(NAMED_ID),
    **dict.fromkeys(SIDES, ArrayType(CONDITION)),
)

# One version of a care event, as sent by a tenant.
DOCUMENT = _struct(
    eventId=_STRING,
    tenantId=_LONG,
    updatedAt=_STRING,
    eventTypeName=_STRING,
    event=EVENT,
)
HEADER = tuple(name for name in DOCUMENT.names if name != "event")

# A document with the feed's delivery metadata. Rows with the same delivery_id are exact duplicates.
DELIVERY = StructType([*_struct(delivery_id=_LONG, landed_at=_TIMESTAMP), *DOCUMENT])

SOURCE_FILE = _struct(path=_STRING, modified_at=_TIMESTAMP, content=_STRING)

TENANT = _struct(tenantId=_LONG, slug=_STRING, closed_on=DateType())

CODE_BOOK = _struct(
    **{
        f"{level}_{field_name}": _STRING
        for level in reversed(LEVELS)
        for field_name in TITLED_CODE.names
    },
    book=_STRING,
    version=_INT,
    replaced_by=_STRING,
)

REPORT_REQUEST = _struct(
    request_id=_LONG, tenantId=_LONG, ano=_INT, mes=_INT, requested_at=_TIMESTAMP
)

CLASSIFICATION_COLUMNS = tuple(
    f"{side}_{level}_{field_name}"
    for side in SIDES
    for level in LEVELS
    for field_name in TITLED_CODE.names
)

REPORT = _struct(
    eventId=_STRING,
    tenantId=_LONG,
    ano=_INT,
    mes=_INT,
    eventTypeName=_STRING,
    resolution_name=_STRING,
    severity_name=_STRING,
    **dict.fromkeys(CLASSIFICATION_COLUMNS, _STRING),
)


def without_fields(data_type: DataType, *names: str) -> DataType:
    """Recursively drop the named fields from a data type."""
    if isinstance(data_type, ArrayType):
        return ArrayType(without_fields(data_type.elementType, *names))
    if isinstance(data_type, StructType):
        remaining = (field for field in data_type if field.name not in names)
        return _struct(
            **{
                field.name: without_fields(field.dataType, *names)
                for field in remaining
            }
        )
    return data_type
