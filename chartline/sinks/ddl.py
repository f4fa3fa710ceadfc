"""Quoting and formatting helpers for DDL statements that have no DataFrame API equivalent."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql.types import ArrayType, DataType, StructField, StructType


def quote_name(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def quote_text(text: str) -> str:
    # '$' is escaped because Spark would substitute ${...} even inside a literal.
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", r"\044") + "'"
    )


def format_identifiers(names: Iterable[str]) -> str:
    return ", ".join(map(quote_name, names))


def format_properties(properties: Mapping[str, str]) -> str:
    return ", ".join(
        f"{quote_text(key)} = {quote_text(value)}" for key, value in properties.items()
    )


def location(uri: str) -> str:
    return f"LOCATION {quote_text(uri)}"


def partition(names: Sequence[str], values: Sequence) -> str:
    literals = ("NULL" if value is None else quote_text(str(value)) for value in values)
    pairs = (
        f"{quote_name(name)} = {literal}"
        for name, literal in zip(names, literals, strict=True)
    )
    return f"PARTITION ({', '.join(pairs)})"


def format_column_definitions(columns: Iterable[StructField]) -> str:
    def format_column(column: StructField) -> str:
        comment = column.metadata.get("comment")
        comment_clause = "" if comment is None else f" COMMENT {quote_text(comment)}"
        return (
            f"{quote_name(column.name)} {_format_type(column.dataType)}{comment_clause}"
        )

    return ", ".join(map(format_column, columns))


def _format_type(data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        return f"struct<{format_column_definitions(data_type)}>"
    if isinstance(data_type, ArrayType):
        return f"array<{_format_type(data_type.elementType)}>"
    return data_type.simpleString()
