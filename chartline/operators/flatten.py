"""Flatten nested documents into records using per-column rules."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from chartline.functions.text import (
    first_token,
    join_values,
    join_values_or_null,
    lenient_int,
)
from chartline.schemas import HEADER, LEVELS, LOOKUPS, NAMED_ID, SIDES, TITLED_CODE

# Delimiters for splitting concatenated books and versions. The book delimiter differs between
# the two sides, and existing data depends on that difference.
BOOK_DELIMITERS = {"diagnosis": ", ", "diagnosticHypothesis": ","}
VERSION_DELIMITER = ","


@dataclass(frozen=True)
class FlattenRule:
    """Rule for deriving a flat column from a dotted path within the nested column.

    The optional steps apply in this order: `join` concatenates an array into a string, `cut_at`
    truncates it at the first delimiter, and `convert` casts it to the output type.
    """

    path: str
    join: Callable[[Column], Column] | None = None
    cut_at: str | None = None
    convert: Callable[[Column], Column] | None = None

    @property
    def name(self) -> str:
        return self.path.replace(".", "_")

    def column(self, nested: str) -> Column:
        value = col(f"{nested}.{self.path}")
        if self.join:
            value = self.join(value)
        if self.cut_at:
            value = first_token(value, self.cut_at)
        return self.convert(value) if self.convert else value


def _record_rules() -> Iterator[FlattenRule]:
    for lookup in LOOKUPS:
        for field in NAMED_ID.names:
            yield FlattenRule(f"{lookup}.{field}")
    for field in NAMED_ID.names:
        yield FlattenRule(f"complaints.{field}", join_values)
    for side in SIDES:
        yield FlattenRule(f"{side}.book", join_values_or_null, BOOK_DELIMITERS[side])
        yield FlattenRule(
            f"{side}.version", join_values_or_null, VERSION_DELIMITER, lenient_int
        )
        for level in LEVELS:
            for field in TITLED_CODE.names:
                yield FlattenRule(f"{side}.{level}.{field}", join_values_or_null)


RECORD_RULES = tuple(_record_rules())
# The flat table's 28 columns.
RECORD_COLUMNS = (*HEADER, *(rule.name for rule in RECORD_RULES))


def flatten(
    documents: DataFrame,
    rules: Sequence[FlattenRule] = RECORD_RULES,
    nested: str = "event",
) -> DataFrame:
    """Replace the nested column with one column per rule, preserving all other columns."""
    return documents.withColumns(
        {rule.name: rule.column(nested) for rule in rules}
    ).drop(nested)
