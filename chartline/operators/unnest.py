"""Explode a document's nested arrays into rows."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, posexplode_outer, struct

from chartline.schemas import SIDES


def explode_sides(**column_builders: Callable[[str], Column]) -> Column:
    """Generate one row per side, with its name in `side` and one column per named builder."""
    return inline(
        array(
            *(
                struct(
                    lit(side).alias("side"),
                    *(
                        build_column(side).alias(name)
                        for name, build_column in column_builders.items()
                    ),
                )
                for side in SIDES
            )
        )
    )


def unnest_conditions(documents: DataFrame, *keep_columns: str) -> DataFrame:
    """Return `keep_columns`, side, pos and condition for each element of both condition arrays.

    A null or empty array produces one row with a null pos, so no document is dropped.
    """
    sides = documents.select(
        *keep_columns, explode_sides(conditions=lambda side: col(f"event.{side}"))
    )
    return sides.select(
        *keep_columns, "side", posexplode_outer("conditions").alias("pos", "condition")
    )
