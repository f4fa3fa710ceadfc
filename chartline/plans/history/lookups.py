"""Lookup tables derived from the ids and names embedded in documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    min_by,
    nullif,
    struct,
    when,
)

from chartline.operators.versions import deduplicate_deliveries
from chartline.schemas import LOOKUPS
from chartline.sources import lake
from chartline.workspace import Workspace, create_scratch_workspace


def derive_lookups(deliveries: DataFrame) -> DataFrame:
    """Return each dimension id's most common name, distinct name count and first/last seen time."""
    lookup_arrays = {name: array(f"event.{name}") for name in LOOKUPS}
    lookup_arrays["complaints"] = col("event.complaints")
    mentions = (
        deduplicate_deliveries(
            deliveries.withColumns(lookup_arrays),
            "landed_at",
            *lookup_arrays,
            bulky=True,
        )
        .unpivot("landed_at", list(lookup_arrays), "dimension", "mentions")
        .select("dimension", "landed_at", inline("mentions"))
        .filter(col("id").isNotNull())
    )
    name_counts = mentions.groupBy(
        "dimension", "id", nullif("name", lit("")).alias("name")
    ).agg(
        count("*").alias("mentions"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    )
    sort_key = when(col("name").isNotNull(), struct(-col("mentions"), "name"))
    return name_counts.groupBy("dimension", "id").agg(
        min_by("name", sort_key).alias("usual_name"),
        count("name").alias("name_variants"),
        F.sum("mentions").alias("mentions"),
        F.min("first_landed").alias("first_landed"),
        F.max("last_landed").alias("last_landed"),
    )


def lookup_dimensions(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Write the `lookups` table of appointment type, resolution, severity and complaint names.

    Senders use different spellings for the same id. Group by id and take labels from this table
    to avoid splitting counts across spelling variants.
    """
    workspace = workspace or create_scratch_workspace(spark, "lookups")
    return workspace.save("lookups", derive_lookups(lake.deliveries(spark, data_dir)))
