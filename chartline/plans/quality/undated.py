"""Find deliveries excluded from monthly reports because updatedAt has no valid date prefix."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    date_from_unix_date,
    datediff,
    floor,
    lit,
    regexp_extract,
    struct,
    when,
)

from chartline.functions.dates import leading_date
from chartline.operators.versions import deduplicate_deliveries
from chartline.sources import lake

_MILLIS_PER_DAY = 24 * 60 * 60 * 1000


def propose_dates(deliveries: DataFrame) -> DataFrame:
    """Infer a proposed_date for each undated delivery and record the method in `reading`.

    Tries day_first (05/03/2024), epoch_millis and time_attached (2024-03-0510:00) in order.
    Falls back to landing_day if none yields a date at most one day after the landing date.
    """
    undated = deliveries.filter(leading_date("updatedAt").isNull())
    deduplicated = deduplicate_deliveries(
        undated, "eventId", "tenantId", "updatedAt", "landed_at"
    )
    landing_day = col("landed_at").cast("date")

    def build_proposal(method: str, day: Column) -> Column:
        return struct(lit(method).alias("reading"), day.alias("proposed_date"))

    candidates = (
        when(datediff(day, landing_day) <= 1, build_proposal(method, day))
        for method, day in _parse_date_candidates(col("updatedAt")).items()
    )
    best_proposal = coalesce(*candidates, build_proposal("landing_day", landing_day))
    return deduplicated.withColumn("best", best_proposal).select(
        "delivery_id", "eventId", "tenantId", "updatedAt", "best.*"
    )


def undated_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List deliveries that have no report date, each with its most likely intended date.

    `reading` shows which format the tenant should fix; the date shows which report lacks the row.
    """
    return propose_dates(lake.deliveries(spark, data_dir))


def _parse_date_candidates(text: Column) -> dict[str, Column]:
    day, month, year = (
        regexp_extract(text, r"\A(\d\d?)/(\d\d?)/(\d{4})(?!\d)", group)
        for group in (1, 2, 3)
    )
    millis = when(text.rlike(r"\A\d{13}\z"), text.try_cast("bigint"))
    return {
        "day_first": leading_date(concat_ws("-", year, month, day)),
        "epoch_millis": date_from_unix_date(
            floor(millis / _MILLIS_PER_DAY).cast("int")
        ),
        "time_attached": leading_date(
            regexp_extract(text, r"\A(\d{4}-\d\d-\d\d)\d\d:", 1)
        ),
    }
