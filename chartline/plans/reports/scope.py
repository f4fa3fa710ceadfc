"""Scope, columns and event deduplication rules for monthly reports."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from chartline.functions.conditions import first_condition_columns
from chartline.operators.versions import max_row_per_key, in_month
from chartline.schemas import REPORT

# Version ordering for data without a delivery_id: row content breaks the remaining ties.
CONTENT_ORDER = ("event_date", "updatedAt", *REPORT.names)

_DEDUP_COLUMNS = ("eventId", "tenantId", "event_date", "updatedAt", "delivery_id")


@dataclass(frozen=True)
class ReportScope:
    """The tenant and month a report covers, for one year or across all years.

    With `across_tenants`, an event belongs to the tenant that sent its latest version in the
    month and is excluded from other reports. Otherwise, only the tenant's own versions count.
    """

    tenant: int
    month: int
    year: int | None = None
    across_tenants: bool = True

    def covers(self, event_date: Column) -> Column:
        return in_month(event_date, self.month, self.year)

    def choose(self, df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
        """Deduplicate dated rows to the latest per event in scope; null ids form one group."""
        matches_tenant = col("tenantId") == self.tenant
        df = df.filter(self.covers(col("event_date")))
        if not self.across_tenants:
            return max_row_per_key(df.filter(matches_tenant), ["eventId"], order_cols)
        # Other tenants' versions can only exclude an event, so null their payload before shuffling.
        masked_cols = {
            name: when(matches_tenant, col(name))
            for name in df.columns
            if name not in _DEDUP_COLUMNS
        }
        return max_row_per_key(
            df.withColumns(masked_cols), ["eventId"], order_cols
        ).filter(matches_tenant)


# Used when the caller does not specify a scope.
DEFAULT_REPORT_SCOPE = ReportScope(tenant=33, month=3)


def visit_columns() -> list[Column]:
    """Return the three report columns that describe the visit."""
    return [
        col("eventTypeName"),
        col("event.resolution.name").alias("resolution_name"),
        col("event.severity.name").alias("severity_name"),
    ]


def report_columns() -> list[Column]:
    """Return the 19 report columns for a dated document."""
    key_cols = map(col, ("eventId", "tenantId", "ano", "mes"))
    return [*key_cols, *visit_columns(), *first_condition_columns()]
