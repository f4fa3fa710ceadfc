"""Shared model utilities: the training cutoff date and persistence of evaluation metrics."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from chartline.workspace import Workspace

_log = logging.getLogger(__name__)

TRAINED_UNTIL = date(2024, 3, 1)


def is_dated_before(cutoff_date: date) -> Column:
    """Return whether event_date is before `cutoff_date`, or false if it is null."""
    return coalesce(col("event_date") < lit(cutoff_date), lit(False))


def save_evaluation_metrics(
    workspace: Workspace, table_name: str, metrics_df: DataFrame
) -> None:
    """Save a model's single row of test metrics as a workspace table and log it."""
    _log.info(
        "%s: %s", table_name, workspace.save(table_name, metrics_df).first().asDict()
    )
