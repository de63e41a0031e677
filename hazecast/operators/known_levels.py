"""Point-in-time pollution levels, as of each forecast's issue time.

A window function would compute these for every hour of a site. Here only issue hours are evaluated.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, timestamp_seconds

from hazecast.functions.clock import HOUR_SECONDS, epoch_hour
from hazecast.operators.site_rows import SiteRows, get_site_task_count
from hazecast.schemas import BY_SITE, TARGET


def get_levels_as_of_issue(
    issues_df: DataFrame, hourly_df: DataFrame, n_rows: int
) -> DataFrame:
    """Return the last completed hour and trailing 24h and 23h means per site and ``issue_hour``.

    ``n_rows`` is an upper bound on the combined row count of both inputs.
    """
    issue_time = timestamp_seconds(col("issue_hour") * HOUR_SECONDS)
    timeline_df = issues_df.withColumns(
        {"datetime": issue_time, "is_hour": lit(False)}
    ).unionByName(
        hourly_df.withColumns(
            {"issue_hour": epoch_hour("datetime"), "is_hour": lit(True)}
        ),
        allowMissingColumns=True,
    )
    template_df = timeline_df.selectExpr(
        "location_id",
        "issue_hour",
        "if(is_hour, datetime, NULL) AS last_hour",
        f"{TARGET} AS last_pm25",
        "double(NULL) AS mean_of_24",
        "double(NULL) AS mean_of_23",
    )
    partitioned_df = timeline_df.repartition(
        get_site_task_count(hourly_df.sparkSession, n_rows), *BY_SITE
    )
    return partitioned_df.mapInArrow(_compute_as_of_levels, template_df.schema)


def _compute_as_of_levels(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if not (rows := SiteRows.of(batches, ["is_hour"])):
        return
    is_hour = rows.table["is_hour"].to_numpy()
    issue_idx = np.flatnonzero(~is_hour)

    def get_history_bounds(mask: np.ndarray) -> tuple[pa.Table, np.ndarray, np.ndarray]:
        """Return the rows in ``mask`` and the [start, end) bounds of each issue's site history."""
        n_prior = np.cumsum(mask) - mask
        return (
            rows.table.filter(mask),
            n_prior[issue_idx - rows.behind[issue_idx]],
            n_prior[issue_idx],
        )

    result = {
        name: rows.table[name].take(issue_idx) for name in ("location_id", "issue_hour")
    }
    history, start, end = get_history_bounds(is_hour)
    result["last_hour"] = history["datetime"].take(pa.array(end - 1, mask=end == start))
    history, start, end = get_history_bounds(rows.table[TARGET].is_valid().to_numpy())
    result["last_pm25"] = history[TARGET].take(pa.array(end - 1, mask=end == start))
    for size in (24, 23):
        min_hour = result["issue_hour"].to_numpy() - size
        result[f"mean_of_{size}"] = _trailing_mean(history, start, end, min_hour)
    yield from pa.table(result).to_batches()


def _trailing_mean(
    history: pa.Table, start: np.ndarray, end: np.ndarray, min_hour: np.ndarray
) -> pa.Array:
    """Return the mean level in each [start, end) slice of ``history``, from ``min_hour`` onward."""
    hours, levels = (
        np.append(history[name].to_numpy(), 0.0) for name in ("issue_hour", TARGET)
    )
    first, total = end.copy(), np.zeros(len(end))
    while (can_extend := (first > start) & (hours[first - 1] >= min_hour)).any():
        first -= can_extend
    for offset in range((end - first).max(initial=0)):
        total += np.where(
            first + offset < end, levels.take(first + offset, mode="clip"), 0
        )
    return pa.array(total / np.maximum(end - first, 1), mask=end == first)
