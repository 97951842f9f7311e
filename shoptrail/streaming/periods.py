"""Split batches of deliveries by time period, consistently across replays."""

import re
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, collect_set, lit

from shoptrail.functions.times import period_number
from shoptrail.sources.warehouse import Warehouse


def split_batch_by_period(
    batch: DataFrame,
    label: str,
    warehouse: Warehouse,
    period_length: timedelta | None = None,
) -> dict[str, DataFrame]:
    """Split a batch by `period_length`, if given, into sub-batches keyed by label, oldest first.

    Deliveries with a null timestamp go to the first period. A batch that any consumer has partially
    written reuses its original period length, so that no row is written twice.
    """
    for write in (
        warehouse.pushed_events.writes() + warehouse.rejected_deliveries.writes()
    ):
        if label_match := re.fullmatch(
            rf"{re.escape(label)}(?:-(\d+)us-\d+)?", write.label
        ):
            period_length = (
                timedelta(microseconds=int(label_match[1])) if label_match[1] else None
            )
    if period_length is None:
        return {label: batch}
    period_col = period_number("received_at", period_length)
    periods = sorted(batch.agg(collect_set(period_col)).first()[0])
    if len(periods) < 2:
        return {label: batch}
    period_col, period_micros = coalesce(
        period_col, lit(periods[0])
    ), period_length // timedelta(microseconds=1)
    return {
        f"{label}-{period_micros}us-{index}": batch.filter(period_col == period)
        for index, period in enumerate(periods)
    }
