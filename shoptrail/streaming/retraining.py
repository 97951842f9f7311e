"""Retrain both anomaly detectors in the background while the scoring stream runs."""

import logging
from concurrent.futures import Future, ThreadPoolExecutor, wait
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoptrail.functions.times import DAY, period_number
from shoptrail.models.registry import CLUSTERS, TREE, ModelRegistry
from shoptrail.models.training import train_detectors
from shoptrail.operators.deliveries import new_messages
from shoptrail.operators.envelopes import parse_deliveries
from shoptrail.operators.events import usable_purchases
from shoptrail.operators.wire import drop_accepted_input
from shoptrail.schemas import TRAINING_RUN
from shoptrail.session import create_small_df
from shoptrail.sources.warehouse import Warehouse
from shoptrail.streaming.consumer import (
    CATCH_UP,
    StreamOptions,
    drain,
    start_foreach_batch,
)
from shoptrail.streaming.ingestion import store_and_score
from shoptrail.streaming.periods import split_batch_by_period

_LOG = logging.getLogger(__name__)


class Retrainer:
    """Retrains once per period on a background thread and publishes to the model registries.

    Each run appends new purchases from the `history` stream and the `pushed_events` table to
    `training_purchases`, then trains on that table. Only successful runs are recorded in
    `training_runs`, so failed runs are retried. Exiting the `with` block waits for the last run
    and re-raises its exception, if any.
    """

    def __init__(
        self, history: DataFrame, warehouse: Warehouse, every: timedelta = 7 * DAY
    ):
        self.warehouse = warehouse
        self.registries = [ModelRegistry(warehouse, name) for name in (CLUSTERS, TREE)]
        self._history, self.every = history, every
        self._requests = warehouse.checkpoint("training_periods")
        self._thread = ThreadPoolExecutor(1)
        self._last_run: Future | None = None

    def __enter__(self) -> "Retrainer":
        """Train synchronously if a registry has no published model, then submit any pending run."""
        if any(registry.current_version() is None for registry in self.registries):
            self._train(label=None)
        self._last_run = self._thread.submit(self._train_if_owed)
        return self

    def __exit__(self, exc_type: type | None, *exc_details: object) -> None:
        self._thread.shutdown()
        if exc_type is None:
            self._last_run.result()

    def notice(self, deliveries: DataFrame) -> None:
        """Request an asynchronous training run if the deliveries include a new period."""
        (latest_period,) = deliveries.agg(
            F.max(period_number("received_at", self.every))
        ).first()
        if latest_period is not None:
            (self._requests / str(latest_period)).create()
            self._last_run = self._thread.submit(self._train_if_owed)

    def settle(self) -> None:
        """Block until all requested training runs have succeeded or failed."""
        wait([self._last_run])

    def _train_if_owed(self) -> None:
        latest_period = max(self._requests.names(), key=int, default=None)
        if latest_period is None or self.warehouse.training_runs.has_write(
            latest_period
        ):
            return
        try:
            self._train(latest_period)
        except Exception:
            _LOG.exception("retraining failed, and is tried again after the next batch")
            raise

    def _train(self, label: str | None) -> None:
        warehouse = self.warehouse
        table = self.warehouse.training_purchases

        def append_new_purchases(batch: DataFrame, label: str) -> None:
            table.append(new_messages(batch, table.read()), label)

        sources = (self._history, warehouse.pushed_events.stream())
        historical, pushed = (
            usable_purchases(events, "message_id") for events in sources
        )
        drain(
            start_foreach_batch(
                historical.union(pushed),
                append_new_purchases,
                warehouse,
                "training_purchases",
                CATCH_UP,
            )
        )
        metrics = train_detectors(table.read(), warehouse) or {}
        warehouse.training_runs.append(
            create_small_df(warehouse.spark, [metrics], TRAINING_RUN), label
        )


def start_retrained_scoring(
    deliveries: DataFrame, retrainer: Retrainer, options: StreamOptions = CATCH_UP
) -> StreamingQuery:
    """Store pushed events and score them with the active detectors, retraining in the background.

    The schedule is based on `received_at`: a batch is processed one period at a time, and
    retraining is requested after each. A long-running stream never blocks, and picks up models as
    they are published. A catch-up run would outpace training, so it waits for the new models before
    processing a batch's next period.

    This consumer shares its checkpoint with `start_push_ingestion`, so either can resume where the
    other stopped.
    """

    def process_batch(batch: DataFrame, label: str) -> None:
        sub_batches = split_batch_by_period(
            batch, label, retrainer.warehouse, retrainer.every
        )
        for index, (sub_batch_label, sub_batch) in enumerate(sub_batches.items()):
            if index and options.every is None:
                retrainer.settle()
            store_and_score(
                sub_batch, retrainer.warehouse, retrainer.registries, sub_batch_label
            )
            retrainer.notice(sub_batch)

    parsed = drop_accepted_input(parse_deliveries(deliveries), "envelope")
    return start_foreach_batch(
        parsed, process_batch, retrainer.warehouse, "push_ingestion", options
    )
