"""Streaming k-means over purchases, with daily centroid updates and exponential decay."""

from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shoptrail.models.centroids import Centroid, ClusterModel
from shoptrail.models.kmeans import evaluate_models


class DailyCentroid(NamedTuple):
    """A centroid's state at the end of a publish date, with that day's purchase count."""

    publish_date: date | None
    centroid_no: int
    purchases: int
    weight: float
    tax: float
    shipping: float
    value: float

    @property
    def centroid(self) -> Centroid:
        """The centroid number and position as a `Centroid`."""
        return Centroid(self.centroid_no, self.tax, self.shipping, self.value)

    def faded(self, day: date, decay: float) -> "DailyCentroid":
        """Return a copy for the start of `day`, with its weight decayed and its count reset."""
        return self._replace(publish_date=day, purchases=0, weight=decay * self.weight)

    def absorbing(self, count: int, mean: Centroid) -> "DailyCentroid":
        """Return a copy moved to the weighted mean of this centroid and `count` new purchases."""
        if count == 0:
            return self
        weight = self.weight + count
        position = (
            (self.weight * old + count * new) / weight
            for old, new in zip(self.centroid.position, mean.position)
        )
        purchase_count = self.purchases + count
        return DailyCentroid(
            self.publish_date, self.centroid_no, purchase_count, weight, *position
        )


def model_from_centroids(centroids: Sequence[DailyCentroid]) -> ClusterModel:
    """Build a cluster model from one day's centroids."""
    return ClusterModel(tuple(daily.centroid for daily in centroids))


@dataclass(frozen=True)
class DailyStreamingKMeans:
    """Streaming k-means with one update per day.

    Each day's purchases are assigned to the start-of-day centroids, whose weights are multiplied by
    `decay` before the update. Each centroid of `initial` counts as `weight` purchases.
    """

    initial: ClusterModel
    weight: float = 100.0
    decay: float = 0.9

    def revise(
        self,
        history: Sequence[DailyCentroid],
        new_purchases: DataFrame,
        new_days: Collection[date],
        all_purchases: DataFrame,
    ) -> dict[date, list[DailyCentroid]]:
        """Compute the centroids for every day affected by the new purchases, in date order.

        The first affected day's starting state is unchanged, so it is updated incrementally. Later
        days in `history` have a new starting state and are recomputed from all of their purchases.
        """
        history_by_day = defaultdict(list)
        for daily in sorted(history):
            history_by_day[daily.publish_date].append(daily)
        first_day = min(new_days)
        if unaffected_days := [day for day in history_by_day if day < first_day]:
            state = history_by_day[max(unaffected_days)]
        else:
            seeds = self.initial.centroids
            state = [
                DailyCentroid(None, no, 0, self.weight, *position)
                for no, *position in seeds
            ]

        updated = {}
        for day in sorted(
            day for day in {*new_days, *history_by_day} if day >= first_day
        ):
            base_state, purchases = [
                daily.faded(day, self.decay) for daily in state
            ], new_purchases
            if day in history_by_day and day == first_day:
                base_state = history_by_day[day]
            elif day in history_by_day:
                purchases = all_purchases
            fit = evaluate_models(
                purchases.filter(col("publish_date") == day),
                {0: model_from_centroids(state)},
            )[0]
            updated[day] = state = [
                daily.absorbing(fit.sizes[daily.centroid_no], mean)
                for daily, mean in zip(base_state, fit.moved.centroids)
            ]
        return updated
