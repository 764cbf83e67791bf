"""Streaming jobs that score flows and track model metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from flowsentry.functions import ratios
from flowsentry.learning.bundle import Bundle
from flowsentry.operators import detection, metrics
from flowsentry.streaming.job import StreamingJob


class AlertingJob(StreamingJob):
    """Appends an alert for each flow that its dataset's model classifies as an attack.

    Flows that cannot be scored are skipped without an alert or an error.
    """

    def start(
        self, raw_flows: DataFrame, bundles: Sequence[Bundle]
    ) -> list[StreamingQuery]:
        return [self._append("alerts", detection.alerts(raw_flows, bundles))]

    def alerts(self) -> DataFrame:
        return self._appended("alerts")


class HourlyDetectionJob(StreamingJob):
    """Maintains counts of flows, alerts and missed attacks per dataset and event-time hour.

    There is no watermark, so arbitrarily late flows still update their hour. The state is four
    counters per dataset and hour: it grows by 8,760 rows a year, regardless of traffic volume.
    """

    def start(
        self, raw_flows: DataFrame, bundles: Sequence[Bundle]
    ) -> list[StreamingQuery]:
        hourly_df = detection.hourly_detection(raw_flows, bundles)
        return [self._upsert("hours", hourly_df, ["dataset", "hour_start_ms"])]

    def hours(self) -> DataFrame:
        return self._snapshots("hours").read()


class RunningMetricsJob(StreamingJob):
    """Maintains running confusion counts and metrics for each group of logged scores."""

    def start(
        self, scores: DataFrame, by: Sequence[str] = ("source_key", "target_key")
    ) -> list[StreamingQuery]:
        metrics_df = metrics.confusion_counts(scores, by).selectExpr(
            *by,
            f"{ratios.TOTAL_ROWS} AS scored_rows",
            *ratios.CONFUSION_CONDITIONS,
            f"{ratios.accuracy()} AS accuracy",
            *ratios.class_metrics(),
        )
        return [self._upsert("metrics", metrics_df, by)]

    def metrics(self) -> DataFrame:
        return self._snapshots("metrics").read()
