"""Incremental results: merge loads of feed rows into stored state.

Each merge of a load window ``[start, end)`` (on ``loaded_at``) stores the state
of that window's rows in a folder of its own, named by the window; reading the
summary adds the windows up.  A merge thus touches nothing but its own rows, and
merges may run at the same time.  A window that is already merged is skipped,
and counts once even if two runs merge it at once.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from variantlab.operators.inference import samples
from variantlab.operators.mergeable import combined_state, partial_state, summary_from_state
from variantlab.operators.quantiles import combined_quantile_state, quantile_state, quantiles
from variantlab.sources.workspace import finished_attempts, write_once

_WINDOW = re.compile(r"/window=(-?\d+)_(-?\d+)/attempt=")


class IncrementalState:
    """State that ``partial`` makes of a load's rows and ``combine`` adds up."""

    def __init__(
        self, spark: SparkSession, state_root: str,
        partial: Callable[[DataFrame], DataFrame], combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        self.spark = spark
        self.state_root = state_root.rstrip("/")
        self.partial, self.combine = partial, combine

    def _stored(self) -> list[str]:
        return finished_attempts(self.spark, f"{self.state_root}/window=*")

    def merged_windows(self) -> set[tuple[int, int]]:
        found = (_WINDOW.search(path) for path in self._stored())
        return {(int(m.group(1)), int(m.group(2))) for m in found if m}

    def state(self) -> DataFrame:
        stored = self._stored()
        if not stored:
            raise FileNotFoundError(f"nothing merged yet in {self.state_root}")
        return self.combine(self.spark.read.parquet(*stored))

    def merge(self, feed: DataFrame, start: int, end: int) -> bool:
        """Merge the rows with start <= loaded_at < end, bounds in microseconds
        since the epoch (UTC); False if the window was already merged."""
        window = (int(start), int(end))
        if window in self.merged_windows():
            return False
        write_once(self.spark, self.partial(loaded_between(feed, *window)), f"{self.state_root}/window={window[0]}_{window[1]}")
        return True


class IncrementalSummary(IncrementalState):
    """Totals, means and deviations per variant."""

    def __init__(self, spark: SparkSession, state_root: str) -> None:
        super().__init__(spark, state_root, partial_state, combined_state)

    def summary(self) -> DataFrame:
        return summary_from_state(self.state())


class IncrementalQuantiles(IncrementalState):
    """Median and 90th percentile of net revenue per variant."""

    def __init__(self, spark: SparkSession, state_root: str) -> None:
        super().__init__(spark, state_root, lambda rows: quantile_state(samples(rows)), combined_quantile_state)

    def quantiles(self) -> DataFrame:
        return quantiles(self.state())


def loaded_between(feed: DataFrame, start: int, end: int) -> DataFrame:
    """Rows with start <= loaded_at < end, in microseconds since the epoch.  The
    bounds are timestamps, so the scan skips files and row groups outside."""
    low, high = (F.timestamp_micros(F.lit(t)) for t in (start, end))
    return feed.where((F.col("loaded_at") >= low) & (F.col("loaded_at") < high))


def load_windows(feed: DataFrame, n_windows: int) -> list[tuple[int, int]]:
    """Split the feed's loaded_at range into ``n_windows`` equal time windows
    (microseconds since the epoch) covering every row once; only the two
    bounds reach the Spark driver."""
    micros = F.unix_micros(F.col("loaded_at"))
    bounds = feed.agg(F.min(micros).alias("lo"), F.max(micros).alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"] + 1
    step = max(1, -(-(hi - lo) // n_windows))
    edges = [lo + i * step for i in range(n_windows)] + [hi]
    return [(edges[i], edges[i + 1]) for i in range(n_windows) if edges[i] < edges[i + 1]]
