"""Alarms of air-quality sensors: periods in which a sensor stays above a threshold.

Readings may arrive late, in any order and more than once, so an alarm may still grow, join another or
be split.  Per sensor the state holds the readings that late ones may still come between, and one summary of
the alarm that was open before them.  What the watermark has passed is settled: it is reported for good and leaves
the state.  All else is reported as it stands, and replaced when the sensor's next readings come.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from meterflow.plans.store import TableStore

TABLE = "air_alarms"
#: Neighbouring times of one alarm are at most this far apart, in microseconds.
LONGEST_GAP = 3_600_000_000

_STATE = "started long, ended long, readings long, peak double, times array<long>, values array<double>"
_REPORTED = "building_id string, measurement_point_id string, started long, ended long, readings long, peak double, settled boolean"


class Alarm(NamedTuple):
    """First and last time in microseconds, number of times and largest value."""

    started: int
    ended: int
    readings: int
    peak: float


def follow(alarm: Alarm | None, readings: Iterable[tuple[int, float]], threshold: float) -> tuple[list[Alarm], Alarm | None]:
    """Go on from an open alarm over (time, value) pairs in order of time; returns the alarms that ended and the open one."""
    ended = []
    for at, value in readings:
        if alarm and (value <= threshold or at - alarm.ended > LONGEST_GAP):
            ended.append(alarm)
            alarm = None
        if value > threshold:
            alarm = Alarm(alarm.started, at, alarm.readings + 1, max(alarm.peak, value)) if alarm else Alarm(at, at, 1, value)
    return ended, alarm


def start_air_alarms(
    readings: DataFrame, store: TableStore, checkpoint_dir: str, threshold: float = 1000.0, lateness: str = "4 days",
) -> StreamingQuery:
    """Follow a stream of usable readings (ids, ``recorded_at``, ``value``) and report each sensor's alarms to ``store``.

    Readings up to ``lateness`` behind the latest one count.  Every micro-batch appends a row per alarm of the sensors it
    touches, and one without an alarm, which tells that earlier reports on what is not settled are void.
    """

    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        passed, alarm, values = state.getCurrentWatermarkMs() * 1000, None, {}
        if state.exists:
            *summary, times, kept = state.get
            alarm = Alarm(*summary) if summary[0] is not None else None
            values = dict(zip(times, kept))
        for batch in batches:
            for at, value in zip(batch["at"].tolist(), batch["value"].tolist()):
                values[at] = max(value, values.get(at, value))
        waiting = sorted(values.items())
        settled = [reading for reading in waiting if reading[0] <= passed]
        waiting = waiting[len(settled):]
        final, alarm = follow(alarm, settled, threshold)
        if alarm and alarm.ended + LONGEST_GAP < passed:
            final.append(alarm)
            alarm = None
        if alarm or waiting:
            state.update((*(alarm or (None,) * 4), [at for at, _ in waiting], [value for _, value in waiting]))
            last = waiting[-1][0] if waiting else alarm.ended
            state.setTimeoutTimestamp(max(last + LONGEST_GAP, passed) // 1000 + 1)
        else:
            state.remove()
        ended, still_open = follow(alarm, waiting, threshold)
        open_ones = [*ended, *([still_open] if still_open else [])]
        rows = [(*key, *a, True) for a in final] + [(*key, *a, False) for a in open_ones] + [(*key, 0, 0, 0, 0.0, False)]
        yield pd.DataFrame(rows, columns=["building_id", "measurement_point_id", *Alarm._fields, "settled"])

    def write(batch: DataFrame, batch_id: int) -> None:
        store.append(batch.withColumn("version", F.lit(batch_id).cast("long")), TABLE, f"b{batch_id:010d}")

    # A reading exactly at the watermark is dropped, so it stays a little further behind.
    followed = (
        readings.select("building_id", "measurement_point_id", "recorded_at", F.unix_micros("recorded_at").alias("at"), "value")
        .withWatermark("recorded_at", f"{lateness} 1 second")
        .groupBy("building_id", "measurement_point_id")
        .applyInPandasWithState(update, _REPORTED, _STATE, "update", GroupStateTimeout.EventTimeTimeout)
    )
    return (followed.writeStream.outputMode("update").foreachBatch(write)
            .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())


def air_alarms(store: TableStore, min_readings: int = 2) -> DataFrame:
    """The alarms of at least ``min_readings`` times, as the last report on each sensor leaves them."""
    latest = F.max("version").over(Window.partitionBy("building_id", "measurement_point_id"))
    rows = store.read(TABLE).withColumn("latest", latest).where("settled OR version = latest")
    return rows.where(F.col("readings") >= max(1, min_readings)).select(
        "building_id", "measurement_point_id", F.timestamp_micros("started").alias("started_at"),
        F.timestamp_micros("ended").alias("ended_at"), "readings", "peak")
