"""Alerts for ads that nobody has seen for a week though they were not taken down.

The sighting feed is read as a stream with a watermark for late deliveries.
Ads are dealt into a fixed number of shares.  The state of a share is the latest
sightings of its ads that may still matter, and a timer in event time: it fires
once the watermark has passed the hour at which the oldest of them falls silent.
By then every sighting that could still break the silence has arrived, so arrival
order and batches do not change the alerts.  A restarted stream goes on from its
checkpoint.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from autotrove.operators.sightings import normalized_status
from autotrove.streaming.sources import read_sighting_stream

SILENCE_HOURS = 168
LATE_HOURS = 96

# Python handles a share of the ads at once, since a call for each ad costs more than its sightings.  A stream keeps
# the number that it was started with.
SHARES = 1024

_SECOND = 1_000_000  # event times are whole numbers of microseconds


def silence(open_sightings: pd.DataFrame, watermark: int, hours: int = SILENCE_HOURS) -> tuple[pd.DataFrame, pd.DataFrame]:
    """(sightings that ended in silence, sightings still open) of some ads once the watermark is reached.

    ``open_sightings`` has ``ad_ref``, ``sighting_id``, the times ``at`` and ``received``, and whether the ad was ``removed`` then.
    Of a sighting's deliveries the first received counts.
    """
    first = open_sightings.sort_values("received", kind="stable").drop_duplicates("sighting_id")
    seen = first.sort_values(["ad_ref", "at", "sighting_id"], ignore_index=True)
    ad, at = seen["ad_ref"].to_numpy(), seen["at"].to_numpy()
    due = at + hours * 3600 * _SECOND
    followed = np.zeros(len(seen), bool)
    followed[:-1] = (ad[1:] == ad[:-1]) & (at[1:] < due[:-1])
    settled = due <= watermark
    return seen[settled & ~followed & ~seen["removed"].to_numpy(bool)], seen[~settled]


def _packed(rows: pd.DataFrame) -> bytes:
    table = pa.Table.from_pandas(rows, preserve_index=False)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def silent_ads(sightings: DataFrame, hours: int = SILENCE_HOURS, late_hours: int = LATE_HOURS, shares: int = SHARES) -> DataFrame:
    """(ad_ref, last_seen, alert_at) for each silence, from a stream of sightings up to ``late_hours`` late."""
    seen = sightings.select(
        F.pmod(F.xxhash64("ad_ref"), F.lit(shares)).alias("share"), "ad_ref", "sighting_id",
        F.unix_micros(F.col("seen_at").cast("timestamp")).alias("at"),
        F.unix_micros(F.col("received_at").cast("timestamp")).alias("received"),
        F.coalesce(normalized_status(F.col("status")) == "removed", F.lit(False)).alias("removed"),
        F.col("seen_at").cast("timestamp").alias("event_time")).withWatermark("event_time", f"{late_hours} hours")
    kept = ["ad_ref", "sighting_id", "at", "received", "removed"]

    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        held = [pa.ipc.open_stream(state.get[0]).read_pandas()] if state.exists else []
        held += [batch[kept] for batch in batches if len(batch)]
        silent, still_open = silence(pd.concat(held), state.getCurrentWatermarkMs() * 1000, hours)
        if len(still_open):
            state.update((_packed(still_open),))
            # A timer fires when the watermark is past it, and an alert is due as soon as the watermark is there.
            state.setTimeoutTimestamp(int(still_open["at"].min() + hours * 3600 * _SECOND) // 1000 - 1)
        elif state.exists:
            state.remove()
        yield silent[["ad_ref", "at"]]

    found = seen.groupBy("share").applyInPandasWithState(
        update, "ad_ref string, at long", "open binary", "append", GroupStateTimeout.EventTimeTimeout)
    last = F.timestamp_micros("at")
    return found.select("ad_ref", last.cast("timestamp_ntz").alias("last_seen"),
                        (last + F.expr(f"INTERVAL {hours} HOURS")).cast("timestamp_ntz").alias("alert_at"))


def start_silent_ad_alerts(spark: SparkSession, source: str, sink: str, checkpoint: str, available_now: bool = True,
                           interval: str = "10 minutes", max_files_per_trigger: int | None = None, shares: int = SHARES) -> StreamingQuery:
    """Append the alerts for the sighting feed in ``source`` to the Parquet folder ``sink``, each one once."""
    alerts = silent_ads(read_sighting_stream(spark, source, max_files_per_trigger), shares=shares)
    trigger = {"availableNow": True} if available_now else {"processingTime": interval}
    return (alerts.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
            .outputMode("append").trigger(**trigger).start())
