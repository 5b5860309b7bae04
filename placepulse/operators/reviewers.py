"""Whom to ask to confirm a report: users who were at the same place shortly before it.

Reports are read in order of time, place by place and hour by hour, while the users seen last
are remembered.  A report looks back one hour at most, so all it needs from before its own hour
are the users seen last in the hour before.  Only as many are remembered as a report can need,
so neither a busy place nor a busy hour takes more memory.
"""

from __future__ import annotations

from bisect import insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placepulse.operators.geofence import with_place_distance
from placepulse.session import stored

REVIEWERS = 9
HOUR = 3_600_000_000  # microseconds


class LastSeen:
    """The users seen last at one place: latest first, of equal times the lower id first."""

    def __init__(self, size: int):
        self.size = size
        self.users: list[tuple[int, int]] = []
        self.now: int | None = None
        self.arriving: list[int] = []

    def before(self, time: int) -> list[tuple[int, int]]:
        """(-time, user) of those seen before ``time``, which must not go back."""
        if time != self.now:
            for user in self.arriving:
                self.users = [u for u in self.users if u[1] != user]
                insort(self.users, (-self.now, user))
                del self.users[self.size:]
            self.now, self.arriving = time, []
        return self.users

    def add(self, user: int) -> None:
        """``user`` is here at the time last asked for."""
        self.arriving.append(user)


def _chosen(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    group, seen = None, LastSeen(most + 1)  # one more, as the reporter may be among them
    for batch in batches:
        found = []
        times = batch.column("reported_at").cast(pa.int64()).to_pylist()
        columns = [batch.column(c).to_pylist() for c in ("location_id", "slot", "report_id", "reporter_id", "known")]
        for time, place, slot, report, user, known in zip(times, *columns, strict=True):
            if (place, slot) != group:
                group, seen = (place, slot), LastSeen(most + 1)
            earlier = seen.before(time)
            if report is not None:
                near = [(u, -t) for t, u in earlier if u != user and time + t <= HOUR][:most]
                found += [(report, u, n, t) for n, (u, t) in enumerate(near, 1)]
            if known:
                seen.add(user)
        if found:
            report, user, position, time = zip(*found, strict=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(report, pa.int64()), pa.array(user, pa.int64()), pa.array(position, pa.int32()),
                 pa.array(time, pa.timestamp("us"))], ["report_id", "reviewer_id", "position", "last_seen_at"])


def nearby_reviewers(reports: DataFrame, locations: DataFrame, users: DataFrame, most: int = REVIEWERS) -> DataFrame:
    """Up to ``most`` users for each report who reported from the same place in the hour before it, latest first.

    Only reports inside the fence of their place count.  Reports made at the same instant do not
    see each other.  People without an account are not asked, but their reports get reviewers.
    """
    accounts = users.select(F.col("user_id").alias("reporter_id"), F.lit(True).alias("known")).distinct()
    made = with_place_distance(reports.select("report_id", "reporter_id", "location_id", "reported_at", "report_geom"), locations)
    # Days and hours as stored, so that the time zone of the session does not matter.
    slot = F.unix_date(F.col("reported_at").cast("date")) * 24 + F.hour("reported_at")
    made = stored(made.filter("inside").select("location_id", slot.alias("slot"), "reported_at", "report_id", "reporter_id").distinct()
                  .join(accounts, "reporter_id", "left"), "reports-inside")
    last = made.filter("known").groupBy("location_id", "slot", "reporter_id", "known").agg(F.max("reported_at").alias("reported_at"))
    order = Window.partitionBy("location_id", "slot").orderBy(F.desc("reported_at"), "reporter_id")
    carried = (last.withColumn("n", F.row_number().over(order)).filter(F.col("n") <= most + 1).drop("n")
               .withColumns({"slot": F.col("slot") + 1, "report_id": F.lit(None).cast("long")}))
    return (made.unionByName(carried).repartition("location_id", "slot")
            .sortWithinPartitions("location_id", "slot", "reported_at")
            .mapInArrow(lambda batches: _chosen(batches, most),
                        "report_id long, reviewer_id long, position int, last_seen_at timestamp_ntz"))
