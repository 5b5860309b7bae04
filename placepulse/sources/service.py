"""The hourly observation service as a data source for batch reads and streams.

    spark.dataSource.register(weather_service(http_transport(url, key)))
    spark.read.format("weather_service").option("cells", "69,90").option("start", "2026010100").load()

A row is one answer of the service, as it lands in ``weather_responses``.  Hours are asked for
on the executors, a day of one grid cell in a task.  A stream's offset is the next hour to
ask for, so it goes on where it stopped and catches up with all hours published meanwhile.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from zoneinfo import ZoneInfo

from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from placepulse import schemas
from placepulse.functions.timeslots import PUBLISH_DELAY_MINUTES, SERVICE_TIME_ZONE

EPOCH, HOUR = dt.datetime(1970, 1, 1), dt.timedelta(hours=1)
HOURS_PER_TASK = 24


def service_clock() -> dt.datetime:
    """Wall-clock time in the service's time zone."""
    return dt.datetime.now(ZoneInfo(SERVICE_TIME_ZONE)).replace(tzinfo=None)


def hour_of(text: str) -> int:
    """Hours since 1970 of ``YYYYMMDDHH``."""
    return (dt.datetime.strptime(text, "%Y%m%d%H") - EPOCH) // HOUR


@dataclass
class Hours(InputPartition):
    """Some hours of one grid cell, the last one excluded."""

    nx: int
    ny: int
    first: int
    last: int


class Requests:
    """What both readers share: the options, and how hours are asked for.

    ``cells`` lists grid cells as ``nx,ny;nx,ny``, ``start`` is the first hour and ``end`` the
    last (``YYYYMMDDHH``; by default the latest published one).  With ``failed`` set to ``keep``
    a failed call gives a row without payload; otherwise it fails the task, which is tried again.
    """

    def __init__(self, options: dict[str, str], transport: Callable[[dict], str | None], clock: Callable[[], dt.datetime]):
        self.cells = [tuple(map(int, cell.split(","))) for cell in options["cells"].split(";")]
        self.start, self.end = options.get("start"), options.get("end")
        self.keep_failed = options.get("failed", "retry") == "keep"
        self.transport, self.clock = transport, clock

    def stop(self) -> int:
        """The hour after the last one to ask for."""
        published = (self.clock() - dt.timedelta(minutes=PUBLISH_DELAY_MINUTES) - EPOCH) // HOUR + 1
        return min(published, hour_of(self.end) + 1) if self.end else published

    def split(self, first: int, last: int) -> list[Hours]:
        return [Hours(nx, ny, a, min(a + HOURS_PER_TASK, last)) for nx, ny in self.cells for a in range(first, last, HOURS_PER_TASK)]

    def read(self, partition: Hours) -> Iterator[tuple]:
        for hour in range(partition.first, partition.last):
            when, now = EPOCH + hour * HOUR, self.clock()
            key = (f"{when:%Y%m%d}", f"{when:%H}00", partition.nx, partition.ny)
            try:
                payload = self.transport(dict(zip(("base_date", "base_time", "nx", "ny"), key, strict=True)))
            except Exception:
                if not self.keep_failed:
                    raise
                payload = None
            yield (*key, now, payload)


class BatchReader(DataSourceReader):
    def __init__(self, requests: Requests):
        self.requests = requests

    def partitions(self) -> list[Hours]:
        stop = self.requests.stop()
        return self.requests.split(hour_of(self.requests.start) if self.requests.start else stop - 1, stop)

    def read(self, partition: Hours | None) -> Iterator[tuple]:
        return self.requests.read(partition) if partition else iter(())


class StreamReader(DataSourceStreamReader):
    def __init__(self, requests: Requests):
        self.requests = requests

    def initialOffset(self) -> dict:
        return {"hour": hour_of(self.requests.start) if self.requests.start else self.requests.stop() - 1}

    def latestOffset(self) -> dict:
        return {"hour": max(self.requests.stop(), self.initialOffset()["hour"])}

    def partitions(self, start: dict, end: dict) -> list[Hours]:
        return self.requests.split(start["hour"], end["hour"])

    def read(self, partition: Hours) -> Iterator[tuple]:
        return self.requests.read(partition)

    def commit(self, end: dict) -> None:
        """Nothing is kept that could be given up."""


def weather_service(transport: Callable[[dict], str | None], clock: Callable[[], dt.datetime] = service_clock,
                    format_name: str = "weather_service") -> type[DataSource]:
    """A data source that asks through ``transport``, which gets date, time and grid cell and returns the raw body."""

    class WeatherService(DataSource):
        @classmethod
        def name(cls) -> str:
            return format_name

        def schema(self):
            return schemas.WEATHER_RESPONSES

        def reader(self, schema) -> BatchReader:
            return BatchReader(Requests(self.options, transport, clock))

        def streamReader(self, schema) -> StreamReader:
            return StreamReader(Requests(self.options, transport, clock))

    return WeatherService
