"""Table maintenance jobs: round trips, CSV backups and the report-table refresh."""

from __future__ import annotations

import hashlib
import logging
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placepulse import schemas
from placepulse.operators import congestion as cg
from placepulse.operators import trust as tr
from placepulse.operators import weather as wx
from placepulse.plans import inputs
from placepulse.session import run_concurrently, scratch_dir
from placepulse.sources.catalog import register, registered
from placepulse.sources.tables import (flat_schema, flatten_points, read_csv, read_table,
                                       read_table_or_none, write_csv, write_table)

ROUND_TRIP_TABLES = ["users", "locations", "reports", "votes", "weather_responses",
                     "weather_observations"]

RESULT_TABLES = ["threshold_results", "congestion_hourly_summary"]
EXPORT_TABLES = ["users", "locations", "reports", "votes", "weather_observations", *RESULT_TABLES]

COPIES = "copies"  # table in the backup's folder that lists its copies

log = logging.getLogger(__name__)

MANIFEST = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("status", T.StringType()),
])

ROUND_TRIP = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("rows_in", T.LongType()),
    T.StructField("rows_out", T.LongType()),
    T.StructField("same", T.BooleanType()),
])


def multiset_difference(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows whose multiplicity differs between ``a`` and ``b`` (one shuffle, no self-join)."""
    cols = a.columns
    tagged = (a.select(*cols, F.lit(1).alias("_w"))
              .unionByName(b.select(*cols, F.lit(-1).alias("_w"))))
    return tagged.groupBy(*cols).agg(F.sum("_w").alias("_d")).filter(F.col("_d") != 0)


def round_trip(spark: SparkSession, source_root: str, target_root: str,
               tables=ROUND_TRIP_TABLES) -> DataFrame:
    """Write each table with its declared schema under ``target_root``, read it back, compare.

    Tables are independent, so they go through in parallel.
    """
    def one(name):
        src = read_table_or_none(spark, source_root, name)
        if src is None:
            return (name, None, None, False)
        src = schemas.conform(src, schemas.INPUT_TABLES[name])
        write_table(src, target_root, name)
        back = read_table(spark, target_root, name)
        counts = (src.agg(F.count(F.lit(1)).alias("i"))
                  .crossJoin(back.agg(F.count(F.lit(1)).alias("o"))).first())
        same = counts["i"] == counts["o"] and multiset_difference(src, back).isEmpty()
        return (name, counts["i"], counts["o"], bool(same))

    rows = run_concurrently([lambda n=name: one(n) for name in tables])
    return spark.createDataFrame(rows, ROUND_TRIP)


def table_round_trip(spark: SparkSession, root: str) -> DataFrame:
    return round_trip(spark, root, scratch_dir(spark, "round_trip"))


def _digest(df: DataFrame) -> tuple[str, int]:
    """Digest of the rows, whatever their order, and their number."""
    columns = [F.col(f"`{c}`") for c in df.columns]
    nulls = F.array(*[c.isNull() for c in columns])
    sums = [F.sum(F.xxhash64(F.lit(seed), *columns, nulls).cast("decimal(38,0)")) for seed in (1, 2)]
    one, two, n = df.agg(*sums, F.count(F.lit(1))).first()
    return hashlib.sha256(f"{df.schema.json()} {one} {two} {n}".encode()).hexdigest(), n


def backup_copies(spark: SparkSession, target: str) -> dict[str, Row]:
    """The tables of the backup under ``target``: folder, digest and number of rows by name."""
    found = read_table_or_none(spark, target, COPIES)
    return {} if found is None else {r.table_name: r for r in found.collect()}


def export_tables(spark: SparkSession, source_root: str, target: str,
                  tables=EXPORT_TABLES, read=read_table_or_none) -> DataFrame:
    """Back up each present table as a headed CSV folder under ``target``; return the manifest.

    Point columns become ``<col>_lon`` and ``<col>_lat``.  A missing or failing table is skipped
    and the rest go on; tables are written in parallel.  ``read`` finds a table by session,
    ``source_root`` and name.

    A copy goes to a new folder, and the list of copies is replaced once all are complete, so
    that an earlier backup stays readable whatever happens.  A table that has not changed
    keeps its copy.
    """
    target = target.rstrip("/")
    earlier = backup_copies(spark, target)

    def one(name):
        try:
            df = read(spark, source_root, name)
            if df is None:
                return (name, None, None, None)
            digest, rows = _digest(flatten_points(df))
            if name in earlier and earlier[name].digest == digest:
                return (name, earlier[name].folder, digest, rows)
            folder = f"{name}/{uuid.uuid4().hex}"
            write_csv(df, f"{target}/{folder}")
            return (name, folder, digest, rows)
        except Exception:
            log.exception("table %s was not exported", name)
            return (name, None, None, None)

    found = run_concurrently([lambda n=name: one(n) for name in tables])
    copies = {name: tuple(row) for name, row in earlier.items()} | {row[0]: row for row in found if row[1]}
    if copies != {name: tuple(row) for name, row in earlier.items()}:
        write_table(spark.createDataFrame(list(copies.values()), "table_name string, folder string, digest string, row_count long"), target, COPIES)
    return spark.createDataFrame([(name, rows, "ok" if folder else "skipped") for name, folder, _, rows in found], MANIFEST)


def read_export(spark: SparkSession, target: str, name: str) -> DataFrame:
    """Read the backup of one table with the table's flattened declared schema."""
    schema = schemas.INPUT_TABLES.get(name) or schemas.OUTPUT_TABLES[name]
    return read_csv(spark, f"{target.rstrip('/')}/{backup_copies(spark, target)[name].folder}", flat_schema(schema))


def table_export(spark: SparkSession, root: str) -> DataFrame:
    return export_tables(spark, root, scratch_dir(spark, "table_export"))


def refresh_report_tables(spark: SparkSession, source_root: str, target_root: str) -> DataFrame:
    """Rebuild every report-facing table under ``target_root`` and back up inputs and results as CSV.

    Tables: threshold_results, threshold_summary, best_threshold,
    congestion_hourly_summary, congestion_extremes (busiest and quietest
    slot), congestion_heatmap, location_bands, latest_observations, and a CSV
    backup under ``<target_root>/backup``.  Returns one manifest row per table.

    The trust chain, the congestion chain, the latest readings and the
    backup depend on nothing but the inputs, so they run side by side.
    """
    users, reports, votes = (inputs.users(spark, source_root), inputs.reports(spark, source_root),
                             inputs.votes(spark, source_root))
    loc = inputs.locations(spark, source_root)
    obs = inputs.weather_observations_or_none(spark, source_root)

    def store(df, name):
        write_table(df, target_root, name)
        return name

    def trust_chain():
        store(tr.threshold_sweep(users, reports, votes), "threshold_results")
        results = read_table(spark, target_root, "threshold_results")
        store(tr.summarize_sweep(results), "threshold_summary")
        summary_t = read_table(spark, target_root, "threshold_summary")
        store(tr.best_threshold(summary_t), "best_threshold")
        return ["threshold_results", "threshold_summary", "best_threshold"]

    def congestion_chain():
        store(cg.congestion_summary(reports, loc, obs), "congestion_hourly_summary")
        summ = read_table(spark, target_root, "congestion_hourly_summary")
        views = {"congestion_extremes": cg.congestion_extremes(summ),
                 "congestion_heatmap": cg.congestion_heatmap(summ),
                 "location_bands": cg.location_bands(summ, loc)}
        run_concurrently([lambda n=n, df=df: store(df, n)
                          for n, df in views.items()])
        return ["congestion_hourly_summary", *views]

    def readings():
        if obs is None:
            return []
        store(wx.latest_observations(obs), "latest_observations")
        return ["latest_observations"]

    def backup():
        return export_tables(spark, source_root, copies,
                             [n for n in EXPORT_TABLES if n not in RESULT_TABLES]).collect()

    copies = f"{target_root.rstrip('/')}/backup"
    chains = run_concurrently([trust_chain, congestion_chain, readings, backup])
    chains[3] += export_tables(spark, target_root, copies, RESULT_TABLES).collect()
    written = [name for chain in chains[:3] for name in chain]
    counts = run_concurrently([lambda n=n: read_table(spark, target_root, n).count()
                               for n in written])
    rows = [(n, c, "ok") for n, c in zip(written, counts)]
    rows += [(f"backup/{r['table_name']}", r["row_count"], r["status"]) for r in chains[3]]
    return spark.createDataFrame(rows, MANIFEST)


def report_tables_refresh(spark: SparkSession, root: str) -> DataFrame:
    return refresh_report_tables(spark, root, scratch_dir(spark, "report_tables"))


def run_catalog_snapshot(spark: SparkSession, source_root: str, target_root: str,
                         database: str | None = None) -> DataFrame:
    """Register the source tables, run both analyses on registered tables and back all up as CSV.

    Results are registered too.  Returns each registered table with its rows and whether it
    has a backup under ``<target_root>/backup``.
    """
    folder = f"{target_root.rstrip('/')}/registered"
    sources = [n for n in EXPORT_TABLES if n not in RESULT_TABLES]
    run_concurrently([lambda n=n: register(read_table(spark, source_root, n), n, folder, database) for n in sources])
    users, locations, reports, votes, observations = (registered(spark, n, database) for n in sources)

    def thresholds():
        results = register(tr.threshold_sweep(users, reports, votes), "threshold_results", folder, database)
        register(tr.summarize_sweep(results), "threshold_summary", folder, database)

    run_concurrently([thresholds, lambda: register(
        cg.congestion_summary(reports, locations, observations), "congestion_hourly_summary", folder, database)])
    copies = export_tables(spark, folder, f"{target_root.rstrip('/')}/backup",
                           read=lambda session, _, name: registered(session, name, database)).collect()
    backed_up = {r["table_name"] for r in copies if r["status"] == "ok"}
    names = [*EXPORT_TABLES, "threshold_summary"]
    counts = run_concurrently([registered(spark, n, database).count for n in names])
    return spark.createDataFrame([(n, c, n in backed_up) for n, c in zip(names, counts, strict=True)],
                                 "table_name string, row_count long, backed_up boolean")


def catalog_snapshot_run(spark: SparkSession, root: str) -> DataFrame:
    return run_catalog_snapshot(spark, root, scratch_dir(spark, "catalog_snapshot"))
