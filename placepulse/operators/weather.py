"""Weather responses: validation, readings, upsert into stored observations, checks.

Responses arrive as landed rows (request key, fetch time, raw payload).  Bad
responses go to a rejects table with a reason instead of stopping the run.
Readings are upserted by (base_date, base_time, nx, ny, category): the latest
fetch wins, while id and category_name stay from the first insert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placepulse import schemas
from placepulse.functions.levels import parse_decimal_text
from placepulse.functions.timeslots import hour_of_base_time, published_slot
from placepulse.operators.indexing import dense_index
from placepulse.session import stored as materialized

OBS_KEY = ["base_date", "base_time", "nx", "ny", "category"]

# Labels of the eight measure codes of the observation service, in the service's own wording:
# temperature, hourly rain, east-west wind, north-south wind, humidity,
# precipitation type, wind direction, wind speed.
MEASURE_LABELS = {
    "T1H": "기온(C)",
    "RN1": "1시간강수량(mm)",
    "UUU": "동서바람성분(m/s)",
    "VVV": "남북바람성분(m/s)",
    "REH": "습도(%)",
    "PTY": "강수형태",
    "VEC": "풍향(deg)",
    "WSD": "풍속(m/s)",
}

OK_CODE = "00"

# Declared limits of the stored observation table: text lengths in characters.
TEXT_LIMITS = [("base_date", 8), ("base_time", 4), ("category", 10),
               ("category_name", 30), ("obs_value", 20)]
NOT_NULL = ["base_date", "base_time", "nx", "ny", "category", "fetched_at"]


def measure_label(code) -> "F.Column":
    """Label of a measure code; an unknown code is its own label."""
    labels = F.create_map(*[F.lit(x) for kv in MEASURE_LABELS.items() for x in kv])
    c = F.col(code) if isinstance(code, str) else code
    return F.coalesce(F.try_element_at(labels, c), c)


def is_json(text) -> "F.Column":
    """True when ``text`` is one JSON value and nothing else; keys may repeat.

    The parser stops after the first value, so the text is read as the only element of an
    array and as the only field of an object: text behind it breaks one or the other.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", strict)
    field = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "v string", strict)
    whole = field["v"].isNotNull() | (F.trim(text) == "null")
    return F.coalesce((F.size(listed) == 1) & whole, F.lit(False))


def classify_responses(responses: DataFrame) -> DataFrame:
    """Distinct response rows with ``reason`` (NULL when accepted), ``result_code`` and ``items``.

    Reasons, first that applies: missing, not_json, no_result_code,
    result_code, no_body.  A code-00 response with an empty item list is
    accepted and yields no readings.
    """
    r = responses.select(*[f.name for f in schemas.WEATHER_RESPONSES.fields]).distinct()
    parsed = F.from_json("payload", schemas.WEATHER_PAYLOAD)
    r = r.withColumn("_p", parsed).withColumn("_json", is_json(F.col("payload")))
    code = F.col("_p.response.header.resultCode")
    items = F.col("_p.response.body.items.item")
    reason = (F.when(F.col("payload").isNull(), "missing")
              .when(~F.col("_json"), "not_json")
              .when(code.isNull(), "no_result_code")
              .when(code != OK_CODE, "result_code")
              .when(items.isNull(), "no_body"))
    return r.select("base_date", "base_time", "nx", "ny", "fetched_at",
                    reason.alias("reason"), code.alias("result_code"), items.alias("items"), "payload")


def weather_rejects(responses: DataFrame) -> DataFrame:
    """Distinct responses that cannot be used, with the first reason that applies."""
    return (classify_responses(responses).filter(F.col("reason").isNotNull())
            .select("base_date", "base_time", "nx", "ny", "fetched_at", "reason", "result_code"))


def quarantine(responses: DataFrame) -> DataFrame:
    """The rejected responses with their payload, to be examined or read again."""
    return (classify_responses(responses).filter(F.col("reason").isNotNull())
            .select("base_date", "base_time", "nx", "ny", "fetched_at", "reason", "result_code", "payload"))


def weather_readings(responses: DataFrame) -> DataFrame:
    """One labelled reading per item of each distinct accepted response.

    Date, time and grid cell come from the request row, never from the item.
    """
    ok = classify_responses(responses).filter(F.col("reason").isNull())
    items = ok.select("base_date", "base_time", "nx", "ny", "fetched_at",
                      F.posexplode("items").alias("item_pos", "item"))
    return items.select(
        "base_date", "base_time", "nx", "ny", "fetched_at",
        F.col("item_pos").cast("int").alias("item_pos"),
        F.col("item.category").alias("category"),
        measure_label(F.col("item.category")).alias("category_name"),
        F.col("item.obsrValue").alias("obs_value"))


def observations_of_days(stored: DataFrame, readings: DataFrame) -> DataFrame:
    """The stored observations of all days that ``readings`` speak of."""
    days = readings.select("base_date").distinct()
    return stored.join(days, "base_date", "left_semi")


def upsert_observations(stored: DataFrame, readings: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Merge readings into stored observations by key; the result is the whole new table.

    Per key the candidate with the latest (fetched_at, item position) sets
    obs_value and fetched_at; at equal times a reading beats the stored row.
    id and category_name come from the stored row, or, for a new key, from its
    earliest reading, with a fresh id above the largest stored one.
    Readings without a category cannot form a key and are left out.
    Replaying the same readings gives the same table.  Where ``stored`` is only a part of
    the table, ``ids`` has the column ``id`` of all of it.
    """
    s = stored.select(*OBS_KEY, "id", "category_name", "obs_value", "fetched_at",
                      F.lit(0).alias("_src"), F.lit(-1).alias("item_pos"))
    r = readings.filter(F.col("category").isNotNull()).select(
        *OBS_KEY, F.lit(None).cast("long").alias("id"), "category_name", "obs_value",
        "fetched_at", F.lit(1).alias("_src"), "item_pos")
    u = s.unionByName(r)
    latest = F.max_by(F.struct("obs_value", "fetched_at"),
                      F.struct("fetched_at", "_src", "item_pos", "obs_value"))
    first = F.min_by(F.struct("id", "category_name"),
                     F.struct("_src", "fetched_at", "item_pos", "category_name"))
    merged = (u.groupBy(*OBS_KEY)
              .agg(latest.alias("_latest"), first.alias("_first"))
              .select(*OBS_KEY, F.col("_first.id").alias("id"),
                      F.col("_first.category_name").alias("category_name"),
                      F.col("_latest.obs_value").alias("obs_value"),
                      F.col("_latest.fetched_at").alias("fetched_at")))
    merged = materialized(merged, "merged-observations")
    kept = merged.filter(F.col("id").isNotNull())
    new = merged.filter(F.col("id").isNull()).drop("id")
    top = (merged if ids is None else ids).agg(F.coalesce(F.max("id"), F.lit(0)).alias("_top"))
    new = (dense_index(new, OBS_KEY, "_idx", salt="obs")
           .crossJoin(F.broadcast(top))   # one-row aggregate
           .withColumn("id", F.col("_top") + F.col("_idx") + 1)
           .drop("_idx", "_top"))
    return schemas.conform(kept.unionByName(new), schemas.WEATHER_OBSERVATIONS)


def ingest_responses(stored: DataFrame, responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(new observation table, rejects) from landed responses and the stored table."""
    return upsert_observations(stored, weather_readings(responses)), quarantine(responses)


def latest_values(stored: DataFrame, responses: DataFrame, nx: int, ny: int, measure: str) -> DataFrame:
    """``obs_value`` of one measure in one grid cell by hour, as an ingest of ``responses`` leaves it."""
    here = (F.col("nx") == nx) & (F.col("ny") == ny)
    readings = weather_readings(responses.filter(here)).filter(F.col("category") == measure)
    kept = stored.filter(here & (F.col("category") == measure))
    return upsert_observations(kept, readings).select("base_date", "base_time", "obs_value")


def hour_number(base_date, base_time) -> "F.Column":
    """Hours since 1970 of a ``YYYYMMDD`` date and ``HH00`` time; NULL unless both are valid."""
    dashed = F.regexp_replace(F.when(base_date.rlike("^[0-9]{8}$"), base_date), "^(....)(..)(..)$", "$1-$2-$3")
    hour = F.when(base_time.rlike("^([01][0-9]|2[0-3])00$"), F.substring(base_time, 1, 2)).cast("int")
    return F.datediff(dashed.try_cast("date"), F.lit("1970-01-01").cast("date")) * 24 + hour


def missing_hours(observations: DataFrame, run: DataFrame) -> DataFrame:
    """Requests for every hour without a stored row, per grid cell.

    They range from a cell's first stored hour to the latest hour published at the time of
    the run, the only ``fetched_at`` of the one-row table ``run``.
    """
    known = observations.select("nx", "ny", hour_number(F.col("base_date"), F.col("base_time")).alias("_hour"))
    known = known.filter("_hour is not null").distinct()
    last = run.select("fetched_at", hour_number(*published_slot("fetched_at")).alias("_last"))
    cells = known.groupBy("nx", "ny").agg(F.min("_hour").alias("_first")).crossJoin(F.broadcast(last))
    wanted = cells.filter("_first <= _last").select(
        "nx", "ny", "fetched_at", F.explode(F.sequence("_first", "_last")).alias("_hour"))
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("_hour") / 24).cast("int"))
    return wanted.join(known, ["nx", "ny", "_hour"], "left_anti").select(
        F.date_format(day, "yyyyMMdd").alias("base_date"),
        F.format_string("%02d00", F.col("_hour") % 24).alias("base_time"), "nx", "ny", "fetched_at")


def request_outcomes(responses: DataFrame) -> DataFrame:
    """How each request ended: ``status`` is 'ok' or the reason for rejection, ``readings`` its distinct measures."""
    codes = F.array_distinct(F.filter(F.col("items")["category"], lambda c: c.isNotNull()))
    return classify_responses(responses).select(
        "base_date", "base_time", "nx", "ny", F.coalesce("reason", F.lit("ok")).alias("status"),
        F.when(F.col("reason").isNull(), F.size(codes)).otherwise(0).cast("long").alias("readings"))


def constraint_violations(observations: DataFrame) -> DataFrame:
    """Violations of the stored table's declared constraints, one row per check, zeros included."""
    checks = []
    aggs = []
    for c in NOT_NULL:
        checks.append(("not_null", c))
        aggs.append(F.count_if(F.col(c).isNull()))
    for c, n in TEXT_LIMITS:
        checks.append(("max_length", c))
        aggs.append(F.count_if(F.char_length(F.col(c)) > n))
    counts = observations.agg(*[a.alias(f"c{i}") for i, a in enumerate(aggs)])
    dup = (observations.groupBy(*OBS_KEY).agg(F.count(F.lit(1)).alias("n"))
           .agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("dup")))
    # Both sides are single-row global aggregates.
    one = counts.crossJoin(dup)
    entries = [F.struct(F.lit(k).alias("check_name"), F.lit(c).alias("column_name"),
                        F.col(f"c{i}").cast("long").alias("violations"))
               for i, (k, c) in enumerate(checks)]
    entries.append(F.struct(F.lit("unique_key").alias("check_name"),
                            F.lit(",".join(OBS_KEY)).alias("column_name"),
                            F.col("dup").cast("long").alias("violations")))
    return one.select(F.explode(F.array(*entries)).alias("x")).select("x.*")


def latest_observations(observations: DataFrame, n: int = 40) -> DataFrame:
    """The ``n`` most recently written readings, ranked 1..n; ties by key ascending."""
    order = [F.col("fetched_at").desc()] + [F.col(c).asc() for c in OBS_KEY]
    top = observations.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "base_date", "base_time", "nx", "ny", "category",
                         "category_name", "obs_value", "fetched_at")


def hourly_measure(observations: DataFrame, measure: str | None = None) -> DataFrame:
    """Mean reading per (category, hour of day) over all dates and grid cells.

    Only values that are plain decimal numbers after trimming count; other
    text is skipped.  With ``measure`` set, only that category (exact) is used.
    """
    obs = observations
    if measure is not None:
        obs = obs.filter(F.col("category") == measure)
    v = parse_decimal_text("obs_value")
    h = hour_of_base_time("base_time")
    rows = obs.select("category", h.alias("hour"), v.alias("v")).filter(
        F.col("v").isNotNull() & F.col("hour").isNotNull())
    return (rows.groupBy("category", "hour")
            .agg(F.count(F.lit(1)).alias("n_readings"), F.avg("v").alias("mean_value")))


def hourly_measure_means(observations: DataFrame) -> DataFrame:
    """Mean of every measure per hour of day."""
    return hourly_measure(observations).select(
        "category", "hour", F.col("n_readings").alias("n_values"), "mean_value")


def observation_slots(responses: DataFrame) -> DataFrame:
    """For each distinct fetch time, the observation hour that was already published."""
    t = responses.select("fetched_at").distinct()
    d, h = published_slot(F.col("fetched_at"))
    return t.select("fetched_at", d.alias("slot_date"), h.alias("slot_time"))
