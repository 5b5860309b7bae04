"""Declared schemas of the input tables and of the tables the jobs write."""

from pyspark.sql import types as T

POINT = T.StructType([
    T.StructField("lon", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
])

USERS = T.StructType([
    T.StructField("user_id", T.LongType(), False),
    T.StructField("true_accuracy", T.DoubleType()),
    T.StructField("trust_score", T.LongType()),
])

LOCATIONS = T.StructType([
    T.StructField("location_id", T.LongType(), False),
    T.StructField("name", T.StringType(), False),
    T.StructField("latitude", T.DoubleType(), False),
    T.StructField("longitude", T.DoubleType(), False),
    T.StructField("category", T.StringType()),
    T.StructField("geofence_radius_m", T.LongType()),
    T.StructField("geom", POINT),
])

REPORTS = T.StructType([
    T.StructField("report_id", T.LongType(), False),
    T.StructField("reporter_id", T.LongType(), False),
    T.StructField("location_id", T.LongType(), False),
    T.StructField("hour", T.LongType(), False),
    T.StructField("true_congestion", T.StringType()),
    T.StructField("true_accuracy", T.DoubleType()),
    T.StructField("reported_congestion", T.StringType()),
    T.StructField("report_lat", T.DoubleType()),
    T.StructField("report_lon", T.DoubleType()),
    T.StructField("report_geom", POINT),
    T.StructField("day_of_week", T.ShortType()),
    T.StructField("reported_at", T.TimestampNTZType(), False),
])

VOTES = T.StructType([
    T.StructField("vote_id", T.LongType(), False),
    T.StructField("report_id", T.LongType(), False),
    T.StructField("voter_id", T.LongType(), False),
    T.StructField("vote_type", T.StringType()),
])

WEATHER_RESPONSES = T.StructType([
    T.StructField("base_date", T.StringType(), False),
    T.StructField("base_time", T.StringType(), False),
    T.StructField("nx", T.IntegerType(), False),
    T.StructField("ny", T.IntegerType(), False),
    T.StructField("fetched_at", T.TimestampNTZType(), False),
    T.StructField("payload", T.StringType()),
])

WEATHER_OBSERVATIONS = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("base_date", T.StringType(), False),
    T.StructField("base_time", T.StringType(), False),
    T.StructField("nx", T.IntegerType(), False),
    T.StructField("ny", T.IntegerType(), False),
    T.StructField("category", T.StringType(), False),
    T.StructField("category_name", T.StringType()),
    T.StructField("obs_value", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType(), False),
])

# Body of one observation-service response; only the fields the ingest reads.
WEATHER_PAYLOAD = T.StructType([
    T.StructField("response", T.StructType([
        T.StructField("header", T.StructType([
            T.StructField("resultCode", T.StringType()),
            T.StructField("resultMsg", T.StringType()),
        ])),
        T.StructField("body", T.StructType([
            T.StructField("items", T.StructType([
                T.StructField("item", T.ArrayType(T.StructType([
                    T.StructField("category", T.StringType()),
                    T.StructField("obsrValue", T.StringType()),
                ]))),
            ])),
        ])),
    ])),
])

THRESHOLD_RESULTS = T.StructType([
    T.StructField("seed", T.LongType(), False),
    T.StructField("threshold", T.LongType(), False),
    T.StructField("pearson_corr", T.DoubleType()),
    T.StructField("n_users", T.LongType(), False),
])

THRESHOLD_SUMMARY = T.StructType([
    T.StructField("threshold", T.IntegerType(), False),
    T.StructField("mean_corr", T.DoubleType()),
    T.StructField("std_corr", T.DoubleType()),
])

CONGESTION_SUMMARY = T.StructType([
    T.StructField("location_id", T.LongType(), False),
    T.StructField("location_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("day_of_week", T.ShortType()),
    T.StructField("hour", T.LongType()),
    T.StructField("report_count", T.LongType(), False),
    T.StructField("avg_reported_congestion", T.DecimalType(3, 2)),
    T.StructField("avg_true_congestion", T.DecimalType(3, 2)),
    T.StructField("avg_temp_c", T.DoubleType()),
])

GEOFENCE_AUDIT = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("geofence_radius_m", T.LongType()),
    T.StructField("total_reports", T.LongType(), False),
    T.StructField("within_geofence", T.LongType(), False),
    T.StructField("avg_distance_m", T.DoubleType()),
])

INPUT_TABLES = {
    "users": USERS,
    "locations": LOCATIONS,
    "reports": REPORTS,
    "votes": VOTES,
    "weather_responses": WEATHER_RESPONSES,
    "weather_observations": WEATHER_OBSERVATIONS,
}

OUTPUT_TABLES = {
    "threshold_results": THRESHOLD_RESULTS,
    "threshold_summary": THRESHOLD_SUMMARY,
    "congestion_hourly_summary": CONGESTION_SUMMARY,
    "geofence_audit": GEOFENCE_AUDIT,
}


def conform(df, schema):
    """Select and cast ``df``'s columns to ``schema``, in its order."""
    from pyspark.sql import functions as F

    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
