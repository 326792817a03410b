"""Declared schemas of every table the jobs read or write.

Raw tables are read with these schemas and never inferred, so a file with
an unexpected layout fails the read instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
DBL = T.DoubleType()
BOOL = T.BooleanType()
TS = T.TimestampType()
DATE = T.DateType()


def schema(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    """A struct type of nullable fields, in the given order."""
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return schema(list(fields))


# Landed activity listing: one row per record of a landed page file.
ACTIVITY_FEED = schema(
    [
        ("id", LONG),
        ("landed_file", STR),
        ("position", INT),
        ("fetched_at", TS),
        ("resource_state", INT),
        ("athlete", struct(("id", LONG), ("resource_state", INT))),
        ("name", STR),
        ("distance", DBL),
        ("moving_time", LONG),
        ("elapsed_time", LONG),
        ("total_elevation_gain", DBL),
        ("type", STR),
        ("sport_type", STR),
        ("workout_type", INT),
        ("start_date", STR),
        ("start_date_local", STR),
        ("timezone", STR),
        ("utc_offset", DBL),
        ("achievement_count", INT),
        ("kudos_count", INT),
        ("comment_count", INT),
        ("athlete_count", INT),
        ("photo_count", INT),
        ("map", struct(("id", STR), ("summary_polyline", STR), ("resource_state", INT))),
        ("trainer", BOOL),
        ("commute", BOOL),
        ("manual", BOOL),
        ("private", BOOL),
        ("visibility", STR),
        ("flagged", BOOL),
        ("gear_id", STR),
        ("start_latlng", T.ArrayType(DBL)),
        ("end_latlng", T.ArrayType(DBL)),
        ("average_speed", DBL),
        ("max_speed", DBL),
        ("average_cadence", DBL),
        ("average_watts", DBL),
        ("max_watts", DBL),
        ("weighted_average_watts", DBL),
        ("kilojoules", DBL),
        ("device_watts", BOOL),
        ("has_heartrate", BOOL),
        ("heartrate_opt_out", BOOL),
        ("display_hide_heartrate_option", BOOL),
        ("average_heartrate", DBL),
        ("max_heartrate", DBL),
        ("elev_high", DBL),
        ("elev_low", DBL),
        ("upload_id", LONG),
        ("upload_id_str", STR),
        ("external_id", STR),
        ("from_accepted_tag", BOOL),
        ("pr_count", INT),
        ("total_photo_count", INT),
        ("has_kudoed", BOOL),
        ("suffer_score", DBL),
        ("message", STR),
    ]
)

# Landed lap payloads: one row per lap record of a landed lap file.
LAP_FEED = schema(
    [
        ("id", LONG),
        ("landed_file", STR),
        ("position", INT),
        ("fetched_at", TS),
        ("resource_state", INT),
        ("name", STR),
        ("activity", struct(("id", LONG), ("visibility", STR), ("resource_state", INT))),
        ("athlete", struct(("id", LONG), ("resource_state", INT))),
        ("elapsed_time", LONG),
        ("moving_time", LONG),
        ("start_date", STR),
        ("start_date_local", STR),
        ("distance", DBL),
        ("start_index", INT),
        ("end_index", INT),
        ("total_elevation_gain", DBL),
        ("average_speed", DBL),
        ("max_speed", DBL),
        ("average_cadence", DBL),
        ("device_watts", BOOL),
        ("average_watts", DBL),
        ("average_heartrate", DBL),
        ("max_heartrate", DBL),
        ("lap_index", INT),
        ("split", INT),
        ("pace_zone", INT),
        ("message", STR),
    ]
)

LEDGER = schema(
    [
        ("id", LONG),
    ]
)

DEVICE_ACTIVITIES = schema(
    [
        ("activityId", LONG),
        ("activityName", STR),
        ("startTimeLocal", STR),
        ("startTimeGMT", STR),
        ("activityType", struct(("parentTypeId", LONG), ("typeId", LONG), ("typeKey", STR))),
        ("distance", DBL),
        ("duration", DBL),
        ("movingDuration", DBL),
        ("elevationGain", DBL),
        ("averageSpeed", DBL),
        ("averageHR", DBL),
        ("maxHR", DBL),
        ("calories", DBL),
        ("ownerId", LONG),
        ("deviceId", LONG),
        ("manufacturer", STR),
    ]
)

DEVICE_SPLITS = schema(
    [
        ("file_name", STR),
        ("row_no", INT),
        ("split", STR),
        ("time", STR),
        ("moving_time", STR),
        ("distance", DBL),
        ("elev_gain", DBL),
        ("elev_loss", DBL),
        ("avg_pace", STR),
        ("avg_hr", DBL),
        ("max_hr", DBL),
        ("avg_run_cadence", DBL),
        ("avg_stride_length", DBL),
        ("calories", DBL),
    ]
)

# Data columns of one watch export file, in the newer header layout. Older
# files carry avg_stride_length instead of avg_run_cadence.
DEVICE_SPLIT_COLUMNS = schema(
    [
        ("split", STR),
        ("time", STR),
        ("moving_time", STR),
        ("distance", DBL),
        ("elev_gain", DBL),
        ("elev_loss", DBL),
        ("avg_pace", STR),
        ("avg_hr", DBL),
        ("max_hr", DBL),
        ("avg_run_cadence", DBL),
        ("avg_stride_length", DBL),
        ("calories", DBL),
    ]
)

ACTIVITY_FIXES = schema(
    [
        ("fix_id", LONG),
        ("activity_id", LONG),
        ("action", STR),
        ("field", STR),
        ("value", STR),
        ("noted_at", TS),
        ("note", STR),
    ]
)

PLAN_ALIASES = schema(
    [
        ("plan_name", STR),
        ("plan_id", INT),
    ]
)

# The 33 stored activity fields, in their stored order.
ACTIVITY = schema(
    [
        ("id", LONG),
        ("athlete", LONG),
        ("name", STR),
        ("type", STR),
        ("start_date_local", STR),
        ("distance", DBL),
        ("moving_time", LONG),
        ("total_elevation_gain", DBL),
        ("sport_type", STR),
        ("workout_type", INT),
        ("timezone", STR),
        ("utc_offset", DBL),
        ("achievement_count", INT),
        ("kudos_count", INT),
        ("comment_count", INT),
        ("average_speed", DBL),
        ("max_speed", DBL),
        ("average_cadence", DBL),
        ("average_watts", DBL),
        ("max_watts", DBL),
        ("weighted_average_watts", DBL),
        ("kilojoules", DBL),
        ("device_watts", BOOL),
        ("has_heartrate", BOOL),
        ("average_heartrate", DBL),
        ("max_heartrate", DBL),
        ("elev_high", DBL),
        ("elev_low", DBL),
        ("upload_id_str", STR),
        ("external_id", STR),
        ("pr_count", INT),
        ("total_photo_count", INT),
        ("suffer_score", DBL),
    ]
)

# The 18 stored lap fields, in their stored order.
LAP = schema(
    [
        ("id", LONG),
        ("activity", LONG),
        ("athlete", LONG),
        ("lap_index", INT),
        ("split", INT),
        ("start_index", INT),
        ("end_index", INT),
        ("moving_time", LONG),
        ("start_date_local", STR),
        ("distance", DBL),
        ("average_speed", DBL),
        ("max_speed", DBL),
        ("total_elevation_gain", DBL),
        ("average_cadence", DBL),
        ("average_watts", DBL),
        ("average_heartrate", DBL),
        ("max_heartrate", DBL),
        ("pace_zone", INT),
    ]
)

# Arrival columns carried from the landed files: they define "first record wins".
ARRIVAL = schema(
    [
        ("fetched_at", TS),
        ("landed_file", STR),
        ("position", INT),
    ]
)
ARRIVAL_COLUMNS = [f.name for f in ARRIVAL.fields]

# Columns the activity transform derives, in stored order after the 33 fields.
DERIVED_ACTIVITY = schema(
    [
        ("week_label", STR),
        ("session_label", STR),
        ("plan_name", STR),
        ("session_type", STR),
        ("average_pace", DBL),
        ("moving_time_minute", DBL),
        ("moving_time_hour", DBL),
        ("week_no", INT),
        ("plan_weeks", INT),
        ("session_no", INT),
        ("sessions_per_week", INT),
        ("plan_id", INT),
        ("z1", DBL),
        ("z1_pct", DBL),
        ("z2", DBL),
        ("z2_pct", DBL),
        ("z3", DBL),
        ("z3_pct", DBL),
        ("z4", DBL),
        ("z4_pct", DBL),
        ("z5", DBL),
        ("z5_pct", DBL),
    ]
)

WEEKLY = schema(
    [
        ("cumul_weekly_volume", DBL),
        ("total_weekly_volume", DBL),
    ]
)

TRANSFORMED_ACTIVITY = T.StructType(ACTIVITY.fields + DERIVED_ACTIVITY.fields)
STORED_ACTIVITY = T.StructType(TRANSFORMED_ACTIVITY.fields + WEEKLY.fields)

ZONES = schema(
    [
        ("z1", DBL),
        ("z2", DBL),
        ("z3", DBL),
        ("z4", DBL),
        ("z5", DBL),
    ]
)
STORED_LAP = T.StructType(LAP.fields + ZONES.fields)


def names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
