"""Schemas of the landed tables and of the JSON documents the feeds return.

The stop-page and crowding schemas are the declared document shapes: every field is
read with these types, keys match case-sensitively, unknown keys are ignored, and a
string field accepts any JSON value as its compact JSON text.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()

# Envelope of a topic message, as a Kafka source yields it.
ENVELOPE = T.StructType([
    T.StructField("topic", S),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])
ENVELOPE_COLUMNS = [f.name for f in ENVELOPE.fields]
MESSAGE_KEY = ["topic", "partition", "offset"]

# One HTTP response of a feed poll.
FETCH_LOG = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("feed_id", T.LongType()),
    T.StructField("poll_id", T.LongType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("topic", S),
    T.StructField("url", S),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("elapsed_ms", T.IntegerType()),
    T.StructField("body", S),
    T.StructField("error", S),
])

FEEDS = T.StructType([
    T.StructField("feed_id", T.LongType()),
    T.StructField("kind", S),
    T.StructField("name", S),
    T.StructField("topic", S),
    T.StructField("url", S),
    T.StructField("poll_seconds", T.IntegerType()),
    T.StructField("enabled", T.BooleanType()),
    T.StructField("station", S),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("radius_m", T.IntegerType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("notes", S),
])


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


LINE = _struct(
    ("$type", S), ("id", S), ("name", S), ("uri", S), ("type", S),
    ("crowding", _struct(("$type", S))), ("routeType", S), ("status", S),
)
LINE_GROUP = _struct(
    ("$type", S), ("naptanIdReference", S), ("stationAtcoCode", S),
    ("lineIdentifier", T.ArrayType(S)),
)
LINE_MODE_GROUP = _struct(("$type", S), ("modeName", S), ("lineIdentifier", T.ArrayType(S)))
PROPERTY = _struct(("$type", S), ("category", S), ("key", S), ("sourceSystemKey", S), ("value", S))

STOP = _struct(
    ("$type", S), ("naptanId", S), ("indicator", S), ("stopLetter", S),
    ("modes", T.ArrayType(S)), ("icsCode", S), ("stopType", S), ("stationNaptan", S),
    ("lines", T.ArrayType(LINE)), ("lineGroup", T.ArrayType(LINE_GROUP)),
    ("lineModeGroups", T.ArrayType(LINE_MODE_GROUP)),
    ("status", T.BooleanType()), ("id", S), ("commonName", S), ("distance", S),
    ("placeType", S), ("additionalProperties", T.ArrayType(PROPERTY)),
    ("children", T.ArrayType(S)), ("lat", T.DoubleType()), ("lon", T.DoubleType()),
)

# Stop-page document: a page of stops near a query centre.
STOP_PAGE = _struct(
    ("$type", S), ("centrePoint", S), ("stopPoints", T.ArrayType(STOP)),
    ("pageSize", S), ("total", S), ("page", S),
)

TIME_BAND = _struct(("timeBand", S), ("percentageOfBaseLine", T.FloatType()))
DAY = _struct(
    ("dayOfWeek", S), ("amPeakTimeBand", S), ("pmPeakTimeBand", S),
    ("timeBands", T.ArrayType(TIME_BAND)),
)

# Crowding document: the weekly crowding profile of one station.
CROWDING = _struct(("naptan", S), ("daysOfWeek", T.ArrayType(DAY)))


def prune(schema: T.StructType, paths: list[str]) -> T.StructType:
    """Keep only the named fields of a document schema.

    A path is dot-separated and descends through arrays of structs, so
    ``"stopPoints.naptanId"`` keeps the stop array with only that member. Parsing with
    a pruned schema reads less and materialises less than the full document.
    """
    tree: dict = {}
    for path in paths:
        node = tree
        for part in path.split("."):
            node = node.setdefault(part, {})
    return _prune(schema, tree)


def _prune(dtype: T.DataType, tree: dict) -> T.DataType:
    if not tree:
        return dtype
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(_prune(dtype.elementType, tree), dtype.containsNull)
    if isinstance(dtype, T.StructType):
        kept = []
        for field in dtype.fields:
            if field.name in tree:
                kept.append(T.StructField(field.name, _prune(field.dataType, tree[field.name])))
        missing = set(tree) - {f.name for f in dtype.fields}
        if missing:
            raise KeyError(f"unknown fields {sorted(missing)}")
        return T.StructType(kept)
    raise KeyError(f"cannot descend into {dtype.simpleString()}")


def declared_paths(schema: T.StructType) -> list[str]:
    """Every JSON path of a document schema, in the '.'/'[]' path notation.

    The top level is ''. Members join with '.', array elements append '[]':
    ``stopPoints[].lines[].id``.
    """
    out = [""]

    def walk(prefix: str, dtype: T.DataType) -> None:
        if isinstance(dtype, T.StructType):
            for f in dtype.fields:
                p = f"{prefix}.{f.name}" if prefix else f.name
                out.append(p)
                walk(p, f.dataType)
        elif isinstance(dtype, T.ArrayType):
            p = f"{prefix}[]"
            out.append(p)
            walk(p, dtype.elementType)

    walk("", schema)
    return out
