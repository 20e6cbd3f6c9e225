"""Column names and Spark schemas of the service-request data model."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

KEY = "unique_key"

# The twelve request fields, in their fixed order.
REQUEST_FIELDS = [
    "unique_key",
    "created_date",
    "closed_date",
    "agency",
    "agency_name",
    "complaint_type",
    "descriptor",
    "status",
    "borough",
    "incident_zip",
    "latitude",
    "longitude",
]

# The seven free-text attributes that are stripped but otherwise kept as they are.
TEXT_ATTRIBUTES = [
    "agency",
    "agency_name",
    "complaint_type",
    "descriptor",
    "status",
    "borough",
    "incident_zip",
]

# The eleven columns an update replaces.
NON_KEY_FIELDS = REQUEST_FIELDS[1:]

# The stored table: the twelve fields, the first load time and the partition column.
STORED_COLUMNS = REQUEST_FIELDS + ["loaded_at", "request_date"]

# Arrival order of raw records: the pull, then the position within the pull.
ARRIVAL = ["run_id", "_seq"]

# Boroughs accepted by the quality rule (exact, case-sensitive).
ACCEPTED_BOROUGHS = ["BROOKLYN", "BRONX", "MANHATTAN", "QUEENS", "STATEN ISLAND"]

CLOSED_STATUS = "Closed"

CLEAN_SCHEMA = StructType(
    [
        StructField("unique_key", LongType(), False),
        StructField("created_date", TimestampType(), False),
        StructField("closed_date", TimestampType(), True),
    ]
    + [StructField(c, StringType(), True) for c in TEXT_ATTRIBUTES]
    + [
        StructField("latitude", DoubleType(), True),
        StructField("longitude", DoubleType(), True),
    ]
)

STORED_SCHEMA = StructType(
    CLEAN_SCHEMA.fields
    + [
        StructField("loaded_at", TimestampType(), False),
        StructField("request_date", DateType(), False),
    ]
)

# A landed raw record: arrival columns, the twelve fields as text and the extra free text.
RAW_RECORD_SCHEMA = StructType(
    [
        StructField("run_id", LongType(), True),
        StructField("_seq", LongType(), True),
    ]
    + [StructField(c, StringType(), True) for c in REQUEST_FIELDS]
    + [StructField("resolution_description", StringType(), True)]
)

# The raw layer adds its two partition columns.
RAW_LAYER_SCHEMA = StructType(
    RAW_RECORD_SCHEMA.fields
    + [
        StructField("feed", StringType(), True),
        StructField("run_date", DateType(), True),
    ]
)

QUALITY_SCHEMA = StructType(
    [
        StructField("ordinal", IntegerType(), False),
        StructField("rule", StringType(), False),
        StructField("violations", LongType(), False),
        StructField("passed", BooleanType(), False),
        StructField("message", StringType(), True),
    ]
)
