"""Fixed layouts of the message table and the tables around it.

The stored message table has sixteen string columns named ``SEG_1_k`` (position k after the
segment label; in MSH, position k is standard field k+1) and one nested column holding every
OBX segment, so its schema never depends on how many observations a message carries.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The sixteen stored header, patient, visit and order fields, in stored order.
FIXED_FIELDS = [
    "MSH_1_6",
    "MSH_1_9",
    "MSH_1_3",
    "PID_1_22",
    "PID_1_10",
    "PID_1_5",
    "PID_1_7",
    "PID_1_8",
    "PID_1_11",
    "PID_1_13",
    "PID_1_18",
    "PV1_1_2",
    "PV1_1_3",
    "NTE_1_3",
    "OBR_1_3",
    "ORC_1_3",
]

OBSERVATION = T.StructType(
    [
        T.StructField("obx_num", T.IntegerType()),
        T.StructField("test", T.StringType()),
        T.StructField("result", T.StringType()),
        T.StructField("observed_at", T.StringType()),
    ]
)
OBSERVATIONS = T.ArrayType(OBSERVATION)
OBSERVATIONS_DDL = "array<struct<obx_num:int,test:string,result:string,observed_at:string>>"

MESSAGE_COLUMNS = FIXED_FIELDS + ["observations"]

MESSAGE_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in FIXED_FIELDS]
    + [T.StructField("observations", OBSERVATIONS)]
)

# Raw file drop as a binary file listing gives it.
FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("sender", T.StringType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("byte_count", T.LongType()),
    ]
)

FACILITY_SCHEMA = T.StructType(
    [
        T.StructField("facility_name", T.StringType()),
        T.StructField("CLIA", T.StringType()),
        T.StructField("clean_facility_name", T.StringType()),
    ]
)

RULE_SCHEMA = T.StructType(
    [
        T.StructField("condition", T.StringType()),
        T.StructField("test_pattern", T.StringType()),
        T.StructField("result_pattern", T.StringType()),
    ]
)

ERROR_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("error_message", T.StringType()),
    ]
)

# Number of numbered observation slots in the legacy wide archive.
LEGACY_OBX_SLOTS = 8

# Highest OBX number a message keeps.
MAX_OBSERVATIONS = 99
