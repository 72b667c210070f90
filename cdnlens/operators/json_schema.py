"""The schema of JSON text, found in one aggregation over the parsed lines."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT_COLUMN = "_corrupt_record"


def _plain(kind: T.DataType) -> T.DataType:
    """The type as a table column would have it, with the fields of objects sorted by name."""
    if isinstance(kind, T.StructType):
        fields = sorted(kind.fields, key=lambda f: f.name)
        return T.StructType([T.StructField(f.name, _plain(f.dataType)) for f in fields])
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(_plain(kind.elementType))
    if isinstance(kind, (T.DecimalType, T.DoubleType)):
        return T.DoubleType()
    if isinstance(kind, (T.LongType, T.BooleanType)):
        return kind
    # Text, values of kinds that do not go together, and keys that are always null.
    return T.StringType()


def inferred_json_schema(lines: DataFrame) -> T.StructType:
    """The schema that all JSON objects in ``lines (value)`` fit into, columns sorted by name.

    Keys that differ in case are different columns. Whole numbers give bigint,
    numbers with fractions double, mixed kinds and keys that are always null
    string. A line that is not one JSON object, empty and null ones included,
    adds the column ``_corrupt_record``, as does an object that names a key
    twice. Only the merged schema reaches the driver.
    """
    parsed = lines.select(F.try_parse_json("value").alias("parsed"))
    is_object = F.coalesce(F.schema_of_variant("parsed").startswith("OBJECT"), F.lit(False))
    merged, corrupt = parsed.agg(
        F.schema_of_variant_agg(F.when(is_object, F.col("parsed"))), F.count_if(~is_object)
    ).first()
    fields = []
    if merged.startswith("OBJECT") and merged != "OBJECT<>":
        # Names are quoted where they need it; leave what they contain alone.
        ddl = re.sub(
            r"`(?:[^`]|``)*`|\bOBJECT<", lambda m: m[0] if m[0][0] == "`" else "STRUCT<", merged
        )
        fields = _plain(T.DataType.fromDDL(ddl)).fields
    if corrupt and all(f.name != CORRUPT_COLUMN for f in fields):
        fields = [*fields, T.StructField(CORRUPT_COLUMN, T.StringType())]
    return T.StructType(sorted(fields, key=lambda f: f.name))
