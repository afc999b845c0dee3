"""Flat schemas written as DDL text ('name type, ...'), built without a running session so that
modules can declare them at import time."""

from __future__ import annotations

import re

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

_SIMPLE = {
    "int": IntegerType,
    "integer": IntegerType,
    "bigint": LongType,
    "long": LongType,
    "string": StringType,
    "timestamp": TimestampType,
    "timestamp_ntz": TimestampNTZType,
    "date": DateType,
    "double": DoubleType,
    "float": FloatType,
    "binary": BinaryType,
    "boolean": BooleanType,
}
_DECIMAL = re.compile(r"decimal\((\d+),\s*(\d+)\)")


def data_type(text: str) -> DataType:
    t = text.strip().lower()
    m = _DECIMAL.fullmatch(t)
    if m:
        return DecimalType(int(m.group(1)), int(m.group(2)))
    return _SIMPLE[t]()


def ddl_schema(ddl: str) -> StructType:
    """'a int, b decimal(18,2)' -> StructType; every field nullable. Names may be `quoted`."""
    fields = []
    for part in re.split(r",(?![^(]*\))", ddl):
        part = part.strip()
        if not part:
            continue
        name, dtype = part.split(None, 1)
        fields.append(StructField(name.strip("`"), data_type(dtype), True))
    return StructType(fields)
