"""Rendering typed values as text, the way extracts write strings.

Scalars use Spark's cast to string: integers as digits, decimals with their
scale, doubles as the shortest text that reads back (``1.0E-4``,
``1.23456789E7``, ``NaN``), dates ``yyyy-MM-dd`` and timestamps
``yyyy-MM-dd HH:mm:ss`` with the fraction only when it is not zero.  Types a
text field cannot hold are rendered on purpose: binary as padded base64,
lists, structs and maps as JSON.  Null stays null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, MapType, StringType, StructType


def as_text(col: Column, dtype: DataType) -> Column:
    """``col`` rendered as a nullable string."""
    if isinstance(dtype, StringType):
        return col
    if isinstance(dtype, BinaryType):
        return F.base64(col)
    if isinstance(dtype, (ArrayType, MapType, StructType)):
        return F.to_json(col)
    return col.cast("string")


def text_safe(col: Column, dtype: DataType) -> Column:
    """Keep scalars typed, render only what delimited text cannot hold."""
    if isinstance(dtype, BinaryType):
        return F.base64(col)
    if isinstance(dtype, (ArrayType, MapType, StructType)):
        return F.to_json(col)
    return col
