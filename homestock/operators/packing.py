"""Convert a series column between an array of structs and a struct of arrays.

An array of structs is easier to work with. A struct of arrays is much smaller to shuffle: its elements need no offsets
or null bitmaps of their own, and dates that repeat across rows compress well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unzip_struct_array(df: DataFrame, col_name: str) -> DataFrame:
    """Convert the array of structs in `col_name` to a struct with one array per field."""
    fields = df.schema[col_name].dataType.elementType.names
    return df.withColumn(
        col_name, F.struct(*(F.col(col_name)[field].alias(field) for field in fields))
    )


def zip_struct_array(df: DataFrame, col_name: str) -> DataFrame:
    """Convert the struct of arrays in `col_name` to an array of structs. The inverse of `unzip_struct_array`."""
    fields = df.schema[col_name].dataType.names
    return df.withColumn(
        col_name,
        F.arrays_zip(*(F.col(col_name)[field].alias(field) for field in fields)),
    )
