"""Small DataFrames built from driver-side values (bin edges, brackets, fences).

They are handed to Spark as an Arrow table, which becomes a local relation: no Python
worker reads them and the planner knows their exact size when it broadcasts them.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema


def local_frame(spark: SparkSession, rows: list[tuple], schema: T.StructType | str) -> DataFrame:
    """A DataFrame holding ``rows`` (tuples in schema order) with exactly ``schema``."""
    if isinstance(schema, str):
        schema = T._parse_datatype_string(schema)
    arrow_schema = to_arrow_schema(schema)
    columns = list(zip(*rows)) if rows else [() for _ in schema.fields]
    arrays = [pa.array(list(col), type=f.type) for col, f in zip(columns, arrow_schema)]
    table = pa.Table.from_arrays(arrays, schema=arrow_schema)
    out = spark.createDataFrame(table)
    return out.select(*[out[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
