"""Statistics of many numeric columns at once, from the rows as they are stored.

Turning each row into one cell per column would multiply a wide table by its width. Here
NumPy works on whole Arrow batches instead, and a task passes on a few figures per column:
moments, and how many values have the same leading bits. The order of doubles is the order of
their bits (with negative numbers turned around), so these counts tell between which values a
quantile lies. A second pass picks out the values there, a few in a thousand, and they are
ranked exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlens.frames import local_frame
from cardlens.operators.quantiles import quantiles_of_counts

#: Leading bits of a double that are counted: sign, exponent and 8 bits of the fraction.
LEADING_BITS = 20

_FIGURES = ("n", "mean", "squares", "min", "max")


def leading_bits(x: np.ndarray) -> np.ndarray:
    """The leading bits of each value, as integers in the order of the values."""
    bits = (x + 0.0).view(np.int64)  # -0.0 becomes 0.0
    return (bits ^ ((bits >> 63) & np.int64(2**63 - 1))) >> (64 - LEADING_BITS)


def describe(df: DataFrame, cols: list[str], label: str | None, quartiles: dict[str, float]) -> DataFrame:
    """Per column, and per value of ``label`` if given: ``feature``, ``n``, ``mean``, sample
    ``std``, ``min`` and ``max`` of the present values, and an exact quantile for each entry
    (name, probability) of ``quartiles``. Null and NaN are missing; a column without values has
    n = 0. A null label is a group of its own."""
    keys = [label, "feature"] if label else ["feature"]
    kind = T.StructType([df.schema[label]] if label else [])
    table = df.select(*([label] if label else []), *(F.col(f"`{c}`").cast("double").alias(f"c{i}") for i, c in enumerate(cols)))

    figures = T.StructType([*kind, *T._parse_datatype_string("feature string, bits long, n long, mean double, squares double, min double, max double")])
    # Kept in the shared folder: the moments and both steps of the quantiles read them.
    parts = table.mapInArrow(_summaries(cols, label is not None), figures).checkpoint()

    counts = parts.where("bits IS NOT NULL").groupBy(*keys, "bits").agg(F.sum("n").alias("n"))
    # Leading bits have at most 2^20 values, so one column's counts fit in a task.
    order = Window.partitionBy(*keys).orderBy("bits").rowsBetween(Window.unboundedPreceding, 0)
    last = (F.sum("n").over(Window.partitionBy(*keys)) - 1).alias("last")
    counts = counts.select("*", F.sum("n").over(order).alias("upto"), last)
    wanted = F.lit(False)
    for p in quartiles.values():
        position = F.lit(float(p)) * F.col("last")
        wanted |= (F.ceil(position) >= F.col("upto") - F.col("n")) & (F.floor(position) < F.col("upto"))
    # Neighbours that no quantile falls on stay together, which leaves a few rows per column.
    run = F.count_if("wanted").over(order)
    runs = (
        counts.select(*keys, "bits", "n", wanted.alias("wanted"))
        .withColumn("run", run)
        .groupBy(*keys, "wanted", "run")
        .agg(F.max("bits").alias("bits"), F.sum("n").alias("n"))
        .collect()
    )
    looked_up: dict = {}
    for row in runs:
        if row["wanted"]:
            numbers = looked_up.setdefault(row[label] if label else None, [])
            numbers.append(cols.index(row["feature"]) << LEADING_BITS | row["bits"] + (1 << LEADING_BITS - 1))
    values = T.StructType([*kind, *T._parse_datatype_string("feature string, bits long, n long, x double")])
    inside = table.mapInArrow(_values_at(cols, label is not None, looked_up), values).groupBy(*keys, "bits", "x").agg(F.sum("n").alias("n"))
    beside = local_frame(df.sparkSession, [(*(row[k] for k in keys), row["bits"], row["n"], None) for row in runs if not row["wanted"]], values)
    ranked = quantiles_of_counts(inside.unionByName(beside), keys, ["bits", "x"], list(quartiles.values()))
    ranked = ranked.groupBy(*keys).agg(*(F.max(F.when(F.col("p") == p, F.col("value"))).alias(name) for name, p in quartiles.items()))

    moments = parts.where("bits IS NULL")
    # The sum of squares around the common mean: those around each part's own, and its shift.
    mean = F.try_divide(F.sum(F.col("n") * F.col("mean")).over(Window.partitionBy(*keys)), F.sum("n").over(Window.partitionBy(*keys)))
    moments = moments.withColumn("common", mean).groupBy(*keys).agg(
        F.sum("n").alias("n"),
        F.max("common").alias("mean"),
        F.sum(F.col("squares") + F.col("n") * (F.col("mean") - F.col("common")) ** 2).alias("squares"),
        F.min("min").alias("min"),
        F.max("max").alias("max"),
    )
    std = F.when(F.col("n") > 1, F.sqrt(F.col("squares") / (F.col("n") - 1))).alias("std")
    if not label:  # an empty table has a row per column, too
        moments = local_frame(df.sparkSession, [(c,) for c in cols], "feature string").join(moments, "feature", "left")
    same = F.col("feature") == F.col("of")
    ranked = ranked.withColumnRenamed("feature", "of")
    if label:
        ranked = ranked.withColumnRenamed(label, "of_label")
        same &= F.col(label).eqNullSafe(F.col("of_label"))
    return moments.join(ranked, same, "left").select(*keys, F.coalesce("n", F.lit(0)).alias("n"), "mean", std, "min", *quartiles, "max")


def rows_by_label(batch: pa.RecordBatch, labelled: bool) -> Iterator[tuple[object, np.ndarray]]:
    """The rows of each label value as a matrix, missing values as NaN."""
    columns = batch.columns[labelled:]
    matrix = np.column_stack([c.to_numpy(zero_copy_only=False).astype(np.float64) for c in columns]) if columns else np.zeros((batch.num_rows, 0))
    if not labelled:
        yield None, matrix
        return
    coded = batch.column(0).dictionary_encode(null_encoding="encode")
    codes = coded.indices.to_numpy(zero_copy_only=False)
    for code, value in enumerate(coded.dictionary.to_pylist()):
        yield value, matrix[codes == code]


def _numbered(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The present values, and for each its column and leading bits in one number."""
    rows, columns = np.nonzero(~np.isnan(matrix))
    x = matrix[rows, columns]
    return x, columns << LEADING_BITS | leading_bits(x) + (1 << LEADING_BITS - 1)


def _split(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return numbers >> LEADING_BITS, (numbers & (1 << LEADING_BITS) - 1) - (1 << LEADING_BITS - 1)


def _summaries(cols: list[str], labelled: bool):
    """Moments of each column, and counts by leading bits, once per task."""
    names = np.array(cols, object)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moments: dict = {}
        counts: dict = {}
        schema = None
        for batch in batches:
            schema = schema or batch.schema
            for value, matrix in rows_by_label(batch, labelled):
                here = _moments(matrix)
                moments[value] = _together(moments[value], here) if value in moments else here
                found, n = np.unique(_numbered(matrix)[1], return_counts=True)
                if value in counts:
                    found, places = np.unique(np.concatenate((counts[value][0], found)), return_inverse=True)
                    n = np.bincount(places, np.concatenate((counts[value][1], n))).astype(np.int64)
                counts[value] = found, n
        for value, (n, mean, squares, low, high) in moments.items():
            columns, bits = _split(counts[value][0])
            k, total = len(cols), len(cols) + len(columns)
            own = [pa.array([value] * total, schema.field(0).type)] if labelled else []
            rest = np.full(len(columns), np.nan)
            numbers = [pa.array(np.concatenate((v, rest)), from_pandas=True) for v in (mean, squares, low, high)]
            arrays = [
                *own,
                pa.array(np.concatenate((names, names[columns])), pa.string()),
                pa.array(np.concatenate((np.zeros(k, np.int64), bits)), mask=np.arange(total) < k),
                pa.array(np.concatenate((n, counts[value][1]))),
                *numbers,
            ]
            yield pa.RecordBatch.from_arrays(arrays, names=[*schema.names[:labelled], "feature", "bits", *_FIGURES])

    return summed


def _moments(matrix: np.ndarray) -> tuple[np.ndarray, ...]:
    """Count, mean, sum of squares around the mean, smallest and largest value by column."""
    missing = np.isnan(matrix)
    n = (~missing).sum(axis=0)
    with np.errstate(invalid="ignore", divide="ignore"):
        mean = np.where(missing, 0, matrix).sum(axis=0) / n
        squares = np.where(missing, 0, (matrix - mean) ** 2).sum(axis=0)
    low = np.fmin.reduce(matrix, axis=0, initial=np.nan)
    return n, mean, squares, low, np.fmax.reduce(matrix, axis=0, initial=np.nan)


def _together(a: tuple[np.ndarray, ...], b: tuple[np.ndarray, ...]) -> tuple[np.ndarray, ...]:
    n = a[0] + b[0]
    with np.errstate(invalid="ignore", divide="ignore"):
        shift = b[1] - a[1]
        mean = np.where(a[0] == 0, b[1], np.where(b[0] == 0, a[1], a[1] + shift * b[0] / n))
        squares = a[2] + b[2] + np.where((a[0] == 0) | (b[0] == 0), 0, shift**2 * a[0] * b[0] / n)
    return n, mean, squares, np.fmin(a[3], b[3]), np.fmax(a[4], b[4])


def _values_at(cols: list[str], labelled: bool, looked_up: dict):
    """The values whose column and leading bits are looked up, counted by batch."""
    names = np.array(cols, object)

    def picked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for value, matrix in rows_by_label(batch, labelled):
                x, numbers = _numbered(matrix)
                inside = np.isin(numbers, looked_up.get(value, []))
                x, numbers = x[inside], numbers[inside]
                places = np.lexsort((x, numbers))
                x, numbers = x[places], numbers[places]
                first = np.flatnonzero(np.concatenate(([True], (np.diff(x) != 0) | (np.diff(numbers) != 0)))) if len(x) else places
                x, n = x[first], np.diff(first, append=len(x))
                columns, bits = _split(numbers[first])
                own = [pa.array([value] * len(n), batch.schema.field(0).type)] if labelled else []
                arrays = [*own, pa.array(names[columns], pa.string()), pa.array(bits), pa.array(n), pa.array(x)]
                yield pa.RecordBatch.from_arrays(arrays, names=[*batch.schema.names[:labelled], "feature", "bits", "n", "x"])

    return picked
