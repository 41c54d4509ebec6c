"""Parse CSV text lines into typed transaction rows, binding cells by header name.

Input is one row per physical line: key columns naming the file, a 1-based ``line_no``
and the ``line`` text. Line 1 of each file is its header. Every other line is classified
as ``blank``, ``loaded`` (valid) or ``rejected`` (with a reason), all with built-in
expressions:

* a trailing carriage return is dropped; an empty line is blank;
* cells split on commas outside double quotes, then are trimmed and unquoted;
* empty, ``NA`` and ``NaN`` cells are missing (null);
* a line is valid when it has as many cells as the header, every other cell is a decimal
  or scientific number, and the label is missing or a whole number.

All of it is built-in, code-generated expressions: the value rule is one anchored
regular expression over the line (see ``VALUES_LINE_PATTERN``).

A null line stands for a source that could not be read; it is rejected as ``unreadable``.

The header of each file is attached with a join on the file key; adaptive execution
broadcasts the headers when they are small and splits the few very large files otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.schema import FEED_COLUMNS

# Stands for a comma outside quotes while a header is split; no header cell holds it.
_SEPARATOR = "\x01"
# One cell that passes the value rule: spaces, then a number or missing token, bare or in
# one pair of quotes (no spaces inside them), then spaces.
_VALUE = r"(?:[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NA|NaN)?"
_CELL = r' *(?:"' + _VALUE + r'"|' + _VALUE + r") *"
# A line whose every cell passes; such a line has no comma inside quotes. The cells are
# matched without a way back, so a line of any length needs a bounded stack.
VALUES_LINE_PATTERN = "^" + _CELL + "(?:," + _CELL + ")*+$"


def strip_line_end(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def _clean_cell(c: Column) -> Column:
    """Trim spaces, then remove one pair of surrounding double quotes ("" inside is ")."""
    t = F.trim(c)
    quoted = (F.length(t) >= 2) & t.startswith('"') & t.endswith('"')
    inner = F.regexp_replace(t.substr(F.lit(2), F.length(t) - 2), '""', '"')
    return F.when(quoted, inner).otherwise(t)


def split_cells(text: Column) -> Column:
    """Cells of a CSV line: split on commas outside quotes, trimmed, then unquoted."""
    parts = F.split(text, '"', -1)
    # Counted from the end, every other part between quotes lies outside them.
    marked = F.transform(parts, lambda p, i: F.when((F.size(parts) - 1 - i) % 2 == 0, F.translate(p, ",", _SEPARATOR)).otherwise(p))
    return F.transform(F.split(F.array_join(marked, '"'), _SEPARATOR, -1), _clean_cell)


def _count_cells(text: Column) -> Column:
    """Commas outside quotes, plus one. Quotes pair up from the end of the line."""
    outside = F.regexp_replace(F.reverse(text), '"[^"]*+"', "")
    return F.length(outside) - F.length(F.replace(outside, F.lit(","), F.lit(""))) + 1


def _header_positions(headers: DataFrame, kept: list[str], columns: list[str]) -> DataFrame:
    """``kept``, the number of cells in ``header`` and the place of every column there."""
    named = headers.select(*kept, split_cells(strip_line_end(F.col("header"))).alias("_names"))
    return named.select(
        *kept,
        F.size("_names").alias("_ncells"),
        *[F.array_position("_names", F.lit(c)).cast("int").alias(f"_pos_{c}") for c in columns],
    )


def classify_lines(
    lines: DataFrame,
    key_cols: list[str],
    columns: list[str] = FEED_COLUMNS,
    label: str = "Class",
) -> DataFrame:
    """Every data line (line_no > 1) with its status, reason and parsed values.

    Output: key columns, line_no, ``text`` (line without its line end), ``status``
    (blank / loaded / rejected), ``reason`` (unreadable / cell_count / bad_value, null unless rejected)
    and one column per name in ``columns`` (doubles; the label as bigint).
    """
    headers = lines.where(F.col("line_no") == 1).select(*key_cols, F.col("line").alias("header"))
    data = lines.where(F.col("line_no") > 1).select(*key_cols, "line_no", "line")
    return _classified(data.join(_header_positions(headers, key_cols, columns), key_cols, "left"), key_cols, columns, label)


def classify_runs(
    runs: DataFrame, key_cols: list[str], columns: list[str] = FEED_COLUMNS, label: str = "Class"
) -> DataFrame:
    """As :func:`classify_lines`, for lines that come in runs: the number of the ``first_line``,
    the ``header`` of their file and an array of ``lines``. Nothing is joined or shuffled."""
    headed = _header_positions(runs, [*key_cols, "first_line", "lines"], columns)
    rest = [c for c in headed.columns if c not in ("first_line", "lines")]
    lines = headed.select(*rest, "first_line", F.posexplode_outer("lines").alias("_at", "line"))
    lines = lines.withColumn("line_no", F.col("first_line") + F.coalesce("_at", F.lit(0)))
    return _classified(lines.where(F.col("line_no") > 1), key_cols, columns, label)


def _classified(lines: DataFrame, key_cols: list[str], columns: list[str], label: str) -> DataFrame:
    """Parse lines that know their header's positions."""
    # The value rule is one anchored regex over the line. A line that passes has no comma
    # inside quotes, so a plain split gives exactly its cells; only failing lines need the
    # quote-aware split, to tell a wrong cell count from a bad value. No higher-order
    # function is used, so the whole parse stays in generated code.
    values_ok = F.col("text").rlike(VALUES_LINE_PATTERN)
    plain = F.split(F.col("text"), ",", -1)
    staged = lines.withColumn("text", strip_line_end(F.col("line"))).select(
        *key_cols,
        "line_no",
        "text",
        "_ncells",
        *[f"_pos_{c}" for c in columns],
        values_ok.alias("_values_ok"),
        plain.alias("_cells"),
    )
    n_cells = F.when(F.col("_values_ok"), F.size("_cells")).otherwise(_count_cells(F.col("text")))

    def value(c: str):
        # On a line that passed, a cell is spaces, an optional pair of quotes and the value:
        # removing quotes and spaces leaves the value; NA and empty cast to null.
        pos = F.col(f"_pos_{c}")
        cell = F.translate(F.try_element_at("_cells", pos), '" ', "")
        return F.when(F.col("_values_ok") & (pos > 0), F.nullif(cell, F.lit("NaN")).try_cast("double")).alias(c)

    parsed = staged.select(
        *key_cols,
        "line_no",
        "text",
        "_values_ok",
        F.coalesce(n_cells == F.col("_ncells"), F.lit(False)).alias("_count_ok"),
        *[value(c) for c in columns],
    )
    lab = F.col(label)
    label_ok = lab.isNull() | ((lab == F.floor(lab)) & lab.try_cast("bigint").isNotNull())
    flagged = parsed.withColumn("_valid", F.coalesce(F.col("_count_ok") & F.col("_values_ok") & label_ok, F.lit(False)))
    blank = F.coalesce(F.col("text") == "", F.lit(False))
    unreadable = F.col("text").isNull()
    status = F.when(unreadable, "rejected").when(blank, "blank").when(F.col("_valid"), "loaded").otherwise("rejected")
    reason = (
        F.when(blank | F.col("_valid"), F.lit(None).cast("string"))
        .when(unreadable, "unreadable")
        .when(~F.col("_count_ok"), "cell_count")
        .otherwise("bad_value")
    )
    values = [
        F.when(F.col("_valid"), F.col(c).try_cast("bigint") if c == label else F.col(c)).alias(c) for c in columns
    ]
    return flagged.select(*key_cols, "line_no", "text", status.alias("status"), reason.alias("reason"), *values)


def loaded_rows(classified: DataFrame, key_cols: list[str], columns: list[str] = FEED_COLUMNS) -> DataFrame:
    return classified.where(F.col("status") == "loaded").select(*key_cols, "line_no", *columns)


def rejected_lines(classified: DataFrame, source: Column) -> DataFrame:
    return classified.where(F.col("status") == "rejected").select(
        source.alias("source"), "line_no", F.col("text").alias("line"), "reason"
    )


def csv_ingest(csv_lines: DataFrame, columns: list[str] = FEED_COLUMNS) -> DataFrame:
    """Valid data lines of every inbox file as typed rows (file_name, line_no, columns...)."""
    return loaded_rows(classify_lines(csv_lines, ["file_name"], columns), ["file_name"], columns)


def inbox_rejects(csv_lines: DataFrame, columns: list[str] = FEED_COLUMNS) -> DataFrame:
    return rejected_lines(classify_lines(csv_lines, ["file_name"], columns), F.col("file_name"))


def reconciliation(csv_lines: DataFrame, columns: list[str] = FEED_COLUMNS) -> DataFrame:
    """Per inbox file, every physical line accounted for: header, blank, loaded, rejected.

    n_lines = n_header + n_blank + n_loaded + n_rejected.
    """
    classified = classify_lines(csv_lines, ["file_name"], columns)
    per_file = classified.groupBy("file_name").agg(
        F.count_if(F.col("status") == "blank").alias("n_blank"),
        F.count_if(F.col("status") == "loaded").alias("n_loaded"),
        F.count_if(F.col("status") == "rejected").alias("n_rejected"),
    )
    lines = csv_lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_if(F.col("line_no") == 1).alias("n_header")
    )
    j = lines.join(per_file, "file_name", "left")
    return j.select(
        "file_name",
        "n_lines",
        "n_header",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("n_blank", "n_loaded", "n_rejected")],
    )


def source_row_count(csv_lines: DataFrame) -> DataFrame:
    """Expected rows per inbox file: its physical lines minus one header line."""
    return csv_lines.groupBy("file_name").agg((F.count(F.lit(1)) - 1).alias("n_rows"))


# Reference SQL for tests (DuckDB): physical lines minus the header, per inbox file.
SOURCE_ROW_COUNT_SQL = "SELECT file_name, (count(*) - 1)::BIGINT AS n_rows FROM csv_lines GROUP BY file_name"
