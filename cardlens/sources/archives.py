"""Zip archives landed as binary rows (path, modified_at, content).

Spark has no zip reader. One task reads an archive's directory and cuts out the compressed
bytes of every CSV member; the members are then dealt out, and each is unpacked once, by
whichever task it falls to. Lines (split at newlines; a carriage return before one is removed
later by the CSV parser) leave the unpacker in bounded runs that carry the header of their
member. Only this runs in Python; parsing and validation are the JVM expressions of
:mod:`cardlens.sources.csv_text`.

An archive that cannot be opened, or a member that breaks off, adds one run without lines
after those read so far: it is reported (:func:`unreadable_sources`) and the rest still loads.

A member is a CSV member when its name ends in ``.csv`` (any case) and it is not under a
``__MACOSX/`` folder.
"""

from __future__ import annotations

import io
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.schema import FEED_COLUMNS
from cardlens.sources.csv_text import classify_runs, loaded_rows, rejected_lines

#: Bytes of text in one run of lines; a longer line is a run of its own.
RUN_BYTES = 1 << 20

#: One row per member that is not a folder. ``data`` holds the compressed bytes of a CSV member;
#: a null ``member`` stands for an archive that cannot be opened.
MEMBER_COLUMNS = "path string, member string, is_csv boolean, n_bytes long, packed_bytes long, method int, checksum long, data binary"
RUN_COLUMNS = "path string, member string, first_line long, header string, lines array<string>"

_DAMAGE = (zipfile.BadZipFile, zlib.error, EOFError, NotImplementedError, RuntimeError)


def _batch(columns: str, rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "boolean": pa.bool_(), "long": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "array<string>": pa.list_(pa.string())}
    fields = [c.split() for c in columns.split(", ")]
    values = zip(*rows) if rows else [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(v, kinds[kind]) for v, (_, kind) in zip(values, fields)], [name for name, _ in fields])


def _is_csv(name: str) -> bool:
    return name.lower().endswith(".csv") and not name.startswith("__MACOSX/") and "/__MACOSX/" not in name


def _directory(with_data: bool):
    """Arrow batches of (path, content) to the members that the archives' directories list."""

    def members(path: str, content: bytes | None) -> Iterator[tuple]:
        file = io.BytesIO(content or b"")
        try:
            archive = zipfile.ZipFile(file)
        except _DAMAGE:
            yield path, None, False, 0, 0, 0, 0, None
            return
        for info in archive.infolist():
            if info.is_dir():
                continue
            data = None
            if with_data and _is_csv(info.filename):
                try:
                    with archive.open(info):  # leaves the file at the member's first compressed byte
                        data = file.read(info.compress_size)
                except _DAMAGE:
                    pass
            yield path, info.filename, _is_csv(info.filename), info.file_size, info.compress_size, info.compress_type, info.CRC, data

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1)):
                for row in members(path.as_py(), content.as_py()):
                    yield _batch(MEMBER_COLUMNS, [row])

    return read


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow batches of CSV members to runs of their lines."""
    for batch in batches:
        for i in range(batch.num_rows):
            member = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
            for run in _runs(member):
                yield _batch(RUN_COLUMNS, [(member["path"], member["member"], *run)])


def _runs(member: dict) -> Iterator[tuple]:
    """(number of the first line, header, lines); lines are null where reading breaks off."""
    first, header, lines, size = 1, None, [], 0
    whole = member["data"] is not None
    if whole:
        info = zipfile.ZipInfo(member["member"])
        info.compress_type, info.CRC = member["method"], member["checksum"]
        info.compress_size, info.file_size = member["packed_bytes"], member["n_bytes"]
        try:
            with zipfile.ZipExtFile(io.BytesIO(member["data"]), "r", info) as text:
                for raw in text:
                    lines.append(raw.rstrip(b"\n").decode("utf-8", errors="replace"))
                    header = lines[0] if header is None else header
                    size += len(raw)
                    if size >= RUN_BYTES:
                        yield first, header, lines
                        first, lines, size = first + len(lines), [], 0
        except _DAMAGE:
            whole = False
    if lines:
        yield first, header, lines
    if not whole:
        yield max(2, first + len(lines)), header, None


def archive_runs(archives: DataFrame) -> DataFrame:
    """The lines of every CSV member in runs: path, member, first_line (its number), header
    and lines. Each member is unpacked once; members of one archive spread over tasks."""
    members = archives.select("path", "content").mapInArrow(_directory(with_data=True), MEMBER_COLUMNS)
    wanted = members.where("is_csv OR member IS NULL")
    return wanted.repartition("path", "member").mapInArrow(_unpack, RUN_COLUMNS)


def archive_members(archives: DataFrame) -> DataFrame:
    """Every member of every archive with its uncompressed size and whether it is a CSV."""
    members = archives.select("path", "content").mapInArrow(_directory(with_data=False), MEMBER_COLUMNS)
    return members.where("member IS NOT NULL").select("path", "member", "n_bytes", "is_csv")


def source_manifest(archives: DataFrame) -> DataFrame:
    """CSV members waiting in the landed archives, with their sizes in bytes and MiB."""
    members = archive_members(archives).where(F.col("is_csv"))
    stamps = archives.select("path", "modified_at")
    return members.join(stamps, "path").select(
        "path", "member", "modified_at", "n_bytes", (F.col("n_bytes") / F.lit(1048576.0)).alias("size_mib")
    )


def archives_without_csv(archives: DataFrame) -> DataFrame:
    """Archives (or unreadable files) holding no CSV member: path and modified_at."""
    with_csv = archive_members(archives).where(F.col("is_csv")).select("path").distinct()
    return archives.select("path", "modified_at").join(with_csv, "path", "left_anti")


def classify_archive_runs(runs: DataFrame, columns: list[str] = FEED_COLUMNS) -> DataFrame:
    """Every data line with its status; ``unreadable`` marks where a source could not be read
    on (its ``member`` is null if the whole archive could not be opened)."""
    broken = F.col("text").isNull()
    lines = classify_runs(runs, ["path", "member"], columns)
    status = F.when(broken, "unreadable").otherwise(F.col("status"))
    return lines.withColumns({"reason": F.when(~broken, F.col("reason")), "status": status})


def zip_classified(archives: DataFrame, columns: list[str] = FEED_COLUMNS) -> DataFrame:
    return classify_archive_runs(archive_runs(archives), columns)


def zip_csv_ingest(archives: DataFrame, columns: list[str] = FEED_COLUMNS) -> DataFrame:
    """Valid data lines of every CSV member of every archive as typed rows."""
    return loaded_rows(zip_classified(archives, columns), ["path", "member"], columns)


def archive_source(path: str = "path", member: str = "member") -> Column:
    """Source name of an archive member: ``<archive path>!<member name>``."""
    return F.concat(F.col(path), F.lit("!"), F.coalesce(F.col(member), F.lit("")))


def zip_rejects(archives: DataFrame, columns: list[str] = FEED_COLUMNS) -> DataFrame:
    return rejected_lines(zip_classified(archives, columns), archive_source())


def unreadable_sources(classified: DataFrame, source: Column) -> DataFrame:
    """Archives and members that could not be read to their end: source, and how many of its
    lines were read before (``lines_read``, the header included if there was one)."""
    return classified.where(F.col("status") == "unreadable").select(source.alias("source"), (F.col("line_no") - 1).alias("lines_read"))
