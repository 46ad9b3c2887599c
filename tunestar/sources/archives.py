"""Zip archives of text files, read in parallel across archives."""

from __future__ import annotations

import io
import posixpath
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tunestar.session import ship_package

LINES_SCHEMA = T.StructType([
    T.StructField("archive", T.StringType()),
    T.StructField("member", T.StringType()),
    T.StructField("value", T.StringType()),
])
_CHUNK = 50_000


def _member_lines(member) -> Iterator[str]:
    """Lines of a member stream without their line ends (``\n`` or ``\r\n``)."""
    for raw in member:
        line = raw.decode("utf-8")
        if line.endswith("\n"):
            line = line[:-1]
            if line.endswith("\r"):
                line = line[:-1]
        yield line


def _explode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            archive = posixpath.basename(path)
            rows: list[tuple[str, str, str]] = []
            with zipfile.ZipFile(io.BytesIO(content)) as zf:
                for info in zf.infolist():
                    if info.is_dir():
                        continue
                    with zf.open(info) as member:
                        for line in _member_lines(member):
                            rows.append((archive, info.filename, line))
                            if len(rows) >= _CHUNK:
                                yield pd.DataFrame(rows, columns=["archive", "member", "value"])
                                rows = []
            if rows:
                yield pd.DataFrame(rows, columns=["archive", "member", "value"])


def read_zipped_lines(spark: SparkSession, root: str, pattern: str = "*.zip") -> DataFrame:
    """One row per text line of every member of every archive below ``root``.

    Archives are whole-file records (zip cannot be split), so parallelism is
    across archives: each task unpacks its archives inside the Python worker,
    reading members as streams and emitting lines in bounded chunks.
    """
    ship_package(spark)
    files = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter=pattern, recursiveFileLookup="true")
        .load(root)
        .select("path", "content")
    )
    return files.mapInPandas(_explode, LINES_SCHEMA)
