"""Staging loads: raw files into typed staging tables, as a warehouse bulk load does.

* :func:`stage_json_paths` -- JSON lines through an ordered list of JSON
  paths: path *i* fills column *i* (names and types given by the caller).
* :func:`stage_json_auto` -- JSON lines matched to columns by field name.
* :func:`stage_delimited` -- delimited text by position, skipping header lines.
* :func:`read_csv_with_source` -- many CSV files with headers, each row tagged
  with the file it came from.

All readers take declared types; values that do not fit a type become null
(lenient) or fail the load (strict), never silently shifted columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from tessera.session import scratch_path
from tessera.sources.lines import read_numbered_lines, read_records, relative_path


@dataclass
class Staged:
    """A staging table and the input it rejected, with the file of each rejected record."""
    rows: DataFrame
    quarantine: DataFrame


def _filled(raw: DataFrame, bad: Column, columns: Sequence[Column], rejected: Sequence[str]) -> Staged:
    """Split parsed records into the staging table and its quarantine, both new and empty before."""
    spark, path = raw.sparkSession, scratch_path(raw.sparkSession, "staging")
    raw.where(~bad).select(*columns).write.parquet(f"{path}/rows")
    raw.where(bad).select(*rejected).write.parquet(f"{path}/quarantine")
    return Staged(spark.read.parquet(f"{path}/rows"), spark.read.parquet(f"{path}/quarantine"))


def conform_types(df: DataFrame, types: dict[str, str], lenient: bool = True) -> DataFrame:
    """Cast columns to the given types; blank text becomes null for non-text targets.

    ``lenient`` uses ``try_cast`` (a value that does not parse becomes null);
    otherwise a bad value fails the job, as an ANSI cast does.
    """
    out = []
    for name in df.columns:
        col = F.col(f"`{name}`")
        target = types.get(name)
        if target is None:
            out.append(col)
            continue
        if target != "string" and isinstance(df.schema[name].dataType, T.StringType):
            col = F.when(F.trim(col) == "", F.lit(None)).otherwise(col)
        out.append((col.try_cast(target) if lenient else col.cast(target)).alias(name))
    return df.select(*out)


def stage_json_paths(spark: SparkSession, path: str, json_paths: Sequence[str],
                     columns: Sequence[tuple[str, str]]) -> Staged:
    """JSON lines through an ordered path list: ``json_paths[i]`` fills ``columns[i]``.

    Lines that are not JSON are quarantined with their file and line number."""
    if len(json_paths) != len(columns):
        raise ValueError(f"{len(json_paths)} JSON paths for {len(columns)} columns")
    raw = read_numbered_lines(spark, path).select("*", F.try_parse_json("line").alias("v"))
    return _filled(raw, F.col("v").isNull(), [F.try_variant_get("v", p, t).alias(name)
                                             for p, (name, t) in zip(json_paths, columns)],
                   ["file_name", "line_number", "line"])


def stage_json_auto(spark: SparkSession, path: str, columns: Sequence[tuple[str, str]]) -> Staged:
    """JSON lines matched to columns by field name (missing fields are null)."""
    return stage_json_paths(spark, path, [f"$.{name}" for name, _ in columns], columns)


def stage_delimited(spark: SparkSession, path: str, columns: Sequence[tuple[str, str]],
                    delimiter: str = ",", ignore_header: int = 1) -> Staged:
    """Delimited text read by position; empty fields are null.

    ``ignore_header`` is the number of records to skip at the start of each file.  Quoted fields may hold line
    breaks, and several tasks read a large file.  Records with another number of fields are quarantined with their
    file, their text and the fields read.
    """
    if not isinstance(ignore_header, int) or ignore_header < 0:
        raise ValueError("ignore_header must be a number of records")
    text = ", ".join(f"`{name}` string" for name, _ in columns)
    records = read_records(spark, path).where((F.col("record_number") > ignore_header) & (F.col("record") != ""))
    parsed = F.from_csv("record", f"{text}, __bad string", {
        "columnNameOfCorruptRecord": "__bad", "sep": delimiter, "quote": '"', "escape": '"', "mode": "PERMISSIVE",
        "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "maxCharsPerColumn": "-1"})
    raw = records.select("file_name", "record", parsed.alias("f")).select("file_name", "record", "f.*")
    return _filled(raw, F.col("__bad").isNotNull(), [F.nullif(name, F.lit("")).try_cast(t).alias(name)
                                                      for name, t in columns],
                   ["file_name", "record", *(name for name, _ in columns)])


def read_csv_with_source(spark: SparkSession, root: str, schema: T.StructType | str,
                         glob: str = "*.csv") -> DataFrame:
    """CSV files with headers under ``root`` (any depth), tagged with ``source_file``."""
    return (spark.read.schema(schema).option("header", "true").option("quote", '"')
            .option("escape", '"').option("recursiveFileLookup", "true")
            .option("pathGlobFilter", glob)
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .csv(root)
            .withColumn("source_file", relative_path(F.col("_metadata.file_path"), root)))


def blank_to_null(col: Column) -> Column:
    """Null where the text is empty or only spaces."""
    return F.when(F.trim(col) == "", F.lit(None)).otherwise(col)
