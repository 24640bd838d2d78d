"""Read and write CSV files with headers, in a dialect that round-trips every value.

Quoting follows RFC 4180. Null is an empty field and the empty string is `""`, so no null sentinel is reserved.
Readers resolve columns by name from each file's header, ignore extra columns, and accept LF or CRLF line endings.
"""

from __future__ import annotations

import csv
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from quickhook.functions.expressions import aggregate, literal
from quickhook.sources.files import exact_path
from quickhook.sources.schemas import Schema, SchemaError, to_ddl
from quickhook.sources.scratch import create_small_dataframe

CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Multiline CSV files aren't splittable, so cap the file size.
ROWS_PER_FILE = 1_000_000

MISSING_COLUMN = "missing_column"
MALFORMED = "malformed"


def write_csv(
    df: DataFrame, path: str, partition_by: str | None = None, compression: str = "none"
) -> None:
    """Overwrite `path` with `df`. With `partition_by`, only the partitions present in `df` are overwritten."""
    writer = df.write.mode("overwrite").options(
        **CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=ROWS_PER_FILE
    )
    writer = writer.option("compression", compression).option(
        "zlib.compress.level", "THREE"
    )
    if partition_by:
        writer = writer.partitionBy(partition_by).option(
            "partitionOverwriteMode", "dynamic"
        )
    writer.csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: Schema, multi_line: bool = True
) -> DataFrame:
    """Read all CSV files at or below `path`. A missing column or a malformed record fails the job.

    If no value contains a line break, disable `multi_line` so that large files can be split across tasks.
    """
    dfs = [create_small_dataframe(spark, [], schema)]
    non_string_cols = [
        f"`{name}`" for name, dtype in schema.items() if dtype != "string"
    ]
    for group in _group_files_by_header(spark, [path]):
        if missing := [name for name in schema if name not in group.names]:
            raise SchemaError(f"{group.files[0]}: no column {', '.join(missing)}")
        df = group.read(spark, schema, multiLine=multi_line, mode="FAILFAST")
        # This always-true predicate forces Spark to parse, and so validate, even columns that a query doesn't select.
        dfs.append(
            df.filter(
                f"pmod(hash({', '.join(['0', *non_string_cols])}), 2) < 2"
            ).select(*schema)
        )
    return reduce(DataFrame.union, dfs)


def inspect_csv(
    spark: SparkSession, paths: Sequence[str], schema: Schema, multi_line: bool = True
) -> DataFrame:
    """Like `read_csv`, but permissive: return each record's parseable values, its source `file` and any `fault`.

    A file with a missing column also yields an all-null record, so the error is reported even for a header-only file.
    """
    groups = _group_files_by_header(spark, paths)
    output_schema = {**schema, "file": "string", "fault": "string"}
    invalid_groups = [group for group in groups if not set(schema) <= set(group.names)]
    header_errors = [
        (*[None] * len(schema), file, MISSING_COLUMN)
        for group in invalid_groups
        for file in group.files
    ]
    dfs = [create_small_dataframe(spark, header_errors, output_schema)]
    for group in groups:
        columns = [
            f"`{name}`" if name in group.names else f"CAST(NULL AS {dtype})"
            for name, dtype in schema.items()
        ]
        error_expr = (
            literal(MISSING_COLUMN)
            if group in invalid_groups
            else f"IF(_unreadable IS NULL, NULL, {literal(MALFORMED)})"
        )
        df = group.read(spark, schema, multiLine=multi_line, mode="PERMISSIVE")
        dfs.append(df.selectExpr(*columns, "_metadata.file_path", error_expr))
    return reduce(DataFrame.union, dfs)


@dataclass(frozen=True)
class _HeaderGroup:
    """A group of `files` with the same header line."""

    first_line: str
    files: list[str]

    @property
    def names(self) -> list[str]:
        return [
            name.strip()
            for name in next(csv.reader([self.first_line.rstrip("\r")]), [])
        ]

    def read(self, spark: SparkSession, schema: Schema, **options: object) -> DataFrame:
        """Read all fields by position to detect wrong field counts. For duplicate column names, use the first."""
        names_by_index = {
            self.names.index(name): name for name in schema if name in self.names
        }
        fields = [
            names_by_index.get(index, f"_ignored_{index}")
            for index in range(len(self.names))
        ]
        reader = spark.read.schema(
            to_ddl(
                {name: schema.get(name, "string") for name in [*fields, "_unreadable"]}
            )
        )
        if options["multiLine"]:
            reader = reader.option(
                "lineSep", "\r\n" if self.first_line.endswith("\r") else "\n"
            )
        return (
            reader.options(
                **CSV_OPTIONS, **options, recursiveFileLookup=True, columnPruning=False
            )
            # An empty field is always null. A `nullValue` that appears in no file keeps `""` from being null too.
            .options(
                nullValue=uuid.uuid4().hex, columnNameOfCorruptRecord="_unreadable"
            ).csv(list(map(exact_path, self.files)))
        )


def _group_files_by_header(
    spark: SparkSession, paths: Sequence[str]
) -> list[_HeaderGroup]:
    """Group files by header, reading only their first split. Paths are collected to the driver, as for any scan."""
    lines = spark.read.text(list(paths), lineSep="\n", recursiveFileLookup=True).filter(
        "_metadata.file_block_start = 0"
    )
    numbered = lines.selectExpr(
        "_metadata.file_path AS file", "value", "monotonically_increasing_id() AS place"
    )
    # `collect_set` forces hash aggregation. With `min_by` alone, Spark would sort all the lines.
    headers = aggregate(
        numbered, ["file"], first_line="min_by(value, place)", own="collect_set(file)"
    )
    groups = aggregate(headers, ["first_line"], files="flatten(collect_list(own))")
    return [_HeaderGroup(*row) for row in sorted(groups.collect())]
