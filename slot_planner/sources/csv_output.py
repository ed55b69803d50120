"""Publishing reports and lists as CSV, and reading them back losslessly.

Each output is a directory of part files, each with a header. It is written to a staging path and
moved into place only when complete, so a failed write leaves the previous output intact. Staged and
replaced outputs are kept in a sibling ``_<name>.history`` directory; nothing is deleted.
"""

from __future__ import annotations

import re
import uuid
from contextlib import closing
from datetime import UTC, datetime

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql.functions import col, expr, length, sha2, url_encode, when
from pyspark.sql.types import LongType, StructField, StructType

from slot_planner.arguments import require_columns
from slot_planner.files import escape_glob, resolve_hadoop_path, glob_paths, move_path
from slot_planner.functions.columns import quote_identifier
from slot_planner.operators.numbering import with_row_index
from slot_planner.scratch import checkpoint_table

# A fixed line separator keeps the parser from rewriting carriage returns inside quoted values.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Values may contain line breaks, so the files are not splittable on read.
MAX_ROWS_PER_FILE = 250_000

PARTITION_COLUMN = "list"
# Entries expected in a complete or partial output. A directory containing anything else is not overwritten.
OUTPUT_ENTRY_PATTERN = re.compile(
    rf"part-.*\.csv|{PARTITION_COLUMN}=.*|_SUCCESS|_temporary|\..*\.crc"
)
# Partition labels for values that cannot be directory names. URL-encoded values never contain parentheses.
NULL_LABEL = "(none)"
EMPTY_LABEL = "(empty)"
MAX_LABEL_LENGTH = 120


def write_report(
    report: DataFrame, path: str, index_col: str = "idx", single_file: bool = False
) -> None:
    """Write a report sorted by ``index_col``, with the index as an unnamed first column.

    If that column is missing, rows are sorted by all columns and numbered from 0. Reading the part
    files in name order preserves the sort order. With ``single_file``, ``path`` is one file instead
    of a directory. A single task writes it, so use this only for reports of modest size.
    """
    if index_col not in report.columns:
        report = with_row_index(checkpoint_table(report), name=index_col).withColumn(
            index_col, col(quote_identifier(index_col)) - 1
        )
    # The empty index header must be written unquoted, but empty strings as "". Spark applies emptyValue
    # to both, so swap nulls and empty strings in the data rows and let nullValue write the quotes.
    value_columns = [
        _swap_null_and_empty(name) for name in report.columns if name != index_col
    ]
    sorted_df = report.orderBy(quote_identifier(index_col)).select(
        col(quote_identifier(index_col)).alias(""), *value_columns
    )
    writer = (sorted_df.coalesce(1) if single_file else sorted_df).write.options(
        emptyValue="", nullValue='""'
    )
    _publish(report.sparkSession, writer, path, single_file)


def save_report(
    report: DataFrame, path: str, index_col: str = "idx", single_file: bool = False
) -> DataFrame:
    """Write a report with ``write_report`` and return it as read back from the output files."""
    write_report(report, path, index_col, single_file)
    fields = [
        StructField(index_col, LongType()),
        *(field for field in report.schema if field.name != index_col),
    ]
    return read_output(report.sparkSession, path, StructType(fields))


def write_lists(df: DataFrame, path: str, per: str) -> None:
    """Write CSV lists partitioned by column ``per``, with one directory per value, including null.

    The column is also kept in the files. Each task writes its rows directly to their partition
    directories, so there is no shuffle and a large partition is written by many tasks.
    """
    require_columns(df, present=[per], absent=[PARTITION_COLUMN])
    labelled_df = df.withColumn(
        PARTITION_COLUMN,
        _encode_partition_value(col(quote_identifier(per)).cast("string")),
    )
    _publish(df.sparkSession, labelled_df.write.partitionBy(PARTITION_COLUMN), path)


def read_output(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a saved report or directory of lists. Columns are mapped to ``schema`` by position."""
    return _lossless_csv_reader(spark).schema(schema).csv(escape_glob(path))


def require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise ``ValueError`` if ``path`` contains anything but a previous output, as it was probably mistyped."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if file_system.isFile(hadoop_path):
        # A report's header starts with a comma because its index column is unnamed.
        with closing(file_system.open(hadoop_path)) as input_stream:
            if input_stream.read() != ord(","):
                raise ValueError(
                    f"{path} is not replaced, because it is not an earlier report"
                )
        return
    for entry in glob_paths(spark, f"{escape_glob(path)}/*"):
        if not OUTPUT_ENTRY_PATTERN.fullmatch(entry.rpartition("/")[2]):
            raise ValueError(
                f"{path} is not replaced, because {entry} is not part of an earlier output"
            )


def list_previous_outputs(spark: SparkSession, path: str) -> list[str]:
    """List the previous versions of an output, oldest first. They are never read and are safe to delete."""
    return sorted(
        glob_paths(spark, f"{escape_glob(_history_folder(spark, path))}/*-replaced")
    )


def _history_folder(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    parent, _, name = file_system.makeQualified(hadoop_path).toString().rpartition("/")
    return f"{parent}/_{name}.history"


def _publish(
    spark: SparkSession, writer: DataFrameWriter, path: str, single_file: bool = False
) -> None:
    require_replaceable(spark, path)
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    run_prefix = f"{_history_folder(spark, path)}/{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    staging_path = f"{run_prefix}-draft"

    writer.options(
        **CSV_OPTIONS, maxRecordsPerFile=0 if single_file else MAX_ROWS_PER_FILE
    ).csv(staging_path)
    if single_file:
        (staging_path,) = glob_paths(spark, f"{escape_glob(staging_path)}/part-*")
    if file_system.exists(hadoop_path):
        move_path(spark, path, f"{run_prefix}-replaced")
    move_path(spark, staging_path, file_system.makeQualified(hadoop_path).toString())


def _lossless_csv_reader(spark: SparkSession) -> DataFrameReader:
    # Nulls are written as empty fields and empty strings as "". Spark reads both as null unless
    # nullValue is set to something else, so use a random sentinel that appears in no file.
    return spark.read.options(
        **CSV_OPTIONS,
        multiLine="true",
        recursiveFileLookup="true",
        nullValue=uuid.uuid4().hex,
    )


def _swap_null_and_empty(name: str) -> Column:
    string_expr = f"string({quote_identifier(name)})"
    return expr(f"if({string_expr} IS NULL, '', nullif({string_expr}, ''))").alias(name)


def _encode_partition_value(value: Column) -> Column:
    encoded = url_encode(value)
    return (
        when(value.isNull(), NULL_LABEL)
        .when(value == "", EMPTY_LABEL)
        .when(length(encoded) > MAX_LABEL_LENGTH, sha2(value, 256))
        .otherwise(encoded)
    )
