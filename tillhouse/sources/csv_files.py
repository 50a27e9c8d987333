"""Batch and streaming CSV readers that map fields by position to a feed's string columns.

Files of any size, streams and CSV text columns all use :mod:`tillhouse.sources.csv_grammar`, and malformed content
never fails a job. Byte order marks, empty lines and the header are skipped. Values are not trimmed or cast; empty
fields become null. Incomplete uploads are not read, but :func:`skipped_files` lists them.
"""

import re
from collections.abc import Collection
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillhouse.feeds import Feed
from tillhouse.sources.csv_grammar import (
    ends_in_quotes,
    split_fields,
    split_records,
    unquote_field,
)
from tillhouse.sources.files import MAX_FILE_AGE, HadoopFileSystem
from tillhouse.sources.large_csv import record_texts
from tillhouse.sources.literals import literal_table
from tillhouse.sources.small_files import scan_small_files

# Files up to this size are split into records in memory by one task. Larger or compressed files are read line by
# line, which produces the same records but requires a shuffle.
LARGE_FILE_BYTES = 64 * 1024**2
# Streaming reads all files line by line and reassembles those up to this size. A task holds many in memory at once.
SMALL_FILE_BYTES = 1024**2
_COMPRESSED_FILE_PATTERN = "[.](gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)$"

# File names that Spark's readers ignore.
_INCOMPLETE_FILE_GLOB = "{_*,.*,*._COPYING_}"
_REJECTED_FILES_SCHEMA = (
    "file_name string, file_path string, reason string, faulty_records bigint"
)

_FILE_COLUMNS = [
    "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
    "_metadata.file_path AS file_path",
    "convert_timezone('UTC', to_timestamp_ntz(_metadata.file_modification_time)) AS modified_at",
]


def read_records(
    spark: SparkSession,
    folder: str,
    feed: Feed,
    large_file_bytes: int = LARGE_FILE_BYTES,
    only: Collection[str] | None = None,
) -> DataFrame:
    """Read the CSV records in ``folder``, with file metadata and the two parse error flags.

    ``only`` restricts the read to a subset of :func:`list_file_paths`. A missing folder yields no records.
    """
    is_large = expr(_is_large(large_file_bytes))
    # Pass the paths to the reader; a filter would serialize the whole list with every task.
    paths = _existing_paths(spark, folder) if only is None else _to_glob_patterns(only)

    def read_whole_files(session: SparkSession) -> DataFrame:
        # Spark pushes file metadata filters down to the listing, so no large file is opened here.
        return (
            session.read.text(paths, wholetext=True)
            .where(~is_large)
            .selectExpr(*_FILE_COLUMNS, "value AS csv_text")
        )

    records = parse_csv_text(scan_small_files(spark, read_whole_files), feed)
    large_paths = {
        row.file_path for row in list_file_paths(spark, folder, is_large).collect()
    }
    if large_globs := _to_glob_patterns(
        large_paths if only is None else large_paths.intersection(only)
    ):
        return records.unionByName(
            parse_csv_lines(
                _select_lines(spark.read.text(large_globs, lineSep="\n")), feed
            )
        )
    return records


def list_file_paths(
    spark: SparkSession, folder: str, where: Column | str = "true"
) -> DataFrame:
    """List the ``file_path`` of each complete, non-empty file in ``folder`` matching ``where``, without opening it."""

    def list_files(session: SparkSession) -> DataFrame:
        files = session.read.format("binaryFile").load(_existing_paths(spark, folder))
        return files.where(where).selectExpr("_metadata.file_path")

    return scan_small_files(spark, list_files)


def stream_lines(spark: SparkSession, folder: str, files_per_batch: int) -> DataFrame:
    """Stream the lines of new files for :func:`parse_stream_batch`. A file never spans micro-batches."""

    def read_lines(session: SparkSession) -> DataFrame:
        reader = session.readStream.options(
            maxFilesPerTrigger=files_per_batch, maxFileAge=MAX_FILE_AGE
        )
        return _select_lines(
            reader.text(folder, lineSep="\n"), f"{_is_large(SMALL_FILE_BYTES)} AS large"
        )

    return scan_small_files(spark, read_lines)


def parse_stream_batch(lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse a micro-batch from :func:`stream_lines` into data records."""
    small = lines.where("NOT large").selectExpr(
        "*", "monotonically_increasing_id() AS position"
    )
    # Repartition explicitly: AQE would coalesce this little data into one or two tasks, regardless of parsing cost.
    files = small.repartition(
        lines.sparkSession.sparkContext.defaultParallelism, "file"
    ).groupBy("file")
    # The reader has already stripped any leading BOM. Prepend an empty line so that a second BOM is preserved.
    texts = files.agg(
        expr(
            r"concat_ws('\n', '', sort_array(collect_list((block, position, line))).line) AS csv_text"
        )
    )
    records = parse_csv_text(texts.selectExpr("file.*", "csv_text"), feed)
    large = lines.where("large").drop("large")
    return (
        records.unionByName(parse_csv_lines(large, feed)) if large.count() else records
    )


def parse_csv_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse data records from files that were read line by line."""
    # Worst case per field: every character is an escaped quote, plus two enclosing quotes and a delimiter.
    max_length = sum(2 * field.width + 3 for field in feed.fields)
    return _parse_records(
        record_texts(lines, max_length).selectExpr("file.*", "text", "field_count"),
        feed,
    )


def parse_csv_text(files: DataFrame, feed: Feed) -> DataFrame:
    """Parse the file contents in the ``csv_text`` column into data records, preserving the other columns."""
    records_sql = f"posexplode({split_records('csv_text')}) AS (position, text)"
    numbered = files.selectExpr(
        "* EXCEPT (csv_text)", records_sql, "bigint(NULL) AS field_count"
    )
    return _parse_records(numbered.where("position > 0").drop("position"), feed)


def count_parse_errors(records: DataFrame, *file_columns: str) -> DataFrame:
    """Count records and each type of parse error per file. Files without records are omitted."""
    return records.groupBy(*file_columns).agg(
        expr("count(*) AS records"),
        expr("count_if(wrong_field_count) AS wrong_field_count"),
        expr("count_if(too_long) AS too_long"),
    )


def find_rejected_files(records: DataFrame) -> DataFrame:
    """Return the files rejected in full because of parse errors, with their source path and rejection reason."""
    error_counts = count_parse_errors(
        records.where("wrong_field_count OR too_long"), "file_name", "file_path"
    )
    return error_counts.selectExpr(
        "file_name",
        "file_path",
        """concat_ws(',', IF(wrong_field_count > 0, 'wrong_field_count', NULL),
                          IF(too_long > 0, 'too_long', NULL)) AS reason""",
        "records AS faulty_records",
    )


def skipped_files(spark: SparkSession, folder: str) -> DataFrame:
    """List incomplete uploads, identified by file name, using the same schema as :func:`find_rejected_files`."""
    names = (
        HadoopFileSystem(spark, folder).names(folder, _INCOMPLETE_FILE_GLOB)
        if HadoopFileSystem(spark, folder).exists(folder)
        else []
    )
    return literal_table(
        spark,
        [(name, f"{folder}/{name}", "unfinished", 0) for name in names],
        _REJECTED_FILES_SCHEMA,
    )


def _existing_paths(spark: SparkSession, folder: str) -> list[str]:
    return [folder] if HadoopFileSystem(spark, folder).exists(folder) else []


def _to_glob_patterns(paths: Collection[str]) -> list[str]:
    """Convert URL-encoded paths to the glob patterns readers expect, escaped so that each matches only its file."""
    return [re.sub(r"[\\*?{}\[\]]", r"\\\g<0>", unquote(path)) for path in paths]


def _is_large(threshold_bytes: int) -> str:
    return f"(_metadata.file_size > {threshold_bytes} OR _metadata.file_name RLIKE '{_COMPRESSED_FILE_PATTERN}')"


def _select_lines(text: DataFrame, *extra_exprs: str) -> DataFrame:
    file = f"struct({', '.join(_FILE_COLUMNS)}) AS file"
    return text.selectExpr(
        file,
        "_metadata.file_block_start AS block",
        "make_valid_utf8(value) AS line",
        *extra_exprs,
    )


def _parse_records(records: DataFrame, feed: Feed) -> DataFrame:
    # Wrap the split in a generator so that Spark does not re-evaluate it for every field downstream.
    tokenized = records.selectExpr(
        "*", f"explode(array({split_fields('text')})) AS fields"
    )
    field_count = (
        f"coalesce(field_count, IF({ends_in_quotes('text')}, 0, size(fields)))"
    )
    too_long = " OR ".join(
        f"length({field.name}) > {field.width}" for field in feed.fields
    )
    return tokenized.selectExpr(
        "* EXCEPT (text, field_count, fields)",
        *(
            f"{unquote_field(f'get(fields, {index})')} AS {column}"
            for index, column in enumerate(feed.columns)
        ),
        f"{field_count} <> {len(feed.fields)} AS wrong_field_count",
        f"NOT wrong_field_count AND coalesce(text IS NULL OR {too_long}, false) AS too_long",
    )
