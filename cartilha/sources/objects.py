"""Distributed listing, reading and copying of files represented as DataFrame rows.

An *object table* has one row per file: its relative `path`, `modified_at`, `size` and a body.
The body is either inline bytes (`content`) or a reference to the file (`uri`). Jobs accept both.
With `uri`, only metadata is shuffled and content is streamed, so files can be of any size.

Jobs do not use Spark's `binaryFile` source because it skips empty files and names that
start with `_`, both of which occur in the lake and must be visible to its checks.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import suppress

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartilha.location import Location
from cartilha.runtime import get_parallelism, stage
from cartilha.sources import file_io

_BATCH_BYTES = 32 * 2**20
_BATCH_ROWS = 10_000

# Directories at this depth below the root are distributed across tasks for listing.
_LISTING_LEVELS = 2


def get_body_column(objects_df: DataFrame) -> str:
    return "content" if "content" in objects_df.columns else "uri"


def filter_by_path(objects_df: DataFrame, prefix: str, *suffixes: str) -> DataFrame:
    """Return objects whose path starts with `prefix` and ends with one of `suffixes`, if given."""
    path = F.col("path")
    has_suffix = F.lit(not suffixes)
    for suffix in suffixes:
        has_suffix |= path.endswith(suffix)
    return objects_df.where(path.startswith(prefix) & has_suffix)


def list_objects(root: Location, *subdirs: str) -> DataFrame:
    """Return a snapshot of the files under `root` or its given `subdirs`, with relative paths."""
    spark = root.spark
    start_uris = [(root / subdir).uri.rstrip("/") for subdir in subdirs or [""]]
    entries_df = spark.range(1, numPartitions=1).select(
        F.explode(F.lit(start_uris)).alias("uri"),
        F.lit(None).cast("long").alias("size"),
        F.lit(None).cast("long").alias("micros"),
    )
    for _ in range(_LISTING_LEVELS):
        entries_df = _expand_folders(entries_df, recursive=False).repartition(
            get_parallelism(spark), "uri"
        )
    files_df = _expand_folders(entries_df, recursive=True).where("size IS NOT NULL")
    path = F.substr("uri", F.lit(len(root.uri) + 2)).alias("path")
    modified_at = F.timestamp_micros("micros").alias("modified_at")
    return stage(files_df.select(path, modified_at, "size", "uri"))


def copy_objects(
    objects_df: DataFrame, root: Location, destination_col: str
) -> DataFrame:
    """Lazily copy each object to the path in `destination_col`, relative to `root`.

    The body column is replaced by the `sha256` of the written bytes, or an `error` on failure.
    """
    root_uri = root.uri

    def write_object(body, path):
        with file_io.open_body(body) as source:
            return file_io.store(source, root_uri, path)

    def copy_with_retries(body, path):
        try:
            result = file_io.run_with_retries(lambda: write_object(body, path)), None
        except (OSError, ValueError) as error:
            result = None, repr(error)
        yield result

    return read_bodies(
        objects_df, copy_with_retries, "sha256 string, error string", [destination_col]
    )


def drop_content(objects_df: DataFrame) -> DataFrame:
    """Return metadata rows for planning, each with a `uri` or the `digest` of its content."""
    null_string = F.lit(None).cast("string")
    if get_body_column(objects_df) == "uri":
        return objects_df.withColumn("digest", null_string)
    return objects_df.withColumns(
        {"uri": null_string, "digest": F.sha2("content", 256)}
    ).drop("content")


def compare_with_stored(
    plan_df: DataFrame, root: Location, destination_col: str, skip: str
) -> DataFrame:
    """Compare each row from `drop_content` with the file at its destination under `root`.

    Adds that file's size as `previous_bytes` and, if the content is identical, `same_sha256`.
    Content is read only when the sizes match and the column named by `skip` is false.
    """
    root_uri = root.uri

    def compare(uri, digest, size, path, is_skipped):
        stored_size = matching_digest = None
        with suppress(OSError, ValueError):
            stored_uri = file_io.child_uri(root_uri, path)
            stored_size = file_io.run_with_retries(
                lambda: file_io.get_file_size(stored_uri)
            )
            if stored_size == size and not is_skipped:
                digest = digest or file_io.compute_digest(uri)
                matching_digest = (
                    digest if digest == file_io.compute_digest(stored_uri) else None
                )
        yield stored_size, matching_digest

    plan_df = plan_df.repartition(get_parallelism(root.spark), "path")
    result_ddl = "previous_bytes bigint, same_sha256 string"
    return expand_rows(
        plan_df, compare, ["uri", "digest", "size", destination_col, skip], result_ddl
    )


def load_content(objects_df: DataFrame) -> DataFrame:
    """Load each file's bytes into `content`. Use only for files known to be small."""

    def read(uri):
        with file_io.open_body(uri) as source:
            yield (source.read(),)

    return (
        objects_df
        if "content" in objects_df.columns
        else read_bodies(objects_df, read, "content binary")
    )


def with_digest(objects_df: DataFrame) -> DataFrame:
    """Replace the body column with the `sha256` of the file content."""
    return read_bodies(
        objects_df, lambda body: [(file_io.compute_digest(body),)], "sha256 string"
    )


def split_into_parts(objects_df: DataFrame, part_bytes: int) -> DataFrame:
    """Explode each object into one row per `part_bytes` of its size for parallel reads.

    Adds the zero-based index `part` and the total `parts`. Inline content is already in a single
    task and stays in one part to avoid duplicating the bytes.
    """
    parts_expr = (
        f"int(greatest(size - 1, 0) DIV {part_bytes}) + 1"
        if get_body_column(objects_df) == "uri"
        else "1"
    )
    part_counts_df = objects_df.withColumn("parts", F.expr(parts_expr))
    return part_counts_df.withColumn("part", F.expr("explode(sequence(0, parts - 1))"))


def repartition_objects(objects_df: DataFrame) -> DataFrame:
    """Repartition URI-backed objects across all cores, regardless of row size."""
    if get_body_column(objects_df) == "content":
        return objects_df
    partition_cols = [name for name in ("uri", "part") if name in objects_df.columns]
    return objects_df.repartition(
        get_parallelism(objects_df.sparkSession), *partition_cols
    )


def read_bodies(
    objects_df: DataFrame,
    func: Callable[..., Iterable[tuple]],
    result_ddl: str,
    input_cols: Sequence[str] = (),
) -> DataFrame:
    """Flat-map `func(body, *input_cols)` over the objects, replacing the body with its results."""
    body_col = get_body_column(objects_df)
    return expand_rows(
        repartition_objects(objects_df),
        func,
        [body_col, *input_cols],
        result_ddl,
        drops=[body_col],
    )


def expand_rows(
    df: DataFrame,
    func: Callable[..., Iterable[tuple]],
    input_cols: Sequence[str],
    result_ddl: str,
    drops: Sequence[str] = (),
) -> DataFrame:
    """Flat-map `func(*input_cols)` over rows, appending each yielded tuple as `result_ddl` columns."""
    passthrough_fields = [field for field in df.schema if field.name not in drops]
    passthrough_cols = [field.name for field in passthrough_fields]
    result_schema = StructType.fromDDL(result_ddl)
    result_types = to_arrow_schema(result_schema).types
    output_cols = passthrough_cols + result_schema.names

    def build_batch(batch: pa.RecordBatch, results: list[tuple]) -> pa.RecordBatch:
        indices, *columns = zip(*results, strict=True)
        arrays = [batch[name].take(pa.array(indices)) for name in passthrough_cols]
        return pa.record_batch(
            [*arrays, *map(pa.array, columns, result_types)], names=output_cols
        )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results, buffered_bytes = [], 0
            input_rows = zip(*(batch[name] for name in input_cols), strict=True)
            for index, cells in enumerate(input_rows):
                for result in func(*(cell.as_py() for cell in cells)):
                    results.append((index, *result))
                    buffered_bytes += sum(
                        len(value) for value in result if isinstance(value, bytes)
                    )
                    if buffered_bytes >= _BATCH_BYTES or len(results) >= _BATCH_ROWS:
                        yield build_batch(batch, results)
                        results, buffered_bytes = [], 0
            if results:
                yield build_batch(batch, results)

    return df.mapInArrow(
        process_batches, StructType(passthrough_fields + result_schema.fields)
    )


def _expand_folders(entries_df: DataFrame, recursive: bool) -> DataFrame:
    """Replace each directory (an entry with a null size) with its contents."""

    def expand_entry(uri, size, micros):
        return (
            file_io.list_entries(uri, recursive)
            if size is None
            else [(uri, size, micros)]
        )

    columns = entries_df.columns
    return expand_rows(
        entries_df, expand_entry, columns, "uri string, size long, micros long", columns
    )
