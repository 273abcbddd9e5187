"""Read Parquet files with differing schemas from an object table into one DataFrame.

Spark's native reader cannot read files stored in a binary column, so executors read and cast each
file with Arrow. Prefer `Table` when the files are in a directory.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartilha.functions.sql import quoted
from cartilha.sources import file_io, objects
from cartilha.sources.layout import (
    column_types,
    common_type,
    read_footers,
    parquet_read_error,
)

# Target bytes per read task. A file's row groups are assigned to its tasks round-robin.
PART_BYTES = 128 * 2**20


def read_parquet_objects(
    objects_df: DataFrame,
    prefix: str,
    schema: str | None = None,
    lenient: bool = False,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Read the `.parquet` objects under `prefix`, with the file `path` as the first column.

    Columns are matched by name, cast to `schema` and filled with null if missing from a file.
    Without a schema, each column gets the narrowest common type across files. An unreadable file
    fails the job. Finding no files is also an error, unless `lenient`, which returns no rows.
    """
    files_df = objects.filter_by_path(objects_df, prefix, ".parquet")
    if not lenient and files_df.isEmpty():
        raise FileNotFoundError(f"There is no Parquet file under {prefix!r}")
    files_df = files_df.select("path", "size", objects.get_body_column(files_df))
    output_schema = StructType.fromDDL(
        ", ".join(
            filter(None, ["path string", schema or _infer_common_schema(files_df)])
        )
    )
    arrow_schema = to_arrow_schema(output_schema)

    def read_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*batch.columns, strict=True):
                path, body, num_parts, part_index = (cell.as_py() for cell in row)
                yield from _read_row_groups(
                    path, body, slice(part_index, None, num_parts), arrow_schema
                )

    parts_df = objects.split_into_parts(files_df, part_bytes).drop("size")
    return objects.repartition_objects(parts_df).mapInArrow(read_parts, output_schema)


def _read_row_groups(
    path: str, body: bytes | str, row_group_slice: slice, target_schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    try:
        with file_io.open_body(body) as source:
            file = pq.ParquetFile(source)
            read_cols = sorted(
                set(target_schema.names[1:]) & set(file.schema_arrow.names)
            )
            row_groups = list(range(file.num_row_groups))[row_group_slice]
            for batch in (
                file.iter_batches(row_groups=row_groups, columns=read_cols)
                if row_groups
                else ()
            ):
                columns = [
                    (
                        batch[field.name]
                        if field.name in read_cols
                        else pa.nulls(len(batch))
                    )
                    for field in list(target_schema)[1:]
                ]
                arrays = [pa.repeat(path, len(batch)), *columns]
                yield pa.record_batch(
                    list(map(_cast, arrays, target_schema.types)), schema=target_schema
                )
    except (pa.ArrowException, OSError) as error:
        raise parquet_read_error(path, error) from error


def _cast(values: pa.Array, to: pa.DataType) -> pa.Array:
    """Cast an array. Doubles and timestamps may lose precision; lossy casts to integers raise."""
    return values.cast(to, safe=pa.types.is_integer(to))


def _infer_common_schema(files_df: DataFrame) -> str:
    observed_types = column_types(read_footers(files_df, []))
    return ", ".join(
        f"{quoted(name)} {common_type(dtypes)}"
        for name, dtypes in observed_types.items()
    )
