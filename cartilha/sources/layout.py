"""Infer a common schema for a directory of Parquet files and plan scans to read them as one table.

Spark's reader fails on a column that is an integer in one file and a double in another, and it
lets a partition directory override a column stored in the file. So footers are read on executors,
and files are grouped by how they differ from the table schema. Each group is a regular scan that
filters by file path. Partition values also come from the path, so filters on them still prune files.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from cartilha.functions.sql import literal, quoted
from cartilha.location import Location
from cartilha.runtime import scratch_scope, stage
from cartilha.sources import file_io, objects

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Paths that Spark's readers ignore, and characters its writers escape in partition directory names.
_HIDDEN_PATH_PATTERN = r"(^|/)(\.|_[^=/]*(/|$))"
_ESCAPED_CHARS_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")

_SCHEME_PATTERN = "^[^:]+:/+"
_INTEGER_TYPES = {"tinyint", "smallint", "int", "bigint"}
_NUMERIC_TYPES = _INTEGER_TYPES | {"float", "double"}


@dataclass(frozen=True)
class ScanSpec:
    """A scan that reads a directory with `schema`, filters files by `condition` and selects `columns`."""

    schema: str
    condition: str
    columns: list[str]


@dataclass(frozen=True)
class Layout:
    """A table's column types and the scans needed to read it.

    `misplaced` is true if any row is outside the partition directory Spark would write it to.
    """

    types: dict[str, str]
    scans: list[ScanSpec]
    misplaced: bool


def infer_layout(directory: Location, partitions: Mapping[str, str]) -> Layout:
    """Infer the table layout from all Parquet footers in the directory.

    Paths are collected to the driver only for files that need schema overrides.
    """
    with scratch_scope(directory.spark):
        footers_df = stage(
            read_footers(
                filter_parquet_files(objects.list_objects(directory)), list(partitions)
            )
        )
        types_by_column = column_types(footers_df)
        table_types = {
            name: common_type(data_types)
            for name, data_types in types_by_column.items()
        }
        override_keys = [
            f"{data_type} {name}"
            for name, data_types in types_by_column.items()
            for data_type in data_types
            if data_type != table_types[name]
            or name in {*partitions, *map(full_value, partitions)}
        ]
        overrides_col = F.filter(
            "columns",
            lambda field: F.concat_ws(" ", field.kind, field.column).isin(
                override_keys
            ),
        )
        overrides_df = footers_df.select(
            "path", F.sort_array(overrides_col).alias("odd")
        ).where("size(odd) > 0")
        paths_by_overrides = defaultdict(list)
        for path, columns in sorted(overrides_df.collect()):
            paths_by_overrides[tuple(columns)].append(path)
        has_misplaced_rows = not footers_df.where("NOT placed").isEmpty()

    for name, declared_type in partitions.items():
        data_types = {declared_type, table_types.pop(name, declared_type)}
        table_types[name] = (
            declared_type if data_types <= _INTEGER_TYPES else common_type(data_types)
        )
        table_types.pop(full_value(name), None)
    root = re.sub(_SCHEME_PATTERN, "", directory.uri)
    path = f"regexp_replace({percent_decode_sql('_metadata.file_path')}, {literal(_SCHEME_PATTERN)}, '')"
    path = f"substr({path}, {len(root) + 2})"

    def build_path_filter(paths: Iterable[str]) -> str:
        return f"{path} IN ({', '.join(map(literal, ['', *paths]))})"

    default_filter = f"NOT {build_path_filter(file_path for paths in paths_by_overrides.values() for file_path in paths)}"
    scans = [_build_scan(table_types, partitions, {}, path, default_filter)]
    scans += [
        _build_scan(
            table_types, partitions, dict(overrides), path, build_path_filter(paths)
        )
        for overrides, paths in paths_by_overrides.items()
    ]
    return Layout(table_types, scans, has_misplaced_rows)


def filter_parquet_files(objects_df: DataFrame) -> DataFrame:
    """Filter an object table to the Parquet files visible to Spark's reader."""
    return objects.filter_by_path(objects_df, "", ".parquet").where(
        ~F.col("path").rlike(_HIDDEN_PATH_PATTERN)
    )


def read_footers(files_df: DataFrame, partitions: list[str]) -> DataFrame:
    """Read each file's Parquet footer and return its `path`, `columns` and `placed` flag.

    `placed` is true if the file is in the partition directory Spark would write its rows to.
    A partition column that only duplicates the directory's value is omitted from `columns`.
    """

    def parse_footer(body, path):
        with file_io.open_body(body) as source:
            try:
                footer = pq.read_metadata(source)
            except (pa.ArrowException, OSError) as error:
                raise parquet_read_error(path, error) from error
        dir_names = path.split("/")[:-1]
        partition_values = {
            name: unquote(value)
            for name, _, value in (dir_name.partition("=") for dir_name in dir_names)
        }
        columns = {
            field.name: from_arrow_type(field.type).simpleString()
            for field in footer.schema.to_arrow_schema()
            if field.name not in partitions
            or not _column_has_only_value(
                footer, field.name, partition_values.get(field.name)
            )
        }
        expected_dir_names = [
            f"{name}={_percent_encode(partition_values.get(name, ''))}"
            for name in partitions
        ]
        yield list(
            columns.items()
        ), dir_names == expected_dir_names and columns.keys().isdisjoint(partitions)

    footer_schema = (
        "columns array<struct<column: string, kind: string>>, placed boolean"
    )
    bodies_df = files_df.select("path", objects.get_body_column(files_df))
    return objects.read_bodies(bodies_df, parse_footer, footer_schema, ["path"])


def column_types(footers_df: DataFrame) -> dict[str, set[str]]:
    """Return each column's distinct types across files, ordered by average column position."""
    rows = (
        footers_df.select(F.posexplode("columns").alias("place", "it"))
        .groupBy("it.column")
        .agg(F.avg("place").alias("place"), F.collect_set("it.kind").alias("kinds"))
        .collect()
    )
    return {
        row.column: set(row.kinds)
        for row in sorted(rows, key=lambda r: (r.place, r[0]))
    }


def common_type(data_types: set[str]) -> str:
    """Return a common type, widening mixed types to bigint, double or string."""
    data_types = data_types - {"void"}
    if len(data_types) == 1:
        return next(iter(data_types))
    if data_types and data_types <= _NUMERIC_TYPES:
        return "bigint" if data_types <= _INTEGER_TYPES else "double"
    return "string"


def full_value(partition: str) -> str:
    """Return the name of the column for partition values that cannot be stored in a directory name."""
    return f"_full_{partition}"


def percent_decode_sql(expr: str) -> str:
    """Build SQL that percent-decodes `expr`, keeping the original value if decoding fails."""
    return f"coalesce(try_url_decode(replace({expr}, '+', '%2B')), {expr})"


def parquet_read_error(path: str, error: Exception) -> ValueError:
    return ValueError(f"Cannot read the Parquet file {path!r}: {error}")


def _build_scan(
    table_types: Mapping[str, str],
    partitions: Mapping[str, str],
    overrides: Mapping[str, str],
    path_expr: str,
    condition: str,
) -> ScanSpec:
    read_types = {
        name: data_type
        for name, data_type in table_types.items()
        if name not in partitions
    }
    read_types |= {**dict.fromkeys(map(full_value, partitions), "string"), **overrides}
    read_types = {
        name: data_type for name, data_type in read_types.items() if data_type != "void"
    }

    def build_column_expr(name: str) -> str:
        if name in read_types:
            return quoted(name)
        if name in overrides:
            return "NULL"
        pattern = literal(rf"(?:^|/)\Q{name}\E=(?!{NULL_PARTITION}/)([^/]*)/")
        partition_expr = percent_decode_sql(
            f"get(regexp_extract_all({path_expr}, {pattern}), 0)"
        )
        return (
            quoted(full_value(name))
            if full_value(name) in overrides
            else partition_expr
        )

    return ScanSpec(
        ", ".join(
            f"{quoted(name)} {data_type}" for name, data_type in read_types.items()
        ),
        condition,
        [
            f"try_cast({build_column_expr(name)} AS {data_type}) AS {quoted(name)}"
            for name, data_type in table_types.items()
        ],
    )


def _column_has_only_value(
    footer: pq.FileMetaData, name: str, value: str | None
) -> bool:
    """Return whether the row group statistics show that the column contains only `value`."""
    column_index = footer.schema.names.index(name)
    row_group_stats = (
        footer.row_group(i).column(column_index).statistics
        for i in range(footer.num_row_groups)
    )
    return all(
        stats
        and stats.has_min_max
        and stats.null_count == 0
        and str(stats.min) == str(stats.max) == value
        for stats in row_group_stats
    )


def _percent_encode(value: str) -> str:
    return _ESCAPED_CHARS_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", value)
