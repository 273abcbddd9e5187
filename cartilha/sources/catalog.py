"""Discover lake folders and register them as external tables in the Spark catalog."""

from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartilha.functions.sql import quoted_list, literal, quoted
from cartilha.location import Location
from cartilha.sources import layout
from cartilha.sources.table import Table

_INTEGER_PARTITION_PATTERN = rf"^(0|-?[1-9][0-9]{{0,8}}|{layout.NULL_PARTITION})$"


@dataclass(frozen=True)
class TableFolder:
    """A Parquet folder. `is_even` is true if every file has exactly the folder's partition layout."""

    path: str
    partitions: dict[str, str]
    is_even: bool


def discover_table_folders(objects_df: DataFrame) -> list[TableFolder]:
    """Return the `LAYER/NAME` folders that contain Parquet files at any depth, sorted by path.

    A partition column is inferred as an integer only if all its values are canonical integers,
    so `uf=01` stays a string.
    """
    segments_df = layout.filter_parquet_files(objects_df).selectExpr(
        "split(path, '/') AS steps"
    )
    level_sql = f"""named_struct(
        'name', regexp_extract(step, '^([^=]+)='),
        'is_integer', substr(step, instr(step, '=') + 1) RLIKE {literal(_INTEGER_PARTITION_PATTERN)})"""
    layouts_df = segments_df.filter("size(steps) > 2").select(
        F.concat_ws("/", F.slice("steps", 1, 2)),
        F.expr(f"transform(slice(steps, 3, size(steps) - 3), step -> {level_sql})"),
    )
    layouts_by_folder = defaultdict(list)
    for path, levels in sorted(layouts_df.distinct().collect()):
        layouts_by_folder[path].append(levels)

    def describe_folder(path: str, layouts: list[list]) -> TableFolder:
        partitions = {}
        for levels in sorted(layouts, key=len, reverse=True):
            for name, is_integer in levels:
                if name:
                    partitions[name] = (
                        partitions.get(name, "int") if is_integer else "string"
                    )
        is_uniform = all(
            [name for name, _ in levels] == [*partitions] for levels in layouts
        )
        return TableFolder(path, partitions, is_uniform)

    return [
        describe_folder(path, layouts) for path, layouts in layouts_by_folder.items()
    ]


def create_database(database: str, folder: Location) -> None:
    """Create the database if it does not exist, with `folder` as the location for managed tables."""
    name = quoted(database)
    location = literal(folder.uri)
    folder.spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {location}")


def register_table(
    table: Table, database: str, name: str, schema: StructType | None = None
) -> None:
    """Register or refresh the folder as external table `database.name`, without copying data.

    The catalog entry is replaced only if its location or columns have changed. All partitions use
    the table's schema, regardless of the columns in their files. Falls back to `register_view` if
    no single schema can read all files correctly.
    """
    schema = schema or table.uniform_schema()
    if schema is None or table.shortened_partitions():
        register_view(table.location, table.layout(), database, name)
        return
    spark = table.spark
    full_name = qualified_name(database, name)
    _drop_outdated(table.location, full_name, schema)
    is_unpartitioned = table.has_files() and not table.is_partitioned()
    partition_columns = "" if is_unpartitioned else quoted_list(table.partitions)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {full_name} ({schema.toNullable().toDDL()}) "
        f"USING {table.format} OPTIONS (pathGlobFilter '*.{table.format}') "
        + (f"PARTITIONED BY ({partition_columns}) " if partition_columns else "")
        + f"LOCATION {literal(table.location.uri)} COMMENT {literal(_table_comment(table.location))}"
    )
    if table.is_partitioned():
        spark.sql(f"MSCK REPAIR TABLE {full_name} SYNC PARTITIONS")
    spark.catalog.refreshTable(full_name)


def register_view(
    folder: Location, file_layout: layout.Layout, database: str, name: str
) -> None:
    """Create view `database.name` as a union of one external table per compatible file group."""
    spark = folder.spark
    comment = literal(_table_comment(folder))
    selects = []
    for index, scan in enumerate(file_layout.scans):
        group_table = qualified_name(database, f"{name}__files_{index}")
        _drop_outdated(folder, group_table)
        spark.sql(
            f"CREATE TABLE {group_table} ({scan.schema}) USING parquet "
            "OPTIONS (pathGlobFilter '*.parquet', recursiveFileLookup 'true') "
            f"LOCATION {literal(folder.uri)} COMMENT {comment}"
        )
        selects.append(
            f"SELECT {', '.join(scan.columns)} FROM {group_table} WHERE {scan.condition}"
        )
    view = qualified_name(database, name)
    _drop_outdated(folder, view)
    spark.sql(f"CREATE VIEW {view} COMMENT {comment} AS {' UNION ALL '.join(selects)}")


def query_database(spark: SparkSession, database: str, statement: str) -> DataFrame:
    """Run a SQL statement, resolving unqualified table names against `database`."""
    previous_database = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(database)
    try:
        return spark.sql(statement)
    finally:
        spark.catalog.setCurrentDatabase(previous_database)


def qualified_name(database: str, name: str) -> str:
    return f"{quoted(database)}.{quoted(name)}"


def _drop_outdated(
    folder: Location, full_name: str, schema: StructType | None = None
) -> None:
    """Drop a catalog entry unless it matches `folder` and `schema`. Never drops managed tables."""
    spark = folder.spark
    if not spark.catalog.tableExists(full_name):
        return
    entry = spark.catalog.getTable(full_name)
    if entry.tableType == "VIEW" and (entry.description or "").startswith(
        _table_comment("")
    ):
        spark.sql(f"DROP VIEW {full_name}")
    elif entry.tableType != "EXTERNAL":
        raise ValueError(f"{full_name} exists and is not an external table")
    elif (entry.description, _types_by_column(spark.table(full_name).schema)) != (
        _table_comment(folder),
        _types_by_column(schema or StructType()),
    ):
        spark.sql(f"DROP TABLE {full_name}")


def _table_comment(folder: object) -> str:
    return f"Lake folder {folder}"


def _types_by_column(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}
