"""Serving layer: register Silver and Gold tables in the catalog and query them with SQL."""

import logging
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartilha.functions.names import make_unique_name, normalize_column_name
from cartilha.functions.sql import literal, quoted
from cartilha.lake import GOLD, SILVER, SILVER_TABLE, Lake
from cartilha.location import Location
from cartilha.runtime import (
    run_concurrently,
    new_sortable_id,
    scratch_scope,
    stage,
    tuned,
)
from cartilha.sources import catalog
from cartilha.sources.catalog import TableFolder
from cartilha.sources.layout import infer_layout
from cartilha.sources.objects import list_objects
from cartilha.sources.table import LISTING_SETTINGS

log = logging.getLogger(__name__)

DATABASE = "alfabetizacao"

_TYPES_BY_KIND = {
    "TEXT": ("string",),
    "INTEGER": ("tinyint", "smallint", "int", "bigint"),
    "FLOAT": ("float", "double"),
    "BOOLEAN": ("boolean",),
    "TIMESTAMP": ("timestamp", "timestamp_ntz"),
}
_PROFILE_SCHEMA = (
    "layer string, table_name string, column_name string, column_kind string, partition_pos int, "
    "row_count bigint, null_count bigint, distinct_count bigint"
)


@dataclass(frozen=True)
class ExportResult:
    location: Location
    rows: DataFrame


def register_tables(
    lake: Lake, database: str = DATABASE, silver_schema: StructType | None = None
) -> dict[str, TableFolder]:
    """Discover and register every Silver and Gold table, regardless of which job wrote it.

    Returns the folders keyed by table name. Each table is named after its folder, or `LAYER_FOLDER`
    on a name collision. No data is copied or modified. Rerun to pick up new tables, partitions and
    columns. Passing `silver_schema` skips schema inference across the main Silver table's files,
    and registers the table even if it has no files yet.
    """
    with scratch_scope(lake.spark):
        discovered = {
            f.path: f
            for f in catalog.discover_table_folders(
                list_objects(lake.root, SILVER, GOLD)
            )
        }
    silver_path = f"{SILVER}{SILVER_TABLE}"
    if silver_schema or (
        silver_path in discovered
        and [*discovered[silver_path].partitions] == [*lake.silver.partitions]
    ):
        is_even = silver_path not in discovered or discovered[silver_path].is_even
        discovered[silver_path] = TableFolder(
            silver_path, dict(lake.silver.partitions), is_even
        )

    name_counts = Counter(
        normalize_column_name(path.partition("/")[2]) for path in discovered
    )
    folders: dict[str, TableFolder] = {}
    for path, folder in discovered.items():
        name = normalize_column_name(path.partition("/")[2])
        name = name if name_counts[name] == 1 else normalize_column_name(path)
        folders[make_unique_name(name, "_", set(folders))] = folder

    def register(name: str) -> None:
        folder = folders[name]
        table = lake.table(folder.path, folder.partitions)
        if folder.is_even:
            schema = silver_schema if folder.path == silver_path else None
            catalog.register_table(table, database, name, schema)
        else:
            layout = infer_layout(table.location, folder.partitions)
            catalog.register_view(table.location, layout, database, name)

    catalog.create_database(database, lake.root / "warehouse")
    run_concurrently(lake.spark, register, folders)
    log.info("Registered in %s: %s", database, ", ".join(folders) or "nothing")
    return folders


def crawl_tables(lake: Lake, database: str = DATABASE) -> DataFrame:
    """Register all tables and profile their columns by querying them through the catalog."""

    def profile_table(name: str, folder: TableFolder) -> DataFrame:
        df = lake.spark.table(catalog.qualified_name(database, name))
        partition_positions = {
            column: pos for pos, column in enumerate(folder.partitions, 1)
        }

        def build_stats_expr(column: str, dtype: str) -> str:
            kind = next(
                (kind for kind, types in _TYPES_BY_KIND.items() if dtype in types),
                "OTHER",
            )
            labels = ", ".join(map(literal, (*folder.path.split("/"), column, kind)))
            counts = (
                f"count_if({quoted(column)} IS NULL), count(DISTINCT {quoted(column)})"
            )
            return f"struct({labels}, int({partition_positions.get(column, 'NULL')}), count(*), {counts})"

        stats_sql = ", ".join(build_stats_expr(*column) for column in df.dtypes)
        return df.selectExpr(f"array({stats_sql}) AS columns").select(
            F.inline("columns")
        )

    report = lake.spark.createDataFrame([], _PROFILE_SCHEMA).limit(0)
    for name, folder in register_tables(lake, database).items():
        report = report.union(profile_table(name, folder))
    with tuned(lake.spark, LISTING_SETTINGS):
        return stage(report)


def export_sql(lake: Lake, statement: str, database: str = DATABASE) -> ExportResult:
    """Run a query against the registered tables and write the result to a new folder."""
    table = lake.table(f"results/{new_sortable_id()}")
    with tuned(lake.spark, LISTING_SETTINGS):
        result = table.store(
            _make_parquet_compatible(
                catalog.query_database(lake.spark, database, statement)
            )
        )
    log.info("Saved the result in %s", table.location)
    return ExportResult(table.location, result)


def _make_parquet_compatible(df: DataFrame) -> DataFrame:
    """Rename duplicate columns and cast void columns to string, as Parquet supports neither."""
    names: list[str] = []
    for name in df.columns:
        used_names = {existing.lower() for existing in names}
        names.append(
            name + make_unique_name(name.lower(), "_", used_names)[len(name) :]
        )
    df = df.toDF(*names)
    void_columns = [name for name, dtype in df.dtypes if dtype == "void"]
    return df.withColumns(dict.fromkeys(void_columns, F.lit(None).cast("string")))
