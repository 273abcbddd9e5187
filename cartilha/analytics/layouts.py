"""Schema profiling for feed files: headers, schema drift and inferred column types."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.functions import cells
from cartilha.model import KEY, SRC_FILE, STATE
from cartilha.operators.cleaning import CleaningRules, clean
from cartilha.sources import feed_files
from cartilha.sources.feed_files import FeedScan


def extract_header_fields(lake_objects: DataFrame) -> DataFrame:
    """List each feed file's header fields with their normalized names, flagging name collisions."""
    fields = feed_files.headers(lake_objects).select(
        "path", "headers", "names", F.posexplode("names").alias("index", "column_name")
    )
    other_names = F.array_remove("names", F.col("column_name"))
    return fields.select(
        "path",
        (F.col("index") + 1).alias("field_pos"),
        F.get("headers", "index").alias("raw_header"),
        "column_name",
        (F.size("names") - F.size(other_names) > 1).alias("collides"),
    )


def detect_schema_drift(lake_objects: DataFrame) -> DataFrame:
    """List each feed's distinct column layouts, with their usage and first and last seen times."""
    by_layout = feed_files.headers(lake_objects).groupBy("feed", "names")
    return by_layout.agg(
        F.array_join("names", ";").alias("layout"),
        F.count("*").alias("file_count"),
        F.sum("size").alias("total_bytes"),
        F.min("modified_at").alias("first_seen"),
        F.max("modified_at").alias("last_seen"),
        feed_files.has_key_columns().alias("has_keys"),
        F.array_contains("names", STATE).alias("has_uf"),
        feed_files.measure_position().isNotNull().alias("has_measure"),
    ).drop("names")


def column_types(lake_objects: DataFrame) -> DataFrame:
    """Count cells by type per usable file and column. A column with no text is inferred numeric."""
    cell_values = (
        feed_files.parse_files(lake_objects)
        .select(
            "path",
            "problem",
            "records",
            F.posexplode("names").alias("index", "column_name"),
        )
        .select("*", F.explode_outer("records").alias("record"))
        .withColumn("cell", F.get("record", "index"))
    )
    counts = cell_values.groupBy("path", "column_name").agg(
        F.max(F.col("problem").isNotNull()).alias("is_broken"),
        F.count("record").alias("records"),
        F.count(cells.present("cell")).alias("present"),
        F.count(cells.number("cell")).alias("number_cells"),
    )
    text_cells = F.col("present") - F.col("number_cells")
    return counts.filter("NOT is_broken").select(
        "path",
        "column_name",
        (F.col("records") - F.col("present")).alias("missing_cells"),
        "number_cells",
        text_cells.alias("text_cells"),
        F.when(text_cells == 0, "NUMERIC").otherwise("TEXT").alias("inferred_type"),
    )


def unpivot_extra_columns(scan: FeedScan) -> DataFrame:
    """Unpivot any number of undeclared columns into one row per cleaned value."""
    rules = CleaningRules(
        ["number_value"],
        ["text_value"],
        scope=(SRC_FILE, "column_name"),
        null_is_missing=False,
    )
    row_counts = (
        scan.usable.select(
            "path", "record_count", F.explode("names").alias("column_name")
        )
        .groupBy(F.col("path").alias(SRC_FILE), "column_name")
        .agg(F.sum("record_count").alias("count"))
    )
    return clean(scan.extra_cells(), rules, row_counts).select(
        F.col(SRC_FILE).alias("path"), *KEY, "column_name", "number_value", "text_value"
    )
