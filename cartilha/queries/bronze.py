"""Getting raw files into the lake and accounting for them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.analytics.storage import summarize_storage_tiers
from cartilha.lake import BRONZE, Lake
from cartilha.plans import bronze
from cartilha.queries.tables import lake_objects
from cartilha.sources import objects
from cartilha.sources.inputs import load
from cartilha.sources.manifest import get_manifest_table, parse_sidecar_records


def land_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack the downloaded ZIPs into Bronze and show what became of each member."""
    archives = load(spark, data_dir, "source_archives")
    return bronze.land_archives(archives, Lake.scratch(spark)).drop("error")


def ingest_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the drop folder and show the manifest, with a digest read back from each copy."""
    lake = Lake.scratch(spark)
    bronze.ingest_files(load(spark, data_dir, "landing_files"), lake)
    copies = (
        get_manifest_table(lake)
        .read()
        .select(
            "fonte",
            "arquivo",
            "destination",
            "tamanho_bytes",
            F.col("s3_path").alias("uri"),
        )
    )
    return objects.with_digest(copies)


def resume_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the drop folder over the Bronze of earlier runs, and show what each file needed."""
    lake = Lake.scratch(spark)
    bronze.restore_objects(
        objects.filter_by_path(lake_objects(spark, data_dir), BRONZE), lake
    )
    return bronze.ingest_files(load(spark, data_dir, "landing_files"), lake).drop(
        "error"
    )


def reconcile_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the sidecar ingestion records in Bronze with the objects that are stored."""
    stored = lake_objects(spark, data_dir)
    return bronze.reconcile(stored, parse_sidecar_records(stored))


def lake_storage_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each layer was old enough for cheaper storage when the lake last changed."""
    stored = lake_objects(spark, data_dir)
    return summarize_storage_tiers(
        stored, as_of=stored.agg(F.max("modified_at")).scalar()
    )
