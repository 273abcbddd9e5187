"""Schemas and readers for the input tables, each stored as `NAME.parquet` in a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LINE_SCHEMA_PREFIX = (
    "src_file string, src_pos bigint, co_municipio string, no_municipio string, uf string, "
    "ano string"
)
_LINE_SCHEMA_SUFFIX = "observacao string, sent_at timestamp"
_OBJECT_SCHEMA = "path string, modified_at timestamp, content binary"

SCHEMAS = {
    "indicator_lines": (
        f"{_LINE_SCHEMA_PREFIX}, taxa_alfabetizacao string, alunos_avaliados string, {_LINE_SCHEMA_SUFFIX}"
    ),
    "target_lines": f"{_LINE_SCHEMA_PREFIX}, meta_alfabetizacao string, {_LINE_SCHEMA_SUFFIX}",
    "literacy_history": (
        "co_municipio string, no_municipio string, uf string, ano int, taxa_alfabetizacao double, "
        "meta_alfabetizacao double, alunos_avaliados bigint, processado_em timestamp"
    ),
    "municipality_profiles": (
        "co_municipio string, uf string, populacao bigint, idh double, "
        "infraestrutura_escolar double, investimento_aluno double"
    ),
    "state_regions": "uf string, no_uf string, regiao string",
    "source_archives": (
        "archive_id bigint, fonte string, archive_name string, downloaded_at timestamp, "
        "content binary"
    ),
    "landing_files": _OBJECT_SCHEMA,
    "lake_objects": _OBJECT_SCHEMA,
}

# Approximate micro-batch size in bytes when processing a backlog.
BATCH_BYTES = 64 * 2**30


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a batch, adding `size` if it has a `content` column."""
    return _with_size(
        spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    )


def read_stream(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read an input table as a stream that picks up new Parquet files as they arrive."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # A streaming source path cannot be a single file, but a glob matches both files and folders.
    return _with_size(reader.parquet(f"{data_dir}/{{{name}}}.parquet"))


def _with_size(df: DataFrame) -> DataFrame:
    if "content" not in df.columns:
        return df
    return df.withColumn("size", F.length("content").cast("long"))
