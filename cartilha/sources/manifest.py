"""Ingestion metadata: the lake manifest and legacy sidecar files."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartilha.lake import BRONZE, Lake
from cartilha.sources import objects
from cartilha.sources.keyed_table import BUCKET, KeyedTable

MANIFEST_SCHEMA = (
    "fonte string, arquivo string, s3_path string, ingestao_timestamp timestamp, "
    "tamanho_bytes bigint, sha256 string, destination string, source_path string, "
    "modified_at timestamp"
)

_SIDECAR_PATTERN = r"(?s)\A(.*/)_meta_([^/]*)\.json\z"

# ISO 8601 in basic or extended form: date, hour, optional minute, second and fraction, offset.
_ISO_TIMESTAMP_PATTERN = (
    r"\A(\d{4})-?(\d\d)-?(\d\d)[T ](\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d{1,6})\d*)?)?)?"
    r"(Z|[+-]\d\d(?::?\d\d)?)\z"
)


def get_manifest_table(lake: Lake) -> KeyedTable:
    """Return the manifest table, which has one JSON record per file ingested into Bronze."""
    table = lake.table("manifests/bronze", {BUCKET: "int"}, format="json")
    return KeyedTable(table, ["destination"], StructType.fromDDL(MANIFEST_SCHEMA))


def build_manifest_records(
    stored_files_df: DataFrame, lake: Lake, ingested_at: datetime
) -> DataFrame:
    return stored_files_df.select(
        "fonte",
        "arquivo",
        F.concat(F.lit(f"{lake.root}/"), "destination").alias("s3_path"),
        F.lit(ingested_at).alias("ingestao_timestamp"),
        F.col("size").alias("tamanho_bytes"),
        "sha256",
        "destination",
        F.col("path").alias("source_path"),
        "modified_at",
    )


def parse_sidecar_records(objects_df: DataFrame) -> DataFrame:
    """Parse each Bronze `_meta_NAME.json` sidecar into a record for the `path` of its file NAME.

    `recorded_bytes` and `ingestao_timestamp` are null unless the sidecar is a single valid UTF-8
    JSON object with an integer size and an ISO 8601 timestamp that includes an offset.
    """
    sidecars_df = objects.filter_by_path(objects_df, BRONZE).filter(
        F.col("path").rlike(_SIDECAR_PATTERN)
    )
    record = _is_single_json_document(
        F.try_validate_utf8(F.col("content").cast("string"))
    )
    parsed_df = objects.load_content(sidecars_df).select(
        F.regexp_replace("path", _SIDECAR_PATTERN, "$1$2").alias("path"),
        record.alias("record"),
    )
    fields_df = parsed_df.select(
        "path",
        _get_typed_field("tamanho_bytes", "BIGINT").alias("size"),
        _parse_iso_timestamp(_get_typed_field("ingestao_timestamp", "STRING")).alias(
            "time"
        ),
    )
    is_valid = F.col("size").isNotNull() & F.col("time").isNotNull()
    return fields_df.select(
        "path",
        F.when(is_valid, F.col("size")).alias("recorded_bytes"),
        F.when(is_valid, F.col("time")).alias("ingestao_timestamp"),
    )


def _is_single_json_document(text: Column) -> Column:
    """Parse `text` as a variant, returning null unless it is exactly one JSON document.

    Spark's parser stops after one value, so a sentinel is appended to detect trailing content.
    """
    sentinel = F.md5(text)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(',"'), sentinel, F.lit('"]'))
    )
    is_fully_parsed = F.try_variant_get(wrapped, "$[1]", "string") == sentinel
    return F.when(is_fully_parsed, F.try_variant_get(wrapped, "$[0]", "variant"))


def _get_typed_field(name: str, dtype: str) -> Column:
    value = F.try_variant_get("record", f"$.{name}", "variant")
    return F.when(F.schema_of_variant(value) == dtype, value.try_cast(dtype))


def _parse_iso_timestamp(text: Column) -> Column:
    extended_format = F.regexp_replace(
        text, _ISO_TIMESTAMP_PATTERN, "$1-$2-$3T$4:$5:$6.$7 $8"
    )
    zero_filled = F.regexp_replace(extended_format, r"(?<=[:.])(?=[:. ])", "00")
    return F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), zero_filled.try_cast("timestamp"))
