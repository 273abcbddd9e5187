"""Byte-level BPE encoding and decoding of a corpus, without a shuffle.

`token_ids` holds little-endian unsigned 32-bit integers, the format that training jobs
memory-map. Rows are processed independently, so document ids may be null or duplicated.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.llm.byte_pairs import ID_TYPE, Codec, Vocabulary
from cartilha.llm.columns import (
    map_batches,
    map_values,
    cache_per_worker,
    text_bytes,
    expand_struct,
)


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `token_ids` and `n_tokens`, without special tokens. Null or empty text has no tokens."""
    get_codec = _shared_codec(docs, vocabulary)

    def encode_batch(texts: list[bytes]) -> list[bytes]:
        return get_codec().encode_all(text.decode(errors="replace") for text in texts)

    return _with_token_count(
        docs.withColumn("token_ids", map_batches(encode_batch, "binary", text_bytes()))
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `token_ids` into `decoded`. Null yields empty bytes; unknown ids raise an error."""
    get_codec = _shared_codec(df, vocabulary)
    packed_ids = F.coalesce("token_ids", F.lit(b""))
    decoded = map_values(lambda ids: get_codec().decode(ids), "binary", packed_ids)
    return df.withColumn("decoded", decoded)


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Combine `encode` and `decode`, transferring the rows to Python once instead of twice."""
    get_codec = _shared_codec(docs, vocabulary)

    def round_trip_batch(texts: list[bytes]) -> list[tuple[bytes, bytes]]:
        encoded = get_codec().encode_all(
            text.decode(errors="replace") for text in texts
        )
        return [(ids, get_codec().decode(ids)) for ids in encoded]

    result = map_batches(
        round_trip_batch, "token_ids binary, decoded binary", text_bytes()
    )
    return _with_token_count(expand_struct(docs, result))


def _shared_codec(df: DataFrame, vocabulary: Vocabulary) -> Callable[[], Codec]:
    """Cache one codec per worker so that its pre-token cache is reused across tasks."""
    return cache_per_worker(df.sparkSession, lambda: Codec(vocabulary))


def _with_token_count(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "n_tokens", (F.length("token_ids") / ID_TYPE.itemsize).cast("long")
    )
