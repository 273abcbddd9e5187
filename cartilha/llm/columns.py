"""Column helpers shared by the corpus operators."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_IDENTITY_SCHEMA = "struct<unnamed: boolean, doc_id: long, version: long>"

# Limits on how much of an Arrow batch is converted to Python objects at a time.
_BATCH_ROWS = 128
_BATCH_BYTES = 8 * 2**20


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_bytes() -> Column:
    return text_or_empty().cast("binary")


def words() -> Column:
    return F.regexp_extract_all(text_or_empty(), F.lit(WORD_PATTERN), 0)


def identity(*extra_cols: Column) -> Column:
    """Build a sortable join key that identifies documents even with null or duplicate ids."""
    version = F.xxhash64(F.col("text").isNull(), text_or_empty(), *extra_cols)
    # Match the schema read back from Parquet; otherwise a join adds a cast and another shuffle.
    return F.struct(F.isnull("doc_id"), "doc_id", version).cast(_IDENTITY_SCHEMA)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row even if `body` uses it per element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def temp_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of `struct_col` to `df` as a top-level column."""
    temp_col = temp_column_name(df, "record")
    df = df.withColumn(temp_col, struct_col)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def map_values(func: Callable, return_type: str, values: Column) -> Column:
    """Apply `func` to each value using an Arrow UDF. `return_type` is a DDL string."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _BATCH_ROWS):
                results = map(func, batch.slice(start, _BATCH_ROWS).to_pylist())
                yield pa.array(list(results), arrow_type)

    return F.arrow_udf(apply, spark_type)(values)


def map_batches(
    func: Callable[[list[bytes]], list], return_type: str, values: Column
) -> Column:
    """Like `map_values`, but pass `func` several megabytes of non-null binary values per call."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in slice_by_size(
                pc.binary_length(batch).to_pylist(), _BATCH_BYTES
            ):
                yield pa.array(func(batch[chunk].to_pylist()), arrow_type)

    return F.arrow_udf(apply, spark_type)(values)


def slice_by_size(sizes: Iterable[int], target_size: int) -> Iterator[slice]:
    """Yield consecutive slices covering all items, ending each once it reaches `target_size`."""
    start = end = current_size = 0
    for end, size in enumerate(sizes, 1):
        current_size += size
        if current_size >= target_size:
            yield slice(start, end)
            start, current_size = end, 0
    if start < end:
        yield slice(start, end)


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[[], T]
) -> Callable[[], T]:
    """Return a getter that calls `factory` once per worker process and reuses it across tasks.

    `factory` and its closure are broadcast, so their size must not depend on the data.
    """
    # Broadcasts use standard pickle, which would require this package on the executors.
    broadcast = spark.sparkContext.broadcast({"recipe": cloudpickle.dumps(factory)})

    def get_or_create() -> T:
        cache = broadcast.value
        if "made" not in cache:
            cache["made"] = cloudpickle.loads(cache["recipe"])()
        return cache["made"]

    return get_or_create
