import io

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from cartilha.location import Location
from cartilha.queries.silver import harmonize_silver_files, read_mixed_silver_files
from cartilha.sources import catalog
from cartilha.sources.keyed_table import BUCKET, BUCKETS_SETTING, KeyedTable
from cartilha.sources.mixed_parquet import read_parquet_objects
from cartilha.sources.objects import list_objects
from cartilha.sources.table import Table
from tests.awkward import make_parquet_bytes, read_files, read_table, write_files
from tests.compare import assert_same_rows

SCHEMA = "n int, ano int, uf string"
SILVER_PATH = "silver/alfabetizacao_integrado"


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(values, SCHEMA)


def test_write_overwrites_only_matching_partitions(lake, lake_dir, rows):
    assert (
        lake.silver.write(rows((1, 2022, "01"), (2, 2023, "01"), (3, None, None))) == 3
    )
    other_partition_dir = lake_dir / "silver/alfabetizacao_integrado/ano=2022"
    files_before = read_files(other_partition_dir)
    assert any(name.endswith(".snappy.parquet") for name in files_before)

    lake.silver.write(rows((4, 2023, "01"), (5, 2023, "1")))
    lake.silver.write(rows((6, 2023, None)).drop("uf"))

    assert read_files(other_partition_dir) == files_before
    assert_same_rows(
        lake.silver.read(),
        [
            (1, 2022, "01"),
            (3, None, None),
            (4, 2023, "01"),
            (5, 2023, "1"),
            (6, 2023, None),
        ],
    )


def test_write_without_partition_column_creates_unpartitioned_table(lake, rows):
    lake.silver.write(rows((1, 2022, None)).drop("uf"))
    lake.silver.write(rows((2, 2023, None)).drop("uf"))
    assert not lake.silver.is_partitioned()
    assert lake.silver.read().collect() == [(2, 2023)]


def test_interrupted_rewrite_recovers_without_data_loss(lake, rows, monkeypatch):
    table = lake.gold("kept")
    table.write(rows((1, 2022, "SP"), (2, 2023, "SP")))
    overwrite = Table._overwrite

    def truncate_and_fail(self, df, *_):
        overwrite(self, df.limit(0))
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "_overwrite", truncate_and_fail)
        table.rewrite(table.read().withColumn("n", F.col("n") * 10))
    assert table.read_or_empty().isEmpty()

    table.recover()
    assert_same_rows(table.read(), [(10, 2022, "SP"), (20, 2023, "SP")])
    table.write(rows((3, 2024, "RJ")))
    table.recover()
    assert table.read().collect() == [(3, 2024, "RJ")]


def test_read_or_empty_tolerates_missing_but_not_corrupt_files(lake, lake_dir):
    # A deliberately corrupt file.
    write_files(
        lake_dir, {"gold/bare/a.parquet.tmp": b"x", "gold/corrupt/a.parquet": b"x" * 20}
    )
    for name in ("absent", "bare"):
        assert lake.gold(name).read_or_empty(SCHEMA).collect() == []
        with pytest.raises(FileNotFoundError, match=name):
            lake.gold(name).read()
    with pytest.raises(Py4JJavaError, match="a.parquet"):
        lake.gold("corrupt").read_or_empty()


def test_read_widens_conflicting_column_types(lake, lake_dir):
    files = {
        "ano=2006/uf=a%2Fb+c/a.parquet": make_parquet_bytes(
            rate=[70], note=[1], ano=[2006]
        ),
        "ano=2007/uf=__HIVE_DEFAULT_PARTITION__/b.parquet": make_parquet_bytes(
            note=["x"], rate=[1.5]
        ),
    }
    write_files(lake_dir / "silver/alfabetizacao_integrado", files)
    silver_df = lake.silver.read().select("ano", "uf", "rate", "note")
    assert [dtype for _, dtype in silver_df.dtypes] == [
        "int",
        "string",
        "double",
        "string",
    ]
    assert_same_rows(silver_df, [(2006, "a/b+c", 70.0, "1"), (2007, None, 1.5, "x")])


def test_read_mixed_silver_files_preserves_file_values(spark, awkward_dir):
    result_df = read_mixed_silver_files(spark, awkward_dir)
    assert_same_rows(
        result_df.selectExpr("right(path, 9)", "ano", "uf", "taxa_alfabetizacao"),
        [("b.parquet", None, "RJ", 1.5)]
        + [("a.parquet", 2007, None, 70.0), ("c.parquet", None, None, None)] * 2,
    )


def test_harmonize_silver_files_preserves_rows(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    result_df = harmonize_silver_files(spark, data_dir)
    expected = [
        [row.get(name) for name in result_df.columns]
        for lake_object in read_table(data_dir, "lake_objects")
        if lake_object["path"].startswith("silver/")
        and lake_object["path"].endswith(".parquet")
        for row in pq.read_table(io.BytesIO(lake_object["content"])).to_pylist()
    ]
    for row in expected:
        row[4:6] = [None if measure is None else float(measure) for measure in row[4:6]]
    assert_same_rows(result_df, expected)


def test_large_file_row_groups_are_read_exactly_once(lake, lake_dir):
    lake_dir.mkdir()
    pq.write_table(
        pa.table({"n": range(100)}), lake_dir / "large.parquet", row_group_size=30
    )
    for part_bytes in (50, 700):
        result_df = read_parquet_objects(
            list_objects(lake.root), "", "n int", part_bytes=part_bytes
        )
        assert sorted(row.n for row in result_df.collect()) == list(range(100))


def test_read_parquet_objects_reports_corrupt_and_missing_files(lake, lake_dir):
    write_files(lake_dir, {"silver/cut.parquet": make_parquet_bytes(n=[1])[:-4]})
    objects_df = list_objects(lake.root)
    with pytest.raises(
        PythonException, match="Cannot read the Parquet file 'silver/cut.parquet'"
    ):
        read_parquet_objects(objects_df, "silver/", SCHEMA).collect()
    with pytest.raises(FileNotFoundError, match="gold/"):
        read_parquet_objects(objects_df, "gold/", SCHEMA)
    empty_df = read_parquet_objects(objects_df, "gold/", SCHEMA, lenient=True)
    assert (empty_df.columns, empty_df.collect()) == (["path", "n", "ano", "uf"], [])


def test_upserts_are_visible_to_parquet_readers(spark, lake, rows):
    initial_df = rows((0, 2021, "SP"), (0, 2022, "SP"), (0, 2022, None))
    table = KeyedTable(
        lake.table("t", {"ano": "int", BUCKET: "int"}), ["ano", "uf"], initial_df.schema
    )
    table.upsert(initial_df)
    expected = {row[1:]: tuple(row) for row in initial_df.collect()}
    keys = [(2022, None), (2022, None), (2023, "SP"), (2022, None), (2023, "RJ")]
    for version, key in enumerate(keys, 1):
        expected[key] = (version, *key)
        table.upsert(rows(expected[key]))
        parquet_df = spark.read.parquet(table.table.location.uri)
        assert_same_rows(parquet_df.select(initial_df.columns), expected.values())


@pytest.mark.parametrize("buckets", [3, 16])
def test_bucket_count_is_fixed_at_table_creation(lake, rows, settings, buckets):
    table = KeyedTable(lake.table("t", {BUCKET: "int"}), ["n"], rows().schema)
    for configured_buckets, state in ((buckets, "SP"), (40, "RJ")):
        settings({BUCKETS_SETTING: str(configured_buckets)})
        table.upsert(rows(*[(n, 2023, state) for n in range(200)]))
        assert len(table.table.location.glob(f"{BUCKET}=*")) == buckets
    assert_same_rows(table.read(), [(n, 2023, "RJ") for n in range(200)])


@pytest.mark.parametrize("began_aligned", [True, False])
def test_bucket_assignment_is_stable_when_input_partitioning_changes(
    lake, rows, began_aligned
):
    table = KeyedTable(lake.table("t", {BUCKET: "int"}), ["n"], rows().schema)
    keys = range(200)
    for num_partitions, state, aligned in ((3, "SP", began_aligned), (7, "RJ", True)):
        updates_df = rows(*[(n, 2023, state) for n in (None, *keys)]).repartition(
            num_partitions, "n"
        )
        if aligned:
            table.align_with(updates_df)
        table.upsert(
            updates_df if state == "SP" else updates_df.filter("n IS NULL OR n < 3")
        )
    expected = [(n, 2023, "RJ" if n < 3 else "SP") for n in keys]
    assert_same_rows(table.read(), [(None, 2023, "RJ"), *expected])


def test_upsert_preserves_existing_unbucketed_rows(lake, rows):
    existing_df = rows((1, 2021, "SP"))
    lake.table("t").write(existing_df)
    table = KeyedTable(lake.table("t", {BUCKET: "int"}), ["n"], existing_df.schema)
    table.upsert(rows((2, 2022, "RJ")))
    assert_same_rows(table.read(), [(1, 2021, "SP"), (2, 2022, "RJ")])


def test_partitioned_write_preserves_existing_unpartitioned_rows(lake, rows):
    lake.silver.write(rows((1, 2020, None), (2, 2021, None)).drop("uf"))
    lake.silver.write(rows((3, 2023, "SP")))
    assert_same_rows(
        lake.silver.read(), [(1, 2020, None), (2, 2021, None), (3, 2023, "SP")]
    )


def test_path_unsafe_partition_values_round_trip(spark, lake, rows):
    values = [
        (1, 2023, "é" * 300),
        (2, 2023, "#" * 90),
        (3, 2023, "a\0b"),
        (4, 2023, "SP"),
    ]
    for _ in range(2):
        assert lake.silver.write(rows(*values)) == 4
    catalog.create_database("long_states", lake.root / "warehouse")
    catalog.register_table(lake.silver, "long_states", "silver")
    for result_df in (
        lake.silver.read(),
        lake.silver.read(SCHEMA),
        spark.table("long_states.silver"),
    ):
        assert_same_rows(result_df, values)


def test_harmonize_preserves_file_values_without_duplicating_rows(
    spark, lake, lake_dir
):
    files = {
        "ano=2006/uf=S#P/a.parquet": make_parquet_bytes(n=[1]),
        "ano=2006/uf=SP/a.parquet": make_parquet_bytes(
            n=[2, 3], ano=[2007, 2006], uf=["RJ", None]
        ),
        "ano=2006/uf=SP/b.parquet": make_parquet_bytes(n=[4], ano=[2006], uf=["SP"]),
    }
    write_files(lake_dir / SILVER_PATH, files)
    expected = [(1, 2006, "S#P"), (2, 2007, "RJ"), (3, 2006, None), (4, 2006, "SP")]
    assert_same_rows(lake.silver.read(), expected)
    assert lake.silver.harmonize() == 4
    assert_same_rows(spark.read.parquet(str(lake_dir / SILVER_PATH)), expected)


def test_write_overwrites_partition_with_unescaped_path(lake, lake_dir, rows):
    files = {
        f"ano=2006/uf={state}/a.parquet": make_parquet_bytes(n=[1])
        for state in ("S#P", "RJ")
    }
    write_files(lake_dir / SILVER_PATH, files)
    lake.silver.write(rows((2, 2006, "S#P")))
    assert_same_rows(lake.silver.read(), [(1, 2006, "RJ"), (2, 2006, "S#P")])


def test_partition_pruning_applies_to_mixed_schema_files(lake, lake_dir):
    rates = {2005: 1, 2006: 2, 2007: 3.5}
    paths = {year: f"ano={year}/uf=SP/a.parquet" for year in rates}
    files = {
        paths[year]: make_parquet_bytes(rate=[rate], ano=[year])
        for year, rate in rates.items()
    }
    write_files(lake_dir / SILVER_PATH, files)
    silver_df = lake.silver.read()
    # Corrupt the other partitions after planning the read, so the query fails if it opens them.
    write_files(lake_dir / SILVER_PATH, {paths[2005]: b"x", paths[2007]: b"x"})
    assert silver_df.filter("ano = 2006").collect() == [(2.0, 2006, "SP")]


def test_harmonize_handles_thousands_of_columns(lake, lake_dir):
    wide_parquet = make_parquet_bytes(**{f"c{n}": [n] for n in range(2_500)})
    files = {
        "ano=2006/uf=SP/a.parquet": wide_parquet,
        "ano=2006/uf=SP/b.parquet": make_parquet_bytes(c7=[0.5]),
    }
    write_files(lake_dir / SILVER_PATH, files)
    assert lake.silver.harmonize() == 2
    assert_same_rows(
        lake.silver.read().select("c7", "c2499"), [(7.0, 2499), (0.5, None)]
    )


def test_merge_drops_emptied_partitions(spark, lake, lake_dir, rows):
    lake.silver.write(
        rows((1, 2022, "a b%"), (2, 2022, "SP"), (3, 2022, "SP"), (4, 2023, "SP"))
    )
    files_before = read_files(lake_dir / SILVER_PATH / "ano=2023")
    lake.silver.merge(
        rows((1, 2022, "RJ")), spark.sql("SELECT explode(array(1, 2)) AS n")
    )
    assert_same_rows(
        lake.silver.read(), [(1, 2022, "RJ"), (3, 2022, "SP"), (4, 2023, "SP")]
    )
    assert {path.name for path in (lake_dir / SILVER_PATH / "ano=2022").iterdir()} == {
        "uf=RJ",
        "uf=SP",
    }
    assert read_files(lake_dir / SILVER_PATH / "ano=2023") == files_before


def test_merge_preserves_duplicate_rows_and_special_partition_values(spark, lake, rows):
    partitions = [(None, None), (2022, "é" * 300), (2022, "a:b/{c}* %"), (2022, "")]
    lake.silver.write(
        rows(*[(n, *partition) for partition in partitions for n in (None, 1, 2, 2)])
    )
    new_rows = [(1, *partition) for partition in [*partitions, (2023, "SP")]]
    for _ in range(2):
        lake.silver.merge(
            rows(*new_rows), spark.sql("SELECT explode(array(1, 1, NULL)) AS n")
        )
        assert_same_rows(
            lake.silver.read(),
            new_rows + [(2, *partition) for partition in partitions] * 2,
        )


def test_recover_completes_merge_interrupted_between_renames(
    spark, lake, rows, monkeypatch
):
    table, move_each = lake.silver, Location.move_each
    table.write(rows(*[(n, year, "SP") for n in (1, 2) for year in (2021, 2022, 2023)]))

    def fail_during_second_swap(self, _, target, aside):
        move_each(self, "ano=2021/uf=SP", target, aside)
        (target / "ano=2022/uf=SP").move_to(aside / "ano=2022/uf=SP")
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "move_each", fail_during_second_swap)
        table.merge(rows((1, 2023, "RJ")), spark.sql("SELECT 1 AS n"))

    table.recover()
    other_partition_rows = [(2, 2021, "SP"), (2, 2023, "SP"), (1, 2023, "RJ")]
    assert_same_rows(table.read(), [*other_partition_rows, (2, 2022, "SP")])
    table.write(rows((3, 2022, "SP")))
    table.recover()
    assert_same_rows(table.read(), [*other_partition_rows, (3, 2022, "SP")])


def test_recover_completes_publish_interrupted_between_renames(lake, rows, monkeypatch):
    table = lake.gold("kept")
    move_to = Location.move_to
    table.publish(rows((1, 2022, "SP")))

    def fail_before_final_rename(self, target):
        if target == table.location:
            raise InterruptedError
        move_to(self, target)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "move_to", fail_before_final_rename)
        table.publish(rows((2, 2023, "RJ")))
    assert table.read().collect() == [(2, 2023, "RJ")]
    table.recover()
    assert table.has_files() and table.read().collect() == [(2, 2023, "RJ")]


def test_publish_rolls_back_to_previous_version_if_rename_fails(
    spark, lake, rows, monkeypatch
):
    table = lake.gold("kept")
    move_to = Location.move_to
    table.publish(rows((1, 2022, "SP")))

    def fail_on_staged_rename(self, target):
        if self.name == "ready":
            raise OSError("made to fail")
        move_to(self, target)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Location, "move_to", fail_on_staged_rename)
        table.publish(rows((2, 2023, "RJ")))
    assert spark.read.parquet(table.location.uri).collect() == [(1, 2022, "SP")]
    table.publish(rows((3, 2024, "AC")))
    assert spark.read.parquet(table.location.uri).collect() == [(3, 2024, "AC")]


def test_reregistering_table_refreshes_partitions_and_schema(spark, lake, rows):
    catalog.create_database("again", lake.root / "warehouse")
    extra_column_df = rows((3, None, None)).withColumn("x", F.lit(7))
    batches = [rows((1, 2022, "SP")), rows((2, 2023, "sp")), extra_column_df]
    for expected_count, batch_df in enumerate(batches, 1):
        lake.silver.write(batch_df)
        catalog.register_table(lake.silver, "again", "silver")
        assert spark.table("again.silver").count() == expected_count
    assert spark.catalog.getTable("again.silver").tableType == "EXTERNAL"
    assert_same_rows(
        spark.sql("SELECT n, x FROM again.silver"), [(1, None), (2, None), (3, 7)]
    )


def test_register_table_does_not_replace_managed_table(spark, lake, rows):
    catalog.create_database("owned", lake.root / "warehouse")
    rows((1, 2022, "SP")).write.saveAsTable("owned.silver")
    lake.silver.write(rows((2, 2023, "RJ")))
    with pytest.raises(ValueError, match="not an external table"):
        catalog.register_table(lake.silver, "owned", "silver")
    assert spark.table("owned.silver").collect() == [(1, 2022, "SP")]
