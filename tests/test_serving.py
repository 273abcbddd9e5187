from cartilha.plans import serving
from tests.awkward import make_parquet_bytes, read_files, write_files
from tests.compare import assert_same_rows

SILVER_PATH = "silver/alfabetizacao_integrado"

MIXED_FILES = {
    f"{SILVER_PATH}/ano=2006/uf=SP/a.parquet": make_parquet_bytes(
        rate=[70, 70], ano=[2007, 2006]
    ),
    f"{SILVER_PATH}/ano=2006/uf=01/a.parquet": make_parquet_bytes(rate=[1.5]),
}


def test_crawl_discovers_all_tables_without_modifying_files(spark, lake, lake_dir):
    files = MIXED_FILES | {
        f"{SILVER_PATH}/ano=2006/uf=SP/b.parquet.tmp": b"cut short",
        "silver/places/a.parquet": make_parquet_bytes(name=["a", "A", None]),
        "gold/places/ano=2020/a.parquet": make_parquet_bytes(open=[True]),
        "gold/places/ano=__HIVE_DEFAULT_PARTITION__/a.parquet": make_parquet_bytes(
            open=[True]
        ),
        "gold/Deep Down/x/y/a.parquet": make_parquet_bytes(tags=[[1]]),
        "gold/none/a.PARQUET": b"no table",
        "gold/loose.parquet": b"no table",
    }
    write_files(lake_dir, files)
    silver_table_id = ("silver", "alfabetizacao_integrado")
    assert_same_rows(
        serving.crawl_tables(lake, "crawled"),
        [
            (*silver_table_id, "rate", "FLOAT", None, 3, 0, 2),
            (*silver_table_id, "ano", "INTEGER", 1, 3, 0, 2),
            (*silver_table_id, "uf", "TEXT", 2, 3, 0, 2),
            ("silver", "places", "name", "TEXT", None, 3, 1, 2),
            ("gold", "places", "open", "BOOLEAN", None, 2, 0, 1),
            ("gold", "places", "ano", "INTEGER", 1, 2, 1, 1),
            ("gold", "Deep Down", "tags", "OTHER", None, 1, 0, 1),
        ],
    )
    assert read_files(lake_dir) == files

    new_files = {
        "gold/places/ano=2021/a.parquet": make_parquet_bytes(size=[5]),
        "gold/alerts/batch_id=0/a.parquet": make_parquet_bytes(gap=[-1.0]),
    }
    write_files(lake_dir, new_files)
    serving.register_tables(lake, "crawled")
    assert spark.sql("SELECT count(*), sum(size) FROM crawled.gold_places").first() == (
        3,
        5,
    )
    assert spark.table("crawled.alerts").collect() == [(-1.0, 0)]


def test_sql_reads_silver_before_and_after_schema_harmonization(spark, lake, lake_dir):
    write_files(lake_dir, MIXED_FILES)
    statement = "SELECT uf, percentile(rate, 0.5), max(ano) FROM alfabetizacao_integrado GROUP BY 1"
    for table_type in ("VIEW", "EXTERNAL"):
        serving.register_tables(lake, "mended")
        assert (
            spark.catalog.getTable("mended.alfabetizacao_integrado").tableType
            == table_type
        )
        exported_df = serving.export_sql(lake, statement, "mended").rows
        assert_same_rows(exported_df, [("SP", 70.0, 2007), ("01", 1.5, 2006)])
        lake.silver.harmonize()
