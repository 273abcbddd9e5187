"""Test analyses and feed diagnostics on a small synthetic dataset against hand-computed results."""

import pytest

from cartilha.queries import analysis, feeds
from tests.awkward import BASE_TIMESTAMP, write_table
from tests.compare import assert_same_rows

A, B, C = "0000001", "0000002", "0000003"
RATES = "indicador_alfabetizacao"
TARGETS = "metas_compromisso"
SP = ("STATE", "SP")
RJ = ("STATE", "RJ")
NATION = ("NATION", "ALL")

# Columns: municipality code, state, year, rate, target, student count.
HISTORY = [
    (A, "SP", 2020, 40.0, 50.0, 10),
    (A, "SP", 2021, 60.0, 70.0, 10),
    (B, "SP", 2020, 80.0, 50.0, 30),
    (B, "SP", 2021, 20.0, None, 30),
    (C, "RJ", 2020, 90.0, 95.0, None),
]

# Columns: source file, line position, municipality code, name, state, year, measure.
RATE_LINES = [
    ("f1", 1, A, "x", "SP", "2021", "10"),
    ("f1", 2, A, "x", "SP", "2021", "60"),
    ("f1", 3, B, "x", "SP", "2021", ""),
    ("f1", 4, "12", "x", "SP", "2021", "20"),
    ("f2", 1, A, "y", "SP", "2021", "65,5"),
    ("f2", 2, C, "x", "RJ", "2021", "NA"),
]
TARGET_LINES = [
    ("t1", 1, A, None, None, "2021", "70"),
    ("t1", 2, B, None, None, "2022", "50"),
]

EXPECTED = {
    analysis.rate_medians: [
        (*SP, 2020, 2, 50.0, 60.0, 70.0),
        (*RJ, 2020, 1, 90.0, 90.0, 90.0),
        (*NATION, 2020, 3, 60.0, 80.0, 85.0),
        *[(*area, 2021, 2, 30.0, 40.0, 50.0) for area in (SP, NATION)],
    ],
    analysis.gap_to_state_median: [
        (A, "SP", 2020, 40.0, 50.0, -10.0),
        (A, "SP", 2021, 60.0, 50.0, 10.0),
        (B, "SP", 2020, 80.0, 50.0, 30.0),
        (B, "SP", 2021, 20.0, 50.0, -30.0),
        (C, "RJ", 2020, 90.0, 90.0, 0.0),
    ],
    analysis.inequality_gini: [
        (*SP, 2020, 2, 60.0, 1 / 6),
        (*RJ, 2020, 1, 90.0, 0.0),
        (*NATION, 2020, 3, 70.0, 10 / 63),
        *[(*area, 2021, 2, 40.0, 0.25) for area in (SP, NATION)],
    ],
    analysis.inequality_decomposition: [
        (2020, 3, 1400 / 3, 200.0, 0.0, 800 / 3),
        (2021, 2, 400.0, 0.0, 0.0, 400.0),
    ],
    analysis.target_status_three_way: [
        (2020, "SP", "ABAIXO_DA_META", 1, 0.5, -10.0),
        (2020, "SP", "META_ATINGIDA", 1, 0.5, 30.0),
        (2020, "RJ", "ABAIXO_DA_META", 1, 1.0, -5.0),
        (2021, "SP", "ABAIXO_DA_META", 1, 0.5, -10.0),
        (2021, "SP", "SEM_META", 1, 0.5, None),
    ],
    analysis.worst_gaps_by_state: [
        ("SP", 2020, 1, A, -10.0),
        ("SP", 2021, 1, A, -10.0),
        ("RJ", 2020, 1, C, -5.0),
    ],
    analysis.below_target_streaks: [
        (A, 2020, 2021, 2, -10.0, -10.0, True),
        (C, 2020, 2020, 1, -5.0, -5.0, False),
    ],
    analysis.weighted_state_trend: [
        ("SP", 2020, 60.0, 70.0, 2, 40),
        ("SP", 2021, 40.0, 30.0, 2, 40),
        ("RJ", 2020, 90.0, None, 0, 0),
    ],
    analysis.regional_dashboard: [
        *[(*area, 2020, 2, 2, 60.0, 1, None) for area in (SP, ("REGION", "Sul"))],
        *[(*area, 2021, 2, 2, 40.0, 0, -20.0) for area in (SP, ("REGION", "Sul"))],
        *[(*area, 2020, 1, 1, 90.0, 0, None) for area in (RJ, ("REGION", "Leste"))],
        (*NATION, 2020, 3, 3, 70.0, 1, None),
        (*NATION, 2021, 2, 2, 40.0, 0, -30.0),
    ],
    analysis.yearly_rank_moves: [
        (A, 2020, 40.0, 3, None, None),
        (B, 2020, 80.0, 2, None, None),
        (C, 2020, 90.0, 1, None, None),
        (A, 2021, 60.0, 1, 20.0, 2),
        (B, 2021, 20.0, 2, -60.0, 0),
    ],
    analysis.rate_band_moves: [(2021, 40, 60, 1, 1.0), (2021, 80, 20, 1, 1.0)],
    analysis.reporting_gaps: [(C, 2021, 2021, 1, True)],
    analysis.socioeconomic_correlation: [
        ("Sul", 2020, "idh", 3, 1.0, 1.0),
        ("Sul", 2021, "idh", 2, -1.0, -1.0),
        ("Sul", 2020, "infraestrutura_escolar", 3, None, None),
        ("Sul", 2021, "infraestrutura_escolar", 2, None, None),
    ],
    feeds.cleaning_audit: [
        (RATES, "f1", 4, 1, 1, 2, 1, 0),
        (RATES, "f2", 2, 0, 0, 2, 1, 1),
        (TARGETS, "t1", 2, 0, 0, 2, 0, 0),
    ],
    feeds.superseded_lines: [("f1", 1, A, 2021, 2, 10.0, 60.0, True)],
    feeds.imputation_trace: [
        ("f1", B, 2021, 40.0, "STATE", 2),
        ("f2", C, 2021, None, "NONE", 0),
    ],
    feeds.imputation_impact: [
        ("SP", 2021, 1, 1, 1, 60.0, 50.0),
        ("RJ", 2021, 0, 0, 1, None, None),
    ],
    feeds.quarantine_bad_keys: [(RATES, "f1", 4, "12", "2021", "BAD_CODE")],
    feeds.recover_municipality_codes: [(RATES, "f1", 4, "12", 2, "AMBIGUOUS", None)],
    feeds.parse_decimal_comma: [
        ("f1", 1, "10", 10.0, "NUMBER"),
        ("f1", 2, "60", 60.0, "NUMBER"),
        ("f1", 3, "", None, "MISSING"),
        ("f1", 4, "20", 20.0, "NUMBER"),
        ("f2", 1, "65,5", 65.5, "COMMA"),
        ("f2", 2, "NA", None, "MISSING"),
    ],
    feeds.cross_file_duplicates: [(A, 2021, 2, 1, 2, 0.0, 0.0)],
    feeds.unmatched_feed_keys: [
        (B, 2021, "TARGET", True, "f1"),
        (C, 2021, "TARGET", False, "f2"),
        (B, 2022, "INDICATOR", True, "t1"),
    ],
    feeds.municipality_register: [
        (A, "x", "SP", 2, 1, 4),
        (B, "x", "SP", 1, 1, 2),
        (C, "x", "RJ", 1, 1, 1),
    ],
    feeds.silver_load_changes: [
        (A, 2020, "ABSENT", 40.0, None),
        (B, 2020, "ABSENT", 80.0, None),
        (C, 2020, "ABSENT", 90.0, None),
        (A, 2021, "REVISED", 60.0, None),
        (B, 2021, "REVISED", 20.0, None),
        (C, 2021, "ADDED", None, None),
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    tables_dir = tmp_path_factory.mktemp("worked")
    idh_by_code = {A: 0.4, B: 0.8, C: 0.9}
    tables = {
        "literacy_history": [
            (code, None, *rest, BASE_TIMESTAMP) for code, *rest in HISTORY
        ],
        "municipality_profiles": [
            (code, "SP", 1, idh, 1.0, None) for code, idh in idh_by_code.items()
        ],
        "state_regions": [("SP", "Um", "Sul"), ("RJ", "Dois", "Leste")],
        "indicator_lines": [
            (*line, "7", "a remark", BASE_TIMESTAMP) for line in RATE_LINES
        ],
        "target_lines": [(*line, None, BASE_TIMESTAMP) for line in TARGET_LINES],
    }
    for name, rows in tables.items():
        write_table(tables_dir, name, rows)
    return str(tables_dir)


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_matches_hand_computed_results(spark, data_dir, query):
    assert_same_rows(query(spark, data_dir), EXPECTED[query])


def test_profile_feed_columns_reports_rate_statistics(spark, data_dir):
    profile_df = feeds.profile_feed_columns(spark, data_dir).filter(
        "column_name LIKE 'taxa%'"
    )
    assert profile_df.collect() == [
        (RATES, "taxa_alfabetizacao", 2, 3, 1, 4, 10.0, 60.0, 4)
    ]


def test_quarantine_table_preserves_all_source_columns(spark, data_dir):
    quarantine_df = spark.read.parquet(
        *feeds.quarantine_bad_keys(spark, data_dir).inputFiles()
    )
    assert_same_rows(
        quarantine_df,
        [(RATES, *RATE_LINES[3], "7", "a remark", BASE_TIMESTAMP, "BAD_CODE", None)],
    )
