"""Route CSV files to their feeds, validate them and scan the valid ones.

Each file has its own header, so column names are treated as data. A single query plan reads any
number of schemas, aligning cells by column name.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from cartilha.functions import cells, csv_text, paths
from cartilha.functions.names import column_name
from cartilha.functions.sql import literal, quoted
from cartilha.lake import BRONZE
from cartilha.model import CODE, FEEDS, KEY, LINE, NAME, SRC_FILE, SRC_POS, STATE, YEAR
from cartilha.operators.cleaning import LineCounts
from cartilha.operators.keys import lookup
from cartilha.runtime import stage
from cartilha.sources.file_parts import PART_BYTES, read_file_parts, read_file_heads
from cartilha.sources.objects import filter_by_path

OK = "OK"
UNROUTED = "UNROUTED"

EXTRA_NUMBERS = "extra_numbers"
EXTRA_TEXTS = "extra_texts"

# A staged row can hold a megabyte of lines, and readers load a whole row group into memory.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 4 * 2**20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}

_MEASURE_NAME = "CASE feed {} END".format(
    " ".join(f"WHEN '{feed.name}' THEN '{feed.measure}'" for feed in FEEDS)
)


def route_files(objects_df: DataFrame) -> DataFrame:
    """Return the CSV objects in Bronze, with `feed` inferred from each path."""
    feed = F.coalesce(paths.infer_feed(F.col("path")), F.lit(UNROUTED))
    return filter_by_path(objects_df, BRONZE, ".csv").withColumn("feed", feed)


def headers(objects_df: DataFrame) -> DataFrame:
    """Return feed files that have a header, with raw `headers` and normalized column `names`."""
    heads_df = read_file_heads(_filter_feed_files(objects_df))
    files_df = _with_columns_no_inline(
        heads_df, header=csv_text.extract_header_record("text")
    ).filter("header <> ''")
    files_df = _with_columns_no_inline(
        files_df, headers=csv_text.fields(F.col("header"))
    )
    return _with_columns_no_inline(
        files_df, names=F.transform("headers", column_name)
    ).drop("text")


def parse_files(objects_df: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """Parse feed files into one row per part, with column `names` and any validation `problem`.

    `lines` holds the raw text of each record after the header, and `records` holds their fields.
    """
    parts_df = read_file_parts(_filter_feed_files(objects_df), part_bytes).select(
        "path", "feed", "part", "text"
    )
    parts_df = _with_columns_no_inline(parts_df, all_lines=csv_text.records("text"))
    lines = F.expr("slice(all_lines, 2, size(all_lines))")
    parts_df = _with_columns_no_inline(
        parts_df,
        names=F.transform(csv_text.fields(F.expr("get(all_lines, 0)")), column_name),
        records=F.transform(lines, csv_text.fields),
    )
    has_too_many_fields = F.expr(
        "exists(records, record -> size(record) > size(names))"
    )
    has_unclosed_quote = csv_text.has_unclosed_quote(
        F.expr("try_element_at(all_lines, -1)")
    )
    error_code = (
        F.when(F.expr("size(all_lines) = 0"), "NO_HEADER")
        .when(F.expr("size(array_distinct(names)) < size(names)"), "NAME_COLLISION")
        .when(~has_key_columns(), "MISSING_KEY")
        .when(has_too_many_fields | has_unclosed_quote, "MALFORMED")
    )
    output_columns = {
        "lines": lines,
        "problem": error_code,
        "record_count": F.expr("bigint(size(records))"),
    }
    return parts_df.withColumns(output_columns).drop("text", "all_lines")


def validate_files(parts_df: DataFrame) -> DataFrame:
    """Return one row per parsed file with its `status` and, if OK, its `record_count`."""
    error_code = F.max("problem")
    return parts_df.groupBy("path", "feed").agg(
        F.coalesce(error_code, F.lit(OK)).alias("status"),
        F.when(error_code.isNull(), F.sum("record_count")).alias("record_count"),
    )


def has_key_columns() -> Column:
    return F.array_contains("names", CODE) & F.array_contains("names", YEAR)


def column_position(name: str, is_text: bool | None = None) -> Column:
    """Return the column's index in each file, or null if absent, for use in `FeedScan.lines`.

    If `is_text` is given, match an extra column only in files where it is text (True) or
    numeric (False).
    """
    index_sql = _index_of(literal(name))
    if is_text is None:
        return F.expr(index_sql)
    return F.expr(
        f"IF(array_contains(text_extras, {literal(name)}) = {is_text}, {index_sql}, NULL)"
    )


def measure_position() -> Column:
    """Return the index of the feed's measure column in each file, or null if absent."""
    return F.expr(_index_of(_MEASURE_NAME))


@dataclass(frozen=True)
class ColumnTypeFlags:
    """Whether a column is fully numeric in any file, and whether it contains text in any file."""

    numeric: bool
    text: bool


def column_uses(files: DataFrame) -> dict[str, dict[str, ColumnTypeFlags]]:
    """Return type flags by feed and column name for the valid files in `FeedScan.files`."""
    is_text = F.array_contains("text_extras", F.col("name"))
    flags_df = (
        files.filter("problem IS NULL")
        .select("feed", "text_extras", F.explode("names").alias("name"))
        .groupBy("feed", "name")
        .agg(F.bool_or(~is_text), F.bool_or(is_text))
    )
    flags_by_feed: dict[str, dict[str, ColumnTypeFlags]] = {}
    for feed, name, numeric, text in sorted(flags_df.collect()):
        flags_by_feed.setdefault(feed, {})[name] = ColumnTypeFlags(numeric, text)
    return flags_by_feed


@dataclass(frozen=True)
class FeedScan:
    """Feed files that are parsed once and staged for reuse across queries.

    `parts` is the output of `parse_files` without `records`, which are cheaper to parse again than
    to store. It adds `text_extras`, the file's extra columns that contain text, and `before`, the
    offset for the part's line positions. `is_split` is true if any file has multiple parts.
    `part_extents` holds each feed's valid line counts: the total and the maximum per part.
    """

    parts: DataFrame
    is_split: bool
    part_extents: Mapping[str, LineCounts]

    @classmethod
    def of(cls, objects_df: DataFrame, part_bytes: int = PART_BYTES) -> FeedScan:
        has_text = f"exists(records, record -> {cells.malformed_number_sql('get(record, index)')})"
        parts_df = parse_files(objects_df, part_bytes).selectExpr(
            "*",
            f"filter(names, (name, index) -> {_is_extra('name')} AND {has_text}) AS text_extras",
            "shiftleft(bigint(part), 32) AS before",
        )
        observation = Observation()
        metric_exprs = [F.max("part").alias("last_part")] + [
            F.expr(
                f"{agg_func}(IF(feed = '{feed.name}' AND problem IS NULL, record_count, 0))"
            ).alias(f"{agg_func} {feed.name}")
            for feed in FEEDS
            for agg_func in ("sum", "max")
        ]
        parts_df = stage(
            parts_df.drop("records").observe(observation, *metric_exprs),
            _SMALL_ROW_GROUP_OPTIONS,
        )
        metrics = {name: value or 0 for name, value in observation.get.items()}
        feed_names = [feed.name for feed in FEEDS]
        line_counts = {
            name: LineCounts(metrics[f"sum {name}"], metrics[f"max {name}"])
            for name in feed_names
        }
        is_split = metrics["last_part"] > 0
        return cls(
            _reconcile_file_parts(parts_df) if is_split else parts_df,
            is_split,
            line_counts,
        )

    def numbered(self) -> FeedScan:
        """Make line positions consecutive; by default they are ordered with gaps between parts."""
        if not self.is_split:
            return self
        offset_sql = "sum(record_count) OVER (PARTITION BY path ORDER BY part) - record_count AS before"
        offsets_df = self.parts.selectExpr("path", "part", offset_sql)
        return replace(
            self, parts=lookup(self.parts.drop("before"), offsets_df, ["path", "part"])
        )

    @property
    def usable(self) -> DataFrame:
        return self.parts.filter("problem IS NULL")

    def only(self, feed: str) -> FeedScan:
        return replace(self, parts=self.parts.filter(F.col("feed") == feed))

    def files(self) -> DataFrame:
        """Return each file's `path`, `feed`, `problem`, column `names` and `text_extras`."""
        return self.parts.filter("part = 0")[
            "path", "feed", "problem", "names", "text_extras"
        ]

    def broken(self) -> DataFrame:
        """Return the `path`, `feed` and `status` of each file that failed validation."""
        return (
            self.files()
            .dropna(subset="problem")
            .selectExpr("path", "feed", "problem AS status")
        )

    def sizes(self) -> DataFrame:
        """Return the line `count` of each valid file."""
        parts_by_file = self.usable.groupBy("feed", F.col("path").alias(SRC_FILE))
        return parts_by_file.agg(F.sum("record_count").alias("count"))

    def extent(self, feed: str) -> LineCounts:
        """Return the total and per-file maximum line counts of the feed's valid files."""
        if not self.is_split:
            return self.part_extents[feed]
        return LineCounts.of(self.only(feed).sizes())

    def lines(self, positions: Mapping[str, Column]) -> DataFrame:
        """Return one row per record in the valid files, with the raw cell at each named position.

        A cell is null only if its file lacks the column; short records are padded with empty
        strings.
        """
        return self._records(positions).select("feed", *LINE, *positions)

    def lines_with_extras(self, positions: Mapping[str, Column]) -> DataFrame:
        """Return the output of `lines`, plus all extra columns in two maps keyed by column name.

        `EXTRA_NUMBERS` holds the columns that are numeric throughout the file, null where missing.
        `EXTRA_TEXTS` holds the rest, with the not-reported marker where missing.
        """

        def build_map_sql(predicate: str, value_sql: str) -> str:
            filtered_sql = f"filter(extras, it -> {predicate})"
            return f"map_from_entries(transform({filtered_sql}, it -> struct(it.column_name, {value_sql})))"

        cell_sql = "get(record, it.index)"
        return self._records(positions).selectExpr(
            "feed",
            *LINE,
            *map(quoted, positions),
            f"{build_map_sql('NOT it.is_text', cells.parse_number_sql(cell_sql))} AS {EXTRA_NUMBERS}",
            f"{build_map_sql('it.is_text', cells.fill_not_reported_sql(cell_sql))} AS {EXTRA_TEXTS}",
        )

    def extra_cells(self) -> DataFrame:
        """Unpivot extra columns to one row per record and `column_name`, keeping key and state.

        The raw cell goes in `number_value` if the column is numeric throughout the file, otherwise
        in `text_value`.
        """
        records_df = self._records(
            {name: column_position(name) for name in (*KEY, STATE)}
        )
        return records_df.select("*", F.inline("extras")).select(
            *LINE,
            *KEY,
            STATE,
            "column_name",
            F.when(~F.col("is_text"), _cell("index")).alias("number_value"),
            F.when(F.col("is_text"), _cell("index")).alias("text_value"),
        )

    def _records(self, positions: Mapping[str, Column]) -> DataFrame:
        extras = F.expr(f"""filter(
            transform(names, (name, index) -> named_struct(
                'column_name', name, 'index', index, 'is_text', array_contains(text_extras, name))),
            it -> {_is_extra("it.column_name")})""")
        records_df = (
            self.usable.withColumns({**positions, "extras": extras})
            .select("*", F.posexplode("lines").alias("offset", "line"))
            .withColumn("record", csv_text.fields(F.col("line")))
        )
        lineage_columns = {
            SRC_FILE: F.col("path"),
            SRC_POS: F.col("before") + F.col("offset") + 1,
        }
        return records_df.withColumns(
            {**lineage_columns, **{name: _cell(name) for name in positions}}
        )


def _filter_feed_files(objects_df: DataFrame) -> DataFrame:
    return route_files(objects_df).filter(F.col("feed") != UNROUTED)


def _is_extra(name_sql: str) -> str:
    return (
        f"{name_sql} NOT IN ('{CODE}', '{NAME}', '{STATE}', '{YEAR}', {_MEASURE_NAME})"
    )


def _index_of(name_sql: str) -> str:
    return f"int(nullif(array_position(names, {name_sql}), 0)) - 1"


def _cell(index_column: str) -> Column:
    return F.expr(
        f"IF({quoted(index_column)} IS NULL, NULL, coalesce(get(record, {quoted(index_column)}), ''))"
    )


def _with_columns_no_inline(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns through a one-row generator, so that Spark cannot inline them into each use."""
    columns_struct = F.struct(*[column.alias(name) for name, column in columns.items()])
    return df.select("*", F.inline(F.array(columns_struct)))


def _reconcile_file_parts(parts_df: DataFrame) -> DataFrame:
    """Propagate validation errors and text columns found in one part to all parts of the file.

    Only files with conflicting parts are joined back. There are usually few enough to broadcast.
    """
    part_results_df = parts_df.select("path", "problem", "text_extras").distinct()
    conflicts_df = (
        part_results_df.select(
            "path", "problem", F.posexplode_outer("text_extras").alias("n", "name")
        )
        .groupBy("path")
        .agg(
            F.max("problem").alias("file_problem"),
            F.collect_set("name").alias("file_texts"),
            F.expr("count_if(coalesce(n, 0) = 0) AS findings"),
        )
        .filter("findings > 1")
    )
    reconciled_columns = {
        "problem": F.coalesce("file_problem", "problem"),
        "text_extras": F.coalesce("file_texts", "text_extras"),
    }
    joined_df = lookup(parts_df, stage(conflicts_df), ["path"])
    return joined_df.withColumns(reconciled_columns).select(parts_df.columns)
