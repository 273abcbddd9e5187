"""Row-by-row Python reference implementations used to verify the file-based Spark jobs."""

import csv
import io
import math
import re
import statistics
import unicodedata
import zipfile
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable
from dataclasses import dataclass

# Missing-value tokens, duplicated here so that tests catch mistakes in the library's list.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

MEASURES = {
    "indicador_alfabetizacao": "taxa_alfabetizacao",
    "metas_compromisso": "meta_alfabetizacao",
}


def group_by(rows: Iterable, key: Callable) -> dict[object, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def null_if_missing(cell: str | None) -> str | None:
    return None if cell in MISSING_TOKENS else cell


def number(cell: str | None) -> float | None:
    text = (cell or "").strip()
    if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text):
        return float(text) if math.isfinite(float(text)) else None
    return None


def parse_key(record: dict) -> tuple:
    code = null_if_missing(record["co_municipio"])
    year = number(record["ano"])
    return code and code.strip(), (
        int(year) if year is not None and abs(year) < 2**31 else None
    )


def normalize_column_name(header: str) -> str:
    chars = (
        (
            unicodedata.normalize("NFD", char)[0]
            if char in "àáâãäèéêëìíîïòóôõöùúûüç"
            else char
        )
        for char in header.strip().lower()
    )
    return re.sub("[^a-z0-9]", "_", "".join(chars))


def median(values: Iterable[float | None]) -> float | None:
    non_null = [value for value in values if value is not None]
    return statistics.median(non_null) if non_null else None


@dataclass
class FeedFile:
    path: str
    feed: str
    headers: list[str]
    status: str
    records: list[dict]

    @property
    def names(self) -> list[str]:
        return [normalize_column_name(header) for header in self.headers]

    @property
    def extras(self) -> list[str]:
        known_columns = (
            "co_municipio",
            "no_municipio",
            "uf",
            "ano",
            MEASURES[self.feed],
        )
        return [name for name in self.names if name not in known_columns]

    def is_numeric(self, name: str) -> bool:
        return all(
            number(record[name]) is not None
            for record in self.records
            if null_if_missing(record[name])
        )

    def cleaned(self) -> dict[tuple, dict]:
        """Return the last record for each valid key, with missing values filled in."""
        deduplicated = {parse_key(record): record for record in self.records}
        rows = {key: {} for key in deduplicated}
        for name in self.names:
            if name == MEASURES[self.feed] or (
                name in self.extras and self.is_numeric(name)
            ):
                values = _impute_missing(list(deduplicated.values()), name)
            else:
                values = [
                    null_if_missing(record[name]) or "NAO_INFORMADO"
                    for record in deduplicated.values()
                ]
            for row, value in zip(rows.values(), values, strict=True):
                row[name] = value
        return {
            (code, year): row
            for (code, year), row in rows.items()
            if re.fullmatch("[0-9]{7}", code or "") and year is not None
        }


def parse_feed_files(objects: Iterable[dict]) -> list[FeedFile]:
    files = []
    for item in objects:
        path = item["path"]
        feeds = [feed for feed in MEASURES if feed in path]
        if feeds and path.startswith("bronze/") and path.endswith(".csv"):
            files.append(
                _parse_feed_file(path, feeds[0], item["content"].decode("latin-1"))
            )
    return files


def build_silver_rows(files: list[FeedFile]) -> list[tuple]:
    rates, targets = (
        [item for file in files if file.feed == feed for item in file.cleaned().items()]
        for feed in MEASURES
    )
    targets = group_by(targets, lambda item: item[0])
    rows = []
    for (code, year), row in rates:
        for _, target_row in targets.get((code, year), [(None, {})]):
            rate = row.get("taxa_alfabetizacao")
            target = target_row.get("meta_alfabetizacao")
            gap = None if None in (rate, target) else rate - target
            name_and_state = row.get("no_municipio"), row.get("uf")
            rows.append(
                (
                    code,
                    *name_and_state,
                    year,
                    rate,
                    target,
                    gap,
                    gap is not None and gap >= 0,
                )
            )
    return rows


def merge_feed_files(files: list[FeedFile], feed: str) -> FeedFile:
    """Union a feed's valid files over all known columns, converting decimal commas to points."""
    names = ["co_municipio", "ano", "no_municipio", "uf", MEASURES[feed]]
    records = [
        {name: record.get(name, "") for name in names}
        for file in sorted(files, key=lambda file: file.path)
        for record in file.records
        if file.feed == feed
    ]
    for record in records:
        record[MEASURES[feed]] = record[MEASURES[feed]].replace(",", ".")
    return FeedFile(feed, feed, names, "OK", records)


def state_trend(silver_rows: list[tuple]) -> list[tuple]:
    trend = []
    for (state, year), rows in group_by(silver_rows, lambda row: row[2:4]).items():
        rates = [row[4] for row in rows if row[4] is not None]
        mean = round(statistics.mean(rates) * 100) / 100 if rates else None
        min_max = min(rates, default=None), max(rates, default=None)
        counts = len({row[0] for row in rows}), sum(row[7] for row in rows)
        if state is not None:
            trend.append((state, year, mean, *min_max, *counts))
    return trend


def extract_archive_members(archives: Iterable[dict]) -> list[dict]:
    """Return every file in the archives with its lake `path`, `content` and `status`."""
    members = []
    for archive in archives:
        try:
            with zipfile.ZipFile(io.BytesIO(archive["content"])) as zip_file:
                files = [info for info in zip_file.infolist() if not info.is_dir()]
                extracted = [(info.filename, zip_file.read(info)) for info in files]
        except zipfile.BadZipFile:
            members.append({**archive, "name": None, "path": None, "content": None})
            continue
        for name, content in extracted:
            path = f"bronze/{archive['fonte']}/{name.split('/')[-1]}"
            members.append({**archive, "name": name, "path": path, "content": content})
    path_counts = Counter(member["path"] for member in members)
    for member in members:
        status_if_readable = (
            "LANDED" if path_counts[member["path"]] == 1 else "COLLISION"
        )
        member["status"] = status_if_readable if member["path"] else "UNREADABLE"
    return members


def _parse_feed_file(path: str, feed: str, text: str) -> FeedFile:
    # Append a sentinel line to detect an unclosed quote at the end of the file.
    sentinel = "\n☃"
    lines = io.StringIO(text + sentinel, newline="").readlines()
    reader = csv.reader(lines, delimiter=";")
    rows = []
    start = 0
    for row in reader:
        if "".join(lines[start : reader.line_num]).strip(" \t\r\n"):
            rows.append(row)
        start = reader.line_num
    has_unclosed_quote = rows[-1][-1].endswith(sentinel)
    rows[-1][-1] = rows[-1][-1].removesuffix(sentinel)
    headers, *records = rows if has_unclosed_quote else rows[:-1] or [[]]

    names = [normalize_column_name(header) for header in headers]
    checks = {
        "NO_HEADER": not headers,
        "NAME_COLLISION": len(set(names)) < len(names),
        "MISSING_KEY": not {"co_municipio", "ano"} <= set(names),
        "MALFORMED": has_unclosed_quote
        or any(len(record) > len(names) for record in records),
    }
    status = next((name for name, failed in checks.items() if failed), "OK")
    padded = [
        dict(zip(names, record + [""] * len(names), strict=False)) for record in records
    ]
    return FeedFile(path, feed, headers, status, padded if status == "OK" else [])


def _impute_missing(records: list[dict], name: str) -> list[float | None]:
    records_by_state = group_by(
        records, lambda record: null_if_missing(record.get("uf"))
    )
    state_medians = {
        uf: median(number(row[name]) for row in rows)
        for uf, rows in records_by_state.items()
        if uf
    }
    state_imputed = [
        (
            number(record[name])
            if null_if_missing(record[name])
            else state_medians.get(record.get("uf"))
        )
        for record in records
    ]
    overall_median = median(state_imputed)
    return [
        overall_median if value is None and not null_if_missing(record[name]) else value
        for record, value in zip(records, state_imputed, strict=True)
    ]
