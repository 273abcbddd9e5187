"""Small synthetic input tables that cover edge cases for the tests."""

import io
import json
import random
import zipfile
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cartilha.sources.inputs import SCHEMAS

BASE_TIMESTAMP = datetime(2024, 3, 1, tzinfo=UTC)

CODES = [f"{number:07}" for number in range(100_001, 100_031)]
PADDED_CODES = [" 0100001", "0100002\xa0", "0100003\n"]
EDGE_CASE_CODES = [None, "", "NA", " NA", " ", *PADDED_CODES, "123456", "12A4567"]
STATES = (
    ["SP"] * 6
    + ["RJ"] * 4
    + ["AC", "sp", "SP ", "01", "a/b=%20", "NAO_INFORMADO", None]
)
NAMES = [
    "São Paulo",
    "SÃO PAULO",
    "Águas; sede",
    'A "Velha"',
    "Z",
    "𝔸",
    "￮",
    "",
    "n/a",
    None,
]
YEARS = ["2021", "2022", "2023"] * 6 + ["2025", "2023.0", "\t2022", "2022.9", "2.023e3"]
EDGE_CASE_YEARS = [None, "", "null", "2O23", "3e9", "2023d"]
EDGE_CASE_NUMBERS = [None, "", "NaN", "#N/A"] * 3 + [
    "85,5",
    "1.234,5",
    "--",
    "1d",
    "71%",
    "NAN",
    " ",
    "0x1A",
    "1e999",
    "Infinity",
    " 70.25 ",
    "+.5",
    "7.",
    "1E1",
    "-0",
    "-1",
    "150",
    "٧٠",
]
REMARKS = [None] * 5 + ["", "NULL", "two\r\nlines", '"', 'x "y"; z\n' * 400]

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}

# Deliberately malformed or unusual feed files.
EDGE_CASE_FILES = {
    "empty": b"",
    "blank": b" \t\r\n\n  ",
    "header_only": b"co_municipio;ano;extra",
    "collision": b"co_municipio;ano;UF; uf\n0100001;2023;SP;SP\n",
    "no_year": b"co_municipio;uf\n0100001;SP;surplus\n",
    "byte_order_mark": b"\xef\xbb\xbfco_municipio;ano\n0100001;2023\n",
    "long_record": b"co_municipio;ano\n0100001;2023\n0100002;2023;\n",
    "open_quote": b'co_municipio;ano\n0100001;"2023\n0100002;2023\n',
    "open_header": b'co_municipio;ano;"rest\nof it',
    "quotes": (
        b'\n \n"co_municipio";ano;no_municipio;;src_file;meta_alfabetizacao\r'
        b'0100001;2023;a"b;1;x;5\r\n0100002;2023;"a""b"c"; 2\n\t\n0100003;2023; "a;3\n""\n;\n'
        b'0100004;2023;"\n\n \n"\n0100005;2023;\x85\x00\x0c'
    ),
}


def write_table(folder: Path, name: str, rows: list[tuple], part: int = 0) -> None:
    """Add one Parquet file to the named input table."""
    columns = [column.split() for column in SCHEMAS[name].split(", ")]
    schema = pa.schema([(column, _ARROW_TYPES[type_]) for column, type_ in columns])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(records, schema)
    (folder / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
    pq.write_table(table, folder / f"{name}.parquet" / f"part-{part}.parquet")


def read_table(data_dir: object, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def make_zip_bytes(
    members: dict[str, bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def make_parquet_bytes(**columns: list) -> bytes:
    buffer = io.BytesIO()
    pq.write_table(pa.table(columns), buffer)
    return buffer.getvalue()


def write_files(folder: Path, files: dict[str, bytes]) -> Path:
    for path, content in files.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(content)
    return folder


def read_files(folder: Path) -> dict[str, bytes]:
    file_paths = (path for path in folder.rglob("*") if path.is_file())
    return {str(path.relative_to(folder)): path.read_bytes() for path in file_paths}


def write_tables(folder: Path) -> None:
    rng = random.Random(7)
    tables = {
        "indicator_lines": _generate_lines(rng, "rates", numbers=2),
        "target_lines": _generate_lines(rng, "targets", numbers=1),
        "literacy_history": _generate_history(rng),
        "municipality_profiles": _generate_profiles(rng),
        "state_regions": [
            ("SP", "Um", "Sul"),
            ("RJ", "Dois", "Sul"),
            ("AC", "Três", "Norte"),
            ("XX", "Sem dados", "Oeste"),
        ],
        "source_archives": _generate_archives(rng),
        "landing_files": _add_timestamps(rng, _generate_landing_files()),
        "lake_objects": _add_timestamps(rng, _generate_lake_objects(rng)),
    }
    for name, rows in tables.items():
        write_table(folder, name, rows)


def generate_feed_file(
    rng: random.Random, measure: str, num_records: int = 40
) -> bytes:
    generators = {
        " Co Município\xa0": lambda: rng.choice(CODES[:12] * 3 + EDGE_CASE_CODES),
        "ANO": lambda: rng.choice(YEARS + EDGE_CASE_YEARS),
    }
    optional_generators = {
        "No.Município": lambda: rng.choice(NAMES),
        "UF": lambda: rng.choice(STATES),
        f"{measure} Alfabetização": lambda: _generate_number(rng),
        "Nº Escolas": lambda: rng.choice(["1", "2", " 7", "", "NA"]),
        "Rede": lambda: rng.choice(["1", "2.50", ""] * 15 + ["Municipal"]),
        "Observação": lambda: rng.choice(REMARKS),
    }
    generators |= {
        header: generate
        for header, generate in optional_generators.items()
        if rng.random() < 0.8
    }
    headers = rng.sample(list(generators), len(generators))

    def format_field(text: str | None) -> str:
        text = text or ""
        needs_quotes = set(text) & set(';"\r\n') or rng.random() < 0.1
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    lines = [";".join(map(format_field, headers))]
    for _ in range(num_records):
        num_fields = rng.choice([len(headers)] * 9 + [2])
        lines.append(
            ";".join(
                format_field(generators[header]()) for header in headers[:num_fields]
            )
        )
        lines += [" "] * (rng.random() < 0.05)
    return rng.choice(["\n", "\r\n", "\r"]).join(lines).encode("latin-1", "replace")


def _generate_number(rng: random.Random) -> str | None:
    return (
        rng.choice(EDGE_CASE_NUMBERS)
        if rng.random() < 0.4
        else str(rng.randrange(401) / 4)
    )


def _generate_timestamp(rng: random.Random) -> datetime:
    return BASE_TIMESTAMP + timedelta(
        hours=rng.randrange(-30, 30, 4), microseconds=rng.randrange(2)
    )


def _generate_lines(rng: random.Random, prefix: str, numbers: int) -> list[tuple]:
    rows = []
    for file_index, num_lines in enumerate([150, 60, 30, 8, 1]):
        for line_number in range(1, num_lines + 1):
            code = rng.choice(CODES[numbers * 3 :][:22] * 2 + EDGE_CASE_CODES)
            dimensions = [
                rng.choice(values)
                for values in (NAMES, [*STATES, ""], YEARS + EDGE_CASE_YEARS)
            ]
            measures = [
                None if num_lines == 8 else _generate_number(rng)
                for _ in range(numbers)
            ]
            line = (
                f"{prefix}_{file_index}.csv",
                line_number,
                code,
                *dimensions,
                *measures,
            )
            rows += [
                (*line, rng.choice(REMARKS), _generate_timestamp(rng))
            ] * rng.choice([1, 1, 1, 2])
    rng.shuffle(rows)
    return rows


def _generate_history(rng: random.Random) -> list[tuple]:
    def generate_percentage() -> float | None:
        valid_value = rng.randrange(401) / 4
        return rng.choice([valid_value] * 9 + [None, 0.0, 100.0, 50.0, -1.0, 150.0])

    rows = []
    for _ in range(260):
        code = rng.choice([*CODES, None, " 0100001", "0100003\n", "12"])
        year = rng.choice([2015, 2017, 2018, 2019, 2020, 2021, 2022] * 3 + [None])
        num_students = rng.choice([None, 0, -5, 10, 200, 3000])
        name = rng.choice(NAMES)
        state = rng.choice(STATES)
        row = (
            code,
            name,
            state,
            year,
            generate_percentage(),
            generate_percentage(),
            num_students,
        )
        rows += [
            (*row, BASE_TIMESTAMP + timedelta(days=rng.randrange(2)))
        ] * rng.choice([1] * 7 + [2])
    return rows


def _generate_profiles(rng: random.Random) -> list[tuple]:
    def randomly_nullify(value: float) -> float | None:
        return None if rng.random() < 0.1 else value

    return [
        (
            code,
            rng.choice(["SP", "SP", "SP", "RJ", "AC", None]),
            randomly_nullify(rng.randrange(10**6)),
            randomly_nullify(rng.randrange(4, 9) / 10),
            randomly_nullify(rng.uniform(0, 100)),
            randomly_nullify(rng.lognormvariate(8, 1)),
        )
        for code in CODES[2:]
    ] + [("9999999", "ZZ", None, None, None, None)]


def _generate_archives(rng: random.Random) -> list[tuple]:
    rates_feed = "indicador_alfabetizacao"
    targets_feed = "metas_compromisso"
    valid_zip = make_zip_bytes(
        {"lost.csv": b"fine", "notes.txt": b"intact"}, zipfile.ZIP_STORED
    )
    archives = [
        (
            rates_feed,
            make_zip_bytes(
                {
                    "d/": b"",
                    "d/a.csv": generate_feed_file(rng, "Taxa"),
                    "leia-me.txt": b"same",
                }
            ),
        ),
        (
            rates_feed,
            make_zip_bytes(
                {
                    "../../revisão 1.csv": generate_feed_file(rng, "Taxa"),
                    "leia-me.txt": b"same",
                }
            ),
        ),
        (
            rates_feed,
            make_zip_bytes(
                {"x/twice.csv": b"1", "y/twice.csv": b"2", "A.CSV": b"", "b.csv": b""}
            ),
        ),
        (
            targets_feed,
            make_zip_bytes(
                {
                    "/a.csv": generate_feed_file(rng, "Meta"),
                    "inner.zip": valid_zip,
                    "n.gz": b"n",
                }
            ),
        ),
        (targets_feed, make_zip_bytes({"only a folder/": b""})),
        (targets_feed, valid_zip.replace(b"intact", b"broken")),
        (targets_feed, valid_zip[:-30]),
        (targets_feed, b""),
    ]
    return [
        (n, feed, "d.zip", _generate_timestamp(rng), content)
        for n, (feed, content) in enumerate(archives)
    ]


def _generate_landing_files() -> dict[str, bytes]:
    return {
        "top.csv": b"no folder",
        "in/1/censo/same.csv": b"same",
        "in/1/censo/same size.csv": b"new!",
        "in/1/censo/longer.xlsx": b"\x00\xff longer",
        "in/1/censo/_empty.csv": b"",
        "in/1/cópia local/revisão %20#[1].csv": b"accents",
        "in/1/censo/twice.csv": b"equal",
        "in/2/deeper/censo/twice.csv": b"equal",
        "in/3/censo/twice.csv": b"other",
        "in/1/censo/SKIPPED.CSV": b"x",
        "in/1/censo/skipped.txt": b"x",
    }


def _generate_lake_objects(rng: random.Random) -> dict[str, bytes]:
    rates_dir = "bronze/indicador_alfabetizacao"
    targets_dir = "bronze/metas_compromisso"
    files = {
        f"{rates_dir}/{name}.csv": content for name, content in EDGE_CASE_FILES.items()
    }
    files |= {
        f"{rates_dir}/taxa {n}.csv": generate_feed_file(rng, "Taxa") for n in range(8)
    }
    files |= {
        f"{targets_dir}/meta {n}.csv": generate_feed_file(rng, "Meta") for n in range(4)
    }
    for edge_case_path in (
        f"{targets_dir}/indicador_alfabetizacao.csv",
        f"old/{rates_dir}/a.csv",
        f"{rates_dir}/a.CSV",
    ):
        files[edge_case_path] = generate_feed_file(rng, "Taxa", 5)
    for name in ("same.csv", "same size.csv", "longer.xlsx", "twice.csv"):
        files[f"bronze/censo/{name}"] = b"same"

    def make_metadata(
        size: object = 2, timestamp: object = "2024-01-01T06:38:40.499212+00:00"
    ) -> bytes:
        return json.dumps(
            {"ingestao_timestamp": timestamp, "tamanho_bytes": size}, indent=2
        ).encode()

    metadata_records = [
        *map(make_metadata, (2, 3, "2", 2.0, True, None)),
        *[
            make_metadata(timestamp=ts)
            for ts in ("2024-01-01T06:38:40-03:00", "2024-01-01T06:38:40Z")
        ],
        *[
            make_metadata(timestamp=ts)
            for ts in ("2024-01-01T06:38:40", "2024-02-30T00:00:00Z", 5)
        ],
        *(
            make_metadata()[:-1],
            make_metadata() + b" {}",
            b"[" + make_metadata() + b"]",
            b"",
        ),
        make_metadata().replace(b"{", b'{"a": "\xe3",'),
    ]
    for n, content in enumerate(metadata_records):
        files |= {
            f"bronze/docs/{n}.txt": b"ab",
            f"bronze/docs/_meta_{n}.txt.json": content,
        }
    files |= {
        "bronze/docs/_meta_gone.json": make_metadata(),
        "bronze/docs/other.json": b"{}",
    }

    silver_partition = "silver/alfabetizacao_integrado/ano=2006/uf=SP"
    return files | {
        f"{silver_partition}/a.parquet": make_parquet_bytes(
            ano=[2007, 2007], taxa_alfabetizacao=[70, 70]
        ),
        f"{silver_partition}/b.parquet": make_parquet_bytes(
            taxa_alfabetizacao=[1.5], uf=["RJ"], other=[1]
        ),
        f"{silver_partition}/c.parquet": make_parquet_bytes(other=[1, 2]),
        f"{silver_partition}/d.parquet.tmp": b"cut short",
    }


def _add_timestamps(rng: random.Random, files: dict[str, bytes]) -> list[tuple]:
    return [
        (path, _generate_timestamp(rng), content) for path, content in files.items()
    ]
