"""Small test tables that cover edge cases. All patients, diagnoses and corrupt files here are synthetic."""

import csv
import io
import random
import zipfile
from datetime import UTC, datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.tiny_model import model_files
from visitprep.schema import SHEET_SCHEMA

_SHEET_FIELDS = [
    (name, pa.int64() if dtype == "bigint" else pa.string())
    for name, dtype in SHEET_SCHEMA.items()
]
_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_VECTOR_TYPE = pa.list_(pa.float32())

SCHEMAS = {
    "treatment_records": [("row_id", pa.int64()), *_SHEET_FIELDS],
    "record_feed": [
        ("message_id", pa.int64()),
        ("row_id", pa.int64()),
        ("edited_at", _TIMESTAMP_TYPE),
        ("received_at", _TIMESTAMP_TYPE),
        *_SHEET_FIELDS,
    ],
    "workbook_files": [
        ("file_id", pa.int64()),
        ("file_name", pa.string()),
        ("file_body", pa.binary()),
    ],
    "csv_files": [
        ("file_id", pa.int64()),
        ("file_name", pa.string()),
        ("file_body", pa.string()),
    ],
    "diagnosis_terms": [("term_id", pa.int64()), ("term", pa.string())],
    "word_vectors": [("word", pa.string()), ("embedding", _VECTOR_TYPE)],
    "encoder_files": [("file_name", pa.string()), ("file_body", pa.binary())],
    "embeddings": [("vec_id", pa.int64()), ("embedding", _VECTOR_TYPE)],
    "orders": [("o_totalprice", pa.float64())],
    "lineitem": [
        (name, pa.float64())
        for name in ("l_quantity", "l_extendedprice", "l_discount", "l_tax")
    ],
    "events": [
        ("event_id", pa.int64()),
        ("event_type", pa.string()),
        ("value", pa.float64()),
    ],
}

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
ZERO_WIDTH_SPACE = "\N{ZERO WIDTH SPACE}"
WALK_IN_PATIENT_ID = 9_999_999_999
START = datetime(2025, 3, 3, 22, tzinfo=UTC)

_WORDS = (
    "bel boyun omuz diz kalça dirsek bilek ağrısı fıtığı sertliği yırtığı burkulması dorsalji dorsaji dorsaljii "
    "lumbago lumbagoo tendinit tendinitt sağ sol inme egzersiz masaj sıcak soğuk lazer l4 a_b"
).split()
_EDGE_CASE_TEXTS = [
    "",
    " ",
    "NA",
    'a "b"\\',
    "x\ny",
    "x\r\ny",
    "\tİnme ",
    "ΟΔΟΣ",
    "ﬁt ²",
    "🦴",
    "${a}'`.",
    "#1",
    "a,,b,a,",
    ",",
]
_VALUES_BY_COLUMN = {
    "age": [-1, 0, 199, *range(20, 70, 3)],
    "sex": ["Kadın", "Erkek", "Kadın", "Erkek", "erkek", "", "Bilinmiyor"],
    "blood_type": ["A Rh+", "0 Rh+", "AB Rh-", "diğer"],
    "nationality": ["Tokelau", "Atlantis", "Atlantis", "d'Ys", "nan", "🦴", "Ｚ"],
    "conditions": [
        "Astım",
        "astım, Hipotirodizm",
        "Hiportiroidizm",
        "hipotirodizm,HIPORTIROIDIZM",
        "Astımm",
        *_EDGE_CASE_TEXTS,
    ],
    "department": [
        "Fizik (2. Kat)",
        "Nöroloji,Göz",
        "`Acil`",
        "Bilinmiyor",
        "${x}",
        'a"\nb',
    ],
    "allergies": [
        *(
            "POLENN",
            "polen, toz",
            "polen,toz",
            "Polan",
            "Volteren,GRİPİN",
            "Voltaren,Volteren",
            "Yer Fıstığı",
            "ＴＯＺ",
        ),
        *(
            f"Toz{NO_BREAK_SPACE}Sucuk",
            f"{ZERO_WIDTH_SPACE}toz",
            "novalgin,toz",
            "Po\N{COMBINING DIAERESIS}len",
            *_EDGE_CASE_TEXTS,
        ),
    ],
    "sessions": [
        "15 Seans",
        "15 Seans",
        "10 Seans",
        "1 Seans",
        "2 Seans",
        "9 Seans",
        "15 seans",
        "3,5 Seans",
        "",
        "nan",
    ],
    "duration": [
        *["20 Dakika", "5 Dakika", "15 Dakika"] * 6,
        *(
            "20",
            f" 020{NO_BREAK_SPACE}Dakika ",
            "-5 Dakika",
            "+600Dakika",
            "20 dk",
            "7,5 Dakika",
            "Dakika",
            "４ Dakika",
            "1" * 19,
        ),
    ],
}


def make_record(row_id: int, **fields) -> dict:
    """Build a treatment record, defaulting unspecified fields to null."""
    return {"row_id": row_id, **dict.fromkeys(SHEET_SCHEMA), **fields}


def write_table(path: Path, table_name: str, rows: list[dict]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, pa.schema(SCHEMAS[table_name])), path)
    return str(path)


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    for name, rows in tables.items():
        write_table(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


def empty_tables() -> dict[str, list[dict]]:
    """Return all tables with no rows, except ``encoder_files``, which holds the model files."""
    return dict.fromkeys(SCHEMAS, []) | {"encoder_files": _encoder_files()}


def _encoder_files() -> list[dict]:
    rng = random.Random(8)
    vectors = {
        token: [rng.random() for _ in range(768)]
        for token in ("[UNK]", "[CLS]", "[SEP]", *_WORDS)
    }
    return [
        {"file_name": name, "file_body": body}
        for name, body in model_files(vectors).items()
    ]


def edge_case_tables() -> dict[str, list[dict]]:
    """Build all tables with nulls, duplicates, unusual text and key skew (one patient has a third of the records)."""
    rng = random.Random(7)
    sheet_rows = _generate_sheet_rows(rng, 760)
    records = [
        {"row_id": 70_000 * (index - 5), **fields}
        for index, fields in enumerate(sheet_rows[:400])
    ]
    rng.shuffle(records)

    def random_vector() -> list[float]:
        return [rng.gauss(0.5, 1 + dimension / 8) for dimension in range(64)]

    def random_float() -> float | None:
        return rng.choice(
            [
                None,
                float("nan"),
                float("inf"),
                -0.0,
                0.0,
                1e6,
                *(rng.gauss(9, 4) for _ in range(20)),
            ]
        )

    invalid_vectors = [[1.0] * 63, [float("nan")] * 64, [None, *[1.0] * 63], []]
    vectors = [*invalid_vectors, *(random_vector() for _ in _WORDS[4:])]
    return {
        "treatment_records": records,
        "record_feed": _generate_messages(
            rng, sheet_rows[400:560], [row["row_id"] for row in records[:30]]
        ),
        "workbook_files": _build_file_rows(_build_sample_workbooks(sheet_rows[560:])),
        "csv_files": _build_file_rows(_exports(sheet_rows[560:640])),
        "diagnosis_terms": [
            {"term_id": 50 - index, "term": term}
            for index, term in enumerate(
                [
                    "dorsalji",
                    "",
                    "Lumbago",
                    "dorsaljii",
                    "tendinit",
                    "ağrısı",
                    "tendinit",
                    "b",
                ]
            )
        ],
        "word_vectors": [
            {"word": word, "embedding": vector}
            for word, vector in [*zip(_WORDS, vectors), ("", random_vector())]
        ],
        "encoder_files": _encoder_files(),
        "embeddings": [
            {"vec_id": index, "embedding": vector}
            for index, vector in enumerate([None, *vectors, *vectors[:9]])
        ],
        "orders": [{"o_totalprice": random_float()} for _ in range(300)],
        "lineitem": [
            {
                "l_quantity": random_float(),
                "l_extendedprice": random_float(),
                "l_discount": 0.1,
                "l_tax": None,
            }
            for _ in range(300)
        ],
        "events": [
            {
                "event_id": index // 2,
                "event_type": rng.choice(["a", "A", "", None]),
                "value": random_float(),
            }
            for index in range(300)
        ],
    }


def _generate_sheet_rows(rng: random.Random, n_rows: int) -> list[dict]:
    def random_phrase() -> str:
        return (
            rng.choice([" ", ", ", ",", "  "])
            .join(rng.sample(_WORDS, rng.randint(1, 3)))
            .capitalize()
        )

    choices = {
        **_VALUES_BY_COLUMN,
        "diagnoses": [
            *(random_phrase() for _ in range(50)),
            "Diğer",
            f"{ZERO_WIDTH_SPACE} Diğer",
            "SAĞ",
            "diger,sag",
            " ".join(_WORDS * 20),
            *_EDGE_CASE_TEXTS,
        ],
        "treatment": [*(random_phrase() for _ in range(70)), *_EDGE_CASE_TEXTS],
        "sites": [
            *(random_phrase() for _ in range(40)),
            *_EDGE_CASE_TEXTS,
            *[None] * 30,
        ],
    }
    rows = []
    while len(rows) < n_rows:
        row = {
            name: None if rng.random() < 0.15 else rng.choice(values)
            for name, values in choices.items()
        }
        for _ in range(rng.choice([1, 1, 1, 2, 3])):
            rows.append(
                {
                    **row,
                    "patient_id": (
                        WALK_IN_PATIENT_ID
                        if rng.random() < 1 / 3
                        else rng.randint(-3, 110)
                    ),
                }
            )
    return rows[:n_rows]


def _generate_messages(
    rng: random.Random, sheet_rows: list[dict], existing_row_ids: list[int]
) -> list[dict]:
    messages = [
        {
            "message_id": index,
            "row_id": rng.choice([*existing_row_ids, *range(1, 80)]),
            "edited_at": START + timedelta(hours=rng.choice([0, 1, 2, 25, 26, 200])),
            "received_at": START + timedelta(hours=200, minutes=index),
            **fields,
            **rng.choice(
                [
                    {},
                    {},
                    {},
                    {"department": "Yeni"},
                    {"allergies": "Kedi, kedi"},
                    {"patient_id": 500 + index % 4},
                ]
            ),
        }
        for index, fields in enumerate(sheet_rows)
    ]
    messages += rng.choices(messages, k=30)
    rng.shuffle(messages)
    return messages


def _build_file_rows(bodies: list) -> list[dict]:
    files = [
        {"file_id": 10 * index, "file_name": "same name", "file_body": body}
        for index, body in enumerate(bodies)
    ]
    return files[::-1]


def _build_grid(rows: list[dict], header: list[str]) -> list[list]:
    return [header, *([row.get(name, "extra") for name in header] for row in rows)]


def _numeric_edge_case_rows(base_row: dict) -> list[dict]:
    return [
        {**base_row, "age": age, "patient_id": patient_id}
        for age, patient_id in [
            ("41.0", "+7"),
            ("2.5", "x"),
            ("?", "5.0"),
            ("4\n", "N/A"),
        ]
    ]


def _build_sample_workbooks(rows: list[dict]) -> list[bytes]:
    columns = list(SHEET_SCHEMA)
    na_row = dict.fromkeys(columns, "N/A")
    invalid_row = {**dict.fromkeys(columns), "age": "?"}
    standard_workbook = build_workbook(_build_grid(rows[:120], columns))
    edge_case_workbook = build_workbook(
        _build_grid(
            [*rows[120:], na_row, invalid_row, *_numeric_edge_case_rows(rows[0])],
            ["note", *columns[::-1]],
        )
    )
    return [
        standard_workbook,
        edge_case_workbook,
        standard_workbook,
        standard_workbook[:-30],
        b"",
        b"a,b",
        build_workbook(_build_grid(rows[:3], columns[2:])),
        build_workbook([columns]),
        build_workbook([]),
        b"",
    ]


def _exports(rows: list[dict]) -> list[str]:
    columns = list(SHEET_SCHEMA)
    ragged_grid = [
        *_build_grid(_numeric_edge_case_rows(rows[0]), columns),
        [],
        [1, 2],
        [""],
        [1] * 14,
        columns,
    ]
    return [
        to_csv_text(_build_grid(rows[:40], columns)),
        "\N{ZERO WIDTH NO-BREAK SPACE}\r\n"
        + to_csv_text(_build_grid(rows[40:], ["note", *columns[::-1]]), "\r\n"),
        to_csv_text(ragged_grid).rstrip("\n"),
        to_csv_text(
            [
                ["a", "b", "", "a", "NA"],
                [1, "1e3", None, ".", 7],
                [-2, ".5", "NA", 1, "1" * 19],
            ]
        ),
        to_csv_text([columns]),
        "",
    ]


def to_csv_text(grid: list[list], line_terminator: str = "\n") -> str:
    buffer = io.StringIO(newline="")
    csv.writer(buffer, lineterminator=line_terminator).writerows(grid)
    return buffer.getvalue()


def build_workbook(grid: list[list]) -> bytes:
    """Build an XLSX workbook of numbers and inline strings, omitting cells that are ``None``."""

    def render_cell(address: str, value) -> str:
        if isinstance(value, str):
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value, {"\r": "&#13;"})}</t></is></c>'
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    rows = (
        f'<row r="{row_num}">{"".join(render_cell(f"{chr(65 + n)}{row_num}", value) for n, value in enumerate(row))}</row>'
        for row_num, row in enumerate(grid, 1)
    )
    return workbook_from_xml("".join(rows))


def workbook_from_xml(rows_xml: str, shared_strings: str = "") -> bytes:
    """Build an XLSX workbook with ``rows_xml`` in its first sheet, stored after an empty draft sheet in the ZIP."""
    base_uri = "http://schemas.openxmlformats.org"
    main_xmlns = f'xmlns="{base_uri}/spreadsheetml/2006/main"'
    rels_ns = f"{base_uri}/officeDocument/2006/relationships"

    def render_relationships(*targets: tuple[str, str]) -> str:
        entries = (
            f'<Relationship Id="r{n}" Type="{rels_ns}/{rel_type}" Target="{target}"/>'
            for n, (rel_type, target) in enumerate(targets)
        )
        return f'<Relationships xmlns="{base_uri}/package/2006/relationships">{"".join(entries)}</Relationships>'

    sheets_xml = '<sheet name="Records" r:id="r1"/><sheet name="Draft" r:id="r0"/>'
    parts = {
        "_rels/.rels": render_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook {main_xmlns} xmlns:r="{rels_ns}"><sheets>{sheets_xml}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": render_relationships(
            ("worksheet", "draft.xml"),
            ("worksheet", "/xl/rows.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/draft.xml": f"<worksheet {main_xmlns}><sheetData/></worksheet>",
        "xl/rows.xml": f"<worksheet {main_xmlns}><sheetData>{rows_xml}</sheetData></worksheet>",
        "xl/sharedStrings.xml": f"<sst {main_xmlns}>{shared_strings}</sst>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in parts.items():
            archive.writestr(zipfile.ZipInfo(name), content, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()
