"""Brute-force reference implementations of queries that SQL cannot express. They share no logic with the library."""

import csv
import io
import math
import re
import statistics
import unicodedata
import zipfile
from collections import Counter, defaultdict
from functools import cache, cached_property
from hashlib import md5
from itertools import combinations
from xml.dom import minidom

import numpy as np
import pyarrow.parquet as pq

from visitprep.plans.conventions import (
    ALLERGENS,
    BASELINE_CATEGORIES,
    DIAGNOSIS_REPLACEMENTS,
    DEFAULT_FILL_VALUES,
    MISSPELT_INDICATORS,
    SESSION_LEVELS,
)
from visitprep.schema import ANONYMOUS_COLUMNS, SHEET_SCHEMA
from visitprep.sources.deliveries import MISSING_MARKERS

TEXT_COLUMNS = ("diagnoses", "treatment", "sites")
PATIENT_COLUMNS = ("sex", "blood_type", "conditions", "allergies")
IMPUTATION_RULES = [
    ("diagnoses", ["treatment"]),
    ("department", ["treatment"]),
    ("sites", ["diagnoses", "treatment"]),
    ("sites", ["patient_id", "treatment"]),
]


def group_rows(rows, *keys) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def non_null_values(rows, column) -> list:
    return [row[column] for row in rows if row[column] is not None]


def select_columns(row, *names) -> dict:
    return {name: row[name] for name in names}


@cache
def similar(a: str, b: str, threshold: int) -> bool:
    min_score = threshold * (len(a) + len(b))
    if (
        200 * min(len(a), len(b)) < min_score
        or 200 * sum(min(a.count(c), b.count(c)) for c in set(a)) < min_score
    ):
        return False
    lcs = [0] * (len(b) + 1)
    for char_a in a:
        prev_lcs, lcs = lcs, [0]
        for index, char_b in enumerate(b):
            lcs.append(
                prev_lcs[index] + 1
                if char_a == char_b
                else max(lcs[-1], prev_lcs[index + 1])
            )
    return 200 * lcs[-1] >= min_score


def find_connected_components(edges) -> set[frozenset]:
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    components = set()
    while neighbours:
        component = set()
        frontier = {next(iter(neighbours))}
        while frontier:
            component |= frontier
            frontier = set().union(*map(neighbours.pop, frontier)) - component
        components.add(frozenset(component))
    return components


@cache
def respell(word: str, terms: tuple[str, ...], threshold: int) -> str:
    return [*(term for term in terms if similar(word, term, threshold)), word][0]


def correct_allergy_spelling(cell, threshold):
    return cell and " ".join(
        respell(word, ALLERGENS, threshold) for word in cell.lower().split()
    )


def normalize_cell(cell):
    decomposed = unicodedata.normalize("NFKD", cell or "")
    return (
        cell
        and decomposed.translate(
            {ord(c): None for c in decomposed if unicodedata.combining(c)}
        )
        .lower()
        .strip()
    )


def pieces(cell, keep_empty=False) -> list[str]:
    return [
        part.strip() for part in (cell or "").split(",") if keep_empty or part.strip()
    ]


def assign_splits(rows) -> list[dict]:
    shuffled_ids = sorted(
        {row["patient_id"] for row in rows},
        key=lambda patient: md5(f"42:{patient}".encode()).hexdigest(),
    )
    test_ids = set(shuffled_ids[: (3 * len(shuffled_ids) + 9) // 10])
    return [
        {**row, "side": "test" if row["patient_id"] in test_ids else "train"}
        for row in rows
    ]


def get_train_rows(rows) -> list[dict]:
    return [row for row in rows if row["side"] == "train"]


def fit_modes(rows, chained=True) -> list[dict]:
    rows, mode_tables = [dict(row) for row in rows], []
    for column, keys in IMPUTATION_RULES:
        value_counts = {
            key: Counter(non_null_values(group, column))
            for key, group in group_rows(rows, *keys).items()
            if None not in key
        }
        mode_tables.append(
            {
                key: max(sorted(counts), key=counts.get)
                for key, counts in value_counts.items()
                if counts
            }
        )
        if chained:
            impute_modes(rows, [(column, keys)], mode_tables[-1:])
    return mode_tables


def impute_modes(rows, rules, mode_tables) -> None:
    for (column, keys), table in zip(rules, mode_tables):
        for row in rows:
            if row[column] is None:
                row[column] = table.get(tuple(row[key] for key in keys))


def clean(rows, modes) -> list[dict]:
    return [
        retained_row
        for status, retained_row in trace_cleaning(rows, modes).values()
        if status == "kept"
    ]


def trace_cleaning(rows, modes) -> dict[int, tuple[str, dict | None]]:
    """Map each row ID to its cleaning status and the row retained after deduplication, if any."""
    rows = sorted((dict(row) for row in rows), key=lambda row: row["row_id"])
    for row in rows:
        row["allergies"] = normalize_cell(
            correct_allergy_spelling(row["allergies"], 85)
        )
    for visits in group_rows(rows, "patient_id").values():
        for column in PATIENT_COLUMNS:
            if distinct_values := list(dict.fromkeys(non_null_values(visits, column))):
                for row in visits:
                    if column in ("conditions", "allergies"):
                        row[column] = ",".join(distinct_values)
                    elif row[column] is None:
                        row[column] = distinct_values[0]
    impute_modes(rows, IMPUTATION_RULES, modes)
    unique_rows, lineage = {}, {}
    for row in rows:
        digits = (row.pop("duration") or "").replace("Dakika", "").strip()
        if (row["diagnoses"], row["sites"]) == (None, None):
            lineage[row["row_id"]] = ("dropped", None)
        elif not re.fullmatch("[+-]?[0-9]{1,18}", digits):
            lineage[row["row_id"]] = ("no_minutes", None)
        else:
            row |= {
                column: fill_value
                for column, fill_value in DEFAULT_FILL_VALUES.items()
                if row[column] is None
            }
            row["minutes"] = int(digits)
            del row["patient_id"]
            retained_row = unique_rows.setdefault(
                tuple(value for name, value in row.items() if name != "row_id"), row
            )
            lineage[row["row_id"]] = (
                "kept" if retained_row is row else "merged",
                retained_row,
            )
    return lineage


class ReferencePCA:
    """PCA with 15 components, computed by singular value decomposition of all rows."""

    def __init__(self, vectors):
        vectors = np.array(vectors, float).reshape(-1, 64)
        self.mean = vectors.mean(axis=0) if len(vectors) else np.zeros(64)
        centred = np.vstack([vectors - self.mean, np.zeros((15, 64))])
        _, singular_values, axes = np.linalg.svd(centred, full_matrices=False)
        variances = singular_values**2 / max(len(vectors) - 1, 1)
        self.total = variances.sum()
        self.variances = [
            float(variance) if variance >= 1e-9 else 0.0 for variance in variances[:15]
        ]
        self.axes = np.array(
            [
                axis * np.sign(max(axis, key=abs)) * (v > 0)
                for axis, v in zip(axes, self.variances)
            ]
        )

    def scores(self, vector) -> list[float]:
        return (self.axes @ (np.array(vector) - self.mean)).tolist()


def is_valid_vector(vector) -> bool:
    return (
        vector is not None
        and len(vector) == 64
        and all(x is not None and math.isfinite(x) for x in vector)
    )


def candidate_flags(row) -> set[str]:
    flags = {
        f"{c}_{'nan' if row[c] is None else row[c]}"
        for c, baseline in BASELINE_CATEGORIES.items()
        if row[c] != baseline
    }
    return flags | {
        f"{c}_{label.lower()}"
        for c in ("allergies", "conditions")
        for label in pieces(row[c])
    }


class TrainingState:
    """Cleaned rows from both splits, plus the preprocessing state fitted on the train split."""

    def __init__(self, rows, embed, modes=None):
        self.embed = embed
        self.modes = modes or fit_modes(get_train_rows(rows))
        self.cleaned = clean(rows, self.modes)
        self.train = get_train_rows(self.cleaned)
        self.flags = set().union(*map(candidate_flags, self.train))
        self.components = {
            column: ReferencePCA([embed(row[column]) for row in self.train])
            for column in TEXT_COLUMNS
        }
        self.scales = dict.fromkeys(("age", "minutes"), (None, None))
        for column in self.scales:
            if values := non_null_values(self.train, column):
                self.scales[column] = (
                    statistics.fmean(values),
                    statistics.pstdev(values) or 1.0,
                )

    def features(self, row, *keys) -> dict:
        return {
            **select_columns(row, *keys),
            **{
                f"{c}_scaled": (
                    None if None in (row[c], mean) else (row[c] - mean) / scale
                )
                for c, (mean, scale) in self.scales.items()
            },
            "flags": sorted(
                MISSPELT_INDICATORS.get(name, name)
                for name in candidate_flags(row) & self.flags
            ),
            **{
                f"{column}_emb": self.components[column].scores(self.embed(row[column]))
                for column in TEXT_COLUMNS
            },
            "target": (
                SESSION_LEVELS.index(row["sessions"])
                if row["sessions"] in SESSION_LEVELS
                else None
            ),
        }


def make_outlier_predicate(values, lower_quantile):
    low, high = (
        np.quantile(values, [lower_quantile, 1 - lower_quantile])
        if values
        else (math.nan, math.nan)
    )
    margin = 1.5 * (high - low)
    return lambda value: value is not None and bool(
        value < low - margin or value > high + margin
    )


def upper_tail(log_density, start: float) -> float:
    """Integrate a density from ``start`` to infinity on a log-spaced grid."""
    log_offsets = np.linspace(-60, 40, 200_001)
    area = float(
        np.trapezoid(
            np.exp(log_density(start + np.exp(log_offsets)) + log_offsets), log_offsets
        )
    )
    return area if area >= 1e-100 else 0.0


def chi_square_tail(statistic, dof):
    half_dof = dof / 2
    return upper_tail(
        lambda x: (half_dof - 1) * np.log(x)
        - x / 2
        - half_dof * math.log(2)
        - math.lgamma(half_dof),
        statistic,
    )


def two_sided_t_tail(statistic, dof):
    log_scale = (
        math.log(2)
        + math.lgamma((dof + 1) / 2)
        - math.lgamma(dof / 2)
        - math.log(dof * math.pi) / 2
    )
    return upper_tail(
        lambda x: log_scale - (dof + 1) / 2 * np.log1p(x * x / dof), abs(statistic)
    )


def read_sheet_grid(body: bytes) -> dict[int, dict[str, str]] | None:
    """Read the first sheet as ``{row number: {column letter: text}}``, or ``None`` if the file is not a ZIP archive."""
    if not zipfile.is_zipfile(io.BytesIO(body)):
        return None
    archive = zipfile.ZipFile(io.BytesIO(body))

    def find_elements(part, tag):
        return (
            minidom.parseString(archive.read(part)).getElementsByTagName(tag)
            if part in archive.namelist()
            else []
        )

    def get_text(element, tag):
        return "".join(
            node.data
            for inner in element.getElementsByTagName(tag)
            for node in inner.childNodes
        )

    def get_cell_value(cell):
        cell_type = cell.getAttribute("t")
        return (
            ""
            if cell_type == "e"
            else (
                shared_strings[int(get_text(cell, "v"))]
                if cell_type == "s"
                else get_text(cell, "t") + get_text(cell, "v")
            )
        )

    shared_strings = [
        get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    targets = {
        relationship.getAttribute("Id"): relationship.getAttribute("Target")
        for relationship in find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    }
    sheet_path = "xl/" + targets[
        find_elements("xl/workbook.xml", "sheet")[0].getAttribute("r:id")
    ].removeprefix("/xl/")
    return {
        int(row.getAttribute("r")): {
            re.sub(r"\d", "", cell.getAttribute("r")): get_cell_value(cell)
            for cell in row.childNodes
        }
        for row in find_elements(sheet_path, "row")
    }


def cast_cells(cells: dict) -> dict:
    row = {
        name: None if cells.get(name) in MISSING_MARKERS else cells.get(name)
        for name in SHEET_SCHEMA
    }
    for name in ("patient_id", "age"):
        match = re.fullmatch(r"([+-]?[0-9]{1,18})(\.0)?", row[name] or "")
        row[name] = match and int(match[1])
    return row


class Expected:
    """Expected query results for a data directory, with one method per query."""

    def __init__(self, data_dir: str):
        self.table = cache(
            lambda name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        )
        self.embed = cache(self._embed)

    @cached_property
    def records(self):
        return sorted(self.table("treatment_records"), key=lambda row: row["row_id"])

    @cached_property
    def messages(self):
        distinct = {row["message_id"]: row for row in self.table("record_feed")}
        return sorted(
            distinct.values(), key=lambda row: (row["edited_at"], row["message_id"])
        )

    @cached_property
    def vectors(self):
        return {
            row["word"]: row["embedding"]
            for row in self.table("word_vectors")
            if is_valid_vector(row["embedding"])
        }

    @cached_property
    def training(self):
        return TrainingState(assign_splits(self.records), self.embed)

    def _embed(self, cell):
        word_vectors = [
            self.vectors[word]
            for word in re.findall(r"\w+", (cell or "").lower())
            if word in self.vectors
        ]
        return np.mean(word_vectors, axis=0) if word_vectors else np.zeros(64)

    def read_workbooks(self):
        for file in self.table("workbook_files"):
            grid = read_sheet_grid(file["file_body"]) or {}
            column_letters = {
                name: letter for letter, name in reversed(grid.pop(1, {}).items())
            }
            for row_number, row in (
                grid.items() if column_letters.keys() >= SHEET_SCHEMA.keys() else ()
            ):
                cells = {
                    name: row.get(column_letters[name], "") for name in SHEET_SCHEMA
                }
                if set(cells.values()) - set(MISSING_MARKERS):
                    yield {
                        "file_id": file["file_id"],
                        "sheet_row": row_number,
                        **cast_cells(cells),
                    }

    def workbook_audit(self):
        rows_by_file = group_rows(self.read_workbooks(), "file_id")
        files_by_body = group_rows(self.table("workbook_files"), "file_body")
        for file in self.table("workbook_files"):
            grid = read_sheet_grid(file["file_body"])
            rows = rows_by_file[file["file_id"],]
            missing_columns = (
                []
                if grid is None
                else sorted(SHEET_SCHEMA.keys() - grid.get(1, {}).values())
            )
            original_id = min(
                non_null_values(files_by_body[file["file_body"],], "file_id")
            )
            yield {
                "file_id": file["file_id"],
                "status": (
                    "unreadable"
                    if grid is None
                    else (
                        "bad_header" if missing_columns else "ok" if rows else "no_rows"
                    )
                ),
                "missing_columns": missing_columns,
                "n_rows": len(rows),
                "n_without_patient": len(rows)
                - len(non_null_values(rows, "patient_id")),
                "copy_of": None if original_id == file["file_id"] else original_id,
            }

    def _exports(self):
        for file in self.table("csv_files"):
            text = io.StringIO(
                file["file_body"].removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}"),
                newline="",
            )
            header, *records = [line for line in csv.reader(text) if line] or [[]]
            padded = {
                n: [*cells, *[""] * (len(header) - len(cells))]
                for n, cells in enumerate(records, 1)
            }
            yield file["file_id"], header, {
                n: cells for n, cells in padded.items() if len(cells) == len(header)
            }

    def read_csv(self):
        for file_id, header, records in self._exports():
            for record_no, cells in (
                records.items() if SHEET_SCHEMA.keys() <= set(header) else ()
            ):
                yield {
                    "file_id": file_id,
                    "record_no": record_no,
                    **cast_cells(dict(zip(header, cells))),
                }

    def infer_csv_schema(self):
        for file_id, header, records in self._exports():
            for index, name in enumerate(header):
                cells = [record[index] for record in records.values()]
                non_missing = [cell for cell in cells if cell not in MISSING_MARKERS]
                all_integers = all(
                    re.fullmatch("[+-]?[0-9]{1,18}", cell) for cell in cells
                )
                all_numeric = all(
                    re.fullmatch(
                        r"[+-]?(?=\.?\d)\d*\.?\d*([eE][+-]?\d+)?", cell, re.ASCII
                    )
                    for cell in non_missing
                )
                yield {
                    "file_id": file_id,
                    "field_no": index + 1,
                    "column_name": name,
                    "inferred_type": (
                        "bigint"
                        if cells and all_integers
                        else "double" if cells and all_numeric else "string"
                    ),
                    "n_cells": len(cells),
                    "n_missing": len(cells) - len(non_missing),
                }

    def normalize_text(self):
        for row in self.records:
            yield {
                "row_id": row["row_id"],
                **{
                    c: normalize_cell(row[c])
                    for c in ("allergies", "diagnoses", "treatment")
                },
            }

    def fuzzy_canonicalize(self):
        for row in self.records:
            yield {
                "row_id": row["row_id"],
                **{
                    f"allergies_{t}": correct_allergy_spelling(row["allergies"], t)
                    for t in (85, 80)
                },
            }

    def fuzzy_dictionary_match(self):
        terms = tuple(
            row["term"]
            for row in sorted(
                self.table("diagnosis_terms"), key=lambda row: row["term_id"]
            )
        )
        for row in self.records:
            labels = [label.lower().split() for label in pieces(row["diagnoses"])]
            corrected = [
                [respell(word, terms, 85) for word in label] for label in labels
            ]
            yield {
                "row_id": row["row_id"],
                "diagnoses": row["diagnoses"] and ",".join(map(" ".join, corrected)),
                "n_changed": sum(
                    respell(word, terms, 85) != word
                    for label in labels
                    for word in label
                ),
            }

    def spelling_variant_clusters(self):
        for column in ("conditions", "allergies", "diagnoses"):
            pairs = {
                (label, row["patient_id"])
                for row in self.records
                for label in pieces(normalize_cell(row[column]))
            }
            patient_counts = Counter(label for label, _ in pairs)
            edges = [
                pair
                for pair in combinations(patient_counts, 2)
                if similar.__wrapped__(*pair, 85)
            ]
            for members in find_connected_components(
                [*edges, *zip(patient_counts, patient_counts)]
            ):
                cluster_fields = {
                    "canonical": max(sorted(members), key=patient_counts.get),
                    "group_size": len(members),
                }
                for label in members:
                    yield {
                        "column_name": column,
                        "label": label,
                        "patients": patient_counts[label],
                        **cluster_fields,
                    }

    @staticmethod
    def _diagnoses(row):
        cell = (
            "bilinmiyor"
            if row["diagnoses"] is None
            else normalize_cell(row["diagnoses"])
        )
        return {
            "diagnoses": DIAGNOSIS_REPLACEMENTS.get(cell, cell),
            "replaced": cell in DIAGNOSIS_REPLACEMENTS,
        }

    def replace_values(self):
        return (
            {"row_id": row["row_id"], **self._diagnoses(row)} for row in self.records
        )

    def _sexes(self, rows) -> dict[tuple, str]:
        """Return the minimum non-null ``sex`` value for each (column, label, patient) key."""
        sex_by_key = {}
        for row in sorted(
            (row for row in rows if row["sex"] is not None), key=lambda row: row["sex"]
        ):
            allergies = (
                "yok"
                if row["allergies"] is None
                else normalize_cell(correct_allergy_spelling(row["allergies"], 80))
            )
            conditions = (
                "yok" if row["conditions"] is None else row["conditions"].lower()
            )
            for column, labels in [
                ("allergies", pieces(allergies, keep_empty=True)),
                ("conditions", pieces(conditions, keep_empty=True)),
                ("diagnoses", pieces(self._diagnoses(row)["diagnoses"])),
            ]:
                for label in labels:
                    sex_by_key.setdefault(
                        (column, label, row["patient_id"]), row["sex"]
                    )
        return sex_by_key

    def label_prevalence(self, rows=None):
        counts = Counter(
            key[:2] for key in self._sexes(self.records if rows is None else rows)
        )
        return [
            {"column_name": column, "label": label, "patients": n}
            for (column, label), n in counts.items()
        ]

    def label_prevalence_by_group(self):
        counts = Counter(
            (*key[:2], sex)
            for key, sex in self._sexes(self.records).items()
            if key[0] != "diagnoses"
        )
        return [
            dict(zip(("column_name", "label", "sex"), key), patients=n)
            for key, n in counts.items()
        ]

    def top_k_labels(self):
        ranking = sorted(
            (-row["patients"], row["label"])
            for row in self.label_prevalence()
            if row["column_name"] == "diagnoses"
        )
        return [
            {"label": label, "patients": -n, "place": rank}
            for rank, (n, label) in enumerate(ranking[:30], 1)
        ]

    def filter_top_labels(self):
        top_labels = non_null_values(self.top_k_labels(), "label")
        for (column, label, patient), sex in self._sexes(self.records).items():
            if column == "diagnoses" and label in top_labels:
                yield {"patient_id": patient, "label": label, "sex": sex}

    def pca_reduce(self):
        rows = [
            row for row in self.table("embeddings") if is_valid_vector(row["embedding"])
        ]
        pca = ReferencePCA(non_null_values(rows, "embedding"))
        return [
            {"vec_id": row["vec_id"], "scores": pca.scores(row["embedding"])}
            for row in rows
        ]

    @cached_property
    def raw_components(self):
        train_rows = get_train_rows(assign_splits(self.records))
        return {
            column: ReferencePCA([self.embed(row[column]) for row in train_rows])
            for column in TEXT_COLUMNS
        }

    def embed_text_columns(self):
        for row in assign_splits(self.records):
            yield select_columns(row, "row_id", "side") | {
                f"{c}_emb": self.raw_components[c].scores(self.embed(row[c]))
                for c in TEXT_COLUMNS
            }

    def pca_components(self):
        for column, pca in self.raw_components.items():
            for index, variance in enumerate(pca.variances):
                yield {
                    "column_name": column,
                    "component": index,
                    "variance": variance,
                    "share": variance and variance / pca.total,
                    "cumulative_share": variance
                    and sum(pca.variances[: index + 1]) / pca.total,
                    "loadings": pca.axes[index].tolist(),
                }

    def _against(self, data_type):
        """For each column pair, yield the second column's non-null values, split by whether the first is null."""
        for column in SHEET_SCHEMA:
            null_rows = [row for row in self.records if row[column] is None]
            non_null_rows = [row for row in self.records if row[column] is not None]
            for other in (
                name
                for name in SHEET_SCHEMA
                if SHEET_SCHEMA[name] == data_type and name != column
            ):
                yield {"column_name": column, "other_column": other}, non_null_values(
                    null_rows, other
                ), non_null_values(non_null_rows, other)

    def missingness_chi2(self):
        for pair, *groups in self._against("string"):
            values = set().union(*groups)
            if all(groups) and len(values) > 1:
                observed = np.array(
                    [
                        [counts[value] for value in values]
                        for counts in map(Counter, groups)
                    ]
                )
                expected = (
                    np.outer(observed.sum(axis=1), observed.sum(axis=0))
                    / observed.sum()
                )
                deviations = np.maximum(
                    abs(observed - expected) - (0.5 if len(values) == 2 else 0), 0
                )
                statistic = float((deviations**2 / expected).sum())
                dof = len(values) - 1
                yield dict(
                    pair,
                    n=int(observed.sum()),
                    statistic=statistic,
                    dof=dof,
                    p_value=chi_square_tail(statistic, dof),
                )

    def missingness_welch(self):
        for pair, a, b in self._against("bigint"):
            if min(len(a), len(b)) < 2:
                continue
            mean_diff = statistics.mean(a) - statistics.mean(b)
            squared_std_errors = [
                statistics.variance(group) / len(group) for group in (a, b)
            ]
            result = {
                "statistic": None,
                "dof": None,
                "p_value": 0.0 if mean_diff else None,
            }
            if any(squared_std_errors):
                t = mean_diff / math.sqrt(sum(squared_std_errors))
                dof = sum(squared_std_errors) ** 2 / (
                    squared_std_errors[0] ** 2 / (len(a) - 1)
                    + squared_std_errors[1] ** 2 / (len(b) - 1)
                )
                result = {
                    "statistic": t,
                    "dof": dof,
                    "p_value": two_sided_t_tail(t, dof),
                }
            yield {**pair, "n_missing": len(a), "n_present": len(b), **result}

    def mcar_screen(self):
        tests = group_rows(
            [*self.missingness_chi2(), *self.missingness_welch()], "column_name"
        )
        for column, data_type in SHEET_SCHEMA.items():
            p_values = non_null_values(tests[column,], "p_value")
            result = {
                "p_value": min(p_values, default=None),
                "not_random": min(p_values) <= 0.05 if p_values else None,
            }
            yield {
                "column_name": column,
                "data_type": data_type,
                "n_tests": len(p_values),
                **result,
            }

    def exploration_report_job(self):
        for row in self.mcar_screen():
            values = non_null_values(self.records, row["column_name"])
            n_distinct = len(set(values))
            if row["data_type"] == "string":
                kind = "high_cardinality" if n_distinct > 40 else "categorical"
            else:
                kind = (
                    "categorical"
                    if n_distinct < 10
                    else "key" if row["column_name"] == "patient_id" else "numeric"
                )
            yield select_columns(
                row, "column_name", "data_type", "p_value", "not_random"
            ) | {
                "kind": kind,
                "n_rows": len(self.records),
                "n_missing": len(self.records) - len(values),
                "n_distinct": n_distinct,
                "has_outliers": (
                    any(map(make_outlier_predicate(values, 0.25), values))
                    if kind == "numeric"
                    else None
                ),
            }

    def split_job(self):
        return assign_splits(
            [row for row in self.read_workbooks() if row["patient_id"] is not None]
        )

    def clean_records_job(self):
        return self.training.cleaned

    def record_lineage(self):
        def get_content_key(row):
            return tuple(
                value for name, value in row.items() if name not in ("row_id", "side")
            )

        rows = assign_splits(self.records)
        lineage = trace_cleaning(rows, self.training.modes)
        train_ids_by_content = {
            get_content_key(row): row["row_id"] for row in self.training.train
        }
        for row in rows:
            status, retained_row = lineage[row["row_id"]]
            train_row_id = (
                train_ids_by_content.get(get_content_key(retained_row))
                if retained_row and row["side"] == "test"
                else None
            )
            lineage_fields = {
                "fate": status,
                "kept_row_id": retained_row and retained_row["row_id"],
                "train_row_id": train_row_id,
            }
            yield select_columns(row, "row_id", "patient_id", "side") | lineage_fields

    def imputation_accuracy(self):
        rows = assign_splits(self.records)
        for column in ("diagnoses", "department", "sites"):
            test_rows = [
                row for row in rows if row["side"] == "test" and row[column] is not None
            ]
            masked_rows = [{**row, column: None} for row in test_rows]
            impute_modes(masked_rows, IMPUTATION_RULES, self.training.modes)
            value_counts = Counter(non_null_values(get_train_rows(rows), column))
            n_imputed = len(non_null_values(masked_rows, column))
            n_correct = sum(
                a[column] == b[column] for a, b in zip(test_rows, masked_rows)
            )
            yield {
                "column_name": column,
                "n_known": len(test_rows),
                "n_guessed": n_imputed,
                "n_right": n_correct,
                "accuracy": n_correct / n_imputed if n_imputed else None,
                "n_right_baseline": non_null_values(test_rows, column).count(
                    max(sorted(value_counts), key=value_counts.get, default=None)
                ),
            }

    def cap_outliers(self):
        fences = {}
        for column in ("age", "minutes"):
            values = non_null_values(self.training.train, column)
            low, high = (
                np.quantile(values, [0.15, 0.85]) if values else (-math.inf, math.inf)
            )
            fences[column] = (low - 1.5 * (high - low), high + 1.5 * (high - low))
        for row in self.training.cleaned:
            yield select_columns(row, "row_id", "side") | {
                f"{c}_capped": (
                    None if row[c] is None else float(np.clip(row[c], *fences[c]))
                )
                for c in fences
            }

    def workbook_intake_job(self):
        rows = [
            {
                "row_id": (row["file_id"], row["sheet_row"]),
                **select_columns(row, *SHEET_SCHEMA),
            }
            for row in self.split_job()
        ]
        for row in clean(rows, self.training.modes):
            yield dict(
                zip(("file_id", "sheet_row"), row["row_id"])
            ) | self.training.features(row)

    def feature_job(self):
        return (
            self.training.features(row, "row_id", "side")
            for row in self.training.cleaned
        )

    def model_matrix_job(self):
        training = TrainingState(
            assign_splits(self.records),
            self.embed,
            fit_modes(self.records, chained=False),
        )
        labels = {
            row["row_id"]: "nan" if row["sessions"] is None else row["sessions"]
            for row in training.cleaned
        }
        label_codes = {
            label: code
            for code, label in enumerate(
                sorted({labels[row["row_id"]] for row in training.train})
            )
        }
        is_outlier = make_outlier_predicate(
            non_null_values(training.train, "age"), 0.15
        )
        for row in training.cleaned:
            yield training.features(row, "row_id", "side") | {
                "target": label_codes.get(labels[row["row_id"]]),
                "age_outlier": is_outlier(row["age"]),
            }

    def fitted_state_roundtrip(self):
        training = self.training
        entries = [
            ("modes", str(rule_number), float(len(table)))
            for rule_number, table in enumerate(training.modes, 1)
        ]
        indicators = sorted(
            {MISSPELT_INDICATORS.get(name, name) for name in training.flags}
        )
        for column in SHEET_SCHEMA:
            column_indicators = [
                name for name in indicators if name.startswith(f"{column}_")
            ]
            entries += [
                ("indicator", name, float(index))
                for index, name in enumerate(column_indicators)
            ]
        for column, (mean, scale) in training.scales.items():
            entries += [("mean", column, mean), ("scale", column, scale)]
        for column, pca in training.components.items():
            entries += [
                ("variance", f"{column}_emb_{index}", variance)
                for index, variance in enumerate(pca.variances)
            ]
        return [dict(zip(("kind", "name", "amount"), entry)) for entry in entries]

    def apply_saved_state_job(self):
        latest = {
            row["row_id"]: select_columns(row, "row_id", *SHEET_SCHEMA)
            for row in self.messages
        }
        return (
            self.training.features(row, "row_id")
            for row in clean(latest.values(), self.training.modes)
        )

    def full_run_restart(self):
        rows = [
            {
                "row_id": (row["file_id"], row["sheet_row"]),
                **select_columns(row, "side", *SHEET_SCHEMA),
            }
            for row in self.split_job()
        ]
        training = TrainingState(rows, self.embed)
        return (
            dict(zip(("file_id", "sheet_row"), row["row_id"]))
            | training.features(row, "side")
            for row in training.cleaned
        )

    stream_ingest_workbooks = read_workbooks

    def stream_apply_features(self):
        for message in self.messages:
            for row in clean([message], self.training.modes):
                yield self.training.features(row, "message_id", "row_id")

    def stream_entity_profile(self):
        existing_patients = set(non_null_values(self.records, "patient_id"))
        for (patient,), rows in group_rows(
            [*self.records, *self.messages], "patient_id"
        ).items():
            yield {
                "patient_id": patient,
                **{c: [*non_null_values(rows, c), None][0] for c in PATIENT_COLUMNS},
                "is_new": patient not in existing_patients,
            }

    def stream_dedup_rows(self):
        for rows in group_rows(self.messages, *ANONYMOUS_COLUMNS).values():
            yield {
                "message_id": min(non_null_values(rows, "message_id")),
                **select_columns(rows[0], *ANONYMOUS_COLUMNS),
            }

    def stream_missing_by_day(self):
        for (day,), rows in group_rows(
            ({**row, "day": row["edited_at"].date()} for row in self.messages), "day"
        ).items():
            for column in ANONYMOUS_COLUMNS:
                n_missing = len(rows) - len(non_null_values(rows, column))
                yield dict(
                    edit_date=day,
                    column_name=column,
                    messages=len(rows),
                    n_missing=n_missing,
                    pct=100 * n_missing / len(rows),
                )

    def stream_label_prevalence(self):
        return self.label_prevalence(self.messages)
