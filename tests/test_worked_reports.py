"""Tests for reports on seven synthetic records, against hand-computed results. Patient 3 is the test split."""

from datetime import timedelta

import pytest

from tests.support import samples
from tests.support.compare import assert_same_rows
from visitprep.plans import conventions
from visitprep.queries.catalog import named_queries
from visitprep.schema import HEADERS
from visitprep.sources.deliveries import MISSING_MARKERS

COLUMNS = (
    "patient_id",
    "age",
    "sex",
    "blood_type",
    "department",
    "diagnoses",
    "treatment",
    "sites",
    "duration",
)
RECORDS = {
    1: (1, 30, None, "A", "Orto", "bel", "masaj", "sırt", "10 Dakika"),
    2: (1, 31, "K", None, None, None, "masaj", None, "20 Dakika"),
    3: (2, 32, "E", None, "Nöro", "diz", "lazer", "diz, ,diz", "20 dk"),
    4: (2, 33, "E", None, None, None, "buz", None, "20 Dakika"),
    5: (3, 34, "K", "A", "Orto", "kol", "masaj", None, "30 Dakika"),
    6: (3, 30, "K", "A", "Orto", "bel", "masaj", "sırt", "10 Dakika"),
    7: (3, 199, None, None, None, "bel", "yeni", None, "20 Dakika"),
}
UNKNOWN = "Bilinmiyor"

# Maps each query name to a filter condition and the rows expected after filtering.
EXPECTED = {
    "imputation_audit": (
        "column_name IN ('sex', 'blood_type', 'department', 'sites')",
        [
            ("train", "sex", 1, 1, 0, 0, 0),
            ("train", "blood_type", 3, 1, 0, 1, 1),
            ("train", "department", 2, 0, 1, 1, 0),
            ("train", "sites", 2, 0, 1, 1, 0),
            ("test", "sex", 1, 1, 0, 0, 0),
            ("test", "blood_type", 1, 1, 0, 0, 0),
            ("test", "department", 1, 0, 0, 0, 1),
            ("test", "sites", 2, 0, 0, 0, 2),
        ],
    ),
    "split_balance_report": (
        "column_name = 'sex'",
        [
            ("sex", "K", 1, 2, 1, 1, 25.0, 200 / 3),
            ("sex", "E", 2, 0, 1, 0, 50.0, 0.0),
            ("sex", UNKNOWN, 1, 1, 1, 1, 25.0, 100 / 3),
        ],
    ),
    "unseen_values_report": (
        "true",
        [
            ("department", "orto", 1, 1, samples.START + timedelta(hours=1)),
            ("allergies", "kedi", 2, 1, samples.START),
        ],
    ),
    "crosstab_counts": (
        "true",
        [
            ("blood_type", "sex", UNKNOWN, "E", 1),
            ("blood_type", "sex", "A", "K", 1),
            *(("nationality", "sex", UNKNOWN, sex, 1) for sex in (UNKNOWN, "E", "K")),
            ("nationality", "blood_type", UNKNOWN, "A", 2),
            ("nationality", "blood_type", UNKNOWN, UNKNOWN, 1),
            ("department", "sex", "Nöro", "E", 1),
            ("department", "sex", "Orto", "K", 2),
        ],
    ),
    "entity_category_counts": (
        "column_name IN ('sex', 'department')",
        [
            *(("sex", sex, 1, rank) for rank, sex in enumerate((UNKNOWN, "E", "K"), 1)),
            ("department", UNKNOWN, 3, 1),
            ("department", "Orto", 2, 2),
            ("department", "Nöro", 1, 3),
        ],
    ),
    "distinct_values": (
        "column_name IN ('sex', 'patient_id')",
        [
            *(("sex", rank, sex, rank) for rank, sex in enumerate((None, "K", "E"), 1)),
            ("patient_id", 1, "1", 1),
            ("patient_id", 2, "2", 3),
            ("patient_id", 3, "3", 5),
        ],
    ),
    "label_counts_by_context": (
        "true",
        [
            ("sites", "diz", 1),
            ("sites", "", 1),
            ("sites", UNKNOWN, 1),
            ("sites", "sırt", 1),
        ],
    ),
    "department_summary_after_repair": (
        "true",
        [("Orto", 4, 2, 17.5), ("Nöro", 1, 1, None), ("diğer", 1, 1, 20.0)],
    ),
    # The duration quartiles are 12.5 and 20 minutes, so 30 is below the upper IQR fence of 31.25.
    "check_outliers": ("true", [(7, "age", 3, 199, "high", True)]),
    "record_lineage": (
        "row_id IN (1, 4, 5, 6) OR fate = 'no_minutes'",
        [
            (1, 1, "train", "kept", 1, None),
            (3, 2, "train", "no_minutes", None, None),
            (4, 2, "train", "dropped", None, None),
            (5, 3, "test", "kept", 5, None),
            (6, 3, "test", "kept", 6, 1),
        ],
    ),
    "imputation_accuracy": (
        "true",
        [
            ("diagnoses", 3, 2, 1, 0.5, 2),
            ("department", 2, 2, 2, 1.0, 0),
            ("sites", 1, 1, 1, 1.0, 0),
        ],
    ),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    def make_message(message_id: int, **fields) -> dict:
        timestamp = samples.START + timedelta(hours=message_id)
        return {
            "message_id": message_id,
            "edited_at": timestamp,
            "received_at": timestamp,
            **samples.make_record(9, patient_id=8, **fields),
        }

    feed = [
        make_message(0, allergies=" Kedi,kedi", department="Orto"),
        *[make_message(1, allergies="kedi", department="orto")] * 2,
    ]
    records = [
        samples.make_record(row_id, **dict(zip(COLUMNS, values)))
        for row_id, values in reversed(RECORDS.items())
    ]
    return samples.write_tables(
        tmp_path_factory.mktemp("worked"),
        {"treatment_records": records, "record_feed": feed},
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(spark, folder, name):
    condition, expected_rows = EXPECTED[name]
    result_df = named_queries()[name](spark, folder).filter(condition)
    assert_same_rows(
        result_df,
        [dict(zip(result_df.columns, row, strict=True)) for row in expected_rows],
    )


def test_library_constants_used_by_other_tests_have_expected_values():
    assert (
        "|".join(conventions.ALLERGENS)
        == "polen|toz|arveles|coraspin|sucuk|novalgin|yer fistigi|voltaren|gripin"
    )
    assert conventions.SESSION_LEVELS == tuple(
        f"{n} Seans" for n in [*range(1, 9), 10, 11, *range(14, 23), 25, 29, 30, 37]
    )
    assert conventions.BASELINE_CATEGORIES == {
        "sex": "diğer",
        "blood_type": "diğer",
        "nationality": "Tokelau",
        "department": "diğer",
    }
    assert conventions.DIAGNOSIS_REPLACEMENTS == {
        "diger": "diğer",
        "\u200b diger": "diger",
        "sag": "sağ",
    }
    assert conventions.MISSPELT_INDICATORS == {
        "allergies_volteren": "allergies_voltaren",
        "conditions_hiportiroidizm": "conditions_hipotirodizm",
    }
    assert conventions.DEFAULT_FILL_VALUES == {
        **dict.fromkeys(["conditions", "allergies"], "Yok"),
        **dict.fromkeys(["department", "sites", "sex", "blood_type"], "diğer"),
        "diagnoses": "eksik_tanı",
    }
    assert set(MISSING_MARKERS) == {
        *"NA N/A n/a NULL null None NaN nan -NaN -nan <NA> #NA #N/A 1.#IND -1.#IND 1.#QNAN -1.#QNAN".split(),
        *("", "#N/A N/A"),
    }
    assert " ".join(HEADERS["turkish"]) == (
        "HastaNo Yas Cinsiyet KanGrubu Uyruk KronikHastalik Bolum Alerji Tanilar TedaviAdi TedaviSuresi "
        "UygulamaYerleri UygulamaSuresi"
    )
