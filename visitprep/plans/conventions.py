"""Domain constants, column groups and default settings for treatment records. The records are in Turkish."""

from pyspark.sql import Column

from visitprep.functions.numbers import parse_unit_int
from visitprep.operators.impute import ModeFill

TEST_SHARE = 0.3
SEED = 42

# Placeholders for missing values: "none", "other", "missing diagnosis" and "unknown".
NONE_LABEL = "Yok"
OTHER_LABEL = "diğer"
NO_DIAGNOSIS = "eksik_tanı"
UNKNOWN = "Bilinmiyor"

# The units in "20 Dakika" (minutes) and "15 Seans" (sessions).
MINUTES_UNIT = "Dakika"
SESSIONS_UNIT = "Seans"

# Known allergens in order of precedence, and the similarity thresholds for features (strict) and reports (loose).
ALLERGENS = (
    "polen",
    "toz",
    "arveles",
    "coraspin",
    "sucuk",
    "novalgin",
    "yer fistigi",
    "voltaren",
    "gripin",
)
STRICT_SIMILARITY = 85
LOOSE_SIMILARITY = 80

# Session counts offered by the clinics, ordered by their ordinal target code.
SESSION_COUNTS = (
    1,
    2,
    3,
    4,
    5,
    6,
    7,
    8,
    10,
    11,
    14,
    15,
    16,
    17,
    18,
    19,
    20,
    21,
    22,
    25,
    29,
    30,
    37,
)
SESSION_LEVELS = tuple(f"{count} {SESSIONS_UNIT}" for count in SESSION_COUNTS)

# The reference category dropped from each one-hot encoded column.
BASELINE_CATEGORIES = {
    "sex": OTHER_LABEL,
    "blood_type": OTHER_LABEL,
    "nationality": "Tokelau",
    "department": OTHER_LABEL,
}

# Maps indicator columns for known misspellings to the indicators they are merged into.
MISSPELT_INDICATORS = {
    "allergies_volteren": "allergies_voltaren",
    "conditions_hiportiroidizm": "conditions_hipotirodizm",
}

# Display values for reports, matched against the entire normalized diagnosis value.
DIAGNOSIS_REPLACEMENTS = {
    "diger": "diğer",
    "\N{ZERO WIDTH SPACE} diger": "diger",
    "sag": "sağ",
}

# Fallback values for nulls that remain after imputation.
DEFAULT_FILL_VALUES = {
    "conditions": NONE_LABEL,
    "allergies": NONE_LABEL,
    "department": OTHER_LABEL,
    "sites": OTHER_LABEL,
    "sex": OTHER_LABEL,
    "blood_type": OTHER_LABEL,
    "diagnoses": NO_DIAGNOSIS,
}

# Mode imputation steps, applied in order: the column to impute and its grouping keys.
MODE_FILLS = (
    ModeFill("diagnoses", ("treatment",)),
    ModeFill("department", ("treatment",)),
    ModeFill("sites", ("diagnoses", "treatment")),
    ModeFill("sites", ("patient_id", "treatment")),
)

# Patient-level columns: single-valued attributes, and lists that accumulate across visits.
PATIENT_ATTRIBUTE_COLUMNS = ("sex", "blood_type")
PATIENT_LIST_COLUMNS = ("conditions", "allergies")
PERSONAL_COLUMNS = PATIENT_ATTRIBUTE_COLUMNS + PATIENT_LIST_COLUMNS

LIST_COLUMNS = ("conditions", "allergies", "diagnoses", "sites")
MULTI_HOT_COLUMNS = ("allergies", "conditions")
FREE_TEXT_COLUMNS = ("diagnoses", "treatment", "sites")
MEASURES = ("age", "minutes")


def parse_duration_minutes(strict: bool = False) -> Column:
    """Parse the treatment ``duration`` as a number of minutes."""
    return parse_unit_int("duration", MINUTES_UNIT, strict)
