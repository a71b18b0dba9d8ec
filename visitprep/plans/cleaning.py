"""Cleaning, imputation and deduplication of raw treatment records.

The steps, in order: correct allergy spellings; give each record all of its patient's conditions and allergies, and
fill missing sex and blood type with the patient's first non-null values; impute diagnoses, departments and sites
with group modes from the training set; drop records that still have neither a diagnosis nor a site; fill the
remaining nulls with defaults; parse the duration into minutes; and deduplicate records, ignoring the patient id.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
)

from visitprep.functions.numbers import ordinal_code
from visitprep.functions.similarity import canonicalize_words
from visitprep.functions.sql import quote_identifiers
from visitprep.functions.text import normalize_text
from visitprep.operators.entities import (
    colocate_entity_values,
    merge_equal_rows,
    aggregate_entity_values,
    fill_from_lookup,
)
from visitprep.operators.impute import ModeImputer, ModeImputerModel
from visitprep.operators.joins import SALT_COLUMN
from visitprep.operators.repeats import drop_sparse_duplicates
from visitprep.operators.split import SIDE, SIDES, TRAIN, exact_split, filter_split
from visitprep.operators.validation import Rule
from visitprep.plans.conventions import (
    ALLERGENS,
    FREE_TEXT_COLUMNS,
    DEFAULT_FILL_VALUES,
    MODE_FILLS,
    PATIENT_LIST_COLUMNS,
    PATIENT_ATTRIBUTE_COLUMNS,
    PERSONAL_COLUMNS,
    SEED,
    SESSION_LEVELS,
    STRICT_SIMILARITY,
    TEST_SHARE,
    parse_duration_minutes,
)
from visitprep.runtime.local import create_small_dataframe
from visitprep.runtime.parallel import run_concurrently
from visitprep.runtime.scratch import Measured, measure, stage
from visitprep.schema import PATIENT_ID, ROW_ID

IS_UNINFORMATIVE = "diagnoses IS NULL AND sites IS NULL"

# Possible imputation outcomes for a null.
FATES = ("from_patient", "from_mode", "dropped", "from_constant")


def assign_splits(
    records: DataFrame, test_share: float = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Add the ``side`` column, with exactly ``test_share`` of the patients in the test set."""
    return exact_split(records, PATIENT_ID, test_share, seed).assign(records)


def build_validation_rules() -> list[Rule]:
    """Build rules for errors cleaning cannot fix: nulls in required columns, invalid durations and unknown targets."""
    required_cols = ("age", "nationality", "treatment", "sessions", "duration")
    return [
        *(Rule(column, "missing", isnull(column)) for column in required_cols),
        Rule(
            "duration",
            "not_integer",
            isnotnull("duration") & parse_duration_minutes().isNull(),
        ),
        Rule(
            "sessions",
            "unmapped",
            isnotnull("sessions") & ordinal_code("sessions", SESSION_LEVELS).isNull(),
        ),
    ]


def correct_allergy_spelling(threshold: int = STRICT_SIMILARITY) -> Column:
    """Correct misspellings of known allergens. Accents are stripped after matching, so they lower the score."""
    return normalize_text(canonicalize_words("allergies", ALLERGENS, threshold))


def build_patient_lookup(records: DataFrame) -> Measured:
    """Build a lookup of each patient's conditions, corrected allergies, and first non-null sex and blood type."""
    column_exprs = {name: col(name) for name in PERSONAL_COLUMNS} | {
        "allergies": correct_allergy_spelling()
    }
    patient_values = colocate_entity_values(records, [PATIENT_ID], ROW_ID, column_exprs)
    return measure(
        aggregate_entity_values(
            patient_values,
            [PATIENT_ID],
            ROW_ID,
            listed=PATIENT_LIST_COLUMNS,
            first=PATIENT_ATTRIBUTE_COLUMNS,
        )
    )


def fit_mode_imputer(records: DataFrame) -> ModeImputerModel:
    """Fit the four mode tables in sequence, each on the output of the preceding imputation steps."""
    return ModeImputer(MODE_FILLS, ROW_ID).fit(records)


def train_modes(records: DataFrame) -> ModeImputerModel:
    """Fit the mode imputer on the training set."""
    return fit_mode_imputer(filter_split(records, TRAIN))


def fit_raw_mode_imputer(records: DataFrame) -> ModeImputerModel:
    """Fit mode tables on both splits before any imputation. This fills more nulls but leaks test data into training."""
    return ModeImputer(MODE_FILLS, ROW_ID, chained=False).fit(records)


@dataclass(frozen=True)
class Repairs:
    """Imputation sources for a dataset: its own patient lookup, and a mode imputer that may be fitted on other data."""

    notes: Measured
    modes: ModeImputerModel

    @classmethod
    def learn(
        cls,
        records: DataFrame,
        fit_modes: Callable[[DataFrame], ModeImputerModel] = train_modes,
    ) -> "Repairs":
        return cls(
            *run_concurrently(
                records.sparkSession,
                lambda: build_patient_lookup(records),
                lambda: fit_modes(records),
            )
        )

    def fill(self, records: DataFrame, with_portion: bool = False) -> DataFrame:
        """Impute nulls from the mode tables and patient lookup where possible, keeping all rows."""
        imputed = self.modes.transform(records)
        return fill_from_lookup(
            imputed,
            self.notes,
            [PATIENT_ID],
            ROW_ID,
            PATIENT_ATTRIBUTE_COLUMNS,
            PATIENT_LIST_COLUMNS,
            records,
            with_portion,
        )

    def clean(self, records: DataFrame) -> DataFrame:
        """Run all cleaning steps. Extra columns, such as ``side``, are kept and form part of the deduplication key.

        Rows with identical texts end up adjacent, so their identical scores compress well in downstream files.
        """
        # Duration parsing and filtering do not depend on the patient lookup, so run them first to shuffle less data.
        usable = _keep_usable(self.modes.transform(records))
        enriched = fill_from_lookup(
            usable,
            self.notes,
            [PATIENT_ID],
            ROW_ID,
            PATIENT_ATTRIBUTE_COLUMNS,
            PATIENT_LIST_COLUMNS,
            records,
            with_portion=True,
            packed=True,
        )
        imputed = fill_missing_with_defaults(enriched)
        if self.notes.can_broadcast:
            return (
                merge_equal_rows(imputed.drop(PATIENT_ID), ROW_ID)
                .drop("n_rows")
                .sortWithinPartitions(*FREE_TEXT_COLUMNS)
            )
        # The join has colocated each patient's records, so deduplicating per patient needs no extra shuffle.
        dedup_cols = dict.fromkeys([*FREE_TEXT_COLUMNS, *imputed.drop(ROW_ID).columns])
        row_number = F.row_number().over(
            Window.partitionBy(*quote_identifiers(dedup_cols)).orderBy(ROW_ID)
        )
        deduped_per_patient = (
            imputed.withColumn("_place", row_number)
            .filter("_place = 1")
            .drop(PATIENT_ID, SALT_COLUMN, "_place")
        )
        return drop_sparse_duplicates(stage(deduped_per_patient), ROW_ID)


def clean_records_independently(
    records: DataFrame, imputer: ModeImputerModel
) -> DataFrame:
    """Clean each record independently, without the patient lookup or deduplication."""
    cleaned = fill_missing_with_defaults(
        _keep_usable(
            imputer.transform(records).withColumn(
                "allergies", correct_allergy_spelling()
            )
        )
    )
    return cleaned.drop(PATIENT_ID).sortWithinPartitions(*FREE_TEXT_COLUMNS)


def drop_uninformative(records: DataFrame) -> DataFrame:
    """Drop the records that have neither a diagnosis nor a site."""
    return records.filter(f"NOT ({IS_UNINFORMATIVE})")


def fill_missing_with_defaults(records: DataFrame) -> DataFrame:
    """Fill the remaining nulls with default values."""
    return records.fillna(DEFAULT_FILL_VALUES)


def get_invalid_duration_records(records: DataFrame) -> DataFrame:
    """Return the raw records that cleaning rejects for a missing or unparseable duration, with a ``problem`` column."""
    return records.filter(parse_duration_minutes().isNull()).withColumn(
        "problem", lit("no_minutes")
    )


def _keep_usable(imputed: DataFrame) -> DataFrame:
    with_minutes = drop_uninformative(imputed).withColumn(
        "minutes", parse_duration_minutes()
    )
    return with_minutes.filter("minutes IS NOT NULL").drop("duration")


def audit_imputation(records: DataFrame) -> DataFrame:
    """Count nulls by outcome per split and column. An imputed null counts as imputed even if its row is then dropped."""
    flagged = records.selectExpr(
        "*", *(f"{column} IS NULL AS lacked_{column}" for column in DEFAULT_FILL_VALUES)
    )
    outcome_exprs = ", ".join(
        f"'{column}', CASE WHEN NOT lacked_{column} THEN NULL "
        f"WHEN {column} IS NOT NULL THEN '{'from_patient' if column in PERSONAL_COLUMNS else 'from_mode'}' "
        f"WHEN {IS_UNINFORMATIVE} THEN 'dropped' ELSE 'from_constant' END"
        for column in DEFAULT_FILL_VALUES
    )
    placeholder_rows = [
        (side, column, None) for side in SIDES for column in DEFAULT_FILL_VALUES
    ]
    return (
        Repairs.learn(records)
        .fill(flagged)
        .selectExpr(
            SIDE,
            f"stack({len(DEFAULT_FILL_VALUES)}, {outcome_exprs}) AS (column_name, fate)",
        )
        .filter("fate IS NOT NULL")
        .unionByName(
            create_small_dataframe(
                records.sparkSession,
                placeholder_rows,
                "side string, column_name string, fate string",
            )
        )
        .groupBy(SIDE, "column_name")
        .agg(
            count("fate").alias("n_missing"),
            *(count_if(col("fate") == outcome).alias(outcome) for outcome in FATES),
        )
    )


def summarize_departments(records: DataFrame) -> DataFrame:
    """Return record count, patient count and mean minutes per department, after imputing with the input's own modes."""
    imputed = fill_missing_with_defaults(
        drop_uninformative(fit_mode_imputer(records).transform(records))
    )
    return imputed.groupBy("department").agg(
        count("*").alias("n_rows"),
        count_distinct(PATIENT_ID).alias("patients"),
        avg(parse_duration_minutes()).alias("avg_minutes"),
    )
