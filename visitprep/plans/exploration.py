"""Exploratory report tables for patients and records.

Patient-level reports take ``patients``, the result of :func:`first_records`, so that patients with many visits do not
dominate them. Reports with a ``weight`` parameter also accept the result of :func:`count_profiles` as ``records``.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast, count, expr, try_divide

from visitprep.operators.categories import (
    count_categories,
    crosstabs,
    rank_by_frequency,
    add_group_totals,
)
from visitprep.operators.distributions import QUARTILES, Distribution
from visitprep.operators.entities import first_row_per_key, repartition_for_dedup
from visitprep.operators.missingness import (
    count_missing,
    to_presence_flags,
    shares_by_missingness,
)
from visitprep.operators.profile import classify_columns, describe_schema
from visitprep.operators.reshape import unpivot_columns
from visitprep.plans.conventions import (
    BASELINE_CATEGORIES,
    MEASURES,
    UNKNOWN,
    parse_duration_minutes,
)
from visitprep.runtime.local import create_small_dataframe
from visitprep.schema import ANONYMOUS_COLUMNS, PATIENT_ID, ROW_ID

PERCENTILES = (5, 10, 20, 30, 40, 50, 60, 70, 80, 90, 95, 99, 100)
HISTOGRAM_BINS = 20
CURVE_POINTS = 200
VIOLIN_POINTS = 100

# Tail probabilities of the quantiles used to compute the default and wide outlier fences.
DEFAULT_TAIL = 0.25
WIDE_TAIL = 0.15


def first_records(records: DataFrame, n_records: int | None = None) -> DataFrame:
    """Return each patient's entire first record. Partitions are sized from ``n_records``, counted if omitted."""
    return first_row_per_key(
        records,
        [PATIENT_ID],
        ROW_ID,
        records.count() if n_records is None else n_records,
    )


def count_profiles(records: DataFrame, weight: str) -> DataFrame:
    """Count records by age, sex, blood type, nationality, department and missingness pattern, as column ``weight``."""
    presence_flags = to_presence_flags(records, keep=["age", *BASELINE_CATEGORIES])
    return presence_flags.groupBy(*presence_flags.columns).agg(count("*").alias(weight))


def build_column_overview(
    records: DataFrame,
    profile: DataFrame,
    missingness: DataFrame,
    weight: str | None = None,
) -> DataFrame:
    """Summarize each column from its profile, its missingness test and, for age, an outlier check."""
    outlier_counts = Distribution.of_columns(records, ["age"], weight).count_outliers(
        [DEFAULT_TAIL]
    )
    outlier_flags = outlier_counts.selectExpr(
        "column_name", "n_outliers > 0 AS has_outliers"
    )
    return (
        classify_columns(profile, [PATIENT_ID])
        .join(missingness.drop("data_type"), "column_name")
        .join(outlier_flags, "column_name", "left")
        .selectExpr(
            *(
                "column_name",
                "data_type",
                "kind",
                "n_rows",
                "n_missing",
                "n_distinct",
                "p_value",
                "not_random",
            ),
            "if(kind = 'numeric', has_outliers, NULL) AS has_outliers",
        )
    )


def describe_numeric_columns(
    *tables: DataFrame, weight: str | None = None
) -> DataFrame:
    """Compute summary statistics and exact percentiles for every column of the tables, including empty columns."""
    weight_columns = [weight] if weight else []
    unpivoted = (
        unpivot_columns(
            table,
            table.drop(*weight_columns).columns,
            "value",
            weight_columns,
            as_text=False,
        )
        for table in tables
    )
    values = reduce(DataFrame.union, unpivoted)
    schemas = reduce(
        DataFrame.union,
        (describe_schema(table.drop(*weight_columns)) for table in tables),
    )
    quantiles = {f"p{percent}": percent / 100 for percent in PERCENTILES}
    stats = (
        Distribution.of(values, "value", ["column_name"], weight)
        .describe(quantiles)
        .withColumn("percentiles", array(*quantiles))
        .drop(*quantiles)
    )
    return (
        schemas.select("column_name")
        .join(stats, "column_name", "left")
        .fillna({"n": 0})
    )


def patients_per_category(
    records: DataFrame, patients: DataFrame, n_records: int | None = None
) -> DataFrame:
    """Count patients per sex, blood type, nationality and department. A patient can count in several departments."""
    demographic_counts = count_categories(
        patients.fillna(UNKNOWN), ["sex", "blood_type", "nationality"]
    )
    dedup_keys = [PATIENT_ID, "department"]
    visits = repartition_for_dedup(
        records.select(*dedup_keys),
        dedup_keys,
        records.count() if n_records is None else n_records,
    )
    department_counts = count_categories(
        visits.distinct().fillna(UNKNOWN), ["department"]
    )
    return rank_by_frequency(
        demographic_counts.unionByName(department_counts)
    ).withColumnRenamed("n", "patients")


def record_shares(records: DataFrame, weight: str | None = None) -> DataFrame:
    """Compute the percentage of records per sex and per blood type, counting nulls as an unknown category."""
    counts = count_categories(records.fillna(UNKNOWN), ["sex", "blood_type"], weight)
    with_totals = add_group_totals(counts, ["column_name"], "category", ["n"])
    return with_totals.selectExpr(
        "column_name", "category", "n AS n_rows", "100D * n / total_n AS pct"
    )


def demographic_crosstabs(
    records: DataFrame, patients: DataFrame, weight: str | None = None
) -> DataFrame:
    """Cross-tabulate patients by each pair of sex, blood type and nationality, and records by department and sex.

    The table of blood type by sex only includes patients whose sex is known.
    """
    patient_counts = patients.groupBy("sex", "blood_type", "nationality").agg(
        count("*").alias("patients")
    )
    nationality_pairs = [("nationality", "sex"), ("nationality", "blood_type")]
    return (
        crosstabs(
            patient_counts.fillna({"blood_type": UNKNOWN}),
            [("blood_type", "sex")],
            "patients",
        )
        .unionByName(
            crosstabs(patient_counts.fillna(UNKNOWN), nationality_pairs, "patients")
        )
        .unionByName(crosstabs(records, [("department", "sex")], weight))
    )


def patient_missing_rates(patients: DataFrame) -> DataFrame:
    """Compute, per column, the number and share of patients whose first record has a missing value."""
    missing_counts = count_missing(patients.select(*ANONYMOUS_COLUMNS))
    missing_rate = try_divide("n_missing", "n_rows")
    return missing_counts.withColumn("share", missing_rate).withColumnRenamed(
        "n_rows", "patients"
    )


def sex_by_missingness(patients: DataFrame) -> DataFrame:
    """Compare the sex distribution of patients with and without a value for age, nationality or blood type."""
    shares = shares_by_missingness(
        patients, ["age", "nationality", "blood_type"], "sex"
    )
    return shares.withColumnRenamed("n", "patients")


def age_histograms(
    records: DataFrame, patients: DataFrame, weight: str | None = None
) -> DataFrame:
    """Compute equal-width age histograms at record level and patient level."""
    by_record = records.selectExpr("'records' AS basis", "age", f"{weight or 1} AS n")
    by_patient = patients.selectExpr("'patients' AS basis", "age", "1 AS n")
    return Distribution.of(
        by_record.union(by_patient), "age", ["basis"], "n"
    ).histogram(HISTOGRAM_BINS)


def age_density_curve(patients: DataFrame) -> DataFrame:
    """Compute a kernel density estimate of patient age; ``height`` is scaled to overlay the histogram."""
    curve = Distribution.of_columns(patients, ["age"]).density(CURVE_POINTS)
    bin_width = f"(highest - lowest) / {HISTOGRAM_BINS}"
    return curve.selectExpr(
        "point_no", "x", "density", f"density * n * {bin_width} AS height"
    )


def age_boxplot_stats(records: DataFrame, weight: str | None = None) -> DataFrame:
    """Compute box plot statistics for age within each sex, blood type, nationality and department."""
    ages = unpivot_columns(
        records,
        list(BASELINE_CATEGORIES),
        "category",
        keep=["age", weight] if weight else ["age"],
    )
    return Distribution.of(ages, "age", ["column_name", "category"], weight).box_plot()


def age_violin_stats(records: DataFrame, weight: str | None = None) -> DataFrame:
    """Compute violin plot statistics for age within each sex."""
    curves = Distribution.of(records, "age", ["sex"], weight).density(
        VIOLIN_POINTS, overhang=2, quantiles=QUARTILES
    )
    return curves.select("sex", "point_no", "x", "density", "n", *QUARTILES)


def outlier_limits(records: DataFrame) -> DataFrame:
    """Compute the default and wide outlier fences for age and minutes, and count the values outside them."""
    tails = (DEFAULT_TAIL, WIDE_TAIL)
    outlier_counts = Distribution.of_columns(
        records.withColumn("minutes", parse_duration_minutes()), MEASURES
    ).count_outliers(tails)
    expected_keys = [(name, tail) for name in MEASURES for tail in tails]
    return (
        create_small_dataframe(
            records.sparkSession, expected_keys, "column_name string, tail double"
        )
        .join(outlier_counts, ["column_name", "tail"], "left")
        .fillna({"n_outliers": 0})
        .selectExpr(
            "column_name",
            "int(round(100 * tail)) AS tail_pct",
            *("q_low", "q_high", "low_fence", "high_fence", "n_outliers"),
            "n_outliers > 0 AS has_outliers",
        )
    )


def find_outlier_records(records: DataFrame) -> DataFrame:
    """Return each age or duration outside the default fences; ``is_extreme`` flags those also outside the wide ones."""
    with_minutes = records.withColumn("minutes", parse_duration_minutes())
    fences = Distribution.of_columns(with_minutes, MEASURES).fences(
        [DEFAULT_TAIL, WIDE_TAIL]
    )
    # Safe to broadcast: one row per measure.
    fences_by_measure = fences.groupBy("column_name").agg(
        expr("max_by(struct(low_fence, high_fence), tail) AS usual"),
        expr("min_by(struct(low_fence, high_fence), tail) AS wide"),
    )
    return (
        unpivot_columns(
            with_minutes, MEASURES, "amount", keep=[ROW_ID, PATIENT_ID], as_text=False
        )
        .join(broadcast(fences_by_measure), "column_name")
        .filter("amount NOT BETWEEN usual.low_fence AND usual.high_fence")
        .selectExpr(
            *(ROW_ID, "column_name", PATIENT_ID, "amount"),
            "if(amount < usual.low_fence, 'low', 'high') AS direction",
            "amount NOT BETWEEN wide.low_fence AND wide.high_fence AS is_extreme",
        )
    )
