"""Job that generates all exploratory data analysis reports."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from visitprep.functions.sql import row_count
from visitprep.jobs.loading import open_records
from visitprep.operators.missingness import (
    correlate_missing,
    rank_missing,
    screen_missingness,
)
from visitprep.operators.profile import (
    profile_columns,
    summarize_categories,
    value_counts,
)
from visitprep.plans import exploration, labels
from visitprep.runtime.parallel import run_concurrently
from visitprep.runtime.scratch import stage
from visitprep.schema import ROW_ID
from visitprep.sources.versions import Version, publish

OVERVIEW = "overview"

_WEIGHT_COLUMN = "n_records"


def explore(spark: SparkSession, source: str, output: str) -> Version:
    """Write each report as a Parquet table, including an ``overview`` with an assessment of each column.

    Shared aggregates are computed once, then the reports run concurrently.
    """
    records_df = open_records(spark, source)
    data_df = records_df.drop(ROW_ID)
    profiles_df = stage(exploration.count_profiles(data_df, _WEIGHT_COLUMN))
    n_records = profiles_df.selectExpr(row_count(_WEIGHT_COLUMN)).first()[0]
    shared_dfs = (
        exploration.first_records(records_df, n_records),
        labels.patient_labels(records_df, n_records=n_records),
        value_counts(data_df),
    )
    patients_df, patient_labels_df, counts_df, missingness_df = run_concurrently(
        spark,
        *(partial(stage, df) for df in shared_dfs),
        lambda: stage(screen_missingness(data_df))
    )
    reports: dict[str, Callable[[], DataFrame]] = {
        OVERVIEW: lambda: exploration.build_column_overview(
            profiles_df,
            profile_columns(data_df, counts_df),
            missingness_df,
            _WEIGHT_COLUMN,
        ),
        "category_summary": lambda: summarize_categories(data_df, counts_df),
        "numeric_summary": lambda: exploration.describe_numeric_columns(
            profiles_df.select("age", _WEIGHT_COLUMN), weight=_WEIGHT_COLUMN
        ),
        "missing_summary": lambda: rank_missing(profiles_df, _WEIGHT_COLUMN),
        "nullity_correlation": lambda: correlate_missing(profiles_df, _WEIGHT_COLUMN),
        "entity_missing_rate": lambda: exploration.patient_missing_rates(patients_df),
        "distribution_by_missingness": lambda: exploration.sex_by_missingness(
            patients_df
        ),
        "histogram": lambda: exploration.age_histograms(
            profiles_df, patients_df, _WEIGHT_COLUMN
        ),
        "kde": lambda: exploration.age_density_curve(patients_df),
        "box_stats": lambda: exploration.age_boxplot_stats(profiles_df, _WEIGHT_COLUMN),
        "violin_stats": lambda: exploration.age_violin_stats(
            profiles_df, _WEIGHT_COLUMN
        ),
        "entity_category_counts": lambda: exploration.patients_per_category(
            records_df, patients_df, n_records
        ),
        "category_shares": lambda: exploration.record_shares(
            profiles_df, _WEIGHT_COLUMN
        ),
        "crosstab_counts": lambda: exploration.demographic_crosstabs(
            profiles_df, patients_df, _WEIGHT_COLUMN
        ),
        "label_prevalence": lambda: labels.prevalence(patient_labels_df),
        "label_prevalence_by_group": lambda: labels.prevalence_by_sex(
            patient_labels_df
        ),
        "top_k_labels": lambda: labels.top_diagnoses(patient_labels_df),
        "label_counts_by_context": lambda: labels.cases_by_context(
            records_df, n_records
        ),
    }
    with publish(spark, output, tables=list(reports)) as version:

        def write_report(name: str) -> None:
            reports[name]().write.parquet(version / name)

        run_concurrently(spark, *(partial(write_report, name) for name in reports))
    return version
