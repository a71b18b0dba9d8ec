"""Queries for percentiles, outliers and distribution plot statistics."""

from pyspark.sql import DataFrame, SparkSession

from visitprep.operators.sketches import estimate_fences, estimate_percentiles
from visitprep.plans import exploration
from visitprep.plans.conventions import BASELINE_CATEGORIES
from visitprep.queries.shared import (
    FIRST_RECORDS_SQL,
    MINUTES_SQL,
    union_per_column_sql,
)
from visitprep.sources.tables import read_records, read_table


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics and exact percentiles for age (discrete) and order price (continuous)."""
    prices = read_table(spark, data_dir, "orders").select("o_totalprice")
    return exploration.describe_numeric_columns(
        read_records(spark, data_dir).select("age"), prices
    )


_DESCRIBED = """
SELECT '{0}' AS column_name, count(*) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS lowest, max(x) AS highest,
    quantile_cont(x, [0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 0.95, 0.99, 1]) AS percentiles
FROM (SELECT CAST({0} AS DOUBLE) AS x FROM {1}) WHERE isfinite(x)"""
NUMERIC_SUMMARY_SQL = f"""
{_DESCRIBED.format("age", "treatment_records")} UNION ALL {_DESCRIBED.format("o_totalprice", "orders")}"""


def approx_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of the ``lineitem`` measures in a single pass, without sorting."""
    measures = read_table(spark, data_dir, "lineitem").select(
        "l_quantity", "l_extendedprice", "l_discount", "l_tax"
    )
    return estimate_percentiles(measures, exploration.PERCENTILES)


def outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default and wide outlier fences for age and minutes, and flag whether any value is outside them."""
    return exploration.outlier_limits(read_records(spark, data_dir))


_AMOUNTS = f"""(
    SELECT row_id, 'age' AS column_name, patient_id, age AS amount FROM treatment_records
    UNION ALL SELECT row_id, 'minutes', patient_id, {MINUTES_SQL} FROM treatment_records
)"""
_TAILS = """
SELECT '{c}' AS column_name, unnest([25, 15]) AS tail_pct,
    unnest([quantile_cont(amount, 0.25), quantile_cont(amount, 0.15)]) AS q_low,
    unnest([quantile_cont(amount, 0.75), quantile_cont(amount, 0.85)]) AS q_high
FROM amounts WHERE amounts.column_name = '{c}'"""
OUTLIER_FENCES_SQL = f"""
WITH amounts AS {_AMOUNTS}, fences AS (
    SELECT *, q_low - 1.5 * (q_high - q_low) AS low_fence, q_high + 1.5 * (q_high - q_low) AS high_fence
    FROM ({union_per_column_sql(_TAILS, ("age", "minutes"))})
)
SELECT *, n_outliers > 0 AS has_outliers FROM (
    SELECT fences.*, count(*) FILTER (amount NOT BETWEEN low_fence AND high_fence) AS n_outliers
    FROM fences LEFT JOIN amounts USING (column_name) GROUP BY ALL
)"""


def approx_outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outlier fences from approximate quartiles, with exact outlier counts, for each event type."""
    return estimate_fences(
        read_table(spark, data_dir, "events"), "value", ["event_type"], "event_id"
    )


def check_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records whose age or minutes fall outside the outlier fences, for review."""
    return exploration.find_outlier_records(read_records(spark, data_dir))


CHECK_OUTLIERS_SQL = f"""
WITH limits AS ({OUTLIER_FENCES_SQL})
SELECT row_id, column_name, patient_id, amount, if(amount < usual.low_fence, 'low', 'high') AS direction,
    amount NOT BETWEEN wide.low_fence AND wide.high_fence AS is_extreme
FROM {_AMOUNTS} JOIN limits usual USING (column_name) JOIN limits wide USING (column_name)
WHERE usual.tail_pct = 25 AND wide.tail_pct = 15 AND amount NOT BETWEEN usual.low_fence AND usual.high_fence"""


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute age histograms with 20 equal-width bins, at record level and patient level."""
    records = read_records(spark, data_dir)
    return exploration.age_histograms(records, exploration.first_records(records))


HISTOGRAM_SQL = f"""
WITH ages AS (
    SELECT 'records' AS basis, age FROM treatment_records UNION ALL SELECT 'patients', age FROM {FIRST_RECORDS_SQL}
),
bins AS (
    SELECT basis, CAST(unnest(range(20)) AS INT) AS bin_no, min(age) - if(min(age) = max(age), 0.5, 0) AS low,
        greatest(max(age) - min(age), 1) AS span
    FROM ages WHERE age IS NOT NULL GROUP BY basis
)
SELECT basis, bin_no, CAST(low + span * bin_no / 20 AS DOUBLE) AS bin_low,
    CAST(low + span * (bin_no + 1) / 20 AS DOUBLE) AS bin_high,
    count(*) FILTER (20 * (age - low) >= span * bin_no AND (20 * (age - low) < span * (bin_no + 1) OR bin_no = 19)) AS n
FROM bins JOIN ages USING (basis) GROUP BY basis, bin_no, low, span"""


def kde(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of patient age to overlay on the histogram."""
    return exploration.age_density_curve(
        exploration.first_records(read_records(spark, data_dir))
    )


_DENSITY = "avg(exp(-pow((x - age) / bandwidth, 2) / 2) / (bandwidth * sqrt(2 * pi())))"
KDE_SQL = f"""
WITH ages AS (SELECT age FROM {FIRST_RECORDS_SQL} WHERE age IS NOT NULL), grid AS (
    SELECT *, low + span * point_no / 199 AS x FROM (
        SELECT min(age) AS low, max(age) - min(age) AS span, stddev_samp(age) * pow(count(*), -0.2) AS bandwidth,
            CAST(unnest(range(200)) AS INT) AS point_no
        FROM ages
    ) WHERE span > 0
)
SELECT point_no, x, if({_DENSITY} < 1e-100, 0, {_DENSITY}) AS density, density * count(*) * span / 20 AS height
FROM grid, ages GROUP BY point_no, x, span"""


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for age by sex, blood type, nationality and department."""
    return exploration.age_boxplot_stats(read_records(spark, data_dir))


BOX_STATS_SQL = f"""
WITH ages AS ({union_per_column_sql("SELECT '{c}' AS column_name, {c} AS category, age FROM treatment_records", BASELINE_CATEGORIES)}),
boxes AS (
    SELECT column_name, category, count(age) AS n,
        quantile_cont(age, 0.25) AS q1, quantile_cont(age, 0.5) AS median, quantile_cont(age, 0.75) AS q3
    FROM ages WHERE age IS NOT NULL GROUP BY ALL
)
SELECT * EXCLUDE (age, inside), min(age) FILTER (inside) AS whisker_low, max(age) FILTER (inside) AS whisker_high,
    count(*) FILTER (NOT inside) AS n_outliers
FROM (
    SELECT *, age BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM boxes JOIN ages USING (column_name, category)
) GROUP BY ALL"""


def violin_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute violin plot statistics (density curve and quartiles) for age by sex."""
    return exploration.age_violin_stats(read_records(spark, data_dir))


VIOLIN_STATS_SQL = f"""
WITH grid AS (
    SELECT *, low - 2 * bandwidth + (span + 4 * bandwidth) * point_no / 99 AS x FROM (
        SELECT sex, count(age) AS n, min(age) AS low, max(age) - min(age) AS span,
            stddev_samp(age) * pow(count(age), -0.2) AS bandwidth, CAST(unnest(range(100)) AS INT) AS point_no,
            quantile_cont(age, 0.25) AS q1, quantile_cont(age, 0.5) AS median, quantile_cont(age, 0.75) AS q3
        FROM treatment_records WHERE age IS NOT NULL GROUP BY sex
    ) WHERE span > 0
)
SELECT sex, point_no, x, if({_DENSITY} < 1e-100, 0, {_DENSITY}) AS density, n, q1, median, q3
FROM grid JOIN treatment_records USING (sex) GROUP BY sex, point_no, x, n, q1, median, q3"""
