"""Audits of the cleaning step: record lineage and mode imputation accuracy."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    isnull,
    try_divide,
    when,
    xxhash64,
)

from visitprep.operators.impute import group_modes
from visitprep.operators.joins import lookup_join
from visitprep.operators.repeats import split_duplicate_candidates
from visitprep.operators.reshape import unpivot_columns
from visitprep.operators.split import SIDE, SIDES, TEST, TRAIN, filter_split
from visitprep.plans.cleaning import (
    IS_UNINFORMATIVE,
    Repairs,
    fill_missing_with_defaults,
    train_modes,
)
from visitprep.plans.conventions import MODE_FILLS, parse_duration_minutes
from visitprep.runtime.local import create_small_dataframe
from visitprep.runtime.scratch import measure, stage
from visitprep.schema import ANONYMOUS_COLUMNS, PATIENT_ID, ROW_ID

_FILLED_COLUMNS = list(dict.fromkeys(rule.column for rule in MODE_FILLS))


def trace_record_lineage(records: DataFrame) -> DataFrame:
    """Return each record's cleaning outcome (``fate``), its retained row and, for test, any identical train row.

    Duplicates within a patient are found using the partitioning left by imputation. Only records that may also match
    other records are reduced to a SHA-256 digest, grouped and joined.
    """
    repairs = Repairs.learn(records)
    imputed = repairs.fill(
        records.select(ROW_ID, PATIENT_ID, SIDE, *ANONYMOUS_COLUMNS), with_portion=True
    )
    drop_reason_expr = f"CASE WHEN {IS_UNINFORMATIVE} THEN 'dropped' WHEN duration IS NULL THEN 'no_minutes' END AS loss"
    cleaned = fill_missing_with_defaults(
        imputed.withColumn("duration", parse_duration_minutes()).selectExpr(
            "*", drop_reason_expr
        )
    )
    hashed = cleaned.withColumn("hashed", xxhash64(*ANONYMOUS_COLUMNS))
    duplicate_window = Window.partitionBy(
        PATIENT_ID, "hashed", *hashed.drop(ROW_ID, PATIENT_ID, "hashed").columns
    )
    first_row_id = (
        col(ROW_ID)
        if repairs.notes.can_broadcast
        else F.min(ROW_ID).over(duplicate_window)
    )
    staged = stage(hashed.withColumn("own_first", when(isnull("loss"), first_row_id)))
    non_candidates, candidates = split_duplicate_candidates(
        staged, col("hashed"), staged.filter(f"{ROW_ID} = own_first")
    )

    lineage_columns = (ROW_ID, PATIENT_ID, SIDE, "loss")
    non_candidate_lineage = non_candidates.selectExpr(
        *lineage_columns,
        *(
            f"if({SIDE} = '{split}', own_first, NULL) AS first_{split}"
            for split in SIDES
        ),
    )
    digest_expr = f"if(loss IS NULL, unhex(sha2(to_json(struct({', '.join(ANONYMOUS_COLUMNS)})), 256)), NULL) AS digest"
    digests = stage(candidates.selectExpr(*lineage_columns, digest_expr))
    first_id_exprs = (
        expr(f"min({ROW_ID}) FILTER (WHERE {SIDE} = '{split}') AS first_{split}")
        for split in SIDES
    )
    retained_ids = measure(
        digests.filter("loss IS NULL").groupBy("digest").agg(*first_id_exprs)
    )
    candidate_lineage = lookup_join(digests, retained_ids, ["digest"], ROW_ID).drop(
        "digest"
    )
    retained_id_expr = f"if({SIDE} = '{TRAIN}', first_{TRAIN}, first_{TEST})"
    return non_candidate_lineage.unionByName(candidate_lineage).selectExpr(
        *(ROW_ID, PATIENT_ID, SIDE),
        f"coalesce(loss, if({ROW_ID} = {retained_id_expr}, 'kept', 'merged')) AS fate",
        f"{retained_id_expr} AS kept_row_id",
        f"if({SIDE} = '{TEST}', first_{TRAIN}, NULL) AS train_row_id",
    )


def evaluate_mode_imputation(records: DataFrame) -> DataFrame:
    """Mask each non-null test value in turn and count how often the training modes recover it, per imputed column.

    ``n_right_baseline`` is the number of correct predictions when always using the column's overall training mode.
    """
    input_columns = sorted(
        {name for rule in MODE_FILLS for name in (rule.column, *rule.keys)}
    )
    test_counts = (
        filter_split(records, TEST)
        .groupBy(*input_columns)
        .agg(count("*").alias("n"), F.min(ROW_ID).alias(ROW_ID))
    )
    ground_truth = unpivot_columns(
        test_counts, _FILLED_COLUMNS, "truth", keep=test_counts.columns
    ).filter("truth IS NOT NULL")
    masked = ground_truth.withColumns(
        {
            name: expr(f"if(column_name = '{name}', NULL, {name})")
            for name in _FILLED_COLUMNS
        }
    )
    prediction_expr = (
        "CASE column_name "
        + " ".join(f"WHEN '{name}' THEN {name}" for name in _FILLED_COLUMNS)
        + " END AS guess"
    )
    predictions = (
        train_modes(records)
        .transform(masked)
        .selectExpr("column_name", "n", "truth", prediction_expr)
    )

    column_names_df = create_small_dataframe(
        records.sparkSession, zip(_FILLED_COLUMNS), "column_name string"
    )
    # Safe to broadcast: one row per imputed column.
    baseline_modes = group_modes(
        unpivot_columns(filter_split(records, TRAIN), _FILLED_COLUMNS, "cell"),
        ["column_name"],
        "cell",
    )
    metric_conditions = {
        "n_known": "truth IS NOT NULL",
        "n_guessed": "guess IS NOT NULL",
        "n_right": "guess = truth",
        "n_right_baseline": "mode = truth",
    }
    return (
        predictions.unionByName(column_names_df, allowMissingColumns=True)
        .join(broadcast(baseline_modes), "column_name", "left")
        .groupBy("column_name")
        .agg(
            *(
                expr(f"sum(if({condition}, n, 0)) AS {name}")
                for name, condition in metric_conditions.items()
            )
        )
        .withColumn("accuracy", try_divide("n_right", "n_guessed"))
        .select(
            "column_name",
            "n_known",
            "n_guessed",
            "n_right",
            "accuracy",
            "n_right_baseline",
        )
    )
