"""Tests for how often jobs scan their source when no lookup table can be broadcast."""

import pyarrow as pa
import pytest

from tests.support.frames import get_query_plan
from visitprep.operators.impute import ModeFill, ModeImputerModel
from visitprep.runtime.limits import BROADCAST_BYTES
from visitprep.runtime.scratch import measure


def test_small_batch_does_not_shuffle_large_mode_table(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES.setting, "2000")
    mode_table = measure(
        session.range(50_000).selectExpr("id AS key", "string(id) AS value")
    )
    batch_df = session.range(5).selectExpr(
        "id", "id * 7 AS key", "string(NULL) AS value"
    )
    imputed_df = ModeImputerModel(
        [ModeFill("value", ["key"])], [mode_table], "id"
    ).transform(batch_df)
    assert not mode_table.can_broadcast and "SortMergeJoin" not in get_query_plan(
        imputed_df
    )
    assert sorted(int(row.value) for row in imputed_df.collect()) == [0, 7, 14, 21, 28]
