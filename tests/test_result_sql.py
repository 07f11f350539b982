"""Each job against DuckDB SQL that states what it returns, on the small
copy of the tables that holds nulls, repeated rows and repeated keys."""

import pytest

from fundtrace.plans import  incremental
from tests.compare import assert_same, data_dir


def test_incremental_merge_matches_clean_table(spark):
    folder = data_dir("sf0.001")
    assert_same(incremental.incremental_transfer_merge(spark, folder, first_run_batches=3),
                incremental.INCREMENTAL_TRANSFER_MERGE_SQL, folder)
