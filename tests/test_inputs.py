from __future__ import annotations

from oracle_compare import assert_same_rows, duck_for

from quarry.plans.inputs import INPUT_ROW_COUNTS_SQL, input_row_counts


def test_input_row_counts(spark, sf001, odd):
    assert_same_rows(input_row_counts(spark, sf001), duck_for(sf001), INPUT_ROW_COUNTS_SQL)
    assert_same_rows(input_row_counts(spark, odd), duck_for(odd), INPUT_ROW_COUNTS_SQL)
