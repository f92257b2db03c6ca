"""Row-numbering and iterative jobs must return the same result after losing executors and their data."""

import pytest

from ledgersift.queries import catalog
from tests.helpers import run_reference_sql, collect_row_counts


@pytest.mark.usefixtures("losing_executors")
@pytest.mark.parametrize(
    "name", ["load_tx_csv", "rank_score_disagreement", "trace_case_funds"]
)
def test_result_matches_reference_sql_after_executor_loss(spark, awkward_ledger, name):
    assert (
        collect_row_counts(catalog.get_all_queries()[name](spark, awkward_ledger))
        == run_reference_sql(name, awkward_ledger)[1]
    )
