"""Check that each registered query with DuckDB reference SQL returns exactly the same rows."""

from revisit.plans.registry import QUERIES
from revisit.plans.statements import STATEMENTS
from tests.compare import assert_same_rows, stated
from tests.runs import parametrize_runs

QUERIES_WITH_SQL = [name for name in QUERIES if name in STATEMENTS]


@parametrize_runs(*QUERIES_WITH_SQL)
def test_query_matches_reference_sql(run):
    assert run.table.num_rows > 0
    assert_same_rows(run.table, stated(run.folder, run.query))


@parametrize_runs(*QUERIES_WITH_SQL, on=("empty",))
def test_query_matches_reference_sql_on_empty_input(run):
    assert_same_rows(run.table, stated(run.folder, run.query))


@parametrize_runs(
    "saved_model_auc",
    "roc_pr_curve",
    "decile_gains",
    "feature_correlations",
    on=("one_label",),
)
def test_query_matches_reference_sql_without_positive_labels(run):
    assert_same_rows(run.table, stated(run.folder, run.query))


@parametrize_runs(
    "score_backfill",
    "score_unique_users",
    "score_contributions",
    "late_rows_rescore",
    "mail_control_lift",
    "eligibility_waterfall",
    "eligibility_as_of_day",
    "auc_by_day_and_segment",
    "feature_drift",
    "score_drift",
    on=("awkward",),
    tight=True,
)
def test_large_table_code_paths_match_reference_sql(run):
    assert_same_rows(run.table, stated(run.folder, run.query))
