"""Tests that results do not change when shuffle output is lost in the middle of a job."""

from cabinpulse.plans import splitting, tracking
from tests.faults import losing_shuffle_output


def test_exact_splits_and_as_of_joins_tolerate_lost_shuffle_output(
    spark, medium_data, as_if_large
):
    def collect_results():
        queries = (splitting.stratified_split_rows, tracking.automl_versus_baseline)
        return [
            sorted(query(spark, medium_data).collect(), key=repr) for query in queries
        ]

    expected = collect_results()
    with losing_shuffle_output(spark):
        assert collect_results() == expected
