"""Results do not change when shuffle output is lost in the middle of a job."""

import corpus_pipeline
from cabinpulse.llm import queries
from cabinpulse.llm.substring_dedup import remove_repeated_passages
from tests.faults import losing_shuffle_output
from tests.llm.support import bag, documents, prose


def test_pipeline_and_token_matrices_tolerate_shuffle_loss(spark, small_data):
    def collect_results():
        return [
            bag(query(spark, small_data).collect())
            for query in (corpus_pipeline.run, queries.token_matrices)
        ]

    baseline = collect_results()
    with losing_shuffle_output(spark):
        assert collect_results() == baseline


def test_dedup_with_duplicate_and_null_ids_tolerates_shuffle_loss(spark, as_if_large):
    docs_df = documents(
        spark, [(i % 40 or None, prose(i % 90, 25)) for i in range(400)]
    ).repartition(5)
    baseline = bag(remove_repeated_passages(docs_df).collect())
    with losing_shuffle_output(spark):
        assert bag(remove_repeated_passages(docs_df).collect()) == baseline
