import pyarrow as pa

import corpus_pipeline
from cabinpulse.scratch import staged
from cabinpulse.sources.tables import read_table
from tests.llm import support
from tests.llm.support import bag, documents, make_edge_case_documents, prose
from tests.support import append_parquet_file


def write_data_dir(spark, data_dir, rows):
    append_parquet_file(
        data_dir,
        "documents",
        support.with_conflicting_columns(documents(spark, rows)).toArrow(),
    )
    append_parquet_file(
        data_dir, "benchmark", pa.table({"item_id": [1], "text": [prose(50, 15)]})
    )
    return str(data_dir)


def test_each_stage_drops_expected_documents(spark, tmp_path):
    long_text = prose(11, 4000)
    unique_line = prose(13, 30)
    rows = [
        (1, long_text),
        (2, prose(12, 60) + "\nAll rights reserved."),
        (3, " | ".join(prose(14, 40).split())),
        (4, long_text),
        (5, prose(12, 60)[1:] + "\n" + unique_line),
        (6, "Some new words. " + long_text),
        (7, f"{prose(15, 40)} {prose(50, 15)}"),
        (
            8,
            " ".join(long_text.split()[:2000])
            + ".\n"
            + " ".join(long_text.split()[2000:]),
        ),
    ]
    data_dir = write_data_dir(spark, tmp_path, rows)
    docs = read_table(spark, data_dir, "documents")
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = staged(stage(spark, docs, data_dir))
        stage_outputs[name], docs = (
            dict(support.assert_columns_preserved(result, docs)),
            result,
        )
    ids_by_stage = [sorted(texts) for texts in stage_outputs.values()]
    assert ids_by_stage == [
        [1, 2, 4, 5, 6, 7, 8],
        [1, 2, 5, 7, 8],
        [1, 2, 5, 7],
        [1, 2, 5],
    ]
    assert stage_outputs["decontamination"] == {
        1: long_text,
        2: prose(12, 60),
        5: unique_line,
    }
    assert bag(corpus_pipeline.run(spark, data_dir).collect()) == bag(
        corpus_pipeline.pack(spark, docs, "").collect()
    )


def test_edge_case_documents(spark, tmp_path):
    packed_df = corpus_pipeline.run(
        spark, write_data_dir(spark, tmp_path, make_edge_case_documents())
    )
    assert bag(packed_df.filter("start = 0").select("doc_id").collect()) == bag(
        zip([None, 2**63 - 1, 9001, 9001, 9003])
    )


def test_empty_table(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, [])).collect() == []
    )
