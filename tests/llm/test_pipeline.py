from collections import Counter

import corpus_pipeline
from hearthline.scratch import materialize
from tests.llm.support import (
    preserves_clashing_columns,
    make_df,
    random_text,
    with_clashing_columns,
)

CORPUS_SCHEMA = "doc_id long, text string, lang string, source string"


def test_each_stage_processes_previous_stage_output(spark):
    docs = [
        (i, random_text(i, 200, "aeikt"), "ka", f"source{i % 3}") for i in range(30)
    ]
    docs += [
        (30, None, None, None),
        (31, "12 34", "ka", "source0"),
        (32, "это другой язык", None, "source0"),
        (33, docs[0][1].upper(), "ka", "source0"),
        (34, f"{docs[1][1]} kite", "ka", "source1"),
        docs[2],
        (None, random_text(99, 3000, "aeikt"), None, None),
    ]
    df = with_clashing_columns(make_df(spark, docs, CORPUS_SCHEMA))
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        input_columns = df.columns
        df = materialize(stage(spark, df, ""))
        stage_outputs[name] = df.collect()
        assert name == "packing" or (
            df.columns == input_columns
            and preserves_clashing_columns(stage_outputs[name])
        )

    id_counts = {
        name: Counter(row.doc_id for row in rows)
        for name, rows in stage_outputs.items()
    }
    assert Counter(doc[0] for doc in docs) - id_counts["language_id"] == Counter(
        [30, 31, 32]
    )
    assert id_counts["language_id"] - id_counts["exact_dedup"] == Counter([0, 2])
    assert id_counts["exact_dedup"] - id_counts["near_dedup"] == Counter([34])
    assert id_counts["mixing"].keys() <= id_counts["near_dedup"].keys()
    assert set(id_counts["mixing"].values()) == {1, 2}
    assert (
        Counter(row.doc_id for row in stage_outputs["packing"] if row.piece == 0)
        == id_counts["mixing"]
    )


def test_empty_input(spark, tmp_path):
    make_df(spark, [], CORPUS_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
