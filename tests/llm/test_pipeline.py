"""End-to-end tests that each corpus pipeline stage removes exactly the documents it should."""

import corpus_pipeline
from rentscope.llm.tables import COLUMNS
from tests.llm.corpus import BLANK_TEXTS, TextGenerator, write_corpus_tables
from tests.support import assert_rows


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    generator = TextGenerator(1)
    question = generator.prose(30)
    passage = generator.prose(60)
    clean = {
        doc_id: f"{generator.prose(150)} {passage * (doc_id % 3 == 0)}"
        for doc_id in range(100)
    }
    low_quality = {
        doc_id: generator.prose(100).replace(" ", " | ") for doc_id in range(100, 120)
    }
    duplicates = {
        120: clean[1],
        121: generator.edited(clean[2], 2),
        122: generator.edited(clean[2], 1),
    }
    contaminated = {130: f"{generator.prose(80)} {question}"}
    texts = (
        clean
        | low_quality
        | duplicates
        | contaminated
        | dict(enumerate(BLANK_TEXTS, 140))
    )
    rows = {
        doc_id: (doc_id, text, "en", None, len(text or ""))
        for doc_id, text in texts.items()
    }
    data_dir = write_corpus_tables(
        tmp_path,
        documents=[*rows.values(), rows[7]],
        labels=[(doc_id, int(doc_id in clean), 0) for doc_id in range(0, 120, 2)],
        benchmark=[(1, question)],
    )
    pieces_df = corpus_pipeline.run(spark, data_dir, str(tmp_path / "out"))

    expected_ids_by_stage = {
        "quality": [*clean, 7, *duplicates, *contaminated],
        "near_duplicates": [*clean, *contaminated],
        "decontamination": [*clean],
    }
    assert [name for name, _ in corpus_pipeline.STAGES] == [
        *expected_ids_by_stage,
        "packing",
    ]
    for stage, doc_ids in expected_ids_by_stage.items():
        stage_df = spark.read.parquet(str(tmp_path / "out" / stage))
        assert stage_df.columns == list(COLUMNS["documents"])
        assert_rows(stage_df, [rows[doc_id] for doc_id in doc_ids])
    totals = pieces_df.groupBy("doc_id", "doc_tokens").sum("length").collect()
    assert sorted(
        doc_id for doc_id, n_tokens, length in totals if n_tokens == length
    ) == list(clean)
    resumed_df = corpus_pipeline.run(spark, data_dir, str(tmp_path / "out"))
    assert sorted(resumed_df.inputFiles()) == sorted(pieces_df.inputFiles())


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    data_dir = write_corpus_tables(tmp_path, documents=[], labels=[], benchmark=[])
    assert_rows(corpus_pipeline.run(spark, data_dir), [])
