import corpus_pipeline
from hazecast.llm.tables import CORPUS_SCHEMAS, read_corpus_table
from hazecast.session import stage
from tests.llm.corpus import prose, table, with_conflicting_columns

# The credential and the low-quality text are synthetic test data.
SECRET = "password = madeup123"
BENCHMARK_ITEM = prose(1000, 30)


def store(spark, output_dir, **tables) -> str:
    for name, rows in tables.items():
        table(spark, CORPUS_SCHEMAS[name], rows).write.parquet(
            str(output_dir / f"{name}.parquet")
        )
    return str(output_dir)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    texts = {doc_id: prose(doc_id, 80) for doc_id in range(40)}
    texts |= {
        doc_id: prose(doc_id, 80).upper().replace(" ", "!!! ")
        for doc_id in range(40, 60)
    }
    labels = [(doc_id, int(doc_id < 40), 0) for doc_id in range(5, 55)] + [
        (None, None, None)
    ]
    texts |= {
        60: texts[1].replace(" ", "\n", 1),
        61: f"{prose(61, 50)} {BENCHMARK_ITEM}",
    }
    texts |= {62: f"{prose(62, 80)} {SECRET}", 63: None, 64: "", 65: prose(65, 20_000)}
    rows = [
        (n, text, None, [None, "a", "b"][n % 3], len(text or ""))
        for n, text in texts.items()
    ]
    rows += [rows[2], (None, prose(66, 80), "en", "a", None)]
    input_dir = store(
        spark, tmp_path, documents=rows, labels=labels, benchmark=[(1, BENCHMARK_ITEM)]
    )

    documents_df = with_conflicting_columns(
        read_corpus_table(spark, input_dir, "documents")
    )
    columns, stage_outputs = documents_df.columns, []
    for _, transform in corpus_pipeline.STAGES:
        assert documents_df.columns == columns
        documents_df = stage(transform(spark, documents_df, input_dir))
        stage_outputs.append(documents_df.collect())
    clean_ids, deduplicated_ids, decontaminated_ids, redacted_ids, mixed_ids = (
        {row.doc_id for row in output} for output in stage_outputs
    )

    assert clean_ids - {63, 64} == {*range(40), 60, 61, 62, 65, None}
    assert deduplicated_ids == clean_ids - {60, 64} and len(stage_outputs[1]) == len(
        deduplicated_ids
    )
    assert redacted_ids == decontaminated_ids == deduplicated_ids - {61}
    redacted_row = next(row for row in stage_outputs[3] if row.doc_id == 62)
    assert (
        redacted_row.text == f"{prose(62, 80)} [ASSIGN]"
        and redacted_row.n_chars == len(redacted_row.text)
    )
    assert mixed_ids <= redacted_ids and len(stage_outputs[4]) > len(mixed_ids)


def test_empty_inputs(spark, tmp_path):
    input_dir = store(spark, tmp_path, documents=[], labels=[], benchmark=[])
    assert corpus_pipeline.run(spark, input_dir).collect() == []
