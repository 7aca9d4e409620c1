import pytest
from pyspark.sql.functions import col, length, lit

import corpus_pipeline
from pricetrail.llm.queries import read_corpus_table, tokenizer_file
from pricetrail.sources.workspace import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_df,
    read_sample_rows,
)
from tests.llm.test_decontamination import reference_contamination
from tests.llm.test_packing import (
    expected_piece_bytes,
    reference_token_ids,
    validate_sequence_lengths,
)
from tests.llm.test_pii import plain_spans
from tests.llm.test_simhash import plain_fingerprint, reference_duplicate_groups
from tests.support import collect_rows


def test_each_stage_processes_previous_stage_output(spark, sample_tables):
    stage_dfs = [read_corpus_table(spark, sample_tables, "documents")]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], sample_tables)))
        assert stage_dfs[-1].dtypes == stage_dfs[0].dtypes
    _, filtered, deduplicated, decontaminated, redacted = (
        dict(collect_rows(df, "doc_id", "text")) for df in stage_dfs
    )

    labels = read_sample_rows(sample_tables, "labels", "doc_id", "quality")
    assert sum((doc_id in filtered) == label for doc_id, label in labels) >= 0.98 * len(
        labels
    )
    assert (
        set(deduplicated)
        == set(
            reference_duplicate_groups(
                list(filtered), list(map(plain_fingerprint, filtered.values()))
            )
        )
        < set(filtered)
    )
    contaminated_pairs = reference_contamination(
        deduplicated.items(),
        read_sample_rows(sample_tables, "benchmark", "item_id", "text"),
    )
    assert (
        set(decontaminated)
        == set(deduplicated) - {pair[0] for pair in contaminated_pairs}
        < set(deduplicated)
    )
    assert set(redacted) == set(decontaminated) and not any(
        map(plain_spans, redacted.values())
    )
    assert (
        0
        < sum(redacted[doc_id] != text for doc_id, text in decontaminated.items())
        < 0.1 * len(decontaminated)
    )
    assert stage_dfs[-1].filter(col("n_chars") != length("text")).isEmpty()

    ids_by_doc = reference_token_ids(redacted.items(), tokenizer_file())
    pieces = corpus_pipeline.run(spark, sample_tables).toArrow().to_pylist()
    assert all(
        piece["token_ids"] == expected_piece_bytes(piece, ids_by_doc)
        for piece in pieces
    )
    assert validate_sequence_lengths(pieces, redacted.items(), ids_by_doc)[-1] == 2048


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, sample_tables, name, stage):
    texts = read_sample_rows(sample_tables, "documents", "text")[:20]
    duplicate_id_rows = [(i % 2 or None, text) for i, (text,) in enumerate(texts)]
    input_df = make_documents_df(
        spark, [*EDGE_CASE_ROWS, *duplicate_id_rows]
    ).withColumn("n_chars", lit(None).cast("long"))
    result_df = stage(spark, input_df, sample_tables)
    assert name == "packing" or result_df.dtypes == input_df.dtypes
    assert {None, 1} <= {row[0] for row in collect_rows(result_df)}
    assert collect_rows(stage(spark, make_documents_df(spark, []), sample_tables)) == []


def test_quality_filter_keeps_all_rows_without_labels(spark, tmp_path):
    make_documents_df(spark, EDGE_CASE_ROWS).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    make_df(spark, "doc_id long, quality int", []).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert corpus_pipeline.keep_good_quality(
        spark, make_documents_df(spark, EDGE_CASE_ROWS), str(tmp_path)
    ).count() == len(EDGE_CASE_ROWS)
