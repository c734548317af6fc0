"""End-to-end tests for the corpus pipeline. The toxic text and password are synthetic."""

import pytest
from sentencepiece import SentencePieceProcessor

from corpus_pipeline import STAGES, run
from kerbflow.llm.queries import PIECE_MODEL
from kerbflow.llm.tables import read_corpus_table, resolve_tokenizer_path
from kerbflow.llm.tasks import materialize
from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, make_documents, random_text
from tests.support import make_df, rows


@pytest.fixture
def folder_with(tmp_path):
    def write_corpus(docs: list, labels: list, benchmark_items: list) -> str:
        make_documents(docs).write.parquet(f"{tmp_path}/documents.parquet")
        make_df("doc_id bigint, toxic int", labels).write.parquet(
            f"{tmp_path}/labels.parquet"
        )
        make_df("item_id bigint, text string", benchmark_items).write.parquet(
            f"{tmp_path}/benchmark.parquet"
        )
        return str(tmp_path)

    return write_corpus


def test_each_stage_changes_only_expected_rows(spark, folder_with):
    clean = [(n, random_text(n, 60)) for n in range(100, 300)]
    toxic = [(n, f"{random_text(n, 60)} rotten dolt") for n in range(300, 340)]
    duplicates = [(400, random_text(100, 60)), (401, random_text(101, 62))]
    contaminated = (402, f"{random_text(402, 90)} {random_text(1, 15)}")
    secret = (403, "passwd: not-a-real-one !")
    labels = [(doc_id, int(doc_id >= 300)) for doc_id, _ in clean + toxic[:30]]
    input_rows = [*EDGE_CASE_ROWS, *clean, *toxic, *duplicates, contaminated, secret]
    data_dir = folder_with(input_rows, labels, [(0, random_text(1, 15))])
    edge_case_duplicates = [(2, ""), (None, None), EDGE_CASE_ROWS[7]]
    redacted = (403, "[REDACTED] !")
    changes = [
        (toxic, []),
        (duplicates + edge_case_duplicates, []),
        ([contaminated], []),
        ([secret], [redacted]),
    ]

    docs_df, expected = read_corpus_table(spark, data_dir, "documents"), to_multiset(
        input_rows
    )
    for (_, stage), (removed, added) in zip(STAGES, changes):
        output_df = materialize(stage(spark, docs_df, data_dir))
        expected = expected - to_multiset(removed) + to_multiset(added)
        assert (
            output_df.dtypes == docs_df.dtypes
            and to_multiset(output_df.select("doc_id", "text")) == expected
        )
        docs_df = output_df

    reference = SentencePieceProcessor(
        resolve_tokenizer_path(PIECE_MODEL), add_bos=True, add_eos=True
    )
    encoded = [
        (doc_id, reference.encode(text or "")) for doc_id, text in expected.elements()
    ]
    assert to_multiset(run(spark, data_dir)) == to_multiset(
        (doc_id, len(ids), ids, True) for doc_id, ids in encoded
    )


def test_empty_tables_return_no_rows(spark, folder_with):
    assert rows(run(spark, folder_with([], [], []))) == []
