"""End-to-end tests of the corpus pipeline and reports. The test texts and secret are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from apronlake.llm import queries
from apronlake.sources.scratch import IterationStore, materialize
from tests.llm.support import EDGE_CASE_TEXTS, generate_random_words, write_table
from tests.support import collect_dicts, collect_rows
from tests.test_lost_executors import simulate_executor_loss

REPORTS = [
    queries.url_verdicts,
    queries.page_texts,
    queries.secret_findings,
    queries.token_round_trip,
    queries.document_languages,
    queries.document_quality,
    queries.near_duplicate_documents,
    queries.repeated_passages,
    queries.near_duplicate_embeddings,
    queries.sequence_layout,
]

# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = "id node cell key count ids score kept host length start cuts secrets word _rows".split()


def write_dataset(folder, sample_dir: str, **tables: list[dict]) -> str:
    for name in ("documents", "pages", "embeddings"):
        schema = pq.read_schema(f"{sample_dir}/{name}.parquet")
        extended_schema = pa.schema(
            [
                *schema,
                *(pa.field(column, pa.string()) for column in CONFLICTING_COLUMNS),
            ]
        )
        write_table(folder, name, tables.get(name, []), extended_schema)
    return str(folder)


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory, sample_dir) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"), sample_dir)


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory, sample_dir) -> str:
    """Write nine rows per table: edge-case values, one duplicate row and one all-null row."""
    texts = [*enumerate(EDGE_CASE_TEXTS), (3, EDGE_CASE_TEXTS[3]), (None, None)]
    return write_dataset(
        tmp_path_factory.mktemp("odd"),
        sample_dir,
        documents=[
            {"doc_id": row_id, "text": text, "lang": row_id and "en" or None}
            for row_id, text in texts
        ],
        pages=[
            {"page_id": row_id, "url": text, "html": text} for row_id, text in texts
        ],
        embeddings=[
            {"vec_id": row_id, "embedding": [row_id, 1] if text else None}
            for row_id, text in texts
        ],
    )


@pytest.mark.parametrize("report", [*REPORTS, corpus_pipeline.run])
def test_empty_input_returns_no_rows(spark, empty_dir, report):
    assert collect_rows(report(spark, empty_dir)) == []


@pytest.mark.parametrize("report", REPORTS)
def test_reports_return_one_result_per_edge_case_row(spark, odd_dir, report):
    ids = [row[0] for row in collect_rows(report(spark, odd_dir))]
    assert sorted(ids, key=str) == [0, 1, 2, 3, 3, 4, 5, 6, None]


def test_pipeline_handles_edge_case_rows(spark, odd_dir):
    assert sorted(collect_rows(corpus_pipeline.run(spark, odd_dir), "doc_id")) == [
        (3,),
        (5,),
        (6,),
    ]


def test_each_stage_produces_expected_output_despite_executor_loss(
    spark, tmp_path, sample_dir, monkeypatch
):
    original_save = IterationStore.save

    def save_with_executor_loss(store, state):
        saved = original_save(store, state)
        simulate_executor_loss(spark)
        return saved

    monkeypatch.setattr(IterationStore, "save", save_with_executor_loss)
    rng = random.Random(0)
    first, passage, second, third = (
        " ".join(generate_random_words(rng, 80)) for _ in range(4)
    )
    texts = {
        0: f"{first}\n{passage}",
        1: "404 - 500",
        2: f"{first.upper()} {passage}",
        3: f"{passage}\n{second}",
        4: passage,
        5: f"{third} password: correct-horse-battery",
    }
    records = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": "en",
            "source": "web",
            "n_chars": len(text),
        }
        for doc_id, text in texts.items()
    ]
    folder = write_dataset(tmp_path, sample_dir, documents=records)
    changes_by_stage = [
        {1: None},
        {2: None},
        {3: second, 4: None},
        {5: f"{third} password: [SECRET]"},
    ]

    docs = queries.read_table(spark, folder, "documents")
    *cleaning_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for (_, stage), changes in zip(cleaning_stages, changes_by_stage, strict=True):
        docs = materialize(stage(spark, docs, folder), "stage")
        texts = {doc_id: text for doc_id, text in (texts | changes).items() if text}
        expected = [
            records[doc_id] | {"text": texts[doc_id], "n_chars": len(texts[doc_id])}
            for doc_id in texts
        ]
        assert collect_dicts(docs.orderBy("doc_id")) == expected
    packed = packing_stage(spark, docs, folder)
    assert sorted(collect_rows(packed, "doc_id", "sequence_id")) == [
        (0, 0),
        (3, 0),
        (5, 0),
    ]
