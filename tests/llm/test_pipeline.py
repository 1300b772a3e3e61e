"""Tests for the corpus pipeline, using injected test cases. A made-up word stands in for toxic language."""

import corpus_pipeline
from spinlake.llm.recipe import read_table
from spinlake.workspace import materialize, create_small_df
from tests.llm.corpus import (
    assert_selected_documents,
    to_multiset,
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    add_conflicting_columns,
)

QUESTION = generate_text(50, 30)
CLEAN = [(n, generate_text(n, 120)) for n in range(100, 220)]
TOXIC = [
    (n, f"{generate_text(n, 50)} grxwyk {generate_text(-n, 50)} grxwyk")
    for n in range(300, 340)
]


def write_folder(spark, folder, documents):
    labels = [(doc_id, 0) for doc_id, _ in CLEAN] + [
        (doc_id, 1) for doc_id, _ in TOXIC[5:]
    ]
    add_conflicting_columns(create_documents_df(spark, documents)).write.parquet(
        f"{folder}/documents.parquet"
    )
    create_small_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    create_small_df(spark, [(0, QUESTION)], "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    whitespace_duplicate = (400, CLEAN[0][1].replace(" ", "\n "))
    near_duplicate = (401, CLEAN[1][1] + " and more")
    contaminated_doc = (402, f"{generate_text(402, 80)} {QUESTION}")
    removed_by_stage = {
        "toxicity": TOXIC,
        "exact_dedup": [
            whitespace_duplicate,
            (2, ""),
            (None, None),
            (6, generate_text(6, 60)),
            (None, generate_text(7, 60)),
        ],
        "near_dedup": [near_duplicate],
        "decontamination": [contaminated_doc],
    }
    remaining = to_multiset(
        [
            *CLEAN,
            *TOXIC,
            *make_edge_case_documents(),
            whitespace_duplicate,
            near_duplicate,
            contaminated_doc,
        ]
    )
    folder = write_folder(spark, tmp_path, remaining.elements())
    docs_df = read_table(spark, folder, "documents")

    *filter_stages, (_, pack) = corpus_pipeline.PIPELINE_STAGES
    assert [name for name, _ in filter_stages] == list(removed_by_stage)
    for name, stage in filter_stages:
        remaining -= to_multiset(removed_by_stage[name])
        filtered_df = materialize(stage(spark, docs_df, folder))
        assert_selected_documents(filtered_df, docs_df, remaining.elements())
        docs_df = filtered_df
    first_pieces_df = pack(spark, docs_df, folder).filter("piece = 0").select("doc_id")
    assert to_multiset(first_pieces_df) == to_multiset(
        [doc_id] for doc_id, _ in remaining.elements()
    )


def test_empty_input_produces_no_sequences(spark, tmp_path):
    packed_df = corpus_pipeline.run(spark, write_folder(spark, tmp_path, []))
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids",
        "sequence_id",
        "offset",
    ]
    assert packed_df.isEmpty()
