"""End-to-end pipeline tests on a synthetic corpus with documents for each stage to filter out."""

import random

import pyarrow as pa

import corpus_pipeline
from tests.llm.support import EDGE_CASE_TEXTS, junk, prose, save_table


def test_each_stage_drops_expected_documents_and_retains_clean_ones(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(1)
    clean_texts = [prose(rng, 150) for _ in range(59)] + [prose(rng, 3000)]
    # This near-duplicate shares 146 of its 176 shingles with the original (83% Jaccard similarity).
    near_duplicate = f"{clean_texts[1]} {prose(random.Random(2), 30)}"
    bad_texts = [
        *(junk(rng, 150) for _ in range(30)),
        prose(rng, 49),
        clean_texts[0],
        near_duplicate,
        *EDGE_CASE_TEXTS,
    ]
    texts = [*clean_texts, *bad_texts, clean_texts[2]]
    ids = [*range(len(clean_texts) + len(bad_texts)), 2]
    labelled_ids = [*range(40), *range(60, 80)]
    save_table(
        tmp_path,
        "labels",
        doc_id=labelled_ids,
        quality=[int(doc_id < 60) for doc_id in labelled_ids],
    )
    columns = {"doc_id": ids, "text": texts, "score": ids, "kept": ids, "row": ids}
    stage_input_ids = []

    def spy_on_stage(stage):
        def wrapper(spark, docs_df, data_dir):
            assert docs_df.columns == list(columns)
            stage_input_ids.append({row.doc_id for row in docs_df.collect()})
            return stage(spark, docs_df, data_dir)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on_stage(stage)) for name, stage in corpus_pipeline.STAGES],
    )

    pieces = corpus_pipeline.run(
        spark, save_table(tmp_path, "documents", **columns)
    ).collect()

    _, ids_after_classifier, ids_after_rules, ids_after_dedup = stage_input_ids
    assert ids_after_classifier & set(range(93)) == {*range(60), 90, 91, 92}
    assert ids_after_rules == {*range(60), 91, 92} and ids_after_dedup == set(range(60))
    assert sorted(row.doc_id for row in pieces if row.piece == 0) == list(range(60))
    assert all(
        len(row.token_ids) == 4 * row.length and row.offset + row.length <= 2048
        for row in pieces
    )


def test_empty_corpus_produces_no_pieces(spark, tmp_path):
    empty_ints = pa.array([], pa.int64())
    save_table(tmp_path, "labels", doc_id=empty_ints, quality=empty_ints)
    data_dir = save_table(
        tmp_path, "documents", doc_id=empty_ints, text=pa.array([], pa.string())
    )
    assert corpus_pipeline.run(spark, data_dir).collect() == []
