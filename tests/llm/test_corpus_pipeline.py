"""Tests for the corpus pipeline stages, using a sample corpus with injected test documents."""

import pytest

import corpus_pipeline
from ledgerwind.llm.frames import materialize_table
from ledgerwind.sources.datasets import read_dataset
from tests.llm.samples import awkward_rows, with_conflicting_columns
from tests.support import frame

JUNK, TOXIC, COPY, NEAR_COPY, QUOTING = range(9001, 9006)


@pytest.fixture(scope="module")
def outputs(spark, medium_dir):
    """Return three clean documents and a list of the pipeline input followed by each stage's output."""
    documents_df, labels_df = (
        read_dataset(spark, medium_dir, name) for name in ("documents", "labels")
    )
    clean_docs = documents_df.join(
        labels_df.filter("quality = 1 AND toxic = 0"), "doc_id", "left_semi"
    )
    clean_docs = (
        clean_docs.filter("lang = 'en' AND n_chars > 5000").orderBy("doc_id").take(3)
    )
    # These documents, including the insults, are synthetic test data.
    injected_rows = [
        (JUNK, "BUY!! NOW!! " * 200),
        (
            TOXIC,
            f"{clean_docs[0].text[:900]} stupid idiot, worthless moron and pathetic loser.",
        ),
        (COPY, clean_docs[1].text),
        (NEAR_COPY, clean_docs[1].text.replace("\n", " \n")),
        (
            QUOTING,
            " ".join(reversed(clean_docs[0].text.split()))
            + clean_docs[2].text[2000:2600],
        ),
    ]
    injected_df = frame(
        spark,
        documents_df.schema,
        [(*row, None, None, None) for row in injected_rows + awkward_rows()],
    )
    stage_dfs = [with_conflicting_columns(documents_df.union(injected_df.coalesce(1)))]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(
            materialize_table(stage(spark, stage_dfs[-1], medium_dir), name)
        )
    return clean_docs, stage_dfs


def test_all_stages_except_last_preserve_schema(outputs):
    input_df, *cleaned_dfs, _ = outputs[1]
    assert all(df.dtypes == input_df.dtypes for df in cleaned_dfs)


def test_each_stage_drops_targeted_documents_and_retains_most_others(outputs):
    stage_doc_ids = [
        {row.doc_id for row in df.select("doc_id").collect()} for df in outputs[1]
    ]
    injected_ids = set(range(JUNK, QUOTING + 1))
    assert [
        (before - after) & injected_ids
        for before, after in zip(stage_doc_ids, stage_doc_ids[1:])
    ] == [{JUNK}, {TOXIC}, {COPY, NEAR_COPY}, set(), set()]
    assert all(
        after <= before and len(after) > 0.8 * len(before)
        for before, after in zip(stage_doc_ids, stage_doc_ids[1:])
    )
    assert stage_doc_ids[3] == stage_doc_ids[4] == stage_doc_ids[5]


def test_removes_duplicate_passage_and_packs_remaining_text(outputs):
    clean_docs, (*_, deduplicated_df, pieces_df) = outputs
    [quoting_doc] = deduplicated_df.filter(f"doc_id = {QUOTING}").collect()
    assert (
        clean_docs[2].text[2200:2400] not in quoting_doc.text
        and quoting_doc.n_chars == len(quoting_doc.text) > 4000
    )
    doc_pieces = pieces_df.filter(f"doc_id = {QUOTING}").collect()
    assert sum(len(piece.ids) for piece in doc_pieces) == 4 * doc_pieces[0].doc_tokens


def test_empty_corpus_returns_no_pieces(spark, small_dir, tmp_path):
    for name in ("documents", "labels"):
        read_dataset(spark, small_dir, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
