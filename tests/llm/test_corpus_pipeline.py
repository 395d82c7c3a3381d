"""Test that each pipeline stage affects the final output. The email address is synthetic."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import (
    assert_same_rows,
    load_reference_tokenizer,
    make_edge_case_rows,
    generate_text,
)
from tests.support import create_arrow_table, list_staging_dirs

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, kept string"
QUESTION = generate_text(500, 20)


def write_data_dir(path, rows):
    path.mkdir()
    records = [(doc_id, text, "en", None, None, "extra") for doc_id, text in rows]
    pq.write_table(create_arrow_table(SCHEMA, records), path / "documents.parquet")
    benchmark = create_arrow_table("item_id bigint, text string", [(1, QUESTION)])
    pq.write_table(benchmark, path / "benchmark.parquet")
    return str(path)


def test_each_stage_takes_effect(spark, tmp_path):
    clean_rows = [(n, generate_text(n, 100)) for n in range(40)] + [
        (40, generate_text(40, 30_000))
    ]
    dirty_rows = [
        (50, generate_text(50, 100).replace(" ", "### ")),
        (51, generate_text(1, 95)),
        (52, f"{generate_text(52, 100)} {QUESTION}"),
        (53, f"{generate_text(53, 100)} someone@example.org"),
    ]
    data_dir = write_data_dir(
        tmp_path / "in",
        [*clean_rows, *dirty_rows, *make_edge_case_rows(generate_text(60, 100))],
    )
    staging_dirs_before = list_staging_dirs(spark)
    result = corpus_pipeline.run(spark, data_dir, tmp_path / "out").collect()
    assert list_staging_dirs(spark) == staging_dirs_before

    stages = [
        pq.read_table(stage_dir) for stage_dir in sorted((tmp_path / "out").iterdir())
    ]
    remaining_ids = [
        set(stage["doc_id"].to_pylist()) & {50, 51, 52, 53} for stage in stages
    ]
    assert remaining_ids == [{51, 52, 53}, {52, 53}, {53}, {53}, {53}]
    assert all(
        stage.schema.names == create_arrow_table(SCHEMA, []).schema.names
        for stage in stages[:-1]
    )
    assert all(row["n_chars"] == len(row["text"]) for row in stages[3].to_pylist())

    expected_docs = [
        *clean_rows,
        (53, f"{generate_text(53, 100)} [EMAIL]"),
        (9100, generate_text(60, 100)),
    ]
    expected_docs += [(9100, generate_text(9100, 60)), (None, generate_text(9101, 60))]
    ref_tokenizer = load_reference_tokenizer()
    encoded = [
        (n, ref_tokenizer.encode(text, add_special_tokens=False).ids)
        for n, text in expected_docs
    ]
    assert_same_rows(
        result,
        [(n, ids, len(ids), ref_tokenizer.decode(ids, False)) for n, ids in encoded],
    )


def test_resume_restarts_from_first_incomplete_stage(spark, tmp_path, monkeypatch):
    stage_calls = []

    def make_drop_stage(doc_id):
        def drop_document(spark, docs, sf_dir):
            stage_calls.append(doc_id)
            return docs.where(docs["doc_id"] != doc_id)

        return f"drop_{doc_id}", drop_document

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [make_drop_stage(1), make_drop_stage(2), make_drop_stage(3)],
    )
    data_dir = write_data_dir(tmp_path / "in", [(n, "text") for n in range(5)])
    out_dir = tmp_path / "out"
    corpus_pipeline.run(spark, data_dir, out_dir)
    with pytest.raises(FileExistsError):
        corpus_pipeline.run(spark, data_dir, out_dir)

    (out_dir / "2_drop_2" / "_SUCCESS").unlink()
    for _ in range(2):
        result = corpus_pipeline.run(spark, data_dir, out_dir, resume=True)
        assert_same_rows(result.select("doc_id").collect(), [(0,), (4,)])
        assert stage_calls == [1, 2, 3, 2, 3]
        assert all("3_drop_3_attempt_2" in file for file in result.inputFiles())
    assert list((out_dir / "2_drop_2").glob("*.parquet"))


def test_empty_corpus(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_data_dir(tmp_path / "in", []))
    assert result.columns == ["doc_id", "ids", "n_tokens", "decoded"]
    assert result.isEmpty()
