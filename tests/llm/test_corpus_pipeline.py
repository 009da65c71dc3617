import pytest
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from alarmsieve.llm.queries import PIECE_MODEL, read_corpus_table
from alarmsieve.llm.staging import materialize_to_staging
from alarmsieve.llm.vocabularies import vocabulary_path
from alarmsieve.sources.tables import read_parquet
from tests.llm.corpora import sort_rows, generate_text

RESULT_COLUMNS = [
    "score",
    "predicted",
    "removed_lines",
    "topic",
    "n_tokens",
    "selected",
    "ids",
]
STAGES = dict(corpus_pipeline.STAGES)


def as_documents(df):
    lang = "if(doc_id = 5, NULL, 'en') AS lang"
    source = "string(doc_id % 2) AS source"
    return df.selectExpr("*", lang, source, "bigint(length(text)) AS n_chars")


def test_pipeline_outputs_token_ids_of_cleaned_documents(spark, small_dir, documents):
    processor = SentencePieceProcessor(model_file=vocabulary_path(PIECE_MODEL))
    input_lines_by_doc = {
        row.doc_id: row.text.split("\n") for row in documents.collect()
    }
    rows = corpus_pipeline.run(spark, small_dir).collect()
    texts = [(row.doc_id, processor.decode(row.ids)) for row in rows]
    output_lines = [
        (doc_id, line) for doc_id, text in texts for line in text.split("\n") if line
    ]
    assert 0.25 < len(rows) / len(input_lines_by_doc) < 0.55
    assert all(
        row.n_tokens == len(row.ids) and row.ids[-1] == processor.eos_id()
        for row in rows
    )
    assert all(line in input_lines_by_doc[doc_id] for doc_id, line in output_lines)
    assert len({line for _, line in output_lines}) == len(output_lines)


def test_resume_reruns_only_incomplete_or_stale_stages(
    spark, small_dir, documents, folder, monkeypatch
):
    calls, failing_stages = [], set()

    def make_fake_stage(name):
        def stage(spark, docs, sf_dir):
            calls.append(name)
            if name in failing_stages:
                raise OSError("stopped")
            return docs.withColumn(name, lit(len(calls)))

        return name, stage

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_fake_stage("first"), make_fake_stage("second")]
    )
    argv = ["--source", small_dir, "--output", folder]
    corpus_pipeline.main(argv)
    failing_stages.add("second")
    with pytest.raises(OSError, match="stopped"):
        corpus_pipeline.main(argv)
    failing_stages.clear()
    for _ in range(2):
        corpus_pipeline.main([*argv, "--resume"])

    assert calls == ["first", "second", "first", "second", "second"]
    result = read_parquet(spark, f"{folder}/second").groupBy("first", "second").count()
    assert result.collect() == [(3, 5, documents.count())]


@pytest.mark.parametrize("grown", ["documents", "labels"])
def test_resume_detects_files_appended_to_input_path(
    spark, tmp_path, monkeypatch, grown
):
    def append_batch(table_name):
        batch_df = spark.range(2).toDF("doc_id").withColumn("_metadata", lit("mine"))
        batch_df.write.parquet(f"{tmp_path}/{table_name}.parquet", mode="append")

    def stage(spark, docs, sf_dir):
        return docs.union(read_corpus_table(spark, sf_dir, "labels"))

    def resume_pipeline():
        return corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out", resume=True)

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("only", stage)])
    append_batch("documents")
    append_batch("labels")
    assert resume_pipeline().count() == 4
    append_batch(grown)
    assert resume_pipeline().count() == 6


def test_deduplication_stages_remove_duplicate_lines_and_documents(
    spark, small_dir, corpus
):
    first = generate_text(0, 400)
    second = generate_text(1, 400)
    rewrapped = f"{first} footer".replace(" ", "\n", 3)
    texts = [*(f"{body}\nfooter" for body in (first, first, second)), rewrapped]
    line_deduped_df = corpus_pipeline.deduplicate_lines(
        spark, as_documents(corpus(texts)), small_dir
    )
    expected = [(0, len(texts[0])), (2, len(second)), (3, len(rewrapped))]
    assert sort_rows(line_deduped_df.select("doc_id", "n_chars").collect()) == expected
    doc_deduped_df = corpus_pipeline.deduplicate_documents(
        spark, line_deduped_df, small_dir
    )
    assert (
        sort_rows(doc_deduped_df.select("doc_id", "n_chars").collect()) == expected[:2]
    )


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(
    spark, small_dir, odd_corpus, name
):
    docs = as_documents(odd_corpus).withColumns(
        {column: lit("mine") for column in RESULT_COLUMNS}
    )
    result = materialize_to_staging(STAGES[name](spark, docs, small_dir), name)
    if name == "sentencepiece_encoding":
        assert result.count() == docs.count()
    else:
        assert result.dtypes == docs.dtypes
        assert result.exceptAll(docs).isEmpty()
    assert STAGES[name](spark, docs.limit(0), small_dir).collect() == []
