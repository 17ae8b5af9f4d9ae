"""End-to-end pipeline tests on a corpus with one injected case per stage. All texts are synthetic."""

import pytest
from pyspark.sql.functions import col, length, lit

import corpus_pipeline
from fareflow.llm.bpe import decode_ids
from fareflow.scratch import materialize
from tests.builders import frame
from tests.compare import rows
from tests.llm.corpora import documents, generate_text, words

PASSAGE = generate_text("passage", 60)
ITEM = generate_text("item", 30)
CLEAN_DOCS = {n: generate_text(n, 200) for n in range(40)} | {
    40: f"{generate_text(40, 90)}\n{PASSAGE}"
}
LOW_QUALITY_DOCS = {n: "### ".join(words(n, 100)) for n in range(50, 70)}
INJECTED_DOCS = {
    100: f"{PASSAGE}\n{generate_text(100, 90)}",
    101: CLEAN_DOCS[1],
    102: CLEAN_DOCS[2] + " and more",
    103: f"{generate_text(103, 80)} {ITEM}",
}
EDGE_CASE_DOCS = [
    (None, generate_text("no id", 80)),
    (3, CLEAN_DOCS[3]),
    (104, generate_text("long", 100_000)),
]
EDGE_CASE_DOCS += [(105, None), (106, "")]


def write_corpus_inputs(
    spark, input_dir, doc_records, label_records, benchmark_records
) -> str:
    docs_df = documents(spark, doc_records).withColumn(
        "n_chars", length("text").cast("long")
    )
    tables = {
        "documents": docs_df.withColumn("lang", lit(None).cast("string")),
        "labels": frame(spark, "doc_id long, quality int", label_records),
        "benchmark": frame(spark, "item_id long, text string", benchmark_records),
    }
    for name, df in tables.items():
        df.write.parquet(str(input_dir / f"{name}.parquet"))
    return str(input_dir)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    label_records = [
        (n, int(n not in LOW_QUALITY_DOCS))
        for n in [*CLEAN_DOCS, *LOW_QUALITY_DOCS, 105, 106]
    ]
    doc_records = [
        *(CLEAN_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS).items(),
        *EDGE_CASE_DOCS,
    ]
    return write_corpus_inputs(
        spark,
        tmp_path_factory.mktemp("corpus"),
        doc_records,
        label_records,
        [(1, ITEM)],
    )


def test_each_stage_removes_only_its_injected_case(spark, folder):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    *cleaning_stages, (_, tokenize) = corpus_pipeline.STAGES
    for (_, stage), expected in zip(
        cleaning_stages, [set(LOW_QUALITY_DOCS), {101}, {102, 106}, {103}], strict=True
    ):
        input_df, docs_df = docs_df, materialize(stage(spark, docs_df, folder))
        assert docs_df.dtypes == input_df.dtypes
        assert {
            n for n, in set(rows(input_df, "doc_id")) - set(rows(docs_df, "doc_id"))
        } == expected
    assert docs_df.filter("NOT n_chars <=> length(text)").isEmpty()

    tokens_df = tokenize(spark, docs_df, folder)
    decoded_df = tokens_df.select(
        "doc_id", decode_ids(spark, col("token_ids")), "lossless"
    )
    expected_docs = [
        EDGE_CASE_DOCS[0],
        *CLEAN_DOCS.items(),
        (100, generate_text(100, 90)),
        EDGE_CASE_DOCS[2],
        (105, ""),
    ]
    assert rows(decoded_df) == [(n, text.encode(), True) for n, text in expected_docs]


def test_pipeline_runs_on_sample_data(spark, small_dir):
    tokens_df = corpus_pipeline.run(spark, small_dir)
    input_count = spark.read.parquet(f"{small_dir}/documents.parquet").count()
    assert (
        0.6 * input_count
        < tokens_df.filter("lossless AND n_tokens > 0").count()
        == tokens_df.count()
        < input_count
    )


def test_pipeline_runs_on_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_corpus_inputs(spark, tmp_path, [], [], [])
        ).count()
        == 0
    )
