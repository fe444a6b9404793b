import duckdb
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from stationlake.llm import pieces, queries, queries_sql
from stationlake.operators.frames import create_local_dataframe
from tests.compare import assert_same
from tests.llm.corpus import documents, in_order, edge_case_rows, prose, rows_of

BENCHMARK_ITEM = prose(500, 20)


def write_corpus(spark, corpus_dir, rows) -> str:
    documents(spark, rows).write.parquet(str(corpus_dir / "documents.parquet"))
    benchmark_df = create_local_dataframe(
        spark, [(1, BENCHMARK_ITEM), (2, None)], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(str(corpus_dir / "benchmark.parquet"))
    return str(corpus_dir)


def test_pipeline_drops_low_quality_duplicate_and_contaminated_documents(
    spark, tmp_path
):
    clean = [(100 + n, prose(100 + n)) for n in range(30)]
    low_quality = [(200, prose(200).upper())]
    duplicates = [(201, clean[0][1]), (202, clean[1][1] + " ")]
    contaminated = [(203, f"{prose(203)} {BENCHMARK_ITEM}")]
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        edge_case_rows() + clean + low_quality + duplicates + contaminated,
    )
    retained = [
        *clean,
        (10, edge_case_rows()[10][1]),
        (None, prose(1)),
        (90, prose(2)),
        (90, prose(3)),
    ]
    tokenizer = SentencePieceProcessor(model_proto=pieces.load_model(queries.TOKENIZER))
    expected = [(doc_id, tokenizer.encode(text)) for doc_id, text in retained]
    assert rows_of(
        corpus_pipeline.run(spark, corpus_dir), "doc_id", "token_ids"
    ) == in_order(expected)


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_filter_stage_handles_edge_cases_and_preserves_schema(spark, tmp_path, stage):
    docs = documents(spark, edge_case_rows(), lang=None)
    filtered_df = stage(spark, docs, write_corpus(spark, tmp_path, []))
    assert filtered_df.dtypes == docs.dtypes and (None, prose(1)) in rows_of(
        filtered_df, "doc_id", "text"
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).isEmpty()


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.benchmark_overlap, queries_sql.BENCHMARK_OVERLAP),
        (queries.url_verdicts, queries_sql.URL_VERDICTS),
    ],
    ids=["benchmark_overlap", "url_verdicts"],
)
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    corpus_dir = f"{data_dir}/sf0.01"
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark", "pages"):
            conn.execute(f"CREATE VIEW {name} AS FROM '{corpus_dir}/{name}.parquet'")
        assert_same(query(spark, corpus_dir), conn.sql(statement).to_arrow_table())
