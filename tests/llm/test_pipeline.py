"""Tests that each corpus pipeline stage removes exactly the expected documents."""

import corpus_pipeline
from tests.llm.corpus import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    rows_equal_unordered,
    with_conflicting_columns,
)

STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]


def get_stage_outputs(spark, data_dir, docs, labels, items):
    tables = {
        "documents": docs,
        "labels": spark.createDataFrame(labels, "doc_id BIGINT, toxic INT"),
        "benchmark": spark.createDataFrame(items, "item_id BIGINT, text STRING"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{data_dir}/{name}.parquet")
    corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/stages")
    return [spark.read.parquet(f"{data_dir}/stages/{name}") for name in STAGE_NAMES]


def test_each_stage_drops_expected_documents(spark, tmp_path):
    question = generate_text("question", 15)
    # "Grobnik" is a made-up insult.
    texts = {
        n: f"Menu\n{generate_text(n, 80)}{' grobnik' * 3 * (n % 5 == 0)}"
        for n in range(100, 300)
    }
    texts |= {
        300: "Menu",
        301: texts[101],
        302: replace_random_words(generate_text(102, 80), 0, 1),
    }
    texts |= {303: f"{generate_text(303, 50)} {question}"}
    rows = [
        (n, text, f"site{n % 31}") for n, text in texts.items()
    ] + make_edge_case_rows()
    docs = with_conflicting_columns(documents(spark, rows))
    labels = [(n, int(n % 5 == 0)) for n in range(100, 250)]
    *filtered, packed = get_stage_outputs(
        spark, tmp_path, docs, labels, [(1, question)]
    )

    remaining_ids = [doc_id for doc_id, *_ in rows]
    for result, dropped_ids in zip(
        filtered, [range(100, 300, 5), [300], [301, 302, 4], [303]]
    ):
        for doc_id in dropped_ids:
            remaining_ids.remove(doc_id)
        assert result.dtypes == docs.dtypes
        assert rows_equal_unordered(
            result.select("doc_id").collect(), zip(remaining_ids)
        )
    cleaned_row = filtered[-1].filter("doc_id = 101").first()
    assert (cleaned_row.text, cleaned_row.n_chars, cleaned_row.toxicity) == (
        generate_text(101, 80),
        len(generate_text(101, 80)),
        "mine",
    )
    assert rows_equal_unordered(
        packed.filter("start = 0").select("doc_id").collect(), zip(remaining_ids)
    )


def test_empty_tables(spark, tmp_path, no_docs):
    assert all(
        result.isEmpty()
        for result in get_stage_outputs(spark, tmp_path, no_docs, [], [])
    )
