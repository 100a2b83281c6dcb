import pyarrow.parquet as pq

import corpus_pipeline
from reelwise.sources.tables import create_literal_df
from reelwise.sources.versions import get_published_tables
from tests.llm.support import generate_text, collect_sorted_rows, table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def documents(rows):
    return [
        (doc_id, text, None, source, len(text or "")) for doc_id, text, source in rows
    ]


def test_each_stage_consumes_previous_stage_output(spark, tmp_path, folder):
    footer = generate_text(1, 12)
    article = generate_text(2, 200)
    # Synthetic test data with low-quality text and duplicates.
    rows = [
        (1, f"Home | News | Shop\n{article}\n{footer}", "a"),
        (2, "BUY!! NOW!! " + generate_text(3, 40).replace(" ", "!! "), "a"),
        (3, None, "a"),
        (4, f"{generate_text(4, 50)}\n{footer} Yes.", None),
        (5, f"{article} {footer}".replace("w", "W"), "b"),
        (None, generate_text(5, 20_000), "b"),
        *((i, generate_text(i, 30), "c") for i in range(10, 30)),
        (10, generate_text(10, 30), "c"),
    ]
    input_df = table(spark, documents(rows), DOCUMENTS_SCHEMA)
    pq.write_table(input_df.toArrow(), tmp_path / "documents.parquet")
    tokenized = corpus_pipeline.run(spark, str(tmp_path), folder.path).collect()

    stage_dfs = [
        get_published_tables(folder / "corpus").read(name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == input_df.dtypes for df in stage_dfs)
    filtered, line_deduped, doc_deduped, mixed = (
        collect_sorted_rows(df, "doc_id", "text", "n_chars") for df in stage_dfs
    )
    assert all(
        len(text) == n_chars
        for _, text, n_chars in filtered + line_deduped + doc_deduped + mixed
    )
    assert (
        [row[0] for row in filtered]
        == [row[0] for row in line_deduped]
        == [1, 4, 5, 10, *range(10, 30), None]
    )
    assert filtered[0][1] == f"{article}\n{footer}"
    assert line_deduped[1][1] == generate_text(4, 50)
    assert [row[0] for row in doc_deduped] == [1, 4, *range(10, 30), None]
    assert set(mixed) <= set(doc_deduped)
    assert [row[0] for row in mixed[:4]] == [1, 1, 4, 4]
    assert len(tokenized) == len(mixed)
    assert all(
        row.is_lossless and row.n_tokens == len(row.ids) > 0 for row in tokenized
    )


def test_every_stage_handles_nulls_and_empty_text(spark):
    input_df = create_literal_df(
        spark,
        [(None,) * 5, (1, "", "en", "a", 0), (2, None, "en", "a", 9)],
        DOCUMENTS_SCHEMA,
    )
    counts = [
        stage(spark, input_df, "").toArrow().num_rows
        for _, stage in corpus_pipeline.STAGES
    ]
    assert counts == [0, 3, 1, 0, 3]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    pq.write_table(
        create_literal_df(spark, [], DOCUMENTS_SCHEMA).toArrow(),
        tmp_path / "documents.parquet",
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
