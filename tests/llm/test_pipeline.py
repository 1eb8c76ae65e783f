import corpus_pipeline
from flatscope.llm.stages import read_table
from flatscope.session import create_local_df
from flatscope.storage.scratch import materialize
from tests.llm.support import prose, with_conflicting_columns

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
}


def write_corpus(spark, corpus_dir, **tables) -> str:
    for name, schema in SCHEMAS.items():
        create_local_df(spark, tables.get(name, []), schema).write.parquet(
            f"{corpus_dir}/{name}.parquet"
        )
    return str(corpus_dir)


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    # The low-quality texts, duplicates and leaked benchmark item are synthetic test data.
    clean = {seed: prose(seed, 60) for seed in range(60)} | {60: prose(60, 30_000)}
    low_quality = {
        seed: prose(seed).upper().replace(" ", "!! ") for seed in range(100, 120)
    }
    non_alphabetic = {200: None, 201: "", 202: "123 456"}
    duplicates = {300: clean[1], 301: f"{clean[60]} malo"}
    benchmark_item = prose(999, 30)
    texts = (
        clean
        | low_quality
        | non_alphabetic
        | duplicates
        | {400: f"{prose(400)} {benchmark_item} {prose(401)}"}
    )
    rows = [
        (doc_id, text, "south" if doc_id != 5 else None, None, None)
        for doc_id, text in texts.items()
    ]
    labels = [(doc_id, int(doc_id in clean), None) for doc_id in clean | low_quality]
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        documents=[*rows, rows[2]],
        labels=labels,
        benchmark=[(1, benchmark_item), (2, None)],
    )

    docs_df = with_conflicting_columns(read_table(spark, corpus_dir, "documents"))
    expected_dtypes = docs_df.dtypes
    remaining_ids = set(texts)
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES,
        [non_alphabetic, low_quality, duplicates, {400}, {}],
        strict=True,
    ):
        assert docs_df.dtypes == expected_dtypes
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        remaining_ids -= set(dropped_ids)
        assert {
            row.doc_id for row in docs_df.select("doc_id").collect()
        } == remaining_ids, name
    assert docs_df.where("start = 0").count() == len(clean)


def test_keeps_clean_documents_when_ids_languages_and_labels_are_missing(
    spark, tmp_path
):
    rows = [
        (None, text, None, None, None)
        for text in (prose(1), prose(1), prose(2), "123", None)
    ]
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, documents=rows))
        .where("start = 0")
        .count()
        == 2
    )


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path)).count() == 0
