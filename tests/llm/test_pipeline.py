import corpus_pipeline
from tests.llm.corpus import sort_rows, generate_words, table, with_conflicting_columns
from tests.support import collect_sorted_rows


def write_tables(spark, folder, texts, labels=(), benchmark_items=()):
    docs = [(doc_id, text, len(text or "")) for doc_id, text in texts]
    for name, schema, rows in (
        ("documents", "doc_id bigint, text string, n_chars bigint", docs),
        ("labels", "doc_id bigint, toxic int", labels),
        ("benchmark", "item_id bigint, text string", benchmark_items),
    ):
        df = with_conflicting_columns(table(spark, schema, rows), "n_removed", "given")
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_pipeline_applies_every_stage_and_keeps_clean_documents(
    spark, as_if_large, tmp_path, library_encoding
):
    words = {i: generate_words(i, 120, 400) for i in range(80)}
    clean = [(i, " ".join(words[i])) for i in range(60)] + [(90, None), (None, "no id")]
    clean.append((91, " ".join(generate_words(91, 100_000, 400))))
    # Synthetic toxic, duplicate and benchmark-contaminated documents.
    toxic = [
        (i, " ".join([*words[i], "stupid worthless idiot"])) for i in range(60, 75)
    ]
    duplicates = [
        clean[0],
        (100, clean[1][1]),
        (101, " ".join(["new", *words[2]])),
        (102, ""),
    ]
    partial_overlap = (103, " ".join(words[75] + words[3][:60]))
    full_overlap = (104, " ".join(words[4][:60] + words[5][:60]))
    item = " ".join(words[76][:12])
    contaminated = (105, " ".join([*words[77], item.upper()]))
    texts = [*clean, *toxic, *duplicates, partial_overlap, full_overlap, contaminated]
    labels = [(i, int(i >= 60)) for i in range(0, 75, 2)]

    result = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, texts, labels, [(1, item)])
    )
    expected = [
        (
            doc_id,
            text,
            len(text or ""),
            library_encoding.encode_ordinary(text or ""),
            "mine",
        )
        for doc_id, text in [*clean, (103, " ".join(words[75]))]
    ]
    actual = collect_sorted_rows(
        result, "doc_id", "text", "n_chars", "token_ids", "n_removed"
    )
    assert actual == sort_rows(expected)


def test_pipeline_handles_empty_tables(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_tables(spark, tmp_path, []))
    input_columns = spark.read.parquet(f"{tmp_path}/documents.parquet").columns
    assert result.columns == [*input_columns, "token_ids", "n_tokens"]
    assert result.collect() == []
