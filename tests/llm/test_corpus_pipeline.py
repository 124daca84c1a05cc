"""End-to-end tests of the five-stage corpus pipeline. The toxic texts are synthetic."""

from random import Random

from sentencepiece import SentencePieceProcessor

from corpus_pipeline import DOCUMENT_COLUMNS, STAGES, main
from tests.building import make_dataframe
from tests.comparing import assert_rows_equal, to_tuples
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    add_extra_columns,
)


def test_each_stage_produces_expected_output(spark, tmp_path, piece_model):
    rng = Random(23)
    footer = "\n".join(generate_text(rng, 20) for _ in range(3))
    clean_texts = [generate_text(rng, 100) for _ in range(60)] + [
        generate_text(rng, 20_000),
        *EDGE_CASE_TEXTS,
    ]
    injected_texts = {
        100: f"{generate_text(rng, 90)}\n{footer}",
        101: f"{generate_text(rng, 90)}\n{footer}",
        102: footer,
        103: f"{clean_texts[0]} more",
        **{
            n: f"{generate_text(rng, 50)} you stupid, worthless idiot"
            for n in range(200, 212)
        },
    }
    input_df = make_documents_df(
        spark,
        [*clean_texts, *({"doc_id": n, "text": x} for n, x in injected_texts.items())],
    )
    labels = [(n, int(n >= 200)) for n in [*range(30), *range(200, 206)]]
    make_dataframe(spark, "doc_id bigint, toxic int", labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs_df = add_extra_columns(
        input_df.union(input_df.where("doc_id = 1")), "score", "copy", "row"
    )

    stage_outputs = []
    for name, stage in STAGES:
        stage(spark, docs_df, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        stage_outputs.append(docs_df)
    assert all(tuple(df.columns) == DOCUMENT_COLUMNS for df in stage_outputs[:-1])

    non_toxic_df, line_deduped_df, doc_deduped_df, mixed_df = (
        df.select("doc_id", "text") for df in stage_outputs[:-1]
    )
    unchanged_rows = [*enumerate(clean_texts), (100, injected_texts[100])]
    trimmed_row = (101, injected_texts[101].removesuffix(f"\n{footer}"))
    duplicate_rows = [(1, clean_texts[1]), (103, injected_texts[103])]
    assert_rows_equal(
        non_toxic_df,
        [*unchanged_rows, *duplicate_rows, (101, injected_texts[101]), (102, footer)],
    )
    assert_rows_equal(line_deduped_df, [*unchanged_rows, *duplicate_rows, trimmed_row])
    assert_rows_equal(
        stage_outputs[1].where("doc_id = 101").select("n_chars"),
        [(len(trimmed_row[1]),)],
    )
    assert_rows_equal(doc_deduped_df, [*unchanged_rows, trimmed_row])

    epoch_rows = to_tuples(mixed_df)
    tokenizer = SentencePieceProcessor(model_file=piece_model)
    assert set(epoch_rows) < {*unchanged_rows, trimmed_row} and len(
        set(epoch_rows)
    ) < len(epoch_rows)
    assert_rows_equal(
        docs_df,
        [(doc_id, tokenizer.encode(text or ""), True) for doc_id, text in epoch_rows],
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    make_dataframe(spark, "doc_id bigint, toxic int", []).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    main(["--data", str(tmp_path), "--output", f"{tmp_path}/out"])
    for name, _ in STAGES:
        assert_rows_equal(spark.read.parquet(f"{tmp_path}/out/{name}"), [])
