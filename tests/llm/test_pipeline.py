import random
from collections import Counter
from pathlib import Path

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from hearthline.llm.corpus import read_table
from hearthline.llm.queries import WORD_TOKENIZER
from hearthline.llm.vocabulary import read_tokenizer_definition
from hearthline.runtime import materialize, get_shared_dir
from tests.llm.support import EDGE_CASE_ROWS, random_text, count_rows_by, write_corpus
from tests.support import written_plans

DUPLICATE_BLANK_ROWS = [
    (doc_id, text) for doc_id, text in EDGE_CASE_ROWS[1:] if not (text or "").strip()
]
DUPLICATE_ROW = (905, "A row that is delivered twice.")


def write_corpus_with_benchmark(
    spark, data_dir, rows, benchmark_text="delivered twice"
) -> str:
    benchmark_df = spark.createDataFrame(
        [(1, benchmark_text)], "item_id bigint, text string"
    )
    return write_corpus(spark, data_dir, rows, benchmark=benchmark_df)


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    rng = random.Random(8)
    clean_texts = {
        doc_id: random_text(rng, 200, "aeikst" if doc_id % 2 else "oußrlm")
        for doc_id in range(10)
    }
    shared_line = random_text(rng, 60, "aeikst")
    benchmark_text = random_text(rng, 20, "aeikst")
    unique_line = random_text(rng, 80, "aeikst")
    clean_texts[1] += f"\n{shared_line}"
    rows = [
        (doc_id, text, "aa" if doc_id % 2 else "bb")
        for doc_id, text in clean_texts.items()
    ]
    rows += [
        (20, "1234 ###"),
        (21, None),
        (22, "漢字 かな"),
        (30, clean_texts[2]),
        (31, f"{shared_line}\n{unique_line}"),
        (40, clean_texts[3].upper()),
        (50, f"{random_text(rng, 100, 'aeikst')} {benchmark_text}"),
    ]
    data_dir = write_corpus_with_benchmark(spark, tmp_path, rows, benchmark_text)
    docs, expected_ids = read_table(spark, data_dir, "documents"), {
        row[0] for row in rows
    }
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{20, 21, 22}, {30}, {40}, {50}]
    ):
        filtered_df = materialize(stage(spark, docs, data_dir))
        docs, expected_ids, input_df = filtered_df, expected_ids - dropped_ids, docs
        assert (docs.dtypes, count_rows_by(docs, "doc_id")) == (
            input_df.dtypes,
            Counter((doc_id,) for doc_id in expected_ids),
        )
    expected_texts = clean_texts | {31: unique_line}
    assert count_rows_by(docs, "doc_id", "text", "n_chars") == Counter(
        (doc_id, text, len(text)) for doc_id, text in expected_texts.items()
    )

    reference_tokenizer = Tokenizer.from_str(read_tokenizer_definition(WORD_TOKENIZER))
    shared_dir = Path(get_shared_dir(spark))
    existing_success_markers = set(shared_dir.rglob("_SUCCESS"))
    assert count_rows_by(
        corpus_pipeline.run(spark, data_dir), "doc_id", "token_ids"
    ) == Counter(
        (doc_id, tuple(reference_tokenizer.encode(text, add_special_tokens=False).ids))
        for doc_id, text in expected_texts.items()
    )
    assert len(set(shared_dir.rglob("_SUCCESS")) - existing_success_markers) == 1


@pytest.mark.parametrize(
    ("name", "lost_rows"),
    [
        (
            "language_id",
            [(900, None), *DUPLICATE_BLANK_ROWS, (903, "12 + 34 = 46 !!!")],
        ),
        ("line_dedup", []),
        ("simhash_near_dedup", [*DUPLICATE_BLANK_ROWS, DUPLICATE_ROW]),
        ("decontamination", [DUPLICATE_ROW, DUPLICATE_ROW]),
    ],
)
def test_each_filter_preserves_expected_edge_case_rows(
    spark, tmp_path, name, lost_rows
):
    data_dir = write_corpus_with_benchmark(spark, tmp_path, EDGE_CASE_ROWS)
    docs = read_table(spark, data_dir, "documents")
    filtered_df = dict(corpus_pipeline.STAGES)[name](spark, docs, data_dir)
    assert filtered_df.dtypes == docs.dtypes
    rows_by_id_and_text = {row[:2]: row for row in count_rows_by(docs)}
    assert count_rows_by(filtered_df) == count_rows_by(docs) - Counter(
        map(rows_by_id_and_text.get, lost_rows)
    )


def test_tokenize_stage_encodes_all_edge_case_rows(spark, tmp_path):
    data_dir = write_corpus_with_benchmark(spark, tmp_path, EDGE_CASE_ROWS)
    reference_tokenizer = Tokenizer.from_str(read_tokenizer_definition(WORD_TOKENIZER))
    tokenized_df = corpus_pipeline.tokenize(
        spark, read_table(spark, data_dir, "documents"), data_dir
    )
    assert count_rows_by(tokenized_df, "doc_id", "token_ids") == Counter(
        (
            doc_id,
            tuple(reference_tokenizer.encode(text or "", add_special_tokens=False).ids),
        )
        for doc_id, text in EDGE_CASE_ROWS
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert not count_rows_by(
        corpus_pipeline.run(spark, write_corpus_with_benchmark(spark, tmp_path, []))
    )


def test_near_dedup_avoids_broadcast_join_on_visitor_column(spark, tmp_path):
    data_dir = write_corpus(
        spark, tmp_path, [(1, "a b c d"), (2, "A b c d"), (3, "e f g")]
    )
    with written_plans() as plans:
        deduplicated_df = corpus_pipeline.keep_one_of_near_duplicates(
            spark, read_table(spark, data_dir, "documents"), data_dir
        )
    joins = [
        line
        for plan in plans
        for line in plan.splitlines()
        if "Join" in line and "visitor" in line
    ]
    assert joins and not any("Broadcast" in join for join in joins)
    assert count_rows_by(deduplicated_df, "doc_id") == Counter([(1,), (3,)])
