"""Test every text operator on a synthetic, multi-batch document of over 8 MB whose last lines determine the results."""

import random
import struct
import zlib
from collections import Counter
from functools import cache
from hashlib import sha256

import numpy as np
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from hearthline.llm import queries
from hearthline.llm.language import identify_languages, train_language_model
from hearthline.llm.quality import score_quality, train_quality_model
from hearthline.llm.vocabulary import read_tokenizer_definition
from tests.llm.support import (
    ascii_lower,
    documents,
    random_text,
    read_sample_rows,
    count_rows_by,
    tokenize_words,
    write_corpus,
)
from tests.llm.test_collocations import brute_force_collocations as collocations_of

LICENSE_LINE = "this very last line says that all above comes under the MIT License"
REPEATED_TEXT = " ".join(["up down"] * 20)


@cache
def body() -> str:
    rng = random.Random(8)
    vocabulary = [
        "".join(rng.choices("aeiostnrlké", k=rng.randint(6, 14))) for _ in range(3_000)
    ]
    text = "\n".join(" ".join(rng.choices(vocabulary, k=40)) for _ in range(18_000))
    assert len(text.encode()) > 8 << 20
    return text


def make_long_text() -> str:
    return f"{body()}\n{REPEATED_TEXT}\n{LICENSE_LINE}"


@cache
def token_ids(tokenizer: str) -> tuple[list[int], str]:
    """Encode the long text with the reference tokenizer and return its token IDs and their decoded text."""
    reference_tokenizer = Tokenizer.from_str(read_tokenizer_definition(tokenizer))
    ids = reference_tokenizer.encode(make_long_text(), add_special_tokens=False).ids
    return ids, reference_tokenizer.decode(ids, skip_special_tokens=False)


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def write_long_text_corpus(spark, folder, *extra_texts: str, **tables) -> str:
    return write_corpus(
        spark, folder, list(enumerate([make_long_text(), *extra_texts])), **tables
    )


def test_detects_license_at_end_of_text(spark, tmp_path):
    n_words = len(tokenize_words(make_long_text()))
    result = queries.license_scan(spark, write_long_text_corpus(spark, tmp_path))
    assert count_rows_by(result, "n_words", "last_word", "base_labels") == {
        (n_words, n_words - 2, "mit"): 1
    }


def test_line_dedup_removes_only_trailing_duplicate_lines(spark, tmp_path):
    duplicate_lines = "\n".join(body().split("\n")[9_000:9_003])
    result = queries.line_dedup(
        spark,
        write_corpus(spark, tmp_path, [(0, f"{make_long_text()}\n{duplicate_lines}")]),
    )
    assert count_rows_by(result.selectExpr("sha2(text, 256)", "n_removed")) == {
        (sha256(make_long_text().encode()).hexdigest(), 3): 1
    }


def test_detects_benchmark_overlap_in_last_line(spark, tmp_path):
    benchmark = spark.createDataFrame(
        [(1, LICENSE_LINE)], "item_id bigint, text string"
    )
    hits = queries.benchmark_contamination(
        spark, write_long_text_corpus(spark, tmp_path, benchmark=benchmark)
    )
    assert count_rows_by(hits, "n_words", "n_hit", "contaminated") == {
        (len(tokenize_words(make_long_text())), 13, False): 1
    }


def test_exact_dedup_distinguishes_texts_by_last_character(spark, tmp_path):
    result = queries.exact_duplicates(
        spark,
        write_long_text_corpus(
            spark, tmp_path, ascii_lower(make_long_text()), f"{make_long_text()}."
        ),
    )
    assert count_rows_by(result, "doc_id", "keep_id") == Counter(
        [(0, 1), (1, 1), (2, 2)]
    )


def test_trailing_noise_lowers_quality_score(spark):
    model = train_quality_model(
        documents(spark, read_sample_rows("documents", "doc_id", "text"))
    )
    texts = [make_long_text(), make_long_text() + "\n### 404 $$$" * 50_000]
    scores = dict(
        score_quality(documents(spark, list(enumerate(texts))), model)
        .select("doc_id", "score")
        .collect()
    )
    assert 0 <= scores[1] < scores[0] <= 1


def test_language_identification_uses_full_text_not_prefix(spark):
    prefix = random_text(random.Random(1), 2_000, "xyzqw")
    model = train_language_model(
        documents(spark, [(1, prefix, "xx"), (2, body()[:50_000], "aa")])
    )
    docs = documents(spark, [(0, f"{prefix} " * 100 + make_long_text()), (1, prefix)])
    assert count_rows_by(
        identify_languages(docs, model), "doc_id", "lang_pred"
    ) == Counter([(0, "aa"), (1, "xx")])


def test_encoding_and_packing_match_reference_tokenizer(spark, tmp_path):
    folder, (ids, decoded) = write_long_text_corpus(spark, tmp_path), token_ids(
        queries.WORD_TOKENIZER
    )
    digests = (
        sha256(content).hexdigest()
        for content in (pack_token_ids(ids), decoded.encode())
    )
    assert count_rows_by(queries.bpe_round_trip(spark, folder)) == {
        (0, len(ids), *digests): 1
    }
    ids = [*ids, queries.END_OF_DOCUMENT_ID]
    expected = Counter(
        (start, zlib.crc32(pack_token_ids(ids[start : start + 4_096])))
        for start in range(0, len(ids), 4_096)
    )
    assert (
        count_rows_by(queries.packed_pieces(spark, folder), "start", "ids_crc32")
        == expected
    )


def test_token_count_matches_reference_tokenizer(spark, tmp_path):
    counts, (ids, _) = queries.token_counts(
        spark, write_long_text_corpus(spark, tmp_path)
    ), token_ids(queries.BYTE_TOKENIZER)
    assert count_rows_by(counts, "n_bytes", "n_tokens") == {
        (len(make_long_text().encode()), len(ids)): 1
    }


def test_simhash_fingerprint_includes_every_shingle(spark, tmp_path):
    words = make_long_text().encode().lower().split()
    hashes = np.array(
        [
            xxh64_intdigest(b" ".join(shingle), 42)
            for shingle in zip(words, words[1:], words[2:])
        ],
        np.uint64,
    )
    fingerprint = sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )
    assert count_rows_by(
        queries.simhash_components(spark, write_long_text_corpus(spark, tmp_path))
    ) == {(0, f"{fingerprint:016x}", 0): 1}


def test_collocation_counts_cover_full_text(spark, tmp_path):
    expected = collocations_of([(0, make_long_text())])
    assert expected
    assert (
        count_rows_by(
            queries.phrase_collocations(spark, write_long_text_corpus(spark, tmp_path))
        )
        == expected
    )


def test_detects_periodic_run_near_end_of_text(spark, tmp_path):
    runs = queries.periodic_runs(spark, write_long_text_corpus(spark, tmp_path))
    assert count_rows_by(runs, "n_runs", "start", "length", "period") == {
        (1, len(body().split()), 40, 2): 1
    }
