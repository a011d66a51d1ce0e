"""Byte-level BPE token counting with a fast path for whole tokens.

Before the job starts, the merges are applied once to every vocabulary string. Vocabulary membership alone is not
enough: only strings that encode to a single token qualify. A pre-token that matches one of them counts as one token
without merging, and only the remaining distinct pre-tokens are merged. The job is a single scan with no shuffle.
"""

import json
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hearthline.llm.corpus import sanitize_text
from hearthline.llm.pre_tokens import PreTokenizer
from hearthline.llm.vocabulary import MergeTable, UnsupportedTokenizerError, token_bytes
from hearthline.llm.workers import map_column, make_struct_array


def count_tokens(docs: DataFrame, definition: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``n_whole`` (tokens counted without merging) for every row.

    ``definition`` must be a byte-level BPE tokenizer with the standard split pattern; others are rejected. No tokens
    are added, texts of any length are counted without truncation, and a special token's string in a text counts as
    one token. Null and empty texts have zero counts. Rows with null or duplicate ids and duplicate rows are all
    preserved, other columns are ignored, and empty input gives empty output.
    """
    spark = docs.sparkSession
    counter = spark.sparkContext.broadcast(prove_whole_tokens(definition))
    counts = map_column(
        spark,
        sanitize_text(),
        lambda texts: counter.value.count(texts),
        "struct<n_bytes: bigint, n_tokens: bigint, n_whole: bigint>",
    )
    return docs.select("doc_id", counts.alias("counts")).select(
        "doc_id", col("counts.*")
    )


@dataclass(frozen=True)
class TokenCounter:
    """Precomputed tokenizer state for counting tokens in batches of text."""

    pre_tokenizer: PreTokenizer
    merges: MergeTable
    whole_tokens: pa.Array

    def count(self, texts: pa.Array) -> pa.StructArray:
        pre_tokens = self.pre_tokenizer.split(texts)
        needs_merge = pc.invert(
            pc.is_in(pre_tokens.distinct.cast(pa.large_binary()), self.whole_tokens)
        )
        is_whole = np.append(
            np.ones(len(self.pre_tokenizer.specials), bool), ~np.asarray(needs_merge)
        )
        token_counts = np.ones(len(is_whole), np.int64)
        token_counts[~is_whole] = self.merges.apply(
            pre_tokens.distinct.filter(needs_merge)
        ).value_lengths()
        return make_struct_array(
            n_bytes=pc.binary_length(texts),
            n_tokens=pre_tokens.sum_by_text(token_counts),
            n_whole=pre_tokens.sum_by_text(is_whole),
        )


@lru_cache(maxsize=2)
def prove_whole_tokens(definition: str) -> TokenCounter:
    """Build a :class:`TokenCounter` by finding the vocabulary strings that merge into exactly one token."""
    pre_tokenizer = PreTokenizer(definition)
    merges = MergeTable(definition)
    if pre_tokenizer.lowers_case:
        raise UnsupportedTokenizerError(
            "counting needs a byte-level tokenizer with the standard split"
        )
    regular_tokens = (
        json.loads(definition)["model"]["vocab"].keys() - pre_tokenizer.specials.keys()
    )
    strings = pa.array(map(token_bytes, sorted(regular_tokens)), pa.large_binary())
    return TokenCounter(
        pre_tokenizer,
        merges,
        strings.filter(pc.equal(merges.apply(strings).value_lengths(), 1)),
    )
