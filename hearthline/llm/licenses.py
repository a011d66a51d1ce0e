"""License detection using prioritized signature rules.

A vectorised keyword prefilter selects the candidate rules for each text, so most texts skip regex matching entirely.
Overlapping detections are then resolved by priority and containment. The job is a single scan with no shuffle.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from importlib.resources import files
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, array_max, coalesce, lit, sort_array

from hearthline.llm.corpus import sanitize_text
from hearthline.llm.words import split_search_words
from hearthline.llm.workers import map_column, make_struct_array

NO_LICENSE = "none"
MAX_PRIORITY = 100
_PATTERN_MACROS = {"<v>": "(?:version |ver |v ?)?", " ...": "(?: [^ ]+){0,12}?"}
_DETECTION_TYPE = pa.struct(
    [
        ("label", pa.string()),
        ("priority", pa.int32()),
        ("start", pa.int64()),
        ("end", pa.int64()),
        ("is_base", pa.bool_()),
        ("stands", pa.bool_()),
    ]
)
_SCAN_SCHEMA = """struct<n_words: bigint, detections: array<struct<
    label: string, priority: int, start: bigint, end: bigint, is_base: boolean, stands: boolean>>>"""


class Rule(NamedTuple):
    """A license signature.

    Every match of ``pattern`` must contain one of ``keywords``. Base rules are reported even when suppressed.
    """

    label: str
    priority: int
    keywords: tuple[str, ...]
    pattern: str
    is_base: bool = False


BASE_RULES = (
    Rule("mit", 50, ("license",), "mit license", is_base=True),
    Rule("apache", 50, ("license",), "apache license", is_base=True),
    Rule("gpl", 50, ("license",), "general public license", is_base=True),
)


def parse_rules(text: str) -> list[Rule]:
    """Parse rules in the format documented in ``license_rules.txt``."""
    rules, priority = [], None
    for line in map(str.strip, text.splitlines()):
        if header_match := re.fullmatch(r"\[priority (\d+)\]", line):
            priority = int(header_match[1])
        elif line and not line.startswith("#"):
            label, keywords, pattern = line.split("; ")
            for macro, expansion in _PATTERN_MACROS.items():
                pattern = pattern.replace(macro, expansion)
            rules.append(Rule(label, priority, tuple(keywords.split()), pattern))
    return rules


def load_default_rules() -> list[Rule]:
    return [
        *parse_rules(
            files(__package__).joinpath("license_rules.txt").read_text("utf-8")
        ),
        *BASE_RULES,
    ]


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Scan every whole text; words are as in :func:`hearthline.llm.words.search_words` and count from 0.

    Returns per row ``doc_id``, ``n_words`` and

    - ``detections``: every match with its label, priority, ``start`` and exclusive ``end``. It ``stands`` unless it
      overlaps a standing match of higher priority or lies inside one of equal priority, as "general public
      license" does in "lesser general public license". Between equal matches the earlier rule wins;
    - ``licenses``: the distinct labels that stand, sorted;
    - ``score``: their highest priority as a share of ``MAX_PRIORITY``, or 0.

    Null and empty texts have no words and no detections, and very long ones are scanned to their end. Null or
    repeated ids and repeated rows each keep their row, other columns are ignored, and no documents give no rows.
    """
    scanner = _Scanner(load_default_rules() if rules is None else rules)
    scan_col = map_column(
        docs.sparkSession, sanitize_text(), scanner.scan, _SCAN_SCHEMA
    )
    accepted = F.filter(
        "detections",
        lambda detection: detection["stands"] & (detection["label"] != NO_LICENSE),
    )
    return (
        docs.select("doc_id", scan_col.alias("scan"))
        .select("doc_id", "scan.*")
        .withColumns(
            {
                "licenses": sort_array(array_distinct(accepted["label"])),
                "score": coalesce(
                    array_max(accepted["priority"]) / MAX_PRIORITY, lit(0.0)
                ),
            }
        )
    )


class _Scanner:
    def __init__(self, rules: Sequence[Rule]):
        if not all(
            rule.keywords and 0 < (rule.priority or 0) <= MAX_PRIORITY for rule in rules
        ):
            raise ValueError(
                f"every rule needs a keyword and a priority from 1 to {MAX_PRIORITY}"
            )
        self._rules = list(rules)
        self._patterns = [re.compile(f" (?:{rule.pattern})(?= )") for rule in rules]
        rules_by_keyword = defaultdict(list)
        for rule_id, rule in enumerate(rules):
            for keyword in rule.keywords:
                rules_by_keyword[keyword].append(rule_id)
        self._keywords = pa.array(list(rules_by_keyword), pa.large_string())
        self._gated = list(rules_by_keyword.values())

    def scan(self, texts: pa.Array) -> pa.StructArray:
        words = split_search_words(texts)
        keyword_ids = pc.index_in(words.values, self._keywords).fill_null(-1).to_numpy()
        hits = np.flatnonzero(keyword_ids >= 0)
        rows = np.searchsorted(words.bounds, hits, "right") - 1
        candidate_rules = defaultdict(set)
        for row, keyword_id in set(zip(rows.tolist(), keyword_ids[hits].tolist())):
            candidate_rules[row].update(self._gated[keyword_id])
        detections = [[] for _ in range(len(texts))]
        for row, rule_ids in candidate_rules.items():
            row_words = words.values[words.bounds[row] : words.bounds[row + 1]]
            detections[row] = self._resolve(
                list(self._match(row_words, rule_ids)), len(row_words)
            )
        return make_struct_array(
            n_words=words.counts,
            detections=pa.array(detections, pa.list_(_DETECTION_TYPE)),
        )

    def _match(
        self, words: pa.Array, rule_ids: set[int]
    ) -> Iterator[tuple[int, int, int]]:
        """Yield the matches of the given rules in one text as (rule index, start word, exclusive end word)."""
        joined = pc.binary_join(
            pa.LargeListArray.from_arrays([0, len(words)], words),
            pa.scalar(" ", words.type),
        )
        padded_text = f" {joined[0]} "
        space_offsets = np.append(0, np.cumsum(pc.utf8_length(words).to_numpy() + 1))
        for rule_id in rule_ids:
            for match in self._patterns[rule_id].finditer(padded_text):
                yield rule_id, *np.searchsorted(space_offsets, match.span()).tolist()

    def _resolve(self, matches: list[tuple[int, int, int]], n_words: int) -> list[dict]:
        """Accept or suppress matches by descending priority and length, and return all of them in text order."""
        covering_priority = np.zeros(n_words, np.int8)
        covering_end = np.zeros(n_words, np.int64)
        detections = []
        matches.sort(
            key=lambda match: (
                -self._rules[match[0]].priority,
                match[1] - match[2],
                match,
            )
        )
        for rule_id, start, end in matches:
            rule = self._rules[rule_id]
            is_accepted = bool(
                covering_priority[start:end].max() <= rule.priority
                and covering_end[start] < end
            )
            if is_accepted:
                covering_priority[start:end] = rule.priority
                covering_end[start:end] = np.maximum(covering_end[start:end], end)
            detections.append(
                {
                    "label": rule.label,
                    "priority": rule.priority,
                    "start": start,
                    "end": end,
                    "is_base": rule.is_base,
                    "stands": is_accepted,
                }
            )
        return sorted(detections, key=lambda detection: detection["start"])
