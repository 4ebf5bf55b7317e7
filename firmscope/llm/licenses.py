"""Detect licenses in texts using prioritized signature rules.

A keyword prefilter selects the candidate rules for each text. When matches overlap, the higher
priority wins; at equal priority, a match contained in a longer one is suppressed. For example,
"GNU Lesser General Public License" is not also reported as the GPL.
"""

import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, array_max, array_sort, coalesce, lit

from firmscope.llm.batches import to_utf8_bytes, map_texts
from firmscope.llm.frames import expand_struct
from firmscope.llm.license_rules import TIERS

# Lowercase A-Z and replace non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    ord(chr(byte).lower() if chr(byte).isalnum() else " ") for byte in range(128)
) + bytes(range(128, 256))


@dataclass(frozen=True)
class Rule:
    """A license signature (see ``license_rules``). Unlabeled rules only suppress other matches."""

    label: str | None
    keywords: str
    pattern: str
    priority: int
    confidence: float


RULES = tuple(
    Rule(*signature, priority, confidence)
    for signatures, priority, confidence in TIERS
    for signature in signatures
)


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Scan each full ``text`` with ``rules`` and add the result columns, replacing existing ones.

    ``n_words`` counts runs of ASCII letters, digits and non-ASCII characters. ``detections`` lists
    all matches in position order, each with its ``rule`` index, ``label``, ``confidence``, word
    offsets (``start`` inclusive, ``stop`` exclusive) and ``suppressed`` flag. Ties go to the earlier
    rule. ``licenses`` holds the sorted distinct labels of the unsuppressed matches, and
    ``license_score`` is their maximum confidence.

    A null or empty text has no words, no detections and a score of 0. All input rows are returned,
    including duplicates.
    """
    scanner = _Scanner(rules)
    detection_schema = "rule int, label string, confidence double, start int, stop int, suppressed boolean"
    scan_result = map_texts(
        scanner.scan_all,
        f"n_words bigint, detections array<struct<{detection_schema}>>",
    )
    accepted = F.filter("detections", lambda d: ~d.suppressed & d.label.isNotNull())
    return expand_struct(docs, scan_result).withColumns(
        {
            "licenses": array_sort(array_distinct(accepted["label"])),
            "license_score": coalesce(array_max(accepted["confidence"]), lit(0.0)),
        }
    )


class _Match(NamedTuple):
    start: int
    stop: int
    rule: int


class _Scanner:
    DETECTION = pa.struct(
        {
            "rule": pa.int32(),
            "label": pa.string(),
            "confidence": pa.float64(),
            "start": pa.int32(),
            "stop": pa.int32(),
            "suppressed": pa.bool_(),
        }
    )
    RESULT = pa.struct({"n_words": pa.int64(), "detections": pa.list_(DETECTION)})

    def __init__(self, rules: Sequence[Rule]):
        self.rules = rules
        self.gates = defaultdict(list)
        for rule_index, rule in enumerate(rules):
            keywords = rule.keywords.encode().split()
            self.gates[max(keywords, key=len)].append((rule_index, set(keywords)))

    def scan_all(self, texts: pa.Array) -> pa.Array:
        return pa.array(map(self._scan, to_utf8_bytes(texts)), self.RESULT)

    def _scan(self, text: bytes) -> tuple[int, list[tuple]]:
        words = text.translate(_NORMALIZATION_TABLE).split()
        matches = sorted(self._matches(words))
        accepted = self._resolve(matches)
        detections = []
        for match in matches:
            rule = self.rules[match.rule]
            is_suppressed = match not in accepted
            detections.append(
                (match.rule, rule.label, rule.confidence, *match[:2], is_suppressed)
            )
        return len(words), detections

    def _matches(self, words: list[bytes]) -> list[_Match]:
        unique_words = set(words)
        candidate_rules = [
            rule_index
            for keyword in unique_words.intersection(self.gates)
            for rule_index, keywords in self.gates[keyword]
            if keywords <= unique_words
        ]
        text = b" ".join([b"", *words, b""]).decode() if candidate_rules else ""
        matches = []
        for rule_index in candidate_rules:
            start = offset = 0
            for match in re.finditer(
                f" (?:{self.rules[rule_index].pattern})(?= )", text
            ):
                start = start + text.count(" ", offset, match.start())
                offset = match.start()
                matches.append(_Match(start, start + match[0].count(" "), rule_index))
        return matches

    def _resolve(self, matches: list[_Match]) -> set[_Match]:
        """Return unsuppressed matches, resolving overlaps by priority, length, then rule order."""

        def get_priority(match: _Match) -> int:
            return self.rules[match.rule].priority

        accepted = set()
        accepted_by_position = defaultdict(list)
        for match in sorted(
            matches, key=lambda m: (-get_priority(m), m.start - m.stop, m.rule)
        ):
            span = range(match.start, match.stop)
            if not any(
                get_priority(other) > get_priority(match)
                or (other.start <= match.start and match.stop <= other.stop)
                for position in span
                for other in accepted_by_position[position]
            ):
                accepted.add(match)
                for position in span:
                    accepted_by_position[position].append(match)
        return accepted
