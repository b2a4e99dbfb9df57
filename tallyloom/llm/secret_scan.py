"""Detect and redact credentials in text columns.

A single Aho-Corasick pass finds the keywords of all rules. Each rule's regex is then evaluated only
at its keyword hits, anchored at the hit, and a match is reported if it passes the rule's check.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm import checksums
from tallyloom.llm.ragged import as_bytes

BATCH_ROWS = 512


@dataclass(frozen=True)
class SecretRule:
    """A secret detection rule. Every match of ``pattern`` must start with one of ``keywords``.

    The secret is the capture group named ``secret``, or the full match if there is no such group.
    Keyword matching is case-insensitive and treats all hexadecimal digits as equivalent.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    min_length: int = 1
    check: Callable[[str], bool] | None = None

    def accepts(self, secret: str) -> bool:
        """Return whether a matched secret meets ``min_length`` and passes the optional check."""
        return len(secret) >= self.min_length and (
            self.check is None or self.check(secret)
        )


GENERIC_RULES = (
    SecretRule(
        "assign",
        ("password", "passwd", "secret", "token", "api_key", "apikey"),
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"(?P<secret>[A-Za-z0-9+/_.=-]+)",
        min_length=6,
    ),
    SecretRule("access", ("AKIA",), r"AKIA[A-Z0-9]+", min_length=20),
    SecretRule("hex", ("0" * 24,), r"[0-9a-f]+", min_length=24),
)

_START = r"(?<![A-Za-z0-9])"
_END = r"(?![A-Za-z0-9])"
VALIDATED_RULES = (
    SecretRule(
        "service_token",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
        rf"{_START}(?:gh[pousr]|npm)_[A-Za-z0-9]{{36}}{_END}",
        check=checksums.has_crc32_suffix,
    ),
    SecretRule(
        "age_key",
        ("AGE-SECRET-KEY-1",),
        rf"AGE-SECRET-KEY-1[{checksums.BECH32.upper()}]{{58}}{_END}",
        check=checksums.passes_bech32,
    ),
    SecretRule(
        "wallet_key",
        ("xprv", "yprv", "zprv"),
        rf"{_START}[xyz]prv[{checksums.BASE58}]{{107}}{_END}",
        check=checksums.passes_base58check,
    ),
    SecretRule(
        "card",
        ("0" * 15,),
        rf"{_START}(?<![0-9]\.)(?:[45][0-9]{{15}}|3[47][0-9]{{13}}){_END}",
        check=checksums.passes_luhn,
    ),
    SecretRule(
        "web_token",
        ("eyJ",),
        r"(?<![\w-])eyJ[\w-]++\.[\w-]++\.[\w-]++",
        check=checksums.has_signature_header,
    ),
)
DEFAULT_RULES = GENERIC_RULES + VALIDATED_RULES


class Finding(NamedTuple):
    """The spans of a match and its secret, as zero-based, end-exclusive code point offsets."""

    kind: str
    start: int
    end: int
    secret_start: int
    secret_end: int


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    text_col: str = "text",
    output_col: str = "secrets",
) -> DataFrame:
    """Scan each text in full and add an array of :class:`Finding`, sorted by start, then rule.

    Matches of the same rule are leftmost and non-overlapping, and a match that fails validation
    still consumes its span. Matches of different rules may overlap. Null or empty text has no
    findings. All rows and columns are preserved, including duplicate rows; an existing
    ``output_col`` column is overwritten.
    """
    span_fields = Finding._fields[1:]
    finding_type = pa.struct(
        [("kind", pa.string()), *[(name, pa.int32()) for name in span_fields]]
    )

    @F.arrow_udf(
        f"array<struct<kind string, {', '.join(f'{name} int' for name in span_fields)}>>"
    )
    def scan_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _map_texts(batches, SecretScanner(rules).scan, pa.list_(finding_type))

    # Mark the UDF nondeterministic so Spark doesn't inline the scan at every use of its result.
    return docs.withColumn(output_col, scan_batches.asNondeterministic()(text_col))


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    text_col: str = "text",
    placeholder: str = "[SECRET]",
) -> DataFrame:
    """Replace each secret detected by :func:`find_secrets` with a placeholder, merging overlaps.

    The key name in an assignment is preserved, as are null texts and all other rows and columns.
    """

    @F.arrow_udf("string")
    def redact_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = SecretScanner(rules)
        return _map_texts(
            batches, lambda text: scanner.redact(text, placeholder), pa.string()
        )

    redacted = F.when(
        F.col(text_col).isNotNull(), redact_batches.asNondeterministic()(text_col)
    )
    return docs.withColumn(text_col, redacted)


class SecretScanner:
    """Scans text using the keyword automaton and compiled regexes for a set of rules."""

    _FOLDED = (
        bytes(range(256))
        .lower()
        .translate(bytes.maketrans(b"123456789abcdef", b"0" * 15))
    )

    def __init__(self, rules: Sequence[SecretRule]):
        self._rules = rules
        self._patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        rule_ids_by_keyword = defaultdict(set)
        for rule_id, rule in enumerate(rules):
            for keyword in rule.keywords:
                rule_ids_by_keyword[self._fold(keyword)].add(rule_id)
        self._automaton = ahocorasick.Automaton()
        for keyword, rule_ids in rule_ids_by_keyword.items():
            self._automaton.add_word(keyword, (len(keyword), rule_ids))
        self._automaton.make_automaton()

    def scan(self, text: str) -> list[Finding]:
        """Return the findings in ``text``, sorted by start offset."""
        findings = []
        for rule_id, hit_ranges in sorted(self._hits(text).items()):
            rule = self._rules[rule_id]
            pattern = self._patterns[rule_id]
            position = 0
            group = pattern.groupindex.get("secret", 0)
            for first, last in sorted(hit_ranges):
                position = max(position, first)
                while position <= last:
                    match = pattern.match(text, position)
                    if match and rule.accepts(match[group]):
                        findings.append(
                            Finding(rule.kind, *match.span(), *match.span(group))
                        )
                    position = max(match.end() if match else 0, position + 1)
        return sorted(findings, key=lambda finding: finding.start)

    def redact(self, text: str, placeholder: str) -> str:
        """Return ``text`` with its secrets replaced by ``placeholder``."""
        parts, position = [], 0
        for start, end in sorted(
            (f.secret_start, f.secret_end) for f in self.scan(text)
        ):
            if start >= position:
                parts += [text[position:start], placeholder]
            position = max(position, end)
        return "".join([*parts, text[position:]])

    def _hits(self, text: str) -> dict[int, list[list[int]]]:
        """Return the inclusive ranges of consecutive keyword start offsets for each rule."""
        hits = defaultdict(list)
        for end, (length, rule_ids) in self._automaton.iter(self._fold(text)):
            start = end + 1 - length
            for rule_id in rule_ids:
                hit_ranges = hits[rule_id]
                if hit_ranges and hit_ranges[-1][1] == start - 1:
                    hit_ranges[-1][1] = start
                else:
                    hit_ranges.append([start, start])
        return hits

    def _fold(self, text: str) -> str:
        """Normalise to lowercase ASCII, one character per code point, mapping hex digits to 0."""
        return text.encode("ascii", "replace").translate(self._FOLDED).decode()


def _map_texts(
    batches: Iterator[pa.Array], func: Callable[[str], object], return_type: pa.DataType
) -> Iterator[pa.Array]:
    for batch in batches:
        for offset in range(0, len(batch), BATCH_ROWS):
            texts = as_bytes(batch.slice(offset, BATCH_ROWS)).to_numpy(
                zero_copy_only=False
            )
            yield pa.array(
                [func(text.decode(errors="replace")) for text in texts], return_type
            )
