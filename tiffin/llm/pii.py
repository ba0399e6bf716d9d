"""PII detection and masking by anchor expansion.

A single Aho-Corasick pass finds anchors that may indicate PII: at-signs, digits, plus signs, URL
schemes and keywords. At each anchor, a small parser expands the match to its boundaries and
validates it. The rest of the text is never rescanned.
"""

from __future__ import annotations

import ipaddress
import re
import string
from collections import defaultdict
from collections.abc import Callable, Sequence
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tiffin.llm import corpus

# PII kinds recognised by format alone. All others need a URL scheme or a keyword.
BASE_PII_KINDS = ("email", "ip", "card", "phone")

_SPAN_ARROW_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
)
_SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint>>"

# Parsers receive ASCII-lowercased text.
_EMAIL_LOCAL_PART_CHARS = frozenset(string.ascii_lowercase + string.digits + "._%+-")
_DIGITS = frozenset(string.digits)
_HEX_DIGITS = frozenset("0123456789abcdef")

_DOMAIN_PATTERN = re.compile(r"[a-z0-9-]++(?:\.[a-z0-9-]++)++")
_OBFUSCATED_DOMAIN_PATTERN = re.compile(
    r" ?[a-z0-9-]++(?:(?:\.| ?[\[(]dot[\])] ?)[a-z0-9-]++)++"
)
_IPV4_PATTERN = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
_IPV6_CANDIDATE_PATTERN = re.compile(r"[0-9a-f:]*[0-9a-f]")
_DIGIT_GROUPS_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_INTERNATIONAL_NUMBER = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_USER_INFO = re.compile(r"[^\s/@:]*+:[^\s/@]++(?=@)")
_HOUSE_NUMBER_AND_STREET = re.compile(
    r"(?<![\w.-])[0-9]{1,5}[a-z]?(?: [^\W\d]+){1,3}\Z"
)

# Text allowed between a keyword and its value, as in `account no.: `.
_KEYWORD_SEPARATOR = r"(?![a-z])(?: (?:number|no|nr|id)\b\.?)?(?: is\b)?[ :#=]{0,3}"


class ParseResult(NamedTuple):
    """The span of a parser's match. An invalid match is dropped, and its text is not retried."""

    start: int
    end: int
    valid: bool = True


Parser = Callable[[str, int, int, int], ParseResult | None]


class Rule(NamedTuple):
    """A detection rule for one kind of PII.

    `parse(text, start, end, floor)` expands the anchor at `start:end`, with `floor` as the lower
    bound on the start of the match.
    """

    kind: str
    anchors: Sequence[str]
    parse: Parser


def _find_run_start(
    text: str, end: int, floor: int, allowed_chars: frozenset[str]
) -> int:
    while end > floor and text[end - 1] in allowed_chars:
        end -= 1
    return end


def _extract_digits(text: str) -> str:
    return "".join(filter(_DIGITS.__contains__, text))


def _make_email_parser(domain_pattern: re.Pattern) -> Parser:
    def parse(text: str, start: int, end: int, floor: int) -> ParseResult | None:
        email_start = _find_run_start(text, start, floor, _EMAIL_LOCAL_PART_CHARS)
        match = domain_pattern.match(text, end)
        return (
            ParseResult(email_start, match.end())
            if match and email_start < start
            else None
        )

    return parse


def _parse_ipv4(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    if not (
        match := _IPV4_PATTERN.match(text, _find_run_start(text, start, floor, _DIGITS))
    ):
        return None
    octets = [octet.lstrip("0").zfill(3) for octet in match[0].split(".")]
    return ParseResult(
        *match.span(), all(len(octet) == 3 and octet <= "255" for octet in octets)
    )


def _parse_ipv6(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    match = _IPV6_CANDIDATE_PATTERN.match(
        text, _find_run_start(text, start, floor, _HEX_DIGITS | {":"})
    )
    ip_start, ip_end = match.span()
    is_delimited = (
        not text[ip_start - 1 : ip_start].isalnum()
        and not text[ip_end : ip_end + 1].isalnum()
    )
    try:
        # Lower values are likely scope resolution in source code, such as `a::b`.
        is_address = int(ipaddress.IPv6Address(match[0])) >= 0x2000 << 112
    except ValueError:
        is_address = False
    return ParseResult(
        ip_start,
        ip_end,
        is_delimited and is_address and bool(_extract_digits(match[0])),
    )


def _parse_card_number(
    text: str, start: int, end: int, floor: int
) -> ParseResult | None:
    if not (match := _DIGIT_GROUPS_PATTERN.match(text, start)):
        return None
    digits = _extract_digits(match[0])
    return ParseResult(*match.span(), 14 <= len(digits) <= 19 and _passes_luhn(digits))


def _parse_phone_number(
    text: str, start: int, end: int, floor: int
) -> ParseResult | None:
    match = _INTERNATIONAL_NUMBER.match(text, start)
    return match and ParseResult(
        *match.span(), 10 <= len(_extract_digits(match[0])) <= 15
    )


def _parse_url_credentials(
    text: str, start: int, end: int, floor: int
) -> ParseResult | None:
    match = _USER_INFO.match(text, end)
    return match and ParseResult(*match.span())


def _parse_street_address(
    text: str, start: int, end: int, floor: int
) -> ParseResult | None:
    match = _HOUSE_NUMBER_AND_STREET.search(text, max(start - 60, floor), start)
    return (
        ParseResult(match.start(), end)
        if match and not text[end : end + 1].isalnum()
        else None
    )


def _make_keyword_parser(
    value_regex: str,
    is_valid: Callable[[str], bool] = bool,
    gap: str = _KEYWORD_SEPARATOR,
) -> Parser:
    """Build a parser for a value that follows a keyword matched as a whole word."""
    pattern = re.compile(rf"{gap}({value_regex})(?![a-z0-9])")

    def parse(text: str, start: int, end: int, floor: int) -> ParseResult | None:
        match = None if text[start - 1 : start].isalpha() else pattern.match(text, end)
        return match and ParseResult(*match.span(1), is_valid(match[1]))

    return parse


def _parse_iban(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    """Match the longest run of groups with a valid IBAN checksum, as a short word may follow."""
    parse_candidate = _make_keyword_parser(
        r"[a-z]{2}[0-9]{2}(?:[a-z0-9]{11,30}|(?: [a-z0-9]{1,4}){3,8})"
    )
    if not (candidate := parse_candidate(text, start, end, floor)):
        return None
    iban = text[candidate.start : candidate.end]
    while len(compact := iban.replace(" ", "")) >= 15:
        if int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1:
            return ParseResult(candidate.start, candidate.start + len(iban))
        iban = iban.rpartition(" ")[0]
    return None


def _passes_luhn(digits: str) -> bool:
    weighted = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return sum(value // 10 + value % 10 for value in weighted) % 10 == 0


RULES = (
    Rule("email", ["@"], _make_email_parser(_DOMAIN_PATTERN)),
    Rule("ip", [f"{digit}." for digit in string.digits], _parse_ipv4),
    Rule("card", string.digits, _parse_card_number),
    Rule("phone", ["+"], _parse_phone_number),
    Rule(
        "spelled_email",
        ["[at]", "(at)", " [at]", " (at)"],
        _make_email_parser(_OBFUSCATED_DOMAIN_PATTERN),
    ),
    Rule("ipv6", [f":{digit}" for digit in sorted(_HEX_DIGITS)], _parse_ipv6),
    Rule("url_credentials", ["://"], _parse_url_credentials),
    Rule(
        "street_address",
        [" street", " avenue", " road", " boulevard"],
        _parse_street_address,
    ),
    Rule(
        "local_phone",
        ["tel", "telephone", "phone", "mobile", "fax"],
        _make_keyword_parser(
            r"\(?[0-9][0-9 ().-]{5,18}[0-9]",
            lambda value: 7 <= len(_extract_digits(value)) <= 12,
        ),
    ),
    Rule("iban", ["iban"], _parse_iban),
    Rule(
        "account",
        ["account", "acct", "routing"],
        _make_keyword_parser(r"[0-9](?:-?[0-9]){5,19}"),
    ),
    Rule(
        "ssn",
        ["ssn", "social security"],
        _make_keyword_parser(r"[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}"),
    ),
    Rule(
        "secret",
        ["password", "passwd", "secret", "token", "api_key", "apikey", "access_key"],
        _make_keyword_parser(r"[^\s\"',;]{8,}+", gap=r"[\"']? {0,3}[:=] {0,3}[\"']?"),
    ),
)


class Scanner:
    """Scans one text at a time for spans that match the given rules."""

    def __init__(self, rules: Sequence[Rule] = RULES):
        self._rules = rules
        rule_ids_by_anchor = defaultdict(list)
        for rule_id, rule in enumerate(rules):
            for anchor in rule.anchors:
                rule_ids_by_anchor[anchor].append(rule_id)
        self._anchors = ahocorasick.Automaton()
        for anchor, rule_ids in rule_ids_by_anchor.items():
            self._anchors.add_word(anchor, (len(anchor), rule_ids))
        self._anchors.make_automaton()

    def scan(self, lowercase_text: str) -> list[tuple[str, int, int]]:
        """Return (kind, start, end) for every valid match, sorted by start and then rule order."""
        min_starts = [0] * len(self._rules)
        spans = []
        for last_index, (length, rule_ids) in self._anchors.iter(lowercase_text):
            start = last_index + 1 - length
            for rule_id in rule_ids:
                if start < min_starts[rule_id]:
                    continue
                if result := self._rules[rule_id].parse(
                    lowercase_text, start, last_index + 1, min_starts[rule_id]
                ):
                    min_starts[rule_id] = result.end
                    if result.valid:
                        spans.append((result.start, rule_id, result.end))
        return [
            (self._rules[rule_id].kind, start, end)
            for start, rule_id, end in sorted(spans)
        ]

    def scan_all(self, block: pa.Array) -> list[list[tuple[str, int, int]]]:
        return [self.scan(text) for text in pc.ascii_lower(block).to_pylist()]


def detect_pii(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add a `spans` column of PII matches (`kind`, `start`, `end`), replacing any existing one.

    Offsets are in code points, and `end` is exclusive. Matches of one kind are leftmost and do not
    overlap; different kinds may overlap. Null and empty texts have no spans. Only `text` is read,
    so null ids and duplicate rows pass through, as does an empty table.
    """

    def make_detector() -> Callable[[pa.Array], pa.Array]:
        scanner = Scanner(rules)
        return lambda block: pa.array(
            scanner.scan_all(block), pa.list_(_SPAN_ARROW_TYPE)
        )

    return documents.withColumn(
        "spans", corpus.apply_text_udf(make_detector, _SPANS_SCHEMA)
    )


def mask_pii(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Replace each PII span in `text` with a placeholder for its kind, such as `<email>`.

    Overlapping spans merge into one placeholder, named after the first. Null text becomes empty.
    """

    def mask_spans(text: str, spans: list[tuple[str, int, int]]) -> str:
        parts, cursor = [], 0
        for kind, start, end in spans:
            if start >= cursor:
                parts += [text[cursor:start], f"<{kind}>"]
            cursor = max(cursor, end)
        return "".join(parts) + text[cursor:]

    def make_masker() -> Callable[[pa.Array], pa.Array]:
        scan = Scanner(rules).scan_all
        return lambda block: pa.array(
            map(mask_spans, block.to_pylist(), scan(block)), pa.string()
        )

    return documents.withColumn("text", corpus.apply_text_udf(make_masker, "string"))
