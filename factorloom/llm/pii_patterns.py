"""PII detection by regex and validation: email and IP addresses, card numbers and phone numbers."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

# Any text that matches one of the rules below also matches this prefilter.
PREFILTER_PATTERN = r"@|[0-9][ ().-]*[0-9]"


class _PatternRule(NamedTuple):
    """A regex, its search variant with an optional lookbehind guard, and a match validator."""

    pattern: re.Pattern[str]
    searched: re.Pattern[str]
    is_valid: Callable[[str], bool]


def _rule(
    pattern: str, is_valid: Callable[[str], bool], not_after: str | None = None
) -> _PatternRule:
    """Compile a rule. A pattern that fails at the start of a run of ``not_after`` characters fails
    throughout it, so skipping the run keeps the search linear on long words and numbers.
    """
    lookbehind = f"(?<!{not_after})" if not_after else ""
    return _PatternRule(re.compile(pattern), re.compile(lookbehind + pattern), is_valid)


def _extract_digits(found: str) -> list[int]:
    return [int(character) for character in found if character.isdigit()]


def _is_ip_address(found: str) -> bool:
    octets = [octet.lstrip("0") for octet in found.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(found: str) -> bool:
    """Check for 16 to 19 digits with a valid Luhn checksum."""
    digits = _extract_digits(found)[::-1]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 16 <= len(digits) <= 19 and (sum(digits[0::2]) + sum(doubled)) % 10 == 0


_LOCAL_PART = "[A-Za-z0-9._%+-]"
_RULES = {
    "email": _rule(
        _LOCAL_PART + r"++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", bool, _LOCAL_PART
    ),
    "ip": _rule(r"[0-9]++(?:\.[0-9]++){3}", _is_ip_address, "[0-9]"),
    "card": _rule(r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    "phone": _rule(
        r"\+[0-9][ ().0-9-]+[0-9]", lambda found: 8 <= len(_extract_digits(found)) <= 15
    ),
}
PATTERN_KINDS = tuple(_RULES)


def find_pattern_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield ``(kind, start, end)`` for each valid match, ordered by kind and then by start.

    Within a kind, matches are leftmost and non-overlapping. A match that fails validation is
    dropped, and no part of it is rescanned.
    """
    for kind, rule in _RULES.items():
        position = 0
        while match := rule.pattern.match(text, position) or rule.searched.search(
            text, position
        ):
            position = match.end()
            if rule.is_valid(match[0]):
                yield kind, match.start(), position
