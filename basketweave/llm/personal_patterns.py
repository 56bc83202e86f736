"""Regex patterns and validators for standard PII formats, and generators for synthetic variants."""

import re
import string
import unicodedata
from collections.abc import Iterator
from random import Random

KINDS = ("email", "ip", "card", "phone")

Span = tuple[str, int, int]

MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP_ADDRESS = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
CARD_NUMBER = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE_NUMBER = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

AT_SPELLINGS = ("@", " [at] ", "[at]", " (at) ", "(at)", " @ ")
AT_SIGN = re.compile(
    r"\w ?(?:@|[\[(]at[\])]) ?\w.*(?:\.|[\[(]dot[\])]) ?\w", re.IGNORECASE
)

# Format templates in which each 0 is a digit placeholder.
PHONE_LAYOUTS = (
    "(000) 000-0000",
    "000-000-0000",
    "000.000.0000",
    "0-000-000-0000",
    "+00 00 0000 0000",
    "+00 000 0000000",
    "+00000000000",
    "+00 0 00 00 00 00",
    "+0-000-000-0000",
)
CARD_LAYOUTS = (
    "0000 0000 0000 0000",
    "0000-0000-0000-0000",
    "0000.0000.0000.0000",
    "0000 000000 00000",
)
NON_PII_LAYOUTS = (
    "0000-00-00",
    "00.00.0000",
    "00/00/0000",
    "00:00:00",
    "0000-00-00 00:00",
    "0.0",
    "00.00",
    "0.00.0",
    "0,000,000",
    "0.000.000",
    "00 000 000",
    "0000",
    "0000-0000",
    "00000000",
    "0000000000",
    "000-0-00-000000-0",
    "00 00 00 00",
    "0.00000000",
    "[00]",
    "(0000)",
)


def _extract_digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    """Return whether `digits` passes the Luhn checksum used for card numbers."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _has_four_octets(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in re.findall(r"[0-9]+", text)]
    return len(octets) == 4 and all(
        len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
    )


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans. Scanning back from each @ takes linear time, even on long letter runs."""
    min_start = 0
    for match in AT_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : match.start()].rstrip(MAILBOX_CHARACTERS)
        )
        min_start = match.start() + 1
        if start < match.start():
            min_start = match.end()
            yield "email", start, match.end()


def pattern_spans(text: str) -> list[Span]:
    """Return (kind, start, end) code point spans of standard-format PII, ordered by kind and start.

    Matches of each kind are leftmost and non-overlapping. Those that fail validation are dropped:
    IP octets must be at most 255, card numbers need 16 to 19 digits and a valid Luhn checksum, and
    phone numbers need 8 to 15 digits after a plus sign.
    """
    spans = list(_find_emails(text)) if "@" in text else []
    if any(digit in text for digit in string.digits):
        for match in IP_ADDRESS.finditer(text):
            if _has_four_octets(match[0]):
                spans.append(("ip", *match.span()))
        for match in CARD_NUMBER.finditer(text):
            if 16 <= len(digits := _extract_digits(match[0])) <= 19 and passes_luhn(
                digits
            ):
                spans.append(("card", *match.span()))
        for match in PHONE_NUMBER.finditer(text):
            if 8 <= len(_extract_digits(match[0])) <= 15:
                spans.append(("phone", *match.span()))
    return spans


def is_plausible(kind: str, span_text: str) -> bool:
    """Return whether `span_text` could be a valid value of `kind`, regardless of formatting."""
    span_text = unicodedata.normalize("NFKC", span_text)
    digits = _extract_digits(span_text)
    if kind == "email":
        return len(span_text) <= 320 and AT_SIGN.search(span_text) is not None
    if kind in KINDS and any(map(str.isalpha, span_text)):
        return False
    if kind == "ip":
        return _has_four_octets(span_text)
    if kind == "card":
        return 13 <= len(digits) <= 19 and passes_luhn(digits)
    return kind != "phone" or 10 <= len(digits) <= 15


def _generate_random_word(rng: Random, max_letters: int) -> str:
    word = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, max_letters)))
    return word + "0" * rng.choice((0, 0, 0, 1, 2))


def generate_variant(kind: str, span_text: str, rng: Random) -> str:
    """Generate a synthetic value of `kind` in a random format, for data augmentation."""
    if kind == "email":
        at = rng.choice(AT_SPELLINGS)
        dot = rng.choice((".", at.replace("at", "dot"))) if "at" in at else "."
        names = [_generate_random_word(rng, 6) for _ in range(rng.randint(1, 2))]
        domain = [_generate_random_word(rng, 6) for _ in range(rng.choice((1, 1, 2)))]
        tld = rng.choice(("com", "org", "net", "de", "fr", "io", "edu"))
        return rng.choice("._-").join(names) + at + dot.join([*domain, tld])
    if kind == "ip":
        return rng.choice((".", "[.]")).join("0" * rng.randint(1, 3) for _ in range(4))
    templates = {"card": CARD_LAYOUTS, "phone": PHONE_LAYOUTS}.get(kind, (span_text,))
    return rng.choice(templates)


def generate_hard_negative(rng: Random) -> str:
    """Generate non-PII text resembling PII: a date, amount, version, handle, domain or checksum."""
    word = _generate_random_word(rng, 9)
    checksum = "".join(rng.choices("0" * 10 + "abcdef", k=32))
    text_negatives = (
        f"@{word}",
        f"www.{word}.com",
        f"{word}.org",
        f"({word})",
        checksum,
    )
    return rng.choice(NON_PII_LAYOUTS + text_negatives)
