"""Licence detection rules, loaded from a bundled text file."""

from importlib.resources import files
from typing import NamedTuple


class LicenseRule(NamedTuple):
    """A rule that matches one form of licence statement.

    Attributes:
        priority: Confidence in the label, from 1 to 100. The higher one wins when matches overlap.
        keyword: A word that every match contains.
        pattern: A Java regular expression over whole lower-case words separated by single spaces.
    """

    label: str
    priority: int
    keyword: str
    pattern: str


def parse_rules(rules_text: str) -> tuple[LicenseRule, ...]:
    """Parse one rule per line, with whitespace-separated fields. ``#`` starts a comment line."""
    records = (
        line.split(maxsplit=3)
        for line in rules_text.splitlines()
        if line and line[0] != "#"
    )
    return tuple(
        LicenseRule(label, int(priority), *rest) for label, priority, *rest in records
    )


RULES = parse_rules(
    files(__package__).joinpath("license_rules.txt").read_text(encoding="utf-8")
)
