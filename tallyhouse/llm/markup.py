"""Column expressions for extracting text and metadata from HTML and URLs."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    rtrim,
)

# Unclosed comments, scripts, styles and tags match to the end of the input to avoid rescanning.
NON_TEXT_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<(script|style)\b.*?(?:</\1\s*>|\z)|<[a-z/!?][^>]*+>?|&#?\w{1,10};"
LANG_ATTRIBUTE_PATTERN = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])"""
)
LANGUAGE_META_PATTERN = r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])"""
HOST_PATTERN = r"^\s*(?:(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*)"

# Country-code TLDs often register domains under these second-level labels, e.g. ``example.co.uk``.
DOMAIN_PATTERN = (
    r"(?:^|\.)([^.]+\.(?:ac|co|com|edu|gob|gov|net|org)\.[a-z]{2}|[^.]+\.[a-z][^.]*)$"
)


def extract_visible_text(html: Column) -> Column:
    """Replace each HTML comment, script, style, tag and entity with a space."""
    return regexp_replace(html, NON_TEXT_PATTERN, " ")


def extract_declared_language(html: Column) -> Column:
    """Return the primary language code, or null if none is declared.

    Uses ``<html lang>``, falling back to the ``Content-Language`` meta tag.
    """
    return lower(
        coalesce(
            _extract_or_null(html, LANG_ATTRIBUTE_PATTERN),
            _extract_or_null(html, LANGUAGE_META_PATTERN),
        )
    )


def extract_host(url: Column) -> Column:
    """Return the lowercase host from a URL or bare site name, or null if there is none."""
    return lower(rtrim(_extract_or_null(url, HOST_PATTERN), lit(".")))


def extract_domain(host: Column) -> Column:
    """Return the host's registered domain. Single-label hosts and IP addresses are unchanged."""
    return coalesce(_extract_or_null(host, DOMAIN_PATTERN), host)


def extract_tld(host: Column) -> Column:
    """Return the host's top-level domain, or null if there is none."""
    return _extract_or_null(host, r"\.([a-z][^.]*)$")


def _extract_or_null(text: Column, pattern: str) -> Column:
    return nullif(regexp_extract(text, pattern, 1), lit(""))
