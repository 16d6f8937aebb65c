"""URL column expressions: page keys and site hosts, all JVM-side."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER_ASCII = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER_ASCII = "abcdefghijklmnopqrstuvwxyz"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def url_key(url: Column | str) -> Column:
    """32 lower-case hex digits of a 128-bit hash (MD5) of the URL's UTF-8 bytes.

    No normalisation: fragments and query strings give different keys, and
    recrawls of the same URL give the same key.
    """
    return F.md5(_col(url))


def fold_ascii_case(c: Column | str) -> Column:
    """Lower-case ASCII letters only; every other character is kept as it is."""
    return F.translate(_col(c), UPPER_ASCII, LOWER_ASCII)


def url_host(url: Column | str) -> Column:
    """The site of a URL: host without user info, port or one leading ``www.``.

    The host is the text after ``://`` up to the first ``/``, ``?``, ``#`` or the
    end. ASCII letters are lower-cased. Null when the URL has no ``://`` or the
    host is empty or contains a space or a backslash.
    """
    u = _col(url)
    authority = F.regexp_extract(u, r"^.*?://([^/?#]*)", 1)
    host = F.regexp_replace(authority, r"^.*@", "")
    host = F.regexp_replace(host, r":[0-9]*$", "")
    host = F.regexp_replace(fold_ascii_case(host), r"^www\.", "")
    bad = (~u.contains("://")) | (host == "") | host.contains(" ") | host.contains("\\")
    return F.when(u.isNull() | bad, F.lit(None).cast("string")).otherwise(host)


def like_ascii_ci(c: Column | str, pattern: str) -> Column:
    """SQL ``LIKE`` that folds ASCII letters only and has no escape character."""
    folded = pattern.translate(str.maketrans(UPPER_ASCII, LOWER_ASCII))
    return fold_ascii_case(c).like(folded.replace("\\", "\\\\"))
