"""Expressions over API URLs.

Issue URLs have the form ``https://host/repos/{owner}/{repo}/issues/{n}``; a
collection URL is an issue URL followed by ``/comments`` or ``/events``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def issue_url_of(url: Column, suffixes=("comments",)) -> Column:
    """The issue URL of a collection URL: the URL without a trailing ``/<suffix>``."""
    alternatives = "|".join(suffixes)
    return F.regexp_replace(url, f"/({alternatives})$", "")


def repo_of(issue_url: Column) -> Column:
    """``{owner}/{repo}``: the exact text between ``/repos/`` and ``/issues/``."""
    return F.nullif(F.regexp_extract(issue_url, r"/repos/(.*?)/issues/", 1), F.lit(""))


def object_type_of(url: Column) -> Column:
    """The text after the URL's last ``/``."""
    return F.substring_index(url, "/", -1)


def collection_base(url: Column) -> Column:
    """The URL without its last ``/`` segment."""
    return F.regexp_replace(url, r"/[^/]*$", "")
