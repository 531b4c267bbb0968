"""Expressions over the JSON texts stored by the crawler: bodies, params and headers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crawlkit import settings

_TEXT_MAP = "map<string,string>"
_JSON_MAP = "map<string,variant>"


def json_int(text: Column, key: str) -> Column:
    """The integer under ``key`` of a JSON object, given as a number or as integer text."""
    raw = F.get_json_object(text, f"$.{key}")
    return F.when(raw.rlike(r"^\s*-?[0-9]+\s*$"), F.trim(raw).try_cast("int"))


def page_of(params: Column) -> Column:
    """Page number of a request's params; 1 when absent or not an integer."""
    return F.coalesce(json_int(params, "page"), F.lit(1))


def per_page_of(params: Column, default: int = settings.PER_PAGE) -> Column:
    """Page size of a request's params; ``default`` when absent or not an integer."""
    return F.coalesce(json_int(params, "per_page"), F.lit(default))


def _well_formed(text: Column, array: Column) -> Column:
    """True when ``text`` is exactly one value and ``array`` parses by the strict rules of JSON.

    Put before another element in an array, ``text`` must leave two elements: that rejects
    closing brackets and values after its end.
    """
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2
    return alone & F.from_json(array, "array<string>", {"allowSingleQuotes": "false"}).isNotNull()


def is_json(text: Column) -> Column:
    """True when the text is one well-formed JSON value of any type."""
    return F.coalesce(_well_formed(text, F.concat(F.lit("["), text, F.lit("]"))), F.lit(False))


def body_is_array(text: Column) -> Column:
    """True when the text is one well-formed JSON array; a key may repeat in an object."""
    return F.coalesce(text.rlike(r"^\s*\[") & _well_formed(text, text), F.lit(False))


def response_ok(status: Column, text: Column) -> Column:
    """A usable answer: status 1 to 399 and a body that is a JSON array."""
    return F.coalesce(status.between(1, 399) & body_is_array(text), F.lit(False))


def item_count(status: Column, text: Column) -> Column:
    """Number of items of a usable answer, else 0."""
    return F.when(response_ok(status, text), F.json_array_length(text)).otherwise(F.lit(0))


def header_value_ci(headers: Column, key: str) -> Column:
    """Value of the first header whose name equals ``key`` ignoring case."""
    lowered = key.lower()
    m = F.from_json(headers, _TEXT_MAP)
    matched = F.filter(F.map_entries(m), lambda e: F.lower(e["key"]) == F.lit(lowered))
    return F.get(matched, 0)["value"]


def remaining_quota(resp_headers: Column) -> Column:
    """The ``x-ratelimit-remaining`` response header as a long; NULL when absent or not an integer."""
    raw = header_value_ci(resp_headers, "x-ratelimit-remaining")
    return F.when(raw.rlike(r"^\s*-?[0-9]+\s*$"), F.trim(raw).try_cast("long"))


def has_authorization(headers: Column) -> Column:
    """True when the headers object has a key equal to ``authorization`` ignoring case."""
    m = F.from_json(headers, _TEXT_MAP)
    return F.coalesce(
        F.exists(F.map_keys(m), lambda k: F.lower(k) == F.lit("authorization")),
        F.lit(False),
    )


def strip_authorization(headers: Column) -> Column:
    """Headers without any ``authorization`` key, compared ignoring case.

    Objects with such a key are re-serialised without it, keeping the JSON types of the
    other values; every other text is returned unchanged.
    """
    m = F.from_json(headers, _JSON_MAP)
    kept = F.map_filter(m, lambda k, v: F.lower(k) != F.lit("authorization"))
    return F.when(has_authorization(headers), F.to_json(kept)).otherwise(headers)


def _percent_encoded(text: Column) -> Column:
    return F.replace(F.url_encode(text), F.lit("+"), F.lit("%20"))


def query_string(params: Column) -> Column:
    """``?k=v&...`` of a params object in stored key order, percent-encoded; '' when empty."""
    plain = F.from_json(params, _TEXT_MAP)
    # As texts, numbers keep their digits; only numbers that follow a key are quoted.
    quoted = F.from_json(F.regexp_replace(params, r'([{,]\s*"(?:[^"\\\\]|\\\\.)*"\s*:\s*)(-?[0-9][-+.0-9eE]*)', '$1"$2"'), _TEXT_MAP)
    m = F.when(F.map_keys(quoted) == F.map_keys(plain), quoted).otherwise(plain)
    pairs = F.transform(
        F.map_entries(m),
        lambda e: F.concat(_percent_encoded(e["key"]), F.lit("="),
                           _percent_encoded(F.coalesce(e["value"], F.lit("")))),
    )
    return F.when(F.coalesce(F.size(m), F.lit(0)) > 0,
                  F.concat(F.lit("?"), F.array_join(pairs, "&"))).otherwise(F.lit(""))
