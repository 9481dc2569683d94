"""Parse the top-level members of JSON objects whose keys and types are not known in advance.

Parsed as a map of strings, the string "1" and the number 1 are indistinguishable. Every string in
the document is therefore prefixed with a marker before parsing, so that a value's type can be
inferred from its first character.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    btrim,
    concat,
    from_json,
    get,
    json_array_length,
    json_object_keys,
    lit,
    map_entries,
    regexp_replace,
    size,
    struct,
    substr,
    transform,
    when,
)

_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_TOKEN = r'"((?:[^"\\]++|\\.)*+"?)'
_STRING_MARK = "s"


def _strip_string_marker(text: Column) -> Column:
    return substr(text, lit(len(_STRING_MARK) + 1))


def parse_json_members(text: Column | str) -> Column:
    """Return an array of (name, value), or null unless the text is exactly one valid JSON object.

    Duplicate keys keep their last value. Decode values with the `as_` functions.
    """
    marked_json = regexp_replace(text, _STRING_TOKEN, f'"{_STRING_MARK}$1')

    # The parser ignores anything after a complete value. Trailing text cannot close both an
    # enclosing array and an enclosing object, so parsing with both wrappers detects it.
    parsed_array = from_json(
        concat(lit("["), marked_json, lit("]")), "array<map<string,string>>", _STRICT
    )
    wrapper_keys = json_object_keys(concat(lit('{"":'), marked_json, lit("}")))
    is_single_object = (size(parsed_array) == 1) & wrapper_keys.isNotNull()
    entries = map_entries(when(is_single_object, get(parsed_array, 0)))

    # Wrap the entries in a one-element array so they are parsed once, not on every reference.
    return get(transform(array(entries), _dedup_members), 0)


def _dedup_members(entries: Column) -> Column:
    def is_last_occurrence(entry: Column, index: Column) -> Column:
        later_keys = F.slice(entries.key, index + 2, size(entries))
        return ~array_contains(later_keys, entry.key)

    def to_member(entry: Column) -> Column:
        return struct(_strip_string_marker(entry.key).alias("name"), entry.value)

    return transform(F.filter(entries, is_last_occurrence), to_member)


def get_member(members: Column, name: str) -> Column:
    """Return the value of the named member, or null if it is absent."""
    return get(F.filter(members, lambda entry: entry["name"] == name), 0)["value"]


def as_string(value: Column) -> Column:
    """Return the decoded text of a JSON string, or null for other types."""
    return when(value.startswith(_STRING_MARK), _strip_string_marker(value))


def as_boolean(value: Column) -> Column:
    """Return the value of a JSON boolean, or null for other types."""
    return when(value.isin("true", "false"), value == "true")


def as_number(value: Column) -> Column:
    """Return a JSON number as a double, or null for other types."""
    # The parser puts quotes around numbers that overflow to infinity.
    return btrim(value, lit('"')).try_cast("double")


def as_list_length(value: Column) -> Column:
    """Return the length of a JSON array, or null for other types."""
    return json_array_length(value).cast("long")
