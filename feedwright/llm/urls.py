"""The parts of URLs and host names, as built-in expressions."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

# Second-level labels under which countries register domains, as in co.uk and com.au.
_COUNTRY_SECOND_LEVELS = "ac|co|com|edu|go|gob|gov|mil|ne|net|or|org"
_IP_ADDRESS_PATTERN = r"^(\[.*\]|[0-9.]+)$"


def extract_host(url: Column | str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A to Z lower-cased. Empty if there is none."""
    host = F.regexp_extract(url, "://([^/?#]*)", 1)
    return F.coalesce(
        F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
        F.lit(""),
    )


def extract_path(url: Column | str) -> Column:
    """What follows the host up to ``?`` or ``#``. Empty if there is none."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def normalize_host(host: Column | str) -> Column:
    """A host without its user, port and final dot."""
    return F.regexp_replace(F.substring_index(host, "@", -1), r"\.?(:[0-9]*)?$", "")


def extract_public_suffix(name: Column, more_suffixes: Collection[str] = ()) -> Column:
    """The part of a host name under which anyone may register, such as ``org`` or ``co.uk``. Empty for an address.

    ``more_suffixes`` adds others, such as those of the Public Suffix List, and the longest that fits wins.
    """
    suffix = F.regexp_extract(
        name, rf"(?:^|\.)((?:{_COUNTRY_SECOND_LEVELS})\.[a-z]{{2}}|[^.]*)$", 1
    )
    for labels in sorted({listed.count(".") + 1 for listed in more_suffixes} - {1}):
        ending = F.substring_index(name, ".", -labels)
        suffix = F.when(ending.isin(*more_suffixes), ending).otherwise(suffix)
    return F.when(name.rlike(_IP_ADDRESS_PATTERN), "").otherwise(suffix)


def extract_registered_domain(name: Column, suffix: Column) -> Column:
    """The suffix and the label before it. An address is its own domain."""
    labels = F.size(F.split(suffix, r"\.")) + 1
    return F.when(suffix == "", name).otherwise(
        F.call_function("substring_index", name, F.lit("."), -labels)
    )


def to_surt_key(url: Column | str) -> Column:
    """The form in which web archives sort URLs, which keeps a site together: ``org,example)/path?a=1&b=2``.

    The scheme, user, a leading ``www``, a default port and the fragment are dropped, and parameters are sorted.
    Text without ``://`` is its own key, and null has the empty one.
    """
    host = extract_host(url)
    labels = F.reverse(
        F.split(F.regexp_replace(normalize_host(host), r"^www[0-9]*\.", ""), r"\.")
    )
    port = F.regexp_extract(host, "(:(?!(80|443)$)[0-9]+)$", 1)
    path = F.coalesce(F.nullif(extract_path(url), F.lit("")), F.lit("/"))
    query = F.nullif(F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1), F.lit(""))
    parameters = F.concat(
        F.lit("?"), F.array_join(F.sort_array(F.split(query, "&")), "&")
    )
    key = F.concat_ws("", F.array_join(labels, ","), port, F.lit(")"), path, parameters)
    return F.when(F.contains(url, F.lit("://")), key).otherwise(
        F.coalesce(url, F.lit(""))
    )
