"""Normalize labels and other short strings to lowercase ASCII, and derive column names from them."""

import sys
import unicodedata
from collections.abc import Callable, Iterable
from itertools import chain, count

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from fundmix.columns import FUND_ID, NAME

# Names that share columns cannot use, to avoid collisions with the other columns of the wide report.
RESERVED_NAMES = (FUND_ID, NAME, "")

# PostgreSQL silently truncates identifiers to this many bytes.
MAX_IDENTIFIER_LENGTH = 63

# Characters replaced with an underscore during normalization.
_SEPARATORS = str.maketrans(":/", "__")

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fold(label: str) -> str:
    """The ASCII skeleton of a label: 'Opções: compra' gives 'opcoes_ compra'.

    Accents and compatibility forms are taken apart (NFKD) and whatever is then not ASCII is left out.
    Spaces and other punctuation stay, nothing is trimmed, and the result may be empty.
    """
    ascii_label = (
        label
        if label.isascii()
        else "".join(filter(str.isascii, unicodedata.normalize("NFKD", label)))
    )
    return ascii_label.lower().translate(_SEPARATORS)


def _normalize_batch(labels: pa.Array) -> pa.Array:
    encoded = labels.dictionary_encode()
    normalized = pa.array(map(fold, encoded.dictionary.to_pylist()), labels.type)
    return normalized.take(encoded.indices)


def standardize_label(label: Column | str) -> Column:
    """Apply :func:`fold` to a column.

    Spark has no Unicode normalization, so this uses an Arrow UDF that normalizes each distinct value once per batch.
    """
    return F.arrow_udf(_normalize_batch, "string")(label)


def extract_digits(text: Column | str) -> Column:
    """Remove all non-digit characters from a string, such as a tax ID."""
    return F.regexp_replace(text, "[^0-9]", "")


def unigrams_and_bigrams(words: Column) -> Column:
    """Return the distinct unigrams and space-separated bigrams of an array of words."""
    bigrams = F.zip_with(
        words,
        F.slice(words, 2, F.array_size(words)),
        lambda x, y: F.concat_ws(" ", x, y),
    )
    return F.array_union(words, bigrams)


def make_unique_names(
    base_names: Iterable[str],
    reserved: Iterable[str],
    limit: int | None = None,
    key: Callable[[str], str] = str,
) -> list[str]:
    """Make names unique in input order, resolving collisions with the first available suffix (_2, _3, ...).

    If ``limit`` is set, the base name is truncated to fit together with its suffix. Names with the same ``key``
    are treated as duplicates.
    """
    used_keys = set(map(key, reserved))
    names = []
    for base_name in base_names:
        suffixes = chain([""], (f"_{number}" for number in count(2)))
        candidates = (
            (base_name[: limit - len(suffix)] if limit else base_name) + suffix
            for suffix in suffixes
        )
        names.append(next(name for name in candidates if key(name) not in used_keys))
        used_keys.add(key(names[-1]))
    return names


def column_names(
    labels: Iterable[str],
    reserved: Iterable[str] = RESERVED_NAMES,
    limit: int | None = None,
    key: Callable[[str], str] = str,
) -> list[str]:
    """Return a unique, normalized column name for each label, assigned in input order."""
    return make_unique_names(map(fold, labels), reserved, limit, key)


def quoted(name: str) -> str:
    """Quote a column name with backticks so that Spark treats dots and spaces literally."""
    return "`" + name.replace("`", "``") + "`"
