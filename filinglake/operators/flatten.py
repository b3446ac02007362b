"""Flatten JSON of any shape and depth into dotted paths and leaf values, without a shuffle.

Each document is parsed with Python's JSON parser and traversed once. Exploding a variant in Spark is several times
more expensive, since each level copies its entire subtree, and variants limit depth, size and numeric precision.
"""

import json
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinglake.functions.xbrl import parse_document
from filinglake.operators.rows import with_columns_evaluated_once
from filinglake.session import apply_default_settings

# For documents up to this depth that a variant stores losslessly, numbers and nested lists use Spark's formatting.
MAX_VARIANT_DEPTH = 16

# Keep Arrow batches to and from Python small, so a task holds little more than its largest document in memory.
_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 * 1024 * 1024)}
LEAVES_PER_BATCH = 10_000

# Numbers with an exponent or this many digits may be parsed as doubles. False positives inside strings are harmless.
_INEXACT_NUMBER = r"[:,\[]\s*+-?+(?:[0-9.]{38}|[0-9.]++[eE])"

# Matches leaves with multiple representations: nested lists, negative zero and decimals with a trailing zero.
_NON_CANONICAL_PATTERN = r"[:,\[](?:(?<!:)\s*+\[|\s*+(?:-0|-?+[0-9]++\.[0-9]++(?<=0)))"


def flatten_json(df: DataFrame, key_col: str, json_col: str) -> DataFrame:
    """Return one (key, leaf_path, leaf_text) row per leaf of each document that is a single valid JSON object.

    Paths include list indices. Numbers keep their exact value, and integers their digits. A list nested directly in
    another list is a leaf, serialized as JSON. If an object has duplicate keys, the last value is used.
    """
    apply_default_settings(df.sparkSession, _BATCH_SETTINGS)
    json_df = df.select(key_col, json_col).dropna(subset=json_col)
    may_need_normalization = F.col(json_col).rlike(_NON_CANONICAL_PATTERN) & ~F.col(
        json_col
    ).rlike(_INEXACT_NUMBER)
    json_df = with_columns_evaluated_once(
        json_df,
        _respell=may_need_normalization
        & parse_document(json_col, MAX_VARIANT_DEPTH).isNotNull(),
    )

    schema = (
        json_df.select(key_col)
        .schema.add("leaf_path", "string")
        .add("leaf_text", "string")
        .add("_respell", "boolean")
    )
    leaves_df = json_df.select(
        key_col, F.make_valid_utf8(json_col), "_respell"
    ).mapInArrow(_flatten_batches, schema)
    # Copying the variant sorts its keys by their stored form, i.e. after unpaired surrogates have been replaced.
    variant = F.try_variant_get(F.try_parse_json("leaf_text"), "$", "variant")
    normalized = F.when(F.col("_respell"), F.to_json(variant))
    return leaves_df.select(
        key_col, "leaf_path", F.coalesce(normalized, "leaf_text").alias("leaf_text")
    )


def flag_json_objects(df: DataFrame, json_col: str, flag_col: str) -> DataFrame:
    """Add a boolean column indicating whether ``json_col`` is a single valid JSON object of any size or depth."""
    return df.withColumn(
        flag_col, F.arrow_udf(_are_json_objects, "boolean")(F.make_valid_utf8(json_col))
    )


class _RawNumber(str):
    """A JSON number preserved as its source text."""


def _are_json_objects(texts: pa.Array) -> pa.Array:
    return pa.array(
        [_load_object(text.as_py()) is not None for text in texts], pa.bool_()
    )


def _flatten_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Expand (key, JSON text, normalize flag) rows into one (key, path, text, normalize flag) row per leaf."""
    for batch in batches:
        keys, texts, normalize_flags = batch.columns
        row_indices = []
        paths = []
        leaf_texts = []
        leaf_flags = []
        for i, text in enumerate(texts):
            document_paths, values = _extract_leaves(_load_object(text.as_py()) or {})
            row_indices += [i] * len(values)
            paths += document_paths
            leaf_texts += [
                (
                    leaf
                    if isinstance(leaf, str) or leaf is None
                    else "".join(_iter_json_chunks(leaf))
                )
                for leaf in values
            ]
            leaf_flags += (
                map(_needs_normalization, values)
                if normalize_flags[i].as_py()
                else [False] * len(values)
            )
            if len(paths) >= LEAVES_PER_BATCH or i == len(batch) - 1:
                leaf_keys = keys.take(pa.array(row_indices, pa.int32()))
                columns = [
                    leaf_keys,
                    _to_string_array(paths),
                    _to_string_array(leaf_texts),
                    pa.array(leaf_flags, pa.bool_()),
                ]
                yield pa.record_batch(
                    columns,
                    [batch.schema.names[0], "leaf_path", "leaf_text", "_respell"],
                )
                row_indices = []
                paths = []
                leaf_texts = []
                leaf_flags = []


def _needs_normalization(leaf: object) -> bool:
    if isinstance(leaf, _RawNumber):
        return leaf == "-0" or ("." in leaf and leaf.endswith("0"))
    return isinstance(leaf, list)


def _to_string_array(texts: list[str | None]) -> pa.Array:
    """Build an Arrow string array. Unpaired surrogates, which JSON can escape but UTF-8 cannot encode, become ``?``."""
    try:
        return pa.array(texts, pa.string())
    except UnicodeEncodeError:
        return pa.array(
            [text and text.encode(errors="replace") for text in texts], pa.string()
        )


def _load_object(text: str | None) -> dict | None:
    """Parse ``text`` as a JSON object, or return None. NaN and Infinity are invalid JSON, and ``int`` rejects them."""
    decoder = json.JSONDecoder(
        parse_int=_RawNumber, parse_float=_RawNumber, parse_constant=int
    )
    recursion_limit = sys.getrecursionlimit()
    try:
        try:
            value = decoder.decode(text or "")
        except RecursionError:
            # Unlike the C scanner, the pure-Python scanner does not recurse on the native stack.
            decoder.scan_once = json.scanner.py_make_scanner(decoder)
            sys.setrecursionlimit(min(recursion_limit + 2 * len(text), 2**31 - 1))
            value = decoder.decode(text)
    except ValueError:
        return None
    finally:
        sys.setrecursionlimit(recursion_limit)
    return value if isinstance(value, dict) else None


def _extract_leaves(document: dict) -> tuple[list[str], list]:
    """Return the paths and values of all leaves."""
    paths, values, stack = [], [], [("", document)]
    while stack:
        prefix, node = stack.pop()
        is_object = type(node) is dict
        for segment, value in node.items() if is_object else enumerate(node):
            value_type = type(value)
            if value_type is dict or (value_type is list and is_object):
                stack.append((f"{prefix}{segment}.", value))
            else:
                paths.append(f"{prefix}{segment}")
                values.append(value)
    return paths, values


def _iter_json_chunks(value: object) -> Iterator[str]:
    """Serialize a value to JSON in chunks. Unlike ``json.dumps``, this keeps numbers verbatim and handles any depth."""
    stack = [("", value)]
    while stack:
        prefix, value = stack.pop()
        yield prefix
        if isinstance(value, dict | list):
            is_list = isinstance(value, list)
            items = [
                ("", item) if is_list else (f"{json.dumps(item)}:", value[item])
                for item in value
            ]
            yield "[" if is_list else "{"
            stack.append(("]" if is_list else "}", _RawNumber()))
            stack += reversed(
                [
                    ("," * (i > 0) + key_prefix, item)
                    for i, (key_prefix, item) in enumerate(items)
                ]
            )
        else:
            yield value if isinstance(value, _RawNumber) else json.dumps(value)
