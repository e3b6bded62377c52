"""Parse and validate raw responses. Each body is parsed once, in the JVM, and invalid bodies never fail the job."""

from __future__ import annotations

import operator
import secrets
from collections.abc import Mapping, Sequence
from functools import cache, reduce
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from skyledger.functions.calls import call_succeeded
from skyledger.functions.times import format_date
from skyledger.operators.grouping import keep_greatest
from skyledger.operators.joins import hint_hash_join
from skyledger.schemas import BOOLEAN, RESPONSES, TEXT, columns, extend_schema
from skyledger.scratch import materialize
from skyledger.sources.feeds import Feed

OK = "ok"

# Each feed is deduplicated by city, requested coordinates and retrieval date, keeping the latest by `ANSWER_ORDER`.
ANSWER_KEY = ("city", "latitude", "longitude", "date_retrieved")
ANSWER_ORDER = ("fetched_at", "response_id")

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}

# Key of the two sentinel objects that wrap each body. It is random, so a body cannot forge it to escape the envelope.
_SEAL = f"seal_{secrets.token_hex(16)}"

# Allowed `schema_of_variant` results for values declared as strings or string arrays.
_TEXT_SHAPES = {
    TEXT: ("STRING", "VOID"),
    ArrayType(TEXT): ("ARRAY<STRING>", "ARRAY<VOID>", "VOID"),
}


def parse_json_object(
    name: str, body: Column, schema: StructType
) -> tuple[Column, Column]:
    """Return two expressions that parse `body` with `schema` when assigned to the column `name` in order.

    The result is null unless the body is a single complete JSON object with the declared types. `from_json` alone
    is more permissive in two ways. It ignores trailing content, so the body is required to be the only
    value between two sentinels. It also coerces any value in a string field to a string, so those fields
    are read as variants and type-checked.
    """
    envelope = columns(
        items=ArrayType(extend_schema(_to_variant_type(schema), **{_SEAL: BOOLEAN})),
        unreadable=TEXT,
    )
    sentinel = f'{{"{_SEAL}":true}}'
    wrapped = F.concat(F.lit(f'{{"items":[{sentinel},'), body, F.lit(f",{sentinel}]}}"))
    parsed = F.col(name)
    start_sentinel, item, end_sentinel = (
        F.get(parsed["items"], index) for index in range(3)
    )
    is_single_value = (
        parsed["unreadable"].isNull() & start_sentinel[_SEAL] & end_sentinel[_SEAL]
    )
    unwrapped = F.when(
        is_single_value & _has_valid_string_types(item, schema),
        item.dropFields(_SEAL).try_cast(schema),
    )
    return F.from_json(wrapped, envelope, _STRICT_JSON), unwrapped


def check_responses(
    responses: DataFrame,
    feeds: Sequence[Feed],
    renamed: Mapping[str, str] | None = None,
) -> DataFrame:
    """Validate responses, adding `verdict`, `date_retrieved`, `row_count` and one parsed payload column per feed.

    The verdict is the first of `http_error`, `unknown_feed`, `malformed`, `incomplete`, `ragged` and
    `empty` that applies, otherwise `ok`. Only invalid responses keep their `body`. Cache the result
    before filtering on the verdict, or Spark parses every body again for the filter.

    `renamed` maps aliases of hourly variables to their expected names. An alias is used as a fallback when the
    expected field is missing or null.
    """
    decoders = {_payload_column_name(feed): _build_decoder(feed) for feed in feeds}
    verdict = F.when(~call_succeeded(), "http_error")
    for decoder in decoders.values():
        verdict = verdict.when(decoder.applies, decoder.verdict)
    decoded = responses.withColumns(
        {name: decoder.parsed for name, decoder in decoders.items()}
    )
    decoded = decoded.withColumns(
        {name: decoder.payload for name, decoder in decoders.items()}
    )
    for feed, (alias, variable) in product(feeds, (renamed or {}).items()):
        if f"hourly.{variable}" in feed.series:
            decoded = _with_fallback_variable(decoded, feed, alias, variable)
    return decoded.withColumn("verdict", verdict.otherwise("unknown_feed")).withColumns(
        {
            "body": F.when(F.col("verdict") != OK, F.col("body")),
            "date_retrieved": format_date(F.col("fetched_at")),
            "row_count": F.coalesce(
                *(decoder.row_count for decoder in decoders.values())
            ).cast("long"),
        }
    )


def unloadable(validated: DataFrame) -> DataFrame:
    """Return the distinct responses that failed validation, with their verdict and raw body."""
    return (
        validated.filter(F.col("verdict") != OK)
        .select(*RESPONSES.names, "verdict")
        .distinct()
    )


def get_latest_responses(validated: DataFrame, feed: Feed) -> DataFrame:
    """Return the feed's latest valid response per city, requested coordinates and day, ready for `feed.to_rows`.

    Most keys are unique, so only responses with a duplicate key hash are shuffled and sorted.
    """
    loadable = validated.filter((F.col("feed") == feed.name) & (F.col("verdict") == OK))
    responses = loadable.select(
        *ANSWER_KEY, *ANSWER_ORDER, F.col(_payload_column_name(feed)).alias("payload")
    )
    key_hash = F.xxhash64(*ANSWER_KEY)
    duplicate_hashes = (
        responses.groupBy(key_hash.alias("contested"))
        .count()
        .filter(F.col("count") > 1)
        .drop("count")
    )
    lookup = hint_hash_join(materialize(duplicate_hashes, "contested"))
    unique, dupes = (
        responses.join(lookup, key_hash == F.col("contested"), how)
        for how in ("left_anti", "left_semi")
    )
    return unique.unionByName(keep_greatest(dupes, ANSWER_KEY, ANSWER_ORDER))


class _PayloadDecoder(NamedTuple):
    applies: Column
    parsed: Column
    payload: Column
    verdict: Column
    row_count: Column


@cache
def _build_decoder(feed: Feed) -> _PayloadDecoder:
    matches_feed = F.col("feed") == feed.name
    body = F.when(matches_feed & call_succeeded(), F.col("body"))
    parsed, payload = parse_json_object(
        _payload_column_name(feed), body, feed.payload_schema
    )
    row_count = F.array_size(_payload_field(feed, feed.series[0]))
    return _PayloadDecoder(
        matches_feed, parsed, payload, _payload_verdict(feed), row_count
    )


def _with_fallback_variable(
    decoded: DataFrame, feed: Feed, alias: str, variable: str
) -> DataFrame:
    """Fall back to `alias` where a payload lacks `variable`. A type mismatch there makes the response malformed."""
    payload = F.col(_payload_column_name(feed))
    fallback = F.col("stand_in")
    is_missing = payload["hourly"].isNotNull() & payload["hourly"][variable].isNull()
    schema = columns(
        hourly=columns(
            **{alias: feed.payload_schema["hourly"].dataType[variable].dataType}
        )
    )
    for expression in parse_json_object(
        "stand_in", F.when(is_missing, F.col("body")), schema
    ):
        decoded = decoded.withColumn("stand_in", expression)
    filled = F.when(
        fallback.isNotNull(),
        payload.withField(f"hourly.{variable}", fallback["hourly"][alias]),
    )
    return decoded.withColumn(
        _payload_column_name(feed), F.when(is_missing, filled).otherwise(payload)
    ).drop("stand_in")


def _payload_column_name(feed: Feed) -> str:
    return f"{feed.name}_payload"


def _payload_field(feed: Feed, path: str) -> Column:
    return F.col(f"{_payload_column_name(feed)}.{path}")


def _payload_verdict(feed: Feed) -> Column:
    null_checks = (
        _payload_field(feed, path).isNull() for path in (*feed.required, *feed.series)
    )
    lengths = F.array(
        *(F.array_size(_payload_field(feed, path)) for path in feed.series)
    )
    return (
        F.when(F.col(_payload_column_name(feed)).isNull(), "malformed")
        .when(reduce(operator.or_, null_checks), "incomplete")
        .when(F.array_min(lengths) != F.array_max(lengths), "ragged")
        .when(F.array_max(lengths) == 0, "empty")
        .otherwise(OK)
    )


def _to_variant_type(data_type: DataType) -> DataType:
    """Recursively replace string and string array types with `VariantType`."""
    if data_type in _TEXT_SHAPES:
        return VariantType()
    if isinstance(data_type, StructType):
        return columns(
            **{field.name: _to_variant_type(field.dataType) for field in data_type}
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_to_variant_type(data_type.elementType))
    if isinstance(data_type, MapType):
        return MapType(data_type.keyType, _to_variant_type(data_type.valueType))
    return data_type


def _has_valid_string_types(value: Column, data_type: DataType) -> Column:
    """Check that every variant in a value of `_to_variant_type(data_type)` is null or has its declared string type."""
    if _to_variant_type(data_type) == data_type:
        return F.lit(True)
    if isinstance(data_type, StructType):
        field_checks = (
            _has_valid_string_types(value[field.name], field.dataType)
            for field in data_type
        )
        return reduce(operator.and_, field_checks)
    if data_type in _TEXT_SHAPES:
        is_valid = F.schema_of_variant(value).isin(*_TEXT_SHAPES[data_type])
    elif isinstance(data_type, MapType):
        is_valid = F.forall(
            F.map_values(value),
            lambda entry: _has_valid_string_types(entry, data_type.valueType),
        )
    else:
        is_valid = F.forall(
            value,
            lambda element: _has_valid_string_types(element, data_type.elementType),
        )
    return value.isNull() | is_valid
