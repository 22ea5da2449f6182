"""JSON request parsing and response serialization for the classifier and recommender."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    format_string,
    from_json,
    get,
    lit,
    regexp_like,
    regexp_replace,
    replace,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from reviewloom.functions.binding import let

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Group 1 captures everything before the next number outside a string literal; group 2 captures that number.
NEXT_NUMBER_PATTERN = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'


def _parse_inputs(payload: Column | str, inputs_type: str) -> Column:
    """Parse the ``inputs`` field of a payload, or return null if the payload is not a strictly valid JSON object.

    ``from_json`` ignores trailing content after the first value. To detect it, the payload is wrapped in an array
    with a sentinel element holding the payload's hash. The sentinel is parsed only if there is no trailing content.
    """
    sentinel = xxhash64(payload)
    wrapped = concat(
        lit("["), payload, lit(',{"_seal":'), sentinel.cast("string"), lit("}]")
    )
    parsed = from_json(
        wrapped,
        f"array<struct<inputs: {inputs_type}, _seal: string>>",
        STRICT_JSON_OPTIONS,
    )
    return let(
        parsed,
        lambda pair: when(
            get(pair, 1)["_seal"] == sentinel.cast("string"), pair[0]["inputs"]
        ),
    )


def request_basket(payload: Column | str) -> Column:
    """Extract the basket from ``{"inputs": {"customer_id": ..., "basket": [...]}}``, or return null if invalid."""
    inputs = _parse_inputs(
        payload, "struct<customer_id: string, basket: array<string>>"
    )
    return let(
        inputs, lambda fields: when(fields["customer_id"].isNotNull(), fields["basket"])
    )


def request_texts(payload: Column | str) -> Column:
    """Extract the texts from ``{"inputs": [...]}``, or return null if the request is invalid.

    Non-string, non-null elements are returned as JSON text with numeric literals preserved verbatim.
    Spark would reformat them, so a valid payload containing numbers is reparsed with those quoted as strings.
    """
    marker = F.hex(xxhash64(payload))
    open_tag = concat(marker, lit("<"))
    close_tag = concat(lit(">"), marker)
    quoted = regexp_replace(
        payload,
        lit(NEXT_NUMBER_PATTERN),
        format_string('$1"%s$2%s"', open_tag, close_tag),
    )

    def unquote_numbers(text: Column) -> Column:
        for delimiter in (
            concat(lit('"'), open_tag),
            concat(close_tag, lit('"')),
            open_tag,
            close_tag,
        ):
            text = replace(text, delimiter)
        return text

    verbatim = transform(_parse_inputs(quoted, "array<string>"), unquote_numbers)
    has_number = regexp_like(payload, lit(NEXT_NUMBER_PATTERN))
    parsed = _parse_inputs(payload, "array<string>")
    return let(
        parsed,
        lambda texts: when(texts.isNotNull() & has_number, verbatim).otherwise(texts),
    )


def response_body(predictions: Column) -> Column:
    """Serialize a response as ``{"predictions": ...}``, with an explicit null if there is no prediction."""
    return to_json(
        struct(predictions.alias("predictions")), {"ignoreNullFields": "false"}
    )
