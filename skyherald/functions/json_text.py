"""Serialization and strict parsing of the service's JSON payloads."""

from collections.abc import Iterable

from skyherald.functions.literals import text

# ISO 8601 with microseconds and offset; Spark's default format truncates to milliseconds.
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"

_WRITE_OPTIONS = f"""map(
    'timestampFormat', {text(_TIMESTAMP_FORMAT)}, 'timeZone', 'UTC', 'ignoreNullFields', 'false')"""
_READ_OPTIONS = """map(
    'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', 'corrupt')"""


def json_object(columns: Iterable[str]) -> str:
    """Build a JSON object with one key per column, in the order given."""
    return f"to_json(struct({', '.join(columns)}), {_WRITE_OPTIONS})"


def json_array(elements: str) -> str:
    """Build a JSON array from an array of serialized JSON values."""
    return f"concat('[', concat_ws(',', {elements}), ']')"


def parse_strict_object(body: str, fields: str) -> str:
    """Parse `body` as a struct of `fields`, returning null unless it is exactly one object with those types.

    `from_json` ignores any content after the first value. To detect it, the body is wrapped in an
    envelope ending with the body's hash, which the parser only reaches if there is no trailing content.
    """
    envelope = f"""concat('{{"items":[', {body}, '],"seal":', string(xxhash64({body})), '}}')"""
    schema = f"items array<struct<{fields}>>, seal bigint, corrupt string"
    return f"""transform(
        array(from_json({envelope}, {text(schema)}, {_READ_OPTIONS})),
        parsed -> IF(
            parsed.corrupt IS NULL AND parsed.seal = xxhash64({body}) AND size(parsed.items) = 1,
            parsed.items[0], NULL))[0]"""
