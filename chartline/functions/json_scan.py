"""The little about JSON that the JVM's functions cannot do, as Arrow-batched helpers.

They are given only what is left over: broken files, files that name a key twice, and extremely deep
ones. A null text, which stands for any other file, gives null.
"""

import json
import re
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

# Sent along with the job, so that executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SPACE = re.compile(r"[ \t\r\n]*")


def extract_json_objects(content: Column) -> Column:
    """List the original texts of a file's complete objects, up to where it stops being JSON.

    These are the top-level objects and the elements of top-level arrays, even cut-off ones.
    """
    return _per_text(
        lambda text: list(_iter_objects(text)), pa.list_(pa.string()), content
    )


def deduplicate_json_keys(content: Column) -> Column:
    """Give a file's first value with the last of each repeated key, or null if it has no value."""
    return _per_text(_normalize_first_value, pa.string(), content)


def _per_text(
    scan: Callable[[str], object], result: pa.DataType, texts: Column
) -> Column:
    def scan_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [scan(text.as_py()) if text.is_valid else None for text in batch], result
        )

    return arrow_udf(scan_batch, from_arrow_type(result))(texts)


def _strict_decoder() -> json.JSONDecoder:
    def refuse(word: str):
        raise ValueError(f"{word} is not JSON")

    return json.JSONDecoder(parse_constant=refuse)


def _skip_space(text: str, position: int) -> int:
    return _SPACE.match(text, position).end()


def _iter_objects(text: str) -> Iterator[str]:
    decode = _strict_decoder().raw_decode
    position, in_array = _skip_space(text, 0), False
    while position < len(text):
        if not in_array and text[position] == "[":
            first = _skip_space(text, position + 1)
            if not text.startswith("]", first):
                position, in_array = first, True
        try:
            value, end = decode(text, position)
        except (ValueError, RecursionError):
            return
        if isinstance(value, dict):
            yield text[position:end]
        position = _skip_space(text, end)
        if in_array:
            if not text.startswith((",", "]"), position):
                return
            position, in_array = _skip_space(text, position + 1), text[position] == ","


def _normalize_first_value(text: str) -> str | None:
    try:
        return json.dumps(_strict_decoder().raw_decode(text, _skip_space(text, 0))[0])
    except (ValueError, RecursionError):
        return None
