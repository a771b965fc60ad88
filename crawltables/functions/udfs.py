"""Arrow UDFs around the per-row decoding and HTML helpers.

Parsed pages take many times the memory of their bodies, so a batch of bodies is parsed and
returned in small portions: a worker's memory does not grow with the number of rows it gets.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

from . import charset as _charset
from . import html5 as _html5
from .charset import decode_body
from .html5 import extract

# Ship the helpers' code with the UDFs, so executors need no installed copy.
for _module in (_charset, _html5, sys.modules[__name__]):
    cloudpickle.register_pickle_by_value(_module)

__all__ = ["PARSED", "DECODED", "parse_body", "decode_html", "casefold"]

#: Bodies that are parsed before their results are returned: so many bytes, and so many rows at most.
PORTION_BYTES = 1 << 20
PORTION_ROWS = 256

PARSED = T.StructType([
    T.StructField("charset", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("page_content", T.StringType()),
    T.StructField("hrefs", T.ArrayType(T.StringType())),
])

DECODED = T.StructType([
    T.StructField("charset", T.StringType()),
    T.StructField("html", T.StringType()),
])


def _portions(bodies: pa.Array, content_types: pa.Array) -> Iterator[list[tuple[bytes | None, str | None]]]:
    """The rows of a batch, about ``PORTION_BYTES`` of bodies at a time."""
    sizes = pc.fill_null(pc.binary_length(bodies), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    portion = (np.cumsum(sizes) - sizes) // PORTION_BYTES
    edges = [0, *(np.flatnonzero(np.diff(portion)) + 1).tolist(), len(bodies)]
    for start, end in zip(edges, edges[1:]):
        for first in range(start, end, PORTION_ROWS):
            n = min(PORTION_ROWS, end - first)
            yield list(zip(bodies.slice(first, n).to_pylist(), content_types.slice(first, n).to_pylist()))


def _struct(rows: list[tuple], types: dict[str, pa.DataType]) -> pa.StructArray:
    return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types.values())], names=list(types))


@F.arrow_udf(PARSED)
def parse_body(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Decode each body and extract title, text, readable text and anchor hrefs."""
    types = dict.fromkeys(("charset", "title", "text", "page_content"), pa.string()) | {"hrefs": pa.list_(pa.string())}
    for batch in batches:
        for rows in _portions(*batch):
            decoded = (decode_body(*row) for row in rows)
            yield _struct([(charset, *extract(html)) for charset, html in decoded], types)


@F.arrow_udf(DECODED)
def decode_html(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Decode each body to text with the encoding the body and its headers select."""
    for batch in batches:
        for rows in _portions(*batch):
            yield _struct([decode_body(*row) for row in rows], dict.fromkeys(("charset", "html"), pa.string()))


# Keeps Spark from moving filters on the result below the parse, which would then run twice.
parse_body = parse_body.asNondeterministic()


@F.pandas_udf(T.StringType())
def casefold(values: pd.Series) -> pd.Series:
    """Unicode default (full) case folding, e.g. 'ß' and 'SS' both become 'ss'."""
    return values.str.casefold()
