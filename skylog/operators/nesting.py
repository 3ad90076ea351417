"""Nested records out of flat rows, the way back from :mod:`skylog.operators.flatten`.

A flat column's name does not say where it came from: ``a_b`` may be the key ``a_b`` or the key
``b`` inside ``a``. The JSON paths of a flat schema do, so records are rebuilt from those.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from skylog.operators.flatten import FlatColumn

_STEP = re.compile(r"""\["([^"]*)"\]|\['([^']*)'\]|\[(\d+)\]""")


@dataclass
class _Place:
    """One place in a nested record: the flat column of its scalar, and the places below it."""

    column: str | None = None
    below: dict[str | int, _Place] = field(default_factory=dict)


def path_steps(jpath: str) -> list[str | int]:
    """The keys and array positions of a JSON path such as ``$["cores"][0]["core"]``."""
    return [int(m[3]) if m[3] else m[1] if m[1] is not None else m[2] for m in _STEP.finditer(jpath)]


def _places(columns: Sequence[FlatColumn]) -> _Place:
    root = _Place()
    for column in columns:
        for jpath in column.jpaths[:1]:
            place = root
            for step in path_steps(jpath):
                place = place.below.setdefault(step, _Place())
            place.column = column.name
    return root


def _value(place: _Place | None, dtype: DataType) -> Column:
    nothing = F.lit(None).cast(dtype)
    if place is None:
        return nothing
    if isinstance(dtype, StructType):
        fields = [_value(place.below.get(f.name), f.dataType).alias(f.name) for f in dtype.fields]
        known = reduce(or_, [f.isNotNull() for f in fields], F.lit(False))
        return F.when(known, F.struct(*fields)).otherwise(nothing)
    if isinstance(dtype, ArrayType):
        width = 1 + max((step for step in place.below if isinstance(step, int)), default=-1)
        elements = F.array(*[_value(place.below.get(i), dtype.elementType) for i in range(width)]).cast(dtype)
        # Up to the last element that has a value. The lambda reads the elements once.
        kept = F.array_max(F.transform(elements, lambda e, i: F.when(e.isNotNull(), i + 1)))
        return F.slice(elements, 1, kept)
    return F.col(f"`{place.column}`").cast(dtype) if place.column else nothing


def nest_rows(flat: DataFrame, columns: Sequence[FlatColumn], record_type: StructType) -> DataFrame:
    """Rows of a flat table as nested records of ``record_type``.

    ``columns`` is the flat schema that the table was loaded with. Keys that it lacks are NULL,
    and keys that ``record_type`` lacks are left out. A flat row does not tell null, missing and
    empty apart: an object or array without any value is NULL, and so is an array's element;
    arrays end at the last element that has a value. Where two paths gave one column, its
    values go to the first.
    """
    root = _places(columns)
    return flat.select(*[_value(root.below.get(f.name), f.dataType).alias(f.name) for f in record_type.fields])
