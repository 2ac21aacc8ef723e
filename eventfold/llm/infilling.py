"""Fill-in-the-middle training texts: a document's middle is moved behind its end.

Whole batches go through Arrow's compute functions.  Texts are split into units (a word with
the white space before it), the units of all texts form one flat array beside the index of
their text, and their ordinals tell prefix, middle and suffix apart.  Each role is filtered,
made into lists again and joined with the marks of its place.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventfold.llm.textarrays import byte_slices
from eventfold.session import ship_package

#: White space and the word after it, or white space at the end of a text.
UNIT = r"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+"
#: A byte that no UTF-8 text holds marks the end of a unit.
END = b"\xff"
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"

_bytes = pa.large_binary()
_none = pa.scalar(b"", _bytes)
RESULT = "n long, form string, prefix_chars long, middle_chars long, output string"


def _modulo(a: pa.Array, b: pa.Array) -> pa.Array:
    return pc.subtract(a, pc.multiply(pc.divide(a, b), b))


def _cut(texts: pa.Array, borders: list[pa.Array]) -> list[pa.Array]:
    """The parts of each text between consecutive ``borders``, counted in units."""
    units = pc.split_pattern(pc.replace_substring_regex(texts, pattern=UNIT, replacement=rb"\0" + END), pattern=END)
    flat, parent = pc.list_flatten(units), pc.list_parent_indices(units)
    lengths = pc.list_value_length(units).cast(pa.int64())
    first = pc.subtract(pc.cumulative_sum(lengths), lengths)
    ordinal = pc.subtract(pa.array(np.arange(len(flat))), first.take(parent))
    parts = []
    for lower, upper in zip(borders[:-1], borders[1:], strict=True):
        role = pc.and_(pc.greater_equal(ordinal, lower.take(parent)), pc.less(ordinal, upper.take(parent)))
        offsets = np.r_[0, np.cumsum(pc.subtract(upper, lower).to_numpy())]
        parts.append(pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), flat.filter(role)), _none))
    return parts


def rearrange(texts: pa.Array, draws: pa.Array, percent: int, suffix_first: int) -> pa.StructArray:
    """Rearrange the texts by four random numbers each; the fields are those of ``RESULT``."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "").cast(_bytes)
    n = pc.count_substring_regex(texts, pattern=UNIT).cast(pa.int64())
    h = [pc.list_element(draws, k) for k in range(4)]
    hundred = pa.array(np.full(len(texts), 100))
    marked = pc.match_substring_regex(texts, pattern="<[PSM]>")
    moved = pc.and_(pc.and_not(pc.greater(n, 0), marked), pc.less(_modulo(h[2], hundred), percent))

    size = n.filter(moved)
    cuts = [_modulo(x.filter(moved), pc.add(size, 1)) for x in h[:2]]
    borders = [pc.multiply(size, 0), pc.min_element_wise(*cuts), pc.max_element_wise(*cuts), size]
    prefix, middle, suffix = _cut(texts.filter(moved), borders)
    spm = pc.less(_modulo(h[3].filter(moved), hundred.filter(moved)), suffix_first)
    mark = lambda m: pa.scalar(m, _bytes)
    join = lambda *parts: pc.binary_join_element_wise(*parts, _none)
    output = pc.if_else(
        spm,
        join(mark(SUFFIX), suffix, mark(PREFIX), prefix, mark(MIDDLE), middle),
        join(mark(PREFIX), prefix, mark(SUFFIX), suffix, mark(MIDDLE), middle),
    )

    def spread(values: pa.Array, rest: pa.Array) -> pa.Array:
        return pc.replace_with_mask(rest, moved, values)

    chars = lambda part: spread(pc.utf8_length(part.cast(pa.large_string())).cast(pa.int64()), pa.nulls(len(texts), pa.int64()))
    form = spread(pc.if_else(spm, "spm", "psm"), pa.array(["plain"] * len(texts), pa.string()))
    return pa.StructArray.from_arrays(
        [n, form, chars(prefix), chars(middle), spread(output, texts).cast(pa.large_string()).cast(pa.string())],
        ["n", "form", "prefix_chars", "middle_chars", "output"],
    )


def _rearranged(percent: int, suffix_first: int):
    @F.arrow_udf(RESULT)
    def rearranged(texts: pa.Array, draws: pa.Array) -> pa.Array:
        parts = [
            rearrange(texts.slice(row, len(offsets) - 1), draws.slice(row, len(offsets) - 1), percent, suffix_first)
            for row, _, offsets in byte_slices(texts)
        ]
        return pa.concat_arrays(parts) if parts else rearrange(texts, draws, percent, suffix_first)

    return rearranged


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 42, percent: int = 50, suffix_first: int = 80) -> DataFrame:
    """One row per input row: id, ``n`` units, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    Of all texts, ``percent`` hundredths are cut at two random places; ``suffix_first``
    hundredths of these become ``<S>suffix<P>prefix<M>middle`` (form spm), the others
    ``<P>prefix<S>suffix<M>middle`` (psm).  Other texts stay as they are (plain), as do empty
    ones and those that hold a mark themselves.  The draws depend on ``seed`` and the id
    alone, so a repeated row gives the same result; a missing id counts as empty and a null
    text as an empty one.  An empty table gives no rows, and other input columns play no part
    whatever their names.
    """
    ship_package(docs.sparkSession)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    draws = F.array(*(F.conv(F.substring(digest, 1 + 8 * k, 8), 16, 10).cast("long") for k in range(4)))
    found = docs.select(F.col(id_col).alias("id"), _rearranged(percent, suffix_first)(F.col(text_col), draws).alias("found"))
    return found.select(F.col("id").alias(id_col), "found.*")


def restored(output: Column | str, form: Column | str) -> Column:
    """The text that ``fill_in_middle`` made an output from."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    part = F.split(output, "<[PSM]>", -1)
    return (
        F.when(form == "plain", output)
        .when(form == "psm", F.concat(part[1], part[3], part[2]))
        .otherwise(F.concat(part[2], part[3], part[1]))
    )
