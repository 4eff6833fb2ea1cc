"""Documents rearranged so that a model learns to fill in a missing middle.

A text is cut between lines at two random but repeatable places. The three
parts are then written in another order behind markers, so that the middle
comes last. The cuts are found in an indexable skip list over the lines: every
link of a lane knows how many lines and how many code points it passes, and
the way down from the sparsest lane adds both up until the wanted line is
reached.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: A lane of the skip list has a node for every so many nodes of the lane below.
SPACING = 16
#: Texts are rearranged in groups of about so many code points.
GROUP_CHARS = 1 << 21

_RESULT = "doc_id {}, n long, form string, prefix_chars long, middle_chars long, output string"


class LineIndex:
    """Skip list over the lines of a text, from which the start of any line follows in a few steps.

    A line ends with its line feed; what follows the last one is a line too,
    unless it is empty.
    """

    def __init__(self, text: str) -> None:
        chars = [len(line) + 1 for line in text.split("\n")]
        chars[-1] -= 1
        if not chars[-1]:
            chars.pop()
        self.n = len(chars)
        self._lanes = [([1] * self.n, chars)]
        while len(chars) > SPACING:
            lines, chars = self._lanes[-1]
            firsts = range(0, len(chars), SPACING)
            lines, chars = ([sum(widths[i : i + SPACING]) for i in firsts] for widths in (lines, chars))
            self._lanes.append((lines, chars))

    def start_of(self, line: int) -> int:
        """Code points before ``line``, counted from 0; all of them for the number of lines."""
        node = passed = at = 0
        for lines, chars in reversed(self._lanes):
            node *= SPACING
            while node < len(lines) and passed + lines[node] <= line:
                passed += lines[node]
                at += chars[node]
                node += 1
        return at


def _parts(text: str, first: int, second: int) -> tuple[int, int, int]:
    """Number of lines, and the code points at which the middle begins and ends."""
    index = LineIndex(text)
    low, high = sorted((first % (index.n + 1), second % (index.n + 1)))
    return index.n, index.start_of(low), index.start_of(high)


def _rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]
    for batch in batches:
        ids, texts, first, second, forms = batch.columns
        begin, size, rows = 0, 0, []
        for i, (text, a, b, form) in enumerate(zip(texts, first.to_pylist(), second.to_pylist(), forms.to_pylist(), strict=True)):
            text = text.as_py()
            n, start, end = _parts(text, a, b)
            if form == "plain":
                rows.append((n, form, None, None, text))
            else:
                prefix, middle, suffix = text[:start], text[start:end], text[end:]
                order = (PREFIX, prefix, SUFFIX, suffix) if form == "psm" else (SUFFIX, suffix, PREFIX, prefix)
                rows.append((n, form, len(prefix), len(middle), "".join((*order, MIDDLE, middle))))
            size += len(text)
            if size >= GROUP_CHARS or i == len(texts) - 1:
                types = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string())
                columns = [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays([ids.slice(begin, i + 1 - begin), *columns], names=names)
                begin, size, rows = i + 1, 0, []


def fill_in_middle(docs: DataFrame, rate: int = 100, suffix_first: int = 50, seed: int = 7) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output) for every document.

    ``n`` is the number of lines. ``rate`` percent of the documents are
    rearranged; of these, ``suffix_first`` percent have form ``spm`` (suffix,
    prefix, middle) and the others ``psm``. The rest, empty texts and texts that
    hold a marker already are ``plain``: their output is the text, and they have
    no lengths. Null texts count as empty. All choices follow from ``seed`` and
    doc_id alone, so repeated rows agree; rows without a doc_id share one choice.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    text = F.coalesce("text", F.lit(""))
    marked = F.lit(False)
    for marker in (PREFIX, SUFFIX, MIDDLE):
        marked |= F.contains(text, F.lit(marker))
    form = F.when((text == "") | marked | (draws[2] % 100 >= rate), "plain").when(draws[3] % 100 < suffix_first, "spm").otherwise("psm")
    rows = docs.select("doc_id", text.alias("text"), draws[0].alias("first"), draws[1].alias("second"), form.alias("form"))
    return rows.mapInArrow(_rearrange, _RESULT.format(rows.dtypes[0][1]))


def restored(output: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` made ``output`` of."""
    parts = F.split(output, "<[PSM]>", -1)
    part = [F.get(parts, F.lit(i)) for i in range(4)]
    return F.when(form == "psm", F.concat(part[1], part[3], part[2])).when(form == "spm", F.concat(part[2], part[3], part[1])).otherwise(output)
