"""Fill-in-the-middle training texts: documents cut in three and put together in another order.

Cuts fall between units, a unit being a word with the white space before it.
A text's units form an indexable skip list. Each of its lanes says how many
units and how many code points a step covers, and a lane above takes eight
steps of the one below at once. Walking down the lanes finds where the unit of
any rank starts, without counting the units before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SEED = 42
#: Percent of the texts that are transformed, and percent of those that start with the suffix.
TRANSFORMED, SUFFIX_FIRST = 50, 80
#: Steps of a lane that one step of the lane above covers.
FANOUT = 8
#: Code points looked at at once.
_SLICE = 1 << 20


def unit_ends(text: str) -> np.ndarray:
    """Where the units of a text end, in code points; white space after the last word is a unit."""
    found = [np.zeros(0, np.int64)]
    for at in range(0, len(text), _SLICE):
        # One code point more, to see whether a word ends with the slice; the text's end counts as white space.
        points = np.frombuffer((text[at : at + _SLICE + 1] + " ").encode("utf-32-le"), np.uint32)
        space = (points == 0x20) | ((points >= 0x09) & (points <= 0x0D))
        ends = np.flatnonzero(~space[:-1] & space[1:]) + at + 1
        found.append(ends[ends <= at + _SLICE])
    ends = np.concatenate(found)
    return np.append(ends, len(text)) if text and (not len(ends) or ends[-1] < len(text)) else ends


class SkipList:
    """The units of a text with express lanes; every step has a width in units and one in code points."""

    def __init__(self, widths: np.ndarray):
        self.lanes = [(np.ones(len(widths), np.int64), widths)]
        while len(self.lanes[-1][0]) > FANOUT:
            starts = np.arange(0, len(self.lanes[-1][0]), FANOUT)
            self.lanes.append(tuple(np.add.reduceat(lane, starts) for lane in self.lanes[-1]))

    def __len__(self) -> int:
        return int(self.lanes[-1][0].sum())

    def code_points_before(self, rank: int) -> int:
        """How many code points the first ``rank`` units have."""
        step = passed = points = 0
        for units, widths in reversed(self.lanes):
            step *= FANOUT
            while passed < rank and passed + units[step] <= rank:
                passed += int(units[step])
                points += int(widths[step])
                step += 1
        return points


def cut_points(text: Column, first: Column, second: Column) -> Column:
    """``(units, prefix, middle)``: how many units a text has, and the lengths of the first two parts in code points.

    The text is cut after as many units as ``first`` and ``second`` say, modulo
    the number of possible cuts; the smaller one ends the prefix.
    """

    @F.pandas_udf("units long, prefix long, middle long")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, *numbers in zip(*batch):
                units = SkipList(np.diff(unit_ends(text), prepend=0))
                start, end = (units.code_points_before(r) for r in sorted(n % (len(units) + 1) for n in numbers))
                rows.append((len(units), start, end - start))
            yield pd.DataFrame(rows, columns=["units", "prefix", "middle"])

    return cut(text, first, second)


def fill_in_middle(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """Add ``units, form, prefix_chars, middle_chars, output`` to documents, replacing columns of these names.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix,
    middle) or ``plain``, for texts left as they are: empty and null ones (whose
    output is empty), texts that hold a marker, and the share that is not to be
    transformed. All choices follow from the seed and the document's id alone;
    rows that share an id, or have none, are treated alike.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    number = lambda i: F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")
    text = F.coalesce("text", F.lit(""))
    plain = (text == "") | (number(2) % 100 >= TRANSFORMED)
    for marker in (PREFIX, SUFFIX, MIDDLE):
        plain |= F.contains(text, F.lit(marker))
    cut = docs.withColumns({
        "__cut": cut_points(text, number(0), number(1)),
        "form": F.when(plain, "plain").when(number(3) % 100 < SUFFIX_FIRST, "spm").otherwise("psm"),
    })
    start, length = F.col("__cut.prefix"), F.col("__cut.middle")
    after = start + length + 1
    prefix = F.concat(F.lit(PREFIX), F.substr(text, F.lit(1), start))
    suffix = F.concat(F.lit(SUFFIX), F.substr(text, after))
    middle = F.concat(F.lit(MIDDLE), F.substr(text, start + 1, length))
    return cut.withColumns({
        "units": F.col("__cut.units"),
        "prefix_chars": F.when(F.col("form") != "plain", start),
        "middle_chars": F.when(F.col("form") != "plain", length),
        "output": F.when(F.col("form") == "plain", text)
        .when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
        .otherwise(F.concat(suffix, prefix, middle)),
    }).drop("__cut")


def restored(output: Column, form: Column) -> Column:
    """The text from which an output of the given form was made."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (
        F.when(form == "plain", output)
        .when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .otherwise(F.concat(parts[2], parts[3], parts[1]))
    )


def document_fill_in_middle(spark: SparkSession, folder: str) -> DataFrame:
    """The fill-in-the-middle form of every document, with digests of its output and of the text read back from it."""
    made = fill_in_middle(read_table(spark, folder, "documents").select("doc_id", "text"))
    return made.select(
        "doc_id",
        F.col("units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
