"""Near-duplicate documents by SimHash fingerprints, found with multi-index hashing.

Fingerprints of at most two differing bits are linked. A fingerprint is cut in
two 32-bit segments: two close fingerprints differ by at most one bit in the
high segment, or not at all in the low one. So each looks up the small Hamming
ball around its high segment and its own low segment in tables of all
fingerprints, and the complete distance is verified on what the tables return.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.components import connected_components
from cinelake.llm.tables import checkpointed, read_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
#: Fingerprints that one table key may hold before they are matched by whole neighbouring codes instead.
CROWDED_KEY = 64
SHINGLES_AT_ONCE = 1 << 16


def simhash(text: str | None, size: int = SHINGLE_WORDS) -> int:
    """The majority bits of the XXH64 hashes of a text's word shingles, repeats included.

    Words are separated by ASCII white space, with A-Z lower-cased. A text of
    fewer words is one shingle; one without words has fingerprint zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    count = max(1, len(words) - size + 1)
    ends = ends[min(size, len(words)) - 1 :]
    ones = np.zeros(64, np.int64)
    for at in range(0, count, SHINGLES_AT_ONCE):
        spans = zip(starts[at : min(count, at + SHINGLES_AT_ONCE)].tolist(), ends[at : at + SHINGLES_AT_ONCE].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in spans], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big", signed=True)


def fingerprint(text: Column, size: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column as a long; null texts count as empty."""

    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([simhash(t, size) for t in texts], dtype="int64")

    return of(text)


def _one_bit_away(value: Column, bits: int) -> Column:
    """The value and every value that differs from it in one of its lowest ``bits`` bits."""
    masks = F.array(F.lit(0).cast("long"), *[F.lit(1 << i if i < 63 else -(1 << 63)).cast("long") for i in range(bits)])
    return F.transform(masks, lambda mask: value.bitwiseXOR(mask))


def close_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints of at most two differing bits.

    ``fingerprints`` has one distinct long column ``code``. Pairs from table
    keys with many fingerprints are not listed one by one: two codes are that
    close exactly when some 64-bit value is at most one bit away from both, so
    those codes meet at such values, each of which has at most 65 codes around it.
    """
    code = F.col("code")
    high, low = F.shiftrightunsigned(code, 32), code.bitwiseAND(F.lit(0xFFFFFFFF))
    probes = fingerprints.select("code", F.lit(0).alias("segment"), F.explode(_one_bit_away(high, 32)).alias("key")).union(
        fingerprints.select("code", F.lit(1), low)
    )
    table = fingerprints.select(
        "code", F.posexplode(F.array(high, low)).alias("segment", "key")
    )
    crowded_keys = table.groupBy("segment", "key").count().where(F.col("count") > CROWDED_KEY).drop("count")
    matches = (
        table.join(crowded_keys, ["segment", "key"], "left_anti")
        .withColumnRenamed("code", "match")
        .join(probes, ["segment", "key"])
        .where((F.col("match") != code) & (F.bit_count(code.bitwiseXOR(F.col("match"))) <= MAX_DISTANCE))
        .select(code.alias("a"), F.col("match").alias("b"))
    )
    around = (
        probes.join(crowded_keys, ["segment", "key"], "left_semi")
        .select("code")
        .distinct()
        .select("code", F.explode(_one_bit_away(code, 64)).alias("value"))
        .groupBy("value")
        .agg(F.sort_array(F.collect_list("code")).alias("codes"))
        .where(F.size("codes") > 1)
    )
    meetings = around.select(F.col("codes")[0].alias("a"), F.explode(F.slice("codes", 2, 65)).alias("b"))
    return matches.union(meetings)


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    The component is the smallest id that can be reached over links between
    close fingerprints, the document itself included; equal fingerprints are
    linked, also those of empty and null texts (zero). Repeated rows are
    returned as often as they occur. A row with a null id keeps it, and belongs
    to the component of its fingerprint without naming it.
    """
    coded = checkpointed(docs.select(F.col(doc_id).alias("doc_id"), fingerprint(F.col(text), size).alias("code")))
    classes = checkpointed(coded.groupBy("code").agg(F.min("doc_id").alias("first_id")))
    components = connected_components(close_fingerprints(classes.select("code")))
    linked = classes.join(components, F.col("code") == F.col("node"), "left").select(
        "code", "first_id", F.coalesce("component", "code").alias("component")
    )
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = linked.join(smallest, "component").select("code", "component_id")
    return coded.join(named, "code").select("doc_id", F.col("code").alias("fingerprint"), "component_id")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, with its fingerprint in hexadecimal."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
