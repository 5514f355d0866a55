"""Fixed schemas of the catalogue inputs, the joined catalogue and the vote stream."""

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Column order of the alternative-titles table, as in its dump header.
AKAS_COLUMNS = [
    "titleId",
    "ordering",
    "title",
    "region",
    "language",
    "types",
    "attributes",
    "isOriginalTitle",
]

# Column order of the title-facts table, as in its dump header.
BASICS_COLUMNS = [
    "tconst",
    "titleType",
    "primaryTitle",
    "originalTitle",
    "isAdult",
    "startYear",
    "endYear",
    "runtimeMinutes",
    "genres",
]

AKAS_INT_COLUMNS = ["ordering", "isOriginalTitle"]
BASICS_INT_COLUMNS = ["isAdult", "startYear", "endYear", "runtimeMinutes"]

# The joined catalogue: the akas columns, then the basics columns without the key.
CATALOGUE_COLUMNS = AKAS_COLUMNS + BASICS_COLUMNS[1:]


def _struct(columns, int_columns):
    return StructType(
        [
            StructField(c, IntegerType() if c in int_columns else StringType(), True)
            for c in columns
        ]
    )


AKAS = _struct(AKAS_COLUMNS, AKAS_INT_COLUMNS)
BASICS = _struct(BASICS_COLUMNS, BASICS_INT_COLUMNS)
CATALOGUE = _struct(CATALOGUE_COLUMNS, AKAS_INT_COLUMNS + BASICS_INT_COLUMNS)

# One vote per event: a producer-assigned id, the UTC vote time, the title key, the vote.
RATINGS = StructType(
    [
        StructField("eventId", LongType(), True),
        StructField("ts", TimestampType(), True),
        StructField("tconst", StringType(), True),
        StructField("rating", IntegerType(), True),
    ]
)

# Catalogue columns that a vote carries after enrichment.
ENRICHED_TITLE_COLUMNS = ["titleType", "primaryTitle", "startYear", "runtimeMinutes"]
