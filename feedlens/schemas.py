"""Positional layouts of the three feed tables and the typed columns kept from them.

Feed files have no header: a field's meaning is its position. The names below are the
feed's published column names, in file order. Only the "kept" columns are carried past
parsing; they are the ones every profile and report works from.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Events file (`<slot>.export.CSV`): the 61 published field names, in file order.
EVENT_FIELDS = [
    "GLOBALEVENTID", "Day", "MonthYear", "Year", "FractionDate",
    "Actor1Code", "Actor1Name", "Actor1CountryCode", "Actor1KnownGroupCode",
    "Actor1EthnicCode", "Actor1Religion1Code", "Actor1Religion2Code",
    "Actor1Type1Code", "Actor1Type2Code", "Actor1Type3Code",
    "Actor2Code", "Actor2Name", "Actor2CountryCode", "Actor2KnownGroupCode",
    "Actor2EthnicCode", "Actor2Religion1Code", "Actor2Religion2Code",
    "Actor2Type1Code", "Actor2Type2Code", "Actor2Type3Code",
    "IsRootEvent", "EventCode", "EventBaseCode", "EventRootCode", "QuadClass",
    "GoldsteinScale", "NumMentions", "NumSources", "NumArticles", "AvgTone",
    "Actor1Geo_Type", "Actor1Geo_FullName", "Actor1Geo_CountryCode",
    "Actor1Geo_ADM1Code", "Actor1Geo_ADM2Code", "Actor1Geo_Lat", "Actor1Geo_Long",
    "Actor1Geo_FeatureID",
    "Actor2Geo_Type", "Actor2Geo_FullName", "Actor2Geo_CountryCode",
    "Actor2Geo_ADM1Code", "Actor2Geo_ADM2Code", "Actor2Geo_Lat", "Actor2Geo_Long",
    "Actor2Geo_FeatureID",
    "ActionGeo_Type", "ActionGeo_FullName", "ActionGeo_CountryCode",
    "ActionGeo_ADM1Code", "ActionGeo_ADM2Code", "ActionGeo_Lat", "ActionGeo_Long",
    "ActionGeo_FeatureID",
    "DATEADDED", "SOURCEURL",
]

# Mentions file (`<slot>.mentions.CSV`): the 16 published field names, in file order.
MENTION_FIELDS = [
    "GLOBALEVENTID", "EventTimeDate", "MentionTimeDate", "MentionType",
    "MentionSourceName", "MentionIdentifier", "SentenceID", "Actor1CharOffset",
    "Actor2CharOffset", "ActionCharOffset", "InRawText", "Confidence",
    "MentionDocLen", "MentionDocTone", "MentionDocTranslationInfo", "Extras",
]

# Annotation file (`<slot>.gkg.csv`): the 27 published field names, in file order.
GKG_FIELDS = [
    "GKGRECORDID", "V21DATE", "V2SourceCollectionIdentifier", "V2SourceCommonName",
    "V2DocumentIdentifier", "V1Counts", "V21Counts", "V1Themes", "V2EnhancedThemes",
    "V1Locations", "V2EnhancedLocations", "V1Persons", "V2EnhancedPersons",
    "V1Organizations", "V2EnhancedOrganizations", "V15Tone", "V21EnhancedDates",
    "V2GCAM", "V21SharingImage", "V21RelatedImages", "V21SocialImageEmbeds",
    "V21SocialVideoEmbeds", "V21Quotations", "V21AllNames", "V21Amounts",
    "V21TranslationInfo", "V2ExtrasXML",
]

# Kind of value a kept field holds; decides its parser (see feedlens.functions.parse).
TEXT, BIGINT, INT, DOUBLE, COORD, FLAG, TIME = (
    "text", "bigint", "int", "double", "coord", "flag", "time")

# Kept event columns, in published order, with how each is parsed.
EVENT_KEPT = [
    ("GLOBALEVENTID", BIGINT),
    ("Actor1Code", TEXT), ("Actor1Name", TEXT), ("Actor1CountryCode", TEXT),
    ("Actor1Type1Code", TEXT), ("Actor1Type2Code", TEXT), ("Actor1Type3Code", TEXT),
    ("Actor2Code", TEXT), ("Actor2Name", TEXT), ("Actor2CountryCode", TEXT),
    ("Actor2Type1Code", TEXT), ("Actor2Type2Code", TEXT), ("Actor2Type3Code", TEXT),
    ("IsRootEvent", FLAG), ("EventCode", TEXT), ("EventBaseCode", TEXT),
    ("EventRootCode", TEXT), ("QuadClass", INT), ("AvgTone", DOUBLE),
    ("Actor1Geo_Type", INT), ("Actor1Geo_FullName", TEXT),
    ("Actor1Geo_Lat", COORD), ("Actor1Geo_Long", COORD),
    ("Actor2Geo_Type", INT), ("Actor2Geo_FullName", TEXT),
    ("Actor2Geo_Lat", COORD), ("Actor2Geo_Long", COORD),
    ("ActionGeo_Type", INT), ("ActionGeo_FullName", TEXT),
    ("ActionGeo_Lat", COORD), ("ActionGeo_Long", COORD),
    ("DATEADDED", TIME), ("SOURCEURL", TEXT),
]

# Kept mention columns, in published order.
MENTION_KEPT = [
    ("GLOBALEVENTID", BIGINT), ("EventTimeDate", TIME), ("MentionTimeDate", TIME),
    ("MentionType", TEXT), ("MentionSourceName", TEXT), ("MentionIdentifier", TEXT),
    ("InRawText", FLAG), ("Confidence", INT), ("MentionDocTone", DOUBLE),
]

# Kept annotation columns. Packed lists and the tone are parsed into nested values.
GKG_KEPT = [
    "GKGRECORDID", "V21DATE", "V2SourceCommonName", "V2DocumentIdentifier",
    "V1Counts", "V1Themes", "V1Locations", "V1Persons", "V1Organizations", "V15Tone",
]

LINEAGE = ["source_file", "line_no", "slot_ts"]

SPARK_TYPES = {
    TEXT: T.StringType(), BIGINT: T.LongType(), INT: T.IntegerType(),
    DOUBLE: T.DoubleType(), COORD: T.DoubleType(), FLAG: T.BooleanType(),
    TIME: T.TimestampType(),
}

# Fields of one packed location tuple (`#`-separated), with their types.
LOCATION_FIELDS = [
    ("Type", INT), ("FullName", TEXT), ("CountryCode", TEXT), ("ADM1Code", TEXT),
    ("Latitude", DOUBLE), ("Longitude", DOUBLE), ("FeatureID", TEXT),
]

# Fields of one packed count tuple: the count itself, then a location prefixed `Location`.
COUNT_FIELDS = [("CountType", TEXT), ("Count", BIGINT), ("ObjectType", TEXT)] + [
    ("Location" + name, kind) for name, kind in LOCATION_FIELDS
]

# Fields of the comma-separated tone value.
TONE_FIELDS = [
    ("Tone", DOUBLE), ("Positive", DOUBLE), ("Negative", DOUBLE), ("Polarity", DOUBLE),
    ("ARD", DOUBLE), ("SGRD", DOUBLE), ("WordCount", BIGINT),
]

# Feed file suffix of each table, and the stem used for staged (cleaned) files.
TABLE_SUFFIX = {"events": "export.CSV", "mentions": "mentions.CSV", "gkg": "gkg.csv"}
TABLE_STEM = {"events": "export", "mentions": "mentions", "gkg": "gkg"}
TABLES = ["events", "mentions", "gkg"]

# Raw line tables, one per feed table.
LINE_TABLE = {"events": "event_lines", "mentions": "mention_lines", "gkg": "gkg_lines"}

# Lines of a feed file: what a line reader returns for each physical line.
LINES_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])


def kept_names(kept: list[tuple[str, str]]) -> list[str]:
    return [name for name, _ in kept]


EVENT_VIEW_COLUMNS = kept_names(EVENT_KEPT)
MENTION_VIEW_COLUMNS = kept_names(MENTION_KEPT)
GKG_MAIN_COLUMNS = [
    "GKGRECORDID", "V21DATE", "V2SourceCommonName", "V2DocumentIdentifier",
] + ["V15Tone_" + name for name, _ in TONE_FIELDS]
