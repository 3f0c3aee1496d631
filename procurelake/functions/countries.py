"""ISO 3166-1 country resolution through a small broadcast alias table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelake.functions.text import normalize_text

# ISO 3166-1 short names that the JDK writes differently, and a few names in common
# use, with their alpha-2 code. Articles, "and" and "of" don't matter (see country_key).
EXTRA_ALIASES = {
    "Bolivia (Plurinational State of)": "BO",
    "Brunei Darussalam": "BN",
    "Bonaire, Sint Eustatius and Saba": "BQ",
    "Cabo Verde": "CV",
    "Cape Verde": "CV",
    "Congo": "CG",
    "Congo (the Democratic Republic of the)": "CD",
    "Democratic Republic of the Congo": "CD",
    "Côte d'Ivoire": "CI",
    "Ivory Coast": "CI",
    "Czechia": "CZ",
    "Czech Republic": "CZ",
    "Falkland Islands (the) [Malvinas]": "FK",
    "Great Britain": "GB",
    "Heard Island and McDonald Islands": "HM",
    "Holy See": "VA",
    "Hong Kong": "HK",
    "Iran (Islamic Republic of)": "IR",
    "Korea (the Democratic People's Republic of)": "KP",
    "Korea (the Republic of)": "KR",
    "Republic of Korea": "KR",
    "Lao People's Democratic Republic": "LA",
    "Macao": "MO",
    "Macedonia": "MK",
    "Micronesia (Federated States of)": "FM",
    "Moldova (the Republic of)": "MD",
    "Myanmar": "MM",
    "Burma": "MM",
    "Netherlands (Kingdom of the)": "NL",
    "Palestine, State of": "PS",
    "Pitcairn": "PN",
    "Russian Federation": "RU",
    "Saint Helena, Ascension and Tristan da Cunha": "SH",
    "Saint Martin (French part)": "MF",
    "Sint Maarten (Dutch part)": "SX",
    "South Georgia and the South Sandwich Islands": "GS",
    "Swaziland": "SZ",
    "Syrian Arab Republic": "SY",
    "Taiwan (Province of China)": "TW",
    "Tanzania, the United Republic of": "TZ",
    "Turkey": "TR",
    "Türkiye": "TR",
    "United Kingdom of Great Britain and Northern Ireland": "GB",
    "United States Minor Outlying Islands": "UM",
    "United States of America": "US",
    "Venezuela (Bolivarian Republic of)": "VE",
    "Viet Nam": "VN",
    "Virgin Islands (British)": "VG",
    "Virgin Islands (U.S.)": "VI",
}


_ISO_CACHE: list[tuple[str, str, str]] = []


def _iso_countries(spark: SparkSession) -> list[tuple[str, str, str]]:
    """(alpha-2, alpha-3, English name) for every ISO 3166-1 code the JDK knows.

    Read once per process: the list is fixed by the JDK, and reading it costs
    several hundred calls into the JVM.
    """
    if not _ISO_CACHE:
        _ISO_CACHE.extend(_read_iso_countries(spark))
    return list(_ISO_CACHE)


def _read_iso_countries(spark: SparkSession) -> list[tuple[str, str, str]]:
    jvm = spark.sparkContext._jvm
    locale = jvm.java.util.Locale
    english = locale.ENGLISH
    rows = []
    for code in locale.getISOCountries():
        loc = locale("", code)
        rows.append((str(code), str(loc.getISO3Country()), str(loc.getDisplayCountry(english))))
    return rows


def country_aliases(spark: SparkSession) -> DataFrame:
    """One row per alias key (alpha-2, alpha-3 or English name) -> alpha-2 code.

    Keys follow :func:`country_key`, so matching ignores case, padding and accents.
    About 800 rows: a fixed, bounded lookup table.
    """
    rows = []
    for alpha2, alpha3, name in _iso_countries(spark):
        rows += [(alpha2, alpha2), (alpha3, alpha2), (name, alpha2)]
    rows += [(name, code) for name, code in EXTRA_ALIASES.items()]
    aliases = spark.createDataFrame(rows, "alias string, alpha2 string")
    return (
        aliases.select(country_key("alias").alias("_country_key"), "alpha2")
        .where(F.col("_country_key").isNotNull())
        .groupBy("_country_key")
        .agg(F.min("alpha2").alias("_resolved_code"))
    )


def country_key(col: Column | str) -> Column:
    """The lookup key of a country value: normalised text in upper case.

    Apostrophes, articles, "and" and "of" are left out and "St" is spelled out, so
    "St. Kitts & Nevis" equals "Saint Kitts and Nevis" and "Bahamas (the)" "Bahamas".
    """
    words = F.regexp_replace(F.upper(normalize_text(col)), "'", "")
    return F.regexp_replace(F.regexp_replace(words, r"^THE | (AND|THE|OF)(?= |$)", ""), r"(^| )ST (?=.)", "$1SAINT ")


def resolve_country_code(df: DataFrame, country_col: str, out_col: str = "resolved_code") -> DataFrame:
    """Add ``out_col``: the alpha-2 code of ``country_col`` (NULL when unknown or blank).

    A left join to the alias table, which is broadcast: its size is fixed by the
    ISO list, not by the data.
    """
    spark = df.sparkSession
    aliases = F.broadcast(country_aliases(spark))
    keyed = df.withColumn("_country_key", country_key(country_col))
    return (
        keyed.join(aliases, on="_country_key", how="left")
        .withColumnRenamed("_resolved_code", out_col)
        .drop("_country_key")
    )
