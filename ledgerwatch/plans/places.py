"""One name for each merchant city, however the networks and acquirers spell it."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwatch.sources.tables import RawTables

_ACCENTS = re.compile("[̀-ͯ]")


def place_key(city: str) -> str:
    """What all spellings of one city share: no case, accents, white space or punctuation."""
    plain = _ACCENTS.sub("", unicodedata.normalize("NFKD", city))
    return "".join(c for c in plain if not c.isspace() and unicodedata.category(c)[0] != "P").upper()


def tidy(city: str) -> str:
    """The spelling itself, composed and with single spaces."""
    return " ".join(unicodedata.normalize("NFC", city).split())


@F.pandas_udf(T.StructType([T.StructField("key", T.StringType()), T.StructField("tidy", T.StringType())]))
def _spelling(cities: pd.Series) -> pd.DataFrame:
    return pd.DataFrame({"key": cities.map(place_key), "tidy": cities.map(tidy)})


def merchant_city_normalisation(merchants: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Every distinct (merchant_country, merchant_city) with its country code and canonical city.

    The canonical name is the spelling most rows use. Python sees each distinct spelling once.
    """
    written = F.upper(F.trim("merchant_country"))
    codes = (
        country_codes.select("alpha2", F.explode(F.array("alpha2", "alpha3")).alias("_code"))
        .groupBy("_code")
        .agg(F.min("alpha2").alias("_alpha2"))
    )
    spellings = merchants.filter("merchant_city is not null").groupBy("merchant_country", "merchant_city").agg(F.count("*").alias("n"))
    known = (
        spellings.withColumns({"_code": written, "s": _spelling("merchant_city")})
        .join(codes, "_code", "left")
        .select("merchant_country", "merchant_city", "n", "s.key", "s.tidy", F.coalesce("_alpha2", "_code").alias("country"))
    )
    chosen = (
        known.filter("key <> ''")
        .groupBy("country", "key", "tidy")
        .agg(F.sum("n").alias("n"))
        .groupBy(F.col("country").alias("_country"), F.col("key").alias("_key"))
        .agg(F.min(F.struct(-F.col("n"), "tidy"))["tidy"].alias("canonical_city"))
    )
    same = F.col("country").eqNullSafe(F.col("_country")) & (F.col("key") == F.col("_key"))
    return known.join(chosen, same, "left").select("merchant_country", "merchant_city", "country", "canonical_city")


def merchant_city_normalisation_job(spark: SparkSession, folder: str) -> DataFrame:
    raw = RawTables(spark, folder)
    paid = raw.transactions().select(F.col("ea_merchant_country").alias("merchant_country"), F.col("ea_merchant_city").alias("merchant_city"))
    return merchant_city_normalisation(paid.unionByName(raw.card_terminals().select("merchant_country", "merchant_city")), raw.country_codes())
