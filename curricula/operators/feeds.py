"""Conforming the two raw course feeds onto the catalog schema.

The headered feed (``udemy_rows``) addresses fields by name; the positional
feed (``coursera_lines``) is split into ragged field lists first.  Every
operator keeps ``line_no`` so the import can apply the last line per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curricula.functions.csvsplit import split_fields
from curricula.functions.dates import coursera_last_updated, udemy_last_updated
from curricula.functions.keywords import coursera_keywords, udemy_keywords
from curricula.functions.levels import (COURSERA_LANGUAGES, COURSERA_LEVELS,
                                        classify_udemy_level, whitelist_value)
from curricula.functions.text import clean_feed, clean_field, or_fallback, utrim
from curricula.functions.urls import normalize_udemy_url

UDEMY_SOURCE = ("Udemy CSV", "https://www.udemy.com")
COURSERA_SOURCE = ("Coursera CSV", "https://www.coursera.org")
MIN_COURSERA_FIELDS = 12

CONFORMED_COLUMNS = ["line_no", "run_id", "title", "shortDescription", "keywords", "language",
                     "level", "source_name", "source_url", "accessLink", "externalId",
                     "lastUpdated"]


# Headered feed ---------------------------------------------------------------

def udemy_title():
    return utrim(or_fallback(clean_feed("title"), "Untitled course"))


def udemy_description():
    desc, head = clean_feed("desc"), clean_feed("headline")
    return utrim(F.when(desc != "", desc).when(head != "", head).otherwise(F.lit("No description")))


def udemy_language():
    return utrim(or_fallback(clean_feed("language"), "unknown"))


def clean_udemy_text(rows: DataFrame) -> DataFrame:
    """Title, description, language and feed id after cleaning and fallbacks."""
    return rows.select("line_no", udemy_title().alias("title"),
                       udemy_description().alias("shortDescription"),
                       udemy_language().alias("language"),
                       clean_feed("id").alias("externalId"))


def udemy_links(rows: DataFrame) -> DataFrame:
    return rows.select("line_no", normalize_udemy_url("course_url").alias("accessLink"))


def udemy_levels(rows: DataFrame) -> DataFrame:
    return rows.select("line_no", classify_udemy_level("level").alias("level"))


def conform_udemy(rows: DataFrame) -> DataFrame:
    """Every headered-feed line with a usable link, in catalog shape."""
    out = rows.select(
        "line_no", "run_id",
        udemy_title().alias("title"),
        udemy_description().alias("shortDescription"),
        udemy_keywords("category", "subcategory", "topic").alias("keywords"),
        udemy_language().alias("language"),
        classify_udemy_level("level").alias("level"),
        F.lit(UDEMY_SOURCE[0]).alias("source_name"),
        F.lit(UDEMY_SOURCE[1]).alias("source_url"),
        normalize_udemy_url("course_url").alias("accessLink"),
        clean_feed("id").alias("externalId"),
        udemy_last_updated("last_update_date", "published_time").alias("lastUpdated"))
    return out.filter(F.col("accessLink") != "")


# Positional feed -------------------------------------------------------------

def split_coursera(lines: DataFrame) -> DataFrame:
    """Ragged field list of every processed (non-blank) positional-feed line."""
    return (lines.select("line_no", "run_id", split_fields("line").alias("fields"))
            .filter(F.col("fields").isNotNull())
            .withColumn("n_fields", F.size("fields")))


def _field(i: int):
    return F.get(F.col("fields"), i)


def coursera_language():
    return whitelist_value(F.col("fields"), 9, 8, 12, COURSERA_LANGUAGES)


def coursera_level():
    return whitelist_value(F.col("fields"), 10, 8, 14, COURSERA_LEVELS)


def coursera_link():
    return clean_field(_field(0), "")


def whitelist_coursera(fields: DataFrame) -> DataFrame:
    return (fields.filter(F.col("n_fields") >= MIN_COURSERA_FIELDS)
            .select("line_no", coursera_language().alias("language"),
                    coursera_level().alias("level")))


def conform_coursera(fields: DataFrame) -> DataFrame:
    """Every positional-feed line with enough fields and a link, in catalog shape."""
    usable = fields.filter(F.col("n_fields") >= MIN_COURSERA_FIELDS)
    out = usable.select(
        "line_no", "run_id",
        clean_field(_field(1), "Untitled course").alias("title"),
        clean_field(_field(7), "No description").alias("shortDescription"),
        coursera_keywords(clean_field(_field(2), ""), clean_field(_field(5), "")).alias("keywords"),
        coursera_language().alias("language"),
        coursera_level().alias("level"),
        F.lit(COURSERA_SOURCE[0]).alias("source_name"),
        F.lit(COURSERA_SOURCE[1]).alias("source_url"),
        coursera_link().alias("accessLink"),
        coursera_link().alias("externalId"),
        coursera_last_updated(F.element_at("fields", -1)).alias("lastUpdated"))
    return out.filter(F.col("accessLink") != "")


# Both feeds --------------------------------------------------------------------

def feed_keywords(rows: DataFrame, fields: DataFrame) -> DataFrame:
    u = rows.select(F.lit("udemy").alias("feed"), "line_no",
                    udemy_keywords("category", "subcategory", "topic").alias("keywords"))
    c = (fields.filter(F.col("n_fields") >= MIN_COURSERA_FIELDS)
         .select(F.lit("coursera").alias("feed"), "line_no",
                 coursera_keywords(clean_field(_field(2), ""), clean_field(_field(5), ""))
                 .alias("keywords")))
    return u.unionByName(c)


def feed_dates(rows: DataFrame, fields: DataFrame) -> DataFrame:
    u = rows.select(F.lit("udemy").alias("feed"), "line_no",
                    udemy_last_updated("last_update_date", "published_time").alias("lastUpdated"))
    c = (fields.filter(F.col("n_fields") >= MIN_COURSERA_FIELDS)
         .select(F.lit("coursera").alias("feed"), "line_no",
                 coursera_last_updated(F.element_at("fields", -1)).alias("lastUpdated")))
    return u.unionByName(c)


def feed_rejects(rows: DataFrame, fields: DataFrame) -> DataFrame:
    """Processed lines the import skips, with the reason."""
    u = (rows.filter(normalize_udemy_url("course_url") == "")
         .select(F.lit("udemy").alias("feed"), "line_no", "run_id", F.lit("no_link").alias("reason")))
    reason = (F.when(F.col("n_fields") < MIN_COURSERA_FIELDS, F.lit("too_few_fields"))
              .when(coursera_link() == "", F.lit("no_link")))
    c = (fields.select(F.lit("coursera").alias("feed"), "line_no", "run_id", reason.alias("reason"))
         .filter(F.col("reason").isNotNull()))
    return u.unionByName(c)


def conform_feeds(rows: DataFrame, lines: DataFrame) -> DataFrame:
    """Conformed lines of both feeds, rejects removed."""
    return conform_udemy(rows).unionByName(conform_coursera(split_coursera(lines)))


def processed_counts(rows: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines processed per run: all headered lines, non-blank positional lines."""
    u = rows.groupBy("run_id").agg(F.count(F.lit(1)).alias("processed"))
    c = (lines.filter(utrim(F.col("line")) != "")
         .groupBy("run_id").agg(F.count(F.lit(1)).alias("processed")))
    return u.withColumn("feed", F.lit("udemy")).unionByName(c.withColumn("feed", F.lit("coursera")))
