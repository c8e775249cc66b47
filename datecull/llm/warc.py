"""Resolve not-modified revisits in web crawls to the response they confirm.

A crawler that asks for a page again may get status 304 and store a revisit record
without a body.  An as-of join by canonical URL finds the latest full response from
before the revisit.  If the validators agree, the revisit stands for that response,
with the headers that a 304 is allowed to update.

A URL may hold any share of the captures: each hour of a URL is searched by itself, and
only one row an hour is carried on to later hours.  Captures that can't resolve are each
searched alone.  Bodies are never read.

Defined results for odd input: captures without URL or time resolve to nothing, with
outcome ``no_response``.  A response at the very instant of the revisit isn't earlier.
Among responses of one instant, the one with the largest record id counts.  Each repeated
revisit is resolved by itself, and an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers that a 304 response updates in the stored one (RFC 9110, section 15.4.5).
UPDATABLE = ("cache-control", "content-location", "date", "etag", "expires", "vary")
HOUR = 3_600_000_000
LINE = "\r\n"


def canonical_url(url: Column) -> Column:
    """One form for URLs that name the same resource: no scheme, ``www``, default port, fragment or last slash."""
    parts = F.regexp_replace(F.regexp_replace(F.trim(url), "#.*$", ""), r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.lower(F.regexp_extract(parts, r"^[^/?]*", 0))
    host = F.regexp_replace(F.regexp_replace(host, r"^www\.", ""), r":(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(parts, r"^[^/?]*([^?]*)", 1), "/+$", "")
    query = F.regexp_extract(parts, r"\?(.*)$", 1)
    return F.concat(host, path, F.when(query != "", F.concat(
        F.lit("?"), F.array_join(F.sort_array(F.split(query, "&")), "&"))).otherwise(""))


def header_fields(block: Column) -> Column:
    """The fields of a raw header block as an array of ``name`` (lower case) and ``value``; the status line is left out."""
    lines = F.filter(F.split(F.coalesce(block, F.lit("")), r"\r?\n"), lambda x: x.rlike(r"^[^\s:]+:"))
    return F.transform(lines, lambda x: F.struct(
        F.lower(F.substring_index(x, ":", 1)).alias("name"), F.trim(F.regexp_replace(x, r"^[^:]*:", "")).alias("value")))


def _value(fields: Column, name: str) -> Column:
    return F.get(F.filter(fields, lambda f: f["name"] == name), F.lit(0))["value"]


def _merged(stored: Column, update: Column) -> Column:
    new = F.filter(update, lambda f: f["name"].isin(*UPDATABLE))
    old = F.filter(stored, lambda f: ~F.exists(new, lambda n: n["name"] == f["name"]))
    return F.array_join(F.transform(F.concat(old, new), lambda f: F.concat(f["name"], F.lit(": "), f["value"])), LINE)


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """One row for each revisit among ``captures``.

    ``captures`` has ``record_id, url, captured_at timestamp, status int, headers`` (the
    raw header block) and ``payload_digest``.  Status 200 is a full response, 304 a revisit.

    Returns ``record_id, url, captured_at, outcome, source_id, source_at, headers,
    payload_digest``.  The outcome is ``resolved``; ``changed`` if the latest response has
    another validator; or ``no_response``.  The entity tag decides, or the modification
    date where one side has no tag; without common validators the crawler's word is
    taken.  The last two columns are null unless it is resolved.
    """
    at = F.unix_micros(F.col("captured_at").cast("timestamp"))
    rows = captures.where(F.col("status").isin(200, 304)).select(
        "record_id", "url", "captured_at", "status", "payload_digest", header_fields(F.col("headers")).alias("fields"),
        F.when(at.isNotNull(), canonical_url(F.col("url"))).alias("known"), at.alias("at"),
        F.floor(at / HOUR).alias("hour")).withColumn("page", F.coalesce("known", F.concat(F.lit(" "), "record_id")))
    response = F.when(F.col("status") == 200, F.struct("at", "record_id", "captured_at", "payload_digest", "fields"))
    same_hour = Window.partitionBy("page", "hour").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    near = rows.withColumn("near", F.max(response).over(same_hour)).where("status = 304")
    hours = rows.groupBy("page", "hour").agg(F.max(response).alias("latest"))
    before = F.max("latest").over(Window.partitionBy("page").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1))
    hours = hours.select(F.col("page").alias("its_page"), F.col("hour").alias("its_hour"), before.alias("before"))
    found = near.join(hours, (F.col("page") == F.col("its_page")) & (F.col("hour") == F.col("its_hour")), "left")
    found = found.withColumn("source", F.when(F.col("known").isNotNull(), F.coalesce("near", "before")))

    def differs(name: str) -> Column:
        def tag(fields: Column) -> Column:
            return F.regexp_replace(_value(fields, name), "^W/", "")

        return tag(F.col("fields")) != tag(F.col("source.fields"))

    changed = F.coalesce(differs("etag"), differs("last-modified"), F.lit(False))
    outcome = F.when(F.col("source").isNull(), "no_response").when(changed, "changed").otherwise("resolved")
    resolved = F.col("outcome") == "resolved"
    return found.withColumn("outcome", outcome).select(
        "record_id", "url", "captured_at", "outcome", F.col("source.record_id").alias("source_id"),
        F.col("source.captured_at").alias("source_at"),
        F.when(resolved, _merged(F.col("source.fields"), F.col("fields"))).alias("headers"),
        F.when(resolved, F.col("source.payload_digest")).alias("payload_digest"))
