"""Web archive revisits: captures that say "not modified" get back the response they refer to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers that a "not modified" response may update in the stored one.
PERMITTED_HEADERS = ("age", "cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary", "warning")
#: Query parameters that track visitors and don't change the page.
TRACKING = "^(utm_[a-z]+|fbclid|gclid|ref)="


def canonical_url(url: str) -> Column:
    """Host in lower case without ``www.``, path without a final slash, sorted query without tracking; no scheme or fragment."""
    plain = F.regexp_replace(F.regexp_replace(F.trim(url), "#.*$", ""), r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    address = F.substring_index(plain, "?", 1)
    host = F.regexp_replace(F.lower(F.substring_index(address, "/", 1)), r"^www\.|:(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(address, "^[^/]*(/.*)$", 1), "/$", "")
    query = F.filter(F.split(F.regexp_extract(plain, r"\?(.*)$", 1), "&"), lambda p: (p != "") & ~F.lower(p).rlike(TRACKING))
    return F.concat(host, path, F.when(F.size(query) > 0, F.concat(F.lit("?"), F.array_join(F.array_sort(query), "&"))).otherwise(""))


def resolve_revisits(captures: DataFrame, period: str = "day") -> DataFrame:
    """Join every revisit with the latest earlier full response of the same canonical URL.

    ``captures`` has ``record_id``, ``url``, ``captured_at``, ``kind`` (``response`` or ``revisit``),
    ``headers`` (map, names in lower case) and ``payload``. Returns for each revisit
    ``(record_id, url, captured_at, response_id, outcome, headers, payload)``. ``outcome`` is
    ``resolved``; ``changed`` if an entity tag or modification time that both give differs; or
    ``missing`` if there is no earlier response. Only resolved revisits have a payload; their
    headers are the response's, updated by those that a "not modified" answer may change.
    Of responses at the same time the greatest record id counts. Revisits without a URL or time
    are missing theirs.

    A frequent URL is split by ``period``: within one, the latest response is found row by row;
    the latest of all earlier periods comes from a table with one row per URL and period.
    """
    known = F.col("url").isNotNull() & F.col("captured_at").isNotNull()
    tag, modified = F.col("headers")["etag"], F.col("headers")["last-modified"]
    rows = captures.select(
        "record_id",
        "url",
        "captured_at",
        "kind",
        "headers",
        canonical_url("url").alias("page"),
        F.date_trunc(period, "captured_at").alias("period"),
        F.unix_micros("captured_at").alias("moment"),
        F.when((F.col("kind") == "response") & known, F.struct("captured_at", "record_id", tag.alias("etag"), modified.alias("modified"))).alias("response"),
    )
    before = Window.partitionBy("page").orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    periods = rows.groupBy("page", "period").agg(F.max("response").alias("newest"))
    carried = periods.select("page", "period", F.max("newest").over(before).alias("carried"))
    within = Window.partitionBy("page", "period").orderBy("moment").rangeBetween(Window.unboundedPreceding, -1)
    source = F.coalesce("here", "carried")
    differs = F.coalesce(source["etag"] != tag, F.lit(False)) | F.coalesce(source["modified"] != modified, F.lit(False))
    resolved = (
        rows.withColumn("here", F.max("response").over(within))
        .where("kind = 'revisit'")
        .join(carried, ["page", "period"], "left")
        .withColumn("outcome", F.when(source.isNull(), "missing").when(differs, "changed").otherwise("resolved"))
        .withColumn("response_id", F.when(F.col("outcome") == "resolved", source["record_id"]))
    )
    responses = (
        captures.where("kind = 'response'")
        .select(F.col("record_id").alias("response_id"), F.col("headers").alias("stored"), "payload")
        .dropDuplicates(["response_id"])
    )
    updates = F.map_filter("headers", lambda name, _: name.isin(*PERMITTED_HEADERS))
    kept = F.map_filter("stored", lambda name, _: ~F.array_contains(F.map_keys(updates), name))
    merged = F.when(F.col("stored").isNull(), F.col("headers")).otherwise(F.coalesce(F.map_concat(kept, updates), "stored"))
    return resolved.join(responses, "response_id", "left").select(
        "record_id", "url", "captured_at", "response_id", "outcome", merged.alias("headers"), "payload"
    )
