"""The company directory: downloads, work lists, changes and history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talentflow.functions.text import BOARD_BASE, fold_key, pystrip

# Attributes whose change makes a new company version, in report order.
VERSION_COLUMNS = ("name", "isHiring", "team_size", "one_liner", "latest_funding_stage")


def latest_value(df: DataFrame, column: str, upto=None):
    """Greatest value of ``column`` (optionally at most ``upto``): one scalar
    read back to the driver, used as a literal filter so that a table
    partitioned by snapshot is pruned."""
    if upto is not None:
        df = df.filter(F.col(column) <= F.lit(upto))
    return df.agg(F.max(column)).first()[0]


def snapshot_on_or_before(directory: DataFrame, day) -> DataFrame:
    """Directory rows of the latest download on or before ``day``."""
    snap = latest_value(directory, "snapshot", F.to_date(F.lit(str(day))))
    return directory.filter(F.col("snapshot") == F.lit(snap)) if snap is not None else directory.limit(0)


def latest_download(directory: DataFrame) -> DataFrame:
    """Directory rows of the greatest snapshot."""
    snap = latest_value(directory, "snapshot")
    return directory.filter(F.col("snapshot") == F.lit(snap)) if snap is not None else directory.limit(0)


def first_per_slug(rows: DataFrame, by=("snapshot",)) -> DataFrame:
    """The smallest-ordinal row per (by..., slug), non-null slugs only.

    ``min_by`` is a combinable aggregate: a company listed many times costs
    no single task.
    """
    rows = rows.filter(F.col("slug").isNotNull())
    cols = [c for c in rows.columns if c not in (*by, "slug")]
    agg = rows.groupBy(*by, "slug").agg(F.min_by(F.struct(*cols), F.col("ordinal")).alias("_r"))
    return agg.select(*by, "slug", *[F.col("_r." + c).alias(c) for c in cols]).select(*rows.columns)


def work_list(companies: DataFrame) -> DataFrame:
    """Rows with a slug, numbered by (ordinal, id) from 0 (``position``).

    The sorted rows are stored and numbered by file and place in it: the
    numbering never gathers the list in one task.
    """
    from talentflow.sinks.serving import with_row_index

    rows = companies.filter(F.col("slug").isNotNull()).orderBy("ordinal", "id")
    return with_row_index(rows).withColumnRenamed("_idx", "position")


def slice_companies(companies: DataFrame, start: int = 0, max_companies: int | None = None) -> DataFrame:
    """Positions start .. min(start+max, total)-1 of the work list; a max of
    None or 0 means all the rest.  Repeated companies stay."""
    wl = work_list(companies)
    cond = F.col("position") >= F.lit(start)
    if max_companies:
        cond = cond & (F.col("position") < F.lit(start + max_companies))
    return wl.filter(cond).select(
        "position",
        "slug",
        F.coalesce("name", "slug").alias("name"),
        F.coalesce("description", F.lit("")).alias("description"),
        "ordinal",
    )


def preview_companies(companies: DataFrame, n: int = 10) -> DataFrame:
    """First n work-list entries numbered from 1, with total and remainder."""
    wl = work_list(companies)
    total = wl.count()
    shown = min(n, total)
    return wl.filter(F.col("position") < F.lit(n)).select(
        (F.col("position") + 1).alias("number"),
        "slug",
        F.coalesce("name", "slug").alias("name"),
        F.lit(total).cast("long").alias("total"),
        F.lit(total - shown).cast("long").alias("remaining"),
    )


def build_listing_urls(directory: DataFrame, base: str = BOARD_BASE) -> DataFrame:
    """Listing page of each directory row: its url (or base + slug), with
    trailing slashes removed and '/jobs' appended unless it ends in '/jobs'."""
    src = F.coalesce(F.col("url"), F.concat(F.lit(base + "/companies/"), F.col("slug")))
    listing = F.when(src.endswith("/jobs"), src).otherwise(F.concat(F.regexp_replace(src, "/+$", ""), F.lit("/jobs")))
    return directory.filter(F.col("slug").isNotNull()).select("snapshot", "ordinal", "slug", listing.alias("listing_url"))


def validate_directory(directory: DataFrame) -> DataFrame:
    """First failing check per row: no_slug, repeat, no_name, else valid.
    Every row keeps all its columns beside ``reason``."""
    # Rows without a slug need no first row; their ordinal spreads them.
    listed = F.coalesce(F.nullif("slug", F.lit("")), F.concat(F.lit("\x00"), F.col("ordinal").cast("string")))
    first_ordinal = F.min("ordinal").over(Window.partitionBy("snapshot", listed))
    no_slug = F.col("slug").isNull() | (F.col("slug") == "")
    reason = (
        F.when(no_slug, "no_slug")
        .when(F.col("ordinal") > F.col("_first"), "repeat")
        .when(F.col("name").isNull(), "no_name")
        .otherwise("valid")
    )
    return directory.withColumn("_first", first_ordinal).withColumn("reason", reason).drop("_first")


def latest_directory(directory: DataFrame) -> DataFrame:
    """One row per slug from the newest download listing it (smallest
    ordinal there); ``listed_now`` when that is the newest download."""
    rows = directory.filter(F.col("slug").isNotNull())
    picked = F.struct("id", "name", "isHiring", "team_size", "latest_funding_stage", "snapshot", "ordinal", "tags", "website")
    newest = rows.groupBy("slug").agg(F.max_by(picked, F.struct(F.col("snapshot"), -F.col("ordinal"))).alias("r"))
    top = latest_value(directory, "snapshot")
    return newest.select(
        "slug",
        "r.id",
        F.coalesce("r.name", "slug").alias("name"),
        "r.isHiring",
        "r.team_size",
        "r.latest_funding_stage",
        "r.snapshot",
        "r.ordinal",
        F.coalesce(F.col("r.snapshot") == F.lit(top), F.lit(False)).alias("listed_now"),
        "r.tags",
        "r.website",
    )


def directory_changes(directory: DataFrame) -> DataFrame:
    """Companies added, removed or changed between consecutive downloads.

    Each version counts twice: as the present one of its own download and as
    the former one of the next.  One aggregation then brings both together.
    """
    firsts = first_per_slug(directory.select("snapshot", "slug", "ordinal", *VERSION_COLUMNS))
    by_day = Window.orderBy("snapshot")
    days = directory.filter("snapshot IS NOT NULL").select("snapshot").distinct()
    days = days.select("snapshot", F.lag("snapshot").over(by_day).alias("_prev"), F.lead("snapshot").over(by_day).alias("_next"))
    version, none = F.struct(*VERSION_COLUMNS), F.lit(None).cast("boolean")
    uses = F.array(
        F.struct(F.when(F.col("_prev").isNotNull(), F.col("snapshot")).alias("snapshot"), version.alias("now"), F.when(none, version).alias("was")),
        F.struct(F.col("_next").alias("snapshot"), F.when(none, version).alias("now"), version.alias("was")),
    )
    used = firsts.join(days, "snapshot").select("slug", F.inline(uses)).filter("snapshot IS NOT NULL")
    both = used.groupBy("snapshot", "slug").agg(F.max("now").alias("now"), F.max("was").alias("was"))
    differing = F.array_compact(F.array(*[F.when(~F.col(f"now.{c}").eqNullSafe(F.col(f"was.{c}")), F.lit(c)) for c in VERSION_COLUMNS]))
    change = (
        F.when(F.col("was").isNull(), "added").when(F.col("now").isNull(), "removed").when(F.size(differing) > 0, "changed")
    )
    columns = F.when(F.col("change") == "changed", differing).otherwise(F.array().cast("array<string>"))
    return both.withColumn("change", change).filter("change IS NOT NULL").select("snapshot", "slug", "change", columns.alias("columns_changed"))


def company_tag_counts(current: DataFrame) -> DataFrame:
    """Distinct companies per normalised tag (stripped, lower-cased)."""
    tags = current.filter(F.col("listed_now")).select("slug", F.explode("tags").alias("tag"))
    norm = tags.select("slug", F.lower(pystrip(F.col("tag"))).alias("tag")).filter(F.col("tag") != "")
    return norm.groupBy("tag").agg(F.count_distinct("slug").alias("companies"))


def website_host(website: F.Column) -> F.Column:
    """Host of a website: lower case, no scheme, path, leading 'www.' or
    trailing dots; null when nothing is left."""
    h = F.lower(website)
    h = F.regexp_replace(h, r"^[a-z][a-z0-9+.\-]*://", "")
    h = F.regexp_extract(h, r"^([^/?#]*)", 1)
    h = F.regexp_replace(h, r"^www\.", "")
    h = F.regexp_replace(h, r"\.+$", "")
    return F.nullif(h, F.lit(""))


def company_alias_clusters(current: DataFrame) -> DataFrame:
    """Connected components of companies linked by equal website host or
    equal folded name.

    Each node joins the groups (one per host, one per name key) it belongs
    to; labels are the smallest slug reachable and spread by alternating
    group-min and node-min aggregations until nothing changes (labels only
    decrease, so this ends).  No pairs are
    ever formed, so a host shared by many companies costs one group row.
    """
    nodes = current.select("slug", "name", "website")
    member = (
        nodes.select("slug", F.concat(F.lit("h:"), website_host(F.col("website"))).alias("g"))
        .unionByName(nodes.select("slug", F.concat(F.lit("n:"), F.nullif(fold_key(F.col("name")), F.lit(""))).alias("g")))
        .filter(F.col("g").isNotNull())
        .distinct()
    )
    labels = nodes.select("slug", F.col("slug").alias("label"))
    while True:
        group_min = member.join(labels, "slug").groupBy("g").agg(F.min("label").alias("gl"))
        node_min = member.join(group_min, "g").groupBy("slug").agg(F.min("gl").alias("nl"))
        new = labels.join(node_min, "slug", "left").select(
            "slug", F.least("label", F.coalesce("nl", "label")).alias("label"), (F.col("nl") < F.col("label")).alias("_moved")
        )
        # A reliable checkpoint per round cuts the growing lineage and
        # survives the loss of an executor.
        new = new.checkpoint()
        moved = new.filter(F.col("_moved")).limit(1).count()
        labels = new.select("slug", "label")
        if moved == 0:
            break
    size = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(size, "label").select("slug", F.col("label").alias("cluster"), "size")


def _versions(directory: DataFrame) -> DataFrame:
    firsts = first_per_slug(directory)
    parts = [x for c in VERSION_COLUMNS for x in (F.col(c).isNull(), F.col(c))]
    return firsts.withColumn("_vh", F.xxhash64(*parts))


def company_history_scd2(directory: DataFrame) -> DataFrame:
    """Type-2 history of company versions over all downloads.

    A version is (name, isHiring, team_size, one_liner, latest_funding_stage)
    of a slug's first row in a download.  Consecutive downloads where a slug
    is present with an equal version form one history row (gaps and islands
    over the download index); it closes at the first download where the slug
    is absent or changed.
    """
    v = _versions(directory)
    # A download that names no company counts too: it closes every row.
    snaps = directory.select("snapshot").distinct().withColumn("_idx", F.row_number().over(Window.orderBy("snapshot")))
    v = v.join(snaps, "snapshot")
    w = Window.partitionBy("slug").orderBy("_idx")
    starts = v.withColumn(
        "_start",
        (F.lag("_idx").over(w).isNull() | (F.lag("_idx").over(w) != F.col("_idx") - 1) | (F.lag("_vh").over(w) != F.col("_vh"))).cast("int"),
    ).withColumn("_run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    cols = ["id", *VERSION_COLUMNS]
    runs = starts.groupBy("slug", "_run").agg(
        F.min_by(F.struct("snapshot", *cols), F.col("_idx")).alias("r"), F.max("_idx").alias("_last")
    )
    after = snaps.select((F.col("_idx") - 1).alias("_last"), F.col("snapshot").alias("valid_to"))
    out = runs.join(after, "_last", "left")
    return out.select(
        "slug",
        F.col("r.snapshot").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("current"),
        *[F.col("r." + c).alias(c) for c in cols],
    )


HISTORY_COLUMNS = ("slug", "valid_from", "valid_to", "current", "id", *VERSION_COLUMNS)


def merge_download(history: DataFrame, download: DataFrame) -> DataFrame:
    """Merge one newer download into a history table.

    Open rows whose slug is absent from the download, or whose version
    differs, close at the download's snapshot; new and changed slugs open a
    new row.  Rows already closed pass through unchanged.
    """
    v = _versions(download)
    snap = F.col("_snap")
    v = v.withColumn("_snap", F.col("snapshot"))
    s_value = latest_value(download, "snapshot")
    parts = [x for c in VERSION_COLUMNS for x in (F.col(c).isNull(), F.col(c))]
    open_rows = history.filter(F.col("current")).withColumn("_ovh", F.xxhash64(*parts))
    closed_rows = history.filter(~F.col("current"))
    j = open_rows.join(v.select("slug", "_vh"), "slug", "left")
    keep = F.col("_vh").isNotNull() & (F.col("_vh") == F.col("_ovh"))
    still_open = j.filter(keep).select(*HISTORY_COLUMNS)
    closing = j.filter(~keep).select(
        "slug", "valid_from", F.lit(s_value).cast("date").alias("valid_to"), F.lit(False).alias("current"), "id", *VERSION_COLUMNS
    )
    unchanged = open_rows.join(v.select("slug", "_vh"), "slug").filter(F.col("_vh") == F.col("_ovh")).select("slug")
    fresh = v.join(unchanged, "slug", "left_anti").select(
        "slug",
        snap.alias("valid_from"),
        F.lit(None).cast("date").alias("valid_to"),
        F.lit(True).alias("current"),
        "id",
        *VERSION_COLUMNS,
    )
    return closed_rows.select(*HISTORY_COLUMNS).unionByName(still_open).unionByName(closing).unionByName(fresh)
