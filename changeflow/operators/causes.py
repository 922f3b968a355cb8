"""Who and what is behind the activity: the causes of a spike, pages in
dispute, and sites that share their editors.

All take decoded change events and count the values that they compare before
any shuffle joins them, so a hot site or user sends a few rows per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.operators.decode import RECORD_KEY
from changeflow.operators.normalize import site_key, user_key

#: The comment that undoing somebody's edits leaves, with the name of that person.
REVERT_COMMENT = r"(?s)Reverted edits by \[\[Special:Contributions/(\]?[^\]].*?)\]\]"


def contested_pages(changes: DataFrame, least_reverters: int = 2) -> DataFrame:
    """Pages where at least ``least_reverters`` people undid edits of others.

    If ``changes`` have their record key, copies of a record are removed among
    the reverts, which are few.
    """
    key = [c for c in RECORD_KEY if c in changes.columns]
    edits = changes.filter((F.col("type") == "edit") & F.col("title").isNotNull())
    reverts = edits.select(
        *key, site_key(F.col("server_name")).alias("site"), "title", "user", "event_time",
        F.regexp_extract("comment", REVERT_COMMENT, 1).alias("undone"),
    ).filter((F.col("undone") != "") & (F.col("undone") != F.col("user")))
    reverts = reverts.distinct() if key else reverts
    return reverts.groupBy("site", "title").agg(
        F.count(F.lit(1)).alias("reverts"), F.count_distinct("user").alias("reverters"), F.count_distinct("undone").alias("reverted"),
        F.min("event_time").alias("first_revert"), F.max("event_time").alias("last_revert"),
    ).filter(F.col("reverters") >= least_reverters)


def spike_causes(events: DataFrame, alerts: DataFrame) -> DataFrame:
    """For each alert and dimension (title, user, type, bot) the value that rose most.

    ``events`` have ``site, window_start`` and the columns of a decoded event;
    ``alerts`` have ``site, window_start`` and ``usual_windows``, the windows
    that the alert's baseline averages.  ``usual`` is a value's mean count over
    these, and ``excess`` what its count in the alert's window is above that.
    Ties go to the greater count, then to the first value in byte order.
    """
    windows = F.concat(F.array("window_start"), F.col("usual_windows"))
    asked = alerts.select("site", F.col("window_start").alias("alert"), F.size("usual_windows").alias("k"), F.explode(windows).alias("window_start"))
    values = {"title": F.col("title"), "user": user_key(F.col("user")), "type": F.col("type"), "bot": F.col("bot").cast("string")}
    each = F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), v.alias("value")) for d, v in values.items()]))
    near = events.join(asked.select("site", "window_start").distinct(), ["site", "window_start"], "left_semi")
    counts = near.select("site", "window_start", each.alias("v")).groupBy("site", "window_start", "v.dimension", "v.value").agg(F.count(F.lit(1)).alias("n"))

    now = F.col("window_start") == F.col("alert")
    rose = counts.filter(F.col("value").isNotNull()).join(asked, ["site", "window_start"]).groupBy("site", "alert", "k", "dimension", "value").agg(
        F.sum(F.when(now, F.col("n")).otherwise(0)).alias("edits"), F.sum(F.when(now, 0).otherwise(F.col("n"))).alias("before")
    )
    # The excess times k is a whole number, so ties are exact.
    order = F.struct((F.col("before") - F.col("edits") * F.col("k")).alias("fall"), (-F.col("edits")).alias("fewer"), "value", "before")
    most = rose.filter(F.col("edits") > 0).groupBy("site", "alert", "k", "dimension").agg(F.min(order).alias("m"))
    return most.select(
        "site", F.col("alert").alias("window_start"), "dimension", "m.value", (-F.col("m.fewer")).alias("edits"),
        (F.col("m.before") / F.col("k")).alias("usual"), (-F.col("m.fall") / F.col("k")).alias("excess"),
    )


def shared_editors(editors: DataFrame) -> DataFrame:
    """For every two sites with common editors: how many, and their share of all editors of both.

    ``editors`` has distinct ``site, user`` rows.  People with the same sites
    are counted together first, so that pairs are formed once for each
    combination of sites and not for each person.
    """
    totals = editors.groupBy("site").agg(F.count(F.lit(1)).alias("editors"))
    combinations = editors.groupBy("user").agg(F.sort_array(F.collect_list("site")).alias("sites")).filter(F.size("sites") > 1)
    people = combinations.groupBy("sites").agg(F.count(F.lit(1)).alias("n"))
    first = people.select("n", "sites", F.posexplode("sites").alias("at", "site_a"))
    pairs = first.select("n", "site_a", F.explode(F.slice("sites", F.col("at") + 2, F.size("sites"))).alias("site_b"))
    shared = pairs.groupBy("site_a", "site_b").agg(F.sum("n").alias("shared"))
    for side in ("a", "b"):
        shared = shared.join(totals.select(F.col("site").alias(f"site_{side}"), F.col("editors").alias(f"editors_{side}")), f"site_{side}")
    either = F.col("editors_a") + F.col("editors_b") - F.col("shared")
    return shared.select("site_a", "site_b", "editors_a", "editors_b", "shared", (F.col("shared") / either).alias("overlap"))
