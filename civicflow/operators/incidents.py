"""Requests that report the same incident, linked through neighbours in place and time.

No list of all near pairs is made. Space is cut into cubes so small that any two places in one lie
within the distance limit, and time into spans as long as the time limit. Requests of one type in the same
cube and span are therefore linked to each other, and become one cluster: a thousand reports from one address
count as one. Only clusters near each other, in the same span or the next, are compared. Their bounds
decide most of these pairs, and the distinct places in them the rest.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicflow.operators.components import connected_components
from civicflow.schema import KEY
from civicflow.session import staged

EARTH_RADIUS = 6_371_000.0
LIMIT_METRES = 150.0
LIMIT_HOURS = 24.0
# Bounds decide a pair of clusters only if they do so by more than this many metres, far above rounding errors.
MARGIN = 1e-4
AXES = ("x", "y", "z")
# Clusters meet in blocks this many distance limits wide and this many time spans long. A block has room for
# about a thousand clusters of one type, however many requests there are.
BLOCK_REACHES = 6
BLOCK_SPANS = 4
CLUSTER = ["complaint_type", "span", "cube_x", "cube_y", "cube_z"]


def great_circle(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Metres between two places given in degrees."""
    north, east = F.radians(other_lat - lat) / 2, F.radians(other_lon - lon) / 2
    part = F.sin(north) * F.sin(north) + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * F.sin(east) * F.sin(east)
    return 2 * EARTH_RADIUS * F.asin(F.least(F.lit(1.0), F.sqrt(part)))


def _squares(parts: list[Column]) -> Column:
    return sum((p * p for p in parts[1:]), parts[0] * parts[0])


def _apart(low: Column, high: Column, other_low: Column, other_high: Column) -> Column:
    """The gap between two ranges, zero if they overlap."""
    return F.greatest(F.lit(0.0), other_low - high, low - other_high)


def _usable() -> Column:
    """True for requests with a type and a valid place. NaN and the infinities lie outside every range."""
    valid = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    return F.coalesce(valid, F.lit(False)) & F.col("complaint_type").isNotNull()


def _located(stored: DataFrame, side: float, span: int) -> DataFrame:
    """Requests that can have links, with their point on the globe in metres, its cube and their time span."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    created = F.unix_micros("created_date")
    points = stored.where(_usable()).select(
        KEY, "complaint_type", "latitude", "longitude", created.alias("created"),
        ((created - F.pmod(created, F.lit(span))) / span).cast("bigint").alias("span"),
        (EARTH_RADIUS * F.cos(lat) * F.cos(lon)).alias("x"),
        (EARTH_RADIUS * F.cos(lat) * F.sin(lon)).alias("y"),
        (EARTH_RADIUS * F.sin(lat)).alias("z"),
    )
    return points.withColumns({f"cube_{a}": F.floor(F.col(a) / side) for a in AXES})


def _neighbours(clusters: DataFrame, chord: float, side: float, span: int) -> DataFrame:
    """Pairs of clusters ``a`` and ``b`` that may be linked; ``sure`` if their bounds prove it.

    ``later`` is 1 if ``b`` lies in the next time span. A cluster stands in one block of space and time, and
    looks for others in each block within its reach: mostly its own, and a few next to it.
    """
    block = BLOCK_REACHES * chord
    at = {a: F.floor(F.col(f"low_{a}") / block) for a in AXES}
    homes = clusters.select(
        "complaint_type", F.floor(F.col("span") / BLOCK_SPANS).alias("block_t"), *[at[a].alias(f"block_{a}") for a in AXES],
        F.col("node").alias("b"), "span", "first", *[f"{end}_{a}" for end in ("low", "high") for a in AXES],
    )
    asked = clusters.select(
        "complaint_type", F.col("node").alias("a"), F.col("span").alias("a_span"), F.col("last").alias("a_last"),
        *[F.col(f"{end}_{a}").alias(f"a_{end}_{a}") for end in ("low", "high") for a in AXES],
    ).withColumn("block_t", F.explode(F.sequence(F.floor(F.col("a_span") / BLOCK_SPANS), F.floor((F.col("a_span") + 1) / BLOCK_SPANS))))
    for a in AXES:  # a cluster is at most ``side`` wide, so this finds the low end of each one within reach
        low, high = F.col(f"a_low_{a}") - chord - side - MARGIN, F.col(f"a_high_{a}") + chord + MARGIN
        asked = asked.withColumn(f"block_{a}", F.explode(F.sequence(F.floor(low / block), F.floor(high / block))))
    later = F.col("span") - F.col("a_span")
    ahead = (later == 1) | ((later == 0) & (F.col("a") < F.col("b")))
    met = asked.join(homes, ["complaint_type", "block_t", *[f"block_{a}" for a in AXES]]).where(ahead).withColumn("later", later)
    near = _squares([_apart(*[F.col(c) for c in (f"a_low_{a}", f"a_high_{a}", f"low_{a}", f"high_{a}")]) for a in AXES])
    far = _squares([F.greatest(F.col(f"high_{a}") - F.col(f"a_low_{a}"), F.col(f"a_high_{a}") - F.col(f"low_{a}")) for a in AXES])
    in_time = (F.col("later") == 0) | (F.col("first") - F.col("a_last") <= span)
    return met.where(in_time & (near <= (chord + MARGIN) ** 2)).select("a", "b", "later", (far <= (chord - MARGIN) ** 2).alias("sure"))


def incident_groups(stored: DataFrame, metres: float = LIMIT_METRES, hours: float = LIMIT_HOURS) -> DataFrame:
    """Each request with its incident: the smallest key among the requests that links lead to, and their number.

    Two requests are linked if they have the same complaint type and lie at most ``metres`` apart in place and
    ``hours`` in time. A request without a type or a valid place is an incident of its own. ``metres`` must be
    at least 1 and at most 1,000,000.

    The work grows with the number of clusters. Only where the bounds of two neighbouring clusters leave
    their link open does it also grow with the pairs of distinct places in them.
    """
    if not 1 <= metres <= 1_000_000 or hours <= 0:
        raise ValueError("metres must lie between 1 and 1,000,000, and hours above 0")
    span = round(hours * 3.6e9)
    chord = 2 * EARTH_RADIUS * math.sin(metres / (2 * EARTH_RADIUS))
    side = (chord - MARGIN) / math.sqrt(3)
    located = _located(stored, side, span)
    places = staged(
        located.groupBy(*CLUSTER, "latitude", "longitude").agg(
            F.min(KEY).alias("node"), F.count(F.lit(1)).alias("requests"), F.min("created").alias("first"), F.max("created").alias("last"),
            *[F.min(a).alias(a) for a in AXES],
        ), "incident-places",
    )
    clusters = staged(
        places.groupBy(*CLUSTER).agg(
            F.min("node").alias("node"), F.sum("requests").alias("requests"), F.min("first").alias("first"), F.max("last").alias("last"),
            *[F.min(a).alias(f"low_{a}") for a in AXES], *[F.max(a).alias(f"high_{a}") for a in AXES],
        ), "incident-clusters",
    )
    pairs = staged(_neighbours(clusters, chord, side, span), "incident-pairs")
    members = places.drop("node").join(clusters.select(*CLUSTER, "node"), CLUSTER).select("node", "latitude", "longitude", "first", "last")
    p, q = members.alias("p"), members.alias("q")
    distance = great_circle(*[F.col(c) for c in ("p.latitude", "p.longitude", "q.latitude", "q.longitude")])
    in_time = (F.col("later") == 0) | (F.col("q.first") - F.col("p.last") <= span)
    proved = (
        pairs.where("NOT sure").join(p, F.col("a") == F.col("p.node")).join(q, F.col("b") == F.col("q.node"))
        .where(in_time & (distance <= metres)).select("a", "b")
    )
    found = connected_components(pairs.where("sure").select("a", "b").union(proved))
    named = clusters.join(found, "node", "left").select(*CLUSTER, F.coalesce("component", "node").alias("incident_id"), "requests")
    sizes = named.groupBy("incident_id").agg(F.sum("requests").alias("reports"))
    grouped = located.select(KEY, *CLUSTER).join(named.join(sizes, "incident_id").drop("requests"), CLUSTER)
    alone = stored.where(~_usable()).select(KEY, F.col(KEY).alias("incident_id"), F.lit(1).cast("bigint").alias("reports"))
    return grouped.select(KEY, "incident_id", "reports").union(alone)
