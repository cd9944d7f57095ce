"""How far the nearest seller of each product is from its buyers.

The search is exact. Items are reduced to distinct pairs of a product and a
buyer's location. One seller of the product is known for each pair, the one who
sent the item, and no seller farther away matters. Locations are put into cubes
around the globe whose edge is at least twice that distance, so the nearest
seller is in one of the few cubes within that distance of the buyer: two along each axis at most. Sellers of one product are thus
spread over cubes, however many there are.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.operators.sellers import EARTH_RADIUS_KM, great_circle_km
from mercato.plans.storage import saved

#: Edge of the smallest cubes; each further level doubles it.
CUBE_KM = 25.0
LEVELS = 1 + math.ceil(math.log2(math.pi * EARTH_RADIUS_KM / CUBE_KM))
#: Shipments count as improvable if the nearest seller is closer by more than this.
WORTH_KM = 1.0


def _place(latitude: Column, longitude: Column) -> tuple[Column, ...]:
    """A location on the globe in km from its centre, along three axes."""
    phi, theta = F.radians(latitude), F.radians(longitude)
    return tuple(p * EARTH_RADIUS_KM for p in (F.cos(phi) * F.cos(theta), F.cos(phi) * F.sin(theta), F.sin(phi)))


def _cube(place: Column, level: Column) -> Column:
    """The number of the cube around ``place`` along its axis."""
    return F.floor(place / (F.pow(F.lit(2.0), level) * CUBE_KM)).cast("int")


def cubes_around(wanted: DataFrame) -> DataFrame:
    """``wanted`` once for each cube (``level``, ``x``, ``y``, ``z``) within ``known_km`` of the buyer's location: eight at most."""
    # A little more than the known distance, against rounding.
    reach = F.col("known_km") * (1 + 1e-9) + 1e-6
    around = wanted.withColumn("level", F.greatest(F.ceil(F.log2(2 * reach / CUBE_KM)), F.lit(0)).cast("int"))
    for axis, place in zip("xyz", _place(F.col("buyer_lat"), F.col("buyer_lng"))):
        around = around.withColumn(axis, F.explode(F.sequence(_cube(place - reach, F.col("level")), _cube(place + reach, F.col("level")))))
    return around.drop("known_km")


def nearest_sellers(shipments: DataFrame) -> DataFrame:
    """The distance from each buyer's location to the nearest seller of each product bought there.

    ``shipments`` has ``product_id``, ``seller_key``, ``seller_lat``,
    ``seller_lng``, ``buyer_key``, ``buyer_lat``, ``buyer_lng`` and their
    ``distance_km``. Returns ``product_id``, ``buyer_key``, ``nearest_km``.
    """
    wanted = shipments.groupBy("product_id", "buyer_key", "buyer_lat", "buyer_lng").agg(F.min("distance_km").alias("known_km"))
    sellers = shipments.select("product_id", "seller_lat", "seller_lng").distinct()
    sellers = sellers.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(LEVELS))))
    cubes = [_cube(place, F.col("level")).alias(axis) for axis, place in zip("xyz", _place(F.col("seller_lat"), F.col("seller_lng")))]
    sellers = sellers.select("*", *cubes)
    distance = great_circle_km(F.col("seller_lat"), F.col("seller_lng"), F.col("buyer_lat"), F.col("buyer_lng"))
    return cubes_around(wanted).join(sellers, ["product_id", "level", "x", "y", "z"]).groupBy("product_id", "buyer_key").agg(F.min(distance).alias("nearest_km"))


def nearest_seller_savings(fact_items: DataFrame, linked_sellers: DataFrame, linked_customers: DataFrame, locations: DataFrame) -> DataFrame:
    """Mean shipping distance per customer state, and what it would be from the nearest seller of the same product.

    Counts items whose seller and customer both have a location with
    coordinates. All sellers of a product count, at whatever time they sold it.
    """
    points = locations.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    place = lambda side: points.select("location_key", F.col("latitude").alias(f"{side}_lat"), F.col("longitude").alias(f"{side}_lng"))
    sellers = linked_sellers.join(place("seller"), "location_key").select("seller_id", F.col("location_key").alias("seller_key"), "seller_lat", "seller_lng")
    buyers = linked_customers.join(place("buyer"), "location_key").select(
        "customer_id", "customer_state", F.col("location_key").alias("buyer_key"), "buyer_lat", "buyer_lng"
    )
    items = fact_items.where(F.col("product_id").isNotNull()).select("product_id", "seller_id", "customer_id").join(sellers, "seller_id").join(buyers, "customer_id")
    ends = ["seller_key", "seller_lat", "seller_lng", "buyer_key", "buyer_lat", "buyer_lng"]
    shipments = items.groupBy("product_id", "customer_state", *ends).agg(F.count(F.lit(1)).alias("n"))
    distance = great_circle_km(F.col("seller_lat"), F.col("seller_lng"), F.col("buyer_lat"), F.col("buyer_lng"))
    shipments = saved(shipments.withColumn("distance_km", distance), "shipments")
    both = shipments.join(nearest_sellers(shipments), ["product_id", "buyer_key"])
    mean = lambda km: F.sum(F.col(km) * F.col("n")) / F.sum("n")
    closer = F.col("nearest_km") < F.col("distance_km") - WORTH_KM
    return both.groupBy("customer_state").agg(
        F.sum("n").alias("items"),
        mean("distance_km").alias("avg_distance_km"),
        mean("nearest_km").alias("avg_nearest_km"),
        F.coalesce(F.sum(F.when(closer, F.col("n"))), F.lit(0)).alias("improvable_items"),
    )
