"""Geographic points and geodesic distance as native Column expressions.

Points are ``struct<lon: double, lat: double>`` in WGS84 degrees, longitude first.
Distances are metres on the WGS84 ellipsoid.  Up to ``SHORT_RANGE_M`` (the
geofence case) the distance is the straight chord between the two surface
points in Earth-centred coordinates, lengthened to the arc by
``c^3 / (24 R^2)``, where R is the radius of curvature of the normal section
in the chord's direction; the remaining error is far below a micrometre.
Longer distances run Vincenty's (1975) inverse method, unrolled into a fixed
number of iterations inside one higher-order function.  That method does not
settle for points nearly opposite each other; theirs is found by Newton's method
on the direction in which the geodesic sets out.  Everything stays a JVM
expression; no Python runs on the executors.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# WGS84 ellipsoid: semi-major axis in metres and flattening.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
WGS84_B = WGS84_A * (1 - WGS84_F)
WGS84_E2 = WGS84_F * (2 - WGS84_F)

# Up to this chord length the closed-form chord-and-arc formula is used.
SHORT_RANGE_M = 10000.0
VINCENTY_ITERATIONS = 12
SETTLED = 1e-12  # radians of longitude that the last iteration may still change
NEWTON_ITERATIONS = 60  # enough even if every step only halves the range of directions
# Points and weights of Gauss's quadrature on [-1, 1], exact here to the last digits.
QUADRATURE = np.polynomial.legendre.leggauss(16)


def _c(x) -> Column:
    return x if isinstance(x, Column) else F.col(x)


def point(lon, lat) -> Column:
    """Point from longitude and latitude columns; NULL when either is NULL."""
    lon, lat = _c(lon), _c(lat)
    return F.when(lon.isNotNull() & lat.isNotNull(),
                  F.struct(lon.cast("double").alias("lon"), lat.cast("double").alias("lat")))


def _wrap_pi(x: Column) -> Column:
    """Wrap an angle in radians to [-pi, pi]."""
    two_pi = 2 * math.pi
    return x - F.lit(two_pi) * F.floor((x + F.lit(math.pi)) / F.lit(two_pi))


def _ecef(lat: Column, lon: Column):
    p, lam = F.radians(lat), F.radians(lon)
    n = F.lit(WGS84_A) / F.sqrt(F.lit(1.0) - F.lit(WGS84_E2) * F.pow(F.sin(p), 2))
    return (n * F.cos(p) * F.cos(lam), n * F.cos(p) * F.sin(lam),
            n * F.lit(1 - WGS84_E2) * F.sin(p))


def chord_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Straight-line distance in metres between two points on the ellipsoid surface."""
    x1, y1, z1 = _ecef(lat1, lon1)
    x2, y2, z2 = _ecef(lat2, lon2)
    return F.sqrt(F.pow(x2 - x1, 2) + F.pow(y2 - y1, 2) + F.pow(z2 - z1, 2))


def chord_arc_distance_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Geodesic distance for short ranges: chord c plus c^3 / (24 R^2).

    R is the normal-section radius at the mid-latitude in the chord's azimuth,
    1 / R = cos^2(az) / M + sin^2(az) / N (Euler).
    """
    c = chord_m(lat1, lon1, lat2, lon2)
    pm = F.radians((lat1 + lat2) / 2)
    w = F.lit(1.0) - F.lit(WGS84_E2) * F.pow(F.sin(pm), 2)
    meridional = F.lit(WGS84_A * (1 - WGS84_E2)) / F.pow(w, 1.5)
    normal = F.lit(WGS84_A) / F.sqrt(w)
    north = meridional * F.radians(lat2 - lat1)
    east = normal * F.cos(pm) * _wrap_pi(F.radians(lon2) - F.radians(lon1))
    h2 = north * north + east * east
    inv_r = F.when(h2 > 0, (north * north / meridional + east * east / normal) / h2).otherwise(
        F.lit(1.0) / normal)
    return c + c * c * c * inv_r * inv_r / 24


def vincenty_distance_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Vincenty's inverse geodesic distance in metres; NULL where it has not settled.

    Each iteration runs as three small stages inside one ``aggregate``; every
    stage reads only fields of the accumulator, so the expression stays small
    no matter how many iterations are unrolled.
    """
    f = F.lit(WGS84_F)
    u1 = F.atan(F.lit(1 - WGS84_F) * F.tan(F.radians(lat1)))
    u2 = F.atan(F.lit(1 - WGS84_F) * F.tan(F.radians(lat2)))
    big_l = _wrap_pi(F.radians(lon2) - F.radians(lon1))
    zero = F.lit(0.0)
    init = F.struct(big_l.alias("L"), big_l.alias("lam"),
                    F.sin(u1).alias("su1"), F.cos(u1).alias("cu1"),
                    F.sin(u2).alias("su2"), F.cos(u2).alias("cu2"),
                    zero.alias("ss"), zero.alias("cs"), zero.alias("sigma"),
                    zero.alias("sa"), zero.alias("c2a"), zero.alias("change"))

    def stage_sigma(acc: Column) -> Column:
        lam = acc["lam"]
        ss = F.hypot(acc["cu2"] * F.sin(lam), acc["cu1"] * acc["su2"]
                     - acc["su1"] * acc["cu2"] * F.cos(lam))
        cs = acc["su1"] * acc["su2"] + acc["cu1"] * acc["cu2"] * F.cos(lam)
        return acc.withField("ss", ss).withField("cs", cs)

    def stage_alpha(acc: Column) -> Column:
        sa = F.coalesce(F.try_divide(acc["cu1"] * acc["cu2"] * F.sin(acc["lam"]), acc["ss"]),
                        F.lit(0.0))
        return (acc.withField("sigma", F.atan2(acc["ss"], acc["cs"]))
                .withField("sa", sa).withField("c2a", F.lit(1.0) - sa * sa))

    def cos_2sm(acc: Column) -> Column:
        return F.coalesce(
            acc["cs"] - F.try_divide(F.lit(2.0) * acc["su1"] * acc["su2"], acc["c2a"]), F.lit(0.0))

    def stage_lambda(acc: Column) -> Column:
        c2a, c2m = acc["c2a"], cos_2sm(acc)
        c = f / 16 * c2a * (F.lit(4.0) + f * (F.lit(4.0) - 3 * c2a))
        lam = acc["L"] + (F.lit(1.0) - c) * f * acc["sa"] * (
            acc["sigma"] + c * acc["ss"] * (c2m + c * acc["cs"] * (2 * c2m * c2m - 1)))
        return acc.withField("change", F.abs(lam - acc["lam"])).withField("lam", lam)

    def step(acc: Column, i: Column) -> Column:
        k = i % 3
        return (F.when(k == 0, stage_sigma(acc)).when(k == 1, stage_alpha(acc))
                .otherwise(stage_lambda(acc)))

    def finish(acc: Column) -> Column:
        ss, cs, sigma, c2a, c2m = acc["ss"], acc["cs"], acc["sigma"], acc["c2a"], cos_2sm(acc)
        u_sq = c2a * F.lit((WGS84_A ** 2 - WGS84_B ** 2) / WGS84_B ** 2)
        a_coef = 1 + u_sq / 16384 * (4096 + u_sq * (-768 + u_sq * (320 - 175 * u_sq)))
        b_coef = u_sq / 1024 * (256 + u_sq * (-128 + u_sq * (74 - 47 * u_sq)))
        delta_sigma = b_coef * ss * (
            c2m + b_coef / 4 * (
                cs * (2 * c2m * c2m - 1)
                - b_coef / 6 * c2m * (4 * ss * ss - 3) * (4 * c2m * c2m - 3)))
        return F.when(acc["change"] < SETTLED, F.lit(WGS84_B) * a_coef * (sigma - delta_sigma))

    # VINCENTY_ITERATIONS full iterations, then the two stages that refresh
    # sigma and alpha for the final lambda.
    steps = 3 * VINCENTY_ITERATIONS + 2
    return F.aggregate(F.sequence(F.lit(0), F.lit(steps - 1)), init, step, finish)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), 0)


def _path(ends: Column, direction: Column) -> Column:
    """Where a geodesic that sets out in ``direction`` meets the second latitude.

    ``ends`` holds sine and cosine of both reduced latitudes.  Gives the longitude reached,
    its change with the direction, and the length, by the integrals along the great circle
    of the auxiliary sphere.
    """
    s1, c1, s2, c2 = (ends[n] for n in ("s1", "c1", "s2", "c2"))
    nodes = F.array(*[F.struct(F.lit(float(x)).alias("x"), F.lit(float(w)).alias("w")) for x, w in zip(*QUADRATURE, strict=True)])

    def circle(_: Column) -> Column:
        sine, cosine = F.sin(direction), F.cos(direction)
        arrival = F.sqrt(F.greatest(cosine * cosine * c1 * c1 + (c2 * c2 - c1 * c1), F.lit(0.0)))
        node = sine * c1  # sine of the direction at the equator
        return F.struct(node.alias("node"), arrival.alias("arrival"),
                        (F.lit(WGS84_E2 / (1 - WGS84_E2)) * (1 - node * node)).alias("k2"),
                        F.atan2(s1, cosine * c1).alias("from"), F.atan2(s2, arrival).alias("to"))

    def integrate(g: Column) -> Column:
        half, middle = (g["to"] - g["from"]) / 2, (g["to"] + g["from"]) / 2

        def add(sums: Column, n: Column) -> Column:
            sine2 = F.pow(F.sin(middle + half * n["x"]), 2)
            return _let(F.sqrt(1 + g["k2"] * sine2), lambda root: F.struct(
                (sums["length"] + n["w"] * half * root).alias("length"),
                (sums["lag"] + n["w"] * half * (2 - WGS84_F) / (1 + (1 - WGS84_F) * root)).alias("lag"),
                (sums["bend"] + n["w"] * half * g["k2"] * sine2 / root).alias("bend")))

        return F.aggregate(nodes, F.struct(*[F.lit(0.0).alias(n) for n in ("length", "lag", "bend")]), add)

    def result(g: Column, sums: Column) -> Column:
        a, b = g["from"], g["to"]
        turned = F.atan2(g["node"] * F.sin(b), F.cos(b)) - F.atan2(g["node"] * F.sin(a), F.cos(a))
        spread = (F.sqrt(1 + g["k2"] * F.pow(F.sin(b), 2)) * F.cos(a) * F.sin(b)
                  - F.sqrt(1 + g["k2"] * F.pow(F.sin(a), 2)) * F.sin(a) * F.cos(b) - F.cos(a) * F.cos(b) * sums["bend"])
        return F.struct((turned - F.lit(WGS84_F) * g["node"] * sums["lag"]).alias("longitude"),
                        F.try_divide(spread, g["arrival"]).alias("slope"), (F.lit(WGS84_B) * sums["length"]).alias("length"))

    return _let(_let(F.lit(0), circle), lambda g: _let(integrate(g), lambda sums: result(g, sums)))


def newton_distance_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Geodesic distance by Newton's method on the first azimuth; settles for any two points.

    Seen from the end farther from the equator, taken as the southern one, the longitude
    reached only grows with the azimuth.  The root so stays between two bounds, and a step
    that would leave them halves their distance instead.
    """
    u1, u2 = (F.atan(F.lit(1 - WGS84_F) * F.tan(F.radians(lat))) for lat in (lat1, lat2))
    far, near = (F.when(F.abs(u1) >= F.abs(u2), a).otherwise(b) for a, b in ((u1, u2), (u2, u1)))
    near = F.when(far > 0, -near).otherwise(near)
    # A start on the equator counts as just south of it.
    ends = F.struct(F.least(F.sin(-F.abs(far)), F.lit(-1e-100)).alias("s1"), F.cos(far).alias("c1"),
                    F.sin(near).alias("s2"), F.cos(near).alias("c2"), F.abs(_wrap_pi(F.radians(lon2) - F.radians(lon1))).alias("wanted"))

    def step(ends: Column, acc: Column) -> Column:
        def narrowed(path: Column) -> Column:
            over = path["longitude"] > ends["wanted"]
            low, high = F.when(over, acc["low"]).otherwise(acc["at"]), F.when(over, acc["at"]).otherwise(acc["high"])
            newton = acc["at"] - F.try_divide(path["longitude"] - ends["wanted"], path["slope"])
            return F.struct(low.alias("low"), high.alias("high"),
                            F.when((newton > low) & (newton < high), newton).otherwise((low + high) / 2).alias("at"), acc["at"].alias("before"))
        return F.when(F.abs(acc["at"] - acc["before"]) < 1e-15, acc).otherwise(_let(_path(ends, acc["at"]), narrowed))

    start = F.struct(F.lit(0.0).alias("low"), F.lit(math.pi).alias("high"), F.lit(math.pi / 2).alias("at"), F.lit(-1.0).alias("before"))

    def search(ends: Column) -> Column:
        return F.aggregate(F.sequence(F.lit(1), F.lit(NEWTON_ITERATIONS)), start, lambda acc, _: step(ends, acc),
                           lambda acc: _path(ends, acc["at"])["length"])

    # Along the equator all azimuths but one lead to the same place.
    return _let(ends, lambda e: F.when((far == 0) & (near == 0) & (e["wanted"] <= math.pi * (1 - WGS84_F)),
                                       F.lit(WGS84_A) * e["wanted"]).otherwise(search(e)))


def distance_m(a, b) -> Column:
    """Geodesic distance in metres between two points; NULL if either is NULL."""
    a, b = _c(a), _c(b)
    lat1, lon1, lat2, lon2 = a["lat"], a["lon"], b["lat"], b["lon"]
    near = chord_m(lat1, lon1, lat2, lon2) < F.lit(SHORT_RANGE_M)
    return (F.when(a.isNull() | b.isNull(), F.lit(None).cast("double"))
            .when(near, chord_arc_distance_m(lat1, lon1, lat2, lon2))
            .otherwise(F.coalesce(vincenty_distance_m(lat1, lon1, lat2, lon2),
                                  newton_distance_m(lat1, lon1, lat2, lon2))))


def within(a, b, radius_m) -> Column:
    """Geofence test: distance from ``a`` to ``b`` at most ``radius_m``, boundary included.

    False (never NULL) when a point or the radius is missing.  The chord never
    exceeds the geodesic (the short-range distance is the same chord plus a
    non-negative term), so the cheap chord test goes first and points far
    outside never evaluate the long-range branch.
    """
    a, b = _c(a), _c(b)
    r = _c(radius_m).cast("double")
    chord = chord_m(a["lat"], a["lon"], b["lat"], b["lon"])
    return F.coalesce((chord <= r) & (distance_m(a, b) <= r), F.lit(False))
