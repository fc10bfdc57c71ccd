"""Spatial radius joins on the globe: k-nearest neighbors, counts and existence checks.

*Probes* are the query points and *sites* are the points searched; both need valid ``lat`` and ``lng``
columns. Space is partitioned into a 3D grid of cubes at least as wide as the search diameter, so a probe
visits at most eight, and neither the antimeridian nor the poles need special handling. The sites of a cube
are packed into one row. A crowded cube (one with too many sites) is subdivided recursively, and a probe
descends only into the subcubes that can affect its result. This avoids an all-pairs join in dense areas
while keeping the results exact.

Two column lists refine a search. The ``on`` columns are equi-join keys between probes and sites. The
``per`` columns are grouping columns of the sites, and each group gets its own result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import count, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat_ws,
    count_if,
    exists,
    explode_outer,
    expr,
    get,
    least,
    lit,
    min_by,
    octet_length,
    pmod,
    posexplode_outer,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from hearthmap.functions.geo import (
    chord_distance,
    radius_to_chord_limit,
    position,
    chord_to_great_circle_m,
)
from hearthmap.operators.joins import (
    BROADCAST_BYTES,
    ESTIMATED_ROW_BYTES,
    repartition_across_cores,
    with_join_hint,
    lookup,
)
from hearthmap.operators.ranking import top_k
from hearthmap.scratch import materialize

# A cube with more than MAX_SITES_PER_CUBE sites is split into SPLIT_FACTOR subcubes along each edge.
MAX_SITES_PER_CUBE = 768
SPLIT_FACTOR = 4

# Minimum edge of a root cube, since computing the distance to a site costs far less than visiting another cube.
MIN_ROOT_EDGE_M = 1000.0

# Minimum edge of any cube. Cubes that are still crowded at this size are split into hash buckets.
MIN_EDGE_M = 1.0

# Number of sites sampled from a crowded cube, per requested neighbor, to prune most of its subcubes.
SAMPLE_SITES = 16

# Chord distances that differ by less than this may round to the same whole metre, and so tie.
TIE_TOLERANCE_M = 1.001

# Tolerance for floating-point error in the radius of a bounding sphere.
EXTENT_TOLERANCE_M = 0.001

AXES = ("x", "y", "z")


def nearest(
    probes: DataFrame,
    sites: DataFrame,
    key: Sequence[str],
    site_id: str,
    radius_m: int,
    k: int = 1,
    *,
    on: Sequence[str] = (),
    per: Sequence[str] = (),
    traits: Sequence[str] = (),
    accept: Callable[[Column], Column] | None = None,
    cube_sites: int = MAX_SITES_PER_CUBE,
    many_probes: bool = False,
) -> DataFrame:
    """Return each probe's ``k`` nearest sites within the radius, breaking ties by lowest ``site_id``.

    ``key`` uniquely identifies a probe. ``accept`` is a predicate that receives a site as a struct with its
    ``traits`` columns and returns whether it is eligible for the probe. The result has ``key``, ``per``,
    ``site_id``, ``distance_m`` and ``rank``; probes without a match are omitted.

    If the sites are too large to broadcast, a shuffle join replicates each probe once for each of its cubes.
    With ``many_probes``, the probes are counted in that case and the smaller side is replicated.
    """

    def merge_colocated(
        crowded_sites: DataFrame, location_key: Sequence[str]
    ) -> DataFrame:
        return top_k(crowded_sites, [*location_key, *traits], [site_id], k).drop("rank")

    def descend(candidates: DataFrame) -> tuple[DataFrame, None]:
        sample = F.slice("_sites", 1, SAMPLE_SITES * k)
        distances = transform(
            F.filter(sample, accept) if accept else sample, _chord_distance_to
        )
        distance_bound = least(
            "_reach", get(sort_array(distances), k - 1) + TIE_TOLERANCE_M
        )
        return (
            _subcubes_within_radius(candidates.withColumn("_reach", distance_bound)),
            None,
        )

    search = _CubeSearch(
        radius_m,
        on,
        per,
        [site_id, *traits],
        cube_sites,
        merge_colocated,
        descend,
        SAMPLE_SITES * k,
    )
    matches = _sites_within_radius(search.visit(probes, sites, key, many_probes))
    matches = matches.filter(accept(col("_site"))) if accept else matches
    matches = matches.withColumns(
        {
            site_id: col(f"_site.{site_id}"),
            "distance_m": chord_to_great_circle_m(col("_line")),
        }
    )
    if k == 1:
        # A cube's sites are sorted by id, so distance and array index form one numeric key and min_by avoids a sort.
        nearest_id = min_by(
            site_id, col("distance_m") * cube_sites + col("_turn")
        ).alias(site_id)
        matches = matches.groupBy(*key, *per, "_cube").agg(
            nearest_id, F.min("distance_m").alias("distance_m")
        )
    return top_k(
        matches.select(*key, *per, site_id, "distance_m"),
        [*key, *per],
        ["distance_m", site_id],
        k,
    )


def count_within(
    probes: DataFrame,
    sites: DataFrame,
    key: Sequence[str],
    radii_m: Sequence[int],
    score: str,
    *,
    per: Sequence[str] = (),
    cube_sites: int = MAX_SITES_PER_CUBE,
) -> DataFrame:
    """Count the sites within each radius of each probe, and take the maximum ``score`` within the largest radius.

    The result has ``key``, ``per``, one ``within_<radius>m`` per radius and ``score``; probes without a match
    are omitted. A subcube that no radius boundary crosses is counted from its aggregates without being expanded.
    """
    chord_limits = {radius: radius_to_chord_limit(radius) for radius in radii_m}
    aggregates = [F.sum("weight").alias("weight"), F.max(score).alias(score)]

    def merge_colocated(
        crowded_sites: DataFrame, location_key: Sequence[str]
    ) -> DataFrame:
        return crowded_sites.groupBy(*location_key).agg(*aggregates)

    def descend(candidates: DataFrame) -> tuple[DataFrame, DataFrame]:
        subcubes = _subcubes_within_radius(candidates)
        on_boundary = expr(
            " OR ".join(
                f"abs(_line - {limit}D) <= _part.ball.extent"
                for limit in chord_limits.values()
            )
        )
        aggregated_site = array(
            struct(
                "_part.weight",
                f"_part.{score}",
                *(f"_part.ball.{axis}" for axis in AXES),
            )
        )
        return subcubes.filter(on_boundary), subcubes.filter(~on_boundary).withColumn(
            "_sites", aggregated_site
        )

    search = _CubeSearch(
        max(radii_m),
        (),
        per,
        ["weight", score],
        cube_sites,
        merge_colocated,
        descend,
        totals=aggregates,
    )
    candidates = search.visit(
        probes, sites.withColumn("weight", lit(1).cast("bigint")), key
    )
    counts = (
        expr(f"sum(if(_line < {limit}D, _site.weight, 0)) AS within_{r}m")
        for r, limit in chord_limits.items()
    )
    return (
        _sites_within_radius(candidates)
        .groupBy(*key, *per)
        .agg(*counts, F.max(f"_site.{score}").alias(score))
    )


def any_within(
    probes: DataFrame,
    sites: DataFrame,
    key: Sequence[str],
    radius_m: int,
    *,
    on: Sequence[str] = (),
    per: Sequence[str] = (),
    cube_sites: int = MAX_SITES_PER_CUBE,
) -> DataFrame:
    """Return the distinct (``key``, ``per``) values for which a probe has a matching site within the radius."""

    def merge_colocated(
        crowded_sites: DataFrame, location_key: Sequence[str]
    ) -> DataFrame:
        return crowded_sites.select(*location_key).distinct()

    def descend(candidates: DataFrame) -> tuple[DataFrame, DataFrame]:
        has_match = exists("_sites", _is_within_radius)
        # Once a site is known to be within the radius, the probe's own position serves as a placeholder for it.
        return _subcubes_within_radius(
            candidates.filter(~has_match)
        ), candidates.filter(has_match).withColumn("_sites", array("_at"))

    search = _CubeSearch(
        radius_m, on, per, (), cube_sites, merge_colocated, descend, SAMPLE_SITES
    )
    candidates = search.visit(probes, sites, probes.columns)
    first_site = get("_sites", 0)
    sites_to_check = when(_is_within_radius(first_site), array(first_site)).otherwise(
        col("_sites")
    )
    return (
        _sites_within_radius(candidates.withColumn("_sites", sites_to_check))
        .select(*key, *per)
        .distinct()
    )


def cube_of(point_col: str, radius_m: int) -> Column:
    """Return the id of the cube containing the position in ``point_col``, for searches of the given radius.

    Ids are hashes. A collision only adds a few candidates, which are all checked by distance.
    """
    return expr(
        _cube_id([f"{point_col}.{axis}" for axis in AXES], _root_edge_length(radius_m))
    )


def neighbor_cubes(point_col: str, radius_m: int) -> Column:
    """Return the ids of the cubes that cover the search radius around the position in ``point_col``."""
    corners = product(
        *(
            [f"({point_col}.{axis} {sign} {radius_m + 1})" for sign in "-+"]
            for axis in AXES
        )
    )
    return expr(
        f"array_distinct(array({', '.join(_cube_id(corner, _root_edge_length(radius_m)) for corner in corners)}))"
    )


@dataclass(frozen=True)
class _CubeSearch:
    """Grid traversal shared by all searches, which subdivides crowded cubes level by level.

    ``fields`` are the columns carried with each site, and ``totals`` are the aggregates computed per subcube.
    ``merge`` reduces a crowded cube's colocated sites, grouping by the given columns. ``descend`` receives
    the probes joined to crowded cubes, with up to ``sample`` of their ``_sites`` and their subcubes in
    ``_parts``. It returns the ``_part`` rows to descend into, and any candidates it has already resolved.
    """

    radius_m: int
    on: Sequence[str]
    per: Sequence[str]
    fields: Sequence[str]
    cube_sites: int
    merge: Callable[[DataFrame, Sequence[str]], DataFrame]
    descend: Callable[[DataFrame], tuple[DataFrame, DataFrame | None]]
    sample: int = 0
    totals: Sequence[Column] = ()

    @property
    def cube_key(self) -> list[str]:
        return [*self.on, *self.per, "_cube"]

    def visit(
        self,
        probes: DataFrame,
        sites: DataFrame,
        key: Sequence[str],
        many_probes: bool = False,
    ) -> DataFrame:
        """Join the probes, repartitioned by ``key``, to the arrays of candidate ``_sites`` to check by distance."""
        probe_cols = [*probes.columns, "_at", "_reach", *self.per]
        search_cols = {
            "_at": position(),
            "_reach": lit(radius_to_chord_limit(self.radius_m)),
        }
        frontier = repartition_across_cores(probes, *key).withColumns(search_cols)
        frontier = frontier.withColumn(
            "_cube", explode_outer(neighbor_cubes("_at", self.radius_m))
        )
        sites = sites.withColumn("_at", position()).select(
            *self.on, *self.per, *self.fields, "_at.*"
        )

        results = []
        for level in count():
            sites = sites.withColumn("_cube", self._cube_at(level))
            cubes = self._pack(sites)
            join_keys = self.cube_key if level else [*self.on, "_cube"]
            num_crowded, size_bytes = cubes.agg(
                count_if("_crowded"), F.sum(self._bytes())
            ).first()
            use_block_join = (
                many_probes
                and not level
                and BROADCAST_BYTES
                < (size_bytes or 0)
                < probes.count() * ESTIMATED_ROW_BYTES
            )
            if use_block_join:
                candidates = self._meet_in_blocks(
                    probes.withColumns(search_cols), cubes.filter("NOT _crowded")
                )
            else:
                candidates = lookup(
                    frontier,
                    with_join_hint(cubes.filter("NOT _crowded"), size_bytes),
                    join_keys,
                )
            results.append(
                candidates.filter(
                    _chord_distance_to(col("_ball")) - col("_ball.extent")
                    < col("_reach")
                )
            )
            if not num_crowded:
                break

            crowded = cubes.filter("_crowded")
            crowded_keys = crowded.select(join_keys).distinct()
            # Without a hint, Spark would shuffle all replicated probes before learning how few cubes are crowded.
            crowded_keys = (
                with_join_hint(crowded_keys, num_crowded * ESTIMATED_ROW_BYTES)
                if use_block_join
                else crowded_keys
            )
            frontier = materialize(
                lookup(frontier, crowded_keys, join_keys, "left_semi")
            )
            if frontier.isEmpty():
                break
            visited = lookup(
                crowded, frontier.select(join_keys).distinct(), join_keys, "left_semi"
            )
            sites = lookup(sites, visited, self.cube_key, "left_semi")
            sites = materialize(
                sites if level else self.merge(sites, [*self.cube_key, *AXES])
            )
            subdivided = crowded.join(self._parts(sites, level + 1), self.cube_key)
            subdivided = with_join_hint(
                subdivided,
                size_bytes
                + num_crowded * SPLIT_FACTOR ** len(AXES) * ESTIMATED_ROW_BYTES,
            )
            pending, resolved = self.descend(lookup(frontier, subdivided, join_keys))
            frontier = pending.select(*probe_cols, col("_part.cube").alias("_cube"))
            if resolved is not None:
                results.append(resolved)
        return reduce(
            DataFrame.union,
            (df.select(*probe_cols, "_cube", "_sites") for df in results),
        )

    def _meet_in_blocks(self, probes: DataFrame, cubes: DataFrame) -> DataFrame:
        """Join the probes to their neighboring root cubes, shuffling each probe only once.

        A probe's cubes lie in a single 2x2x2 block, which is keyed by the id of its lowest cube.
        Each cube is replicated to the eight blocks that contain it.
        """
        edge = _root_edge_length(self.radius_m)
        probe_block = _cube_id(
            [f"(_at.{axis} - {self.radius_m + 1})" for axis in AXES], edge
        )
        block_origins = product(
            *(
                [f"floor(site.{axis} / {edge}D) - {offset}" for offset in (0, 1)]
                for axis in AXES
            )
        )
        block_ids = ", ".join(
            f"xxhash64({', '.join(origin)})" for origin in block_origins
        )
        exploded_blocks = expr(
            f"explode(array_distinct(flatten(transform(_sites, site -> array({block_ids})))))"
        )
        replicated_cubes = cubes.withColumn("_block", exploded_blocks).hint("merge")
        return lookup(
            probes.withColumn("_block", expr(probe_block)),
            replicated_cubes,
            [*self.on, "_block"],
        )

    def _bytes(self) -> Column:
        return (
            octet_length(concat_ws("", *self.cube_key))
            + (size("_sites") + 2) * ESTIMATED_ROW_BYTES
        )

    def _cube_at(self, level: int) -> Column:
        edge = _root_edge_length(self.radius_m) / SPLIT_FACTOR**level
        num_buckets = 1
        while edge < MIN_EDGE_M:
            edge = edge * SPLIT_FACTOR
            num_buckets = num_buckets * SPLIT_FACTOR ** len(AXES)
        cube = expr(_cube_id(AXES, edge))
        return (
            cube
            if num_buckets == 1
            else xxhash64(cube, pmod(xxhash64(*self.fields, *AXES), lit(num_buckets)))
        )

    def _pack(self, sites: DataFrame) -> DataFrame:
        """Return one row per cube with its sorted ``_sites`` and bounding ``_ball``, or a sample if it is ``_crowded``."""
        site = struct(*self.fields, *AXES)
        capped_sites = top_k(
            sites.withColumn("_draw", xxhash64(site)),
            self.cube_key,
            ["_draw"],
            self.cube_sites + 1,
        )
        is_crowded = F.count("*") > self.cube_sites
        sample = collect_list(when(col("rank") <= self.sample, site))
        site_array = when(is_crowded, sample).otherwise(sort_array(collect_list(site)))
        return materialize(
            capped_sites.groupBy(self.cube_key).agg(
                site_array.alias("_sites"),
                _ball().alias("_ball"),
                is_crowded.alias("_crowded"),
            )
        )

    def _parts(self, sites: DataFrame, level: int) -> DataFrame:
        """Return one row per cube with its non-empty subcubes, the cubes of the next level, in ``_parts``."""
        by_subcube = sites.groupBy(*self.cube_key, self._cube_at(level).alias("cube"))
        subcubes = by_subcube.agg(_ball().alias("ball"), *self.totals)
        subcube = struct(
            *(column for column in subcubes.columns if column not in self.cube_key)
        )
        return subcubes.groupBy(self.cube_key).agg(
            collect_list(subcube).alias("_parts")
        )


def _root_edge_length(radius_m: int) -> float:
    return max(2.0 * (radius_m + 2), MIN_ROOT_EDGE_M)


def _cube_id(coordinates: Sequence[str], edge_m: float) -> str:
    return f"xxhash64({', '.join(f'floor({coordinate} / {edge_m}D)' for coordinate in coordinates)})"


def _ball() -> Column:
    """Return the aggregate for the bounding sphere of a group's sites: its center and its radius, ``extent``."""
    center = ", ".join(f"(min({axis}) + max({axis})) / 2 AS {axis}" for axis in AXES)
    squared_diagonal = " + ".join(f"pow(max({axis}) - min({axis}), 2)" for axis in AXES)
    return expr(
        f"struct({center}, sqrt({squared_diagonal}) / 2 + {EXTENT_TOLERANCE_M}D AS extent)"
    )


def _chord_distance_to(target: Column) -> Column:
    return chord_distance(col("_at"), target)


def _is_within_radius(site: Column) -> Column:
    return _chord_distance_to(site) < col("_reach")


def _subcubes_within_radius(candidates: DataFrame) -> DataFrame:
    subcubes = candidates.withColumn("_part", explode_outer("_parts")).withColumn(
        "_line", _chord_distance_to(col("_part.ball"))
    )
    return subcubes.filter("_line - _part.ball.extent < _reach")


def _sites_within_radius(candidates: DataFrame) -> DataFrame:
    sites = candidates.select("*", posexplode_outer("_sites").alias("_turn", "_site"))
    return sites.withColumn("_line", _chord_distance_to(col("_site"))).filter(
        "_line < _reach"
    )
