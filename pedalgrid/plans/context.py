"""Shared derived frames for the jobs over one landing folder."""

from __future__ import annotations

from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from pedalgrid.operators import areas as ar
from pedalgrid.operators import clean as cl
from pedalgrid.operators import stations as st
from pedalgrid.sources import layers as ly
from pedalgrid.sources.stations import station_feed_scan
from pedalgrid.session import materialize
from pedalgrid.sources.tables import Landing


class Context:
    """Lazily built, reused inputs of the jobs over ``root``.

    Dimension-sized frames (stations, areas) are persisted because several
    joins reuse them; fact frames (trips) stay lazy so each job keeps one
    pipelined plan over the landed files.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.t = Landing(spark, root)

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize a reused intermediate and cut its lineage.

        The frame is written once as Parquet below the shared
        ``spark.checkpoint.dir``, so later jobs plan against a short lineage
        and a lost executor does not force the upstream stages to run again.
        """
        return materialize(df, "context")

    @cached_property
    def stations(self) -> DataFrame:
        return station_feed_scan(self.t.station_feed)

    @cached_property
    def boundaries(self) -> DataFrame:
        return self.t.area_boundaries

    @cached_property
    def polygons(self) -> DataFrame:
        return self.keep(ar.area_polygons(self.boundaries))

    @cached_property
    def station_dimension(self) -> st.StationDimension:
        built = st.station_dimension(self.stations, self.boundaries, self.t.campuses)
        return st.StationDimension(self.keep(built.stations), built.outside)

    @property
    def dimension(self) -> DataFrame:
        return self.station_dimension.stations

    @cached_property
    def clean(self) -> cl.CleanTrips:
        return cl.clean_trips(self.t.trip_records)

    @property
    def trips(self) -> DataFrame:
        return self.clean.clean

    def keep_trips(self) -> DataFrame:
        """Write the clean trips once, for a job that builds several tables from them."""
        self.clean = replace(self.clean, clean=self.keep(self.clean.clean))
        return self.trips

    @cached_property
    def places(self) -> DataFrame:
        return ly.poi_scan(self.t.poi_places)

    @cached_property
    def stops(self) -> DataFrame:
        return ly.transit_stop_scan(self.t.transit_stops)

    @cached_property
    def hotspots(self) -> DataFrame:
        return ly.hotspot_layer(self.t.cultural_hotspots)

    @cached_property
    def census_wide(self) -> DataFrame:
        return ar.census_profile_transpose(self.t.census_profile)

    @cached_property
    def area_profile(self) -> DataFrame:
        return self.keep(ar.area_profile(
            self.boundaries, self.stops, self.t.campuses, self.hotspots, self.places, self.census_wide
        ))

    # Station-hour facts and the marts built on them.

    @cached_property
    def facts(self) -> DataFrame:
        from pedalgrid.operators import facts as fa

        ends = fa.trip_ends(fa.with_complete_end(self.trips))
        return self.keep(fa.station_hour_facts(fa.station_hour_stats(ends), self.dimension))

    @cached_property
    def kept(self) -> DataFrame:
        from pedalgrid.operators import facts as fa

        return self.keep(fa.duration_outlier_filter(self.facts))

    @cached_property
    def rollup(self) -> DataFrame:
        from pedalgrid.operators import facts as fa

        return self.keep(fa.station_day_rollup(self.kept, self.dimension, self.area_profile))

    @cached_property
    def avg_ridership(self) -> DataFrame:
        from pedalgrid.operators import marts as mt

        return mt.area_avg_ridership(self.rollup)

    @cached_property
    def listed(self) -> DataFrame:
        from pedalgrid.operators import marts as mt

        return self.keep(mt.top_areas(self.avg_ridership))

    @cached_property
    def daily_by_user(self) -> DataFrame:
        from pedalgrid.operators import marts as mt

        return self.keep(mt.daily_trips_by_user(self.rollup, self.listed))

    @cached_property
    def hourly(self) -> DataFrame:
        from pedalgrid.operators import marts as mt

        return mt.hourly_profile(self.kept, self.listed)

    @cached_property
    def scorecard(self) -> DataFrame:
        from pedalgrid.operators import marts as mt

        r = self.rollup
        return self.keep(mt.area_scorecard(
            mt.area_capacity(r), self.avg_ridership, mt.area_transit_stops(r),
            mt.stations_per_area(r), mt.area_phone_stations(r), ar.boundary_scan(self.boundaries),
        ))
