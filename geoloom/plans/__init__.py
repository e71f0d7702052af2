"""Job registry. Each job takes a session and a data directory and returns a DataFrame; `JOBS` maps names to jobs.

Jobs that write data take an `output` directory, which defaults to a new directory under `spark.checkpoint.dir`.
"""

from geoloom.plans import (
    assets,
    corridor,
    deliveries,
    edits,
    formats,
    hazards,
    imagery,
    layers,
    layouts,
    models,
    observation_tables,
    observations,
    regions,
    risk_refresh,
    road_risk,
    roads,
    routes,
    species,
    streams,
)

JOBS = {
    job.__name__: job
    for job in (
        observations.species_extract,
        observations.observation_sample,
        observations.observations_near_point,
        observations.observation_hex_density,
        observations.approx_sites_per_geohash,
        observations.spatial_sql_report,
        species.species_ranges,
        species.species_range_overlaps,
        species.species_sites,
        species.species_range_model,
        deliveries.observation_csv_ingest,
        deliveries.observation_geoparquet_etl,
        deliveries.csv_inferred_schema,
        formats.watersheds_by_state,
        formats.geojson_ingest,
        formats.shapefile_ingest,
        formats.geoparquet_centroids,
        formats.geoparquet_metadata_audit,
        formats.parcel_delivery_load,
        formats.wkt_ingest,
        formats.wkt_export,
        regions.observations_per_country,
        regions.observations_per_state,
        regions.observations_per_watershed,
        regions.observation_reverse_geocode,
        regions.top_species_per_region,
        regions.sampled_country_counts,
        regions.region_hex_cover,
        regions.county_road_profile,
        regions.parcel_land_use_by_county,
        regions.watershed_county_overlay,
        routes.city_buffers,
        routes.places_in_city_buffers,
        routes.city_routes,
        routes.routes_through_counties,
        layers.feature_centroids,
        layers.features_within_window,
        layers.building_pair_relations,
        layers.places_in_buildings,
        layers.nearest_emergency_service,
        layers.place_density_clusters,
        roads.road_crossings,
        roads.road_network_components,
        roads.emergency_road_distance,
        roads.flood_cut_off_roads,
        roads.motorway_corridor_homes,
        roads.road_density_sql,
        assets.country_asset_extract,
        corridor.motorway_hex_grid,
        corridor.hex_features,
        corridor.hex_landslide_class,
        corridor.hex_flood_pivot,
        road_risk.road_risk_index,
        road_risk.road_risk_index_squares,
        road_risk.road_risk_index_corrected,
        road_risk.risk_feature_ranges,
        road_risk.road_risk_from_geotiffs,
        risk_refresh.road_risk_incremental_refresh,
        imagery.raster_catalog,
        imagery.ortho_band_index,
        imagery.raster_overviews,
        imagery.parcel_greenness,
        imagery.ortho_mosaic,
        hazards.hazard_tile_ingest,
        hazards.raster_tile_table,
        hazards.county_flood_zonal_stats,
        hazards.approx_flood_depth_quantiles,
        hazards.building_flood_depth,
        hazards.motorway_landslide_exposure,
        hazards.flood_depth_difference,
        hazards.contiguous_flood_zones,
        layouts.geohash_partitioned_export,
        layouts.s2_partitioned_export,
        layouts.state_partitioned_export,
        layouts.balanced_spatial_partitions,
        layouts.quadtree_partitions,
        layouts.hilbert_clustered_rewrite,
        layouts.file_extent_skipping,
        layouts.layout_comparison,
        layouts.layout_timing_report,
        observation_tables.observation_table_load,
        observation_tables.observation_schema_evolution,
        observation_tables.observation_incremental_append,
        observation_tables.observation_upsert,
        edits.feature_change_merge,
        edits.place_time_travel,
        edits.road_speed_limit_merge,
        models.observation_site_clusters,
        models.speed_limit_imputation,
        models.residential_building_classifier,
        streams.stream_csv_to_geoparquet,
        streams.stream_region_daily_counts,
        streams.stream_first_sightings,
        streams.stream_feeder_visits,
        streams.stream_species_ranges,
        streams.stream_service_counts,
    )
}
